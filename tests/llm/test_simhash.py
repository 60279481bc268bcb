import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from basketcover.llm import queries
from basketcover.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    mark_near_duplicates,
)
from basketcover.runtime import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    connected_components,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ALL_BITS = (1 << 64) - 1


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) & ALL_BITS).bit_count()


@pytest.mark.parametrize(
    "max_distance, crowded", [(0, 0), (1, 0), (2, 1), (3, 0), (3, 1), (4, 0)]
)
def test_ball_hashing_components_match_brute_force(
    spark, request, max_distance, crowded
):
    if crowded:
        request.getfixturevalue("tight_tasks")
    rng = random.Random(max_distance)
    values = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(10))]
    for i in range(200):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        values.append(
            (rng.choice(values) if i % 3 else 0) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_values = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = create_local_df(spark, zip(signed_values), "fingerprint bigint")
    edges = link_fingerprints(fingerprints_df, max_distance).collect()
    brute_force_edges = [
        pair
        for pair in combinations(signed_values, 2)
        if distance(*pair) <= max_distance
    ]
    assert connected_components(signed_values, edges) == connected_components(
        signed_values, brute_force_edges
    )


def test_fingerprints_of_short_and_unusual_texts(spark):
    texts = ["one", "One\x0btwo", "a b c", "a b c d", "É é x\x1cy z", "x " * 9 + "y z"]
    for row in mark_near_duplicates(create_documents_df(spark, texts)).collect():
        assert row.fingerprint & ALL_BITS == fingerprint(row.text)


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9, edge_case_rows()[-2][1] + " end")]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    marked_rows = mark_near_duplicates(docs).collect()
    assert_extra_columns_preserved(marked_rows)
    assert len(marked_rows) == len(rows)
    assert all(
        row.fingerprint & ALL_BITS == fingerprint(row.text) for row in marked_rows
    )
    component_by_duplicate = {
        row.doc_id: row.component_id for row in marked_rows if not row.kept
    }
    assert component_by_duplicate == {2: 1, 3: 1, None: -4, 9: 7}
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs), "doc_id")
    assert [doc_id for (doc_id,) in deduplicated_rows] == [None, -4, 1, 5, 5, 6, 7, 8]


def test_deduplicates_skewed_data(spark, any_sizing):
    docs = create_documents_df(spark, ["alone", *["the same text again"] * 100])
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [(0,), (1,)]


def test_empty_table(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    fingerprints = dict(zip(docs["doc_id"], map(fingerprint, docs["text"])))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in connected_components(fingerprints, edges).items()
    ]
    result_df = queries.simhash_components(spark, f"{data_root}/sf0.001")
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sorted(expected)
