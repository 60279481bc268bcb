import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketcover.errors import InvalidArgumentError
from basketcover.llm import queries
from basketcover.llm.loser_tree import merge_front_coded
from basketcover.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(texts, window):
    """Return a mapping from each text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        b[i : i + window] for b in encoded for i in range(len(b) - window + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removal_mask = [False] * len(data)
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[text] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def assert_matches_brute_force(docs, window, **sizing):
    rows = remove_repeated_passages(docs, window, **sizing).collect()
    expected = brute_force_dedup([row.text for row in rows], window)
    assert len(rows) == docs.count()
    for row in rows:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.text
        ]
    return rows


def front_encode(strings):
    prefix_lengths = [len(commonprefix(pair)) for pair in pairwise([b"", *strings])]
    return [
        (prefix_length, string[prefix_length:])
        for prefix_length, string in zip(prefix_lengths, strings)
    ]


@given(
    st.lists(st.lists(st.lists(st.integers(0, 2), max_size=6).map(bytes)).map(sorted))
)
def test_loser_tree_merges_runs_and_reports_common_prefix_lengths(runs):
    merged = list(merge_front_coded([iter(front_encode(run)) for run in runs]))
    iterators = list(map(iter, runs))
    strings = [next(iterators[run_index]) for run_index, _ in merged]
    assert strings == sorted(sum(runs, []))
    assert [prefix_length for _, prefix_length in merged] == [
        prefix_length for prefix_length, _ in front_encode(strings)
    ]


@pytest.mark.parametrize("window", [8, 21, 50, 200])
@pytest.mark.parametrize("sizing", [{}, {"bucket_suffixes": 60, "fan_out": 4}])
def test_random_shared_substrings_match_brute_force(spark, window, sizing):
    rng = random.Random(window)

    def generate_noise(length):
        return "".join(rng.choices("ab\x00é", k=length))

    source_text = generate_noise(8 * window)
    shared_substring = generate_noise(window - 3)

    def generate_fragment():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(2 * window)] + generate_noise(
            rng.randrange(window)
        )

    texts = [generate_fragment() + generate_fragment() for _ in range(30)]
    texts += [
        generate_noise(rng.randrange(9))
        + shared_substring
        + generate_noise(rng.randrange(9))
        for _ in range(90)
    ]
    texts += [
        "c" * window,
        "d" * (window + 1),
        "efg" * window,
        *[generate_noise(2 * window)] * 70,
    ]
    assert_matches_brute_force(create_documents_df(spark, texts), window, **sizing)


def test_matches_require_full_window_and_never_cross_documents(spark):
    a, b, c = (generate_text(80, seed, "abcdefgh")[:200] for seed in range(3))
    texts = [f"1{a}2", f"3{a}4", f"5{b[:199]}6", f"7{b[:199]}8", c[:100], c[100:], c]
    docs = create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    kept_text_by_id = {
        row.doc_id: row.kept_text for row in assert_matches_brute_force(docs, 200)
    }
    assert kept_text_by_id == dict(enumerate(["12", "34", *texts[2:]]))


def test_edge_case_rows(spark):
    long_text = edge_case_rows()[-2][1]
    docs = create_documents_df(
        spark,
        [*edge_case_rows(), (9, long_text[-300:]), (10, long_text[20_000:70_000])],
    )
    rows = assert_matches_brute_force(
        with_conflicting_columns(docs, "removed_spans"), 200
    )
    assert_extra_columns_preserved(rows)


def test_empty_table_and_invalid_window(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    with pytest.raises(InvalidArgumentError):
        remove_repeated_passages(create_documents_df(spark, []), 7)


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    reference_by_text = brute_force_dedup(docs["text"], 200)
    expected = set()
    for doc_id, text in zip(docs["doc_id"], docs["text"]):
        (spans, kept_bytes), n_bytes = reference_by_text[text], len(text.encode())
        expected.add(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    result_df = queries.repeated_passages(spark, f"{data_root}/sf0.001")
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert set(map(tuple, result_df.collect())) == expected
