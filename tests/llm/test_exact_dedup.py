import duckdb
import pytest
from pyspark.sql import functions as F

from basketcover.llm import exact_dedup, queries
from basketcover.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("only_native_plans")

# With a block size of 2, these texts differ only in length, in a single block or in block order.
SIMILAR_TEXTS = [
    "",
    "a",
    "ab",
    "aba",
    "abab",
    "ababa",
    "ababab",
    "abba",
    "baab",
    "abababa",
    "abababb",
]


def expected_groups(texts):
    return [
        (i, texts.index(text), texts.count(text), texts.index(text) == i)
        for i, text in enumerate(texts)
    ]


def collect_groups(marked_df):
    return collect_sorted_rows(marked_df, "doc_id", "keep_id", "group_size", "kept")


def test_distinguishes_similar_texts_in_skewed_data(spark, any_sizing):
    texts = SIMILAR_TEXTS * 2 + ["abababa"] * 100
    assert collect_groups(
        mark_exact_duplicates(create_documents_df(spark, texts), 2)
    ) == expected_groups(texts)


def test_distinguishes_texts_when_all_hashes_collide(spark, tight_tasks, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_bucket", lambda: F.hash("value") * 0)
    texts = SIMILAR_TEXTS * 4
    assert collect_groups(
        mark_exact_duplicates(create_documents_df(spark, texts), 2)
    ) == expected_groups(texts)


def test_normalises_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a \t\r\n\x0b\x0c b", "a\nb", " a b", "A b", "a b", "a b "]
    marked_df = mark_exact_duplicates(create_documents_df(spark, texts))
    assert [row[1] for row in collect_groups(marked_df)] == [0, 0, 0, 3, 4, 5, 6]


def test_edge_case_rows(spark):
    long_text = edge_case_rows()[-2][1]
    rows = [*edge_case_rows(), (9, long_text), (10, long_text + "!")]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "kept")
    marked_df = mark_exact_duplicates(docs, 50_000)
    assert_extra_columns_preserved(marked_df.collect())
    assert collect_groups(marked_df) == [
        (None, None, 1, True),
        (None, -4, 2, False),
        (-4, -4, 2, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        *[(5, 5, 1, True)] * 2,
        *[(6, 6, 2, True)] * 2,
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 7, 2, False),
        (10, 10, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs, 50_000)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -4,
        1,
        3,
        5,
        5,
        6,
        7,
        8,
        10,
    ]


def test_empty_table(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
        result_df = queries.exact_duplicates(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
