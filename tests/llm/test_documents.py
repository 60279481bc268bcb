import re

from pyspark.sql import functions as F

from basketcover.limits import BROADCAST_ROWS
from basketcover.llm.documents import join_annotations, doc_key
from basketcover.llm.exact_dedup import drop_exact_duplicates
from basketcover.runtime import materialize, session_settings
from basketcover.sinks.tables import write_new
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

AUTO_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
DUPLICATE_ROWS = [(1, "again")] * 100 + [(2, "again"), (None, "other")]


def test_annotations_join_to_every_row_of_a_hot_key(spark, any_sizing):
    docs = with_conflicting_columns(create_documents_df(spark, DUPLICATE_ROWS), "count")
    counts = docs.groupBy(doc_key()).count()
    for annotations in (counts, counts.withColumn("listings", counts["count"])):
        rows = join_annotations(docs, annotations).collect()
        assert_extra_columns_preserved(rows)
        assert sorted(row["count"] for row in rows) == [1, 1, *[100] * 100]


def test_exact_dedup_keeps_one_row_of_a_hot_key(spark, any_sizing):
    deduplicated = drop_exact_duplicates(create_documents_df(spark, DUPLICATE_ROWS))
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, "other"),
        (1, "again"),
    ]


def test_salted_join_prunes_unused_text_before_shuffle(spark, tmp_path, capsys):
    docs = write_new(create_documents_df(spark, DUPLICATE_ROWS), f"{tmp_path}/docs")
    annotations = materialize(
        docs.groupBy(doc_key()).agg(F.count("*").alias("listings"), F.max("lang"))
    )
    with session_settings(
        spark, {BROADCAST_ROWS.setting: 1, AUTO_BROADCAST_SETTING: -1}
    ):
        join_annotations(docs, annotations).drop("text").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
