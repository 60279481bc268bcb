import pytest

import corpus_pipeline
from basketcover.runtime import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_data_folder(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_edge_case_rows(spark, tmp_path):
    regular_rows = [
        (100 + i, generate_text(50, 100 + i), "en", "web" if i % 4 else "books")
        for i in range(80)
    ]
    # The toxic sentence is synthetic test data.
    injected_rows = [(20, "You are an idiot."), (21, edge_case_rows()[-2][1] + " end")]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + regular_rows + injected_rows),
        "score",
        "kept",
    )
    data_dir = write_data_folder(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    ids_by_stage = [[row.doc_id for row in docs.collect()]]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append([row.doc_id for row in docs.collect()])
    (
        input_ids,
        non_toxic_ids,
        exact_dedup_ids,
        near_dedup_ids,
        sampled_ids,
        packed_ids,
    ) = ids_by_stage
    assert (
        set(input_ids) - set(non_toxic_ids) == {20}
        and len(non_toxic_ids) == len(input_ids) - 1
    )
    assert (
        set(non_toxic_ids) - set(exact_dedup_ids) == {2}
        and len(exact_dedup_ids) == len(non_toxic_ids) - 3
    )
    assert set(exact_dedup_ids) - set(near_dedup_ids) == {3, 21}
    assert set() < set(sampled_ids) < set(near_dedup_ids)
    assert set(packed_ids) == set(sampled_ids)


@pytest.mark.parametrize(
    "rows", [[], [(1, "You are an idiot.")]], ids=["empty", "emptied"]
)
def test_run_without_rows_to_pack(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, create_documents_df(spark, rows))
    )
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert packed_df.collect() == []
