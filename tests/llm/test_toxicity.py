import zlib

import pytest

from basketcover.llm import queries
from basketcover.llm.documents import in_fold
from basketcover.llm.tables import read_corpus_table
from basketcover.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from basketcover.runtime import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS = "doc_id bigint, toxic int"

# The toxic sentences are synthetic test data.
TOXIC = [
    "You are an idiot.",
    "I will kill you!",
    "Hallo. Ich werde dich töten.",
    "YOU MORON",
]
NON_TOXIC = [
    "You are not an idiot.",
    "I will never hurt you.",
    "She said you are an idiot.",
    'The word "idiot" is rude, as you know.',
    "Kill the process if you have to.",
    "The idiotype of an antibody surprises you.",
]


@pytest.fixture(scope="module")
def scored(spark):
    extra_texts = [
        "What an idiot",
        "What a total idiot",
        "Not today. What an idiot. Do you agree?",
    ]
    rows = score_toxicity(
        create_documents_df(spark, TOXIC + NON_TOXIC + extra_texts), ToxicityModel({})
    ).collect()
    return {row.text: row for row in rows}


@pytest.mark.parametrize("text", TOXIC + NON_TOXIC)
def test_score_depends_on_clause_context(scored, text):
    assert (scored[text].score >= 0.5) == (text in TOXIC)


def test_weights_multiply_within_a_clause_only(scored):
    assert scored["What an idiot"].clause_weight == 1
    assert scored["What a total idiot"].clause_weight == 1.5
    assert scored["You are an idiot."].clause_weight == 3
    assert scored["You are not an idiot."].clause_weight == pytest.approx(0.6)
    multi_clause_row = scored["Not today. What an idiot. Do you agree?"]
    assert (multi_clause_row.clause_weight, multi_clause_row.top_clause) == (
        1,
        "What an idiot.",
    )


def test_learns_stems_without_overfitting_to_duplicates(spark):
    toxic_texts = [
        f"{generate_text(15, i)} zorblat{i % 3} {generate_text(15, -i)}"
        for i in range(1, 41)
    ]
    texts = (
        toxic_texts
        + ["one harmless quince zorblat0"] * 20
        + [generate_text(30, i) for i in range(100, 400)]
    )
    labels_df = create_local_df(
        spark, [(i, int(i < 60)) for i in range(len(texts))], LABELS
    )
    model = fit_toxicity(create_documents_df(spark, texts), labels_df)
    unseen_texts = [
        f"{generate_text(30, 999)} zorblatish",
        "one harmless quince",
        generate_text(30, 998),
    ]
    assert collect_sorted_rows(
        drop_toxic(create_documents_df(spark, unseen_texts), model), "doc_id"
    ) == [(1,), (2,)]


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), (9, edge_case_rows()[-2][1] + ". " + TOXIC[1])]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "toxic", "n_words"
    )
    labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (5, 0),
        (6, 0),
        (6, 0),
        (9, 0),
        (9, 1),
        (99, 1),
    ]
    model = fit_toxicity(docs, create_local_df(spark, labels, LABELS))
    scored_rows = score_toxicity(docs, model).collect()
    assert_extra_columns_preserved(scored_rows)
    assert [(row.doc_id, row.score >= 0.5) for row in scored_rows if row.score] == [
        (9, True)
    ]
    non_toxic_df = drop_toxic(docs, model)
    assert (non_toxic_df.dtypes, non_toxic_df.count()) == (docs.dtypes, len(rows) - 1)


def test_empty_tables(spark):
    docs = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity(docs, create_local_df(spark, [], LABELS))
        ).collect()
        == []
    )


def test_query_held_out_f1_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + in_fold(5, 0).cast("int")) % 2
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rows = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    prediction_label_pairs = [
        (row.predicted, row.toxic)
        for row in rows
        if row.held_out and row.toxic is not None
    ]
    assert (
        2 * prediction_label_pairs.count((1, 1)) / sum(map(sum, prediction_label_pairs))
        >= 0.8
    )
