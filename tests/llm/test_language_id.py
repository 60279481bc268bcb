import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketcover.llm import queries
from basketcover.llm.documents import in_fold
from basketcover.llm.language_id import (
    PAD_BYTE,
    CrossParser,
    fit_languages,
    identify_languages,
    build_suffix_automaton,
)
from basketcover.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic languages. The first two have identical letter frequencies.
SYLLABLES = {
    "aa": ("ab", "cd", "ef"),
    "bb": ("ba", "dc", "fe"),
    "cc": ("да", "ни", "語"),
}


def greedy_phrases(text, sample):
    n_phrases = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in sample
        )
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@given(st.text("abc", min_size=1, max_size=300), st.text("abcd", max_size=60))
def test_phrase_count_matches_greedy_parse(sample, text):
    padded_bytes = np.array([*text.encode(), PAD_BYTE, PAD_BYTE], np.uint8)[:, None]
    parser = CrossParser(build_suffix_automaton(sample.encode()))
    assert parser.count_phrases(padded_bytes).tolist() == [greedy_phrases(text, sample)]


def test_predicts_from_full_text_despite_class_imbalance(spark):
    doc_counts = {"aa": 60, "bb": 3, "cc": 5}
    rows = [
        (i, generate_text(40, i, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for i in range(doc_counts[lang])
    ]
    models = fit_languages(create_documents_df(spark, rows))
    texts = [
        generate_text(12, 99, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(2_000, 1, SYLLABLES['aa'])} {generate_text(9_000, 2, SYLLABLES['bb'])}"
    )
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, texts), models),
        "doc_id",
        "lang_pred",
    )
    assert predictions == list(enumerate(["aa", "bb", "cc", "bb"]))


def test_training_sample_is_bounded_and_ignores_duplicates(spark):
    texts = [generate_text(50, i) for i in range(40)]
    unique_df, duplicated_df = (
        create_documents_df(spark, texts + texts[:1] * n) for n in (0, 3_000)
    )
    (model,), (model_with_duplicates,) = (
        fit_languages(docs, 10, excerpt_chars=30) for docs in (unique_df, duplicated_df)
    )
    assert 10 * 25 < model.sample_bytes < 10 * 45
    assert np.array_equal(model.edges, model_with_duplicates.edges)


def test_breaks_ties_by_language_code(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    predictions_df = identify_languages(docs, fit_languages(docs))
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), (9, "12 € 😀 ?")]), "score"
    )
    rows = identify_languages(docs, fit_languages(docs)).collect()
    assert_extra_columns_preserved(rows)
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id in (1, 2, 3, 9):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1


def test_empty_tables(spark):
    models = fit_languages(create_documents_df(spark, []))
    assert identify_languages(create_documents_df(spark, []), models).collect() == []
    assert (
        identify_languages(create_documents_df(spark, ["word"]), models)
        .first()
        .lang_pred
        == "und"
    )


def test_query_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_corpus_table(spark, sample_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(in_fold(4, 2), "leak").otherwise(docs.lang)
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
