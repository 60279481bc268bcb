"""Predefined corpus queries over a data directory, and their production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.llm.documents import in_fold
from basketcover.llm.domains import fit_domains
from basketcover.llm.embedding_dedup import mark_similar_vectors
from basketcover.llm.exact_dedup import mark_exact_duplicates, normalise_text
from basketcover.llm.language_id import fit_languages, identify_languages
from basketcover.llm.mixing import Mix, MixConfig, fit_mix, add_sampling_rates
from basketcover.llm.packing import SequenceCapacity, split_documents, pack_pieces
from basketcover.llm.pii import PII_PATTERNS, pseudonymise
from basketcover.llm.simhash import mark_near_duplicates
from basketcover.llm.suffix_dedup import remove_repeated_passages
from basketcover.llm.tables import read_corpus_table
from basketcover.llm.tokens import tokenizer_path
from basketcover.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

# (number of folds, index of the fold held out from training)
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)

# Square-root smoothing upweights small sources and languages; each document is sampled at most once.
MIX_CONFIG = MixConfig(sources=0.5, domains=0.5, token_share=0.6, max_rate=1.0)

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024, documents=256, attention=1024**2)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.basketcover.pseudonymSecret"
# For demos only: anyone can reverse pseudonyms generated with this key.
DEMO_KEY = "not a secret, only a demonstration"


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~in_fold(*TOXICITY_HOLDOUT)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and most toxic clause."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "clause_weight",
        "top_clause",
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical ID among exact duplicates and its normalised text hash."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked = mark_exact_duplicates(
        docs.withColumn("text_sha256", F.sha2(normalise_text(), 256))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages (200+ bytes) and hash the remaining text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def fit_source_language_mix(docs: DataFrame) -> Mix:
    """Fit a mix of ``docs`` to ``MIX_CONFIG``, using predicted languages as the domains."""
    return fit_mix(docs, fit_domains(docs, "lang"), MIX_CONFIG)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posterior, sampling rate and number of sampled copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with_rates = add_sampling_rates(docs, fit_source_language_mix(docs))
    domains = F.map_entries("domains").alias("domains")
    return with_rates.select("doc_id", "source", "n_tokens", domains, "rate", "copies")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine threshold 0.93) and component ID."""
    marked = mark_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise each text with the session's key and count replacements in total and by type."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY).encode()
    counts = {
        f"n_{pii_type}": F.zeroifnull(F.col("pii")[pii_type])
        for pii_type in PII_PATTERNS
    }
    return (
        pseudonymise(read_corpus_table(spark, data_dir, "documents"), key)
        .withColumns({**counts, "n_replaced": sum(counts.values())})
        .select("doc_id", "text", "n_replaced", *counts)
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces with token ``ids`` and an ``ids_crc32`` checksum."""
    pieces = split_documents(
        docs, tokenizer_path(TOKENIZER_FILE), END_ID, SEQUENCE_CAPACITY
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence ID and offset."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_CAPACITY)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and component ID (Hamming distance <= 3)."""
    marked = mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return marked.select("doc_id", fingerprint, "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the holdout fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", in_fold(*LANGUAGE_HOLDOUT))
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy"
    )
