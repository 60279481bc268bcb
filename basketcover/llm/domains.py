"""A naive Bayes classifier that computes a posterior over domains for each document.

The model is a table with one row per word, which is broadcast-joined to the tokens for inference.
Only DataFrame functions are used.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError
from basketcover.runtime import materialize

MAX_EXAMPLES = 20_000
MAX_VOCABULARY_SIZE = 20_000
MAX_DOMAINS = 100

# Words are not independent, so cap the effective word count to avoid overconfidence on long texts.
EVIDENCE_WORDS = 20


class DomainModel(NamedTuple):
    """A fitted naive Bayes model.

    ``words`` has a ``word`` column and one log-likelihood column per domain (``d0``, ``d1``, ...).
    """

    domains: list[str]
    log_priors: list[float]
    words: DataFrame


def split_words(text_col: str = "text") -> Column:
    """Tokenize ``text_col`` on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), "")


def fit_domains(
    labelled: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    vocab_size: int = MAX_VOCABULARY_SIZE,
) -> DomainModel:
    """Fit a model predicting ``label_col`` from ``text`` on about ``max_examples`` sampled rows.

    The sample is stratified with an equal quota per domain, and is deterministic for the same
    input splits. Priors are computed from all labelled rows. Rows with a null label are ignored; if
    no rows remain, the model has no domains.
    """
    examples = labelled.select(F.col(label_col).cast("string").alias("domain"), "text")
    domain_sizes = examples.filter("domain IS NOT NULL").groupBy("domain").count()
    domain_sizes = dict(sorted(domain_sizes.limit(MAX_DOMAINS + 1).collect()))
    if len(domain_sizes) > MAX_DOMAINS:
        raise InvalidArgumentError(f"{label_col} has more than {MAX_DOMAINS} values")
    fractions = {
        domain: min(1.0, max_examples / len(domain_sizes) / size)
        for domain, size in domain_sizes.items()
    }
    word_counts = (
        examples.sampleBy("domain", fractions, seed=0)
        .select("domain", F.explode(split_words()).alias("word"))
        .groupBy("word", "domain")
        .count()
    )
    domain_columns = [f"d{i}" for i in range(len(domain_sizes))]
    count_exprs = [
        F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0))
        for d in domain_sizes
    ]
    vocab_counts = materialize(
        word_counts.groupBy("word")
        .agg(
            F.sum("count").alias("uses"),
            *(c.alias(n) for c, n in zip(count_exprs, domain_columns)),
        )
        .orderBy(F.desc("uses"), "word")
        .limit(vocab_size)
    )
    n_words, *totals = vocab_counts.agg(
        F.count("*"), *map(F.sum, domain_columns)
    ).first()
    log_likelihoods = [
        F.log((F.col(name) + 1) / ((total or 0) + n_words + 1)).alias(name)
        for name, total in zip(domain_columns, totals)
    ]
    log_priors = [
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    ]
    return DomainModel(
        list(domain_sizes), log_priors, vocab_counts.select("word", *log_likelihoods)
    )


def classify_domains(df: DataFrame, model: DomainModel, by: list[str]) -> DataFrame:
    """Return the row count (``listings``), ``n_tokens`` and ``posterior`` for each ``by`` group.

    Tokens are the words of ``text``. The posterior is an array in the order of ``model.domains``,
    and equals the prior when all words are out of vocabulary.
    """
    domain_columns = model.words.columns[1:]
    tokens = df.select(*by, F.posexplode_outer(split_words()).alias("place", "word"))
    group_totals = (
        tokens.join(
            F.broadcast(model.words.withColumn("known", F.lit(True))), "word", "left"
        )
        .groupBy(*by)
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("listings"),
            F.count("word").alias("n_tokens"),
            F.count("known").alias("n_known"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in domain_columns),
        )
    )
    likelihood_scale = 1 / F.greatest(
        F.col("n_known") / EVIDENCE_WORDS, F.col("listings")
    )
    logits = [
        prior + likelihood_scale * F.col(name)
        for prior, name in zip(model.log_priors, domain_columns)
    ]
    return (
        group_totals.withColumn("logits", F.array(*logits).cast("array<double>"))
        .withColumn(
            "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
        )
        .withColumn("total", F.expr("aggregate(odds, 0D, (total, x) -> total + x)"))
        .selectExpr(
            *by, "listings", "n_tokens", "transform(odds, x -> x / total) AS posterior"
        )
    )
