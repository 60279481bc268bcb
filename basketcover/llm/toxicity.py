"""Toxicity scoring based on clauses matched by the abuse grammar.

Labelled documents are used to learn a lexicon of additional insult words and stems, and to
calibrate the score against clause weight and text length. Scoring is one pass without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketcover.llm.documents import with_struct_fields
from basketcover.llm.grammar import (
    HARM,
    INSULT,
    WORD,
    WORD_SYMBOLS,
    build_abuse_grammar,
)
from basketcover.runtime import materialize

MAX_EXAMPLES = 50_000
MAX_LEXICON = 20_000
THRESHOLD = 0.5

# A lexicon entry is a whole word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = range(4, 9)
# Minimum count and fraction of toxic occurrences required for a lexicon entry.
MIN_USES, MIN_PRECISION = 3, 0.6
# Non-toxic pseudocount added to every entry to down-weight rare ones.
COUNT_DISCOUNT = 2

# Prior intercept and coefficients for log clause weight and log text length.
PRIOR_CALIBRATION = (7.0, 4.0, -1.8)
WEIGHT_FLOOR, LENGTH_FLOOR = 0.1, 50
# A single clause of this weight makes a text of any length toxic.
DECISIVE_CLAUSE_WEIGHT = 2.5

TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|["“”„«»]""")
CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+[.!?;]*[\"”»]?")
MAX_CACHED_WORDS = 500_000

EVIDENCE_FIELDS = (
    "clause_weight double, top_weight double, top_clause string, n_words bigint"
)


class ToxicityModel(NamedTuple):
    """Insult weights by word or stem, and the coefficients that map clause weight to a score."""

    lexicon: Mapping[str, float]
    calibration: tuple[float, float, float] = PRIOR_CALIBRATION


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its supporting evidence to each row of ``docs``.

    The evidence is the total ``clause_weight``, the ``top_clause`` with its ``top_weight``, and
    ``n_words``. Only ``text`` is read, in full, so duplicate rows get the same score. Null or empty
    text and text without a matched clause score 0. Other columns pass through unless an output
    column overwrites them. Empty input returns an empty result.
    """
    with_evidence = with_struct_fields(docs, _extract_evidence(model.lexicon))
    evidence = F.struct("clause_weight", "top_weight", "n_words")
    return with_evidence.withColumn("score", _score(evidence, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` hash-sampled ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored, and an id with conflicting labels counts as toxic. If either
    class has no examples, the model falls back to the grammar's built-in vocabulary.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel({})
    lexicon = _learn_lexicon(examples)
    features = examples.select("toxic", _extract_evidence(lexicon).alias("evidence"))
    matched = features.where("evidence.clause_weight > 0")
    table = matched.select("toxic", *_features(F.col("evidence"))).toArrow()
    toxic, *columns = (column.to_numpy() for column in table.columns)
    return ToxicityModel(lexicon, _calibrate(np.column_stack(columns), toxic))


def _features(evidence: Column) -> list[Column]:
    weight = evidence["clause_weight"] + WEIGHT_FLOOR
    length = evidence["n_words"] + LENGTH_FLOOR
    return [F.lit(1.0), F.log(weight), F.log(length)]


def _score(evidence: Column, model: ToxicityModel) -> Column:
    logit = sum(
        coef * feature for coef, feature in zip(model.calibration, _features(evidence))
    )
    density_score = 1 / (1 + F.exp(-logit))
    top_clause_score = 1 - 1 / (
        1 + F.pow(evidence["top_weight"] / DECISIVE_CLAUSE_WEIGHT, 8)
    )
    score = F.greatest(density_score, top_clause_score)
    return F.when(evidence["clause_weight"] > 0, score).otherwise(0.0)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Fit logistic regression by damped Newton steps, with a weak L2 penalty towards the prior."""
    prior = np.array(PRIOR_CALIBRATION)
    reg_param = 0.1

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return log_loss + reg_param / 2 * ((params - prior) ** 2).sum()

    coefs, step = prior, np.ones(3)
    while np.abs(step).max() > 1e-6:
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (probs - labels) + reg_param * (coefs - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + reg_param * np.eye(
            3
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return tuple(coefs.round(4).tolist())


def _words(text: str) -> list[str]:
    return TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def _entries(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Learn weights for the words and stems associated with toxic documents.

    Candidates are selected by document frequency, then weighted by their distinct contexts. The
    contexts must come from more than one document, so that a single long or duplicated toxic
    document cannot add its vocabulary to the lexicon.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts_by_label = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                counts_by_label[toxic].update(set(_words(text.as_py())))
            for toxic, counts in counts_by_label.items():
                if counts:
                    columns = [
                        list(counts),
                        [toxic] * len(counts),
                        list(counts.values()),
                    ]
                    yield pa.record_batch(columns, names=["word", "toxic", "uses"])

    stems = [
        F.expr(f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)")
        for n in STEM_LENGTHS
    ]
    word_counts = examples.mapInArrow(
        count_words, "word string, toxic boolean, uses bigint"
    )
    totals = word_counts.groupBy("word", "toxic").agg(F.sum("uses").alias("uses"))
    entries = F.explode(F.array_compact(F.array("word", *stems)))
    candidates = _select_toxic_entries(totals.withColumn("entry", entries))

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _ClauseScorer(candidates)
        for batch in batches:
            occurrences = {
                (entry, toxic, context, doc_id)
                for doc_id, toxic, text in zip(*batch.to_pydict().values())
                for entry, context in scorer.contexts(text)
            }
            if occurrences:
                yield pa.record_batch(
                    list(map(list, zip(*occurrences))), names=[*group_keys, "doc_id"]
                )

    group_keys = ["entry", "toxic", "context"]
    schema = "entry string, toxic boolean, context string, doc_id bigint"
    contexts = examples.mapInArrow(extract_contexts, schema).groupBy(*group_keys)
    distinct_contexts = contexts.agg(
        F.expr("1 AS uses"), F.expr("min(if(toxic, doc_id, NULL)) AS witness")
    )
    return _select_toxic_entries(distinct_contexts, "min(witness) < max(witness)")


def _select_toxic_entries(
    entry_counts: DataFrame, condition: str = "true"
) -> dict[str, float]:
    agg_exprs = [
        "sum(if(toxic, uses, 0)) AS hits",
        "sum(uses) AS total",
        f"{condition} AS sound",
    ]
    toxic_entries = (
        entry_counts.groupBy("entry")
        .agg(*map(F.expr, agg_exprs))
        .where(f"sound AND hits >= {MIN_USES} AND hits >= {MIN_PRECISION} * total")
        .selectExpr("entry", f"pow(hits / (total + {COUNT_DISCOUNT}), 4) AS weight")
    )
    return dict(
        toxic_entries.orderBy(F.desc("weight"), "entry").limit(MAX_LEXICON).collect()
    )


def _extract_evidence(lexicon: Mapping[str, float]) -> Column:
    evidence_type = to_arrow_type(StructType.fromDDL(EVIDENCE_FIELDS))

    @F.arrow_udf(EVIDENCE_FIELDS)
    def score_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _ClauseScorer(lexicon)
        for texts in batches:
            yield pa.array(
                [scorer.weigh(text.as_py() or "") for text in texts], evidence_type
            )

    # Mark as nondeterministic so that pushing down a score filter cannot evaluate the UDF twice.
    return score_clauses.asNondeterministic()("text")


class _ClauseScorer:
    """Applies the grammar only to clauses with a trigger word, since no others can match."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._lexicon = lexicon
        self._grammar = build_abuse_grammar()
        self._openings = {entry[: STEM_LENGTHS[0]] for entry in lexicon}
        self._forget()

    def _forget(self) -> None:
        self._tokens = {word: (symbol, 1.0) for word, symbol in WORD_SYMBOLS.items()}
        self._triggers = {
            word for word, symbol in WORD_SYMBOLS.items() if symbol in (INSULT, HARM)
        }
        self._seen = set(self._tokens)

    def _has_trigger(self, words: list[str]) -> bool:
        if len(self._seen) > MAX_CACHED_WORDS:
            self._forget()
        distinct_words = set(words)
        for word in distinct_words - self._seen:
            self._seen.add(word)
            if word[: STEM_LENGTHS[0]] in self._openings:
                if weight := max(
                    self._lexicon.get(entry, 0.0) for entry in _entries(word)
                ):
                    self._tokens[word] = (INSULT, weight)
                    self._triggers.add(word)
        return not self._triggers.isdisjoint(distinct_words)

    def weigh(self, text: str) -> tuple[float, float, str | None, int]:
        """Return the total clause weight, the top clause's weight and text, and the word count."""
        all_words = _words(text)
        total = 0.0
        top_weight = 0.0
        top_clause = None
        for clause in (
            CLAUSE_PATTERN.findall(text) if self._has_trigger(all_words) else ()
        ):
            if not self._triggers.isdisjoint(words := _words(clause)):
                weight = self._grammar.weigh(
                    self._tokens.get(word, (WORD, 1.0)) for word in words
                )
                total += weight
                if weight > top_weight:
                    top_weight, top_clause = weight, clause.strip()
        return total, top_weight, top_clause, len(all_words)

    def contexts(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each lexicon match as the entry and the bigram ending in the matched word."""
        if self._has_trigger(words := _words(text)):
            for previous_word, word in zip(["", *words], words):
                if word in self._triggers:
                    for entry in self._lexicon.keys() & _entries(word):
                        yield entry, f"{previous_word} {word}"
