"""Resample a corpus to match target source and domain weights, without per-document domain labels.

Each document has a hard assignment to its source and a soft assignment to each domain, given by a
classifier's posterior. Its sampling *rate* is its expected number of copies in the mix. Rates are
fitted by projected gradient descent to minimise the squared error between the expected and target
token counts of every source and domain.

Documents with the same memberships have the same gradient, so the solver runs on distinct (source,
posterior) profiles. Per-source state also stays in a DataFrame, so the number of sources is
unbounded; each iteration collects just one value per domain to the driver. The data is processed
with DataFrame functions only.
"""

import logging
import math
from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least, require_positive
from basketcover.llm.documents import join_annotations, doc_key, temp_column_name
from basketcover.llm.domains import DomainModel, classify_domains
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize, create_local_df

logger = logging.getLogger(__name__)

POSTERIOR_DECIMALS = 3
# Convergence threshold for the token-weighted RMS rate update, relative to the initial rate.
TOLERANCE = 5e-4
# Linear combinations of domains with a relative within-source variance below this threshold cannot
# be adjusted by reweighting and are ignored.
MIN_VARIANCE = 1e-4


class MixConfig(NamedTuple):
    """Target composition and size of the mix.

    ``sources`` and ``domains`` each accept a mapping of names to unnormalised weights (missing
    names default to 0), or an exponent applied to the current shares (1 preserves them, 0 makes
    them uniform). ``token_share`` is the size of the mix relative to the corpus, and ``max_rate``
    caps each document's sampling rate.
    """

    sources: Mapping[str, float] | float = 1.0
    domains: Mapping[str, float] | float = 1.0
    token_share: float = 1.0
    max_rate: float = math.inf


class Mix(NamedTuple):
    """Fitted sampling rates and token totals per source and domain.

    ``totals`` has ``kind``, ``name`` and the ``present``, ``target`` and ``expected`` token counts.
    """

    rates: DataFrame
    totals: DataFrame


def fit_mix(docs: DataFrame, model: DomainModel, config: MixConfig) -> Mix:
    """Fit sampling rates for ``docs`` that best match the targets in ``config``.

    Token counts are word counts over the full text. Infeasible targets are approximated, and
    ``totals`` shows the remaining error.
    """
    require_positive(token_share=config.token_share, max_rate=config.max_rate)
    keyed = docs.select(_mix_key().alias("key"), "text").select("key.*", "text")
    key_cols = keyed.columns[:-1]
    rounded = F.transform("posterior", lambda prob: F.round(prob, POSTERIOR_DECIMALS))
    classified = materialize(
        classify_domains(keyed, model, key_cols).withColumn("posterior", rounded)
    )

    # Wrap the source in a struct to make the join key null-safe.
    classified = classified.withColumn("origin", F.struct("source"))
    token_count = F.sum("n_tokens").alias("tokens")
    profiles = materialize(classified.groupBy("origin", "posterior").agg(token_count))
    problem = _LeastSquaresProblem(profiles, model.domains, config)
    rates = problem.descend()

    with_rates = join_lookup(classified, rates.drop("tokens"), ["origin", "posterior"])
    uniform_hash = F.pmod(F.xxhash64(*key_cols), F.lit(1 << 52)) / (1 << 52)
    annotations = with_rates.select(
        F.struct(*key_cols).alias("key"),
        "listings",
        F.expr("n_tokens div listings AS n_tokens"),
        F.map_from_arrays(
            F.lit(model.domains).cast("array<string>"), "posterior"
        ).alias("domains"),
        "rate",
        F.floor(F.col("rate") + uniform_hash).alias("copies"),
    )
    return Mix(materialize(annotations), problem.totals(rates))


def add_sampling_rates(docs: DataFrame, mix: Mix) -> DataFrame:
    """Add ``n_tokens``, ``domains``, ``rate`` and ``copies`` to the ``docs`` used to fit ``mix``.

    ``copies`` is the rate stochastically rounded using a document hash, so its expected value is
    the rate. Null and empty texts have zero tokens and use the prior as their posterior. Null
    sources are treated as one source. Duplicate rows are all counted and get identical results,
    and ``doc_id`` may be null. Other columns are preserved unless an output column overwrites
    them. Empty input returns an empty result.
    """
    return join_annotations(docs, mix.rates, key=_mix_key())


def sample_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Emit each row of the fitted ``docs`` unchanged, ``copies`` times (see ``add_sampling_rates``)."""
    copies_col = temp_column_name()
    sampled = mix.rates.filter("copies > 0").selectExpr(
        "key", "listings", f"copies AS {copies_col}"
    )
    copy_index = F.explode(F.sequence(F.lit(1), copies_col))
    return (
        join_annotations(docs, sampled, "inner", _mix_key())
        .withColumn(copies_col, copy_index)
        .drop(copies_col)
    )


def _mix_key() -> Column:
    return doc_key().withField("source", F.col("source").cast("string"))


def _domain_shares(
    config: MixConfig, domains: list[str], token_counts: np.ndarray
) -> np.ndarray:
    if isinstance(config.domains, Mapping):
        weights = np.array([config.domains.get(name, 0.0) for name in domains], float)
        require_at_least(0, weights=weights.min(initial=0))
    else:
        weights = np.where(
            token_counts > 0, token_counts.clip(1e-9) ** config.domains, 0.0
        )
    return weights / (weights.sum() or 1.0)


def _add_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``weight`` column, plus rows for sources that appear only in ``config``."""
    if not isinstance(config.sources, Mapping):
        weight = F.when(F.col("present") > 0, F.pow("present", float(config.sources)))
        return sources.withColumn("weight", weight.otherwise(0.0))
    require_at_least(0, weights=min(config.sources.values(), default=0))
    weights = [
        ({"source": name}, float(weight)) for name, weight in config.sources.items()
    ]
    schema = "origin struct<source: string>, weight double"
    weights_df = create_local_df(sources.sparkSession, weights, schema)
    return sources.join(weights_df, "origin", "full").fillna(0, ["present", "weight"])


class _LeastSquaresProblem:
    """Least-squares problem over profiles with ``origin``, ``posterior`` and ``tokens`` columns.

    Residuals are weighted by the inverse Gram matrix of the memberships. This makes a step size of
    1 stable, and a single step exact as long as no rate hits a bound. Sources are disjoint, so they
    can be eliminated from the matrix, leaving two kinds of residual. The source residual
    (``excess``) is a source's mean rate minus its target rate. The domain residual depends on
    ``tilt``, the shift in domain token counts caused by unequal rates within sources, computed from
    each profile's ``offset`` from the mean posterior of its source.
    """

    def __init__(self, profiles: DataFrame, domains: list[str], config: MixConfig):
        self._domains, self._recipe = domains, config
        mean_posterior = self._per_domain(
            "sum(tokens * posterior[{n}]) / greatest(sum(tokens), 1)"
        )
        sources = profiles.groupBy("origin").agg(
            F.count("*").alias("size"),
            F.sum("tokens").alias("present"),
            mean_posterior.alias("usual"),
        )
        sources = materialize(_add_source_weights(sources, config))
        self._tokens, total_weight, nonempty_weight, self._present, implied_weights = (
            sources.agg(
                F.expr("zeroifnull(sum(present))"),
                F.expr("zeroifnull(sum(weight))"),
                F.expr("zeroifnull(sum(weight) FILTER (WHERE present > 0))"),
                self._per_domain("sum(present * usual[{n}])"),
                self._per_domain("sum(weight * usual[{n}])"),
            ).first()
        )

        token_budget = config.token_share * self._tokens
        shares = _domain_shares(config, domains, np.array(self._present))
        tokens_per_weight = token_budget / (total_weight or 1.0)
        self._sources = sources.withColumn(
            "target", F.col("weight") * tokens_per_weight
        )
        self._targets = token_budget * shares
        self._wanted_tilt = tokens_per_weight * (
            nonempty_weight * shares - np.array(implied_weights)
        )

        centred = self._with_source(profiles, self._sources).selectExpr(
            *profiles.columns,
            "zip_with(posterior, usual, (own, mean) -> own - mean) AS offset",
            "target / greatest(present, 1) AS goal",
        )
        self._profiles = materialize(centred)

    def _per_domain(self, agg_template: str) -> Column:
        exprs = (F.expr(agg_template.format(n=i)) for i in range(len(self._domains)))
        return F.array(*map(F.zeroifnull, exprs)).cast("array<double>")

    def _with_source(self, profiles: DataFrame, source_stats: DataFrame) -> DataFrame:
        return join_lookup(profiles, source_stats, ["origin"], sizes=self._sources)

    def _tilt_metric(self) -> np.ndarray:
        """Return the pseudo-inverse of the posteriors' within-source scatter matrix."""
        scatter = np.zeros((len(self._domains),) * 2)
        exploded = self._profiles.selectExpr("*", "posexplode(offset) AS (domain, own)")
        products = self._per_domain("sum(tokens * own * offset[{n}])")
        for domain, row in exploded.groupBy("domain").agg(products).collect():
            scatter[domain] = row
        scale = 1 / np.sqrt(np.maximum(self._present, 1))
        eigenvalues, eigenvectors = np.linalg.eigh(scatter * np.outer(scale, scale))
        above_cutoff = eigenvalues > MIN_VARIANCE
        eigenvectors = eigenvectors[:, above_cutoff] * scale[:, None]
        return eigenvectors / eigenvalues[above_cutoff] @ eigenvectors.T

    def descend(self) -> DataFrame:
        """Run projected gradient descent and return the profiles with their fitted ``rate``.

        Gradients are evaluated at the momentum look-ahead point ``ahead`` (FISTA; Beck and
        Teboulle 2009).
        """
        preconditioner = self._tilt_metric()
        max_rate = float(self._recipe.max_rate)
        initial_rate = min(float(self._recipe.token_share), max_rate)
        initial_cols = {
            "rate": F.lit(initial_rate),
            "ahead": F.lit(initial_rate),
            "step": F.lit(initial_rate),
        }
        state = self._profiles.withColumns(initial_cols)
        for iteration in count():
            residuals = materialize(
                state.groupBy("origin").agg(
                    F.expr(
                        "sum(tokens * (ahead - goal)) / greatest(sum(tokens), 1) AS excess"
                    ),
                    F.expr("sum(tokens * step * step) AS movement"),
                    self._per_domain("sum(tokens * ahead * offset[{n}])").alias("tilt"),
                )
            )
            global_aggs = F.expr("zeroifnull(sum(movement))"), self._per_domain(
                "sum(tilt[{n}])"
            )
            squared_step_norm, domain_shift = residuals.agg(*global_aggs).first()
            if squared_step_norm <= self._tokens * (TOLERANCE * initial_rate) ** 2:
                logger.info("the rates settled after %d steps", iteration)
                return state.select("origin", "posterior", "tokens", "rate")
            coefficients = (
                preconditioner @ (np.array(domain_shift) - self._wanted_tilt)
            ).tolist()
            gradient_terms = (
                coef * F.col("offset")[i] for i, coef in enumerate(coefficients)
            )
            unclipped_rate = F.col("ahead") - sum(gradient_terms, F.col("excess"))
            rate = F.least(F.greatest(unclipped_rate, F.lit(0.0)), F.lit(max_rate))
            lookahead = rate + iteration / (iteration + 3) * (rate - F.col("rate"))
            updates = {"rate": rate, "ahead": lookahead, "step": rate - F.col("ahead")}
            state = self._with_source(state, residuals.select("origin", "excess"))
            state = materialize(state.withColumns(updates).drop("excess"))

    def totals(self, rates: DataFrame) -> DataFrame:
        """Return current, target and expected token counts per source and domain for ``rates``."""
        expected_by_source = rates.groupBy("origin").agg(
            F.expr("sum(tokens * rate) AS expected")
        )
        source_totals = self._sources.join(
            expected_by_source, "origin", "left"
        ).selectExpr(
            "'source'",
            "origin.source",
            "double(present)",
            "target",
            "zeroifnull(expected)",
        )
        expected_by_domain = rates.agg(
            self._per_domain("sum(tokens * rate * posterior[{n}])")
        ).first()[0]
        rows = zip(
            self._domains, self._present, self._targets.tolist(), expected_by_domain
        )
        schema = (
            "kind string, name string, present double, target double, expected double"
        )
        domain_totals = create_local_df(
            rates.sparkSession, [("domain", *row) for row in rows], schema
        )
        return domain_totals.union(source_totals)
