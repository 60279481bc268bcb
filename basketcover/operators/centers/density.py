"""Density estimation using a Gaussian mixture with a broad, low-weight background component.

In MLlib's mixture, a few outliers inflate a cluster's variance or form their own cluster, and then
score as inliers. Here the background absorbs them, so clusters stay compact and outliers have low
density.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.functions.matrices import as_list_array, as_matrix
from basketcover.functions.vectors import map_axes
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches,
)
from basketcover.operators.centers.assignment import assign_nearest_center
from basketcover.operators.centers.means import seed_means

BACKGROUND_COMPONENT = 0

# Clusters below either threshold are dropped, leaving their points to the background component.
MIN_CLUSTER_POINTS = 5
MIN_CLUSTER_SHARE = 0.001

# Variance floor, as a fraction of the median component's variance.
MIN_VARIANCE_SHARE = 1e-6

# Coordinates above this magnitude are log-scaled so that their squares do not overflow.
MAX_FEATURE_MAGNITUDE = 1e60

# Fitting stops when an iteration improves the mean log density by less than this.
MIN_GAIN = 0.05


class Mixture(NamedTuple):
    """Diagonal-covariance Gaussian components, one per row; the first is the background."""

    weights: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def explain(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's log density and the responsibilities (one row per component)."""
        log_probs = np.stack(
            [
                np.log(weight)
                - np.log(2 * np.pi * variance).sum() / 2
                - ((points - mean) ** 2 / variance).sum(axis=1) / 2
                for weight, mean, variance in zip(*self, strict=True)
            ]
        )
        scaled_probs = np.exp(log_probs - log_probs.max(axis=0))
        return log_probs.max(axis=0) + np.log(
            scaled_probs.sum(axis=0)
        ), scaled_probs / scaled_probs.sum(axis=0)


def fit_mixture(points: DataFrame, n_clusters: int, dimension: int) -> Mixture | None:
    """Fit a mixture by expectation-maximisation from k-means seeds; return None for empty input.

    Each iteration sums moments per batch and component, so only the model itself is collected.
    """
    points = _rescale_extreme_features(points, dimension)
    model = _initial_mixture(points, n_clusters, dimension)
    prev_log_likelihood = -np.inf
    while model is not None:
        model, log_likelihood = _run_em_step(points, model, dimension)
        if not log_likelihood - prev_log_likelihood >= MIN_GAIN:
            break
        prev_log_likelihood = log_likelihood
    return model


def score_by_density(points: DataFrame, model: Mixture | None) -> DataFrame:
    """Replace ``features`` with the most likely ``component`` and the negative log density.

    ``is_unusual`` flags points whose most likely component is the background.
    """

    def score_batch(batch: pa.Table) -> Iterator[Columns]:
        log_density, responsibilities = model.explain(as_matrix(batch["features"]))
        scores = {
            "component": responsibilities.argmax(axis=0),
            "outlier_score": -log_density,
        }
        yield {**to_column_dict(batch), **scores}

    passthrough_columns = column_ddl(points, points.drop("features").columns)
    if model is not None:
        points = _rescale_extreme_features(points, model.means.shape[1])
    scored = map_batches(
        points,
        score_batch,
        [*passthrough_columns, "component int", "outlier_score double"],
    )
    return scored.withColumn("is_unusual", F.col("component") == BACKGROUND_COMPONENT)


def _rescale_extreme_features(points: DataFrame, dimension: int) -> DataFrame:
    value = "get(features, {axis})"
    log_scaled = f"sign({value}) * {MAX_FEATURE_MAGNITUDE} * (1 + ln(abs({value}) / {MAX_FEATURE_MAGNITUDE}))"
    scaled = map_axes(
        f"IF(abs({value}) > {MAX_FEATURE_MAGNITUDE}, {log_scaled}, {value})", dimension
    )
    return points.withColumn("features", scaled)


def _build_mixture(
    sizes: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> Mixture:
    keep_mask = sizes >= max(MIN_CLUSTER_POINTS, MIN_CLUSTER_SHARE * sizes.sum())
    keep_mask[BACKGROUND_COMPONENT] = True
    weights = np.maximum(sizes[keep_mask], 1)
    variance_floor = MIN_VARIANCE_SHARE * max(
        np.median(variances[keep_mask].max(axis=1)), 1 / MAX_FEATURE_MAGNITUDE
    )
    return Mixture(
        weights / weights.sum(),
        means[keep_mask],
        np.maximum(variances[keep_mask], variance_floor),
    )


def _initial_mixture(
    points: DataFrame, n_clusters: int, dimension: int
) -> Mixture | None:
    moments = (
        assign_nearest_center(points, seed_means(points, n_clusters), keep=["features"])
        .rollup("center_id")
        .agg(
            F.count("*").alias("size"),
            map_axes("avg(features[{axis}])", dimension).alias("mean"),
            map_axes("var_pop(features[{axis}])", dimension).alias("variance"),
        )
        .toArrow()
        .sort_by("center_id", null_placement="at_start")
    )
    if not moments.num_rows:
        return None
    sizes = moments["size"].to_numpy().astype(float)
    sizes[BACKGROUND_COMPONENT] *= MIN_CLUSTER_SHARE
    return _build_mixture(
        sizes, as_matrix(moments["mean"]), as_matrix(moments["variance"])
    )


def _run_em_step(
    points: DataFrame, model: Mixture, dimension: int
) -> tuple[Mixture, float]:
    """Run one EM iteration and return the updated model and the mean log density before the update.

    The background component's mean and variance stay fixed.
    """

    def compute_batch_moments(batch: pa.Table) -> Iterator[Columns]:
        coordinates = as_matrix(batch["features"])
        log_density, responsibilities = model.explain(coordinates)
        for component, (responsibility, mean) in enumerate(
            zip(responsibilities, model.means, strict=True)
        ):
            member_indices = np.flatnonzero(responsibility)
            offsets = coordinates[member_indices] - mean
            responsibility = responsibility[member_indices, None]
            yield {
                "component": [component],
                "size": responsibility.sum(axis=0),
                "fit": (responsibility * log_density[member_indices, None]).sum(axis=0),
                "shift": as_list_array(
                    (responsibility * offsets).sum(axis=0, keepdims=True)
                ),
                "spread": as_list_array(
                    (responsibility * offsets**2).sum(axis=0, keepdims=True)
                ),
            }

    columns = [
        "component int, size double, fit double, shift array<double>, spread array<double>"
    ]
    sums = (
        map_batches(points.select("features"), compute_batch_moments, columns)
        .groupBy("component")
        .agg(
            F.sum("size").alias("size"),
            F.sum("fit").alias("fit"),
            map_axes("sum(shift[{axis}])", dimension).alias("shift"),
            map_axes("sum(spread[{axis}])", dimension).alias("spread"),
        )
        .toArrow()
        .sort_by("component")
    )
    sizes = sums["size"].to_numpy()
    divisors = np.maximum(sizes, 1)[:, None]
    first_moment = as_matrix(sums["shift"]) / divisors
    second_moment = as_matrix(sums["spread"]) / divisors
    means = model.means + first_moment
    variances = second_moment - first_moment**2
    means[BACKGROUND_COMPONENT], variances[BACKGROUND_COMPONENT] = (
        model.means[BACKGROUND_COMPONENT],
        model.variances[BACKGROUND_COMPONENT],
    )
    return (
        _build_mixture(sizes, means, variances),
        sums["fit"].to_numpy().sum() / sizes.sum(),
    )
