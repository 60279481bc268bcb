"""Jobs that train models on purchases before a cutoff date and evaluate them on later ones."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError
from basketcover.operators.retail.forecast import forecast_errors, forecast_popularity
from basketcover.operators.retail.purchases import distinct_pairs
from basketcover.operators.retail.recommendations import (
    recommend_popular,
    count_hits,
    recommend_item_based,
)
from basketcover.runtime import materialize

logger = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """A model's predictions, with holdout metrics for the model and a naive baseline."""

    rows: DataFrame
    scores: dict[str, float]


def recommend(
    invoices: DataFrame, cutoff: date, count: int, n_neighbours: int = 10
) -> EvaluationResult:
    """Recommend ``count`` products per customer and compare hits with a popularity baseline."""
    is_training = F.col("invoice_ts") < F.lit(cutoff).cast("timestamp_ntz")
    train_pairs = materialize(distinct_pairs(invoices.filter(is_training)))
    baseline = materialize(recommend_popular(train_pairs, count))
    recommendations = materialize(
        recommend_item_based(train_pairs, baseline, count, n_neighbours)
    )
    test_pairs = distinct_pairs(invoices.filter(~is_training))
    scores = (
        count_hits(test_pairs, offer_hits=recommendations, baseline_hits=baseline)
        .first()
        .asDict()
    )
    logger.info("recommendations from %s on: %s", cutoff, scores)
    return EvaluationResult(recommendations, scores)


def forecast(invoices: DataFrame, month: date) -> EvaluationResult:
    """Forecast buyers per product in ``month`` and compare errors with a prior-month baseline."""
    if month.day != 1:
        raise InvalidArgumentError(
            f"month must be the first day of a month, got {month}"
        )
    predictions = materialize(forecast_popularity(invoices, month))
    scores = forecast_errors(predictions, invoices, month).first().asDict()
    logger.info("forecast for %s: %s", month, scores)
    return EvaluationResult(predictions, scores)
