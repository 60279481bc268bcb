"""Forecast next month's popularity using the best backtested rule for each popularity band.

Low-volume products have noisy counts that need more smoothing, while best sellers follow seasonal
trends. Products are therefore bucketed into popularity bands, every rule is backtested on the last
few months using only earlier data, and each band uses the rule with the lowest absolute error.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.operators.retail.trends import monthly_popularity
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize, create_local_df, union_all

MONTHS_BACKTESTED = 3

# Ratio of mean popularity between consecutive bands.
BAND_FACTOR = 4

# Weights are fixed-point integers so that sums do not depend on the order of addition.
FIXED_POINT_SCALE = 10**9


class ForecastRule(NamedTuple):
    """An exponentially weighted mean with a monthly ``decay`` factor, plus a momentum term."""

    decay: float
    momentum: float

    def weights(self, n_months: int) -> list[float]:
        """Return one weight per month, most recent first. The weights sum to 1."""
        raw_weights = [self.decay**age for age in range(n_months)]
        weights = [weight / sum(raw_weights) for weight in raw_weights]
        if n_months > 2:
            weights[0] += self.momentum
            weights[2] -= self.momentum
        return weights


# The first rule is the naive forecast (repeat last month), used for bands with no backtest data.
FORECAST_RULES = [
    ForecastRule(decay, momentum)
    for momentum in (0, 0.2, 0.4)
    for decay in (0, 0.4, 0.7, 0.9)
]


def forecast_popularity(invoices: DataFrame, month: date) -> DataFrame:
    """Return ``last_popularity`` and the ``forecast`` for ``month``, using earlier purchases."""
    training = invoices.filter(F.col("invoice_ts") < F.lit(month).cast("timestamp_ntz"))
    age = F.months_between(F.lit(month), "month_start").cast("int").alias("age")
    history = materialize(
        monthly_popularity(training).select("product_id", age, "popularity")
    )
    observed_ages = sorted(
        row.age for row in history.select("age").distinct().collect()
    ) or [1]
    candidates = _apply_rules(history, month, 0, observed_ages)
    return (
        join_lookup(
            candidates,
            _select_best_rules(history, month, observed_ages),
            ["band"],
            "left",
        )
        .withColumn("forecast", F.expr("double(forecasts[zeroifnull(rule)])"))
        .select("product_id", "last_popularity", "forecast")
    )


def forecast_errors(forecast: DataFrame, invoices: DataFrame, month: date) -> DataFrame:
    """Return the mean absolute error in ``month`` of the forecast and the last-month baseline."""
    actual = monthly_popularity(invoices).filter(F.col("month_start") == month)
    return forecast.join(actual, "product_id", "left").selectExpr(
        "count(*) AS n_products",
        "avg(abs(forecast - zeroifnull(popularity))) AS forecast_error",
        "avg(abs(last_popularity - zeroifnull(popularity))) AS repeat_error",
    )


def _days_in_month(month: date, age: int) -> int:
    year, month_index = divmod(12 * month.year + month.month - 1 - age, 12)
    return monthrange(year, month_index + 1)[1]


def _apply_rules(
    history: DataFrame, month: date, target_age: int, training_ages: Sequence[int]
) -> DataFrame:
    """Return each product's ``band``, per-rule ``forecasts`` and ``actual`` for ``target_age``.

    Ages are measured in months before ``month``. Training months are scaled to the length of the
    target month. Each mean is then converted to an approximate Poisson median,
    ``floor(mean + 1/3)``, because the median minimizes absolute error.
    """
    rules = [ForecastRule(1, 0), *FORECAST_RULES]
    age_weights = zip(
        training_ages,
        *(rule.weights(len(training_ages)) for rule in rules),
        strict=True,
    )
    scaled_days = _days_in_month(month, target_age) * FIXED_POINT_SCALE
    factors = [
        (
            age,
            [
                round(weight * scaled_days / _days_in_month(month, age))
                for weight in weights
            ],
        )
        for age, *weights in age_weights
    ]
    factors_df = create_local_df(
        history.sparkSession, factors, "age int, factors array<bigint>"
    )
    level, *means = (
        f"greatest(sum(popularity * factors[{i}]) / {FIXED_POINT_SCALE}, 0)"
        for i in range(len(rules))
    )
    agg_exprs = [
        f"floor(log({BAND_FACTOR}, 1 + {level})) AS band",
        f"array({', '.join(f'floor({mean} + 1 / 3)' for mean in means)}) AS forecasts",
        f"sum(IF(age = {target_age}, popularity, 0)) AS actual",
        f"sum(IF(age = {target_age + 1}, popularity, 0)) AS last_popularity",
    ]
    weighted_history = history.join(F.broadcast(factors_df), "age", "left")
    return weighted_history.groupBy("product_id").agg(*map(F.expr, agg_exprs))


def _select_best_rules(
    history: DataFrame, month: date, observed_ages: list[int]
) -> DataFrame:
    backtests = union_all(
        _apply_rules(history, month, age, observed_ages[index + 1 :]).selectExpr(
            "band", "posexplode(forecasts) AS (rule, forecast)", "actual"
        )
        for index, age in enumerate(observed_ages[:MONTHS_BACKTESTED])
    )
    return materialize(
        backtests.groupBy("band", "rule")
        .agg(F.expr("sum(abs(forecast - actual)) AS error"))
        .groupBy("band")
        .agg(F.expr("min(struct(error, rule)).rule AS rule"))
    )
