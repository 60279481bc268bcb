"""Customer and product feature vectors for the clustering operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.functions.vectors import map_axes
from basketcover.operators.retail.purchases import pairs_by_period, purchases
from basketcover.runtime import materialize

MONTHS = 12


def customer_points(invoices: DataFrame) -> DataFrame:
    """Return each buyer's distinct products, transactions and units, each divided by its mean."""
    metrics = {
        "products": "count(DISTINCT product_id)",
        "transactions": "count(DISTINCT transaction_id) + int(bool_or(transaction_id IS NULL))",
        "units": "sum(quantity)",
    }
    totals = materialize(
        purchases(invoices)
        .groupBy(F.col("customer_id").alias("point_id"))
        .agg(*[F.expr(expr).alias(name) for name, expr in metrics.items()])
    )
    means = totals.agg(*[F.avg(name).alias(name) for name in metrics]).first()
    features = F.array(
        *[F.col(name) / F.lit(means[name]).cast("double") for name in metrics]
    )
    return totals.select("point_id", features.alias("features"))


def season_points(invoices: DataFrame, min_buyers: int) -> DataFrame:
    """Return each product's seasonality vector: its share of buyers in each month of the year.

    Products whose monthly buyer counts sum to less than ``min_buyers`` are excluded.
    """
    return (
        pairs_by_period(invoices, "month", F.month("invoice_ts"))
        .groupBy(F.col("product_id").alias("point_id"))
        .agg(
            map_axes("count_if(month = {axis} + 1) / count(*)", MONTHS).alias(
                "features"
            ),
            F.count("*").alias("buyers"),
        )
        .filter(F.col("buyers") >= min_buyers)
        .drop("buyers")
    )
