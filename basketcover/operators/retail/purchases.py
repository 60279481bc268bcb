"""Purchase filters and the product-customer pairs used to compute popularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_COUNTRIES = "all"
PAIR_KEYS = ["product_id", "customer_id"]


def is_purchase(country: str = ALL_COUNTRIES) -> Column:
    """Match rows with positive quantity and non-null product and customer in ``country`` if set."""
    is_valid = F.expr(
        "quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL"
    )
    return (
        is_valid
        if country == ALL_COUNTRIES
        else is_valid & (F.col("country") == country)
    )


def purchases(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Filter invoice rows to purchases. The predicate is pushed down to the scan."""
    return invoices.filter(is_purchase(country))


def distinct_pairs(invoices: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Return distinct product-customer pairs. Product returns do not cancel purchases."""
    return purchases(invoices, country).select(*PAIR_KEYS).distinct()


def pairs_by_period(invoices: DataFrame, output_col: str, period: Column) -> DataFrame:
    """Return distinct pairs per calendar ``period``, excluding purchases with a null timestamp."""
    timestamped = purchases(invoices).filter(F.isnotnull("invoice_ts"))
    return timestamped.select(*PAIR_KEYS, period.alias(output_col)).distinct()


def pair_history(invoices: DataFrame) -> DataFrame:
    """Return the purchase count and first purchase timestamp of each product-customer pair."""
    return (
        purchases(invoices)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("n_purchases"),
            F.min("invoice_ts").alias("first_purchase_ts"),
        )
    )


def country_summary(invoices: DataFrame) -> DataFrame:
    """Count purchases, filtered-out rows and distinct pairs, products and customers per country."""
    pair_cols = [F.when(is_purchase(), F.col(name)).alias(name) for name in PAIR_KEYS]
    pair_counts = invoices.groupBy("country", *pair_cols).agg(
        F.count("*").alias("n"), F.count_if(F.col("quantity") < 0).alias("returns")
    )
    return pair_counts.groupBy("country").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(returns) AS n_returns"),
        F.expr("sum(IF(product_id IS NULL, 0, n)) AS n_purchases"),
        F.expr("sum(IF(product_id IS NULL, n - returns, 0)) AS n_unusable"),
        F.expr("count(product_id) AS n_pairs"),
        F.expr("count(DISTINCT product_id) AS n_products"),
        F.expr("count(DISTINCT customer_id) AS n_customers"),
    )
