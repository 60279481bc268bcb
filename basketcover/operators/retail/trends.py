"""Popularity over calendar weeks and months.

Window functions here run over one row per period, so the number of periods bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.periods import month_start, week_start
from basketcover.operators.retail.popularity import product_popularity, top_products
from basketcover.operators.retail.purchases import PAIR_KEYS, pairs_by_period
from basketcover.operators.skew import join_lookup
from basketcover.runtime import materialize


def monthly_popularity(invoices: DataFrame) -> DataFrame:
    """Return ``popularity`` for each ``month_start`` and ``product_id`` with a purchase."""
    pairs = pairs_by_period(invoices, "month_start", month_start("invoice_ts"))
    return product_popularity(pairs, ["month_start"])


def top_products_by_month(invoices: DataFrame, count: int) -> DataFrame:
    """Return each month's top products with their overall rank in the previous month.

    The previous rank is computed by counting higher-ranked products, to avoid sorting a full month.
    """
    keys = ["month_start", "product_id"]
    monthly = materialize(monthly_popularity(invoices))
    previous_month = monthly.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "product_id",
        "popularity AS previous",
    )
    monthly_top = materialize(
        top_products(monthly, count, ["month_start"]).join(previous_month, keys, "left")
    )
    competitors = previous_month.selectExpr(
        "month_start", "product_id AS rival_id", "previous AS rival"
    )
    previous_ranks = (
        join_lookup(competitors, monthly_top, ["month_start"])
        .filter("rival > previous OR (rival = previous AND rival_id <= product_id)")
        .groupBy(*keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    return monthly_top.join(previous_ranks, keys, "left").select(
        "month_start", "popularity_rank", "product_id", "popularity", "previous_rank"
    )


def trailing_popularity(invoices: DataFrame, weeks: int) -> DataFrame:
    """Count each product's distinct buyers per week and over the trailing ``weeks``.

    Weeks without a purchase are omitted. A purchase counts until it leaves the window or the
    customer buys again, so each customer is counted once per week without a second deduplication.
    """
    require_at_least(1, weeks=weeks)
    next_purchase = F.lead("bought").over(
        Window.partitionBy(*PAIR_KEYS).orderBy("bought")
    )
    last_counted_week = F.least(
        F.date_add("bought", 7 * (weeks - 1)), F.date_sub(next_purchase, 7)
    )
    return (
        pairs_by_period(invoices, "bought", week_start("invoice_ts"))
        .withColumn("days", F.datediff(last_counted_week, "bought"))
        .withColumn("age", F.expr("explode(sequence(0, days, 7))"))
        .groupBy("product_id", F.date_add("bought", "age").alias("week_start"))
        .agg(
            F.expr("count_if(age = 0) AS week_popularity"),
            F.expr("count(*) AS rolling_popularity"),
        )
        .filter("week_popularity > 0")
    )


def monthly_growth(invoices: DataFrame) -> DataFrame:
    """Count new, repeat and cumulative distinct buyers per product and month."""
    cumulative_window = Window.partitionBy("product_id").orderBy("month_start")
    return (
        pairs_by_period(invoices, "month_start", month_start("invoice_ts"))
        .withColumn(
            "first_month", F.min("month_start").over(Window.partitionBy(*PAIR_KEYS))
        )
        .groupBy("product_id", "month_start")
        .agg(
            F.expr("count_if(month_start = first_month) AS new_customers"),
            F.expr("count_if(month_start > first_month) AS repeat_customers"),
        )
        .withColumn(
            "cumulative_popularity", F.sum("new_customers").over(cumulative_window)
        )
    )
