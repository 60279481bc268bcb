"""Popularity estimates from mergeable sketches, which shuffle a few KB per product and task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_positive
from basketcover.functions.periods import month_start, quarter_start
from basketcover.operators.retail.purchases import purchases

# HyperLogLog with 2^13 registers: about 1.1% standard error, and exact at low cardinality.
REGISTER_BITS = 13

# A frequent-items sketch tracking m items has a count error below this factor * total rows / m.
ITEM_SKETCH_ERROR = 3.5

# Partial sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def estimate_popularity(invoices: DataFrame) -> DataFrame:
    """Return each product's exact purchase count and approximate distinct buyer count."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", REGISTER_BITS))
    return (
        purchases(invoices)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_purchases"),
            F.least(estimate, F.count("*")).alias("popularity_estimate"),
        )
    )


def build_buyer_sketches(invoices: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``buyers`` per product, country and month."""
    return (
        purchases(invoices)
        .filter(F.isnotnull("invoice_ts"))
        .groupBy(
            "product_id", "country", month_start("invoice_ts").alias("month_start")
        )
        .agg(F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("buyers"))
    )


def quarterly_popularity(buyer_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product and quarter from ``build_buyer_sketches`` output."""
    quarter = quarter_start("month_start").alias("quarter_start")
    return buyer_sketches.groupBy("product_id", quarter).agg(
        F.expr("bit_count(bit_or(shiftleft(1, month(month_start)))) AS n_months"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("popularity_estimate"),
    )


def heavy_hitters(invoices: DataFrame, share: float, error: float) -> DataFrame:
    """Find the products that account for at least ``share`` of the rows, in a single pass.

    The count error is at most ``error`` times the row count, so no product below ``share - error``
    is reported. Only one sketch per task is shuffled, regardless of the number of products.
    """
    require_positive(error=error, share_above_error=share - error)
    top_k = math.ceil(1 / (share - error))
    max_tracked = max(top_k, math.ceil(ITEM_SKETCH_ERROR / error))
    partial_sketches = (
        invoices.filter(F.isnotnull("product_id"))
        .select(
            "product_id", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant key because approx_top_k_combine fails on empty partitions.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("n").alias("total_rows"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, rows_estimate)"
    )
    return merged.selectExpr(top_k_expr, "total_rows").filter(
        f"rows_estimate / total_rows >= {share}D"
    )
