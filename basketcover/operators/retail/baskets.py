"""Market basket analysis: association rules and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least, require_positive
from basketcover.limits import TASK_ROWS
from basketcover.operators.retail.overlaps import shared_groups
from basketcover.operators.skew import GroupSlicer, group_sizes, join_lookup
from basketcover.runtime import (
    materialize,
    materialize_partitioned,
    repartition_by_keys,
    union_all,
)


def basket_contents(invoices: DataFrame) -> DataFrame:
    """Return the distinct products per transaction (``group_id``), including guest purchases.

    The deduplication shuffle also partitions by basket for downstream steps. Only transactions
    too large for one task remain spread across partitions.
    """
    sale_filter = (
        "quantity > 0 AND product_id IS NOT NULL AND transaction_id IS NOT NULL"
    )
    lines = invoices.filter(sale_filter).selectExpr(
        "transaction_id AS group_id", "product_id"
    )
    slicer = GroupSlicer(lines, ["group_id"], TASK_ROWS.of(lines))
    basket_items = (
        repartition_by_keys(slicer.small_groups(lines), ["group_id"])
        .groupBy("group_id")
        .agg(F.collect_set("product_id").alias("products"))
        .selectExpr("group_id", "explode(products) AS product_id")
    )
    return (
        basket_items.union(slicer.large_groups(lines).distinct())
        if slicer.needed
        else basket_items
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("group_id").distinct().count()


def pair_rules(
    invoices: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Return pairwise association rules (antecedent -> consequent) with confidence and lift."""
    basket_items = materialize_partitioned(basket_contents(invoices))

    def prune_by_confidence_bound(products: DataFrame) -> DataFrame:
        return products.filter(F.expr("n_wide / size") >= min_confidence)

    confidence = F.expr("shared / size")
    consequent_support = F.col("partner_size") / _count_baskets(basket_items)
    return (
        shared_groups(
            basket_items, min_baskets, prune_products=prune_by_confidence_bound
        )
        .filter(confidence >= min_confidence)
        .select(
            F.col("product_id").alias("antecedent"),
            F.col("partner_id").alias("consequent"),
            F.col("shared").alias("n_baskets"),
            confidence.alias("confidence"),
            (confidence / consequent_support).alias("lift"),
        )
    )


def frequent_sets(
    invoices: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Mine all itemsets of two or more products that meet both thresholds, using pattern growth.

    Each intermediate row represents ``n`` baskets that contain a frequent prefix followed by the
    suffix ``tail``. Each iteration moves one product from the suffix to the prefix, counts the
    extensions and prunes infrequent ones from the suffixes. Unlike MLlib's FP-growth, this keeps
    no tree in memory. Suffixes contain only frequent products, so their length is bounded by the
    mean basket size divided by ``min_support``.
    """
    require_at_least(1, min_baskets=min_baskets)
    require_positive(min_support=min_support)
    basket_items = materialize_partitioned(basket_contents(invoices))
    total_baskets = _count_baskets(basket_items)
    min_count = max(min_baskets, math.ceil(total_baskets * Fraction(str(min_support))))
    suffixes = _frequent_products_per_basket(basket_items, min_count)
    prefix_cols, itemsets = [], []
    while True:
        item_col = f"product_{len(prefix_cols)}"
        prefix_cols = [*prefix_cols, item_col]
        projected = (
            materialize(suffixes)
            .selectExpr("*", f"posexplode(tail) AS (place, {item_col})")
            .selectExpr(*prefix_cols, "slice(tail, place + 2, size(tail)) AS tail", "n")
        )
        frequent = materialize(
            projected.selectExpr(*prefix_cols, "explode(tail) AS extension", "n")
            .groupBy(*prefix_cols, "extension")
            .agg(F.sum("n").alias("n_baskets"))
            .filter(F.col("n_baskets") >= min_count)
        )
        products = F.sort_array(F.array(*prefix_cols, "extension"))
        itemsets.append(frequent.select(products.alias("products"), "n_baskets"))
        extendable_prefixes = materialize(
            frequent.groupBy(*prefix_cols)
            .agg(F.collect_list("extension").alias("extensions"))
            .filter("size(extensions) > 1")
        )
        if extendable_prefixes.isEmpty():
            break
        suffixes = (
            join_lookup(
                projected.filter("size(tail) > 1"), extendable_prefixes, prefix_cols
            )
            .groupBy(
                *prefix_cols, F.array_intersect("tail", "extensions").alias("tail")
            )
            .agg(F.sum("n").alias("n"))
        )
    return union_all(itemsets).selectExpr(
        "products",
        "size(products) AS n_products",
        "n_baskets",
        f"n_baskets / {total_baskets} AS support",
    )


def _frequent_products_per_basket(basket_items: DataFrame, min_count: int) -> DataFrame:
    """List each basket's frequent products, rarest first, so popular ones get short suffixes."""
    frequent = materialize(
        group_sizes(basket_items, ["product_id"]).filter(F.col("size") >= min_count)
    )
    return (
        repartition_by_keys(
            join_lookup(basket_items, frequent, ["product_id"]), ["group_id"]
        )
        .groupBy("group_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(size, product_id))).product_id AS tail"
            )
        )
        .filter("size(tail) > 1")
        .selectExpr("tail", "1L AS n")
    )
