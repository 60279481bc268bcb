"""Popularity: the number of distinct customers who purchased a product.

Product-customer pairs are deduplicated and then counted. Both steps use map-side aggregation, so
the customers of a very popular product are never shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.ranking import number_rows, top_rows
from basketcover.operators.retail.purchases import ALL_COUNTRIES, PAIR_KEYS, purchases
from basketcover.operators.skew import group_sizes, join_lookup
from basketcover.runtime import materialize


def product_popularity(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``popularity`` per ``group_cols`` and ``product_id``. ``pairs`` must be distinct."""
    return group_sizes(pairs, [*group_cols, "product_id"], "popularity")


def count_buyers(bought: DataFrame) -> DataFrame:
    """Compute popularity using customer bitmaps, as an alternative to counting distinct pairs."""
    return (
        bought.groupBy("product_id", F.shiftright("customer_id", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(customer_id & 63))) AS bits"))
        .groupBy("product_id")
        .agg(F.expr("sum(bit_count(bits)) AS popularity"))
    )


def compare_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two popularity tables, setting ``agrees`` to false where they differ."""
    joined = left.join(
        right.withColumnRenamed("popularity", "recount"), "product_id", "full"
    )
    return joined.withColumn("agrees", F.expr("popularity <=> recount"))


def top_products(
    popularity: DataFrame, count: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` most popular products per group, breaking ties by lowest id."""
    require_at_least(1, count=count)
    ranked = top_rows(
        popularity,
        [F.desc("popularity"), "product_id"],
        count,
        group_cols,
        "popularity_rank",
    )
    return ranked.select(
        *group_cols, "popularity_rank", *popularity.drop(*group_cols).columns
    )


def product_listing(popularity: DataFrame) -> DataFrame:
    """Return all products with a 1-based ``list_position`` assigned in product id order."""
    return number_rows(popularity, ["product_id"], "place").selectExpr(
        "place + 1 AS list_position", "product_id", "popularity"
    )


def popularity_per_country(invoices: DataFrame) -> DataFrame:
    """Return product popularity per country, plus overall popularity under ``"all"``."""
    country_col = F.explode(F.array("country", F.lit(ALL_COUNTRIES))).alias("country")
    pairs = (
        purchases(invoices)
        .select(country_col, *PAIR_KEYS)
        .filter(F.isnotnull("country"))
        .distinct()
    )
    return product_popularity(pairs, ["country"])


def top_products_by_country(invoices: DataFrame, count: int) -> DataFrame:
    """Return each country's top products with ``reach``, the share of its customers buying each."""
    purchase_rows = (
        purchases(invoices).filter(F.isnotnull("country")).select("country", *PAIR_KEYS)
    )
    ranked = top_products(
        product_popularity(purchase_rows.distinct(), ["country"]), count, ["country"]
    )
    customer_counts = purchase_rows.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return ranked.join(customer_counts, "country").selectExpr(
        *ranked.columns, "popularity / customers AS reach"
    )


def popularity_levels(popularity: DataFrame) -> DataFrame:
    """Return a popularity histogram, with the product count and pair share at or above each value.

    The distinct values sum to at most the number of pairs, so the unpartitioned window processes
    at most ``sqrt(2 * pairs)`` rows.
    """
    desc_window = Window.orderBy(F.desc("popularity"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_pairs = F.expr("sum(popularity * n_products)")
    return group_sizes(popularity, ["popularity"], "n_products").withColumns(
        {
            "products_at_least": F.sum("n_products").over(desc_window),
            "pair_share": n_pairs.over(desc_window) / n_pairs.over(full_window),
        }
    )


def product_catalog(invoices: DataFrame) -> DataFrame:
    """Return each sold product's most common description, popularity, rank, units and revenue."""
    purchase_rows = purchases(invoices)
    has_valid_price = "unit_price > 0 AND unit_price < double('infinity')"
    totals = materialize(
        purchase_rows.groupBy("product_id").agg(
            F.expr("count(DISTINCT customer_id) AS popularity"),
            F.expr("sum(quantity) AS units"),
            F.expr(f"sum(IF({has_valid_price}, quantity * unit_price, 0D)) AS revenue"),
        )
    )
    ranks = popularity_levels(totals).selectExpr(
        "popularity", "products_at_least - n_products + 1 AS popularity_rank"
    )
    descriptions = (
        group_sizes(
            purchase_rows.filter(F.isnotnull("description")),
            ["product_id", "description"],
        )
        .groupBy("product_id")
        .agg(F.expr("min_by(description, struct(-size, description)) AS description"))
    )
    return (
        join_lookup(totals, materialize(ranks), ["popularity"])
        .join(descriptions, "product_id", "left")
        .select(
            "product_id",
            "description",
            "popularity",
            "popularity_rank",
            "units",
            "revenue",
        )
    )
