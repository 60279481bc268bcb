"""Assortment selection: choose products that reach many customers by greedy maximum coverage."""

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.retail.popularity import product_popularity
from basketcover.runtime import materialize, create_local_df

# Customers are grouped by a bitmask of the shortlisted products they bought: at most 2^16 groups.
SHORTLIST_SIZE = 16


def select_max_coverage_products(pairs: DataFrame, size: int) -> DataFrame:
    """Greedily select up to ``size`` products, each adding the most uncovered customers.

    Each pass over the uncovered customers' pairs selects as many products as are guaranteed to
    match the exact greedy order, usually several, and then removes the customers they cover.
    """
    require_at_least(1, size=size)
    uncovered = materialize(pairs)
    n_customers = uncovered.select("customer_id").distinct().count()
    selected: list[tuple[str, int]] = []
    while sum(gain for _, gain in selected) < n_customers:
        additions = list(
            islice(_select_from_shortlist(uncovered), size - len(selected))
        )
        selected += additions
        if len(selected) == size:
            break
        covered = uncovered.filter(
            F.col("product_id").isin([product for product, _ in additions])
        )
        uncovered = materialize(uncovered.join(covered, "customer_id", "left_anti"))
    totals = accumulate(gain for _, gain in selected)
    return create_local_df(
        pairs.sparkSession,
        [
            (order, product, gain, total, total / n_customers)
            for order, ((product, gain), total) in enumerate(
                zip(selected, totals, strict=True), 1
            )
        ],
        "pick_order int, product_id string, new_customers bigint, "
        "reached_customers bigint, reached_share double",
    )


def _select_from_shortlist(pairs: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield greedy ``(product, gain)`` choices until a non-shortlisted product could be better."""
    popularity = product_popularity(pairs).orderBy(F.desc("popularity"), "product_id")
    ranked = [
        (-row.popularity, row.product_id) for row in popularity.head(SHORTLIST_SIZE + 1)
    ]
    bits = {
        product: 1 << index
        for index, (_, product) in enumerate(ranked[:SHORTLIST_SIZE])
    }
    bit_by_product = F.map_from_arrays(F.lit(list(bits)), F.lit(list(bits.values())))
    mask_counts = (
        pairs.filter(F.col("product_id").isin(list(bits)))
        .groupBy("customer_id")
        .agg(F.bit_or(bit_by_product[F.col("product_id")]).alias("mask"))
        .groupBy("mask")
        .count()
        .toArrow()
    )
    masks, counts = mask_counts["mask"].to_numpy(), mask_counts["count"].to_numpy()
    while len(masks):
        best = min(
            (-int(counts[masks & bit != 0].sum()), product)
            for product, bit in bits.items()
        )
        if len(ranked) > SHORTLIST_SIZE and best > ranked[SHORTLIST_SIZE]:
            return
        yield best[1], -best[0]
        is_uncovered = masks & bits[best[1]] == 0
        masks, counts = masks[is_uncovered], counts[is_uncovered]
