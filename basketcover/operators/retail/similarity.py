"""Product similarity based on shared customers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.ranking import top_rows
from basketcover.operators.retail.overlaps import TopPartnersSpec, shared_groups


def _jaccard[T: (Column, np.ndarray)](shared: T, size: T, partner_size: T) -> T:
    return shared / (size + partner_size - shared)


def most_similar(pairs: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Return each product's exact top ``count`` partners by Jaccard similarity of their buyers.

    ``pairs`` must contain distinct, materialized product-customer pairs. Partners must share at
    least ``min_shared`` buyers. Ties are broken by lowest id.
    """
    require_at_least(1, count=count)

    def keep_smallest_per_signature(products: DataFrame) -> DataFrame:
        """Keep the products with the fewest buyers per signature.

        Among partners with the same high-degree customers, those with fewer buyers score higher.
        """
        return top_rows(products, ["size", "product_id"], count + 1, ["signature"])

    memberships = pairs.selectExpr("customer_id AS group_id", "product_id")
    overlaps = shared_groups(
        memberships,
        min_shared,
        prune_partners=keep_smallest_per_signature,
        best=TopPartnersSpec(count, _jaccard),
    )
    similarity = _jaccard(F.col("shared"), F.col("size"), F.col("partner_size"))
    scored = overlaps.withColumn("similarity", similarity)
    return top_rows(
        scored, [F.desc("similarity"), "partner_id"], count, ["product_id"]
    ).selectExpr(
        "product_id",
        "rank AS similarity_rank",
        "partner_id AS similar_product_id",
        "shared AS shared_customers",
        "similarity",
    )
