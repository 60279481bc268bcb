"""Incremental updates of the pair and popularity tables from batches of invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.operators.retail.popularity import product_popularity
from basketcover.operators.retail.purchases import distinct_pairs
from basketcover.operators.skew import group_sizes
from basketcover.sinks.tables import AppendTable, UpsertTable


class PopularityStore:
    """Distinct product-customer pairs and product popularity, stored under ``folder``.

    Version n of ``popularity`` reflects all versions of ``pairs`` up to n. If a merge fails
    between the two writes, the next merge detects the version gap and backfills it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        pair_schema = "product_id string, customer_id bigint"
        self.pairs = AppendTable(
            spark, f"{folder}/pairs", ["customer_id", "product_id"], pair_schema
        )
        self.popularity = UpsertTable(
            spark,
            f"{folder}/popularity",
            ["product_id"],
            "product_id string, popularity bigint",
        )

    def merge(self, invoices: DataFrame) -> DataFrame:
        """Insert new pairs and return each product's popularity before and after the merge."""
        self.pairs.insert_missing(distinct_pairs(invoices))
        pending_versions = range(
            self.popularity.next_version(), self.pairs.next_version()
        )
        for version in pending_versions:
            self._account_for(version)
        increments = group_sizes(
            self.pairs.read_versions(pending_versions), ["product_id"], "gained"
        )
        return (
            self.popularity.read()
            .join(increments, "product_id", "left")
            .selectExpr(
                "product_id",
                "popularity - zeroifnull(gained) AS popularity_before",
                "zeroifnull(gained) AS new_customers",
                "popularity AS popularity_after",
            )
        )

    def _account_for(self, version: int) -> None:
        previous_counts = self.popularity.read().withColumnRenamed(
            "popularity", "before"
        )
        updates = (
            product_popularity(self.pairs.read_versions([version]))
            .join(previous_counts, "product_id", "left")
            .select(
                "product_id", F.expr("popularity + zeroifnull(before) AS popularity")
            )
        )
        self.popularity.write(version, updates)
