"""Persistent product-customer pair and popularity tables that support retracting faulty exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.operators.retail.purchases import PAIR_KEYS, purchases
from basketcover.runtime import materialize
from basketcover.sinks.tables import UpsertTable


class ExportLedger:
    """Tracks each pair's source exports and each product's popularity in tables under ``folder``.

    Each version of the pairs table holds the changed pairs, with ``gain`` 1 for an added pair and
    -1 for a removed one. Version n of ``popularity`` applies the deltas from pairs version n. If an
    update fails between the two writes, the next update detects the version gap and catches up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        pair_schema = "product_id string, customer_id bigint, exports array<date>, gain int, step int"
        self.evidence = UpsertTable(
            spark, f"{folder}/pairs", PAIR_KEYS, pair_schema, alive="size(exports) > 0"
        )
        self.popularity = UpsertTable(
            spark,
            f"{folder}/popularity",
            ["product_id"],
            "product_id string, popularity bigint",
        )

    def pairs(self) -> DataFrame:
        """Return the pairs that appear in at least one active export."""
        return self.evidence.read().select(*PAIR_KEYS)

    def record(self, invoices: DataFrame) -> None:
        """Upsert purchases from any number of exports. Recording an export again is a no-op."""
        pair_exports = purchases(invoices).select(*PAIR_KEYS, "export_date").distinct()
        existing = self.evidence.read().select(
            *PAIR_KEYS, F.col("exports").alias("before")
        )
        self._apply(
            pair_exports.groupBy(*PAIR_KEYS)
            .agg(F.collect_list("export_date").alias("seen"))
            .join(existing, PAIR_KEYS, "left")
            .withColumn("before", F.expr("coalesce(before, array())"))
            .withColumn("exports", F.sort_array(F.array_union("before", "seen")))
        )

    def withdraw(self, start_date: date, end_date: date) -> DataFrame:
        """Retract the exports from ``start_date`` to ``end_date``, inclusive.

        Returns the popularity before and after for each product that had pairs. A pair is removed
        if no other export contains it. Repeating a retraction removes nothing.
        """
        remaining_exports = F.filter(
            "before", lambda day: ~day.between(start_date, end_date)
        )
        existing = self.evidence.read().withColumnRenamed("exports", "before")
        deltas = self._gains(
            self._apply(existing.withColumn("exports", remaining_exports))
        )
        return (
            self.popularity.read()
            .join(deltas, "product_id", "left")
            .selectExpr(
                "product_id",
                "popularity + zeroifnull(lost) AS popularity_before",
                "zeroifnull(lost) AS lost_customers",
                "popularity AS popularity_after",
            )
            .filter("popularity_before > 0")
        )

    def _apply(self, pairs: DataFrame) -> range:
        """Upsert the pairs whose ``exports`` differ from ``before`` and update popularity.

        Returns the versions applied to the popularity table.
        """
        changed = materialize(
            pairs.filter("exports != before").selectExpr(
                *PAIR_KEYS,
                "exports",
                "int(size(exports) > 0) - int(size(before) > 0) AS gain",
            )
        )
        if not changed.isEmpty():
            next_version = self.evidence.next_version()
            self.evidence.write(
                next_version, changed.withColumn("step", F.lit(next_version))
            )
        pending_versions = range(
            self.popularity.next_version(), self.evidence.next_version()
        )
        for version in pending_versions:
            deltas = self._gains([version]).filter("gain != 0")
            updated = deltas.join(
                self.popularity.read(), "product_id", "left"
            ).selectExpr("product_id", "zeroifnull(popularity) + gain AS popularity")
            self.popularity.write(version, updated)
        return pending_versions

    def _gains(self, versions: Sequence[int]) -> DataFrame:
        """Return each product's net popularity change and removed pair count over ``versions``.

        Full snapshots also contain older changes, which the filter on ``step`` excludes.
        """
        changes = self.evidence.read_versions(versions).filter("step = version")
        by_product = changes.groupBy("product_id")
        return by_product.agg(
            F.sum("gain").alias("gain"), F.expr("count_if(gain < 0) AS lost")
        )
