"""Streaming jobs that maintain product-customer pairs, popularity and rankings from invoices.

Previously seen pairs are kept in Spark's state store, so the cost of a batch depends on its own
size rather than on the stream's history.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.periods import week_start
from basketcover.operators.batches import (
    Columns,
    to_column_dict,
    column_ddl,
    map_batches,
)
from basketcover.operators.retail.popularity import product_popularity, top_products
from basketcover.operators.retail.purchases import ALL_COUNTRIES, PAIR_KEYS, purchases
from basketcover.runtime import materialize, session_settings
from basketcover.sinks.tables import LogTable, UpsertTable
from basketcover.sources.invoice_text import rejected_invoices, valid_invoices
from basketcover.streaming.base import StreamingJob

# Settings for runs that stop after their batch. Snapshot the state so the next run need not replay
# a changelog pair by pair, and unload the state stores, since later runs cannot reuse them.
CATCH_UP_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each distinct row.

    A streaming ``dropDuplicates`` shuffles every row, so Arrow batches are deduplicated locally
    first.
    """

    def deduplicate_batch(batch: pa.Table) -> Iterator[Columns]:
        yield to_column_dict(
            batch.group_by(batch.column_names, use_threads=False).aggregate([])
        )

    return map_batches(
        stream, deduplicate_batch, column_ddl(stream, stream.columns)
    ).dropDuplicates()


class LivePopularity(StreamingJob):
    """Track each product's distinct customer count and latest purchase time from invoice rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        schema = "product_id string, popularity bigint, last_purchase_ts timestamp_ntz"
        table = UpsertTable(spark, f"{folder}/popularity", ["product_id"], schema)
        super().__init__(folder, table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchase_stream = purchases(stream)
        return (
            _deduplicate_stream(purchase_stream.select(*PAIR_KEYS))
            .unionByName(
                purchase_stream.select("product_id", "invoice_ts"),
                allowMissingColumns=True,
            )
            .groupBy("product_id")
            .agg(
                F.count("customer_id").alias("popularity"),
                F.max("invoice_ts").alias("last_purchase_ts"),
            )
        )


class NewPairs(StreamingJob):
    """Emit the distinct product-customer pairs for a country from a stream of raw invoice lines.

    Invalid lines are written to ``quarantine`` and do not fail the stream.
    """

    def __init__(self, spark: SparkSession, folder: str, country: str = ALL_COUNTRIES):
        pairs_table = LogTable(
            spark, f"{folder}/pairs", "product_id string, customer_id bigint"
        )
        super().__init__(folder, pairs_table)
        self.country = country
        self.quarantine = LogTable(
            spark,
            f"{folder}/quarantined",
            "file_name string, line string, reason string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        pairs = _deduplicate_stream(
            purchases(valid_invoices(stream), self.country).select(*PAIR_KEYS)
        )
        rejected = rejected_invoices(stream).select("file_name", "line", "reason")
        return pairs.unionByName(rejected, allowMissingColumns=True)

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        batch = materialize(batch)
        self.quarantine.write(
            batch_id, batch.filter(F.isnotnull("reason")).drop(*PAIR_KEYS)
        )
        return batch.filter(F.isnull("reason")).select(*PAIR_KEYS)


class WeeklyTopProducts(StreamingJob):
    """Track each week's ``count`` most popular products from a stream of invoice rows.

    Popularity never decreases, so only the previous top products and the updated products need
    to be ranked.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, count: int):
        require_at_least(1, count=count)
        schema = (
            "week_start date, popularity_rank int, product_id string, popularity bigint"
        )
        keys = ["week_start", "popularity_rank"]
        super().__init__(folder, UpsertTable(spark, f"{folder}/charts", keys, schema))
        self.count = count

    def prepare(self, stream: DataFrame) -> DataFrame:
        dated_purchases = purchases(stream).filter(F.isnotnull("invoice_ts"))
        pairs = _deduplicate_stream(
            dated_purchases.select(
                week_start("invoice_ts").alias("week_start"), *PAIR_KEYS
            )
        )
        return product_popularity(pairs, ["week_start"])

    def catch_up(self, stream: DataFrame) -> None:
        """Process new data with ``CATCH_UP_SETTINGS``; session settings take precedence."""
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, value)
            for name, value in CATCH_UP_SETTINGS.items()
        }
        with session_settings(spark, settings):
            super().catch_up(stream)

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        candidates = (
            batch.unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy("week_start", "product_id")
            .agg(
                F.max("popularity").alias("popularity"),
                F.expr("bool_or(popularity_rank IS NULL) AS changed"),
            )
        )
        return (
            top_products(candidates, self.count, ["week_start"])
            .withColumn(
                "changed", F.bool_or("changed").over(Window.partitionBy("week_start"))
            )
            .filter("changed")
            .drop("changed")
        )
