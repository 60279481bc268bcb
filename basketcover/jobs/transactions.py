"""Job that aggregates an invoice text archive into a table of transactions and their baskets."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.errors import ReconciliationError
from basketcover.runtime import materialize
from basketcover.sinks.tables import write_new
from basketcover.sources.invoice_text import decode_invoices
from basketcover.sources.text import read_lines

logger = logging.getLogger(__name__)


class ArchiveReport(NamedTuple):
    """The stored transactions, with counts of lines read, used and quarantined."""

    transactions: DataFrame
    n_lines: int
    n_used: int
    n_quarantined: int


def write_transactions(
    spark: SparkSession, path: str, folder: str, partitions: int
) -> ArchiveReport:
    """Parse ``path`` and write the ``transactions`` and ``quarantined`` tables to a new ``folder``.

    Parsing is spread over ``partitions`` tasks, even for a single compressed file. Lines without a
    transaction id are quarantined along with invalid lines.
    """
    reason = F.coalesce("reason", F.when(F.isnull("transaction_id"), "transaction"))
    rejected = F.when(F.isnotnull("reason"), F.struct("file_name", "line", "reason"))
    decoded = materialize(
        decode_invoices(read_lines(spark, path, partitions))
        .withColumn("reason", reason)
        .withColumn("rejected", rejected)
        .select("transaction_id", "customer_id", "product_id", "quantity", "rejected")
    )
    baskets = summarize_transactions(decoded.filter(F.isnull("rejected")))
    transactions = write_new(baskets, f"{folder}/transactions")
    quarantined = decoded.filter(F.isnotnull("rejected")).select("rejected.*")
    report = ArchiveReport(
        transactions,
        n_lines=decoded.count(),
        n_used=transactions.agg(F.zeroifnull(F.sum("n_lines"))).first()[0],
        n_quarantined=write_new(quarantined, f"{folder}/quarantined").count(),
    )
    if report.n_lines != report.n_used + report.n_quarantined:
        raise ReconciliationError(
            f"used and quarantined lines do not add up: {report[1:]}"
        )
    logger.info("%s: read %d lines, used %d and quarantined %d", path, *report[1:])
    return report


def summarize_transactions(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice lines into one row per transaction and customer.

    Each row has the line count, the sorted products bought, and the units bought and returned.
    Lines are aggregated by product first, which deduplicates the products in each basket.
    """
    return (
        invoices.groupBy("transaction_id", "customer_id", "product_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(greatest(quantity, 0)) AS bought"),
            F.expr("-sum(least(quantity, 0)) AS returned"),
        )
        .groupBy("transaction_id", "customer_id")
        .agg(
            F.sum("n").alias("n_lines"),
            F.expr(
                "sort_array(collect_list(IF(bought > 0, product_id, NULL))) AS products"
            ),
            F.sum("bought").alias("bought_units"),
            F.sum("returned").alias("returned_units"),
        )
    )
