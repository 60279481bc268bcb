"""Jobs that load raw lines into a typed table and quarantine the invalid ones.

Lines are keyed by ``file_name`` and ``line_id``, so loading a file is idempotent. The input is
scanned and parsed once, and existing rows are read only for the files being loaded.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import ReconciliationError
from basketcover.runtime import materialize
from basketcover.sinks.tables import IndexedTable
from basketcover.sources.invoice_text import decode_invoices
from basketcover.sources.point_text import decode_points, numbered_points

logger = logging.getLogger(__name__)

LINE_KEY = ["file_name", "line_id"]


class LoadResult(NamedTuple):
    """The loaded and quarantine tables after a load, and the number of rows inserted into each."""

    loaded: DataFrame
    quarantined: DataFrame
    n_loaded: int
    n_quarantined: int


def load_invoices(lines: DataFrame, folder: str) -> LoadResult:
    """Parse numbered invoice lines into eight typed fields and store them under ``folder``."""
    rejected_text = F.when(F.isnotnull("reason"), F.col("line"))
    decoded = materialize(
        decode_invoices(lines).withColumn("line", rejected_text).drop("n_fields")
    )
    return _load(
        decoded, decoded.filter(F.isnull("reason")).drop("line", "reason"), folder
    )


def load_points(lines: DataFrame, folder: str) -> LoadResult:
    """Store numbered point lines under ``folder`` as numbered vectors of weight 1."""
    decoded = decode_points(lines)
    return _load(decoded, numbered_points(decoded), folder)


def _load(decoded: DataFrame, valid: DataFrame, folder: str) -> LoadResult:
    loaded = IndexedTable(decoded.sparkSession, f"{folder}/loaded", LINE_KEY)
    quarantined = IndexedTable(decoded.sparkSession, f"{folder}/quarantined", LINE_KEY)
    invalid = decoded.filter(F.isnotnull("reason")).select(*LINE_KEY, "line", "reason")
    n_loaded = loaded.insert_missing(valid)
    n_quarantined = quarantined.insert_missing(invalid)
    _reconcile_line_counts(decoded, loaded.sizes().union(quarantined.sizes()))
    logger.info(
        "%s: loaded %d lines and quarantined %d", folder, n_loaded, n_quarantined
    )
    return LoadResult(loaded.read(), quarantined.read(), n_loaded, n_quarantined)


def _reconcile_line_counts(lines: DataFrame, stored_counts: DataFrame) -> None:
    mismatch = (
        lines.selectExpr("file_name", "1L AS given", "0L AS size")
        .union(stored_counts.selectExpr("file_name", "0L", "size"))
        .groupBy("file_name")
        .agg(F.sum("given").alias("n_lines"), F.sum("size").alias("n_stored"))
        .filter("n_lines NOT IN (0, n_stored)")
        .first()
    )
    if mismatch is not None:
        raise ReconciliationError(
            f"loaded and quarantined lines do not add up: {mismatch}"
        )
