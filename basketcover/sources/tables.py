"""Schemas and readers for the Parquet tables stored as ``<data_dir>/<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcover.functions.vectors import is_valid_point

SCHEMAS = {
    "invoice_lines": (
        "transaction_id string, product_id string, description string, quantity int, "
        "invoice_ts timestamp_ntz, unit_price double, customer_id bigint, country string, "
        "export_date date"
    ),
    "invoice_text": "line_id bigint, file_name string, line string",
    "point_text": "line_id bigint, file_name string, line string",
    "point_files": "file_name string, body string",
    "pickups": "point_id bigint, features array<double>, recorded_at timestamp_ntz",
    "feature_points": "point_id bigint, features array<double>",
    "weighted_points": "point_id bigint, set_id bigint, features array<double>, weight bigint",
    "center_layouts": "center_id bigint, layout_name string, features array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without filtering."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice history, with one row per product in a transaction."""
    return read_table(spark, data_dir, "invoice_lines")


class PointTable(NamedTuple):
    """A table of points. A row is valid if ``features`` holds ``dimension`` finite values."""

    name: str
    dimension: int

    def rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.name)

    def points(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.rows(spark, data_dir).filter(
            is_valid_point("features", self.dimension)
        )

    def layouts(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``center_id``, ``layout_name`` and ``features`` of all valid centers.

        Only centers that match this table's dimension are included.
        """
        centers = read_table(spark, data_dir, "center_layouts")
        return centers.filter(is_valid_point("features", self.dimension))

    def layout(self, spark: SparkSession, data_dir: str, layout_name: str) -> DataFrame:
        """Read ``center_id`` and ``features`` of the centers in the given layout."""
        layouts = self.layouts(spark, data_dir)
        return layouts.filter(F.col("layout_name") == layout_name).drop("layout_name")


PICKUPS = PointTable("pickups", dimension=2)
FEATURE_POINTS = PointTable("feature_points", dimension=8)
WEIGHTED_POINTS = PointTable("weighted_points", dimension=3)
