"""Parser for invoice text: eight comma-separated fields per line, with no header or quoting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.functions.fields import (
    with_pushdown_barrier,
    null_if_empty,
    to_integer,
    to_price,
    parse_timestamp_ntz,
)

# Field names, in the order they appear in a line.
FIELDS = (
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)


def decode_invoices(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding the typed ``FIELDS``, ``n_fields`` and ``reason`` columns.

    ``reason`` names the first failed validation check and is null for a valid line. Only the
    fields that popularity depends on are validated; a malformed timestamp or price becomes null.
    """
    raw_fields = {
        name: F.get("_fields", position) for position, name in enumerate(FIELDS)
    }
    typed_fields = {
        "transaction_id": null_if_empty(raw_fields["transaction_id"]),
        "product_id": null_if_empty(raw_fields["product_id"]),
        "description": null_if_empty(raw_fields["description"]),
        "quantity": to_integer(raw_fields["quantity"], "int"),
        "invoice_ts": parse_timestamp_ntz(raw_fields["invoice_ts"]),
        "unit_price": to_price(raw_fields["unit_price"]),
        "customer_id": to_integer(raw_fields["customer_id"], "bigint"),
        "country": null_if_empty(raw_fields["country"]),
        "n_fields": F.size("_fields"),
    }
    rejection_reason = (
        F.when(F.col("n_fields") != len(FIELDS), "field_count")
        .when(F.isnull("product_id"), "product")
        .when(F.isnull("quantity"), "quantity")
        .when(F.isnull("customer_id"), "customer")
        .when(F.isnull("country"), "country")
    )
    split_df = lines.withColumn("_fields", with_pushdown_barrier(F.split("line", ",")))
    return (
        split_df.withColumns(typed_fields)
        .withColumn("reason", rejection_reason)
        .drop("_fields")
    )


def valid_invoices(lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, preserving any other input columns."""
    return (
        decode_invoices(lines)
        .filter(F.isnull("reason"))
        .drop("line", "n_fields", "reason")
    )


def rejected_invoices(lines: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their ``n_fields`` and rejection ``reason``."""
    return decode_invoices(lines).filter(F.isnotnull("reason")).drop(*FIELDS)
