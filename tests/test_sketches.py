"""Tests comparing sketch estimates with exact counts."""

import pytest
from pyspark.sql import functions as F

from basketcover.operators.retail import sketches
from basketcover.operators.retail.purchases import purchases
from basketcover.sources.tables import read_invoices
from tests.support import (
    assert_rows_equal,
    make_invoice_row,
    create_invoices_df,
    collect_sorted_rows,
)

OUT_OF_TOLERANCE_CONDITION = (
    "abs(popularity_estimate - exact) > greatest(0.05 * exact, 2)"
)


@pytest.fixture
def invoices(spark, data_root):
    return read_invoices(spark, f"{data_root}/sf0.1")


def test_estimated_popularity_is_within_tolerance(invoices):
    agg_exprs = F.expr("count(*) AS n_purchases"), F.expr(
        "count(DISTINCT customer_id) AS exact"
    )
    exact_df = purchases(invoices).groupBy("product_id").agg(*agg_exprs)
    joined_df = sketches.estimate_popularity(invoices).join(
        exact_df, ["product_id", "n_purchases"], "full"
    )
    assert joined_df.filter(f"coalesce({OUT_OF_TOLERANCE_CONDITION}, true)").isEmpty()


def test_quarterly_sketch_rollup_is_within_tolerance(invoices):
    exact_df = (
        purchases(invoices)
        .filter("invoice_ts IS NOT NULL")
        .groupBy(
            "product_id", F.expr("trunc(date(invoice_ts), 'quarter') AS quarter_start")
        )
        .agg(
            F.expr("count(DISTINCT month(invoice_ts)) AS n_months"),
            F.expr("count(DISTINCT customer_id) AS exact"),
        )
    )
    quarterly_df = sketches.quarterly_popularity(
        sketches.build_buyer_sketches(invoices)
    )
    joined_df = quarterly_df.join(
        exact_df, ["product_id", "quarter_start", "n_months"], "full"
    )
    assert joined_df.filter(f"coalesce({OUT_OF_TOLERANCE_CONDITION}, true)").isEmpty()


def test_buyers_are_deduplicated_across_months_and_countries(spark):
    rows = [
        make_invoice_row("A", 1, time="2023-01-02", country="North"),
        make_invoice_row("A", 1, time="2023-03-31", country=None),
        make_invoice_row("A", 2, time=None),
        make_invoice_row("A", 3, -1, time="2023-02-02"),
    ]
    quarterly_df = sketches.quarterly_popularity(
        sketches.build_buyer_sketches(create_invoices_df(spark, rows))
    )
    assert_rows_equal(quarterly_df.drop("quarter_start"), [("A", 2, 1)])


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    product_expr = """CASE WHEN id % 1000 < 300 THEN 'huge' WHEN id % 1000 < 305 THEN 'just enough'
        WHEN id % 1000 < 308 THEN 'too few' ELSE string(id) END"""
    products_df = spark.range(400_000, numPartitions=7).selectExpr(
        f"{product_expr} AS product_id"
    )
    nulls_df = spark.range(50_000).selectExpr("string(NULL)")
    rows = collect_sorted_rows(
        sketches.heavy_hitters(products_df.union(nulls_df), share=0.005, error=0.001)
    )
    assert rows == [
        ("huge", pytest.approx(120_000, abs=400), 400_000),
        ("just enough", pytest.approx(2_000, abs=400), 400_000),
    ]
