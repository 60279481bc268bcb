"""Plans over the invoice history: product-customer pairs, popularity, rankings and returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcover.jobs.exports import ExportLedger
from basketcover.operators.retail import popularity, purchases, returns, sketches
from basketcover.runtime import scratch_path
from basketcover.sinks.tables import write_new
from basketcover.sources.tables import read_invoices

WITH_PURCHASES = """
WITH purchases AS (
    SELECT *, date_trunc('week', invoice_ts)::DATE AS week_start,
        date_trunc('month', invoice_ts)::DATE AS month_start
    FROM invoice_lines WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL),
buyers AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity FROM purchases GROUP BY ALL)"""


def product_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct product-customer pairs with their purchase count and first purchase time."""
    return purchases.pair_history(read_invoices(spark, data_dir))


PRODUCT_CUSTOMER_PAIRS_SQL = f"""{WITH_PURCHASES}
SELECT product_id, customer_id, count(*) AS n_purchases, min(invoice_ts) AS first_purchase_ts
FROM purchases GROUP BY ALL
"""


def popularity_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's popularity computed independently from pairs and from bitmaps."""
    invoices = read_invoices(spark, data_dir)
    from_pairs = popularity.product_popularity(purchases.distinct_pairs(invoices))
    from_bitmaps = popularity.count_buyers(purchases.purchases(invoices))
    return popularity.compare_counts(from_pairs, from_bitmaps)


POPULARITY_CROSSCHECK_SQL = f"""{WITH_PURCHASES}
SELECT *, popularity AS recount, true AS agrees FROM buyers
"""


def popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's popularity per country, plus a global rollup under ``all``."""
    return popularity.popularity_per_country(read_invoices(spark, data_dir))


POPULARITY_BY_COUNTRY_SQL = f"""{WITH_PURCHASES}
SELECT country, product_id, count(DISTINCT customer_id) AS popularity
FROM purchases WHERE country != 'all' GROUP BY ALL
UNION ALL SELECT 'all', * FROM buyers
"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five products and the share of its customers who bought each."""
    return popularity.top_products_by_country(read_invoices(spark, data_dir), count=5)


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""{WITH_PURCHASES}
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id))::INTEGER
        AS popularity_rank,
    product_id, popularity, popularity / customers AS reach
FROM (SELECT country, count(DISTINCT customer_id) AS customers FROM purchases GROUP BY ALL)
JOIN (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases GROUP BY ALL) USING (country)
QUALIFY popularity_rank <= 5
"""


def country_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, returns, invalid rows and distinct product-customer pairs per country."""
    return purchases.country_summary(read_invoices(spark, data_dir))


COUNTRY_PURCHASE_SUMMARY_SQL = """
SELECT country, count(*) AS n_rows, count(*) FILTER (quantity < 0) AS n_returns,
    count(*) FILTER (bought) AS n_purchases, n_rows - n_returns - n_purchases AS n_unusable,
    count(DISTINCT (product_id, customer_id)) FILTER (bought) AS n_pairs,
    count(DISTINCT product_id) FILTER (bought) AS n_products,
    count(DISTINCT customer_id) FILTER (bought) AS n_customers
FROM (
    SELECT *, quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AS bought
    FROM invoice_lines)
GROUP BY country
"""


def popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products at each popularity level, with their cumulative share of all pairs."""
    pairs = purchases.distinct_pairs(read_invoices(spark, data_dir))
    return popularity.popularity_levels(popularity.product_popularity(pairs))


POPULARITY_DISTRIBUTION_SQL = f"""{WITH_PURCHASES}
SELECT DISTINCT popularity, count(*) OVER (PARTITION BY popularity) AS n_products,
    count(*) OVER (ORDER BY popularity DESC) AS products_at_least,
    sum(popularity) OVER (ORDER BY popularity DESC) / sum(popularity) OVER () AS pair_share
FROM buyers
"""


def popularity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent description, popularity, rank, units and revenue."""
    return popularity.product_catalog(read_invoices(spark, data_dir))


POPULARITY_CATALOG_SQL = f"""{WITH_PURCHASES}
SELECT product_id, description, popularity,
    rank() OVER (ORDER BY popularity DESC) AS popularity_rank, units, coalesce(paid, 0) AS revenue
FROM buyers
JOIN (
    SELECT product_id, sum(quantity)::BIGINT AS units,
        sum(quantity * unit_price) FILTER (isfinite(unit_price) AND unit_price > 0) AS paid
    FROM purchases GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) product_id, description FROM purchases
    WHERE description IS NOT NULL GROUP BY product_id, description
    ORDER BY count(*) DESC, description) USING (product_id)
"""


def net_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's buyers, those with returns and those with a positive net quantity."""
    return returns.popularity_after_returns(read_invoices(spark, data_dir))


NET_POPULARITY_SQL = """
SELECT product_id, count(*) AS popularity, count(*) FILTER (lowest < 0) AS n_returners,
    count(*) FILTER (net > 0) AS net_popularity
FROM (
    SELECT product_id, customer_id, min(quantity) AS lowest, sum(quantity) AS net
    FROM invoice_lines WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL HAVING max(quantity) > 0)
GROUP BY ALL
"""


def returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the latest prior purchase, flagging returns that exceed units bought."""
    return returns.match_returns_to_purchases(read_invoices(spark, data_dir))


RETURNS_TO_PURCHASES_SQL = """
SELECT product_id, customer_id, return_ts, returned_units,
    max(invoice_ts) FILTER (quantity > 0) AS last_purchase_ts,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS bought_units,
    sum(quantity) < 0 AS over_returned
FROM (
    SELECT product_id, customer_id, invoice_ts AS return_ts,
        -sum(quantity)::BIGINT AS returned_units
    FROM invoice_lines WHERE quantity < 0 GROUP BY ALL)
JOIN invoice_lines USING (product_id, customer_id)
WHERE invoice_ts <= return_ts
GROUP BY ALL
"""


def approx_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product with a sketch, for data too large to count exactly."""
    return sketches.estimate_popularity(read_invoices(spark, data_dir))


def popularity_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per product, country and month, then roll them up by quarter."""
    buyer_sketches = sketches.build_buyer_sketches(read_invoices(spark, data_dir))
    return sketches.quarterly_popularity(
        write_new(buyer_sketches, scratch_path(spark, "buyers"))
    )


def heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: all products with at least 0.5% of invoice rows, and none below 0.4%."""
    return sketches.heavy_hitters(
        read_invoices(spark, data_dir), share=0.005, error=0.001
    )


def popularity_export_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pairs, roll back one week of exports and report the buyers lost per product."""
    ledger = ExportLedger(spark, scratch_path(spark, "export-ledger"))
    ledger.record(read_invoices(spark, data_dir))
    return ledger.withdraw(date(2023, 11, 27), date(2023, 12, 3))


POPULARITY_EXPORT_ROLLBACK_SQL = f"""{WITH_PURCHASES}
SELECT product_id, count(*) AS popularity_before, count(*) FILTER (lost) AS lost_customers,
    count(*) FILTER (NOT lost) AS popularity_after
FROM (
    SELECT product_id, bool_and(export_date BETWEEN '2023-11-27' AND '2023-12-03') AS lost
    FROM purchases GROUP BY product_id, customer_id)
GROUP BY product_id
"""
