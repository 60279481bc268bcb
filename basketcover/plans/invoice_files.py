"""Plans that process the raw text lines of an invoice delivery."""

from pyspark.sql import DataFrame, SparkSession

from basketcover.jobs.deliveries import PopularityStore
from basketcover.jobs.loading import load_invoices
from basketcover.jobs.popularity import report_popularity
from basketcover.plans.popularity import WITH_PURCHASES
from basketcover.runtime import scratch_path
from basketcover.sources.invoice_text import rejected_invoices, valid_invoices
from basketcover.sources.tables import read_table

WITH_INVOICE_TEXT = f"""{WITH_PURCHASES},
fields AS (
    SELECT *, string_split(line, ',') AS f, f[2] AS product_id, f[8] AS country,
        try_cast(regexp_extract(f[4], '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS quantity,
        try_cast(regexp_extract(f[7], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS customer_id,
        CASE WHEN len(f) != 8 THEN 'field_count' WHEN product_id = '' THEN 'product'
            WHEN quantity IS NULL THEN 'quantity' WHEN customer_id IS NULL THEN 'customer'
            WHEN country = '' THEN 'country' END AS reason
    FROM invoice_text),
delivered AS (SELECT * FROM fields WHERE reason IS NULL AND quantity > 0)"""


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's top five products by distinct buyers, with line and pair totals."""
    return report_popularity(
        read_table(spark, data_dir, "invoice_text"), top=5
    ).as_table()


TOP_PRODUCTS_JOB_SQL = f"""{WITH_INVOICE_TEXT}
SELECT (row_number() OVER (ORDER BY popularity DESC, product_id))::INTEGER AS popularity_rank, *,
    (SELECT count(*) FROM invoice_text) AS n_lines, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM delivered GROUP BY ALL)
QUALIFY popularity_rank <= 5
"""


def popularity_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery's cross-checked buyer counts for Brevania, ordered by product."""
    lines = read_table(spark, data_dir, "invoice_text")
    return report_popularity(lines, top=0, country="Brevania").as_table()


POPULARITY_LISTING_JOB_SQL = f"""{WITH_INVOICE_TEXT}
SELECT row_number() OVER (ORDER BY product_id) AS list_position, *,
    (SELECT count(*) FROM invoice_text) AS n_lines, (sum(popularity) OVER ())::BIGINT AS n_pairs
FROM (
    SELECT product_id, count(DISTINCT customer_id) AS popularity
    FROM delivered WHERE country = 'Brevania' GROUP BY ALL)
"""


def invoice_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into a typed table and return it, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "invoice_text")
    return load_invoices(lines, scratch_path(spark, "invoices")).loaded.drop(
        "file_name"
    )


INVOICE_TEXT_LOAD_SQL = rf"""{WITH_INVOICE_TEXT}
SELECT line_id, nullif(f[1], '') AS transaction_id, product_id, nullif(f[3], '') AS description,
    quantity,
    try_strptime(
        regexp_extract(f[5], '^ *(\d\d\d\d-\d\d-\d\d \d?\d:\d\d(:\d\d)?) *$', 1),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS invoice_ts,
    try_cast(regexp_extract(f[6], '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS unit_price,
    customer_id, country
FROM fields WHERE reason IS NULL
"""


def invoice_text_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line that would fail a strict read, with its first failed validation check."""
    return rejected_invoices(read_table(spark, data_dir, "invoice_text")).drop("line")


INVOICE_TEXT_REJECTS_SQL = f"""{WITH_INVOICE_TEXT}
SELECT line_id, file_name, len(f)::INTEGER AS n_fields, reason FROM fields WHERE reason IS NOT NULL
"""


def popularity_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store historical pairs and popularity, merge in the delivery and report the changes."""
    store = PopularityStore(spark, scratch_path(spark, "popularity-store"))
    store.merge(read_table(spark, data_dir, "invoice_lines"))
    return store.merge(valid_invoices(read_table(spark, data_dir, "invoice_text")))


POPULARITY_DELIVERY_MERGE_SQL = f"""{WITH_INVOICE_TEXT}
SELECT product_id, count(DISTINCT customer_id) FILTER (known) AS popularity_before,
    count(DISTINCT customer_id) - popularity_before AS new_customers,
    count(DISTINCT customer_id) AS popularity_after
FROM (
    SELECT product_id, customer_id, true AS known FROM purchases
    UNION ALL SELECT product_id, customer_id, false FROM delivered)
GROUP BY product_id
"""
