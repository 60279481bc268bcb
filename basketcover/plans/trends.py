"""Weekly and monthly product popularity trends and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcover.jobs.learning import forecast
from basketcover.operators.retail import trends
from basketcover.plans.popularity import WITH_PURCHASES
from basketcover.sources.tables import read_invoices


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 most popular products per month, with their rank in the previous month."""
    return trends.top_products_by_month(read_invoices(spark, data_dir), count=5)


MONTHLY_TOP_PRODUCTS_SQL = f"""{WITH_PURCHASES},
ranked AS (
    SELECT month_start, product_id, count(DISTINCT customer_id) AS popularity,
        row_number() OVER (PARTITION BY month_start ORDER BY popularity DESC, product_id) AS place
    FROM purchases WHERE month_start IS NOT NULL GROUP BY month_start, product_id)
SELECT now.month_start, now.place::INTEGER AS popularity_rank, now.product_id, now.popularity,
    earlier.place AS previous_rank
FROM ranked AS now LEFT JOIN ranked AS earlier
    ON earlier.product_id = now.product_id
    AND earlier.month_start = now.month_start - INTERVAL 1 MONTH
WHERE now.place <= 5
"""


def rolling_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's distinct customers per week and over the trailing 4 weeks."""
    return trends.trailing_popularity(read_invoices(spark, data_dir), weeks=4)


ROLLING_POPULARITY_SQL = f"""{WITH_PURCHASES}
SELECT product_id, weeks.week_start, week_popularity,
    count(DISTINCT customer_id) AS rolling_popularity
FROM (
    SELECT product_id, week_start, count(DISTINCT customer_id) AS week_popularity
    FROM purchases GROUP BY ALL) AS weeks
JOIN purchases USING (product_id)
WHERE purchases.week_start BETWEEN weeks.week_start - 21 AND weeks.week_start
GROUP BY ALL
"""


def popularity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, repeat and cumulative distinct customers per product and month."""
    return trends.monthly_growth(read_invoices(spark, data_dir))


POPULARITY_GROWTH_SQL = f"""{WITH_PURCHASES}
SELECT *, (sum(new_customers) OVER (PARTITION BY product_id ORDER BY month_start))::BIGINT
    AS cumulative_popularity
FROM (
    SELECT product_id, month_start,
        count(DISTINCT customer_id) FILTER (month_start = since) AS new_customers,
        count(DISTINCT customer_id) FILTER (month_start > since) AS repeat_customers
    FROM (SELECT *, min(month_start) OVER (PARTITION BY product_id, customer_id) AS since
        FROM purchases WHERE month_start IS NOT NULL)
    GROUP BY ALL)
"""


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's customer count for September 2023 from the preceding months."""
    return forecast(read_invoices(spark, data_dir), month=date(2023, 9, 1)).rows
