"""Streaming jobs backfilled from the stored tables. Each job stops and resumes between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketcover.plans.invoice_files import WITH_INVOICE_TEXT
from basketcover.plans.layouts import WITH_FEATURE_POINTS, WITH_PICKUPS
from basketcover.plans.popularity import WITH_PURCHASES
from basketcover.runtime import scratch_path
from basketcover.sources.tables import (
    FEATURE_POINTS,
    PICKUPS,
    read_invoices,
    read_table,
)
from basketcover.streaming.clustering import RecentCenters, RunningCoreset
from basketcover.streaming.monitoring import DailyObjective, HourlyLoads, OutlierAlerts
from basketcover.streaming.replay import (
    split_by_range,
    replay_lines,
    replay_rows,
    split_by_hash,
)
from basketcover.streaming.retail import LivePopularity, NewPairs, WeeklyTopProducts

DELIVERIES = 3
INVOICE_COLUMNS = ["product_id", "customer_id", "quantity", "invoice_ts", "export_date"]


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's popularity and latest purchase time as invoice rows arrive."""
    invoices = read_invoices(spark, data_dir).select(*INVOICE_COLUMNS)
    job_factory = partial(LivePopularity, spark, scratch_path(spark, "live-popularity"))
    return replay_rows(split_by_hash(invoices, "export_date", DELIVERIES), job_factory)


STREAM_POPULARITY_SQL = f"""{WITH_PURCHASES}
SELECT product_id, count(DISTINCT customer_id) AS popularity, max(invoice_ts) AS last_purchase_ts
FROM purchases GROUP BY ALL
"""


def stream_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit deduplicated product-customer pairs for Upper_Velmora as raw invoice files arrive."""
    lines = read_table(spark, data_dir, "invoice_text")
    job_factory = partial(
        NewPairs, spark, scratch_path(spark, "new-pairs"), country="Upper_Velmora"
    )
    return replay_lines(split_by_hash(lines, "line_id", DELIVERIES), job_factory)


STREAM_NEW_PAIRS_SQL = f"""{WITH_INVOICE_TEXT}
SELECT DISTINCT product_id, customer_id FROM delivered WHERE country = 'Upper_Velmora'
"""


def stream_weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 5 products per week, updating the rankings when late exports arrive."""
    invoices = read_invoices(spark, data_dir).select(*INVOICE_COLUMNS)
    job_factory = partial(
        WeeklyTopProducts, spark, scratch_path(spark, "weekly-charts"), count=5
    )
    return replay_rows(split_by_range(invoices, "export_date", DELIVERIES), job_factory)


STREAM_WEEKLY_TOP_PRODUCTS_SQL = f"""{WITH_PURCHASES}
SELECT week_start, (row_number() OVER chart)::INTEGER AS popularity_rank, product_id, popularity
FROM (
    SELECT week_start, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE week_start IS NOT NULL GROUP BY ALL)
WINDOW chart AS (PARTITION BY week_start ORDER BY popularity DESC, product_id)
QUALIFY popularity_rank <= 5
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming feature point farther than 300 from its nearest prototype."""
    prototypes = FEATURE_POINTS.layout(spark, data_dir, "prototypes")
    job_dir = scratch_path(spark, "alerts")
    job_factory = partial(
        OutlierAlerts, prototypes, FEATURE_POINTS.dimension, job_dir, threshold=300
    )
    return replay_rows(
        split_by_hash(FEATURE_POINTS.rows(spark, data_dir), "point_id", DELIVERIES),
        job_factory,
    )


STREAM_OUTLIER_ALERTS_SQL = f"""{WITH_FEATURE_POINTS}
SELECT point_id, center_id, distance FROM assigned
WHERE layout_name = 'prototypes' AND distance > 300
"""


def stream_center_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly load of each current center by pickup event time."""
    centers = PICKUPS.layout(spark, data_dir, "current")
    job_factory = partial(
        HourlyLoads, centers, PICKUPS.dimension, scratch_path(spark, "hourly-loads")
    )
    return replay_rows(
        split_by_range(PICKUPS.rows(spark, data_dir), "point_id", DELIVERIES),
        job_factory,
    )


STREAM_CENTER_LOADS_SQL = f"""{WITH_PICKUPS}
SELECT date_trunc('hour', recorded_at) AS hour_start, center_id, count(*) AS n_points,
    max(distance) AS radius
FROM assigned WHERE layout_name = 'current' AND recorded_at IS NOT NULL GROUP BY ALL
"""


def stream_daily_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's objective and 5 outliers to monitor the fit of the current centers."""
    centers = PICKUPS.layout(spark, data_dir, "current")
    job_dir = scratch_path(spark, "daily-objective")
    job_factory = partial(DailyObjective, centers, PICKUPS.dimension, job_dir, z=5)
    return replay_rows(
        split_by_hash(PICKUPS.rows(spark, data_dir), "point_id", DELIVERIES),
        job_factory,
    )


STREAM_DAILY_OBJECTIVE_SQL = f"""{WITH_PICKUPS}
SELECT recorded_at::DATE AS pickup_date, count(*) AS n_points,
    list(point_id ORDER BY place)[:5] AS outlier_ids, list(distance ORDER BY place)[6] AS objective
FROM assigned WHERE layout_name = 'current' AND recorded_at IS NOT NULL GROUP BY ALL
"""


def stream_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a weighted coreset of at most 200 points over all feature points seen so far."""
    job_dir = scratch_path(spark, "running-coreset")
    job_factory = partial(
        RunningCoreset, spark, FEATURE_POINTS.dimension, job_dir, size=200
    )
    batches = split_by_hash(
        FEATURE_POINTS.rows(spark, data_dir), "point_id", DELIVERIES
    )
    return replay_rows(batches, job_factory).select("point_id", "weight", "reach")


def stream_recent_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain centers over a sliding 7-day window of pickups (k=6, z=10)."""
    job_dir = scratch_path(spark, "recent-centers")
    job_factory = partial(
        RecentCenters, spark, PICKUPS.dimension, job_dir, k=6, z=10, days=7
    )
    batches = split_by_range(PICKUPS.rows(spark, data_dir), "point_id", DELIVERIES)
    return replay_rows(batches, job_factory).drop("center_features")
