"""Plans for market basket analysis and for customer and product similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcover.jobs.learning import recommend
from basketcover.operators.centers.objective import label_points
from basketcover.operators.centers.robust import robust_centers
from basketcover.operators.centers.traversal import farthest_first
from basketcover.operators.retail.assortment import select_max_coverage_products
from basketcover.operators.retail.baskets import frequent_sets, pair_rules
from basketcover.operators.retail.profiles import customer_points, season_points
from basketcover.operators.retail.purchases import distinct_pairs
from basketcover.operators.retail.similarity import most_similar
from basketcover.plans.popularity import WITH_PURCHASES
from basketcover.runtime import materialize
from basketcover.sources.tables import read_invoices


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least five baskets and have at least 0.1% support."""
    return frequent_sets(
        read_invoices(spark, data_dir), min_baskets=5, min_support=0.001
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairwise association rules with a minimum of five baskets and 20% confidence."""
    return pair_rules(read_invoices(spark, data_dir), min_baskets=5, min_confidence=0.2)


BASKET_RULES_SQL = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (
        SELECT DISTINCT transaction_id, product_id FROM invoice_lines
        WHERE quantity > 0 AND product_id IS NOT NULL AND transaction_id IS NOT NULL))
SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS n_baskets,
    count(*) / a.n AS confidence,
    confidence / (b.n / (SELECT count(DISTINCT transaction_id) FROM contents)) AS lift
FROM contents AS a JOIN contents AS b USING (transaction_id)
WHERE a.product_id != b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 5 AND 5 * count(*) >= a.n
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five matches by Jaccard similarity of their buyers.

    A match requires at least two shared buyers.
    """
    pairs = materialize(distinct_pairs(read_invoices(spark, data_dir)))
    return most_similar(pairs, count=5, min_shared=2)


SIMILAR_PRODUCTS_SQL = f"""{WITH_PURCHASES},
pairs AS (SELECT DISTINCT product_id, customer_id, popularity FROM purchases NATURAL JOIN buyers)
SELECT product_id, (row_number() OVER best)::INTEGER AS similarity_rank, * EXCLUDE (product_id)
FROM (
    SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS shared_customers,
        count(*) / (a.popularity + b.popularity - count(*)) AS similarity
    FROM pairs AS a JOIN pairs AS b USING (customer_id)
    WHERE a.product_id != b.product_id
    GROUP BY a.product_id, b.product_id, a.popularity, b.popularity HAVING count(*) >= 2)
WINDOW best AS (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id)
QUALIFY similarity_rank <= 5
"""


def assortment_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten products to maximize coverage of distinct customers."""
    return select_max_coverage_products(
        distinct_pairs(read_invoices(spark, data_dir)), size=10
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer, training on purchases before October 2023."""
    return recommend(
        read_invoices(spark, data_dir), cutoff=date(2023, 10, 1), count=5
    ).rows


def customer_segments_with_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest of ten cluster centers and flag ten outliers."""
    customers = customer_points(read_invoices(spark, data_dir))
    z = 10
    segments = label_points(customers, robust_centers(customers, k=10, z=z), z)
    return segments.toDF("customer_id", "center_customer_id", "distance", "is_outlier")


def product_season_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight products with diverse seasonal profiles and report their cluster sizes."""
    profiles = materialize(season_points(read_invoices(spark, data_dir), min_buyers=20))
    return farthest_first(profiles, size=8, tolerance=1e-12).selectExpr(
        "pick_order",
        "point_id AS product_id",
        "features AS profile",
        "weight AS n_products",
    )
