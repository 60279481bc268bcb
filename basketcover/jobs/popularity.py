"""Job that reports popularity from raw invoice lines, for the top N products or all of them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import (
    InvalidArgumentError,
    ReconciliationError,
    require_at_least,
)
from basketcover.operators.retail.popularity import (
    compare_counts,
    count_buyers,
    product_listing,
    top_products,
)
from basketcover.operators.retail.purchases import (
    ALL_COUNTRIES,
    PAIR_KEYS,
    is_purchase,
    purchases,
)
from basketcover.runtime import (
    SHUFFLE_SETTING,
    materialize,
    session_settings,
    get_shuffle_partitions,
)
from basketcover.sources.invoice_text import decode_invoices, valid_invoices
from basketcover.sources.text import require_valid


class PopularityReport(NamedTuple):
    """Product popularity, with counts of input lines, invalid lines and distinct pairs."""

    n_lines: int
    n_invalid: int
    n_pairs: int
    products: DataFrame

    def as_table(self) -> DataFrame:
        """Return the products with the line and pair counts as constant columns."""
        count_exprs = [f"{self.n_lines}L AS n_lines", f"{self.n_pairs}L AS n_pairs"]
        return self.products.selectExpr("*", *count_exprs)


def report_popularity(
    lines: DataFrame,
    top: int,
    country: str = ALL_COUNTRIES,
    partitions: int | None = None,
    strict: bool = False,
) -> PopularityReport:
    """Report a country's ``top`` products, or all its products ordered by id if ``top`` is 0.

    The full listing is reconciled against an independent count. ``partitions`` sets the number of
    shuffle partitions. Invalid lines are skipped, or fail the job if ``strict`` is set.
    """
    spark = lines.sparkSession
    shuffle_partitions = (
        get_shuffle_partitions(spark) if partitions is None else partitions
    )
    require_at_least(1, partitions=shuffle_partitions)
    require_at_least(0, top=top)
    if not country:
        raise InvalidArgumentError(f"country must be a name or {ALL_COUNTRIES!r}")
    with session_settings(spark, {SHUFFLE_SETTING: shuffle_partitions}):
        decoded = decode_invoices(lines)
        if strict:
            require_valid(decoded)
        counts = materialize(_count_lines_by_product(decoded, country))
        totals = (
            counts.groupBy().sum("n_lines", "n_invalid", "popularity").fillna(0).first()
        )
        popularity = counts.filter(F.isnotnull("product_id")).select(
            "product_id", "popularity"
        )
        if top:
            products = top_products(popularity, top)
        else:
            _reconcile_popularity(
                popularity, count_buyers(purchases(valid_invoices(lines), country))
            )
            products = product_listing(popularity).orderBy("list_position")
    return PopularityReport(*totals, products)


def _count_lines_by_product(decoded: DataFrame, country: str) -> DataFrame:
    """Count lines and distinct buyers per product.

    Lines that are not valid purchases in ``country`` are grouped under a null key, so a single
    scan also yields the totals.
    """
    is_valid_purchase = F.isnull("reason") & is_purchase(country)
    return (
        decoded.groupBy(
            *[F.when(is_valid_purchase, F.col(name)).alias(name) for name in PAIR_KEYS]
        )
        .agg(F.count("*").alias("n_lines"), F.count("reason").alias("n_invalid"))
        .groupBy("product_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_invalid").alias("n_invalid"),
            F.count("customer_id").alias("popularity"),
        )
    )


def _reconcile_popularity(popularity: DataFrame, recount: DataFrame) -> None:
    mismatch = compare_counts(popularity, recount).filter("NOT agrees").first()
    if mismatch is not None:
        raise ReconciliationError(f"the two popularity counts differ: {mismatch}")
