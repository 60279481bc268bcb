"""Match returns (rows with a negative quantity) against purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.operators.ranking import running_totals
from basketcover.operators.retail.purchases import PAIR_KEYS


def popularity_after_returns(invoices: DataFrame) -> DataFrame:
    """Count each product's buyers: in total, with a return, and with a positive net quantity."""
    return (
        invoices.filter(
            "product_id IS NOT NULL AND customer_id IS NOT NULL AND quantity != 0"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("max(quantity) > 0 AS bought"),
            F.expr("min(quantity) < 0 AS returned"),
            F.expr("sum(quantity) > 0 AS kept"),
        )
        .filter("bought")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("popularity"),
            F.count_if("returned").alias("n_returners"),
            F.count_if("kept").alias("net_popularity"),
        )
    )


def match_returns_to_purchases(invoices: DataFrame) -> DataFrame:
    """Match each return to its product-customer pair's latest purchase and units bought to date.

    The as-of join is implemented as a running total over a combined ledger of purchases and
    returns, which avoids joining a return to every earlier purchase. ``over_returned`` flags
    returns where the pair's cumulative returned units exceed its bought units. Pairs without a
    return are filtered out first by a semi join, which AQE splits if it is skewed.
    """
    transactions = invoices.filter(
        "product_id IS NOT NULL AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL"
    ).filter("quantity != 0")
    ledger = (
        transactions.groupBy(*PAIR_KEYS, "invoice_ts")
        .agg(
            F.expr("sum(greatest(quantity, 0)) AS units_in"),
            F.expr("-sum(least(quantity, 0)) AS returned_units"),
        )
        .join(
            transactions.filter("quantity < 0").select(*PAIR_KEYS).distinct(),
            PAIR_KEYS,
            "left_semi",
        )
        .withColumn("purchase_ts", F.expr("IF(units_in > 0, invoice_ts, NULL)"))
    )
    balances = running_totals(
        ledger,
        PAIR_KEYS,
        "invoice_ts",
        sums={"bought_units": "units_in", "returned_so_far": "returned_units"},
        maxima={"last_purchase_ts": "purchase_ts"},
    )
    return balances.filter("returned_units > 0").selectExpr(
        *PAIR_KEYS,
        "invoice_ts AS return_ts",
        "returned_units",
        "last_purchase_ts",
        "bought_units",
        "returned_so_far > bought_units AS over_returned",
    )
