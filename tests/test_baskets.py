"""Tests for basket and customer analyses, checked against brute-force results."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import comb
from statistics import fmean

import pytest

from basketcover.limits import BATCH_ROWS, PAIRING_ROWS, MAX_COUNT_ROWS, TASK_ROWS
from basketcover.operators.retail import overlaps, similarity
from basketcover.operators.retail.assortment import select_max_coverage_products
from basketcover.operators.retail.baskets import (
    basket_contents,
    frequent_sets,
    pair_rules,
)
from basketcover.operators.retail.profiles import customer_points, season_points
from basketcover.operators.retail.purchases import distinct_pairs
from basketcover.operators.retail.similarity import most_similar
from basketcover.runtime import materialize, session_settings
from tests import naive
from tests.support import (
    assert_rows_equal,
    make_invoice_row,
    create_invoices_df,
    generate_random_invoices,
)

# Three wholesalers each buy most products in one transaction, including some nobody else buys.
WHOLESALE_ROWS = [
    make_invoice_row(f"P{product}", 100 + buyer, transaction=f"W{buyer}")
    for buyer in range(3)
    for product in range(3 * buyer, 45)
]
INVOICE_ROWS = generate_random_invoices(500, n_customers=90) + WHOLESALE_ROWS
PURCHASE_ROWS = [
    row for row in INVOICE_ROWS if row[1] is not None and (row[3] or 0) > 0
]


def collect_values_by_product(column):
    """Map each product to the distinct non-null ``column`` values in its purchase rows."""
    column_index = {"transaction_id": 0, "customer_id": 6}[column]
    values_by_product = defaultdict(set)
    for row in PURCHASE_ROWS:
        if row[column_index] is not None:
            values_by_product[row[1]].add(row[column_index])
    return values_by_product


@pytest.fixture
def invoices(spark):
    return create_invoices_df(spark, INVOICE_ROWS)


def test_frequent_itemsets_match_brute_force(invoices, any_sizing):
    baskets = collect_values_by_product("transaction_id")
    n_baskets = len(set().union(*baskets.values()))
    itemsets, expected = {
        (product,): basket_ids for product, basket_ids in baskets.items()
    }, []
    while itemsets:
        itemsets = {
            (*itemset, candidate): basket_ids & baskets[candidate]
            for itemset, basket_ids in itemsets.items()
            for candidate in baskets
            if candidate > itemset[-1]
            and len(basket_ids & baskets[candidate]) >= n_baskets / 20
        }
        expected += [
            (itemset, len(itemset), len(ids), len(ids) / n_baskets)
            for itemset, ids in itemsets.items()
        ]
    assert max(size for _, size, _, _ in expected) >= 3
    assert_rows_equal(
        frequent_sets(invoices, min_baskets=2, min_support=0.05), expected
    )


def test_support_threshold_is_inclusive(spark):
    pair_rows = [
        make_invoice_row(p, None, transaction=f"T{n}")
        for n in range(7)
        for p in ("é", "z")
    ]
    singleton_rows = [
        make_invoice_row("a", None, transaction=f"U{n}") for n in range(93)
    ]
    itemsets_df = frequent_sets(
        create_invoices_df(spark, pair_rows + singleton_rows),
        min_baskets=1,
        min_support=0.07,
    )
    assert_rows_equal(itemsets_df, [(["z", "é"], 2, 7, 0.07)])


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_association_rules_match_brute_force(invoices, any_sizing, min_baskets):
    baskets = collect_values_by_product("transaction_id")
    n_baskets = len(set().union(*baskets.values()))
    expected = []
    for a, b in permutations(baskets, 2):
        support_count = len(baskets[a] & baskets[b])
        confidence = support_count / len(baskets[a])
        if support_count >= min_baskets and confidence >= 0.4:
            expected.append(
                (
                    a,
                    b,
                    support_count,
                    confidence,
                    confidence * n_baskets / len(baskets[b]),
                )
            )
    assert_rows_equal(pair_rules(invoices, min_baskets, 0.4), expected)


def test_association_rules_shuffle_by_basket_once(invoices, monkeypatch):
    plans, checkpoint = [], type(invoices).checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(type(invoices), "checkpoint", spy_checkpoint)
    pair_rules(invoices, 3, 0.4)
    assert len(re.findall(r"Exchange hashpartitioning\(group_id", "".join(plans))) == 1


def test_large_transaction_stays_distributed_across_partitions(spark, tight_tasks):
    rows = [make_invoice_row(f"P{n % 150}", 1) for n in range(300)] + [
        make_invoice_row("P0", 1, transaction="U")
    ]
    contents_df = basket_contents(create_invoices_df(spark, rows))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        partition_sizes = Counter(
            contents_df.selectExpr("spark_partition_id()").collect()
        )
    assert max(partition_sizes.values()) < 100
    assert_rows_equal(contents_df, {row[:2] for row in rows})


def test_association_rules_ignore_duplicates_nulls_and_returns(spark):
    duplicates = [
        make_invoice_row(p, None, transaction=t)
        for t in ("", "T", "t")
        for p in ("", "A")
    ] * 2
    ignored_rows = [
        make_invoice_row(None, 1, transaction="U"),
        make_invoice_row("A", 1, transaction=None),
    ]
    ignored_rows += [
        make_invoice_row("A", 1, quantity, transaction="V")
        for quantity in (None, 0, -1)
    ]
    rules_df = pair_rules(
        create_invoices_df(
            spark,
            [*duplicates, *ignored_rows, make_invoice_row("A", 1, transaction="W")],
        ),
        2,
        0,
    )
    assert_rows_equal(rules_df, [("", "A", 3, 1.0, 1.0), ("A", "", 3, 0.75, 1.0)])
    assert_rows_equal(pair_rules(create_invoices_df(spark, ignored_rows), 1, 0), [])


def test_similar_products_match_brute_force(invoices, any_sizing):
    buyers_by_product = collect_values_by_product("customer_id")
    expected = []
    for product, buyers in buyers_by_product.items():
        neighbors = sorted(
            (
                -len(buyers & other_buyers) / len(buyers | other_buyers),
                neighbor,
                len(buyers & other_buyers),
            )
            for neighbor, other_buyers in buyers_by_product.items()
            if neighbor != product and len(buyers & other_buyers) >= 2
        )
        for rank, (negated_jaccard, neighbor, n_shared) in enumerate(neighbors[:3], 1):
            expected.append((product, rank, neighbor, n_shared, -negated_jaccard))
    assert_rows_equal(
        most_similar(materialize(distinct_pairs(invoices)), 3, 2), expected
    )


def test_similarity_prunes_to_top_k_within_counting_tasks(spark, monkeypatch):
    pair_counts = []

    def spy_shared_groups(*args, **kwargs):
        overlaps_df = overlaps.shared_groups(*args, **kwargs)
        pair_counts.append(overlaps_df.count())
        return overlaps_df

    monkeypatch.setattr(similarity, "shared_groups", spy_shared_groups)
    all_pairs_df = spark.range(1_000).selectExpr(
        "id % 2 AS customer_id", "id div 2 AS product_id"
    )
    similar_df = most_similar(materialize(all_pairs_df), 2, 2)
    assert_rows_equal(
        similar_df.groupBy("similar_product_id").count(), [(0, 499), (1, 499), (2, 2)]
    )
    assert pair_counts[0] < 500 * 499 / 10


def test_partition_count_scales_with_pairs_without_changing_results(spark, monkeypatch):
    rng = random.Random(5)
    partition_counts = []
    map_batches = overlaps.map_batches
    purchases = [
        {int(80 * rng.random() ** 2) for _ in range(n % 18)} for n in range(200)
    ]
    buyer_sets = [
        {n for n, products in enumerate(purchases) if product in products}
        for product in range(80)
    ]
    expected = []
    for product, buyers in enumerate(buyer_sets):
        neighbors = [
            n for n in range(80) if n != product and len(buyers & buyer_sets[n]) >= 2
        ]
        neighbors.sort(
            key=lambda n, buyers=buyers: -len(buyers & buyer_sets[n])
            / len(buyers | buyer_sets[n])
        )
        expected += [
            (product, r, n, len(buyers & buyer_sets[n]))
            for r, n in enumerate(neighbors[:3], 1)
        ]

    def spy_map_batches(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_batches(df, *args)

    monkeypatch.setattr(overlaps, "map_batches", spy_map_batches)
    rows = [
        (customer, product)
        for customer, products in enumerate(purchases)
        for product in products
    ]
    pairs_df = materialize(
        spark.createDataFrame(rows, "customer_id int, product_id int")
    )
    row_limits = {
        MAX_COUNT_ROWS: 1_000,
        BATCH_ROWS: 100,
        TASK_ROWS: 40,
        PAIRING_ROWS: 15,
    }
    with session_settings(
        spark, {limit.setting: value for limit, value in row_limits.items()}
    ):
        assert_rows_equal(most_similar(pairs_df, 3, 2).drop("similarity"), expected)
    assert (
        partition_counts[0] * 1_000
        >= sum(comb(len(products), 2) for products in purchases if len(products) <= 15)
        > 4_000
    )


@pytest.mark.parametrize("n_ranked", [1, 7])
def test_overlaps_of_ranked_and_unranked_products(spark, monkeypatch, n_ranked):
    monkeypatch.setattr(overlaps, "RANKED_PRODUCTS", n_ranked)
    rng = random.Random(4)
    groups = [
        rng.sample(["", *"abcdefghijklmnoé"], rng.randint(1, 9)) for _ in range(60)
    ]
    rows = [
        (group_id, product)
        for group_id, group in enumerate(groups)
        for product in group
    ]
    rows += [(0, None), (1, None)]
    memberships_df = materialize(
        spark.createDataFrame(rows, "group_id int, product_id string")
    )
    counts = Counter(pair for group in groups for pair in permutations(group, 2))
    assert_rows_equal(
        overlaps.shared_groups(memberships_df, 2).select(
            "product_id", "partner_id", "shared"
        ),
        [(*pair, count) for pair, count in counts.items() if count >= 2],
    )


def test_only_unranked_partners_are_shuffled_as_long_codes(spark, monkeypatch):
    long_code_counts = []
    map_batches = overlaps.map_batches

    def spy_map_batches(df, *args):
        assert dict(df.dtypes)["low_ranks"] == "array<smallint>"
        long_code_counts.append(df.selectExpr("explode(lows)").count())
        return map_batches(df, *args)

    monkeypatch.setattr(overlaps, "map_batches", spy_map_batches)
    memberships_df = spark.range(33_000).selectExpr(
        "id div 2 AS group_id", "id AS product_id"
    )
    overlaps_df = overlaps.shared_groups(materialize(memberships_df), 1).select(
        "product_id", "partner_id"
    )
    assert_rows_equal(overlaps_df, [(n, n ^ 1) for n in range(33_000)])
    assert long_code_counts == [(33_000 - 2**15) // 2]


def test_similar_products_ignore_duplicates_nulls_and_returns(spark):
    def find_similar_products(rows):
        return most_similar(
            materialize(distinct_pairs(create_invoices_df(spark, rows))), 2, 2
        )

    duplicates = [
        make_invoice_row(product, customer)
        for product in ("", "A")
        for customer in (-1, 0)
    ] * 2
    ignored_rows = [
        make_invoice_row(None, 0),
        make_invoice_row("A", None),
        make_invoice_row("", 5, -1),
        make_invoice_row("", 6, None),
    ]
    assert_rows_equal(
        find_similar_products(duplicates + ignored_rows),
        [("", 1, "A", 2, 1.0), ("A", 1, "", 2, 1.0)],
    )
    assert_rows_equal(find_similar_products(ignored_rows), [])


def test_overlaps_when_large_groups_span_multiple_bitmap_words(spark, tight_tasks):
    rng = random.Random(3)
    groups = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(3, 12))) for _ in range(220)
    ]
    rows = [
        (group_id, product)
        for group_id, group in enumerate(groups)
        for product in group
    ]
    memberships_df = materialize(
        spark.createDataFrame(rows, "group_id int, product_id string")
    )
    overlaps_df = overlaps.shared_groups(memberships_df, 40).filter(
        "product_id < partner_id"
    )
    counts = Counter(pair for group in groups for pair in combinations(group, 2))
    assert_rows_equal(
        overlaps_df.select("product_id", "partner_id", "shared"),
        [(*pair, count) for pair, count in counts.items() if count >= 40],
    )


def test_similarity_avoids_pair_explosion_when_customers_buy_all_products(spark):
    all_pairs_df = spark.range(60_000).selectExpr(
        "id % 2 AS customer_id", "id div 2 AS product_id"
    )
    similar_df = most_similar(materialize(all_pairs_df), 2, 2)
    assert_rows_equal(
        similar_df.groupBy("similar_product_id").count(),
        [(0, 29_999), (1, 29_999), (2, 2)],
    )


@pytest.mark.parametrize("size", [4, 60])
def test_assortment_matches_brute_force(invoices, size):
    buyers = collect_values_by_product("customer_id")
    selected = naive.max_coverage(buyers, size)
    all_buyers = set().union(*buyers.values())
    expected = []
    for order, (product, gain) in enumerate(selected, 1):
        n_covered = sum(gain for _, gain in selected[:order])
        expected.append((order, product, gain, n_covered, n_covered / len(all_buyers)))
    assert_rows_equal(
        select_max_coverage_products(distinct_pairs(invoices), size), expected
    )


def test_assortment_considers_low_popularity_products(spark):
    popular_rows = [
        make_invoice_row(f"A{product:02}", customer)
        for product in range(20)
        for customer in range(5)
    ]
    pairs_df = distinct_pairs(
        create_invoices_df(spark, [*popular_rows, make_invoice_row("rare", 9)])
    )
    selected_df = select_max_coverage_products(pairs_df, 3).select(
        "product_id", "new_customers"
    )
    assert_rows_equal(selected_df, [("A00", 5), ("rare", 1)])


def test_customer_features_are_scaled_by_mean(invoices):
    totals = {}
    for customer in {row[6] for row in PURCHASE_ROWS} - {None}:
        transactions, products, _, units, *_ = zip(
            *[r for r in PURCHASE_ROWS if r[6] == customer]
        )
        totals[customer] = len(set(products)), len(set(transactions)), sum(units)
    means = list(map(fmean, zip(*totals.values())))
    expected = [
        (c, [v / mean for v, mean in zip(features, means)])
        for c, features in totals.items()
    ]
    assert_rows_equal(customer_points(invoices), expected)


def test_seasonal_features_count_distinct_buyers_per_month_across_years(spark):
    timestamps = ["2022-01-05", "2023-01-09", "2023-12-31 23:59", None]
    rows = [
        *[make_invoice_row("A", 1, time=ts) for ts in timestamps],
        make_invoice_row("B", 1, time=timestamps[0]),
    ]
    assert_rows_equal(
        season_points(create_invoices_df(spark, rows), 2),
        [("A", [0.5, *[0.0] * 10, 0.5])],
    )
