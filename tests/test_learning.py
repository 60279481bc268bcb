"""Tests for recommendations and forecasts, evaluated on held-out purchases."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from basketcover.errors import InvalidArgumentError
from basketcover.jobs.learning import forecast, recommend
from basketcover.operators.retail import recommendations
from basketcover.runtime import materialize
from basketcover.sources.tables import read_invoices
from tests.support import (
    assert_rows_equal,
    make_invoice_row,
    create_invoices_df,
    generate_random_invoices,
    collect_sorted_rows,
)

OCTOBER_START = date(2023, 10, 1)


@pytest.fixture
def history(spark, data_root):
    return read_invoices(spark, f"{data_root}/sf0.01")


def test_recommendations_outperform_popularity_baseline(history):
    scores = recommend(history, OCTOBER_START, 5).scores
    assert scores["offer_hits"] >= 1.25 * scores["baseline_hits"] >= 125


def test_recommends_unpurchased_products_with_popularity_fallback(spark, any_sizing):
    baskets = {1: "ab", 2: "ab", 3: "a", 4: "abcde", 5: "c", 6: "c", 7: "ce", 8: "c"}
    train_rows = [
        make_invoice_row(p, buyer, time="2023-05-01")
        for buyer, basket in baskets.items()
        for p in basket
    ]
    holdout_rows = [
        make_invoice_row("b", 3, time="2023-10-01"),
        make_invoice_row("x", 9, time="2023-11-01"),
    ]
    result_df, scores = recommend(
        create_invoices_df(
            spark, [*train_rows, *holdout_rows, make_invoice_row("y", 1)]
        ),
        OCTOBER_START,
        1,
    )
    assert_rows_equal(
        result_df, [(buyer, 1, p) for buyer, p in zip([1, 2, 3, 5, 6, 7, 8], "ccbeeae")]
    )
    assert scores == {"offer_hits": 1, "baseline_hits": 0}


def random_purchases(spark):
    """Return each customer's product set and a DataFrame of the (product, customer) pairs.

    The last customer has purchased all but one product.
    """
    rng = random.Random(8)
    baskets = [
        {f"P{int(60 * rng.random() ** 2)}" for _ in range(1 + n % 12)}
        for n in range(150)
    ]
    baskets.append(set().union(*baskets) - {"P50"})
    rows = [
        (product, customer)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    return baskets, materialize(
        spark.createDataFrame(rows, "product_id string, customer_id bigint")
    )


def test_recommendations_match_brute_force(spark, any_sizing):
    (baskets, pairs_df), neighbor_scores, expected_fallback, expected = (
        random_purchases(spark),
        {},
        [],
        [],
    )
    buyers = {
        p: {n for n, basket in enumerate(baskets) if p in basket}
        for p in set().union(*baskets)
    }
    for product, buyer_ids in buyers.items():
        neighbors = [
            (p, other_ids)
            for p, other_ids in buyers.items()
            if p != product and len(buyer_ids & other_ids) > 1
        ]
        ranked = sorted(
            (-len(buyer_ids & other_ids) / len(buyer_ids | other_ids), p)
            for p, other_ids in neighbors
        )
        neighbor_scores[product] = Counter(
            {p: math.ceil(-score * 1_000_000) for score, p in ranked[:4]}
        )
    for customer, basket in enumerate(baskets):
        popular_products = sorted(
            buyers.keys() - basket, key=lambda p: (-len(buyers[p]), p)
        )[:2]
        scores = sum((neighbor_scores[product] for product in basket), Counter())
        scores.update(
            {product: 2 - rank for rank, product in enumerate(popular_products, 1)}
        )
        top_candidates = sorted(
            (-total, p) for p, total in scores.items() if p not in basket
        )[:2]
        expected_fallback += [
            (customer, rank, product)
            for rank, product in enumerate(popular_products, 1)
        ]
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(top_candidates, 1)
        ]
    fallback_df = materialize(recommendations.recommend_popular(pairs_df, 2))
    assert_rows_equal(fallback_df, expected_fallback)
    assert_rows_equal(
        recommendations.recommend_item_based(pairs_df, fallback_df, 2, 4), expected
    )


def test_ranks_few_candidates_per_customer(spark, monkeypatch):
    (baskets, pairs_df), candidate_counts, top_rows = (
        random_purchases(spark),
        [],
        recommendations.top_rows,
    )

    def spy_top_rows(df, *args):
        candidate_counts.append(df.count())
        return top_rows(df, *args)

    monkeypatch.setattr(recommendations, "top_rows", spy_top_rows)
    fallback_df = materialize(recommendations.recommend_popular(pairs_df, 2))
    assert (
        recommendations.recommend_item_based(pairs_df, fallback_df, 2, 10).count()
        == 2 * len(baskets) - 1
    )
    assert sum(candidate_counts) < 5 * len(baskets)


def test_forecast_outperforms_previous_month_baseline(history):
    scores = forecast(history, date(2023, 9, 1)).scores
    assert scores["forecast_error"] <= 0.98 * scores["repeat_error"]


def test_forecast_handles_steady_and_inactive_products(spark):
    months = ["2023-07-31", "2023-08-01", "2023-09-15", "2023-10-02"]
    rows = [
        make_invoice_row("steady", buyer, time=month)
        for month in months
        for buyer in range(4)
    ]
    result = forecast(
        create_invoices_df(
            spark, [*rows, make_invoice_row("old", 1, time="1999-01-01")]
        ),
        OCTOBER_START,
    )
    assert_rows_equal(result.rows, [("old", 0, 0.0), ("steady", 4, 4.0)])
    assert result.scores["forecast_error"] == 0


def test_forecast_lookback_includes_thirteenth_month(spark):
    rows = [make_invoice_row("yearly", buyer, time="2022-09-15") for buyer in range(30)]
    assert_rows_equal(
        forecast(create_invoices_df(spark, rows), OCTOBER_START).rows,
        [("yearly", 0, 31.0)],
    )


def test_forecast_tracks_best_seller_trend_and_smooths_rare_products(spark):
    def make_purchases(product, month, n_buyers):
        return [
            make_invoice_row(product, buyer, time=f"2023-{month:02}-01")
            for buyer in range(n_buyers)
        ]

    trending_rows = [
        row
        for month in range(1, 10)
        for row in make_purchases("rising", month, 100 * month)
    ]
    rare_rows = [
        row
        for month in range(1, 10)
        for row in make_purchases(f"rare {month}", month, 2)
    ]
    result_df = forecast(
        create_invoices_df(spark, trending_rows + rare_rows), OCTOBER_START
    ).rows
    forecasts = dict(collect_sorted_rows(result_df, "product_id", "forecast"))
    assert forecasts.pop("rising") == pytest.approx(1000, abs=40)
    assert set(forecasts.values()) == {0}


@pytest.mark.parametrize(
    "learn", [forecast, lambda df, cutoff: recommend(df, cutoff, 3)]
)
def test_holdout_purchases_do_not_leak_into_model(spark, learn):
    invoices_df = create_invoices_df(spark, generate_random_invoices(600))
    train_df = invoices_df.filter("invoice_ts < timestamp_ntz'2023-10-01'")
    assert collect_sorted_rows(
        learn(invoices_df, OCTOBER_START).rows
    ) == collect_sorted_rows(learn(train_df, OCTOBER_START).rows)


def test_forecast_rejects_mid_month_cutoff(history):
    with pytest.raises(InvalidArgumentError):
        forecast(history, date(2023, 9, 15))
