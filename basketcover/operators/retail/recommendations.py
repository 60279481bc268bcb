"""Product recommendations based on the nearest neighbours of each customer's past purchases."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.tallies import top_k_per_group, is_interior_group, factorize
from basketcover.limits import MAX_COUNT_ROWS
from basketcover.operators.batches import Columns, column_ddl, map_batches
from basketcover.operators.ranking import number_rows, top_rows
from basketcover.operators.retail.popularity import product_popularity
from basketcover.operators.retail.purchases import PAIR_KEYS
from basketcover.operators.retail.similarity import most_similar
from basketcover.operators.skew import group_sizes, join_lookup
from basketcover.runtime import materialize, repartition_by_keys, union_all

# Scores are fixed-point integers so that sums do not depend on the order of addition.
VOTES_PER_SIMILARITY = 1_000_000

# Top-ranked products to scan per recommendation; enough for nearly every customer.
PLACES_PER_OFFER = 4


def recommend_item_based(
    pairs: DataFrame, fallback: DataFrame, count: int, n_neighbours: int
) -> DataFrame:
    """Recommend ``count`` unpurchased products per customer by item-based collaborative filtering.

    Each purchased product adds to the scores of its ``n_neighbours`` most similar products. Any
    remaining slots are filled from ``fallback``. ``pairs`` must be distinct and materialized.
    """
    require_at_least(1, count=count)
    catalog = materialize(
        number_rows(
            materialize(group_sizes(pairs, ["product_id"])),
            ["product_id"],
            "product_no",
        )
    )
    product_index = catalog.select("product_id", "product_no")
    neighbour_scores = join_lookup(
        pairs,
        _build_neighbour_scores(pairs, catalog, n_neighbours),
        ["product_id"],
        sizes=catalog,
    )
    fallback_scores = join_lookup(fallback, product_index, ["product_id"]).selectExpr(
        "customer_id",
        "array(product_no) AS choices",
        f"array({count} - offer_rank) AS votes",
    )
    scores = neighbour_scores.drop("product_id").unionByName(
        fallback_scores, allowMissingColumns=True
    )
    n_scores = (catalog.agg(F.sum("size")).first()[0] or 0) * (n_neighbours + 1)
    by_customer = repartition_by_keys(
        scores, ["customer_id"], n_scores // MAX_COUNT_ROWS.of(pairs) + 1
    )
    batch_scores = map_batches(
        by_customer.sortWithinPartitions("customer_id"),
        partial(_aggregate_candidate_scores, count),
        [
            *column_ddl(pairs, ["customer_id"]),
            "product_no bigint",
            "votes bigint",
            "owned boolean",
        ],
    )
    candidates = (
        repartition_by_keys(batch_scores, ["customer_id"])
        .groupBy("customer_id", "product_no")
        .agg(F.sum("votes").alias("votes"), F.max("owned").alias("owned"))
        .filter("NOT owned")
    )
    top_candidates = top_rows(
        candidates, [F.desc("votes"), "product_no"], count, ["customer_id"]
    )
    recommendations = join_lookup(
        top_candidates, product_index, ["product_no"], sizes=catalog
    )
    return recommendations.selectExpr("customer_id", "rank AS offer_rank", "product_id")


def _build_neighbour_scores(
    pairs: DataFrame, catalog: DataFrame, n_neighbours: int
) -> DataFrame:
    """Return each product's index (``voter``), neighbours (``choices``) and scores (``votes``)."""
    partners = catalog.withColumnRenamed("product_id", "similar_product_id")
    similar = most_similar(pairs, n_neighbours, min_shared=2)
    score_fields = (
        f"product_no, int(ceil(similarity * {VOTES_PER_SIMILARITY})) AS votes"
    )
    model = (
        join_lookup(similar, partners, ["similar_product_id"], sizes=partners)
        .groupBy("product_id")
        .agg(F.expr(f"collect_list(struct({score_fields})) AS ballot"))
    )
    return materialize(
        catalog.join(model, "product_id", "left").selectExpr(
            "product_id",
            "product_no AS voter",
            "ballot.product_no AS choices",
            "ballot.votes",
        )
    )


def _aggregate_candidate_scores(count: int, ballots: pa.Table) -> Iterator[Columns]:
    """Sum the scores in a sorted batch and yield each customer's top unpurchased products.

    Customers at the batch boundaries may span batches, so all their partial sums are emitted.
    """
    customer_idx, customer_ids = factorize(ballots["customer_id"])
    lengths = pc.list_value_length(ballots["choices"]).fill_null(0).to_numpy()
    candidates, scores = (
        pc.list_flatten(ballots[name]).to_numpy() for name in ("choices", "votes")
    )
    purchased = ballots["voter"].drop_null().to_numpy()
    customer_idx = np.r_[
        np.repeat(customer_idx, lengths),
        customer_idx[ballots["voter"].is_valid().to_numpy()],
    ]
    product_idx = np.r_[candidates, purchased]
    scores = np.r_[scores, np.zeros(len(purchased), np.int64)]
    pair_keys = customer_idx * (product_idx.max() + 1) + product_idx
    order = pair_keys.argsort()
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    customer_idx = customer_idx[order[starts]]
    product_idx = product_idx[order[starts]]
    scores = np.add.reduceat(scores[order], starts)
    is_purchased = np.logical_or.reduceat(order >= len(candidates), starts)
    is_complete = is_interior_group(customer_idx, len(customer_ids))
    eligible = np.flatnonzero(is_complete & ~is_purchased)
    top_k = eligible[
        top_k_per_group(
            customer_idx[eligible], scores[eligible], product_idx[eligible], count
        )
    ]
    selected = np.r_[top_k, np.flatnonzero(~is_complete)]
    yield {
        "customer_id": customer_ids.take(customer_idx[selected]),
        "product_no": product_idx[selected],
        "votes": scores[selected],
        "owned": is_purchased[selected],
    }


def recommend_popular(pairs: DataFrame, count: int) -> DataFrame:
    """Recommend the ``count`` most popular products that each customer has not purchased.

    Lower-ranked products are scanned only for customers who bought nearly all the top products.
    """
    require_at_least(1, count=count)
    popularity = materialize(
        product_popularity(pairs).withColumn("rarity", F.expr("-popularity"))
    )
    ranking = number_rows(popularity, ["rarity", "product_id"], "place").select(
        "product_id", "place"
    )
    n_candidates = PLACES_PER_OFFER * count
    top_ranked = materialize(ranking.filter(F.col("place") < n_candidates))
    top_purchases = join_lookup(pairs, top_ranked, ["product_id"]).groupBy(
        "customer_id"
    )
    unpurchased_expr = (
        f"array_except(sequence(0L, {n_candidates - 1}L), coalesce(taken, array()))"
    )
    customers = materialize(
        group_sizes(pairs, ["customer_id"])
        .join(
            top_purchases.agg(F.collect_list("place").alias("taken")),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id", "size", f"slice({unpurchased_expr}, 1, {count}) AS free"
        )
    )
    has_enough_candidates = F.size("free") == count
    positions = customers.filter(has_enough_candidates).selectExpr(
        "customer_id", "posexplode(free) AS (n, place)"
    )
    recommendations = join_lookup(positions, top_ranked, ["place"]).selectExpr(
        "customer_id", "n + 1 AS offer_rank", "product_id"
    )
    if (remaining := customers.filter(~has_enough_candidates)).isEmpty():
        return recommendations
    return recommendations.union(
        _recommend_from_extended_ranking(remaining, pairs, ranking, count)
    )


def _recommend_from_extended_ranking(
    customers: DataFrame, pairs: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Recommend from the top ``size + count`` products, as at most ``size`` were purchased."""
    positions = customers.selectExpr(
        "customer_id", f"explode(sequence(0L, size + {count - 1})) AS place"
    )
    purchased = join_lookup(
        pairs, customers, ["customer_id"], "left_semi", sizes=customers
    )
    unpurchased = join_lookup(positions, ranking, ["place"]).join(
        purchased, PAIR_KEYS, "left_anti"
    )
    recommendations = top_rows(unpurchased, ["place"], count, ["customer_id"])
    return recommendations.selectExpr("customer_id", "rank AS offer_rank", "product_id")


def count_hits(holdout_pairs: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Return one row with each method's count of recommendations found in ``holdout_pairs``."""
    combined = union_all(
        df.withColumn("method", F.lit(name)) for name, df in recommendations.items()
    )
    hits = combined.join(holdout_pairs, PAIR_KEYS, "left_semi")
    return hits.agg(
        *[F.count_if(F.col("method") == name).alias(name) for name in recommendations]
    )
