"""Product co-occurrence counts: the number of groups (baskets or customers) two products share.

The counts are the sparse product of the membership matrix and its transpose. Each pair is keyed by
its less frequent product. A narrow group emits one row per member, listing the more frequent
members, so the number of shuffled rows scales with memberships rather than pairs. Wide groups are
never self-joined directly. They are encoded as bitmaps that complete the counts of candidate pairs,
and generate candidates only after lossless pruning. A single group containing every product
generates no candidates.

The partition count scales with the number of pairs, and each task counts one sorted batch at a
time. Most counts are final within their batch, so irrelevant pairs are filtered out there.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.functions.tallies import top_k_per_group, is_interior_group, factorize
from basketcover.limits import MERGE_ROWS, PAIRING_ROWS, MAX_COUNT_ROWS, TASK_ROWS
from basketcover.operators.batches import Columns, map_batches
from basketcover.operators.ranking import number_rows, top_rows
from basketcover.operators.skew import GroupSlicer, group_sizes, join_lookup
from basketcover.runtime import materialize, repartition_by_keys

# Filters candidate products. The input has ``code``, ``product_id``, ``size`` (group count),
# ``n_wide`` (wide group count) and ``signature`` (equal for products in the same wide groups).
Pruning = Callable[[DataFrame], DataFrame]

# Product codes sort from most to least frequent. From the most significant bit, a code packs the
# negated size, the product's index in id order, and a flag for membership in a wide group.
SIZE_SHIFT = 32

# Partner lists dominate the largest shuffle and mostly hold frequent products. To shrink it, the
# most frequent products are encoded as a smallint rank; the rest use their full code.
RANKED_PRODUCTS = 1 << 15


class TopPartnersSpec(NamedTuple):
    """Top ``count`` partners per product by ``score(shared, size, partner_size)``, then by id."""

    count: int
    score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _decode_size(code: str) -> Column:
    return -F.shiftright(code, SIZE_SHIFT)


def _keep_all(products: DataFrame) -> DataFrame:
    return products


def shared_groups(
    memberships: DataFrame,
    min_shared: int,
    prune_products: Pruning = _keep_all,
    prune_partners: Pruning = _keep_all,
    best: TopPartnersSpec | None = None,
) -> DataFrame:
    """Return the ordered product pairs that co-occur in at least ``min_shared`` groups.

    ``memberships`` must contain distinct, materialized rows of ``group_id`` and ``product_id``.
    The result has ``product_id``, ``size``, ``partner_id``, ``partner_size`` and ``shared``.
    ``prune_products`` and ``prune_partners`` apply only to pairs that co-occur exclusively in wide
    groups. All other pairs are returned, though those that cannot rank within ``best`` may be
    dropped.
    """
    require_at_least(1, min_shared=min_shared)
    groups = materialize(group_sizes(memberships, ["group_id"]))
    max_narrow_size = PAIRING_ROWS.of(groups)
    slicer = GroupSlicer(
        groups.filter(F.col("size") > max_narrow_size),
        ["group_id"],
        max_narrow_size,
        cost=F.col("size"),
    )
    products = _encode_products(memberships, slicer, min_shared)
    encoded = join_lookup(
        memberships, products.drop("size"), ["product_id"], sizes=products
    )
    members = encoded.select("group_id", "code")
    n_pairs = groups.filter(F.col("size") <= max_narrow_size).selectExpr(
        "sum(size * (size - 1) div 2)"
    )
    n_partitions = (n_pairs.first()[0] or 0) // MAX_COUNT_ROWS.of(members) + 1
    ranks = _rank_frequent_products(products)
    ranked_codes = np.sort(ranks.toArrow()["code"].to_numpy())
    batch_counts = materialize(
        map_batches(
            _narrow_group_cooccurrences(
                slicer.small_groups(members), ranks, n_partitions
            ),
            partial(
                _count_cooccurrences,
                ranked_codes,
                min_shared,
                TASK_ROWS.of(members),
                best,
            ),
            ["code bigint", "partner bigint", "shared bigint", "is_final boolean"],
        )
    )
    partial_counts = batch_counts.filter("NOT is_final").selectExpr(
        "code AS high", "array(partner) AS lows", "shared"
    )
    wide_groups = slicer.needed and _WideGroups(
        slicer.large_groups(members),
        slicer,
        products,
        min_shared,
        prune_products,
        prune_partners,
    )

    def merge_counts(prepare_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows = prepare_rows(partial_counts)
        if wide_groups:
            rows = rows.unionByName(
                wide_groups.propose(prepare_rows(wide_groups.proposers))
            )
        exploded = rows.selectExpr("explode(lows) AS low", "high", "shared")
        merged = exploded.groupBy("low", "high").agg(F.sum("shared").alias("shared"))
        return wide_groups.complete(merged) if wide_groups else merged

    # Do not repartition hot products by key, to avoid skew. Few partners are more frequent than
    # they are, so their pairs are partially aggregated in the existing partitions.
    is_hot_key = _decode_size("high") > TASK_ROWS.of(members)
    n_merge_partitions = partial_counts.count() // MERGE_ROWS.of(members) + 1
    counts = merge_counts(
        lambda df: repartition_by_keys(
            df.filter(~is_hot_key), ["high"], n_merge_partitions
        )
    ).union(merge_counts(lambda df: df.filter(is_hot_key)))
    pairs = (
        counts.filter(F.col("shared") >= min_shared)
        .selectExpr("stack(2, low, high, high, low) AS (code, partner)", "shared")
        .union(batch_counts.filter("is_final").drop("is_final"))
    )
    decoded = join_lookup(pairs, products, ["code"], sizes=products)
    partners = products.toDF("partner_id", "partner_size", "partner")
    return join_lookup(
        decoded, partners, ["partner"], sizes=_join_key_sizes(products, "partner")
    ).select("product_id", "size", "partner_id", "partner_size", "shared")


def _join_key_sizes(products: DataFrame, key: str) -> DataFrame:
    """Return each product's group count, used to estimate skew on the join ``key``."""
    return products.select(F.col("code").alias(key), "size")


def _encode_products(
    memberships: DataFrame, slicer: GroupSlicer, min_shared: int
) -> DataFrame:
    """Return ``product_id``, ``size`` and ``code`` of products in ``min_shared`` or more groups."""
    sizes = materialize(
        group_sizes(memberships, ["product_id"]).filter(F.col("size") >= min_shared)
    )
    wide_flags = (
        slicer.large_groups(memberships)
        .selectExpr("product_id", "1 AS in_wide")
        .distinct()
    )
    code_expr = (
        f"shiftleft(-size, {SIZE_SHIFT}) + 2 * place + zeroifnull(in_wide) AS code"
    )
    return materialize(
        number_rows(sizes, ["product_id"], "place")
        .join(wide_flags, "product_id", "left")
        .selectExpr("product_id", "size", code_expr)
    )


def _rank_frequent_products(products: DataFrame) -> DataFrame:
    """Return ``code`` and a 0-based ``rank`` for the ``RANKED_PRODUCTS`` most frequent products."""
    most_frequent = top_rows(products.select("code"), ["code"], RANKED_PRODUCTS)
    return materialize(most_frequent.selectExpr("code", "smallint(rank - 1) AS rank"))


def _narrow_group_cooccurrences(
    members: DataFrame, ranks: DataFrame, n_partitions: int
) -> DataFrame:
    """Return one row per member (``high``), listing the members of its group with lower codes.

    Ranked partners are listed in ``low_ranks`` and the rest in ``lows``. Each product's rows are
    contiguous, unless they are too many for one task and are salted across partitions.
    """
    n_salts = F.ceil(_decode_size("high") / TASK_ROWS.of(members))
    lows_expr = "IF(n_lower > size(ranks), slice(codes, size(ranks) + 1, n_lower - size(ranks)), NULL)"
    partner_lists = (
        repartition_by_keys(members, ["group_id"], n_partitions)
        .join(F.broadcast(ranks), "code", "left")
        .groupBy("group_id")
        .agg(
            F.sort_array(F.collect_list("code")).alias("codes"),
            F.sort_array(F.collect_list("rank")).alias("ranks"),
        )
        .selectExpr("*", "posexplode(codes) AS (n_lower, high)")
        .filter("n_lower > 0")
        .withColumn("share", F.pmod(F.xxhash64("group_id"), n_salts))
        .selectExpr(
            "high",
            "share",
            "slice(ranks, 1, n_lower) AS low_ranks",
            f"{lows_expr} AS lows",
        )
    )
    rows = (
        repartition_by_keys(partner_lists, ["high", "share"], n_partitions)
        .drop("share")
        .sortWithinPartitions("high")
    )
    # Nulls are smaller than empty arrays, but Spark is slow to convert consecutive nulls to Arrow.
    return rows.withColumn("lows", F.coalesce("lows", F.array()))


def _count_cooccurrences(
    ranked_codes: np.ndarray,
    min_shared: int,
    task_rows: int,
    best: TopPartnersSpec | None,
    batch: pa.Table,
) -> Iterator[Columns]:
    """Yield all partial pair counts, then the qualifying final counts in both directions."""
    high_idx, high_codes = factorize(batch["high"])
    unranked_idx, unranked_codes = factorize(pc.list_flatten(batch["lows"]))
    low_codes = np.r_[ranked_codes, unranked_codes.to_numpy()]
    low_idx = np.r_[
        pc.list_flatten(batch["low_ranks"]).to_numpy(), len(ranked_codes) + unranked_idx
    ]
    lengths = [
        pc.list_value_length(batch[name]).to_numpy() for name in ("low_ranks", "lows")
    ]
    low_idx += np.repeat(np.tile(high_idx, 2) * len(low_codes), np.concatenate(lengths))
    pair_keys, shared = np.unique(low_idx, return_counts=True)
    high_idx, low_idx = np.divmod(pair_keys, len(low_codes))
    high = high_codes.to_numpy()[high_idx]
    low = low_codes[low_idx]
    is_complete = is_interior_group(high_idx, len(high_codes)) & (
        -(high >> SIZE_SHIFT) <= task_rows
    )
    is_final = is_complete & (high & low & 1 == 0)
    yield _build_count_columns(
        high[~is_final], low[~is_final], shared[~is_final], is_final=False
    )
    qualifies = is_final & (shared >= min_shared)
    code = np.r_[high[qualifies], low[qualifies]]
    partner = np.r_[low[qualifies], high[qualifies]]
    shared = np.tile(shared[qualifies], 2)
    selected = slice(None)
    if best is not None:
        scores = best.score(shared, -(code >> SIZE_SHIFT), -(partner >> SIZE_SHIFT))
        selected = top_k_per_group(
            code, scores, partner % (1 << SIZE_SHIFT), best.count
        )
    yield _build_count_columns(
        code[selected], partner[selected], shared[selected], is_final=True
    )


def _build_count_columns(
    code: np.ndarray, partner: np.ndarray, shared: np.ndarray, is_final: bool
) -> Columns:
    flags = np.full(len(code), is_final)
    return {"code": code, "partner": partner, "shared": shared, "is_final": flags}


def _number_groups_by_width(members: DataFrame) -> DataFrame:
    groups = group_sizes(members, ["group_id"]).selectExpr(
        "group_id", "-size AS narrowness"
    )
    numbered = number_rows(groups, ["narrowness", "group_id"], "group_no").drop(
        "narrowness"
    )
    return materialize(join_lookup(members, numbered, ["group_id"]))


def _signatures(wide_members: DataFrame) -> DataFrame:
    """Return each product's wide group count and a 128-bit hash of its set of wide groups."""
    hash_exprs = [
        f"bit_xor(xxhash64({seed}, group_no)) AS half_{seed}" for seed in (1, 2)
    ]
    return wide_members.groupBy("code").agg(
        F.count("*").alias("n_wide"),
        F.expr(f"struct({', '.join(hash_exprs)}) AS signature"),
    )


class _WideGroups:
    """Candidate generation and bitmap-based counting for wide groups.

    Candidates are pairs that could reach ``min_shared`` through wide groups alone. With groups
    ordered widest first, the last group such a pair shares has at least ``min_shared - 1`` shared
    groups before it, so each product can skip that many of its widest groups (prefix filtering).
    """

    def __init__(
        self,
        members: DataFrame,
        slicer: GroupSlicer,
        products: DataFrame,
        min_shared: int,
        prune_products: Pruning,
        prune_partners: Pruning,
    ):
        members = _number_groups_by_width(members)
        self._products = products
        self._bitmaps = materialize(
            members.groupBy("code", F.expr("group_no div 64 AS word")).agg(
                F.expr("bit_or(shiftleft(1L, int(group_no % 64))) AS bits")
            )
        )
        product_stats = materialize(products.join(_signatures(members), "code"))
        roles = (
            prune_products(product_stats)
            .selectExpr("code", "true AS asks")
            .join(
                prune_partners(product_stats).selectExpr("code", "true AS answers"),
                "code",
                "full",
            )
        )
        if min_shared > 1:
            widest = top_rows(members, ["group_no"], min_shared - 1, ["code"])
            members = members.join(widest, ["code", "group_no"], "left_anti")
        self.proposers = materialize(
            members.join(roles, "code").withColumnRenamed("code", "high")
        )
        self._slices = materialize(
            slicer.deal(self.proposers, "high", "slice")
            .groupBy("group_id", "slice")
            .agg(
                F.expr("collect_list(IF(asks, high, NULL)) AS asking"),
                F.expr("collect_list(IF(answers, high, NULL)) AS answering"),
            )
        )

    def propose(self, members: DataFrame) -> DataFrame:
        """Generate candidate partner lists for ``members``, with ``shared`` initialized to 0."""
        partners_expr = (
            "array_union(IF(asks, answering, array()), IF(answers, asking, array()))"
        )
        return join_lookup(members, self._slices, ["group_id"]).selectExpr(
            "high", f"filter({partners_expr}, low -> low < high) AS lows", "0 AS shared"
        )

    def complete(self, counts: DataFrame) -> DataFrame:
        """Add wide-group co-occurrences to ``counts`` by intersecting each pair's bitmaps.

        Each word of the less frequent product's bitmap is joined to its partner's matching word.
        """
        high_bitmaps = self._bitmaps.toDF("high", "word", "high_bits")
        low_bitmaps = self._bitmaps.toDF("low", "word", "low_bits")
        words = join_lookup(
            counts,
            high_bitmaps,
            ["high"],
            "left",
            _join_key_sizes(self._products, "high"),
        )
        return (
            join_lookup(
                words.fillna({"word": -1}), low_bitmaps, ["low", "word"], "left"
            )
            .groupBy("low", "high")
            .agg(
                F.expr(
                    "max(shared) + zeroifnull(sum(bit_count(low_bits & high_bits))) AS shared"
                )
            )
        )
