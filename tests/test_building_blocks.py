"""Tests for the skew-handling helpers and the shared checkpoint directory."""

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketcover import limits, runtime
from basketcover.operators import ranking
from basketcover.operators.batches import cogroup_slices, map_batches
from basketcover.operators.skew import (
    GroupSlicer,
    collect_if_small,
    group_sizes,
    salted_join,
)
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has the first 600 rows and keys 1 to 30 have ten each."""
    return spark.range(900).selectExpr(
        "id AS point_id", "greatest(id div 10 - 59, 0) AS key"
    )


def count_rows(*tables):
    yield {"n": [tables[0].num_rows], "n_side": [tables[-1].num_rows]}


@pytest.mark.parametrize("threshold", [1000, 1])
@pytest.mark.parametrize("merge_rows", [1000, 1])
def test_top_rows_are_independent_of_stage_count(spark, skewed, threshold, merge_rows):
    settings = {
        ranking.GROUP_LIMIT_SETTING: threshold,
        limits.MERGE_ROWS.setting: merge_rows,
    }
    with runtime.session_settings(spark, {**settings, runtime.SHUFFLE_SETTING: 4}):
        assert_rows_equal(
            ranking.top_rows(skewed, ["point_id"], 2), [(0, 0, 1), (1, 0, 2)]
        )
        top_df = ranking.top_rows(skewed, [F.desc("point_id")], 2, ["key"]).filter(
            "key < 2"
        )
        assert_rows_equal(top_df, [(599, 0, 1), (598, 0, 2), (609, 1, 1), (608, 1, 2)])


def test_rows_are_numbered_without_gaps(skewed, any_sizing):
    numbered_df = ranking.number_rows(
        skewed.filter("point_id % 2 = 0"), ["point_id"], "n", ["key"]
    )
    expected = [(n, (n if n < 600 else n % 10) // 2) for n in range(0, 900, 2)]
    assert collect_sorted_rows(numbered_df, "point_id", "n") == expected


def test_running_totals_accumulate_across_hot_key_partitions(spark, skewed):
    df = skewed.withColumn("rare", F.expr("IF(point_id = 5, 5, NULL)"))
    with runtime.session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        totals_df = ranking.running_totals(
            df, ["key"], "point_id", {"s": "point_id"}, {"m": "rare"}
        )
    expected = [
        (s, 5 if n >= 5 else None) for n, s in enumerate(accumulate(range(600)))
    ]
    assert collect_sorted_rows(totals_df.filter("key = 0"), "s", "m") == expected


@pytest.mark.parametrize(
    "rank, value", [(1, 30), (11, 29), (300, 1), (301, 0), (900, 0), (901, None)]
)
def test_nth_largest_counts_duplicate_values(skewed, rank, value):
    assert ranking.nth_largest(skewed, "key", rank, 900) == value


def test_only_hot_key_is_salted(skewed):
    slicer = GroupSlicer(skewed, ["key"], 100)
    sizes = collect_sorted_rows(
        group_sizes(slicer.deal(skewed, "point_id", "slice"), ["key", "slice"]), "size"
    )
    assert (
        slicer.small_groups(skewed).count(),
        slicer.large_groups(skewed).count(),
    ) == (300, 600)
    assert len(sizes) == 36
    assert max(sizes) < (150,)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, skewed, tight_tasks):
    sizes_df = group_sizes(skewed, ["key"])
    shuffle_join_settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with runtime.session_settings(spark, shuffle_join_settings):
        joined_df = salted_join(skewed, sizes_df, ["key"], sizes_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(sizes_df, "key")
        )
        key_partitions = collect_sorted_rows(
            joined_df.select("key", F.spark_partition_id())
        )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_map_batches_limits_batch_size(skewed, tight_tasks):
    sizes = [
        row.n
        for row in map_batches(skewed.coalesce(1), count_rows, ["n int"]).collect()
    ]
    assert sum(sizes) == 900
    assert max(sizes) < 80


def test_cogroup_replicates_side_input_to_every_slice(skewed, tight_tasks):
    side_df = skewed.filter("point_id < 3")
    slice_counts = cogroup_slices(
        skewed, side_df, count_rows, ["n int", "n_side int"], ["key"]
    ).collect()
    assert sum(row.n for row in slice_counts) == 600
    assert all(row.n < 80 and row.n_side == 3 for row in slice_counts)


def test_settings_are_restored_after_an_error(spark):
    overrides = {runtime.SHUFFLE_SETTING: 11, "spark.basketcover.unheardOf": 1}
    with pytest.raises(ZeroDivisionError), runtime.session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in overrides] == ["3", None]


def test_scratch_paths_are_under_checkpoint_directory(spark):
    assert runtime.scratch_path(spark, "a").startswith(
        spark.conf.get(runtime.CHECKPOINT_SETTING)
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', {0} * 8)",
        "sequence(1, {0})",
        "map(1, array(struct(space({0} * 8))))",
    ],
)
def test_wide_rows_are_collected_only_within_broadcast_byte_limit(spark, value):
    with runtime.session_settings(spark, {limits.BROADCAST_BYTES.setting: 10_000}):
        small_df, oversized_df = (
            spark.range(10).selectExpr(value.format(n)) for n in (100, 150)
        )
        assert collect_if_small(small_df).num_rows == 10
        assert collect_if_small(oversized_df) is None


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = runtime.materialize(spark.range(5))
    for _ in range(30):
        df = runtime.materialize(df.join(df.toDF("id"), "id"))
        estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        assert estimate.bit_length() <= runtime.ESTIMATE_BITS
    assert collect_sorted_rows(df) == [(row_id,) for row_id in range(5)]
