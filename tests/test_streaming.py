"""Test streaming jobs with late-arriving data, replayed batches and long-running streams."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketcover.runtime import create_local_df
from basketcover.sources.tables import SCHEMAS
from basketcover.streaming import clustering
from basketcover.streaming.monitoring import DailyObjective, HourlyLoads, OutlierAlerts
from basketcover.streaming.replay import (
    split_by_range,
    replay_lines,
    replay_rows,
    split_by_hash,
)
from basketcover.streaming.retail import LivePopularity, NewPairs, WeeklyTopProducts
from tests import naive
from tests.support import (
    assert_rows_equal,
    generate_clustered_points,
    make_invoice_row,
    create_invoices_df,
    generate_lattice_points,
    create_lines_df,
    create_points_df,
    generate_random_invoices,
    collect_sorted_rows,
)


def delete_last_checkpoint_commit(job):
    """Simulate a failure after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def assert_batching_invariant(df, split_column, job_factory, tmp_path):
    single_batch_rows = collect_sorted_rows(
        replay_rows([df], partial(job_factory, f"{tmp_path}/once"))
    )
    first_batch, *remaining_batches = split_by_hash(df, split_column, 2)
    create_job = partial(job_factory, f"{tmp_path}/parts")
    replay_rows([first_batch], create_job)
    delete_last_checkpoint_commit(create_job())
    resumed_df = replay_rows([*remaining_batches, df.limit(0)], create_job)
    assert collect_sorted_rows(resumed_df) == single_batch_rows != []


@pytest.mark.parametrize(
    "job, options", [(LivePopularity, ()), (WeeklyTopProducts, (2,))]
)
def test_invoice_jobs_resume_without_double_counting(spark, tmp_path, job, options):
    invoices_df = create_invoices_df(spark, generate_random_invoices(500))
    assert_batching_invariant(
        invoices_df,
        "transaction_id",
        lambda folder: job(spark, folder, *options),
        tmp_path,
    )


def test_weekly_top_products_backfill_writes_state_snapshots_without_changelogs(
    spark, tmp_path
):
    invoices_df = create_invoices_df(spark, generate_random_invoices(50))
    replay_rows([invoices_df], partial(WeeklyTopProducts, spark, str(tmp_path), 2))
    state_file_suffixes = {
        path.suffix for path in tmp_path.glob("checkpoint/state/**/*")
    }
    assert ".sst" in state_file_suffixes
    assert ".changelog" not in state_file_suffixes


def test_weekly_top_products_preserves_buyer_state_across_live_runs_and_backfills(
    spark, tmp_path
):
    monday, sunday = "2023-05-01", "2023-05-07 23:59"
    create_job = partial(WeeklyTopProducts, spark, str(tmp_path), 2)
    input_dir = f"{tmp_path}/inbox"

    def run_live(rows):
        create_invoices_df(spark, rows).write.mode("append").parquet(input_dir)
        query = create_job().start(
            spark.readStream.schema(SCHEMAS["invoice_lines"]).parquet(input_dir)
        )
        query.processAllAvailable()
        query.stop()

    initial_rows = [make_invoice_row(product, 1, time=monday) for product in "AABC"]
    invalid_rows = [
        make_invoice_row(None, 2, time=monday),
        make_invoice_row("B", None, time=monday),
        make_invoice_row("B", 2),
    ]
    late_rows = [
        make_invoice_row("C", 2, time=sunday),
        make_invoice_row("B", 3, -1, sunday),
    ]
    run_live(initial_rows)
    replay_rows(
        [
            create_invoices_df(spark, rows)
            for rows in (initial_rows + invalid_rows + late_rows, [])
        ],
        create_job,
    )
    run_live([*initial_rows, *late_rows, make_invoice_row("C", 3, time=sunday)])
    assert_rows_equal(
        create_job().result(),
        [(date(2023, 5, 1), 1, "C", 3), (date(2023, 5, 1), 2, "A", 1)],
    )


@pytest.mark.parametrize(
    "job, options", [(OutlierAlerts, (5.0,)), (HourlyLoads, ()), (DailyObjective, (3,))]
)
def test_point_jobs_resume_without_double_counting(spark, tmp_path, job, options):
    event_time = F.expr(
        "timestampadd(HOUR, point_id % 7 * 9, timestamp_ntz'2023-03-12 02:30')"
    )
    points_df = create_points_df(
        spark, {**generate_lattice_points(150), 900: (1,)}
    ).withColumn("recorded_at", event_time)
    centers_df = create_points_df(
        spark, generate_lattice_points(4, seed=1), "center_id"
    )
    assert_batching_invariant(
        points_df,
        "point_id",
        lambda folder: job(centers_df, 2, folder, *options),
        tmp_path,
    )


def test_new_pairs_deduplicates_and_quarantines_malformed_lines(spark, tmp_path):
    # All lines are synthetic test data, including the malformed one.
    first_batch = create_lines_df(
        spark, {"a": ["T,A,,1,,,7,North", "broken", "T,B,,1,,,7,North\r"]}
    )
    second_batch = create_lines_df(
        spark, {"b": ["T,A,,1,,,007,North", "T,A,,1,,,8,North"]}
    )
    create_job = partial(NewPairs, spark, str(tmp_path), "North")
    replay_lines([first_batch], create_job)
    delete_last_checkpoint_commit(create_job())
    assert_rows_equal(replay_lines([second_batch], create_job), [("A", 7), ("A", 8)])
    assert collect_sorted_rows(create_job().quarantine.read(), "line", "reason") == [
        ("broken", "field_count")
    ]


def has_feasible_assignment(points, coreset):
    """Check that each representative can be assigned exactly `weight` points within its `reach`."""
    assignments = {row.point_id: [] for row in coreset}

    def try_assign(point_id, visited):
        for row in coreset:
            within_reach = (
                naive.distance(points[point_id], points[row.point_id]) <= row.reach
            )
            if not within_reach or row.point_id in visited:
                continue
            visited.add(row.point_id)
            assigned_ids = assignments[row.point_id]
            if len(assigned_ids) == row.weight:
                reassigned_id = next(
                    (
                        other_id
                        for other_id in assigned_ids
                        if try_assign(other_id, visited)
                    ),
                    None,
                )
                if reassigned_id is None:
                    continue
                assigned_ids.remove(reassigned_id)
            assigned_ids.append(point_id)
            return True
        return False

    total_weight_matches = sum(row.weight for row in coreset) == len(points)
    return total_weight_matches and all(
        try_assign(point_id, set()) for point_id in points
    )


@pytest.mark.parametrize(
    "points",
    [{n: (1.1**n, 0.0) for n in range(60)}, generate_clustered_points(60)],
    ids=["drifting", "clusters"],
)
def test_running_coreset_respects_size_limit_and_8_approximation_bound(
    spark, tmp_path, points
):
    create_job = partial(clustering.RunningCoreset, spark, 2, str(tmp_path), size=3)
    coreset = replay_rows(
        split_by_range(create_points_df(spark, points), "point_id", 6), create_job
    ).collect()
    assert len(coreset) <= 3
    assert min(row.weight for row in coreset) >= 1
    assert has_feasible_assignment(points, coreset)
    assert max(row.reach for row in coreset) <= 8 * naive.compute_optimal_objective(
        points, 3, 0
    )
    assert len(create_job().table.versions()) == 2


def test_running_coreset_covers_points_missing_from_summary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        clustering, "summarize", lambda df, _: df.orderBy("point_id").limit(2)
    )
    points = {0: (0.0,), 1: (1.0,), 2: (1.0,), 3: (50.0,), 4: (51.0,)}
    create_job = partial(clustering.RunningCoreset, spark, 1, str(tmp_path), size=2)
    coreset = replay_rows([create_points_df(spark, points)], create_job).collect()
    assert has_feasible_assignment(points, coreset)
    assert max(row.reach for row in coreset) <= 8


def test_recent_centers_accepts_late_points_and_drops_expired_partitions(
    spark, tmp_path
):
    def create_batch(day_by_point_id):
        rows = [
            (point_id, [point_id * 1.0, 0.0], day and datetime(2023, 5, day))
            for point_id, day in day_by_point_id.items()
        ]
        return create_local_df(spark, rows, SCHEMAS["pickups"])

    create_job = partial(
        clustering.RecentCenters, spark, 2, str(tmp_path), k=1, z=1, days=2
    )
    assert replay_rows([create_batch({0: None})], create_job).isEmpty()
    batches = [{500: 1, 10: 2}, {11: 3, 90: 3}, {12: 2, 600: 1}]
    for day_by_point_id in batches:
        delete_last_checkpoint_commit(create_job())
        row = replay_rows([create_batch(day_by_point_id)], create_job).first()
    window_points = {point_id: (point_id, 0) for point_id in (10, 11, 12, 90)}
    assert (row.window_end, row.n_points) == (date(2023, 5, 3), 4)
    assert (
        row.objective
        == naive.objective(
            window_points, naive.select_points(window_points, row.center_ids), 1
        )
        <= 6
    )
    assert collect_sorted_rows(create_job().window.read(), "point_id") == [
        (10,),
        (11,),
        (12,),
        (90,),
    ]
    day_partitions = {path.name for path in tmp_path.glob("*/*/day=*")}
    assert day_partitions == {"day=2023-05-02", "day=2023-05-03"}
    assert len(create_job().table.versions()) == 2
