"""End-to-end job tests: reports, stored output, reruns and failures. Invoice data is synthetic."""

import gzip
from datetime import date
from itertools import islice

import pytest
from pyspark.sql import functions as F

from basketcover.errors import (
    InvalidArgumentError,
    InvalidLineError,
    ReconciliationError,
)
from basketcover.jobs import clustering, experiments, kcenter, loading, popularity
from basketcover.jobs.cleaning import clean_point_files
from basketcover.jobs.deliveries import PopularityStore
from basketcover.jobs.exports import ExportLedger
from basketcover.jobs.transactions import write_transactions
from basketcover.operators.centers import search, two_round
from basketcover.operators.centers.search import center_rows
from basketcover.operators.centers.two_round import solve_coresets, share_coresets
from basketcover.sinks.tables import SnapshotTable, UpsertTable
from basketcover.sources.text import read_lines, read_numbered_lines
from tests import naive
from tests.support import (
    assert_rows_equal,
    generate_clustered_points,
    make_invoice_row,
    create_invoices_df,
    generate_lattice_points,
    create_lines_df,
    create_points_df,
    collect_sorted_rows,
)

INVOICE_LINES = [
    "T1,7001,CUP, 2,2024-01-09 6:13,1.5,1,North",
    "T1,7001,CUP, 2,2024-01-09 6:13,1.5,1,North",
    "T2,7001,CUP,1,,,01,South",
    "T3,7001,CUP,1,,,2,South",
    "T4,300001,POT,1,,,2,North",
    "R5,300001,POT,-1,,,2,North",
    "T6,8000,PAN,1,,,3,north",
    "T7,9000,LID,0,,,3,North",
    "T8,cut off",
]


@pytest.fixture
def lines(spark):
    return create_lines_df(spark, {"day": INVOICE_LINES})


def to_csv_lines(points):
    return [",".join(map(repr, coords)) for coords in points.values()]


def test_top_products_break_ties_by_id(lines):
    report = popularity.report_popularity(lines, top=2, partitions=5)
    assert_rows_equal(report.as_table(), [(1, "7001", 2, 9, 4), (2, "300001", 1, 9, 4)])


def test_listing_filters_by_exact_country_and_sorts_lexicographically(lines):
    report = popularity.report_popularity(lines, top=0, country="North")
    assert report.products.collect() == [(1, "300001", 1), (2, "7001", 1)]
    assert (report.n_lines, report.n_pairs) == (9, 2)


def test_listing_raises_on_reconciliation_mismatch(lines, monkeypatch):
    count_buyers = popularity.count_buyers
    monkeypatch.setattr(
        popularity, "count_buyers", lambda df: count_buyers(df).limit(1)
    )
    with pytest.raises(ReconciliationError):
        popularity.report_popularity(lines, top=0)


@pytest.mark.parametrize("bad", [{"top": -1}, {"partitions": 0}, {"country": ""}])
def test_popularity_rejects_invalid_arguments(lines, bad):
    with pytest.raises(InvalidArgumentError):
        popularity.report_popularity(lines, **{"top": 1, **bad})


def test_strict_mode_raises_on_invalid_line(spark, lines):
    with pytest.raises(InvalidLineError, match="cut off"):
        popularity.report_popularity(lines, top=1, strict=True)
    with pytest.raises(InvalidLineError, match="wrong_dimension"):
        kcenter.run_plain(
            create_lines_df(spark, {"a": ["1,2", "3"]}), 1, 0, strict=True
        )


def test_incremental_load_adds_only_new_files(spark, lines, tmp_path):
    extended_df = create_lines_df(
        spark, {"day": INVOICE_LINES, "next day": INVOICE_LINES[-2:]}
    )
    loads = [
        loading.load_invoices(df, str(tmp_path)) for df in (lines, lines, extended_df)
    ]
    assert [(load.n_loaded, load.n_quarantined) for load in loads] == [
        (8, 1),
        (0, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(loads[0].quarantined) == [
        ("day", 8, "T8,cut off", "field_count")
    ]


def test_reloading_modified_file_fails_reconciliation(spark, tmp_path):
    first_load = loading.load_points(
        create_lines_df(spark, {"a": ["1,2", "?", "3,4"]}), str(tmp_path)
    )
    assert collect_sorted_rows(first_load.loaded) == [
        (0, "a", 0, [1, 2], 1),
        (2, "a", 1, [3, 4], 1),
    ]
    with pytest.raises(ReconciliationError):
        loading.load_points(create_lines_df(spark, {"a": ["1,2"]}), str(tmp_path))


def test_batch_merge_is_idempotent(spark, tmp_path):
    store = PopularityStore(spark, str(tmp_path))
    batch_df = create_invoices_df(
        spark,
        [make_invoice_row("A", 1), make_invoice_row("A", 2), make_invoice_row("C", 1)],
    )
    store.merge(
        create_invoices_df(spark, [make_invoice_row("A", 1), make_invoice_row("B", 1)])
    )
    assert_rows_equal(
        store.merge(batch_df), [("A", 1, 1, 2), ("B", 1, 0, 1), ("C", 0, 1, 1)]
    )
    assert_rows_equal(
        store.merge(batch_df), [("A", 2, 0, 2), ("B", 1, 0, 1), ("C", 1, 0, 1)]
    )
    assert store.pairs.versions() == store.popularity.versions() == [0, 1]


def test_merge_recovers_from_failure_between_table_writes(spark, tmp_path):
    interrupted_store = PopularityStore(spark, str(tmp_path))
    batch_df = create_invoices_df(spark, [make_invoice_row("A", 2)])
    interrupted_store.merge(create_invoices_df(spark, [make_invoice_row("A", 1)]))
    interrupted_store.pairs.insert_missing(batch_df.select("product_id", "customer_id"))
    assert_rows_equal(
        PopularityStore(spark, str(tmp_path)).merge(batch_df), [("A", 1, 1, 2)]
    )


def test_plain_job_matches_brute_force_per_file(spark):
    files = {
        "plane": generate_clustered_points(60),
        "ties": generate_lattice_points(30, 4),
        "one": {0: (1.0,)},
    }
    lines_by_file = {
        name: ["# header", *to_csv_lines(points)] for name, points in files.items()
    }
    result = kcenter.run_plain(
        create_lines_df(spark, {**lines_by_file, "none": ["?"]}), 3, 2
    )
    expected = []
    for name, points in files.items():
        trace = naive.radius_search(points, dict.fromkeys(points, 1), 3, 2)
        centers = naive.select_points(points, [center[0] for center in trace[-1][1]])
        search_stats = trace[0][0], trace[-1][0], len(trace)
        expected.append(
            (name, len(points), *search_stats, naive.objective(points, centers, 2))
        )
    assert_rows_equal(
        result.files.drop("dimension", "n_centers", "center_ids", "center_features"),
        expected,
    )
    assert list(result.seconds) == ["reading", "solving", "objective"]


def test_point_set_uses_tiled_search_even_for_small_input(spark, monkeypatch):
    monkeypatch.setattr(
        search, "map_groups", lambda *_: pytest.fail("searched in one task")
    )
    points = generate_clustered_points(60, 2)
    radius, centers, *_ = naive.radius_search(points, dict.fromkeys(points, 1), 3, 4)[
        -1
    ]
    result_df = kcenter.solve_point_set(create_points_df(spark, points), k=3, z=4)
    assert_rows_equal(
        result_df.select("center_order", "point_id", "covered_weight", "final_radius"),
        [(n, center[0], center[2], radius) for n, center in enumerate(centers, 1)],
    )


def test_two_round_job_meets_approximation_bound_per_file(spark):
    files = {
        "plane": generate_clustered_points(70, n_clusters=2, n_far=2),
        "ties": generate_lattice_points(60, 3),
    }
    lines_df = create_lines_df(
        spark, {name: to_csv_lines(points) for name, points in files.items()}
    )
    all_points = dict(
        enumerate(coords for points in files.values() for coords in points.values())
    )
    reports = kcenter.run_two_round(lines_df, 2, 2, n_shares=4).files.collect()
    assert sorted(row.dimension for row in reports) == [2, 3]
    for row in reports:
        points = files[row.file_name]
        assert row.objective == naive.objective(
            points, naive.select_points(all_points, row.center_ids), 2
        )
        assert row.objective <= 24 * naive.compute_optimal_objective(points, 2, 2)
        assert row.initial_radius in (0, row.final_radius / 2 ** (row.guesses - 1))


def test_parameter_sweep_matches_individual_runs(spark, tmp_path):
    points = generate_clustered_points(300, 3)
    points_df = create_points_df(spark, points)
    expected = []
    configs = [
        experiments.Setting(*values) for values in [(2, 1, 3), (4, 3, 3), (4, 0, 5)]
    ]
    for k, z, n_partitions in configs:
        coresets_df = share_coresets(points_df, k + z + 1, n_partitions)
        center_ids = [
            row.center_id
            for row in center_rows(solve_coresets(coresets_df, k, z)).collect()
        ]
        objective = naive.objective(points, naive.select_points(points, center_ids), z)
        expected.append(
            (k, z, n_partitions, 300, coresets_df.count(), center_ids, objective)
        )
    experiments.run_parameter_sweep(points_df, configs, f"{tmp_path}/sweep")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/sweep"), expected)


def test_solver_comparison_reports_objective_ratio(spark):
    lines_df = create_lines_df(
        spark, {"a": to_csv_lines(generate_clustered_points(80)), "flat": ["1,1"] * 9}
    )
    clustered, constant = (
        experiments.compare_solvers(lines_df, 4, 3, 2).orderBy("file_name").collect()
    )
    assert (
        clustered.objective_ratio
        == clustered.two_round_objective / clustered.plain_objective
    )
    assert (
        clustered.coreset_size,
        constant.coreset_size,
        constant.objective_ratio,
    ) == (16, 2, 1)


def test_scaling_benchmark_computes_speedup_per_workload(spark, tmp_path):
    lines_df = create_lines_df(
        spark, {"a": to_csv_lines(generate_clustered_points(80))}
    )
    experiments.run_scaling_benchmark(lines_df, 4, 3, [2], str(tmp_path))
    result_df = experiments.run_scaling_benchmark(lines_df, 4, 3, [5, 2], str(tmp_path))
    baseline, rerun, other_run = result_df.orderBy("n_shares", "study_no").collect()
    assert (baseline[:6], other_run[:6]) == ((1, 4, 4, 3, 2, 80), (1, 4, 4, 3, 5, 80))
    assert (rerun.speedup, other_run.speedup) == (
        baseline.total_seconds / rerun.total_seconds,
        1,
    )
    assert 0 < other_run.coresets_seconds < other_run.total_seconds


# Two clusters with point spacings of 1 and 2, plus an outlier. The initial radius is half
# the minimum pairwise distance.
POINT_LINES_1D = ["0", "1", "2", "20", "22", "24", "100"]


@pytest.mark.parametrize(
    "k, z, outcome",
    [
        (2, 1, (0.5, 2.0, 3, [0, 4], 2.0)),
        (2, 2, (0.5, 1.0, 2, [1, 3], 2.0)),
        (1, 1, (0.5, 8.0, 5, [0], 24.0)),
        (1, 0, (0.5, 64.0, 8, [0], 100.0)),
    ],
)
def test_plain_job_matches_hand_computed_values(spark, k, z, outcome):
    report_df = kcenter.run_plain(
        create_lines_df(spark, {"line": POINT_LINES_1D}), k, z
    ).files
    columns = ["initial_radius", "final_radius", "guesses", "center_ids", "objective"]
    assert collect_sorted_rows(report_df, *columns) == [outcome]


def test_two_round_job_matches_hand_computed_values(spark):
    """The coreset is 0, 100, 24 and 20, with weights 3, 1, 2 and 1."""
    report_df = kcenter.run_two_round(
        create_lines_df(spark, {"line": POINT_LINES_1D}), 2, 1, n_shares=1
    ).files
    columns = ["initial_radius", "final_radius", "guesses", "center_ids", "objective"]
    assert collect_sorted_rows(report_df, *columns) == [(2.0, 2.0, 1, [0, 5], 4.0)]


@pytest.mark.parametrize("provable", [True, False])
def test_oversized_partitions_meet_approximation_bound(
    spark, tight_tasks, monkeypatch, provable
):
    points = dict(enumerate(generate_clustered_points(150, n_clusters=3).values()))
    exact_calls = []

    def spy_exact_coresets(*args):
        exact_calls.append(args)
        return share_coresets(*args)

    monkeypatch.setattr(kcenter, "share_coresets", spy_exact_coresets)
    monkeypatch.setattr(two_round, "GUARANTEE", 24 * provable)
    lines_df = create_lines_df(spark, {"a": to_csv_lines(points)})
    (row,) = kcenter.run_two_round(lines_df, 2, 3, n_shares=2).files.collect()
    assert row.objective == naive.objective(
        points, naive.select_points(points, row.center_ids), 3
    )
    assert row.objective <= 24 * naive.compute_optimal_objective(points, 2, 3)
    assert len(exact_calls) == (not provable)


def test_single_gzip_file_is_repartitioned_to_requested_count(spark, tmp_path):
    (tmp_path / "lines.gz").write_bytes(gzip.compress(b"1,2\n" * 100))
    for reader in (read_lines, read_numbered_lines):
        partition_sizes_df = (
            reader(spark, str(tmp_path), partitions=4)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert collect_sorted_rows(partition_sizes_df, "count") == [(25,)] * 4


@pytest.mark.parametrize("load", [loading.load_invoices, loading.load_points])
def test_load_scans_input_once_and_skips_unrelated_stored_files(
    spark, lines, tmp_path, load
):
    load(create_lines_df(spark, {"earlier": [*INVOICE_LINES, "1,2"]}), str(tmp_path))
    for part_file in tmp_path.glob("*/version=0/part-*"):
        part_file.write_text("corrupted on purpose for the test")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    result = load(lines.mapInArrow(count_rows, lines.schema), str(tmp_path))
    assert (
        rows_read.value == result.n_loaded + result.n_quarantined == len(INVOICE_LINES)
    )


def test_builds_transactions_from_gzip_archive(spark, tmp_path):
    extra_lines = [
        ",7001,CUP,1,,,2,South",
        "T4,8000,PAN,-2147483648,,,2,North",
        "T4,10,MUG,3,,,2,North",
    ]
    (tmp_path / "archive.gz").write_bytes(
        gzip.compress("\n".join(INVOICE_LINES + extra_lines).encode())
    )
    report = write_transactions(spark, f"{tmp_path}/archive.gz", f"{tmp_path}/out", 4)
    assert report[1:] == (12, 10, 2)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/transactions")) == [
        ("R5", 2, 1, [], 0, 1),
        ("T1", 1, 2, ["7001"], 4, 0),
        ("T2", 1, 1, ["7001"], 1, 0),
        ("T3", 2, 1, ["7001"], 1, 0),
        ("T4", 2, 3, ["10", "300001"], 4, 2**31),
        ("T6", 3, 1, ["8000"], 1, 0),
        ("T7", 3, 1, [], 0, 0),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantined")
    assert collect_sorted_rows(quarantined_df, "reason") == [
        ("field_count",),
        ("transaction",),
    ]


def test_cleaning_removes_invalid_lines_and_outliers_and_preserves_order(
    spark, tmp_path
):
    valid_lines = [f" {n % 7}.0,+{n}e-2" for n in range(60)]
    text = "\n".join(
        ["x,y", *valid_lines[:30], "", "900,900", "1,2,3", *valid_lines[30:]]
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b+.txt").write_text(text)
    (tmp_path / "in/a.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "in/words").write_text("none")
    status_df = clean_point_files(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", 1, 1, n_shares=4
    )
    rejected_lines = [(1, "invalid"), (32, "invalid"), (33, "outlier"), (34, "invalid")]
    expected = [
        (name, *line) for name in ("in/a b+.txt", "in/a.gz") for line in rejected_lines
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantined")
    for df in (status_df.filter("status != 'kept'"), quarantined_df):
        actual = collect_sorted_rows(df, "file_name", "line_no", "status")
        assert actual == [*expected, ("in/words", 1, "invalid")]
    partition_dirs = list(tmp_path.glob("out/kept/file_name=*"))
    cleaned_texts = [
        "".join(part.read_text() for part in sorted(path.glob("part-*")))
        for path in partition_dirs
    ]
    assert [text.splitlines() for text in cleaned_texts] == [valid_lines, valid_lines]


@pytest.mark.parametrize("stopped", [False, True])
def test_withdrawal_keeps_buyers_present_in_other_exports(
    spark, tmp_path, monkeypatch, stopped
):
    monkeypatch.setattr(UpsertTable, "full_every", 2)
    purchases = [
        ("A", 1, 1),
        ("A", 1, 2),
        ("A", 2, 2),
        ("A", 2, 3),
        ("B", 1, 3),
        ("C", 1, 4),
    ]
    rows = [
        (*make_invoice_row(product, buyer)[:-1], date(2023, 5, day))
        for product, buyer, day in purchases
    ]
    ledger = ExportLedger(spark, str(tmp_path))
    date_range = (date(2023, 5, 2), date(2023, 5, 3))
    for batch in (rows[:3], rows):
        ledger.record(create_invoices_df(spark, batch))
    if stopped:
        ledger.popularity.write = lambda *_: pytest.fail("stopped")
        with pytest.raises(pytest.fail.Exception):
            ledger.withdraw(*date_range)
    ledger = ExportLedger(spark, str(tmp_path))
    assert_rows_equal(
        ledger.withdraw(*date_range), [("A", 2, 1, 1), ("B", 1, 1, 0), ("C", 1, 0, 1)]
    )
    assert_rows_equal(ledger.withdraw(*date_range), [("A", 1, 0, 1), ("C", 1, 0, 1)])
    assert collect_sorted_rows(ledger.pairs()) == [("A", 1), ("C", 1)]
    assert ledger.evidence.next_version() == ledger.popularity.next_version() == 3


def test_clustering_writes_centers_and_labels(spark, tmp_path):
    points = generate_clustered_points(200)
    clustering.cluster_and_write(create_points_df(spark, points), 4, 3, str(tmp_path))
    centers_df = spark.read.parquet(f"{tmp_path}/centers")
    centers = dict(collect_sorted_rows(centers_df, "center_point_id", "features"))
    ranking = enumerate(naive.rank_by_distance(points, centers))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/points"),
        [(*row, rank < 3) for rank, row in ranking],
    )


def test_traversal_resumes_from_checkpoint(spark, tmp_path, tight_tasks, monkeypatch):
    points = generate_clustered_points(500, n_clusters=1)
    confirm_picks = clustering.confirm_picks
    points_df = create_points_df(spark, points)

    def fail_after_first_scan(*args, **kwargs):
        yield from islice(confirm_picks(*args, **kwargs), 1)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clustering, "confirm_picks", fail_after_first_scan)
        clustering.traverse_with_checkpoints(points_df, 25, str(tmp_path))
    assert 0 < SnapshotTable(spark, str(tmp_path)).read().count() < 25

    expected = [center[:3] for center in naive.farthest_first_traversal(points, 25)]
    assert_rows_equal(
        clustering.traverse_with_checkpoints(points_df, 25, str(tmp_path)).drop(
            "features"
        ),
        expected,
    )
    restored_df = clustering.traverse_with_checkpoints(
        points_df.limit(0), 5, str(tmp_path)
    )
    assert_rows_equal(restored_df.drop("features"), expected[:5])
