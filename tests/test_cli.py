"""Tests for the command-line interface, using synthetic text files."""

import pytest

from basketcover.cli import main
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``{0}`` to ``tmp_path`` and returns (status, output)."""
    (tmp_path / "invoices").mkdir()
    (tmp_path / "invoices/day.csv").write_text(
        "T,A,,1,,,1,North\r\nT,B,,1,,,1,South\nbroken\n"
    )
    (tmp_path / "points.txt").write_text("0,0\n0,1\n10,0\n10,2\n99,99\n")

    def run_command(command):
        status = main(command.format(tmp_path).split())
        return status, "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize(
    "command",
    [
        "",
        "popularity x",
        "popularity x -H -1",
        "kcenter x -k 0 -z 1",
        "kcenter x -k 1 -z 1 -L two",
    ],
)
def test_missing_or_invalid_arguments_are_rejected(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_popularity_prints_counts_and_writes_products(spark, run, tmp_path):
    status, output = run("popularity {0}/invoices -K 2 -H 0 -S North --output {0}/out")
    assert status == 0
    assert "lines: 3\npairs: 1\nskipped: 1" in output
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, "A", 1)]


@pytest.mark.parametrize("shares, phase", [("", "solving"), ("-L 2", "coresets")])
def test_kcenter_prints_timings_and_writes_report(spark, run, tmp_path, shares, phase):
    _, output = run(
        "kcenter {0}/points.txt -k 2 -z 1 --strict --output {0}/out " + shares
    )
    report = spark.read.parquet(f"{tmp_path}/out").first()
    assert "k: 2\nz: 1" in output
    assert "points: 5\nskipped: 0" in output
    assert f"{phase}: " in output
    assert (report.n_points, report.dimension) == (5, 2)


@pytest.mark.parametrize(
    "command, status, text",
    [
        (
            "popularity {0}/invoices -H 1 --strict",
            1,
            "invalid line (field_count): 'broken'",
        ),
        ("popularity {0}/nowhere -H 1", 1, "PATH_NOT_FOUND"),
        (
            "sweep {0}/points.txt --folder {0}/out --setting 0 1 1",
            1,
            "k must be at least 1",
        ),
        ("sweep {0}/points.txt --folder {0}/out --setting 2 1 2", 0, "coreset_size"),
        ("compare {0}/points.txt -k 2 -z 1 -L 2", 0, "objective_ratio"),
        ("scaling {0}/points.txt -k 2 -z 1 -L 1 --folder {0}/out", 0, "speedup"),
        ("clean {0}/points.txt -k 2 -z 1 -L 2 --folder {0}/out", 0, "outlier"),
        (
            "transactions {0}/invoices -K 2 --folder {0}/out",
            0,
            "lines: 3\nused: 2\nquarantined: 1",
        ),
        (
            "load {0}/invoices --format invoices --folder {0}/out",
            0,
            "loaded: 2\nquarantined: 1",
        ),
        (
            "load {0}/points.txt --format points --folder {0}/out",
            0,
            "loaded: 5\nquarantined: 0",
        ),
        ("merge {0}/invoices --folder {0}/out", 0, "new_customers"),
    ],
)
def test_commands_produce_expected_status_and_output(run, command, status, text):
    result = run(command)
    assert result[0] == status
    assert text in result[1]


def test_watch_once_processes_existing_files(spark, run, tmp_path):
    run("watch {0}/invoices --folder {0}/out --once")
    pairs_df = spark.read.parquet(f"{tmp_path}/out/pairs")
    assert collect_sorted_rows(pairs_df, "product_id", "customer_id") == [
        ("A", 1),
        ("B", 1),
    ]


def test_plans_run_by_name(run, data_root):
    assert "popularity_rank" in run(f"plan {data_root}/sf0.001 top_products_job")[1]


def test_recorded_exports_can_be_withdrawn(run, data_root):
    assert (
        run(f"record {data_root}/sf0.001/invoice_lines.parquet --folder {{0}}/out")[0]
        == 0
    )
    assert (
        "lost_customers" in run("withdraw {0}/out --exports 2023-05-01 2023-05-07")[1]
    )
