import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from basketcover.runtime import create_local_df
from basketcover.sinks.tables import (
    AppendTable,
    LogTable,
    SnapshotTable,
    UpsertTable,
    write_new,
)
from tests.support import collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_df(spark, values.items(), SCHEMA)


def test_write_new_does_not_overwrite_existing_output(tmp_path, rows):
    written_df = write_new(rows(a=1), f"{tmp_path}/out")
    with pytest.raises(AnalysisException):
        write_new(rows(a=2), f"{tmp_path}/out")
    assert collect_sorted_rows(written_df) == [("a", 1)]


def test_append_skips_existing_keys(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), ["key"], SCHEMA)
    assert table.read().isEmpty()
    insert_counts = [
        table.insert_missing(batch) for batch in (rows(a=1), rows(a=2, b=3), rows(b=4))
    ]
    assert insert_counts == [1, 1, 0]
    assert collect_sorted_rows(AppendTable(spark, str(tmp_path), ["key"]).read()) == [
        ("a", 1),
        ("b", 3),
    ]


def test_failed_write_does_not_commit_version(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.write(0, rows(a=1))
    with pytest.raises(Exception, match="lost"):
        table.write(1, rows(a=2).repartition(2).filter(F.raise_error("lost").isNull()))
    assert (table.versions(), collect_sorted_rows(table.read())) == ([0], [("a", 1)])


def test_rewriting_existing_version_is_noop(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA)
    for version, batch in [(0, rows(a=1, b=1)), (1, rows(b=2)), (1, rows(b=9))]:
        table.write(version, batch)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_upserts_are_compacted(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.full_every = 3
    table.write(0, rows(first=0))
    for version in range(1, 8):
        table.write(version, rows(latest=version))
    assert collect_sorted_rows(table.read()) == [("first", 0), ("latest", 7)]
    assert table.versions() == [6, 7]


def test_cleanup_deletes_only_versions_written_by_current_application(
    spark, tmp_path, rows
):
    rows(a=0).write.parquet(f"{tmp_path}/version=0")
    (tmp_path / "notes.txt").write_text("not the table's")
    for version in range(1, 5):
        table = SnapshotTable(spark, str(tmp_path), SCHEMA)
        table.write(version, rows(a=version))
    assert (table.versions(), collect_sorted_rows(table.read())) == (
        [0, 3, 4],
        [("a", 4)],
    )
    assert table.outdated_folders() == [
        f"{tmp_path}/version={version}" for version in (0, 3)
    ]
    assert (tmp_path / "notes.txt").exists()


def test_log_compaction_preserves_each_row_exactly_once(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(LogTable, "fan_in", 3)
    for version in [*range(9), 8, 9]:
        table = LogTable(spark, str(tmp_path), SCHEMA)
        table.write(version, rows(a=version))
        assert collect_sorted_rows(table.read()) == [
            ("a", n) for n in range(version + 1)
        ]
    assert table.versions() == [8, 9]
