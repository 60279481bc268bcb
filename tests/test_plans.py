"""Tests for every plan against sample, edge-case and empty tables."""

import inspect
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest

from basketcover.plans.catalog import PLANS
from basketcover.sources.tables import SCHEMAS
from tests.guarantees import GUARANTEES
from tests.odd_tables import build_edge_case_rows, write_tables
from tests.plain_results import EXPECTED_RESULTS
from tests.shapes import EXPECTED_SCHEMAS
from tests.support import assert_rows_equal

SQL_QUERIES = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    edge_case_rows = build_edge_case_rows()
    datasets = {
        "odd": edge_case_rows,
        "no_centers": {**edge_case_rows, "center_layouts": []},
        "only_centers": {"center_layouts": edge_case_rows["center_layouts"]},
    }
    paths = {
        n: write_tables(spark, tmp_path_factory.mktemp(n), rows)
        for n, rows in datasets.items()
    }
    return {"sample": f"{data_root}/sf0.001", **paths}


@pytest.fixture(autouse=True)
def no_cross_joins(spark, monkeypatch):
    """Fail the test if a final or intermediate result uses a Cartesian or nested loop join."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            assert not re.search(
                "CartesianProduct|NestedLoopJoin", get_physical_plan(df)
            )
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_purchase_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    plan = get_physical_plan(
        PLANS["popularity_distribution"](spark, folders["sample"]), "formatted"
    )
    assert "GreaterThan(quantity,0)" in plan
    assert (
        "ReadSchema: struct<product_id:string,quantity:int,customer_id:bigint>" in plan
    )


def test_top_products_apply_window_limit_before_shuffle(spark, folders):
    plan = get_physical_plan(
        PLANS["top_products_per_country"](spark, folders["sample"])
    )
    assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_points_are_assigned_without_a_shuffle(spark, folders):
    assert "Exchange" not in get_physical_plan(
        PLANS["nearest_center"](spark, folders["sample"])
    )


def assert_matches_sql(spark, plan_name, data_dir):
    result_df = PLANS[plan_name](spark, data_dir)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        expected = conn.sql(SQL_QUERIES[plan_name])
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
    return result_df


@pytest.mark.parametrize("folder", ["sample", "odd", "only_centers"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_plan_matches_reference_sql(spark, folders, name, folder):
    result_df = assert_matches_sql(spark, name, folders[folder])
    if folder == "odd" and name in EXPECTED_RESULTS:
        assert_rows_equal(result_df, EXPECTED_RESULTS[name]())


@pytest.mark.parametrize(
    "name", [n for n in PLANS if ".layout" in inspect.getsource(PLANS[n])]
)
def test_plan_without_centers(spark, folders, name):
    if name in SQL_QUERIES:
        assert_matches_sql(spark, name, folders["no_centers"])
    else:
        assert PLANS[name](spark, folders["no_centers"]).collect() == []


@pytest.mark.parametrize("name", [name for name in PLANS if name not in SQL_QUERIES])
def test_plan_without_sql_handles_edge_case_and_empty_tables(spark, folders, name):
    edge_case_df, empty_input_df = (
        PLANS[name](spark, folders[folder]) for folder in ("odd", "only_centers")
    )
    assert (rows := edge_case_df.collect())
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert all(row.n_points == 0 for row in empty_input_df.collect())
    if name in EXPECTED_SCHEMAS:
        key_fields, value_fields = (
            re.findall(r"(\w+) ([^,]+)", part)
            for part in EXPECTED_SCHEMAS[name].split(";")
        )
        assert edge_case_df.dtypes == key_fields + value_fields
        assert len({str(row[: len(key_fields)]) for row in rows}) == len(rows)
    if name in EXPECTED_RESULTS:
        assert_rows_equal(edge_case_df, EXPECTED_RESULTS[name]())
    else:
        GUARANTEES[name](rows)
