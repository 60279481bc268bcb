"""Deduplicate points into distinct locations and join per-location results back to the points.

Spatial operators work on locations, so any number of points with equal coordinates costs one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.operators.skew import salted_join


def _with_coordinate_columns(
    df: DataFrame, dimension: int
) -> tuple[DataFrame, list[str]]:
    """Add a scalar column per coordinate, returning the DataFrame and the new column names.

    Spark hashes scalar columns in generated code and normalizes -0.0 to 0.0.
    """
    axis_columns = [f"_axis_{axis}" for axis in range(dimension)]
    axis_exprs = [
        f"get(features, {axis}) AS {name}" for axis, name in enumerate(axis_columns)
    ]
    return df.selectExpr("*", *axis_exprs), axis_columns


def with_unit_weights(points: DataFrame) -> DataFrame:
    """Add a ``weight`` column of 1 unless the column already exists."""
    return (
        points
        if "weight" in points.columns
        else points.withColumn("weight", F.expr("1L"))
    )


def distinct_locations(
    points: DataFrame,
    dimension: int,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return each location's lowest ``point_id``, total ``weight`` and any ``extra`` aggregates."""
    keyed_points, axis_columns = _with_coordinate_columns(
        with_unit_weights(points), dimension
    )
    return (
        keyed_points.groupBy(*by, *axis_columns)
        .agg(
            F.min("point_id").alias("point_id"), F.sum("weight").alias("weight"), *extra
        )
        .withColumn("features", F.array(*axis_columns))
        .drop(*axis_columns)
    )


def join_to_points(
    location_results: DataFrame, points: DataFrame, locations: DataFrame, dimension: int
) -> DataFrame:
    """Join ``location_results`` to ``points`` on ``features``.

    Returns ``point_id`` and the result columns other than ``features``. The weights in
    ``locations`` determine which join keys are skewed enough to salt.
    """
    keyed_points, join_keys = _with_coordinate_columns(
        points.select("point_id", "features"), dimension
    )
    lookup, _ = _with_coordinate_columns(location_results, dimension)
    sizes, _ = _with_coordinate_columns(
        locations.selectExpr("features", "weight AS size"), dimension
    )
    return salted_join(
        keyed_points.drop("features"), lookup.drop("features"), join_keys, sizes
    ).drop(*join_keys)
