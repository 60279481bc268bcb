"""Test helpers for building small DataFrames and comparing results."""

import math
import random
from datetime import date, datetime, timedelta

from basketcover.runtime import create_local_df
from basketcover.sources.tables import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_null_safe_sort_key
    )


def _null_safe_sort_key(value):
    """Return a sort key that orders nulls first and compares float fields last."""
    if isinstance(value, tuple | list):
        fields = sorted(value, key=lambda field: isinstance(field, float))
        return True, [_null_safe_sort_key(field) for field in fields]
    return value is not None, str(type(value)), value


def _is_close(left, right):
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df, expected):
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual, expected = collect_sorted_rows(df), sorted(
        map(tuple, expected), key=_null_safe_sort_key
    )
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair)][:3] == []
    assert len(actual) == len(expected)


def create_points_df(spark, points, id_column="point_id"):
    """Create a DataFrame from ``{id: coordinates}``."""
    rows = [(point_id, list(map(float, coords))) for point_id, coords in points.items()]
    return create_local_df(spark, rows, f"{id_column} bigint, features array<double>")


def create_weighted_points_df(spark, point_sets):
    """Create a DataFrame from ``{set_id: (points, weights)}``."""
    rows = [
        (point_id, set_id, list(map(float, coords)), weights[point_id])
        for set_id, (points, weights) in point_sets.items()
        for point_id, coords in points.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["weighted_points"])


def generate_clustered_points(
    count, dimension=2, seed=0, n_clusters=4, n_far=3, first_id=-20
):
    """Generate tight clusters with a few outliers, some duplicate coordinates and non-contiguous ids."""
    rng = random.Random(seed)
    centers = [
        [rng.uniform(-50, 50) for _ in range(dimension)] for _ in range(n_clusters)
    ]
    points = [
        tuple(rng.uniform(-900, 900) for _ in range(dimension)) for _ in range(n_far)
    ]
    while len(points) < count:
        coords = tuple(rng.gauss(value, 1) for value in rng.choice(centers))
        points += [coords] * rng.choice([1] * 9 + [2])
    rng.shuffle(points)
    return {first_id + 3 * index: coords for index, coords in enumerate(points[:count])}


def generate_lattice_points(count, dimension=2, seed=0, side=20, first_id=0):
    """Generate integer lattice points with many tied distances. A third of them are at the origin."""
    rng = random.Random(seed)
    points = [
        tuple(float(rng.randrange(side)) for _ in range(dimension))
        for _ in range(count)
    ]
    points[2::3] = [(-0.0,) * dimension] * len(points[2::3])
    return dict(enumerate(points, first_id))


def make_invoice_row(
    product_id,
    customer_id,
    quantity=1,
    time=None,
    transaction="T",
    country="North",
    **kwargs,
):
    """Build one invoice row. ``time`` is an ISO-format string."""
    invoice_ts = time and datetime.fromisoformat(time)
    description = kwargs.get("description")
    unit_price = kwargs.get("price")
    export_date = date(2024, 1, 1)
    return (
        transaction,
        product_id,
        description,
        quantity,
        invoice_ts,
        unit_price,
        customer_id,
        country,
        export_date,
    )


def create_invoices_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["invoice_lines"])


def generate_random_invoices(count, seed=0, n_products=25, n_customers=30):
    """Generate a year of invoice rows with a skewed product distribution, returns and nulls."""
    rng = random.Random(seed)

    def maybe_null(value):
        return value if rng.random() > 0.04 else None

    return [
        make_invoice_row(
            maybe_null(f"P{int(n_products * rng.random() ** 2)}"),
            maybe_null(rng.randrange(n_customers)),
            maybe_null(rng.choice([1, 1, 2, 5, 0, -1, -4])),
            maybe_null(
                (datetime(2023, 1, 1) + timedelta(days=rng.randrange(365))).isoformat()
            ),
            maybe_null(f"T{rng.randrange(count // 5)}"),
            maybe_null(rng.choice(["North", "North", "South", "north", "all"])),
            description=maybe_null(rng.choice(["Cup", "cup", "Crème"])),
            price=maybe_null(rng.choice([1.5, 2.25, 0.0, -1.0, math.inf, math.nan])),
        )
        for _ in range(count)
    ]


def create_lines_df(spark, files):
    """Create a DataFrame of numbered lines from ``{file_name: lines}``."""
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    return create_local_df(
        spark, [(n, *row) for n, row in enumerate(file_lines)], SCHEMAS["point_text"]
    )
