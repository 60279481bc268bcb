"""Build a data folder of small, deliberately dirty tables. All data is synthetic."""

import math
from datetime import date, datetime, timedelta
from itertools import cycle

from basketcover.runtime import create_local_df
from basketcover.sources.tables import SCHEMAS
from tests.support import (
    generate_clustered_points,
    make_invoice_row,
    generate_lattice_points,
    generate_random_invoices,
)

MAX_INT32 = 2**31 - 1


def _append_invalid_points(points):
    """Return the points followed by rows with null, empty, wrong-length or non-finite features."""
    padding = [0.0] * (len(next(iter(points.values()))) - 1)
    invalid = [
        None,
        [],
        padding,
        [1.0, 2.0, *padding],
        *([x, *padding] for x in (None, math.nan, -math.inf)),
    ]
    return {**points, **dict(enumerate(invalid, max(points) + 1))}


def _build_invoice_rows():
    boundary_rows = [
        make_invoice_row("é", -(2**63), MAX_INT32, "2022-12-31 23:59:59", price=2.0),
        make_invoice_row("é", -(2**63), MAX_INT32, "2023-03-12 02:30"),
        make_invoice_row("é", -(2**63), -MAX_INT32 - 1, "2023-03-12 02:30"),
        make_invoice_row("😀", 2**63 - 1, 1, "2023-01-01", country=""),
        make_invoice_row("", 0, -1, "2023-01-02", country="Nowhere"),
    ]
    rows = generate_random_invoices(400)
    export_dates = cycle(date(2023, 11, 25) + timedelta(days) for days in range(11))
    return [
        (*row[:-1], day)
        for row, day in zip([*rows, *rows[:20], *boundary_rows], export_dates)
    ]


def _build_raw_invoice_lines():
    countries = {"North": "Upper_Velmora", "South": "Brevania"}
    lines = [
        "",
        "a,b",
        "T,P,D, 1 ,2024-02-30 1:00,1e3,+01,Brevania",
        "T,P,D,1,,,1,Brevania ",
    ]
    for *fields, country, _ in _build_invoice_rows():
        values = [*fields, countries.get(country, country)]
        lines.append(",".join("" if value is None else str(value) for value in values))
    return [(2 * index, f"day{index % 3}", line) for index, line in enumerate(lines)]


def _build_point_files():
    files = {
        "ties": _append_invalid_points(generate_lattice_points(90)),
        "deep": generate_clustered_points(70, 5),
        "one": {0: (1.0,)},
    }
    lines = {
        name: ["x,y", *(",".join(map(str, coords or [])) for coords in points.values())]
        for name, points in files.items()
    }
    return {**lines, "words": ["no", " "]}


def _build_layout_rows():
    layouts = {
        "current": _append_invalid_points(generate_lattice_points(7, seed=1)),
        "proposed": generate_lattice_points(2, seed=2),
        "minimal": generate_lattice_points(1, seed=3),
        "stands": generate_lattice_points(40, seed=4),
        "draft": {0: None},
        "prototypes": _append_invalid_points(generate_clustered_points(6, 8, n_far=1)),
    }
    center_rows = [
        (name, coords)
        for name, centers in layouts.items()
        for coords in centers.values()
    ]
    return [(-index, *center) for index, center in enumerate(center_rows)]


def build_edge_case_rows():
    """Return the rows of every table, keyed by table name."""
    start = datetime(2023, 3, 11, 2, 30)
    files = _build_point_files()
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    fine_grid = {
        1000 + n: (x / 10_000, y / 10_000)
        for n, (x, y) in generate_lattice_points(60, side=9).items()
    }
    coarse_grid = {
        2000 + n: (x / 1_000, y / 1_000)
        for n, (x, y) in generate_lattice_points(60, seed=1).items()
    }
    same_partition_points = {
        64 * n: coords
        for n, coords in generate_clustered_points(90, 8, seed=1, first_id=100).items()
    }
    weights = [1, 0, None, -1, 2**40, 3]
    return {
        "invoice_lines": _build_invoice_rows(),
        "invoice_text": _build_raw_invoice_lines(),
        "point_text": [(index, *line) for index, line in enumerate(file_lines)],
        "point_files": [
            ("empty", ""),
            *((n, "\r\n".join(text)) for n, text in files.items()),
        ],
        "pickups": [
            (n, coords, start + timedelta(hours=6 * (n % 40)) if n % 11 else None)
            for n, coords in _append_invalid_points(
                generate_lattice_points(200, first_id=-50) | fine_grid | coarse_grid
            ).items()
        ],
        "feature_points": list(
            _append_invalid_points(
                {**generate_clustered_points(150, 8), **same_partition_points}
            ).items()
        ),
        "weighted_points": [
            (n, min(n % 9, 3), coords, weights[n % 6])
            for n, coords in _append_invalid_points(
                generate_lattice_points(120, 3)
            ).items()
        ],
        "center_layouts": _build_layout_rows(),
    }


def write_tables(spark, data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        create_local_df(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
