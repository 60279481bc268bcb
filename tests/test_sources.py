"""Tests for reading and parsing text. All lines, including malformed ones, are synthetic."""

import gzip
from datetime import datetime

import pytest

from basketcover.runtime import session_settings, create_local_df
from basketcover.sources.invoice_text import decode_invoices, valid_invoices
from basketcover.sources.point_text import (
    decode_points,
    describe_files,
    numbered_points,
)
from basketcover.sources.text import (
    read_lines,
    read_numbered_lines,
    split_files_into_lines,
)
from tests.support import assert_rows_equal, create_lines_df, collect_sorted_rows

INVOICE_REJECTION_REASONS = {
    "T1,P1,CUP, +024 ,2024-01-09 6:13,0.65,007,North": None,
    ',P1,"CUP,-2147483648,never,free,-9223372036854775808, ': None,
    "": "field_count",
    "T1,P1,CUP, RED,1,,,7,North": "field_count",
    "T1,,CUP,x,,,,": "product",
    "T1,P1,CUP,2147483648,,,7,North": "quantity",
    "T1,P1,CUP,1.0,,,7,North": "quantity",
    "T1,P1,CUP,\t1,,,7,North": "quantity",
    "T1,P1,CUP,٣,,,7,North": "quantity",
    "T1,P1,CUP,1,,,9223372036854775808,North": "customer",
    "T1,P1,CUP,1,,,7\n,North": "customer",
    "T1,P1,CUP,1,,,7,": "country",
}

POINT_REJECTION_REASONS = {
    "x,y": "not_numeric",
    "1e999,1,1": "not_numeric",
    " +1.5E+00 ,-.5": None,
    "1.5,-0.50": None,
    "-0.0,3.": None,
    "0,3": None,
    "  ": "blank",
    "\t": "not_numeric",
    "1,": "not_numeric",
    "NaN,1": "not_numeric",
    "1d,0x1": "not_numeric",
    ",".join(["1"] * 5000): "wrong_dimension",
}


def test_invoice_lines_report_first_failed_validation(spark):
    decoded_df = decode_invoices(
        create_lines_df(spark, {"a": INVOICE_REJECTION_REASONS})
    )
    assert (
        dict(collect_sorted_rows(decoded_df, "line", "reason"))
        == INVOICE_REJECTION_REASONS
    )


def test_invalid_timestamps_and_prices_parse_as_null(spark):
    cases = {
        (" 2024-03-10 2:30 ", " -1.50 "): (datetime(2024, 3, 10, 2, 30), -1.5),
        ("2024-02-29 23:59:59", "+3"): (datetime(2024, 2, 29, 23, 59, 59), 3.0),
        ("2023-02-29 10:00", "1e3"): (None, None),
        ("2024-01-09 24:00", "NaN"): (None, None),
        ("2024-01-09T06:13", "1.5f"): (None, None),
        ("2024-01-09", ""): (None, None),
    }
    lines_df = create_lines_df(
        spark, {"a": [f"T,P,,1,{time},{price},7,North" for time, price in cases]}
    )
    parsed_df = valid_invoices(lines_df).select("line_id", "invoice_ts", "unit_price")
    assert_rows_equal(
        parsed_df, [(line_id, *values) for line_id, values in enumerate(cases.values())]
    )


def test_point_dimension_is_inferred_from_first_numeric_line(spark, any_sizing):
    decoded_df = decode_points(
        create_lines_df(spark, {"a": POINT_REJECTION_REASONS, "b": ["7"], "c": ["#"]})
    )
    assert (
        dict(
            collect_sorted_rows(decoded_df.filter("file_name = 'a'"), "line", "reason")
        )
        == POINT_REJECTION_REASONS
    )
    assert_rows_equal(
        describe_files(decoded_df),
        [
            ("a", 2, 12, 1, 6, 1, 4, 2, [0.0, -0.5], [1.5, 3.0]),
            ("b", 1, 1, 0, 0, 0, 1, 1, [7.0], [7.0]),
            ("c", None, 1, 0, 1, 0, 0, 0, None, None),
        ],
    )
    point_numbers = collect_sorted_rows(
        numbered_points(decoded_df), "line_id", "point_no"
    )
    assert point_numbers == [(2, 0), (3, 1), (4, 2), (5, 3), (12, 0)]


def test_file_contents_split_on_lf_and_crlf(spark):
    files = [("crlf", "1\r\n\r\n2\r\n"), ("open", "1\n2\r3"), ("empty", "")]
    lines_df = split_files_into_lines(
        create_local_df(spark, files, "file_name string, body string")
    )
    assert collect_sorted_rows(lines_df, "file_name", "line_id", "line") == [
        ("crlf", 0, "1"),
        ("crlf", 1, ""),
        ("crlf", 2, "2"),
        ("open", 0, "1"),
        ("open", 1, "2\r3"),
    ]


@pytest.mark.parametrize("as_one_file", [False, True])
def test_line_order_is_preserved_across_input_splits(spark, tmp_path, as_one_file):
    (tmp_path / "a.txt").write_bytes("".join(f"{n}\r\n" for n in range(900)).encode())
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"900\n901"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 512}):
        lines_df = read_numbered_lines(spark, str(tmp_path), as_one_file)
    expected = [(n if as_one_file else n % 900, str(n)) for n in range(902)]
    assert_rows_equal(lines_df.select("line_id", "line"), expected)
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path)), "line"
    ) == collect_sorted_rows(lines_df, "line")
