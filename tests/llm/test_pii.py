"""All PII values and keys in these tests are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv6Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketcover.errors import InvalidArgumentError
from basketcover.llm import queries
from basketcover.llm.feistel import permute, unpermute
from basketcover.llm.pii import pseudonymise, depseudonymise
from basketcover.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

KEY = b"a made-up key for the tests"

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (415) 555-0132": "phone",
    "415-555-0132": "phone",
    "+49 30 5550123": "phone",
    "203.0.113.7": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "2000-02-29": "date",
    "2000/02/29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "Zoë.doe7@mail.example.com": "email",
}
INVALID_PII = [
    "4111111111111112",
    "0.4111111111111111",
    "x4111111111111111",
    "DE88370400440532013000",
    "666-05-1120",
    "203.0.113.256",
    "1.2.3.4.5",
    "2001::db8::1",
    "2001:12:30",
    "2001-02-29",
    "February 30, 2001",
    "Version 2.0 of 1999",
]


def rewrite_values(spark, values, key=KEY):
    rows = pseudonymise(
        create_documents_df(spark, [f"See {value}." for value in values]), key
    ).collect()
    return {values[row.doc_id]: (row.text[4:-1], row.pii) for row in rows}


@pytest.mark.parametrize("size", [2, 3, 10, 26, 1000])
def test_permutation_has_no_fixed_points(size):
    outputs = [permute(value, size, KEY, "test") for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))


@given(st.integers(0, 10**40), st.integers(1, 10**40))
def test_permutation_is_invertible(value, margin):
    assert (
        unpermute(permute(value, value + margin, KEY, "t"), value + margin, KEY, "t")
        == value
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    results = rewrite_values(spark, list(VALID_PII))
    second_pass = rewrite_values(
        spark, [pseudonym for pseudonym, _ in results.values()]
    )
    for value, (pseudonym, counts) in results.items():
        assert pseudonym != value
        assert counts == second_pass[pseudonym][1] == {VALID_PII[value]: 1}
        if VALID_PII[value] != "ipv4":
            assert re.sub(r"\w", "#", pseudonym) == re.sub(r"\w", "#", value)


def test_pseudonyms_are_consistent_across_formats_and_differ_by_key(spark):
    pseudonyms = {
        value: pseudonym
        for value, (pseudonym, _) in rewrite_values(spark, list(VALID_PII)).items()
    }
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert pseudonyms["+1 (415) 555-0132"][-8:] == pseudonyms["415-555-0132"][-8:]
    day = date.fromisoformat(pseudonyms["2000-02-29"])
    assert (pseudonyms["29.02.2000"], pseudonyms["02/29/2000"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    other_key_results = rewrite_values(spark, list(VALID_PII), b"another made-up key")
    assert all(other_key_results[value][0] != pseudonyms[value] for value in VALID_PII)


def test_equivalent_ipv6_notations_map_to_same_address(spark):
    results = rewrite_values(
        spark, [value for value, pii_type in VALID_PII.items() if pii_type == "ipv6"]
    )
    assert len({IPv6Address(pseudonym) for pseudonym, _ in results.values()}) == 1


def test_month_name_and_numeric_formats_map_to_same_date(spark):
    days = [date.fromordinal(700_000 + 97 * i) for i in range(60)]
    formats = ["%Y-%m-%d", "%d %B %Y", "%B %d, %Y"]
    results = rewrite_values(
        spark, [day.strftime(fmt) for day in days for fmt in formats]
    )
    for day in days:
        parsed_dates = {
            datetime.strptime(results[day.strftime(fmt)][0], fmt).date()
            for fmt in formats
        }
        assert len(parsed_dates) == 1 and day not in parsed_dates
    abbreviated = rewrite_values(spark, ["Feb 9, 2000"])["Feb 9, 2000"][0]
    assert (
        re.fullmatch(r"[A-Z][a-z]{2} [1-9]\d?, \d{4}", abbreviated)
        and abbreviated != "Feb 9, 2000"
    )


@pytest.mark.parametrize(
    "value, context",
    [
        ("4111 1111 1111 1111", "2024 {}"),
        ("BE68 5390 0754 7034", "{} 2024"),
        ("BE68 5390 0754 7034", "{} BANK 12"),
    ],
)
def test_detects_pii_next_to_other_alphanumeric_groups(spark, value, context):
    results = rewrite_values(spark, [value, context.format(value)])
    pseudonym, counts = results[value]
    assert counts and results[context.format(value)] == (
        context.format(pseudonym),
        counts,
    )


def test_invalid_values_are_unchanged(spark):
    assert rewrite_values(spark, INVALID_PII) == {
        value: (value, {}) for value in INVALID_PII
    }


def test_edge_case_rows_round_trip(spark):
    rows = [
        *edge_case_rows(),
        *[(9, f"{edge_case_rows()[-2][1]} {', '.join(VALID_PII)}")] * 2,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "pii")
    pseudonymised_df = pseudonymise(docs, KEY)
    assert_extra_columns_preserved(pseudonymised_df.collect())
    assert [sum(row.pii.values()) for row in pseudonymised_df.collect() if row.pii] == [
        len(VALID_PII)
    ] * 2
    assert collect_sorted_rows(
        depseudonymise(pseudonymised_df, KEY), "doc_id", "text"
    ) == collect_sorted_rows(docs, "doc_id", "text")


def test_empty_table_and_short_key(spark):
    assert pseudonymise(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(InvalidArgumentError):
        pseudonymise(create_documents_df(spark, []), b"short")


def test_query_replaces_contact_data_and_preserves_texts_without_pii(spark, sample_dir):
    original_texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    contact_pattern = r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+"
    n_matches = 0
    for row in queries.pseudonymised_documents(spark, sample_dir).collect():
        matches = re.findall(contact_pattern, original_texts[row.doc_id])
        assert not set(matches) & set(re.findall(contact_pattern, row.text))
        assert (row.text == original_texts.pop(row.doc_id)) == (row.n_replaced == 0)
        n_matches += len(matches)
    assert n_matches and not original_texts
