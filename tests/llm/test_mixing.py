from collections import Counter

import pytest

from basketcover.llm import queries
from basketcover.llm.domains import fit_domains
from basketcover.llm.mixing import MixConfig, sample_mix, fit_mix, add_sampling_rates
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("only_native_plans")

# Two synthetic domains; the last entry mixes syllables from both.
SYLLABLES = [("ka", "lo"), ("ka", "lo"), ("ka", "lo"), ("mi", "su"), ("ka ", "mi ")]


@pytest.fixture(scope="module")
def docs(spark):
    labels = ["code", None, None, "news", None]
    sources = ["big"] * 5 + ["small", "tiny"]
    texts = [generate_text(4 + i % 9, i, SYLLABLES[i % 5]) for i in range(1400)]
    rows = [(i, text, labels[i % 5], sources[i % 7]) for i, text in enumerate(texts)]
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(docs):
    return fit_domains(docs, "lang")


def token_totals(rows, weight_fn=lambda row: row.rate):
    totals = Counter()
    for row in rows:
        for name, share in [(row.source, 1), *dict(row.domains).items(), ("all", 1)]:
            totals[name] += share * row.n_tokens * weight_fn(row)
    return totals


def test_expected_tokens_meet_source_and_domain_targets(docs, model, any_sizing):
    config = MixConfig(
        {"big": 2, "small": 1, "tiny": 1}, {"code": 0.4, "news": 0.6}, token_share=1.5
    )
    mix = fit_mix(docs, model, config)
    rows = add_sampling_rates(docs, mix).collect()
    assert all(row.n_tokens == len(row.text.split()) for row in rows)
    assert all(row.domains["code"] > 0.99 for row in rows if row.doc_id % 5 == 1)
    assert any(0.1 < row.domains["code"] < 0.9 for row in rows)
    token_budget = 1.5 * sum(row.n_tokens for row in rows)
    shares = {
        "big": 0.5,
        "small": 0.25,
        "tiny": 0.25,
        "code": 0.4,
        "news": 0.6,
        "all": 1,
    }
    targets = {name: share * token_budget for name, share in shares.items()}
    assert token_totals(rows) == pytest.approx(targets, rel=0.002)
    assert token_totals(rows, lambda row: row.copies) == pytest.approx(
        targets, rel=0.06
    )
    sampled_counts = Counter(row.doc_id for row in sample_mix(docs, mix).collect())
    assert sampled_counts == Counter({row.doc_id: row.copies for row in rows})


def test_sampling_rates_stay_within_bounds(docs, model):
    source_weights = {"big": 3, "small": 1}
    domain_weights = {"code": 0.7, "news": 0.3}
    config = MixConfig(source_weights, domain_weights, token_share=0.55, max_rate=1)
    rows = add_sampling_rates(docs, fit_mix(docs, model, config)).collect()
    assert all(0 <= row.rate <= 1 for row in rows)
    totals = token_totals(rows)
    shares = [totals[name] / totals["all"] for name in ("big", "tiny", "news")]
    assert shares == pytest.approx([0.75, 0, 0.3], abs=0.005)


def test_infeasible_target_uses_max_rate_and_reports_shortfall(docs, model):
    mix = fit_mix(
        docs, model, MixConfig({"big": 1, "tiny": 1}, token_share=0.8, max_rate=1)
    )
    available, target, expected = mix.totals.filter("name = 'tiny'").first()[2:]
    assert expected == pytest.approx(available) and expected < target / 2


def test_meets_per_source_targets_with_high_cardinality(spark, any_sizing):
    sources = [None] * 1200 + [f"host{i}" for i in range(2400)]
    input_df = create_documents_df(
        spark,
        [
            (i, generate_text(1 + i % 7, i), None, source)
            for i, source in enumerate(sources)
        ],
    )
    rows = add_sampling_rates(
        input_df, fit_mix(input_df, fit_domains(input_df, "lang"), MixConfig(0))
    ).collect()
    totals = token_totals(rows)
    assert totals.pop("all") == pytest.approx(sum(row.n_tokens for row in rows))
    assert totals == pytest.approx(dict.fromkeys(sources, totals[None]))


def test_totals_match_sampling_rates_and_include_missing_source(docs, model):
    mix = fit_mix(docs, model, MixConfig({"big": 1, "gone": 1}, {"code": 1, "news": 1}))
    totals = {row.name: row for row in mix.totals.collect()}
    recomputed_totals = token_totals(add_sampling_rates(docs, mix).collect())
    assert set(totals) == {"big", "small", "tiny", "gone", "code", "news"}
    assert all(
        row.expected == pytest.approx(recomputed_totals[name])
        for name, row in totals.items()
    )
    assert totals["gone"][2:] == (0, totals["big"].target, 0)
    assert totals["big"].expected == pytest.approx(totals["big"].target, rel=0.005)
    assert totals["code"].expected == pytest.approx(totals["news"].expected, rel=0.005)


def test_edge_case_rows(spark):
    input_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "rate", "copies"
    )
    mix = fit_mix(input_df, fit_domains(input_df, "lang"), MixConfig(token_share=2))
    rows = add_sampling_rates(input_df, mix).collect()
    assert_extra_columns_preserved(rows)
    assert [row.n_tokens for row in rows] == [
        len((row.text or "").split()) for row in rows
    ]
    assert [row.rate for row in rows] == pytest.approx([2] * len(edge_case_rows()))
    assert Counter(sample_mix(input_df, mix).collect()) == Counter(
        input_df.collect() * 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)], [(1, "no label", None, "web")]]
)
def test_tables_without_rows_tokens_or_labels(spark, rows):
    input_df = create_documents_df(spark, rows)
    result_rows = add_sampling_rates(
        input_df, fit_mix(input_df, fit_domains(input_df, "lang"), MixConfig())
    ).collect()
    assert [(row.rate, row.copies) for row in result_rows] == [(1, 1)] * len(rows)


def test_query_applies_square_root_smoothing_to_shares(spark, sample_dir):
    rows = queries.mixing_rates(spark, sample_dir).collect()
    before = token_totals(rows, lambda row: 1)
    after = token_totals(rows)
    for names in ({row.source for row in rows}, dict(rows[0].domains)):
        scale = (
            queries.MIX_CONFIG.token_share
            * before["all"]
            / sum(before[name] ** 0.5 for name in names)
        )
        assert all(
            after[name] == pytest.approx(scale * before[name] ** 0.5, rel=0.02)
            for name in names
        )
