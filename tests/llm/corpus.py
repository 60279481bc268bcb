"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from basketcover.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key key row name value bucket salt place word slot group size listings".split()
)


def generate_text(
    n_words, seed=0, syllables=("ka", "lo", "mi", "ré", "su", "ta", "vo", "ñe")
):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts or from tuples starting with (doc_id, text)."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(
        spark, [(*row, "en", "web")[:4] for row in records], DOCUMENT_SCHEMA
    ).repartition(3)


def edge_case_rows():
    """Return rows covering nulls in each column, blank and long texts, and duplicate ids and rows."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n", None, None),
        (None, generate_text(60, 1), "en", "web"),
        (None, generate_text(60, 2), "de", None),
        (-4, generate_text(60, 2), None, "books"),
        (5, generate_text(60, 3), "de", "books"),
        (5, generate_text(60, 4), "de", "books"),
        (6, generate_text(60, 5), "en", "web"),
        (6, generate_text(60, 5), "en", "web"),
        (7, generate_text(40_000, 6), "en", "web"),
        (8, "\x00 😀 " + generate_text(60, 7), "en", "web"),
    ]


def with_conflicting_columns(df, *output_columns):
    """Add columns that collide with intermediate and output columns, plus one with a dotted name."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "a.b", *output_columns]
        }
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == "extra" for row in rows for name in [*CONFLICTING_COLUMNS, "a.b"]
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
