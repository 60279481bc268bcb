"""Language identification by cross-parsing entropy (Ziv and Merhav 1993).

Each language is modelled by a suffix automaton built from a sample of its labelled text. Input
text is greedily parsed into the longest phrases that the automaton recognises. Cross entropy is
estimated as phrases per byte times the logarithm of the sample length, and the language with the
lowest estimate is predicted.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError, require_at_least
from basketcover.llm.buffers import slice_by_budget, enumerate_counts, to_utf8_buffer
from basketcover.llm.documents import with_struct_fields
from basketcover.operators.batches import Columns, map_groups
from basketcover.operators.ranking import top_rows
from basketcover.operators.skew import group_sizes, join_lookup
from basketcover.runtime import materialize

UNDETERMINED = "und"
MAX_EXCERPTS = 500
EXCERPT_CHARS = 200
MAX_MODEL_BYTES = 1 << 30

# Texts are split into lanes of this many bytes for vectorised parsing. Phrases cannot span lanes.
LANE_BYTES = 512
LANES_PER_BLOCK = 8192
# Pads the end of a lane; this byte never occurs in UTF-8.
PAD_BYTE = 0xFF
SPACE = 0x20
# Maps non-letter ASCII bytes to a space.
BYTE_NORMALISATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else SPACE for b in range(256)], np.uint8
)


class LanguageModel(NamedTuple):
    """A language's suffix automaton, stored as (state, byte, next state) rows with start state 0."""

    lang: str
    sample_bytes: int
    edges: np.ndarray


def fit_languages(
    labelled_docs: DataFrame,
    excerpts: int = MAX_EXCERPTS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> list[LanguageModel]:
    """Fit one model per ``lang`` on ``excerpt_chars`` characters each of up to ``excerpts`` texts.

    Texts and excerpt offsets are sampled deterministically by content hash. Rows with a null
    ``lang`` or no letters are ignored, and duplicates count once.
    """
    require_at_least(1, excerpts=excerpts, excerpt_chars=excerpt_chars)
    n_start_positions = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    start = F.pmod(F.xxhash64("text"), n_start_positions).cast("int") + 1
    excerpt = F.substring("text", start, excerpt_chars)
    candidates = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", excerpt.alias("excerpt")
    )
    lang_sizes = materialize(group_sizes(candidates, ["lang"]))
    sampled = _sample_excerpts(
        candidates.filter(F.col("excerpt").rlike(r"\p{L}")), lang_sizes, excerpts
    )
    output_schema = ["sample_bytes bigint", "edges binary"]
    automata = materialize(
        map_groups(sampled, _build_automaton, output_schema, ["lang"])
    )
    if (automata.agg(F.sum(F.length("edges"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise InvalidArgumentError(
            "the automata are too large to broadcast; use fewer excerpts"
        )
    return [
        LanguageModel(lang, sample_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, sample_bytes, edges in sorted(automata.collect())
    ]


def _sample_excerpts(
    candidates: DataFrame, lang_sizes: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` distinct excerpts with the lowest hashes for each language.

    Only rows below a hash threshold are shuffled. The threshold is raised if it leaves any
    language with too few excerpts.
    """
    sample_key = F.pmod(F.xxhash64("excerpt"), F.lit(1 << 52)) / (1 << 52)
    hashed = join_lookup(
        candidates.withColumn("lot", sample_key), lang_sizes, ["lang"], sizes=lang_sizes
    )
    expected_rows = 2 * count
    while True:
        below_threshold = hashed.filter(
            F.col("lot") * F.col("size") < expected_rows
        ).distinct()
        sampled = materialize(
            top_rows(below_threshold, ["lot", "excerpt"], count, ["lang"])
        )
        complete_langs = sampled.filter(F.col("rank") == count)
        if (
            lang_sizes.filter(F.col("size") > expected_rows)
            .join(complete_langs, "lang", "left_anti")
            .isEmpty()
        ):
            return sampled
        expected_rows *= 16


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the per-byte ``cross_entropy`` to every row.

    The score ranges from ``1 / len(models)`` to 1, increasing as the predicted language needs
    fewer phrases than the others. Predictions use only ``text``, read in full, so duplicate rows
    get the same result. Ties go to the first model. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if ``models`` is empty. Other columns pass through unless
    a result column replaces them. Empty input returns an empty result.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in models]
    )

    @F.arrow_udf("lang_pred string, score double, cross_entropy double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_models = [LanguageModel(*model) for model in broadcast_models.value]
        return (_predict_languages(texts, local_models) for texts in batches)

    return with_struct_fields(docs, identify("text"))


def _normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of lowercase, single-spaced words and the text boundary offsets."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    data = BYTE_NORMALISATION_TABLE[data]
    is_extra_space = (data == SPACE) & (np.roll(data, 1) == SPACE)
    is_extra_space[offsets[offsets < len(data)]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_automaton(excerpts: pa.Table) -> Iterator[Columns]:
    sample_text = " ".join(excerpts.sort_by("rank")["excerpt"].to_pylist())
    sample = _normalise_to_bytes(pa.array([f" {sample_text} "]))[0].tobytes()
    yield {
        "sample_bytes": [len(sample)],
        "edges": [build_suffix_automaton(sample).tobytes()],
    }


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of an automaton for all substrings of ``sample`` (Blumer et al. 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


class CrossParser:
    """A parser backed by a dense transition table, where a missing edge starts a new phrase."""

    def __init__(self, edges: np.ndarray):
        sources, symbols, targets = edges.T
        alphabet = np.unique(symbols)
        # Column 0 is for bytes unseen in training; the last column is for padding.
        width = len(alphabet) + 2
        self._columns = np.zeros(256, np.uint8)
        self._columns[alphabet], self._columns[PAD_BYTE] = (
            np.arange(1, width - 1),
            width - 1,
        )
        # Each entry is twice the next state's row offset, with the low bit set if a phrase starts.
        entries = targets.astype(np.int64) * width * 2
        from_start = sources == 0
        restart_row = np.ones(
            width, np.min_scalar_type(entries.max(initial=0) + 2 * width)
        )
        restart_row[self._columns[symbols[from_start]]], restart_row[-1] = (
            entries[from_start] + 1,
            0,
        )
        table = np.tile(restart_row, (targets.max(initial=0) + 1, 1))
        table[sources[~from_start], self._columns[symbols[~from_start]]] = entries[
            ~from_start
        ]
        self._table = table.ravel()

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``lanes``. An unknown byte counts as one phrase."""
        entries = np.zeros(lanes.shape[1], self._table.dtype)
        phrase_counts = np.zeros(lanes.shape[1], np.uint32)
        for byte_row in lanes:
            entries = self._table.take((entries >> 1) + self._columns.take(byte_row))
            phrase_counts += entries & 1
        return phrase_counts


def _iter_lane_blocks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of lanes as text indices, lengths and a byte matrix with one column per lane."""
    for chunk in slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy(), LANES_PER_BLOCK * LANE_BYTES
    ):
        data, offsets = _normalise_to_bytes(texts[chunk])
        windows = sliding_window_view(np.pad(data, (0, LANE_BYTES)), LANE_BYTES)
        text_indices, lane_indices = enumerate_counts(
            -(-np.diff(offsets) // LANE_BYTES)
        )
        starts = offsets[text_indices] + lane_indices * LANE_BYTES
        lengths = np.minimum(offsets[text_indices + 1] - starts, LANE_BYTES)
        for block in np.array_split(
            np.arange(len(text_indices)), max(1, len(text_indices) // LANES_PER_BLOCK)
        ):
            lanes = windows[starts[block]]
            lanes[np.arange(LANE_BYTES) >= lengths[block, None]] = PAD_BYTE
            yield chunk.start + text_indices[block], lengths[
                block
            ], np.ascontiguousarray(lanes.T)


def _predict_languages(texts: pa.Array, models: Sequence[LanguageModel]) -> pa.Array:
    blocks = list(_iter_lane_blocks(texts))
    n_texts = len(texts)
    n_bytes = np.zeros(n_texts)
    phrase_counts = np.zeros((max(1, len(models)), n_texts))
    for text_indices, lengths, _ in blocks:
        n_bytes += np.bincount(text_indices, lengths, n_texts)
    for model_counts, model in zip(phrase_counts, models):
        parser = CrossParser(model.edges)
        for text_indices, _, lanes in blocks:
            model_counts += np.bincount(
                text_indices, parser.count_phrases(lanes), n_texts
            )

    bits_per_phrase = np.log2([model.sample_bytes for model in models] or [2])
    bits = phrase_counts * bits_per_phrase[:, None]
    score = 1 / np.exp((bits.min(axis=0) - bits) / bits_per_phrase.mean()).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_undetermined = ~has_letter.to_numpy(zero_copy_only=False) | (not models)
    lang_codes = pa.array([*(model.lang for model in models), UNDETERMINED])
    fields = {
        "lang_pred": lang_codes.take(
            np.where(is_undetermined, len(models), bits.argmin(axis=0))
        ),
        "score": pa.array(np.where(is_undetermined, 0.0, score)),
        "cross_entropy": pa.array(
            bits.min(axis=0) / n_bytes.clip(1), mask=is_undetermined
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
