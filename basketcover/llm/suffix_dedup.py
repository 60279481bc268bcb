"""Remove repeated passages using a sparse suffix array built by a distributed merge sort.

Each task sorts its suffixes into runs and front-codes them for the shuffle. The receiving task
merges its runs with a loser tree that tracks longest common prefixes, then scans the result for
repeats (Bingmann, Sanders and Schimek 2020). Only suffixes at seed positions are sorted, which
misses no repeats (see ``suffixes``). Hashes select seeds and buckets; equality is checked on bytes.

Three techniques keep tasks small. Duplicates within a run are resolved locally and shuffled once.
A hot seed, one frequent enough to fill a bucket, is replaced by one suffix per window, which
spreads its load across buckets. When there are too many buckets to send each a run of useful
length, runs pass through intermediate relay stages that merge and repartition them.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import InvalidArgumentError, require_at_least
from basketcover.llm.buffers import slice_by_budget, to_utf8_buffer
from basketcover.llm.documents import join_annotations, doc_key
from basketcover.llm.suffix_runs import ReceivedRuns, front_code
from basketcover.llm.suffixes import (
    ROUTE,
    WindowShape,
    Suffixes,
    choose_seeds,
    extract_suffixes,
    rebatch_suffixes,
    merge_intervals,
    expand_to_windows,
    pad,
    sort_and_deduplicate,
)
from basketcover.runtime import materialize, get_shuffle_partitions, repartition_by_keys

WINDOW_BYTES = 200
WINDOW_RANGE = range(8, 8193)
SUFFIXES_PER_BUCKET = 1 << 16
FAN_OUT = 2048
SLICE_BYTES = 2 << 20

# Expected number of times a seed is sampled if it is just frequent enough to fill a bucket.
SAMPLE_HITS = 256
MAX_HOT_SEEDS = 1_000_000

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
SPAN_COLUMNS = ["anonymous", "id", "digest", "start", "end"]

# A packet holds a front-coded run or, if its header is null, spans already resolved map-side.
PACKET_COLUMNS = "bucket int, header binary, body binary"
PACKET_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "header": pa.binary(), "body": pa.binary()}
)
Packet = tuple[int, bytes | None, bytes]


class _ShufflePlan(NamedTuple):
    shape: WindowShape
    run_suffixes: int
    buckets: int
    crowded_seeds: Broadcast


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` to every row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``window_bytes`` that
    also occurs at another position, in the same or another document. All occurrences are removed.
    Spans are the maximal removed byte ranges, with an exclusive ``end``. A span may split a
    character, whose remaining bytes decode to U+FFFD in ``kept_text``. ``bucket_suffixes`` and
    ``fan_out`` control task size and do not affect the result.

    Texts are not truncated, null is treated as empty, and texts shorter than a window are kept
    intact. Identical rows count as duplicates of each other. ``doc_id`` may be null or non-unique.
    Other columns pass through unless a result column replaces them. Empty input returns an empty
    result.
    """
    spans = materialize(repeated_spans(docs, window_bytes, bucket_suffixes, fan_out))
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    return (
        join_annotations(docs, spans)
        .withColumn(
            "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
        )
        .withColumn(
            "kept_bytes",
            remove_spans_udf(F.col("text").cast("binary"), "removed_spans"),
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


def repeated_spans(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_key`` and ``removed_spans`` for documents that contain a repeated passage."""
    if window_bytes not in WINDOW_RANGE:
        raise InvalidArgumentError(
            f"window_bytes must lie in {WINDOW_RANGE}, got {window_bytes}"
        )
    require_at_least(2, bucket_suffixes=bucket_suffixes, fan_out=fan_out)
    shape = WindowShape(window_bytes, seed=min(32, max(8, window_bytes // 4)))
    texts = docs.select(doc_key(), F.col("text").cast("binary")).select(
        "doc_key.*", "text"
    )
    layout = _plan_shuffle(texts, shape, bucket_suffixes)

    # Each packet is keyed by the first of ``stride`` consecutive buckets.
    stride = 1
    while stride * fan_out < layout.buckets:
        stride *= fan_out
    packets = texts.mapInArrow(
        partial(_emit_sorted_runs, layout, stride), PACKET_COLUMNS
    )
    while stride > 1:
        salted = packets.withColumn(
            "relay", F.pmod(F.xxhash64("header", "body"), F.lit(stride))
        )
        stride //= fan_out
        grouped = repartition_by_keys(salted, ["bucket", "relay"]).groupBy(
            "bucket", "relay"
        )
        packets = grouped.applyInArrow(_make_relay_step(shape, stride), PACKET_COLUMNS)

    span_schema = ", ".join(f"{name} bigint" for name in SPAN_COLUMNS)
    # Buckets are equally sized, so round-robin assignment balances partitions better than hashing.
    partitioned = packets.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    )
    spans = partitioned.groupBy("bucket").applyInArrow(
        _make_merge_step(shape), span_schema
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    merged_spans = F.arrow_udf(_merge_spans, SPANS_TYPE)(sorted_spans).alias(
        "removed_spans"
    )
    return spans.groupBy(F.struct(*SPAN_COLUMNS[:3]).alias("doc_key")).agg(merged_spans)


def _plan_shuffle(
    texts: DataFrame, shape: WindowShape, bucket_suffixes: int
) -> _ShufflePlan:
    """Estimate the bucket count and detect hot seeds from a uniform sample of suffixes."""
    sample_rate = min(1.0, SAMPLE_HITS / bucket_suffixes)

    def sample_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, keys in _unpack_texts(batches):
            rng = np.random.default_rng(zlib.crc32(keys))
            routes = (
                metadata[:, ROUTE]
                for _, metadata in choose_seeds(data, offsets, keys, shape)
            )
            if sampled := [
                chunk[rng.random(len(chunk)) < sample_rate] for chunk in routes
            ]:
                yield pa.record_batch({"route": np.concatenate(sampled)})

    counts = materialize(
        texts.mapInArrow(sample_routes, "route bigint").groupBy("route").count()
    )
    samples_per_bucket = sample_rate * bucket_suffixes
    num_buckets = math.ceil(
        (counts.agg(F.sum("count")).first()[0] or 1) / samples_per_bucket
    )
    hot_seed_counts = counts.filter(F.col("count") > samples_per_bucket).orderBy(
        F.desc("count")
    )
    hot_seeds = hot_seed_counts.limit(MAX_HOT_SEEDS).toArrow()["route"].to_numpy()
    hot_seeds_broadcast = texts.sparkSession.sparkContext.broadcast(hot_seeds)
    return _ShufflePlan(shape, bucket_suffixes // 2, num_buckets, hot_seeds_broadcast)


def _unpack_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the byte buffer, text offsets and document keys for each chunk of texts."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in SPAN_COLUMNS[:3]])
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk in slice_by_budget(sizes, SLICE_BYTES):
            yield *to_utf8_buffer(batch["text"][chunk]), keys[chunk]


def _emit_sorted_runs(
    layout: _ShufflePlan, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shape = layout.shape

    def iter_seed_suffixes() -> Iterator[Suffixes]:
        for data, offsets, keys in _unpack_texts(batches):
            padded = pad(data, shape)
            for starts, metadata in choose_seeds(data, offsets, keys, shape):
                yield extract_suffixes(padded, starts, metadata, shape)

    def iter_sorted_runs() -> Iterator[tuple[Suffixes, np.ndarray]]:
        for suffixes in rebatch_suffixes(iter_seed_suffixes(), layout.run_suffixes):
            run, resolved_spans = sort_and_deduplicate(suffixes, shape)
            is_hot = np.isin(run.facts[:, ROUTE], layout.crowded_seeds.value)
            hot_suffixes = run.take(is_hot)
            run = run.take(~is_hot)
            yield run, resolved_spans
            max_windows = np.full(len(hot_suffixes.facts), shape.reach + 1)
            for chunk in slice_by_budget(max_windows, layout.run_suffixes):
                yield sort_and_deduplicate(
                    expand_to_windows(hot_suffixes.take(chunk), shape), shape
                )

    for run, resolved_spans in iter_sorted_runs():
        run.facts[:, ROUTE] %= layout.buckets
        yield from _to_record_batches(_route_run(run, stride, shape))
        if len(resolved_spans):
            bucket = zlib.crc32(body := resolved_spans.tobytes()) % layout.buckets
            yield from _to_record_batches([(bucket, None, body)])


def _route_run(run: Suffixes, stride: int, shape: WindowShape) -> Iterator[Packet]:
    return front_code(run, run.facts[:, ROUTE] // stride * stride, shape)


def _to_record_batches(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(packets, 64):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=PACKET_SCHEMA)


def _split_runs_and_spans(packets: pa.Table) -> tuple[pa.Table, pa.Table]:
    packets = packets.select(PACKET_SCHEMA.names).cast(PACKET_SCHEMA)
    return packets.filter(packets["header"].is_valid()), packets.filter(
        packets["header"].is_null()
    )


def _make_relay_step(shape: WindowShape, stride: int):
    def relay(packets: pa.Table) -> pa.Table:
        runs, span_packets = _split_runs_and_spans(packets)
        rerouted = (
            _route_run(ReceivedRuns(runs, shape).as_one_run(), stride, shape)
            if runs
            else ()
        )
        return pa.Table.from_batches(
            [*_to_record_batches(rerouted), *span_packets.to_batches()], PACKET_SCHEMA
        )

    return relay


def _make_merge_step(shape: WindowShape):
    def merge(packets: pa.Table) -> pa.Table:
        runs, span_packets = _split_runs_and_spans(packets)
        resolved_spans = np.frombuffer(
            b"".join(span_packets["body"].to_pylist()), np.int64
        )
        spans = resolved_spans.reshape(-1, len(SPAN_COLUMNS))
        if runs:
            spans = np.vstack([spans, ReceivedRuns(runs, shape).repeated_spans()])
        return pa.table(list(spans.T), names=SPAN_COLUMNS)

    return merge


def _span_bounds(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    return spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()


def _merge_spans(span_lists: pa.Array) -> pa.Array:
    merged = []
    for starts, ends in map(_span_bounds, span_lists):
        first_in_group, merged_ends = merge_intervals(starts, ends)
        merged.append(list(zip(starts[first_in_group].tolist(), merged_ends.tolist())))
    return pa.array(
        merged, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: pa.ListScalar) -> bytes:
        if not len(spans):
            return text
        starts, ends = _span_bounds(spans)
        return b"".join(
            text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
        )

    cleaned_texts = (
        remove_from_text(text.as_py() or b"", spans)
        for text, spans in zip(texts, span_lists)
    )
    return pa.array(cleaned_texts, pa.binary(), size=len(texts))
