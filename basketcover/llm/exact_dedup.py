"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
id (``name``). Adjacent ids are paired and assigned new ids in the same way, level by level, until
each document has a single id. Two documents end with the same level and id if and only if their
texts are equal: hashes are used only for partitioning, never to test equality.

The text is shuffled once; later levels shuffle only integers. Only DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.limits import TASK_ROWS
from basketcover.llm.documents import (
    join_annotations,
    doc_key,
    mark_canonical_docs,
    filter_canonical_docs,
)
from basketcover.operators.skew import MAX_HOT_KEYS, broadcast_if_small
from basketcover.runtime import materialize, get_shuffle_partitions, union_all

BLOCK_CHARS = 2048

# Expected count in the skew detection sample for a value frequent enough to fill a task.
PROBE_HITS = 100
# Sample counts this low may be noise.
FEWEST_HITS = 3


def normalise_text(text: str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    # Skip single spaces: they are by far the most common run and need no replacement.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")


def mark_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are compared in full after ``normalise_text``, so null and empty texts form one group.
    The smallest ``doc_id`` in each group is kept (nulls last). Rows with the same id and text all
    count towards ``group_size`` and get the same ``kept`` value. Other columns pass through unless
    a result column replaces them. Empty input returns an empty result.
    """
    return join_annotations(
        docs, materialize(_resolve_duplicates(docs, block_chars).drop("level", "name"))
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return exactly one unmodified row per group found by ``mark_exact_duplicates``."""
    return filter_canonical_docs(docs, _resolve_duplicates(docs, block_chars))


def assign_content_ids(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return the content id (``level``, ``name``) and row count (``listings``) per ``doc_key``."""
    require_at_least(1, block_chars=block_chars)
    share = min(1.0, PROBE_HITS / TASK_ROWS.of(docs))
    values = _blocks(docs, block_chars)
    sample = _blocks(docs.sample(share, seed=0), block_chars)
    resolved_by_level = []
    while True:
        names = _assign_value_ids(values, _find_skewed_buckets(sample, share))
        resolved_by_level.append(
            names.filter("width = 1").withColumn("level", F.lit(len(resolved_by_level)))
        )
        unresolved = names.filter("width > 1")
        if not unresolved.count():
            by_content_id = union_all(resolved_by_level).groupBy(
                "doc_key", "level", "name"
            )
            return by_content_id.agg(F.sum("listings").alias("listings"))
        values = _adjacent_pairs(unresolved)
        sample = values.sample(share, seed=0)


def _resolve_duplicates(docs: DataFrame, block_chars: int) -> DataFrame:
    return mark_canonical_docs(
        materialize(assign_content_ids(docs, block_chars)), ["level", "name"]
    )


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Explode each text into ``width`` blocks (``place``, ``value``); empty text yields one."""
    blocks = F.regexp_extract_all(
        normalise_text(), F.lit(f"(?s).{{1,{block_chars}}}"), 0
    )
    return (
        docs.select(doc_key(), blocks.alias("blocks"))
        .withColumn("width", F.greatest(F.size("blocks"), F.lit(1)))
        .select(
            "doc_key", "width", F.posexplode_outer("blocks").alias("place", "value")
        )
        .fillna({"place": 0, "value": ""})
        .withColumn("listings", F.lit(1).cast("bigint"))
    )


def _adjacent_pairs(names: DataFrame) -> DataFrame:
    """Pair adjacent ids for the next level, padding the last pair with null if ``width`` is odd."""
    next_level_cols = F.expr("(width + 1) div 2 AS width"), F.expr(
        "place div 2 AS place"
    )
    return (
        names.withColumn("leads", F.expr("place % 2 = 0"))
        .groupBy("doc_key", *next_level_cols)
        .agg(
            F.expr(
                "array(max(if(leads, name, NULL)), max(if(leads, NULL, name))) AS value"
            ),
            F.expr("sum(if(leads, listings, 0)) AS listings"),
        )
    )


def _bucket() -> Column:
    return F.hash("value")


def _find_skewed_buckets(sample: DataFrame, share: float) -> list[int]:
    """Return buckets estimated to exceed the task row limit or twice the mean partition size.

    ``share`` is the sampling fraction. The result affects only partitioning, not the assigned ids.
    """
    bucket_counts = sample.select(_bucket().alias("bucket")).rollup("bucket").count()
    top_counts = dict(
        bucket_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    mean_partition_rows = top_counts.pop(None, 0) / get_shuffle_partitions(
        sample.sparkSession
    )
    threshold = min(
        share * TASK_ROWS.of(sample), max(FEWEST_HITS, 2 * mean_partition_rows)
    )
    return [bucket for bucket, count in top_counts.items() if count > threshold]


def _assign_value_ids(values: DataFrame, skewed_buckets: list[int]) -> DataFrame:
    """Replace ``value`` with an id (``name``) that packs its bucket and its dense rank within it.

    Skewed buckets are salted before sorting. Each salted partition keeps one representative
    (``witness``) per distinct value, so only those need sorting to convert partition-local ranks
    into bucket-wide ranks.
    """
    passthrough_cols = ["doc_key", "width", "place", "listings"]
    row_hash = F.xxhash64("doc_key", "place", F.spark_partition_id())
    salt = F.pmod(row_hash, F.lit(get_shuffle_partitions(values.sparkSession))) + 1
    salted = values.withColumn("bucket", _bucket()).withColumn(
        "salt", F.when(F.col("bucket").isin(skewed_buckets), salt).otherwise(0)
    )
    salted_window = Window.partitionBy("bucket", "salt").orderBy("value")
    is_representative = (F.col("salt") > 0) & ~F.lag("value").over(
        salted_window
    ).eqNullSafe(F.col("value"))
    representative = F.when(is_representative, F.col("value")).alias("witness")
    rank = F.dense_rank().over(salted_window).alias("rank")
    ranked = materialize(
        salted.select(*passthrough_cols, "bucket", "salt", rank, representative)
    )
    if skewed_buckets:
        join_keys = ["bucket", "salt", "rank"]
        bucket_window = Window.partitionBy("bucket").orderBy("witness")
        bucket_ranks = ranked.filter("witness IS NOT NULL").select(
            *join_keys, F.dense_rank().over(bucket_window).alias("agreed")
        )
        ranked = ranked.join(
            broadcast_if_small(materialize(bucket_ranks)), join_keys, "left"
        )
        ranked = ranked.withColumn("rank", F.coalesce("agreed", "rank"))
    return ranked.select(
        *passthrough_cols, F.expr("shiftleft(bigint(bucket), 32) + rank AS name")
    )
