"""Helpers to identify and deduplicate documents, and to join annotations back to the input rows.

``doc_id`` may be null or non-unique. Rows with the same ``doc_id`` and ``text`` are duplicates of
one document, counted in ``listings``; rows that share only the id are different documents.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcover.operators.skew import BY_PARTITION, join_lookup, salted_join
from basketcover.runtime import materialize


def doc_key() -> Column:
    """Return a non-null composite document key that sorts by ``doc_id``, with null ids last."""
    return F.struct(
        F.isnull("doc_id").cast("bigint").alias("anonymous"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("digest"),
    ).alias("doc_key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df``, replacing input columns of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_annotations(
    df: DataFrame, annotations: DataFrame, how: str = "left", key: Column | None = None
) -> DataFrame:
    """Join materialized ``annotations`` to ``df`` on ``key``, which defaults to ``doc_key``.

    The first column of ``annotations`` is the join key; the others replace input columns of the
    same name. An optional ``listings`` column is not added to the output: it gives the row count
    per key, which avoids recounting rows to salt the join.
    """
    join_key = temp_column_name()
    annotations = annotations.withColumnRenamed(annotations.columns[0], join_key)
    key_counts = (
        annotations.selectExpr(join_key, "listings AS size")
        if "listings" in annotations.columns
        else None
    )
    annotations = annotations.drop("listings")
    keyed = df.withColumn(join_key, doc_key() if key is None else key).drop(
        *annotations.columns[1:]
    )
    return join_lookup(
        keyed, annotations, [join_key], how, key_counts, BY_PARTITION
    ).drop(join_key)


def mark_canonical_docs(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mark the document with the lowest ``doc_key`` in each group as canonical.

    Adds ``keep_id``, ``group_size`` and ``kept``. ``docs`` must be materialized and have one row
    per ``doc_key``, with its input row count in ``listings``.
    """
    duplicate_groups = materialize(
        docs.groupBy(*by)
        .agg(F.min("doc_key").alias("keeper"), F.sum("listings").alias("size"))
        .filter("size > 1")
    )
    canonical_key = F.coalesce("keeper", "doc_key")
    return salted_join(docs, duplicate_groups, by, duplicate_groups, "left").select(
        *docs.columns,
        F.when(canonical_key["anonymous"] == 0, canonical_key["id"]).alias("keep_id"),
        F.coalesce("size", "listings").alias("group_size"),
        (canonical_key == F.col("doc_key")).alias("kept"),
    )


def filter_canonical_docs(docs: DataFrame, marked_docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document that ``mark_canonical_docs`` marked as kept."""
    duplicates = materialize(marked_docs.filter("NOT kept OR listings > 1"))
    unique_docs = join_annotations(
        docs, duplicates.select("doc_key", "listings"), "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select("doc_key", "listings")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = join_annotations(docs, repeated_keys, "left_semi").select(
        doc_key(), F.struct("*").alias("row")
    )
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_docs.union(
        repeated_rows.groupBy("doc_key").agg(canonical_row).select("row.*")
    )
