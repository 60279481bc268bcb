"""Versioned Parquet tables, with each version stored as ``<path>/version=<n>``.

A version is written to a hidden staging directory and then committed atomically by renaming it.
Writing an existing version is a no-op, so job retries and replayed micro-batches are idempotent.
Like a streaming checkpoint, a table requires a single writer and atomic directory renames.

Data is never overwritten. A table deletes only outdated directories that the current application
published, through any table instance. Outdated directories from earlier applications are no longer
read; ``outdated_folders`` lists them for cleanup by the storage retention policy.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcover.operators.skew import group_sizes, join_lookup
from basketcover.runtime import materialize, create_local_df

# Versions that this application has published and not yet deleted, keyed by table path.
_PUBLISHED_VERSIONS: dict[str, set[int]] = defaultdict(set)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write plain Parquet to a ``path`` that does not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table whose contents are the union of all its versions.

    If ``schema_ddl`` is given, reading before the first write returns an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._schema = StructType.fromDDL(schema_ddl) if schema_ddl else None
        self._published = _PUBLISHED_VERSIONS[self.path]
        self._newest: int | None = None

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted(
            int(value) for value in self._partition_values(self.path, "version")
        )

    def next_version(self) -> int:
        """Return the next version to write. The writer tracks it to avoid repeated listings."""
        return (
            max(self.versions(), default=-1) if self._newest is None else self._newest
        ) + 1

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, unless that version or a later one is already committed."""
        if version >= self.next_version():
            self._publish(self._stage(df), version)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.read_versions(self._live_versions()).drop("version")

    def outdated_folders(self) -> list[str]:
        """List the version directories that new readers no longer need."""
        return [
            self._folder(v)
            for v in sorted({*self.versions()} - {*self._live_versions()})
        ]

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including a ``version`` column."""
        if not versions and self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not versions:
            return create_local_df(
                self.spark, [], f"{self._schema.toDDL()}, version int"
            )
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*[self._folder(version) for version in versions])

    def _live_versions(self) -> list[int]:
        return self.versions()

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _partition_values(self, parent_dir: str, partition_col: str) -> list[str]:
        parent_path = self._hadoop_path(parent_dir)
        entries = (
            self._files.listStatus(parent_path)
            if self._files.exists(parent_path)
            else []
        )
        name_parts = (entry.getPath().getName().partition("=") for entry in entries)
        return [value for name, _, value in name_parts if name == partition_col]

    def _stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        self._schema = self._schema or df.schema
        return staging_dir

    def _publish(self, staging_dir: str, version: int) -> None:
        target = self._hadoop_path(self._folder(version))
        if self._files.exists(target) or not self._files.rename(
            self._hadoop_path(staging_dir), target
        ):
            raise OSError(
                f"could not publish {self._folder(version)}; is another job writing?"
            )
        self._published.add(version)
        self._newest = version

    def _retire(self, is_outdated: Callable[[int], bool]) -> None:
        for version in list(filter(is_outdated, self._published)):
            self._files.delete(self._hadoop_path(self._folder(version)), True)
            self._published.remove(version)


class AppendTable(VersionedTable):
    """An append-only table with one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema_ddl: str | None = None,
    ):
        super().__init__(spark, path, schema_ddl)
        self.keys = list(keys)

    def insert_missing(self, df: DataFrame) -> int:
        """Insert the rows whose keys are not in the table yet, and return the number inserted.

        Existing rows are prefiltered on the first key column, so a small insert does not shuffle
        the whole table.
        """
        version, self._schema = self.next_version(), self._schema or df.schema
        if version:
            incoming_keys = materialize(df.select(self.keys[0]).distinct())
            existing_keys = self.read_versions(
                self._versions_with(incoming_keys)
            ).select(*self.keys)
            candidate_keys = join_lookup(
                existing_keys, incoming_keys, self.keys[:1], "left_semi"
            )
            df = df.join(candidate_keys, self.keys, "left_anti").select(*df.columns)
        observation = Observation()
        staging_dir = self._stage(df.observe(observation, F.count("*").alias("n")))
        n_inserted = observation.get["n"]
        if n_inserted or not version:
            self._publish(staging_dir, version)
        else:
            self._files.delete(self._hadoop_path(staging_dir), True)
        return n_inserted

    def _versions_with(self, incoming_keys: DataFrame) -> list[int]:
        return self.versions()


class IndexedTable(AppendTable):
    """An append-only table with a per-version index of row counts by the first key column.

    An insert reads only the versions that contain an incoming value of that column (for example,
    a file name), so it usually skips all of them.
    """

    # Spark ignores paths that start with an underscore when reading the table.
    INDEX = "_index/sizes"

    def sizes(self) -> DataFrame:
        """Return the row count (``size``) by first key column and ``version``."""
        index_dirs = [
            f"{self._folder(version)}/{self.INDEX}" for version in self.versions()
        ]
        version = F.regexp_extract(
            "_metadata.file_path", rf"version=(\d+)/{self.INDEX}/", 1
        )
        return self.spark.read.parquet(*index_dirs).withColumn(
            "version", version.cast("int")
        )

    def _versions_with(self, incoming_keys: DataFrame) -> list[int]:
        matches = (
            self.sizes()
            .join(incoming_keys, self.keys[0], "left_semi")
            .select("version")
            .distinct()
        )
        return sorted(row.version for row in matches.collect())

    def _publish(self, staging_dir: str, version: int) -> None:
        staged_df = self.spark.read.schema(self._schema).parquet(
            f"{staging_dir}/part-*"
        )
        group_sizes(staged_df, self.keys[:1]).write.parquet(
            f"{staging_dir}/{self.INDEX}"
        )
        super()._publish(staging_dir, version)


class SnapshotTable(VersionedTable):
    """A small table of full snapshots. The previous version is retained for in-flight readers."""

    def write(self, version: int, df: DataFrame) -> None:
        super().write(version, df)
        self._retire(lambda v: v < version - 1)

    def _live_versions(self) -> list[int]:
        return self.versions()[-1:]


class LogTable(VersionedTable):
    """An append-only table with consecutive versions and tiered compaction.

    Every ``fan_in``-th version compacts the versions since the previous compaction, and likewise
    for each power of ``fan_in``, so the number of directories per read grows logarithmically.
    Superseded directories are retained for in-flight readers, so use ``read`` instead of reading
    the path directly.
    """

    fan_in = 16

    def write(self, version: int, df: DataFrame) -> None:
        if version < self.next_version():
            return
        live_versions = self._live_versions()
        if versions_to_compact := [
            v for v in live_versions if v >= self._first_held_by(version)
        ]:
            df = df.unionByName(self.read_versions(versions_to_compact).drop("version"))
        super().write(version, df)
        self._retire(lambda v: v not in (*live_versions, version))

    def _first_held_by(self, version: int) -> int:
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return version + 1 - span

    def _live_versions(self) -> list[int]:
        live_versions = []
        for version in reversed(self.versions()):
            if not live_versions or version < self._first_held_by(live_versions[-1]):
                live_versions.append(version)
        return live_versions[::-1]


class UpsertTable(VersionedTable):
    """A merge-on-read table that returns the latest row for each key.

    A version stores only the changed rows. Every ``full_every``-th version is a full snapshot, so
    a read merges at most that many versions. A row that fails the ``alive`` predicate is a
    tombstone that deletes its key.
    """

    full_every = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema_ddl: str,
        alive: str = "true",
    ):
        super().__init__(spark, path, schema_ddl)
        self.keys, self.alive = list(keys), alive

    def write(self, version: int, df: DataFrame) -> None:
        live_versions = self._live_versions()
        if live_versions and version % self.full_every == 0:
            # A full snapshot drops earlier tombstones but keeps those written in this version.
            existing_df = self.read().withColumn("version", F.lit(version - 1))
            df = self._latest_rows(
                existing_df.unionByName(df.withColumn("version", F.lit(version)))
            )
        super().write(version, df)
        self._retire(lambda v: v < min(live_versions, default=0))

    def read(self) -> DataFrame:
        live_versions = self._live_versions()
        df = self.read_versions(live_versions)
        latest_df = (
            df.drop("version") if len(live_versions) <= 1 else self._latest_rows(df)
        )
        return latest_df.filter(self.alive)

    def _live_versions(self) -> list[int]:
        versions = self.versions()
        last_snapshot = max(
            (v for v in versions if v % self.full_every == 0), default=0
        )
        return [version for version in versions if version >= last_snapshot]

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        output_cols = [name for name in df.columns if name != "version"]
        value_cols = [name for name in output_cols if name not in self.keys]
        latest_values = [F.max_by(name, "version").alias(name) for name in value_cols]
        return df.groupBy(*self.keys).agg(*latest_values).select(*output_cols)


class PartitionedTable(VersionedTable):
    """A table that appends rows partitioned by one column, so old partitions can be expired."""

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str, schema_ddl: str
    ):
        super().__init__(spark, path, schema_ddl)
        self.column = partition_col

    def write(self, version: int, df: DataFrame) -> None:
        if version >= self.next_version():
            self._publish(self._stage(df, [self.column]), version)

    def expire(self, is_outdated: Callable[[str], bool]) -> list[str]:
        """Delete this application's outdated partitions and list those from other applications.

        ``is_outdated`` receives each partition value as a string.
        """
        versions, skipped_dirs = self.versions(), []
        for version in versions:
            values = self._partition_values(
                version_dir := self._folder(version), self.column
            )
            outdated_dirs = [
                f"{version_dir}/{self.column}={value}"
                for value in filter(is_outdated, values)
            ]
            if version not in self._published:
                skipped_dirs += outdated_dirs
            elif len(outdated_dirs) == len(values) and version != versions[-1]:
                self._retire(version.__eq__)
            else:
                for partition_dir in outdated_dirs:
                    self._files.delete(self._hadoop_path(partition_dir), True)
        return skipped_dirs
