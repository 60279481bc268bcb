"""Spark session defaults, the shared scratch directory and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# A sizeInBytes estimate that exceeds this bit length is no longer meaningful.
ESTIMATE_BITS = 512

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative operators reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. The caller sets master and resources."""
    conf = SparkConf().setAll(list({**SESSION_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` to actions inside the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="basketcover-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return _cap_size_estimate(df.checkpoint())


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Materialize ``df``, preserving its output partitioning for downstream operators.

    AQE is disabled because an adaptive plan does not propagate its partitioning to a checkpoint.
    """
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df)


def _cap_size_estimate(df: DataFrame) -> DataFrame:
    """Reset an inflated size estimate by rebuilding the checkpointed DataFrame from its RDD.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    Repeatedly joining a DataFrame to one derived from it therefore doubles the estimate's bit
    length on each iteration, until planning takes longer than execution.
    """
    spark = df.sparkSession
    query_execution = df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes().bit_length() <= ESTIMATE_BITS:
        return df
    rdd = query_execution.toRdd()
    schema = df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    if _is_local(spark):
        return int(
            spark.conf.get(SHUFFLE_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )
    return int(spark.conf.get(SHUFFLE_SETTING))


def cluster_size(spark: SparkSession) -> tuple[int, int]:
    """Return the current number of executors and their total core count."""
    sc = spark.sparkContext
    # The count includes the driver, which is the only process in local mode.
    n_processes = sc._jsc.sc().getExecutorMemoryStatus().size()
    return max(1, n_processes - 1), sc.defaultParallelism


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``keys`` ahead of a compute-intensive stage.

    AQE coalesces small partitions based on byte size, but respects an explicit partition count.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), min_partitions), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small local relation, whose size the optimizer knows and which needs no tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
