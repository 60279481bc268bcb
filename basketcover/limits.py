"""Size thresholds, configurable per session, at which operators switch to distributed execution.

Limits only affect how work is partitioned, never which rows are processed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum row count and data size in bytes of a broadcast table.
BROADCAST_ROWS = Limit("spark.basketcover.broadcastRows", 100_000)
BROADCAST_BYTES = Limit("spark.basketcover.broadcastBytes", 32 << 20)

# Rows per batch when streaming a partition through a NumPy step.
BATCH_ROWS = Limit("spark.basketcover.batchRows", 50_000)

# Maximum rows per group, join key or spatial tile processed by a single task.
TASK_ROWS = Limit("spark.basketcover.taskRows", 25_000)

# Maximum top-N candidates per group streamed through a single task.
MERGE_ROWS = Limit("spark.basketcover.mergeRows", 1_000_000)

# Maximum points for a distance matrix held in a single task; the default needs 160 MB.
MATRIX_ROWS = Limit("spark.basketcover.matrixRows", 4_500)

# Maximum points for a single-task radius search that uses blocks instead of a full matrix.
SEARCH_ROWS = Limit("spark.basketcover.searchRows", 50_000)

# Maximum bytes of point data for a farthest-first traversal in a single task.
SHARE_BYTES = Limit("spark.basketcover.shareBytes", 64 << 20)

# Maximum items per basket, customer or point set for which a single task generates all pairs.
PAIRING_ROWS = Limit("spark.basketcover.pairingRows", 512)

# Average number of pairs or votes counted per task; larger inputs use more tasks.
MAX_COUNT_ROWS = Limit("spark.basketcover.tallyRows", 8_000_000)
