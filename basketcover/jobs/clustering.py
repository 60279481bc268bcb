"""Jobs that cluster a single large table and persist results as they are computed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcover.errors import require_at_least
from basketcover.operators.centers.objective import label_points
from basketcover.operators.centers.robust import robust_centers
from basketcover.operators.centers.traversal import confirm_picks
from basketcover.sinks.tables import SnapshotTable, write_new


def cluster_and_write(points: DataFrame, k: int, z: int, folder: str) -> DataFrame:
    """Write ``centers`` and labelled ``points`` to a new ``folder``; return the labelled points."""
    centers = robust_centers(points, k, z)
    column_mapping = {"center_id": "center_point_id"}
    write_new(centers.withColumnsRenamed(column_mapping), f"{folder}/centers")
    labelled_points = label_points(points, centers, z).withColumnsRenamed(
        column_mapping
    )
    return write_new(labelled_points, f"{folder}/points")


def traverse_with_checkpoints(points: DataFrame, k: int, folder: str) -> DataFrame:
    """Select k centers by farthest-first traversal, with the covering radius after each one.

    Confirmed centers are checkpointed after every scan. A rerun with the same points and folder
    resumes from the checkpoint, even with a larger k, or returns the saved centers if they suffice.
    """
    require_at_least(1, k=k)
    schema = "center_order int, point_id bigint, features array<double>, radius double"
    checkpoint = SnapshotTable(points.sparkSession, folder, schema)
    saved_centers = checkpoint.read()
    if saved_centers.filter(f"center_order >= {k} OR radius = 0").isEmpty():
        for confirmed in confirm_picks(points, k, known=saved_centers):
            centers = confirmed.withColumnRenamed("pick_order", "center_order")
            checkpoint.write(checkpoint.next_version(), centers)
    return checkpoint.read().filter(F.col("center_order") <= k)
