"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import os
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from spokecast.functions.columns import aliased_exprs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Fallback directory for local sessions started without spark.checkpoint.dir.
WORK_DIR_ENV_VAR = "SPOKECAST_WORK_DIR"

_UNKNOWN_SIZE = 2**63
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset. They fall back to ``$SPOKECAST_WORK_DIR``, then the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = (
            os.environ.get(WORK_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/spokecast"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, truncating its lineage."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed = rows.checkpoint()
    execution = checkpointed._jdf.queryExecution()
    if execution.logical().stats().sizeInBytes() < _UNKNOWN_SIZE:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In iterative jobs the
    # number of digits grows exponentially until planning stalls, so drop estimates that are meaningless.
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), checkpointed._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, *aliased_exprs(**aggregates)))
    return checkpointed, observation.get


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    # A DataFrame captures this setting when it is created.
    with _shuffle_cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            with_cleanup = rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return materialize(with_cleanup)
