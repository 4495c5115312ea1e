"""Run streaming queries that write to a versioned output directory.

Each micro-batch is published as one version, and every merge is idempotent. Replaying a batch after
a restart is therefore safe: either the first attempt was never published or the replay is a no-op.

These jobs do not set a watermark, because files can arrive weeks late and must still be processed.
Spark's state store only holds state bounded by the number of stations or days. State that grows with
the readings is stored in date-partitioned tables, and each batch reads only the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from spokecast.settings import Settings
from spokecast.sources.outputs import VersionedOutput

_BATCHES_PER_COMPACTION = 24


def run_stream(
    rows: DataFrame,
    output: VersionedOutput,
    merge_batch: Callable[[DataFrame], None],
    settings: Settings,
) -> None:
    """Call ``merge_batch`` with each micro-batch's new or updated rows, resuming from the last checkpoint.

    Blocks until all available data is processed or, if ``stream_interval`` is set, until the query is stopped.
    """
    trigger = (
        {"processingTime": settings.stream_interval}
        if settings.stream_interval
        else {"availableNow": True}
    )
    (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.folder}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(lambda batch, _: merge_batch(batch))
        .start()
        .awaitTermination()
    )


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: VersionedOutput,
    settings: Settings,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregate into the ``changes`` table and return the latest row for each key.

    Each batch appends only its updated rows, tagged with a ``revision``. Periodic compaction retains
    only the highest revision per key. ``postprocess`` transforms the result before it is returned.
    """
    schema = aggregate.withColumn("revision", lit(0)).schema

    def get_latest_rows(changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*keys)
            .agg(max_by(struct(*schema.names), "revision").alias("row"))
            .select("row.*")
        )

    def upsert_batch(batch: DataFrame) -> None:
        latest_version = output.newest()
        should_compact = (
            latest_version is not None
            and latest_version.number - latest_version.since + 1
            >= _BATCHES_PER_COMPACTION
        )
        with output.publish("replaces" if should_compact else "adds") as version:
            updates = batch.withColumn("revision", lit(version.number))
            version.write(
                "changes",
                (
                    get_latest_rows(updates.unionByName(output.read("changes", schema)))
                    if should_compact
                    else updates
                ),
            )

    run_stream(aggregate, output, upsert_batch, settings)
    return postprocess(get_latest_rows(output.read("changes", schema)).drop("revision"))
