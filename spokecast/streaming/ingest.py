"""Streaming ingestion of readings from poll files or feed responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import feed, polls
from spokecast.session import run_concurrently
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.schemas import READING_SCHEMA, READING_COLUMNS
from spokecast.sources.tables import stream_table
from spokecast.sources.workspace import materialize_with_metrics
from spokecast.streaming.runner import run_stream

OBSERVATIONS_SCHEMA = (
    f"{READING_SCHEMA}, first_seen_at TIMESTAMP, pages BIGINT, reading_date DATE"
)
VERDICT_COUNTS_SCHEMA = "poll_date DATE, verdict STRING, records BIGINT"


def stream_ingest_polls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge incoming poll files into the deduplicated readings table, no matter how late they arrive.

    Writes the same ``history`` as the daily merge, which it can replace. Returns the stored readings.
    """
    history = VersionedOutput(spark, output_dir, "history")
    poll_stream = stream_table(spark, data_dir, "poll_files", settings.files_per_batch)
    run_stream(poll_stream, history, partial(polls.merge_polls, history), settings)
    return polls.read_history(history)


def stream_collect_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest deduplicated same-day readings directly from incoming feed responses.

    Writes ``collected``: readings partitioned by UTC date, an observation log, malformed responses,
    and counts of the records that the same-day filter accepted and rejected. Returns each reading with
    its first-seen timestamp and the number of responses that contained it.
    """
    output = VersionedOutput(spark, output_dir, "collected")
    pages = feed.parse_pages(
        stream_table(spark, data_dir, "poll_pages", settings.files_per_batch),
        READING_COLUMNS,
    )
    run_stream(pages, output, partial(_merge_pages, output), settings)
    observations = output.read_dated("sightings", OBSERVATIONS_SCHEMA).groupBy(
        *READING_COLUMNS
    )
    return observations.agg(
        *aliased_exprs(first_seen_at="min(first_seen_at)", pages="sum(pages)")
    )


def _merge_pages(output: VersionedOutput, pages: DataFrame) -> None:
    pages, page_metrics = materialize_with_metrics(
        pages.withColumn("poll_date", clock.utc_date("fetched_at")),
        dates="collect_set(poll_date)",
    )
    processed_pages = output.read_dated(
        "pages", "page_id BIGINT, poll_date DATE", page_metrics["dates"]
    )
    pages = pages.join(processed_pages, "page_id", "left_anti")
    records = feed.explode_poll_records(pages)
    observations, observation_metrics = materialize_with_metrics(
        feed.get_same_day_readings(records)
        .groupBy(*READING_COLUMNS)
        .agg(
            *aliased_exprs(
                first_seen_at="min(fetched_at)", pages="count(DISTINCT page_id)"
            )
        )
        .withColumn("reading_date", clock.utc_date("last_update")),
        dates="collect_set(reading_date)",
    )
    existing_readings = output.read_dated(
        "readings", polls.HISTORY, observation_metrics["dates"]
    )
    verdict_counts = records.groupBy("poll_date", "verdict").agg(
        *aliased_exprs(records="count(*)")
    )
    with output.publish("adds") as version:
        run_concurrently(
            output.spark,
            lambda: polls.write_unseen(version, observations, existing_readings),
            lambda: version.write_dated(
                "sightings", observations, "reading_date", order=["number"]
            ),
            lambda: version.write_dated(
                "pages",
                pages.select("page_id", "poll_date"),
                "poll_date",
                order=["page_id"],
            ),
            lambda: version.write("unreadable_pages", feed.unreadable_pages(pages)),
            lambda: version.write("verdicts", verdict_counts),
        )
