"""Ingestion jobs that load feed responses and poll files into readings and station lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import feed, polls
from spokecast.operators.arrivals import not_yet_handled, record_handled
from spokecast.session import run_concurrently
from spokecast.sources.intake import Intake
from spokecast.sources.landed import CSV_DIALECT, CSV_WRITE_OPTIONS
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.schemas import READING_SCHEMA, READING_COLUMNS
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize, materialize_with_metrics

POLL_SNAPSHOTS_SCHEMA = f"page_id BIGINT, fetched_at TIMESTAMP, {READING_SCHEMA}"


def collect_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert live feed responses into CSV poll snapshots containing only same-day readings.

    Writes ``polls``: snapshots partitioned by poll date, malformed responses and records with an
    invalid timestamp. Responses processed by an earlier run are skipped. Returns all stored
    snapshot rows, including duplicates.
    """
    output = VersionedOutput(spark, output_dir, "polls")
    poll_date = clock.utc_date("fetched_at")
    pages = not_yet_handled(
        read_table(spark, data_dir, "poll_pages"),
        ["page_id"],
        poll_date,
        output,
        "pages",
    )
    parsed, metrics = materialize_with_metrics(
        feed.parse_pages(pages, READING_COLUMNS), pages="count(*)"
    )
    if metrics["pages"]:
        records = feed.explode_poll_records(parsed)
        snapshot_writer = (
            feed.get_same_day_readings(records)
            .withColumn("poll_date", poll_date)
            .sortWithinPartitions("poll_date", "fetched_at", "page_id", "number")
            .write.partitionBy("poll_date")
            .options(**CSV_WRITE_OPTIONS)
        )
        invalid_time_records = records.where("verdict = 'bad_time'").drop(
            "last_update", "verdict"
        )
        with output.publish("adds") as version:
            run_concurrently(
                spark,
                lambda: snapshot_writer.csv(version.path("snapshots")),
                lambda: version.write(
                    "unreadable_pages", feed.unreadable_pages(parsed)
                ),
                lambda: version.write("bad_times", invalid_time_records),
                lambda: record_handled(
                    parsed, ["page_id"], poll_date, version, "pages"
                ),
            )
    return output.read("snapshots", POLL_SNAPSHOTS_SCHEMA, "csv", **CSV_DIALECT).drop(
        "poll_date"
    )


def collect_station_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine paginated crawls of the station list into one snapshot per UTC date.

    Writes ``station_lists``: snapshots, malformed pages and crawls that returned fewer records than
    the reported total. Only dates present in the input are overwritten. Returns the stored
    snapshots.
    """
    output = VersionedOutput(spark, output_dir, "station_lists")
    parsed = materialize(
        feed.parse_pages(
            read_table(spark, data_dir, "station_pages"), feed.LISTING_FIELDS
        )
    )
    listings = feed.get_latest_daily_listings(parsed)
    incomplete_crawls = feed.build_crawl_report(parsed).where(
        "expected IS NULL OR records < expected"
    )
    with output.publish("updates") as version:
        run_concurrently(
            spark,
            lambda: version.write_dated(
                "snapshots", listings, "snapshot_date", order=["station_numbers"]
            ),
            lambda: version.write("unreadable_pages", feed.unreadable_pages(parsed)),
            lambda: version.write("short_crawls", incomplete_crawls),
        )
    return output.read_dated("snapshots", listings.schema).select(listings.columns)


def daily_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge landed poll files into a deduplicated readings table, partitioned by UTC reading date.

    Writes ``history`` and quarantines invalid lines. The landed files are left in place and marked
    as merged, so the job is idempotent. Returns the stored readings.
    """
    history = VersionedOutput(spark, output_dir, "history")
    polls.merge_polls(history, read_table(spark, data_dir, "poll_files"))
    return polls.read_history(history)


def history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge any unprocessed daily ``readings`` files into the history, followed by new poll files.

    Writes ``history``. Returns, for each UTC date in the new poll files, the row counts before and
    after the merge, and how many distinct incoming rows already existed or were inserted.
    """
    history = VersionedOutput(spark, output_dir, "history")
    polls.merge_daily_files(history, Intake.of(spark, data_dir, "readings", history))
    incoming, existing = polls.merge_polls(
        history, read_table(spark, data_dir, "poll_files")
    )
    combined = existing.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )
    return (
        combined.groupBy("reading_date", *READING_COLUMNS)
        .agg(
            *aliased_exprs(
                copies="count_if(is_stored)", is_offered="bool_or(NOT is_stored)"
            )
        )
        .groupBy("reading_date")
        .agg(
            *aliased_exprs(
                rows_before="sum(copies)",
                rows_known="count_if(is_offered AND copies > 0)",
                rows_added="count_if(copies = 0)",
            )
        )
        .selectExpr("*", "rows_before + rows_added AS rows_after")
    )


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored history and compact the small files produced by frequent merges.

    Writes ``history``, rewriting only date partitions with multiple parts, and ``retention``, which
    lists the superseded history folders and merged poll files, both of which are safe to delete.
    Returns the number of ``readings`` for each compacted date.
    """
    history = VersionedOutput(spark, output_dir, "history")
    polls.merge_daily_files(history, Intake.of(spark, data_dir, "readings", history))
    polls.merge_polls(history, read_table(spark, data_dir, "poll_files"))
    compacted = history.read_dated("readings", polls.HISTORY, polls.compact(history))
    superseded = "\n".join(f"{history.folder}/{part}" for part in history.superseded())
    paths = (
        spark.range(1)
        .select(explode(split(lit(superseded), "\n")).alias("path"))
        .where("path != ''")
    )
    with VersionedOutput(spark, output_dir, "retention").publish() as version:
        version.write("superseded_folders", paths)
        version.write(
            "merged_files", history.read_dated("merged_files", polls.MERGED_FILES)
        )
    return compacted.groupBy("reading_date").agg(*aliased_exprs(readings="count(*)"))
