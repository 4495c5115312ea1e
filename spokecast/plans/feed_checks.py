"""Data quality checks on raw feed data before it is merged into the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.functions import clock, text
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import feed, polls
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize


def poll_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each landed poll file as "ignored", "empty", "damaged" or "ok", with its line counts.

    Writes ``poll_checks``: each rejected line with its file, line number and reason.
    """
    lines = polls.checked_lines(read_table(spark, data_dir, "poll_files"))
    rejected_cols = aliased_exprs(
        **{
            name: f"if(reason IS NULL, NULL, {name})"
            for name in ("line_number", "line")
        }
    )
    # In a single pass, count each file's valid lines and keep its rejected lines as individual rows.
    line_counts = materialize(
        lines.groupBy("file_id", "file_name", *rejected_cols, "reason").agg(
            *aliased_exprs(lines="count(line_number)")
        )
    )
    VersionedOutput(spark, output_dir, "poll_checks").replace(
        "rejected_lines", polls.rejected_lines(line_counts.drop("lines"))
    )
    file_stats = line_counts.groupBy("file_id", "file_name").agg(
        *aliased_exprs(data_lines="sum(lines)", rejected_lines="count(reason)")
    )
    return file_stats.selectExpr(
        "file_id",
        "file_name",
        f"CASE WHEN NOT {polls.IS_POLL_FILE} THEN 'ignored' WHEN data_lines = 0 THEN 'empty' "
        "WHEN rejected_lines > 0 THEN 'damaged' ELSE 'ok' END AS status",
        "data_lines",
        "data_lines - rejected_lines AS sound_lines",
        "rejected_lines",
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station list crawl's record count matches the total reported by the feed."""
    return feed.build_crawl_report(
        feed.parse_pages(read_table(spark, data_dir, "station_pages"), ["number"])
    )


def stale_feed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polled records dropped by the same-day filter per station, to find those that stopped reporting."""
    pages = feed.parse_pages(
        read_table(spark, data_dir, "poll_pages"), ["number", "last_update"]
    )
    status_counts = {
        status: f"count_if(verdict = '{status}')"
        for status in ("same_day", "other_day", "bad_time")
    }
    return (
        feed.explode_poll_records(pages)
        .where("number IS NOT NULL")
        .groupBy(*aliased_exprs(station="number"))
        .agg(
            *aliased_exprs(
                records="count(*)", **status_counts, newest_update="max(last_update)"
            ),
            F.max(clock.seconds_between("last_update", "fetched_at")).alias(
                "max_age_seconds"
            ),
        )
    )


def clean_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cleaned station name with the result of legacy fixed-width prefix stripping.

    ``damage`` classifies the difference: "none", "spaces" (surrounding spaces only) or "text".
    """
    pages = feed.parse_pages(
        read_table(spark, data_dir, "station_pages"), ["number", "name"]
    )
    names = (
        pages.selectExpr("inline(results) AS (station, raw_name)").dropna().distinct()
    )
    name_cols = {
        "legacy_name": text.strip_name_prefix("raw_name"),
        "clean_name": text.clean_name("raw_name"),
    }
    mismatch_sql = "CASE clean_name WHEN legacy_name THEN 'none' WHEN trim(legacy_name) THEN 'spaces' ELSE 'text' END"
    return names.withColumns(name_cols).select("*", *aliased_exprs(damage=mismatch_sql))
