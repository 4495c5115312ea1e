"""Date-partitioned CSV archives of readings and station lists, for tools that cannot read Parquet.

An archive has one directory of CSV part files per date, so a day can be split across tasks. It can be
used as a raw table in a data directory, just like individual files named ``DD-MM-YYYY.csv``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions import clock, text
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import feed, polls
from spokecast.sources import folders, landed
from spokecast.sources.intake import REJECTED_LINES, Intake
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.schemas import LISTING_VALUE_COLUMNS, READING_COLUMNS
from spokecast.sources.tables import read_table


def import_daily_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load daily CSV files from ``data_dir``, or its ``readings`` subdirectory, into the stored history.

    Writes ``history``, with malformed lines quarantined unchanged, and ``archive_import`` with file
    and line counts. Reruns read only new and modified files, and a modified file replaces its
    previously loaded rows. Returns each line's ``outcome``: "loaded", along with its stored values, or
    the rejection reason.
    """
    input_dir = (
        f"{data_dir}/readings"
        if folders.exists(spark, f"{data_dir}/readings")
        else data_dir
    )
    history = VersionedOutput(spark, output_dir, "history")
    intake = Intake.of_archive(spark, input_dir, history)
    polls.merge_daily_files(history, intake)
    loaded = history.read_dated("readings", polls.STORED).where("file_name IS NOT NULL")
    rejected = history.read("rejected_lines", REJECTED_LINES).selectExpr(
        "file_name", "reason AS outcome"
    )
    lines = loaded.selectExpr("file_name", "'loaded' AS outcome", *READING_COLUMNS)
    lines = lines.unionByName(rejected, allowMissingColumns=True)
    line_counts = lines.agg(
        *aliased_exprs(
            loaded="count_if(outcome = 'loaded')",
            rejected="count_if(outcome != 'loaded')",
        )
    )
    file_count = intake.file_names.groupBy().count().scalar().alias("files")
    VersionedOutput(spark, output_dir, "archive_import").replace(
        "summary", line_counts.select(file_count, "*")
    )
    return lines


def export_daily_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export readings as daily CSV files sorted by station, then read them back and return them.

    Writes ``reading_archive``, partitioned by each row's source daily file.
    """
    readings = read_table(spark, data_dir, "readings")
    archive_dir = _publish(
        VersionedOutput(spark, output_dir, "reading_archive"),
        readings,
        order=["number", "last_update"],
    )
    return landed.daily_files(spark.read, archive_dir)


def export_station_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export crawled stations as daily CSV snapshots, then read them back and return them.

    Writes ``station_archive``. Rows follow the ``station_snapshots`` schema, with the position
    formatted as ``(lon, lat)``, so that jobs reading that table can consume crawled data.
    """
    pages = feed.parse_pages(
        read_table(spark, data_dir, "station_pages"), feed.LISTING_FIELDS
    )
    listings = feed.get_latest_daily_listings(pages).withColumns(
        {
            "station_pos": text.format_position("lon", "lat"),
            "file_name": clock.daily_file_name("snapshot_date"),
        }
    )
    snapshots = listings.select("station_numbers", *LISTING_VALUE_COLUMNS, "file_name")
    archive_dir = _publish(
        VersionedOutput(spark, output_dir, "station_archive"),
        snapshots,
        order=["station_numbers"],
    )
    return landed.snapshot_files(spark.read, archive_dir)


def _publish(output: VersionedOutput, rows: DataFrame, order: Sequence[str]) -> str:
    sorted_rows = rows.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", *order
    )
    with output.publish() as version:
        sorted_rows.write.partitionBy("file_name").options(
            **landed.CSV_WRITE_OPTIONS
        ).csv(version.path("files"))
    return version.path("files")
