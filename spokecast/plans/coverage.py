"""Reports on the station and date coverage of the reading history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import coverage, snapshots
from spokecast.operators.history import observations, read_observations
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.intake import Intake
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table


def station_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each station's days of history and flag whether it is ``kept`` for training."""
    rows = read_observations(spark, data_dir, settings)
    bitmaps = coverage.build_day_bitmaps(
        rows, first_date="min(date)", last_date="max(date)"
    )
    stations = coverage.count_days_per_station(
        bitmaps, first_date="min(first_date)", last_date="max(last_date)"
    )
    return stations.selectExpr("*", f"days >= {settings.min_days} AS kept")


def coverage_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    usable_days: int = 200,
) -> DataFrame:
    """Summarise in one row how many stations have a usable history and how sparse the rest are.

    A collector that polls only the first page of the feed observes most stations intermittently.
    """
    readings = read_table(spark, data_dir, "readings")
    bitmaps = coverage.build_day_bitmaps(
        observations(readings, settings), first_date="min(date)", last_date="max(date)"
    )
    profile = coverage.count_days_per_station(
        bitmaps, first_date="min(first_date)", last_date="max(last_date)"
    ).agg(
        *aliased_exprs(
            span_days="datediff(max(last_date), min(first_date)) + 1",
            stations_seen="count(*)",
            stations_kept=f"count_if(days >= {settings.min_days})",
            stations_usable=f"count_if(days >= {usable_days})",
            median_days_rest=f"median(days) FILTER (WHERE days < {usable_days})",
            kept_row_share=f"sum(if(days >= {settings.min_days}, readings, 0)) / sum(readings)",
        )
    )
    return profile.select(
        readings.agg(count_distinct("file_name")).scalar().alias("daily_files"), "*"
    )


def missing_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find local dates with no readings within the history's date range, with each gap's start and length."""
    dates = read_table(spark, data_dir, "readings").select(
        clock.local_date("last_update", settings.zone).alias("date")
    )
    # collect_list is safe here because the array holds only one element per distinct date.
    return (
        dates.distinct()
        .agg(*aliased_exprs(dates="sort_array(collect_list(date))"))
        .selectExpr(
            "inline(transform(dates, (date, i) -> struct(date, get(dates, i + 1) AS next_date)))"
        )
        .selectExpr(
            "date + 1 AS gap_start", "datediff(next_date, date) - 1 AS gap_days"
        )
        .where("gap_days > 0")
        .selectExpr("explode(sequence(0, gap_days - 1)) AS offset", "*")
        .selectExpr("gap_start + offset AS missing_date", "gap_start", "gap_days")
    )


def collection_coverage_by_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of listed stations observed per local date, and the overlap with the previous day.

    A station counts as listed on a date if it appears in the latest snapshot as of that date.
    """
    listings = snapshots.parse_snapshot_rows(
        read_table(spark, data_dir, "station_snapshots")
    )
    station_days = _build_station_days(
        read_observations(spark, data_dir, settings), listings
    )
    by_last_listing = station_days.groupBy("date", "last_listed").agg(
        *aliased_exprs(
            listed="count_if(is_listed)",
            observed="count_if(is_observed)",
            also_day_before="count_if(is_observed AND observed_before = date - 1)",
        )
    )
    daily = by_last_listing.groupBy("date").agg(
        *aliased_exprs(
            listed="sum(listed)",
            observed="sum(observed)",
            also_day_before="sum(also_day_before)",
            newest="max(struct(last_listed, observed))",
        )
    )
    # The unpartitioned window is safe here because there is only one row per date.
    daily = daily.selectExpr(
        "*",
        "max(if(listed > 0, struct(date, listed), NULL)) OVER (ORDER BY date) AS snapshot",
    )
    listed_observed = "if(newest.last_listed = snapshot.date, newest.observed, 0L)"
    return daily.where("observed > 0").selectExpr(
        "date",
        "snapshot.date AS snapshot_date",
        "coalesce(snapshot.listed, 0) AS listed",
        "observed",
        f"{listed_observed} AS listed_observed",
        f"{listed_observed} / snapshot.listed AS caught_share",
        "also_day_before",
    )


def approx_station_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each station's days of history incrementally, using stored summaries and only new daily files.

    Writes ``coverage_summaries``. The summaries are day bitmaps: at 46 bytes per station and year
    they are smaller than a distinct-count sketch, just as easy to merge, and exact.
    """
    output = VersionedOutput(spark, output_dir, "coverage_summaries")
    intake = Intake.of(spark, data_dir, "readings", output).for_summary()
    bitmaps = coverage.build_day_bitmaps(observations(intake.new_rows, settings))
    if not intake.starts_over:
        bitmaps = coverage.merge_day_bitmaps(
            output.latest().read("day_blocks", coverage.DAY_BITMAP_SCHEMA), bitmaps
        )
    stored_bitmaps = intake.publish(output, "day_blocks", bitmaps)
    return coverage.count_days_per_station(stored_bitmaps).selectExpr(
        "station",
        "readings",
        "bigint(days) AS approx_days",
        f"days >= {settings.min_days} AS likely_kept",
    )


def _build_station_days(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per observed or listed station and date, with its last listing and lagged observation dates."""
    readings = readings.selectExpr("station", "date", "false AS is_listed")
    listings = listings.selectExpr(
        "station", "snapshot_date AS date", "true AS is_listed"
    )
    station_window = "OVER (PARTITION BY station ORDER BY date)"
    return (
        readings.unionByName(listings)
        .groupBy("station", "date")
        .agg(
            *aliased_exprs(
                is_observed="bool_or(NOT is_listed)", is_listed="bool_or(is_listed)"
            )
        )
        .selectExpr(
            "*",
            f"max(if(is_listed, date, NULL)) {station_window} AS last_listed",
            f"lag(if(is_observed, date, NULL)) {station_window} AS observed_before",
        )
    )
