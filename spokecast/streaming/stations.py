"""Streaming tables with one row per station: current listing, latest reading and history coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokecast.functions.columns import aliased_exprs
from spokecast.operators import coverage, snapshots
from spokecast.operators.history import IS_COMPLETE_SQL, stream_observations
from spokecast.operators.timeline import LATEST_READING
from spokecast.settings import DEFAULTS, TARGETS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.schemas import LISTING_VALUE_COLUMNS
from spokecast.sources.tables import stream_table
from spokecast.streaming.runner import upsert_streaming_aggregate


def stream_station_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each station's latest listing from snapshots, which may arrive out of order.

    Writes ``current_stations``. Stations missing from the latest snapshot are retained with ``active`` set to false.
    """
    listings = snapshots.parse_snapshot_rows(
        stream_table(spark, data_dir, "station_snapshots", settings.files_per_batch)
    )
    stations = listings.groupBy("station").agg(
        *aliased_exprs(
            newest=f"min(struct(-unix_date(snapshot_date), {snapshots.nulls_last_sort_fields(*LISTING_VALUE_COLUMNS)}))",
            first_listed="min(snapshot_date)",
            last_listed="max(snapshot_date)",
        )
    )
    stations = stations.select(
        "station",
        *(f"newest.{name}" for name in LISTING_VALUE_COLUMNS),
        "first_listed",
        "last_listed",
    )

    def add_active_flag(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "active", col("last_listed") == df.agg(F.max("last_listed")).scalar()
        )

    return upsert_streaming_aggregate(
        stations,
        ["station"],
        VersionedOutput(spark, output_dir, "current_stations"),
        settings,
        add_active_flag,
    )


def stream_latest_station_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each station's latest complete reading, with bike and dock shortage flags.

    Writes ``live_board``. A late-arriving older reading never overwrites a newer one.
    """
    readings = stream_observations(spark, data_dir, settings).where(IS_COMPLETE_SQL)
    latest_readings = readings.groupBy("station").agg(
        *aliased_exprs(reading=LATEST_READING)
    )
    station_state = latest_readings.selectExpr(
        "station",
        "reading.last_update",
        "reading.capacity AS bike_stands",
        *(f"reading.{count_column}" for count_column in TARGETS),
        *(
            f"reading.{count_column} <= {settings.shortage_count} AS {unit}_shortage"
            for count_column, unit in TARGETS.items()
        ),
    )
    return upsert_streaming_aggregate(
        station_state,
        ["station"],
        VersionedOutput(spark, output_dir, "live_board"),
        settings,
    )


def stream_coverage_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each station's days of history and the date it reached the minimum required for training.

    Writes ``coverage_milestones``. State is stored as day bitmaps per station, so each batch updates only a few.
    """

    def compute_milestones(bitmaps: DataFrame) -> DataFrame:
        return coverage.collect_dates_per_station(bitmaps).selectExpr(
            "station",
            "size(dates) AS days",
            f"try_element_at(dates, {settings.min_days}) AS covered_on",
            f"greatest({settings.min_days} - size(dates), 0) AS days_missing",
            "array_max(dates) AS last_date",
        )

    day_bitmaps = coverage.build_day_bitmaps(
        stream_observations(spark, data_dir, settings)
    )
    output = VersionedOutput(spark, output_dir, "coverage_milestones")
    return upsert_streaming_aggregate(
        day_bitmaps, ["station", "block"], output, settings, compute_milestones
    )
