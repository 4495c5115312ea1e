"""Availability patterns by weather, day type, month, hour of the week and station type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    trunc,
    zip_with,
)

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs, explode_targets
from spokecast.models.clustering import cluster_profiles
from spokecast.operators import baseline, coverage
from spokecast.operators.baseline import SLOT_KEYS
from spokecast.operators.context import with_school_break, with_weather
from spokecast.operators.history import (
    IS_COMPLETE_SQL,
    History,
    read_observations,
    with_day_flags,
)
from spokecast.operators.snapshots import get_current_listing
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize


def rain_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare availability across hours with "rain", "dry" and "unknown" weather."""
    readings = read_observations(spark, data_dir, settings).where(IS_COMPLETE_SQL)
    hourly_totals = readings.groupBy(
        clock.truncate_to_hour("last_update").alias("last_update")
    ).agg(*baseline.totals(settings))
    by_weather = with_weather(
        hourly_totals, read_table(spark, data_dir, "weather_hours")
    ).groupBy(
        *aliased_exprs(
            weather="CASE rain WHEN 1 THEN 'rain' WHEN 0 THEN 'dry' ELSE 'unknown' END"
        )
    )
    return by_weather.agg(
        *baseline.sum_total_exprs(), *aliased_exprs(hours="count(*)")
    ).select(
        "weather",
        "readings",
        "hours",
        *baseline.mean_exprs("mean_bikes", "mean_docks", "bike_shortage_rate"),
    )


def calendar_effect_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate availability by station, hour and day type (precedence: holiday, weekend, school break, workday)."""
    history = History.read(spark, data_dir, settings)
    readings = with_school_break(
        with_day_flags(history.complete()), read_table(spark, data_dir, "school_breaks")
    )
    day_type_sql = (
        "CASE 1 WHEN holiday THEN 'holiday' WHEN weekend THEN 'weekend' "
        "WHEN school_break THEN 'school_break' ELSE 'workday' END"
    )
    by_block = readings.groupBy(
        "station",
        "hour",
        *aliased_exprs(day_type=day_type_sql, block=coverage.DATE_BLOCK_SQL),
    )
    return (
        history.covered_only(
            by_block.agg(
                *baseline.totals(settings), *aliased_exprs(seen=coverage.DAY_BITMAP_SQL)
            )
        )
        .groupBy("station", "day_type", "hour")
        .agg(
            *baseline.sum_total_exprs(),
            *aliased_exprs(dates=coverage.DISTINCT_DAYS_SQL),
        )
        .select(
            "station",
            "day_type",
            "hour",
            "readings",
            "dates",
            *baseline.mean_exprs(
                "mean_bikes", "bike_shortage_rate", "dock_shortage_rate"
            ),
        )
    )


def monthly_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each station's monthly availability with its hour-of-week baseline for the same readings."""
    history = History.read(spark, data_dir, settings)
    slot_window = f"OVER (PARTITION BY {', '.join(SLOT_KEYS)})"
    monthly_stats = (
        baseline.compute_slot_totals(
            history, None, trunc("date", "month").alias("month")
        )
        .repartition("station")
        .selectExpr(
            "*",
            f"sum(sum_bikes) {slot_window} / sum(readings) {slot_window} AS usual_bikes",
            f"sum(bike_shortages) {slot_window} / sum(readings) {slot_window} AS usual_shortage_rate",
        )
        .groupBy("station", "month")
        .agg(
            *aliased_exprs(
                readings="sum(readings)",
                mean_bikes="sum(sum_bikes) / sum(readings)",
                usual_bikes="sum(readings * usual_bikes) / sum(readings)",
                shortage_rate="sum(bike_shortages) / sum(readings)",
                usual_shortage_rate="sum(readings * usual_shortage_rate) / sum(readings)",
            )
        )
    )
    station_window = "OVER (PARTITION BY station ORDER BY month)"
    return monthly_stats.selectExpr(
        "*",
        f"if(lag(month) {station_window} = add_months(month, -1), lag(mean_bikes) {station_window}, NULL) AS previous_mean_bikes",
    )


def shortage_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """List the stations with the highest bike and dock shortage rates for each hour of the week."""
    slot_totals = baseline.compute_slot_totals(History.read(spark, data_dir, settings))
    rates = slot_totals.select(
        *SLOT_KEYS,
        "readings",
        explode_targets(shortage_rate="{unit}_shortages / readings"),
    )
    rank_window = "PARTITION BY target, day_of_week, hour ORDER BY shortage_rate DESC, readings DESC, station"
    # Spark pushes the row_number limit down into each task before the shuffle.
    hotspots = rates.where("shortage_rate > 0").selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS position"
    )
    current_listing = get_current_listing(
        read_table(spark, data_dir, "station_snapshots")
    )
    return (
        hotspots.where(f"position <= {top}")
        .join(current_listing, "station", "left")
        .select(
            "target",
            "day_of_week",
            "hour",
            "position",
            "station",
            "station_name",
            "readings",
            "shortage_rate",
        )
    )


def approx_availability_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of available bikes per station and hour of the week.

    Bike counts have low cardinality, so a histogram serves as the quantile summary: it supports
    partial aggregation before the shuffle and is exact.
    """
    history = History.read(spark, data_dir, settings)
    histogram = (
        history.complete()
        .groupBy(*SLOT_KEYS, "available_bikes")
        .agg(*aliased_exprs(readings="count(*)"))
    )
    slot_window = f"PARTITION BY {', '.join(SLOT_KEYS)}"
    cumulative_shares = history.covered_only(histogram).selectExpr(
        "*",
        f"sum(readings) OVER ({slot_window} ORDER BY available_bikes) / sum(readings) OVER ({slot_window}) AS share",
    )
    percentiles = {
        f"p{n}": f"min(available_bikes) FILTER (WHERE share >= {n / 100}D)"
        for n in (10, 50, 90)
    }
    return cumulative_shares.groupBy(*SLOT_KEYS).agg(
        *aliased_exprs(readings="sum(readings)", **percentiles)
    )


def station_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clusters: int = 4,
) -> DataFrame:
    """Cluster stations by hourly workday fill ratio, which separates residential from business districts.

    Writes ``station_clusters``: each cluster's centroid and size. Returns each station's ``profile``,
    its ``cluster`` and its Euclidean ``distance`` from that cluster's centroid.
    """
    profiles = _build_workday_profiles(History.read(spark, data_dir, settings))
    assignments = materialize(cluster_profiles(profiles, clusters, settings.trees.seed))
    centroid = array(*(avg(col("profile")[hour]) for hour in range(24)))
    centroids = (
        assignments.groupBy("label")
        .agg(
            *aliased_exprs(first_station="min(station)", stations="count(*)"),
            centroid.alias("centre"),
        )
        .selectExpr("row_number() OVER (ORDER BY first_station) - 1 AS cluster", "*")
    )
    centroids = VersionedOutput(spark, output_dir, "station_clusters").replace(
        "centres", centroids
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda fill, centroid_fill: (fill - centroid_fill) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    assignments = assignments.join(broadcast(centroids), "label")
    return assignments.select(
        "station", "profile", "cluster", distance.alias("distance")
    )


def _build_workday_profiles(history: History) -> DataFrame:
    """Compute each station's mean fill ratio for all 24 workday hours, imputing missing hours with its overall mean."""
    workday_groups = (
        history.complete()
        .where("day_of_week < 5 AND capacity > 0")
        .groupBy("station", "hour", "capacity")
    )
    totals = history.covered_only(
        workday_groups.agg(
            *aliased_exprs(readings="count(*)", bikes="sum(available_bikes)")
        )
    )
    # Decimal sums are order-independent, so the profiles are deterministic across runs.
    return (
        totals.repartition("station")
        .groupBy("station", "hour")
        .agg(
            *aliased_exprs(
                readings="sum(readings)",
                fill="sum(cast(bikes / capacity AS DECIMAL(38, 18)))",
            )
        )
        .groupBy("station")
        .agg(
            *aliased_exprs(
                by_hour="map_from_entries(collect_list(struct(hour, double(fill) / readings)))",
                overall="double(sum(fill)) / sum(readings)",
            )
        )
        .selectExpr(
            "station",
            "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], overall)) AS profile",
        )
    )
