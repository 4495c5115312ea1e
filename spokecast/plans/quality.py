"""Data quality reports for the stored readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc, xxhash64

from spokecast.functions import clock
from spokecast.functions.columns import all_rows_equal, aliased_exprs
from spokecast.operators.grouping import repartition_bounded, hash_join_bounded
from spokecast.operators.history import IS_COMPLETE_SQL, read_observations
from spokecast.operators.lookup import Lookup
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.schemas import COUNT_COLUMNS, READING_COLUMNS
from spokecast.sources.tables import read_table

# It is valid for bikes and free docks to sum to less than the capacity: docks can be out of service.
READING_RULES = {
    "conflict": "in_conflict",
    "negative": f"least({', '.join(COUNT_COLUMNS)}) < 0",
    "no_stands": "bike_stands = 0",
    "null_field": " OR ".join(f"{name} IS NULL" for name in ("number", *COUNT_COLUMNS)),
    "over_capacity": "bigint(available_bikes) + available_bike_stands > bike_stands",
}


def daily_file_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each daily file and check its rows against the merge date in the file name.

    Counts rows with an earlier UTC date, rows with a different local date, and duplicates from earlier files.
    """
    readings = read_table(spark, data_dir, "readings").withColumns(
        {
            "file_date": clock.parse_file_date("file_name"),
            "utc_date": clock.utc_date("last_update"),
            "date": clock.local_date("last_update", settings.zone),
            "values_hash": xxhash64(*READING_COLUMNS),
        }
    )
    file_stats = readings.groupBy("file_name", "file_date").agg(
        *aliased_exprs(
            row_count="count(*)",
            stations="count(DISTINCT number)",
            first_update="min(last_update)",
            last_update="max(last_update)",
            late_rows="count_if(utc_date < file_date)",
            other_local_date_rows="count_if(date != file_date)",
        )
    )
    # A reading in two files must mismatch at least one file date, so only those readings need a duplicate check.
    misdated_hashes = Lookup.measured(
        readings.where("utc_date != file_date").select("values_hash").distinct(),
        ["values_hash"],
    )
    if misdated_hashes.fits_broadcast:
        candidates = misdated_hashes.onto(readings, "left_semi")
    else:
        candidates = hash_join_bounded(
            readings,
            misdated_hashes.table,
            misdated_hashes.keys,
            readings.count(),
            "left_semi",
        )
    duplicate_counts = (
        candidates.groupBy(*READING_COLUMNS, "file_date")
        .agg(*aliased_exprs(copies="count(*)"))
        .selectExpr(
            "*",
            f"min(file_date) OVER (PARTITION BY {', '.join(READING_COLUMNS)}) AS first_filed",
        )
        .where("first_filed < file_date")
        .groupBy("file_date")
        .agg(*aliased_exprs(seen_before_rows="sum(copies)"))
    )
    return file_stats.join(duplicate_counts, "file_date", "left").selectExpr(
        *file_stats.columns, "coalesce(seen_before_rows, 0) AS seen_before_rows"
    )


def reading_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the incomplete, invalid or conflicting readings, with their ``reasons``.

    Writes ``reading_checks``: the flagged readings and the violation count per rule.
    """
    readings = read_table(spark, data_dir, "readings")
    key_columns = ["last_update", "number"]
    counts = struct(*COUNT_COLUMNS)
    key_window = Window.partitionBy(key_columns)
    # Struct comparison is null-safe: nulls equal each other and differ from any non-null value.
    counts_differ = F.min(counts).over(key_window) != F.max(counts).over(key_window)
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in READING_RULES.items()
    )
    flagged = (
        repartition_bounded(readings, key_columns, readings.count())
        .withColumn(
            "in_conflict",
            col("number").isNotNull() & col("last_update").isNotNull() & counts_differ,
        )
        .where(" OR ".join(READING_RULES.values()))
        .selectExpr(
            *readings.columns, f"array_compact(array({violations_sql})) AS reasons"
        )
    )
    with VersionedOutput(spark, output_dir, "reading_checks").publish() as version:
        flagged = version.write("flagged", flagged)
        by_rule = flagged.selectExpr("explode(reasons) AS rule").groupBy("rule")
        version.write("rule_counts", by_rule.agg(*aliased_exprs(row_count="count(*)")))
    return flagged


def readings_per_day_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the number of readings per station and local date, by month and overall."""
    daily_counts = (
        read_observations(spark, data_dir, settings)
        .groupBy("station", "date")
        .agg(*aliased_exprs(readings="count(*)"))
    )
    # A histogram of the daily counts is enough to compute the exact median.
    histogram = daily_counts.groupBy(_month_column(), "readings").agg(
        *aliased_exprs(station_days="count(*)")
    )
    return _aggregate_monthly_and_overall(
        histogram,
        station_days="sum(station_days)",
        median_readings="percentile(readings, 0.5, station_days)",
        mean_readings="sum(readings * station_days) / sum(station_days)",
        max_readings="max(readings)",
    )


def double_reading_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often a station has multiple readings in one local hour, by month and overall.

    ``repeat_only_hours`` counts the hours that dropping exact duplicates would reduce to one reading.
    """
    hour_keys = ["station", "date", "hour"]
    row_count = read_table(spark, data_dir, "readings").count()
    station_hours = (
        repartition_bounded(
            read_observations(spark, data_dir, settings), hour_keys, row_count
        )
        .groupBy(hour_keys)
        .agg(
            *aliased_exprs(is_multiple="count(*) > 1"),
            all_rows_equal(
                "last_update", "capacity", "available_bikes", "available_bike_stands"
            ).alias("all_alike"),
        )
    )
    hour_counts = station_hours.groupBy(
        _month_column(), "is_multiple", "all_alike"
    ).agg(*aliased_exprs(hours="count(*)"))
    return _aggregate_monthly_and_overall(
        hour_counts,
        station_hours="sum(hours)",
        multiple_hours="sum(if(is_multiple, hours, 0))",
        multiple_share="sum(if(is_multiple, hours, 0)) / sum(hours)",
        repeat_only_hours="sum(if(is_multiple AND all_alike, hours, 0))",
    )


def out_of_service_docks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the docks that are neither occupied nor available, per station and for the network."""
    missing_sql = (
        "greatest(bigint(capacity) - available_bikes - available_bike_stands, 0L)"
    )
    grouped = (
        read_observations(spark, data_dir, settings)
        .where(IS_COMPLETE_SQL)
        .groupBy("station", *aliased_exprs(missing=missing_sql))
    )
    aggregations = {
        "readings": "sum(readings)",
        "affected": "sum(if(missing > 0, readings, 0))",
        "affected_share": "sum(if(missing > 0, readings, 0)) / sum(readings)",
        "mean_missing": "sum(missing * readings) / sum(readings)",
        "max_missing": "max(missing)",
    }
    station_rollup = (
        grouped.agg(*aliased_exprs(readings="count(*)"))
        .rollup("station")
        .agg(*aliased_exprs(**aggregations))
    )
    return station_rollup.selectExpr(
        "if(station IS NULL, 'all', 'station') AS scope", "station", *aggregations
    )


def _month_column() -> Column:
    return trunc("date", "month").alias("month")


def _aggregate_monthly_and_overall(rows: DataFrame, **aggregations: str) -> DataFrame:
    monthly_rollup = rows.rollup("month").agg(*aliased_exprs(**aggregations))
    return monthly_rollup.selectExpr(
        "coalesce(left(string(month), 7), 'all') AS period", *aggregations
    )
