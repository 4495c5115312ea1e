"""Point-in-time audit of the forecasts served to users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import weekday

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs, explode_targets
from spokecast.operators.baseline import SLOT_KEYS
from spokecast.operators.grouping import hash_join_bounded
from spokecast.operators.history import IS_COMPLETE_SQL, read_observations
from spokecast.operators.lookup import Lookup
from spokecast.operators.requests import VALID_HOUR_SQL, deduplicate_requests
from spokecast.settings import DEFAULTS, TARGETS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize_with_metrics

_REQUEST_KEYS = ["station", "date", "hour", "known_on"]
_TOTALS = {"readings": "1"} | {f"{unit}s": count for count, unit in TARGETS.items()}


def served_forecast_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay each hourly request against the daily files merged before the day it was made, and join the actuals.

    The prediction is the historical mean as of that day, or null if the station did not yet have enough
    coverage. Writes ``forecast_audit``: the requests, and error metrics for those with both a prediction
    and an actual. Running totals limit this to two passes over the readings for any number of request days.
    """
    requests = deduplicate_requests(read_table(spark, data_dir, "forecast_requests"))
    requests = requests.where(
        f"station IS NOT NULL AND date IS NOT NULL AND {VALID_HOUR_SQL}"
    )
    as_of_date = clock.local_date("requested_at", settings.zone).alias("known_on")
    requests = requests.select(
        "request_id", "station", "date", *aliased_exprs(hour="request_hour"), as_of_date
    )
    requests, request_metrics = materialize_with_metrics(requests, rows="count(*)")
    request_keys = (
        requests.select(_REQUEST_KEYS)
        .distinct()
        .withColumn("day_of_week", weekday("date"))
    )

    measures = aliased_exprs(
        **{
            name: f"if({IS_COMPLETE_SQL}, {value}, NULL)"
            for name, value in _TOTALS.items()
        }
    )
    readings = read_observations(spark, data_dir, settings).select(
        *SLOT_KEYS, "date", "file_name", *measures
    )
    available_from = clock.parse_file_date("file_name") + 1
    file_totals = readings.groupBy("station", "date", "file_name")
    file_totals = file_totals.agg(
        *aliased_exprs(row_count="count(*)"),
        *(F.sum(name).alias(name) for name in _TOTALS),
    )
    file_totals, reading_metrics = materialize_with_metrics(
        file_totals.withColumn("known_on", available_from).drop("file_name"),
        rows="coalesce(sum(row_count), 0)",
    )
    station_days = file_totals.groupBy("station", "date").agg(
        *aliased_exprs(known_on="min(known_on)", days="1")
    )
    forecasts = (
        _add_slot_totals(
            request_keys,
            readings.withColumn("known_on", available_from),
            reading_metrics["rows"] + request_metrics["rows"],
        )
        .join(
            _get_totals_as_of(
                request_keys, file_totals, ["station"], _TOTALS, "station"
            ),
            ["station", "known_on"],
        )
        .join(
            _get_totals_as_of(
                request_keys, station_days, ["station"], ["days"], "known"
            ),
            ["station", "known_on"],
        )
    )
    mean_template = (
        "coalesce(slot_{0}s / slot_readings, station_{0}s / station_readings)"
    )
    prediction_template = f"if(known_days >= {settings.min_days}, {mean_template}, NULL) AS predicted_{{0}}s"
    forecasts = forecasts.selectExpr(
        *_REQUEST_KEYS,
        "int(coalesce(known_days, 0)) AS known_days",
        *map(prediction_template.format, TARGETS.values()),
        *(f"{unit}s / readings AS actual_{unit}s" for unit in TARGETS.values()),
    )
    audited = (
        Lookup.measured(forecasts, _REQUEST_KEYS)
        .onto(requests)
        .select("request_id", *forecasts.columns)
        .drop("known_on")
    )
    with VersionedOutput(spark, output_dir, "forecast_audit").publish() as version:
        audited = version.write("requests", audited)
        errors = audited.select(
            explode_targets(error="abs(predicted_{unit}s - actual_{unit}s)")
        ).groupBy("target")
        version.write(
            "errors",
            errors.agg(
                *aliased_exprs(compared_requests="count(error)", mae="avg(error)")
            ),
        )
    return audited


def _add_slot_totals(
    requests: DataFrame, facts: DataFrame, row_count: int
) -> DataFrame:
    """Add the actual totals for each requested hour, and its hour-of-week totals as of ``known_on``."""
    keys = [*SLOT_KEYS, "date", "known_on"]
    request_markers = requests.select(*keys, *aliased_exprs(is_asked="true"))
    events = facts.select(*keys, *_TOTALS).unionByName(
        request_markers, allowMissingColumns=True
    )
    # The join, aggregation and both windows share one shuffle by slot. The date range bounds the window sizes.
    events = hash_join_bounded(
        events, requests.select(*SLOT_KEYS).distinct(), SLOT_KEYS, row_count
    )
    sums = (F.sum(name).alias(name) for name in _TOTALS)
    hourly_totals = events.groupBy(keys).agg(
        *aliased_exprs(is_asked="bool_or(is_asked)"), *sums
    )
    as_of_window = Window.partitionBy(*SLOT_KEYS).orderBy("known_on")
    date_window = Window.partitionBy(*SLOT_KEYS, "date")
    running_totals = (
        F.sum(name).over(as_of_window).alias(f"slot_{name}") for name in _TOTALS
    )
    actual_totals = (F.sum(name).over(date_window).alias(name) for name in _TOTALS)
    return (
        hourly_totals.select(*keys, "is_asked", *running_totals, *actual_totals)
        .where("is_asked")
        .drop("is_asked")
    )


def _get_totals_as_of(
    requests: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Return the running totals of ``facts`` for each request's keys, as of its ``known_on`` date."""
    request_markers = requests.select(
        *keys, "known_on", *aliased_exprs(is_asked="true")
    )
    events = facts.select(*keys, "known_on", *value_cols).unionByName(
        request_markers, allowMissingColumns=True
    )
    events = events.groupBy(*keys, "known_on")
    events = events.agg(
        *aliased_exprs(is_asked="bool_or(is_asked)"),
        *(F.sum(name).alias(name) for name in value_cols),
    )
    as_of_window = Window.partitionBy(*keys).orderBy("known_on")
    running_totals = (
        F.sum(name).over(as_of_window).alias(f"{prefix}_{name}") for name in value_cols
    )
    return (
        events.select(*keys, "known_on", "is_asked", *running_totals)
        .where("is_asked")
        .drop("is_asked")
    )
