"""Streaming jobs that monitor shortages, station reporting gaps and forecast errors."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from spokecast.functions import clock
from spokecast.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from spokecast.functions.columns import aliased_exprs, explode_targets
from spokecast.operators import baseline, silences
from spokecast.operators.baseline import MEAN_TO_TOTAL_COLUMN, SLOT_KEYS
from spokecast.operators.history import IS_COMPLETE_SQL, History, stream_observations
from spokecast.operators.lookup import Lookup
from spokecast.session import run_concurrently
from spokecast.settings import DEFAULTS, TARGETS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
)
from spokecast.streaming.runner import upsert_streaming_aggregate, run_stream

_STATION_COUNT_COLUMNS = ("stations", "bike_short_stations", "dock_short_stations")
_HOUR_BITMAPS_SCHEMA = "station BIGINT, day DATE, stations INT, bike_short_stations INT, dock_short_stations INT, month DATE"
HOURLY_SHORTAGE_SCHEMA = (
    "hour_start TIMESTAMP, stations BIGINT, bike_short_stations BIGINT, dock_short_stations BIGINT, "
    "bike_short_share DOUBLE, dock_short_share DOUBLE"
)


def stream_hourly_shortage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain counts of reporting stations and of stations with a bike or dock shortage per UTC hour.

    Writes ``hourly_shortage``, including bitmaps of the hours already counted for each station and day.
    These ensure that a station is counted once per hour and a late reading updates its event-time hour.
    """
    output = VersionedOutput(spark, output_dir, "hourly_shortage")
    hour_bit = f"shiftleft(1, int(pmod(unix_seconds(last_update), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR}))"
    shortage_bits = {
        f"{unit}_short_stations": f"if({count_column} <= {settings.shortage_count}, {hour_bit}, 0)"
        for count_column, unit in TARGETS.items()
    }
    readings = stream_observations(spark, data_dir, settings).where(IS_COMPLETE_SQL)
    readings = readings.select(
        "station",
        clock.utc_date("last_update").alias("day"),
        *aliased_exprs(stations=hour_bit, **shortage_bits),
    )
    run_stream(readings, output, partial(_count_new_hours, output), settings)
    return output.read_latest("hours", HOURLY_SHORTAGE_SCHEMA)


def stream_reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track gaps of more than 24 hours between a station's consecutive readings.

    Writes ``reporting_gaps``, partitioned by the month in which each gap ends. A late reading splits
    or removes the gap it falls into, and only the partitions from its month onwards are rewritten.
    """
    output = VersionedOutput(spark, output_dir, "reporting_gaps")

    def merge_batch(rows: DataFrame) -> None:
        daily_bounds, metrics = materialize_with_metrics(
            silences.get_daily_first_last_seen(rows), first_month="string(min(month))"
        )
        if metrics["first_month"] is None:
            return
        affected_months = [
            month
            for month in output.parts_per_date("silences")
            if month >= metrics["first_month"]
        ]
        updated_gaps = silences.narrow(
            output.read_dated("silences", silences.SILENCES_SCHEMA, affected_months),
            daily_bounds,
        )
        with output.publish("updates") as version:
            version.write_dated(
                "silences", updated_gaps, "month", order=["station", "silent_until"]
            )

    run_stream(
        stream_observations(spark, data_dir, settings).select("station", "last_update"),
        output,
        merge_batch,
        settings,
    )
    return silences.find_gaps(output.read_dated("silences", silences.SILENCES_SCHEMA))


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor model drift with daily scores for a frozen baseline on readings after its training period.

    Writes ``forecast_monitor``, and ``frozen_baseline`` if it does not exist. Late readings are
    attributed to their event date.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    baseline_lookup, first_test_date = _load_or_fit_baseline(
        VersionedOutput(spark, output_dir, "frozen_baseline"), data_dir, settings
    )
    is_after_training = col("last_update") >= clock.local_midnight(
        first_test_date, settings.zone
    )
    predictions = baseline_lookup.onto(
        stream_observations(spark, data_dir, settings)
        .where(IS_COMPLETE_SQL)
        .where(is_after_training)
    )
    exploded_targets = explode_targets(
        actual="{count}", predicted="mean_{unit}s", probability="{unit}_shortage_rate"
    )
    scores = (
        predictions.select("date", exploded_targets)
        .groupBy("date", "target")
        .agg(
            *aliased_exprs(
                readings="count(*)",
                mae="avg(abs(actual - predicted))",
                shortage_rate=f"avg(int(actual <= {settings.shortage_count}))",
                predicted_shortage_rate="avg(probability)",
            )
        )
    )
    return upsert_streaming_aggregate(
        scores,
        ["date", "target"],
        VersionedOutput(spark, output_dir, "forecast_monitor"),
        settings,
    )


def _load_or_fit_baseline(
    output: VersionedOutput, data_dir: str, settings: Settings
) -> tuple[Lookup, datetime.date]:
    """Return the stored baseline and the first date after its training period, fitting it first if missing."""
    if not output.newest():
        history = History.read(output.spark, data_dir, settings)
        fitted = baseline.fit_baseline(history).table
        output.replace(
            "slots",
            fitted.selectExpr("*", f"DATE'{history.first_test_date}' AS valid_from"),
        )
    slots = output.latest().read("slots")
    readings_per_station = slots.groupBy("station").agg(
        *aliased_exprs(readings="sum(readings)")
    )
    first_row = slots.select("valid_from").first()
    return Lookup.stored(
        slots.select(*SLOT_KEYS, *MEAN_TO_TOTAL_COLUMN), SLOT_KEYS, readings_per_station
    ), (first_row[0] if first_row else datetime.date.max)


def _count_new_hours(output: VersionedOutput, rows: DataFrame) -> None:
    batch_bitmaps, metrics = materialize_with_metrics(
        rows.groupBy("station", "day").agg(
            *aliased_exprs(
                **{name: f"bit_or({name})" for name in _STATION_COUNT_COLUMNS}
            )
        ),
        days="collect_set(day)",
    )
    existing_bitmaps = (
        output.read_dated(
            "counted",
            _HOUR_BITMAPS_SCHEMA,
            {day.replace(day=1) for day in metrics["days"]},
        )
        .where(col("day") >= min(metrics["days"], default=None))
        .groupBy("station", "day")
        .agg(
            *aliased_exprs(
                **{f"old_{name}": f"bit_or({name})" for name in _STATION_COUNT_COLUMNS}
            )
        )
    )
    new_bitmaps = materialize(
        batch_bitmaps.join(existing_bitmaps, ["station", "day"], "left")
        .selectExpr(
            "station",
            "day",
            *(
                f"{name} & ~coalesce(old_{name}, 0) AS {name}"
                for name in _STATION_COUNT_COLUMNS
            ),
        )
        .where(f"greatest({', '.join(_STATION_COUNT_COLUMNS)}) > 0")
        .withColumn("month", trunc("day", "month"))
    )
    increments = new_bitmaps.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    ).selectExpr(
        f"timestamp_seconds({SECONDS_PER_DAY}L * unix_date(day) + {SECONDS_PER_HOUR} * hour) AS hour_start",
        *(
            f"bigint(bit_get({name}, hour)) AS {name}"
            for name in _STATION_COUNT_COLUMNS
        ),
    )
    hourly_counts = (
        increments.unionByName(output.read_latest("hours", increments.schema))
        .groupBy("hour_start")
        .agg(
            *aliased_exprs(**{name: f"sum({name})" for name in _STATION_COUNT_COLUMNS})
        )
        .where("stations > 0")
        .selectExpr(
            "*",
            *(
                f"{unit}_short_stations / stations AS {unit}_short_share"
                for unit in TARGETS.values()
            ),
        )
    )
    with output.publish("adds") as version:
        run_concurrently(
            output.spark,
            lambda: version.write_dated(
                "counted", new_bitmaps, "month", order=["day", "station"]
            ),
            lambda: version.write("hours", hourly_counts),
        )
