"""Incremental tracking of intervals with no station readings, exact even for out-of-order data.

A silence is the interval between two consecutive readings. The intervals before a station's first
reading and after its last one have a null bound. New readings can only narrow or split existing
intervals, so the readings themselves do not need to be stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, trunc

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs

SILENCES_SCHEMA = (
    "station BIGINT, silent_from TIMESTAMP, silent_until TIMESTAMP, month DATE"
)
# Open-ended silences are stored under a sentinel month that sorts after all real months.
_OPEN_MONTH_SENTINEL = "DATE'9999-12-01'"


def get_daily_first_last_seen(readings: DataFrame) -> DataFrame:
    """Return the first and last reading timestamps (``at``) per station and UTC day, with their ``month``.

    A gap lasts over 24 hours and cannot fall between the two, so intermediate timestamps can be dropped.
    """
    station_days = readings.groupBy(
        "station", clock.utc_date("last_update").alias("day")
    )
    return station_days.agg(
        *aliased_exprs(ends="array(min(last_update), max(last_update))")
    ).selectExpr(
        "station", "trunc(day, 'month') AS month", "explode(array_distinct(ends)) AS at"
    )


def narrow(silences: DataFrame, new_timestamps: DataFrame) -> DataFrame:
    """Narrow or split stored silences at new daily first/last timestamps, returning ``SILENCES_SCHEMA`` rows.

    ``silences`` must include every interval that ends after the earliest new timestamp. Each keeps a row
    with its end time, even if it is now too short to be a gap, so that no month becomes empty.
    """
    existing_ends = silences.selectExpr(
        "station", "silent_until", "struct(silent_from) AS known"
    )
    candidate_ends = new_timestamps.selectExpr(
        "station", "explode(array(at, NULL)) AS silent_until"
    )
    interval_ends = existing_ends.unionByName(
        candidate_ends, allowMissingColumns=True
    ).repartition("station")
    desc_window = "OVER (PARTITION BY station ORDER BY silent_until DESC NULLS FIRST)"
    # A silence starts at the previous timestamp, clamped to the start of the stored interval that contains it.
    start_sql = f"greatest(lead(silent_until) {desc_window}, (last(known) IGNORE NULLS {desc_window}).silent_from)"
    return (
        interval_ends.groupBy("station", "silent_until")
        .agg(*aliased_exprs(known="max(known)"))
        .selectExpr("station", f"{start_sql} AS silent_from", "silent_until", "known")
        .where(
            expr("known IS NOT NULL OR silent_from IS NULL OR silent_until IS NULL")
            | _is_gap()
        )
        .withColumn(
            "month",
            coalesce(
                trunc(clock.utc_date("silent_until"), "month"),
                expr(_OPEN_MONTH_SENTINEL),
            ),
        )
        .drop("known")
    )


def find_gaps(silences: DataFrame) -> DataFrame:
    """Return the silences between two readings that exceed 24 hours, with their ``gap_seconds``."""
    duration = clock.seconds_between("silent_from", "silent_until").alias("gap_seconds")
    return silences.where(_is_gap()).select(
        "station", "silent_from", "silent_until", duration
    )


def _is_gap() -> Column:
    return ~clock.is_within_seconds(
        "silent_from", "silent_until", clock.SECONDS_PER_DAY
    )
