"""Track the dates on which each station has readings, using 64-day bitmaps.

Bitmaps merge with a bitwise OR, so they support map-side aggregation, combine across files and
micro-batches, and deduplicate dates. One year of data takes about six bitmaps per station.
"""

from pyspark.sql import DataFrame

from spokecast.functions.columns import aliased_exprs

DAY_BITMAP_SCHEMA = "station BIGINT, block INT, seen BIGINT, readings BIGINT"
DATE_BLOCK_SQL = "shiftright(unix_date(date), 6)"
DAY_BITMAP_SQL = "bit_or(shiftleft(1L, pmod(unix_date(date), 64)))"
DISTINCT_DAYS_SQL = "int(sum(bit_count(seen)))"


def build_day_bitmaps(observations: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the ``seen`` date bitmap, ``readings`` count and any extra aggregates per station and 64-day block."""
    return observations.groupBy("station", *aliased_exprs(block=DATE_BLOCK_SQL)).agg(
        *aliased_exprs(seen=DAY_BITMAP_SQL, readings="count(*)", **extra_aggs)
    )


def merge_day_bitmaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of day bitmaps and sum their reading counts."""
    combined = left.unionByName(right)
    return combined.groupBy("station", "block").agg(
        *aliased_exprs(seen="bit_or(seen)", readings="sum(readings)")
    )


def count_days_per_station(bitmaps: DataFrame, **extra_aggs: str) -> DataFrame:
    """Count ``readings`` and distinct ``days`` per station, along with any extra aggregates."""
    return bitmaps.groupBy("station").agg(
        *aliased_exprs(readings="sum(readings)", days=DISTINCT_DAYS_SQL, **extra_aggs)
    )


def collect_dates_per_station(bitmaps: DataFrame) -> DataFrame:
    """Return each station's ``readings`` count and ascending ``dates``. The date range bounds the array size."""
    block_dates_sql = (
        "transform(filter(sequence(0, 63), day -> bit_get(seen, day) = 1), "
        "day -> date_from_unix_date(64 * block + day))"
    )
    dates_sql = f"sort_array(flatten(collect_list({block_dates_sql})))"
    return bitmaps.groupBy("station").agg(
        *aliased_exprs(readings="sum(readings)", dates=dates_sql)
    )
