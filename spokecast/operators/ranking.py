"""Global row offsets and prefix sums, computed without shuffling all rows to a single partition.

Rows are range-partitioned and each partition is summed separately. A checkpoint fixes the sampled
range boundaries so that they stay the same across task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    when,
)

from spokecast.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def with_prefix_sum(
    df: DataFrame, order: SortOrder, output_col: str, weight: str = "1"
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` as the long column ``output_col``.

    ``order`` must be a total ordering with no ties. Only one sum per partition is collected to the driver.
    """
    partitioned = _range_partition(df, order)
    totals = dict(partitioned.groupBy("_range").agg(expr(f"sum({weight})")).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offset = expr(f"array({', '.join(map(str, offsets))})[_range] - {weight}")
    local_sum = expr(f"sum({weight})").over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return partitioned.withColumn(output_col, offset + local_sum).drop("_range")


def with_grouped_prefix_sum(
    df: DataFrame, group_col: str, order: SortOrder, output_col: str, weight: str = "1"
) -> DataFrame:
    """Like ``with_prefix_sum``, but restart the sum for each group. Large groups span multiple partitions."""
    partitioned = _range_partition(df, [group_col, *order])
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("_range", col(group_col).alias("_group")).agg(
        expr(f"sum({weight}) AS _total")
    )
    preceding_sum = F.sum("_total").over(
        preceding_window.partitionBy("_group").orderBy("_range")
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets = totals.select("_range", "_group", preceding_sum.alias("_carried")).where(
        "_carried IS NOT NULL"
    )
    offset = when(col(group_col).eqNullSafe(col("_group")), col("_carried"))
    local_sum = expr(f"sum({weight})").over(
        preceding_window.partitionBy("_range", group_col).orderBy(*order)
    )
    joined = partitioned.join(broadcast(offsets), "_range", "left")
    return joined.select(
        *df.columns,
        (coalesce(offset, lit(0)) + coalesce(local_sum, lit(0))).alias(output_col),
    )


def with_row_offset(
    df: DataFrame, order: SortOrder, output_col: str, weight: str = "1"
) -> DataFrame:
    """Like ``with_prefix_sum``, but cast the result to int. The sums must fit in an int."""
    return with_prefix_sum(df, order, output_col, weight).withColumn(
        output_col, col(output_col).cast("int")
    )


def with_station_codes(stations: DataFrame) -> DataFrame:
    """Add ``station_code``, a contiguous zero-based index in ascending station order."""
    return with_row_offset(stations, ["station"], "station_code")


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
