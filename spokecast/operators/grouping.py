"""Shuffle on high-cardinality keys while keeping partition sizes bounded as the table grows.

Map-side aggregation on such keys barely reduces the data and holds an entire input split in a
hash table. Repartitioning first, with the partition count scaled to the row count, bounds that table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

_MIN_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 1_000_000


def repartition_bounded(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from the estimated ``row_count``.

    Aggregations and windows whose keys include these need no further shuffle.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // _MIN_ROWS_PER_TASK,
    )
    return rows.repartition(
        max(math.ceil(row_count / _MOST_ROWS_PER_TASK), parallelism, 2), *keys
    )


def hash_join_bounded(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``table`` onto ``rows`` with a shuffle hash join to avoid a sort.

    ``table`` must be unique on the join keys, and each side should have at most about ``row_count`` rows.
    """
    rows, table = (repartition_bounded(side, keys, row_count) for side in (rows, table))
    return rows.join(table.hint("shuffle_hash"), list(keys), how)
