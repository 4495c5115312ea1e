"""Lookup joins for skewed data, where one key, such as a station, may account for a large share of the rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spokecast.functions.columns import aliased_exprs
from spokecast.sources.workspace import materialize, materialize_with_metrics

_FIELD_BYTES = 8
# Salted keys are hash-partitioned, so some collide. Slices much smaller than a partition keep tasks balanced.
_SLICES_PER_TASK = 4
_MAX_HASH_BYTES_PER_TASK = 128 * 1024**2


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size, with one or a few rows per value of ``keys``.

    The table is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the
    join shuffles, and skewed values of the first join key, usually a station, are salted across tasks.

    Attributes:
        size: Upper bound on the table size in bytes.
        loads: Row counts (``readings``) per value of the first join key. If omitted, they are
            computed from the other side of the join when needed.
        is_even: Whether the lookup table itself is free of skew on the first join key.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int
    loads: DataFrame | None = None
    is_even: bool = False

    @classmethod
    def measured(
        cls, table: DataFrame, keys: Sequence[str], loads: DataFrame | None = None
    ) -> "Lookup":
        """Create a lookup by materializing the table and measuring its size in the same pass."""
        table, metrics = materialize_with_metrics(table, size=_total_bytes_sql(table))
        return cls(table, keys, metrics["size"], loads)

    @classmethod
    def stored(
        cls, table: DataFrame, keys: Sequence[str], loads: DataFrame | None = None
    ) -> "Lookup":
        """Create a lookup from a file-backed table, scanning it to measure its size."""
        return cls(
            table, keys, table.selectExpr(_total_bytes_sql(table)).first()[0], loads
        )

    @classmethod
    def counted(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        max_rows: int,
        loads: DataFrame | None = None,
    ) -> "Lookup":
        """Create a lookup from a table of fixed-width columns, estimating its size from ``max_rows``."""
        return cls(table, keys, max_rows * _estimate_row_bytes(table), loads)

    def weighed(self, weight_col: str = "load") -> "Lookup":
        """Return a copy with ``loads`` taken from ``weight_col``, the number of rows matching each lookup row."""
        return replace(
            self,
            loads=self.table.select(self.keys[0], col(weight_col).alias("readings")),
        )

    def even(self) -> "Lookup":
        """Return a copy marked as having a bounded row count per first key, such as a station's hours of the week.

        This enables a shuffle hash join, avoiding a sort, as long as each partition of the table is small.
        """
        return replace(self, is_even=True)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= _get_broadcast_threshold(self.table.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The table for an unsalted join, with a broadcast hint if it fits the threshold."""
        return broadcast(self.table) if self.fits_broadcast else self.table

    def onto(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join onto unaggregated rows; ``how`` is "inner", "left", "left_semi" or "left_anti"."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(self.keys), how)
        key = self.keys[0]
        key_counts = (
            df.groupBy(key).agg(*aliased_exprs(readings="count(*)"))
            if self.loads is None
            else self.loads
        )
        skewed_keys = broadcast(_find_skewed_keys(key_counts, key))
        # Salting by input partition ID is deterministic after executor loss and also spreads exact duplicates.
        # Null keys never match, so they can take any salt.
        salt = F.expr(
            f"if({key} IS NULL, spark_partition_id(), pmod(spark_partition_id(), coalesce(_salts, 1)))"
        )
        all_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
        salted_df = (
            df.join(skewed_keys, key, "left").withColumn("_salt", salt).drop("_salts")
        )
        replicated_df = (
            self.table.join(skewed_keys, key, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if self.is_even and self.size <= num_partitions * _MAX_HASH_BYTES_PER_TASK:
            replicated_df = replicated_df.hint("shuffle_hash")
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def onto_summary(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join onto an aggregate with few rows per station, which needs no salting."""
        return summary.join(self.join_side, list(self.keys), how)


def _find_skewed_keys(loads: DataFrame, key: str) -> DataFrame:
    """Return the skewed keys and their salt counts.

    A slice is a fixed fraction of all rows, and a key gets one salt per slice it needs, so there are
    fewer skewed keys than slices.
    """
    num_slices = _SLICES_PER_TASK * int(
        loads.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slices_per_key = (
        col("readings") / loads.agg(F.sum("readings")).scalar() * num_slices
    )
    return materialize(
        loads.select(key, ceil(slices_per_key).cast("int").alias("_salts")).where(
            "_salts > 1"
        )
    )


def _estimate_row_bytes(table: DataFrame) -> int:
    return _FIELD_BYTES * (len(table.columns) + 1)


def _total_bytes_sql(table: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the table size in bytes."""
    row_bytes = [
        f"{_FIELD_BYTES}L",
        *(
            _value_bytes_sql(f"`{field.name}`", field.dataType)
            for field in table.schema
        ),
    ]
    return f"coalesce(sum({' + '.join(row_bytes)}), 0)"


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    terms = [f"{_FIELD_BYTES}L"]
    if isinstance(data_type, StringType | BinaryType):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(data_type, StructType):
        terms.extend(
            _value_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_bytes = (
            f"{_FIELD_BYTES} + {_value_bytes_sql('item', data_type.elementType)}"
        )
        terms.append(
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_bytes}), 0)"
        )
    return " + ".join(terms)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
