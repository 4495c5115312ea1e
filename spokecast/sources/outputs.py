"""Versioned output folders that publish all of a job's tables atomically.

A run writes plain Parquet to ``<table>/version=N``, or to ``<table>/<date column>=D/version=N`` for a
date-partitioned table, then creates a commit marker in ``_versions/N``. Readers only load committed
versions, so an interrupted run is invisible and earlier results stay usable. Nothing is overwritten or
deleted; ``VersionedOutput.superseded`` lists what a retention policy may remove.
"""

import datetime
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from spokecast.sources import folders
from spokecast.sources.workspace import resolve_output_dir

Schema = StructType | str
WriteMode = Literal["replaces", "updates", "adds"]

_STARTED_MARKER = "started"


def sort_globally(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Sort rows across all output files, salting with the source partition ID to split skewed keys across tasks."""
    repartitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*columns, "_origin")
    return repartitioned_df.drop("_origin").sortWithinPartitions(*columns)


@dataclass(frozen=True)
class Version:
    """The tables written to an output folder by a single run.

    Attributes:
        effect: Write mode. "replaces" supersedes all earlier versions, "updates" supersedes only the
            tables and date partitions it writes, and "adds" appends rows to them.
        since: Number of the oldest version that is still active as of this version.
        made_from: Caller-defined input fingerprint, used to detect completed work after a restart.
    """

    spark: SparkSession
    folder: str
    number: int
    effect: WriteMode
    since: int
    made_from: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}/version={self.number}"

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table from this version. Pass a schema to skip schema inference."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(table)
        )

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back from storage."""
        rows.write.partitionBy(*partition_by).parquet(self.path(table))
        return self.read(table, rows.schema)

    def write_dated(
        self, table: str, rows: DataFrame, date_column: str, order: Sequence[str]
    ) -> None:
        """Write a date-partitioned table with each file sorted. Large partitions are split across tasks."""
        rebalanced_df = rows.hint("rebalance", date_column).withColumn(
            "version", lit(self.number)
        )
        writer = rebalanced_df.sortWithinPartitions(
            date_column, "version", *order
        ).write.partitionBy(date_column, "version")
        writer.mode("append").parquet(f"{self.folder}/{table}")

    def clear_unwritten(
        self, table: str, date_column: str, dates: Collection[str]
    ) -> None:
        """Create empty partitions for any ``dates`` with no rows written, so an update also replaces them."""
        written_partitions = folders.glob_paths(
            self.spark,
            f"{self.folder}/{table}",
            f"{date_column}=*/version={self.number}",
        )
        for partition in {
            f"{date_column}={day}/version={self.number}" for day in dates
        }.difference(written_partitions):
            folders.create_marker(
                self.spark, f"{self.folder}/{table}/{partition}/_EMPTY"
            )


class VersionedOutput:
    """A versioned dataset stored in the ``name`` subfolder of a job's output folder.

    An instance sees a snapshot of the versions that existed on first access, plus those it publishes
    itself. Its reads are therefore consistent, and it cannot publish once another writer has started.
    Markers are loaded lazily, so a long version history adds little overhead.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self._looked_up: dict[int, Version | None] = {}

    @contextmanager
    def publish(
        self, effect: WriteMode = "replaces", made_from: str = ""
    ) -> Iterator[Version]:
        """Yield a new version to write tables to, and commit it if the block exits without error."""
        number = self._last_started + 1
        latest = self.newest()
        base_number = latest.since if latest and effect != "replaces" else number
        self._mark(number, _STARTED_MARKER)
        self._last_started = number
        version = Version(
            self.spark, self.folder, number, effect, base_number, made_from
        )
        yield version
        self._mark(number, f"{effect}.{base_number}.{made_from}".rstrip("."))
        self._looked_up[number] = version

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Publish a single-table version that replaces all earlier ones, and read the table back."""
        with self.publish() as version:
            return version.write(table, rows)

    def versions(self) -> list[Version]:
        """Return the active versions, oldest first: the last full replacement and all versions published after it."""
        latest = self.newest()
        return (
            list(
                filter(None, map(self._version, range(latest.since, latest.number + 1)))
            )
            if latest
            else []
        )

    def newest(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(
            filter(None, map(self._version, range(self._last_started, 0, -1))), None
        )

    def latest(self) -> Version:
        """Return the latest published version, raising ``FileNotFoundError`` if there is none."""
        if not self.newest():
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return self.newest()

    def is_made_from(self, fingerprint: str) -> bool:
        """Return whether the latest published version has the given input fingerprint."""
        return self.newest() is not None and self.newest().made_from == fingerprint

    def holds(self, table: str) -> bool:
        """Return whether any active version contains the table."""
        return bool(self._last_part(table))

    def read(
        self, table: str, schema: Schema, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Read a table from the active versions. The result is empty if nothing has been published."""
        return self._load(
            table,
            schema,
            self._parts(table, "version=*").get("", []),
            file_format,
            **options,
        )

    def read_latest(self, table: str, schema: Schema) -> DataFrame:
        """Read the latest active version of a table. The result is empty if there is none."""
        return self._load(table, schema, self._last_part(table))

    def read_dated(
        self,
        table: str,
        schema: Schema,
        dates: Collection[datetime.date | str] | None = None,
    ) -> DataFrame:
        """Read a date-partitioned table from the active versions, pruning the listing to ``dates`` if given."""
        date_glob = "*" if dates is None else "{" + ",".join(map(str, dates)) + "}"
        partitions_by_date = self._parts(table, f"*={date_glob}/version=*")
        return self._load(
            table,
            schema,
            [
                partition
                for partitions in partitions_by_date.values()
                for partition in partitions
            ],
        )

    def parts_per_date(self, table: str) -> dict[str, int]:
        """Return the number of active version partitions for each date, keyed by ISO date string."""
        return {
            name.partition("=")[2]: len(partitions)
            for name, partitions in self._parts(table, "*=*/version=*").items()
        }

    def superseded(self) -> list[str]:
        """Return the relative paths of replaced or aborted version partitions, which no new reader will open."""
        latest = self.newest()
        patterns = ("*/version=*", "*/*=*/version=*") if latest else ()
        written_partitions = {
            partition
            for pattern in patterns
            for partition in folders.glob_paths(self.spark, self.folder, pattern)
        }
        active_partitions = {
            partition
            for partitions in self._in_force(written_partitions).values()
            for partition in partitions
        }
        return sorted(
            partition
            for partition in written_partitions - active_partitions
            if _parse_partition_number(partition) < latest.number
        )

    def _last_part(self, table: str) -> list[str]:
        latest = self.newest()
        if latest and folders.exists(self.spark, latest.path(table)):
            return [f"version={latest.number}"]
        return self._parts(table, "version=*").get("", [])[-1:]

    def _parts(self, table: str, pattern: str) -> dict[str, list[str]]:
        """Return the active version partitions matching ``pattern``, grouped by parent date partition, if any."""
        return self._in_force(
            folders.glob_paths(self.spark, f"{self.folder}/{table}", pattern)
        )

    def _in_force(self, partitions: Collection[str]) -> dict[str, list[str]]:
        latest = self.newest()
        active_by_parent = defaultdict(list)
        for partition in (
            sorted(partitions, key=_parse_partition_number) if latest else ()
        ):
            if latest.since <= _parse_partition_number(partition) <= latest.number and (
                version := self._version(_parse_partition_number(partition))
            ):
                siblings = active_by_parent[partition.rpartition("/")[0]]
                if version.effect == "updates":
                    siblings.clear()
                siblings.append(partition)
        return active_by_parent

    def _load(
        self,
        table: str,
        schema: Schema,
        partitions: list[str],
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**options)
        if not partitions:
            return reader.parquet().limit(0)
        base_path = f"{self.folder}/{table}"
        return reader.load(
            [f"{base_path}/{partition}" for partition in partitions],
            file_format,
            basePath=base_path,
        ).drop("version")

    @cached_property
    def _last_started(self) -> int:
        """Find the last started version number by exponential search, which relies on contiguous numbering."""

        def is_unused(number: int) -> bool:
            return not folders.exists(self.spark, f"{self.folder}/_versions/{number}")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )

    def _version(self, number: int) -> Version | None:
        if number not in self._looked_up:
            version = None
            for marker in folders.glob_paths(
                self.spark, f"{self.folder}/_versions/{number}", f"{number}.*.*"
            ):
                _, effect, base_number, *fingerprint_parts = marker.split(".")
                version = Version(
                    self.spark,
                    self.folder,
                    number,
                    effect,
                    int(base_number),
                    ".".join(fingerprint_parts),
                )
            self._looked_up[number] = version
        return self._looked_up[number]

    def _mark(self, number: int, state: str) -> None:
        folders.create_marker(
            self.spark, f"{self.folder}/_versions/{number}/{number}.{state}"
        )


def _parse_partition_number(part: str) -> int:
    return int(part.rpartition("=")[2])
