"""Prepare historical readings for forecasting: local time columns, station coverage and the train/test split."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, weekday, when

from spokecast.functions import clock, holidays
from spokecast.functions.columns import aliased_exprs
from spokecast.operators.coverage import build_day_bitmaps, count_days_per_station
from spokecast.operators.lookup import Lookup
from spokecast.settings import Settings
from spokecast.sources.tables import read_table, stream_table
from spokecast.sources.workspace import materialize_with_metrics

IS_COMPLETE_SQL = "capacity IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL"


def observations(readings: DataFrame, settings: Settings) -> DataFrame:
    """Drop readings without a station or timestamp, and add the local ``date``, ``hour`` and ``day_of_week``.

    Renames ``number`` to ``station`` and ``bike_stands`` to ``capacity``. Counts may still be null.
    """
    # The coalesce defaults are never used; they make the columns non-nullable. Otherwise Spark adds a
    # null check to every join on these columns, which repeats the time zone conversion.
    local_time_cols = {
        "date": coalesce(
            clock.local_date("last_update", settings.zone), expr("DATE'epoch'")
        ),
        "hour": coalesce(clock.local_hour("last_update", settings.zone), lit(0)),
    }
    return (
        readings.where("number IS NOT NULL AND last_update IS NOT NULL")
        .withColumnsRenamed({"number": "station", "bike_stands": "capacity"})
        .withColumns(local_time_cols)
        .withColumn("day_of_week", weekday("date"))
    )


def read_observations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the readings in ``data_dir`` as ``observations``."""
    return observations(read_table(spark, data_dir, "readings"), settings)


def stream_observations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Stream the readings in ``data_dir`` as ``observations``, picking up new files as they arrive."""
    return observations(
        stream_table(spark, data_dir, "readings", settings.files_per_batch), settings
    )


def get_recent_file_names(files: DataFrame, num_days: int) -> list[str]:
    """Return the daily file names for the ``num_days`` days ending on the latest date in ``file_name``."""
    latest_date = files.agg(F.max(clock.parse_file_date("file_name"))).first()[0]
    dates = (
        [latest_date - datetime.timedelta(days=offset) for offset in range(num_days)]
        if latest_date
        else []
    )
    return [f"{date:%d-%m-%Y}.csv" for date in dates]


def with_day_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 features ``weekend`` and ``holiday``, derived from ``date``."""
    return df.withColumns(
        {
            "weekend": holidays.weekend_flag("date"),
            "holiday": holidays.holiday_flag("date"),
        }
    )


def get_latest_capacities(df: DataFrame) -> DataFrame:
    """Return each station's latest known ``capacity`` (the largest on ties), or null if it never reported one."""
    capacities = df.groupBy("station", "capacity").agg(
        *aliased_exprs(last_update="max(last_update)")
    )
    latest_capacity_sql = "max_by(capacity, struct(last_update, capacity)) FILTER (WHERE capacity IS NOT NULL)"
    return capacities.groupBy("station").agg(
        *aliased_exprs(capacity=latest_capacity_sql)
    )


@dataclass(frozen=True)
class History:
    """Observations and their coverage statistics, computed in a single pass.

    Models train on *model rows*: the *complete* observations (no nulls) of *covered* stations (those with
    readings on at least ``min_days`` dates). The last ``test_days`` days form the "test" split and the
    rest form "train", so evaluation is out-of-time.

    Attributes:
        coverage: ``readings`` and ``days`` counts for every station, covered or not.
        row_count: Number of observations.
        station_count: Number of covered stations.
        last_date: Latest date with a complete observation from a covered station, if any.
    """

    observations: DataFrame
    coverage: DataFrame
    row_count: int
    station_count: int
    last_date: datetime.date | None
    settings: Settings

    @classmethod
    def of(cls, df: DataFrame, settings: Settings) -> "History":
        """Build a history from ``observations`` or a saved training dataset."""
        bitmaps = build_day_bitmaps(
            df, last_complete=f"max(if({IS_COMPLETE_SQL}, date, NULL))"
        )
        is_covered_sql = f"days >= {settings.min_days}"
        coverage, metrics = materialize_with_metrics(
            count_days_per_station(bitmaps, last_complete="max(last_complete)"),
            row_count="coalesce(sum(readings), 0)",
            station_count=f"count_if({is_covered_sql})",
            last_date=f"max(if({is_covered_sql}, last_complete, NULL))",
        )
        return cls(df, coverage, settings=settings, **metrics)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, settings: Settings) -> "History":
        """Build a history from the readings in ``data_dir``."""
        return cls.of(read_observations(spark, data_dir, settings), settings)

    @cached_property
    def stations(self) -> Lookup:
        """A lookup of the covered stations."""
        covered = self.coverage.where(f"days >= {self.settings.min_days}").select(
            "station"
        )
        return Lookup.counted(covered, ["station"], self.station_count, self.coverage)

    @property
    def first_test_date(self) -> datetime.date:
        """The first holdout date, or a far-future sentinel if there are no model rows."""
        return (self.last_date or datetime.date.max) - datetime.timedelta(
            days=self.settings.test_days - 1
        )

    @cached_property
    def test_start(self) -> Column:
        """The start timestamp of the holdout period."""
        return clock.local_midnight(self.first_test_date, self.settings.zone)

    @property
    def is_test(self) -> Column:
        """A predicate for holdout observations, defined on a stored column to allow predicate pushdown."""
        return col("last_update") >= self.test_start

    @property
    def split(self) -> Column:
        """The ``split`` column: "train" or "test"."""
        return when(self.is_test, "test").otherwise("train").alias("split")

    @property
    def last_date_sql(self) -> str:
        """``last_date`` as a SQL literal."""
        return f"DATE'{self.last_date}'" if self.last_date else "date(NULL)"

    def is_in(self, split: str | None) -> Column:
        """Return a predicate for the "train" or "test" split. ``None`` matches all rows."""
        return (
            lit(True)
            if split is None
            else {"train": ~self.is_test, "test": self.is_test}[split]
        )

    def complete(self, split: str | None = None) -> DataFrame:
        """Return the complete observations of all stations, covered or not, optionally filtered by split."""
        return self.observations.where(IS_COMPLETE_SQL).where(self.is_in(split))

    def model_rows(self, split: str | None = None) -> DataFrame:
        """Return the complete observations of covered stations, optionally filtered by split."""
        return self.stations.onto(self.complete(split), "left_semi")

    def covered_only(self, summary: DataFrame) -> DataFrame:
        """Filter an aggregate to covered stations, which is cheaper than filtering the raw rows first."""
        return self.stations.onto_summary(summary, "left_semi")

    def capacities(self) -> DataFrame:
        """Return the latest ``capacity`` of each covered station."""
        return self.covered_only(get_latest_capacities(self.observations))
