"""Per-station time series jobs, which capture the real-time signal that calendar features lack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from spokecast.functions import clock
from spokecast.functions.clock import SECONDS_PER_HOUR
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import baseline, markov, timeline
from spokecast.operators.baseline import SLOT_KEYS
from spokecast.operators.history import IS_COMPLETE_SQL, History, read_observations
from spokecast.operators.lookup import Lookup
from spokecast.operators.timeline import LATEST_READING
from spokecast.settings import DEFAULTS, TARGETS, Settings
from spokecast.sources.outputs import VersionedOutput

LEAD_HOURS = (1, 3, 6, 24)
STATION_STATES = ("no_bikes", "no_docks", "normal")


def hourly_last_known_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resample each covered station's irregular readings to whole UTC hours using forward fill.

    Writes ``hourly_series``, partitioned by UTC date. Readings are forward-filled with no age limit;
    ``age_seconds`` records how stale each one is.
    """
    grid_df = timeline.hourly_last_known(
        History.read(spark, data_dir, settings)
    ).select(
        "station",
        "hour_start",
        "reading.last_update",
        *aliased_exprs(bike_stands="reading.capacity"),
        *(f"reading.{target}" for target in TARGETS),
        clock.seconds_between("reading.last_update", "hour_start").alias("age_seconds"),
        clock.utc_date("hour_start").alias("date"),
    )
    output = VersionedOutput(spark, output_dir, "hourly_series")
    with output.publish() as version:
        version.write_dated("hours", grid_df, "date", order=["station", "hour_start"])
    return output.read_dated("hours", grid_df.schema).drop("date")


def last_reading_vs_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the MAE of a persistence forecast (last known bike count) and the historical mean by lead time."""
    history = History.read(spark, data_dir, settings)
    test_df = (
        history.complete("test")
        .groupBy(*SLOT_KEYS, "last_update", "available_bikes")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    test_df = baseline.fit_baseline(history).onto(test_df)
    test_df = test_df.select(
        "station", "last_update", "available_bikes", "copies", "mean_bikes"
    )
    # Of the readings before the earliest as-of lookup time, only each station's latest can still match.
    earliest_lookup_time = timestamp_seconds(
        unix_seconds(history.test_start) - max(LEAD_HOURS) * SECONDS_PER_HOUR
    )
    older_df = history.complete().where(col("last_update") < earliest_lookup_time)
    cutoffs_df = older_df.groupBy("station").agg(
        *aliased_exprs(needed_from="max(last_update)")
    )
    readings_df = Lookup.measured(cutoffs_df, ["station"], history.coverage).onto(
        history.model_rows(), "left"
    )
    return (
        timeline.bikes_earlier(
            test_df,
            readings_df.where("(last_update < needed_from) IS NOT TRUE"),
            LEAD_HOURS,
        )
        .where("known_at IS NOT NULL")
        .selectExpr(
            "*",
            f"(unix_micros(last_update) - unix_micros(known_at)) / {SECONDS_PER_HOUR}e6 AS age_hours",
        )
        .groupBy("lead_hours")
        .agg(
            *aliased_exprs(
                test_rows="sum(copies)",
                carried_mae="sum(copies * abs(double(available_bikes) - last_bikes)) / sum(copies)",
                baseline_mae="sum(copies * abs(available_bikes - mean_bikes)) / sum(copies)",
                mean_age_hours="sum(copies * age_hours) / sum(copies)",
            )
        )
    )


def shortage_episodes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_gap_hours: int = 2,
) -> DataFrame:
    """Sessionize readings into continuous episodes in which a station was almost empty or almost full.

    A gap between readings longer than ``max_gap_hours`` ends an episode and leaves its ``recovered_at`` null.
    """
    grouped_readings = (
        read_observations(spark, data_dir, settings)
        .where(IS_COMPLETE_SQL)
        .groupBy("station", *aliased_exprs(at="last_update"))
    )
    flags_df = grouped_readings.agg(
        *aliased_exprs(
            **{
                target: f"min({target}) <= {settings.shortage_count}"
                for target in TARGETS
            }
        )
    )
    episodes_df = timeline.spells(
        flags_df, list(TARGETS), max_gap_hours * SECONDS_PER_HOUR
    )
    return episodes_df.withColumnsRenamed({"flag": "target", "next_at": "recovered_at"})


def shortage_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, hours: int = 24
) -> DataFrame:
    """Forecast hourly state probabilities from each station's last known state with a per-station Markov chain.

    A station is in one of the ``STATION_STATES`` each UTC hour. A state with no observed transition
    to the next hour is treated as absorbing.
    """
    history = History.read(spark, data_dir, settings)
    hourly_groups = history.complete().groupBy(
        "station",
        clock.periods_since_epoch("last_update", SECONDS_PER_HOUR).alias("hour_number"),
    )
    state_sql = (
        f"CASE WHEN reading.available_bikes <= {settings.shortage_count} THEN 0 "
        f"WHEN reading.available_bike_stands <= {settings.shortage_count} THEN 1 ELSE 2 END"
    )
    states_df = history.covered_only(
        hourly_groups.agg(*aliased_exprs(reading=LATEST_READING))
    ).select("*", *aliased_exprs(state=state_sql))
    chains_df = markov.fit_chains(states_df, len(STATION_STATES))
    return markov.propagate(chains_df, len(STATION_STATES), hours).selectExpr(
        "station",
        "hours_ahead",
        f"timestamp_seconds(last_hour * {SECONDS_PER_HOUR}) AS from_hour",
        f"array{STATION_STATES}[state] AS from_state",
        *(f"chances[{index}] AS p_{name}" for index, name in enumerate(STATION_STATES)),
    )
