"""Historical-mean baseline for count forecasts: training, incremental updates and evaluation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from spokecast.functions.columns import aliased_exprs, explode_targets
from spokecast.functions.risk import clip_probability
from spokecast.operators import baseline
from spokecast.operators.baseline import MEAN_TO_TOTAL_COLUMN, SLOT_KEYS, TOTAL_COLUMNS
from spokecast.operators.history import (
    IS_COMPLETE_SQL,
    History,
    observations,
    get_recent_file_names,
)
from spokecast.operators.lookup import Lookup
from spokecast.operators.metrics import compute_count_metrics
from spokecast.operators.ranking import with_row_offset
from spokecast.settings import DEFAULTS, TARGETS, Settings
from spokecast.sources.intake import Intake
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.workspace import materialize


def historical_mean_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the baseline on the training split at three aggregation levels: "cell", "station" and "overall".

    Writes ``historical_means``, which ``baseline_holdout_forecast`` can use for scoring. The stored
    table also includes the totals used to compute each mean.
    """
    slot_totals = baseline.compute_slot_totals(
        History.read(spark, data_dir, settings), "train"
    )
    level_totals = slot_totals.groupingSets(
        [SLOT_KEYS, ["station"], []], *SLOT_KEYS
    ).agg(*baseline.sum_total_exprs())
    level_sql = "CASE WHEN station IS NULL THEN 'overall' WHEN hour IS NULL THEN 'station' ELSE 'cell' END"
    means = level_totals.select(
        *aliased_exprs(level=level_sql),
        *SLOT_KEYS,
        *aliased_exprs(row_count="readings"),
        *baseline.mean_exprs(),
        *TOTAL_COLUMNS,
    )
    return (
        VersionedOutput(spark, output_dir, "historical_means")
        .replace("means", means)
        .drop(*TOTAL_COLUMNS)
    )


def incremental_mean_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batch_days: int = 7,
) -> DataFrame:
    """Update the stored totals per slot (station and hour of week), reading only new daily files.

    Writes ``running_means``. If no totals are stored or a file was modified, the totals are first
    rebuilt from all but the last ``batch_days`` of files. Returns the updated means for the slots
    affected by the new files.
    """
    output = VersionedOutput(spark, output_dir, "running_means")
    intake = Intake.of(spark, data_dir, "readings", output).for_summary()

    def aggregate_by_slot(df: DataFrame) -> DataFrame:
        return (
            observations(df, settings)
            .where(IS_COMPLETE_SQL)
            .groupBy(*SLOT_KEYS)
            .agg(*baseline.totals(settings))
        )

    if intake.starts_over:
        backfill, intake = intake.split(
            get_recent_file_names(intake.file_names, batch_days)
        )
        backfill.publish(output, "cells", aggregate_by_slot(backfill.new_rows))
    batch_totals = materialize(aggregate_by_slot(intake.new_rows))
    merged = (
        output.read_latest("cells", batch_totals.schema)
        .unionByName(batch_totals)
        .groupBy(*SLOT_KEYS)
        .agg(*baseline.sum_total_exprs())
    )
    stored_totals = intake.publish(output, "cells", merged)
    updated_slots = stored_totals.join(
        batch_totals.select(*SLOT_KEYS, *aliased_exprs(rows_added="readings")),
        list(SLOT_KEYS),
    )
    return updated_slots.select(
        *SLOT_KEYS,
        *aliased_exprs(rows_before="readings - rows_added"),
        "rows_added",
        *baseline.mean_exprs(),
    )


def baseline_holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    means_dir: str | None = None,
) -> DataFrame:
    """Forecast bike and dock counts and shortage probabilities for every holdout reading.

    Uses the means published in the output directory ``means_dir`` if given, and otherwise fits them first.
    """
    history = History.read(spark, data_dir, settings)
    stored_baseline = None
    if means_dir:
        slot_totals = (
            VersionedOutput(spark, means_dir, "historical_means")
            .latest()
            .read("means")
            .where("level = 'cell'")
        )
        stored_baseline = baseline.build_baseline_from_totals(
            slot_totals.select(*SLOT_KEYS, *TOTAL_COLUMNS), history
        )
    return baseline.holdout_forecast(history, stored_baseline).selectExpr(
        "station",
        "last_update",
        *TARGETS,
        "level",
        "mean_bikes AS predicted_bikes",
        "mean_docks AS predicted_docks",
        "bike_shortage_rate AS bike_probability",
        "dock_shortage_rate AS dock_probability",
    )


def baseline_count_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate baseline count forecasts on the holdout set: MAE, RMSE and MAE as a percentage of capacity."""
    forecast = baseline.holdout_forecast(History.read(spark, data_dir, settings))
    predictions = forecast.select(
        "capacity", explode_targets(actual="{count}", predicted="mean_{unit}s")
    )
    return compute_count_metrics(predictions, ["target"])


def hindsight_error_bound(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the baseline's error with that of oracle means fitted on the holdout set itself.

    The oracle's residual error is day-to-day noise that no calendar feature can explain.
    """
    history = History.read(spark, data_dir, settings)
    value_counts = (
        history.complete("test")
        .groupBy(*SLOT_KEYS, *TARGETS)
        .agg(*aliased_exprs(copies="count(*)"))
    )
    value_counts = baseline.fit_baseline(history).onto_summary(value_counts)
    slot_window = f"OVER (PARTITION BY target, {', '.join(SLOT_KEYS)})"
    slot_errors = (
        value_counts.select(
            *SLOT_KEYS,
            "copies",
            explode_targets(actual="{count}", predicted="mean_{unit}s"),
        )
        .selectExpr(
            "*",
            f"sum(copies * actual) {slot_window} / sum(copies) {slot_window} AS hindsight",
        )
        .groupBy("target", *SLOT_KEYS)
        .agg(
            *aliased_exprs(
                readings="sum(copies)",
                baseline_error="sum(copies * abs(actual - predicted))",
                hindsight_error="sum(copies * abs(actual - hindsight))",
            )
        )
    )
    return slot_errors.groupBy("target").agg(
        *aliased_exprs(
            test_rows="sum(readings)",
            cells="count(*)",
            baseline_mae="sum(baseline_error) / sum(readings)",
            hindsight_mae="sum(hindsight_error) / sum(readings)",
            noise_share="try_divide(sum(hindsight_error), sum(baseline_error))",
        )
    )


def baseline_without_coverage_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the baseline on all stations and report its errors by coverage and fallback level."""
    unfiltered_history = History.read(spark, data_dir, replace(settings, min_days=1))
    error_exprs = {
        f"{unit}_error": f"sum(abs({count} - mean_{unit}s))"
        for count, unit in TARGETS.items()
    }
    coverage_flags = unfiltered_history.coverage.selectExpr(
        "station", f"days >= {settings.min_days} AS covered"
    )
    return (
        baseline.holdout_forecast(unfiltered_history)
        .groupBy("station", "level")
        .agg(*aliased_exprs(test_rows="count(*)", **error_exprs))
        .join(coverage_flags, "station")
        .groupBy("covered", "level")
        .agg(
            *aliased_exprs(
                test_rows="sum(test_rows)",
                stations="count(*)",
                mae_bikes="sum(bike_error) / sum(test_rows)",
                mae_docks="sum(dock_error) / sum(test_rows)",
            )
        )
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run an expanding-window backtest to measure how stable the baseline's errors are over time.

    Fold 1 tests on the last ``test_days``, fold 2 on the period before that, and so on. Each fold
    trains on all earlier data.
    """
    history = History.read(spark, data_dir, settings)
    period = expr(
        f"-1 - datediff({history.last_date_sql}, date) div {settings.test_days}"
    ).alias("period")
    forecast = baseline.expanding_baseline(
        materialize(baseline.compute_slot_totals(history, None, period))
    )
    join_keys = [*SLOT_KEYS, "period"]
    forecast = Lookup.measured(
        forecast.select(*join_keys, "train_rows", *MEAN_TO_TOTAL_COLUMN),
        join_keys,
        history.coverage,
    )
    exploded_targets = explode_targets(
        actual="{count}", predicted="mean_{unit}s", probability="{unit}_shortage_rate"
    )
    fold_metrics = (
        forecast.onto(history.complete().select("*", period))
        .select("period", "train_rows", exploded_targets)
        .withColumn(
            "probability", clip_probability("probability", settings.probability_margin)
        )
        .groupBy(*aliased_exprs(fold="int(-period)"), "target", "train_rows")
        .agg(
            *aliased_exprs(
                test_rows="count(*)",
                mae="avg(abs(actual - predicted))",
                brier=f"avg(pow(probability - int(actual <= {settings.shortage_count}), 2))",
            )
        )
    )
    test_start_sql = (
        f"{history.last_date_sql} - fold * {settings.test_days} + 1 AS test_start"
    )
    return fold_metrics.selectExpr(
        "fold", "target", test_start_sql, "train_rows", "test_rows", "mae", "brier"
    )


def station_error_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank stations by the baseline's bike count MAE, highest first. Ties share a rank."""
    forecast = baseline.holdout_forecast(History.read(spark, data_dir, settings))
    forecast = forecast.selectExpr(
        "station", "capacity", "available_bikes AS actual", "mean_bikes AS predicted"
    )
    station_metrics = compute_count_metrics(
        forecast,
        ["station"],
        mean_actual="avg(actual)",
        mean_predicted="avg(predicted)",
    )
    station_metrics = materialize(
        station_metrics.drop("rmse").selectExpr("*", "round(mae, 6) AS error")
    )
    error_counts = station_metrics.groupBy("error").agg(
        *aliased_exprs(stations="count(*)")
    )
    ranks = with_row_offset(error_counts, [desc("error")], "worse", weight="stations")
    return station_metrics.join(
        ranks.selectExpr("error", "worse + 1 AS error_rank"), "error"
    ).drop("error")
