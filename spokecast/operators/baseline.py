"""Historical-mean forecast per slot (station and hour of week), falling back to the station mean, then the overall mean.

Aggregates are stored as integer totals, so they sum exactly across files, periods and levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from spokecast.functions.columns import aliased_exprs, explode_targets
from spokecast.functions.risk import clip_and_round_count
from spokecast.operators.grouping import repartition_bounded
from spokecast.operators.history import History
from spokecast.operators.lookup import Lookup
from spokecast.settings import Settings
from spokecast.sources.workspace import materialize_with_metrics

SLOT_KEYS = ("station", "day_of_week", "hour")
HOURS_PER_WEEK = 7 * 24
# Each forecast column is computed as its total column divided by the number of readings.
MEAN_TO_TOTAL_COLUMN = {
    "mean_bikes": "sum_bikes",
    "mean_docks": "sum_docks",
    "bike_shortage_rate": "bike_shortages",
    "dock_shortage_rate": "dock_shortages",
}
TOTAL_COLUMNS = ("readings", *MEAN_TO_TOTAL_COLUMN.values())


def totals(settings: Settings) -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from complete observations."""
    return aliased_exprs(
        readings="count(*)",
        sum_bikes="sum(available_bikes)",
        sum_docks="sum(available_bike_stands)",
        bike_shortages=f"count_if(available_bikes <= {settings.shortage_count})",
        dock_shortages=f"count_if(available_bike_stands <= {settings.shortage_count})",
    )


def get_total_columns(df: DataFrame) -> list[str]:
    """Return the ``TOTAL_COLUMNS`` present in the DataFrame."""
    return [total for total in TOTAL_COLUMNS if total in df.columns]


def sum_total_exprs(*names: str) -> list[Column]:
    """Return expressions that sum the named columns (default: all ``TOTAL_COLUMNS``)."""
    return aliased_exprs(**{total: f"sum({total})" for total in names or TOTAL_COLUMNS})


def mean_exprs(*names: str) -> list[Column]:
    """Return expressions that derive the named means from totals (default: all in ``MEAN_TO_TOTAL_COLUMN``)."""
    return aliased_exprs(
        **{
            name: f"{MEAN_TO_TOTAL_COLUMN[name]} / readings"
            for name in names or MEAN_TO_TOTAL_COLUMN
        }
    )


def compute_slot_totals(
    history: History, split: str | None = None, *extra_keys: Column
) -> DataFrame:
    """Aggregate totals for each covered station and hour of the week that has readings."""
    grouped = history.complete(split).groupBy(*SLOT_KEYS, *extra_keys)
    return history.covered_only(grouped.agg(*totals(history.settings)))


def describe_splits(history: History) -> DataFrame:
    """Return the size, date range, mean capacity and shortage rates of the model rows in "train", "test" and "all"."""
    by_station = history.complete().groupBy("station", history.split)
    by_station = by_station.agg(
        *totals(history.settings),
        *aliased_exprs(
            first_date="min(date)", last_date="max(date)", sum_capacity="sum(capacity)"
        ),
    )
    return summarise_splits(history.covered_only(by_station))


def summarise_splits(partial_totals: DataFrame) -> DataFrame:
    """Roll up partial aggregates into the ``describe_splits`` summary.

    The input holds totals, dates and ``sum_capacity`` per ``station`` and ``split``, or at a finer grain.
    """
    agg_exprs = aliased_exprs(
        row_count="sum(readings)",
        stations="count(DISTINCT station)",
        first_date="min(first_date)",
        last_date="max(last_date)",
        mean_capacity="sum(sum_capacity) / sum(readings)",
        bike_shortage_rate="sum(bike_shortages) / sum(readings)",
        dock_shortage_rate="sum(dock_shortages) / sum(readings)",
    )
    return partial_totals.rollup("split").agg(*agg_exprs).fillna({"split": "all"})


def fit_baseline(history: History, split: str | None = "train") -> Lookup:
    """Fit the baseline on the complete observations of one or both splits. See ``build_baseline_from_totals``."""
    return build_baseline_from_totals(
        history.complete(split).groupBy(*SLOT_KEYS).agg(*totals(history.settings)),
        history,
    )


def build_baseline_from_totals(slot_totals: DataFrame, history: History) -> Lookup:
    """Build the forecast for every covered station and all 168 hours of the week from per-slot totals.

    Each row has the means in ``MEAN_TO_TOTAL_COLUMN``, their fallback ``level``, and the slot's own totals
    (null if it has no readings). Resolving the fallback here makes scoring a single equi-join, which also
    drops stations that are not covered. Means whose total column is missing from the input are omitted.
    """
    total_cols = get_total_columns(slot_totals)
    mean_to_total = {
        mean: total
        for mean, total in MEAN_TO_TOTAL_COLUMN.items()
        if total in total_cols
    }
    slot_grid = history.stations.table.selectExpr(
        "station", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    )
    slot_grid = slot_grid.selectExpr(
        "station",
        "int(slot div 24) AS day_of_week",
        "slot % 24 AS hour",
        "true AS is_covered",
    )
    # A single shuffle by station serves both to fill in missing hours and to compute station totals.
    slots = (
        slot_totals.unionByName(slot_grid, allowMissingColumns=True)
        .repartition("station")
        .groupBy(*SLOT_KEYS)
    )
    slots = slots.agg(
        *sum_total_exprs(*total_cols), *aliased_exprs(is_covered="bool_or(is_covered)")
    ).where("is_covered")
    slots, overall_means = materialize_with_metrics(
        slots.selectExpr(
            "*",
            *(
                f"sum({total}) OVER (PARTITION BY station) AS station_{total}"
                for total in total_cols
            ),
        ),
        **{
            mean: f"sum({total}) / sum(readings)"
            for mean, total in mean_to_total.items()
        },
    )
    forecast = slots.selectExpr(
        *SLOT_KEYS,
        *total_cols,
        "CASE WHEN readings > 0 THEN 'cell' WHEN station_readings > 0 THEN 'station' ELSE 'overall' END AS level",
        *(
            f"coalesce({total} / readings, station_{total} / station_readings) AS {mean}"
            for mean, total in mean_to_total.items()
        ),
    )
    forecast = (
        forecast.where("false")
        if None in overall_means.values()
        else forecast.fillna(overall_means)
    )
    return Lookup.counted(
        forecast, SLOT_KEYS, history.station_count * HOURS_PER_WEEK, history.coverage
    )


def holdout_forecast(history: History, baseline: Lookup | None = None) -> DataFrame:
    """Join a baseline onto the holdout model rows, fitting one on the training split by default."""
    return (
        (baseline or fit_baseline(history))
        .onto(history.complete("test"))
        .drop(*TOTAL_COLUMNS)
    )


def compute_in_sample_scores(slots: DataFrame, *keys: str) -> DataFrame:
    """Return the shortage ``probability`` and the number of ``readings`` for each slot and target."""
    scores = explode_targets(probability="{unit}_shortages / readings")
    return slots.where("readings > 0").select(*keys, "readings", scores)


def compute_base_rates(slots: DataFrame) -> DataFrame:
    """Return each target's ``base_rate``: the fraction of readings across all slots that are shortages."""
    shortages = slots.where("readings > 0").select(
        "readings", explode_targets(shortages="{unit}_shortages")
    )
    return shortages.groupBy("target").agg(
        *aliased_exprs(base_rate="sum(shortages) / sum(readings)")
    )


def build_weekday_forecasts(history: History) -> DataFrame:
    """Return the ``capacity`` and 24 sorted ``hours`` per station and ``day_of_week``, for stations with model rows.

    Each hour holds the mean ``bikes`` and ``docks`` over the full history, clipped and rounded for display.
    """
    slots = fit_baseline(history, split=None).table.where("level != 'overall'")
    hour = struct(
        "hour",
        clip_and_round_count("mean_bikes").alias("bikes"),
        clip_and_round_count("mean_docks").alias("docks"),
    )
    by_weekday = slots.join(history.capacities(), "station").groupBy(
        "station", "day_of_week", "capacity"
    )
    return by_weekday.agg(sort_array(collect_list(hour)).alias("hours"))


def with_out_of_fold_mean(
    history: History, output_col: str, num_folds: int = 5
) -> DataFrame:
    """Add the out-of-fold mean bike count to the model rows as ``output_col``, avoiding target leakage.

    Training weeks are assigned to folds round-robin, and each training row's baseline is fitted on the
    other folds. Holdout rows use the baseline fitted on the full training split.
    """
    fold = when(history.is_test, -1).otherwise(
        expr(f"pmod(unix_date(date) div 7, {num_folds})")
    )
    df = history.complete().withColumn("fold", fold)
    grouped = repartition_bounded(df, [*SLOT_KEYS, "fold"], history.row_count).groupBy(
        *SLOT_KEYS, "fold"
    )
    fold_totals = grouped.agg(
        *aliased_exprs(
            readings="count_if(fold >= 0)",
            bikes="sum(if(fold >= 0, available_bikes, 0))",
        )
    )

    def oof_mean_sql(*keys: str) -> str:
        all_folds, own_fold = (
            f"OVER (PARTITION BY {', '.join(cols)})" for cols in (keys, (*keys, "fold"))
        )
        return f"try_divide(sum(bikes) {all_folds} - sum(bikes) {own_fold}, sum(readings) {all_folds} - sum(readings) {own_fold})"

    fold_totals = history.covered_only(fold_totals).repartition("station")
    fold_totals, metrics = materialize_with_metrics(
        fold_totals.selectExpr(
            "*",
            f"coalesce({oof_mean_sql(*SLOT_KEYS)}, {oof_mean_sql('station')}) AS {output_col}",
        ),
        cells="count(*)",
        overall="coalesce(try_divide(sum(bikes), sum(readings)), 0D)",
    )
    oof_means = fold_totals.select(*SLOT_KEYS, "fold", output_col).fillna(
        {output_col: metrics["overall"]}
    )
    return (
        Lookup.counted(
            oof_means, [*SLOT_KEYS, "fold"], metrics["cells"], history.coverage
        )
        .even()
        .onto(df)
        .drop("fold")
    )


def expanding_baseline(period_totals: DataFrame) -> DataFrame:
    """Add the means in ``MEAN_TO_TOTAL_COLUMN`` to each slot and ``period``, fitted on all prior periods.

    Running totals compute this in one pass for any number of periods. ``train_rows`` counts prior
    readings across the whole network. The first period has none and is dropped.
    """
    prior_frame = "ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def prior_mean_sql(total: str, *keys: str) -> str:
        window = (
            f"OVER ({'PARTITION BY ' if keys else ''}{', '.join(keys)} {prior_frame})"
        )
        return f"sum({total}) {window} / sum(readings) {window}"

    # One row per period, so the date range bounds both the unpartitioned window and the broadcast.
    network = period_totals.groupBy("period").agg(*sum_total_exprs())
    network = network.selectExpr(
        "period",
        f"sum(readings) OVER ({prior_frame}) AS train_rows",
        *(
            f"{prior_mean_sql(total)} AS overall_{mean}"
            for mean, total in MEAN_TO_TOTAL_COLUMN.items()
        ),
    )
    slots = period_totals.repartition("station").selectExpr(
        "*",
        *(
            f"coalesce({prior_mean_sql(t, *SLOT_KEYS)}, {prior_mean_sql(t, 'station')}) AS {m}"
            for m, t in MEAN_TO_TOTAL_COLUMN.items()
        ),
    )
    return slots.join(broadcast(network.where("train_rows > 0")), "period").selectExpr(
        *period_totals.columns,
        "train_rows",
        *(
            f"coalesce({mean}, overall_{mean}) AS {mean}"
            for mean in MEAN_TO_TOTAL_COLUMN
        ),
    )
