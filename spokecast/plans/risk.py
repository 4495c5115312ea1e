"""Metrics, thresholds and risk states for probabilities based on historical shortage frequency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr

from spokecast.functions.columns import aliased_exprs, explode_targets
from spokecast.functions.risk import STATE_LABELS, THRESHOLD_COLUMNS, serving_risk_state
from spokecast.operators import baseline
from spokecast.operators.baseline import SLOT_KEYS
from spokecast.operators.history import History
from spokecast.operators.lookup import Lookup
from spokecast.operators.metrics import compute_calibration, compute_risk_metrics
from spokecast.operators.quantiles import estimated_thresholds, exact_thresholds
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.workspace import materialize

# Equal-width bins work for bikes, but dock shortages are much rarer, so their high-risk state is nearly empty.
FIXED_THRESHOLDS = (0.33, 0.66)


def baseline_risk_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the historical shortage frequency on the held-out weeks: Brier score, log loss and AUC."""
    history = History.read(spark, data_dir, settings)
    model = baseline.fit_baseline(history)
    metrics = compute_risk_metrics(
        _score_test_rows(history, model), ["target"], settings
    )
    return baseline.compute_base_rates(model.table).join(metrics, "target")


def baseline_risk_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each target's thresholds on the training split, and the held-out shortage rate per state.

    Writes ``risk_thresholds``.
    """
    history = History.read(spark, data_dir, settings)
    model = baseline.fit_baseline(history)
    thresholds = exact_thresholds(
        baseline.compute_in_sample_scores(model.table), ["target"], settings
    )
    thresholds = VersionedOutput(spark, output_dir, "risk_thresholds").replace(
        "thresholds", thresholds
    )
    return compute_calibration(_score_test_rows(history, model), thresholds)


def fixed_vs_quantile_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare fixed and per-target quantile thresholds by the row count and shortage rate of each state."""
    history = History.read(spark, data_dir, settings)
    model = baseline.fit_baseline(history)
    lower, upper = FIXED_THRESHOLDS
    states = (
        exact_thresholds(
            baseline.compute_in_sample_scores(model.table), ["target"], settings
        )
        .selectExpr(
            "target",
            f"stack(2, 'fixed', {lower}D, {upper}D, 'quantile', {', '.join(THRESHOLD_COLUMNS)}) AS (scheme, lower, upper)",
        )
        .selectExpr("*", f"explode(array{tuple(STATE_LABELS)}) AS state")
    )
    scores = _score_test_rows(history, model).groupBy("target", "probability")
    scores = scores.agg(
        *aliased_exprs(readings="count(*)", shortages="count_if(shortage)")
    )
    # Join each score to all six (scheme, state) pairs for its target so that empty states are also reported.
    return (
        scores.join(broadcast(states), "target")
        .withColumn(
            "is_in", serving_risk_state("probability", "lower", "upper") == col("state")
        )
        .groupBy("target", "scheme", "state")
        .agg(
            *aliased_exprs(
                test_rows="sum(if(is_in, readings, 0))",
                row_share="sum(if(is_in, readings, 0)) / sum(readings)",
                shortage_rate="sum(shortages) FILTER (WHERE is_in) / sum(readings) FILTER (WHERE is_in)",
            )
        )
    )


def threshold_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute the thresholds at the start of each month and evaluate the risk states over that month.

    Writes ``monthly_thresholds``, with the month in which each pair takes effect.
    """
    history = History.read(spark, data_dir, settings)
    monthly_totals = materialize(
        baseline.compute_slot_totals(
            history, None, _month_number("date").alias("period")
        )
    )
    train_scores = _compute_prior_scores_by_month(
        monthly_totals, _month_number(history.last_date_sql)
    )
    month_start = expr("make_date(int(period div 12), period % 12 + 1, 1) AS month")
    thresholds = exact_thresholds(train_scores, ["period", "target"], settings).select(
        month_start, "target", *THRESHOLD_COLUMNS
    )
    thresholds = VersionedOutput(spark, output_dir, "monthly_thresholds").replace(
        "thresholds", thresholds
    )

    outcomes = explode_targets(
        probability="{unit}_shortage_rate", shortages="{unit}_shortages"
    )
    high_risk_filter = "FILTER (WHERE state = 'high_risk')"
    return (
        baseline.expanding_baseline(monthly_totals)
        .select(month_start, "readings", outcomes)
        .join(broadcast(thresholds), ["month", "target"])
        .withColumn("state", serving_risk_state("probability"))
        .groupBy("month", "target", *THRESHOLD_COLUMNS)
        .agg(
            *aliased_exprs(
                month_rows="sum(readings)",
                uncertain_rows="sum(if(state = 'uncertain', readings, 0))",
                high_risk_rows="sum(if(state = 'high_risk', readings, 0))",
                high_risk_shortage_rate=f"sum(shortages) {high_risk_filter} / sum(readings) {high_risk_filter}",
            )
        )
    )


def approx_risk_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each target's two thresholds from a fixed-size summary, with a rank error of at most 0.002."""
    scores = baseline.compute_in_sample_scores(
        baseline.compute_slot_totals(History.read(spark, data_dir, settings), "train")
    )
    return estimated_thresholds(scores, ["target"], settings).withColumnRenamed(
        "readings", "train_rows"
    )


def approx_risk_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the held-out AUC of the shortage frequency for the network and for each station.

    Individual rows are not ranked. A station has at most 168 distinct probabilities, so counts per
    probability are as compact as a sketch, with no loss of precision.
    """
    history = History.read(spark, data_dir, settings)
    scores = _score_test_rows(history, baseline.fit_baseline(history))
    scoped_scores = scores.withColumn("station", expr("explode(array(station, NULL))"))
    return compute_risk_metrics(
        scoped_scores, ["target", "station"], settings
    ).selectExpr(
        "target",
        "if(station IS NULL, 'all', 'station') AS scope",
        "station",
        "shortages AS positives",
        "test_rows - shortages AS negatives",
        "auc",
    )


def _score_test_rows(history: History, model: Lookup) -> DataFrame:
    """Return the baseline ``probability`` and the actual ``shortage`` label for each held-out row and target."""
    outcomes = explode_targets(
        probability="{unit}_shortage_rate",
        shortage=f"{{count}} <= {history.settings.shortage_count}",
    )
    return model.onto(history.complete("test")).select("station", outcomes)


def _compute_prior_scores_by_month(
    monthly_totals: DataFrame, last_month: Column
) -> DataFrame:
    """Compute the weighted scores of all readings before each month (``period``).

    A slot's running totals are forward-filled from the month after they change through the month of the next change.
    """
    cumulative_window = f"OVER (PARTITION BY {', '.join(SLOT_KEYS)} ORDER BY period)"
    running_totals = monthly_totals.select(
        "period",
        coalesce(expr(f"lead(period) {cumulative_window}"), last_month).alias("until"),
        *aliased_exprs(
            **{
                name: f"sum({name}) {cumulative_window}"
                for name in ("readings", "bike_shortages", "dock_shortages")
            }
        ),
    )
    scores = baseline.compute_in_sample_scores(
        running_totals.where("period < until"), "period", "until"
    )
    return scores.withColumn("period", expr("explode(sequence(period + 1, until))"))


def _month_number(date: str) -> Column:
    return expr(f"12 * year({date}) + month({date}) - 1")
