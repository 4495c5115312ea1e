"""Evaluation metrics for count forecasts and shortage probabilities, grouped by arbitrary keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spokecast.functions.columns import aliased_exprs
from spokecast.functions.risk import (
    THRESHOLD_COLUMNS,
    calibration_risk_state,
    clip_probability,
)
from spokecast.operators.quantiles import PROBABILITY_BAND
from spokecast.settings import Settings

COUNT_METRICS = ("mae", "rmse", "mae_pct")
RISK_METRICS = ("brier", "log_loss", "auc")


def compute_count_metrics(
    forecasts: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute ``test_rows`` and ``COUNT_METRICS`` per group from ``actual``, ``predicted`` and ``capacity``."""
    mae_sql = "avg(abs(actual - predicted))"
    return forecasts.groupBy(*keys).agg(
        *aliased_exprs(
            test_rows="count(*)",
            **aggregates,
            mae=mae_sql,
            rmse="sqrt(avg((actual - predicted) * (actual - predicted)))",
            mae_pct=f"try_divide(100 * {mae_sql}, avg(capacity))",
        )
    )


def compute_risk_metrics(
    forecasts: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute ``test_rows``, ``shortages`` and ``RISK_METRICS`` per group from ``probability`` and ``shortage``.

    The AUC is exact, counts ties as 0.5, and is null when either class is absent. Rows are aggregated
    to counts per distinct probability, then ranked within narrow probability bands and across bands,
    so no single task sorts an entire group.
    """
    keys_sql = ", ".join(keys)
    score_counts = (
        forecasts.withColumn(
            "probability", clip_probability("probability", settings.probability_margin)
        )
        .groupBy(*keys, "probability")
        .agg(
            *aliased_exprs(
                positives="count_if(shortage)", negatives="count_if(NOT shortage)"
            )
        )
        .selectExpr("*", f"{PROBABILITY_BAND} AS band")
        .selectExpr(
            "*",
            f"sum(negatives) OVER (PARTITION BY {keys_sql}, band ORDER BY probability) AS at_or_below",
        )
    )
    band_totals = (
        score_counts.groupBy(*keys, "band")
        .agg(
            *aliased_exprs(
                wins="sum(positives * (at_or_below - negatives / 2))",
                squared_error="sum(positives * pow(1 - probability, 2) + negatives * pow(probability, 2))",
                surprise="-sum(positives * ln(probability) + negatives * ln(1 - probability))",
                positives="sum(positives)",
                negatives="sum(negatives)",
            )
        )
        .selectExpr(
            "*",
            f"sum(negatives) OVER (PARTITION BY {keys_sql} ORDER BY band) - negatives AS in_lower_bands",
        )
    )
    return band_totals.groupBy(*keys).agg(
        *aliased_exprs(
            test_rows="sum(positives + negatives)",
            shortages="sum(positives)",
            brier="sum(squared_error) / sum(positives + negatives)",
            log_loss="sum(surprise) / sum(positives + negatives)",
            auc="try_divide(sum(wins + double(positives) * in_lower_bands), double(sum(positives)) * sum(negatives))",
        )
    )


def compute_calibration(forecasts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute the observed ``shortage`` rate for each non-empty risk state, using per-target thresholds."""
    return (
        forecasts.join(broadcast(thresholds), "target")
        .groupBy(
            "target",
            calibration_risk_state("probability").alias("state"),
            *THRESHOLD_COLUMNS,
        )
        .agg(*aliased_exprs(test_rows="count(*)", shortage_rate="avg(int(shortage))"))
    )
