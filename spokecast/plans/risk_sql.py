"""DuckDB reference queries for the shortage risk reports."""

from spokecast.plans.shared_sql import (
    FORECASTS_CTE,
    MODEL_ROWS_CTE,
    TRAIN_THRESHOLDS_CTE,
    build_thresholds_cte,
    build_query,
)

_AUC_FROM_RANKS = """(sum(shortage * mid_rank) - sum(shortage) * (sum(shortage) + 1) / 2)
         / nullif(sum(shortage) * sum(1 - shortage), 0)"""

RISK_METRICS = build_query(
    FORECASTS_CTE,
    """
ranked AS (
  SELECT *, rank() OVER (PARTITION BY target ORDER BY clipped)
            + (count(*) OVER (PARTITION BY target, clipped) - 1) / 2 AS mid_rank
  FROM tests)""",
    f"""
SELECT target, (SELECT avg(shortage) FROM outcomes WHERE split = 'train' AND target = ranked.target) AS base_rate,
       count(*) AS test_rows, sum(shortage)::BIGINT AS shortages, avg(pow(clipped - shortage, 2)) AS brier,
       avg(-ln(CASE WHEN shortage = 1 THEN clipped ELSE 1 - clipped END)) AS log_loss,
       {_AUC_FROM_RANKS} AS auc
FROM ranked GROUP BY target""",
)

AUC_BY_SCOPE = build_query(
    FORECASTS_CTE,
    """
ranked AS (
  SELECT *, rank() OVER (PARTITION BY target, station ORDER BY clipped)
            + (count(*) OVER (PARTITION BY target, station, clipped) - 1) / 2 AS mid_rank
  FROM (SELECT target, 'station' AS scope, station, clipped, shortage FROM tests
        UNION ALL SELECT target, 'all', NULL, clipped, shortage FROM tests))""",
    f"""
SELECT target, scope, station, sum(shortage)::BIGINT AS positives, sum(1 - shortage)::BIGINT AS negatives,
       {_AUC_FROM_RANKS} AS auc
FROM ranked GROUP BY target, scope, station""",
)

RISK_CALIBRATION = build_query(
    FORECASTS_CTE,
    TRAIN_THRESHOLDS_CTE,
    """
SELECT target,
       CASE WHEN probability > high_risk_threshold THEN 'high_risk'
            WHEN probability > uncertain_threshold THEN 'uncertain' ELSE 'safe' END AS state,
       uncertain_threshold, high_risk_threshold, count(*) AS test_rows, avg(shortage) AS shortage_rate
FROM tests JOIN thresholds USING (target) GROUP BY ALL""",
)

STATES_BY_SCHEME = build_query(
    FORECASTS_CTE,
    TRAIN_THRESHOLDS_CTE,
    """
schemes AS (
  SELECT *, unnest(['safe', 'uncertain', 'high_risk']) AS state, unnest([0, 1, 2]) AS cuts_reached
  FROM (SELECT 'quantile' AS scheme, * FROM thresholds UNION ALL SELECT 'fixed', target, 0.33, 0.66 FROM thresholds)),
placed AS (
  SELECT *,
    (probability >= uncertain_threshold)::INT + (probability >= high_risk_threshold)::INT = cuts_reached AS is_in
  FROM tests JOIN schemes USING (target))""",
    """
SELECT target, scheme, state, count(*) FILTER (is_in) AS test_rows, avg(is_in::INT) AS row_share,
       avg(shortage) FILTER (is_in) AS shortage_rate
FROM placed GROUP BY ALL""",
)

MONTHLY_THRESHOLDS = build_query(
    MODEL_ROWS_CTE,
    """
monthly AS (
  SELECT target, station, day_of_week, hour, shortage, date_trunc('month', date)::DATE AS own_month FROM outcomes),
scored AS (
  SELECT month, own_month, target, shortage,
         coalesce(sum(known) OVER cell / count(known) OVER cell, sum(known) OVER station / count(known) OVER station,
                  sum(known) OVER overall / count(known) OVER overall) AS probability
  FROM (SELECT *, CASE WHEN own_month < month THEN shortage END AS known
        FROM monthly JOIN (SELECT DISTINCT own_month AS month FROM monthly) ON own_month <= month)
  WINDOW cell AS (PARTITION BY month, target, station, day_of_week, hour),
         station AS (PARTITION BY month, target, station), overall AS (PARTITION BY month, target))""",
    build_thresholds_cte("scored WHERE own_month < month", "month, target"),
    """
SELECT month, target, uncertain_threshold, high_risk_threshold, count(*) AS month_rows,
       count(*) FILTER (probability >= uncertain_threshold AND probability < high_risk_threshold) AS uncertain_rows,
       count(*) FILTER (probability >= high_risk_threshold) AS high_risk_rows,
       avg(shortage) FILTER (probability >= high_risk_threshold) AS high_risk_shortage_rate
FROM scored JOIN thresholds USING (month, target) WHERE own_month = month GROUP BY ALL""",
)
