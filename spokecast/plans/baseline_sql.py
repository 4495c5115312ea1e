"""DuckDB reference queries for the baseline jobs."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    FORECASTS_CTE,
    MODEL_ROWS_CTE,
    build_query,
)

_MEAN_AGGREGATES = """avg(available_bikes) AS mean_bikes, avg(available_bike_stands) AS mean_docks,
       avg((available_bikes <= 1)::INT) AS bike_shortage_rate,
       avg((available_bike_stands <= 1)::INT) AS dock_shortage_rate"""

_LEVELS_CTE = f"""
levels AS (
  SELECT 'cell' AS level, station, day_of_week, hour, count(*) AS row_count, {_MEAN_AGGREGATES} FROM train GROUP BY ALL
  UNION ALL SELECT 'station', station, NULL, NULL, count(*), {_MEAN_AGGREGATES} FROM train GROUP BY station
  UNION ALL SELECT 'overall', NULL, NULL, NULL, count(*), {_MEAN_AGGREGATES} FROM train HAVING count(*) > 0)"""

_MATCHED_CTE = """
matched AS (
  SELECT test.*, levels.* EXCLUDE (station, day_of_week, hour) FROM test JOIN levels USING (station, day_of_week, hour)
  UNION ALL
  SELECT t.*, levels.* EXCLUDE (station, day_of_week, hour)
  FROM (FROM test ANTI JOIN train USING (station, day_of_week, hour)) t JOIN levels USING (station)
  WHERE level = 'station'
  UNION ALL
  SELECT t.*, levels.* EXCLUDE (station, day_of_week, hour)
  FROM (FROM test ANTI JOIN train USING (station)) t JOIN levels ON level = 'overall')"""

_SPLITS_CTE = "train AS (FROM model_rows WHERE split = 'train'), test AS (FROM model_rows WHERE split = 'test')"

HISTORICAL_MEANS = build_query(
    MODEL_ROWS_CTE, _SPLITS_CTE, _LEVELS_CTE, "SELECT * FROM levels"
)

UPDATED_MEANS = build_query(
    COVERED_CTE,
    f"""
SELECT station, day_of_week, hour, count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (NOT is_old) AS rows_added, {_MEAN_AGGREGATES}
FROM (SELECT *, file_date <= (SELECT max(file_date) - 7 FROM dated) AS is_old FROM complete)
GROUP BY station, day_of_week, hour HAVING rows_added > 0""",
)

HOLDOUT_FORECAST = build_query(
    MODEL_ROWS_CTE,
    _SPLITS_CTE,
    _LEVELS_CTE,
    _MATCHED_CTE,
    """
SELECT station, last_update, available_bikes, available_bike_stands, level, mean_bikes AS predicted_bikes,
       mean_docks AS predicted_docks, bike_shortage_rate AS bike_probability, dock_shortage_rate AS dock_probability
FROM matched""",
)

COUNT_METRICS = build_query(
    FORECASTS_CTE,
    """
SELECT target, count(*) AS test_rows, avg(abs(actual - predicted)) AS mae,
       sqrt(avg(pow(actual - predicted, 2))) AS rmse, 100 * mae / nullif(avg(bike_stands), 0) AS mae_pct
FROM tests GROUP BY target""",
)

HINDSIGHT_ERROR = build_query(
    FORECASTS_CTE,
    """
SELECT target, count(*) AS test_rows, count(DISTINCT (station, day_of_week, hour)) AS cells,
       avg(abs(actual - predicted)) AS baseline_mae, avg(abs(actual - hindsight)) AS hindsight_mae,
       hindsight_mae / nullif(baseline_mae, 0) AS noise_share
FROM (SELECT *, avg(actual) OVER (PARTITION BY target, station, day_of_week, hour) AS hindsight FROM tests)
GROUP BY target""",
)

ERRORS_BY_COVERAGE = build_query(
    COVERED_CTE,
    "train AS (FROM complete WHERE date <= (SELECT max(date) - 42 FROM complete))",
    "test AS (FROM complete WHERE date > (SELECT max(date) - 42 FROM complete))",
    _LEVELS_CTE,
    _MATCHED_CTE,
    """
SELECT station_code IS NOT NULL AS covered, level, count(*) AS test_rows, count(DISTINCT station) AS stations,
       avg(abs(available_bikes - mean_bikes)) AS mae_bikes, avg(abs(available_bike_stands - mean_docks)) AS mae_docks
FROM matched LEFT JOIN covered USING (station) GROUP BY ALL""",
)

ROLLING_BACKTEST = build_query(
    MODEL_ROWS_CTE,
    """
folded AS (SELECT *, max(date) OVER () AS last_date, ((last_date - date) // 42 + 1)::INT AS fold FROM outcomes),
scored AS (
  SELECT *, count(*) OVER overall AS train_rows,
         coalesce(avg(actual) OVER cell, avg(actual) OVER station, avg(actual) OVER overall) AS predicted,
         coalesce(avg(shortage) OVER cell, avg(shortage) OVER station, avg(shortage) OVER overall) AS probability
  FROM folded
  WINDOW cell AS (PARTITION BY target, station, day_of_week, hour
                  ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
         station AS (PARTITION BY target, station ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
         overall AS (PARTITION BY target ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))""",
    """
SELECT fold, target, last_date - 42 * fold + 1 AS test_start, train_rows, count(*) AS test_rows,
       avg(abs(actual - predicted)) AS mae, avg(pow(least(greatest(probability, 0.001), 0.999) - shortage, 2)) AS brier
FROM scored WHERE train_rows > 0 GROUP BY ALL""",
)

STATION_ERRORS = build_query(
    FORECASTS_CTE,
    """
SELECT *, (rank() OVER (ORDER BY round(mae, 6) DESC))::INT AS error_rank
FROM (SELECT station, count(*) AS test_rows, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
             avg(abs(actual - predicted)) AS mae, 100 * mae / nullif(avg(bike_stands), 0) AS mae_pct
      FROM tests WHERE target = 'available_bikes' GROUP BY station)""",
)
