"""DuckDB reference queries for the final output of the monitoring streams."""

from spokecast.plans.shared_sql import COVERED_CTE, FORECASTS_CTE, build_query

HOURLY_SHORTAGE_COUNTS = build_query(
    COVERED_CTE,
    """
SELECT date_trunc('hour', last_update) AS hour_start, count(DISTINCT station) AS stations,
       count(DISTINCT station) FILTER (available_bikes <= 1) AS bike_short_stations,
       count(DISTINCT station) FILTER (available_bike_stands <= 1) AS dock_short_stations,
       bike_short_stations / stations AS bike_short_share, dock_short_stations / stations AS dock_short_share
FROM complete GROUP BY hour_start""",
)

REPORTING_GAPS = build_query(
    COVERED_CTE,
    """
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS gap_seconds
FROM (SELECT station, lag(last_update) OVER (PARTITION BY station ORDER BY last_update) AS silent_from,
             last_update AS silent_until
      FROM seen)
WHERE silent_until > silent_from + INTERVAL 24 HOURS""",
)

DAILY_SCORES = build_query(
    FORECASTS_CTE,
    """
SELECT date, target, count(*) AS readings, avg(abs(actual - predicted)) AS mae, avg(shortage) AS shortage_rate,
       avg(probability) AS predicted_shortage_rate
FROM tests GROUP BY date, target""",
)
