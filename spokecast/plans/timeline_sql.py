"""DuckDB reference queries for the timeline jobs."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    FORECASTS_CTE,
    MODEL_ROWS_CTE,
    build_query,
)

HOURLY_GRID = build_query(
    MODEL_ROWS_CTE,
    """
instants AS (
  FROM model_rows QUALIFY row_number() OVER (
    PARTITION BY station, last_update ORDER BY available_bikes, available_bike_stands, bike_stands) = 1),
hours AS (
  SELECT station,
         unnest(generate_series(date_trunc('hour', min(last_update)), max(last_update), INTERVAL 1 HOUR)) AS hour_start
  FROM model_rows GROUP BY station)""",
    """
SELECT hours.station, hour_start, last_update, bike_stands, available_bikes, available_bike_stands,
       (epoch_us(hour_start) - epoch_us(last_update)) // 1000000 AS age_seconds
FROM hours ASOF JOIN instants ON hours.station = instants.station AND hour_start >= last_update""",
)

PERSISTENCE_FORECAST_ERRORS = build_query(
    FORECASTS_CTE,
    """
instants AS (SELECT station, last_update AS known_at, min(available_bikes) AS carried FROM model_rows GROUP BY ALL),
probes AS (
  SELECT *, last_update - to_hours(lead_hours) AS asked_at
  FROM (SELECT *, unnest([1, 3, 6, 24]) AS lead_hours FROM tests WHERE target = 'available_bikes'))""",
    """
SELECT lead_hours, count(*) AS test_rows, avg(abs(actual::DOUBLE - carried)) AS carried_mae,
       avg(abs(actual - predicted)) AS baseline_mae,
       avg(epoch_us(last_update) - epoch_us(known_at)) / 3.6e9 AS mean_age_hours
FROM probes ASOF JOIN instants ON probes.station = instants.station AND asked_at >= known_at GROUP BY lead_hours""",
)

SHORTAGE_EPISODES = build_query(
    COVERED_CTE,
    """
points AS (
  SELECT station, last_update, unnest(['available_bikes', 'available_bike_stands']) AS target,
         unnest([min(available_bikes), min(available_bike_stands)]) <= 1 AS short
  FROM complete GROUP BY station, last_update),
marked AS (
  SELECT *, lead(last_update) OVER series AS next_update,
         (lag(short) OVER series AND last_update <= lag(last_update) OVER series + INTERVAL 2 HOUR)
           IS NOT TRUE AS starts
  FROM points WINDOW series AS (PARTITION BY station, target ORDER BY last_update))""",
    """
SELECT station, target, min(last_update) AS started_at, max(last_update) AS ended_at, count(*) AS points,
       CASE WHEN max(next_update) > ended_at AND max(next_update) <= ended_at + INTERVAL 2 HOUR
            THEN max(next_update) END AS recovered_at
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY station, target ORDER BY last_update) AS episode
      FROM marked WHERE short)
GROUP BY station, target, episode""",
)

SHORTAGE_OUTLOOK = build_query(
    MODEL_ROWS_CTE,
    """
hours AS (
  SELECT station, date_trunc('hour', last_update) AS hour_start,
         CASE WHEN available_bikes <= 1 THEN 'no_bikes' WHEN available_bike_stands <= 1 THEN 'no_docks'
              ELSE 'normal' END AS state
  FROM model_rows QUALIFY row_number() OVER (
    PARTITION BY station, hour_start ORDER BY last_update DESC, available_bikes, available_bike_stands) = 1),
moves AS (
  SELECT a.station, a.state, b.state AS next_state,
         count(*) / sum(count(*)) OVER (PARTITION BY a.station, a.state) AS share
  FROM hours a JOIN hours b ON a.station = b.station AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
  GROUP BY a.station, a.state, b.state),
starts AS (
  SELECT station, max(hour_start) AS from_hour, arg_max(state, hour_start) AS from_state FROM hours GROUP BY ALL),
walk AS (
  SELECT station, 0 AS hours_ahead, from_state AS state, 1::DOUBLE AS chance FROM starts
  UNION ALL
  SELECT station, hours_ahead + 1, coalesce(next_state, state), sum(chance * coalesce(share, 1))
  FROM walk LEFT JOIN moves USING (station, state) WHERE hours_ahead < 24 GROUP BY ALL)""",
    """
SELECT station, hours_ahead, from_hour, from_state, sum(chance * (state = 'no_bikes')::INT) AS p_no_bikes,
       sum(chance * (state = 'no_docks')::INT) AS p_no_docks, sum(chance * (state = 'normal')::INT) AS p_normal
FROM walk JOIN starts USING (station) WHERE hours_ahead > 0 GROUP BY ALL""",
)
