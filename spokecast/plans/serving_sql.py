"""DuckDB reference queries for the serving jobs."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    FORECASTS_CTE,
    HOLIDAYS_CTE,
    MODEL_ROWS_CTE,
    REQUESTS_CTE,
    TRAIN_THRESHOLDS_CTE,
    build_query,
)

# Use integer arithmetic for exact half-up rounding.
SERVED_MEANS_CTE = f"""{MODEL_ROWS_CTE},
week AS (
  SELECT station, target, slot // 24 AS day_of_week, (slot % 24)::INT AS hour, station_tenths
  FROM (SELECT station, target, unnest(range(168)) AS slot,
               (20 * greatest(sum(actual), 0) + count(*)) // (2 * count(*)) AS station_tenths
        FROM outcomes GROUP BY station, target)),
cells AS (
  SELECT station, target, day_of_week, hour, (20 * greatest(sum(actual), 0) + count(*)) // (2 * count(*)) AS tenths
  FROM outcomes GROUP BY ALL),
served AS (
  SELECT station, day_of_week, hour, capacity, max(value) FILTER (target = 'available_bikes') AS bikes,
         max(value) FILTER (target = 'available_bike_stands') AS docks
  FROM (SELECT *, least(coalesce(tenths, station_tenths) / 10, capacity) AS value
        FROM week LEFT JOIN cells USING (station, target, day_of_week, hour) JOIN covered USING (station))
  GROUP BY ALL)"""

REQUEST_OUTCOMES = build_query(
    COVERED_CTE,
    REQUESTS_CTE,
    """
SELECT request_id,
       CASE WHEN station IS NULL AND name_pattern IS NULL THEN 'no_station'
            WHEN station IS NOT NULL AND name_pattern IS NOT NULL THEN 'both_given'
            WHEN date IS NULL THEN 'bad_date' WHEN request_hour < 0 OR request_hour > 23 THEN 'bad_hour'
            WHEN name_pattern IS NULL AND station_code IS NULL THEN 'unknown_station' ELSE 'ok' END AS outcome,
       CASE WHEN request_hour IS NULL THEN 'day' ELSE 'hour' END AS kind, date
FROM requests LEFT JOIN covered USING (station)""",
)

DAY_FEATURES = build_query(
    COVERED_CTE,
    REQUESTS_CTE,
    HOLIDAYS_CTE,
    """
SELECT station, date, unnest(range(24))::INT AS hour, station_code, (isodow(date) - 1)::INT AS day_of_week,
       (isodow(date) > 5)::INT AS weekend, (date IN (SELECT date FROM holidays))::INT AS holiday, capacity
FROM (SELECT DISTINCT station, date FROM requests WHERE date IS NOT NULL) JOIN covered USING (station)""",
)

CHART_SERIES = build_query(
    SERVED_MEANS_CTE,
    "coming AS (SELECT max(date) + unnest(range(1, 8))::INT AS date FROM model_rows)",
    """
SELECT station, date, capacity, list(hour || 'h' ORDER BY hour) AS labels, list(bikes ORDER BY hour) AS bikes,
       list(docks ORDER BY hour) AS docks
FROM served JOIN coming ON day_of_week = isodow(date) - 1 GROUP BY station, date, capacity""",
)

RISK_CARDS = build_query(
    FORECASTS_CTE,
    TRAIN_THRESHOLDS_CTE,
    REQUESTS_CTE,
    """
asked AS (
  SELECT request_id, station, date, request_hour AS hour, isodow(date) - 1 AS day_of_week,
         unnest(['available_bikes', 'available_bike_stands']) AS target
  FROM requests SEMI JOIN covered USING (station) WHERE date IS NOT NULL AND request_hour BETWEEN 0 AND 23),
cards AS (
  SELECT asked.*, coalesce(cell.share, own.share, overall.share) AS probability,
         CASE WHEN probability >= high_risk_threshold THEN ['high_risk', 'Risque élevé']
              WHEN probability >= uncertain_threshold THEN ['uncertain', 'Incertain']
              ELSE ['safe', 'Tranquille'] END AS card
  FROM asked
  LEFT JOIN (SELECT target, station, day_of_week, hour, sum(shortage) / count(*) AS share
             FROM outcomes GROUP BY ALL) cell
    USING (target, station, day_of_week, hour)
  LEFT JOIN (SELECT target, station, sum(shortage) / count(*) AS share FROM outcomes GROUP BY ALL) own
    USING (target, station)
  JOIN (SELECT target, sum(shortage) / count(*) AS share FROM outcomes GROUP BY ALL) overall USING (target)
  LEFT JOIN thresholds USING (target))""",
    """
SELECT request_id, bike.station, bike.date, bike.hour, bike.card[1] AS bike_state, bike.card[2] AS bike_label,
       dock.card[1] AS dock_state, dock.card[2] AS dock_label
FROM cards bike JOIN cards dock USING (request_id)
WHERE bike.target = 'available_bikes' AND dock.target = 'available_bike_stands'""",
)
