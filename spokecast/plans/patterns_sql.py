"""DuckDB reference queries for the availability pattern reports."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    HOLIDAYS_CTE,
    MODEL_ROWS_CTE,
    build_query,
)

RAIN_EFFECT = build_query(
    COVERED_CTE,
    """
SELECT CASE WHEN precipitation > 0 THEN 'rain' WHEN precipitation IS NULL THEN 'unknown' ELSE 'dry' END AS weather,
       count(*) AS readings, count(DISTINCT date_trunc('hour', last_update)) AS hours,
       avg(available_bikes) AS mean_bikes, avg(available_bike_stands) AS mean_docks,
       avg((available_bikes <= 1)::INT) AS bike_shortage_rate
FROM complete LEFT JOIN weather_hours ON timezone('UTC', observed_at) = date_trunc('hour', last_update)
GROUP BY weather""",
)

CALENDAR_EFFECT = build_query(
    MODEL_ROWS_CTE,
    HOLIDAYS_CTE,
    """
days AS (
  SELECT date,
         CASE WHEN date IN (SELECT date FROM holidays) THEN 'holiday' WHEN isodow(date) > 5 THEN 'weekend'
              WHEN EXISTS (FROM school_breaks WHERE date BETWEEN first_day AND last_day) THEN 'school_break'
              ELSE 'workday' END AS day_type
  FROM (SELECT DISTINCT date FROM model_rows))""",
    """
SELECT station, day_type, hour, count(*) AS readings, count(DISTINCT date)::INT AS dates,
       avg(available_bikes) AS mean_bikes, avg((available_bikes <= 1)::INT) AS bike_shortage_rate,
       avg((available_bike_stands <= 1)::INT) AS dock_shortage_rate
FROM model_rows JOIN days USING (date) GROUP BY ALL""",
)

MONTHLY_DRIFT = build_query(
    MODEL_ROWS_CTE,
    """
months AS (
  SELECT station, date_trunc('month', date)::DATE AS month, count(*) AS readings, avg(actual) AS mean_bikes,
         avg(usual) AS usual_bikes, avg(shortage) AS shortage_rate, avg(usual_shortage) AS usual_shortage_rate
  FROM (SELECT *, avg(actual) OVER cell AS usual, avg(shortage) OVER cell AS usual_shortage
        FROM outcomes WHERE target = 'available_bikes' WINDOW cell AS (PARTITION BY station, day_of_week, hour))
  GROUP BY ALL)""",
    """
SELECT months.*, before.mean_bikes AS previous_mean_bikes
FROM months LEFT JOIN months before
  ON before.station = months.station AND before.month = months.month - INTERVAL 1 MONTH""",
)

SHORTAGE_HOTSPOTS = build_query(
    MODEL_ROWS_CTE,
    CURRENT_LISTING_CTE,
    """
rates AS (
  SELECT target, day_of_week, hour, station, count(*) AS readings, sum(shortage) / count(*) AS shortage_rate
  FROM outcomes GROUP BY ALL)""",
    """
SELECT target, day_of_week, hour,
       (row_number() OVER (PARTITION BY target, day_of_week, hour
                           ORDER BY shortage_rate DESC, readings DESC, station))::INT AS position,
       station, station_name, readings, shortage_rate
FROM rates LEFT JOIN current_listing USING (station) WHERE shortage_rate > 0 QUALIFY position <= 10""",
)

AVAILABILITY_RANGES = build_query(
    MODEL_ROWS_CTE,
    """
SELECT station, day_of_week, hour, count(*) AS readings, quantile_disc(available_bikes, 0.1) AS p10,
       quantile_disc(available_bikes, 0.5) AS p50, quantile_disc(available_bikes, 0.9) AS p90
FROM model_rows GROUP BY ALL""",
)
