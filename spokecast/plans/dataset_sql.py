"""DuckDB reference queries for the dataset jobs."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    HOLIDAYS_CTE,
    MODEL_ROWS_CTE,
    REQUESTS_CTE,
    build_query,
)

TRAINING_DATASET = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    HOLIDAYS_CTE,
    """
SELECT station, station_name, date, hour, day_of_week, month(date)::INT AS month, dayofyear(date)::INT AS day_of_year,
       (day_of_week >= 5)::INT AS weekend, (date IN (SELECT date FROM holidays))::INT AS holiday,
       bike_stands AS capacity, available_bikes, available_bike_stands
FROM seen JOIN covered USING (station) LEFT JOIN current_listing USING (station)""",
)

DATASET_SUMMARY = build_query(
    COVERED_CTE,
    """
SELECT (SELECT count(DISTINCT file_name) FROM dated) AS daily_files,
       (SELECT count(DISTINCT station) FROM seen) AS stations_seen, count(DISTINCT station) AS stations_kept,
       count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM seen JOIN covered USING (station)""",
)

DATASET_CHANGES = build_query(
    COVERED_CTE,
    """
SELECT station, (count(DISTINCT date) FILTER (is_old))::INT AS days_before, count(DISTINCT date)::INT AS days_after,
       days_before < 150 AS newly_covered,
       CASE WHEN newly_covered THEN 0 ELSE count(*) FILTER (is_old) END AS rows_before, count(*) AS rows_after,
       CASE WHEN newly_covered THEN min(date) ELSE min(date) FILTER (NOT is_old) END AS first_added_date
FROM (SELECT *, file_date <= max(file_date) OVER () - 7 AS is_old FROM dated) JOIN covered USING (station)
GROUP BY station""",
)

GEO_REFERENCE = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    "SELECT * FROM current_listing SEMI JOIN covered USING (station)",
)

STATION_REFERENCE = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    """
SELECT station, station_code, station_name, capacity, lon, lat
FROM covered LEFT JOIN current_listing USING (station)""",
)

HOLIDAY_CALENDAR = build_query(
    COVERED_CTE,
    REQUESTS_CTE,
    HOLIDAYS_CTE,
    """
needed AS (
  SELECT year(date) AS year FROM (SELECT date FROM dated UNION SELECT date FROM requests) WHERE year >= 1583)""",
    """
SELECT year, holiday, date, (isodow(date) - 1)::INT AS day_of_week, easter FROM holidays
WHERE year BETWEEN (SELECT min(year) FROM needed) AND (SELECT max(year) FROM needed)""",
)

LABELLED_ROWS = build_query(
    MODEL_ROWS_CTE,
    """
SELECT station, station_code, last_update, date, available_bikes, available_bike_stands,
       (available_bikes <= 1)::INT AS available_bikes_shortage,
       (available_bike_stands <= 1)::INT AS available_bike_stands_shortage, split
FROM model_rows JOIN covered USING (station)""",
)

SPLIT_SUMMARY = build_query(
    MODEL_ROWS_CTE,
    """
SELECT split, count(*) AS row_count, count(DISTINCT station) AS stations, min(date) AS first_date,
       max(date) AS last_date, avg(bike_stands) AS mean_capacity,
       avg((available_bikes <= 1)::INT) AS bike_shortage_rate,
       avg((available_bike_stands <= 1)::INT) AS dock_shortage_rate
FROM (FROM model_rows UNION ALL SELECT * REPLACE ('all' AS split) FROM model_rows) GROUP BY split""",
)
