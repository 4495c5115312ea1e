"""DuckDB reference queries for the data quality reports."""

from spokecast.plans.shared_sql import COVERED_CTE, build_query

DAILY_FILE_AUDIT = build_query(
    COVERED_CTE,
    """
SELECT file_name, file_date, count(*) AS row_count, count(DISTINCT station) AS stations,
       min(r.last_update) AS first_update, max(r.last_update) AS last_update,
       count(*) FILTER (r.last_update::DATE < file_date) AS late_rows,
       count(*) FILTER (date != file_date) AS other_local_date_rows,
       count(*) FILTER (first_filed < file_date) AS seen_before_rows
FROM (SELECT *, min(file_date) OVER (
        PARTITION BY station, bike_stands, available_bikes, available_bike_stands, last_update) AS first_filed
      FROM dated) r
GROUP BY file_name, file_date""",
)

FLAGGED_READINGS = """
SELECT * REPLACE (timezone('UTC', last_update) AS last_update)
FROM (
  SELECT *, list_sort(list_distinct([
    CASE WHEN number IS NOT NULL AND count(DISTINCT [bike_stands, available_bikes, available_bike_stands])
                                     OVER (PARTITION BY number, last_update) > 1 THEN 'conflict' END,
    CASE WHEN bike_stands < 0 OR available_bikes < 0 OR available_bike_stands < 0 THEN 'negative' END,
    CASE WHEN bike_stands = 0 THEN 'no_stands' END,
    CASE WHEN list_count([number, bike_stands, available_bikes, available_bike_stands]) < 4 THEN 'null_field' END,
    CASE WHEN available_bikes::BIGINT + available_bike_stands > bike_stands THEN 'over_capacity' END])) AS reasons
  FROM readings)
WHERE len(reasons) > 0"""

READINGS_PER_DAY = build_query(
    COVERED_CTE,
    "days AS (SELECT date, count(*) AS readings FROM seen GROUP BY station, date)",
    """
SELECT period, count(*) AS station_days, median(readings) AS median_readings, avg(readings) AS mean_readings,
       max(readings) AS max_readings
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period FROM days) GROUP BY period""",
)

DOUBLE_READING_HOURS = build_query(
    COVERED_CTE,
    """
hours AS (
  SELECT date, count(*) AS readings,
         count(DISTINCT (last_update, bike_stands, available_bikes, available_bike_stands)) AS different
  FROM seen GROUP BY station, date, hour)""",
    """
SELECT period, count(*) AS station_hours, count(*) FILTER (readings > 1) AS multiple_hours,
       multiple_hours / station_hours AS multiple_share,
       count(*) FILTER (readings > 1 AND different = 1) AS repeat_only_hours
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period FROM hours) GROUP BY period""",
)

OUT_OF_SERVICE_DOCKS = build_query(
    COVERED_CTE,
    """
gaps AS (
  SELECT station, greatest(bike_stands::BIGINT - available_bikes - available_bike_stands, 0) AS missing
  FROM complete)""",
    """
SELECT scope, station, count(*) AS readings, count(*) FILTER (missing > 0) AS affected,
       affected / readings AS affected_share, avg(missing) AS mean_missing, max(missing) AS max_missing
FROM (SELECT 'station' AS scope, * FROM gaps UNION ALL SELECT 'all', NULL, missing FROM gaps)
GROUP BY scope, station""",
)
