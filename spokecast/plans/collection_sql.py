"""DuckDB reference queries for the ingestion jobs."""

from spokecast.plans.shared_sql import (
    POLL_LINES_CTE,
    build_feed_records_cte,
    build_query,
)

SAME_DAY_READINGS = build_query(
    build_feed_records_cte("poll_pages"),
    """
SELECT page_id, timezone('UTC', fetched_at) AS fetched_at, number, bike_stands, available_bike_stands,
       available_bikes, timezone('UTC', instant) AS last_update
FROM records WHERE instant IS NOT NULL AND on_poll_date""",
)

DAILY_STATION_LISTS = build_query(
    build_feed_records_cte("station_pages"),
    """
SELECT timezone('UTC', fetched_at)::DATE AS snapshot_date, number AS station_numbers,
       substr(record ->> 'name', 9) AS station_names, nullif(record ->> 'address', '') AS station_addresses,
       (record ->> '$.position.lon')::DOUBLE AS lon, (record ->> '$.position.lat')::DOUBLE AS lat,
       bike_stands AS station_capacities, record ->> 'status' AS status
FROM records WHERE number IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY snapshot_date, number ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1""",
)

MERGED_READINGS = build_query(
    POLL_LINES_CTE,
    "SELECT DISTINCT * EXCLUDE (file_id), last_update::DATE AS reading_date FROM sound",
)

UPSERTED_DAYS = build_query(
    POLL_LINES_CTE,
    """
offered AS (SELECT DISTINCT * EXCLUDE (file_id) FROM sound),
stored AS (
  SELECT number, bike_stands, available_bike_stands, available_bikes, timezone('UTC', last_update) AS last_update
  FROM readings),
kinds AS (
  SELECT last_update, 'before' AS kind FROM stored
  UNION ALL SELECT last_update, 'known' FROM (FROM offered INTERSECT FROM stored)
  UNION ALL SELECT last_update, 'added' FROM (FROM offered EXCEPT FROM stored))""",
    """
SELECT last_update::DATE AS reading_date, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'known') AS rows_known, count(*) FILTER (kind = 'added') AS rows_added,
       rows_before + rows_added AS rows_after
FROM kinds GROUP BY reading_date HAVING rows_known + rows_added > 0""",
)

COMPACTED_DAYS = f"""
SELECT reading_date, rows_after AS readings FROM ({UPSERTED_DAYS}) WHERE rows_before > 0 AND rows_added > 0"""
