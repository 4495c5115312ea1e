"""DuckDB reference queries for the feed data quality checks."""

from spokecast.plans.shared_sql import (
    POLL_LINES_CTE,
    build_feed_records_cte,
    build_query,
)

POLL_FILE_GRADES = build_query(
    POLL_LINES_CTE,
    """
counted AS (
  SELECT file_id, file_name, (SELECT count(*) FROM lines WHERE file_id = f.file_id) AS data_lines,
         (SELECT count(*) FROM sound WHERE file_id = f.file_id) AS sound_lines
  FROM poll_files f)""",
    """
SELECT file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored' WHEN data_lines = 0 THEN 'empty'
            WHEN sound_lines < data_lines THEN 'damaged' ELSE 'ok' END AS status,
       data_lines, sound_lines, data_lines - sound_lines AS rejected_lines
FROM counted""",
)

CRAWL_COMPLETENESS = build_query(
    build_feed_records_cte("station_pages"),
    """
used AS (
  SELECT crawl_id, page_id, (document ->> 'total_count')::BIGINT AS total_count FROM parsed WHERE results IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY crawl_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1),
delivered AS (
  SELECT crawl_id, max(total_count) AS expected, count(place) AS records, count(DISTINCT number) AS stations
  FROM used LEFT JOIN records USING (page_id) GROUP BY crawl_id),
crawls AS (
  SELECT crawl_id, timezone('UTC', min(fetched_at)) AS started_at, count(*) AS pages,
         count(*) FILTER (results IS NULL) AS unreadable_pages
  FROM parsed GROUP BY crawl_id)""",
    """
SELECT crawls.*, expected, coalesce(records, 0) AS records, coalesce(stations, 0) AS stations,
       coalesce(records = expected, false) AS complete
FROM crawls LEFT JOIN delivered USING (crawl_id)""",
)

STALE_FEED_STATIONS = build_query(
    build_feed_records_cte("poll_pages"),
    """
SELECT number AS station, count(*) AS records, count(instant) FILTER (on_poll_date) AS same_day,
       count(instant) FILTER (NOT on_poll_date) AS other_day, count(*) - count(instant) AS bad_time,
       timezone('UTC', max(instant)) AS newest_update,
       floor(max(epoch_us(fetched_at) - epoch_us(instant)) / 1e6)::BIGINT AS max_age_seconds
FROM records WHERE number IS NOT NULL GROUP BY number""",
)

CLEAN_STATION_NAMES = build_query(
    build_feed_records_cte("station_pages"),
    """
SELECT DISTINCT number AS station, record ->> 'name' AS raw_name, substr(raw_name, 9) AS legacy_name,
       trim(regexp_replace(raw_name, '^[0-9]+ *-', ''), ' ') AS clean_name,
       CASE WHEN legacy_name = clean_name THEN 'none' WHEN trim(legacy_name, ' ') = clean_name THEN 'spaces'
            ELSE 'text' END AS damage
FROM records WHERE number IS NOT NULL AND raw_name IS NOT NULL""",
)
