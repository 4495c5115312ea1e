"""DuckDB reference queries for the coverage reports."""

from spokecast.plans.shared_sql import COVERED_CTE, LISTINGS_CTE, build_query

_STATIONS_CTE = """
stations AS (
  SELECT station, count(*) AS readings, count(DISTINCT date)::INT AS days, min(date) AS first_date,
         max(date) AS last_date, days >= 150 AS kept
  FROM seen GROUP BY station)"""

STATION_COVERAGE = build_query(COVERED_CTE, _STATIONS_CTE, "SELECT * FROM stations")

SUMMARISED_COVERAGE = build_query(
    COVERED_CTE,
    _STATIONS_CTE,
    "SELECT station, readings, days::BIGINT AS approx_days, kept AS likely_kept FROM stations",
)

COVERAGE_PROFILE = build_query(
    COVERED_CTE,
    _STATIONS_CTE,
    """
SELECT (SELECT count(DISTINCT file_name) FROM dated) AS daily_files,
       (max(last_date) - min(first_date) + 1)::INT AS span_days, count(*) AS stations_seen,
       count(*) FILTER (kept) AS stations_kept, count(*) FILTER (days >= 200) AS stations_usable,
       median(days) FILTER (days < 200) AS median_days_rest, sum(readings * kept::INT) / sum(readings) AS kept_row_share
FROM stations""",
)

MISSING_DAYS = build_query(
    COVERED_CTE,
    """
missing AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS missing_date FROM dated
  EXCEPT SELECT date FROM dated)""",
    """
SELECT missing_date, min(missing_date) OVER gap AS gap_start, (count(*) OVER gap)::INT AS gap_days
FROM (SELECT *, missing_date - (row_number() OVER (ORDER BY missing_date))::INT AS run FROM missing)
WINDOW gap AS (PARTITION BY run)""",
)

COLLECTION_COVERAGE = build_query(
    COVERED_CTE,
    LISTINGS_CTE,
    """
days AS (SELECT DISTINCT station, date FROM seen),
in_force AS (
  SELECT *, (SELECT max(snapshot_date) FROM listings WHERE snapshot_date <= date) AS snapshot_date FROM days)""",
    """
SELECT d.date, d.snapshot_date, (SELECT count(*) FROM listings WHERE snapshot_date = d.snapshot_date) AS listed,
       count(*) AS observed, count(l.station) AS listed_observed,
       count(l.station)
         / (SELECT nullif(count(*), 0) FROM listings WHERE snapshot_date = d.snapshot_date) AS caught_share,
       count(before.station) AS also_day_before
FROM in_force d
LEFT JOIN listings l ON l.station = d.station AND l.snapshot_date = d.snapshot_date
LEFT JOIN days before ON before.station = d.station AND before.date = d.date - 1
GROUP BY d.date, d.snapshot_date""",
)
