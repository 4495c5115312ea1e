"""DuckDB reference queries for the station list reports."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    CURRENT_LISTING_CTE,
    LISTINGS_CTE,
    build_query,
)

NEWEST_STATION_LIST = build_query(CURRENT_LISTING_CTE, "SELECT * FROM current_listing")

STATION_VERSIONS = build_query(
    LISTINGS_CTE,
    """
numbered AS (
  SELECT *, (sum(starts::INT) OVER (PARTITION BY station ORDER BY snapshot_date))::INT AS version
  FROM (SELECT *, listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY station ORDER BY snapshot_date) AS starts
        FROM listings))""",
    """
SELECT *, lead(valid_from) OVER (PARTITION BY station ORDER BY version) AS valid_to
FROM (SELECT station, version, station_names, station_addresses, station_pos, station_capacities, status,
             min(snapshot_date) AS valid_from, max(snapshot_date) AS last_listed
      FROM numbered GROUP BY ALL)""",
)

SNAPSHOT_CHANGES = build_query(
    LISTINGS_CTE,
    """
files AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
         lag(count(*)) OVER (ORDER BY snapshot_date) AS previous_stations
  FROM listings GROUP BY snapshot_date)""",
    """
SELECT f.snapshot_date, previous_date, count(*) AS stations, count(*) FILTER (now.status = 'CLOSED') AS closed,
       CASE WHEN previous_date IS NOT NULL THEN count(*) - count(was.station) END AS added,
       previous_stations - count(was.station) AS removed,
       CASE WHEN previous_date IS NOT NULL
            THEN count(was.station) FILTER (now.listing IS DISTINCT FROM was.listing) END AS changed
FROM files f JOIN listings now USING (snapshot_date)
LEFT JOIN listings was ON was.station = now.station AND was.snapshot_date = previous_date
GROUP BY f.snapshot_date, previous_date, previous_stations""",
)

SNAPSHOT_RECONCILIATION = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    """
listed AS (
  SELECT station_numbers, snapshot_date, max(station_capacities) AS capacity, bool_or(status = 'CLOSED') AS closed
  FROM snapshots GROUP BY ALL)""",
    """
SELECT station, count(*) AS readings, count(*) FILTER (snapshot_date IS NULL) AS unlisted,
       count(*) FILTER (capacity != bike_stands) AS capacity_mismatches, count(*) FILTER (closed) AS while_closed,
       count(*) FILTER (closed AND available_bikes > 0) AS closed_with_bikes
FROM seen ASOF LEFT JOIN listed ON station = station_numbers AND date >= snapshot_date GROUP BY station""",
)
