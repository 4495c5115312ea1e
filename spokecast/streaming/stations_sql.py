"""DuckDB reference queries for the final state of the streaming station tables."""

from spokecast.plans.shared_sql import COVERED_CTE, LISTINGS_CTE, build_query

CURRENT_STATIONS = build_query(
    LISTINGS_CTE,
    """
SELECT station, station_names, station_addresses, station_pos, station_capacities, status,
       min(snapshot_date) OVER (PARTITION BY station) AS first_listed, snapshot_date AS last_listed,
       snapshot_date = max(snapshot_date) OVER () AS active
FROM listings QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY station)""",
)

LIVE_BOARD = build_query(
    COVERED_CTE,
    """
SELECT station, last_update, bike_stands, available_bikes, available_bike_stands,
       available_bikes <= 1 AS bike_shortage, available_bike_stands <= 1 AS dock_shortage
FROM complete
QUALIFY row_number() OVER (
  PARTITION BY station ORDER BY last_update DESC, available_bikes, available_bike_stands, bike_stands) = 1""",
)

COVERAGE_MILESTONES = build_query(
    COVERED_CTE,
    """
SELECT station, count(*)::INT AS days, max(date) FILTER (place = 150) AS covered_on,
       greatest(150 - count(*), 0)::INT AS days_missing, max(date) AS last_date
FROM (SELECT DISTINCT station, date, dense_rank() OVER (PARTITION BY station ORDER BY date) AS place FROM seen)
GROUP BY station""",
)
