"""DuckDB reference queries for the contents of the CSV archives."""

from spokecast.plans.collection_sql import DAILY_STATION_LISTS

ARCHIVED_READINGS = (
    "SELECT * REPLACE (timezone('UTC', last_update) AS last_update) FROM readings"
)

ARCHIVED_STATION_LISTS = f"""
SELECT station_numbers, nullif(station_names, '') AS station_names, station_addresses,
       '(' || lon || ', ' || lat || ')' AS station_pos, station_capacities, nullif(status, '') AS status,
       strftime(snapshot_date, '%d-%m-%Y.csv') AS file_name
FROM ({DAILY_STATION_LISTS})"""
