"""DuckDB reference query for the final output of the feed response ingestion stream."""

from spokecast.plans.collection_sql import SAME_DAY_READINGS

FIRST_OBSERVATIONS = f"""
SELECT number, bike_stands, available_bike_stands, available_bikes, last_update,
       min(fetched_at) AS first_seen_at, count(DISTINCT page_id) AS pages
FROM ({SAME_DAY_READINGS}) GROUP BY ALL"""
