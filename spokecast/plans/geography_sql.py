"""DuckDB reference queries for the geospatial jobs."""

from spokecast.plans.shared_sql import (
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    MODEL_ROWS_CTE,
    distance_metres_sql,
    build_query,
)

SAFE_ALTERNATIVES = build_query(
    MODEL_ROWS_CTE,
    CURRENT_LISTING_CTE,
    """
slots AS (
  SELECT station, day_of_week, hour, lon, lat, count(*) FILTER (available_bikes <= 1) / count(*) AS probability
  FROM model_rows JOIN current_listing USING (station) WHERE lon IS NOT NULL GROUP BY ALL)""",
    f"""
SELECT a.station, a.day_of_week, a.hour, a.probability, b.station AS alternative,
       CASE WHEN b.station IS NOT NULL THEN {distance_metres_sql("a", "b")} END AS distance_m,
       b.probability AS alternative_probability
FROM slots a LEFT JOIN slots b
  ON a.day_of_week = b.day_of_week AND a.hour = b.hour AND b.probability < 0.33 AND {distance_metres_sql("a", "b")} <= 1000
WHERE a.probability >= 0.66
QUALIFY row_number() OVER (PARTITION BY a.station, a.day_of_week, a.hour ORDER BY distance_m, b.station) = 1""",
)

WALK_GROUPS = build_query(
    COVERED_CTE,
    CURRENT_LISTING_CTE,
    f"""
placed AS (FROM current_listing WHERE lon IS NOT NULL),
near AS (SELECT a.station, b.station AS other FROM placed a JOIN placed b ON {distance_metres_sql("a", "b")} <= 300),
reach AS (
  SELECT station, station AS member FROM placed
  UNION SELECT reach.station, other FROM reach JOIN near ON near.station = member)""",
    """
SELECT reach.station, (SELECT count(*) - 1 FROM near WHERE station = reach.station)::INT AS neighbours,
       min(member) AS group_id, count(*) AS group_size, count(covered.station) AS group_covered
FROM reach LEFT JOIN covered ON covered.station = member GROUP BY reach.station""",
)
