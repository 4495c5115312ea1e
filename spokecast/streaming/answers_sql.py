"""DuckDB reference query for the responses to all logged forecast requests."""

from spokecast.plans.serving_sql import SERVED_MEANS_CTE
from spokecast.plans.shared_sql import REQUESTS_CTE, build_query

REQUEST_RESPONSES = build_query(
    SERVED_MEANS_CTE,
    REQUESTS_CTE,
    """
answered AS (
  SELECT request_id, list({'hour': hour, 'bikes': bikes, 'docks': docks} ORDER BY hour) AS forecast
  FROM requests JOIN served USING (station)
  WHERE day_of_week = isodow(date) - 1 AND hour = coalesce(request_hour, hour) GROUP BY request_id)""",
    """
SELECT request_id,
       CASE WHEN station IS NULL OR date IS NULL OR request_hour < 0 OR request_hour > 23 THEN 400
            WHEN forecast IS NULL THEN 404 ELSE 200 END AS status,
       forecast
FROM requests LEFT JOIN answered USING (request_id)""",
)
