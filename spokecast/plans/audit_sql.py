"""DuckDB reference query for the served forecast audit."""

from spokecast.plans.shared_sql import COVERED_CTE, REQUESTS_CTE, build_query


def _predicted_mean_sql(count_col: str) -> str:
    slot_filter = "day_of_week = isodow(asked.date) - 1 AND seen.hour = request_hour"
    mean_prefix = f"avg({count_col}) FILTER (is_complete AND file_date < asked_on"
    return f"CASE WHEN known_days >= 150 THEN coalesce({mean_prefix} AND {slot_filter}), {mean_prefix})) END"


def _actual_mean_sql(count_col: str) -> str:
    return f"avg({count_col}) FILTER (is_complete AND seen.date = asked.date AND seen.hour = request_hour)"


AUDITED_REQUESTS = build_query(
    COVERED_CTE,
    REQUESTS_CTE,
    """
asked AS (
  SELECT *, timezone('Europe/Paris', requested_at)::DATE AS asked_on FROM requests
  WHERE station IS NOT NULL AND date IS NOT NULL AND request_hour BETWEEN 0 AND 23)""",
    f"""
SELECT request_id, station, asked.date, request_hour AS hour,
       (count(DISTINCT seen.date) FILTER (file_date < asked_on))::INT AS known_days,
       {_predicted_mean_sql("available_bikes")} AS predicted_bikes, {_predicted_mean_sql("available_bike_stands")} AS predicted_docks,
       {_actual_mean_sql("available_bikes")} AS actual_bikes, {_actual_mean_sql("available_bike_stands")} AS actual_docks
FROM asked LEFT JOIN (
  SELECT *, bike_stands IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL AS is_complete
  FROM seen) AS seen USING (station)
GROUP BY request_id, station, asked.date, request_hour""",
)
