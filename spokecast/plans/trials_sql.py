"""DuckDB reference queries for the trials' rows, features and baseline. Model predictions have no SQL equivalent."""

from spokecast.plans.shared_sql import FORECASTS_CTE, build_query

_BIKES_CTE = "bikes AS (FROM tests WHERE target = 'available_bikes')"

HOLDOUT = build_query(
    FORECASTS_CTE,
    _BIKES_CTE,
    "SELECT station, last_update, available_bikes, predicted AS baseline FROM bikes",
)

HOLDOUT_WITH_SEASON = build_query(
    FORECASTS_CTE,
    _BIKES_CTE,
    """
SELECT station, last_update, available_bikes, month(date) AS month, dayofyear(date) AS day_of_year,
       predicted AS baseline
FROM bikes""",
)

HOLDOUT_WITH_WEATHER = build_query(
    FORECASTS_CTE,
    _BIKES_CTE,
    """
SELECT station, last_update, available_bikes, temperature, precipitation, (precipitation > 0)::INT AS rain,
       predicted AS baseline
FROM bikes LEFT JOIN weather_hours ON timezone('UTC', observed_at) = date_trunc('hour', last_update)""",
)

HOLDOUT_WITH_BREAKS = build_query(
    FORECASTS_CTE,
    _BIKES_CTE,
    """
SELECT station, last_update, available_bikes,
       EXISTS (FROM school_breaks WHERE date BETWEEN first_day AND last_day)::INT AS school_break, predicted AS baseline
FROM bikes""",
)

HOLDOUT_WITH_LAST_READING = build_query(
    FORECASTS_CTE,
    _BIKES_CTE,
    """
known AS (
  SELECT station, last_update AS known_at, min(available_bikes) AS last_bikes FROM model_rows GROUP BY ALL)""",
    """
SELECT bikes.station, last_update, available_bikes, last_bikes,
       (epoch_us(last_update) - epoch_us(known_at)) // 1000000 AS age_seconds, predicted AS baseline
FROM bikes ASOF LEFT JOIN known ON bikes.station = known.station AND last_update - INTERVAL 1 HOUR >= known_at""",
)
