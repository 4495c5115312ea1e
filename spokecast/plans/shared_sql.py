"""Shared CTEs for the DuckDB reference queries that the tests compare job results against.

The queries live next to their jobs in the ``*_sql`` modules. They define the expected results row
by row, favouring clarity over scalability. Timestamps are returned as timezone-naive UTC values.
"""

from textwrap import indent


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + indent(",\n".join(ctes), "  ") + "\n" + select


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp with an offset, yielding null for any other input."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d)"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMPTZ) END"


def distance_metres_sql(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between two rows with ``lon`` and ``lat``."""
    return (
        f"2 * 6371000 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"
    )


def build_feed_records_cte(pages_table: str) -> str:
    """Build the ``parsed`` and ``records`` CTEs from a table of feed responses."""
    return f"""
parsed AS (
  SELECT *, CASE WHEN json_type(document, '$.results') = 'ARRAY'
                 THEN json_extract(document, '$.results[*]') END AS results
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {pages_table})),
records AS (
  SELECT page_id, fetched_at, place, record, (record ->> 'number')::BIGINT AS number,
         (record ->> 'bike_stands')::INT AS bike_stands,
         (record ->> 'available_bike_stands')::INT AS available_bike_stands,
         (record ->> 'available_bikes')::INT AS available_bikes,
         {parse_timestamp_sql("(record ->> 'last_update')")} AS instant,
         left(record ->> 'last_update', 10) = strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS on_poll_date
  FROM (SELECT *, unnest(results) AS record, generate_subscripts(results, 1) AS place FROM parsed))"""


POLL_LINES_CTE = rf"""
lines AS (
  SELECT file_id, line, string_split(line, ',') AS fields
  FROM (SELECT file_id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
        FROM poll_files WHERE ends_with(file_name, '.csv'))
  WHERE line != ''),
sound AS (
  SELECT file_id, try_cast(fields[1] AS BIGINT) AS number, try_cast(fields[2] AS INT) AS bike_stands,
         try_cast(fields[3] AS INT) AS available_bike_stands, try_cast(fields[4] AS INT) AS available_bikes,
         timezone('UTC', {parse_timestamp_sql("fields[5]")}) AS last_update
  FROM lines
  WHERE regexp_full_match(line, '((-?\d+(\.0)?)?,){{4}}[^,]*') AND last_update IS NOT NULL
    AND (number IS NULL) = (fields[1] = '') AND (bike_stands IS NULL) = (fields[2] = '')
    AND (available_bike_stands IS NULL) = (fields[3] = '') AND (available_bikes IS NULL) = (fields[4] = ''))"""

COVERED_CTE = """
dated AS (
  SELECT number AS station, bike_stands, available_bikes, available_bike_stands, file_name,
         strptime(left(file_name, 10), '%d-%m-%Y')::DATE AS file_date,
         timezone('Europe/Paris', last_update)::DATE AS date,
         hour(timezone('Europe/Paris', last_update))::INT AS hour,
         (isodow(timezone('Europe/Paris', last_update)) - 1)::INT AS day_of_week,
         timezone('UTC', last_update) AS last_update
  FROM readings),
seen AS (SELECT * FROM dated WHERE station IS NOT NULL),
complete AS (
  SELECT * FROM seen
  WHERE bike_stands IS NOT NULL AND available_bikes IS NOT NULL AND available_bike_stands IS NOT NULL),
covered AS (
  SELECT station, (row_number() OVER (ORDER BY station) - 1)::INT AS station_code,
         first(bike_stands ORDER BY last_update DESC, bike_stands DESC) FILTER (bike_stands IS NOT NULL) AS capacity
  FROM seen GROUP BY station HAVING count(DISTINCT date) >= 150)"""

MODEL_ROWS_CTE = f"""{COVERED_CTE},
model_rows AS (
  SELECT *, CASE WHEN date > max(date) OVER () - 42 THEN 'test' ELSE 'train' END AS split
  FROM complete WHERE station IN (SELECT station FROM covered)),
outcomes AS (
  SELECT *, (actual <= 1)::INT AS shortage
  FROM (SELECT *, 'available_bikes' AS target, available_bikes AS actual FROM model_rows
        UNION ALL SELECT *, 'available_bike_stands', available_bike_stands FROM model_rows))"""

FORECASTS_CTE = f"""{MODEL_ROWS_CTE},
forecasts AS (
  SELECT *,
         coalesce(avg(known) OVER cell, avg(known) OVER station, avg(known) OVER overall) AS predicted,
         coalesce(count_if(known <= 1) OVER cell / count(known) OVER cell,
                  count_if(known <= 1) OVER station / count(known) OVER station,
                  count_if(known <= 1) OVER overall / count(known) OVER overall) AS probability
  FROM (SELECT *, CASE WHEN split = 'train' THEN actual END AS known FROM outcomes)
  WINDOW cell AS (PARTITION BY target, station, day_of_week, hour), station AS (PARTITION BY target, station),
         overall AS (PARTITION BY target)),
tests AS (
  SELECT *, least(greatest(probability, 0.001::DOUBLE), 0.999::DOUBLE) AS clipped
  FROM forecasts WHERE split = 'test' AND predicted IS NOT NULL)"""


def build_thresholds_cte(scores_table: str, group_keys: str) -> str:
    """Build the ``thresholds`` CTE with the interpolated 0.70 and 0.90 quantiles of ``probability`` per group."""

    def quantile_sql(decile: int) -> str:
        scaled_rank = f"(len(sorted) - 1) * {decile}"
        lower = f"sorted[{scaled_rank} // 10 + 1]"
        upper = f"sorted[({scaled_rank} + 9) // 10 + 1]"
        return f"{lower} + ({upper} - {lower}) * ({scaled_rank} % 10 / 10)"

    return f"""
thresholds AS (
  SELECT {group_keys}, {quantile_sql(7)} AS uncertain_threshold, {quantile_sql(9)} AS high_risk_threshold
  FROM (SELECT {group_keys}, list_sort(list(probability)) AS sorted FROM {scores_table} GROUP BY ALL))"""


TRAIN_THRESHOLDS_CTE = build_thresholds_cte("forecasts WHERE split = 'train'", "target")

CURRENT_LISTING_CTE = r"""
snapshots AS (SELECT *, strptime(left(file_name, 10), '%d-%m-%Y')::DATE AS snapshot_date FROM station_snapshots),
current_listing AS (
  SELECT station, station_name, CASE WHEN readable THEN parts[1] END AS lon, CASE WHEN readable THEN parts[2] END AS lat
  FROM (SELECT station_numbers AS station, station_names AS station_name,
               try_cast(string_split(trim(station_pos, '()'), ',') AS DOUBLE[]) AS parts,
               len(parts) = 2 AND isfinite(parts[1]) AND isfinite(parts[2]) AS readable
        FROM snapshots
        WHERE station_numbers IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
        QUALIFY row_number() OVER (PARTITION BY station_numbers ORDER BY station_names, station_pos) = 1))"""

LISTINGS_CTE = """
listings AS (
  SELECT station_numbers AS station, strptime(left(file_name, 10), '%d-%m-%Y')::DATE AS snapshot_date,
         station_names, station_addresses, station_pos, station_capacities, status,
         [station_names, station_addresses, station_pos, station_capacities::VARCHAR, status] AS listing
  FROM station_snapshots WHERE station_numbers IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY station_numbers, file_name
    ORDER BY station_names, station_addresses, station_pos, station_capacities, status) = 1)"""

REQUESTS_CTE = r"""
requests AS (
  SELECT DISTINCT *,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS date
  FROM forecast_requests)"""

# Easter is computed from the epact, as in Knuth's "The Art of Computer Programming", section 1.3.2.
HOLIDAYS_CTE = """
easters AS (
  SELECT year::INT AS year, year % 19 + 1 AS golden, year // 100 + 1 AS century,
         (11 * golden + 20 + (8 * century + 5) // 25 - 5 - (3 * century // 4 - 12) + 300) % 30 AS epact,
         44 - epact - (epact = 24 OR (epact = 25 AND golden > 11))::INT AS march_day,
         make_date(year, 3, 1) + (march_day + 30 * (march_day < 21)::INT - 1)::INT AS full_moon,
         full_moon + (7 - dayofweek(full_moon))::INT AS easter
  FROM range(1, 10000) AS years(year)),
holidays AS (
  SELECT year, easter,
         unnest(['new_year', 'labour', 'victory', 'national', 'assumption', 'all_saints', 'armistice', 'christmas',
                 'easter_monday', 'ascension', 'whit_monday']) AS holiday,
         unnest([make_date(year, 1, 1), make_date(year, 5, 1), make_date(year, 5, 8), make_date(year, 7, 14),
                 make_date(year, 8, 15), make_date(year, 11, 1), make_date(year, 11, 11), make_date(year, 12, 25),
                 easter + 1, easter + 39, easter + 50]) AS date
  FROM easters)"""
