"""Explicit schemas for the input tables. Schema inference is not used."""

COUNT_COLUMNS = ("bike_stands", "available_bike_stands", "available_bikes")
READING_COLUMNS = ("number", *COUNT_COLUMNS, "last_update")
READING_SCHEMA = "number BIGINT, bike_stands INT, available_bike_stands INT, available_bikes INT, last_update TIMESTAMP"

LISTING_VALUE_COLUMNS = (
    "station_names",
    "station_addresses",
    "station_pos",
    "station_capacities",
    "status",
)
LISTING_SCHEMA = (
    "station_numbers BIGINT, station_names STRING, station_addresses STRING, station_pos STRING, "
    "station_capacities INT, status STRING"
)

# Field names and types of a station record in a live feed response.
FEED_RECORD_FIELDS = {
    "number": "BIGINT",
    "name": "STRING",
    "address": "STRING",
    "position": "STRUCT<lon: DOUBLE, lat: DOUBLE>",
    "bike_stands": "INT",
    "available_bike_stands": "INT",
    "available_bikes": "INT",
    "status": "STRING",
    "last_update": "STRING",
}

TABLE_SCHEMAS = {
    "readings": f"{READING_SCHEMA}, file_name STRING",
    "station_snapshots": f"{LISTING_SCHEMA}, file_name STRING",
    "poll_files": "file_id BIGINT, file_name STRING, csv_text STRING",
    "poll_pages": "page_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "station_pages": "page_id BIGINT, crawl_id BIGINT, fetched_at TIMESTAMP, page_offset INT, body STRING",
    "forecast_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, station BIGINT, name_pattern STRING, "
        "date_text STRING, request_hour INT"
    ),
    "search_terms": "search_id BIGINT, searched_at TIMESTAMP, term STRING",
    "weather_hours": "observed_at TIMESTAMP, temperature DOUBLE, precipitation DOUBLE",
    "school_breaks": "break_id BIGINT, break_name STRING, first_day DATE, last_day DATE",
}


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [field.split()[0] for field in schema.split(", ")]
