"""String parsing and formatting for station names, labels, coordinates and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    trim,
    xxhash64,
)

# Station names in the feed usually start with a five-digit code and " - ".
NAME_PREFIX_WIDTH = 8

_DECIMAL_PATTERN = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d{1,2})?)"
_POSITION_PATTERN = rf"^[()]* *{_DECIMAL_PATTERN} *, *{_DECIMAL_PATTERN} *[()]*\z"


def strip_name_prefix(name: str) -> Column:
    """Strip the fixed-width name prefix to match the format stored in station snapshots."""
    return expr(f"substr({name}, {NAME_PREFIX_WIDTH + 1})")


def clean_name(name: str) -> Column:
    """Strip a leading numeric code of any length from the name and trim surrounding spaces."""
    return trim(regexp_replace(name, "^[0-9]+ *-", ""))


def station_label(name: str, station_number: str) -> Column:
    """Format a station's display label as ``NAME (#NUMBER)``. Return null if the name is null."""
    return expr(f"concat({name}, ' (#', string({station_number}), ')')")


def parse_position(text: str) -> list[Column]:
    """Parse a ``(lon, lat)`` string into ``lon`` and ``lat`` columns. Both are null for malformed input."""
    return [
        regexp_extract(text, _POSITION_PATTERN, group).try_cast("double").alias(name)
        for group, name in ((1, "lon"), (2, "lat"))
    ]


def format_position(lon: str, lat: str) -> Column:
    """Format coordinates as ``(lon, lat)``. Return null if either is null."""
    return expr(f"concat('(', string({lon}), ', ', string({lat}), ')')")


def parse_integer(text: str, sql_type: str) -> Column:
    """Parse an integer such as ``17``, ``-3`` or ``17.0``. Return null for other input or on overflow."""
    integer_part = f"substring_index({text}, '.', 1)"
    return expr(
        rf"if({text} RLIKE r'^-?\d+(?:\.0)?\z', try_cast({integer_part} AS {sql_type}), NULL)"
    )


def parse_json(text: str, sql_type: str = "VARIANT") -> Column:
    """Parse a string that consists of exactly one JSON value. Return null for any other input.

    Spark's JSON parsers stop after the first value. To detect trailing content, the input is wrapped in an
    array followed by a checksum field that must also parse. As a hash of the input, it cannot be spoofed by it.
    """
    checksum = xxhash64(text)
    wrapped_json = concat(
        lit('{"values":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = array(
        from_json(
            wrapped_json, f"values ARRAY<{sql_type}>, seal BIGINT", strict_options
        )
    )
    validated = F.filter(
        parsed, lambda x: (x["seal"] == checksum) & (size(x["values"]) == 1)
    )
    return get(get(validated, 0)["values"], 0)
