"""Read raw CSV and JSON files from the collectors' landing folders into the input tables.

Every read function accepts ``spark.read`` or ``spark.readStream``, so batch and streaming jobs see
the same rows.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    inline_outer,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokecast.functions import text
from spokecast.functions.columns import aliased_exprs
from spokecast.sources import schemas

Reader = DataFrameReader | DataStreamReader

CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}
CSV_WRITE_OPTIONS = CSV_DIALECT | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = CSV_DIALECT | {
    "mode": "FAILFAST",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
}
# Poll file names include a time of day. Hadoop's checksummed LocalFileSystem cannot open
# names containing a colon, but RawLocalFileSystem can.
_ALLOW_COLONS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# The DD-MM-YYYY.csv suffix may belong to a single file or to a folder of part files.
_DATED_FILE_NAME_EXPR = (
    "regexp_extract(substring_index(_metadata.file_path, '/', -2), "
    r"r'(\d{2}-\d{2}-\d{4}\.csv)(?:/[^/]*)?$') AS file_name"
)
# Timestamps in daily files may have fractional seconds and default to UTC if they have no offset.
_DAILY_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"
)


def daily_files(reader: Reader, folder: str) -> DataFrame:
    """Read the ``readings`` table from the valid lines of ``DD-MM-YYYY.csv`` files."""
    return filter_valid_readings(read_parsed_daily_lines(reader, folder))


def read_raw_daily_lines(reader: Reader, folder: str) -> DataFrame:
    """Read each unparsed ``line`` of the daily files with its ``file_name``, skipping headers and empty lines."""
    lines_df = reader.text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    lines_df = lines_df.selectExpr(_DATED_FILE_NAME_EXPR, "value AS line")
    return lines_df.where(
        ~expr("""replace(line, '"')""").isin("", ",".join(schemas.READING_COLUMNS))
    )


def read_parsed_daily_lines(reader: Reader, folder: str) -> DataFrame:
    """Read and parse the daily file lines, setting a rejection ``reason`` on invalid ones.

    Integers may be formatted like ``17.0``. Nothing is rounded or padded: the reason is "short_line" or
    "long_line" if there are not exactly five fields, else "bad_count" or "bad_time" if a field fails to parse.
    """
    return parse_daily_lines(read_raw_daily_lines(reader, folder))


def parse_daily_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the output of ``read_raw_daily_lines`` into typed columns and a rejection ``reason``."""
    fields_df = raw_df.selectExpr("*", """split(replace(line, '"'), ',') AS fields""")
    column_types = {"number": "bigint"} | dict.fromkeys(schemas.COUNT_COLUMNS, "int")
    integer_columns = [
        text.parse_integer(f"get(fields, {index})", column_types[name]).alias(name)
        for index, name in enumerate(column_types)
    ]
    local_time, offset = (
        regexp_extract(get("fields", 4), _DAILY_TIMESTAMP_PATTERN, group)
        for group in (1, 2)
    )
    timestamp = concat(local_time, when(offset == "", "Z").otherwise(offset)).try_cast(
        "timestamp_ltz"
    )
    bad_count_sql = " OR ".join(
        f"({name} IS NULL AND fields[{index}] != '')"
        for index, name in enumerate(column_types)
    )
    reason_sql = f"""CASE WHEN size(fields) < 5 THEN 'short_line'
                      WHEN size(fields) > 5 THEN 'long_line'
                      WHEN {bad_count_sql} THEN 'bad_count'
                      WHEN last_update IS NULL THEN 'bad_time' END AS reason"""
    # Emit the values through a generator so predicate pushdown does not parse them again for each filter.
    parsed_df = fields_df.select(
        "*",
        inline_outer(array(struct(*integer_columns, timestamp.alias("last_update")))),
    )
    return parsed_df.selectExpr(
        *schemas.READING_COLUMNS, "file_name", "line", reason_sql
    )


def filter_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed daily lines that have no rejection reason, in the ``readings`` schema."""
    return parsed_df.where("reason IS NULL").drop("line", "reason")


def snapshot_files(reader: Reader, folder: str) -> DataFrame:
    """Read the ``station_snapshots`` table from ``DD-MM-YYYY.csv`` files."""
    listings_df = (
        reader.schema(schemas.LISTING_SCHEMA)
        .options(**_CSV_READ_OPTIONS, multiLine="true")
        .csv(folder)
    )
    return listings_df.selectExpr("*", _DATED_FILE_NAME_EXPR)


def poll_files(reader: Reader, folder: str) -> DataFrame:
    """Read the ``poll_files`` table from a landing folder. A file gets a new ``file_id`` when its size changes."""
    return _read_whole_text_files(reader, folder).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size) AS file_id",
        "_metadata.file_name",
        "value AS csv_text",
    )


def poll_responses(reader: Reader, folder: str) -> DataFrame:
    """Read the ``poll_pages`` table from ``DD-MM-YYYY_HH:MM.json`` files, one per response."""
    files_df = _read_whole_text_files(reader.option("pathGlobFilter", "*.json"), folder)
    return files_df.select(
        *aliased_exprs(page_id="xxhash64(_metadata.file_path)"),
        _fetched_at_column(),
        *aliased_exprs(body="value"),
    )


def crawl_responses(reader: Reader, folder: str) -> DataFrame:
    """Read the ``station_pages`` table from ``DD-MM-YYYY_HH:MM/<offset>.json`` files, one folder per crawl."""
    files_df = _read_whole_text_files(reader.option("pathGlobFilter", "*.json"), folder)
    return files_df.select(
        *aliased_exprs(
            page_id="xxhash64(_metadata.file_path)",
            crawl_id="xxhash64(regexp_replace(_metadata.file_path, '/[^/]*$', ''))",
        ),
        _fetched_at_column(),
        *aliased_exprs(
            page_offset="int(regexp_extract(_metadata.file_name, '^[0-9]+', 0))",
            body="value",
        ),
    )


def read_csv(reader: Reader, folder: str, schema: str) -> DataFrame:
    """Read a table from CSV files with a header row, using the given schema."""
    return reader.schema(schema).options(**_CSV_READ_OPTIONS).csv(folder)


def _read_whole_text_files(reader: Reader, folder: str) -> DataFrame:
    return reader.options(**_ALLOW_COLONS_OPTIONS, recursiveFileLookup="true").text(
        folder, wholetext=True
    )


def _fetched_at_column() -> Column:
    """Parse the UTC timestamp in the file or parent folder name, falling back to the file modification time."""
    timestamp_pattern = (
        r"^.*(\d{2})-(\d{2})-(\d{4})_(\d{2})[:-](\d{2})[^/]*(?:/[^/]*)?$"
    )
    path_timestamp = regexp_replace(
        "_metadata.file_path", timestamp_pattern, "$3-$2-$1T$4:$5:00Z"
    ).try_cast("timestamp")
    return coalesce(path_timestamp, "_metadata.file_modification_time").alias(
        "fetched_at"
    )
