"""Read input tables from a data directory, stored as ``NAME.parquet`` or as raw files in ``NAME/``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spokecast.sources import folders, landed, schemas

_RAW_READERS = {
    "readings": landed.daily_files,
    "station_snapshots": landed.snapshot_files,
    "poll_files": landed.poll_files,
    "poll_pages": landed.poll_responses,
    "station_pages": landed.crawl_responses,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _load_table(spark, spark.read, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_table(spark, reader, data_dir, name)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's Parquet path if it exists, otherwise its raw file directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return parquet_path if folders.exists(spark, parquet_path) else f"{data_dir}/{name}"


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if the table is missing."""
    if folders.exists(spark, resolve_table_path(spark, data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet().limit(0)


def _load_table(
    spark: SparkSession, reader: landed.Reader, data_dir: str, name: str
) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS[name]
    if folders.exists(spark, f"{data_dir}/{name}.parquet"):
        # Streaming sources reject a path to a single file but accept a glob that matches it.
        suffix = "{parquet}" if isinstance(reader, DataStreamReader) else "parquet"
        return reader.schema(schema).parquet(f"{data_dir}/{name}.{suffix}")
    if name in _RAW_READERS:
        return _RAW_READERS[name](reader, f"{data_dir}/{name}")
    return landed.read_csv(reader, f"{data_dir}/{name}", schema)
