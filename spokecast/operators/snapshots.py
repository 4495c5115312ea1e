"""Station list snapshots: latest snapshot selection, deduplication and SCD Type 2 version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from spokecast.functions import clock, text
from spokecast.functions.columns import aliased_exprs
from spokecast.sources.schemas import LISTING_VALUE_COLUMNS

LISTING_STRUCT_SQL = f"struct({', '.join(LISTING_VALUE_COLUMNS)})"
STATION_VERSIONS_SCHEMA = (
    "station BIGINT, version INT, station_names STRING, station_addresses STRING, station_pos STRING, "
    "station_capacities INT, status STRING, valid_from DATE, last_listed DATE, valid_to DATE, listed_on ARRAY<DATE>"
)


def nulls_last_sort_fields(*columns: str) -> str:
    """Build the SQL field list for a struct that sorts by the given columns in order, nulls last."""
    return ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in columns)


def parse_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Return snapshot rows with a non-null ``station``, parsing ``snapshot_date`` from the file name."""
    return snapshots.where("station_numbers IS NOT NULL").select(
        *aliased_exprs(station="station_numbers"),
        clock.parse_file_date("file_name").alias("snapshot_date"),
        *LISTING_VALUE_COLUMNS,
    )


def deduplicate_by_station_date(listings: DataFrame) -> DataFrame:
    """Keep the first row per station and snapshot date, ordered by the value columns with nulls last."""
    deduplicated = listings.groupBy("station", "snapshot_date").agg(
        *aliased_exprs(
            row=f"min(struct({nulls_last_sort_fields(*LISTING_VALUE_COLUMNS)}))"
        )
    )
    return deduplicated.select(
        "station", "snapshot_date", *(f"row.{name}" for name in LISTING_VALUE_COLUMNS)
    )


def get_latest_file_name(files: DataFrame) -> Column:
    """Return the ``file_name`` with the latest date as a scalar subquery."""
    file_names = files.select("file_name").distinct()
    return file_names.agg(
        max_by("file_name", clock.parse_file_date("file_name"))
    ).scalar()


def get_current_listing(snapshots: DataFrame) -> DataFrame:
    """Return ``station``, ``station_name``, ``lon`` and ``lat`` for each station in the latest snapshot."""
    latest_snapshot = snapshots.where(
        col("file_name") == get_latest_file_name(snapshots)
    )
    min_row_sql = (
        f"min(struct({nulls_last_sort_fields('station_names', 'station_pos')}))"
    )
    stations = (
        parse_snapshot_rows(latest_snapshot)
        .groupBy("station")
        .agg(*aliased_exprs(row=min_row_sql))
    )
    return stations.select(
        "station",
        *aliased_exprs(station_name="row.station_names"),
        *text.parse_position("row.station_pos"),
    )


def merge_versions(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots of any date into a version history with ``STATION_VERSIONS_SCHEMA``.

    A version is a run of consecutive station listings with identical values. Its dates are stored in
    ``listed_on``, so a late-arriving snapshot can split it exactly as a full rebuild would. Versions
    last listed before the earliest new snapshot are carried over as one row each.
    """
    new_listings = parse_snapshot_rows(snapshots)
    needs_rebuild = coalesce(
        col("last_listed") >= new_listings.agg(F.min("snapshot_date")).scalar(),
        lit(False),
    )
    existing_listings = versions.where(needs_rebuild).selectExpr(
        "station", "explode(listed_on) AS snapshot_date", *LISTING_VALUE_COLUMNS
    )
    listings = deduplicate_by_station_date(new_listings.unionByName(existing_listings))
    runs = listings.selectExpr(
        "station", *LISTING_VALUE_COLUMNS, "array(snapshot_date) AS listed_on"
    )
    runs = runs.unionByName(versions.where(~needs_rebuild).select(runs.columns))

    station_window = "OVER (PARTITION BY station ORDER BY listed_on[0])"
    return (
        runs.selectExpr(
            "*",
            f"{LISTING_STRUCT_SQL} <=> lag({LISTING_STRUCT_SQL}) {station_window} AS unchanged",
        )
        .selectExpr("*", f"int(count_if(NOT unchanged) {station_window}) AS version")
        .groupBy("station", "version", *LISTING_VALUE_COLUMNS)
        .agg(*aliased_exprs(listed_on="sort_array(flatten(collect_list(listed_on)))"))
        .selectExpr(
            "station",
            "version",
            *LISTING_VALUE_COLUMNS,
            "listed_on[0] AS valid_from",
            "array_max(listed_on) AS last_listed",
            f"lead(listed_on[0]) {station_window} AS valid_to",
            "listed_on",
        )
    )
