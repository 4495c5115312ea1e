"""Station list change history and reconciliation of readings against the snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from spokecast.functions.columns import aliased_exprs
from spokecast.operators import snapshots
from spokecast.operators.history import read_observations
from spokecast.operators.snapshots import LISTING_STRUCT_SQL, STATION_VERSIONS_SCHEMA
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.intake import Intake
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table


def current_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stations in the latest snapshot, covered or not, with their name and position.

    The latest snapshot is chosen by the date in its file name, not by lexicographic order.
    """
    return snapshots.get_current_listing(
        read_table(spark, data_dir, "station_snapshots")
    )


def station_history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the dated snapshots into station versions with validity ranges (SCD Type 2).

    Writes ``station_versions``. Incremental runs merge only the snapshots that are new or have gained
    rows, regardless of their date. A rewritten snapshot triggers a full rebuild.
    """
    output = VersionedOutput(spark, output_dir, "station_versions")
    intake = Intake.of(spark, data_dir, "station_snapshots", output).for_summary()
    existing_versions = output.read_latest("versions", STATION_VERSIONS_SCHEMA).where(
        lit(not intake.starts_over)
    )
    return intake.publish(
        output, "versions", snapshots.merge_versions(existing_versions, intake.new_rows)
    ).drop("listed_on")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one, counting added, removed, changed and closed stations."""
    snapshot_rows = snapshots.parse_snapshot_rows(
        read_table(spark, data_dir, "station_snapshots")
    )
    # There is only one row per snapshot date, so the unpartitioned windows and the broadcast stay small.
    date_window = "OVER (ORDER BY snapshot_date)"
    dates = (
        snapshot_rows.select("snapshot_date")
        .distinct()
        .selectExpr("*", f"lag(snapshot_date) {date_window} AS previous_date")
    )
    station_window = "OVER (PARTITION BY station ORDER BY snapshot_date)"
    listings = snapshots.deduplicate_by_station_date(snapshot_rows).selectExpr(
        "*",
        f"lag(snapshot_date) {station_window} AS last_listed",
        f"NOT {LISTING_STRUCT_SQL} <=> lag({LISTING_STRUCT_SQL}) {station_window} AS differs",
    )
    by_snapshot = listings.join(broadcast(dates), "snapshot_date").groupBy(
        "snapshot_date", "previous_date"
    )
    retained_sql = "int(nvl2(previous_date, last_listed <=> previous_date, NULL))"
    count_exprs = aliased_exprs(
        stations="count(*)",
        closed="count_if(status = 'CLOSED')",
        stayed=f"sum({retained_sql})",
        changed=f"sum({retained_sql} * int(differs))",
    )
    return by_snapshot.agg(*count_exprs).selectExpr(
        "snapshot_date",
        "previous_date",
        "stations",
        "closed",
        "stations - stayed AS added",
        f"lag(stations) {date_window} - stayed AS removed",
        "changed",
    )


def readings_against_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each station's readings that do not match the listing in effect on their local date.

    A reading may be ``unlisted``, report a different capacity, or come from a station listed as closed.
    """
    listings = (
        snapshots.parse_snapshot_rows(read_table(spark, data_dir, "station_snapshots"))
        .groupBy("station", *aliased_exprs(date="snapshot_date"))
        .agg(
            *aliased_exprs(
                listing="struct(max(station_capacities) AS capacity, bool_or(status = 'CLOSED') AS closed)"
            )
        )
    )
    daily_counts = (
        read_observations(spark, data_dir, settings)
        .groupBy("station", "date", "capacity")
        .agg(
            *aliased_exprs(
                readings="count(*)", with_bikes="count_if(available_bikes > 0)"
            )
        )
    )
    # As-of join via a union and a per-station window. The RANGE frame includes a listing from the same date.
    matched = daily_counts.unionByName(listings, allowMissingColumns=True).selectExpr(
        "*",
        "last(listing) IGNORE NULLS OVER (PARTITION BY station ORDER BY date) AS in_force",
    )
    return (
        matched.where("readings > 0")
        .groupBy("station")
        .agg(
            *aliased_exprs(
                readings="sum(readings)",
                unlisted="sum(if(in_force IS NULL, readings, 0))",
                capacity_mismatches="sum(if(in_force.capacity != capacity, readings, 0))",
                while_closed="sum(if(in_force.closed, readings, 0))",
                closed_with_bikes="sum(if(in_force.closed, with_bikes, 0))",
            )
        )
    )
