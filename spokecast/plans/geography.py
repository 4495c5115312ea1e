"""Geospatial jobs: nearest-neighbour search and proximity clustering of stations."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions.columns import aliased_exprs
from spokecast.operators import baseline, spatial
from spokecast.operators.baseline import SLOT_KEYS
from spokecast.operators.components import connected_components
from spokecast.operators.history import History
from spokecast.operators.lookup import Lookup
from spokecast.operators.snapshots import get_current_listing
from spokecast.plans.risk import FIXED_THRESHOLDS
from spokecast.session import run_concurrently
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize

_POSITION_COLUMNS = ["lon", "lat"]


def nearest_safe_station(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius_m: float = 1000.0,
) -> DataFrame:
    """Find the nearest low-risk alternative for each station, weekday and hour with high bike shortage risk."""
    low_threshold, high_threshold = FIXED_THRESHOLDS
    time_keys = ["day_of_week", "hour"]
    slots = baseline.compute_slot_totals(History.read(spark, data_dir, settings))
    slots = slots.selectExpr(*SLOT_KEYS, "bike_shortages / readings AS probability")
    slots = materialize(slots.join(_load_station_positions(spark, data_dir), "station"))
    high_risk = slots.where(f"probability >= {high_threshold}D")
    low_risk = slots.where(f"probability < {low_threshold}D").groupBy(
        *time_keys, *_POSITION_COLUMNS
    )
    low_risk = low_risk.agg(
        *aliased_exprs(site="min(station)", probability="min_by(probability, station)")
    )
    nearest = spatial.find_nearest_sites(
        high_risk.select(*time_keys, *_POSITION_COLUMNS).distinct(),
        low_risk,
        time_keys,
        radius_m,
    )
    return high_risk.join(nearest, [*time_keys, *_POSITION_COLUMNS], "left").selectExpr(
        *SLOT_KEYS,
        "probability",
        "nearest.site AS alternative",
        "distance AS distance_m",
        "nearest.probability AS alternative_probability",
    )


def station_walk_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    radius_m: float = 300.0,
) -> DataFrame:
    """Group stations into connected components and count the covered stations in each.

    Edges link stations within ``radius_m``. A group with no covered stations is an area with no forecast.
    """
    stations = materialize(_load_station_positions(spark, data_dir))

    def cluster_sites() -> DataFrame:
        sites = stations.groupBy(*_POSITION_COLUMNS).agg(
            *aliased_exprs(site="min(station)", stations="count(*)")
        )
        neighbourhoods = materialize(
            spatial.summarise_neighbourhoods(sites, radius_m).selectExpr(
                "*", "array_min(links) AS node"
            )
        )
        components = connected_components(
            neighbourhoods.selectExpr("node AS a", "explode(links) AS b")
        )
        return neighbourhoods.join(components, "node", "left").selectExpr(
            *_POSITION_COLUMNS,
            "int(stations_near - 1) AS neighbours",
            "coalesce(root, node) AS group_id",
        )

    sites, history = run_concurrently(
        spark, cluster_sites, lambda: History.read(spark, data_dir, settings)
    )
    covered = history.stations.table.selectExpr("station", "true AS is_covered")
    members = materialize(
        Lookup.measured(sites, _POSITION_COLUMNS)
        .onto(stations)
        .join(covered, "station", "left")
    )
    group_stats = members.groupBy("group_id").agg(
        *aliased_exprs(group_size="count(*)", group_covered="count(is_covered)")
    )
    members_with_stats = (
        Lookup.measured(group_stats, ["group_id"]).weighed("group_size").onto(members)
    )
    return members_with_stats.select(
        "station", "neighbours", "group_id", "group_size", "group_covered"
    )


def _load_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = get_current_listing(read_table(spark, data_dir, "station_snapshots"))
    return listing.where("lon IS NOT NULL").select("station", *_POSITION_COLUMNS)
