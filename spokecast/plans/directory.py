"""Jobs that find covered stations by name: regex lookup, substring search and the drop-down list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collate, lower

from spokecast.functions.columns import aliased_exprs
from spokecast.functions.text import station_label
from spokecast.operators import matching
from spokecast.operators.dataset import geo_reference
from spokecast.operators.history import History
from spokecast.operators.ranking import with_row_offset
from spokecast.operators.requests import resolve_name_patterns
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize


def station_name_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each requested name pattern as "unique", "ambiguous", "unknown" or "invalid".

    Patterns are unanchored, case-insensitive regular expressions. Ambiguous results list their
    ``candidates`` so the user can retry with a station number.
    """
    requests = read_table(spark, data_dir, "forecast_requests")
    matches = matching.name_matches(
        requests, _load_named_stations(spark, data_dir, settings)
    )
    matches_sql = "sort_array(collect_list(struct(station, station_name)))"
    candidates_sql = f"array_join(transform({matches_sql}, match -> concat(match.station, ' (', match.station_name, ')')), ', ')"
    return resolve_name_patterns(
        requests, matches, candidates=f"if(count(*) > 1, {candidates_sql}, NULL)"
    )


def station_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each search term against station labels as a literal, case-insensitive substring."""
    terms = (
        read_table(spark, data_dir, "search_terms")
        .where("term IS NOT NULL")
        .groupBy("term")
    )
    terms = terms.agg(*aliased_exprs(searches="count(*)")).withColumn(
        "needle", lower("term")
    )
    labels = _load_named_stations(spark, data_dir, settings).selectExpr(
        "station", "label", "lower(label) AS text"
    )
    return matching.containing(terms, labels).select(
        "term", "station", "label", "searches"
    )


def station_picker_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign drop-down list positions to named stations, sorted by name using French collation."""
    sort_keys = [collate("station_name", "fr"), col("station")]
    stations = with_row_offset(
        _load_named_stations(spark, data_dir, settings), sort_keys, "before"
    )
    return stations.selectExpr(
        "station", "station_name", "label", "before + 1 AS position"
    )


def _load_named_stations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    stations = geo_reference(
        History.read(spark, data_dir, settings),
        read_table(spark, data_dir, "station_snapshots"),
    )
    label = station_label("station_name", "station").alias("label")
    return materialize(
        stations.where("station_name IS NOT NULL").select(
            "station", "station_name", label
        )
    )
