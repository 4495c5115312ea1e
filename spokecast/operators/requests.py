"""Forecast request validation and station name resolution."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, weekday, when

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs
from spokecast.operators.history import with_day_flags
from spokecast.operators.lookup import Lookup
from spokecast.operators.matching import is_valid_pattern, name_matches
from spokecast.sources.workspace import materialize

VALID_HOUR_SQL = "request_hour BETWEEN 0 AND 23"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate logged requests and parse the requested ``date``, which is null if invalid."""
    return requests.distinct().withColumn("date", clock.parse_date("date_text"))


def with_validation_outcome(requests: DataFrame, stations: Lookup) -> DataFrame:
    """Add ``outcome`` to deduplicated requests: "ok" or the first failed validation check.

    Name patterns are not resolved here.
    """
    known_stations = Lookup(
        stations.table.selectExpr("station", "true AS known"),
        ["station"],
        stations.size,
    )
    outcome = f"""CASE WHEN station IS NULL AND name_pattern IS NULL THEN 'no_station'
                       WHEN station IS NOT NULL AND name_pattern IS NOT NULL THEN 'both_given'
                       WHEN date IS NULL THEN 'bad_date'
                       WHEN NOT {VALID_HOUR_SQL} THEN 'bad_hour'
                       WHEN station IS NOT NULL AND known IS NULL THEN 'unknown_station'
                       ELSE 'ok' END"""
    return known_stations.onto(requests, "left").select(
        *requests.columns, *aliased_exprs(outcome=outcome)
    )


def resolve_name_patterns(
    requests: DataFrame, matches: DataFrame, **aggregates: str
) -> DataFrame:
    """Return the ``outcome``, match count and, if unique, the ``station`` for each requested ``name_pattern``."""
    match_counts = matches.groupBy("name_pattern").agg(
        *aliased_exprs(matches="count(*)", station="min(station)", **aggregates)
    )
    patterns = (
        requests.select("name_pattern").where("name_pattern IS NOT NULL").distinct()
    )
    outcome = when(~is_valid_pattern("name_pattern"), "invalid").otherwise(
        expr(
            "CASE WHEN matches IS NULL THEN 'unknown' WHEN matches = 1 THEN 'unique' ELSE 'ambiguous' END"
        )
    )
    return patterns.join(match_counts, "name_pattern", "left").select(
        "name_pattern",
        outcome.alias("outcome"),
        *aliased_exprs(
            matches="coalesce(matches, 0)", station="if(matches = 1, station, NULL)"
        ),
        *aggregates,
    )


def resolve_requests(
    requests: DataFrame, stations: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Validate deduplicated requests and fill in ``station`` where the name pattern has exactly one match.

    Other requests by name get the ``outcome`` "invalid_name", "unknown_name" or "ambiguous_name".
    Also returns the candidate stations for ambiguous patterns, one row per match.
    """
    validated = materialize(with_validation_outcome(requests, stations))
    by_name_sql = "outcome = 'ok' AND name_pattern IS NOT NULL"
    named_requests = validated.where(by_name_sql)
    matches = materialize(name_matches(named_requests, stations.table))
    patterns = resolve_name_patterns(named_requests, matches).selectExpr(
        "name_pattern",
        "station",
        "if(outcome = 'unique', 'ok', outcome || '_name') AS outcome",
    )
    patterns = Lookup.measured(patterns, ["name_pattern"])
    resolved = validated.where(f"NOT ({by_name_sql})").unionByName(
        patterns.onto(named_requests.drop("station", "outcome"))
    )
    ambiguous = replace(
        patterns, table=patterns.table.where("outcome = 'ambiguous_name'")
    )
    return resolved, ambiguous.onto(matches, "left_semi")


def with_date_features(df: DataFrame) -> DataFrame:
    """Add the model features derived from the requested ``date``."""
    return with_day_flags(df.withColumn("day_of_week", weekday("date")))


def explode_hourly_features(station_days: DataFrame) -> DataFrame:
    """Add ``date`` features and explode each row into hours 0 to 23, even on DST transition days."""
    return with_date_features(station_days).selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    )
