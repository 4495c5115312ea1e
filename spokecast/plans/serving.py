"""Serving without the tree models: request validation, feature rows, chart series and risk cards."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions import clock
from spokecast.functions.risk import state_label
from spokecast.operators import baseline, requests
from spokecast.operators.baseline import SLOT_KEYS
from spokecast.operators.history import History
from spokecast.operators.lookup import Lookup
from spokecast.operators.quantiles import exact_thresholds, served_states
from spokecast.operators.ranking import with_station_codes
from spokecast.session import run_concurrently
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import materialize


def request_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate each forecast request, labelling it "ok" or with its first rejection reason.

    Writes ``request_checks``, partitioned into accepted and refused requests.
    """
    unique_requests = requests.deduplicate_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    validated = requests.with_validation_outcome(
        unique_requests, History.read(spark, data_dir, settings).stations
    )
    with VersionedOutput(spark, output_dir, "request_checks").publish() as version:
        decisions = validated.selectExpr(
            "*", "if(outcome = 'ok', 'accepted', 'refused') AS decision"
        )
        stored = version.write("requests", decisions, partition_by=["decision"])
    return stored.selectExpr(
        "request_id",
        "outcome",
        "if(request_hour IS NULL, 'day', 'hour') AS kind",
        "date",
    )


def day_feature_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand each requested day of a covered station into the 24 feature rows that the models score."""
    stations = with_station_codes(History.read(spark, data_dir, settings).capacities())
    request_log = read_table(spark, data_dir, "forecast_requests")
    requested_days = request_log.select(
        "station", clock.parse_date("date_text").alias("date")
    )
    grid = requests.explode_hourly_features(
        requested_days.dropna().distinct().join(stations, "station")
    )
    return grid.select(
        "station",
        "date",
        "hour",
        "station_code",
        "day_of_week",
        "weekend",
        "holiday",
        "capacity",
    )


def day_chart_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build hourly chart series of expected bikes and free docks for each station and day of the coming week."""
    history = History.read(spark, data_dir, settings)
    last_date_sql = history.last_date_sql
    return baseline.build_weekday_forecasts(history).selectExpr(
        "station",
        f"{last_date_sql} + 1 + pmod(day_of_week - weekday({last_date_sql}) - 1, 7) AS date",
        "capacity",
        "transform(hours.hour, hour -> concat(string(hour), 'h')) AS labels",
        "hours.bikes AS bikes",
        "hours.docks AS docks",
    )


def risk_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bike and dock risk states and their French labels for each single-hour request with a station number.

    As with the tree models, the probabilities use the full history and the thresholds come from the
    training split.
    """
    history = History.read(spark, data_dir, settings)

    def build_state_columns() -> dict:
        scores = baseline.compute_in_sample_scores(
            materialize(baseline.compute_slot_totals(history, "train"))
        )
        return served_states(
            exact_thresholds(scores, ["target"], settings),
            "{unit}_shortage_rate",
            "{unit}_state",
        )

    model, state_columns = run_concurrently(
        spark, lambda: baseline.fit_baseline(history, split=None), build_state_columns
    )
    unique_requests = requests.deduplicate_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    requested_slots = unique_requests.where(
        f"date IS NOT NULL AND {requests.VALID_HOUR_SQL}"
    ).selectExpr(
        "request_id",
        "station",
        "date",
        "weekday(date) AS day_of_week",
        "request_hour AS hour",
    )
    cards = (
        Lookup(model.table, SLOT_KEYS, model.size)
        .onto(requested_slots)
        .withColumns(state_columns)
    )
    return cards.select(
        "request_id",
        "station",
        "date",
        "hour",
        "bike_state",
        state_label("bike_state").alias("bike_label"),
        "dock_state",
        state_label("dock_state").alias("dock_label"),
    )
