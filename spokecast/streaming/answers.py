"""Streaming job that generates responses to logged forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions import clock
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import baseline
from spokecast.operators.history import History
from spokecast.operators.lookup import Lookup
from spokecast.operators.requests import VALID_HOUR_SQL, deduplicate_requests
from spokecast.settings import DEFAULTS, Settings
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import stream_table
from spokecast.sources.workspace import materialize_with_metrics, resolve_output_dir
from spokecast.streaming.runner import run_stream

RESPONSES_SCHEMA = "request_id BIGINT, status INT, forecast ARRAY<STRUCT<hour: INT, bikes: DOUBLE, docks: DOUBLE>>, request_date DATE"


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Respond once to each request by station number, with a historical-mean forecast and an HTTP status.

    The status is 400 for a malformed request and 404 for a station without usable history. Writes
    ``served_means`` if it does not exist and appends to ``answers``. Duplicates of a request share its
    timestamp, so deduplication only checks responses in the same date partition.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    means_output = VersionedOutput(spark, output_dir, "served_means")
    output = VersionedOutput(spark, output_dir, "answers")
    if not means_output.newest():
        means_output.replace(
            "weekdays",
            baseline.build_weekday_forecasts(History.read(spark, data_dir, settings)),
        )
    weekday_forecasts = Lookup.stored(
        means_output.latest().read("weekdays"), ["station", "day_of_week"]
    )

    def process_batch(batch: DataFrame) -> None:
        requests, metrics = materialize_with_metrics(
            deduplicate_requests(batch).withColumn(
                "request_date", clock.utc_date("requested_at")
            ),
            dates="collect_set(request_date)",
        )
        new_requests = requests.join(
            output.read_dated("answers", RESPONSES_SCHEMA, metrics["dates"]),
            "request_id",
            "left_anti",
        )
        with output.publish("adds") as version:
            version.write_dated(
                "answers",
                _build_responses(new_requests, weekday_forecasts),
                "request_date",
                order=["request_id"],
            )

    run_stream(
        stream_table(spark, data_dir, "forecast_requests", settings.files_per_batch),
        output,
        process_batch,
        settings,
    )
    return output.read_dated("answers", RESPONSES_SCHEMA).drop("request_date")


def _build_responses(requests: DataFrame, weekday_forecasts: Lookup) -> DataFrame:
    status_sql = f"""CASE WHEN station IS NULL OR date IS NULL OR NOT {VALID_HOUR_SQL} THEN 400
                      WHEN hours IS NULL THEN 404
                      ELSE 200 END"""
    requested_hours_sql = (
        "filter(hours, entry -> entry.hour = request_hour OR request_hour IS NULL)"
    )
    return (
        weekday_forecasts.onto(
            requests.select("*", *aliased_exprs(day_of_week="weekday(date)")), "left"
        )
        .select("*", *aliased_exprs(status=status_sql))
        .select(
            "request_id",
            "status",
            *aliased_exprs(forecast=f"if(status = 200, {requested_hours_sql}, NULL)"),
            "request_date",
        )
    )
