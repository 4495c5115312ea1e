"""Jobs that prepare training data: the dataset, reference tables, holidays, labels and train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from spokecast.functions import clock, holidays
from spokecast.functions.columns import aliased_exprs
from spokecast.operators import baseline, coverage, dataset, polls
from spokecast.operators.history import History, observations, get_recent_file_names
from spokecast.operators.lookup import Lookup
from spokecast.operators.ranking import with_station_codes
from spokecast.settings import DEFAULTS, TARGETS, Settings
from spokecast.sources.intake import Intake
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table
from spokecast.sources.workspace import resolve_output_dir

FIRST_GREGORIAN_YEAR = 1583


def build_training_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    history_dir: str | None = None,
) -> DataFrame:
    """Build the training dataset: all readings of covered stations, with calendar features and station names.

    Reads from the history published in ``history_dir`` if given, otherwise from ``data_dir``.
    Writes ``dataset``: rows ordered by date, hour and station, the geographic reference, a summary
    and any malformed lines from raw files. These atomically replace the previous run's output.
    """
    if history_dir is None:
        output = dataset.open_dataset(spark, data_dir, output_dir, None, settings)
    else:
        output = VersionedOutput(spark, output_dir, "dataset")
        readings = polls.as_readings(VersionedOutput(spark, history_dir, "history"))
        dataset.write_dataset(
            output, readings, read_table(spark, data_dir, "station_snapshots"), settings
        )
    return dataset.read_dataset(output).drop("last_update")


def dataset_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the dataset without building it: files, observed and retained stations, rows and date range."""
    readings = read_table(spark, data_dir, "readings")
    return dataset.summarise(
        readings, coverage.build_day_bitmaps(observations(readings, settings)), settings
    )


def incremental_dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batch_days: int = 7,
) -> DataFrame:
    """Add new daily files to the published ``dataset``, backfilling newly covered stations.

    If no dataset is published or a source file was rewritten, first rebuilds it from all but the last
    ``batch_days`` of files. Returns each covered station's day and row counts before and after.
    """
    output = VersionedOutput(spark, output_dir, "dataset")
    snapshots = read_table(spark, data_dir, "station_snapshots")
    intake = Intake.of(spark, data_dir, "readings", output).for_summary()
    if intake.starts_over:
        initial_readings, intake = intake.split(
            get_recent_file_names(intake.file_names, batch_days)
        )
        dataset.write_dataset(output, initial_readings, snapshots, settings)
    return dataset.refresh_dataset(output, intake, snapshots, settings)


def build_geo_reference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the map's reference table of names and coordinates for covered stations in the latest snapshot.

    Writes ``geo_reference``: the stations and a summary that counts unparseable positions.
    """
    history = History.read(spark, data_dir, settings)
    stations = dataset.geo_reference(
        history, read_table(spark, data_dir, "station_snapshots")
    )
    with VersionedOutput(spark, output_dir, "geo_reference").publish() as version:
        stations = version.write("stations", stations)
        version.write(
            "summary",
            stations.agg(
                *aliased_exprs(
                    stations="count(*)", unread_positions="count_if(lon IS NULL)"
                )
            ),
        )
    return stations


def build_station_reference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Publish the dataset's stations with their model code, name, current capacity and position.

    Writes ``station_reference`` alongside ``models`` in the output directory: the sorted stations
    and their count.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    source = dataset.open_dataset(spark, data_dir, output_dir, dataset_dir, settings)
    with VersionedOutput(spark, output_dir, "station_reference").publish() as version:
        stations = version.write("stations", dataset.read_station_reference(source))
        version.write("summary", stations.agg(*aliased_exprs(stations="count(*)")))
    return stations


def holiday_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List French public holidays for the range of years spanned by the readings and forecast requests.

    Writes ``holidays``.
    """
    reading_dates = read_table(spark, data_dir, "readings").select(
        clock.local_date("last_update", settings.zone).alias("date")
    )
    request_dates = read_table(spark, data_dir, "forecast_requests").select(
        clock.parse_date("date_text").alias("date")
    )
    dates = reading_dates.unionByName(request_dates).where(
        f"year(date) >= {FIRST_GREGORIAN_YEAR}"
    )
    calendar = (
        dates.selectExpr("explode(sequence(year(min(date)), year(max(date)))) AS year")
        .withColumn("easter", holidays.easter_sunday("year"))
        .select(
            "year",
            "easter",
            explode(holidays.holiday_dates("year", "easter")).alias("holiday", "date"),
        )
        .selectExpr("year", "holiday", "date", "weekday(date) AS day_of_week", "easter")
    )
    return VersionedOutput(spark, output_dir, "holidays").replace("calendar", calendar)


def label_and_split_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the station code, both shortage labels and the train/test assignment to each model row."""
    history = History.read(spark, data_dir, settings)
    codes = with_station_codes(history.stations.table)
    rows = Lookup.counted(
        codes, ["station"], history.station_count, history.coverage
    ).onto(history.complete())
    labels = {
        f"{target}_shortage": f"int({target} <= {settings.shortage_count})"
        for target in TARGETS
    }
    return rows.select(
        "station",
        "station_code",
        "last_update",
        "date",
        *TARGETS,
        *aliased_exprs(**labels),
        history.split,
    )


def split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise size, date range and shortage base rates for all model rows and the train and test splits."""
    return baseline.describe_splits(History.read(spark, data_dir, settings))
