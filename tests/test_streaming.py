"""Tests that streaming output is independent of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from spokecast import Settings
from spokecast.plans.collection_sql import MERGED_READINGS
from spokecast.sources.outputs import VersionedOutput
from spokecast.streaming import (
    answers,
    answers_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    runner,
    stations,
    stations_sql,
)
from tests.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.network import (
    BUSY,
    DAYS,
    START,
    add_rows,
    read_arrow_table,
    make_poll_csv,
    make_reading,
    parse_utc,
)

STREAM_CASES = [
    (ingest.stream_ingest_polls, "poll_files", "history", MERGED_READINGS),
    (
        ingest.stream_collect_readings,
        "poll_pages",
        "collected",
        ingest_sql.FIRST_OBSERVATIONS,
    ),
    (
        stations.stream_station_upsert,
        "station_snapshots",
        "current_stations",
        stations_sql.CURRENT_STATIONS,
    ),
    (
        stations.stream_latest_station_state,
        "readings",
        "live_board",
        stations_sql.LIVE_BOARD,
    ),
    (
        stations.stream_coverage_milestones,
        "readings",
        "coverage_milestones",
        stations_sql.COVERAGE_MILESTONES,
    ),
    (
        monitoring.stream_hourly_shortage,
        "readings",
        "hourly_shortage",
        monitoring_sql.HOURLY_SHORTAGE_COUNTS,
    ),
    (
        monitoring.stream_reporting_gaps,
        "readings",
        "reporting_gaps",
        monitoring_sql.REPORTING_GAPS,
    ),
    (
        answers.stream_answer_requests,
        "forecast_requests",
        "answers",
        answers_sql.REQUEST_RESPONSES,
    ),
]


@pytest.mark.parametrize("stream", STREAM_CASES, ids=[case[2] for case in STREAM_CASES])
def test_output_is_exactly_once_with_restarts_and_late_data(
    spark,
    awkward_dir,
    data_dir,
    output_dir,
    stop_before_publishing,
    stop_after_publishing,
    stream,
):
    job, source_table, output_name, expected_sql = stream
    if source_table == "forecast_requests":
        add_rows(data_dir, "readings", read_arrow_table(awkward_dir, "readings"))
    rows = read_arrow_table(awkward_dir, source_table)
    chunk_size = len(rows) // 3

    add_rows(data_dir, source_table, rows.slice(0, chunk_size))
    with stop_before_publishing(output_name):
        job(spark, data_dir, output_dir)
    assert VersionedOutput(spark, output_dir, output_name).versions() == []
    with stop_after_publishing(output_name):
        job(spark, data_dir, output_dir)

    add_rows(data_dir, source_table, rows.slice(chunk_size, chunk_size))
    add_rows(data_dir, source_table, rows.slice(2 * chunk_size))
    job(spark, data_dir, output_dir, Settings(files_per_batch=1))
    commit_markers = set(Path(output_dir, output_name, "_versions").iterdir())
    assert_matches_sql(
        job(spark, data_dir, output_dir), expected_sql, data_dir, at_least=1
    )
    assert set(Path(output_dir, output_name, "_versions").iterdir()) == commit_markers


def test_late_readings_split_and_remove_gaps(spark, data_dir, output_dir):
    def ingest_and_get_gap_hours(*hours: float) -> list:
        add_rows(
            data_dir,
            "readings",
            [
                make_reading(1, parse_utc("2024-01-29T00:00") + timedelta(hours=hour))
                for hour in hours
            ],
        )
        gaps_df = monitoring.stream_reporting_gaps(spark, data_dir, output_dir).orderBy(
            "silent_from"
        )
        return [seconds / 3600 for (seconds,) in to_rows(gaps_df.select("gap_seconds"))]

    assert ingest_and_get_gap_hours(0, 100) == [100]
    assert ingest_and_get_gap_hours(24, 60) == [36, 40]
    assert ingest_and_get_gap_hours(40, 80) == []
    assert ingest_and_get_gap_hours(-2000, 2100) == [2000, 2000]


def test_monitor_scores_late_rows_by_event_date_with_frozen_baseline(
    spark, awkward_dir, data_dir, output_dir
):
    def count_scored_readings_by_date() -> dict:
        scores_df = monitoring.stream_forecast_monitor(spark, data_dir, output_dir)
        return dict(
            to_rows(
                scores_df.where("target = 'available_bikes'").select("date", "readings")
            )
        )

    add_rows(data_dir, "readings", read_arrow_table(awkward_dir, "readings"))
    initial_counts = count_scored_readings_by_date()
    train_ts, late_ts, new_ts = (
        START + timedelta(days=day, hours=12) for day in (5, DAYS - 30, DAYS + 30)
    )
    add_rows(
        data_dir,
        "readings",
        [make_reading(BUSY, ts) for ts in (train_ts, late_ts, new_ts)]
        + [make_reading(404, new_ts)],
    )
    assert count_scored_readings_by_date() == initial_counts | {
        late_ts.date(): initial_counts[late_ts.date()] + 1,
        new_ts.date(): 1,
    }
    assert VersionedOutput(spark, output_dir, "frozen_baseline").latest().number == 1


def test_monitor_counts_each_reading_once_across_restarts(
    spark, awkward_dir, output_dir, stop_before_publishing, stop_after_publishing
):
    batch_settings = Settings(files_per_batch=2)
    for inject_failure in (stop_before_publishing, stop_after_publishing):
        with inject_failure("forecast_monitor"):
            monitoring.stream_forecast_monitor(
                spark, awkward_dir, output_dir, batch_settings
            )
    scores_df = monitoring.stream_forecast_monitor(
        spark, awkward_dir, output_dir, batch_settings
    )
    assert_matches_sql(scores_df, monitoring_sql.DAILY_SCORES, awkward_dir, at_least=1)


def test_batches_write_only_changed_stations_until_compaction(
    spark, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(runner, "_BATCHES_PER_COMPACTION", 2)
    row_counts = []
    for hour, changed_stations in enumerate([range(10), [3], [4]]):
        add_rows(
            data_dir,
            "readings",
            [
                make_reading(station, START + timedelta(hours=hour), hour)
                for station in changed_stations
            ],
        )
        latest_state_df = stations.stream_latest_station_state(
            spark, data_dir, output_dir
        )
        active_versions = VersionedOutput(spark, output_dir, "live_board").versions()
        row_counts.append(
            [version.read("changes").count() for version in active_versions]
        )
    assert row_counts == [[10], [10, 1], [10]]
    assert dict(
        to_rows(latest_state_df.select("station", "available_bikes"))
    ) == dict.fromkeys(range(10), 0) | {3: 1, 4: 2}


def test_stream_with_trigger_interval_runs_until_stopped(spark, data_dir, output_dir):
    def add_file_and_wait_for_commit(file_id: int) -> None:
        add_rows(
            data_dir,
            "poll_files",
            [
                (
                    file_id,
                    "poll.csv",
                    make_poll_csv(f"{file_id},10,5,5,2024-07-01T10:00:00Z"),
                )
            ],
        )
        deadline = time.monotonic() + 120
        while (
            len(VersionedOutput(spark, output_dir, "history").versions()) < file_id
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    add_rows(data_dir, "poll_files", [])
    interval_settings = Settings(stream_interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            ingest.stream_ingest_polls, spark, data_dir, output_dir, interval_settings
        )
        try:
            add_file_and_wait_for_commit(1)
            add_file_and_wait_for_commit(2)
            assert not stream_future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert_same_rows(stream_future.result().select("number"), [(1,), (2,)])
