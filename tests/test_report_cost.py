"""Check that jobs scanning all readings avoid unnecessary shuffles, materialisation and parsing."""

from datetime import timedelta

import pytest

from spokecast import Settings
from spokecast.operators import grouping
from spokecast.plans import archive, audit, quality, quality_sql
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    recorded_plans,
    to_rows,
    get_plan_operators,
)
from tests.network import START, add_rows, make_poll_csv, make_reading


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    """Write synthetic readings with duplicates, conflicts and nulls, each repeated in the next day's file."""
    data_dir = tmp_path_factory.mktemp("repeats")
    rows = [
        make_reading(
            station, timestamp, bikes, filed=timestamp + timedelta(days=delay_days)
        )
        for timestamp in (START + timedelta(days=day, hours=8) for day in range(9))
        for station, bikes in (
            (1, timestamp.day % 5),
            (2, 3),
            (2, None),
            (3, None),
            (None, 1),
            (None, 2),
        )
        for delay_days in (0, 1)
    ]
    add_rows(data_dir, "readings", rows)
    return str(data_dir)


def test_file_audit_avoids_counting_or_sorting_all_readings_by_value(
    spark, network_dir, without_broadcasts
):
    with recorded_plans() as plans:
        audit_df = quality.daily_file_audit(spark, network_dir)
    assert len(plans) == 1 and "ShuffledHashJoin" in get_plan_operators(
        get_physical_plan(audit_df)
    )
    assert_matches_sql(audit_df, quality_sql.DAILY_FILE_AUDIT, network_dir, at_least=1)


def test_archive_import_parses_each_line_once(spark, tmp_path, output_dir):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    # Synthetic data; the last two lines are deliberately malformed.
    csv_text = make_poll_csv(
        "1,10,5,5.0,2023-03-01T08:00:00Z", "1,10,5,5.5,2023-03-01T09:00:00Z", "1,10,5"
    )
    (archive_dir / "01-03-2023.csv").write_text(csv_text)
    with recorded_plans() as plans:
        lines_df = archive.import_daily_archive(spark, str(archive_dir), output_dir)
    assert sum("split(" in plan for plan in plans) == 1
    assert sorted(line.outcome for line in lines_df.collect()) == [
        "bad_count",
        "loaded",
        "short_line",
    ]


def test_station_hours_are_aggregated_in_bounded_partitions(
    spark, network_dir, monkeypatch
):
    monkeypatch.setattr(grouping, "_MOST_ROWS_PER_TASK", 10)
    hours_df = quality.double_reading_hours(spark, network_dir)
    plan = get_physical_plan(hours_df)
    assert ", 11), REPARTITION_BY_NUM" in plan
    assert get_plan_operators(plan).index("Exchange") < get_plan_operators(plan).index(
        "HashAggregate"
    )
    assert_matches_sql(
        hours_df, quality_sql.DOUBLE_READING_HOURS, network_dir, at_least=1
    )


def test_forecast_audit_does_not_materialise_all_station_hours(spark, network_dir):
    target_date = START + timedelta(days=7)
    add_rows(
        network_dir,
        "forecast_requests",
        [(1, START + timedelta(days=3), 1, None, f"{target_date:%Y-%m-%d}", 8)],
    )
    with recorded_plans() as plans:
        audit_df = audit.served_forecast_audit(
            spark, network_dir, settings=Settings(zone="UTC", min_days=3)
        )
    unfiltered_plans = [
        plan for plan in plans if "readings.parquet" in plan and "is_asked" not in plan
    ]
    assert unfiltered_plans and not [
        plan for plan in unfiltered_plans if "hour#" in plan
    ]
    actual_rows = to_rows(
        audit_df.select("known_days", "predicted_bikes", "actual_bikes")
    )
    assert actual_rows == [(3, START.day % 5, target_date.day % 5)]


def test_reading_validation_shuffles_once_into_bounded_partitions(
    spark, network_dir, monkeypatch
):
    monkeypatch.setattr(grouping, "_MOST_ROWS_PER_TASK", 10)
    with recorded_plans() as plans:
        flagged_df = quality.reading_validation(spark, network_dir)
    (plan,) = [plan for plan in plans if "readings.parquet" in plan]
    assert (
        ", 11), REPARTITION_BY_NUM" in plan
        and get_plan_operators(plan).count("Exchange") == 1
    )
    assert_matches_sql(
        flagged_df, quality_sql.FLAGGED_READINGS, network_dir, at_least=1
    )
