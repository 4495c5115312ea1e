"""Test reports on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from spokecast import Settings
from spokecast.models.clustering import cluster_profiles
from spokecast.plans import audit, geography, patterns, risk, timeline
from spokecast.sources.outputs import VersionedOutput
from tests.compare import assert_same_rows, to_rows
from tests.network import add_rows, make_reading, parse_utc

ALL_STATIONS_SETTINGS = Settings(zone="UTC", min_days=1)


def write_monday_and_tuesday_readings(data_dir: str) -> None:
    """Write readings of 0, 4 and 8 bikes on Mondays at 08:00, 10 on a Monday at 09:00, and 1 on an April Tuesday."""
    bike_counts = {
        "01-01T08": 0,
        "01-08T08": 4,
        "01-08T09": 10,
        "02-05T08": 8,
        "04-02T08": 1,
    }
    add_rows(
        data_dir,
        "readings",
        [
            make_reading(1, parse_utc(f"2024-{date_hour}:00"), count)
            for date_hour, count in bike_counts.items()
        ],
    )


def test_monthly_drift(spark, data_dir):
    write_monday_and_tuesday_readings(data_dir)
    assert_same_rows(
        patterns.monthly_drift(spark, data_dir, settings=ALL_STATIONS_SETTINGS),
        [
            (1, date(2024, 1, 1), 3, 14 / 3, 6.0, 1 / 3, 2 / 9, None),
            (1, date(2024, 2, 1), 1, 8.0, 4.0, 0.0, 1 / 3, 14 / 3),
            (1, date(2024, 4, 1), 1, 1.0, 1.0, 1.0, 1.0, None),
        ],
    )


def test_threshold_recalibration(spark, data_dir):
    write_monday_and_tuesday_readings(data_dir)
    thresholds_df = risk.threshold_recalibration(
        spark, data_dir, settings=ALL_STATIONS_SETTINGS
    ).where("target = 'available_bikes'")
    assert_same_rows(
        thresholds_df.drop("target"),
        [
            (date(2024, 2, 1), 0.5, 0.5, 1, 0, 1, 0.0),
            (date(2024, 4, 1), 1 / 3, 1 / 3, 1, 0, 0, None),
        ],
    )


def test_shortage_outlook(spark, data_dir):
    # Each hour, a "normal" station becomes empty with probability 0.5, and it always recovers the next hour.
    start = parse_utc("2024-01-01T00:00")
    add_rows(
        data_dir,
        "readings",
        [
            make_reading(1, start + timedelta(hours=hour), n)
            for hour, n in enumerate([5, 5, 0, 5])
        ],
    )
    outlook_df = timeline.shortage_outlook(
        spark, data_dir, settings=ALL_STATIONS_SETTINGS
    ).where("hours_ahead <= 3")
    probabilities = {1: 0.5, 2: 0.25, 3: 0.375}
    assert_same_rows(
        outlook_df,
        [
            (1, n, datetime(2024, 1, 1, 3), "normal", p, 0.0, 1 - p)
            for n, p in probabilities.items()
        ],
    )


def test_forecast_audit_uses_only_files_dated_before_request(
    spark, data_dir, output_dir
):
    write_monday_and_tuesday_readings(data_dir)
    add_rows(
        data_dir,
        "readings",
        [
            make_reading(
                1, parse_utc("2024-01-15T08:00"), 9, filed=parse_utc("2024-03-01T00:00")
            )
        ],
    )
    request_params = {
        1: ("01-08", 1, 8),
        2: ("02-05", 1, 8),
        3: ("02-05", 1, 12),
        4: ("02-05", 2, 8),
        5: ("02-05", 1, 24),
    }
    requests = [
        (request_id, parse_utc(f"2024-{day}T07:00"), station, None, "2024-02-05", hour)
        for request_id, (day, station, hour) in request_params.items()
    ]
    add_rows(data_dir, "forecast_requests", requests * 2)
    audit_df = audit.served_forecast_audit(
        spark, data_dir, output_dir, Settings(zone="UTC", min_days=2)
    )
    assert_same_rows(
        audit_df.select("request_id", "known_days", "predicted_bikes", "actual_bikes"),
        [(1, 1, None, 8.0), (2, 2, 2.0, 8.0), (3, 2, 14 / 3, None), (4, 0, None, None)],
    )
    errors_df = (
        VersionedOutput(spark, output_dir, "forecast_audit").latest().read("errors")
    )
    assert_same_rows(
        errors_df, [("available_bikes", 1, 6.0), ("available_bike_stands", 1, 0.0)]
    )


def test_single_large_walk_group_spans_multiple_partitions(
    spark, data_dir, configured, without_broadcasts
):
    snapshot_rows = [
        (
            n,
            "A",
            None,
            f"({n % 20 / 1000}, {n // 20 / 1000})",
            10,
            "OPEN",
            "01-01-2024.csv",
        )
        for n in range(400)
    ]
    add_rows(data_dir, "station_snapshots", snapshot_rows)
    add_rows(data_dir, "readings", [make_reading(1, parse_utc("2024-01-01T08:00"))])
    with configured("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        groups_df = geography.station_walk_groups(
            spark, data_dir, ALL_STATIONS_SETTINGS
        )
        rows = to_rows(
            groups_df.select(
                "group_id", "group_size", "group_covered", spark_partition_id()
            )
        )
    assert {row[:3] for row in rows} == {(0, 400, 1)} and len(
        {row[3] for row in rows}
    ) > 2


def test_clustering_raises_when_not_converged(spark):
    profiles_df = spark.range(300).selectExpr(
        "array(double(id * id % 101), double(id % 17)) AS profile"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_profiles(profiles_df, 5, seed=1, max_passes=1, starts=1)
