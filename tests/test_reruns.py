"""Test quarantined records, incremental runs and idempotency for jobs that persist tables."""

import csv
import os
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from spokecast.plans import (
    baseline,
    baseline_sql,
    collection,
    coverage,
    coverage_sql,
    feed_checks,
    listings,
    listings_sql,
    quality,
    serving,
)
from spokecast.sources.outputs import VersionedOutput
from tests.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.network import (
    add_rows,
    read_arrow_table,
    make_poll_csv,
    make_reading,
    make_feed_response,
    parse_utc,
)

FIRST = "1,10,5,5,2024-07-01T10:00:00Z"
SECOND = "2,10,,5,2024-07-01T11:00:00Z"


def read_published_table(spark, output_dir: str, output_name: str, table_name: str):
    return VersionedOutput(spark, output_dir, output_name).latest().read(table_name)


def test_poll_snapshots_are_sorted_csv_and_ingested_once(spark, data_dir, output_dir):
    records = [
        {"number": number, "last_update": "2024-07-01T09:00:00Z"}
        for number in (3, 1, 2)
    ]
    fetched_at = parse_utc("2024-07-01T10:00")
    # The invalid timestamp and the malformed response are synthetic.
    add_rows(
        data_dir,
        "poll_pages",
        [
            (
                1,
                fetched_at,
                make_feed_response(*records, {"number": 9, "last_update": "soon"}),
            ),
            (2, fetched_at, "{"),
        ],
    )
    collection.collect_readings(spark, data_dir, output_dir)
    [snapshot_path] = Path(output_dir).rglob("*.csv")
    assert [
        row["number"] for row in csv.DictReader(snapshot_path.read_text().splitlines())
    ] == ["1", "2", "3"]
    assert to_rows(
        read_published_table(spark, output_dir, "polls", "unreadable_pages").select(
            "page_id", "body"
        )
    ) == [(2, "{")]
    assert to_rows(
        read_published_table(spark, output_dir, "polls", "bad_times").select(
            "number", "written_time"
        )
    ) == [(9, "soon")]

    add_rows(data_dir, "poll_pages", [(3, fetched_at, make_feed_response(records[0]))])
    stored_df = collection.collect_readings(spark, data_dir, output_dir)
    assert_same_rows(
        stored_df.select("page_id", "number"), [(1, 1), (1, 2), (1, 3), (3, 3)]
    )


def test_new_crawl_overwrites_only_its_snapshot_date(spark, tmp_path, output_dir):
    def make_page(page_id: int, day: int, number: int) -> tuple:
        return (
            page_id,
            page_id,
            parse_utc(f"2024-07-0{day}T03:00"),
            0,
            make_feed_response({"number": number}, total_count=day),
        )

    add_rows(
        tmp_path / "first",
        "station_pages",
        [make_page(1, day=1, number=10), make_page(2, day=2, number=20)],
    )
    add_rows(tmp_path / "second", "station_pages", [make_page(3, day=2, number=21)])
    collection.collect_station_snapshots(spark, str(tmp_path / "first"), output_dir)
    assert to_rows(
        read_published_table(spark, output_dir, "station_lists", "short_crawls").select(
            "crawl_id"
        )
    ) == [(2,)]
    stored_df = collection.collect_station_snapshots(
        spark, str(tmp_path / "second"), output_dir
    )
    stations_df = stored_df.select("snapshot_date", "station_numbers")
    assert_same_rows(stations_df, [(date(2024, 7, 1), 10), (date(2024, 7, 2), 21)])


def test_daily_merge_handles_extreme_timestamps(spark, data_dir, output_dir):
    csv_text = make_poll_csv(
        "1,10,5,5,0001-01-01T00:00:00+01:00",
        "2,10,5,5,9999-12-31T23:59:59-01:00",
        FIRST,
    )
    for file_id in (1, 2):
        add_rows(data_dir, "poll_files", [(file_id, "poll.csv", csv_text)])
        assert collection.daily_merge(spark, data_dir, output_dir).count() == 3


def test_rejected_lines_are_written_with_line_number_and_reason(
    spark, data_dir, output_dir
):
    # The malformed lines are synthetic.
    lines = [
        FIRST,
        "",
        make_poll_csv().strip(),
        "1,ten,5,5,2024-07-01T10:00:00Z",
        "1,10,5,5,2024-07-01",
        FIRST + ",6",
    ]
    add_rows(
        data_dir, "poll_files", [(1, "01-07-2024_10:05.csv", make_poll_csv(*lines))]
    )
    feed_checks.poll_file_validation(spark, data_dir, output_dir)
    assert_same_rows(
        read_published_table(spark, output_dir, "poll_checks", "rejected_lines").select(
            "line_number", "reason"
        ),
        [
            (4, "repeated_header"),
            (5, "bad_integer"),
            (6, "bad_time"),
            (7, "field_count"),
        ],
    )


def test_flagged_readings_are_counted_per_rule(spark, data_dir, output_dir):
    timestamp = parse_utc("2024-07-01T10:00")
    duplicates = [make_reading(1, timestamp, bikes=2)] * 2
    add_rows(
        data_dir,
        "readings",
        [
            *duplicates,
            make_reading(2, timestamp),
            make_reading(2, timestamp, bikes=None),
            make_reading(3, timestamp, -1, 5, 0),
        ],
    )
    quality.reading_validation(spark, data_dir, output_dir)
    assert_same_rows(
        read_published_table(spark, output_dir, "reading_checks", "rule_counts"),
        [
            ("conflict", 2),
            ("negative", 1),
            ("no_stands", 1),
            ("null_field", 1),
            ("over_capacity", 1),
        ],
    )


def test_validated_requests_are_partitioned_by_decision(spark, awkward_dir, output_dir):
    accepted_df = serving.request_validation(spark, awkward_dir, output_dir).where(
        "outcome = 'ok'"
    )
    requests_dir = (
        VersionedOutput(spark, output_dir, "request_checks").latest().path("requests")
    )
    written_df = spark.read.parquet(f"{requests_dir}/decision=accepted")
    assert_same_rows(written_df.select("request_id"), accepted_df.select("request_id"))


def test_forecast_from_stored_means_matches_fresh_fit(spark, awkward_dir, output_dir):
    baseline.historical_mean_tables(spark, awkward_dir, output_dir)
    forecast_df = baseline.baseline_holdout_forecast(
        spark, awkward_dir, means_dir=output_dir
    )
    assert_matches_sql(forecast_df, baseline_sql.HOLDOUT_FORECAST, awkward_dir)


def test_incremental_mean_update_is_idempotent_and_needs_only_new_files(
    spark, tmp_path, output_dir
):
    old_dir = str(tmp_path / "old")
    new_dir = str(tmp_path / "new")
    add_rows(
        old_dir, "readings", [make_reading(1, parse_utc("2024-07-01T06:00"), bikes=0)]
    )
    add_rows(
        old_dir, "readings", [make_reading(1, parse_utc("2024-07-15T06:00"), bikes=3)]
    )
    add_rows(
        new_dir, "readings", [make_reading(1, parse_utc("2024-07-22T06:30"), bikes=9)]
    )
    assert to_rows(baseline.incremental_mean_update(spark, old_dir, output_dir)) == [
        (1, 0, 8, 1, 1, 1.5, 5.0, 0.5, 0.0)
    ]
    assert to_rows(baseline.incremental_mean_update(spark, old_dir, output_dir)) == []
    assert to_rows(baseline.incremental_mean_update(spark, new_dir, output_dir)) == [
        (1, 0, 8, 2, 1, 4.0, 5.0, 1 / 3, 0.0)
    ]


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            coverage.approx_station_coverage,
            "readings",
            coverage_sql.SUMMARISED_COVERAGE,
        ),
        (
            listings.station_history_versions,
            "station_snapshots",
            listings_sql.STATION_VERSIONS,
        ),
    ],
    ids=["coverage_summaries", "station_versions"],
)
def test_merging_late_or_reprocessed_files_matches_full_rebuild(
    spark, awkward_dir, data_dir, output_dir, job, table, statement
):
    rows = read_arrow_table(awkward_dir, table)
    is_late = pc.starts_with(rows["file_name"], "3")
    late_rows = rows.filter(is_late)
    for batch in (
        rows.filter(pc.invert(is_late)),
        late_rows.slice(3),
        late_rows.slice(0, 3),
        rows.slice(0, 0),
    ):
        add_rows(data_dir, table, batch)
        assert_matches_sql(job(spark, data_dir, output_dir), statement, data_dir)


def test_rebuild_raises_when_previously_merged_file_is_missing(
    spark, tmp_path, output_dir
):
    first, second = (
        make_reading(1, parse_utc(f"2024-07-0{day}T10:00")) for day in (1, 2)
    )
    add_rows(tmp_path / "before", "readings", [first, second])
    add_rows(tmp_path / "after", "readings", [second])
    coverage.approx_station_coverage(spark, str(tmp_path / "before"), output_dir)
    with pytest.raises(ValueError, match="01-07-2024.csv is not there"):
        coverage.approx_station_coverage(spark, str(tmp_path / "after"), output_dir)
