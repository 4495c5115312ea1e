"""Tests for reading raw input directories and publishing outputs safely when a job is interrupted."""

from datetime import date, datetime
from pathlib import Path

import pytest

from spokecast import Settings
from spokecast.plans import (
    archive,
    baseline,
    collection,
    coverage,
    dataset,
    feed_checks,
)
from spokecast.sources import workspace
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.tables import read_table
from spokecast.streaming.ingest import stream_ingest_polls
from tests.compare import assert_same_rows, get_physical_plan, to_rows
from tests.network import add_rows, make_poll_csv, make_feed_response, parse_utc

DATED_SCHEMA = "value INT, day DATE"
MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)


def write_raw_files(data_dir: str, files: dict[str, str]) -> None:
    for name, content in files.items():
        path = Path(data_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content, encoding="utf-8")


def test_builds_dataset_from_raw_csv_files(spark, data_dir):
    header = "station_numbers,station_names,station_addresses,station_pos,station_capacities,status\n"
    write_raw_files(
        data_dir,
        {
            "readings/13-07-2024.csv": make_poll_csv(
                "1,19,17.0,2,2024-07-13T22:50:00+00:00"
            ),
            "readings/14-07-2024.csv": make_poll_csv("2,9,1,8,2024-07-14T08:00:00Z"),
            "readings/15-07-2024.csv": make_poll_csv(
                "1,19,,3,2024-07-15T06:00:00+00:00"
            ),
            "readings/notes.txt": "not a table",
            "station_snapshots/31-07-2024.csv": header
            + '1,OLD NAME,,"(1.0, 43.0)",19,OPEN\n',
            "station_snapshots/02-08-2024.csv": header
            + '1, ÉCLUSE,"1, quai ""Bas""","(1.5, 43.5)",19,OPEN\n',
        },
    )
    assert_same_rows(
        dataset.build_training_dataset(spark, data_dir, settings=Settings(min_days=2)),
        [
            (1, " ÉCLUSE", date(2024, 7, 14), 0, 6, 7, 196, 1, 1, 19, 2, 17),
            (1, " ÉCLUSE", date(2024, 7, 15), 8, 0, 7, 197, 0, 0, 19, 3, None),
        ],
    )


@pytest.mark.parametrize("merge", [collection.daily_merge, stream_ingest_polls])
def test_merges_timestamped_poll_files_and_keeps_source_files(
    spark, data_dir, output_dir, merge
):
    line = "1,19,17,2,2024-07-01T09:58:00+00:00"
    files = {
        "poll_files/01-07-2024_10:00.csv": make_poll_csv(line),
        "poll_files/01-07-2024_11:00.csv": make_poll_csv(line),
        "poll_files/01-07-2024_12:00.csv.tmp": make_poll_csv(
            line.replace("1,", "2,", 1)
        ),
    }
    write_raw_files(data_dir, files)
    assert to_rows(merge(spark, data_dir, output_dir)) == [
        (1, 19, 17, 2, datetime(2024, 7, 1, 9, 58), MONDAY)
    ]
    assert all(Path(data_dir, name).exists() for name in files)


def test_daily_merge_is_noop_for_empty_landing_dir(spark, data_dir, output_dir):
    Path(data_dir, "poll_files").mkdir(parents=True)
    assert collection.daily_merge(spark, data_dir, output_dir).isEmpty()
    assert not Path(output_dir).exists()


def test_parses_response_timestamp_from_path(spark, data_dir):
    record = {"number": 4, "bike_stands": 9, "last_update": "2024-07-01T23:10:00+00:00"}
    write_raw_files(
        data_dir,
        {
            "poll_pages/01-07-2024_23:30.json": make_feed_response(record),
            "poll_pages/02-07-2024_00:30.json": make_feed_response(record),
            "station_pages/01-07-2024_03:00/0.json": make_feed_response(
                record, total_count=2
            ),
            "station_pages/01-07-2024_03:00/100.json": make_feed_response(
                {"number": 5}, total_count=2
            ),
        },
    )
    assert to_rows(collection.collect_readings(spark, data_dir).drop("page_id")) == [
        (datetime(2024, 7, 1, 23, 30), 4, 9, None, None, datetime(2024, 7, 1, 23, 10))
    ]
    crawls_df = feed_checks.crawl_completeness(spark, data_dir).drop("crawl_id")
    assert to_rows(crawls_df) == [(datetime(2024, 7, 1, 3), 2, 0, 2, 2, 2, True)]


def test_archive_import_rejects_malformed_lines_and_upserts_by_file(
    spark, data_dir, output_dir
):
    def run_import() -> list:
        lines_df = archive.import_daily_archive(spark, data_dir, output_dir)
        return to_rows(
            lines_df.selectExpr(
                "left(file_name, 2)", "outcome", "available_bikes", "last_update"
            )
        )

    # The malformed lines are synthetic test data.
    valid_line = "1,19,17,2.0,2024-07-01T12:00:00.25+02:00"
    timestamp = datetime(2024, 7, 1, 10, 0, 0, 250_000)
    malformed_lines = [
        "1,19,17",
        "1,19,17,1.5,2024-07-01T10:00:00Z",
        "1,19,17,2,soon",
        f"{valid_line},6",
    ]
    other_day_line = "2,9,,,2024-06-01T08:00:00Z"
    write_raw_files(
        data_dir,
        {
            "readings/01-07-2024.csv": make_poll_csv(
                valid_line, *malformed_lines, "", other_day_line
            )
        },
    )
    first_file_rows = [
        ("01", "loaded", 2, timestamp),
        ("01", "loaded", None, datetime(2024, 6, 1, 8)),
    ]
    first_file_rows += [
        ("01", reason, None, None)
        for reason in ("short_line", "bad_count", "bad_time", "long_line")
    ]
    for _ in range(2):
        assert_same_rows(run_import(), first_file_rows)
    assert to_rows(
        VersionedOutput(spark, output_dir, "archive_import").latest().read("summary")
    ) == [(1, 2, 4)]
    assert VersionedOutput(spark, output_dir, "history").latest().number == 1

    write_raw_files(
        data_dir,
        {"readings/02-07-2024.csv": make_poll_csv(valid_line, valid_line, "cut")},
    )
    second_file_rows = [("02", "loaded", 2, timestamp)] * 2 + [
        ("02", "short_line", None, None)
    ]
    assert_same_rows(run_import(), first_file_rows + second_file_rows)
    write_raw_files(
        data_dir,
        {"readings/01-07-2024.csv": make_poll_csv("3,5,0,5,2024-07-01 09:00:00")},
    )
    assert_same_rows(
        run_import(), [("01", "loaded", 5, datetime(2024, 7, 1, 9)), *second_file_rows]
    )
    add_rows(data_dir, "station_snapshots", [])
    assert (
        dataset.build_training_dataset(
            spark, data_dir, None, Settings(min_days=1), output_dir
        ).count()
        == 3
    )


def test_quarantines_response_with_trailing_data_after_json(
    spark, data_dir, output_dir
):
    body = make_feed_response({"number": 4, "last_update": "2024-07-01T09:00:00Z"})
    # The malformed responses are synthetic test data.
    bodies = [
        f" {body}\n",
        body + body,
        body + " junk }",
        body + "}",
        body + ',"seal":1}',
        f"[{body}]",
        body[:-1],
    ]
    add_rows(
        data_dir,
        "poll_pages",
        [
            (page_id, parse_utc("2024-07-01T10:00"), text)
            for page_id, text in enumerate(bodies)
        ],
    )
    assert to_rows(
        collection.collect_readings(spark, data_dir, output_dir).select("page_id")
    ) == [(0,)]
    assert (
        VersionedOutput(spark, output_dir, "polls")
        .latest()
        .read("unreadable_pages")
        .count()
        == len(bodies) - 1
    )


def test_read_table_supports_plain_csv(spark, data_dir):
    write_raw_files(
        data_dir,
        {
            "school_breaks/all.csv": "break_id,break_name,first_day,last_day\n1,,2024-07-01,2024-07-02\n"
        },
    )
    assert to_rows(read_table(spark, data_dir, "school_breaks")) == [
        (1, None, MONDAY, TUESDAY)
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    pruned_schema = "ReadSchema: struct<number:bigint,last_update:timestamp>"
    assert pruned_schema in get_physical_plan(
        coverage.station_coverage(spark, sample_dir)
    )
    assert "GreaterThanOrEqual(last_update," in get_physical_plan(
        baseline.baseline_holdout_forecast(spark, sample_dir)
    )


def test_interrupted_write_is_not_visible_and_next_write_succeeds(
    spark, output_dir, stop_before_publishing
):
    def read_published_rows() -> list:
        return to_rows(
            VersionedOutput(spark, output_dir, "job").read("numbers", "id BIGINT")
        )

    assert read_published_rows() == []
    VersionedOutput(spark, output_dir, "job").replace("numbers", spark.range(1))
    with stop_before_publishing("job"):
        VersionedOutput(spark, output_dir, "job").replace("numbers", spark.range(1, 2))
    assert read_published_rows() == [(0,)]
    VersionedOutput(spark, output_dir, "job").replace("numbers", spark.range(2, 3))
    assert read_published_rows() == [(2,)]


def test_stale_writer_cannot_publish(spark, output_dir):
    stale_writer = VersionedOutput(spark, output_dir, "job")
    assert stale_writer.versions() == []
    VersionedOutput(spark, output_dir, "job").replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        stale_writer.replace("numbers", spark.range(1))


def test_date_partitioned_tables_support_append_and_partition_overwrite(
    spark, output_dir
):
    output = VersionedOutput(spark, output_dir, "job")
    for rows in ([(1, MONDAY), (2, TUESDAY)], [(3, TUESDAY)], []):
        with output.publish("adds") as version:
            version.write_dated(
                "values",
                spark.createDataFrame(rows, DATED_SCHEMA),
                "day",
                order=["value"],
            )
    assert_same_rows(
        output.read_dated("values", DATED_SCHEMA),
        [(1, MONDAY), (2, TUESDAY), (3, TUESDAY)],
    )
    assert_same_rows(
        output.read_dated("values", DATED_SCHEMA, [MONDAY, date(2000, 1, 1)]),
        [(1, MONDAY)],
    )
    assert_same_rows(output.read_dated("values", DATED_SCHEMA, []), [])
    assert output.parts_per_date("values") == {"2024-07-01": 1, "2024-07-02": 2}

    with output.publish("updates") as version:
        version.write_dated(
            "values",
            spark.createDataFrame([(4, TUESDAY)], DATED_SCHEMA),
            "day",
            order=["value"],
        )
    assert_same_rows(
        VersionedOutput(spark, output_dir, "job").read_dated("values", DATED_SCHEMA),
        [(1, MONDAY), (4, TUESDAY)],
    )


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = workspace.get_shared_dir(spark)
    assert shared_dir == spark.conf.get(
        workspace.CHECKPOINT_DIR_KEY, shared_dir
    ).rstrip("/")
    assert workspace.resolve_output_dir(spark, None).startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    df, metrics = workspace.materialize_with_metrics(spark.range(5), total="sum(id)")
    assert (df.count(), metrics) == (5, {"total": 10})
