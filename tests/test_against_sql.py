"""Check that every job expressible in SQL matches its DuckDB reference query and has a scalable physical plan."""

import pytest

from spokecast.plans import (
    archive,
    archive_sql,
    audit,
    audit_sql,
    baseline,
    baseline_sql,
    collection,
    collection_sql,
    coverage,
    coverage_sql,
    dataset,
    dataset_sql,
    directory,
    directory_sql,
    feed_checks,
    feed_checks_sql,
    geography,
    geography_sql,
    listings,
    listings_sql,
    patterns,
    patterns_sql,
    quality,
    quality_sql,
    risk,
    risk_sql,
    serving,
    serving_sql,
    timeline,
    timeline_sql,
)
from spokecast.streaming import (
    answers,
    answers_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    stations,
    stations_sql,
)
from tests.compare import (
    assert_matches_sql,
    get_physical_plan,
    recorded_plans,
    run_jobs_concurrently,
)

REFERENCE_QUERIES = {
    collection.collect_readings: collection_sql.SAME_DAY_READINGS,
    collection.collect_station_snapshots: collection_sql.DAILY_STATION_LISTS,
    collection.daily_merge: collection_sql.MERGED_READINGS,
    collection.history_upsert: collection_sql.UPSERTED_DAYS,
    collection.compact_history: collection_sql.COMPACTED_DAYS,
    archive.export_daily_files: archive_sql.ARCHIVED_READINGS,
    archive.export_station_lists: archive_sql.ARCHIVED_STATION_LISTS,
    feed_checks.poll_file_validation: feed_checks_sql.POLL_FILE_GRADES,
    feed_checks.crawl_completeness: feed_checks_sql.CRAWL_COMPLETENESS,
    feed_checks.stale_feed_stations: feed_checks_sql.STALE_FEED_STATIONS,
    feed_checks.clean_station_names: feed_checks_sql.CLEAN_STATION_NAMES,
    quality.daily_file_audit: quality_sql.DAILY_FILE_AUDIT,
    quality.reading_validation: quality_sql.FLAGGED_READINGS,
    quality.readings_per_day_profile: quality_sql.READINGS_PER_DAY,
    quality.double_reading_hours: quality_sql.DOUBLE_READING_HOURS,
    quality.out_of_service_docks: quality_sql.OUT_OF_SERVICE_DOCKS,
    coverage.station_coverage: coverage_sql.STATION_COVERAGE,
    coverage.coverage_profile: coverage_sql.COVERAGE_PROFILE,
    coverage.missing_days: coverage_sql.MISSING_DAYS,
    coverage.collection_coverage_by_day: coverage_sql.COLLECTION_COVERAGE,
    coverage.approx_station_coverage: coverage_sql.SUMMARISED_COVERAGE,
    listings.current_station_list: listings_sql.NEWEST_STATION_LIST,
    listings.station_history_versions: listings_sql.STATION_VERSIONS,
    listings.snapshot_changes: listings_sql.SNAPSHOT_CHANGES,
    listings.readings_against_snapshot: listings_sql.SNAPSHOT_RECONCILIATION,
    dataset.build_training_dataset: dataset_sql.TRAINING_DATASET,
    dataset.dataset_summary: dataset_sql.DATASET_SUMMARY,
    dataset.incremental_dataset_refresh: dataset_sql.DATASET_CHANGES,
    dataset.build_geo_reference: dataset_sql.GEO_REFERENCE,
    dataset.build_station_reference: dataset_sql.STATION_REFERENCE,
    dataset.holiday_calendar: dataset_sql.HOLIDAY_CALENDAR,
    dataset.label_and_split_dataset: dataset_sql.LABELLED_ROWS,
    dataset.split_summary: dataset_sql.SPLIT_SUMMARY,
    baseline.historical_mean_tables: baseline_sql.HISTORICAL_MEANS,
    baseline.incremental_mean_update: baseline_sql.UPDATED_MEANS,
    baseline.baseline_holdout_forecast: baseline_sql.HOLDOUT_FORECAST,
    baseline.baseline_count_metrics: baseline_sql.COUNT_METRICS,
    baseline.hindsight_error_bound: baseline_sql.HINDSIGHT_ERROR,
    baseline.baseline_without_coverage_filter: baseline_sql.ERRORS_BY_COVERAGE,
    baseline.rolling_backtest: baseline_sql.ROLLING_BACKTEST,
    baseline.station_error_report: baseline_sql.STATION_ERRORS,
    risk.baseline_risk_metrics: risk_sql.RISK_METRICS,
    risk.baseline_risk_calibration: risk_sql.RISK_CALIBRATION,
    risk.fixed_vs_quantile_states: risk_sql.STATES_BY_SCHEME,
    risk.threshold_recalibration: risk_sql.MONTHLY_THRESHOLDS,
    risk.approx_risk_auc: risk_sql.AUC_BY_SCOPE,
    directory.station_search: directory_sql.SEARCH_RESULTS,
    directory.station_picker_list: directory_sql.PICKER_LIST,
    serving.request_validation: serving_sql.REQUEST_OUTCOMES,
    serving.day_feature_grid: serving_sql.DAY_FEATURES,
    serving.day_chart_series: serving_sql.CHART_SERIES,
    serving.risk_cards: serving_sql.RISK_CARDS,
    audit.served_forecast_audit: audit_sql.AUDITED_REQUESTS,
    patterns.rain_effect: patterns_sql.RAIN_EFFECT,
    patterns.calendar_effect_profile: patterns_sql.CALENDAR_EFFECT,
    patterns.monthly_drift: patterns_sql.MONTHLY_DRIFT,
    patterns.shortage_hotspots: patterns_sql.SHORTAGE_HOTSPOTS,
    patterns.approx_availability_ranges: patterns_sql.AVAILABILITY_RANGES,
    timeline.hourly_last_known_grid: timeline_sql.HOURLY_GRID,
    timeline.last_reading_vs_baseline: timeline_sql.PERSISTENCE_FORECAST_ERRORS,
    timeline.shortage_episodes: timeline_sql.SHORTAGE_EPISODES,
    timeline.shortage_outlook: timeline_sql.SHORTAGE_OUTLOOK,
    geography.nearest_safe_station: geography_sql.SAFE_ALTERNATIVES,
    geography.station_walk_groups: geography_sql.WALK_GROUPS,
    ingest.stream_ingest_polls: collection_sql.MERGED_READINGS,
    ingest.stream_collect_readings: ingest_sql.FIRST_OBSERVATIONS,
    stations.stream_station_upsert: stations_sql.CURRENT_STATIONS,
    stations.stream_latest_station_state: stations_sql.LIVE_BOARD,
    stations.stream_coverage_milestones: stations_sql.COVERAGE_MILESTONES,
    monitoring.stream_hourly_shortage: monitoring_sql.HOURLY_SHORTAGE_COUNTS,
    monitoring.stream_reporting_gaps: monitoring_sql.REPORTING_GAPS,
    monitoring.stream_forecast_monitor: monitoring_sql.DAILY_SCORES,
    answers.stream_answer_requests: answers_sql.REQUEST_RESPONSES,
}
# Disable broadcasts for the edge-case data so every join uses the same strategy as in a very large network.
BROADCAST_THRESHOLDS = {"sample_dir": "10MB", "awkward_dir": "-1"}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=BROADCAST_THRESHOLDS)
def results(request, spark, configured):
    """Return the data directory, a future with each job's plan and rows, and all write and checkpoint plans."""
    data_dir = request.getfixturevalue(request.param)

    def run_job(job):
        result_df = job(spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    threshold = BROADCAST_THRESHOLDS[request.param]
    with configured(
        "spark.sql.autoBroadcastJoinThreshold", threshold
    ), recorded_plans() as plans:
        return data_dir, run_jobs_concurrently(run_job, REFERENCE_QUERIES), plans


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_and_avoids_unscalable_operators(results, job):
    data_dir, futures, _ = results
    plan, rows = futures[job].result()
    assert_matches_sql(rows, REFERENCE_QUERIES[job], data_dir, at_least=1)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_write_and_checkpoint_plans_avoid_unscalable_operators(results):
    _, _, plans = results
    assert len(plans) > len(REFERENCE_QUERIES)
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]
