"""Test the invariants of jobs that have no single exact result, and of the station name lookup."""

import re
from datetime import timedelta

import numpy as np
import pytest

from spokecast import Settings
from spokecast.plans import dataset_sql, directory, patterns, risk
from spokecast.plans.shared_sql import FORECASTS_CTE, MODEL_ROWS_CTE, build_query
from spokecast.sources.outputs import VersionedOutput
from tests.compare import assert_same_rows, connect_duckdb, to_pandas, to_rows
from tests.network import START, add_rows, read_arrow_table, make_reading


def test_approx_thresholds_are_within_rank_tolerance(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as conn:
        train_pdf = conn.sql(
            build_query(FORECASTS_CTE, "SELECT * FROM forecasts WHERE split = 'train'")
        ).df()
    estimates = to_rows(risk.approx_risk_thresholds(spark, awkward_dir))
    assert len(estimates) == 2
    for target, train_count, *thresholds in estimates:
        scores = train_pdf.probability[train_pdf.target == target]
        assert train_count == len(scores)
        for quantile, threshold in zip((0.7, 0.9), thresholds):
            assert (scores < threshold).mean() <= quantile + 0.002 and (
                scores <= threshold
            ).mean() >= quantile - 0.002


def test_profile_clusters_converge_and_are_deterministic(
    spark, awkward_dir, output_dir, configured
):
    weekday_query = "SELECT * FROM model_rows WHERE day_of_week < 5 AND bike_stands > 0"
    with connect_duckdb(awkward_dir) as conn:
        weekday_pdf = conn.sql(build_query(MODEL_ROWS_CTE, weekday_query)).df()
    weekday_pdf["fill"] = weekday_pdf.available_bikes / weekday_pdf.bike_stands
    profiles = (
        weekday_pdf.pivot_table("fill", "hour", "station")
        .fillna(weekday_pdf.groupby("station").fill.mean())
        .T.to_numpy()
    )

    clusters_df = patterns.station_profile_clusters(spark, awkward_dir, output_dir)
    clusters_pdf = to_pandas(clusters_df.orderBy("station"))
    assert np.stack(clusters_pdf.profile) == pytest.approx(profiles)
    assert list(clusters_pdf.cluster.unique()) == [0, 1, 2, 3]
    centroids = np.stack(
        [profiles[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(clusters_pdf.cluster) == list(distances.argmin(axis=1))
    assert list(clusters_pdf.distance) == pytest.approx(distances.min(axis=1))
    stored_pdf = to_pandas(
        VersionedOutput(spark, output_dir, "station_clusters")
        .latest()
        .read("centres")
        .orderBy("cluster")
    )
    assert np.stack(stored_pdf.centre) == pytest.approx(centroids)
    with configured("spark.sql.shuffle.partitions", "3"):
        assert_same_rows(
            patterns.station_profile_clusters(spark, awkward_dir), clusters_df
        )


def test_cluster_count_is_capped_at_distinct_profile_count(spark, data_dir):
    add_rows(
        data_dir,
        "readings",
        [
            make_reading(station, START + timedelta(hours=9), station % 2)
            for station in range(5)
        ],
    )
    clusters_df = patterns.station_profile_clusters(
        spark, data_dir, settings=Settings(min_days=1)
    )
    assert_same_rows(
        clusters_df.drop("profile"),
        [(station, station % 2, 0.0) for station in range(5)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_name_lookup_matches_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as conn:
        station_names = sorted(
            conn.sql(
                f"SELECT station, station_name FROM ({dataset_sql.GEO_REFERENCE})"
            ).fetchall()
        )
    expected = []
    for pattern in set(
        read_arrow_table(data_dir, "forecast_requests")["name_pattern"].to_pylist()
    ) - {None}:
        try:
            regex = re.compile(pattern, re.IGNORECASE)
        except re.error:
            expected.append((pattern, "invalid", 0, None, None))
            continue
        matches = [
            (station, name)
            for station, name in station_names
            if name is not None and regex.search(name)
        ]
        if len(matches) > 1:
            expected.append(
                (
                    pattern,
                    "ambiguous",
                    len(matches),
                    None,
                    ", ".join(f"{s} ({name})" for s, name in matches),
                )
            )
        else:
            expected.append(
                (pattern, "unique", 1, matches[0][0], None)
                if matches
                else (pattern, "unknown", 0, None, None)
            )
    assert_same_rows(directory.station_name_lookup(spark, data_dir), expected)
