"""Test the distributed operators against brute-force implementations in plain Python."""

import math
import random
import re
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from spokecast import DEFAULTS
from spokecast.functions.geo import EARTH_RADIUS_M
from spokecast.operators import metrics, spatial
from spokecast.operators.components import connected_components
from spokecast.operators.lookup import Lookup
from spokecast.operators.ranking import with_row_offset
from tests.compare import assert_same_rows, get_physical_plan, to_rows


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def haversine_metres(a: tuple, b: tuple) -> float:
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, point) for point in (a, b))
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


def generate_positions(rng: random.Random, count: int) -> list[tuple]:
    """Sample points in a town, in two dense clusters 300 metres apart, across the antimeridian and near the pole."""
    regions = [
        (1.44, 43.6, 0.02, 0.02),
        (1.44, 43.6, 1e-4, 1e-4),
        (1.44, 43.6027, 1e-4, 1e-4),
    ]
    regions += [(180, 0, 0.005, 0.005), (0, 89.996, 180, 0.004)]
    return [
        (
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            lat + rng.uniform(-lat_spread, lat_spread),
        )
        for lon, lat, lon_spread, lat_spread in rng.choices(regions, k=count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 70 END AS station"
    )
    lookup_df = spark.range(50).selectExpr(
        "id AS station", "repeat('x', int(id)) AS name"
    )
    assert_same_rows(
        Lookup.measured(lookup_df, ["station"]).onto(skewed_df, how),
        skewed_df.join(lookup_df, "station", how),
    )


def test_lookup_is_broadcast_only_within_threshold(spark, configured):
    lookup_df = spark.range(100).selectExpr(
        "id AS station", "repeat('x', 1000) AS name"
    )
    lookup = Lookup.measured(lookup_df, ["station"])
    assert "BroadcastHashJoin" in get_physical_plan(lookup.onto(lookup_df.drop("name")))
    with configured("spark.sql.autoBroadcastJoinThreshold", "50k"):
        assert not lookup.fits_broadcast


@pytest.mark.parametrize("busy", ["1", "NULL"])
def test_salted_lookup_spreads_skewed_key_across_partitions(
    spark, without_broadcasts, configured, busy
):
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {busy}, id % 500) AS station"
    )
    lookup = Lookup.measured(spark.range(500).selectExpr("id AS station"), ["station"])
    with configured("spark.sql.adaptive.enabled", "false"):
        joined_df = lookup.onto(skewed_df, "left").withColumn(
            "task", spark_partition_id()
        )
        partition_counts_df = (
            joined_df.where(f"station <=> {busy}").groupBy("task").count()
        )
        assert max(count for _, count in to_rows(partition_counts_df)) <= 2000


def test_row_offsets_accumulate_across_range_partitions(spark, configured, chance):
    values = chance.sample(range(10_000), 500)
    df = spark.createDataFrame(
        [(value, 1 + value % 3) for value in values], "value INT, size INT"
    )
    with configured("spark.sql.adaptive.enabled", "false"):
        ranked_df = with_row_offset(
            df, [desc("value")], "before", weight="size"
        ).select("value", "before")
        assert_same_rows(
            ranked_df,
            [(value, sum(1 + v % 3 for v in values if v > value)) for value in values],
        )


def test_risk_metrics_match_reference_formulas(spark, chance):
    probabilities = [
        chance.choice((0.0, 0.0005, 0.2, 0.20001, 1.0, chance.random()))
        for _ in range(300)
    ]
    scores = [("mixed", p, chance.random() < 0.1 + 0.8 * p) for p in probabilities] + [
        ("calm", 0.25, False)
    ]
    expected = []
    for name in ("mixed", "calm"):
        group_scores = [
            (min(max(p, 0.001), 0.999), label)
            for group, p, label in scores
            if group == name
        ]
        pair_scores = [
            (a > b) + (a == b) / 2
            for (a, label_a), (b, label_b) in product(group_scores, group_scores)
            if label_a and not label_b
        ]
        brier = np.mean([(p - label) ** 2 for p, label in group_scores])
        log_loss = np.mean(
            [-math.log(p if label else 1 - p) for p, label in group_scores]
        )
        auc = np.mean(pair_scores) if pair_scores else None
        expected.append(
            (
                name,
                len(group_scores),
                sum(label for _, label in group_scores),
                brier,
                log_loss,
                auc,
            )
        )
    scores_df = spark.createDataFrame(
        scores, "name STRING, probability DOUBLE, shortage BOOLEAN"
    )
    assert_same_rows(
        metrics.compute_risk_metrics(scores_df, ["name"], DEFAULTS), expected
    )


def test_neighbour_counts_match_brute_force(spark, chance):
    sites = [
        (*position, site, 1 + site % 3)
        for site, position in enumerate(generate_positions(chance, 900))
    ]
    sites_df = spark.createDataFrame(
        sites, "lon DOUBLE, lat DOUBLE, site INT, stations INT"
    )
    actual_df = spatial.summarise_neighbourhoods(sites_df, 300.0)
    expected = [
        (*a[:2], sum(b[3] for b in sites if haversine_metres(a[:2], b[:2]) <= 300))
        for a in sites
    ]
    assert_same_rows(actual_df.select("lon", "lat", "stations_near"), expected)


def test_nearest_sites_match_brute_force(spark, chance):
    sites = [
        (site % 2, *position, site)
        for site, position in enumerate(generate_positions(chance, 900))
    ]
    query_points = [
        (index % 3, *position)
        for index, position in enumerate(generate_positions(chance, 300))
    ]
    actual_df = spatial.find_nearest_sites(
        spark.createDataFrame(query_points, "hour INT, lon DOUBLE, lat DOUBLE"),
        spark.createDataFrame(sites, "hour INT, lon DOUBLE, lat DOUBLE, site INT"),
        ["hour"],
        400.0,
    )
    expected = []
    for hour, *position in query_points:
        candidates = [
            (haversine_metres(position, site[1:3]), site[3])
            for site in sites
            if site[0] == hour
        ]
        expected += (
            [(hour, *position, *min(candidates))]
            if candidates and min(candidates)[0] <= 400
            else []
        )
    assert_same_rows(
        actual_df.select("hour", "lon", "lat", "distance", "nearest.site"), expected
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark, chance):
    nodes = chance.sample(range(-500, 500), 700)
    chain = nodes[:500]
    star = nodes[500:680]
    ring = nodes[680:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
        (999, 999),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a BIGINT, b BIGINT")),
        expected,
    )
