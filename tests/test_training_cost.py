"""Tests that optimizations for large tables do not change the training data."""

import re
from dataclasses import replace
from datetime import timedelta
from itertools import product
from pathlib import Path

import pandas as pd
import pytest

from spokecast import Settings, TreeSettings
from spokecast.plans import dataset
from tests.compare import recorded_plans
from tests.network import START, add_rows, make_reading

SETTINGS = Settings(
    zone="UTC",
    min_days=10,
    test_days=7,
    trees=TreeSettings(rounds=1, depth=2, leaf_readings=1),
)


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    """Write six weeks of synthetic readings for three stations, plus one station below the coverage threshold."""
    input_dir = tmp_path_factory.mktemp("weeks")
    rows = [
        make_reading(
            station, START + timedelta(days=day, hours=hour), bikes, 10 - bikes
        )
        for station, day, hour in [
            *product((1, 2, 3), range(42), (6, 6, 18)),
            (4, 0, 6),
        ]
        for bikes in [(station * hour + day) % 11]
    ]
    add_rows(input_dir, "readings", rows)
    return str(input_dir)


def get_first_shuffle_columns(plan: str) -> set[str]:
    """Return the input columns of the first shuffle in a physical plan."""
    return set(re.findall(r"(\w+)#", re.search(r"\) Exchange\nInput.*", plan).group()))


def test_dataset_packed_sort_key_preserves_order_for_any_station_id(
    spark, data_dir, output_dir
):
    stations = (2**40, 7, -1, 2**31, -(2**40), 0, 2**31 - 1)
    timestamps = [
        START + timedelta(days=day, hours=hour)
        for day in (1, -30_000, 0)
        for hour in (9, 8)
    ]
    add_rows(
        data_dir,
        "readings",
        [make_reading(station, ts) for ts in timestamps for station in stations],
    )
    add_rows(data_dir, "station_snapshots", [])
    with recorded_plans() as plans:
        dataset.build_training_dataset(
            spark, data_dir, output_dir, Settings(min_days=1)
        )
    assert any("rangepartitioning((shiftleft(" in plan for plan in plans)
    dataset_pdf = pd.concat(
        map(
            pd.read_parquet,
            sorted(Path(output_dir, "dataset", "rows").rglob("*.parquet")),
        )
    )
    sort_keys = list(zip(dataset_pdf.date, dataset_pdf.hour, dataset_pdf.station))
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(stations) * len(
        timestamps
    )
