"""Tests for model experiments: rows and features match SQL exactly, and holdout errors are close to the baseline's."""

import numpy as np
import pytest

from spokecast import DEFAULTS
from spokecast.operators.baseline import with_out_of_fold_mean
from spokecast.operators.history import History
from tests.compare import to_pandas


def test_out_of_fold_mean_excludes_own_week_for_training_rows(spark, awkward_dir):
    history = History.read(spark, awkward_dir, DEFAULTS)
    features_df = with_out_of_fold_mean(history, "usual").select("*", history.split)
    features_pdf = to_pandas(
        features_df.selectExpr("*", "pmod(unix_date(date) div 7, 5) AS fold")
    )
    train_pdf = features_pdf[features_pdf.split == "train"]
    for row in features_pdf.sample(300, random_state=1).itertuples():
        station_pdf = train_pdf[
            (train_pdf.station == row.station)
            & ((train_pdf.fold != row.fold) | (row.split == "test"))
        ]
        weekday_hour_pdf = station_pdf[
            (station_pdf.day_of_week == row.day_of_week)
            & (station_pdf.hour == row.hour)
        ]
        group = next(
            group for group in (weekday_hour_pdf, station_pdf, train_pdf) if len(group)
        )
        assert row.usual == pytest.approx(group.available_bikes.mean())
