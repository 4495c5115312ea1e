"""Tests for the toxicity and quality classifiers, including accuracy on held-out documents."""

import random
import zlib
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokecast.llm.documents import bounded_sample
from spokecast.llm.quality_classifier import RuleTrainingConfig, fit_rules
from spokecast.llm.queries import quality_scores, toxicity_scores
from spokecast.llm.toxicity import ToxicityTrainingConfig, fit_toxicity
from tests.compare import to_pandas, to_rows, run_jobs_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_auc,
    make_documents,
    generate_text,
    table,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["zorkface", "blargh", "snivvel", "grunk", "flarb", "quonk"]
FOLDS = {toxicity_scores: ("toxic", 2, 4), quality_scores: ("quality", 0, 5)}


@pytest.fixture(scope="module")
def scored(spark, sample_dir, tmp_path_factory):
    """Return the labels and each job's results with the original and the flipped held-out labels."""
    data_dir = Path(sample_dir).with_name("sf0.01")
    labels = pd.read_parquet(data_dir / "labels.parquet")
    flipped_dir = tmp_path_factory.mktemp("flipped")
    (flipped_dir / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    id_hashes = labels.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
    flipped = {
        col: labels[col].where(id_hashes % n_folds != fold, 1 - labels[col])
        for col, fold, n_folds in FOLDS.values()
    }
    labels.assign(**flipped).to_parquet(flipped_dir / "labels.parquet")
    runs = [(job, input_dir) for job in FOLDS for input_dir in (data_dir, flipped_dir)]
    futures = run_jobs_concurrently(
        lambda run: to_pandas(run[0](spark, str(run[1])).orderBy("doc_id")), runs
    )
    return labels, {
        job: [futures[job, input_dir].result() for input_dir in (data_dir, flipped_dir)]
        for job in FOLDS
    }


@pytest.mark.parametrize(
    "job, least_auc, least_right",
    [(toxicity_scores, 0.85, 0.93), (quality_scores, 0.97, 0.97)],
)
def test_classifies_held_out_documents_without_label_leakage(
    scored, job, least_auc, least_right
):
    (label_col, fold, n_folds), (result, flipped_result) = FOLDS[job], scored[1][job]
    pd.testing.assert_frame_equal(result, flipped_result)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out = result[result.held_out].merge(scored[0])
    assert compute_auc(held_out.score, held_out[label_col]) >= least_auc
    assert (held_out.predicted == held_out[label_col]).mean() >= least_right


def test_detects_unlabeled_toxic_documents(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_text(40, doc_id) for doc_id in range(2000)}
    toxic_ids = set(range(0, 2000, 5))
    for doc_id in toxic_ids:
        texts[doc_id] += f" {' '.join(rng.sample(INSULTS, 2))}!"
    confirmed_df = table(
        spark,
        [(doc_id,) for doc_id in [*sorted(toxic_ids)[:100], 0, None, -7]],
        "doc_id LONG",
    )
    docs = make_documents(
        spark, [*texts.items(), (0, texts[0]), (None, "grunk"), (5000, None)]
    )
    model = fit_toxicity(
        docs, confirmed_df, prior=0.2, learning=ToxicityTrainingConfig(max_confirmed=80)
    )
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:5], 3000)) | {
        4000: f"{EDGE_CASE_TEXTS[5]} GRUNK, Flarb."
    }
    scores = dict(
        to_rows(make_documents(spark, texts.items()).select("doc_id", model.score()))
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == toxic_ids | {
        4000
    }
    assert scores[3000] == scores[3001] == min(scores.values())


def test_learns_small_interpretable_rule_set_for_low_quality_text(spark):
    def make_text(doc_id: int) -> str:
        clean_text = generate_text(20 + doc_id % 90, doc_id)
        return {0: clean_text.upper(), 1: clean_text.replace(" ", " ### ")}.get(
            doc_id % 6, clean_text
        )

    docs = make_documents(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in [*range(900), 3]]
        + [*enumerate(EDGE_CASE_TEXTS, 1000)],
    )
    labels = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(600)] + [
        (3, 1),
        (601, None),
        (None, 0),
        (602, 7),
    ]
    model = fit_rules(
        docs,
        table(spark, labels, "doc_id LONG, label INT"),
        RuleTrainingConfig(max_examples=400),
    )
    scores = dict(to_rows(model.score(docs)))
    assert (
        sum((scores[doc_id] >= 0.5) != (doc_id % 6 > 1) for doc_id in range(600, 900))
        <= 3
    )
    assert (
        all(0 <= scores[doc_id] <= 1 for doc_id in range(1000, 1007))
        and scores[1000] == scores[1001]
    )
    assert 0 < len(model.weights) < 60 and "capital_share" in str(model)


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text"), (2, None)]], ids=["no documents", "no labels"]
)
def test_scores_are_constant_without_training_data(spark, rows):
    docs = make_documents(spark, rows)
    empty_labels_df = table(spark, [], "doc_id LONG, label INT")
    assert to_rows(
        docs.select(F.round(fit_toxicity(docs, empty_labels_df, 0.1).score(), 9))
    ) == [(0.1,)] * len(rows)
    assert to_rows(fit_rules(docs, empty_labels_df).score(docs).select("score")) == [
        (0.5,)
    ] * len(rows)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions).toDF("doc_id"), 50, 1)
        for n_partitions in (1, 7)
    )
    assert to_rows(sample_a) == to_rows(sample_b) and sample_a.count() == 50
