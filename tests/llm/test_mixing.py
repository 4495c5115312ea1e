"""Tests that source mixing matches a sequential reference and that sampling follows its weights."""

import math
import random
import re
from collections import Counter

import pytest

from spokecast.llm.documents import WORD_PATTERN, deterministic_uniform
from spokecast.llm.mixing import MixConfig, mix_sources, plan_mix, assign_cyclic_weights
from tests.compare import assert_same_rows, get_physical_plan, to_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table

MIX = MixConfig(
    budget_share=1.5,
    quality="CASE lang WHEN 'good' THEN 4 WHEN 'poor' THEN 1 WHEN 'nan' THEN double('nan') END",
)
# Document count per source, with sources listed in code point order.
SOURCES = {"": 3, "Z": 60, "a": 400, "~": 90, "é": 50, "￿": 4, "😀": 120, None: 70}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    records = [
        (
            "w " * rng.randint(1, 60),
            rng.choice(["good", "poor"] * 4 + ["nan", None]),
            source,
        )
        for source, count in SOURCES.items()
        for _ in range(count)
    ]
    records += [(text, "good", "a") for text in EDGE_CASE_TEXTS[:5]] + [
        (None, "good", "🙂 has no words")
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


def mix_sequentially(rows: list[tuple], uniform_draws: dict) -> list[tuple]:
    word_counts = {
        doc_id: len(re.findall(WORD_PATTERN, text or "")) for doc_id, text, *_ in rows
    }
    sources = sorted(
        {row[3] for row in rows}, key=lambda source: (source is None, source)
    )
    totals = {
        source: sum(word_counts[row[0]] for row in rows if row[3] == source)
        for source in sources
    }
    pending_weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)
    }
    targets = {}
    while pending_weights:
        words_per_weight = (
            1.5 * sum(word_counts.values()) - sum(targets.values())
        ) / sum(pending_weights.values())
        capped = [
            source
            for source in pending_weights
            if pending_weights[source] * words_per_weight > 2 * totals[source]
        ]
        targets |= {
            source: min(
                pending_weights.pop(source) * words_per_weight, 2.0 * totals[source]
            )
            for source in capped or list(pending_weights)
        }
    plan, running_totals = [], Counter()
    quality = {"good": 4, "poor": 1}
    sort_keys = {
        row[0]: (
            -math.log(uniform_draws[row[0]]) / quality[row[2]]
            if row[2] in quality
            else math.inf
        )
        for row in rows
    }
    for doc_id, _, _, source in sorted(
        rows, key=lambda row: (sort_keys[row[0]], row[0])
    ):
        epochs, remainder = divmod(targets[source], max(totals[source], 1))
        copies = (
            int(epochs)
            + (running_totals[source] + word_counts[doc_id] / 2 <= remainder)
            if word_counts[doc_id]
            else 0
        )
        running_totals[source] += word_counts[doc_id]
        plan.append(
            (
                doc_id,
                word_counts[doc_id],
                totals[source],
                targets[source],
                copies * word_counts[doc_id],
                source,
                copies,
            )
        )
    return plan


@pytest.fixture(scope="module")
def expected(spark, rows):
    return mix_sequentially(
        rows,
        dict(
            to_rows(
                make_documents(spark, rows).select(
                    "doc_id", deterministic_uniform(MIX.seed)
                )
            )
        ),
    )


def test_plan_matches_sequential_reference_across_partitions(
    spark, rows, expected, configured, without_broadcasts
):
    docs = make_documents(spark, [*rows, *rows[:30], (None, "no id", "good", "a")])
    with configured("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        plan_df = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), MIX)
        assert_same_rows(plan_df, expected)
    for source in SOURCES:
        source_rows = [row for row in expected if row[5] == source]
        assert abs(sum(row[4] for row in source_rows) - source_rows[0][3]) <= 30


def test_mix_replicates_full_rows_according_to_plan(spark, rows, expected):
    docs = make_documents(spark, rows)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), MIX)
    copies_by_id = {row[0]: row[-1] for row in expected}
    assert mixed_df.columns == docs.columns and "Python" not in get_physical_plan(
        mixed_df
    )
    assert_same_rows(
        mixed_df, [row for row in to_rows(docs) for _ in range(copies_by_id[row[0]])]
    )


def test_partial_epoch_samples_by_quality_and_skips_unweighted_sources(spark):
    rows = [
        (doc_id, "word", ("good", "poor")[doc_id % 2], "web")
        for doc_id in range(20_000)
    ]
    docs = make_documents(spark, [*rows, (-1, EDGE_CASE_TEXTS[5], "good", "other")])
    weights_df = table(spark, [("web", 1.0)], "source STRING, weight DOUBLE")
    sampled_rows = to_rows(
        plan_mix(docs, weights_df, MixConfig(budget=1000, quality=MIX.quality))
        .where("taken > 0")
        .select("doc_id")
    )
    assert len(sampled_rows) == 1000 and (-1,) not in sampled_rows
    assert 0.75 < sum(doc_id % 2 == 0 for doc_id, in sampled_rows) / 1000 < 0.84
