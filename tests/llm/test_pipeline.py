"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from spokecast.llm.queries import benchmark_leaks
from spokecast.sources.outputs import VersionedOutput
from tests.compare import to_rows, run_jobs_concurrently
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = [
    (doc_id, generate_text(60, doc_id), "en", ("a", "b", None)[doc_id % 3])
    for doc_id in range(90)
]
NO_LANGUAGE_DOCS = [
    (100, None, "en", "a"),
    (101, "", None, None),
    (102, "12 34 56", "en", "b"),
    (None, BENCHMARK_ITEM, "en"),
]
DUPLICATE_DOCS = [
    (110, CLEAN_DOCS[4][1].upper(), "en", "a"),
    (111, f"{CLEAN_DOCS[5][1]} Thing.", None, "b"),
    CLEAN_DOCS[6],
]
CONTAMINATED_DOCS = [(120, f"{generate_text(60, 120)} {BENCHMARK_ITEM}", "en", "a")]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    make_documents(
        spark, CLEAN_DOCS + NO_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    ).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(7, BENCHMARK_ITEM)], "item_id LONG, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_resumes_after_interruption(
    spark, corpus_dir, output_dir, stop_before_publishing
):
    with stop_before_publishing("token_files"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    encoded = sorted(to_rows(corpus_pipeline.run(spark, corpus_dir, output_dir)))
    outputs = [
        VersionedOutput(spark, output_dir, name).latest()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [version.number for version in outputs] == [1, 1, 1, 1, 2]
    stage_rows = [to_rows(version.read("rows")) for version in outputs[:-1]]
    identified_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        sorted(row[0] for row in rows) for rows in stage_rows
    )
    assert identified_ids == sorted(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert (deduplicated_ids, decontaminated_ids) == ([*range(90), 120], [*range(90)])
    assert Counter(row[3] for row in stage_rows[3]) == {"a": 60, "b": 25, None: 50}
    assert set(stage_rows[3]) <= {
        (*row, *["untouched"] * len(CLASHING_COLUMNS)) for row in CLEAN_DOCS
    }
    assert [row[0] for row in encoded] == mixed_ids
    assert [row[1] for row in encoded] == [
        0,
        *accumulate(row[2] for row in encoded[:-1]),
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], [[]] * 5),
        (
            [
                *enumerate(EDGE_CASE_TEXTS[:3]),
                (3, "some words", "en"),
                (3, "some words", "en"),
                (None, "some words", "en"),
            ],
            [[3, 3], [0, 1, 2, 3], [0, 1, 2, 3, 3], [3, 3], [0, 1, 2, 3, 3]],
        ),
    ],
    ids=["empty", "odd"],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, corpus_dir, rows, expected):
    docs = make_documents(spark, rows)
    futures = run_jobs_concurrently(
        lambda stage: to_rows(stage[1](spark, docs, corpus_dir)), corpus_pipeline.STAGES
    )
    assert [
        sorted(row[0] for row in future.result()) for future in futures.values()
    ] == expected


def test_leak_report_includes_every_document(spark, corpus_dir):
    report = benchmark_leaks(spark, corpus_dir).collect()
    assert len(report) == len(
        CLEAN_DOCS + NO_LANGUAGE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert [
        (row.doc_id, row.item_id, row.score) for row in report if row.contaminated
    ] == [(120, 7, 1.0)]


def test_language_identification_retains_unlabeled_corpus(spark, corpus_dir):
    assert (
        corpus_pipeline.identify(
            spark, make_documents(spark, [row[:2] for row in CLEAN_DOCS]), corpus_dir
        ).count()
        == 90
    )
