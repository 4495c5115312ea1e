"""Tests that injected copies of synthetic benchmark items are detected with no false positives."""

import pytest

from spokecast.llm.decontamination import drop_contaminated, find_leaks
from tests.compare import to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

TEMPLATE = "which of the following is true".split()
ITEMS = {item_id: TEMPLATE + words(30, f"item{item_id}") for item_id in range(20)} | {
    20: words(5, "short")
}


def embed_passage(passage: list[str], seed: int) -> str:
    return f"Été 😀 {generate_text(90, seed)} {' '.join(passage)} {generate_text(90, -seed)}"


TEXTS = {
    1: embed_passage(ITEMS[1], 1),
    2: embed_passage([f"{word.upper()}," for word in ITEMS[2]], 2),
    3: embed_passage(
        ["other" if i % 4 == 3 else word for i, word in enumerate(ITEMS[3])], 3
    ),
    4: embed_passage(
        ITEMS[4][:12] + ["in", "other", "words"] + ITEMS[4][12:20] + ITEMS[4][23:], 4
    ),
    5: embed_passage(ITEMS[5][20:] + ITEMS[5][:20], 5),
    6: f"{EDGE_CASE_TEXTS[5]} {' '.join(ITEMS[6])}",
    7: embed_passage(ITEMS[7], 7) + embed_passage(ITEMS[20], 8),
    30: embed_passage(TEMPLATE, 30),
    31: embed_passage(ITEMS[9][10:17], 31),
    32: embed_passage(ITEMS[10][::-1], 32),
}
TEXTS |= {doc_id: embed_passage(ITEMS[8], doc_id) for doc_id in range(100, 160)} | dict(
    enumerate(EDGE_CASE_TEXTS, 200)
)
EXPECTED_LEAKS = (
    {(doc_id, doc_id) for doc_id in range(1, 8)}
    | {(7, 20)}
    | {(doc_id, 8) for doc_id in range(100, 160)}
)


def make_benchmark(spark, rows):
    return with_clashing_columns(table(spark, rows, "item_id LONG, text STRING"))


@pytest.fixture(scope="module")
def leaks(spark, configured):
    items = [(item_id, " ".join(item_words)) for item_id, item_words in ITEMS.items()]
    benchmark = make_benchmark(
        spark,
        [
            *items,
            items[2],
            (99, items[1][1]),
            (None, items[3][1]),
            (50, None),
            (51, "x"),
        ],
    )
    with configured("spark.sql.autoBroadcastJoinThreshold", "-1"):
        return to_rows(
            find_leaks(
                make_documents(spark, [*TEXTS.items(), (None, TEXTS[1])]), benchmark
            )
        )


def test_detects_exact_edited_and_repeated_leaks_without_false_positives(leaks):
    assert sorted(leak[:2] for leak in leaks) == sorted(EXPECTED_LEAKS)


def test_reports_leak_score_and_character_offsets(leaks):
    for doc_id, item_id, score, start, end in leaks:
        if doc_id in (3, 4, 5):
            assert 0.5 <= score < 0.9
        else:
            assert score == 1
            assert TEXTS[doc_id][start:end].lower().replace(",", "") == " ".join(
                ITEMS[item_id]
            )


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_documents(spark, [(1, TEXTS[1]), (1, TEXTS[1]), (2, None)])
    assert sorted(
        to_rows(drop_contaminated(docs, make_benchmark(spark, [])))
    ) == to_rows(docs)
