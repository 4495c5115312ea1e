"""Tests for line filters on synthetic pages, and for text counts against Python and SQL references."""

import random
import re
from collections import Counter

from spokecast.llm.documents import WORD_PATTERN
from spokecast.llm.quality_rules import (
    CleaningConfig,
    clean_documents,
    evaluate_document_quality,
)
from spokecast.llm.queries import quality_verdicts
from spokecast.llm.queries_sql import TEXT_COUNTS_SQL
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_reference_sql,
    words,
)

ARTICLE = generate_text(120, "article")
BOILERPLATE_LINES = [
    "Home | News | Contact",
    "Sign in",
    "",
    "We use cookies.",
    "© 2031 Nobody",
    "BUY!! NOW!! $$$",
    "tags a b",
]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "A ", "\n", "é# ", "\r\n", "\x0b", " ", "<"]
    texts = [
        "".join(
            rng.choices(fragments, [9, 9, 3, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 50))
        )
        for _ in range(300)
    ]
    boundary_texts = [" ".join(words(5, 0) * 2 + words(count, 1)) for count in (39, 40)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *boundary_texts]),
        (0, texts[0]),
        (None, ARTICLE),
    ]
    quality_df = evaluate_document_quality(make_documents(spark, rows))
    actual_df = quality_df.select(
        "doc_id", *(f"counts.{name}" for name in COUNT_COLUMNS), "base_failed"
    )
    assert_same_rows(actual_df, [(doc_id, *counted(text)) for doc_id, text in rows])


def test_filters_lines_then_drops_documents_over_loss_threshold(spark):
    texts = {
        1: ARTICLE,
        2: "\n".join([*BOILERPLATE_LINES, "Hello.", ARTICLE, "Hello."]),
        3: "\n".join([*BOILERPLATE_LINES, generate_text(12, 3)]),
    }
    docs = make_documents(spark, [*texts.items(), (4, None)])
    results = {row.doc_id: row for row in evaluate_document_quality(docs).collect()}
    assert results[2].removed.asDict() == {
        "navigation": 2,
        "boilerplate": 2,
        "punctuation": 2,
        "repeated": 1,
    }
    assert (
        results[1].loss == 0 < results[2].loss < 0.3 < results[3].loss
        and not results[3].base_failed
    )
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(1, ARTICLE, "untouched"), (2, f"Hello.\n{ARTICLE}", "untouched")]
    assert_same_rows(cleaned_df.select("doc_id", "text", "kept"), expected)


def test_supports_custom_line_rules(spark):
    config = CleaningConfig(
        {"advert": lambda line: line.startswith("Ad:")}, min_words=1
    )
    quality_df = evaluate_document_quality(
        make_documents(spark, [(1, "Ad: x\nno stop needed here")]), config
    )
    assert to_rows(quality_df.select("clean_text", "removed.advert", "kept")) == [
        ("no stop needed here", 1, True)
    ]


def test_handles_invalid_utf8_and_empty_input(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'6120FFE2') AS text")
    assert to_rows(
        evaluate_document_quality(invalid_utf8_df).select("counts.n_words")
    ) == [(2,)]
    assert to_rows(clean_documents(make_documents(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(TEXT_COUNTS_SQL, sample_dir)
    assert_same_rows(
        quality_verdicts(spark, sample_dir).select(expected.schema.names), expected
    )
