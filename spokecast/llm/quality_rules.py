"""Line-level quality filtering: remove non-prose lines, then reject documents with too much text removed.

This strips navigation from good articles and drops pages that are mostly navigation. Rows are
evaluated independently, so null ids and duplicate rows get no special handling, and other columns
are ignored. Null, empty or blank text has no words and is rejected. Blank lines are removed but do
not count toward ``loss``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from spokecast.llm.documents import WORD_PATTERN, sanitise_text
from spokecast.llm.text_statistics import text_counts

LineRule = Callable[[Column], Column]

# Sentence-ending punctuation, and separators used in menus and breadcrumbs.
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_MENU_SEPARATORS = "|»›•·>"
# Common navigation link labels, matched only as a whole line.
_LINK_LABELS = (
    "home|menu|search|next|previous|back|back to top|skip to (?:main )?content|read more|share|print"
    "|log ?in|log ?out|sign (?:in|up|out)|register|contact(?: us)?|about(?: us)?"
)
# Phrases from legal footers, consent banners and placeholders. Long lines are exempt, as they likely just mention them.
_BOILERPLATE_PHRASES = (
    "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    "|privacy policy|cookie policy|uses? cookies|terms of (?:use|service)|enable javascript"
    r"|subscribe to our newsletter|lorem ipsum|^\s*(?:©|copyright (?:©|\(c\)|\d{4}))"
)
_MAX_BOILERPLATE_CHARS = 200
_MAX_MENU_ENTRY_CHARS = 30
_MAX_SYMBOL_RATIO = 0.15


def fails_navigation(line: Column) -> Column:
    """Flag lines that consist of short, delimited menu entries or a single link label."""
    separator_count = regexp_count(line, lit(f"[{_MENU_SEPARATORS}]"))
    is_menu = separator_count >= greatest(
        lit(2), length(line) / _MAX_MENU_ENTRY_CHARS - 1
    )
    return is_menu | line.rlike(rf"(?i)^\W{{0,4}}(?:{_LINK_LABELS})\W{{0,4}}$")


def fails_boilerplate(line: Column) -> Column:
    """Flag short lines that contain a boilerplate phrase."""
    return (length(line) <= _MAX_BOILERPLATE_CHARS) & lower(line).rlike(
        _BOILERPLATE_PHRASES
    )


def fails_punctuation(line: Column) -> Column:
    """Flag lines with no sentence-ending or continuation punctuation, or too many symbols and exclamation marks."""
    is_prose = line.rlike(f"[{_SENTENCE_TERMINATORS}]") | line.rlike(r"[,;:]\s*$")
    symbol_count = regexp_count(line, lit("[#*$%&|<>=~^!]"))
    return ~is_prose | (
        symbol_count > greatest(lit(1), _MAX_SYMBOL_RATIO * length(line))
    )


LINE_RULES = {
    "navigation": fails_navigation,
    "boilerplate": fails_boilerplate,
    "punctuation": fails_punctuation,
}


@dataclass(frozen=True)
class CleaningConfig:
    """Line-level rules and document-level thresholds for cleaning.

    Attributes:
        line_rules: Predicates keyed by rule name. A line that fails several is attributed to the first.
        max_loss: Maximum fraction of a document's characters that may be removed, including
            duplicate lines.
        min_words: Minimum word count. Shorter documents are rejected regardless of the line rules.
        max_repeat_percent: Maximum percentage of words in repeated passages, also regardless of the line rules.
    """

    line_rules: Mapping[str, LineRule] = field(default_factory=LINE_RULES.copy)
    max_loss: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20


def evaluate_document_quality(
    docs: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return each ``doc_id`` with the ``counts`` of its original text, its ``clean_text`` and the filter results.

    ``removed`` holds the number of lines removed per rule, with duplicates under ``repeated``, and
    ``loss`` is the fraction of characters removed. ``base_failed`` is true if the text is too short
    or too repetitive. ``kept`` is true if it is neither and ``loss`` is at most ``max_loss``.
    """
    return _apply_quality_rules(docs, col("doc_id"), config).withColumnRenamed(
        "carried", "doc_id"
    )


def clean_documents(
    docs: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return the documents that pass the quality filter, with ``text`` cleaned and other columns unchanged."""
    cleaned = col("carried").withField("text", col("clean_text"))
    # Use inline instead of a filter: predicate pushdown through the projections would re-evaluate every rule.
    return _apply_quality_rules(docs, struct("*"), config).select(
        inline(when(col("kept"), array(cleaned)))
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, config: CleaningConfig
) -> DataFrame:
    def tag_failed_rule(line: Column) -> Column:
        failures = (when(rule(line), name) for name, rule in config.line_rules.items())
        return struct(line.alias("text"), coalesce(*failures, lit("")).alias("fault"))

    def filter_lines(failed_rule: str) -> Column:
        return F.filter("lines", lambda line: line["fault"] == failed_rule)["text"]

    lines = transform(
        F.filter(split(sanitise_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)),
        tag_failed_rule,
    )
    df = docs.select(
        passthrough_col.alias("carried"),
        text_counts().alias("counts"),
        lines.alias("lines"),
    )
    df = df.withColumn("remaining", array_distinct(filter_lines("")))
    removed_counts = {name: size(filter_lines(name)) for name in config.line_rules}
    removed_counts["repeated"] = size(filter_lines("")) - size("remaining")
    chars_before, chars_after = (
        length(array_join(lines, "")) for lines in ("lines.text", "remaining")
    )
    word_count = col("counts.n_words")
    is_repetitive = (
        100 * col("counts.n_repeat_words") > config.max_repeat_percent * word_count
    )
    df = df.select(
        "carried",
        "counts",
        array_join("remaining", "\n").alias("clean_text"),
        struct(*(count.alias(name) for name, count in removed_counts.items())).alias(
            "removed"
        ),
        coalesce(1 - try_divide(chars_after, chars_before), lit(0.0)).alias("loss"),
        ((word_count < config.min_words) | is_repetitive).alias("base_failed"),
    )
    return df.withColumn("kept", ~col("base_failed") & (col("loss") <= config.max_loss))
