"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Passages containing license keywords, anywhere in a file, are matched against license templates by
cosine similarity of sparse unigram and bigram TF-IDF vectors. IDF is computed across licenses, so
names and versions carry the most weight. Only those passages and the paths are shuffled, and the
implementation uses only DataFrame functions.

A null repository is treated as a separate repository. A null or empty path maps to the repository
root. A file with null or empty text has no notice but can still inherit a license. Rows with the
same repository and path are treated as one file: every row is returned with the best match among
them. Ties are broken alphabetically by license. Other columns are ignored.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    from_json,
    inline,
    lit,
    log,
    lower,
    md5,
    posexplode,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
)

from spokecast.functions.columns import aliased_exprs
from spokecast.llm.documents import sanitise_text
from spokecast.llm.license_templates import TEMPLATES
from spokecast.operators.lookup import Lookup
from spokecast.sources.workspace import materialize

# Lowercase stems that indicate license text.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "released under",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
)

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:-[\w-]*(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser|lib))?$"
# Paragraphs split on lines that are blank apart from comment markers; sentences split on newlines or periods.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;-]*\n"
_SENTENCE_BREAK_PATTERN = r"\n|\.\s+(?=\p{Lu})"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Configuration for license detection.

    Attributes:
        templates: Template texts for each license.
        cues: Lowercase keyword stems. Only passages containing at least one are compared.
        min_cosine: Minimum cosine similarity for a passage to match a template.
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    cues: Sequence[str] = LICENSE_KEYWORDS
    min_cosine: float = 0.6


def scan_licenses(
    files: DataFrame,
    keys: Sequence[str] = (),
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Detect the license for each row of ``repo``, ``path`` and ``text``.

    Returns the key columns, ``repo``, ``path``, ``license``, ``origin``, ``stated_in`` and ``cosine``.
    ``origin`` is "license_file" or "notice" if the file declares its own license, and "inherited"
    if it comes from a license file in the same directory or the nearest ancestor. ``stated_in`` is
    the declaring file and ``cosine`` its similarity score. The last four columns are null if no
    license is found.
    """
    path_parts = expr(
        r"filter(split(coalesce(string(path), ''), r'[/\\]'), part -> part NOT IN ('', '.'))"
    )
    keyed_files = files.select(
        struct(*keys, "repo", "path").alias("row"),
        struct(
            col("repo").cast("string").alias("repo"), path_parts.alias("parts")
        ).alias("file"),
        sanitise_text(),
    )
    declared = Lookup.measured(
        _detect_declared_licenses(
            _extract_license_passages(keyed_files, config.cues), config
        ),
        ["file"],
    )
    df = materialize(
        declared.onto(keyed_files.drop("text"), "left").withColumn(
            "directory", _parent_directory()
        )
    )
    inherited = Lookup.measured(
        _resolve_inherited_licenses(df, declared.table), ["directory"]
    )
    df = (
        inherited.weighed()
        .onto(df, "left")
        .withColumn("found", coalesce("own", "inherited"))
    )
    origin = when(
        col("own").isNotNull(),
        when(_is_license_file(), "license_file").otherwise("notice"),
    )
    origin = origin.when(col("inherited").isNotNull(), "inherited")
    return df.select(
        "row.*",
        "found.license",
        origin.alias("origin"),
        "found.stated_in",
        "found.cosine",
    )


def _is_license_file() -> Column:
    return try_element_at("file.parts", lit(-1)).rlike(_LICENSE_FILE_PATTERN)


def _ancestor_directory(path_col: str, depth_sql: str) -> Column:
    return expr(
        f"struct({path_col}.repo, slice({path_col}.parts, 1, greatest({depth_sql}, 0)) AS parts)"
    )


def _parent_directory() -> Column:
    return _ancestor_directory("file", "size(file.parts) - 1")


def _extract_license_passages(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return (``file``, ``text``) rows for sentences and paragraphs with a keyword, plus those paragraphs joined."""

    def contains_keyword(text: Column) -> Column:
        # Wrap the text in a single-element array so it is lowercased once rather than once per keyword.
        return exists(
            array(lower(text)),
            lambda lowered: reduce(or_, map(lowered.contains, keywords)),
        )

    segments = files.where(contains_keyword(col("text"))).select(
        "file",
        F.filter(split("text", _SENTENCE_BREAK_PATTERN), contains_keyword).alias(
            "sentences"
        ),
        F.filter(split("text", _PARAGRAPH_BREAK_PATTERN), contains_keyword).alias(
            "paragraphs"
        ),
    )
    passages_sql = "array_distinct(concat(sentences, paragraphs, array(array_join(paragraphs, ' '))))"
    return segments.selectExpr("file", f"explode({passages_sql}) AS text")


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram ``term`` in ``text``, normalizing "2.0" to "2"."""
    normalized_sql = (
        r"regexp_replace(replace(lower(text), 'licenc', 'licens'), r'(?<=\d)\.0\b', '')"
    )
    words = passages.selectExpr(
        *keys,
        rf"regexp_extract_all({normalized_sql}, r'\p{{L}}+|\d+(?:\.\d+)?', 0) AS words",
    )
    bigrams_sql = "zip_with(words, slice(words, 2, size(words)), (word, next_word) -> concat(word, ' ', next_word))"
    terms = words.selectExpr(
        *keys, f"explode(concat(words, array_compact({bigrams_sql}))) AS term"
    )
    return terms.groupBy(*keys, "term").agg(*aliased_exprs(tf="1 + ln(count(*))"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and ``postings`` (L2-normalized TF-IDF weights per template)."""
    templates_json = json.dumps(
        [
            {"license": name, "text": text}
            for name, texts in templates.items()
            for text in texts
        ]
    )
    parsed = from_json(
        lit(templates_json), "ARRAY<STRUCT<license: STRING, text: STRING>>"
    )
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(posexplode(parsed))
        .selectExpr("pos AS template", "col.*")
    )
    terms = _term_frequencies(templates_df, "template", "license")
    license_count = size(collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn("idf", log((len(templates) + 1) / license_count))
    l2_norm = sqrt(F.sum(expr("pow(tf * idf, 2)")).over(Window.partitionBy("template")))
    terms = terms.withColumn("length", l2_norm).withColumn(
        "weight", expr("tf * idf / length")
    )
    return terms.groupBy("term", "idf").agg(
        *aliased_exprs(
            postings="collect_list(struct(template, license, length, weight))"
        )
    )


def _detect_declared_licenses(
    passages: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return each ``file`` that declares a license, with its best match in ``own``.

    Passages are deduplicated and matched to their most similar template. Within a file, matches are
    ranked by cosine times template norm, so a full license notice outranks "All rights reserved".
    """
    passages = materialize(passages.withColumn("passage", unhex(md5("text"))))
    distinct_passages = passages.groupBy("passage").agg(
        *aliased_exprs(text="any_value(text)")
    )
    # Safe to broadcast: the index size depends only on the templates, not on the corpus.
    index = broadcast(
        materialize(_build_template_index(passages.sparkSession, config.templates))
    )
    terms = _term_frequencies(distinct_passages, "passage").join(
        index.drop("postings"), "term", "left"
    )
    terms = terms.withColumn(
        "value", col("tf") * coalesce("idf", lit(math.log(len(config.templates) + 1)))
    )
    vectors = terms.groupBy("passage").agg(
        *aliased_exprs(
            norm="sqrt(sum(value * value))",
            known_norm="sqrt(sum(value * value) FILTER (WHERE idf IS NOT NULL))",
            known="collect_list(struct(term, value)) FILTER (WHERE idf IS NOT NULL)",
        )
    )
    # Prune passages that cannot match: known_norm / norm is an upper bound on cosine similarity.
    candidates = vectors.where(col("known_norm") >= config.min_cosine * col("norm"))
    postings = (
        candidates.select("passage", "norm", inline("known"))
        .join(index, "term")
        .select("*", inline("postings"))
    )
    similarities = postings.groupBy("passage", "template", "license", "length")
    similarities = similarities.agg(
        *aliased_exprs(cosine="round(sum(value / norm * weight), 9)")
    )
    best_templates = similarities.where(col("cosine") >= config.min_cosine).groupBy(
        "passage"
    )
    best_templates = best_templates.agg(
        *aliased_exprs(best="min(struct(-cosine, license, -length, cosine, length))")
    )
    matches = Lookup.measured(best_templates, ["passage"]).onto(passages.drop("text"))
    fields_sql = "-round(best.cosine * best.length, 6) AS rank, best.license, array_join(file.parts, '/') AS stated_in"
    return matches.groupBy("file").agg(
        *aliased_exprs(own=f"min(struct({fields_sql}, best.cosine))")
    )


def _resolve_inherited_licenses(files: DataFrame, declared: DataFrame) -> DataFrame:
    """Return each ``directory`` with the match from the nearest license file at or above it, if any, in ``inherited``."""
    licensed_dirs = declared.where(_is_license_file()).groupBy(
        _parent_directory().alias("ancestor")
    )
    licensed_dirs = Lookup.measured(
        licensed_dirs.agg(*aliased_exprs(statement="min(own)")), ["ancestor"]
    )
    directories = files.groupBy("directory").agg(*aliased_exprs(load="count(*)"))
    ancestors = directories.selectExpr(
        "*", "explode(sequence(0, size(directory.parts))) AS depth"
    )
    candidates = licensed_dirs.onto(
        ancestors.withColumn("ancestor", _ancestor_directory("directory", "depth")),
        "left",
    )
    nearest_sql = "max_by(statement, depth) FILTER (WHERE statement IS NOT NULL)"
    return candidates.groupBy("directory", "load").agg(
        *aliased_exprs(inherited=nearest_sql)
    )
