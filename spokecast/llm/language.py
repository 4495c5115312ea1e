"""Language identification by Bayesian fusion of text content and source metadata.

A language's posterior is the product of four factors: the likelihoods of the text's byte trigrams,
the language declared in its markup and its URL's country-code TLD, and the host prior. The host prior
is the language distribution of the host's other texts, smoothed towards the other hosts in its
domain, which are in turn smoothed towards the whole corpus. The trigram likelihood dominates for long
texts; the other signals resolve short and mixed-language ones.

Texts that are null, contain no letters or match no known language are labelled undetermined. A null
or unknown declared language, TLD or host contributes no evidence. Ties are broken alphabetically.
Every row is classified, including duplicates, and other columns are ignored.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from spokecast.llm.documents import sanitise_text, exclude_documents
from spokecast.llm.words import (
    Lists,
    is_letter,
    iter_row_chunks,
    iter_text_chunks,
    utf8_bytes,
)
from spokecast.operators.lookup import Lookup
from spokecast.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs, keyed by the language that most of their sites use.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Matches a host's registrable domain, such as example.org or example.co.uk.
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

_TRIGRAM_HASH_BITS = 16
# Fraction of each language's probability mass that is spread uniformly over all trigrams.
_SMOOTHING_WEIGHT = 0.1
# Log likelihoods are stored as integer thousandths so that sums are order-independent. Each byte is in three trigrams.
_UNITS_PER_NAT = 1000
_TRIGRAM_OVERLAP = 3


@dataclass(frozen=True)
class FusionConfig:
    """Weights for the metadata signals and the confidence threshold.

    Attributes:
        declared_odds: Likelihood ratio of a declared language when the text is in that language versus another.
        suffix_odds: The equivalent likelihood ratio for a country-code TLD.
        smoothing: Pseudo-count, in texts, given to the domain in a host's prior and to the corpus in a domain's prior.
        min_confidence: Texts whose highest posterior is below this threshold are labelled undetermined.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 10.0
    min_confidence: float = 0.5


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios for each language and hashed trigram, relative to random bytes."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def fit_text_model(labelled_docs: DataFrame) -> TextModel:
    """Fit a trigram model for each ``lang`` on the full ``text`` of every row. Unlabelled rows are skipped."""
    rows = labelled_docs.select(
        _primary_language_subtag("lang").alias("lang"), sanitise_text()
    )
    rows = rows.where(~col("lang").isin("", UNDETERMINED))
    distinct_languages = (
        rows.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = tuple(row.lang for row in distinct_languages.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(len(languages) << _TRIGRAM_HASH_BITS, np.int64)
        for chunk in iter_row_chunks(batches):
            trigrams = _hash_trigrams(chunk["text"])
            language_idx = pc.index_in(
                chunk["lang"], pa.array(languages, chunk["lang"].type)
            ).to_numpy()
            np.add.at(
                partition_counts,
                trigrams.values
                + np.repeat(language_idx << _TRIGRAM_HASH_BITS, trigrams.sizes),
                1,
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_counts),
                "count": partition_counts[partition_counts > 0],
            }
        )

    totals = (
        rows.mapInArrow(count_trigrams, "cell LONG, count LONG")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _TRIGRAM_HASH_BITS), np.float32)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, 0] = 0
    ratios = (1 - _SMOOTHING_WEIGHT) * counts / np.maximum(
        counts.mean(axis=1, keepdims=True), 1e-9
    ) + _SMOOTHING_WEIGHT
    ratios[:, 0] = 1
    return TextModel(
        languages, np.rint(_UNITS_PER_NAT * np.log(ratios)).astype(np.int16)
    )


def extract_page_signals(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract visible ``text`` (excluding navigation), ``declared`` language and ``host`` from ``url`` and ``html``."""
    html = sanitise_text("html")
    boilerplate_pattern = (
        r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z))"
    )
    text = regexp_replace(
        regexp_replace(html, boilerplate_pattern, " "), r"<[^<>]*>|&#?\w{1,10};", " "
    )
    declared = regexp_extract(
        html, r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)""", 1
    )
    host = regexp_extract("url", r"^\s*(?:[\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return pages.select(
        *passthrough_cols,
        text.alias("text"),
        declared.alias("declared"),
        host.alias("host"),
    )


def extract_document_signals(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract language signals from plain documents, with a null ``declared`` language and ``source`` as the ``host``."""
    return docs.select(
        *passthrough_cols,
        "text",
        lit(None).cast("string").alias("declared"),
        col("source").alias("host"),
    )


def identify_languages(
    signals: DataFrame,
    key_cols: Sequence[str],
    model: TextModel,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Classify each row from ``text``, ``declared`` and ``host``, returning its keys, ``language`` and ``confidence``.

    ``text_language`` is the prediction from the text alone. Texts are read once and never shuffled.
    """
    classes = lit([*model.languages, UNDETERMINED])
    rows = signals.select(
        struct(*key_cols).alias("keys"),
        _primary_language_subtag("declared").alias("declared"),
        nullif(lower(col("host").cast("string")), lit("")).alias("host"),
        _text_log_likelihoods(signals, model).alias("by_text"),
    )
    rows = materialize(rows.withColumn("belief", _softmax(col("by_text"))))
    rows = _with_host_priors(rows, len(model.languages) + 1, config.smoothing)
    language_by_tld = create_map(
        *(
            lit(name)
            for lang, tlds in COUNTRY_TLDS_BY_LANGUAGE.items()
            for tld in tlds
            for name in (tld, lang)
        )
    )
    rows = rows.withColumn(
        "suggested",
        try_element_at(language_by_tld, regexp_extract("host", r"\.([a-z]+)\.?$", 1)),
    )

    def log_posterior(language: Column, index: Column) -> Column:
        declared_log_odds = when(
            language == col("declared"), math.log(config.declared_odds)
        ).otherwise(0.0)
        tld_log_odds = when(
            language == col("suggested"), math.log(config.suffix_odds)
        ).otherwise(0.0)
        return (
            col("by_text")[index]
            + declared_log_odds
            + tld_log_odds
            + log(col("prior")[index])
        )

    def argmax_language(probability_col: str) -> Column:
        return element_at(
            classes,
            array_position(probability_col, array_max(probability_col)).cast("int"),
        )

    rows = rows.withColumn("posterior", _softmax(transform(classes, log_posterior)))
    is_confident = array_max("posterior") >= config.min_confidence
    return rows.select(
        "keys.*",
        when(is_confident, argmax_language("posterior"))
        .otherwise(UNDETERMINED)
        .alias("language"),
        coalesce(F.round(array_max("posterior"), 6), lit(0.0)).alias("confidence"),
        coalesce(argmax_language("belief"), lit(UNDETERMINED)).alias("text_language"),
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Keep documents in one of ``languages`` (by default, any known to the model), preserving all columns.

    Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are all dropped if any is rejected.
    """
    predictions = materialize(
        identify_languages(
            extract_document_signals(docs, "doc_id"), ["doc_id"], model, config
        )
    )
    languages = model.languages if languages is None else languages
    return exclude_documents(docs, predictions.where(~col("language").isin(*languages)))


def _primary_language_subtag(column: str) -> Column:
    return lower(regexp_extract(col(column).cast("string"), r"^\s*([A-Za-z]+)", 1))


def _hash_trigrams(texts: pa.Array) -> Lists:
    """Hash the trigram centred on each byte, using bucket 0 for non-letters. All non-letters act as the same separator."""
    text_bytes = utf8_bytes(pc.utf8_lower(texts))
    letter_mask = is_letter(text_bytes.values)
    padded = np.pad(text_bytes.values * letter_mask, (1, 3))
    trigrams = np.ndarray(len(letter_mask), "<u4", padded, strides=(1,)) << 8
    buckets = (
        trigrams * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_HASH_BITS)
    ) * letter_mask
    return Lists(buckets.astype(np.intp), text_bytes.bounds)


def _text_log_likelihoods(signals: DataFrame, model: TextModel) -> Column:
    """Return the log likelihood of ``text`` per language, with undetermined last, or null if it has no letters."""
    log_ratios = signals.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_chunk(texts: pa.Array) -> pa.Array:
        trigrams = _hash_trigrams(texts)
        sums = [
            trigrams.totals(language_ratios.take(trigrams.values))
            for language_ratios in log_ratios.value
        ]
        scores = np.column_stack([*sums, np.zeros(len(texts))]) / (
            _UNITS_PER_NAT * _TRIGRAM_OVERLAP
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * scores.shape[1]
        return pa.ListArray.from_arrays(
            offsets,
            scores.ravel(),
            mask=pa.array(trigrams.totals(trigrams.values) == 0),
        )

    @arrow_udf("ARRAY<DOUBLE>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    return score_texts(sanitise_text())


def _with_host_priors(rows: DataFrame, num_classes: int, smoothing: float) -> DataFrame:
    """Add a leave-one-out ``prior`` from the ``belief`` of the host's other rows and the domain's other hosts."""

    def sum_elementwise(column: str) -> Column:
        return array(
            *(
                coalesce(F.sum(col(column)[index]), lit(0.0))
                for index in range(num_classes)
            )
        )

    def leave_one_out_prior(
        counts_col: str, held_out_col: str, base_prior: Column
    ) -> Column:
        other_counts = zip_with(
            counts_col,
            held_out_col,
            lambda count, held_out: greatest(count - held_out, lit(0.0)),
        )
        return _normalise(
            zip_with(
                other_counts,
                base_prior,
                lambda count, probability: count + smoothing * probability,
            )
        )

    hosts = materialize(
        rows.groupBy("host").agg(
            sum_elementwise("belief").alias("of_host"), F.count("*").alias("load")
        )
    )
    corpus_prior = np.array(hosts.agg(sum_elementwise("of_host")).first()[0]) + 1
    corpus_prior = lit((corpus_prior / corpus_prior.sum()).tolist())
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts = hosts.where("host IS NOT NULL").withColumn("domain", domain)
    domains = Lookup.measured(
        hosts.groupBy("domain").agg(sum_elementwise("of_host").alias("of_domain")),
        ["domain"],
    )
    domain_prior = leave_one_out_prior("of_domain", "of_host", corpus_prior).alias(
        "around"
    )
    hosts = Lookup.measured(
        domains.onto(hosts).select("host", "of_host", "load", domain_prior), ["host"]
    )
    prior = coalesce(
        leave_one_out_prior("of_host", "belief", col("around")), corpus_prior
    )
    return hosts.weighed().onto(rows, "left").withColumn("prior", prior)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return _evaluate_once(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return _evaluate_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return _evaluate_once(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    return _normalise(_evaluate_once(logits, shifted_exp))
