"""Jobs that run the LLM data operators on the tables in a data directory, using production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from spokecast.functions.columns import aliased_exprs
from spokecast.llm.decontamination import find_leaks
from spokecast.llm.documents import read_table
from spokecast.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from spokecast.llm.language import (
    UNDETERMINED,
    extract_document_signals,
    fit_text_model,
    identify_languages,
    extract_page_signals,
)
from spokecast.llm.mixing import MixConfig, plan_mix, assign_cyclic_weights
from spokecast.llm.quality_classifier import fit_rules
from spokecast.llm.quality_rules import evaluate_document_quality
from spokecast.llm.token_files import (
    EncodingConfig,
    read_token_files,
    write_token_files,
)
from spokecast.llm.toxicity import fit_toxicity
from spokecast.sources.workspace import resolve_output_dir

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = MixConfig(budget_share=1.5, max_epochs=2)
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item and span."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).groupBy("doc_id")
    leaks = leaks.agg(
        *aliased_exprs(
            n_leaks="count(*)",
            best="min(struct(-score, item_id, start_char, end_char, score))",
        )
    )
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "n_leaks IS NOT NULL AS contaminated",
        "coalesce(n_leaks, 0) AS n_leaks",
        "coalesce(best.score, 0) AS score",
        "best.item_id",
        "best.start_char",
        "best.end_char",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a budget of 150% of the corpus and cyclic source weights 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 25% from training for evaluation.

    Negative labels are used only to estimate the class prior; the classifier treats those documents as unlabelled.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    prior = labels.agg(expr("coalesce(avg(int(toxic = 1)), 0)")).first()[0]
    model = fit_toxicity(docs.where(~is_held_out), labels.where("toxic = 1"), prior)
    return _to_predictions(
        docs.select("doc_id", model.score().alias("score")), is_held_out
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, read the files back, and return each document's offset and checksum."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def encode_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``<output_dir>/tokens`` and read back each document's offset, token count and checksum."""
    tokens_dir = f"{resolve_output_dir(docs.sparkSession, output_dir)}/tokens"
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(
        docs, tokens_dir, EncodingConfig(tokenizer_file, EOS_TOKEN_ID, by_word=True)
    )
    encoded_docs = read_token_files(docs.sparkSession, tokens_dir)
    return encoded_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level cleaning and report each document's removal metrics and whether it passes the filter."""
    results = evaluate_document_quality(read_table(spark, data_dir, "documents"))
    count_exprs = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    removed_exprs = (
        f"removed.{name} AS {name}_lines"
        for name in results.schema["removed"].dataType.names
    )
    clean_chars_sql = "length(clean_text) AS clean_chars"
    return results.selectExpr(
        "doc_id",
        *count_exprs,
        "base_failed",
        "kept",
        *removed_exprs,
        "loss",
        clean_chars_sql,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out 20% from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return _to_predictions(fit_rules(docs, labels).score(docs), is_held_out)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 85% Jaccard similarity of four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page, using a text model trained on the documents."""
    docs = read_table(spark, data_dir, "documents")
    null_id = lit(None).cast("long")
    doc_signals = extract_document_signals(docs, "doc_id").withColumn(
        "page_id", null_id
    )
    page_signals = extract_page_signals(
        read_table(spark, data_dir, "pages"), "page_id"
    ).withColumn("doc_id", null_id)
    predictions = identify_languages(
        doc_signals.unionByName(page_signals),
        ["doc_id", "page_id"],
        fit_text_model(docs),
    )
    return predictions.withColumn("kept", col("language") != UNDETERMINED)


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _to_predictions(scores: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
