"""From raw documents to token files: identify, deduplicate, decontaminate, mix and encode.

Run with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or pass the same arguments to ``spark-submit``.

Each stage consumes the full output of the previous stage. Every stage drops rows with a null ``doc_id``,
passes extra columns through unchanged, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spokecast.llm.decontamination import drop_contaminated
from spokecast.llm.documents import read_table
from spokecast.llm.jaccard import drop_near_duplicates
from spokecast.llm.language import fit_text_model, filter_by_language
from spokecast.llm.mixing import mix_sources, assign_cyclic_weights
from spokecast.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, encode_and_verify
from spokecast.session import build_session
from spokecast.sources.outputs import VersionedOutput
from spokecast.sources.workspace import resolve_output_dir


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the corpus's ``lang`` labels and keep documents in any of those languages.

    Texts without letters, including null and empty texts, are dropped. Individual documents do not need
    a label. If no document has one, there is no training data and the language filter is skipped.
    """
    model = fit_text_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.where("doc_id IS NOT NULL")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest ID in each cluster of near-duplicate documents.

    The threshold is 80% Jaccard similarity on five-word shingles. Texts without words never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target, returning one row per sampled copy of a document.

    A null source is treated as a separate source. Texts without words are dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files, then read back each row's location and checksum.

    A null or empty text is encoded as just the end-of-document token.
    """
    return encode_and_verify(docs, output_dir)


STAGES = [
    ("language_id", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each result is published as Parquet under its stage name in the output directory, and the final stage
    also publishes the token files. An interrupted run resumes after its last published stage, so use a
    separate output directory for each corpus.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = VersionedOutput(spark, output_dir, name)
        if not output.versions():
            with output.publish() as version:
                stage_kwargs = (
                    {"output_dir": version.path("files")} if stage is encode else {}
                )
                version.write("rows", stage(spark, docs, sf_dir, **stage_kwargs))
        docs = output.latest().read("rows")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the stages' results and the token files"
    )
    options = parser.parse_args()
    encoded_df = run(build_session(), options.data_dir, options.output_dir)
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
