"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"
# Names that the operators use for their internal columns.
CLASHING_COLUMNS = (
    "row",
    "size",
    "key",
    "count",
    "score",
    "group",
    "label",
    "kept",
    "lines",
    "epochs",
    "_salt",
    "a.b",
)
SYLLABLES = {
    "de": "sch ein ung keit ber pf ü ach zu lich".split(),
    "en": "th ing er wh ou ly ea nd tion sh".split(),
    "fr": "eau é oi que ment è aux ier ç elle".split(),
}


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from rows, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("untouched").alias(name) for name in CLASHING_COLUMNS))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create documents from (doc_id, text, lang, source) rows, adding extra columns to test name collisions."""
    return with_clashing_columns(table(spark, rows, DOCUMENT_SCHEMA))


def words(num_words: int, seed, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed, language: str = "en") -> str:
    """Generate synthetic text with eight words per sentence and three sentences per line."""
    tokens = words(num_words, seed, language)
    sentences = [
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


# Inputs that every operator must handle. The long text and the single long word both exceed the chunk size.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  É́ ß İ 😀 日本語 \x00",
    generate_text(260_000, "long"),
    "q" * 70_000,
]


def run_reference_sql(query: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{Path(data_dir, 'documents.parquet')}'"
        )
        return pa.table(connection.sql(query))


def compute_auc(scores, labels) -> float:
    positive_scores, negative_scores = (
        [score for score, label in zip(scores, labels) if label == target_label]
        for target_label in (1, 0)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return concordant_pairs / len(positive_scores) / len(negative_scores)
