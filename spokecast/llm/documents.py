"""Shared helpers for document tables: text sanitisation, deduplication by id, sampling and filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spokecast.operators.lookup import Lookup

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit cells in the Bloom filter of rejected ids. Each hash shift selects one bit in a cell.
_MOST_CELLS = 1 << 20
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(id_hash, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitise_text(column: str = "text") -> Column:
    """Return the column aliased as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in (0, 1) derived only from ``doc_id`` and the seed, so it is stable across retries."""
    return (
        shiftrightunsigned(xxhash64(col("doc_id").cast("long"), lit(seed)), 12) + 0.5
    ) / 2.0**52


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    The duplicate check reads only the ids; texts are shuffled only if duplicates exist.
    """
    docs = docs.where("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    packed = docs.select("doc_id", struct("*").alias("row"))
    return (
        packed.groupBy("doc_id")
        .agg(expr("max_by(row, struct(row.text, to_json(row))) AS row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``rejected``, preserving all columns.

    If there are too many rejected ids to broadcast, a bounded-size Bloom filter first identifies the
    rows that are definitely not rejected. Only the remaining rows are shuffled for the exact anti join.
    """
    packed = docs.where("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    rejected_ids = Lookup.measured(rejected.select("doc_id").distinct(), ["doc_id"])
    if rejected_ids.fits_broadcast:
        return rejected_ids.onto(packed, "left_anti").select("row.*")

    def with_bloom_cell(rows: DataFrame) -> DataFrame:
        hashed = rows.selectExpr("*", "xxhash64(bigint(doc_id)) AS id_hash")
        return hashed.withColumn(
            "cell", pmod("id_hash", lit(min(rejected_ids.size // 64 + 1, _MOST_CELLS)))
        )

    bloom_filter = (
        with_bloom_cell(rejected_ids.table)
        .groupBy("cell")
        .agg(expr(f"bit_or({_BLOOM_MASK_SQL}) AS marks"))
    )
    probed = with_bloom_cell(packed).join(broadcast(bloom_filter), "cell", "left")
    maybe_rejected = expr(f"({_BLOOM_MASK_SQL}) & ~coalesce(marks, 0) = 0")
    false_positives = rejected_ids.onto(
        probed.where(maybe_rejected).select(packed.columns), "left_anti"
    )
    return (
        probed.where(~maybe_rejected)
        .select("row")
        .union(false_positives.select("row"))
        .select("row.*")
    )


def bounded_sample(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, independent of partitioning. Expects narrow rows with a unique ``doc_id``."""
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(deterministic_uniform(seed) < fraction)
        .orderBy(deterministic_uniform(seed), "doc_id")
        .limit(max_rows)
    )
