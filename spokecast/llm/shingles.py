"""Find the shingles shared between documents across an entire corpus.

Shingles that occur in exactly the same documents are merged into one weighted bundle, so a long passage
shared by two documents yields a single row per document. Texts are scanned twice and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from spokecast.llm.documents import sanitise_text
from spokecast.llm.words import (
    Lists,
    Words,
    sizes_to_offsets,
    mix64,
    iter_row_chunks,
    concat_ranges,
)
from spokecast.sources.workspace import materialize_with_metrics

# Target number of shingles per bucket, regardless of corpus size.
_SHINGLES_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 4
# Hot shingles are salted across all buckets to avoid skew. Candidates are shingles that occur at least
# this many times in a single chunk of texts, and the number of hot shingles is capped.
_HOT_SHINGLE_THRESHOLD = 4
_MAX_HOT_SHINGLES = 1_000_000
_SORT_LAST_RANK = 1 << 48
_DOC_ID_HASH_SEED = 0x5851F42D4C957F2D


def find_shared_shingles(
    docs: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle set size and shared bundles of each document. Document ids must be unique.

    The first DataFrame has each ``doc_id`` and the ``size`` of its shingle set. The second has one row
    per ``doc_id`` and shared ``bundle``, with its ``weight`` (shingle count) and ``holders``, a rank
    that increases with the bundle's document frequency.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), sanitise_text())
    counts, metrics = materialize_with_metrics(
        _count_sizes_and_repeats(texts, shingle_size),
        shingles="coalesce(sum(if(is_document, count, 0)), 0)",
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _BUCKETS_PER_TASK * n_partitions, metrics["shingles"] // _SHINGLES_PER_BUCKET
    )
    shingle_counts = (
        counts.where("NOT is_document")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    hot_shingles = shingle_counts.where(
        col("count") >= metrics["shingles"] / n_buckets / 4
    )
    hot_shingles = (
        hot_shingles.orderBy(desc("count"), "key").limit(_MAX_HOT_SHINGLES).toArrow()
    )
    hot_shingles = spark.sparkContext.broadcast(
        pd.Series(hot_shingles["count"].to_numpy(), hot_shingles["key"].to_numpy())
    )

    def bundle_bucket(postings: pa.Table) -> pa.Table:
        return _bundle_shared_shingles(postings, hot_shingles.value)

    bucketed = _build_postings(texts, shingle_size, n_buckets, hot_shingles).groupBy(
        "bucket"
    )
    bucketed = bucketed.applyInArrow(
        bundle_bucket, "doc_id LONG, bundle LONG, holders LONG, weight LONG"
    )
    bundles = (
        bucketed.repartition("doc_id")
        .groupBy("doc_id", "bundle", "holders")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        counts.where("is_document").selectExpr("key AS doc_id", "count AS size"),
        bundles,
    )


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    word_hashes = Words.between_blanks(pc.ascii_lower(texts)).hashes()
    return word_hashes.padded(shingle_size).ngrams(shingle_size).distinct()


def _count_sizes_and_repeats(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count distinct shingles per document and hot shingle candidate occurrences per chunk in a single pass."""

    def make_batch(
        is_document: bool, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "is_document": np.full(len(keys), is_document),
                "key": keys,
                "count": counts,
            }
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], shingle_size)
            yield make_batch(True, chunk["doc_id"].to_numpy(), shingle_sets.sizes)
            shingles, counts = np.unique(shingle_sets.values, return_counts=True)
            yield make_batch(
                False,
                shingles[counts >= _HOT_SHINGLE_THRESHOLD],
                counts[counts >= _HOT_SHINGLE_THRESHOLD],
            )

    return texts.mapInArrow(count_shingles, "is_document BOOLEAN, key LONG, count LONG")


def _build_postings(
    texts: DataFrame, shingle_size: int, n_buckets: int, hot_shingles: Broadcast
) -> DataFrame:
    """Build (shingle, doc_id) postings, packed into one row per chunk of texts and ``bucket``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            shingle_sets = _build_shingle_sets(chunk["text"], shingle_size)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), shingle_sets.sizes)
            is_hot = hot_shingles.value.index.get_indexer(shingle_sets.values) >= 0
            bucket = (mix64(shingle_sets.values + is_hot * doc_ids) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            bucket_ids, sizes = _runs(bucket[order])
            packed_shingles, packed_ids = (
                Lists(values[order], sizes_to_offsets(sizes)).to_binary()
                for values in (shingle_sets.values, doc_ids)
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids.astype(np.int64),
                    "shingles": packed_shingles,
                    "doc_ids": packed_ids,
                }
            )

    return texts.mapInArrow(
        assign_buckets, "bucket LONG, shingles BINARY, doc_ids BINARY"
    )


def _bundle_shared_shingles(postings: pa.Table, hot_shingles: pd.Series) -> pa.Table:
    """Bundle a bucket's shared shingles by the hash of their posting lists. Each hot shingle gets its own bundle."""
    shingles, doc_ids = (
        _unpack_int64(postings[name]) for name in ("shingles", "doc_ids")
    )
    order = np.argsort(shingles)
    shingles, doc_counts = _runs(shingles[order])
    posting_lists = Lists(doc_ids[order], sizes_to_offsets(doc_counts))
    hot_counts = hot_shingles.reindex(shingles, fill_value=0).to_numpy()
    bundle_keys = np.where(
        hot_counts > 0,
        shingles,
        posting_lists.totals(mix64(posting_lists.values ^ _DOC_ID_HASH_SEED))
        + doc_counts,
    )
    ranks = np.where(hot_counts > 0, _SORT_LAST_RANK + hot_counts, doc_counts)
    shared_indices = np.flatnonzero(ranks > 1)
    bundles, first_indices, weights = np.unique(
        bundle_keys[shared_indices], return_index=True, return_counts=True
    )
    first_indices = shared_indices[first_indices]
    columns = {"bundle": bundles, "holders": ranks[first_indices], "weight": weights}
    exploded = {
        name: np.repeat(values, doc_counts[first_indices])
        for name, values in columns.items()
    }
    return pa.table(
        {
            "doc_id": posting_lists.values[
                concat_ranges(
                    posting_lists.bounds[first_indices], doc_counts[first_indices]
                )
            ]
        }
        | exploded
    )


def _unpack_int64(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a sorted array, returning its distinct values and their counts."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
