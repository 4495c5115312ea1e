"""Detect benchmark contamination in training text, including edited or paraphrased copies.

Rare word n-grams from the benchmark items are used as seeds. Passages around seed matches are joined
to the items containing those seeds, and each pair is scored with Smith-Waterman alignment. Matching
ignores case, punctuation and whitespace. The corpus is scanned twice, and only the passages around
seeds are shuffled.

Null and empty texts never match. Items with fewer words than a seed are skipped, and items with the
same words are deduplicated, keeping the smallest ``item_id``. Rows with a null ``doc_id`` are dropped.
Rows that share a ``doc_id`` are all searched, then kept or dropped together. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    percent_rank,
    xxhash64,
)

from spokecast.functions.columns import aliased_exprs
from spokecast.llm.alignment import MATCH, align
from spokecast.llm.documents import sanitise_text, exclude_documents
from spokecast.llm.words import (
    Lists,
    Words,
    is_code_point_start,
    sizes_to_offsets,
    iter_row_chunks,
    concat_ranges,
)
from spokecast.operators.lookup import Lookup
from spokecast.sources.workspace import materialize, materialize_with_metrics

# Search window for edited copies on each side of a seed, as a multiple of the item's length.
_CONTEXT_WINDOW_FACTOR = 2
# The Bloom filter applied before the joins has at most 2**22 8-byte cells. Each hash shift selects one bit in a cell.
_BLOOM_FILTER_BITS = 22
_BLOOM_HASH_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for seed selection and leak detection.

    Rarity is estimated from the corpus frequencies of an n-gram's words rather than of the n-gram
    itself, so a frequently leaked item does not lose its seeds.

    Attributes:
        seed_words: Number of words in a seed n-gram.
        rare_bits: An n-gram is rare if its words would co-occur by chance at most once in ``2**rare_bits``
            positions and it appears in at most ``seed_items`` items. The rarer half of an item's n-grams
            are always used as seeds.
        min_score: Minimum alignment score for a leak, as a fraction of the score of an exact copy.
        min_words: A leak must also score as much as this many exact word matches, unless it is the whole item.
        sure_words: An alignment scoring as much as this many exact word matches is a leak at any item length.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    seed_items: int = 8
    min_score: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def needed_points(self, item_size: Column) -> Column:
        """Return the minimum alignment score that counts as a leak for an item of ``item_size`` words."""
        required_words = greatest(
            lit(self.min_words), least(item_size * self.min_score, lit(self.sure_words))
        )
        return MATCH * least(item_size, required_words)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per passage of a ``doc_id`` that matches a benchmark ``item_id``.

    ``score`` is 1 for an exact copy of the whole item, and ``text[start_char:end_char]`` is the matched span.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitise_text()
    )
    items, metrics = materialize_with_metrics(
        _prepare_benchmark_items(benchmark, config.seed_words),
        longest="max(size(item_words))",
        words="sum(size(item_words))",
    )
    total_words = metrics["words"] or 0
    context_words = _CONTEXT_WINDOW_FACTOR * (metrics["longest"] or 0)
    vocab_filter = _Filter.of(items.select(explode("item_words")), total_words)
    seeds = Lookup.measured(
        _select_rare_seeds(items, _compute_word_surprisal(texts, vocab_filter), config),
        ["seed"],
    )
    passages = _extract_candidate_passages(
        texts,
        _Filter.of(seeds.table.select("seed"), total_words),
        config.seed_words,
        context_words,
    )
    passages = materialize(
        passages.withColumn("passage", monotonically_increasing_id())
    )

    hits = seeds.onto(
        passages.selectExpr(
            "passage", "inline(arrays_zip(seeds, places)) AS (seed, place)"
        )
    )
    pairs = hits.groupBy("passage", "item").agg(
        *aliased_exprs(first="min(place)", last="max(place)")
    )
    pairs = (
        Lookup.stored(items.drop("ngrams"), ["item"])
        .onto(materialize(pairs))
        .join(passages, "passage")
    )
    pairs = pairs.withColumn(
        "first",
        expr(f"greatest(first - {_CONTEXT_WINDOW_FACTOR} * size(item_words), 0)"),
    )
    slice_template = f"slice({{0}}, first + 1, last - first + {_CONTEXT_WINDOW_FACTOR} * size(item_words)) AS {{0}}"
    pairs = pairs.selectExpr(
        "doc_id",
        "item_id",
        "item_words",
        *map(slice_template.format, ("words", "starts", "ends")),
    )
    leaks = _align_pairs(pairs).where(
        col("points") >= config.needed_points(col("item_size"))
    )
    return leaks.selectExpr(
        "doc_id",
        "item_id",
        f"points / ({MATCH} * item_size) AS score",
        "start_char",
        "end_char",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark leak, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


@dataclass(frozen=True)
class _Filter:
    """A bounded-size Bloom filter. It has no false negatives, and later joins discard its false positives."""

    cells: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame, capacity: int) -> "_Filter":
        cells = np.zeros(
            1 << min(capacity.bit_length() + 2, _BLOOM_FILTER_BITS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(value, {shift}) & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
        by_cell = hashes.toDF("value").groupBy(
            expr(f"value & {len(cells) - 1} AS cell")
        )
        cell_masks = by_cell.agg(expr(f"bit_or({mask_sql}) AS marks")).toArrow()
        cells[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(cells))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        cells = self.cells.value.take(hashes & (len(self.cells.value) - 1))
        candidates = np.flatnonzero(cells)
        for shift in _BLOOM_HASH_SHIFTS:
            candidates = candidates[
                cells[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            word_hashes = Words.folded(chunk["text"]).hashes()
            columns = [
                chunk["item_id"],
                word_hashes.to_arrow(),
                word_hashes.ngrams(seed_words).to_arrow(),
            ]
            yield pa.record_batch(columns, ["item_id", "item_words", "ngrams"])

    texts = benchmark.select(col("item_id").cast("long"), sanitise_text())
    items = texts.mapInArrow(
        tokenise, "item_id LONG, item_words ARRAY<LONG>, ngrams ARRAY<LONG>"
    )
    items = (
        items.where("size(ngrams) > 0")
        .groupBy("item_words", "ngrams")
        .agg(*aliased_exprs(item_id="min(item_id)"))
    )
    return items.withColumn("item", xxhash64("item_words"))


def _compute_word_surprisal(texts: DataFrame, vocab_filter: _Filter) -> Lookup:
    """Compute the surprisal in ``bits`` of each benchmark ``word`` from its frequency in the whole corpus."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            word_hashes = Words.folded(chunk["text"]).hashes().values
            unique_hashes, counts = np.unique(word_hashes, return_counts=True)
            vocab_idx = vocab_filter.passing(unique_hashes)
            # Count all out-of-vocabulary words together under hash 0.
            oov_count = len(word_hashes) - counts[vocab_idx].sum()
            yield pa.record_batch(
                {
                    "word": np.append(unique_hashes[vocab_idx], 0),
                    "count": np.append(counts[vocab_idx], oov_count),
                }
            )

    counts = texts.select("text").mapInArrow(count_words, "word LONG, count LONG")
    counts, metrics = materialize_with_metrics(
        counts.groupBy("word").agg(*aliased_exprs(count="sum(count)")),
        words="coalesce(sum(count), 0)",
        rows="count(*)",
    )
    surprisal = counts.select(
        "word", log2((metrics["words"] + 1) / (col("count") + 1)).alias("bits")
    )
    return Lookup.counted(surprisal, ["word"], metrics["rows"])


def _select_rare_seeds(
    items: DataFrame, word_surprisal: Lookup, config: DecontaminationConfig
) -> DataFrame:
    """Return one row per ``seed`` and ``item``. N-grams with a word absent from the corpus cannot match and are skipped."""
    tokens = items.selectExpr(
        "item", "posexplode(arrays_zip(item_words, ngrams)) AS (place, here)"
    )
    tokens = tokens.selectExpr(
        "item", "place", "here.item_words AS word", "here.ngrams AS seed"
    )
    ngram_window = (
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(0, config.seed_words - 1)
    )
    ngrams = word_surprisal.onto(tokens, "left").select(
        "item",
        "seed",
        F.sum("bits").over(ngram_window).alias("bits"),
        count("bits").over(ngram_window).alias("known_words"),
    )
    ngrams = materialize(
        ngrams.where(col("known_words") == config.seed_words).dropDuplicates(
            ["item", "seed"]
        )
    )
    item_counts = Lookup.measured(
        ngrams.groupBy("seed").agg(*aliased_exprs(items="count(*)")), ["seed"]
    )
    rank = percent_rank().over(
        Window.partitionBy("item").orderBy("items", desc("bits"))
    )
    ranked = item_counts.weighed("items").onto(ngrams).withColumn("rank", rank)
    is_rare = f"bits >= {config.rare_bits} AND items <= {config.seed_items}"
    return ranked.where(f"({is_rare}) OR rank <= 0.5").select("seed", "item")


def _extract_candidate_passages(
    texts: DataFrame, seed_filter: _Filter, seed_words: int, context_words: int
) -> DataFrame:
    """Extract the passages around seed matches, with their word hashes, per-word character offsets and seeds."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches):
            words = Words.folded(chunk["text"])
            hashes = words.hashes()
            ngrams = hashes.ngrams(seed_words)
            hit_idx = seed_filter.passing(ngrams.values)
            if not len(hit_idx):
                continue
            doc_idx = np.searchsorted(ngrams.bounds, hit_idx, "right") - 1
            positions = hit_idx - ngrams.bounds[doc_idx] + hashes.bounds[doc_idx]
            split_points = (
                np.flatnonzero(
                    (np.diff(doc_idx) > 0) | (np.diff(positions) > 2 * context_words)
                )
                + 1
            )
            hits = Lists(positions, np.concatenate(([0], split_points, [len(hit_idx)])))
            doc_idx = doc_idx[hits.bounds[:-1]]
            passage_starts = np.maximum(
                positions[hits.bounds[:-1]] - context_words, hashes.bounds[doc_idx]
            )
            sizes = (
                np.minimum(
                    positions[hits.bounds[1:] - 1] + context_words,
                    hashes.bounds[doc_idx + 1],
                )
                - passage_starts
            )
            word_idx = concat_ranges(passage_starts, sizes)
            doc_offsets = np.repeat(words.text.bounds[doc_idx], sizes)
            starts, ends = _byte_to_char_offsets(
                words.text.values,
                doc_offsets,
                words.starts[word_idx],
                words.ends[word_idx],
            )
            word_columns = {
                "words": hashes.values[word_idx],
                "starts": starts,
                "ends": ends,
            }
            hit_columns = {
                "seeds": ngrams.values[hit_idx],
                "places": (positions - passage_starts[hits.owners]).astype(np.int32),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(doc_idx)}
                | {
                    name: Lists(values, sizes_to_offsets(sizes)).to_arrow()
                    for name, values in word_columns.items()
                }
                | {
                    name: Lists(values, hits.bounds).to_arrow()
                    for name, values in hit_columns.items()
                }
            )

    array_fields = ", ".join(
        f"{name} ARRAY<LONG>" for name in ("words", "starts", "ends", "seeds")
    )
    return texts.mapInArrow(
        extract_passages, f"doc_id LONG, {array_fields}, places ARRAY<INT>"
    )


def _byte_to_char_offsets(
    data: np.ndarray, doc_offsets: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert UTF-8 byte offsets to character offsets relative to the start of each document."""
    continuation_idx = np.flatnonzero(~is_code_point_start(data))
    doc_offsets = doc_offsets - np.searchsorted(continuation_idx, doc_offsets)
    return [
        offsets - np.searchsorted(continuation_idx, offsets) - doc_offsets
        for offsets in byte_offsets
    ]


def _align_pairs(pairs: DataFrame) -> DataFrame:
    column_names = [
        "doc_id",
        "item_id",
        "item_size",
        "points",
        "start_char",
        "end_char",
    ]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row in zip(
                *(batch[name] for name in ("item_words", "words", "starts", "ends"))
            ):
                item_words, words, starts, ends = (
                    field.values.to_numpy() for field in row
                )
                alignment = align(item_words, words)
                results.append(
                    (
                        len(item_words),
                        alignment.points,
                        starts[alignment.start],
                        ends[alignment.end - 1],
                    )
                )
            columns = np.array(results, np.int64).reshape(-1, 4).T.copy()
            yield pa.record_batch(
                [batch["doc_id"], batch["item_id"], *columns], column_names
            )

    return pairs.mapInArrow(
        align_batches, ", ".join(f"{name} LONG" for name in column_names)
    )
