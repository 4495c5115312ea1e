"""Tests for the grouped prefix-filter similarity join against a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import pytest

from spokecast.llm import jaccard
from spokecast.llm.documents import WORD_PATTERN
from spokecast.llm.jaccard import (
    SimilarityConfig,
    cluster_near_duplicates,
    find_similar_pairs,
)
from spokecast.llm.queries import near_duplicates
from spokecast.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS_SQL
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, run_reference_sql, words


def shingle_set(text: str | None, n: int) -> frozenset:
    tokens = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return frozenset(
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    )


def all_links(shingles_by_id: dict, threshold_percent: int) -> list[tuple]:
    pairs = []
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        sorted(shingles_by_id.items()), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            union_size := len(shingles_a) + len(shingles_b) - overlap
        ):
            pairs.append((id_b, id_a, overlap / union_size))
    return pairs


def cluster_by_brute_force(texts: dict, config: SimilarityConfig) -> list[tuple]:
    shingles_by_id = {
        doc_id: shingle_set(text, config.shingle_words)
        for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for id_a, id_b, _ in all_links(shingles_by_id, config.percent):
        low, high = sorted((roots[id_a], roots[id_b]))
        roots = (
            roots
            if low == high
            else {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
        )
    return [(doc_id, len(shingles_by_id[doc_id]), roots[doc_id]) for doc_id in texts]


@pytest.fixture(scope="module")
def texts() -> dict:
    """Build test texts keyed by document ID.

    Covers near-duplicate clusters with and without their original, a chain of overlapping texts,
    exact duplicates, shared boilerplate and edge cases.
    """
    rng, corpus = random.Random(3), []

    def apply_random_edits(original: list[str], n_edits: int) -> list[str]:
        edited = list(original)
        for _ in range(n_edits):
            pos = rng.randrange(len(edited))
            replacement = rng.choices(
                ["one", "two", f"new{rng.random()}"], k=rng.randint(0, 1)
            )
            edited[pos : pos + rng.randint(0, 1)] = replacement
        return edited

    for cluster_id, size in enumerate((70, 70, 12, 5, 2)):
        original = words(rng.randint(60, 110), cluster_id)
        corpus += [
            apply_random_edits(original, rng.randint(cluster_id % 2, 4))
            for _ in range(size)
        ]
    chain = words(200, "chain")
    corpus += [chain[start : start + 80] for start in range(0, 120, 5)]
    corpus += [words(30, "copied")] * 90 + [
        words(count, "at the threshold") for count in (20, 24, 37, 43)
    ]
    corpus += [words(25, "footer") + words(seed % 7, seed) for seed in range(40)]
    corpus += [rng.choices("ab", k=rng.randint(1, 9)) for _ in range(40)]
    corpus = [" ".join(tokens) for tokens in corpus] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É b",
        "é B",
        "é\tb\n",
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(corpus)), corpus)) | {
        0: corpus[0],
        2**62: corpus[0],
    }


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the block and tile limits so that small inputs are split the same way as very large ones."""
    monkeypatch.setattr(jaccard, "_BLOCK_MEMBERS", 3)
    monkeypatch.setattr(jaccard, "_TILE_GROUPS", 10)


def test_clusters_match_brute_force(spark, texts, tiny_blocks, without_broadcasts):
    config = SimilarityConfig(4, 85)
    rows = [*texts.items(), *list(texts.items())[:20], (None, "no id"), (0, "")]
    clusters_df = cluster_near_duplicates(make_documents(spark, rows), config)
    assert_same_rows(clusters_df, cluster_by_brute_force(texts, config))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, tiny_blocks):
    canonical_ids, duplicate_pairs = {}, []
    for doc_id, text in sorted(texts.items()):
        shingles = shingle_set(text, 5)
        if shingles and canonical_ids.setdefault(shingles, doc_id) != doc_id:
            duplicate_pairs.append((doc_id, canonical_ids[shingles], 1.0))
    similar_pairs = all_links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 80
    )
    assert any(similarity == 0.8 for *_, similarity in similar_pairs)
    assert_same_rows(
        find_similar_pairs(make_documents(spark, texts.items())),
        similar_pairs + duplicate_pairs,
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        run_reference_sql(NEAR_DUPLICATE_CLUSTERS_SQL, sample_dir),
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
