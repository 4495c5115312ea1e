"""Exact Jaccard similarity self-join on word shingles, using a grouped prefix join (Bouros et al., 2012).

Shingles are ordered by document frequency, rarest first. Two documents can only be similar if their
prefixes (their first few shingles) overlap. Documents with the same prefix and size form a group.
Group pairs are pruned with size and positional filters, and only the remaining candidates are
expanded into members and verified in blocks.

Each document is represented by its set of distinct shingles, with A-Z lowercased. A text with fewer
words than a shingle yields a single shingle. Null, empty and blank texts have no shingles and never
match. Rows with a null ``doc_id`` are dropped, rows that share a ``doc_id`` are deduplicated, and
other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    desc,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from spokecast.functions.columns import aliased_exprs
from spokecast.llm.documents import deduplicate_by_id, exclude_documents
from spokecast.llm.shingles import find_shared_shingles
from spokecast.llm.words import Lists
from spokecast.operators.components import connected_components
from spokecast.operators.lookup import Lookup
from spokecast.sources.workspace import materialize, materialize_with_shuffle_cleanup

# Target sizes for a block of members, and for each side of a tile (one task's share of a bundle's group pairs).
_BLOCK_MEMBERS = 128
_BUNDLES_PER_BLOCK = 32_768
_TILE_GROUPS = 2_000

_MEMBER_STRUCT_SQL = "struct(doc_id, size, bundles, weights)"
_EdgeSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: the shingle length (``shingle_words``) and the minimum Jaccard similarity (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent within 1..100"
            )

    def is_reached(self, overlap, size, other_size):
        """Check whether sets with these sizes and overlap meet the threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each group is first verified against its most representative candidate, which connects most of a
    near-duplicate cluster in linear time. The remaining candidate pairs are then verified, skipping
    those that are already in the same component.
    """
    sizes, members, duplicate_edges = _deduplicate_shingle_sets(docs, config)
    roots = connected_components(
        _verify_candidates(
            _build_representative_block_pairs(members, config), config, np.nonzero
        )
    )
    known_components = roots.unionByName(
        roots.selectExpr("root AS node", "root").distinct()
    )
    labelled_members = members.join(
        known_components.selectExpr("node AS doc_id", "root AS component"),
        "doc_id",
        "left",
    )
    remaining_edges = _verify_candidates(
        _build_candidate_block_pairs(labelled_members, config),
        config,
        _spanning_forest_edges,
    )
    roots = connected_components(
        roots.toDF("a", "b")
        .union(remaining_edges.select("a", "b"))
        .union(duplicate_edges)
    )
    clusters = sizes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return clusters.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``doc_id``, a smaller ``partner_id`` and ``jaccard``.

    Documents with identical sets are represented by the smallest id, and the others are paired only with it.
    """
    _, members, duplicate_edges = _deduplicate_shingle_sets(docs, config)
    block_pairs = _build_candidate_block_pairs(
        members.withColumn("component", lit(None).cast("long")), config
    )
    edges = _verify_candidates(block_pairs, config, np.nonzero).union(
        duplicate_edges.withColumn("jaccard", lit(1.0))
    )
    return edges.selectExpr(
        "greatest(a, b) AS doc_id", "least(a, b) AS partner_id", "jaccard"
    ).distinct()


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, cluster_near_duplicates(docs, config).where("doc_id != component_id")
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all set sizes, one member per distinct eligible set, and edges from exact duplicates to that member.

    A set is eligible if it shares enough shingles to meet the threshold. Each bundle in a prefix carries
    ``rest``, the number of shingles from that bundle onwards, which is an upper bound on any overlap
    starting there. Shingles unique to a document sort first and never match, so prefixes that differ
    only in those are treated as equal.
    """
    sizes, shared = find_shared_shingles(deduplicate_by_id(docs), config.shingle_words)
    suffix_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("bundle")
    )
    ordered = shared.withColumns(
        {
            name: F.sum("weight").over(
                suffix_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in (
                ("rest", Window.currentRow),
                ("shared", Window.unboundedFollowing),
            )
        }
    )
    eligible = ordered.join(sizes, "doc_id").where(
        f"100 * shared >= {config.percent} * size"
    )
    in_prefix = f"100 * rest >= {config.percent} * size"
    shingle_sets = eligible.groupBy("doc_id", "size", "shared").agg(
        *aliased_exprs(
            held="collect_list(struct(bundle, weight))",
            prefix=f"collect_list(struct(bundle, rest)) FILTER (WHERE {in_prefix})",
            rarity="(size - shared + sum(weight / holders)) / size",
        ),
        _set_fingerprint("bundle, rest, size", in_prefix).alias("group"),
        _set_fingerprint("bundle, size, if(shared = size, NULL, doc_id)", "true").alias(
            "identity"
        ),
    )
    shingle_sets = shingle_sets.selectExpr(
        "* EXCEPT (held)", "held.bundle AS bundles", "held.weight AS weights"
    )
    shingle_sets = materialize_with_shuffle_cleanup(shingle_sets)
    set_attributes = [
        any_value(name).alias(name)
        for name in ("size", "bundles", "weights", "prefix", "rarity", "group")
    ]
    members = materialize(
        shingle_sets.groupBy("identity").agg(
            *aliased_exprs(doc_id="min(doc_id)", load="count(*)"), *set_attributes
        )
    )
    canonical_docs = Lookup.measured(
        members.where("load > 1").selectExpr("identity", "doc_id AS b", "load"),
        ["identity"],
    )
    duplicate_edges = canonical_docs.weighed().onto(
        shingle_sets.where("shared = size").selectExpr("identity", "doc_id AS a")
    )
    return (
        sizes,
        members.drop("identity", "load"),
        duplicate_edges.where("a != b").select("a", "b"),
    )


def _set_fingerprint(columns_sql: str, condition: str) -> Column:
    """Compute an order-independent 128-bit fingerprint of the rows that satisfy ``condition``."""
    halves = (
        f"bit_xor(xxhash64({half}, {columns_sql})) FILTER (WHERE {condition}) AS half{half}"
        for half in (1, 2)
    )
    return expr(f"struct({', '.join(halves)})")


def _passes_candidate_filter(config: SimilarityConfig) -> Column:
    """Check a group and ``other`` against the size and positional filters, assuming this is their first common bundle."""
    return config.is_reached(
        least("rest", "other.rest"), col("size"), col("other.size")
    )


def _build_representative_block_pairs(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each member with its group's representative: the candidate document with the fewest rare shingles."""
    groups = members.groupBy("group", "size").agg(
        *aliased_exprs(
            leader="min(struct(rarity, doc_id))",
            prefix="any_value(prefix)",
            load="count(*)",
        )
    )
    prefix_entries = materialize(groups).select(
        "group", "size", "leader", "load", inline("prefix")
    )
    best_per_bundle = prefix_entries.groupBy("bundle").agg(
        *aliased_exprs(other="min(struct(leader, size, rest))", groups="count(*)")
    )
    candidates = (
        Lookup.measured(best_per_bundle, ["bundle"])
        .weighed("groups")
        .onto(prefix_entries)
    )
    centre = F.min(
        when(_passes_candidate_filter(config), col("other.leader")).otherwise(
            col("leader")
        )
    )["doc_id"]
    centres = Lookup.measured(
        candidates.groupBy("group", "load").agg(centre.alias("centre")), ["group"]
    )
    assigned_members = centres.weighed().onto(
        members.selectExpr("group", "doc_id", f"array({_MEMBER_STRUCT_SQL}) AS one")
    )
    member_counts = centres.table.groupBy("centre").agg(
        *aliased_exprs(load="sum(load)")
    )
    representatives = members.selectExpr(
        "doc_id AS centre", f"array({_MEMBER_STRUCT_SQL}) AS other"
    ).join(member_counts, "centre")
    return (
        Lookup.measured(representatives, ["centre"])
        .weighed()
        .onto(assigned_members.where("doc_id != centre"))
    )


def _build_candidate_block_pairs(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build the pairs of member blocks to verify for every candidate group pair.

    Groups are split by their members' known ``component``, and subgroups in the same component are not paired.
    """
    members = materialize(members.withColumn("group", struct("group.*", "component")))
    num_blocks_sql = f"ceil(greatest(count(*) / {_BLOCK_MEMBERS}, sum(size(bundles)) / {_BUNDLES_PER_BLOCK}))"
    groups = members.groupBy("group", "size").agg(
        *aliased_exprs(
            members="count(*)",
            blocks=f"least({num_blocks_sql}, count(*))",
            prefix="any_value(prefix)",
        )
    )
    group_pairs = materialize(_find_candidate_group_pairs(materialize(groups), config))
    paired_groups = Lookup.measured(
        group_pairs.selectExpr("inline(array(first, second))").distinct(), ["group"]
    )
    block_key = expr("struct(group, pmod(xxhash64(doc_id), blocks) AS part) AS block")
    blocks = (
        paired_groups.weighed("members")
        .onto(members)
        .groupBy(block_key)
        .agg(*aliased_exprs(other=f"collect_list({_MEMBER_STRUCT_SQL})"))
    )
    blocks = Lookup.measured(blocks, ["block"])
    explode_template = "explode(transform(sequence(0L, {0}.blocks - 1), part -> struct({0}.group, part AS part))) AS block"
    left_blocks = materialize(
        blocks.onto(group_pairs.selectExpr("second", explode_template.format("first")))
    )
    return blocks.onto(
        left_blocks.selectExpr("other AS one", explode_template.format("second"))
    )


def _find_candidate_group_pairs(
    groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find group pairs (``first``, ``second``) that have overlapping prefixes and pass the candidate filter.

    For each bundle, only groups outside its largest component probe for matches. Skewed bundles are
    partitioned into a grid of tiles so that no single task processes a whole hot key.
    """
    prefix_entries = groups.selectExpr(
        "struct(group, members, blocks) AS side", "size", "inline(prefix)"
    )
    by_component = prefix_entries.groupBy("bundle", "side.group.component")
    by_component = by_component.agg(
        *aliased_exprs(groups="count(*)", members="sum(side.members)")
    )
    bundle_stats = by_component.groupBy("bundle").agg(
        *aliased_exprs(
            main="max(struct(groups, component)) FILTER (WHERE component IS NOT NULL)",
            load="sum(groups)",
            members="sum(members)",
        )
    )
    grids = bundle_stats.where("members > 1").selectExpr(
        "bundle",
        "load",
        "main.component AS main",
        f"ceil((load - coalesce(main.groups, 0)) / {_TILE_GROUPS}) AS height",
        f"ceil(load / {_TILE_GROUPS}) AS width",
    )
    prefix_entries = (
        Lookup.measured(grids.where("height > 0"), ["bundle"])
        .weighed()
        .onto(prefix_entries)
    )
    probe_side = prefix_entries.where(
        "(side.group.component = main) IS NOT TRUE"
    ).selectExpr(
        "*",
        "pmod(xxhash64(side), height) AS down",
        "explode(sequence(0L, width - 1)) AS across",
    )
    index_side = prefix_entries.selectExpr(
        "bundle",
        "struct(side, size, rest) AS other",
        "explode(sequence(0L, height - 1)) AS down",
        "pmod(xxhash64(side), width) AS across",
    )
    candidates = probe_side.join(index_side, ["bundle", "down", "across"]).where(
        _passes_candidate_filter(config)
    )
    candidates = candidates.where(
        "(side.group.component = other.side.group.component) IS NOT TRUE"
    )
    candidates = candidates.where("side != other.side OR side.members > 1")
    return candidates.selectExpr(
        "least(side, other.side) AS first", "greatest(side, other.side) AS second"
    ).distinct()


def _verify_candidates(
    block_pairs: DataFrame, config: SimilarityConfig, select_edges: _EdgeSelector
) -> DataFrame:
    """Compare blocks ``one`` and ``other``, returning the matches kept by ``select_edges`` as ``a``, ``b``, ``jaccard``."""

    def find_edges(
        block: pa.StructArray, other: pa.StructArray
    ) -> tuple[np.ndarray, ...]:
        overlap = _intersection_sizes(block, other)
        size = block.field("size").to_numpy()
        other_size = other.field("size").to_numpy()
        rows, columns = select_edges(
            config.is_reached(overlap, size[:, None], other_size)
        )
        edge_overlap = overlap[rows, columns]
        jaccard = edge_overlap / (size[rows] + other_size[columns] - edge_overlap)
        return (
            block.field("doc_id").to_numpy()[rows],
            other.field("doc_id").to_numpy()[columns],
            jaccard,
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_MEMBERS):
                block_columns = batch[start : start + _BLOCK_MEMBERS].columns
                edges = [
                    find_edges(block.values, other.values)
                    for block, other in zip(*block_columns)
                ]
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*edges)],
                    ["a", "b", "jaccard"],
                )

    return (
        block_pairs.select("one", "other")
        .mapInArrow(verify_batches, "a LONG, b LONG, jaccard DOUBLE")
        .where("a != b")
    )


def _intersection_sizes(block: pa.StructArray, other: pa.StructArray) -> np.ndarray:
    """Return the matrix of shared shingle counts between the members of two blocks."""
    common_bundles = np.intersect1d(
        *(side.field("bundles").flatten().to_numpy() for side in (block, other))
    )

    def build_weight_matrix(side: pa.StructArray) -> np.ndarray:
        bundles = Lists.from_arrow(side.field("bundles"))
        columns = np.searchsorted(common_bundles, bundles.values)
        is_common = np.searchsorted(common_bundles, bundles.values, "right") > columns
        matrix = np.zeros((len(side), len(common_bundles)))
        matrix[bundles.owners[is_common], columns[is_common]] = (
            side.field("weights").flatten().to_numpy()[is_common]
        )
        return matrix

    return build_weight_matrix(block) @ np.sign(build_weight_matrix(other)).T


def _spanning_forest_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a spanning forest of the bipartite adjacency matrix ``linked``."""
    component_ids = np.arange(linked.shape[1])
    forest = np.zeros_like(linked)
    for row in np.flatnonzero(linked.any(axis=1)):
        columns = np.flatnonzero(linked[row])
        components, first_idx = np.unique(component_ids[columns], return_index=True)
        forest[row, columns[first_idx]] = True
        component_ids[np.isin(component_ids, components)] = components[0]
    return np.nonzero(forest)
