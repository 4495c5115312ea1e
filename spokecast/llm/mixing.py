"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source is allocated a share of the token budget, filled first with as many full epochs as fit.
For the remainder, documents are sorted by an exponential key divided by their quality and selected
while the running total stays within the allocation. Documents are never truncated: the boundary
document is included if at least half of it fits. The implementation is deterministic and uses only
DataFrame functions.

A null source is treated as a separate source. Null or empty text has size 0 and is never selected.
Documents with null, NaN or non-positive quality sort last, and ties are broken by ``doc_id``. Rows
with a null ``doc_id`` are dropped, the rest are deduplicated by it, and other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, log, struct, when

from spokecast.functions.columns import aliased_exprs
from spokecast.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_id,
    deterministic_uniform,
)
from spokecast.operators.lookup import Lookup
from spokecast.operators.ranking import with_prefix_sum, with_grouped_prefix_sum
from spokecast.sources.workspace import materialize_with_metrics

WORD_COUNT_SQL = f"regexp_count(text, r'{WORD_PATTERN}')"
# Close to 1 for prose; decays exponentially with the symbol ratio.
PROSE_SCORE_SQL = (
    "exp(-10 * regexp_count(text, '[#*$%&|<>!]') / greatest(length(text), 1))"
)

# Null-safe join key that sorts sources by code point, nulls last.
_SOURCE_KEY_SQL = "coalesce(concat('+', source), '~') AS source_key"


@dataclass(frozen=True)
class MixConfig:
    """Token budget and sampling configuration for source mixing.

    Attributes:
        budget: Total token budget. Defaults to ``budget_share`` times the corpus size.
        max_epochs: Maximum copies per document. A capped source's shortfall is redistributed to the others by weight.
        size: SQL expression for a document's token count.
        quality: SQL expression for a document's sampling weight in the final, partial epoch.
    """

    budget: float | None = None
    budget_share: float = 1.0
    max_epochs: int = 2
    size: str = WORD_COUNT_SQL
    quality: str = PROSE_SCORE_SQL
    seed: int = 42


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().selectExpr("source", _SOURCE_KEY_SQL)
    ranked = with_prefix_sum(sources, ["source_key"], "rank")
    weight = lit([float(weight) for weight in pattern])[
        (col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the per-document sampling plan from a ``weight`` per ``source``. Sources without one are not sampled.

    Returns ``doc_id``, ``size``, the source's ``source_size`` and ``target``, the sampled token count
    ``taken``, ``source``, and the number of ``copies``.
    """
    plan = _build_sampling_plan(deduplicate_by_id(docs), weights, config)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy of a document and all columns preserved.

    The plan is reduced to one cutoff key per source, which avoids joining the texts to a per-document table.
    """
    docs = deduplicate_by_id(docs)
    cutoffs = _build_sampling_plan(docs, weights, config).groupBy(
        "source_key", "epochs"
    )
    cutoffs = cutoffs.agg(
        *aliased_exprs(
            last="max(struct(key, doc_id)) FILTER (WHERE copies > epochs)",
            load="count(*)",
        )
    )
    df = (
        Lookup.measured(cutoffs, ["source_key"])
        .weighed()
        .onto(_with_size_and_sampling_key(docs, config, struct("*").alias("row")))
    )
    copies_sql = "if(size > 0, epochs + int((struct(key, doc_id) <= last) IS TRUE), 0)"
    return df.selectExpr("row", f"explode(array_repeat(0, int({copies_sql})))").select(
        "row.*"
    )


def _with_size_and_sampling_key(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> DataFrame:
    size_sql = f"greatest(bigint({config.size}), 0) AS size"
    quality_sql = f"nanvl(double({config.quality}), 0) AS quality"
    df = docs.select(
        "doc_id",
        "source",
        *map(expr, (_SOURCE_KEY_SQL, size_sql, quality_sql)),
        *passthrough_cols,
    )
    sampling_key = when(
        col("quality") > 0, -log(deterministic_uniform(config.seed)) / col("quality")
    ).otherwise(float("inf"))
    return df.withColumn("key", sampling_key).drop("quality")


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    keyed_docs, metrics = materialize_with_metrics(
        _with_size_and_sampling_key(docs, config), size="coalesce(sum(size), 0)"
    )
    weights = weights.groupBy(expr(_SOURCE_KEY_SQL)).agg(
        *aliased_exprs(weight="max(nanvl(double(weight), 0))")
    )
    sources = keyed_docs.groupBy("source_key").agg(
        *aliased_exprs(source_size="sum(size)", load="count(*)")
    )
    sources = sources.join(weights, "source_key", "left").withColumn(
        "weight", expr("greatest(weight, 0)")
    )
    sources = Lookup.measured(sources, ["source_key"])
    budget = (
        config.budget_share * metrics["size"]
        if config.budget is None
        else config.budget
    )
    cumulative = with_grouped_prefix_sum(
        keyed_docs, "source_key", ["key", "doc_id"], "before", weight="size"
    )
    plan = (
        sources.weighed()
        .onto(cumulative)
        .withColumn(
            "target", _allocate_token_budget(sources.table, budget, config.max_epochs)
        )
    )
    plan = plan.withColumn("epochs", expr("floor(target / greatest(source_size, 1))"))
    within_budget_sql = "before + size / 2 <= target - epochs * source_size"
    return plan.withColumn(
        "copies", expr(f"if(size > 0, epochs + int({within_budget_sql}), 0)")
    )


def _allocate_token_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> Column:
    """Allocate tokens per source by water-filling: raise tokens per unit weight until no more sources hit their cap."""
    token_cap = col("source_size") * float(max_epochs)
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * tokens_per_weight > token_cap
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, token_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(col("weight") * tokens_per_weight, token_cap)
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped
