"""RuleFit-style quality classifier: a sparse ensemble of weighted rules (Friedman and Popescu, 2008).

Shallow trees are trained on features of labelled texts, and every root-to-node path becomes a rule.
Lasso logistic regression selects a small subset, which is compiled into one column expression. The
model is therefore interpretable, and scoring runs in the same pass as feature extraction.

Null and empty texts have all-zero features and are scored normally. Training deduplicates documents
and uses the lowest label of each; labels other than 0 and 1 and rows with a null ``doc_id`` are
dropped. Other columns are ignored. With only one class, every text scores the smoothed label mean.
"""

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, lit, when

from spokecast.llm.documents import bounded_sample, deduplicate_by_id
from spokecast.llm.text_statistics import text_counts
from spokecast.sources.workspace import materialize, materialize_with_metrics

# Maps each feature to the text counts used as its numerator and optional denominator.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "symbol_share": ("n_symbols", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}

# Matches a split in Spark's toDebugString output, capturing indentation, feature index, operator and threshold.
_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleTrainingConfig:
    """Hyperparameters for training the rule ensemble.

    Attributes:
        max_examples: Maximum number of training examples; larger inputs are downsampled using ``seed``.
        depth: Maximum tree depth, which also limits the number of conditions per rule.
        sparsity: L1 regularization strength.
    """

    max_examples: int = 20_000
    trees: int = 20
    depth: int = 3
    sparsity: float = 0.002
    seed: int = 42


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of high quality as the bias plus the weights of all matching rules."""

    weights: dict[Rule, float]
    bias: float

    def probability(self) -> Column:
        """Compile the rules into a probability expression over the columns named in ``FEATURES``."""
        terms = [
            when(_rule_predicate(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.bias), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability of high quality."""
        return _compute_features(docs, "doc_id").select(
            "doc_id", self.probability().alias("score")
        )

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.bias:+.2f} always", *lines])


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    config: RuleTrainingConfig = RuleTrainingConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents that have a binary ``label``, joined on ``doc_id``."""
    examples, class_counts = materialize_with_metrics(
        _sample_training_examples(deduplicate_by_id(docs), labels, config),
        good="count_if(label = 1)",
        poor="count_if(label = 0)",
    )
    rules = (
        _extract_tree_rules(examples, config)
        if class_counts["good"] and class_counts["poor"]
        else []
    )
    if not rules:
        return RuleEnsemble(
            {}, math.log((class_counts["good"] + 1) / (class_counts["poor"] + 1))
        )
    rule_features = array(*(_rule_predicate(rule).cast("double") for rule in rules))
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=config.sparsity, maxIter=60, tol=1e-5
    )
    model = lasso.fit(
        materialize(
            examples.select("label", array_to_vector(rule_features).alias("features"))
        )
    )
    weights = {
        rule: weight
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(weights, model.intercept)


def _compute_features(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    counts = docs.select(*passthrough_cols, text_counts().alias("counts"))
    feature_exprs = (
        f"counts.{numerator} / {f'greatest(counts.{denominator}, 1)' if denominator else 1} AS {name}"
        for name, (numerator, denominator) in FEATURES.items()
    )
    return counts.selectExpr(*passthrough_cols, *feature_exprs)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: RuleTrainingConfig
) -> DataFrame:
    """Return features for a labelled sample in one sorted partition, so training is reproducible across clusters."""
    labels = labels.selectExpr("doc_id", "double(label) AS label").where(
        "label IN (0, 1)"
    )
    labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id")
    )
    sample = broadcast(bounded_sample(labels, config.max_examples, config.seed))
    examples = _compute_features(
        docs.select("doc_id", "text").join(sample, "doc_id"), "doc_id", "label"
    )
    return examples.repartition(1).sortWithinPartitions("doc_id")


def _extract_tree_rules(examples: DataFrame, config: RuleTrainingConfig) -> list[Rule]:
    """Fit a random forest and return its distinct root-to-node paths as rules."""
    forest = RandomForestClassifier(
        numTrees=config.trees,
        maxDepth=config.depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=config.seed,
    )
    model = forest.fit(
        examples.select("label", array_to_vector(array(*FEATURES)).alias("features"))
    )
    feature_names, rules, path = list(FEATURES), set(), {}
    for indent, feature_index, op, threshold in _TREE_SPLIT_PATTERN.findall(
        model.toDebugString
    ):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature_index)], op == ">", float(threshold)
        )
        rules.add(tuple(sorted(path.values())))
    return sorted(rules)


def _rule_predicate(rule: Rule) -> Column:
    predicates = (
        col(name) > threshold if above else col(name) <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
