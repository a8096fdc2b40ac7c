"""Quality classifier: a sparse ensemble of rules taken from trees.

Shallow trees are grown on statistics of labelled texts. Each path from a root to a node is a conjunction of
conditions, so it is a rule. A logistic regression with a lasso penalty gives most rules no weight,
and those that are left become one column expression, which scores a text in the scan that reads it.

The trees and weights are fitted on about ``TRAIN_ROWS`` labelled rows at most, taken by a hash of their key;
labels themselves, languages and sources are not inputs. Null and empty texts have statistics of 0 and get a
score like any other. Without labels of both kinds every text gets the same score, the share of good labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.quality_rules import let, statistics
from meterwatch.session import stage

#: Labelled rows that a model is fitted on, at most (about: rows are taken by hash).
TRAIN_ROWS = 20_000

FEATURES = [
    "words",
    "chars_per_word",
    "symbols_per_word",
    "stop_word_share",
    "dup_line_share",
    "repeated_share",
    "capital_share",
    "marks_per_word",
]


def features_of(text: Column) -> Column:
    """An array of the numbers that FEATURES names."""
    content = F.coalesce(text, F.lit(""))
    measured = F.struct(
        statistics(content).alias("s"),
        F.regexp_count(content, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(content, F.lit("[!?]")).alias("marks"),
    )

    def numbers(m: Column) -> Column:
        s, words = m["s"], F.greatest(m["s"]["n_words"], F.lit(1))
        return F.array(
            s["n_words"].cast("double"),
            s["word_chars"] / words,
            s["n_symbols"] / words,
            s["n_stop_words"] / words,
            s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
            s["n_repeat_words"] / words,
            m["capitals"] / F.greatest(s["word_chars"], F.lit(1)),
            m["marks"] / words,
        )

    return let(measured, numbers)


#: By feature number: the value is above the first and at most the second.
Rule = dict[int, tuple[float, float]]


def rules_of(forest) -> list[Rule]:
    """The distinct paths of a fitted forest, each as one range for each feature that it asks about."""
    found: dict[tuple, Rule] = {}

    def visit(node, rule: Rule) -> None:
        if rule:
            found[tuple(sorted(rule.items()))] = rule
        if node.subtreeDepth():
            split = node.split()
            name, cut = split.featureIndex(), split.threshold()
            low, high = rule.get(name, (float("-inf"), float("inf")))
            visit(node.leftChild(), rule | {name: (low, min(high, cut))})
            visit(node.rightChild(), rule | {name: (max(low, cut), high)})

    for tree in forest.trees:
        visit(tree._call_java("rootNode"), {})
    return list(found.values())


def holds(rule: Rule, features: Column) -> Column:
    out = F.lit(True)
    for name, (low, high) in rule.items():
        value = F.get(features, F.lit(name))
        out &= (F.lit(True) if low == float("-inf") else value > low) & (F.lit(True) if high == float("inf") else value <= high)
    return out


@dataclass
class RuleModel:
    intercept: float
    weights: list[tuple[Rule, float]] = field(default_factory=list)

    def score(self, features: Column) -> Column:
        """The probability that a text is good."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total += F.when(holds(rule, features), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def score_of(text: Column, model: RuleModel) -> Column:
    """The model as one expression over a text."""
    return let(features_of(text), model.score)


def fit(examples: DataFrame, trees: int = 30, depth: int = 4, penalty: float = 0.0002, seed: int = 7) -> RuleModel:
    """Fit on the columns ``features`` and ``label`` (0 or 1)."""
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    good, total = counts.get(1.0, 0), sum(counts.values())
    if len(counts) < 2:
        return RuleModel(math.log((good + 1) / (total - good + 1)))
    vectors = examples.select("label", "features", array_to_vector("features").alias("vector"))
    forest = RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(vectors)
    rules = rules_of(forest)
    indicators = vectors.select("label", array_to_vector(F.array(*(holds(r, F.col("features")).cast("double") for r in rules))).alias("rules"))
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, standardization=False).fit(indicators)
    return RuleModel(lasso.intercept, [(r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w])


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text", label: str = "quality") -> RuleModel:
    """Fit on the labelled rows of ``docs`` whose key satisfies ``may_learn``, an expression over the key column."""
    marked = labels.where(may_learn & F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("label"))
    share = min(1.0, TRAIN_ROWS / max(marked.count(), 1))
    taken = F.pmod(F.xxhash64(F.lit("quality"), key), F.lit(1_000_000)) < int(share * 1_000_000)
    measured = docs.where(may_learn & taken).select(F.col(key), features_of(F.col(text)).alias("features"))
    examples = measured.join(marked.where(taken), key).select("features", "label")
    # A few numbers for each of at most TRAIN_ROWS texts: in one sorted part, fitting takes one task a step and gives the same model each time.
    return fit(stage(examples.repartition(1).sortWithinPartitions("label", "features"), "quality-examples"))
