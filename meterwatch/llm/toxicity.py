"""Toxicity classifier: a factorization machine over hashed terms.

A text's terms are its words and the beginnings of its words, hashed into buckets, so inflected and joined
forms share terms. Two kinds of buckets become features: *telling* ones, whose share of toxic texts differs from the
others' by more than chance, in either direction, and the most *common* ones, which may be harmless alone. Besides
a weight for each feature, the machine learns a short vector for each; the product of two vectors weighs the
pair, which catches words that count only together.

The machine is fitted on about ``TRAIN_ROWS`` labelled rows at most, taken by a hash of their key; labels themselves,
languages and sources are not inputs. Whole texts are read, however long; a term counts once in a text. Null and empty
texts have no terms and get the score of a text without features. Repeated rows are scored, and learned from, each
on its own. Columns other than the key and the text are ignored, whatever their names. Without labels of both kinds, as in empty
tables, every text gets the same score, the share of toxic labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.decontamination import words_of
from meterwatch.session import ship_package, stage

#: Labelled rows that a model is fitted on, at most (about: rows are taken by hash).
TRAIN_ROWS = 20_000

BUCKETS = 2**20
FACTORS = 8

#: Features of either kind that a machine has, at most.
TELLING, COMMON = 600, 300

#: Least G statistic of a telling term. By chance, one term in 130,000 exceeds it.
SURPRISE = 20.0

#: Shrinkage of telling and of merely common features. Each text holds many of the latter, so they need more evidence.
DECAY, COMMON_DECAY = 1e-4, 1e-2

#: Characters of the word beginnings that count as terms.
BEGINNINGS = (4, 5, 6)

#: Words remembered by a worker before it starts afresh.
REMEMBERED = 300_000


def buckets_of(word: bytes) -> list[int]:
    """The hashed terms of a word: itself and its beginnings."""
    text = word.decode()
    terms = {b"=" + word} | {text[:n].encode() for n in BEGINNINGS if len(text) >= n}
    return sorted(xxhash.xxh64_intdigest(t) % BUCKETS for t in terms)


@dataclass
class FactorizationMachine:
    """``features`` gives the row of a bucket in ``weights`` and ``vectors``."""

    intercept: float
    features: dict[int, int]
    weights: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.known: dict[bytes, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def features_of(self, text: str | None) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        found: set[int] = set()
        words = {*words_of(text)}
        for word in words.difference(self.known):
            self.known[word] = tuple(self.features[b] for b in buckets_of(word) if b in self.features)
        found.update(*map(self.known.__getitem__, words))
        return sorted(found)

    def score(self, text: str | None) -> float:
        own = self.features_of(text)
        vectors = self.vectors[own]
        pairs = (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[own].sum() + pairs, -30, 30))))


def fit_machine(presence: np.ndarray, labels: np.ndarray, decay: np.ndarray, steps: int = 150, rate: float = 0.05, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, weights and vectors of a machine, by gradient steps with adapted rates.

    ``presence`` has a row for each text and a column for each feature, of 0 and 1; ``decay`` shrinks each feature.
    """
    shrinkage = np.concatenate([[0], decay, np.repeat(decay, FACTORS)]).astype("f4")
    rng = np.random.default_rng(seed)
    width, toxic = presence.shape[1], labels.sum()
    weight = np.where(labels > 0, 0.5 / toxic, 0.5 / (len(labels) - toxic))  # both kinds count the same
    values = np.concatenate([np.zeros(width + 1), rng.normal(0, 0.05, width * FACTORS)]).astype("f4")
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, vectors = values[1 : width + 1], values[width + 1 :].reshape(width, FACTORS)
        sums = presence @ vectors
        total = values[0] + presence @ weights + ((sums**2).sum(1) - presence @ (vectors**2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) * weight
        on_weights = presence.T @ error
        on_vectors = presence.T @ (error[:, None] * sums) - vectors * on_weights[:, None]
        slope = np.concatenate([[error.sum()], on_weights, on_vectors.ravel()]) + shrinkage * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = (values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype("f4")
    return float(values[0]), values[1 : width + 1], values[width + 1 :].reshape(width, FACTORS)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts of a batch that hold each bucket; bucket -1 counts all texts."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts[label].update({-1, *(b for w in {*words_of(text.as_py())} for b in buckets_of(w))})
        names = [*counts[0].keys() | counts[1].keys()]
        columns = [names, [counts[1][b] for b in names], [counts[0][b] for b in names]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["bucket", "toxic", "other"])


def surprise(toxic: Column, other: Column, all_toxic: int, all_other: int) -> Column:
    """G statistic of a term: how far its share of toxic texts lies from its share of others, against chance."""
    share = (toxic + other) / F.lit(all_toxic + all_other)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    held = part(toxic, all_toxic * share) + part(other, all_other * share)
    return held + part(all_toxic - toxic, all_toxic * (1 - share)) + part(all_other - other, all_other * (1 - share))


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic") -> FactorizationMachine:
    """Fit on the labelled rows of ``docs`` whose key satisfies ``may_learn``, an expression over the key column."""
    ship_package(docs.sparkSession)
    marked = labels.where(may_learn & F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, TRAIN_ROWS / max(marked.count(), 1))
    taken = F.pmod(F.xxhash64(F.lit("toxicity"), key), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = docs.where(may_learn & taken).select(F.col(key), F.col(text).alias("text"))
    examples = stage(sample.join(marked.where(taken), key).select("text", "label"), "toxicity-examples")

    counts = examples.mapInArrow(_count_buckets, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = stage(counts, "term-counts")
    totals = counts.where("bucket = -1").first()
    if not totals or not totals["toxic"] or not totals["other"]:
        toxic, other = (totals["toxic"], totals["other"]) if totals else (0, 0)
        return FactorizationMachine(math.log((toxic + 1) / (other + 1)), {}, np.zeros(0), np.zeros((0, FACTORS)))
    terms = counts.where("bucket >= 0").withColumn("surprise", surprise(F.col("toxic"), F.col("other"), totals["toxic"], totals["other"]))
    telling = terms.where(F.col("surprise") > SURPRISE).orderBy(F.desc("surprise"), "bucket").limit(TELLING).collect()
    common = terms.orderBy(F.desc(F.col("toxic") + F.col("other")), "bucket").limit(COMMON).collect()
    decay = {r["bucket"]: COMMON_DECAY for r in common} | {r["bucket"]: DECAY for r in telling}
    machine = FactorizationMachine(0.0, {b: i for i, b in enumerate(decay)}, np.zeros(0), np.zeros((0, FACTORS)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [machine.features_of(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], names=["features", "label"])

    rows = examples.mapInArrow(find, "features array<int>, label int").collect()  # TRAIN_ROWS at most
    presence = np.zeros((len(rows), len(decay)), "f4")
    for i, row in enumerate(rows):
        presence[i, row["features"]] = 1
    machine.intercept, machine.weights, machine.vectors = fit_machine(presence, np.array([r["label"] for r in rows], "f4"), np.array([*decay.values()]))
    return machine


def score(docs: DataFrame, machine: FactorizationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key and the ``score``, the probability that the text is toxic."""
    ship_package(docs.sparkSession)
    sent, kind = docs.sparkSession.sparkContext.broadcast(machine), docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
