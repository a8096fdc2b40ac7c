"""The classifiers learn planted patterns and judge texts that they haven't seen."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwatch.llm import quality_model, toxicity


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "river", "stone", "walks", "home", "light"]) + rng.choice(["", "", ",", "."]) + rng.choice(["", f" a{rng.randrange(900)}"]) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark, documents):
    """Made-up texts. Every fourth is poor: symbols after each word, or one word over and over. Every third insults."""
    rng = random.Random(6)
    texts, rows = [], []
    for i in range(420):
        text = prose(rng, rng.randint(30, 90))
        if i % 4 == 0:
            text = text.replace(" ", "$$ ") if i % 8 else "word " * rng.randint(40, 80)
        if i % 3 == 0:
            text += " you " + rng.choice(["grumblik", "zorfel"]) + rng.choice(["", "en", "isch", "ado", "s"])
        texts.append(text)
        rows.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    labels = spark.createDataFrame([*rows, (None, 1, 1), (999, None, None)], "doc_id long, quality int, toxic int")
    return documents([*texts, None, ""]), labels


def test_quality(labelled):
    docs, labels = labelled
    model = quality_model.train(docs, labels, F.col("doc_id") % 5 != 0)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", quality_model.score_of(F.col("text"), model).alias("score")).collect()}
    assert len(scores) == 422 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.3) == (i % 4 != 0) for i in range(0, 420, 5)]
    assert np.mean(right) > 0.95


def test_toxicity(labelled):
    docs, labels = labelled
    machine = toxicity.train(docs, labels, F.col("doc_id") % 5 != 0)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, machine).collect()}
    assert len(scores) == 422 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == (i % 3 == 0) for i in range(0, 420, 5)]
    assert np.mean(right) > 0.95


def test_machine_learns_pairs():
    """Two features that count only together, which no sum of weights can express."""
    rng = np.random.default_rng(3)
    presence = (rng.random((2000, 4)) < 0.5).astype("f4")
    labels = (presence[:, 0] == presence[:, 1]).astype("f4")
    intercept, weights, vectors = toxicity.fit_machine(presence, labels, np.full(4, 1e-4), steps=800)
    sums = presence @ vectors
    total = intercept + presence @ weights + ((sums**2).sum(1) - presence @ (vectors**2).sum(1)) / 2
    assert ((total > 0) == (labels > 0)).mean() > 0.99


def test_pair_of_harmless_words(spark, documents):
    """Made-up texts, toxic if they hold both of two words or neither, so that either word alone says nothing."""
    rng = random.Random(8)
    texts, rows = [], []
    for i in range(600):
        held = [["brindle", "mockery"], [], ["brindle"], ["mockery"]][i % 4]
        words = prose(rng, 25).split() + held
        rng.shuffle(words)
        texts.append(" ".join(words))
        rows.append((i, int(len(held) != 1)))
    docs = documents(texts)
    machine = toxicity.train(docs, spark.createDataFrame(rows, "doc_id long, toxic int"), F.col("doc_id") % 5 != 0)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, machine).collect()}
    assert np.mean([(scores[i] >= 0.5) == rows[i][1] for i in range(0, 600, 5)]) > 0.95


def test_score_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    words = ["ash", "brook", "cedar", "dune", "ember"]
    features = {b: i for i, b in enumerate(sorted({b for w in words for b in toxicity.buckets_of(w.encode())}))}
    weights, vectors = rng.normal(size=len(features)), rng.normal(size=(len(features), toxicity.FACTORS))
    machine = toxicity.FactorizationMachine(-0.3, features, weights, vectors)
    for text in ["", None, "ash", "Brook cedar, brook!", "dune ember ash unknown", " ".join(words)]:
        held = sorted({features[b] for w in words if w in (text or "").lower() for b in toxicity.buckets_of(w.encode())})
        total = -0.3 + sum(weights[i] for i in held) + sum(vectors[i] @ vectors[j] for i in held for j in held if i < j)
        assert machine.score(text) == pytest.approx(1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("kept", ["doc_id < 0", "quality = 1 and toxic = 1"])
def test_one_kind_of_label(labelled, kept):
    docs, labels = labelled
    few = labels.where(kept)
    model = quality_model.train(docs, few, F.lit(True))
    assert docs.select(quality_model.score_of(F.col("text"), model)).distinct().count() == 1
    assert toxicity.score(docs, toxicity.train(docs, few, F.lit(True))).select("score").distinct().count() == 1
