"""Groups of near copies equal those of a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from meterwatch.llm import near_dedup
from meterwatch.llm.components import connected_components


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(count, related):
    parent = [*range(count)]

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in related:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(count)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["the", "Of", "élan", "x", *(f"w{i}" for i in range(300))]
    made = [[rng.choice(words) for _ in range(rng.choice([3, 4, 5, 8, 60, 200]))] for _ in range(25)]
    copies = []
    for _ in range(160):
        copy = [*rng.choice(made[:8])]
        for _ in range(rng.choice([0, 1, 1, 2, 4, 9])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        copies.append(copy)
    return [" ".join(w) for w in made + copies] + [None, "", " \n", "one", "One ", "one two", "a b c d e f g", "a b c d e f g\tH", " ".join(made[9]).upper().replace("É", "é")]


def test_groups_equal_all_pairs(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    sets = [shingles(t) for t in texts]
    want = groups(len(texts), [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(documents(texts)).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


def test_empty_table(spark, documents):
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_linked_sets_at_the_limit():
    whole = np.arange(1, 101).astype("u8")
    sets = [whole[:75].tobytes(), whole[:74].tobytes(), whole[::-1][:3].copy().tobytes()]
    assert near_dedup.linked([whole.tobytes()], sets).tolist() == [[True, False, False]]


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)] + [(300, 300)]
    want = groups(301, edges)
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges + edges[:5], "a long, b long")).collect()}
    assert got == {i: want[i] for edge in edges if edge[0] != edge[1] for i in edge}
