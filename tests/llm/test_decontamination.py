"""Benchmark passages are found exactly where a plain search over words finds them."""

import random
import re

import numpy as np
import pytest

from meterwatch.llm import decontamination as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, window=10):
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            if name is None or not v:
                continue
            n = min(window, len(v))
            for j in range(len(v) - n + 1):
                for i in range(len(w) - n + 1):
                    if w[i : i + n] == v[j : j + n]:
                        hit |= {*range(i, i + n)}
                        found.add(str(name))
        out.append((len(w), len(hit), sorted(found)))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)

    def text(n, k=9):
        return " ".join(rng.choice(["the", "Of", "Éa", "x1", "b", "c", "tion", "zu", "q"][:k]) for _ in range(n))

    items = [(i, text(rng.choice([3, 5, 10, 12, 30]))) for i in range(30)] + [(7, text(15)), (None, "b"), (31, None), (32, " .! "), (2, text(11)), (33, "b c b c b c b c b c b c b c")]
    texts = []
    for _ in range(60):
        item = rng.choice([t for _, t in items if t])
        texts.append(text(rng.randint(0, 80)) + "\n" + rng.choice([item, item.upper().replace("É", "é"), "", item[5:]]) + " , " + text(rng.randint(0, 40), 3))
    return [*texts, None, "", "...", texts[0], "b c " * 3000], items


def test_report_equals_plain_search(spark, documents, corpus):
    texts, items = corpus
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r["doc_id"]: r for r in d.contamination_report(documents(texts), bench).collect()}
    want = plain(texts, items)
    assert len(got) == len(texts)
    for i, (n_words, n_hit, found) in enumerate(want):
        assert (got[i]["n_words"], got[i]["n_hit"], [m["item_id"] for m in got[i]["matches"]]) == (n_words, n_hit, found), texts[i]


def test_shards_and_blocks_do_not_change_the_result(spark, documents, corpus, monkeypatch):
    texts, items = corpus
    blocks = [d.zlib.compress(d.pickle.dumps([(str(i), t) for i, t in items if i is not None and i % 3 == k])) for k in range(3)]
    split = [d.words_of(t) for t in texts]
    n_words, n_hit, matches = d.match(blocks, 10, split)
    assert [(a, b, sorted(m["item_id"] for m in c)) for a, b, c in zip(n_words.tolist(), n_hit.tolist(), matches, strict=True)] == plain(texts, items)


def test_one_block_of_the_benchmark_is_sent_at_a_time(spark, documents, corpus, monkeypatch):
    texts, items = corpus
    docs, bench, sent = documents(texts), spark.createDataFrame(items, "item_id int, text string"), []
    send = type(spark.sparkContext).broadcast
    monkeypatch.setattr(d, "BLOCK_BYTES", 500)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(len(value)) or send(self, value))
    want = plain(texts, items)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(m["item_id"] for m in r["matches"])) for r in d.contamination_report(docs, bench).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert {r["doc_id"] for r in d.remove_contaminated(docs, bench).collect()} == {i for i, (_, n_hit, _) in enumerate(want) if not n_hit}
    assert len(sent) > 2 and {*sent} == {1}


def test_longest_match_and_its_place():
    item = " ".join(f"w{i}" for i in range(40))
    text = "a b w1 w2 " + " ".join(f"w{i}" for i in range(5, 30)) + " z " + " ".join(f"w{i}" for i in range(12))
    block = d.zlib.compress(d.pickle.dumps([("i", item)]))
    assert d.match([block], 10, [d.words_of(text)])[2] == [[{"item_id": "i", "longest": 25, "start": 4}]]


def test_removal_keeps_clean_rows_whole(spark, documents, corpus):
    texts, items = corpus
    docs, bench = documents(texts), spark.createDataFrame(items, "item_id int, text string")
    kept = d.remove_contaminated(docs, bench)
    assert kept.schema == docs.schema
    clean = {i for i, (_, n_hit, _) in enumerate(plain(texts, items)) if not n_hit}
    assert sorted(kept.collect()) == sorted(r for r in docs.collect() if r["doc_id"] in clean)


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in d.contamination_report(documents(["a b"]), bench).collect()] == [(0, 2, 0, [])]
    assert d.contamination_report(documents([]), bench).count() == 0


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(2)
    sequence = rng.integers(0, 3, 400)
    order = d.suffix_array(sequence, np.arange(400), 400).tolist()
    assert order == sorted(range(400), key=lambda i: sequence[i:].tolist())
