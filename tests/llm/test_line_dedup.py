"""Frequent lines go, everything else stays, and deleting documents undoes adding them."""

import random
import re

import numpy as np
import pytest

from meterwatch.llm import line_dedup
from meterwatch.llm.line_dedup import CuckooFilter, LineIndex


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain(texts, counted, min_docs):
    docs = [{key(line) for line in (t or "").split("\n")} for t in counted]
    frequent = {k for own in docs for k in own if k and sum(k in other for other in docs) >= min_docs}
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in frequent]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    lines = ["", " ", "Éa b", "éa b", "Foot Er", "foot er\t", "x ", "x", *(f"line {i}" for i in range(25))]
    made = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9))) for _ in range(70)]
    return [*made, None, "", "\n\n", made[3], made[3], "foot er\n" * 2000]


def rows(df):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in df.collect()}


def test_report_equals_plain_count(spark, documents, texts):
    docs = documents(texts)
    assert rows(LineIndex(spark, 9).add(docs).report(docs)) == plain(texts, texts, 9)


def test_clean_keeps_rows_and_columns(spark, documents, texts):
    docs = documents(texts)
    cleaned = LineIndex(spark, 9).add(docs).clean(docs)
    assert cleaned.schema == docs.schema
    want = plain(texts, texts, 9)
    assert sorted(map(str, cleaned.collect())) == sorted(str(r.__class__(**r.asDict() | {"text": want[r["doc_id"]][2]})) for r in docs.collect())


def test_deletion_undoes_addition(spark, documents, texts):
    first, second = documents(texts[:40]), documents(texts[40:], start=40)
    index = LineIndex(spark, 6).add(first)
    grown = index.add(second)
    assert rows(grown.report(first)) == {k: v for k, v in plain(texts, texts, 6).items() if k < 40}
    back = grown.remove(second)
    assert rows(back.report(first)) == plain(texts[:40], texts[:40], 6)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, index.counts.collect()))


def test_filters_larger_than_a_block(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_BYTES", 1)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 4)
    docs = documents(texts)
    index = LineIndex(spark, 9).add(docs)
    assert index.filters.count() > 1
    assert rows(index.report(docs)) == plain(texts, texts, 9)


def test_empty_table(spark, documents):
    docs = documents([])
    assert LineIndex(spark).add(docs).report(docs).count() == 0


def test_filter_holds_what_was_inserted_and_not_deleted():
    keys = np.random.default_rng(1).integers(0, 2**63, (12_000, 2)).astype("u8")
    found = CuckooFilter()
    for k in keys[:9000]:
        found.insert(k)
    assert len(found.tables) > 1
    assert found.contains(keys[:9000]).all()
    assert not found.contains(keys[9000:]).any()
    for k in keys[:8000]:
        found.delete(k)
    again = CuckooFilter(found.stored())
    assert again.contains(keys[8000:9000]).all()
    assert not again.contains(keys[:8000]).any()


def test_deleting_a_key_forgets_no_other():
    """Two keys share a fingerprint and a bucket in the first table, but not in the second."""
    first, second = np.array([5, 3], "u8"), np.array([5, 3 + 1024], "u8")
    found = CuckooFilter()
    found.insert(first)
    found.tables.append(np.zeros((2048, 4), "<u4"))
    found.insert(second)
    found.delete(second)
    assert found.contains(first[None]).all()
    assert not found.contains(np.array([[6, 3]], "u8")).any()
