"""Fill-in-the-middle against a plain version that lists all units, on texts with odd white space and marks."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from meterwatch.llm import infilling

UNIT = "[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+"


def expected(doc_id, text, seed=42, rate=50, suffix_first=80):
    text = text or ""
    units = re.findall(UNIT, text)
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    pieces = ["word", "é🙂", " ", "<P", ">", "S>", "a\nb", "\x0b", "\x1c", "  "]
    made = ["".join(rng.choice(pieces) + rng.choice(["", " ", "\n\n", "\t"]) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    return [*made, None, "", " ", "\n \t", "one", "has <M> inside", "<P>a<S>b<M>c", made[0], "many words " * 30_000]


def test_equals_a_plain_version(spark, documents, texts):
    for options in ({}, {"seed": 7, "rate": 100, "suffix_first": 30}):
        made = infilling.rearrange(documents(texts), **options).withColumn("restored", infilling.restored(F.col("output"), F.col("form")))
        rows = made.collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], texts[r["doc_id"]], **options)
            assert r["restored"] == (texts[r["doc_id"]] or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_null_and_repeated_keys(spark):
    rows = [(None, "a b c"), (None, "a b c"), (5, "d e"), (5, "d e")]
    made = infilling.rearrange(spark.createDataFrame(rows, "doc_id long, text string"), rate=100).collect()
    assert len(made) == 4 and made[0] == made[1] and made[2] == made[3]
    assert made[0]["output"] == expected("", "a b c", rate=100)[4]


def test_empty_table(spark):
    assert infilling.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_skip_list_reaches_every_rank(n):
    rng = random.Random(n)
    lengths = [rng.randint(1, 9) for _ in range(n)]
    units = infilling.SkipList(lengths)
    before = [sum(lengths[:i]) for i in range(n + 1)] if n < 1000 else None
    for rank in range(n + 1) if before else (0, 1, 4095, 4096, 4999, 5000):
        assert units.place(rank) == (before[rank] if before else sum(lengths[:rank]))
