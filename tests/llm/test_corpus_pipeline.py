"""Stages of the corpus pipeline: odd rows, columns of the caller, and a run over all of them."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import drop_benchmark_texts, drop_near_copies, drop_shared_lines, keep_good_texts, to_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, own_id long, component_id string"


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Made-up documents, labels and benchmark; poor texts consist of signs and repeated words."""
    folder = str(tmp_path_factory.mktemp("tables"))
    shared = "read more on our page"
    texts = [f"{words(f'good{i}x')}\n{shared}" if i % 2 else "## $$ || buy buy buy " * (5 + i % 7) for i in range(240)]
    texts[1] = words("passage", 12) + " " + texts[1]
    texts[5] = "more " + texts[3]
    texts += [None, ""]
    docs = [(i, t, "en", "s", len(t or ""), 1000 + i, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", words("passage", 12)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, shared


def test_each_stage_keeps_columns_and_does_its_work(spark, made, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer.rpartition("/")[0])
    folder, texts, shared = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def kept(step, given=docs):
        out = step(spark, given, folder)
        assert out.columns == docs.columns
        return {r["doc_id"]: r for r in out.collect()}

    good = kept(keep_good_texts)
    assert {i for i in good if i < 240} == {*range(1, 240, 2)}
    cleaned = kept(drop_shared_lines)
    assert len(cleaned) == len(texts) and not any(shared in (r["text"] or "") for r in cleaned.values())
    assert all(r["n_chars"] == len(r["text"]) for r in cleaned.values() if r["text"])
    assert {*range(1, 240, 2)} - {*kept(drop_near_copies)} == {5}
    assert {*range(len(texts))} - {*kept(drop_benchmark_texts)} == {1}
    encoder = Tokenizer.from_file(tokenizer)
    for r in to_tokens(spark, docs, folder).collect():
        assert r["token_ids"] == encoder.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
    for step in (drop_shared_lines, drop_near_copies, drop_benchmark_texts, keep_good_texts):
        assert kept(step, docs.limit(0)) == {}


def test_run(spark, made, tokenizer, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer.rpartition("/")[0])
    folder, texts, shared = made
    encoder = Tokenizer.from_file(tokenizer)
    found = {r["doc_id"]: encoder.decode(r["token_ids"], skip_special_tokens=False) for r in corpus_pipeline.run(spark, folder).collect()}
    want = {i: texts[i].removesuffix("\n" + shared) for i in range(3, 240, 2) if i != 5}
    assert {i: t for i, t in found.items() if i < 240} == want


def test_columns_of_the_caller_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 77), (2, "d e f", 88)], "doc_id long, text string, own_id long")
    assert sorted(map(tuple, drop_near_copies(spark, docs, "").collect())) == [(1, "a b c", 77), (2, "d e f", 88)]


def test_near_copies_with_missing_and_repeated_ids(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [
        (1, text("a")),
        (2, text("a") + " more"),
        (None, text("a") + " again"),
        (3, text("b")),
        (3, text("b")),
        (None, text("c")),
        (None, text("d")),
        (None, text("d")),
        (None, None),
        (4, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(1, text("a")), (3, text("b")), (None, text("c")), (None, text("d")), (None, None), (4, "")]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)
