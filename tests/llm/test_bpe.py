"""Token ids equal those of the tokenizers library, and decoding gives the text back."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterwatch.llm import bpe


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        return bpe.BytePairEncoder(file.read())


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text), "<u4").tolist()


def odd_texts():
    rng = random.Random(3)
    letters = [*"ab ct'sé\n\t  ü中あ🙂THEthe 0129!?\x1c\x85\xa0²", "<|endoftext|>", "'ll", "Ǆ", "\U000323b0"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    return [*texts, "", " ", "a" * 5000, "ab" * 2000 + " x" * 3000, "<|endoftext|>" * 3]


def test_ids_equal_the_library(encoder, library):
    for text in odd_texts():
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids, text


def test_long_texts_are_cut_where_tokens_begin(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE", 5)
    for text in odd_texts()[:1500]:
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids, text


def test_worker_memory_is_bounded(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    with open(tokenizer, encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    for text in odd_texts()[:300]:
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 20 + 41  # a text has 41 words at most here


def test_tables_make_the_round_trip(spark, documents, tokenizer, library):
    texts = [*odd_texts()[-60:], None, "same", "same"]
    docs = documents(texts)
    encoded = bpe.encode(docs, tokenizer)
    for row in encoded.collect():
        assert row["token_ids"] == library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(row["token_ids"])
    assert {r["doc_id"]: r["text"] for r in bpe.decode(encoded, tokenizer).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode(documents([]), tokenizer).count() == 0


def test_fingerprints(spark, documents, tokenizer, library):
    from hashlib import sha256

    texts = ["Hello world's end", None, "é中"]
    for row in bpe.round_trip(documents(texts), tokenizer).collect():
        text = texts[row["doc_id"]] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert row["ids_sha256"] == sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()
