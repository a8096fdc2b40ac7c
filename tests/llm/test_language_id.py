"""Language profiles against a plain version, held-out accuracy, and texts without letters."""

import re
import zlib
from collections import Counter, defaultdict

import pytest

from meterwatch.llm import language_id
from meterwatch.llm.queries import document_languages

# Made-up texts, a few sentences a language.
TEXTS = [
    ("en", "The river runs through the old town, and the people who live there walk along it in the evening."),
    ("en", "What they wanted was a house with a garden; what they got was something else."),
    ("de", "Der Fluss fließt durch die alte Stadt, und die Leute gehen am Abend an ihm entlang."),
    ("de", "Sie wollten ein Haus mit einem Garten, aber sie bekamen etwas anderes."),
    ("el", "Το ποτάμι περνά μέσα από την παλιά πόλη και οι άνθρωποι περπατούν το βράδυ."),
    (None, "Zzzz qqqq xxxx"),
    ("en", None),
]


def plain_counts(text):
    counts = Counter()
    for word in "".join(c if c.isalpha() else " " for c in (text or "").lower()).split(" "):
        if word:
            padded = f" {word} "
            counts.update(g for n in (1, 2, 3) for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) != " ")
    return counts


def plain_profile(counts):
    return sorted(counts, key=lambda g: (-counts[g], [ord(c) for c in g] if len(g) == 3 else [0] * (3 - len(g)) + [ord(c) for c in g]))[: language_id.PROFILE]


def plain_judge(text, profiles):
    own = plain_profile(plain_counts(text))
    if not own:
        return "und"
    away = {name: sum(abs(i - p.index(g)) if g in p else language_id.PROFILE for i, g in enumerate(own)) for name, p in profiles.items()}
    return min(sorted(away), key=away.__getitem__)


def test_equals_a_plain_version(spark):
    docs = spark.createDataFrame(TEXTS, "lang string, text string")
    counts = defaultdict(Counter)
    for lang, text in TEXTS:
        if lang and text:
            counts[lang] += plain_counts(text)
    profiles = {name: plain_profile(c) for name, c in counts.items()}
    learned = language_id.learn(docs)
    assert {name: len(p) for name, p in learned.items()} == {name: len(p) for name, p in profiles.items()}

    odd = ["river", "die Stadt", "πόλη", "m² und ½", "", None, "123 !?", "²½", "x", "\x00a\x00", "das the", "Straße " * 300_000, "river", "İstanbul"]
    asked = spark.createDataFrame([(i, t, "l", 1.0) for i, t in enumerate(odd)], "doc_id int, text string, lang_pred string, score double")
    got = {r["doc_id"]: r for r in language_id.identify(asked, learned).collect()}
    assert len(got) == len(odd)
    for i, text in enumerate(odd):
        assert got[i]["lang_pred"] == plain_judge(text, profiles), text
        assert 0 <= got[i]["score"] <= 1
    assert language_id.identify(asked.limit(0), learned).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "Über-lange  Wörter, die nicht 1 2 3 zerteilt werden " * 20
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "PART", 7)
    parts = language_id.gram_counts(text)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    assert language_id.identify(docs, language_id.learn(docs)).first()["lang_pred"] == "und"


@pytest.mark.parametrize("size", ["sf0.01"])
def test_held_out_accuracy(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = document_languages(spark, folder).collect()
    assert len(found) == len(docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    judged = [r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in found if r["held_out"] and re.search("[a-z]", docs[r["doc_id"]]["text"] or "")]
    assert sum(judged) >= 0.98 * len(judged)
