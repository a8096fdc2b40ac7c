"""Language identification by rank-order profiles of character n-grams.

A text's words are its runs of letters, lower-cased and set in blanks; their n-grams of one to three characters are
counted, and the ``PROFILE`` most frequent ones, ordered by frequency, are the text's profile.  A language's profile is
made in the same way from the counts over all texts of that language.  The distance between a text and a language sums,
over the text's profile, how many places each n-gram is away from its place in the language's profile; an n-gram that
is missing there counts as ``PROFILE`` places.  The nearest language is the answer.

An n-gram is one number, the code points of its characters side by side, so that whole texts are counted by sorting
arrays.

Texts that are null or have no letter are ``und``.  A very long text is counted whole, in parts, so memory grows with
its distinct n-grams only.  Repeated rows count and are judged each; columns other than the named ones are neither read
nor returned.  Of equally near languages the first by name wins.  An empty table gives no rows, and with no language to
learn from every text is ``und``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwatch.session import ship_package

PROFILE = 400
UNKNOWN = "und"

#: Profiles are broadcast, so there is a limit to the languages that can be learned.
MOST_LANGUAGES = 2_000

#: Characters counted at once, and distinct n-grams that a worker collects before it hands them on.
PART = 1_000_000

Counts = tuple[np.ndarray, np.ndarray]
Profiles = dict[str, dict[int, int]]


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def merged(counts: Iterable[Counts]) -> Counts:
    """N-grams in ascending order with their numbers, from several such counts."""
    grams, times = (np.concatenate(c) for c in zip((np.zeros(0, "i8"), np.zeros(0, "i8")), *counts, strict=True))
    found, which = np.unique(grams, return_inverse=True)
    return found, np.bincount(which, times, len(found)).astype("i8")


def _grams(text: str) -> np.ndarray:
    """All n-grams of a text's words, repeated ones too."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "u4").astype("i8")
    points = np.where(letters()[points], points, 0)
    points = points[np.append(True, (points[1:] > 0) | (points[:-1] > 0))]  # one blank between words
    points[points == 0] = ord(" ")
    word = points != ord(" ")
    pairs = points[:-1] << 21 | points[1:]
    return np.concatenate([points[word], pairs, (pairs[:-1] << 21 | points[2:])[word[1:-1]]]) if word.any() else pairs[:0]


def gram_counts(text: str | None) -> Counts:
    """The distinct n-grams of a text and how often each occurs."""
    text, parts, start = (text or "").lower(), [], 0
    while start < len(text):
        end = start + PART
        while end < len(text) and text[end].isalpha():  # a part ends where a word does
            end += 1
        parts.append(np.unique(_grams(text[start:end]), return_counts=True))
        start = end
    return parts[0] if len(parts) == 1 else merged(parts)


def profile(counts: Counts) -> np.ndarray:
    """The most frequent n-grams in order; those of equal frequency by their text."""
    grams, times = counts
    return grams[np.argsort(-times, kind="stable")[:PROFILE]]


class Judge:
    """Compares texts with the profiles of languages, which give the place of each of their n-grams."""

    def __init__(self, profiles: Profiles):
        self.names = sorted(profiles)
        self.known = np.array(sorted({g for p in profiles.values() for g in p} | {-1}), "i8")
        # The last row is for n-grams that no language has.
        self.places = np.array([[profiles[n].get(g, -1) for n in self.names] for g in [*self.known.tolist(), -1]], "i8")

    def judge(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it is nearest: 0.5 when another is as near, 1 when all others are far."""
        own = profile(gram_counts(text))
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, own)
        at[self.known[at.clip(max=len(self.known) - 1)] != own] = -1
        places = self.places[at]
        away = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own))[:, None])).sum(0).tolist()
        best = away.index(min(away))
        rest = min(away[:best] + away[best + 1 :], default=PROFILE * len(own))
        return self.names[best], rest / (away[best] + rest) if rest else 0.5


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in the texts of each language, handed on in parts of bounded size."""
    found: dict[str, list[Counts]] = defaultdict(list)
    waiting = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            grams, times = merged(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(times)], names=["lang", "gram", "n"])
        found.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found[lang].append(gram_counts(text.as_py()))
            waiting += len(found[lang][-1][0])
            if waiting > PART:
                found = defaultdict(list, {k: [merged(c)] for k, c in found.items()})
                waiting = sum(len(c[0][0]) for c in found.values())
                if waiting > PART // 2:
                    yield from counted()
                    waiting = 0
    yield from counted()


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Profiles:
    """For each language in ``docs`` the places of its n-grams, from all rows that have a language and a text."""
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), F.col(text))
    counts = known.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE)
    profiles: Profiles = defaultdict(dict)
    for row in top.limit(MOST_LANGUAGES * PROFILE + 1).collect():
        profiles[row["lang"]][row["gram"]] = row["place"] - 1
    if len(profiles) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages to learn; is {lang!r} the right column?")
    return dict(profiles)


def identify(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, the language ``lang_pred`` and the ``score`` from 0 to 1."""
    ship_package(docs.sparkSession)
    sent, kind = docs.sparkSession.sparkContext.broadcast(profiles), docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(sent.value)
        for batch in batches:
            found = [judge.judge(t.as_py()) for t in batch.column(1)]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, scores], names=["key", "lang_pred", "score"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
