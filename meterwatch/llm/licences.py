"""Licence notices in texts, named by a classifier over word n-grams and confirmed by the wording of known licences.

Places where a licence may be named are found first: a wording of a known licence, or any word before 'license' or
after 'under the'.  A multinomial logistic regression with a lasso penalty then reads the window of words around each
place and names the licence family, ``unknown`` for a licence without a family of its own, or no notice at all.  It is
trained here on usual phrases of notices with the names of all families in them, and on phrases that are not notices.
A family counts only if the words at that place are one of its own wordings.  The least probabilities for a family and
for any notice are set on phrases kept aside, so that hardly any other phrase passes.

The Eclipse Public License or version 1.1 of the Apache License are ``unknown``, for instance.  Words that refer back,
such as 'the License', name none, and a copyright line alone is no notice.

A paragraph is a line of the text; it can name several licences.  Null and empty texts have none; very long texts are
read whole, line by line.  Each row gives a row, in any number of copies, and an empty table gives none.  Columns other
than the named ones are neither read nor returned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.decontamination import words_of
from meterwatch.session import ship_package

#: Names of licences by family, in lower-case words, with ``license`` for all its forms. A version may follow a name.
NAMES = {
    "agpl": ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl", "agplv3"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "lesser general public license", "gnu lgpl", "lgpl", "lgplv2", "lgplv3"],
    "gpl": ["gnu general public license", "general public license", "gnu public license", "gnu gpl", "gpl", "gplv2", "gplv3"],
    "apache-2.0": ["apache license", "apache software license", "apache org license license", "apache"],
    "mpl-2.0": ["mozilla public license", "mpl"],
    "bsd": ["bsd license", "bsd style license", "new bsd license", "modified bsd license", "simplified bsd license", "3 clause bsd license", "2 clause bsd license", "bsd 3 clause", "bsd 2 clause", "bsd"],
    "mit": ["mit license", "mit style license", "expat license", "mit", "expat"],
    "cc0": ["cc0", "creative commons zero", "cc zero"],
    "public-domain": ["public domain"],
}
#: Creative Commons licences are named by their conditions.
CONDITIONS = {"nc": ["nc", "noncommercial", "non commercial"], "nd": ["nd", "noderivs", "noderivatives", "no derivatives"], "sa": ["sa", "sharealike", "share alike"]}
for _parts in ([], ["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]):
    NAMES["-".join(["cc-by", *_parts])] = [" ".join(n) for n in product(["cc by", "creative commons attribution"], *(CONDITIONS[p] for p in _parts))]

#: Notices that name no licence: the first words, the family and the whole sentence.
SENTENCES = {
    "all rights reserved": ("all-rights-reserved", "all rights reserved"),
    "redistribution and use": ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    "permission is hereby granted": ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
}
#: Share of such a sentence's word pairs that must follow, within twice its length.
CONFIRMED = 0.7

#: Licences without a family, and versions that only such licences have. A place starts one word before 'license'.
OTHERS = ["/ ? license", "? / public license", "? / software license", "? / open license", "? / ? license", "/ ? version 1 2", "/ ? v 2", "/ ? v 1 1"]
OTHER_VERSIONS = ["version 1 1", "version 1 0", "v 1 1", "1 1", "1 0"]
VERSIONS = ["", "", "", "version 2 0", "v 2 0", "2 0", "2", "version 2", "version 3", "v3", "3 0", "4 0", "4 0 international license", "3 0 unported license", "2 5"]

#: Usual phrases of notices. NAME stands for a licence and ``?`` for any other word.
GRANTS = """
    licensed under the NAME | licensed under NAME | licensed under a NAME | this work is licensed under the NAME | licensed under either of NAME or NAME
    released under the NAME | released under NAME | released under a NAME | distributed under the NAME | distributed under NAME | distributed under a NAME
    available under the NAME | available under NAME | ? is made available under the NAME | published under the NAME | published under NAME | published under a NAME
    provided under the NAME | provided under NAME | offered under the NAME | under the terms of the NAME | under the terms of NAME | under the terms of a NAME
    this source code form is subject to the terms of the NAME | subject to the NAME | governed by the NAME | ? is governed by a NAME that can be | covered by the NAME
    you may obtain a copy of the license at http www NAME | received a copy of the NAME | license NAME | license identifier NAME
    NAME licensed | it is NAME licensed | the code is NAME licensed | this software is NAME licensed | licensed under the NAME or released under the NAME
    the ? is released under NAME | this ? is licensed under the NAME | the ? is distributed under NAME
    dual licensed under the NAME or NAME | licensed under the NAME or the NAME | dual licensed under NAME and NAME | licensed under NAME or NAME at your option
"""
DOMAIN_GRANTS = "released into the NAME | dedicated to the NAME | placed in the NAME | this work is in the NAME"
#: Phrases that are no notices. BARE stands for a name without the word 'license'.
TALK = """
    the NAME | a NAME | of the NAME | in the NAME | with the NAME | to the NAME | by the NAME | at NAME | by NAME | this NAME is | a copy of the NAME is | ? NAME ?
    the terms of the NAME are | about the NAME | the work of NAME | a source for the NAME | the code of NAME | subject of the NAME | he may obtain a NAME
    you may obtain a NAME | received a NAME | is the NAME available | a form for the NAME | the NAME under the | BARE licensed the ? to ? | BARE licensed a ? to
    ? at BARE released a ? | ? ? under a NAME from the ? | ? ? under a NAME | ? under the NAME | has a NAME | lost his ? NAME under the ? | ? the ? of NAME
    released under the BARE ? | ? was released under the BARE ? | distributed under the BARE ? | licensed under the BARE ? | released under BARE ? | licensed under the ?
"""
#: Words before 'license' that make it refer to a licence named elsewhere.
REFERRING = {"the", "this", "that", "these", "such", "same", "dual", "both", "above", "following", "spdx", "your", "of", "license", "a", "or", "and", "licensed"}

#: Words that are read before and after a place.
BEFORE, AFTER = 6, 3

_FORMS = {form: b"license" for form in (b"licence", b"licences", b"licenses")} | {b"licenced": b"licensed"}
_WORDINGS = sorted({*chain.from_iterable(NAMES.values()), *SENTENCES}, key=len, reverse=True)
_VERSION = r"(?: (?:version |v )?v?\d+(?: v?\d+)*)?(?: (?:international|unported|generic))?(?: (?:public )?license)?"
_PLACES = re.compile(f"(?<= )(?:(?P<known>{'|'.join(_WORDINGS)})|(?P<word>[^ ]+) license|(?<=under the )[^ ]+(?= v))(?P<version>{_VERSION})(?= )")
#: Without one of these a paragraph names no licence.
_SIGNS = {w.encode() for name in _WORDINGS for w in name.split() if w not in REFERRING | {"by", "new", "in", "is", "and", "use", "all", "general", "style", "2", "3"}} | {*_FORMS, b"licensed", b"license"}


def phrases(text: str) -> list[str]:
    return [p.strip() for p in re.split(r"[|\n]", text) if p.strip()]


class LicenceModel:
    def __init__(self, seed: int = 5, examples: int = 5000, steps: int = 200, penalty: float = 1e-4):
        rng = np.random.default_rng(seed)
        self.families = [*NAMES, "all-rights-reserved", "unknown", None]
        self.words = {*" ".join([*phrases(GRANTS), *phrases(TALK), *phrases(DOMAIN_GRANTS), *_WORDINGS, *(s for _, s in SENTENCES.values()), *VERSIONS, *OTHER_VERSIONS]).split()} - {"?"}
        made = [self.example(rng) for _ in range(examples)]
        seen = Counter(chain.from_iterable(terms for terms, _ in made))
        self.terms = {t: i for i, t in enumerate(sorted(t for t, n in seen.items() if n > 2))}
        x = np.zeros((examples, len(self.terms)), "f4")
        for i, (terms, _) in enumerate(made):
            x[i, [self.terms[t] for t in terms if t in self.terms]] = 1
        named = np.array([self.families.index(family) for _, family in made])
        learn = rng.random(examples) < 0.8
        self.weights, self.bias = fit(x[learn], np.eye(len(self.families), dtype="f4")[named[learn]], steps, penalty)
        kept, others = self.probabilities(x[~learn]), named[~learn] >= len(self.families) - 2
        self.least_family = max(0.5, float(np.quantile(kept[others, :-2].max(1), 0.99)))
        self.least_notice = max(0.5, float(np.quantile(1 - kept[named[~learn] == len(self.families) - 1, -1], 0.99)))

    def example(self, rng: np.random.Generator) -> tuple[set[str], str | None]:
        """The terms of a made-up phrase, and the family that it names."""

        def pick(options: list) -> str:
            return options[rng.integers(len(options))]

        before = pick([[], [], ["?"], ["?", "?"]])
        if rng.random() < 0.1:
            start = pick([*SENTENCES])
            family, sentence = SENTENCES[start]
            if family == "all-rights-reserved" or rng.random() < 0.6:
                return self.terms_of(before, start.split(), sentence.removeprefix(start).split()), family
            return self.terms_of(before, start.split(), pick(["? ?", "for ?", "to ?", "of the ?"]).split()), None
        family, grant = pick([*NAMES, *["unknown"] * 4]), rng.random() < 0.6
        phrase = pick(phrases(TALK if not grant else DOMAIN_GRANTS if family == "public-domain" else GRANTS))
        if "BARE" in phrase:
            family = pick(["apache-2.0", "bsd", "mit", "gpl", "mpl-2.0"])
            name = pick([n for n in NAMES[family] if "license" not in n])
        elif family == "unknown":
            name = f"{pick(NAMES[pick(['apache-2.0', 'mpl-2.0'])])} {pick(OTHER_VERSIONS)}" if rng.random() < 0.3 else f"{pick(OTHERS)} {pick(['', '', '2 0', 'version 1 0'])}"
        else:
            name = f"{pick(NAMES[family])} {pick([v for v in VERSIONS if not family.endswith('-2.0') or v[-1:] in ('', '0', '2') and '3' not in v and '4' not in v])}"
        words = [*before, *phrase.replace("BARE", "NAME").split()]
        at = pick([i for i, w in enumerate(words) if w == "NAME"] or [len(words)])
        first, _, name = name.rpartition("/")
        after = words[at + 1 :] or (pick([[], [], ["?"], ["?", "?"], ["and", "?"]]) if "license" in name or name[-1].isdigit() else [])
        return self.terms_of([*words[:at], *first.split()], name.split(), after), family if grant else None

    def terms_of(self, before: list[str], name: list[str], after: list[str]) -> set[str]:
        """N-grams of up to three words of the window around a place, whose ends are marked."""
        row = [*before[-BEFORE:], "<", *name, ">", *after[:AFTER]]
        row = [w if w in self.words or w in "<>" else "?" for w in row]
        return {" ".join(row[i : i + n]) for n in (1, 2, 3) for i in range(len(row) - n + 1)}

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return shares(x @ self.weights + self.bias)

    def family(self, before: list[str], name: list[str], after: list[str]) -> str | None:
        """What the regression makes of the words at a place."""
        known = [self.terms[t] for t in self.terms_of(before, name, after) if t in self.terms]
        found = shares(self.weights[known].sum(0, keepdims=True) + self.bias)[0]
        if 1 - found[-1] < self.least_notice:
            return None
        best = int(found[:-2].argmax())
        return self.families[best] if found[best] >= self.least_family else "unknown"

    def licences(self, paragraph: str) -> list[str]:
        """The licences that the notices in a paragraph name, sorted."""
        words = words_of(paragraph)
        if _SIGNS.isdisjoint(words):
            return []
        text = " " + b" ".join(_FORMS.get(w, w) for w in words).decode() + " "
        places = [m for m in _PLACES.finditer(text) if m["known"] or m["word"] not in REFERRING]
        found = set()
        for i, m in enumerate(places):
            # Other places in the window are only shown as such.
            before = text[places[i - 1].end() if i else 0 : m.start()].split()
            before = [*text[: places[i - 1].start()].split()[-BEFORE:], "NAME", *before] if i else before
            after = text[m.end() : places[i + 1].start() if i + 1 < len(places) else None].split()
            family = self.family(before, m.group().split(), [*after, "NAME"] if i + 1 < len(places) else after)
            if family and (family == "unknown" or is_worded(family, m, text)):
                found.add(family)
        return sorted(found)


def is_worded(family: str, place: re.Match, text: str) -> bool:
    """Whether the words at a place are a wording of the family."""
    if place["known"] not in SENTENCES:
        return place["known"] in NAMES.get(family, ())
    named, sentence = SENTENCES[place["known"]]
    pairs = {*pairwise(sentence.split())}
    following = {*pairwise(text[place.start() :].split(maxsplit=2 * len(pairs) + 2)[: 2 * len(pairs) + 2])}
    return named == family and len(pairs & following) >= CONFIRMED * len(pairs)


def shares(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def fit(x: np.ndarray, wanted: np.ndarray, steps: int, penalty: float, rate: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of a multinomial regression with a lasso penalty, by accelerated gradient steps."""
    weights, bias = np.zeros((x.shape[1], wanted.shape[1]), "f4"), np.zeros(wanted.shape[1], "f4")
    ahead = weights
    for step in range(steps):
        error = (shares(x @ ahead + bias) - wanted) / len(x)
        moved, before = ahead - rate * (x.T @ error), weights
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        ahead = weights + np.float32(step / (step + 3)) * (weights - before)
        bias = bias - rate * error.sum(0)
    return weights, bias


@lru_cache(maxsize=1)
def _model() -> LicenceModel:
    """The trained model; it doesn't depend on the data, so one is enough."""
    return LicenceModel()


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the key, the sorted ``licences`` of its notices, and ``n_notices``, the paragraphs that hold one."""
    ship_package(docs.sparkSession)
    sent, kind = docs.sparkSession.sparkContext.broadcast(_model()), docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[f for line in (t.as_py() or "").split("\n") if (f := sent.value.licences(line))] for t in batch.column(1)]
            columns = [batch.column(0), pa.array([sorted({*chain(*f)}) for f in found], pa.list_(pa.string())), pa.array([len(f) for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "licences", "n_notices"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"key {kind}, licences array<string>, n_notices long").withColumnRenamed("key", key)
