"""Notices are found in other words around them, and pieces of notices are not."""

import math

import pytest

from meterwatch.llm.licences import LicenceModel, scan, shares

#: Usual notices by licence family.
NOTICES = {
    "all-rights-reserved": ["All rights reserved"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Released under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}


@pytest.fixture(scope="module")
def model():
    return LicenceModel()


@pytest.mark.parametrize("family", NOTICES)
def test_notices(model, family):
    for notice in NOTICES[family]:
        assert model.licences(notice + ".") == [family]
        assert model.licences("Some words before. " + notice.upper() + ", and more words after it") == [family]


@pytest.mark.parametrize("text", ["", "the license", "free software for any person", "licensed under the sea", "version 2.0 of this work is out", "a copy of this book at the store"])
def test_other_paragraphs(model, text):
    assert model.licences(text) == []


@pytest.mark.parametrize("text", ["Released under the Eclipse Public License 2.0", "This guide is made available under the Acme Open Licence.", "Distributed under the Boost Software License, Version 1.0.", "Licensed under the EUPL, Version 1.2"])
def test_licences_without_a_family(model, text):
    assert model.licences(text) == ["unknown"]


@pytest.mark.parametrize("text", ["Distributed under the License on an as-is basis", "He lost his driver's license under the bridge.", "Students at MIT released a paper.", "All other rights are reserved for members",
                                  "The bar operates under a liquor license from the city.", "MIT licensed the patent to Boston Dynamics", "The ship was released under the Apache name"])
def test_words_that_name_no_licence(model, text):
    assert model.licences(text) == []


@pytest.mark.parametrize(
    ("text", "family"),
    [
        ("Licensed under CC BY 3.0", "cc-by"),
        ("Licensed under CC BY-SA 3.0", "cc-by-sa"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "cc-by-sa"),
        ("Licensed under CC BY-NC-SA 2.5", "cc-by-nc-sa"),
        ("This program is licensed under the GNU Lesser General Public License v2.1", "lgpl"),
        ("Licensed under the Apache License, Version 1.1", "unknown"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1", "unknown"),
    ],
)
def test_versions(model, text, family):
    assert model.licences(text) == [family]


@pytest.mark.parametrize(
    ("text", "families"),
    [
        ("Licensed under the Apache License, Version 2.0, or released under the MIT License", ["apache-2.0", "mit"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["apache-2.0", "mit"]),
        ("Dual licensed under the MIT or GPL Version 2 licenses.", ["gpl", "mit"]),
        ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", ["bsd"]),
        ("Licensed under the MIT License or the Eclipse Public License 2.0", ["mit", "unknown"]),
        ("Copyright 2020 by the authors. All rights reserved. Released under the BSD License.", ["all-rights-reserved", "bsd"]),
    ],
)
def test_several_licences_in_a_paragraph(model, text, families):
    assert model.licences(text) == families


def test_probabilities_equal_a_plain_version(model):
    """N-grams of the marked window, each with a weight per family, and the softmax of their sums."""
    before, name, after = ["released", "under", "the"], ["mit", "license"], ["and", "zebras"]
    row = ["released", "under", "the", "<", "mit", "license", ">", "and", "?"]
    terms = {" ".join(row[i : i + n]) for n in (1, 2, 3) for i in range(len(row) - n + 1)}
    assert model.terms_of(before, name, after) == terms
    sums = [float(b) + sum(float(model.weights[model.terms[t], k]) for t in terms if t in model.terms) for k, b in enumerate(model.bias)]
    odds = [math.exp(s) for s in sums]
    known = [model.terms[t] for t in terms if t in model.terms]
    assert shares(model.weights[known].sum(0, keepdims=True) + model.bias)[0].tolist() == pytest.approx([o / sum(odds) for o in odds], abs=1e-5)
    assert model.families[odds.index(max(odds))] == model.family(before, name, after) == "mit"


def test_documents(spark, documents):
    texts = ["Intro\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", None, "", "words\n" * 3000]
    got = {r["doc_id"]: (r["licences"], r["n_notices"]) for r in scan(documents(texts)).collect()}
    assert got == {0: (["cc-by-nc", "mit"], 3), 1: ([], 0), 2: ([], 0), 3: ([], 0)}
    assert scan(documents([])).count() == 0
