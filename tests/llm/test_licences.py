import math
import re
from dataclasses import replace
from itertools import pairwise

import pytest

from spotwatt.errors import SettingsError
from spotwatt.llm.licences import LicenceModel, scan_licences, train_licence_model
from tests.llm.documents import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Held-out examples (not seen in training), mapped to their expected licence family.
NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License"); see the file NOTICE.': "apache",
    "Our code is distributed under the MIT licence.": "mit",
    "You can redistribute it under the terms of the GNU General Public License as published.": "gpl",
    "This library is under the terms of the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License v3.": "agpl",
    "Photos are available under CC BY-SA 4.0 unless noted.": "cc-by-sa",
    "This article is licensed under a Creative Commons Attribution 4.0 License.": "cc-by",
    "Slides licensed under CC BY-NC-SA 4.0": "cc-by-nc",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Die Katze spielt mit dem Ball.": "unknown",
    "The Apache people live in the south west.": "unknown",
    "The pub is licensed under the local act.": "unknown",
    "We reserved a table, and all went well with the general public.": "unknown",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, f"{random_text(n, 30)}\n{notice}\n{random_text(n + 1, 30)}")
        for n, notice in enumerate(NOTICES)
    ]
    filler_rows = [
        (n, random_text(n, 20).replace(" ", " of the ", 5) + " is by this a")
        for n in range(100, 200)
    ]
    long_text = f"All rights reserved.\n{random_text(1, 40_000)} Released under the MIT License."
    return with_conflicting_columns(
        documents(
            spark,
            [
                *rows,
                *filler_rows,
                *make_edge_case_rows(),
                (50, long_text),
                (50, long_text),
                (50, ""),
            ],
        )
    )


@pytest.fixture(scope="module")
def model(docs):
    return train_licence_model(docs)


@pytest.fixture(scope="module")
def scanned(docs, model):
    return scan_licences(docs, model).orderBy("doc_id", "text").collect()


def test_classifies_unseen_notices_by_family(scanned):
    licence_by_id = {row.doc_id: row.licence for row in scanned}
    assert {notice: licence_by_id[n] for n, notice in enumerate(NOTICES)} == NOTICES


def test_handles_edge_case_rows_and_multiple_licences(docs, scanned):
    assert len(scanned) == docs.count()
    assert [row.licences for row in scanned if row.doc_id == 50] == [
        [],
        ["mit", "proprietary"],
        ["mit", "proprietary"],
    ]
    assert all(
        (row.licence, row.findings) == ("unknown", [])
        for row in scanned
        if row.doc_id not in range(100)
    )


def test_cue_word_prefilter_does_not_change_results(docs, model, scanned):
    vocabulary = sorted({word for ngram in model.weights for word in ngram.split()})
    assert len(model.cues) < len(vocabulary)
    unfiltered_model = LicenceModel(
        model.families, model.bias, model.weights, model.templates, vocabulary
    )
    assert (
        scan_licences(docs, unfiltered_model).orderBy("doc_id", "text").collect()
        == scanned
    )


def test_handles_line_wrapped_dual_and_negated_notices(spark, model):
    expected = {
        "Released under the GNU\nGeneral Public\nLicense.": ["gpl"],
        " * under the terms of the GNU Lesser\r\n * General Public License.": ["lgpl"],
        "Licensed under a Creative Commons Attribution-\nNonCommercial 4.0 International License": [
            "cc-by-nc"
        ],
        "Dual licensed under the MIT License and the GNU General Public License": [
            "gpl",
            "mit",
        ],
        "Licensed under the Apache License\nAll rights reserved": [
            "apache",
            "proprietary",
        ],
        "This code is not licensed under the MIT License": [],
        "It isn't available under CC BY-SA 4.0 or the BSD License.": [],
        "It is no longer released under the GNU GPL but is licensed under the MIT License.": [
            "mit"
        ],
    }
    rows = scan_licences(documents(spark, list(enumerate(expected))), model).collect()
    assert {row.text: row.licences for row in rows} == expected


def test_findings_match_python_reference(model, scanned):
    for row in scanned:
        expected = []
        for paragraph_index, paragraph in enumerate(
            re.split(r"(?<![^.!?\n])\n", row.text or "")
        ):
            words = re.findall(
                r"[^\W_]+", paragraph.lower().replace("licenc", "licens")
            )
            ngrams = {*words, *map(" ".join, pairwise(words))}
            for n, family in enumerate(model.families):
                logit = model.bias[n] + sum(
                    model.weights[ngram][n] for ngram in ngrams & model.weights.keys()
                )
                coverage = max(
                    len(ngrams & set(template)) / len(template)
                    for template in model.templates[family]
                )
                if logit > 0:
                    expected.append(
                        (
                            paragraph_index,
                            family,
                            pytest.approx(1 / (1 + math.exp(-logit))),
                            coverage,
                        )
                    )
        assert [finding[:4] for finding in row.findings] == expected


def test_tie_break_selects_alphabetically_last_family(spark, model):
    overrides = {
        "families": ["b", "a"],
        "bias": [-1.0] * 2,
        "weights": {"free": [3.0] * 2},
        "cues": ["free"],
    }
    tied_model = replace(model, **overrides, templates=dict.fromkeys("ab", [["free"]]))
    row = scan_licences(documents(spark, [(1, "free")]), tied_model).first()
    assert (row.licences, row.licence) == (["a", "b"], "b")


def test_prediction_is_unconfirmed_below_min_template_coverage(spark, model):
    garbled_docs = documents(spark, [(1, "\nrights reserved all rechte vorbehalten")])
    (finding,) = scan_licences(garbled_docs, model, min_coverage=0.9).first().findings
    assert (finding.paragraph, finding.family, finding.confirmed) == (
        1,
        "proprietary",
        False,
    )


def test_handles_empty_input_and_custom_notices(spark):
    empty_docs = documents(spark, [])
    model = train_licence_model(
        empty_docs, {"beerware": ["you can buy me a beer in return"]}
    )
    assert scan_licences(empty_docs, model).count() == 0
    beerware_docs = documents(spark, [(1, "If we meet, buy me a beer in return.")])
    assert scan_licences(beerware_docs, model).first().licence == "beerware"
    with pytest.raises(SettingsError):
        train_licence_model(empty_docs, {"wordless": ["..."]})
