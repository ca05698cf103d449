"""Tests for license detection on synthetic notices worded differently from the training data."""

import re
import textwrap

import pytest

from sensorframe.llm.license_model import train_license_model
from sensorframe.llm.licenses import (
    document_licenses,
    license_paragraphs,
    scan_licenses,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import column, documents, generate_text
from tests.tables import create_dataframe

HELD_OUT_NOTICES = {
    "You may use, share and change this package as the MIT licence allows.": "mit",
    "// SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining": "mit",
    'Licensed to you under the Apache License, Version 2.0 (the "License"); you may not use it otherwise.': "apache",
    "# SPDX-License-Identifier: Apache-2.0": "apache",
    "Our code ships with a BSD 3-Clause license, see COPYING.": "bsd",
    "The firmware is covered by version 2 of the GNU General Public License.": "gpl",
    "These bindings fall under the GNU Lesser General Public License, version 2.1 or later.": "lgpl",
    "The server is offered under the GNU Affero General Public License v3.": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photo by A. Example, CC BY 4.0, via the town archive.": "cc_by",
    "Content is shared under CC BY-SA 3.0 unless otherwise noted.": "cc_by_sa",
    "Course notes come with a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc_by_nc",
    "Figure reused from the journal (CC BY-ND 2.0).": "cc_by_nd",
    "The data set is published as CC0 1.0 Universal.": "public_domain",
    "© 1999-2024 Example Widgets Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
TEXTS_WITHOUT_NOTICE = [
    "Mit freundlichen Grüßen, und mit Dank.",
    "My fishing license expired, so I spent the week reading about Apache helicopters.",
    "The general told the public that all seats were reserved.",
    "Distributed under the Eclipse Public License 2.0.",
    "Licensed under the Example Corp Evaluation License.",
    "A license from MIT lets the firm use the patent.",
]


def test_classifies_held_out_notices_and_labels_other_text_unknown(
    spark, license_model
):
    predictions = column(
        scan_licenses(
            documents(spark, [*HELD_OUT_NOTICES, *TEXTS_WITHOUT_NOTICE]), license_model
        ),
        "license",
    )
    correct = [
        prediction == family
        for prediction, family in zip(predictions, HELD_OUT_NOTICES.values())
    ]
    assert sum(correct) >= 0.9 * len(correct)
    assert all(
        is_correct or prediction == "unknown"
        for prediction, is_correct in zip(predictions, correct)
    )
    assert predictions[len(HELD_OUT_NOTICES) :] == ["unknown"] * len(
        TEXTS_WITHOUT_NOTICE
    )


def test_selects_most_restrictive_license_regardless_of_position(spark, license_model):
    text = ".\n".join(
        [
            "Released under the MIT License",
            *generate_text(0, 120_000).split("\n"),
            "Licensed under CC BY-NC 4.0",
        ]
    )
    duplicates_df = documents(spark, [text, text], ids=[1, 1])
    assert collect_sorted_rows(
        license_paragraphs(duplicates_df, license_model),
        "paragraph",
        "family",
        "template",
        "similarity",
    ) == [
        (0, "mit", "MIT License", 1.0),
        (10_001, "cc_by_nc", "CC BY-NC 4.0", 1.0),
    ]
    assert collect_sorted_rows(
        scan_licenses(duplicates_df, license_model), "license", "terms", "families"
    ) == [("cc_by_nc", "non_commercial", ["cc_by_nc", "mit"])]


def test_wrapped_notices_are_parsed_as_paragraphs_and_override_all_rights_reserved(
    spark, license_model
):
    notices = [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "This library is offered under the terms of the GNU Lesser General Public License.",
    ]
    wrapped_notices = [
        f"Copyright Example Ltd.\nAll rights reserved.\n\n{textwrap.fill(text, 20)}"
        for text in notices
    ]
    assert column(
        scan_licenses(documents(spark, wrapped_notices), license_model), "license"
    ) == ["bsd", "lgpl"]


def test_prediction_without_matching_template_is_counted_as_unconfirmed(
    spark, license_model
):
    ambiguous_df = documents(
        spark, ["This work is licensed under the GNU Affero General terms."]
    )
    assert collect_sorted_rows(
        scan_licenses(ambiguous_df, license_model), "license", "n_unconfirmed"
    ) == [("unknown", 1)]


def test_probabilities_are_calibrated_to_label_frequency(spark):
    examples = [
        ("house" if i % 10 < 7 else "unknown", f"house terms apply n{i}")
        for i in range(1000)
    ]
    examples += [("unknown", f"nice weather n{i}") for i in range(300)]
    model = train_license_model(
        create_dataframe(spark, "family string, paragraph string", examples),
        [("house", "house terms")],
    )
    [(family, probability)] = collect_sorted_rows(
        license_paragraphs(
            documents(spark, ["House terms apply.", "Nice weather."]), model
        ),
        "family",
        "probability",
    )
    assert family == "house" and 0.6 < probability < 0.8


def test_training_without_examples_raises(spark):
    with pytest.raises(ValueError, match="examples"):
        train_license_model(
            create_dataframe(spark, "family string, paragraph string", [("mit", None)]),
            [("mit", "MIT License")],
        )


def test_corpus_scan_uses_only_built_in_functions(spark, corpus, corpus_rows):
    family_by_phrase = {
        "MIT License": "mit",
        "Apache License": "apache",
        "GNU General": "gpl",
        "CC BY-NC": "cc_by_nc",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    expected = [
        sorted(
            family
            for phrase, family in family_by_phrase.items()
            if phrase in row["text"]
        )
        for row in corpus_rows
    ]
    licenses_df = document_licenses(spark, corpus)
    assert any(expected) and column(licenses_df, "families") == expected
    assert not re.search("Python|Pandas|Arrow|UDF|RDD", get_physical_plan(licenses_df))
