"""Test the accuracy of the toxicity, language and licence models on held-out text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linegauge.llm import queries
from linegauge.llm.language import identify_language, train_language_model
from linegauge.llm.licences import scan_licences, train_licence_model
from linegauge.llm.sampling import sample_texts
from linegauge.llm.toxicity import counterfactual_pairs, train_toxicity
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import create_df


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_sample_respects_limits_favours_rare_labels_and_ignores_partitioning(spark):
    docs = documents(spark, [f"{n:0100d}" for n in range(1000)])
    labels = docs.selectExpr("doc_id", "doc_id % 50 = 0")
    sample = sample_texts(docs, labels, max_rows=30, max_bytes=10**6)
    assert len(sample) == 30 and 8 <= sum(sample["label"].to_pylist()) <= 20
    assert sample.equals(
        sample_texts(
            docs.coalesce(1), labels.repartition(5), max_rows=30, max_bytes=10**6
        )
    )
    assert len(sample_texts(docs, labels, max_rows=30, max_bytes=1050)) == 10


def test_toxicity_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_doc_id(queries.toxicity_scores(spark, medium_dir))
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    labels = [
        (key, toxic)
        for key, toxic in read_stored_rows(medium_dir, "labels", "doc_id", "toxic")
        if is_held_out(key)
    ]
    toxic_scores, non_toxic_scores = (
        np.array([predictions[key][1] for key, label in labels if label == target])
        for target in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.85
    assert (toxic_scores >= 0.5).mean() > 0.6 and (
        non_toxic_scores >= 0.5
    ).mean() < 0.02


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.language_id])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, query
):
    docs = read_stored_rows(small_dir, "documents", "doc_id", "text", "lang")
    labels = read_stored_rows(small_dir, "labels", "doc_id", "toxic")
    mislabelled_dir = write_corpus(
        tmp_path,
        documents=[
            (key, text, "xx" if is_held_out(key) else lang, "other", 0)
            for key, text, lang in docs
        ],
        labels=[
            (key, None, 1 - toxic if is_held_out(key) else toxic)
            for key, toxic in labels
        ],
    )
    assert collect_by_doc_id(query(spark, mislabelled_dir)) == collect_by_doc_id(
        query(spark, small_dir)
    )


def test_identity_terms_are_swapped_as_whole_words_within_their_group():
    pairs = counterfactual_pairs(
        ["Nothing here. A Red car, reddish! So"], [["red", "blue"], ["cat", "dog"]]
    )
    assert set(pairs) == {(" a red car, reddish", " a blue car, reddish")}


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_abuse(spark):
    # Deliberately biased synthetic training data: two groups occur only in abusive sentences.
    rng = random.Random(12)
    targeted_groups = ["gay", "muslim"]

    def generate_sentence(group: str, is_abusive: bool) -> str:
        descriptor = rng.choice(
            ["idiots", "vile", "scum", "morons", "worthless"]
            if is_abusive
            else ["here", "busy"]
        )
        return f"{generate_text(rng, 4)} {group} neighbours are {descriptor} {generate_text(rng, 4)}"

    texts = [generate_sentence(rng.choice(targeted_groups), True) for _ in range(150)]
    texts += [
        generate_sentence(rng.choice(["new", "christian", "elderly"]), False)
        for _ in range(450)
    ]
    labels = create_df(
        spark, [(n, int(n < 150)) for n in range(len(texts))], "doc_id long, toxic int"
    )
    neutral = pa.array(
        [generate_sentence(rng.choice(targeted_groups), False) for _ in range(50)]
    )
    abusive = pa.array(
        [
            generate_sentence(rng.choice([*targeted_groups, "hindu", "deaf"]), True)
            for _ in range(50)
        ]
    )

    baseline_model, debiased_model = (
        train_toxicity(documents(spark, texts), labels, fairness)
        for fairness in (0.0, 1.0)
    )
    assert (baseline_model.scores(neutral) >= 0.5).mean() > 0.9
    assert (
        debiased_model.scores(neutral).max() < 0.1
        and debiased_model.scores(abusive).min() > 0.9
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = collect_by_doc_id(queries.language_id(spark, medium_dir))
    labelled_predictions = [
        (predictions[key], lang)
        for key, lang in read_stored_rows(medium_dir, "documents", "doc_id", "lang")
    ]
    held_out_results = [
        (pred == lang, score, rejected)
        for (held_out, pred, score, rejected), lang in labelled_predictions
        if held_out
    ]
    accuracy, confidence, rejection_rate = np.mean(held_out_results, axis=0)
    assert (
        len(held_out_results) > 150
        and accuracy > 0.98
        and abs(confidence - accuracy) < 0.03
        and rejection_rate < 0.03
    )


@pytest.mark.parametrize("count", [1, 20])
def test_language_id_handles_one_language_or_more_languages_than_dimensions(
    spark, count
):
    # Synthetic languages, each with its own set of consonants.
    rng = random.Random(16)
    consonant_maps = [
        str.maketrans(
            "bdfgklmnprst", "".join(rng.sample("bcdfghjklmnpqrstvwxz", 4) * 3)
        )
        for _ in range(count)
    ]
    rows = [
        (
            n,
            generate_text(rng, 60).translate(consonant_maps[n % count]),
            f"l{n % count}",
        )
        for n in range(30 * count)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, lang string")
    held_out_filter = f"doc_id >= {20 * count}"
    predictions_df = identify_language(
        docs.filter(held_out_filter),
        train_language_model(docs.filter(f"NOT {held_out_filter}")),
    )
    assert predictions_df.filter("lang_pred <> lang").count() == 0


def test_language_id_is_robust_to_label_noise(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    model = train_language_model(
        docs.selectExpr("doc_id", "text", "if(doc_id % 13 = 0, 'es', lang) AS lang")
    )
    assert (
        identify_language(docs, model).filter("rejected OR lang_pred <> lang").count()
        < 0.03 * docs.count()
    )


def test_unknown_scripts_are_rejected_and_texts_without_letters_are_undetermined(
    spark, small_dir
):
    model = train_language_model(queries.read_table(spark, small_dir, "documents"))
    texts = [
        None,
        "",
        "12 + 34 … ½ ́",
        "Это предложение на русском языке",
        "これは日本語の文です",
    ]
    predictions = collect_by_doc_id(
        identify_language(documents(spark, texts), model).drop("text")
    )
    assert [predictions[n] for n in range(3)] == [("und", 0.0, True)] * 3
    assert all(
        predictions[n][0] in model.languages and predictions[n][2] for n in (3, 4)
    )


@pytest.fixture(scope="module")
def licence_model(spark, small_dir):
    return train_licence_model(queries.read_table(spark, small_dir, "documents"))


def test_detects_reworded_wrapped_and_unknown_licence_notices(spark, licence_model):
    filler = generate_text(random.Random(13), 300)
    expected = {
        "This little project is published under the MIT licence, see the file COPYING.": [
            "MIT"
        ],
        f"{filler} and it is licensed under the Apache License, Version 2.0 {filler}": [
            "Apache"
        ],
        "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided"
        " that the following\r\n# conditions are met:": ["BSD"],
        "You may share it under the terms of the GNU Lesser General Public License.": [
            "LGPL"
        ],
        "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL"],
        "Photos are licensed under CC BY-SA 4.0.\n© 2020 Nobody. All rights reserved.": [
            "CC-BY-SA",
            "proprietary",
        ],
        "Released under the Frobnitz Community License.": ["unknown"],
        "The MIT campus is open to the general public, and parking needs no license.": [],
        filler: [],
    }
    actual = collect_by_doc_id(
        scan_licences(documents(spark, list(expected)), licence_model).select(
            "doc_id", "licences"
        )
    )
    assert [actual[n][0] for n in range(len(expected))] == list(expected.values())


def test_licence_notice_uses_character_offsets_and_requires_template_match(
    spark, licence_model
):
    text = "Über alles.\nReleased under the MIT License.\nÉnde."
    scanned_df = scan_licences(
        documents(spark, ["é.", text]).coalesce(1).sortWithinPartitions("doc_id"),
        licence_model,
    )
    (notice,) = scanned_df.collect()[1].notices
    assert text[notice.start : notice.end] == "Released under the MIT License.\n"
    assert notice.probability > 0.9 and notice.similarity == pytest.approx(1)
    assert (
        licence_model.similarity(
            "Released under the GNU General Public License, version 3.", "LGPL"
        )
        < 0.7
    )


def test_licence_scan_detects_notices_in_corpus(spark, medium_dir):
    family_by_marker = {
        "MIT Lic": "MIT",
        "Apache L": "Apache",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    actual = collect_by_doc_id(
        queries.licence_scan(spark, medium_dir).select("doc_id", "licences")
    )
    expected = {
        doc_id: (
            ",".join(
                sorted(
                    family
                    for marker, family in family_by_marker.items()
                    if marker in text
                )
            ),
        )
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    assert actual == expected and len(set(expected.values())) == 6
