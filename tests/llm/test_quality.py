import random
import re

import pytest

from linegauge.llm import queries
from linegauge.llm.quality import BAD, LabelModel, judge_quality, with_text_metrics
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, get_physical_plan


def test_quality_counts_match_brute_force(spark, corpus_dir):
    result = collect_by_doc_id(queries.weak_supervision_quality(spark, corpus_dir))
    expected = brute_force.expected_quality_counts(
        dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    )
    assert {doc_id: row[:6] for doc_id, row in result.items()} == expected
    assert not any(failed and kept for *_, failed, kept, _ in result.values())


def test_text_metrics_use_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(
            with_text_metrics(spark.range(1).selectExpr("string(id) text"))
        ),
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(10)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}

    def simulate_vote(true_label: int, accuracy: float) -> int:
        return (
            0
            if rng.random() < 0.3
            else true_label if rng.random() < accuracy else -true_label
        )

    true_labels = rng.choices([1, -1], [7, 3], k=20_000)
    votes = [
        [simulate_vote(true_label, accuracy) for accuracy in accuracies.values()]
        for true_label in true_labels
    ]
    model = LabelModel.fit(create_df(spark, votes, "a int, b int, c int, d int"))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.02
    ) and model.good_share == pytest.approx(0.7, abs=0.02)


def test_rejects_low_quality_text_but_tolerates_single_negative_vote(spark):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, 80) for _ in range(200)]
    text_without_function_words = " ".join(
        word for word in generate_text(rng, 120).split() if len(word) > 3
    )
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}###",
        lambda w: f"{w} |",
        lambda w: f"{w} " * 6,
    ]
    low_quality_texts = [
        " ".join(map(corrupt, generate_text(rng, 40).split()))
        for corrupt in corruptions
        for _ in range(10)
    ]
    rows = {
        row.doc_id: row
        for row in judge_quality(
            documents(
                spark, [text_without_function_words, *clean_texts, *low_quality_texts]
            )
        ).collect()
    }
    assert rows[0].votes.function_words == BAD
    assert [rows[doc_id].kept for doc_id in sorted(rows)] == [True] * 201 + [False] * 40


def test_predictions_match_unseen_ground_truth_labels(spark, medium_dir):
    predictions_df = queries.weak_supervision_quality(spark, medium_dir).where(
        "NOT base_failed"
    )
    confusion_df = (
        predictions_df.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
        .groupBy("quality", "kept")
        .count()
    )
    counts = {(quality, kept): count for quality, kept, count in confusion_df.collect()}
    assert (1, False) not in counts and counts.get((0, True), 0) <= 0.05 * counts[
        0, False
    ]
