import random

import numpy as np
import pyarrow as pa
import pytest

from linegauge.llm import queries
from linegauge.llm.minhash import FALSE_NEGATIVE_RATE, MinHash
from linegauge.llm.near_duplicates import group_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
    read_stored_rows,
    generate_corpus_with_duplicates,
)


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    texts = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    assert collect_by_doc_id(
        queries.minhash_near_dedup(spark, corpus_dir)
    ) == brute_force.expected_near_duplicates(texts)


def test_clusters_stay_connected_across_many_tiles(spark, cluster_plans):
    rng = random.Random(4)
    texts = generate_corpus_with_duplicates(seed=4)
    mutated_text = generate_text(rng, 90)
    template = generate_text(rng, 80)
    for doc_id in rng.sample(range(5000, 5060), 60):
        texts[doc_id] = mutated_text = mutate_text(rng, mutated_text, 1)
    texts |= {
        6000 + n: f"{template} {generate_text(rng, rng.randint(5, 30))}"
        for n in range(60)
    }
    result = group_near_duplicates(documents(spark, texts), tile_shingles=2000).drop(
        "text"
    )
    expected = brute_force.expected_near_duplicates(texts, percent=80)
    assert {expected[doc_id][1] for doc_id in range(5000, 5060)} == {5000}
    assert collect_by_doc_id(result) == expected


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_text(random.Random(5), 104).split()
    below_threshold = generate_text(random.Random(6), 104).split()
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
        )
    ] + ["A  b", "a\nB", "É", "é", "", ""]
    result = collect_by_doc_id(
        group_near_duplicates(documents(spark, texts), MinHash(0.85)).select(
            "doc_id", "component_id"
        )
    )
    assert [result[doc_id][0] for doc_id in range(10)] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


def test_signatures_estimate_jaccard_similarity():
    rng, errors = random.Random(7), []
    for shared_shingles in range(10, 100):
        words = generate_text(rng, 104).split()
        signatures = (
            MinHash()
            .sketch(
                pa.array([" ".join(words), " ".join(words[: shared_shingles + 4])])
            )[2]
            .to_pylist()
        )
        errors.append(
            np.mean([a == b for a, b in zip(*signatures)]) - shared_shingles / 100
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_band_size_bounds_false_negative_rate(threshold):
    rows_per_band = MinHash(threshold).band_rows
    assert (
        rows_per_band > 1
        and (1 - threshold**rows_per_band) ** (256 // rows_per_band)
        <= FALSE_NEGATIVE_RATE
    )
