import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linegauge.llm import queries
from linegauge.llm.decontamination import (
    find_contamination,
    longest_matches,
    suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    SCHEMAS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, create_df, get_physical_plan


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_array_is_sorted(tokens):
    tokens = [*tokens, 3]
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


def test_contamination_matches_brute_force_without_shuffle(spark, corpus_dir):
    texts = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    expected = brute_force.expected_contamination(
        texts, read_stored_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    result = queries.benchmark_decontamination(spark, corpus_dir)
    assert collect_by_doc_id(result, 5) == expected and any(
        row[-1] for row in expected.values()
    )
    assert "Exchange" not in get_physical_plan(result)


def test_result_is_independent_of_benchmark_block_size(spark, tangled_dir):
    docs, benchmark = (
        queries.read_table(spark, tangled_dir, name)
        for name in ("documents", "benchmark")
    )
    assert collect_by_doc_id(
        find_contamination(docs, benchmark, block_bytes=4000)
    ) == collect_by_doc_id(find_contamination(docs, benchmark))


def test_ngram_size_short_items_match_offsets_and_five_percent_threshold(spark):
    rng = random.Random(8)
    item = generate_text(rng, 30).replace(".", "").split()
    benchmark = create_df(
        spark,
        [(10, " ".join(item)), (9, "Two words!"), (8, "?!")],
        SCHEMAS["benchmark"],
    )
    texts = [
        f"two-WORDS then {', '.join(item[4:24])}",
        " ".join(item[:12]),
        f"{' '.join(item[:13])} {generate_text(rng, 247)}",
        f"{' '.join(item[:13])} {generate_text(rng, 248)}",
    ]
    result = find_contamination(documents(spark, texts), benchmark)
    assert collect_by_doc_id(
        result.select(
            "doc_id", "hit_spans", "item_ids", "longest_match", "contaminated"
        )
    ) == {
        0: ([(0, 2), (3, 23)], ["10", "9"], (20, 3, "10", 4), True),
        1: ([], [], None, False),
        2: ([(0, 13)], ["10"], (13, 0, "10", 0), True),
        3: ([(0, 13)], ["10"], (13, 0, "10", 0), False),
    }


def test_longest_match_per_suffix_matches_brute_force(spark):
    rng = random.Random(9)
    texts, items = (
        [rng.choices("abc", k=rng.randrange(30)) for _ in range(count)]
        for count in (40, 5)
    )
    items[0].append("unseen")
    expected = []
    for item_id, item in enumerate(items):
        for item_start in range(len(item)):
            matches = [
                (-length, doc_id, start)
                for length in range(1, len(item) - item_start + 1)
                for doc_id, words in enumerate(texts)
                for start, window in enumerate(
                    brute_force.sliding_windows(words, length)
                )
                if window == item[item_start : item_start + length]
            ]
            expected += [
                (str(item_id), item_start, -neg_length, doc_id, start)
                for neg_length, doc_id, start in sorted(matches)[:1]
            ]
    benchmark = create_df(spark, enumerate(map(" ".join, items)), SCHEMAS["benchmark"])
    assert_same_rows(
        longest_matches(
            documents(spark, [" ".join(words) for words in texts]), benchmark
        ),
        expected,
    )
