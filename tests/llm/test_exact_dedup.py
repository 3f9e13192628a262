"""Removing repeated bytes and passages, against brute force and on cases worked out by hand."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linegauge.llm import parcels, queries, suffix_dedup
from linegauge.llm.arrays import bytes_and_offsets, substrings
from linegauge.llm.excerpts import ExcerptPacker, UnitBatch
from linegauge.llm.substring_dedup import remove_repeated_passages
from linegauge.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_stored_rows,
    generate_corpus_with_duplicates,
)
from tests.support import get_physical_plan


@pytest.fixture
def hot_anchors(monkeypatch) -> None:
    """Force skew handling on a small corpus: use many buckets and salt every frequent anchor by content."""
    monkeypatch.setattr(parcels, "BUCKET_TEXT_BYTES", 8_000)
    monkeypatch.setattr(parcels, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(parcels, "MIN_SAMPLED_KEYS", 2)


def test_byte_dedup_matches_brute_force(spark, corpus_dir):
    texts = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    assert collect_by_doc_id(
        queries.suffix_array_dedup(spark, corpus_dir)
    ) == brute_force.deduplicate_byte_spans(texts)


def test_passage_dedup_matches_brute_force(spark, corpus_dir):
    texts = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    assert collect_by_doc_id(
        queries.substring_dedup(spark, corpus_dir)
    ) == brute_force.deduplicate_passages(texts)


@pytest.mark.parametrize("length", [16, 50, 77])
def test_hot_key_salting_does_not_change_byte_dedup(spark, hot_anchors, length):
    texts = generate_corpus_with_duplicates(seed=length)
    rows = remove_repeated_bytes(documents(spark, texts), length).collect()
    actual = {
        row.doc_id: (
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            sha256(row.kept_bytes),
        )
        for row in rows
    }
    assert actual == brute_force.deduplicate_byte_spans(texts, length)


@pytest.mark.parametrize("window", [1, 7, 20])
def test_hot_key_salting_does_not_change_passage_dedup(spark, hot_anchors, window):
    texts = generate_corpus_with_duplicates(seed=window)
    rows = remove_repeated_passages(documents(spark, texts), window).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, sha256(row.kept_text)) for row in rows
    }
    assert actual == brute_force.deduplicate_passages(texts, window)


def test_duplicate_span_requires_fifty_bytes_and_cannot_cross_document_boundaries(
    spark,
):
    first = generate_text(random.Random(0), 30)[:50]
    second = generate_text(random.Random(1), 30)[:50]
    texts = [
        first,
        second,
        f"<{first}>",
        f"({first[:49]})",
        first[25:] + second[:25],
        f"{second}é"[1:],
        f"{second}è",
    ]
    rows = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts)).select(
            "doc_id", "removed_spans", "kept_bytes"
        )
    )
    assert {doc_id: row for doc_id, row in rows.items() if row[0]} == {
        2: ([(1, 51)], b"<>"),
        6: ([(0, 51)], b"\xa8"),
    }


def test_duplicate_passage_is_fully_removed_at_every_alignment(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, 20 + shift) for shift in range(12)]
    originals = [
        f"{'first ' * shift}{passage} one" for shift, passage in enumerate(passages)
    ]
    duplicates = [
        f"then again {passage.replace(' ', '  ')}\nother" for passage in passages
    ]
    result = remove_repeated_passages(documents(spark, originals + duplicates)).filter(
        "n_removed > 0"
    )
    expected = {
        12 + shift: ([(2, 22 + shift)], "then again other") for shift in range(12)
    }
    assert (
        collect_by_doc_id(result.select("doc_id", "removed_spans", "kept_text"))
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200).map(bytes),
    st.integers(1, 20),
)
def test_radix_sort_returns_only_tied_suffixes_in_order(data, depth):
    windows = brute_force.sliding_windows(data, depth)
    offsets = np.arange(len(windows))
    counts = Counter(windows)
    suffixes, groups = find_tied_suffixes(
        np.frombuffer(data + bytes(8), np.uint8), offsets, np.zeros_like(offsets), depth
    )
    assert [windows[offset] for offset in suffixes] == sorted(
        window for window in windows if counts[window] > 1
    )
    assert len(set(groups)) == sum(count > 1 for count in counts.values())


def test_hot_key_salting_prevents_bucket_skew_from_common_phrase():
    rng = random.Random(3)
    texts = pa.array(
        [
            f"{generate_text(rng, 3)} all rights are reserved by the owner {generate_text(rng, 3)}"
            for _ in range(3000)
        ]
    )
    (data, offsets), excerpts = bytes_and_offsets(texts), suffix_dedup._split_excerpts(
        texts, 50
    )
    units = UnitBatch(np.arange(3000), offsets, partial(substrings, data))
    anchors, counts = np.unique(excerpts["anchor"], return_counts=True)

    def get_max_bucket_fraction(hot_keys: np.ndarray) -> float:
        packer = ExcerptPacker(
            parcels.BucketPartitioner(100, hot_keys), 50, within_documents=False
        )
        packed = pa.Table.from_batches(
            list(packer.parcels(units, excerpts))
        ).drop_null()
        bucket_sizes = np.bincount(
            packed["bucket"],
            [len(payload) for payload in packed["payload"].to_pylist()],
        )
        return bucket_sizes.max() / bucket_sizes.sum()

    assert (
        get_max_bucket_fraction(anchors[:0]) > 0.1
        and get_max_bucket_fraction(anchors[counts > 30]) < 0.02
    )


def test_task_skips_hot_window_already_emitted_for_lower_doc_id():
    texts = pa.array([generate_text(random.Random(4), 30)])
    (data, offsets), excerpts = bytes_and_offsets(texts), suffix_dedup._split_excerpts(
        texts, 50
    )
    packer = ExcerptPacker(
        parcels.BucketPartitioner(4, np.unique(excerpts["anchor"])),
        50,
        within_documents=False,
    )

    def is_emitted(doc_id: int) -> bool:
        batches = packer.parcels(
            UnitBatch(np.array([doc_id]), offsets, partial(substrings, data)), excerpts
        )
        return any(len(batch.drop_null()) for batch in batches)

    assert list(map(is_emitted, [5, 6, 5, 2, 3])) == [True, False, True, True, False]


@pytest.mark.parametrize("bucket_count", [2, 500])
def test_packed_records_round_trip_with_and_without_compression(bucket_count):
    numbers = np.arange(1000)
    record_dtype = np.dtype([("number", "i8")])
    payloads = pa.array([b"%04d" % number for number in numbers])
    packed = parcels.pack_records(
        numbers % bucket_count,
        parcels.make_records(record_dtype, 1000, number=numbers),
        payloads,
    )
    assert set(packed["is_compressed"].to_pylist()) == {bucket_count == 2}
    records, data = parcels.unpack_records(pa.table(packed), record_dtype)
    assert sorted(records["number"]) == list(numbers)
    assert data.tobytes() == b"".join(
        b"%04d" % number for number in records["number"]
    ) + bytes(8)


def test_passage_dedup_reuses_text_shuffle(spark, tangled_dir, cluster_plans):
    result = queries.substring_dedup(spark, tangled_dir)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)
