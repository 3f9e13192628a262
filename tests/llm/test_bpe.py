import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linegauge.llm import queries
from linegauge.llm.bpe import Merges, Vocabulary, decode_tokens, encode_texts
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_stored_rows,
)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.default_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def test_merges_apply_by_lowest_rank_then_leftmost_position():
    merges = Merges([(1, 2, 12), (1, 1, 11), (11, 12, 99)], tokens=100)
    assert merges.apply([1, 1, 1]) == [11, 1]
    assert merges.apply([1, 1, 2]) == [1, 12]
    assert merges.apply([1, 1, 1, 2, 1]) == [99, 1]
    assert merges.apply([]) == []


def test_document_tokens_match_tokenizers_library(spark, corpus_dir, library):
    expected = {}
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = (
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
    assert collect_by_doc_id(queries.bpe_round_trip(spark, corpus_dir)) == expected


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["'s", "'ll", " ", "\n", "\x1c", "\x85", "<|endoftext|>"])
    ).map("".join)
)
def test_encode_matches_library_and_round_trips(vocabulary, library, text):
    assert vocabulary.encode(text) == pack_token_ids(
        library.encode(text, add_special_tokens=False).ids
    )
    assert vocabulary.decode(pa.array([vocabulary.encode(text)])) == [text]


@pytest.mark.parametrize(
    "points", [range(0xD800), range(0xE000, 0x10000), range(0x10000, 0x34000, 3)]
)
def test_pretokenization_matches_library_across_code_points(
    vocabulary, library, points
):
    text = "".join(f"{chr(code_point)}'s  " for code_point in points)
    assert vocabulary.encode(text) == pack_token_ids(
        library.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 60_000)))
def test_decode_matches_library_for_arbitrary_ids(vocabulary, library, ids):
    assert vocabulary.decode(pa.array([pack_token_ids(ids)])) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_encodes_very_long_word(vocabulary, library):
    text = "abracadabra" * 20_000
    assert vocabulary.encode(text) == pack_token_ids(
        library.encode(text, add_special_tokens=False).ids
    )


def test_stored_tokens_decode_to_original_text(spark, vocabulary):
    decoded_df = decode_tokens(
        encode_texts(documents(spark, EDGE_CASE_TEXTS), vocabulary).drop("text"),
        vocabulary,
    )
    assert collect_by_doc_id(decoded_df.select("doc_id", "decoded")) == {
        n: (text or "",) for n, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
