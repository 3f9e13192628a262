"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Token ids are packed as little-endian unsigned 32-bit integers, the layout that training data loaders memory-map.
Read them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

import json
import re
import struct
from collections.abc import Callable, Iterable, Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.arrays import to_binary_array, bytes_and_offsets
from linegauge.llm.frames import with_arrow_columns

# The byte-level pre-tokenization regex, which splits a text into pre-tokens that are merged independently.
# The placeholders take the Unicode letter, number and whitespace character classes.
_PRETOKEN_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NON_BMP_PATTERN = re.compile(r"[\U00010000-\U0010ffff]")
# Limits the size of the vocabulary, which is sent to every task.
MAX_TOKENS = 1 << 20
_MAX_CACHED_PRETOKENS = 1_000_000
_MAX_CACHED_PRETOKEN_LENGTH = 48


class Merges:
    """BPE merge rules, given in rank order as (left id, right id, merged id) tuples."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], tokens: int):
        # A heap entry is a single integer: the rank in the high bits and the left symbol's position in the low 32 bits.
        self._ranks: list[dict[int, int]] = [{} for _ in range(tokens)]
        self._results = [None]
        for rank, (left, right, merged) in enumerate(merges, start=1):
            self._ranks[left][right] = rank << 32
            self._results.append(merged)

    def apply(self, symbols: Iterable[int]) -> list[int]:
        """Apply merges until none match, lowest rank first, breaking ties by leftmost position.

        Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Stale heap entries are skipped
        when popped, so a pre-token of n bytes takes O(n log n) time.
        """
        ranks, merged_ids, symbols = self._ranks, self._results, [*symbols, None]
        positions = range(len(symbols) - 1)
        prev_pos = [-1, *positions]
        next_pos = [*range(1, len(symbols))]
        current_entries = [
            ranks[symbols[left]].get(symbols[left + 1], 0) | left for left in positions
        ]
        heap = [entry for entry in current_entries if entry > 0xFFFFFFFF]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            if current_entries[left] != entry:
                continue
            removed_pos = next_pos[left]
            merged = symbols[left] = merged_ids[entry >> 32]
            symbols[removed_pos] = current_entries[removed_pos] = None
            right = next_pos[left] = next_pos[removed_pos]
            prev_pos[right] = left
            if rank := ranks[merged].get(symbols[right]):
                current_entries[left] = entry = rank | left
                heappush(heap, entry)
            if left:
                previous = prev_pos[left]
                rank = ranks[symbols[previous]].get(merged, 0)
                current_entries[previous] = entry = rank | previous
                if rank:
                    heappush(heap, entry)
        return [symbol for symbol in symbols if symbol is not None]


class _PretokenCache(dict):
    """A bounded cache mapping pre-tokens to packed token ids, which are computed on a cache miss."""

    def __init__(self, byte_ids: Sequence[int], merges: Merges):
        super().__init__()
        self._byte_ids, self._merges = byte_ids, merges

    def __missing__(self, piece: str) -> bytes:
        ids = self._merges.apply(map(self._byte_ids.__getitem__, piece.encode()))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _MAX_CACHED_PRETOKENS:
            self.clear()
        if len(piece) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[piece] = packed
        return packed


def _compile_pretoken_pattern(code_point_limit: int) -> re.Pattern:
    """Compile the pre-tokenization regex for code points below ``code_point_limit``, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000:code_point_limit]
    characters = pa.array(code_points.astype("<u4").view("<U1"))

    def build_char_class(predicate: Callable[[pa.Array], pa.Array]) -> str:
        edges = np.flatnonzero(
            np.diff(np.asarray(predicate(characters)), prepend=False, append=False)
        )
        return "".join(
            f"{chr(code_points[start])}-{chr(code_points[end - 1])}"
            for start, end in edges.reshape(-1, 2)
        )

    return re.compile(
        _PRETOKEN_PATTERN_TEMPLATE.format(
            L=build_char_class(pc.utf8_is_alpha),
            N=build_char_class(pc.utf8_is_numeric),
            S=_WHITE_SPACE,
        )
    )


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class Vocabulary:
    """A BPE vocabulary: token bytes by id, merges by rank, and special tokens that are never split."""

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        id_to_bytes = {token_id: token for token, token_id in tokens.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        if max(id_to_bytes) >= MAX_TOKENS:
            raise ValueError(f"token ids must be below {MAX_TOKENS}")
        merge_rules = Merges(
            ((tokens[a], tokens[b], tokens[a + b]) for a, b in merges),
            max(id_to_bytes) + 1,
        )
        self._pieces = _PretokenCache(
            [tokens[bytes([byte])] for byte in range(256)], merge_rules
        )
        # The last entry is an empty placeholder for out-of-range ids.
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self._special = {
            token: struct.pack("<I", token_id)
            for token, token_id in special_tokens.items()
        }
        special_regex = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")
        # Both patterns split BMP-only text identically. The first is several times faster, so it is used when possible.
        self._basic_pattern = _compile_pretoken_pattern(0x10000)
        self._full_pattern = _compile_pretoken_pattern(0x110000)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE vocabulary from a ``tokenizers`` JSON file. Other kinds raise ``ValueError``."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        model = config["model"]
        char_to_byte = _unicode_to_bytes()
        token_to_bytes = {
            token: bytes(map(char_to_byte.get, token))
            for token in model["vocab"]
            if token not in special_tokens
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = {
            token_bytes: model["vocab"][token]
            for token, token_bytes in token_to_bytes.items()
        }
        return cls(
            tokens,
            [(token_to_bytes[left], token_to_bytes[right]) for left, right in pairs],
            special_tokens,
        )

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        packed = []
        pattern = (
            self._full_pattern if _NON_BMP_PATTERN.search(text) else self._basic_pattern
        )
        for part in self._special_pattern.split(text):
            if part in self._special:
                packed.append(self._special[part])
            else:
                packed += map(self._pieces.__getitem__, pattern.findall(part))
        return b"".join(packed)

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each row of packed token ids. Unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = bytes_and_offsets(packed_ids)
        if (offsets % 4).any():
            raise ValueError("packed token ids take four bytes each")
        ids = np.minimum(data.view("<u4"), len(self._spellings) - 1)
        token_bytes, token_offsets = bytes_and_offsets(self._spellings.take(ids))
        return [
            row.decode(errors="replace")
            for row in to_binary_array(
                token_bytes, token_offsets[offsets // 4]
            ).to_pylist()
        ]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and packed ``token_ids``, plus the round-tripped text ``decoded`` if ``decode_again`` is set.

    No tokens are inserted, and there is no truncation or padding. A special token that appears in a text is encoded
    as its own id. Empty and null texts have no tokens. Does not shuffle.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = pa.array(map(vocabulary.encode, texts.to_pylist()), pa.binary())
        columns = [pc.divide(pc.binary_length(ids), 4), ids]
        return [*columns, vocabulary.decode(ids)] if decode_again else columns

    return with_arrow_columns(
        docs,
        encode_batch,
        "n_tokens long, token_ids binary"
        + (", decoded string" if decode_again else ""),
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``decoded`` column. Null ids decode to an empty string."""
    ids = F.coalesce("token_ids", F.lit(b""))
    return with_arrow_columns(
        encoded_df, lambda packed: [vocabulary.decode(packed)], "decoded string", [ids]
    )
