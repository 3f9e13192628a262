"""Brute-force reference versions of the exact operators. Each takes ``{doc_id: text}`` and returns results by id."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Texts = dict[int, str | None]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(sequence, window_size: int) -> list:
    return [
        sequence[start : start + window_size]
        for start in range(len(sequence) - window_size + 1)
    ]


def deduplicate_byte_spans(texts: Texts, length: int = 50) -> dict[int, tuple]:
    """Return the counts of bytes, removed bytes and removed spans, and the hash of the remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removed = sliding_windows(data, length), bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = b"\1" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed),
            sum(is_removed for is_removed, _ in groupby(removed)),
            sha256(deduplicated),
        )
    return results


def deduplicate_passages(texts: Texts, ngram_size: int = 20) -> dict[int, tuple]:
    """Return the counts of words and removed words, and the hash of the remaining text."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = tuple(split_words(texts[doc_id])), set()
        for start, ngram in enumerate(sliding_windows(words, ngram_size)):
            if ngram in seen:
                removed.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduplicated = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id] = (len(words), len(removed), sha256(deduplicated))
    return results


def extract_alphanumeric_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_contamination(
    texts: Texts, items: list[tuple], ngram_size: int = 13
) -> dict[int, tuple]:
    """Return the counts of words, matched words and matched items, the item id hash and the contamination flag."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := extract_alphanumeric_words(text):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = extract_alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        results[doc_id] = (
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        )
    return results


def expected_near_duplicates(texts: Texts, percent: int = 85) -> dict[int, tuple]:
    """Return the shingle count, the minimum id in the connected component and whether the document has that id."""
    shingles, shingle_index = {}, defaultdict(list)
    for doc_id in sorted(texts):
        words = tuple(split_words(ascii_lower(texts[doc_id])))
        shingles[doc_id] = (
            set(sliding_windows(words, min(5, len(words)))) if words else set()
        )
        for shingle in shingles[doc_id]:
            shingle_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, shingle_index.values()))
        for pair in combinations(ids, 2)
    }:
        if clusters[a] is not clusters[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= percent * len(shingles[a] | shingles[b]):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(cluster), min(cluster) == doc_id)
        for doc_id, cluster in clusters.items()
    }


def expected_quality_counts(texts: Texts) -> dict[int, tuple]:
    """Count words, word characters, symbols, repeated lines and repeated words, and flag basic quality failures."""
    results = {}
    for doc_id, text in texts.items():
        words = tuple(split_words(text))
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = sliding_windows(words, 8)
        counts = Counter(ngrams)
        repeated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        symbols = sum(character in "#*$%&|<>" for character in text or "")
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        repeated_lines = len(lines) - len(set(lines))
        results[doc_id] = (
            len(words),
            len("".join(words)),
            symbols,
            repeated_lines,
            len(repeated),
            failed,
        )
    return results
