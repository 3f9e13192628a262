"""Replace PII and secrets with keyed surrogates that are consistent across the corpus.

A candidate surrogate is generated for each distinct entity, and Spark checks all candidates for collisions at once.
A candidate that equals a real value in the corpus or another entity's surrogate is rejected, and its entity is
retried. The mapping is therefore one-to-one, and no detected value leaks as another entity's surrogate.
"""

import hashlib
from functools import partial, reduce
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.frames import columns_except, text_or_empty, with_arrow_columns
from linegauge.llm.pii_detection import Mention, find_mentions, replace_mentions
from linegauge.llm.surrogates import ATTEMPTS_PER_LENGTH, make_surrogate, match_format
from linegauge.operators.lookup import lookup
from linegauge.sources.scratch import materialize

# Spark redacts settings with "secret" in their name from its logs.
SECRET_CONFIG_KEY = "spark.linegauge.pii.secret"
_MAX_ROUNDS = 64
_MENTIONS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"
_REPLACEMENTS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``mentions``: the character offsets, kind and normalised value of each PII mention, in text order."""
    return with_arrow_columns(
        docs, lambda texts: [find_mentions(texts)], f"mentions {_MENTIONS_TYPE}"
    )


def _generate_surrogate_candidates(
    values: pa.Array, kinds: pa.Array, key: bytes, attempts: range
) -> list:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return [
        [
            [make_surrogate(key, kind, value, attempt) for attempt in attempts]
            for kind, value in entities
        ]
    ]


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that differs from every entity's value.

    When two entities collide on a surrogate, it goes to the one that sorts first. An entity with no collisions gets
    the same surrogate in every corpus under the same key.
    """
    entities = pending = materialize(entities.select("kind", "value").distinct())
    reserved = entities.select(F.col("value").alias("surrogate"))
    assigned = []
    attempts = range(1)
    for _ in range(_MAX_ROUNDS):
        generate = partial(_generate_surrogate_candidates, key=key, attempts=attempts)
        candidates = with_arrow_columns(
            pending,
            generate,
            "proposals array<string>",
            [F.col("value"), F.col("kind")],
        )
        candidates = candidates.select(
            "kind", "value", F.posexplode("proposals").alias("attempt", "surrogate")
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        preferred = available.groupBy("kind", "value").agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted = preferred.groupBy("surrogate").agg(
            F.min(F.struct("kind", "value")).alias("entity")
        )
        assigned.append(materialize(accepted.select("entity.*", "surrogate")))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.unionByName(assigned[-1].select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_LENGTH // 2)
    raise RuntimeError(
        "some format has more entities than there are free surrogates for it"
    )


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> list:
    rewritten, replacements = [], []
    for text, entries in zip(texts.to_pylist(), edits.to_pylist()):
        mentions = [
            Mention(entry["start"], entry["end"], entry["kind"], entry["surrogate"])
            for entry in entries
        ]
        formatted = [
            match_format(text[start:end], kind, surrogate)
            for start, end, kind, surrogate in mentions
        ]
        shifts = [
            0,
            *accumulate(
                len(new) - (old.end - old.start)
                for old, new in zip(mentions, formatted)
            ),
        ]
        rewritten.append(replace_mentions(text, mentions, formatted))
        span_shifts = zip(mentions, pairwise(shifts))
        replacements.append(
            [
                (old.start + before, old.end + after, old.kind)
                for old, (before, after) in span_shifts
            ]
        )
    return [rewritten, replacements]


def _derive_key_from_corpus(texts: DataFrame) -> bytes:
    """Derive a key that can only be computed from the full set of texts. Row order and duplicates don't affect it."""
    digests = texts.select(F.sha2(text_or_empty(), 256).alias("digest")).distinct()
    checksums = [
        F.bit_xor(F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("long"))
        for i in range(4)
    ]
    return hashlib.sha256(
        repr(tuple(digests.agg(*checksums).first())).encode()
    ).digest()


def replace_pii(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace each detected entity in ``text`` with its surrogate, and add ``replacements`` (offsets and kinds).

    Detects personal names; email, street, IP and MAC addresses; phone, card, account and social security numbers;
    and secrets in assignments, access tokens, private keys and passwords in URLs. All other characters are
    preserved, and null text stays null. ``doc_id`` is not used. Only texts with a mention are materialized or
    shuffled; the rest are read again in a second scan.

    ``key`` defaults to the ``spark.linegauge.pii.secret`` setting. If that is unset too, the key is a digest of the
    texts that contain mentions: deterministic and unknown to readers of the output, but different for every corpus.
    """
    passthrough = F.struct(
        F.lit(0), *columns_except(docs, ["text", "replacements"])
    ).alias("others")
    scanned = detect_pii(docs.select(F.col("text").cast("string"), passthrough))
    pii_docs = materialize(
        scanned.filter(F.size("mentions") > 0).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    key = (
        key
        or docs.sparkSession.conf.get(SECRET_CONFIG_KEY, "").encode()
        or _derive_key_from_corpus(pii_docs)
    )

    mentions = pii_docs.select("row", F.inline("mentions"))
    resolved = lookup(mentions, assign_surrogates(mentions, key), ["kind", "value"])
    edits = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "surrogate"))
    ).alias("edits")
    docs_with_edits = pii_docs.join(resolved.groupBy("row").agg(edits), "row")
    schema = f"text string, replacements {_REPLACEMENTS_TYPE}"
    rewritten = with_arrow_columns(
        docs_with_edits, _apply_replacements, schema, [text_or_empty(), F.col("edits")]
    )

    unchanged = scanned.filter(F.size("mentions") == 0).withColumn(
        "replacements", F.array().cast(_REPLACEMENTS_TYPE)
    )
    names = [name for name in docs.columns if name.lower() != "replacements"]
    columns = [
        (F.col("text") if name.lower() == "text" else F.col("others")[name]).alias(name)
        for name in names
    ]
    return unchanged.select(*columns, "replacements").union(
        rewritten.select(*columns, "replacements")
    )
