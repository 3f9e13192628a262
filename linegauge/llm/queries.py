"""Named queries that run the corpus operators on a folder's ``documents``, ``benchmark`` and ``labels`` Parquet tables.

Each returns one row per document. Large outputs, such as retained text or token ids, are reported as SHA-256 digests.
"""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.llm.bpe import Vocabulary, encode_texts
from linegauge.llm.decontamination import find_contamination
from linegauge.llm.frames import ensure_parallelism
from linegauge.llm.language import identify_language, train_language_model
from linegauge.llm.licences import scan_licences, train_licence_model
from linegauge.llm.minhash import MinHash
from linegauge.llm.near_duplicates import group_near_duplicates
from linegauge.llm.pii import replace_pii
from linegauge.llm.quality import judge_quality
from linegauge.llm.substring_dedup import remove_repeated_passages
from linegauge.llm.suffix_dedup import remove_repeated_bytes
from linegauge.llm.toxicity import score_toxicity, train_toxicity

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_holdout() -> Column:
    """Flag a deterministic 20% holdout set that is excluded from training. Rows with a null id are also held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    return remove_repeated_bytes(_read_texts(spark, folder), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each text's word 13-gram overlap with the benchmark, and flag texts with at least 5% overlap."""
    overlap = find_contamination(
        _read_texts(spark, folder),
        read_table(spark, folder, "benchmark"),
        window=13,
        min_percent=5,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce("longest_match.n_words", F.lit(0))
        .cast("long")
        .alias("longest_match_words"),
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, and report the number and kinds of replacements."""
    kinds = F.sort_array(F.array_distinct("replacements.kind"))
    return replace_pii(_read_texts(spark, folder)).select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        F.concat_ws(",", kinds).alias("kinds"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text into BPE tokens and decode them back to text."""
    return encode_texts(
        _read_texts(spark, folder), default_vocabulary(), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's toxicity with a model trained on the labelled documents outside the holdout set."""
    docs = _read_texts(spark, folder)
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_holdout())
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licence families detected in each text and the highest scores among its notices."""
    docs = _read_texts(spark, folder)
    return scan_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        "n_paragraphs",
        F.size("notices").cast("long").alias("n_notices"),
        F.concat_ws(",", "licences").alias("licences"),
        F.array_max("notices.probability").alias("probability"),
        F.array_max("notices.similarity").alias("template_similarity"),
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return group_near_duplicates(
        _read_texts(spark, folder), MinHash(threshold=0.85, shingle_words=5)
    ).drop("text")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 20 words that also occur earlier in the corpus."""
    deduplicated = remove_repeated_passages(_read_texts(spark, folder), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language with a model trained on the documents outside the holdout set."""
    model = train_language_model(
        read_table(spark, folder, "documents").filter(~_is_holdout())
    )
    predictions = identify_language(_read_texts(spark, folder), model)
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "rejected"
    )


def weak_supervision_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's basic metrics and whether it passes the weighted-vote quality filter."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = judge_quality(_read_texts(spark, folder), keep_text=False)
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )
