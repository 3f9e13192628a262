"""From raw documents to training tokens: filter, de-duplicate, decontaminate, pseudonymise and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``benchmark`` table.
All stages except the last preserve the input columns, whatever their names, and empty input produces empty output.
Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.llm.bpe import encode_texts
from linegauge.llm.decontamination import find_contamination
from linegauge.llm.frames import apply_preserving_columns, ensure_parallelism
from linegauge.llm.near_duplicates import group_near_duplicates
from linegauge.llm.pii import replace_pii
from linegauge.llm.quality import judge_quality
from linegauge.llm.queries import default_vocabulary, read_table
from linegauge.session import build_session
from linegauge.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return apply_preserving_columns(docs, judge_quality, keep=F.col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8, keeping the smallest ``doc_id`` in each group.

    Rows with no ID or no words are always kept.
    """
    return apply_preserving_columns(docs, group_near_duplicates, keep=F.col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are in passages that match the benchmark."""
    flag_contamination = partial(
        find_contamination, benchmark=read_table(spark, sf_dir, "benchmark")
    )
    return apply_preserving_columns(
        docs, flag_contamination, keep=~F.col("contaminated")
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute ``n_chars`` if present. No rows are dropped."""
    pseudonymised = apply_preserving_columns(docs, replace_pii)
    if "n_chars" not in docs.columns:
        return pseudonymised
    return pseudonymised.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and SHA-256 digests of the token IDs and decoded text."""
    encoded = encode_texts(
        docs.select("doc_id", "text"), default_vocabulary(), decode_again=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", "token_ids", *digests)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", pseudonymise),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, ensure_parallelism(docs), sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the tokens to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
