"""Size-limited, deterministic sampling of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.frames import select_texts_with_id
from linegauge.operators.lookup import lookup, materialize_for_broadcast


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``, for ``labels`` (doc_id, label).

    Rows are sampled by a hash of ``doc_id``, roughly balanced across labels. Returns ``text``, ``label`` and
    ``label_rows``, the label's row count before sampling. Null ids, null labels and empty texts are excluded.
    The sample and its order depend only on the data, not on its partitioning.
    """
    labels = (
        labels.toDF("doc_id", "label")
        .select(F.col("doc_id").cast("long"), "label")
        .dropna()
    )
    label_counts = materialize_for_broadcast(
        labels.groupBy("label").agg(F.count("*").alias("label_rows"))
    )
    sort_keys = [
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double")
        * F.col("label_rows"),
        "doc_id",
        "label",
    ]
    candidates = (
        lookup(labels, label_counts, "label")
        .orderBy(*sort_keys)
        .limit(max_rows)
        .toArrow()
    )

    spark = docs.sparkSession
    texts = select_texts_with_id(docs).filter(F.col("text") != "")
    sizes = texts.join(
        F.broadcast(spark.createDataFrame(candidates)), "doc_id"
    ).groupBy(*candidates.column_names)
    sizes = (
        sizes.agg(F.sum(F.octet_length("text")).alias("bytes"))
        .orderBy(*sort_keys)
        .limit(max_rows)
        .toArrow()
    )
    within_budget, remaining_bytes = [], max_bytes
    for size in sizes["bytes"].to_pylist():
        within_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * within_budget[-1]
    selected = spark.createDataFrame(
        sizes.filter(pa.array(within_budget, pa.bool_())).drop_columns("bytes")
    )
    sample = texts.join(F.broadcast(selected), "doc_id").toArrow()
    return sample.sort_by(
        [(name, "ascending") for name in ("doc_id", "label", "text")]
    ).drop_columns("doc_id")
