"""DataFrame helpers for processing texts in Python in size-limited batches and adding the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linegauge.llm.arrays import chunk_slices
from linegauge.sources.scratch import checkpoint, generate_unique_name
from linegauge.sources.sizes import estimate_input_bytes

# A task's working arrays use roughly 20 times as much memory as the text in the current batch.
BATCH_BYTES = 2 << 20
# The typical size of a Parquet row group, which cannot be split across tasks, and the minimum input size per task.
_ROW_GROUP_BYTES = 128 << 20
_LEAST_TASK_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id because they cannot be compared with others."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).where(F.col("doc_id").isNotNull())


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` across the available cores if its file layout would leave at least half of them idle.

    A corpus stored in many files, or in files large enough to hold many row groups, keeps its input partitioning.
    """
    input_bytes = estimate_input_bytes(docs)
    n_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _LEAST_TASK_BYTES,
    )
    needs_repartition = (
        2 * input_bytes <= n_partitions * _ROW_GROUP_BYTES
        and 0 < 2 * len(docs.inputFiles()) <= n_partitions
    )
    return docs.repartition(n_partitions) if needs_repartition else docs


def columns_except(docs: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns of ``docs`` except ``names`` (case-insensitive), quoted to allow special characters."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name.lower() not in excluded
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def with_arrow_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[Column] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on Arrow arrays of ``inputs``.

    Batches are sized by the first input, which defaults to the text. Columns not in ``inputs`` stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(
                pc.binary_length(batch.field(0)).to_numpy(), batch_bytes
            ):
                columns = compute(*batch[row_slice].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *[
            column.alias(f"input_{i}")
            for i, column in enumerate(inputs or [text_or_empty()])
        ]
    )
    # Use inline() because Spark would push a later filter through a plain projection and evaluate the UDF twice.
    return docs.select(
        *columns_except(docs, result_type.names),
        F.inline(F.array(compute_udf(input_struct))),
    )


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keep: Column | None = None,
) -> DataFrame:
    """Apply ``transform``, filter the result by ``keep`` if given, and return only the columns of ``docs``.

    The transform may modify ``text``. All other columns are preserved, even if it outputs a column of the same name.
    """
    row_col = generate_unique_name("row")
    result_df = transform(
        docs.select(
            "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias(row_col)
        )
    )
    columns = [
        (F.col("text") if name.lower() == "text" else F.col(row_col)[name]).alias(name)
        for name in docs.columns
    ]
    return (result_df if keep is None else result_df.where(keep)).select(*columns)


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up its upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df
