"""Shuffle partition sizing that keeps the rows per task bounded as tables grow.

By default, Spark uses at most the session's shuffle partition count and coalesces partitions by compressed size. Log
rows are dozens of times larger in a sort or a hash table. An explicit count passed to ``repartition`` is not coalesced.
"""

import math

from pyspark.sql import DataFrame

from linegauge.session import get_shuffle_partitions
from linegauge.sources.sizes import estimate_input_bytes

# Roughly a few hundred thousand log rows in Parquet.
INPUT_BYTES_PER_TASK = 4 << 20
# Upper limit on the partition count, unless the session is configured with more shuffle partitions.
_MAX_TASKS = 1 << 15
# Spark reports a size above this threshold when it cannot estimate a source's size.
_UNKNOWN_BYTES = 1 << 60


def task_count(rows: DataFrame) -> int:
    """Return a partition count for ``rows``, proportional to the estimated input size and at least one per core."""
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    num_tasks = min(
        math.ceil(input_bytes / INPUT_BYTES_PER_TASK),
        max(_MAX_TASKS, get_shuffle_partitions(spark)),
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)
