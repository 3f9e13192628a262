"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linegauge.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode, create a temporary one if none is configured."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="linegauge-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def generate_unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return posixpath.join(
        get_checkpoint_folder(spark), "linegauge", generate_unique_name(prefix)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using ``spark`` if given.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    spark = spark or rows.sparkSession
    temp_folder = _steps_folder.get()
    path = (
        posixpath.join(temp_folder, generate_unique_name("step"))
        if temp_folder
        else new_scratch_path(spark, "step")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit. Intended for jobs that write their own output."""
    with Folder(
        spark, posixpath.join(get_checkpoint_folder(spark), "linegauge")
    ).temporary_subfolder() as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)
