"""Materialize intermediate results on shared storage.

A staged result survives executor loss and is computed only once, however often it is read.
It also gives Spark accurate size statistics, so Spark broadcasts the result only if it is
small, and can otherwise split a hot key on the other side of the join.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory.

    A local session without one uses a temporary directory that is removed when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = _temporary_folder().name
    return f"{root.rstrip('/')}/docmirror/{prefix}-{uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in the active staging scope, or a scratch path if there is none."""
    scope_dir = _scope.get()
    return (
        f"{scope_dir}/{uuid4().hex}" if scope_dir else new_scratch_path(spark, "stage")
    )


def stage(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back."""
    folder = folder or new_staging_path(rows.sparkSession)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated staging directory within the block and delete it on exit."""
    scope_dir = new_scratch_path(spark, "run")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scope_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@cache
def _temporary_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="docmirror-", ignore_cleanup_errors=True)
