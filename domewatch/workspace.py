"""Store intermediate data on storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from domewatch.session import temporary_settings
from domewatch.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A materialized table is never recomputed, so its upstream shuffle files can be deleted.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured for intermediate data.

    If none is set, fall back to a temporary directory in local mode. On a cluster, raise an
    error instead, because executors could not access a directory local to the driver.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="domewatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/domewatch/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder and read it back.

    Unlike ``checkpoint()``, this supports column pruning and gives Spark the actual data size
    rather than an estimate that compounds with every join in an iterative algorithm.
    """
    return _materialize_to_parquet(df, new_folder(df.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`truncate_lineage` whose tables are deleted on context exit.

    The tables are written to a new, dedicated folder, and only that folder is removed.
    """
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield lambda df: _materialize_to_parquet(
            df, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        filesystem.remove_scratch_folder(spark, scratch_dir)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
