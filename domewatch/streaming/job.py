"""Shared directory layout, sink and runner for streaming jobs.

Each stream owns a ``target`` directory, with its output in ``table`` and its progress in
``checkpoint``. Results are written immediately and corrected when late data arrives.
There is no watermark, so late rows are never dropped. Each batch appends only its changes to a
:class:`~domewatch.sources.change_log.ChangeLog`, where retrying an interrupted batch is idempotent.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from domewatch.functions.times import HOUR_S, floor_time
from domewatch.session import temporary_settings
from domewatch.sources import filesystem
from domewatch.sources.change_log import ChangeLog

# Duration of one time partition. A batch may read every partition it touches, so use a shorter
# period for larger fleets.
PERIOD_S = HOUR_S
KEY_BUCKETS = 4

# Every N batches, compact the partitions that have accumulated at least N / 2 small files.
BATCHES_PER_COMPACTION = 200

# No output depends on a watermark or state timeout, so no-data batches would write nothing.
_STREAM_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callable that returns its output."""

    spark: SparkSession
    writer: DataStreamWriter
    target: str
    read: Callable[[], DataFrame]
    logs: Sequence[ChangeLog] = ()

    def run(self, trigger_interval_s: int | None = None) -> None:
        """Run the query, resuming from its checkpoint.

        With ``trigger_interval_s``, trigger a micro-batch at that interval until stopped.
        Otherwise, process all available data and exit.
        """
        trigger = (
            {"processingTime": f"{trigger_interval_s} seconds"}
            if trigger_interval_s
            else {"availableNow": True}
        )
        writer = self.writer.option("checkpointLocation", f"{self.target}/checkpoint")
        with temporary_settings(self.spark, _STREAM_SETTINGS):
            query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def compact(self) -> None:
        """Compact a stopped stream's tables to one row per key, for use by any Parquet reader."""
        for log in self.logs:
            log.compact()


def get_table_path(target: str) -> str:
    return f"{target}/table"


def period(ts: Column, period_s: int) -> Column:
    """Return the time partition value for ``ts``, such as ``20250304T130000``."""
    return F.translate(floor_time(ts, period_s).cast("string"), " -:", "T").alias(
        "period"
    )


def bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of ``keys``, for tables that are not partitioned by time."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).alias("bucket")


def batch_number_column(batch_no: int) -> Column:
    return F.lit(batch_no).cast("long").alias("batch_no")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    try:
        yield df.persist()
    finally:
        df.unpersist()


def pin_settings(spark: SparkSession, target: str, **settings: int | str) -> None:
    """Persist the settings that determine a stream's output on first use, and reject changes.

    Changing them would mix inconsistent results in the table, or duplicate rows across partitions.
    """
    pinned = read_pinned_settings(spark, target)
    if pinned is None:
        filesystem.write_text_line(spark, f"{target}/_SETTINGS", json.dumps(settings))
    elif pinned != settings:
        raise ValueError(
            f"The stream in {target} was started with {pinned}, not with {settings}"
        )


def read_pinned_settings(
    spark: SparkSession, target: str
) -> dict[str, int | str] | None:
    return json.loads(filesystem.read_text_line(spark, f"{target}/_SETTINGS") or "null")


def create_changelog_job(
    df: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, int], None],
    read: Callable[[], DataFrame],
    logs: Sequence[ChangeLog],
    cache: bool = True,
) -> StreamJob:
    """Create a job that passes each batch of ``df`` to ``write_batch`` to append to ``logs``."""

    def write_and_compact(batch: DataFrame, batch_no: int) -> None:
        with cached(batch) if cache else nullcontext():
            write_batch(batch, batch_no)
        if (batch_no + 1) % BATCHES_PER_COMPACTION == 0:
            for log in logs:
                log.compact(log.versions.fragmented(BATCHES_PER_COMPACTION // 2))

    writer = df.writeStream.outputMode("update").foreachBatch(write_and_compact)
    return StreamJob(df.sparkSession, writer, target, read, logs)


def create_upsert_job(
    changes: DataFrame, target: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the results of a streaming aggregation by ``keys``.

    Batches are not cached: each is read once, and Spark 4.1 fails to cache sort aggregate output.
    """

    def add_metadata_columns(df: DataFrame, batch_no: int) -> DataFrame:
        return df.select("*", batch_number_column(batch_no), bucket(keys))

    schema = add_metadata_columns(changes, 0).schema.toNullable()
    log = ChangeLog(
        changes.sparkSession, get_table_path(target), schema, keys, ["batch_no"]
    )
    return create_changelog_job(
        changes,
        target,
        lambda batch, batch_no: log.append(add_metadata_columns(batch, batch_no)),
        lambda: log.read().select(changes.columns),
        [log],
        cache=False,
    )
