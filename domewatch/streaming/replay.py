"""Backfill a stream from historical data.

Rows are replayed unchanged, in batches numbered by the ``wave`` column. Any order gives the same
result, but chronological order minimizes each batch's lookback. The stream is stopped after each
batch and resumed from its checkpoint for the next.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.times import DAY_S, HOUR_S, MINUTE_S, seconds_between
from domewatch.operators.skew import ROWS_PER_TASK, get_shuffle_partition_count
from domewatch.session import temporary_settings
from domewatch.sources import filesystem
from domewatch.sources.tables import read_table_stream
from domewatch.streaming.deliveries import read_deliveries
from domewatch.streaming.job import StreamJob

MIN_REPLAY_BATCHES = 3
ROWS_PER_WAVE = 500_000_000

JobFactory = Callable[[DataFrame, str], StreamJob]


def replay_rows(
    df: DataFrame, order: Column, work_dir: str, make_job: JobFactory
) -> StreamJob:
    """Replay ``df`` through ``make_job(stream, target)``, ordered by a numeric expression.

    ``work_dir`` must be a new directory; it holds the stream's input and serves as its target.
    """
    spark, n_rows = df.sparkSession, df.count()
    with_order = df.withColumn("_order", order)
    batched_df = with_order.withColumn(
        "wave", _assign_replay_batch(with_order, "_order", n_rows)
    ).drop("_order")
    batched_df.write.partitionBy("wave").parquet(f"{work_dir}/waiting")
    filesystem.make_folder(spark, f"{work_dir}/inbox")
    return _run_replay_job(
        read_table_stream(spark, f"{work_dir}/inbox", df.schema),
        n_rows,
        work_dir,
        make_job,
    )


def replay_files(lines: DataFrame, work_dir: str, make_job: JobFactory) -> StreamJob:
    """Replay ``lines`` through ``make_job(deliveries, target)`` as one CSV file per ``file_no``.

    A delivery too large for one task is split into part files, which arrive in the same batch.
    """
    spark, n_rows = lines.sparkSession, lines.count()
    replay_batch = _assign_replay_batch(
        lines.select("file_no").distinct(), "file_no", n_rows
    )
    (
        lines.hint("rebalance", "file_no")
        .withColumn("wave", replay_batch)
        .sortWithinPartitions("wave", "file_no", "line_no")
        .select("wave", "file_no", "line_text")
        .write.partitionBy("wave", "file_no")
        .text(f"{work_dir}/waiting")
    )
    filesystem.make_folder(spark, f"{work_dir}/inbox")
    return _run_replay_job(
        read_deliveries(spark, f"{work_dir}/inbox"), n_rows, work_dir, make_job
    )


def compute_backfill_period_s(df: DataFrame) -> int:
    """Return the partition duration, in seconds, for replaying ``df`` by ``ts``.

    Partitions span no more than one replay batch, so a batch rereads little earlier output.
    """
    n_rows, span_s = df.agg(
        F.count("*"), seconds_between(F.min("ts"), F.max("ts"))
    ).first()
    batch_span_s = span_s * ROWS_PER_WAVE / n_rows if n_rows > ROWS_PER_WAVE else DAY_S
    return next(
        (period_s for period_s in (DAY_S, HOUR_S) if period_s <= batch_span_s),
        10 * MINUTE_S,
    )


def _assign_replay_batch(df: DataFrame, column: str, n_rows: int) -> Column:
    """Assign rows to roughly equal batches by binary search over the quantiles of ``column``."""
    n_batches = max(MIN_REPLAY_BATCHES, math.ceil(n_rows / ROWS_PER_WAVE))
    boundaries = df.approxQuantile(
        column, [n / n_batches for n in range(1, n_batches)], 0.01 / n_batches
    )

    def build_search_expr(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        in_upper_half = F.col(column) > boundaries[mid]
        return F.when(in_upper_half, build_search_expr(mid + 1, high)).otherwise(
            build_search_expr(low, mid)
        )

    return build_search_expr(0, len(boundaries))


def _run_replay_job(
    stream: DataFrame, n_rows: int, work_dir: str, make_job: JobFactory
) -> StreamJob:
    spark = stream.sparkSession
    job = make_job(stream, work_dir)
    names = filesystem.list_child_names(spark, f"{work_dir}/waiting")
    batch_numbers = sorted(
        int(name.removeprefix("wave=")) for name in names if name.startswith("wave=")
    )
    # Spark never coalesces state store partitions, so use fewer for a small backfill.
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            min(get_shuffle_partition_count(stream), n_partitions)
        )
    }
    with temporary_settings(spark, shuffle_settings):
        for batch_no in batch_numbers:
            filesystem.move(
                spark,
                f"{work_dir}/waiting/wave={batch_no}",
                f"{work_dir}/inbox/{batch_no}",
            )
            job.run()
        if not batch_numbers:
            job.run()
    return job
