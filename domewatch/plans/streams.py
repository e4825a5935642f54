"""Streaming jobs backfilled from stored tables. Each query returns its stream's output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.functions.times import epoch_seconds
from domewatch.jobs.monitoring import read_roster
from domewatch.operators.quality import count_staged_rows_per_file
from domewatch.sources.tables import read_table
from domewatch.streaming import alerts, deliveries, disks, integers, monitor
from domewatch.streaming.job import StreamJob
from domewatch.streaming.replay import (
    compute_backfill_period_s,
    replay_files,
    replay_rows,
)
from domewatch.workspace import truncate_lineage, new_folder


def _replay_by_time(
    df: DataFrame, label: str, stream: Callable[..., StreamJob]
) -> StreamJob:
    work_dir = new_folder(df.sparkSession, label)
    make_job = partial(stream, period_s=compute_backfill_period_s(df))
    return replay_rows(df, epoch_seconds(F.col("ts")), work_dir, make_job)


def _bind_roster(
    stream: Callable[..., StreamJob], data_dir: str
) -> Callable[..., StreamJob]:
    def make_job(samples: DataFrame, target: str, period_s: int) -> StreamJob:
        roster = truncate_lineage(
            read_roster(samples.sparkSession, data_dir, report_to=target)
        )
        return stream(samples, roster, target, period_s=period_s)

    return make_job


def usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and bands for all hosts in a cluster, for each tick in which any responded."""
    samples = read_table(spark, data_dir, "usage_samples")
    return _replay_by_time(
        samples, "usage", _bind_roster(monitor.usage_stream, data_dir)
    ).read()


def status_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status line for each cluster and tick with a reply, flagging the current one."""
    replies = read_table(spark, data_dir, "usage_replies")
    stream = _bind_roster(monitor.status_line_stream, data_dir)
    return _replay_by_time(replies, "status-lines", stream).read()


def latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's latest timely reading from samples that arrive out of event-time order."""
    samples = read_table(spark, data_dir, "usage_samples")
    work_dir = new_folder(spark, "latest-status")
    return replay_rows(
        samples, F.col("sample_id"), work_dir, monitor.latest_status_stream
    ).read()


def sliding_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's load over a one-minute window that slides every 15 seconds."""
    samples = read_table(spark, data_dir, "usage_samples")
    return _replay_by_time(samples, "sliding-load", monitor.sliding_load_stream).read()


def band_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CPU band transition for each host."""
    samples = read_table(spark, data_dir, "usage_samples")
    return _replay_by_time(samples, "band-changes", alerts.band_change_stream).read()


def silence_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reply gaps over three intervals, plus the open gap after each host's last reply."""
    samples = read_table(spark, data_dir, "usage_samples")
    job = _replay_by_time(samples, "silence-alerts", alerts.silence_alert_stream)
    alerts.raise_pending_alerts(spark, job.target)
    return job.read()


def disk_pairing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join pre-cleanup disk reports to post-cleanup reports from the following minute."""
    reports = read_table(spark, data_dir, "disk_reports")
    return _replay_by_time(reports, "disk-pairs", disks.disk_pairing_stream).read()


def running_squares_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of squares for each series."""
    values = read_table(spark, data_dir, "integer_values")
    work_dir = new_folder(spark, "running-squares")
    return replay_rows(
        values, F.col("value_id"), work_dir, integers.running_squares_stream
    ).read()


def observations_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered row with parsed floats and its source file number."""
    lines = read_table(spark, data_dir, "observation_lines")
    work_dir = new_folder(spark, "ingest")
    return replay_files(lines, work_dir, deliveries.observations_ingest_stream).read()


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and unique ids per file after several loads, the last with no new input."""
    lines = read_table(spark, data_dir, "observation_lines")
    job = replay_files(
        lines, new_folder(spark, "incremental"), deliveries.incremental_file_load
    )
    job.run()
    return count_staged_rows_per_file(job.read(), lines.select("file_no"))
