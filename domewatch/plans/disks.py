"""Queries over ``disk_reports``, the ``df`` output captured before and after cleanups."""

from pyspark.sql import DataFrame, SparkSession

from domewatch.jobs.monitoring import read_roster
from domewatch.operators import disks
from domewatch.sources.tables import read_table


def _read_disk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disk_reports")


def disk_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disk usage before and after each worker's cleanup, with its log message."""
    return disks.cleanup_report(_read_disk_reports(spark, data_dir))


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage of each file system on the main disk, per report."""
    usage = disks.disk_usage(_read_disk_reports(spark, data_dir))
    return usage.select("report_id", "line_no", "device", "used_pct")


def disk_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disk space freed per cleanup and device."""
    return disks.disk_before_after(
        disks.disk_usage(_read_disk_reports(spark, data_dir))
    )


def disk_regrowth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's usage growth and the elapsed time between consecutive cleanups."""
    return disks.disk_regrowth(_read_disk_reports(spark, data_dir))


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each device's post-cleanup usage and forecast one day ahead."""
    return disks.forecast_disk_fill(_read_disk_reports(spark, data_dir))


def load_before_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's latest CPU and memory usage before each cleanup."""
    samples = read_table(spark, data_dir, "usage_samples")
    return disks.load_before_cleanup(_read_disk_reports(spark, data_dir), samples)


def missed_cleanups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, partial and missed cluster cleanups for each worker in the roster."""
    return disks.missed_cleanups(
        _read_disk_reports(spark, data_dir), read_roster(spark, data_dir)
    )
