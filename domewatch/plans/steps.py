"""Individual steps of the larger jobs, run in isolation to inspect their output."""

from pyspark.sql import DataFrame, SparkSession

from domewatch.jobs import load
from domewatch.jobs.monitoring import read_roster
from domewatch.operators import columns, integers, monitor, readings
from domewatch.plans.loads import write_delivery_csv
from domewatch.schemas import NUMERIC_COLUMNS, RAW_OBSERVATIONS
from domewatch.sources import files
from domewatch.sources.tables import read_table
from domewatch.workspace import new_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered lines as the load job does, into 32 string columns mapped by position."""
    return load.read_source(
        spark, write_delivery_csv(read_table(spark, data_dir, "observation_lines"))
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the archive through default CSV, which trims values and nulls empty strings."""
    path = new_folder(spark, "csv")
    files.csv_sink(read_table(spark, data_dir, "observations"), path)
    return files.csv_scan(spark, path, RAW_OBSERVATIONS, multiLine=True, lineSep="\n")


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive using the schema stored in its Parquet files."""
    return files.parquet_scan(spark, f"{data_dir}/observations.parquet")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Parquet copy of the archive and read it back."""
    return files.materialise_parquet(
        read_table(spark, data_dir, "observations"), new_folder(spark, "parquet")
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the archive."""
    return integers.row_count(read_table(spark, data_dir, "observations"))


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored frame's ``dataset_id`` with a unique row id."""
    return columns.add_row_id(
        read_table(spark, data_dir, "observations").select("dataset_id")
    )


def parse_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored frame's six measurements as 32-bit floats."""
    parsed = columns.parse_floats(read_table(spark, data_dir, "observations"))
    return parsed.select("dataset_id", *NUMERIC_COLUMNS)


def deadline_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples received within the four-second deadline."""
    timely_samples = readings.filter_timely_samples(
        read_table(spark, data_dir, "usage_samples")
    )
    return timely_samples.drop("free_text", "top_text")


def parse_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse total and used memory from each sample."""
    parsed = readings.parse_memory(read_table(spark, data_dir, "usage_samples"))
    return parsed.select("sample_id", "total_mib", "used_mib")


def _read_usage_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.with_percentages(read_table(spark, data_dir, "usage_samples"))


def cpu_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU band of each sample."""
    return readings.with_cpu_band(_read_usage_percentages(spark, data_dir)).select(
        "sample_id", "cpu_band"
    )


def memory_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory band of each sample."""
    return readings.with_memory_band(_read_usage_percentages(spark, data_dir)).select(
        "sample_id", "mem_band"
    )


def format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sample's CPU and memory usage as a display cell."""
    return readings.format_usage(_read_usage_percentages(spark, data_dir)).select(
        "sample_id", "cell"
    )


def fill_missing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sample_id`` for each monitor report cell, or null for an unresponsive host."""
    samples = read_table(spark, data_dir, "usage_samples")
    snapshot = monitor.tick_snapshot(samples)
    spans = monitor.get_monitored_spans(samples)
    cells = monitor.fill_missing_hosts(
        snapshot, read_roster(spark, data_dir), spans=spans
    )
    return cells.select(
        "cluster_id", monitor.tick_timestamp(), "position", "host", "sample_id"
    )


def status_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status line for each cluster."""
    samples = read_table(spark, data_dir, "usage_samples")
    return monitor.get_latest_status_lines(samples, read_roster(spark, data_dir))
