"""Queries that load, validate, merge and publish observations.

Each query writes its job's output to a new directory on shared storage and reads it back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.functions.values import UNKNOWN_MONTH
from domewatch.jobs import archive, load
from domewatch.jobs.compaction import compact_dataset
from domewatch.jobs.history import FrameHistory
from domewatch.operators import columns, deliveries, repair
from domewatch.schemas import NUMERIC_COLUMNS, RAW_OBSERVATIONS, STAGED_LINES
from domewatch.sources.files import parquet_scan, materialise_parquet
from domewatch.sources.landing import write_landing_csv
from domewatch.sources.lossless_csv import read_lossless_csv, write_lossless_csv
from domewatch.sources.tables import read_table
from domewatch.workspace import new_folder

DATASET = "observations"
COMPACTED_FILE_BYTES = 32 << 20


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _read_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_lines")


def write_delivery_csv(lines: DataFrame) -> str:
    """Write delivered lines as CSV files and return the output directory."""
    return write_landing_csv(lines, new_folder(lines.sparkSession, "delivered"))


def _run_load(spark: SparkSession, data_dir: str) -> load.Outputs:
    source_dir = write_delivery_csv(_read_observation_lines(spark, data_dir))
    return load.load_observations(spark, source_dir, new_folder(spark, "load"), DATASET)


def observations_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered lines end to end and return the published Parquet data."""
    return parquet_scan(spark, _run_load(spark, data_dir).parsed_parquet)


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging step and return the staged string columns with their row ids."""
    source_dir = write_delivery_csv(_read_observation_lines(spark, data_dir))
    outputs = load.Outputs(new_folder(spark, "stage"), DATASET)
    load.stage_observations(spark, source_dir, outputs.target, DATASET)
    return parquet_scan(spark, outputs.staged)


def publish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish step on the stored archive and return the published CSV data."""
    outputs = load.Outputs(new_folder(spark, "publish"), DATASET)
    load.stage_rows(_read_observations(spark, data_dir), outputs.target, DATASET)
    load.publish_observations(spark, outputs.target, DATASET)
    return load.read_published_csv(spark, outputs.parsed_csv)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and reconcile its three outputs to verify that no delivered line was lost."""
    n_source = deliveries.drop_blank_lines(
        _read_observation_lines(spark, data_dir)
    ).count()
    return load.reconcile(spark, _run_load(spark, data_dir), n_source)


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered lines into clean and quarantine outputs and return the quarantined lines."""
    output_dir = new_folder(spark, "vetting")
    lines = _read_observation_lines(spark, data_dir)
    return archive.quarantine_lines(
        lines, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


def csv_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed records and return every delivered record with the action taken."""
    return repair.repair_records(_read_observation_lines(spark, data_dir))


def consecutive_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered rows with deterministic, consecutive ids and return the ids."""
    numbered = deliveries.parse_line_fields(
        deliveries.assign_consecutive_ids(_read_observation_lines(spark, data_dir))
    )
    return materialise_parquet(numbered, new_folder(spark, "numbered")).select(
        "file_no", "line_no", "oid"
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by classifying each delivered frame as new, unchanged or changed."""
    return deliveries.detect_delivery_changes(
        _read_observations(spark, data_dir), _read_observation_lines(spark, data_dir)
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the archive, upsert the deliveries into it and return the merged rows."""
    output_dir = new_folder(spark, "merge")
    archive_table = archive.Archive(spark, f"{output_dir}/archive")
    archive_table.create(_read_observations(spark, data_dir))
    archive_table.merge_deliveries(
        _read_observation_lines(spark, data_dir), f"{output_dir}/quarantine"
    )
    return archive_table.read().drop("obs_month")


def frame_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries in two batches, in file order, and return each frame's history."""
    history = FrameHistory(spark, new_folder(spark, "history"))
    lines = _read_observation_lines(spark, data_dir)
    history.start(_read_observations(spark, data_dir))
    median_file_no = lines.agg(F.percentile_approx("file_no", 0.5)).first()[0] or 0
    history.add_deliveries(lines.filter(F.col("file_no") <= median_file_no))
    history.add_deliveries(lines.filter(F.col("file_no") > median_file_no))
    return history.read()


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each delivery separately, compact the files and return the rows with file metadata."""
    path = load.Outputs(new_folder(spark, "compaction"), DATASET).staged
    load.stage_by_delivery(_read_observation_lines(spark, data_dir), path)
    compact_dataset(spark, path, COMPACTED_FILE_BYTES)
    metadata_exprs = (
        "_metadata.file_name AS stored_file",
        "_metadata.file_size AS stored_bytes",
    )
    return (
        spark.read.schema(STAGED_LINES).parquet(path).selectExpr("*", *metadata_exprs)
    )


def csv_lossless_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as lossless CSV and read it back."""
    path = new_folder(spark, "export")
    write_lossless_csv(_read_observations(spark, data_dir), path)
    return read_lossless_csv(spark, path, RAW_OBSERVATIONS)


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive with timestamps, dates, degrees and doubles, and return those columns."""
    typed = materialise_parquet(
        columns.with_typed_columns(_read_observations(spark, data_dir)),
        new_folder(spark, "typed"),
    )
    time_columns = ("observed_at", "template_at", "released_on")
    return typed.select(
        "dataset_id", *time_columns, "ra_deg", "dec_deg", *NUMERIC_COLUMNS
    )


def partitioned_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive by month, refresh the latest partition and return counts per month."""
    observations = _read_observations(spark, data_dir)
    path = new_folder(spark, "monthly")
    table = archive.publish_by_month(observations, path)
    if known_months := table.partitions() - {UNKNOWN_MONTH}:
        archive.publish_by_month(observations, path, month=max(known_months))
    return (
        table.read()
        .groupBy("obs_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("dataset_id").alias("n_datasets"),
        )
    )
