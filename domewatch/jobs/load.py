"""The staged load: headerless CSV to raw Parquet with row ids, then to typed CSV and Parquet.

Row ids depend on input partitioning, so they are persisted once, and both published copies are
derived from the staged files. Nothing is shuffled, and rows are counted during the write.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.operators.columns import add_row_id, parse_floats
from domewatch.operators.deliveries import drop_blank_lines, parse_line_fields
from domewatch.operators.quality import reconcile_outputs
from domewatch.schemas import PUBLISHED_OBSERVATIONS, RAW_OBSERVATIONS
from domewatch.sources import filesystem
from domewatch.sources.files import (
    csv_scan,
    csv_sink,
    filter_non_blank_lines,
    parquet_scan,
    parquet_sink,
)
from domewatch.sources.tables import create_dataframe

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the outputs of a load do not reconcile with its source."""


@dataclass(frozen=True)
class Outputs:
    """The three output paths for a load of dataset ``name``."""

    target: str
    name: str

    @property
    def staged(self) -> str:
        return f"{self.target}/{self.name}.parquet"

    @property
    def parsed_csv(self) -> str:
        return f"{self.target}/{self.name}.parsed.csv"

    @property
    def parsed_parquet(self) -> str:
        return f"{self.target}/{self.name}.parsed.parquet"


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read observation CSV as 32 string columns, without schema inference."""
    return csv_scan(spark, source, RAW_OBSERVATIONS)


def count_source_lines(spark: SparkSession, source: str) -> int:
    """Count non-blank source lines, bypassing the CSV parser so it cannot mask dropped rows."""
    return filter_non_blank_lines(spark.read.text(source)).count()


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published CSV copy, whose quoted fields may contain line breaks."""
    return csv_scan(spark, path, PUBLISHED_OBSERVATIONS, multiLine=True, lineSep="\n")


def stage_rows(raw: DataFrame, target: str, name: str) -> int:
    """Overwrite the staged dataset with ``raw`` plus a new ``oid``; return the row count."""
    path = Outputs(target, name).staged
    n_rows = parquet_sink(add_row_id(raw), path)
    log.info("%d rows read and staged in %s", n_rows, path)
    return n_rows


def stage_observations(spark: SparkSession, source: str, target: str, name: str) -> int:
    """Stage the CSV at ``source`` as raw strings; return the number of rows read."""
    return stage_rows(read_source(spark, source), target, name)


def stage_by_delivery(lines: DataFrame, path: str) -> None:
    """Stage delivered lines, with ``file_no`` and ``oid``, as a new dataset in one flat folder.

    Each delivery is written to separate files, as if the deliveries had been loaded sequentially.
    """
    spark = lines.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    rebalanced = (
        drop_blank_lines(lines)
        .select("file_no", "line_text")
        .hint("rebalance", "file_no")
    )
    rows = add_row_id(parse_line_fields(rebalanced)).withColumn(
        "delivery", F.col("file_no")
    )
    staging = f"{path}/_{uuid.uuid4().hex}"
    rows.write.partitionBy("delivery").parquet(staging)
    for folder in filesystem.list_child_names(spark, staging):
        if folder.startswith("delivery="):
            prefix = folder.replace("=", "-")
            for name, _ in filesystem.iter_file_sizes(spark, f"{staging}/{folder}"):
                filesystem.move(
                    spark, f"{staging}/{folder}/{name}", f"{path}/{prefix}-{name}"
                )
    filesystem.remove_scratch_folder(spark, staging)


def publish_observations(spark: SparkSession, target: str, name: str) -> int:
    """Parse the staged floats and overwrite both published copies; return the number of rows read.

    The staged data is not modified, so a rerun resyncs the copies with the same row ids.
    """
    outputs = Outputs(target, name)
    parsed = parse_floats(parquet_scan(spark, outputs.staged))
    n_rows = csv_sink(parsed, outputs.parsed_csv, lineSep="\n")
    parquet_sink(parsed, outputs.parsed_parquet)
    log.info(
        "%d rows read from %s and published as CSV and Parquet", n_rows, outputs.staged
    )
    return n_rows


def load_observations(
    spark: SparkSession, source: str, target: str, name: str
) -> Outputs:
    """Stage and publish the CSV at ``source`` as dataset ``name`` under ``target``."""
    stage_observations(spark, source, target, name)
    publish_observations(spark, target, name)
    return Outputs(target, name)


def reconcile(spark: SparkSession, outputs: Outputs, n_source: int) -> DataFrame:
    """Compare the three written outputs with each other and with the source's ``n_source`` rows.

    Returns one row of metrics per output, or raises :class:`ReconciliationError` if an output is
    missing or its row count or ids do not match.
    """
    for path in (outputs.staged, outputs.parsed_csv, outputs.parsed_parquet):
        if not filesystem.exists(spark, path):
            raise ReconciliationError(f"Output {path} is absent")
    comparison = reconcile_outputs(
        {
            "staged": parquet_scan(spark, outputs.staged),
            "parsed_csv": read_published_csv(spark, outputs.parsed_csv),
            "parsed_parquet": parquet_scan(spark, outputs.parsed_parquet),
        }
    )
    metrics = comparison.select(
        "output_name",
        F.lit(n_source).cast("long").alias("n_source"),
        *comparison.columns[1:],
    )
    rows = metrics.collect()
    mismatches = [
        row for row in rows if row.n_missing or {row.n_rows, row.n_oids} != {n_source}
    ]
    if mismatches:
        raise ReconciliationError(f"Outputs of {outputs.name} disagree: {mismatches}")
    return create_dataframe(spark, rows, metrics.schema)
