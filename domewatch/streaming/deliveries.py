"""Incremental ingestion of observation CSV files from a landing directory.

The stream's checkpoint is the durable record of which files have been loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.operators.columns import add_row_id, parse_floats
from domewatch.schemas import INGESTED_OBSERVATIONS, RAW_OBSERVATIONS, STAGED_DELIVERIES
from domewatch.sources import filesystem
from domewatch.sources.files import parse_csv_lines
from domewatch.sources.landing import file_number
from domewatch.sources.partitioned import PartitionedTable
from domewatch.sources.tables import INBOX_OPTIONS
from domewatch.streaming.job import StreamJob, get_table_path


def read_deliveries(spark: SparkSession, input_dir: str, **options) -> DataFrame:
    """Stream the CSV files under ``input_dir`` as 32 string columns plus ``file_no``."""
    lines = spark.readStream.options(**INBOX_OPTIONS | options).text(input_dir)
    return parse_csv_lines(lines.select("value", file_number()), RAW_OBSERVATIONS)


def observations_ingest_stream(deliveries: DataFrame, target: str) -> StreamJob:
    """Parse the floats and append each row to a Parquet table, exactly once."""
    spark = deliveries.sparkSession
    path = get_table_path(target)
    writer = parse_floats(deliveries).writeStream.format("parquet").option("path", path)
    reader = spark.read.schema(INGESTED_OBSERVATIONS)
    return StreamJob(spark, writer, target, lambda: reader.parquet(path))


def incremental_file_load(deliveries: DataFrame, target: str) -> StreamJob:
    """Append the raw rows of new files to a staging table, with ids that are unique across loads.

    Each load writes its own partition. An interrupted load is overwritten, and a completed one is
    skipped if Spark retries the batch, so a stored row's ``oid`` never changes.
    """
    spark = deliveries.sparkSession
    staging_table = PartitionedTable(
        spark, get_table_path(target), STAGED_DELIVERIES, "load_no"
    )

    def get_next_id(load_no: int) -> int:
        """Return the next id. Ids increase across loads, so the last non-empty load has the max."""
        for previous_load_no in reversed(range(load_no)):
            max_id = (
                staging_table.read([str(previous_load_no)]).agg(F.max("oid")).first()[0]
            )
            if max_id is not None:
                return max_id + 1
        return 0

    def write_batch(batch: DataFrame, load_no: int) -> None:
        partition_path = staging_table.folder(str(load_no))
        if not filesystem.exists(spark, f"{partition_path}/_SUCCESS"):
            add_row_id(batch, start=get_next_id(load_no)).write.mode(
                "overwrite"
            ).parquet(partition_path)

    writer = deliveries.writeStream.foreachBatch(write_batch)
    return StreamJob(
        spark, writer, target, lambda: staging_table.read().drop("load_no")
    )
