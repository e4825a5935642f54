"""Input table readers and DataFrame constructors."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from domewatch.schemas import TABLE_SCHEMAS

# By default Spark skips a file that was last modified a week before the newest one it has seen.
INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema, avoiding inference from footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, input_dir: str, schema: StructType, **options
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``input_dir``."""
    return (
        spark.readStream.schema(schema)
        .options(**INBOX_OPTIONS | options)
        .parquet(input_dir)
    )


def range_source(
    spark: SparkSession, start: int = 0, stop: int = 1_000_000, slices: int = 4
) -> DataFrame:
    """Generate the integers from ``start`` up to but excluding ``stop`` as column ``x``."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    return spark.range(start, stop, 1, slices).toDF("x")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
