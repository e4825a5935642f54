"""CSV and Parquet I/O. Paths are passed to Spark unchanged, so object store URIs also work."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.functions.csv_text import parse_record
from domewatch.functions.text import is_blank
from domewatch.sources import filesystem


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = False,
    **options,
) -> DataFrame:
    """Read CSV by position: short lines are padded with nulls and surplus fields dropped.

    Plain headerless CSV gives a row for every line that is not blank. A header or ``options`` call
    for Spark's own reader, which also skips lines of tabs and fails on very wide ones.
    """
    if header or options:
        return spark.read.options(**options).csv(path, schema=schema, header=header)
    return parse_csv_lines(spark.read.text(path), schema)


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Keep the text lines whose ``value`` column is neither empty nor all spaces."""
    return lines.filter(~is_blank(F.col("value")))


def parse_csv_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Drop blank lines and replace ``value`` with its CSV fields, ahead of the other columns."""
    other_columns = [name for name in lines.columns if name != "value"]
    record = parse_record(F.col("value"), schema).alias("_record")
    return (
        filter_non_blank_lines(lines)
        .select(record, *other_columns)
        .select("_record.*", *other_columns)
    )


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet using the schema stored in the files."""
    return spark.read.parquet(path)


def csv_sink(df: DataFrame, path: str, **options) -> int:
    """Overwrite ``path`` with headerless CSV files and return the number of rows written."""
    return _overwrite(df, path, "csv", options)


def parquet_sink(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with Parquet files and return the number of rows written."""
    return _overwrite(df, path, "parquet", {})


def materialise_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back."""
    parquet_sink(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``: Spark would clear the target before reading it."""
    if filesystem.reads_from(df, path):
        raise ValueError(
            f"Cannot overwrite {path}: the data being written is read from it"
        )


def _overwrite(df: DataFrame, path: str, file_format: str, options: dict) -> int:
    check_not_overwriting_input(df, path)
    write_metrics = Observation()
    observed_df = df.observe(write_metrics, F.count("*").alias("n_rows"))
    observed_df.write.mode("overwrite").format(file_format).options(**options).save(
        path
    )
    return write_metrics.get["n_rows"]
