"""Landing CSV files, written from delivered lines and read by the load jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The file number comes from the partition directory, or else the last number in the file name.
_FILE_NUMBER_IN_FOLDER = r"/file_no=(-?\d+)/[^/]+\z"
_FILE_NUMBER_IN_NAME = r"(\d+)[^\d/]*\z"


def write_landing_csv(lines: DataFrame, path: str) -> str:
    """Write all lines as a headerless CSV dataset to the new directory ``path``, and return it."""
    lines.select("line_text").write.text(path)
    return path


def file_number() -> Column:
    """Extract the delivery number from a row's source file path; null if the path has none."""
    path = F.col("_metadata.file_path")
    digits = F.when(
        path.rlike(_FILE_NUMBER_IN_FOLDER),
        F.regexp_extract(path, _FILE_NUMBER_IN_FOLDER, 1),
    ).otherwise(F.regexp_extract(path, _FILE_NUMBER_IN_NAME, 1))
    return digits.try_cast("long").alias("file_no")
