r"""A CSV dialect that round-trips every string exactly.

Whitespace is preserved and null is written as ``\NULL``. Spark parses that marker as null even when
quoted, so a literal marker inside a string is escaped with an extra backslash on write and
unescaped on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.sources.files import csv_scan, csv_sink

NULL_MARKER = r"\NULL"

_ESCAPED_NULL_MARKER = "\\" + NULL_MARKER
_CSV_OPTIONS = {"nullValue": NULL_MARKER, "lineSep": "\n"}


def write_lossless_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with headerless CSV files and return the number of rows written."""
    return csv_sink(
        _replace_in_string_columns(df, NULL_MARKER, _ESCAPED_NULL_MARKER),
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_lossless_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_lossless_csv`. Multiline records make files unsplittable."""
    records = csv_scan(spark, path, schema, multiLine=True, **_CSV_OPTIONS)
    return _replace_in_string_columns(records, _ESCAPED_NULL_MARKER, NULL_MARKER)


def _replace_in_string_columns(df: DataFrame, old: str, new: str) -> DataFrame:
    search, replacement = F.lit(old), F.lit(new)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.replace(name, search, replacement) for name in string_columns}
    )
