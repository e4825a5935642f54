"""Exact map-reduce over integers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.functions import exact


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def map_square(df: DataFrame, col: str = "x") -> DataFrame:
    """Add a ``square`` column, exact for any 64-bit integer."""
    return df.withColumn("square", exact.square(F.col(col)))


def reduce_sum(df: DataFrame, col: str = "x") -> DataFrame:
    """Return a single row with ``n_rows``, the non-null count ``n_values`` and the exact ``total``.

    ``total`` is null if there are no non-null values.
    """
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count(col).alias("n_values"),
        exact.exact_sum(F.col(col)).alias("total"),
    )


def series_squares(df: DataFrame, key: str = "series_id", col: str = "x") -> DataFrame:
    """Compute ``n_values`` and the exact ``sum_squares`` per key. Supports streaming input."""
    return df.groupBy(key).agg(
        F.count(col).alias("n_values"),
        exact.exact_sum(exact.square(F.col(col))).alias("sum_squares"),
    )


def series_moments(df: DataFrame, key: str = "series_id", col: str = "x") -> DataFrame:
    """Compute count, exact sum and sum of squares, and population variance per key in one pass."""
    x, sums = F.col(col), F.col("sums")
    return (
        df.groupBy(key)
        .agg(
            exact.moment_sums(x).alias("sums"),
            exact.exact_sum(exact.square(x)).alias("sum_squares"),
        )
        .withColumn("centre", exact.rounded_mean(sums))
        .select(
            key,
            sums["n"].alias("n_values"),
            sums["total"].alias("total"),
            "sum_squares",
            exact.variance(sums, F.col("centre")).alias("variance"),
        )
    )
