"""Map-reduce queries over ``integer_values``."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.jobs import cluster_check
from domewatch.operators import integers, user_code
from domewatch.sources.tables import create_dataframe, read_table

RANGE_ELEMENTS_PER_ROW = 100
RANGE_ELEMENTS_PER_SLICE = 10_000_000
MAX_SLICES = 100_000
MERSENNE_PRIME = 2**61 - 1


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "integer_values")


def _get_scaled_range_params(values: DataFrame) -> tuple[int, int]:
    """Return the stop value and slice count of a range scaled to the row count of ``values``."""
    stop = RANGE_ELEMENTS_PER_ROW * values.count()
    n_slices = max(cluster_check.DEFAULT_SLICES, stop // RANGE_ELEMENTS_PER_SLICE)
    return stop, min(n_slices, MAX_SLICES)


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cluster check on its default range and on a range scaled to ``integer_values``."""
    ranges = {
        "default": (cluster_check.DEFAULT_STOP, cluster_check.DEFAULT_SLICES),
        "scaled": _get_scaled_range_params(_values(spark, data_dir)),
    }
    rows = [
        (name, stop, cluster_check.sum_of_squares(spark, stop, n_slices))
        for name, (stop, n_slices) in ranges.items()
    ]
    return create_dataframe(
        spark, rows, "range_name string, stop bigint, total decimal(38,0)"
    )


def map_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact square of each integer."""
    return integers.map_square(_values(spark, data_dir)).select(
        "value_id", "x", "square"
    )


def reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and exact sum of all integers."""
    return integers.reduce_sum(_values(spark, data_dir))


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, exact sums and variance of each series."""
    return integers.series_moments(_values(spark, data_dir))


def python_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each integer's cube as a string, since no exact Spark numeric type fits 57 digits."""
    cubes = user_code.python_map(
        _values(spark, data_dir), "x", lambda x: str(x**3), "string"
    )
    return cubes.select("value_id", "mapped")


def python_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sum of squares and a modular product with arbitrary-precision Python integers."""
    values = _values(spark, data_dir)
    sum_squares = user_code.python_reduce(
        values, "x", operator.add, "string", prepare=lambda x: x * x, finish=str
    )
    product = user_code.python_reduce(
        values.filter(F.col("x") != 0),
        "x",
        lambda a, b: a * b % MERSENNE_PRIME,
        "string",
        finish=lambda acc: str(acc % MERSENNE_PRIME),
    )
    return sum_squares.select(F.lit("sum_squares").alias("fold_name"), "*").union(
        product.select(F.lit("product_mod"), "*")
    )
