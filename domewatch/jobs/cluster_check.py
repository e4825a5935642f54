"""Cluster smoke test: a map-reduce job with a known result."""

import logging

from pyspark.sql import SparkSession

from domewatch.operators.integers import map_square, reduce_sum
from domewatch.sources.tables import range_source

log = logging.getLogger(__name__)

# By default, process the integers below one million in four tasks.
DEFAULT_STOP = 1_000_000
DEFAULT_SLICES = 4


def sum_of_squares(
    spark: SparkSession, stop: int = DEFAULT_STOP, n_partitions: int = DEFAULT_SLICES
) -> int | None:
    """Compute the exact sum of squares of the integers in ``[0, stop)`` in ``n_partitions`` tasks.

    Logs and returns the total, which is ``None`` for an empty range.
    """
    squares = map_square(range_source(spark, 0, stop, n_partitions))
    total = reduce_sum(squares, "square").select("total").first()["total"]
    log.info("Sum of squares: %s", total)
    return None if total is None else int(total)
