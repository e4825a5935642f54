"""Discovery of the named queries in :mod:`domewatch.plans`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from domewatch.plans import archive, disks, hosts, integers, loads, steps, streams

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public plan functions with signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (loads, archive, integers, hosts, disks, streams, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
