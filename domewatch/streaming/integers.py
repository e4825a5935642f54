"""Streaming map-reduce over integers."""

from pyspark.sql import DataFrame

from domewatch.operators.integers import series_squares
from domewatch.streaming.job import StreamJob, create_upsert_job


def running_squares_stream(values: DataFrame, target: str) -> StreamJob:
    """Maintain each series' count and exact sum of squares. State is one small row per series."""
    return create_upsert_job(series_squares(values), target, ["series_id"])
