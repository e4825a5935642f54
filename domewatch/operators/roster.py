"""Build and validate the host roster: each cluster's hosts and their display order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.schemas import HOST_KEY


def build_host_roster(masters: DataFrame, workers: DataFrame) -> DataFrame:
    """List each cluster's master at ``position`` 0 and its workers at their line numbers.

    Hostnames are trimmed, blank lines dropped and duplicates kept. Only clusters with both a master
    and a worker list are included. Extra columns of ``masters`` are copied to every entry.
    """
    cluster_cols = [name for name in masters.columns if name not in HOST_KEY]

    def build_entries(df: DataFrame, position: Column, role: str) -> DataFrame:
        return df.select(
            "cluster_id",
            position.cast("long").alias("position"),
            F.trim("host").alias("host"),
            F.lit(role).alias("role"),
            *cluster_cols,
        )

    matched_masters = masters.join(
        _get_distinct_clusters(workers), "cluster_id", "left_semi"
    )
    # Both sides are plain scans, so AQE can split the skewed partition of a very long worker list.
    matched_workers = workers.join(masters.drop("host"), "cluster_id")
    # Without the repartition, Spark 4.1 assumes the union is partitioned by cluster like its inputs.
    # That keeps a large cluster in one task, and splits downstream groups across partitions once
    # the inputs are coalesced.
    return (
        build_entries(matched_masters, F.lit(0), "master")
        .union(build_entries(matched_workers, F.col("line_no"), "worker"))
        .filter(F.col("host") != "")
        .repartition(*HOST_KEY)
    )


def find_roster_errors(masters: DataFrame, workers: DataFrame) -> DataFrame:
    """The clusters that cannot be monitored because they have no worker list."""
    return masters.join(
        _get_distinct_clusters(workers), "cluster_id", "left_anti"
    ).select(
        "cluster_id",
        F.col("host").alias("master"),
        F.lit("no worker list").alias("error"),
    )


def get_distinct_hosts(roster: DataFrame) -> DataFrame:
    """Return the distinct host keys in the roster."""
    return roster.select(*HOST_KEY).distinct()


def _get_distinct_clusters(workers: DataFrame) -> DataFrame:
    return workers.select("cluster_id").distinct()
