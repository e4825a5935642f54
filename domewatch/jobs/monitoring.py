"""Batch jobs for cluster monitoring. Each writes its datasets into a ``target`` folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.operators import fleet, monitor
from domewatch.operators.readings import DEFAULT_INTERVAL_S
from domewatch.operators.roster import build_host_roster, find_roster_errors
from domewatch.sources.files import parquet_sink, materialise_parquet
from domewatch.sources.tables import read_table
from domewatch.workspace import truncate_lineage

log = logging.getLogger(__name__)


def read_roster(
    spark: SparkSession, data_dir: str, report_to: str | None = None
) -> DataFrame:
    """Build the roster from the stored host lists, writing errors to ``report_to`` if it is set."""
    masters = read_table(spark, data_dir, "cluster_masters")
    workers = read_table(spark, data_dir, "cluster_workers")
    if report_to is not None:
        report_roster_errors(masters, workers, report_to)
    return build_host_roster(masters, workers)


def report_roster_errors(masters: DataFrame, workers: DataFrame, target: str) -> None:
    """Write clusters without a worker list to ``roster_errors``, and log an error if any exist."""
    path = f"{target}/roster_errors"
    n_errors = parquet_sink(find_roster_errors(masters, workers), path)
    if n_errors:
        log.error(
            "Clusters not monitored for lack of a worker list: %d; see %s",
            n_errors,
            path,
        )


def write_status_lines(
    samples: DataFrame,
    roster: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Write and return ``status_lines``; overwrite ``latest_lines`` with the latest per cluster."""
    report = monitor.usage_report(samples, roster, interval_s)
    lines = materialise_parquet(monitor.status_line(report), f"{target}/status_lines")
    parquet_sink(monitor.latest_lines(lines), f"{target}/latest_lines")
    return lines


def write_minute_history(
    samples: DataFrame,
    roster: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Overwrite and return ``minute_history``, the per-minute rollup of each cluster."""
    history = fleet.cluster_minute_rollup(samples, roster, interval_s)
    return materialise_parquet(history, f"{target}/minute_history")


def quarantine_samples(
    samples: DataFrame,
    roster: DataFrame,
    target: str,
    interval_s: int = DEFAULT_INTERVAL_S,
) -> DataFrame:
    """Split samples into ``clean_samples`` and ``quarantined_samples``, and return the latter.

    Every sample is written once, to exactly one dataset: with its usage percentages if it is valid,
    otherwise with its raw command output and the rejection reason.
    """
    validated = truncate_lineage(monitor.validate_samples(samples, roster, interval_s))
    is_valid = F.col("reason").isNull()
    clean = validated.filter(is_valid).drop("free_text", "top_text", "reason")
    log.info("%d samples are usable", parquet_sink(clean, f"{target}/clean_samples"))
    return materialise_parquet(
        validated.filter(~is_valid).drop("cpu_pct", "mem_pct"),
        f"{target}/quarantined_samples",
    )
