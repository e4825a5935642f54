"""Queries over the usage samples polled from cluster hosts."""

from pyspark.sql import DataFrame, SparkSession

from domewatch.jobs import monitoring
from domewatch.jobs.monitoring import read_roster
from domewatch.models import anomalies, profiles
from domewatch.operators import fleet, monitor, readings
from domewatch.sources.tables import read_table
from domewatch.workspace import new_folder

SLOW_INTERVAL_S = 10


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_samples")


def host_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cluster's hosts in display order and report clusters without a worker list."""
    roster = read_roster(spark, data_dir, report_to=new_folder(spark, "roster"))
    return roster.select("cluster_id", "position", "host", "role")


def memory_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total memory, used memory, usage percentage and band for each sample."""
    memory_usage = readings.memory_percent(
        readings.parse_memory(_samples(spark, data_dir))
    )
    return readings.with_memory_band(
        memory_usage.select("sample_id", "total_mib", "used_mib", "mem_pct")
    )


def cpu_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU usage percentage and band for each sample."""
    cpu_usage = readings.cpu_percent(_samples(spark, data_dir))
    return readings.with_cpu_band(cpu_usage.select("sample_id", "cpu_pct"))


def tick_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted reading per host and ten-second tick."""
    snapshot = monitor.tick_snapshot(_samples(spark, data_dir), SLOW_INTERVAL_S)
    return readings.format_usage(snapshot).select(
        "cluster_id",
        "host",
        monitor.tick_timestamp(),
        "sample_id",
        "cpu_pct",
        "mem_pct",
        "cell",
    )


def parse_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hosts' formatted replies into CPU and memory text, percentages and bands."""
    parsed = readings.parse_usage(
        read_table(spark, data_dir, "usage_replies"), "reply_text"
    )
    return readings.with_bands(parsed).select(
        "reply_id", "cpu_text", "cpu_pct", "cpu_band", "mem_text", "mem_pct", "mem_band"
    )


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage and bands per roster host and five-second tick, blank if there is no reply."""
    roster = read_roster(spark, data_dir, report_to=new_folder(spark, "report"))
    return monitor.usage_report(_samples(spark, data_dir), roster)


def reply_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the usage report for polls where only the hosts' formatted replies were stored."""
    roster = read_roster(spark, data_dir, report_to=new_folder(spark, "report"))
    return monitor.reply_report(read_table(spark, data_dir, "usage_replies"), roster)


def usage_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's status line per cluster and tick, and write out the latest ones."""
    output_dir = new_folder(spark, "status")
    roster = read_roster(spark, data_dir, report_to=output_dir)
    return monitoring.write_status_lines(_samples(spark, data_dir), roster, output_dir)


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split samples into valid and quarantined rows; return the latter with rejection reasons."""
    rejected = monitoring.quarantine_samples(
        _samples(spark, data_dir),
        read_roster(spark, data_dir),
        new_folder(spark, "polls"),
    )
    return rejected.select("sample_id", "cluster_id", "host", "reason")


def host_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and missing replies for each roster host."""
    return fleet.host_availability(
        _samples(spark, data_dir), read_roster(spark, data_dir)
    )


def silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a roster host was unresponsive."""
    return fleet.find_unresponsive_periods(
        _samples(spark, data_dir), read_roster(spark, data_dir)
    )


def band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time spent in each CPU and memory band per machine type, with subtotals."""
    return fleet.band_totals(_samples(spark, data_dir), read_roster(spark, data_dir))


def high_load_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods that a roster host spent in the highest CPU or memory band."""
    return fleet.find_high_load_periods(
        _samples(spark, data_dir), read_roster(spark, data_dir)
    )


def idle_cluster_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which all of a running cluster's responsive workers were idle."""
    return fleet.find_idle_cluster_periods(
        _samples(spark, data_dir), read_roster(spark, data_dir)
    )


def cluster_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-minute history of each cluster."""
    return monitoring.write_minute_history(
        _samples(spark, data_dir),
        read_roster(spark, data_dir),
        new_folder(spark, "history"),
    )


def worker_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak worker load with typical worker load per cluster and tick."""
    return fleet.worker_imbalance(
        _samples(spark, data_dir), read_roster(spark, data_dir)
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply latency percentiles per cluster."""
    return fleet.latency_quantiles(_samples(spark, data_dir))


def host_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into four load profiles by mean CPU and memory usage."""
    return profiles.host_load_profiles(_samples(spark, data_dir))


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host against its cluster's baseline and flag anomalies."""
    masters = read_table(spark, data_dir, "cluster_masters")
    return anomalies.usage_anomalies(_samples(spark, data_dir), masters)
