"""Disk usage metrics from ``df`` command output captured just before and after cleanups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions import exact
from domewatch.functions.text import regexp_extract_or_null, word
from domewatch.functions.times import (
    DAY_S,
    HOUR_S,
    exact_epoch_seconds,
    period_start,
    seconds_between,
)
from domewatch.operators.monitor import get_timely_readings
from domewatch.operators.ordered import as_of_join, with_preceding_aggregate
from domewatch.operators.readings import DEFAULT_INTERVAL_S
from domewatch.operators.roster import get_distinct_hosts
from domewatch.operators.skew import skew_join
from domewatch.schemas import HOST_KEY

# Substring identifying the main disk's lines in df output, and the position of the Use% field.
MAIN_DISK = "/dev/nvme0"
USE_PCT_FIELD_POSITION = 5
MESSAGE_FORMAT = "Cleaning up %s: from %s to %s"

PHASES = ("before", "after")
CLEANUP_KEY = ("run_id", *HOST_KEY)
DEVICE_KEY = (*HOST_KEY, "device")

MIN_TREND_TIMESTAMPS = 3
NEGLIGIBLE_PCT = 1e-6
_MICROS_PER_DAY = DAY_S * 1_000_000


def _used_percent(line: Column) -> Column:
    return regexp_extract_or_null(
        word(line, USE_PCT_FIELD_POSITION), r"\A(\d{1,3})%\z"
    ).cast("int")


def _disk_lines(device: str) -> Column:
    return F.filter(F.split("df_text", "\n"), lambda line: line.contains(device))


def max_used_percent(device: str = MAIN_DISK) -> Column:
    """Return the device's maximum usage percentage in ``df_text``, or null if there is none."""
    return F.array_max(F.transform(_disk_lines(device), _used_percent))


def disk_usage(reports: DataFrame, device: str = MAIN_DISK) -> DataFrame:
    """Parse each matching ``df`` line into a row with ``line_no``, ``device`` and ``used_pct``."""
    line = F.col("_line")
    return (
        reports.select(
            "*", F.posexplode(F.split("df_text", "\n")).alias("line_no", "_line")
        )
        .filter(line.contains(device))
        .withColumns(
            {
                "line_no": F.col("line_no") + 1,
                "device": word(line, 1),
                "used_pct": _used_percent(line),
            }
        )
        .drop("df_text", "_line")
    )


def cleanup_report(reports: DataFrame, device: str = MAIN_DISK) -> DataFrame:
    """Return each phase's latest raw usage text and a summary message, per cleanup and worker."""
    usage_fields = F.transform(
        _disk_lines(device), lambda line: word(line, USE_PCT_FIELD_POSITION)
    )
    report_struct = F.struct("ts", "report_id", "used")

    def get_latest_usage(phase: str) -> Column:
        latest = F.max(F.when(F.col("phase") == phase, report_struct))
        return F.coalesce(latest["used"], F.lit("")).alias(f"used_{phase}")

    return (
        reports.withColumn(
            "used", F.rtrim(F.array_join(usage_fields, "\n"), F.lit("\n"))
        )
        .groupBy(*CLEANUP_KEY)
        .agg(*map(get_latest_usage, PHASES))
        .withColumn(
            "message",
            F.format_string(MESSAGE_FORMAT, "host", "used_before", "used_after"),
        )
    )


def disk_before_after(usage: DataFrame) -> DataFrame:
    """Pivot :func:`disk_usage` rows to each phase's maximum usage, per cleanup and device."""

    def get_max_usage(phase: str) -> Column:
        return F.max(F.when(F.col("phase") == phase, F.col("used_pct"))).alias(
            f"{phase}_pct"
        )

    return (
        usage.filter(F.col("phase").isin(*PHASES))
        .groupBy(*CLEANUP_KEY, "device")
        .agg(*map(get_max_usage, PHASES))
        .withColumn("freed_pct", F.col("before_pct") - F.col("after_pct"))
    )


def _get_cleanups_with_start_time(reports: DataFrame, device: str) -> DataFrame:
    start_times = reports.groupBy(*CLEANUP_KEY).agg(F.min("ts").alias("ts"))
    return disk_before_after(disk_usage(reports, device)).join(
        start_times, [*CLEANUP_KEY]
    )


def disk_regrowth(reports: DataFrame, device: str = MAIN_DISK) -> DataFrame:
    """Compute each device's usage growth and elapsed time since its previous cleanup."""
    previous = F.col("previous")
    cleanups_with_previous = with_preceding_aggregate(
        _get_cleanups_with_start_time(reports, device),
        "previous",
        F.struct("ts", "run_id", "before_pct", "after_pct"),
        keys=DEVICE_KEY,
        order=["ts", "run_id"],
        block=period_start(F.col("ts"), HOUR_S),
    )
    return cleanups_with_previous.filter(previous.isNotNull()).select(
        *DEVICE_KEY,
        "run_id",
        previous["run_id"].alias("previous_run_id"),
        seconds_between(previous["ts"], F.col("ts")).alias("gap_s"),
        (F.col("before_pct") - previous["after_pct"]).alias("regrown_pct"),
    )


def forecast_disk_fill(
    reports: DataFrame, device: str = MAIN_DISK, days_ahead: float = 1.0
) -> DataFrame:
    """Forecast each device's post-cleanup usage with least-squares linear regression.

    Timestamps are epoch microseconds, which are large relative to their spread, so the sums use
    exact arithmetic to avoid precision loss.
    """
    micros = F.col("micros")
    used_pct = F.col("after_pct")
    time_moments = F.col("times")
    centre = F.col("centre")
    slope = F.col("slope")
    n_runs = time_moments["n"]
    mean_usage = F.col("use_total") / n_runs
    mean_offset = exact.mean_offset(time_moments, centre)
    centred_products = F.col("product_total") - exact.to_wide_decimal(centre) * F.col(
        "use_total"
    )
    covariance = centred_products.cast("double") / n_runs - mean_offset * mean_usage
    lead_time = (F.col("latest") - centre) - mean_offset + days_ahead * _MICROS_PER_DAY

    def zero_if_negligible(value: Column) -> Column:
        return F.when(F.abs(value) < NEGLIGIBLE_PCT, 0.0).otherwise(value)

    return (
        _get_cleanups_with_start_time(reports, device)
        .filter(used_pct.isNotNull())
        .withColumn(
            "micros", (exact_epoch_seconds(F.col("ts")) * 1_000_000).cast("long")
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            exact.moment_sums(micros).alias("times"),
            F.count_distinct(micros).alias("n_times"),
            F.max(micros).alias("latest"),
            F.sum(used_pct).alias("use_total"),
            F.sum(exact.to_wide_decimal(micros) * used_pct).alias("product_total"),
        )
        .filter(F.col("n_times") >= MIN_TREND_TIMESTAMPS)
        .withColumn("centre", exact.rounded_mean(time_moments))
        .withColumn("slope", covariance / exact.variance(time_moments, centre))
        .select(
            *DEVICE_KEY,
            n_runs.alias("n_runs"),
            zero_if_negligible(slope * _MICROS_PER_DAY).alias("pct_per_day"),
            zero_if_negligible(mean_usage + slope * lead_time).alias("forecast_pct"),
        )
    )


def load_before_cleanup(
    reports: DataFrame, samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """As-of join each pre-cleanup report to its host's latest on-time reading, of any age."""
    before_reports = reports.filter(F.col("phase") == "before").select(
        *HOST_KEY, "ts", "report_id"
    )
    readings = get_timely_readings(samples, interval_s)
    value_cols = ["sample_id", "cpu_pct", "mem_pct"]
    return as_of_join(
        before_reports.distinct(), readings, HOST_KEY, "ts", value_cols, HOUR_S
    ).select(
        "report_id",
        "match.sample_id",
        seconds_between(F.col("match.ts"), F.col("ts")).alias("age_s"),
        "match.cpu_pct",
        "match.mem_pct",
    )


def missed_cleanups(reports: DataFrame, roster: DataFrame) -> DataFrame:
    """Count complete, partial and missed cluster cleanups for each worker in the roster.

    A cleanup is complete if the worker reported both phases. Missed cleanups are derived from
    counts to avoid joining every worker to every run. Clusters with no cleanups get zero counts.
    """
    phase_reports = reports.filter(F.col("phase").isin(*PHASES))
    run_counts = phase_reports.groupBy("cluster_id").agg(
        F.count_distinct("run_id").alias("n_runs")
    )
    is_after = F.col("phase") == "after"
    is_complete = F.col("is_complete")
    host_cleanup_stats = (
        phase_reports.groupBy(*CLEANUP_KEY)
        .agg(
            (F.bool_or(is_after) & F.bool_or(~is_after)).alias("is_complete"),
            F.max(F.when(is_after, F.col("ts"))).alias("ended_at"),
        )
        .groupBy(*HOST_KEY)
        .agg(
            F.count_if(is_complete).alias("n_complete"),
            F.count_if(~is_complete).alias("n_partial"),
            F.max(F.when(is_complete, F.col("ended_at"))).alias("last_cleaned_at"),
        )
    )
    workers = get_distinct_hosts(roster.filter(F.col("role") == "worker"))
    return (
        skew_join(workers, run_counts, ["cluster_id"], "left")
        .join(host_cleanup_stats, [*HOST_KEY], "left")
        .fillna(0, ["n_runs", "n_complete", "n_partial"])
        .withColumn(
            "n_missed", F.col("n_runs") - F.col("n_complete") - F.col("n_partial")
        )
    )
