"""Fleet monitoring aggregates: availability, outages, high-load periods and rollups.

Duplicate roster hosts are counted once. Most operators avoid building the host-by-tick grid by
deriving missing replies from counts. Raw command output is parsed only when percentages are needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.exact import integer_divide
from domewatch.functions.times import MINUTE_S, floor_to_multiple, from_epoch_seconds
from domewatch.functions.values import is_finite
from domewatch.operators import monitor, readings
from domewatch.operators.ordered import collapse_consecutive_runs
from domewatch.operators.readings import (
    CPU_THRESHOLDS,
    DEFAULT_INTERVAL_S,
    MEMORY_THRESHOLDS,
)
from domewatch.operators.roster import get_distinct_hosts
from domewatch.operators.skew import skew_join
from domewatch.schemas import HOST_KEY

# Accuracy for percentile_approx: the relative rank error is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 5_000


def host_availability(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Count the monitored ticks with an on-time, late or missing reply for each roster host."""
    span_ticks = integer_divide(F.col("last_s") - F.col("first_s"), interval_s) + 1
    tick_counts = (
        monitor.get_monitored_spans(samples, interval_s)
        .groupBy("cluster_id")
        .agg(F.sum(span_ticks).alias("n_ticks"))
    )
    reply_counts = (
        samples.filter(F.col("latency_s").isNotNull())
        .groupBy(*HOST_KEY, monitor.sample_tick_seconds(interval_s))
        .agg(F.bool_or(readings.is_timely(interval_s)).alias("answered"))
        .groupBy(*HOST_KEY)
        .agg(
            F.count_if("answered").alias("n_answered"),
            F.count_if(~F.col("answered")).alias("n_late"),
        )
    )
    n_ticks = F.col("n_ticks")
    n_answered = F.col("n_answered")
    n_late = F.col("n_late")
    return (
        skew_join(get_distinct_hosts(roster), tick_counts, ["cluster_id"])
        .join(reply_counts, [*HOST_KEY], "left")
        .fillna(0, ["n_answered", "n_late"])
        .withColumns(
            {
                "n_silent": n_ticks - n_answered - n_late,
                "availability": n_answered / n_ticks,
            }
        )
    )


def _find_consecutive_tick_runs(
    df: DataFrame, keys: list[str], peak: Column, interval_s: int
) -> DataFrame:
    runs = collapse_consecutive_runs(
        df, keys, integer_divide(F.col("tick_s"), interval_s), peak
    )
    return runs.select(
        *keys,
        from_epoch_seconds(F.col("first_step") * interval_s).alias("first_tick"),
        from_epoch_seconds(F.col("last_step") * interval_s).alias("last_tick"),
        F.col("n_steps").alias("n_ticks"),
        "peak",
    )


def _get_first_roster_positions(roster: DataFrame) -> DataFrame:
    return roster.groupBy(*HOST_KEY).agg(F.min("position").alias("position"))


def find_unresponsive_periods(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Find runs of consecutive ticks in which a roster host sent no on-time reply.

    ``recovered`` is true if the period ended with a reply, and false if monitoring stopped first.
    """
    spans = monitor.get_monitored_spans(samples, interval_s)
    grid = monitor.expand_spans(_get_first_roster_positions(roster), spans, interval_s)
    answered_ticks = (
        readings.filter_timely_samples(samples, interval_s)
        .select(*HOST_KEY, monitor.sample_tick_seconds(interval_s))
        .distinct()
    )
    missed_ticks = grid.join(answered_ticks, [*HOST_KEY, "tick_s"], "left_anti")
    is_monitoring_end = F.col("ends_watch") & (F.col("tick_s") == F.col("last_s"))
    periods = _find_consecutive_tick_runs(
        missed_ticks, [*HOST_KEY], is_monitoring_end, interval_s
    )
    return periods.withColumn("recovered", ~F.col("peak")).drop("peak")


def find_high_load_periods(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Find runs of consecutive ticks in which a roster host was in the top CPU or memory band."""
    threshold = F.when(F.col("resource") == "cpu", CPU_THRESHOLDS[-1]).otherwise(
        MEMORY_THRESHOLDS[-1]
    )
    high_load_ticks = (
        monitor.tick_snapshot(samples, interval_s)
        .withColumnsRenamed({"cpu_pct": "cpu", "mem_pct": "memory"})
        .unpivot([*HOST_KEY, "tick_s"], ["cpu", "memory"], "resource", "pct")
        .filter(F.col("pct") > threshold)
    )
    periods = _find_consecutive_tick_runs(
        high_load_ticks, [*HOST_KEY, "resource"], F.col("pct"), interval_s
    )
    return periods.withColumnRenamed("peak", "peak_pct").join(
        get_distinct_hosts(roster), [*HOST_KEY], "left_semi"
    )


def find_idle_cluster_periods(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Find runs of consecutive ticks in which a cluster was idle but still incurring cost.

    A cluster is idle when every worker with a valid CPU reading is in the idle band. A tick with
    no valid worker readings ends the period.
    """
    workers = get_distinct_hosts(roster.filter(F.col("position") > 0))
    idle_ticks = (
        monitor.tick_snapshot(samples, interval_s)
        .join(workers, [*HOST_KEY])
        .groupBy("cluster_id", "tick_s")
        .agg(F.max("cpu_pct").alias("busiest"))
        .filter(F.col("busiest") <= CPU_THRESHOLDS[0])
    )
    periods = _find_consecutive_tick_runs(
        idle_ticks, ["cluster_id"], F.col("busiest"), interval_s
    )
    return periods.withColumnRenamed("peak", "peak_cpu")


def band_totals(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Roll up reading counts and mean usage by machine type, CPU band and memory band.

    ``depth`` is the number of grouping columns used for a row, with 0 for the grand total.
    """
    levels = ["machine_type", "cpu_band", "mem_band"]
    valid_readings = monitor.tick_snapshot(samples, interval_s).dropna(
        subset=["cpu_pct", "mem_pct"]
    )
    host_totals = (
        readings.with_bands(valid_readings)
        .groupBy(*HOST_KEY, "cpu_band", "mem_band")
        .agg(
            F.count("*").alias("n"),
            F.sum("cpu_pct").alias("cpu"),
            F.sum("mem_pct").alias("mem"),
        )
    )
    depth = len(levels) - sum(F.grouping(level) for level in levels)
    return (
        host_totals.join(
            roster.select(*HOST_KEY, "machine_type").distinct(), [*HOST_KEY]
        )
        .rollup(*levels)
        .agg(
            depth.cast("int").alias("depth"),
            F.sum("n").alias("n_readings"),
            (F.sum("cpu") / F.sum("n")).alias("avg_cpu"),
            (F.sum("mem") / F.sum("n")).alias("avg_mem"),
        )
        .select("depth", *levels, "n_readings", "avg_cpu", "avg_mem")
    )


def cluster_minute_rollup(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Aggregate expected and actual replies and mean and peak usage by cluster and monitored minute."""
    minute = floor_to_multiple(F.col("tick_s"), MINUTE_S).alias("minute_s")
    hosts = get_distinct_hosts(roster)
    expected_counts = (
        monitor.get_monitored_spans(samples, interval_s)
        .join(
            hosts.groupBy("cluster_id").agg(F.count("*").alias("n_hosts")), "cluster_id"
        )
        .withColumn("tick_s", monitor.explode_span_ticks(interval_s))
        .groupBy("cluster_id", minute)
        .agg(F.sum("n_hosts").alias("n_cells"))
    )
    usage_stats = (
        monitor.tick_snapshot(samples, interval_s)
        .join(hosts, [*HOST_KEY])
        .groupBy("cluster_id", minute)
        .agg(
            F.count("*").alias("n_answered"),
            F.avg("cpu_pct").alias("avg_cpu"),
            F.max("cpu_pct").alias("max_cpu"),
            F.avg("mem_pct").alias("avg_mem"),
            F.max("mem_pct").alias("max_mem"),
        )
    )
    return (
        expected_counts.join(usage_stats, ["cluster_id", "minute_s"], "left")
        .fillna(0, ["n_answered"])
        .withColumn("minute_s", from_epoch_seconds(F.col("minute_s")))
        .withColumnRenamed("minute_s", "minute_start")
    )


def worker_imbalance(
    samples: DataFrame, roster: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return min, median and max worker CPU usage and the busiest host, per cluster and tick.

    Only ticks with valid CPU readings from at least two workers are included. The exact median is
    cheap here because Spark keeps a count per distinct value and a percentage has at most 101.
    """
    workers = _get_first_roster_positions(roster.filter(F.col("position") > 0))
    return (
        monitor.tick_snapshot(samples, interval_s)
        .filter(F.col("cpu_pct").isNotNull())
        .join(workers, [*HOST_KEY])
        .groupBy("cluster_id", monitor.tick_timestamp())
        .agg(
            F.count("*").alias("n_workers"),
            F.min("cpu_pct").alias("min_cpu"),
            F.median("cpu_pct").alias("median_cpu"),
            F.max("cpu_pct").alias("max_cpu"),
            F.max_by("host", F.struct("cpu_pct", -F.col("position"))).alias(
                "busiest_host"
            ),
        )
        .filter(F.col("n_workers") >= 2)
    )


def latency_quantiles(
    samples: DataFrame, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return total and late reply counts and approximate p50, p95 and p99 latency per cluster."""
    quantiles = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], LATENCY_ACCURACY)
    return (
        samples.filter(is_finite(F.col("latency_s")))
        .select("sample_id", "cluster_id", "latency_s")
        .distinct()
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(~readings.is_timely(interval_s)).alias("n_late"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p95", "p99"))
            ),
        )
    )
