"""Detection of hosts whose CPU usage, memory usage or latency deviates from the cluster baseline.

All statistics use medians and quartiles, so the baseline is robust both to a host's spikes and to
the anomalous hosts themselves. A master is expected to have less load than its workers, so it is
flagged only for high values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.values import is_finite
from domewatch.operators.readings import with_percentages
from domewatch.operators.skew import skew_join
from domewatch.schemas import HOST_KEY
from domewatch.workspace import truncate_lineage

# Each metric's column and minimum spread. Small clusters often have a low spread by chance; with
# these floors a finding requires a deviation of roughly 25 percentage points, or half a second.
METRICS = {
    "cpu": ("cpu_pct", 7.5),
    "mem": ("mem_pct", 7.5),
    "latency": ("latency_s", 0.15),
}

# Iglewicz and Hoaglin's threshold for robust z-scores.
ANOMALY_THRESHOLD = 3.5
MIN_HOSTS = 3
MIN_READINGS = 5

_PERCENTILE_ACCURACY = 10_000
_QUARTILE_IN_SIGMAS = 0.6745


def usage_anomalies(
    samples: DataFrame, masters: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every host that ever replied, late replies included, against its cluster.

    For each metric a row has the host's median (``typical_*``), the cluster's median of host
    medians (``normal_*``) and their difference divided by the cluster's spread (``*_score``). The
    spread is the larger of the between-host variation and the within-host variation over time.

    A host needs :data:`MIN_READINGS` for a median, and a cluster needs :data:`MIN_HOSTS` such hosts
    for scores, since two hosts are too few to identify an outlier. ``findings`` lists the scores
    beyond ``threshold``, such as ``cpu_high,latency_high``. ``is_anomaly`` is null if the host has
    no scores.
    """
    columns = [column for column, _ in METRICS.values()]
    host_stats = truncate_lineage(
        with_percentages(samples.filter(is_finite(F.col("latency_s"))))
        .select("sample_id", *HOST_KEY, *columns)
        .distinct()
        .groupBy(*HOST_KEY)
        .agg(
            F.count("*").alias("n_replies"),
            *(_host_metric_stats(metric) for metric in METRICS),
        )
    )
    cluster_stats = host_stats.groupBy("cluster_id").agg(
        *(_cluster_metric_stats(metric) for metric in METRICS)
    )

    metric_columns, findings = [], []
    for metric in METRICS:
        host_median = F.col(metric)["level"]
        baseline = F.col(f"cluster_{metric}")
        score = F.when(
            baseline["n"] >= MIN_HOSTS,
            (host_median - baseline["level"]) / baseline["spread"],
        )
        metric_columns += [
            host_median.alias(f"typical_{metric}"),
            baseline["level"].alias(f"normal_{metric}"),
            score.alias(f"{metric}_score"),
        ]
        findings += [
            F.when(score > threshold, f"{metric}_high"),
            F.when((score < -threshold) & ~F.col("is_master"), f"{metric}_low"),
        ]
    master_flags = masters.selectExpr(
        "cluster_id", "trim(host) AS host", "true AS is_master"
    )
    is_scored = F.coalesce(*(f"{metric}_score" for metric in METRICS)).isNotNull()
    return (
        skew_join(host_stats, cluster_stats, ["cluster_id"])
        .join(master_flags, [*HOST_KEY], "left")
        .fillna(False, ["is_master"])
        .withColumn("findings", F.concat_ws(",", *findings))
        .select(*HOST_KEY, "is_master", "n_replies", *metric_columns, "findings")
        .withColumn("is_anomaly", F.when(is_scored, F.col("findings") != ""))
    )


def _median_and_robust_stddev(value: Column) -> tuple[Column, Column]:
    """Return aggregates for the median and a stddev estimated from the nearer quartile."""
    quartiles = F.percentile_approx(
        value.cast("double"), [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY
    )
    lower, median, upper = (quartiles[index] for index in range(3))
    return median, F.least(median - lower, upper - median) / _QUARTILE_IN_SIGMAS


def _host_metric_stats(metric: str) -> Column:
    value = F.col(METRICS[metric][0])
    median, spread = _median_and_robust_stddev(value)
    stats = F.struct(median.alias("level"), spread.alias("spread"))
    return F.when(F.count(value) >= MIN_READINGS, stats).alias(metric)


def _cluster_metric_stats(metric: str) -> Column:
    host_stats = F.col(metric)
    median, between_host_spread = _median_and_robust_stddev(host_stats["level"])
    within_host_spread = F.percentile_approx(
        host_stats["spread"], 0.5, _PERCENTILE_ACCURACY
    )
    spread = F.greatest(
        between_host_spread, within_host_spread, F.lit(METRICS[metric][1])
    )
    stats = F.struct(
        median.alias("level"), spread.alias("spread"), F.count(host_stats).alias("n")
    )
    return stats.alias(f"cluster_{metric}")
