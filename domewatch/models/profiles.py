"""Load profiles: k-means over each host's mean CPU and memory usage.

A single k-means run can converge to a poor local optimum, and restarts over all hosts are costly.
So MLlib first summarises the hosts as a few dozen weighted centres, many restarts run on that
summary, and the best result is refined over all hosts.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.operators.monitor import get_timely_readings
from domewatch.operators.readings import DEFAULT_INTERVAL_S
from domewatch.schemas import HOST_KEY
from domewatch.workspace import truncate_lineage

SUMMARY_CENTRES_PER_PROFILE = 16
N_RESTARTS = 100
# Convergence tolerances for centre shifts, in percentage points and as a fraction of the spread.
MAX_SHIFT_PCT = 0.05
MAX_SHIFT_RATIO = 0.01

_FEATURE_COLUMNS = ("avg_cpu", "avg_mem")

Point = tuple[float, float]


def host_load_profiles(
    samples: DataFrame, n_profiles: int = 4, interval_s: int = DEFAULT_INTERVAL_S
) -> DataFrame:
    """Return each host with its mean usage, its ``profile`` and that profile's centre.

    Profiles are numbered in ascending order of CPU usage. There are fewer than ``n_profiles`` only
    if there are fewer distinct means.
    """
    hosts = truncate_lineage(
        get_timely_readings(samples, interval_s)
        .select("sample_id", *HOST_KEY, "cpu_pct", "mem_pct")
        .distinct()
        .groupBy(*HOST_KEY)
        .agg(
            F.avg(F.when(F.col("mem_pct").isNotNull(), F.col("cpu_pct"))).alias(
                "avg_cpu"
            ),
            F.avg(F.when(F.col("cpu_pct").isNotNull(), F.col("mem_pct"))).alias(
                "avg_mem"
            ),
        )
        .dropna(subset=list(_FEATURE_COLUMNS))
    )
    centres = (
        [(0.0, 0.0)] if hosts.isEmpty() else sorted(fit_centres(hosts, n_profiles))
    )
    return hosts.withColumn("nearest", _nearest_centre(centres)).select(
        *hosts.columns, "nearest.profile", "nearest.centre_cpu", "nearest.centre_mem"
    )


def fit_centres(hosts: DataFrame, k: int) -> list[Point]:
    """Fit k-means centres to the ``(avg_cpu, avg_mem)`` points of a non-empty DataFrame."""
    vectors = hosts.select(
        array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(
        k=SUMMARY_CENTRES_PER_PROFILE * k, maxIter=2, initSteps=k, seed=0
    ).fit(vectors)
    points = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(points)])
    return _run_lloyd_iterations(
        hosts, _select_initial_centres(points[weights > 0], weights[weights > 0], k), k
    )


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> list[Point]:
    """Return the lowest-cost centres from repeated weighted k-means++ runs on the summary."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        seed_idx = []
        sampling_weights = weights.astype(float)
        while len(seed_idx) < k and sampling_weights.any():
            seed_idx.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[seed_idx]).min(axis=1)
        centres, seen = points[seed_idx], set()
        while (
            labels := squared_distances(centres).argmin(axis=1)
        ).tobytes() not in seen:
            seen.add(labels.tobytes())
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    candidates = (run_kmeans() for _ in range(N_RESTARTS))
    best = min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return [tuple(centre) for centre in best.tolist()]


def _run_lloyd_iterations(
    hosts: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Run Lloyd's algorithm over all hosts, reseeding empty clusters at the farthest host."""
    distance = F.col("nearest.squared_distance")
    # Clamp to the min and max so that the mean of identical points has no rounding error.
    means = (
        F.least(F.greatest(F.avg(feature), F.min(feature)), F.max(feature))
        for feature in _FEATURE_COLUMNS
    )
    aggregates = (
        F.array(*means).alias("mean"),
        F.count("*").alias("n_hosts"),
        F.sum(distance).alias("cost"),
        F.max(F.array(distance, *_FEATURE_COLUMNS)).alias("farthest"),
    )
    while True:
        assigned = hosts.withColumn("nearest", _nearest_centre(centres))
        groups = assigned.groupBy("nearest.profile").agg(*aggregates).collect()
        new_centres = [tuple(group.mean) for group in groups]
        max_distance, *farthest = max(group.farthest for group in groups)
        spread = math.sqrt(sum(g.cost for g in groups) / sum(g.n_hosts for g in groups))
        shift = max(math.dist(centres[group.profile], group.mean) for group in groups)
        if len(groups) < k and max_distance > 0:
            new_centres.append(tuple(farthest))
        elif shift <= min(MAX_SHIFT_PCT, MAX_SHIFT_RATIO * spread):
            return [centres[group.profile] for group in groups]
        centres = new_centres


def _nearest_centre(centres: list[Point]) -> Column:
    def build_candidate(profile: int, centre: Point) -> Column:
        cpu_diff, mem_diff = (
            F.col(feature) - value
            for feature, value in zip(_FEATURE_COLUMNS, centre, strict=True)
        )
        return F.struct(
            (cpu_diff * cpu_diff + mem_diff * mem_diff).alias("squared_distance"),
            F.lit(profile).alias("profile"),
            F.lit(centre[0]).alias("centre_cpu"),
            F.lit(centre[1]).alias("centre_mem"),
        )

    return F.array_min(
        F.array(
            *(build_candidate(*indexed_centre) for indexed_centre in enumerate(centres))
        )
    )
