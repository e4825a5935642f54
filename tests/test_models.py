"""Test approximate aggregates and ML models against their accuracy guarantees."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from domewatch.models.anomalies import usage_anomalies
from domewatch.models.categories import predict_categories
from domewatch.models.profiles import host_load_profiles
from domewatch.plans import archive, hosts
from domewatch.plans.archive_sql import TYPED_CTE
from domewatch.plans.hosts_sql import READINGS_CTE
from domewatch.sources.tables import read_table
from tests.builders import make_observation, sample, make_table
from tests.compare import assert_same_rows, connect_duckdb

LATER_TIMESTAMP = "2024-06-01 00:00:00"


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def fetch_rows(tables_dir, sql):
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_is_quantile(estimate, values, probability, rank_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (probability + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - rank_error) * len(values) - 1
    )


def test_seeing_quantiles_are_within_rank_error(spark, tables):
    sql = f"""WITH {TYPED_CTE}
        SELECT instrument, list(seeing_value) FROM typed WHERE seeing_value > 0 GROUP BY 1"""
    groups = dict(fetch_rows(tables, sql))
    rows = archive.seeing_quantiles(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(key, len(v)) for key, v in groups.items()]
    )
    for row in rows:
        for estimate, probability in zip(row[2:], (0.1, 0.5, 0.9), strict=True):
            assert_is_quantile(estimate, groups[row.instrument], probability, 0.01)


def test_latency_quantiles_are_within_rank_error(spark, tables):
    sql = """SELECT cluster_id, list(latency_s) FROM (SELECT DISTINCT * FROM usage_samples)
        WHERE isfinite(latency_s) GROUP BY 1"""
    groups = dict(fetch_rows(tables, sql))
    rows = hosts.latency_quantiles(spark, tables).collect()
    expected_counts = [
        (key, len(values), sum(v >= 4 for v in values))
        for key, values in groups.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected_counts)
    for row in rows:
        for estimate, probability in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(estimate, groups[row.cluster_id], probability, 0.002)


def test_approximate_distinct_counts_are_within_five_percent(spark, tables):
    sql = f"""WITH {TYPED_CTE}
        SELECT instrument, year(observed_at) AS y, count(*), count(DISTINCT object),
            count(DISTINCT dataset_id)
        FROM typed WHERE instrument IS NOT NULL AND y IS NOT NULL GROUP BY CUBE (instrument, y)"""
    exact_counts = {row[:3]: row[3:] for row in fetch_rows(tables, sql)}
    rows = archive.distinct_targets_estimate(spark, tables).collect()
    assert_same_rows([row[:3] for row in rows], exact_counts)
    for row in rows:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_category_model_beats_majority_class_baseline_on_holdout_set(spark, data_dir):
    sql = f"""WITH {TYPED_CTE},
        guesses AS (
            SELECT obs_type, mode(category) AS guess FROM typed
            WHERE observed_at < '2024-01-01' GROUP BY obs_type
        )
        SELECT count(*), avg((category = coalesce(guess, 'SCIENCE'))::INT)
        FROM typed LEFT JOIN guesses USING (obs_type)
        WHERE (category IS NOT NULL AND observed_at < '2024-01-01') IS NOT TRUE"""
    ((n_rows, baseline),) = fetch_rows(data_dir, sql)
    rows = archive.category_model(spark, data_dir).collect()
    assert len(rows) == n_rows
    accuracy = np.mean([row.predicted == row.category for row in rows if row.category])
    assert accuracy > baseline + 0.03


def test_predictions_are_independent_of_row_order_and_holdout_labels(spark, data_dir):
    frames_df = read_table(spark, data_dir, "observations")
    is_holdout = F.trim("obs_timestamp").startswith("2024")
    relabelled_df = frames_df.withColumn(
        "category", F.when(is_holdout, "x").otherwise(frames_df.category)
    )
    expected, actual = (
        predict_categories(df).select("dataset_id", "predicted").collect()
        for df in (frames_df, relabelled_df.repartition(5))
    )
    assert_same_rows(expected, actual)


def test_unseen_inputs_get_a_training_label_and_holdout_labels_do_not_leak(spark):
    train_rows = [
        make_observation(category="short", exposition_time="1"),
        make_observation(category="long"),
    ] * 5
    unseen_features = {
        "instrument": "new",
        "filter": None,
        "exposition_time": "N/A",
        "airmass": "-inf",
    }
    holdout_rows = [
        *[
            make_observation(
                dataset_id="1",
                obs_timestamp=LATER_TIMESTAMP,
                category="leak",
                exposition_time="1.0",
            )
        ]
        * 50,
        make_observation(dataset_id="2", category=None, exposition_time="900"),
        make_observation(dataset_id="3", obs_timestamp=None, **unseen_features),
    ]
    rows = predict_categories(
        make_table(spark, "observations", train_rows + holdout_rows)
    ).collect()
    predictions = {(row.dataset_id, row.predicted) for row in rows}
    assert len(rows) == len(holdout_rows)
    assert predictions - {("1", "short"), ("2", "long")} in (
        {("3", "short")},
        {("3", "long")},
    )


@pytest.mark.parametrize("n_categories", [0, 1, 150])
def test_handles_any_number_of_training_categories(spark, n_categories):
    categories = [f"C{n}" for n in range(n_categories)]
    frames = [make_observation(category=name, filter=name) for name in categories]
    frames.append(make_observation(obs_timestamp=LATER_TIMESTAMP))
    (row,) = predict_categories(make_table(spark, "observations", frames)).collect()
    assert row.predicted in (categories or [None])


def test_predicts_correct_category_for_200_observation_types(spark):
    frame_specs = [
        {"obs_type": f"T{n}", "category": "SCIENCE" if n % 3 else f"C{n}"}
        for n in range(200)
    ]
    frames = [make_observation(**spec) for spec in frame_specs] * 10
    frames += [
        make_observation(obs_timestamp=LATER_TIMESTAMP, filter="new", **spec)
        for spec in frame_specs
    ]
    rows = predict_categories(make_table(spark, "observations", frames)).collect()
    assert [row.predicted == row.category for row in rows] == [True] * 200


def test_predicts_majority_class_among_101_categories(spark):
    frames = [make_observation()] * 200 + [
        make_observation(category=f"C{n}") for n in range(100)
    ] * 10
    predictions_df = predict_categories(
        make_table(spark, "observations", [*frames, make_observation(category=None)])
    )
    assert predictions_df.first().predicted == "SCIENCE"


def clustering_cost(rows):
    """Assert that the profile clustering has converged and return its sum of squared errors."""
    points = np.array([(row.avg_cpu, row.avg_mem) for row in rows])
    profiles = np.array([row.profile for row in rows])
    indexed_centroids = sorted(
        {(row.profile, row.centre_cpu, row.centre_mem) for row in rows}
    )
    assert [centroid[0] for centroid in indexed_centroids] == list(
        range(min(4, len(np.unique(points, axis=0))))
    )
    centroids = np.array(indexed_centroids)[:, 1:]
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), profiles]
        == squared_distances.min(axis=1)
    ).all()
    for profile, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[profiles == profile].mean(axis=0) - centroid) <= 0.5
        )
    return squared_distances.min(axis=1).sum()


def min_clustering_cost(points):
    def compute_cost(assignment):
        clusters = defaultdict(list)
        for point, label in zip(points, (0, *assignment), strict=True):
            clusters[label].append(point)
        return sum(
            len(members) * np.var(members, axis=0).sum()
            for members in clusters.values()
        )

    return min(map(compute_cost, itertools.product(range(4), repeat=len(points) - 1)))


@pytest.mark.parametrize(
    "points",
    [
        [(5, 5)] * 3,
        [(5, 5), (5, 5), (5, 6), (90, 1)],
        [(1, 1), (2, 1), (50, 2 * 10**9), (50, 10**5), (3, 3), (9, 9), (10, 9)],
        [(0, 0), (0, 40), (30, 0), (30, 41), (60, 5), (65, 45), (100, 100)],
    ],
)
def test_profile_clustering_cost_is_near_optimal(spark, points):
    samples = [
        sample(n, 0, cpu, mem, host=str(n)) for n, (cpu, mem) in enumerate(points)
    ]
    rows = host_load_profiles(make_table(spark, "usage_samples", samples)).collect()
    assert clustering_cost(rows) <= 1.05 * min_clustering_cost(points)


def test_fleet_profiles_use_correct_host_means_and_converge(spark, tables):
    sql = f"""WITH {READINGS_CTE}
        SELECT cluster_id, host, avg(cpu_pct), avg(mem_pct) FROM (SELECT DISTINCT * FROM readings)
        WHERE latency_s < 4 AND cpu_pct IS NOT NULL AND mem_pct IS NOT NULL GROUP BY ALL"""
    rows = hosts.host_load_profiles(spark, tables).collect()
    assert_same_rows([row[:4] for row in rows], fetch_rows(tables, sql))
    clustering_cost(rows)


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = random.Random(7)
    sample_ids = itertools.count()

    def make_samples(cluster_id, host, cpu, mem=40, latency=0.3, count=40):
        return [
            sample(
                next(sample_ids),
                5 * n,
                cpu + rng.randint(-4, 4),
                mem + rng.randint(-4, 4),
                host,
                cluster_id,
                latency + rng.uniform(0, 0.1),
            )
            for n in range(count)
        ]

    samples = [
        *(row for host in "abcde" for row in make_samples(1, host, cpu=20)),
        *make_samples(1, "a", cpu=96, count=1) * 100,
        *make_samples(1, "hot", cpu=90),
        *make_samples(1, "swapping", cpu=20, mem=95, latency=6),
        *make_samples(1, "barely seen", cpu=90, count=2),
        *(row for host in "ab" for row in make_samples(2, host, cpu=90)),
        *make_samples(2, "idle", cpu=5),
        *make_samples(2, "c", cpu=90),
        *make_samples(2, "master", cpu=5),
        *make_samples(3, "a", cpu=5),
        *make_samples(3, "b", cpu=90),
    ]
    masters_df = make_table(
        spark, "cluster_masters", [(1, "hot", None), (2, " master", None)]
    )
    rows = usage_anomalies(
        make_table(spark, "usage_samples", samples), masters_df
    ).collect()
    assert len(rows) == 15
    unscored_hosts = {
        (row.cluster_id, row.host) for row in rows if row.is_anomaly is None
    }
    assert unscored_hosts == {(1, "barely seen"), (3, "a"), (3, "b")}
    assert {row.host: row.findings for row in rows if row.is_anomaly} == {
        "hot": "cpu_high",
        "swapping": "mem_high,latency_high",
        "idle": "cpu_low",
    }
