"""Test skew-handling operators with thresholds low enough to trigger every hot-key split."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from domewatch.operators import ordered
from domewatch.operators.components import connected_components
from domewatch.operators.skew import repeat_rows, skew_join
from domewatch.sources.tables import create_dataframe
from tests.compare import assert_same_rows, find_connected_components


@pytest.fixture
def facts(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(600, numPartitions=8).select(
        key.alias("key"), F.lit("copy").alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, facts, how):
    rows = [(7, "x"), (7, "y"), (1, "z"), (None, "n"), (-1, "unused")]
    lookup_df = create_dataframe(spark, rows, "key int, detail string")
    joined_df = skew_join(facts, lookup_df, ["key"], how, rows_per_task=20)
    assert_same_rows(joined_df.collect(), facts.join(lookup_df, "key", how).collect())


def test_skew_join_splits_duplicate_rows_and_null_keys_across_partitions(
    spark, uncoalesced, facts
):
    lookup_df = spark.range(600).toDF("key")
    joined_df = skew_join(facts, lookup_df, ["key"], "left", rows_per_task=20)
    partition_counts_df = joined_df.groupBy("key", F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 100


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = {"a": 1, "b": 10, "c": 11, None: 95}
    repeated_df = repeat_rows(
        create_dataframe(spark, counts.items(), "key string, n long"), "n", 10
    )
    assert dict(repeated_df.groupBy("key").count().collect()) == counts


@pytest.mark.parametrize(("aggregate", "fold"), [(F.max, max), (F.sum, sum)])
def test_preceding_aggregate_spans_block_boundaries(spark, aggregate, fold):
    rng = random.Random(2)
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(100)]))
        for key in ("a", None)
        for position in rng.sample(range(-100, 100), 50)
    ]
    df = create_dataframe(spark, rows, "key string, place int, value int")
    result_df = ordered.with_preceding_aggregate(
        df,
        "before",
        F.col("value"),
        keys=["key"],
        order=["place"],
        block=F.floor(F.col("place") / 7),
        aggregate=aggregate,
    )

    def compute_expected(key, position):
        preceding_values = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        return fold(preceding_values) if preceding_values else None

    assert_same_rows(
        result_df.collect(), [(*row, compute_expected(*row[:2])) for row in rows]
    )


@pytest.mark.parametrize("steps_per_block", [1, 4, 1000])
def test_consecutive_runs_are_independent_of_block_size(spark, steps_per_block):
    rng = random.Random(3)
    rows = [(key, step, rng.randrange(99)) for key in "ab" for step in range(-60, 60)]
    rows = [row for row in rows if rng.random() < 0.75]
    expected = []
    for _, run in itertools.groupby(
        enumerate(rows), lambda item: (item[1][0], item[1][1] - item[0])
    ):
        keys, steps, values = zip(*(row for _, row in run), strict=True)
        expected.append((keys[0], steps[0], steps[-1], len(steps), max(values)))
    df = create_dataframe(spark, rows, "key string, step long, value int")
    runs_df = ordered.collapse_consecutive_runs(
        df, ["key"], F.col("step"), F.col("value"), steps_per_block
    )
    assert_same_rows(runs_df.collect(), expected)


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, uncoalesced, edges_per_batch
):
    rng = random.Random(4)
    chain = rng.sample(range(400), 400)
    edges = [
        *itertools.pairwise(chain),
        *((1000, 1000 + n) for n in range(200)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)),
        *[(5000, 5000), (6000, 6001), (6001, 6000)],
    ]
    edges_df = create_dataframe(
        spark, rng.sample(edges, len(edges)), "a long, b long"
    ).repartition(5)
    labels_df = connected_components(edges_df, edges_per_batch)
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(
        sorted(nodes) for _, nodes in components
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in components)
