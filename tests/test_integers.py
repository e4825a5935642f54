import logging
import math
import operator
import random
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from domewatch.jobs.cluster_check import sum_of_squares
from domewatch.operators import integers
from domewatch.operators.user_code import python_map, python_reduce
from domewatch.plans import integers as queries
from domewatch.sources.tables import range_source
from tests.builders import make_table, write_table

LEAST, GREATEST = -(2**63), 2**63 - 1


def make_integer_table(spark, *series):
    pairs = [(series_id, x) for series_id, values in enumerate(series) for x in values]
    return make_table(
        spark,
        "integer_values",
        [(value_id, *pair) for value_id, pair in enumerate(pairs)],
    )


def test_sum_of_squares_returns_and_logs_expected_total_with_defaults(spark, caplog):
    with caplog.at_level(logging.INFO, "domewatch"):
        assert sum_of_squares(spark) == 333332833333500000
    assert "Sum of squares: 333332833333500000" in caplog.messages


@pytest.mark.parametrize(
    ("stop", "slices"), [(1, 4), (3, 4), (3_024_617, 1), (3_024_618, 7)]
)
def test_sum_of_squares_matches_closed_form_beyond_int64_range(spark, stop, slices):
    assert (
        sum_of_squares(spark, stop, slices) == (stop - 1) * stop * (2 * stop - 1) // 6
    )


def test_sum_of_squares_returns_none_for_empty_range(spark):
    assert sum_of_squares(spark, 0) is None


def test_range_source_uses_requested_partition_count(spark):
    assert range_source(spark, 0, 100, 5).rdd.getNumPartitions() == 5
    with pytest.raises(ValueError, match="slices"):
        range_source(spark, slices=0)


def test_square_and_sum_are_exact_for_extreme_values(spark):
    values = [
        LEAST,
        GREATEST,
        GREATEST,
        GREATEST,
        2**53 + 1,
        3_037_000_499,
        -3_037_000_500,
    ]
    df = make_integer_table(spark, [*values, None])
    squares = [
        row.square for row in integers.map_square(df).orderBy("value_id").collect()
    ]
    assert squares == [*(x * x for x in values), None]
    assert integers.reduce_sum(df).first() == (
        len(values) + 1,
        len(values),
        sum(values),
    )


def test_moments_match_rational_arithmetic(spark):
    rng = random.Random(1)
    centres = [0, 2**31, 2**32, -(2**32), 10**12, 2**53, GREATEST, LEAST]
    series = [
        [
            max(LEAST, min(GREATEST, centre + rng.randint(-spread, spread)))
            for _ in range(40)
        ]
        for centre in centres
        for spread in (0, 1, 1000, 2**31, 2**40, 2**64)
    ]
    series += [[LEAST, GREATEST] * 50, [GREATEST] * 999 + [GREATEST - 1], [-7]]
    for row in integers.series_moments(
        make_integer_table(spark, *series).repartition(5)
    ).collect():
        values = series[row.series_id]
        n = len(values)
        total = sum(values)
        sum_squares = sum(x * x for x in values)
        assert (row.n_values, row.total) == (n, total)
        assert row.sum_squares == (sum_squares if sum_squares < 10**38 else None)
        assert math.isclose(
            row.variance, Fraction(n * sum_squares - total**2, n * n), rel_tol=1e-12
        )


def test_python_map_preserves_bigint_precision_with_nulls(spark):
    mapped_df = python_map(
        make_integer_table(spark, [GREATEST, None]),
        "x",
        lambda x: [x - 1],
        "array<bigint>",
    )
    assert [row.mapped for row in mapped_df.orderBy("value_id").collect()] == [
        [GREATEST - 1],
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 3, 70])
def test_python_reduce_is_independent_of_partitioning(spark, partitions):
    df = make_integer_table(spark, [12, None, 18, 30]).repartition(partitions)
    assert python_reduce(df, "x", math.gcd).first() == (3, 6)


def test_python_reduce_returns_null_for_all_null_input(spark):
    assert python_reduce(
        make_integer_table(spark, [None]), "x", operator.add
    ).first() == (0, None)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_python_queries_match_pure_python_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = pq.read_table(f"{input_dir}/integer_values.parquet").to_pylist()
    expected_cubes = {
        row["value_id"]: None if row["x"] is None else str(row["x"] ** 3)
        for row in rows
    }
    assert dict(queries.python_map(spark, input_dir).collect()) == expected_cubes

    values = [row["x"] for row in rows if row["x"] is not None]
    factors = [x for x in values if x]
    assert set(queries.python_reduce(spark, input_dir).collect()) == {
        ("sum_squares", len(values), str(sum(x * x for x in values))),
        ("product_mod", len(factors), str(math.prod(factors) % 2305843009213693951)),
    }


def test_product_mod_applies_modulus_to_single_negative_value(spark, tmp_path):
    write_table(
        tmp_path / "integer_values.parquet", "integer_values", [(1, 1, -5), (2, 1, 0)]
    )
    results_by_fold = {
        row.fold_name: row.folded
        for row in queries.python_reduce(spark, tmp_path).collect()
    }
    assert results_by_fold == {
        "sum_squares": "25",
        "product_mod": "2305843009213693946",
    }
