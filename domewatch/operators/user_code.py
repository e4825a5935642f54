"""Map and reduce with user-defined Python functions, for logic no column expression covers.

Values are transferred in Arrow batches and passed as plain Python objects, so 64-bit integers
stay exact. Nulls are never passed to the functions. The task code is nested so that it is pickled
by value and executors do not need this package installed.
"""

import functools
import itertools
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

INTERMEDIATE_REDUCE_TASKS = 64


def _resolve_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def python_map(
    df: DataFrame,
    col: str,
    fn: Callable[[Any], Any],
    return_type: DataType | str,
    output_col: str = "mapped",
) -> DataFrame:
    """Add ``output_col`` by applying ``fn`` to each value of ``col``, preserving nulls."""
    spark_type = _resolve_data_type(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else fn(v) for v in values.to_pylist()], arrow_type
        )

    return df.withColumn(output_col, map_batch(col))


def python_reduce(
    df: DataFrame,
    col: str,
    fn: Callable[[Any, Any], Any],
    return_type: DataType | str | None = None,
    *,
    prepare: Callable[[Any], Any] | None = None,
    finish: Callable[[Any], Any] | None = None,
) -> DataFrame:
    """Reduce the values of ``col`` with an associative, commutative ``fn`` and no initial value.

    ``prepare`` is applied to each value first and ``finish`` to the result, which must then have
    ``return_type`` (by default the column's). Intermediate values may be any picklable objects,
    such as arbitrary-precision integers.

    Returns one row: ``n_values`` and ``folded``, which is null if there are no values. Runs as a
    tree reduction: one partial result per input partition, then at most
    :data:`INTERMEDIATE_REDUCE_TASKS`, then one.
    """
    spark_type = (
        df.schema[col].dataType
        if return_type is None
        else _resolve_data_type(return_type)
    )

    def reduce_stage(
        input_df: DataFrame, decode, encode, result_type: DataType
    ) -> DataFrame:
        arrow_type = to_arrow_type(result_type)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_values, acc = 0, []
            for batch in batches:
                if batch.num_rows:
                    values = batch.column("folded").to_pylist()
                    decoded = map(decode, values) if decode else values
                    acc = [functools.reduce(fn, itertools.chain(acc, decoded))]
                    n_values += batch.column("n_values").sum().as_py()
            for result in acc:
                result_array = pa.array(
                    [encode(result) if encode else result], arrow_type
                )
                yield pa.record_batch({"n_values": [n_values], "folded": result_array})

        return input_df.mapInArrow(
            reduce_partition, f"n_values bigint, folded {result_type.simpleString()}"
        )

    binary_type = _resolve_data_type("binary")
    values = df.select(F.lit(1).alias("n_values"), df[col].alias("folded"))
    partials = reduce_stage(
        values.where("folded IS NOT NULL"), prepare, pickle.dumps, binary_type
    )
    shuffled = partials.withColumn(
        "task", F.spark_partition_id() % INTERMEDIATE_REDUCE_TASKS
    ).repartition("task")
    merged = reduce_stage(shuffled, pickle.loads, pickle.dumps, binary_type)
    result = reduce_stage(merged.repartition(1), pickle.loads, finish, spark_type)
    return result.agg(
        F.coalesce(F.sum("n_values"), F.lit(0)).alias("n_values"),
        F.first("folded").alias("folded"),
    )
