"""DataFrame helpers shared by the corpus operators.

Documents have an integer ``doc_id`` and a ``text``. Both are nullable, and rows may be duplicated.
"""

import pickle
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.llm.arrays import slice_batches
from domewatch.operators.skew import skew_join

# Sentinel that makes documents with a null id sort last.
MISSING_ID = (1 << 63) - 1

# Several copies of each batch are held off-heap, and Spark's default allows 64 MB of text.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20


def ordering_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))


def row_key() -> Column:
    """Return a non-null ``(id, mark)`` key. The ``mark`` hash distinguishes texts sharing an id."""
    return F.struct(
        ordering_id().alias("id"), F.xxhash64(ordering_id(), "text").alias("mark")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class, using cloudpickle as task code does."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batch slices of a few megabytes of ``text`` each, without a shuffle."""
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, slice_batches(batches)), schema)


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.StructArray],
    schema_ddl: str,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` with the values ``func`` returns for each row.

    ``func`` receives only the ``inputs``, in batches of a few megabytes. The ``text`` input
    defaults to the column of that name. All other columns stay in the JVM.
    """
    _configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    def compute_slices(rows: pa.Array) -> pa.Array:
        slices = slice_batches([pa.RecordBatch.from_struct_array(rows)])
        return pa.concat_arrays([func(batch) for batch in slices])

    # Mark the UDF nondeterministic, or the optimiser would copy it into each filter on its fields.
    udf = F.arrow_udf(compute_slices, schema).asNondeterministic()
    input_cols = (
        column.alias(name)
        for name, column in ({"text": F.col("text")} | inputs).items()
    )
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, udf(F.struct(*input_cols)))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    spread: bool = False,
) -> DataFrame:
    """Add or replace ``output_col`` by left-joining ``lookup_df`` on ``join_key``.

    ``lookup_df`` has two columns: a unique key and its value. With ``spread``, an extra job first
    detects skewed keys, which are then salted.
    """
    keyed_df = df.select("*", join_key.alias(unique_column_name(df, "key"))).drop(
        output_col
    )
    original_cols = keyed_df.columns[:-1]
    temp_cols = [f"column_{i}" for i in range(len(original_cols))]
    left_df = keyed_df.toDF(*temp_cols, "key")
    right_df = lookup_df.toDF("key", "value")
    if spread:
        joined_df = skew_join(left_df, right_df, ["key"], "left")
    else:
        joined_df = left_df.join(right_df, "key", "left")
    return joined_df.select(*temp_cols, "value").toDF(*original_cols, output_col)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return exactly the columns of ``docs``, dropping any it adds.

    Columns other than ``doc_id``, ``text`` and ``n_chars`` get temporary names to avoid collisions.
    """
    temp_cols = [
        name if name.lower() in ("doc_id", "text", "n_chars") else f"passenger_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_cols)).select(temp_cols).toDF(*docs.columns)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the session already configures one.

    Spark reads the setting at execution time, so it is not restored afterwards.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
