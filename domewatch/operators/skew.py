"""Helpers for handling data skew caused by hot keys or heavily duplicated rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
MAX_HOT_KEYS = 10_000

_SAMPLES_PER_TASK = 250
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, for repartitioning before a step that multiplies rows.

    Adaptive query execution sizes a stage by its input and would coalesce it into too few tasks.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, salting hot keys to spread them across tasks.

    Eagerly runs a job over the join keys of ``facts`` to find those with more than about
    ``rows_per_task`` rows. These are salted in proportion to their size, and only their lookup rows
    are replicated. Falls back to a plain join if there are no hot keys. The result is the same.

    The salt is derived from the input partition ID. It can split identical rows and does not
    depend on row order, so a retried task sends every row to the same shuffle partition.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}")
    hot_key_rows = _find_hot_keys(facts, keys, rows_per_task)
    if not hot_key_rows:
        return facts.join(lookup, [*keys], how)

    hot_keys = _broadcast_hot_keys(hot_key_rows, facts)
    key_hash = F.xxhash64(*(F.col(key).cast(dict(facts.dtypes)[key]) for key in keys))
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    salted_facts = with_salt(facts, F.spark_partition_id() % n_salts)
    replicated_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def filter_duplicate_keys(
    df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Keep the rows whose ``key``, a non-null 64-bit integer, occurs more than once.

    This takes one shuffle. Hot keys are known duplicates, so they are salted across partitions.
    """
    hot_keys = _broadcast_hot_keys(_find_hot_keys(df, [key], rows_per_task), df)
    joined = df.join(hot_keys, F.xxhash64(key) == F.col("_hot_key"), "left")
    salted = joined.select(
        *df.columns, (F.spark_partition_id() % F.col("_n_salts")).alias("_salt")
    )
    counted = salted.withColumn(
        "_n_rows", F.count("*").over(Window.partitionBy(key, "_salt"))
    )
    return counted.filter("_n_rows > 1 OR _salt IS NOT NULL").select(df.columns)


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Replicate each row by its ``count_col`` value, splitting large counts across tasks."""
    chunk_offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(rows_per_task))
    n_copies = F.least(F.col(count_col) - F.col("_start"), F.lit(rows_per_task)).cast(
        "int"
    )
    chunks = df.withColumn("_start", F.explode(chunk_offsets))
    return (
        chunks.repartition(get_shuffle_partition_count(df), *chunks.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), n_copies)))
        .drop(count_col, "_start", "_copy")
    )


def _find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_task: int
) -> list[Row]:
    """Return the hash of each hot key and the estimated number of tasks its rows need.

    Row counts are estimated from a small sample, as in Spark's range partitioner. A key outside the
    top :data:`MAX_HOT_KEYS` holds less than ``1 / MAX_HOT_KEYS`` of the rows and needs no salt.
    """
    samples_per_task = min(_SAMPLES_PER_TASK, rows_per_task)
    return (
        facts.select(F.xxhash64(*keys).alias("key"))
        .sample(samples_per_task / rows_per_task, seed=0)
        .groupBy("key")
        .agg(F.expr(f"ceil(count(*) / {samples_per_task}) AS n_tasks"))
        .filter("n_tasks > 1")
        .orderBy(F.desc("n_tasks"))
        .take(MAX_HOT_KEYS)
    )


def _broadcast_hot_keys(hot_key_rows: Sequence[Row], df: DataFrame) -> DataFrame:
    """Build a broadcast table from :func:`_find_hot_keys` rows, sent to the JVM as one literal."""
    json_literal = F.lit(json.dumps([row.asDict() for row in hot_key_rows]))
    rows = F.inline(
        F.from_json(json_literal, "array<struct<key: long, n_tasks: long>>")
    )
    hot_keys = df.sparkSession.range(0, 1, numPartitions=1).select(rows)
    return F.broadcast(hot_keys.toDF("_hot_key", "_n_salts"))
