"""A keyed table backed by an append-only log of changed rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.sources.partitioned import PartitionedTable


class ChangeLog:
    """Row versions stored as partitioned Parquet. Reads return the highest version of each key.

    The last column of ``schema`` is the partition column, which must be determined by ``keys``.
    Versions are ordered by the ``version`` columns, nulls first, so appending the same rows again
    (e.g. after a restart) is idempotent. If the schema has an ``is_live`` column, a version with
    it set to false is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.versions = PartitionedTable(
            spark, path, self.schema, self.schema.names[-1]
        )
        self._keys = [*keys, self.versions.column]
        other_columns = (
            name for name in self.schema.names if name not in {*self._keys, *version}
        )
        self._values = [*version, *other_columns]

    def append(self, changes: DataFrame) -> None:
        """Append new row versions without reading or rewriting existing data."""
        self.versions.append(changes.to(self.schema))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current row for each key in the given partitions (all by default)."""
        return self.current(self.versions.read(partitions))

    def current(self, versions: DataFrame) -> DataFrame:
        """Keep the latest version per key and drop tombstones. The input may be filtered by key."""
        grouped = versions.groupBy(*self._keys)
        latest = grouped.agg(
            F.max(F.struct(*self._values or self._keys)).alias("_newest")
        )
        rows = latest.withColumns(
            {name: F.col("_newest")[name] for name in self._values}
        )
        rows = rows.select(self.schema.names)
        return rows.filter("is_live") if "is_live" in self._values else rows

    def compact(self, partitions: Collection[str] | None = None) -> None:
        """Compact the files in the given partitions (all by default), keeping one row per key."""
        target_partitions = (
            self.versions.partitions() if partitions is None else partitions
        )
        self.versions.merge(
            target_partitions,
            lambda existing: self.versions.clustered(self.current(existing)),
        )
