"""Plain Parquet tables with partition-level updates."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domewatch.session import temporary_settings
from domewatch.sources import filesystem
from domewatch.sources.files import check_not_overwriting_input
from domewatch.sources.tables import create_dataframe

# Spark packs files into tasks largest first, which would give one task all the large files to copy.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "128m"}
_SMALL_FILE_BYTES = 16 << 20


class PartitionedTable:
    """A Parquet dataset partitioned by ``column``. Concurrent writers are not supported.

    Spark cannot overwrite Parquet it is reading, so a merge first stages the new partitions, lists
    them in a manifest, and only then overwrites the originals. After an interruption, either the
    table is unchanged or a complete staged copy exists for :meth:`recover` to commit.

    ``column`` must be last in ``schema``. Its values must be non-null and valid directory names:
    dates, numbers or simple strings.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, column: str
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.column = column
        self._pending = f"{self.path}.pending"
        self._todo = f"{self._pending}/_TO_INSTALL"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the files of the others.

        Partitions left uncommitted by an interrupted merge are read from the staged copy.
        """
        uncommitted = self._unfinished()
        if partitions is None and not uncommitted:
            table_exists = filesystem.exists(self.spark, self.path)
            return (
                self._reader(self.path).parquet(self.path)
                if table_exists
                else self._no_rows()
            )
        requested = (
            self.partitions() | uncommitted if partitions is None else set(partitions)
        )
        df = self._read_folders(self.path, requested - uncommitted)
        if uncommitted:
            df = df.union(self._read_folders(self._pending, requested & uncommitted))
        return df

    def partitions(self) -> set[str]:
        """Return the existing partition values."""
        prefix = f"{self.column}="
        names = filesystem.list_child_names(self.spark, self.path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def fragmented(self, min_files: int) -> set[str]:
        """Return the partitions with at least ``min_files`` files and a small average file size."""

        def is_fragmented(value: str) -> bool:
            n_files, n_bytes = filesystem.size(self.spark, self.folder(value))
            return n_files >= min_files and n_bytes < n_files * _SMALL_FILE_BYTES

        return set(filter(is_fragmented, self.partitions()))

    def folder(self, value: str) -> str:
        return f"{self.path}/{self.column}={value}"

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values = df.select(F.col(self.column).cast("string")).distinct()
        return {row[0] for row in values.collect()}

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Large partitions are split across tasks."""
        return df.hint("rebalance", self.column)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, superseding any interrupted merge."""
        check_not_overwriting_input(df, self.path)
        self.recover()
        self._write(self.clustered(df), self.path, "static")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Not atomic: an interruption may leave a partial write."""
        self.recover()
        self.clustered(df).write.mode("append").partitionBy(self.column).parquet(
            self.path
        )

    def overwrite_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of ``df``, even if there are none."""
        partition_df = df.filter(F.col(self.column).cast("string") == value).drop(
            self.column
        )
        check_not_overwriting_input(partition_df, self.folder(value))
        partition_df.hint("rebalance").write.mode("overwrite").parquet(
            self.folder(value)
        )

    def merge(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        ``transform`` must be idempotent, since an interrupted merge is retried. If it shuffles,
        it should pass its result through :meth:`clustered`.
        """
        self.recover()
        if not partitions:
            return
        self._write(transform(self.read(partitions)), self._pending, "static")
        filesystem.write_text_line(
            self.spark, self._todo, json.dumps(sorted(partitions))
        )
        self.recover()

    def recover(self) -> None:
        """Commit any partitions that a merge has staged but not yet committed."""
        uncommitted = self._unfinished()
        if not uncommitted:
            return
        with temporary_settings(self.spark, _ONE_FILE_PER_TASK):
            self._write(
                self._reader(self._pending).parquet(self._pending), self.path, "dynamic"
            )
        for emptied_partition in self._present(
            self.path, uncommitted - self._present(self._pending, uncommitted)
        ):
            self.overwrite_partition(emptied_partition, self._no_rows())
        filesystem.write_text_line(self.spark, self._todo, "[]")

    def _unfinished(self) -> set[str]:
        return set(
            json.loads(filesystem.read_text_line(self.spark, self._todo) or "[]")
        )

    def _reader(self, root: str) -> DataFrameReader:
        return self.spark.read.schema(self.schema).option("basePath", root)

    def _read_folders(self, root: str, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{root}/{self.column}={value}" for value in self._present(root, partitions)
        ]
        return self._reader(root).parquet(*paths) if paths else self._no_rows()

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.column).parquet(path)

    def _no_rows(self) -> DataFrame:
        return create_dataframe(self.spark, [], self.schema)

    def _present(self, root: str, partitions: Collection[str]) -> set[str]:
        values_by_dir = {f"{self.column}={value}": value for value in partitions}
        return {
            values_by_dir[name]
            for name in filesystem.find_existing_children(
                self.spark, root, values_by_dir
            )
        }
