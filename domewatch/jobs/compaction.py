"""Compaction of the small files that repeated loads leave in a Parquet dataset.

Nothing is deleted. New files are staged next to the dataset, and a manifest lists the files they
replace. Only then are the new files moved in and the old ones moved to a backup directory, so an
interruption loses no rows. It can leave duplicates until a rerun, which first completes the moves
in the manifest.
"""

import itertools
import json
import logging
import math
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from domewatch.session import temporary_settings
from domewatch.sources import filesystem

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
FILES_PER_STEP = 10_000

_MAX_RESIZE_ATTEMPTS = 3


class DatasetStats(NamedTuple):
    n_files: int
    n_rows: int


def compact_dataset(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> tuple[DatasetStats, DatasetStats]:
    """Rewrite the files in a directory that are under half or over twice ``target_bytes``.

    Other files are left untouched, and no values change. Returns the file and row counts before
    and after. Replaced files are kept under :func:`get_backup_dir` for manual cleanup. Compact a
    partitioned dataset one partition directory at a time. Concurrent writers are not supported.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    path = path.rstrip("/")
    if filesystem.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(f"A stream keeps its own list of the files in {path}")
    _commit_pending_moves(spark, path)
    before = _collect_dataset_stats(spark, path)

    file_sizes = filesystem.iter_file_sizes(spark, path)
    candidates = (
        file
        for file in file_sizes
        if not target_bytes / 2 <= file[1] <= 2 * target_bytes
    )
    undersized_files = {}
    for batch in itertools.batched(candidates, FILES_PER_STEP):
        files = undersized_files | dict(batch)
        if len(files) > 1 or max(files.values()) > target_bytes:
            files = _rewrite_files(spark, path, files, target_bytes)
        undersized_files = {
            name: size for name, size in files.items() if size < target_bytes / 2
        }

    after = _collect_dataset_stats(spark, path)
    log.info(
        "%s had %d files and %d rows, and has %d files and %d rows",
        path,
        *before,
        *after,
    )
    return before, after


def get_backup_dir(path: str) -> str:
    """Return the directory for replaced files. It is hidden from readers of the parent directory."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}.compaction"


def _collect_dataset_stats(spark: SparkSession, path: str) -> DatasetStats:
    n_files = sum(1 for _ in filesystem.iter_file_sizes(spark, path))
    return DatasetStats(n_files, n_files and spark.read.parquet(path).count())


def _rewrite_files(
    spark: SparkSession, path: str, names: Collection[str], target_bytes: int
) -> dict[str, int]:
    """Replace the named files with compacted ones, and return the new file sizes by name."""
    step_dir = f"{get_backup_dir(path)}/{uuid.uuid4().hex}"
    df = spark.read.parquet(*(f"{path}/{name}" for name in names), mergeSchema=True)
    file_sizes = _write_target_size_files(df, f"{step_dir}/new", target_bytes)
    filesystem.write_text_line(
        spark,
        _get_manifest_path(path),
        json.dumps({"step": step_dir, "old": sorted(names)}),
    )
    _commit_pending_moves(spark, path)
    return file_sizes


def _write_target_size_files(
    df: DataFrame, output_dir: str, target_bytes: int
) -> dict[str, int]:
    """Write ``df`` as files of about ``target_bytes``, and return their sizes by name.

    Each task reads about one output file's worth of input, which usually avoids a shuffle. Sizes
    are only known after writing; if they are off target, the data is repartitioned and rewritten.
    """
    spark = df.sparkSession

    def write_files(output_df: DataFrame) -> dict[str, int]:
        output_df.write.mode("overwrite").parquet(output_dir)
        return dict(filesystem.iter_file_sizes(spark, output_dir))

    def is_within_tolerance(sizes: Collection[int]) -> bool:
        meets_min_size = len(sizes) == 1 or sum(sizes) >= len(sizes) * target_bytes / 2
        return meets_min_size and max(sizes) <= 2 * target_bytes

    scan_settings = {
        "maxPartitionBytes": target_bytes,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    with temporary_settings(
        spark, {f"spark.sql.files.{k}": str(v) for k, v in scan_settings.items()}
    ):
        file_sizes = write_files(df)
    for _ in range(_MAX_RESIZE_ATTEMPTS):
        if is_within_tolerance(file_sizes.values()):
            break
        file_sizes = write_files(
            df.repartition(math.ceil(sum(file_sizes.values()) / target_bytes))
        )
    if not is_within_tolerance(file_sizes.values()):
        log.warning(
            "These rows cannot be dealt into files of about %d bytes", target_bytes
        )
    return file_sizes


def _get_manifest_path(path: str) -> str:
    return f"{get_backup_dir(path)}/_TO_INSTALL"


def _commit_pending_moves(spark: SparkSession, path: str) -> None:
    """Complete any pending file moves recorded in the manifest."""
    manifest = json.loads(
        filesystem.read_text_line(spark, _get_manifest_path(path)) or "null"
    )
    if manifest is None:
        return
    staging_dir, backup_dir = (
        f"{manifest['step']}/{name}" for name in ("new", "replaced")
    )
    for name, _ in filesystem.iter_file_sizes(spark, staging_dir):
        filesystem.move(spark, f"{staging_dir}/{name}", f"{path}/{name}")
    filesystem.make_folder(spark, backup_dir)
    for name in filesystem.find_existing_children(spark, path, manifest["old"]):
        filesystem.move(spark, f"{path}/{name}", f"{backup_dir}/{name}")
    filesystem.write_text_line(spark, _get_manifest_path(path), "null")
