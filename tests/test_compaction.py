import logging
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from domewatch.jobs import compaction, load
from domewatch.jobs.compaction import compact_dataset
from domewatch.plans import loads, loads_sql
from domewatch.sources import filesystem
from tests.builders import make_table
from tests.compare import assert_matches_sql

TARGET_FILE_BYTES = 100_000


def write_files(dataset_dir, *sizes_kb):
    """Write one Parquet file per size, using incompressible 1 KB rows, and return the rows."""
    dataset_dir.mkdir(parents=True)
    rng = random.Random(2)
    for file_index, n_rows in enumerate(sizes_kb):
        ids = [file_index << 33 | n for n in range(n_rows + 1)]
        values = [None, *(rng.randbytes(1_000) for _ in range(n_rows))]
        pq.write_table(
            pa.table({"oid": ids, "value": values}),
            dataset_dir / f"{file_index}.parquet",
        )
    return read_stored_rows(dataset_dir)


def read_stored_rows(dataset_dir):
    return sorted(
        (row["oid"], row["value"]) for row in pq.read_table(dataset_dir).to_pylist()
    )


def get_file_sizes(dataset_dir):
    return {path.name: path.stat().st_size for path in dataset_dir.glob("*.parquet")}


@pytest.mark.parametrize("files_per_step", [7, 1_000])
def test_rewrites_only_undersized_and_oversized_files(
    spark, tmp_path, monkeypatch, caplog, files_per_step
):
    monkeypatch.setattr(compaction, "FILES_PER_STEP", files_per_step)
    partition_dir = tmp_path / "table" / "month=1"
    rows = write_files(partition_dir, 60, 170, 450, *[9] * 20)
    original_sizes = get_file_sizes(partition_dir)
    with caplog.at_level(logging.INFO, "domewatch"):
        stats_before, stats_after = compact_dataset(
            spark, partition_dir.as_uri().replace("%3D", "="), TARGET_FILE_BYTES
        )

    new_sizes = [
        size
        for name, size in get_file_sizes(partition_dir).items()
        if name not in original_sizes
    ]
    assert get_file_sizes(partition_dir).keys() & original_sizes.keys() == {
        "0.parquet",
        "1.parquet",
    }
    assert (
        max(new_sizes) <= 2 * TARGET_FILE_BYTES
        and sum(new_sizes) >= len(new_sizes) * TARGET_FILE_BYTES / 2
    )
    assert (stats_before, stats_after) == (
        (23, len(rows)),
        (len(new_sizes) + 2, len(rows)),
    )
    assert f"had 23 files and {len(rows)} rows" in caplog.text
    assert read_stored_rows(partition_dir) == rows
    assert spark.read.parquet(str(partition_dir.parent)).count() == len(rows)
    backup_files = Path(compaction.get_backup_dir(str(partition_dir))).glob(
        "*/replaced/[0-9]*.parquet"
    )
    assert len(list(backup_files)) == 21

    compact_dataset(spark, str(partition_dir), TARGET_FILE_BYTES)
    assert read_stored_rows(partition_dir) == rows


@pytest.mark.parametrize("n_moves", [0, 1, 5])
def test_interrupted_compaction_loses_no_rows_and_completes_on_rerun(
    spark, tmp_path, monkeypatch, n_moves
):
    dataset_dir = tmp_path / "dataset"
    rows = write_files(dataset_dir, *[20] * 9)
    original_move = filesystem.move
    completed_moves = []

    def move_or_interrupt(*args):
        if len(completed_moves) == n_moves:
            raise InterruptedError
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", move_or_interrupt)
        compact_dataset(spark, str(dataset_dir), TARGET_FILE_BYTES)
    assert set(spark.read.parquet(str(dataset_dir)).collect()) == set(rows)
    compact_dataset(spark, str(dataset_dir), TARGET_FILE_BYTES)
    assert (
        read_stored_rows(dataset_dir) == rows and len(get_file_sizes(dataset_dir)) <= 3
    )


@pytest.mark.parametrize("name", ["month=1", "_spark_metadata"])
def test_rejects_partitioned_and_streaming_datasets(spark, tmp_path, name):
    write_files(tmp_path / "dataset", 1, 1)
    (tmp_path / "dataset" / name).mkdir()
    with pytest.raises(ValueError, match="folder|stream"):
        compact_dataset(spark, f"{tmp_path}/dataset", TARGET_FILE_BYTES)
    assert len(get_file_sizes(tmp_path / "dataset")) == 2


def test_each_delivery_is_staged_in_its_own_files(spark, tmp_path):
    lines_df = make_table(
        spark, "observation_lines", [(n % 3 - 1, n, "x") for n in range(9)]
    )
    load.stage_by_delivery(lines_df, f"{tmp_path}/staged")
    files = (tmp_path / "staged").glob("*.parquet")
    file_numbers = sorted(
        pq.ParquetFile(path).read()["file_no"].to_pylist() for path in files
    )
    assert file_numbers == [[-1] * 3, [0] * 3, [1] * 3]
    with pytest.raises(FileExistsError):
        load.stage_by_delivery(lines_df, f"{tmp_path}/staged")


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_compacts_all_staged_rows_into_one_file(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    compacted_df = loads.compact_observations(spark, input_dir)
    metadata_columns = ["file_no", "oid", "stored_file", "stored_bytes"]
    assert compacted_df.columns[-4:] == metadata_columns
    assert_matches_sql(
        compacted_df.drop(*metadata_columns), loads_sql.STAGED_WITHOUT_IDS, input_dir
    )
    rows = compacted_df.select(metadata_columns).collect()
    assert len({row.oid for row in rows} - {None}) == len(rows)
    assert len({row[2:] for row in rows}) == 1
