import itertools
from unittest.mock import Mock

import pytest

from domewatch import workspace
from domewatch.sources import filesystem
from domewatch.sources.change_log import ChangeLog
from domewatch.sources.files import csv_scan, csv_sink, parquet_scan, parquet_sink
from domewatch.sources.lossless_csv import read_lossless_csv, write_lossless_csv
from domewatch.sources.partitioned import PartitionedTable
from domewatch.sources.tables import create_dataframe
from tests.compare import assert_same_rows

THREE_STRINGS_SCHEMA = "a string, b string, c string"
KEYED_SCHEMA = "key int, value string, part int"


def test_csv_scan_maps_columns_by_position(spark, tmp_path):
    expected_by_line = {
        "a,b,c": ("a", "b", "c"),
        "1,2": ("1", "2", None),
        "1,2,3" + ",4" * 30_000: ("1", "2", "3"),
        '"x,y",,""': ("x,y", None, None),
        r'"p\"q", 2 ,3': ('p"q', " 2 ", "3"),
        '"p""q",2,3': ('"p""q"', "2", "3"),
        '1,"open, to the end': ("1", "open, to the end", None),
        "#c,2,3": ("#c", "2", "3"),
    }
    path = tmp_path / "in.csv"
    path.write_text("\n".join([*expected_by_line, "", "   "]))
    assert_same_rows(
        csv_scan(spark, path.as_uri(), THREE_STRINGS_SCHEMA).collect(),
        expected_by_line.values(),
    )


def test_sinks_overwrite_target_and_return_row_count(spark, tmp_path):
    for n_rows in (9, 2, 0):
        df = spark.range(n_rows, numPartitions=3)
        assert parquet_sink(df, f"{tmp_path.as_uri()}/p") == n_rows
        assert csv_sink(df, f"{tmp_path.as_uri()}/c") == n_rows
        assert parquet_scan(spark, f"{tmp_path}/p").count() == n_rows
        assert csv_scan(spark, f"{tmp_path}/c", "id long").count() == n_rows


@pytest.mark.parametrize(
    "target", ["{}/año 1/data", "file://{}/año 1/data/", "{}/x/../año 1"]
)
def test_sink_refuses_to_overwrite_its_own_input(spark, tmp_path, target):
    parquet_sink(spark.range(3), f"{tmp_path}/año 1/data")
    source_df = parquet_scan(spark, f"{tmp_path}/año 1/data")
    with pytest.raises(ValueError, match="read from it"):
        parquet_sink(source_df, target.format(tmp_path))
    assert parquet_sink(source_df, f"{tmp_path}/año 1/dat") == 3


def test_lossless_csv_round_trips_all_short_strings(spark, tmp_path):
    alphabet = ["a", "NULL", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff"]
    texts = [
        None,
        *("".join(p) for n in range(4) for p in itertools.product(alphabet, repeat=n)),
    ]
    rows = [
        *zip(texts, reversed(texts), texts, strict=True),
        (None, None, None),
        ("", "", ""),
    ]
    write_lossless_csv(
        create_dataframe(spark, rows, THREE_STRINGS_SCHEMA).repartition(20),
        str(tmp_path),
    )
    assert_same_rows(
        read_lossless_csv(spark, str(tmp_path), THREE_STRINGS_SCHEMA).collect(), rows
    )


def test_read_text_line_treats_truncated_file_as_missing(spark, tmp_path):
    filesystem.write_text_line(spark, f"{tmp_path}/whole", "año")
    (tmp_path / "cut").write_text("añ")
    lines = [
        filesystem.read_text_line(spark, f"{tmp_path}/{name}")
        for name in ("whole", "cut", "none")
    ]
    assert lines == ["año", None, None]


def test_new_folder_returns_unique_paths_under_shared_folder(spark):
    first_path = workspace.new_folder(spark, "x")
    second_path = workspace.new_folder(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(workspace.get_shared_folder(spark))


def test_scratch_tables_are_deleted_on_exit_without_affecting_checkpoints(spark):
    with workspace.scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        files = scratch_df.inputFiles()
        checkpointed_df = workspace.truncate_lineage(scratch_df)
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert checkpointed_df.count() == 3


def test_missing_shared_folder_raises_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


@pytest.fixture
def stored(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", KEYED_SCHEMA, "part")
    rows = [(1, "a", 1), (None, "b", 1), (3, "c", 2), (4, "d", 3)]
    table.overwrite(create_dataframe(spark, rows, KEYED_SCHEMA))
    return table


def apply_merge(table):
    updates_df = create_dataframe(
        table.spark, [(None, "B", 1), (5, "E", 4)], KEYED_SCHEMA
    )
    table.merge(
        {"1", "2", "4"},
        lambda existing_df: existing_df.filter("key = 1").union(updates_df),
    )


MERGED_ROWS = [(1, "a", 1), (None, "B", 1), (4, "d", 3), (5, "E", 4)]


def test_merge_upserts_and_deletes_only_in_affected_partitions(spark, tmp_path, stored):
    unaffected_files = sorted((tmp_path / "table" / "part=3").iterdir())
    apply_merge(stored)
    assert_same_rows(spark.read.parquet(stored.path).collect(), MERGED_ROWS)
    assert sorted((tmp_path / "table" / "part=3").iterdir()) == unaffected_files


def test_change_log_returns_latest_versions_before_and_after_compaction(
    spark, tmp_path
):
    schema = "key int, value string, is_live boolean, version int, part int"
    change_log = ChangeLog(spark, str(tmp_path / "log"), schema, ["key"], ["version"])
    assert change_log.read().isEmpty()
    newer_rows = [(None, "B", True, 2, 1), (3, "c", False, 2, 2)]
    older_rows = [(1, "a", True, 1, 1), (None, "b", True, 1, 1), (3, "c", True, 1, 2)]
    for rows in (newer_rows, older_rows, newer_rows):
        change_log.append(create_dataframe(spark, rows, schema))
    assert_same_rows(change_log.read().collect(), [older_rows[0], newer_rows[0]])
    change_log.compact()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "log")).collect(),
        [older_rows[0], newer_rows[0]],
    )


def test_merge_interrupted_after_clearing_partition_completes_on_rerun(
    stored, monkeypatch
):
    original_write = PartitionedTable._write

    def interrupt_during_commit(self, df, path, mode):
        if path == self.path:
            self.overwrite_partition("1", self._no_rows())
            raise InterruptedError
        original_write(self, df, path, mode)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", interrupt_during_commit)
        apply_merge(stored)
    assert_same_rows(stored.read().collect(), MERGED_ROWS)
    apply_merge(stored)
    assert_same_rows(stored.spark.read.parquet(stored.path).collect(), MERGED_ROWS)
