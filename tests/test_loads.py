import logging
import math
import shutil

import pytest

from domewatch.jobs import archive, load
from domewatch.jobs.history import FrameHistory
from domewatch.operators import bloom, deliveries
from domewatch.operators.columns import parse_floats
from domewatch.schemas import OBSERVATION_COLUMNS
from domewatch.sources.files import parquet_scan, parquet_sink
from domewatch.sources.partitioned import PartitionedTable
from domewatch.sources.tables import create_dataframe
from domewatch.streaming.deliveries import observations_ingest_stream, read_deliveries
from tests.builders import (
    csv_line,
    make_observation,
    make_observation_lines,
    make_table,
)
from tests.compare import assert_same_rows


def write_delivery_files(directory, n_files):
    directory.mkdir()
    for file_no in range(n_files):
        lines = [
            csv_line(make_observation(dataset_id=f"{file_no}.{n}", seeing="N/A"))
            for n in range(3)
        ]
        (directory / f"{file_no}.csv").write_text("\n".join(lines))
    return directory.as_uri()


def ids(df):
    return dict(df.select("dataset_id", "oid").collect())


def test_float_parsing(spark):
    expected = {
        **{
            " 1.5 ": 1.5,
            "-2e3": -2000.0,
            "+.5": 0.5,
            "5.": 5.0,
            "1.5f": 1.5,
            "1.5d": 1.5,
        },
        **{"nAn": math.nan, "inf": math.inf, "-Infinity": -math.inf, "1e39": math.inf},
        **{"1e-50": 0.0, "60310.123456": 60310.125, "16777217": 16777216.0},
        **dict.fromkeys([None, "", "N/A", "1,5", "1_000"]),
    }
    input_df = create_dataframe(
        spark, [(text, text) for text in expected], "text string, number string"
    )
    assert_same_rows(parse_floats(input_df, ["number"]).collect(), expected.items())


def test_load_logs_both_reads_and_keeps_row_ids_consistent_across_outputs(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "domewatch"):
        outputs = load.load_observations(
            spark, write_delivery_files(tmp_path / "in", 3), str(tmp_path), "night"
        )
    assert sum(message.startswith("9 rows read") for message in caplog.messages) == 2
    output_names = {path.name for path in tmp_path.glob("night*")}
    assert output_names == {"night.parquet", "night.parsed.csv", "night.parsed.parquet"}
    staged_ids = ids(parquet_scan(spark, outputs.staged))
    assert len(set(staged_ids.values())) == 9
    assert ids(parquet_scan(spark, outputs.parsed_parquet)) == staged_ids
    assert ids(load.read_published_csv(spark, outputs.parsed_csv)) == staged_ids


def test_partial_publish_is_detected_and_fixed_by_retry(spark, tmp_path, monkeypatch):
    target = str(tmp_path)
    outputs = load.load_observations(
        spark, write_delivery_files(tmp_path / "old", 3), target, "n"
    )
    load.stage_observations(
        spark, write_delivery_files(tmp_path / "new", 2), target, "n"
    )
    staged_ids = ids(parquet_scan(spark, outputs.staged))

    def failing_sink(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "parquet_sink", failing_sink)
        load.publish_observations(spark, target, "n")
    with pytest.raises(load.ReconciliationError, match="disagree"):
        load.reconcile(spark, outputs, 6)

    load.publish_observations(spark, target, "n")
    assert [row.n_numeric for row in load.reconcile(spark, outputs, 6).collect()] == [
        36,
        30,
        30,
    ]
    assert ids(parquet_scan(spark, outputs.parsed_parquet)) == staged_ids


def test_reconciliation_fails_on_missing_output_or_mismatched_ids(spark, tmp_path):
    outputs = load.Outputs(str(tmp_path), "n")
    load.stage_observations(
        spark, write_delivery_files(tmp_path / "in", 1), outputs.target, "n"
    )
    with pytest.raises(load.ReconciliationError, match="absent"):
        load.reconcile(spark, outputs, 3)

    load.publish_observations(spark, outputs.target, "n")
    parsed_df = parse_floats(parquet_scan(spark, outputs.staged))
    parquet_sink(parsed_df.withColumn("oid", parsed_df.oid + 1), outputs.parsed_parquet)
    with pytest.raises(load.ReconciliationError, match="n_missing=1"):
        load.reconcile(spark, outputs, 3)


@pytest.mark.parametrize("partitions", [1, 5])
def test_consecutive_ids_follow_delivery_order_across_blocks(
    spark, uncoalesced, partitions
):
    keys = [(file_no, 3 * n) for file_no in (-1, 4, 2**50) for n in range(1, 30)]
    rows = [(*key, "x") for key in reversed(keys)] + [(4, 1, "  ")]
    lines_df = make_table(spark, "observation_lines", rows).repartition(partitions)
    numbered_df = deliveries.assign_consecutive_ids(lines_df, lines_per_block=10).drop(
        "line_text"
    )
    assert_same_rows(
        numbered_df.collect(), [(*key, oid) for oid, key in enumerate(keys)]
    )


def test_text_moved_between_columns_is_detected_as_change(spark):
    existing_df = make_table(
        spark, "observations", [make_observation(grism="a", grating="b")]
    )
    lines_df = make_observation_lines(spark, [csv_line(make_observation(grism="ab"))])
    assert (
        deliveries.detect_delivery_changes(existing_df, lines_df).first().change_kind
        == "changed"
    )


def make_dated_observation(dataset_id, month, **overrides):
    return make_observation(
        dataset_id=dataset_id, obs_timestamp=f"2023-{month}-01 00:00:00", **overrides
    )


def collect_archive_rows(df):
    return df.select(*OBSERVATION_COLUMNS, "origin").collect()


@pytest.mark.parametrize("broadcast_bytes", [-1, archive.MAX_BROADCAST_BYTES])
def test_merge_moves_frames_across_partitions_and_is_append_only_and_idempotent(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(archive, "MAX_BROADCAST_BYTES", broadcast_bytes)
    unchanged_rows = [
        make_dated_observation("kept", "03"),
        make_dated_observation("kept", "03"),
        make_dated_observation(None, "02"),
    ]
    existing_df = make_table(
        spark,
        "observations",
        [
            make_dated_observation("moved", "01"),
            make_dated_observation("moved", "01"),
            *unchanged_rows,
        ],
    )
    moved_row = make_dated_observation("moved", "02", seeing=None)
    new_row = make_dated_observation("new", "04")
    csv_lines = [
        *map(
            csv_line,
            [
                make_dated_observation("moved", "05"),
                moved_row,
                new_row,
                make_dated_observation(None, "06"),
            ],
        ),
        "cut,short",
    ]
    csv_lines.append(csv_line(make_observation()).replace("CAM.1", '""'))
    expected = [
        (*moved_row, "replaced"),
        (*new_row, "inserted"),
        *((*row, "kept") for row in unchanged_rows),
    ]
    archive_dir = tmp_path / "archive"
    archive_table = archive.Archive(spark, str(archive_dir))
    archive_table.create(existing_df)
    initial_files = set(archive_dir.glob("*/part-*"))
    march_files = set(archive_dir.glob("*2023-03/*"))

    for batch in (csv_lines[:1], csv_lines, csv_lines):
        archive_table.merge_deliveries(
            make_observation_lines(spark, batch), f"{tmp_path}/quarantine"
        )
    assert_same_rows(collect_archive_rows(archive_table.read()), expected)
    assert initial_files < set(archive_dir.glob("*/part-*"))

    archive_table.compact()
    assert_same_rows(
        collect_archive_rows(spark.read.parquet(str(archive_dir))), expected
    )
    assert set(archive_dir.glob("*2023-03/*")) == march_files
    archive_table.merge_deliveries(
        make_observation_lines(spark, csv_lines), f"{tmp_path}/quarantine"
    )
    assert_same_rows(collect_archive_rows(archive_table.read()), expected)
    quarantined_df = parquet_scan(spark, f"{tmp_path}/quarantine").select(
        "line_no", "reason"
    )
    assert_same_rows(
        quarantined_df.collect(),
        [(4, "no_dataset_id"), (5, "too_few_fields"), (6, "no_dataset_id")],
    )


def test_retry_completes_interrupted_merge_with_correct_origins(
    spark, tmp_path, monkeypatch
):
    archive_table = archive.Archive(spark, f"{tmp_path}/archive")
    archive_table.create(
        make_table(spark, "observations", [make_dated_observation("old", "01")])
    )
    incoming_rows = [
        make_dated_observation("new", "01"),
        make_dated_observation("newer", "02"),
        make_dated_observation("old", "02"),
    ]
    lines_df = make_observation_lines(spark, map(csv_line, incoming_rows))
    original_append = PartitionedTable.append

    def append_january_then_fail(self, df):
        original_append(self, df.filter("obs_month = '2023-01'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "append", append_january_then_fail)
        archive_table.merge_deliveries(lines_df, f"{tmp_path}/quarantine")
    archive_table.merge_deliveries(lines_df, f"{tmp_path}/quarantine")
    expected_origins = zip(
        incoming_rows, ["inserted", "inserted", "replaced"], strict=True
    )
    assert_same_rows(
        collect_archive_rows(archive_table.read()),
        [(*row, origin) for row, origin in expected_origins],
    )


def test_history_retains_all_versions_across_reruns_and_partial_writes(spark, tmp_path):
    def make_version(dataset_id, title):
        return make_observation(dataset_id=dataset_id, title=title)

    existing_rows = [
        make_version("a", ""),
        make_version("a", None),
        make_version("b", "x"),
        make_version("b", "y"),
    ]
    rows_by_file = {
        1: [
            make_version("a", None),
            make_version("b", "x"),
            make_version("c", "1"),
            make_version(None, "1"),
        ],
        2: [make_version("a", "1"), make_version("a", "1"), make_version("b", "x")],
        3: [make_version("a", None), make_version("c", "1")],
    }
    history = FrameHistory(spark, str(tmp_path))
    for file_no in (1, 2, 2, 3, 1):
        history.start(
            make_table(
                spark, "observations", [*existing_rows, make_version("", "no id")]
            )
        )
        history.add_deliveries(
            make_observation_lines(spark, map(csv_line, rows_by_file[file_no]), file_no)
        )
        if len(list(tmp_path.iterdir())) == 3:
            # Simulate the next run failing after a partial write.
            ignore_success_marker = shutil.ignore_patterns("*_SUCCESS*")
            shutil.copytree(
                tmp_path / "run_no=2",
                tmp_path / "run_no=3",
                ignore=ignore_success_marker,
            )

    history_df = history.read()
    assert_same_rows(
        history_df.select("dataset_id", "title", *history_df.columns[-5:]).collect(),
        [
            ("a", None, 0, None, None, 2, 1),
            ("a", "1", 1, 2, 1, 3, 1),
            ("a", None, 2, 3, 1, None, None),
            ("b", "x", 0, None, None, 1, 2),
            ("b", "y", 0, None, None, 1, 2),
            ("b", "x", 1, 1, 2, None, None),
            ("c", "1", 1, 1, 3, None, None),
        ],
    )
    assert_same_rows(history.as_of(0).collect(), existing_rows[1:])
    assert_same_rows(
        history.as_of(2).collect(), [*rows_by_file[2][1:], make_version("c", "1")]
    )


@pytest.mark.parametrize("n_words", [1, bloom.N_WORDS])
def test_history_is_exact_regardless_of_bloom_filter_saturation(
    spark, uncoalesced, tmp_path, monkeypatch, n_words
):
    def make_versions(*specs):
        return [
            make_observation(dataset_id=f"{prefix}.{n}", title=t)
            for prefix, t in specs
            for n in range(12)
        ]

    monkeypatch.setattr(bloom, "N_WORDS", n_words)
    existing_rows = make_versions(
        ("kept", "a"), ("copy", "a"), ("copy", "a"), ("same", "a"), ("fixed", "a")
    )
    incoming_rows = make_versions(
        ("new", "a"), ("same", "a"), ("fixed", "b"), ("twice", "a"), ("twice", "b")
    )
    history = FrameHistory(spark, f"{tmp_path}/marked")
    history.start(make_table(spark, "observations", existing_rows))
    history.add_deliveries(make_observation_lines(spark, map(csv_line, incoming_rows)))
    for partition in ("run_no=0", "run_no=1"):
        unflagged_df = parquet_scan(spark, f"{tmp_path}/marked/{partition}").drop(
            "is_first"
        )
        parquet_sink(unflagged_df, f"{tmp_path}/unmarked/{partition}")

    expected = [
        (*make_observation(dataset_id=f"{prefix}.{n}", title=title), *version_fields)
        for n in range(12)
        for prefix, title, *version_fields in [
            ("kept", "a", 0, None, None, None, None),
            ("copy", "a", 0, None, None, None, None),
            ("same", "a", 0, None, None, None, None),
            ("new", "a", 1, 1, n + 1, None, None),
            ("fixed", "a", 0, None, None, 1, n + 25),
            ("fixed", "b", 1, 1, n + 25, None, None),
            ("twice", "a", 1, 1, n + 37, 1, n + 49),
            ("twice", "b", 2, 1, n + 49, None, None),
        ]
    ]
    assert_same_rows(history.read().collect(), expected)
    assert_same_rows(
        FrameHistory(spark, f"{tmp_path}/unmarked").read().collect(), expected
    )


def test_malformed_lines_load_identically_in_batch_and_streaming(spark, tmp_path):
    # Synthetic malformed lines, mapped to their expected first three fields.
    expected_by_line = {
        'k1,"5 inch"""': ("k1", '5 inch""', None),
        'k2,"a""b",c': ("k2", '"a""b"', "c"),
        'k3,"': ("k3", '"', None),
        'k4,"open, to the end': ("k4", "open, to the end", None),
        "\t": ("\t", None, None),
        'k5,"x,y"' + ",z" * 300_000: ("k5", "x,y", "z"),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text("\r\n".join([*expected_by_line, "", "  "]))
    source = str(tmp_path / "in")
    outputs = load.load_observations(spark, source, str(tmp_path), "n")
    stream = observations_ingest_stream(
        read_deliveries(spark, source), f"{tmp_path}/stream"
    )
    stream.run()
    for df in (parquet_scan(spark, outputs.staged), stream.read()):
        assert_same_rows([row[:3] for row in df.collect()], expected_by_line.values())

    load.reconcile(spark, outputs, load.count_source_lines(spark, source))
    load.stage_rows(
        load.read_source(spark, source).filter("object != '\t'"), outputs.target, "n"
    )
    load.publish_observations(spark, outputs.target, "n")
    with pytest.raises(load.ReconciliationError, match="n_source=6, n_rows=5"):
        load.reconcile(spark, outputs, load.count_source_lines(spark, source))


def test_publishing_one_month_preserves_other_partitions(spark, tmp_path):
    def make_frames_df(title):
        timestamps = ["2023-01-05 00:00:00", "2023-02-05 00:00:00", "soon"]
        return make_table(
            spark,
            "observations",
            [make_observation(obs_timestamp=t, title=title) for t in timestamps],
        )

    archive.publish_by_month(make_frames_df("old"), f"{tmp_path}/months")
    monthly_table = archive.publish_by_month(
        make_frames_df("new"), f"{tmp_path}/months", "2023-02"
    )
    assert_same_rows(
        monthly_table.read().select("obs_month", "title").collect(),
        [("2023-01", "old"), ("2023-02", "new"), ("unknown", "old")],
    )


def test_line_validation_does_not_truncate_long_fields(spark, tmp_path):
    long_row = make_observation(title='a "quoted", part ' * 20_000)
    lines_df = make_observation_lines(
        spark, [csv_line(long_row), csv_line(long_row) + ",", " "]
    )
    quarantined_df = archive.quarantine_lines(
        lines_df, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    )
    assert quarantined_df.drop("line_text").collect() == [(1, 2, "too_many_fields", 33)]
    assert parquet_scan(spark, f"{tmp_path}/clean").collect() == [long_row]
