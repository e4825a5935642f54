"""Test that deliberately corrupted CSV records are restored to their original values."""

import pytest
from pyspark.sql import functions as F

from domewatch.functions.csv_text import HEADER_LINE
from domewatch.operators.repair import repair_records
from domewatch.plans import loads
from domewatch.schemas import OBSERVATION_COLUMNS
from domewatch.sources.tables import read_table
from tests.builders import (
    csv_line,
    make_observation,
    make_observation_lines,
    make_table,
)

ROW_WITH_COMMAS = make_observation(
    object="FLAT,LAMP", title="Dust, gas, ice", obs_type="FLAT,LAMP", filter="CLEAR,ND1"
)
ROW_WITH_QUOTES = make_observation(title='The "big", "red" one')
ROW_WITH_NEWLINES = make_observation(
    investigators="Ames, A.;\nBell, B.", title="one, two\n\n# three\n"
)

CORRUPTION_CASES = {
    "line breaks in two fields": (ROW_WITH_NEWLINES, lambda text: text, "rejoined"),
    "201 lines": (
        make_observation(investigators="Ames, A.;\n" * 200),
        lambda text: text,
        "rejoined",
    ),
    "5,000 lines": (
        make_observation(title='a "b", c\n' * 4_999),
        lambda text: text,
        "rejoined",
    ),
    "break and surplus": (
        ROW_WITH_NEWLINES,
        lambda text: text + ",spare",
        "rejoined,trimmed",
    ),
    "wrapped line": (
        make_observation(),
        lambda text: text.replace("cam_1", "cam\n_1"),
        "rejoined",
    ),
    "doubled quotes": (
        ROW_WITH_QUOTES,
        lambda text: text.replace('\\"', '""'),
        "requoted",
    ),
    "bare quotes": (
        make_observation(title='a "b" c'),
        lambda text: text.replace('\\"', '"'),
        "requoted",
    ),
    "no quoting at all": (
        ROW_WITH_COMMAS,
        lambda text: text.replace('"', ""),
        "realigned",
    ),
    "surplus fields": (ROW_WITH_COMMAS, lambda text: text + ",7,spare", "trimmed"),
    "shift and surplus": (
        ROW_WITH_COMMAS,
        lambda text: text.replace('"', "") + ",",
        "realigned,trimmed",
    ),
    "surplus and a bad time": (
        make_observation(obs_timestamp="?"),
        lambda text: text + ",x",
        "trimmed",
    ),
    "break and doubled quotes": (
        make_observation(title='a "b"\nc "d"'),
        lambda text: text.replace('\\"', '""'),
        "rejoined,requoted",
    ),
}


def collect_repaired_records(spark, csv_lines):
    return (
        repair_records(make_observation_lines(spark, csv_lines))
        .orderBy("line_no")
        .collect()
    )


def get_observation_fields(row):
    return tuple(row[name] for name in OBSERVATION_COLUMNS)


@pytest.fixture(scope="module")
def mended(spark):
    rows = [
        (file_no, line_no, text)
        for file_no, (original, corrupt, _) in enumerate(CORRUPTION_CASES.values())
        for line_no, text in enumerate(
            corrupt(csv_line(original)).split("\n"), start=16_383
        )
    ]
    return repair_records(make_table(spark, "observation_lines", rows)).collect()


@pytest.mark.parametrize("kind", CORRUPTION_CASES)
def test_corrupted_record_is_restored_exactly(mended, kind):
    original, corrupt, expected_repairs = CORRUPTION_CASES[kind]
    (row,) = (
        row for row in mended if row.file_no == list(CORRUPTION_CASES).index(kind)
    )
    assert (get_observation_fields(row), row.status, row.repairs) == (
        original,
        "repaired",
        expected_repairs,
    )
    assert row.damaged_text == corrupt(csv_line(original))


def test_truncated_lines_keep_complete_fields_and_are_not_merged_with_adjacent_lines(
    spark,
):
    full_line = csv_line(make_observation())
    truncated_in_quotes = full_line[: full_line.index("Bell")]
    truncated_late = full_line[: full_line.index("_img")]
    csv_lines = [
        truncated_in_quotes,
        truncated_late,
        truncated_late,
        "",
        HEADER_LINE,
        "# note",
        truncated_in_quotes,
        full_line,
        "stray words",
    ]
    rows = collect_repaired_records(spark, csv_lines)
    assert [(row.line_no, row.status) for row in rows] == [
        *[(1, "unrecoverable"), (2, "partial"), (3, "partial")],
        *[(7, "unrecoverable"), (8, "intact"), (9, "unrecoverable")],
    ]
    assert get_observation_fields(rows[1]) == make_observation()[:18] + (None,) * 14


def test_fields_after_a_missing_field_are_realigned(spark):
    (row,) = collect_repaired_records(
        spark, [csv_line(make_observation()).replace(",block", "")]
    )
    assert (row.status, row.repairs) == ("partial", "realigned")
    assert get_observation_fields(row) == make_observation(
        obs_name=None, obs_id=None, template_id=None
    )


def test_nonconsecutive_fragments_are_not_merged(spark):
    first_line, _, last_line = csv_line(make_observation(title="a\nb\nc")).split("\n")
    lines_df = make_table(
        spark,
        "observation_lines",
        [(1, 1, first_line), (1, 3, last_line), (2, 2, last_line)],
    )
    assert [row.n_lines for row in repair_records(lines_df).collect()] == [1, 1, 1]


def test_repaired_deliveries_match_archive(spark, data_dir):
    repaired_df = loads.csv_record_repair(spark, data_dir).filter(
        F.col("status") == "repaired"
    )
    reference_df = (
        read_table(spark, data_dir, "observations")
        .select("program_id", "title")
        .distinct()
    )
    matched_df = repaired_df.join(reference_df, "program_id", "left_semi").filter(
        F.col("title").isNotNull()
    )
    assert matched_df.count() >= 10
    assert matched_df.join(reference_df, ["program_id", "title"], "left_anti").isEmpty()
