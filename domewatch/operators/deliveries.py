"""Validate, number and detect changes in delivered CSV lines ``(file_no, line_no, line_text)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domewatch.functions import csv_text
from domewatch.functions.digest import row_digest
from domewatch.functions.text import is_blank
from domewatch.operators.ordered import with_running_offset
from domewatch.operators.skew import skew_join
from domewatch.schemas import OBSERVATION_COLUMNS
from domewatch.workspace import truncate_lineage

LINES_PER_BLOCK = 16_384


def is_valid_line(require_id: bool = False) -> Column:
    """Return whether the line is a single complete, well-formed CSV record and not the header."""
    line = F.col("line_text")
    required_cols = ["dataset_id"] if require_id else []
    return csv_text.is_complete_record(line, required_cols) & (
        line != csv_text.HEADER_LINE
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("line_text")))


def parse_line_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed observation columns, placed before the others."""
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    record = csv_text.parse_record(F.col("line_text"))
    return lines.select(record.alias("record"), *passthrough_cols).select(
        "record.*", *passthrough_cols
    )


def get_rejected_lines(lines: DataFrame, require_id: bool = False) -> DataFrame:
    """Return lines a plain CSV load would silently misparse, with ``reason`` and ``n_fields``.

    With ``require_id``, also reject well-formed lines missing the merge key ``dataset_id``.
    """
    n_fields = F.col("n_fields")
    reason = (
        F.when(n_fields.isNull(), "bad_quoting")
        .when(n_fields < csv_text.N_FIELDS, "too_few_fields")
        .when(n_fields > csv_text.N_FIELDS, "too_many_fields")
        .when(F.col("line_text") == csv_text.HEADER_LINE, "header")
        .otherwise("no_dataset_id")
    )
    return (
        drop_blank_lines(lines)
        .filter(~is_valid_line(require_id))
        .withColumn("n_fields", csv_text.field_count(F.col("line_text")))
        .select("file_no", "line_no", reason.alias("reason"), "n_fields", "line_text")
    )


def get_latest_frames(lines: DataFrame) -> DataFrame:
    """Parse the latest valid line for each frame, ordered by ``file_no`` and then ``line_no``."""
    latest = (
        lines.filter(is_valid_line(require_id=True))
        .groupBy(csv_text.parse_record(F.col("line_text"))["dataset_id"])
        .agg(F.max(F.struct("file_no", "line_no", "line_text")).alias("line"))
    )
    return parse_line_fields(latest.select("line.line_text"))


def detect_delivery_changes(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each delivered frame as ``new``, ``same`` or ``changed`` relative to the archive.

    Rows are compared by digest to avoid shuffling the archive's full text.
    """
    digest = row_digest(OBSERVATION_COLUMNS, empty_is_null=True)
    delivered_digests = truncate_lineage(
        parse_line_fields(lines.filter(is_valid_line(require_id=True)))
        .withColumn("digest", digest)
        .groupBy("dataset_id")
        .agg(F.max(F.struct("file_no", "line_no", "digest")).alias("latest"))
        .select("dataset_id", "latest.*")
    )
    stored_digests = archive.select("dataset_id", digest.alias("stored_digest"))
    matches = (
        skew_join(
            stored_digests,
            delivered_digests.select("dataset_id", "digest"),
            ["dataset_id"],
        )
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_stored"),
            F.bool_or(F.col("stored_digest") == F.col("digest")).alias("is_same"),
        )
    )
    change_kind = (
        F.when(F.col("is_same"), "same")
        .when(~F.col("is_same"), "changed")
        .otherwise("new")
    )
    return delivered_digests.join(matches, "dataset_id", "left").select(
        "dataset_id",
        "file_no",
        "line_no",
        F.zeroifnull("n_stored").alias("n_stored"),
        change_kind.alias("change_kind"),
    )


def assign_consecutive_ids(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Assign non-blank lines a consecutive ``oid`` from 0, ordered by ``(file_no, line_no)``.

    Each file is split into blocks, and a line's ID is its block's offset plus its rank within the
    block. The text is shuffled once, and sorting is per block rather than global.
    """
    block_key = ["file_no", "_block"]
    lines_with_block = drop_blank_lines(lines).withColumn(
        "_block", F.floor(F.col("line_no") / lines_per_block)
    )
    offsets = with_running_offset(
        lines_with_block.groupBy(*block_key).count(), "_first", "count", block_key
    )
    rank = F.row_number().over(Window.partitionBy(*block_key).orderBy("line_no")) - 1
    return lines_with_block.join(offsets, block_key).select(
        *lines.columns, (F.col("_first") + rank).alias("oid")
    )
