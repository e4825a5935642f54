"""Archive maintenance: validating deliveries, upserting them and publishing monthly partitions."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.operators import deliveries
from domewatch.operators.columns import parse_floats, with_month
from domewatch.operators.skew import skew_join
from domewatch.schemas import ARCHIVED_OBSERVATIONS, MONTHLY_OBSERVATIONS
from domewatch.sources.files import parquet_sink, materialise_parquet
from domewatch.sources.partitioned import PartitionedTable
from domewatch.workspace import scratch_tables

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 128 << 20
ROW_OVERHEAD_BYTES = 64


def quarantine_lines(
    lines: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines as parsed rows, then quarantine and return the rejected lines."""
    valid_rows = deliveries.parse_line_fields(
        lines.filter(deliveries.is_valid_line()).select("line_text")
    )
    log.info(
        "%d lines accepted into %s", parquet_sink(valid_rows, clean_path), clean_path
    )
    return materialise_parquet(deliveries.get_rejected_lines(lines), quarantine_path)


class Archive:
    """The raw archive at ``path``, partitioned by month. ``origin`` records each row's provenance.

    The table is merge-on-read: a merge only appends frames, with a ``merge_no`` above all existing
    ones. Superseded rows are filtered out on read until :meth:`compact` rewrites their partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, ARCHIVED_OBSERVATIONS, "obs_month")

    def create(self, observations: DataFrame) -> None:
        """Overwrite the archive with ``observations``."""
        metadata_columns = {"origin": F.lit("kept"), "merge_no": _merge_no_literal(0)}
        self._table.overwrite(with_month(observations.withColumns(metadata_columns)))

    def read(self) -> DataFrame:
        return _filter_current_rows(self._table.read()).drop("merge_no")

    def merge_deliveries(self, lines: DataFrame, quarantine_path: str) -> None:
        """Upsert the latest delivery of each frame, superseding all of its existing rows.

        Existing files are not rewritten, and only three narrow columns are read from them. Frames
        absent from the initial load stay ``inserted``, so the merge is idempotent and can be rerun
        after an interruption. Lines that cannot be merged are written to ``quarantine_path``.
        """
        rejected = deliveries.get_rejected_lines(lines, require_id=True)
        n_rejected = parquet_sink(rejected, quarantine_path)
        log.info("%d lines cannot be merged; see %s", n_rejected, quarantine_path)

        self._table.recover()
        stored = self._table.read()
        last_merge_no = (
            stored.filter("merge_no > 0").agg(F.max("merge_no")).first()[0] or 0
        )
        with scratch_tables(lines.sparkSession) as materialise:
            latest_frames = materialise(with_month(deliveries.get_latest_frames(lines)))
            original_ids = stored.filter(F.col("origin") != "inserted").select(
                "dataset_id"
            )
            replaced_ids = _join_on_dataset_id(
                original_ids, latest_frames.select("dataset_id"), "left_semi"
            ).distinct()
            origins = replaced_ids.withColumn("origin", F.lit("replaced"))
            upserts = latest_frames.join(origins, "dataset_id", "left").fillna(
                "inserted", ["origin"]
            )
            versioned_upserts = upserts.withColumn(
                "merge_no", _merge_no_literal(last_merge_no + 1)
            )
            self._table.append(versioned_upserts.select(stored.columns))

    def compact(self) -> None:
        """Rewrite partitions that contain merged or superseded rows, keeping only current rows."""
        stored = self._table.read()
        frame_months = stored.select("dataset_id", "obs_month")
        affected_rows = _join_on_dataset_id(
            frame_months, _get_latest_merges(stored), "inner"
        )
        self._table.merge(
            self._table.partitions_of(affected_rows),
            lambda df: self._table.clustered(
                _filter_current_rows(df).withColumn("merge_no", _merge_no_literal(0))
            ),
        )


def _merge_no_literal(merge_no: int) -> Column:
    return F.lit(merge_no).cast("long")


def _get_latest_merges(stored: DataFrame) -> DataFrame:
    """Return each merged frame's ``last_merge``. Footer statistics prune files with no merges."""
    merges_by_frame = stored.filter("merge_no > 0").groupBy("dataset_id")
    return merges_by_frame.agg(F.max("merge_no").alias("last_merge"))


def _filter_current_rows(stored: DataFrame) -> DataFrame:
    with_last_merge = _join_on_dataset_id(stored, _get_latest_merges(stored), "left")
    return with_last_merge.filter(
        F.col("merge_no") == F.zeroifnull("last_merge")
    ).select(stored.columns)


def _join_on_dataset_id(df: DataFrame, frames: DataFrame, how: str) -> DataFrame:
    """Join to ``frames`` (unique by ``dataset_id``), broadcasting it if small to avoid a shuffle."""
    estimated_bytes = (
        frames.agg(F.sum(F.octet_length("dataset_id") + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(frames), "dataset_id", how)
    return skew_join(df, frames, ["dataset_id"], how)


def publish_by_month(
    observations: DataFrame, path: str, month: str | None = None
) -> PartitionedTable:
    """Publish parsed observations partitioned by ``obs_month``.

    If ``month`` (``YYYY-MM``) is given, only that partition is overwritten.
    """
    table = PartitionedTable(
        observations.sparkSession, path, MONTHLY_OBSERVATIONS, "obs_month"
    )
    parsed = with_month(parse_floats(observations))
    if month is None:
        table.overwrite(parsed)
    else:
        table.overwrite_partition(month, parsed)
    return table
