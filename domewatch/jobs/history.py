"""Version history of each frame, for point-in-time reads of the archive as of any delivery.

The table is append-only. Each run writes its new versions to a separate partition, which becomes
visible only once it is complete. A version's end is derived from the next version at read time.

Rows are wide, so only those that may share a frame key with another row are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domewatch.functions.digest import row_digest
from domewatch.functions.text import empty_to_null
from domewatch.operators.bloom import (
    build_bloom_filter,
    build_duplicate_key_filter,
    split_by_bloom_filter,
)
from domewatch.operators.deliveries import (
    LINES_PER_BLOCK,
    is_valid_line,
    parse_line_fields,
)
from domewatch.operators.ordered import with_preceding_aggregate
from domewatch.operators.skew import skew_join
from domewatch.schemas import FRAME_VERSIONS, OBSERVATION_COLUMNS
from domewatch.sources import filesystem
from domewatch.sources.partitioned import PartitionedTable
from domewatch.workspace import Materializer, scratch_tables

_FRAME_KEY = ["dataset_id"]
_VERSION_KEY = ["dataset_id", "version_no"]
_LINE_KEY = ["from_file_no", "from_line_no"]


class FrameHistory:
    """Frame history table at ``path``. Empty strings become null; rows without an id are dropped."""

    def __init__(self, spark: SparkSession, path: str):
        self._runs = PartitionedTable(spark, path, FRAME_VERSIONS, "run_no")

    def start(self, observations: DataFrame) -> None:
        """Write each frame's distinct rows as version 0. No-op if the history is initialized."""
        if not self._complete_runs():
            normalized_cols = (
                empty_to_null(F.col(name)).alias(name) for name in OBSERVATION_COLUMNS
            )
            keyed = observations.select(*normalized_cols).dropna(subset=_FRAME_KEY)
            maybe_duplicates, unique = split_by_bloom_filter(
                keyed, _FRAME_KEY, build_duplicate_key_filter(keyed, _FRAME_KEY)
            )
            deduplicated = unique.union(maybe_duplicates.distinct())
            version_cols = {
                "digest": _observation_digest(),
                "version_no": F.lit(0),
                "is_first": F.lit(True),
            }
            self._add_run(
                deduplicated.withColumns(
                    version_cols | dict.fromkeys(_LINE_KEY, F.lit(None))
                )
            )

    def add_deliveries(self, lines: DataFrame) -> None:
        """Append each valid line as its frame's next version, unless it matches the latest one.

        Deliveries must be added in order. Lines at or before the source line of a frame's latest
        version are treated as already processed, so reruns are idempotent, even after a failure.
        """
        if not self._complete_runs():
            raise ValueError(f"No history was started in {self._runs.path}")
        numbered = lines.select("file_no", "line_no", "line_text").toDF(
            *_LINE_KEY, "line_text"
        )
        with scratch_tables(lines.sparkSession) as materialize:
            frames = parse_line_fields(numbered.filter(is_valid_line(require_id=True)))
            frames = materialize(frames.withColumn("digest", _observation_digest()))
            candidate_versions, _ = split_by_bloom_filter(
                self._versions(), _FRAME_KEY, build_bloom_filter(frames, _FRAME_KEY)
            )
            self._add_run(
                _build_new_versions(
                    frames,
                    materialize(_get_latest_versions(candidate_versions)),
                    materialize,
                )
            )

    def read(self) -> DataFrame:
        """Return every version with its source line and the line that superseded it, if any."""
        stored = self._versions()
        versions = stored.drop("digest", "is_first", "run_no")
        # A frame's first version supersedes nothing. is_first is null in runs written without it.
        version_ends = stored.filter("version_no > 0 AND is_first IS NOT TRUE").select(
            "dataset_id",
            (F.col("version_no") - 1).alias("version_no"),
            F.col("from_file_no").alias("to_file_no"),
            F.col("from_line_no").alias("to_line_no"),
        )
        maybe_superseded, current = split_by_bloom_filter(
            versions, _VERSION_KEY, build_bloom_filter(version_ends, _VERSION_KEY)
        )
        joined = skew_join(maybe_superseded, version_ends, _VERSION_KEY, "left")
        return current.unionByName(joined, allowMissingColumns=True)

    def as_of(self, file_no: int) -> DataFrame:
        """Return a snapshot of the frames after delivery ``file_no``."""
        has_begun = F.coalesce(F.col("from_file_no") <= file_no, F.lit(True))
        has_ended = F.coalesce(F.col("to_file_no") <= file_no, F.lit(False))
        return self.read().filter(has_begun & ~has_ended).select(*OBSERVATION_COLUMNS)

    def _complete_runs(self) -> list[str]:
        """List the committed runs. Runs are numbered from 0, and only the last can be incomplete."""
        runs = sorted(self._runs.partitions(), key=int)
        success_markers = [f"{self._runs.folder(run)}/_SUCCESS" for run in runs[-1:]]
        return (
            runs
            if all(filesystem.exists(self._runs.spark, m) for m in success_markers)
            else runs[:-1]
        )

    def _versions(self) -> DataFrame:
        return self._runs.read(self._complete_runs())

    def _add_run(self, versions: DataFrame) -> None:
        folder = self._runs.folder(str(len(self._complete_runs())))
        versions.to(FRAME_VERSIONS[:-1]).write.mode("overwrite").parquet(folder)


def _observation_digest() -> Column:
    return row_digest(OBSERVATION_COLUMNS)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each frame's ``latest`` version.

    A multi-row version gets a null digest, because no single line can match it.
    """
    latest = F.max(F.struct("version_no", F.struct(*_LINE_KEY).alias("line"), "digest"))
    return (
        versions.groupBy("dataset_id", "version_no", *_LINE_KEY)
        .agg(F.when(F.count("*") == 1, F.first("digest")).alias("digest"))
        .groupBy("dataset_id")
        .agg(latest.alias("latest"))
    )


def _build_new_versions(
    frames: DataFrame, latest: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build a version for each line that changes its frame. A new frame's only line is version 1."""
    duplicate_filter = build_duplicate_key_filter(
        frames.select(_FRAME_KEY).union(latest.select(_FRAME_KEY)), _FRAME_KEY
    )
    maybe_duplicates, unique = split_by_bloom_filter(
        frames, _FRAME_KEY, materialize(duplicate_filter)
    )
    changes = maybe_duplicates.join(
        _assign_version_numbers(maybe_duplicates, latest, materialize), _LINE_KEY
    )
    version_cols = {"version_no": F.lit(1), "is_first": F.lit(True)}
    return (
        unique.dropna(subset=_LINE_KEY).withColumns(version_cols).unionByName(changes)
    )


def _assign_version_numbers(
    frames: DataFrame, latest: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign a ``version_no`` to each line that changes its frame, shuffling digests, not full rows.

    ``is_first`` is true if the frame had no previous version.
    """
    block = F.struct("from_file_no", F.floor(F.col("from_line_no") / LINES_PER_BLOCK))
    window_args = {"keys": _FRAME_KEY, "order": _LINE_KEY, "block": block}
    lines = frames.select("dataset_id", *_LINE_KEY, "digest")
    unprocessed = skew_join(lines, latest, _FRAME_KEY, "left").filter(
        F.col("latest").isNull() | (F.struct(*_LINE_KEY) > F.col("latest.line"))
    )
    with_previous = with_preceding_aggregate(
        materialize(unprocessed),
        "before",
        F.struct(*_LINE_KEY, "digest"),
        **window_args,
    )
    changes = with_previous.filter(
        "digest IS DISTINCT FROM coalesce(before.digest, latest.digest)"
    )
    counted = with_preceding_aggregate(
        materialize(changes), "n_before", F.lit(1), aggregate=F.sum, **window_args
    )
    version_no = F.zeroifnull("latest.version_no") + F.zeroifnull("n_before") + 1
    is_first = F.col("latest").isNull() & F.col("n_before").isNull()
    return counted.select(
        *_LINE_KEY, version_no.alias("version_no"), is_first.alias("is_first")
    )
