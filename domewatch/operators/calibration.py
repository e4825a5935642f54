"""Match science frames to the calibration frames required for their reduction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.functions.times import seconds_between
from domewatch.functions.values import try_parse_timestamp
from domewatch.operators.accounting import filter_science_frames
from domewatch.operators.ordered import as_of_join
from domewatch.operators.skew import repeat_rows

FLAT_FIELD = "FLAT,LAMP"
SETUP_KEY = ("instrument", "filter")


def match_calibrations(
    observations: DataFrame, obs_type: str = FLAT_FIELD
) -> DataFrame:
    """Join each timestamped science frame to the latest calibration at or before its start.

    The join key is the instrument and filter, with null filters treated as equal. Timestamp ties
    are broken by the highest ``dataset_id``. ``age_s`` is the calibration's age in seconds. Both
    ``age_s`` and ``calibration_id`` are null for unmatched frames.
    """
    timestamped = observations.withColumn(
        "observed_at", try_parse_timestamp(F.col("obs_timestamp"))
    ).dropna(subset=["instrument", "observed_at"])
    frames = filter_science_frames(timestamped).select(
        "dataset_id", *SETUP_KEY, "observed_at"
    )
    is_calibration = (F.col("category") == "CALIB") & (F.col("obs_type") == obs_type)
    calibrations = timestamped.filter(is_calibration & F.col("dataset_id").isNotNull())
    frame_counts = frames.groupBy(frames.columns).count()
    matched = as_of_join(
        frame_counts, calibrations, SETUP_KEY, "observed_at", ["dataset_id"]
    )
    return repeat_rows(matched, "count").select(
        *frames.columns,
        F.col("match.dataset_id").alias("calibration_id"),
        seconds_between(F.col("match.observed_at"), F.col("observed_at")).alias(
            "age_s"
        ),
    )
