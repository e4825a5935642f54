"""Telescope time accounting by program, night, template, target, band and investigator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions import values
from domewatch.functions.digest import row_digest
from domewatch.functions.exact import integer_divide
from domewatch.functions.times import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    seconds_to_interval,
    seconds_between,
)
from domewatch.operators.columns import with_pushdown_barrier
from domewatch.operators.ordered import (
    summarise_time_gaps,
    top_n_per_key,
    with_preceding_aggregate,
)
from domewatch.operators.skew import get_shuffle_partition_count
from domewatch.schemas import OBSERVATION_COLUMNS
from domewatch.workspace import truncate_lineage

NIGHT_STARTS_AT_S = 12 * HOUR_S
NIGHT_BLOCK_S = 10 * MINUTE_S
MAX_WAVELENGTH_NM = 100_000

# Sketches of 2**14 registers have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def filter_science_frames(observations: DataFrame) -> DataFrame:
    return observations.filter(F.col("category") == "SCIENCE")


def exposure_seconds_col() -> Column:
    return values.exposure_seconds(F.col("exposition_time"))


def program_totals(observations: DataFrame) -> DataFrame:
    """Deduplicate rows, then aggregate frames, blocks, exposure and time span per program."""
    frames = observations.select(
        row_digest(OBSERVATION_COLUMNS).alias("digest"),
        "program_id",
        "obs_id",
        (F.col("category") == "SCIENCE").alias("is_science"),
        exposure_seconds_col().alias("exposure_s"),
        values.try_parse_timestamp(F.col("obs_timestamp")).alias("observed_at"),
    ).distinct()
    return frames.groupBy("program_id").agg(
        F.count("*").alias("n_frames"),
        F.count_distinct("obs_id").alias("n_blocks"),
        F.sum("exposure_s").alias("exposure_s"),
        F.sum(F.when(F.col("is_science"), F.col("exposure_s")).otherwise(0.0)).alias(
            "science_s"
        ),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def instrument_nights(observations: DataFrame) -> DataFrame:
    """Return total exposure and time covered (overlaps counted once) per instrument and night.

    Sorted by start time, each exposure contributes only the part after the latest preceding end.
    """
    night_key = ["instrument", "night"]
    shifted = values.try_parse_timestamp(F.col("obs_timestamp")) - seconds_to_interval(
        NIGHT_STARTS_AT_S
    )
    night = F.col("shifted").cast("date")
    start = F.col("start_s")
    max_exposure = F.col("longest_s")
    totals_by_start = truncate_lineage(
        with_pushdown_barrier(
            observations,
            shifted=shifted,
            exposure_s=values.try_parse_number(F.col("exposition_time")),
        )
        .dropna(subset=["instrument", "shifted"])
        .filter(F.col("exposure_s").between(0, DAY_S))
        .groupBy(
            "instrument",
            night.alias("night"),
            seconds_between(night.cast("timestamp_ntz"), F.col("shifted")).alias(
                "start_s"
            ),
        )
        .agg(
            F.count("*").alias("n_frames"),
            F.sum("exposure_s").alias("exposure_s"),
            F.max("exposure_s").alias("longest_s"),
        )
    )
    with_coverage = with_preceding_aggregate(
        totals_by_start,
        "covered_until_s",
        start + max_exposure,
        keys=night_key,
        order=["start_s"],
        block=F.floor(start / NIGHT_BLOCK_S),
    )
    overlap = F.least(
        max_exposure, F.greatest(F.col("covered_until_s") - start, F.lit(0.0))
    )
    open_s = F.least(F.sum(max_exposure - overlap), F.sum("exposure_s"))
    return with_coverage.groupBy(*night_key).agg(
        F.sum("n_frames").alias("n_frames"),
        F.sum("exposure_s").alias("exposure_s"),
        open_s.alias("open_s"),
        F.greatest(F.max(start + max_exposure) - F.min(start), open_s).alias("span_s"),
    )


def template_runs(observations: DataFrame) -> DataFrame:
    """Return frame count, set-up delay and longest gap per template run of an observing block."""
    run_key = ["obs_id", "template_id", "template_at"]
    frames = with_pushdown_barrier(
        observations,
        template_at=values.try_parse_timestamp(F.col("template_start")),
        observed_at=values.try_parse_timestamp(F.col("obs_timestamp")),
    ).dropna(subset=[*run_key, "observed_at"])
    return summarise_time_gaps(frames, run_key, "observed_at").select(
        *run_key,
        F.col("n_rows").alias("n_frames"),
        seconds_between(F.col("template_at"), F.col("first_at")).alias("setup_s"),
        "longest_gap_s",
    )


def top_targets(observations: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most observed science targets for each instrument."""
    targets = (
        filter_science_frames(observations)
        .withColumn("target", F.trim("object"))
        .filter(F.col("instrument").isNotNull() & (F.col("target") != ""))
        .groupBy("instrument", "target")
        .agg(
            F.count("*").alias("n_frames"),
            F.count_distinct("program_id").alias("n_programs"),
        )
    )
    ranked = top_n_per_key(
        targets, ["instrument"], [F.desc("n_frames"), "target"], count
    )
    return ranked.select("instrument", "place", "target", "n_frames", "n_programs")


def wavelength_coverage(observations: DataFrame, bin_nm: int = 50) -> DataFrame:
    """Aggregate, per instrument and wavelength bin, the frames whose filter overlaps the bin.

    Frames are pre-aggregated by bin range, so only distinct ranges are exploded into bins.
    """
    low, high = F.col("low"), F.col("high")
    ranges = (
        with_pushdown_barrier(
            observations,
            low=values.try_parse_number(F.col("filter_lambda_min")),
            high=values.try_parse_number(F.col("filter_lambda_max")),
        )
        .filter(F.col("instrument").isNotNull())
        .filter((low > 0) & (low < high) & (high <= MAX_WAVELENGTH_NM))
        .groupBy(
            "instrument",
            integer_divide(F.floor(low), bin_nm).alias("first_bin"),
            integer_divide(F.ceil(high) - 1, bin_nm).alias("last_bin"),
        )
        .agg(
            F.count("*").alias("n_frames"),
            F.sum(exposure_seconds_col()).alias("exposure_s"),
        )
    )
    return (
        ranges.repartition(
            get_shuffle_partition_count(ranges), "first_bin", "last_bin", "instrument"
        )
        .withColumn("bin", F.explode(F.sequence("first_bin", "last_bin")))
        .groupBy("instrument", (F.col("bin") * bin_nm).cast("int").alias("bin_from_nm"))
        .agg(
            F.sum("n_frames").alias("n_frames"), F.sum("exposure_s").alias("exposure_s")
        )
    )


def investigator_totals(observations: DataFrame) -> DataFrame:
    """Aggregate frames, programs and exposure per investigator, across all their teams.

    Frames are pre-aggregated by team and program, so names are split only once per group.
    """
    names = F.posexplode(values.team_names(F.col("investigators"))).alias(
        "place", "investigator"
    )
    return (
        observations.groupBy("investigators", "program_id")
        .agg(
            F.count("*").alias("n_frames"),
            F.sum(exposure_seconds_col()).alias("exposure_s"),
        )
        .select("program_id", "n_frames", "exposure_s", names)
        .groupBy("investigator", "program_id")
        .agg(
            F.sum("n_frames").alias("n_frames"),
            F.sum("exposure_s").alias("exposure_s"),
            F.bool_or(F.col("place") == 0).alias("leads"),
        )
        .groupBy("investigator")
        .agg(
            F.sum("n_frames").alias("n_frames"),
            F.count("program_id").alias("n_programs"),
            F.count_if(F.col("leads") & F.col("program_id").isNotNull()).alias("n_led"),
            F.sum("exposure_s").alias("exposure_s"),
        )
    )


def distinct_targets_estimate(observations: DataFrame) -> DataFrame:
    """Estimate distinct target and frame counts by instrument, by year, by both and overall.

    HyperLogLog sketches are built once per instrument and year, then unioned for the subtotals.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
        )

    sketches = (
        with_pushdown_barrier(
            observations,
            obs_year=F.year(values.try_parse_timestamp(F.col("obs_timestamp"))),
        )
        .dropna(subset=["instrument", "obs_year"])
        .groupBy("instrument", "obs_year")
        .agg(
            F.count("*").alias("n_rows"),
            build_sketch("object").alias("targets"),
            build_sketch("dataset_id").alias("datasets"),
        )
    )
    totals = (
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("targets")).alias("n_targets"),
        F.hll_sketch_estimate(F.hll_union_agg("datasets")).alias("n_datasets"),
    )
    keys = ["instrument", "obs_year"]
    subtotals = sketches.groupingSets([keys, ["instrument"], ["obs_year"]], *keys).agg(
        *totals
    )
    return subtotals.unionByName(sketches.agg(*totals), allowMissingColumns=True)
