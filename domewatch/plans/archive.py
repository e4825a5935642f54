"""Queries over the archive table, ``observations``."""

from pyspark.sql import DataFrame, SparkSession

from domewatch.models import categories
from domewatch.operators import (
    accounting,
    calibration,
    communities,
    pointings,
    quality,
    seeing,
    target_names,
)
from domewatch.sources.tables import read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def float_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and precision loss from parsing the six numeric columns as 32-bit floats."""
    return quality.float_parse_audit(_read_observations(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing and distinct counts, maximum length and mode."""
    return quality.column_profile(_read_observations(spark, data_dir))


def dataset_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dataset IDs and the columns in which their rows differ."""
    return quality.find_key_conflicts(_read_observations(spark, data_dir), "dataset_id")


def inconsistent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames that fail cross-field validation, with the rule they violate."""
    return quality.find_inconsistent_frames(_read_observations(spark, data_dir))


def calibration_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest flat field as of each science frame, by instrument and filter, and its age."""
    return calibration.match_calibrations(_read_observations(spark, data_dir))


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate telescope time per observing program."""
    return accounting.program_totals(_read_observations(spark, data_dir))


def instrument_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure time per instrument and night."""
    return accounting.instrument_nights(_read_observations(spark, data_dir))


def template_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frame count, setup delay and longest gap per template run of an observing block."""
    return accounting.template_runs(_read_observations(spark, data_dir))


def top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most observed science targets per instrument."""
    return accounting.top_targets(_read_observations(spark, data_dir))


def wavelength_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate frame count and exposure per instrument and 50 nm wavelength bin."""
    return accounting.wavelength_coverage(_read_observations(spark, data_dir))


def investigator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate programs, frames and exposure across each investigator's teams."""
    return accounting.investigator_totals(_read_observations(spark, data_dir))


def investigator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group investigators into connected components by shared team membership."""
    return communities.investigator_groups(_read_observations(spark, data_dir))


def distinct_targets_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct target and frame counts by instrument, by year and overall."""
    return accounting.distinct_targets_estimate(_read_observations(spark, data_dir))


def sky_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate science exposure time on a ten-degree sky grid."""
    return pointings.sky_coverage(_read_observations(spark, data_dir))


def cone_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames within five degrees of right ascension 1, declination -30."""
    matches = pointings.cone_search(
        _read_observations(spark, data_dir), ra_deg=1.0, dec_deg=-30.0, radius_deg=5.0
    )
    return matches.select("dataset_id", "object", "ra_deg", "dec_deg", "separation_deg")


def repeat_pointings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other programs that observed within an arcminute of each science pointing."""
    return pointings.find_repeat_pointings(_read_observations(spark, data_dir))


def sky_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster science positions into fields using single linkage with a one-arcminute threshold."""
    return pointings.sky_fields(_read_observations(spark, data_dir))


def target_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each spelling to the canonical name of its physical target."""
    return target_names.resolve_target_names(_read_observations(spark, data_dir))


def seeing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 seeing per instrument."""
    return seeing.seeing_quantiles(_read_observations(spark, data_dir))


def seeing_airmass_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seeing as a power law of airmass per instrument."""
    return seeing.fit_seeing_airmass(_read_observations(spark, data_dir))


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on frames from before 2024 and predict the category of all other frames."""
    predictions = categories.predict_categories(_read_observations(spark, data_dir))
    return predictions.select("dataset_id", "category", "predicted")
