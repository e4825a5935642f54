"""Telescope pointing analysis: sky coverage, cone searches, repeat visits and contiguous fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.functions import sky
from domewatch.operators import neighbours
from domewatch.operators.accounting import exposure_seconds_col, filter_science_frames
from domewatch.operators.columns import with_pushdown_barrier, with_degrees
from domewatch.operators.components import connected_components
from domewatch.operators.neighbours import TARGETS_PER_CELL
from domewatch.operators.skew import skew_join
from domewatch.workspace import truncate_lineage

MATCH_RADIUS_ARCSEC = 60.0
POSITION_COLUMNS = ("right_ascension", "declination")


def filter_valid_coordinates(observations: DataFrame) -> DataFrame:
    """Keep the frames with a valid right ascension and declination."""
    return observations.filter(
        sky.is_valid_ra(F.col("right_ascension"))
        & sky.is_valid_dec(F.col("declination"))
    )


def sky_coverage(observations: DataFrame, cell_deg: int = 10) -> DataFrame:
    """Count science frames and programs, and sum exposure time, per RA/Dec grid cell."""
    return (
        filter_valid_coordinates(filter_science_frames(observations))
        .groupBy(
            sky.ra_cell(F.col("right_ascension"), cell_deg).alias("ra_from"),
            sky.dec_cell(F.col("declination"), cell_deg).alias("dec_from"),
        )
        .agg(
            F.count("*").alias("n_frames"),
            F.count_distinct("program_id").alias("n_programs"),
            F.sum(exposure_seconds_col()).alias("exposure_s"),
        )
    )


def cone_search(
    observations: DataFrame, ra_deg: float, dec_deg: float, radius_deg: float
) -> DataFrame:
    """Return the frames within ``radius_deg`` of a position.

    Adds their coordinates in degrees and ``separation_deg``.
    """
    separation = sky.separation_degrees(
        F.col("ra_deg"), F.col("dec_deg"), F.lit(ra_deg), F.lit(dec_deg)
    )
    # Pre-filter on declination to skip the trigonometry for most frames.
    candidates = with_degrees(observations).filter(
        F.abs(F.col("dec_deg") - dec_deg) <= radius_deg
    )
    with_separation = with_pushdown_barrier(candidates, separation_deg=separation)
    return with_separation.filter(F.col("separation_deg") <= radius_deg)


def _get_distinct_points(observations: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` in science frames, with unit vector ``point``."""
    distinct_df = (
        filter_valid_coordinates(filter_science_frames(observations))
        .select(*columns)
        .dropna()
        .distinct()
    )
    point = sky.unit_vector(F.col("ra_deg"), F.col("dec_deg"))
    return truncate_lineage(
        with_degrees(distinct_df).select(
            *columns, point.alias("point"), F.lit(0).alias("scope")
        )
    )


def find_repeat_pointings(
    observations: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Count the other programs that pointed within the radius of each program's science pointing."""
    pointings = _get_distinct_points(observations, "program_id", *POSITION_COLUMNS)
    partial_counts = neighbours.aggregate_labels_within_radius(
        pointings.select("scope", "point").distinct(),
        pointings.select("scope", "point", F.col("program_id").alias("label")),
        radius_arcsec,
        F.count("label"),
        targets_per_cell,
    )
    other_program_counts = partial_counts.groupBy("point").agg(
        (F.sum("reached") - 1).alias("n_other_programs")
    )
    return skew_join(pointings, other_program_counts, ["point"]).select(
        "program_id", *POSITION_COLUMNS, "n_other_programs"
    )


def sky_fields(
    observations: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
    targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Cluster science positions into fields: connected components of neighbours within the radius.

    A field is identified by its lexicographically smallest position.
    """
    positions = neighbours.with_clique(
        _get_distinct_points(observations, *POSITION_COLUMNS), radius_arcsec
    )
    edges = neighbours.build_clique_edges(positions, radius_arcsec, targets_per_cell)
    clique_components = connected_components(edges).withColumnRenamed("node", "clique")
    fields = (
        positions.groupBy("clique")
        .agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
            F.count("*").alias("field_size"),
        )
        .join(clique_components, "clique")
        .groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("field_size").alias("field_size"))
    )
    return skew_join(
        positions, skew_join(clique_components, fields, ["component"]), ["clique"]
    ).select(
        *POSITION_COLUMNS,
        F.col("first.right_ascension").alias("field_ra"),
        F.col("first.declination").alias("field_dec"),
        "field_size",
    )
