"""Entity resolution for target names: assign one canonical name to each physical target.

Observers use spelling variants and aliases, and reuse names for different targets, so neither name
nor position is sufficient alone. Two observations match the same target if

- their names are similar and they lie within half a degree, as dithers and mosaics do; or
- they are the primary pointings of their names and coincide within arcseconds, as aliases do.

Matches are transitive. A frame without a valid position is assigned to the most frequently observed
position for its name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions import sky
from domewatch.functions.text import is_blank
from domewatch.operators import neighbours
from domewatch.operators.columns import with_degrees
from domewatch.operators.components import connected_components
from domewatch.operators.skew import skew_join
from domewatch.workspace import truncate_lineage

SIMILAR_NAME_RADIUS_ARCSEC = 1800.0
ALIAS_RADIUS_ARCSEC = 2.0

# Suffixes that observers append to a name but that do not identify a different target.
_GENERIC_SUFFIX = r"[\s_-]+(?:field|mosaic|offset|centre|center)\s*\z"
# Frame types taken with the shutter closed or on a lamp, whose coordinates are meaningless.
_INTERNAL_FRAME_PATTERN = r"BIAS|DARK|LAMP"
# In shorter names, such as catalogue prefixes, a one-letter difference is intentional.
_MIN_LETTERS_FOR_TYPO = 6


def normalise_name(name: Column) -> Column:
    """Lowercase a name and strip separators, leading zeros and generic suffixes.

    Numbers stay separated, so ``4C 12-3`` is not ``4C 123``. Symbol-only names are just trimmed.
    """
    key = F.regexp_replace(F.lower(name), _GENERIC_SUFFIX, "")
    key = F.regexp_replace(key, r"[^\p{L}\p{N}]++", " ")
    key = F.regexp_replace(key, r"(?<!\d)0+(?=\d)|(?<!\d) | (?!\d)", "")
    return F.when(key == "", F.trim(name)).otherwise(key)


def fuzzy_blocking_keys(key: Column) -> Column:
    """Return blocking hashes that overlap for keys that are equal or differ by a one-letter typo.

    Hashes the key and its single-letter deletions. Digits and the last character are never deleted,
    because they distinguish nearby targets: ``Sirius A`` is not ``Sirius B``.
    """
    n_letters = F.regexp_count(key, F.lit(r"\p{L}"))
    indices = F.when(
        n_letters >= _MIN_LETTERS_FOR_TYPO, F.sequence(F.lit(1), F.length(key) - 1)
    )
    letter_indices = F.filter(
        indices, lambda i: F.substr(key, i, F.lit(1)).rlike(r"\p{L}")
    )
    deletion_hashes = F.transform(
        letter_indices, lambda i: F.xxhash64(F.overlay(key, F.lit(""), i, 1))
    )
    return F.array_union(
        F.array(F.xxhash64(key)), F.coalesce(deletion_hashes, F.array())
    )


def resolve_target_names(
    observations: DataFrame,
    similar_name_radius_arcsec: float = SIMILAR_NAME_RADIUS_ARCSEC,
    alias_radius_arcsec: float = ALIAS_RADIUS_ARCSEC,
) -> DataFrame:
    """Return one row per raw ``object`` value and resolved target, with its ``n_frames``.

    ``target_name`` is the target's most frequent spelling, preferring one without a generic suffix.
    ``ra_deg`` and ``dec_deg`` are its most observed position, which disambiguates targets with the
    same name and is null for names with no valid position. ``n_spellings`` and ``target_frames``
    are per-target totals. Blank names are excluded.
    """
    name_positions = truncate_lineage(
        _aggregate_name_positions(observations, similar_name_radius_arcsec)
    )
    edges = _build_edges(
        name_positions, similar_name_radius_arcsec, alias_radius_arcsec
    )
    primary_position = F.max_by(F.struct("ra_deg", "dec_deg"), _position_sort_key())
    spellings = truncate_lineage(
        skew_join(name_positions, connected_components(edges), ["node"])
        .groupBy("component", "object")
        .agg(
            F.sum("n_frames").alias("n_frames"),
            F.max(_position_sort_key()).alias("weight"),
            primary_position.alias("position"),
        )
    )
    name_sort_key = F.struct(
        F.lower("object").rlike(_GENERIC_SUFFIX), -F.col("n_frames"), "object"
    )
    targets = spellings.groupBy("component").agg(
        F.trim(F.min_by("object", name_sort_key)).alias("target_name"),
        F.max_by("position", "weight").alias("main"),
        F.count("*").alias("n_spellings"),
        F.sum("n_frames").alias("target_frames"),
    )
    return skew_join(spellings, targets, ["component"]).select(
        "object", "target_name", "main.*", "n_frames", "n_spellings", "target_frames"
    )


def _position_sort_key() -> Column:
    """Build a sort key that ranks non-null positions highest, then by frames and coordinates."""
    return F.struct(F.col("ra_deg").isNotNull(), "n_frames", "ra_deg", "dec_deg")


def _aggregate_name_positions(
    observations: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Count frames per spelling and position, and assign each row to a graph ``node``."""
    ra, dec = F.col("ra_deg"), F.col("dec_deg")
    is_internal = F.coalesce(
        F.col("obs_type").rlike(_INTERNAL_FRAME_PATTERN), F.lit(False)
    )
    has_valid_position = ~is_internal & (F.abs(ra) + F.abs(dec) > 0)
    frame_counts = (
        with_degrees(observations.filter(~is_blank(F.col("object"))))
        .groupBy(
            "object",
            F.when(has_valid_position, ra).alias("ra_deg"),
            F.when(has_valid_position, dec).alias("dec_deg"),
        )
        .agg(F.count("*").alias("n_frames"))
        .withColumns(
            {"key": normalise_name(F.col("object")), "point": sky.unit_vector(ra, dec)}
        )
        .withColumn("scope", F.xxhash64("key"))
    )
    return neighbours.with_clique(frame_counts, radius_arcsec).withColumnRenamed(
        "clique", "node"
    )


def _build_edges(
    name_positions: DataFrame, similar_name_radius: float, alias_radius: float
) -> DataFrame:
    """Build the edges that connect the nodes of each target, directly or through shared cliques."""
    has_position = F.col("ra_deg").isNotNull()

    def build_proximity_edges(points: DataFrame, radius_arcsec: float) -> DataFrame:
        points = neighbours.with_clique(points, radius_arcsec)
        return neighbours.build_clique_edges(points, radius_arcsec).union(
            points.select("node", "clique")
        )

    names = truncate_lineage(
        name_positions.groupBy("key")
        .agg(
            F.max_by(F.struct("node", "point", "ra_deg"), _position_sort_key()).alias(
                "main"
            ),
            F.max(F.when(~has_position, F.col("node"))).alias("unplaced"),
        )
        .select("main.*", "unplaced")
    )
    fuzzy_candidates = name_positions.filter(has_position).select(
        "node", "point", F.explode(fuzzy_blocking_keys(F.col("key"))).alias("scope")
    )
    primary_pointings = names.filter(has_position).select(
        "node", "point", F.lit("any").alias("scope")
    )
    return (
        build_proximity_edges(truncate_lineage(fuzzy_candidates), similar_name_radius)
        .union(build_proximity_edges(primary_pointings, alias_radius))
        .union(names.select("unplaced", "node").dropna())
        .distinct()
    )
