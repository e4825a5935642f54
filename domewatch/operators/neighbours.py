"""Exact spatial neighbour search on the sky that avoids shuffling all pairs in dense regions.

Positions are unit vectors in column ``point``, binned into cubic cells. Sources are compared with
individual targets only in sparse cells. A dense cell is tested by the bounding box of its targets:
if a source's radius covers the whole box, its label applies to every target in the cell. Only
sources that partially overlap the box, and whose label is still unresolved, go on to finer cells.
"""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.sky import chord_length
from domewatch.operators.skew import get_shuffle_partition_count, skew_join
from domewatch.workspace import truncate_lineage

TARGETS_PER_CELL = 256
SOURCES_PER_LIST = 1024

_AXES = ("x", "y", "z")
_CELL_KEY = ("scope", "cell")
_LEVEL_KEY = ("level", *_CELL_KEY)
_TOP_CELL_EDGE_RADII = 8
# A power of two, so that finer cells nest exactly in coarser ones.
_SPLIT_FACTOR = 4
# Stop subdividing below this size, where points differ only by rounding error.
_MIN_CELL_EDGE = 1e-15


def aggregate_labels_within_radius(
    targets: DataFrame,
    sources: DataFrame,
    radius_arcsec: float,
    agg_expr: Column,
    targets_per_cell: int = TARGETS_PER_CELL,
) -> DataFrame:
    """Aggregate the distinct labels of the sources within the radius of each target.

    ``targets`` are distinct ``(scope, point)`` and ``sources`` are ``(scope, point, label)``; rows
    match only within the same scope. Both are scanned several times and should be cheap to read.
    ``agg_expr`` aggregates ``label``. The result is ``(scope, point, reached)``. A target may have
    several rows: partial aggregates over disjoint sets that together hold all its matching labels.
    """
    chord = chord_length(radius_arcsec)
    cell_size = _TOP_CELL_EDGE_RADII * chord
    candidates = _explode_to_overlapping_cells(
        sources.withColumnRenamed("point", "source"), chord, cell_size
    )
    sparse_levels, dense_levels = [], []
    while True:
        binned_targets = targets.withColumn(
            "cell", _grid_cell(F.col("point"), cell_size)
        )
        dense_cells = truncate_lineage(
            _find_dense_cells(binned_targets, cell_size, targets_per_cell)
        )
        if cell_size < _MIN_CELL_EDGE or dense_cells.isEmpty():
            sparse_levels.append((binned_targets, candidates))
            break
        targets_with_box = skew_join(
            binned_targets, dense_cells.drop("children"), _CELL_KEY, "left"
        )
        sparse_levels.append(
            (targets_with_box.filter("box IS NULL").drop("box"), candidates)
        )
        targets = truncate_lineage(
            targets_with_box.filter("box IS NOT NULL").drop("box")
        )
        covering_labels, candidates = _match_bounding_boxes(
            candidates, dense_cells, chord
        )
        dense_levels.append((targets, covering_labels))
        cell_size /= _SPLIT_FACTOR

    label_agg = agg_expr.alias("reached")
    result = (
        _match_sparse_cells(*_union_levels(sparse_levels), chord)
        .groupBy("scope", "point")
        .agg(label_agg)
    )
    if not dense_levels:
        return result
    dense_targets, covering_labels = _union_levels(dense_levels)
    dense_result = skew_join(
        dense_targets, covering_labels.groupBy(*_LEVEL_KEY).agg(label_agg), _LEVEL_KEY
    )
    return result.union(dense_result.select(result.columns))


def with_clique(points: DataFrame, radius_arcsec: float) -> DataFrame:
    """Add ``clique``, the ID of a grid cell whose points are all within the radius of each other."""
    cell = _grid_cell(F.col("point"), chord_length(radius_arcsec) / math.sqrt(3))
    return points.withColumn(
        "clique", F.concat_ws(" ", *(cell[axis] for axis in _AXES), "scope")
    )


def build_clique_edges(
    points: DataFrame, radius_arcsec: float, targets_per_cell: int = TARGETS_PER_CELL
) -> DataFrame:
    """Build edges ``(a, b)`` between cliques that have points within the radius of each other.

    ``points`` come from :func:`with_clique`. Every clique has a self-loop, and the grid geometry
    limits it to 124 neighbours, so the graph stays small regardless of point density.
    """
    neighbour_cliques = aggregate_labels_within_radius(
        points.select("scope", "point").distinct(),
        points.select("scope", "point", F.col("clique").alias("label")),
        radius_arcsec,
        F.collect_set("label"),
        targets_per_cell,
    )
    return (
        with_clique(neighbour_cliques, radius_arcsec)
        .select(F.col("clique").alias("a"), F.explode("reached").alias("b"))
        .filter(F.col("a") <= F.col("b"))
        .distinct()
    )


def _grid_cell(point: Column, cell_size: float) -> Column:
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in _AXES))


def _explode_to_overlapping_cells(
    sources: DataFrame, chord: float, cell_size: float
) -> DataFrame:
    """Emit one row per source and ``cell`` its radius may overlap: two on average, eight at most."""
    for axis in _AXES:
        bounds = (
            F.floor((F.col("source")[axis] + offset) / cell_size)
            for offset in (-chord, chord)
        )
        sources = sources.withColumn(axis, F.explode(F.sequence(*bounds)))
    return sources.withColumn("cell", F.struct(*_AXES)).drop(*_AXES)


def _find_dense_cells(
    binned_targets: DataFrame, cell_size: float, targets_per_cell: int
) -> DataFrame:
    """Return cells over the target limit, with their bounding ``box`` and non-empty ``children``."""
    point = F.col("point")
    axis_bounds = (
        F.struct(
            F.min(point[axis]).alias("low"), F.max(point[axis]).alias("high")
        ).alias(axis)
        for axis in _AXES
    )
    return (
        binned_targets.groupBy("scope", "cell")
        .agg(
            F.count("*").alias("n_targets"),
            F.struct(*axis_bounds).alias("box"),
            F.collect_set(_grid_cell(point, cell_size / _SPLIT_FACTOR)).alias(
                "children"
            ),
        )
        .filter(F.col("n_targets") > targets_per_cell)
        .drop("n_targets")
    )


def _match_bounding_boxes(
    candidates: DataFrame, dense_cells: DataFrame, chord: float
) -> tuple[DataFrame, DataFrame]:
    """Return the labels that fully cover each dense cell, and the candidates for its child cells."""
    min_dist_sq, max_dist_sq = _squared_box_distances(F.col("source"), F.col("box"))
    overlapping = truncate_lineage(
        skew_join(candidates, dense_cells, _CELL_KEY)
        .filter(min_dist_sq <= chord**2)
        .withColumn("covers", max_dist_sq <= chord**2)
        .drop("box")
    )
    label_key = (*_CELL_KEY, "label")
    covering_labels = overlapping.filter("covers").select(*label_key).distinct()
    child_candidates = (
        skew_join(
            overlapping.filter("NOT covers"), covering_labels, label_key, "left_anti"
        )
        .repartition(get_shuffle_partition_count(overlapping), "label", "source")
        .select("scope", "source", "label", F.explode("children").alias("cell"))
    )
    return covering_labels, truncate_lineage(child_candidates)


def _union_levels(levels: list[tuple[DataFrame, DataFrame]]) -> list[DataFrame]:
    """Union each side of the DataFrame pairs, tagging every row with its grid ``level``."""
    return [
        reduce(
            DataFrame.unionByName,
            (
                df.withColumn("level", F.lit(level))
                for level, df in enumerate(level_dfs)
            ),
        )
        for level_dfs in zip(*levels, strict=True)
    ]


def _match_sparse_cells(
    sparse_targets: DataFrame, candidates: DataFrame, chord: float
) -> DataFrame:
    """Return the distinct labels within the radius of each target in a sparse cell.

    Each label's sources are collected into one array before the join. This avoids duplicate labels,
    so the result can be aggregated before any shuffle. Only labels with too many sources for one
    array need a ``distinct``.
    """

    def is_within_radius(source: Column) -> Column:
        return (
            _squared_norm(F.col("point")[axis] - source[axis] for axis in _AXES)
            <= chord**2
        )

    label_key = [*_LEVEL_KEY, "label"]
    output_cols = ["scope", "point", "label"]
    source_counts = candidates.groupBy(label_key).count()
    hot_keys = truncate_lineage(
        source_counts.filter(F.col("count") > SOURCES_PER_LIST).drop("count")
    )
    has_hot_keys = not hot_keys.isEmpty()
    regular_candidates = (
        skew_join(candidates, hot_keys, label_key, "left_anti")
        if has_hot_keys
        else candidates
    )
    source_lists = regular_candidates.groupBy(label_key).agg(
        F.collect_list("source").alias("sources")
    )
    any_within_radius = F.when(
        F.size("sources") == 1, is_within_radius(F.col("sources")[0])
    ).otherwise(F.exists("sources", is_within_radius))
    repartitioned = truncate_lineage(
        source_lists.repartition(get_shuffle_partition_count(source_lists), *label_key)
    )
    regular_matches = (
        skew_join(repartitioned, sparse_targets, _LEVEL_KEY)
        .filter(any_within_radius)
        .select(output_cols)
    )
    if not has_hot_keys:
        return regular_matches
    hot_candidates = skew_join(candidates, hot_keys, label_key, "left_semi")
    hot_matches = skew_join(hot_candidates, sparse_targets, _LEVEL_KEY).filter(
        is_within_radius(F.col("source"))
    )
    return regular_matches.union(hot_matches.select(output_cols).distinct())


def _squared_norm(offsets: Iterable[Column]) -> Column:
    return sum(offset * offset for offset in offsets)


def _squared_box_distances(point: Column, box: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum squared distances from a point to a bounding box."""
    axis_offsets = [
        (box[axis]["low"] - point[axis], point[axis] - box[axis]["high"])
        for axis in _AXES
    ]
    return (
        _squared_norm(
            F.greatest(below, above, F.lit(0.0)) for below, above in axis_offsets
        ),
        _squared_norm(F.least(below, above) for below, above in axis_offsets),
    )
