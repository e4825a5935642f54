"""Find connected components of similar items, given that every similar pair shares a bucket.

Candidate pairs are never materialised. Each bucket is partitioned into tiles of bounded size. A task
compares the items of a tile in memory and emits only enough links to connect them.

1. The bucket's pivot (the item with the minimum id) is replicated to each of its tiles. This connects
   a near-duplicate cluster of any size in linear time and resolves every single-tile bucket.
2. In larger buckets that still have multiple groups, items outside the largest group are compared
   with all others, block by block. This guarantees that every similar pair is connected.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.llm.arrays import mark_run_starts, unpack_binary
from domewatch.operators.components import EDGES_PER_BATCH, connected_components
from domewatch.operators.skew import get_shuffle_partition_count, skew_join
from domewatch.workspace import scratch_tables

IsNear = Callable[[int], np.ndarray]
"""Returns a mask of the items in a tile that are similar to the item at the given index."""

Comparison = Callable[[np.ndarray, np.ndarray], IsNear]
"""Builds a tile's ``IsNear`` function from its payload bytes and offsets."""


def find_similarity_groups(
    memberships: DataFrame, items: DataFrame, comparison: Comparison, block_size: int
) -> DataFrame:
    """Assign a ``group`` to each ``id`` that is similar to another, labelled by one member's id.

    ``memberships`` has one ``(bucket, id, size)`` row per item and bucket, and ``items`` has one
    ``(id, payload)`` row per item. The sizes in a block sum to approximately ``block_size``.
    """
    n_blocks = F.ceil(F.sum("size") / block_size).alias("n_blocks")
    with scratch_tables(memberships.sparkSession) as materialise:
        buckets = materialise(
            memberships.groupBy("bucket").agg(F.min("id").alias("pivot"), n_blocks)
        )
        tiles = _build_star_tiles(skew_join(memberships, buckets, ["bucket"]))
        star_links = materialise(_find_links(tiles, items, comparison))
        groups = _links_to_groups(star_links)

        large_buckets = buckets.filter("n_blocks > 1").select("bucket")
        if large_buckets.isEmpty():
            return groups
        labelled = materialise(
            _with_group_labels(
                skew_join(memberships, large_buckets, ["bucket"], "left_semi"), groups
            )
        )
        tiles = _build_cross_tiles(
            skew_join(
                labelled, _find_multi_group_buckets(labelled, block_size), ["bucket"]
            )
        )
        cross_links = materialise(_find_links(tiles, items, comparison))
        return (
            groups
            if cross_links.isEmpty()
            else _links_to_groups(star_links.union(cross_links))
        )


def propagate_group_min(
    items: DataFrame, groups: DataFrame, value_col: str
) -> DataFrame:
    """Replace each item's ``value_col`` with the minimum value in its group."""
    members = items.select("id", value_col).join(groups, "id")
    group_mins = members.groupBy("group").agg(F.min(value_col).alias("smallest"))
    replacements = skew_join(groups, group_mins, ["group"]).drop("group")
    joined_df = items.join(replacements, "id", "left")
    return joined_df.withColumn(value_col, F.coalesce("smallest", value_col)).drop(
        "smallest"
    )


def _links_to_groups(links: DataFrame) -> DataFrame:
    """Return the connected components of ``links`` as ``(id, group)`` rows.

    Small files are coalesced because full batches of links contract the graph the most per pass.
    """
    n_partitions = max(1, math.ceil(links.count() / EDGES_PER_BATCH))
    return connected_components(links.coalesce(n_partitions)).toDF("id", "group")


def _with_group_labels(memberships: DataFrame, groups: DataFrame) -> DataFrame:
    return memberships.join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(n_blocks_col))


def _build_star_tiles(memberships: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the bucket's pivot to each tile.

    Buckets with the same pivot share tiles because their items mostly overlap.
    """
    is_pivot = F.col("id") == F.col("pivot")
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    blocks = F.when(is_pivot, all_blocks).otherwise(F.array(_block_id("n_blocks")))
    return (
        memberships.withColumn("block", F.explode(blocks))
        .select(
            F.xxhash64("pivot", "block").alias("tile"), "id", is_pivot.alias("leads")
        )
        .distinct()
        .withColumn("group", F.col("id"))
    )


def _find_multi_group_buckets(labelled: DataFrame, block_size: int) -> DataFrame:
    """Return the buckets that contain multiple groups.

    ``main`` is the largest group, ``n_main`` is its block count, and ``n_rest`` is the block count
    of the remaining groups combined.
    """
    group_sizes = labelled.groupBy("bucket", "group").agg(F.sum("size").alias("size"))
    buckets = group_sizes.groupBy("bucket").agg(
        F.max_by("group", "size").alias("main"),
        F.ceil(F.max("size") / block_size).alias("n_main"),
        F.ceil((F.sum("size") - F.max("size")) / block_size).alias("n_rest"),
    )
    return buckets.filter("n_rest > 0")


def _build_cross_tiles(memberships: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both belong to its main group."""
    in_main = F.col("group") == F.col("main")
    block = F.when(in_main, F.col("n_rest") + _block_id("n_main")).otherwise(
        _block_id("n_rest")
    )
    n_other_blocks = F.col("n_rest") + F.when(in_main, 0).otherwise(F.col("n_main"))
    other_block = F.col("other")
    tile = F.xxhash64(
        "bucket", F.least(block, other_block), F.greatest(block, other_block)
    )
    return (
        memberships.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        .filter(block != other_block)
        .select(tile.alias("tile"), "id", in_main.alias("leads"), "group")
    )


def _find_links(
    tiles: DataFrame, items: DataFrame, comparison: Comparison
) -> DataFrame:
    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            groups = batch["group"].to_numpy().copy()
            payloads, offsets = unpack_binary(batch["payload"])
            starts = np.flatnonzero(mark_run_starts(batch["tile"].to_numpy())).tolist()
            links = []
            for start, stop in zip(starts, [*starts[1:], len(groups)], strict=True):
                tile_offsets = offsets[start : stop + 1]
                is_similar = comparison(
                    payloads[tile_offsets[0] : tile_offsets[-1]],
                    tile_offsets - tile_offsets[0],
                )
                links.extend(_iter_spanning_links(groups[start:stop], is_similar))
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    return (
        tiles.join(items, "id")
        .select("tile", "leads", "group", "payload")
        .repartition(get_shuffle_partition_count(tiles), "tile")
        .sortWithinPartitions("tile", F.desc("leads"))
        .mapInArrow(link_tiles, "a long, b long")
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _iter_spanning_links(
    groups: np.ndarray, is_similar: IsNear
) -> Iterator[tuple[int, int]]:
    """Yield links that connect all groups with similar items, merging ``groups`` in place.

    Later items in the first item's group are skipped: any similar item outside that group finds
    them in its own iteration.
    """
    for i in range(len(groups)):
        group = int(groups[i])
        if i and group == groups[0]:
            continue
        if similar_groups := set(groups[is_similar(i)].tolist()) - {group}:
            groups[np.isin(groups, list(similar_groups))] = group
            yield from ((group, other) for other in similar_groups)
