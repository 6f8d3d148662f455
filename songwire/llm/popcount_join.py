"""Cluster 64-bit fingerprints by Hamming distance using a segment-popcount embedding.

Each fingerprint maps to a point whose coordinates are the popcounts of its 32 two-bit segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between points is a lower
bound on the Hamming distance, and a range join on the points has no false negatives.

A single 32-dimensional grid would have far too many neighbouring cells to search. Instead, the
coordinates are split into bands. Points within distance r differ in at most r bands, so they share
a cell in at least one of the unit grids that exclude r bands. Candidate pairs in each cell are
filtered by Manhattan distance, then verified by exact Hamming distance.
"""

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm.arrays import find_run_offsets
from songwire.llm.staging import temporary_tables, written
from songwire.operators.graphs import connected_components, relabel
from songwire.operators.lookup import join_lookup_table
from songwire.storage.scratch import checkpoint_with_metrics

NUM_SEGMENTS = 32

_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_SEGMENT_MATCH_PROBABILITY = 3 / 8
# Shuffling one row costs about as much as comparing this many pairs.
_PAIRS_PER_ROW = 100
_MAX_PENDING_EDGES = 1 << 19


def embed_fingerprint(fingerprint: Column) -> Column:
    """Map a fingerprint to a point by replacing each segment with its unary-encoded popcount. The
    Manhattan distance between two points is then the number of bits in which they differ.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def build_grid_masks(num_bands: int, radius: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the coordinates that the grid includes."""
    masks = [
        sum(
            0b11 << 2 * segment
            for segment in range(NUM_SEGMENTS)
            if segment % num_bands not in excluded
        )
        for excluded in itertools.combinations(range(num_bands), radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def choose_band_count(num_points: int, radius: int) -> int:
    """Return the band count with the lowest estimated cost. More bands produce more grids with
    sparser cells; the choice does not affect which pairs are found."""

    def estimate_cost(num_bands: int) -> float:
        pairs_per_point = (
            num_points
            / 2
            * _SEGMENT_MATCH_PROBABILITY
            ** (NUM_SEGMENTS * (num_bands - radius) / num_bands)
        )
        return math.comb(num_bands, radius) * (_PAIRS_PER_ROW + pairs_per_point)

    return min(range(radius + 2, NUM_SEGMENTS + 1), key=estimate_cost)


def hamming_components(
    fingerprints_df: DataFrame, radius: int, tile_size: int = 1024
) -> DataFrame:
    """Label each distinct ``fingerprint`` with its connected ``component``.

    Edges connect fingerprints within Hamming distance ``radius``. A cluster of near-duplicates has
    quadratically many edges, so each task emits only a spanning forest. A first pass at half the
    radius, on much finer grids, connects the dense core of each cluster. The second pass compares
    only fingerprints that are still in different components.
    """
    with temporary_tables(fingerprints_df.sparkSession) as materialize:
        distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
        num_bands = choose_band_count(distinct_df.count(), radius)
        points_df = distinct_df.withColumn("component", F.col("fingerprint"))
        for pass_radius in sorted({radius // 2, radius} - {0}):
            tiles_df = _split_cells_into_tiles(
                _assign_grid_cells(points_df, build_grid_masks(num_bands, pass_radius)),
                tile_size,
                materialize,
            )
            components = connected_components(
                materialize(_find_spanning_edges(tiles_df, pass_radius))
            )
            points_df = materialize(relabel(points_df, "component", components))
        return written(points_df)


def _assign_grid_cells(points_df: DataFrame, masks: list[int]) -> DataFrame:
    """Assign each point to one cell per grid. Cell hash collisions only add candidate pairs."""
    exploded_df = points_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<bigint>"))
    )
    cell_coords = embed_fingerprint(F.col("fingerprint")).bitwiseAND(F.col("mask"))
    return exploded_df.select(
        F.xxhash64("mask", cell_coords).alias("cell"), "fingerprint", "component"
    )


def _split_cells_into_tiles(
    cells_df: DataFrame, tile_size: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each cell to a tile, salting oversized cells into blocks with one tile per block pair.

    An oversized cell's largest component occupies the last blocks, which are not paired with each
    other. An already connected cluster therefore has linear cost, and none if it is alone in a cell.
    """
    oversized_cells = checkpoint_with_metrics(
        materialize(cells_df.groupBy("cell").count().filter(F.col("count") > tile_size))
    )
    if not oversized_cells.rows:
        return cells_df.selectExpr("cell AS tile", "component", "fingerprint")
    layouts_df = (
        join_lookup_table(cells_df, oversized_cells.select("cell"), ["cell"], "semi")
        .groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .selectExpr(
            "cell",
            "largest.component AS largest",
            f"ceil((total - largest.count) / {tile_size}) AS mixed_blocks",
            f"ceil(largest.count / {tile_size}) AS joined_blocks",
        )
    )
    with_layout_df = join_lookup_table(
        cells_df, checkpoint_with_metrics(layouts_df), ["cell"]
    )
    in_largest = F.col("component").eqNullSafe(F.col("largest"))
    mixed_blocks = F.coalesce("mixed_blocks", F.lit(1))
    connected_blocks = F.coalesce("joined_blocks", F.lit(0))
    salt = F.xxhash64("fingerprint")
    block_id = F.when(
        in_largest, mixed_blocks + F.pmod(salt, connected_blocks)
    ).otherwise(F.pmod(salt, mixed_blocks))
    num_paired_blocks = F.when(in_largest, mixed_blocks).otherwise(
        mixed_blocks + connected_blocks
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return (
        with_layout_df.filter(mixed_blocks > 0)
        .withColumn("own", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .filter("largest IS NULL OR own != other")
        .select(tile.alias("tile"), "component", "fingerprint")
    )


def _find_spanning_edges(tiles_df: DataFrame, radius: int) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [buffered_rows, [column.to_numpy() for column in batch.columns]]
            )
            last_tile_start = np.searchsorted(rows[0], rows[0, -1])
            yield _connect_tile_components(*rows[:, :last_tile_start], radius)
            buffered_rows = rows[:, last_tile_start:]
        yield _connect_tile_components(*buffered_rows, radius)

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile", "component")
        .withColumn("point", embed_fingerprint(F.col("fingerprint")))
        .mapInArrow(find_partition_edges, "a BIGINT, b BIGINT")
    )


def _connect_tile_components(
    tile: np.ndarray,
    component: np.ndarray,
    fingerprint: np.ndarray,
    point: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    """Run union-find and return an edge from each merged component to its root (smallest label)."""
    labels, node = np.unique(component, return_inverse=True)
    root = np.arange(len(labels))
    for left, right in _find_pairs_within_radius(
        tile, component, fingerprint, point, radius
    ):
        left, right = root[node[left]], root[node[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
    is_merged = root != np.arange(len(labels))
    return pa.record_batch({"a": labels[is_merged], "b": labels[root[is_merged]]})


def _find_pairs_within_radius(
    tile: np.ndarray,
    component: np.ndarray,
    fingerprint: np.ndarray,
    point: np.ndarray,
    radius: int,
) -> Iterator[np.ndarray]:
    """Yield bounded batches of same-tile, cross-component row index pairs within ``radius``."""

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        offsets = find_run_offsets(*columns)
        return np.repeat(offsets[1:], np.diff(offsets))

    def filter_by_radius(values: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        differing_bits = (values[pairs[0]] ^ values[pairs[1]]).view(np.uint64)
        return pairs.compress(np.bitwise_count(differing_bits) <= radius, axis=1)

    tile_end = get_run_ends(tile)
    pairs = np.stack([np.arange(len(tile)), get_run_ends(tile, component)])
    pending_pairs, num_pending = [], 0
    while (pairs := pairs.compress(pairs[1] < tile_end[pairs[0]], axis=1)).size:
        pending_pairs.append(
            filter_by_radius(fingerprint, filter_by_radius(point, pairs))
        )
        num_pending += pending_pairs[-1].shape[1]
        if num_pending > _MAX_PENDING_EDGES:
            yield np.hstack(pending_pairs)
            pending_pairs, num_pending = [], 0
        pairs[1] += 1
    if num_pending:
        yield np.hstack(pending_pairs)
