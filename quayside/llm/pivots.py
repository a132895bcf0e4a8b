"""Find near-duplicate 64-bit fingerprints using pivot distance tables.

Each fingerprint gets a row of Hamming distances to a fixed set of pivots. By the triangle inequality,
the largest difference between two rows is a lower bound on the distance between their fingerprints.
Pairs are pruned on that bound, and the exact distance is computed only for the remaining candidates.

Searching one table for the whole corpus would be quadratic, so Spark first partitions the fingerprints
into *cells* of bounded size, each with its own table. With the bits split into d + 1 bands, fingerprints
within distance d match on at least one band, and so share the cell for that band's value. Oversized cells
are split recursively on the bits that still vary within them. No match is missed, regardless of data
size or skew.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from quayside.llm.arrays import splitmix64
from quayside.llm.workers import ship_package
from quayside.sources.scratch import Materialiser, materialise

NUM_PIVOTS = 32
CELL_SIZE = 1024


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    pivots: int = NUM_PIVOTS,
    cell_size: int = CELL_SIZE,
    keep: Materialiser = materialise,
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must be materialised, with a unique, non-null ``fingerprint`` column. Each cell emits
    its components as star graphs, so a cluster of near-duplicates never expands into all of its pairs.
    """
    if distance < 0 or pivots < 1 or cell_size < 1 << distance:
        raise ValueError(
            "the distance must not be negative, and needs a pivot and cells of 2 ** distance fingerprints"
        )
    ship_package(fingerprints.sparkSession)
    cells = (
        _partition_into_cells(fingerprints, distance, cell_size, keep)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_find_edges_in_cells, distance=distance, pivots=pivots),
        "left long, right long",
    )


def _partition_into_cells(
    fingerprints: DataFrame, distance: int, cell_size: int, keep: Materialiser
) -> DataFrame:
    """Return (``cell``, ``fingerprint``) rows. Each split fixes a fraction of the bits, so few rounds are needed."""
    bits = np.int64(1) << np.arange(64)
    band_masks = array(
        *[
            lit(int(bits[band_idx :: distance + 1].sum())).cast("long")
            for band_idx in range(distance + 1)
        ]
    )
    assignments = _split_cells(
        fingerprints.select(
            lit(0).alias("cell"), "fingerprint", band_masks.alias("bands")
        )
    )
    finished_dfs = []
    while True:
        varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats = assignments.groupBy("cell").agg(
            count("*").alias("size"), varying_mask.alias("varying")
        )
        oversized_cells = keep(
            cell_stats.filter(col("size") > cell_size).select(
                "cell", _build_band_masks(col("varying"), distance)
            )
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, assignments)
        finished_dfs.append(assignments.join(oversized_cells, "cell", "left_anti"))
        assignments = keep(_split_cells(assignments.join(oversized_cells, "cell")))


def _build_band_masks(varying_mask: Column, distance: int) -> Column:
    """Distribute the set bits of ``varying_mask`` round-robin across ``distance`` + 1 band masks."""
    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(band_idx: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, idx: idx % (distance + 1) == band_idx)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(distance)), build_mask).alias("bands")


def _split_cells(cells: DataFrame) -> DataFrame:
    exploded = cells.select("cell", "fingerprint", explode("bands").alias("band"))
    cell_id = xxhash64("cell", "band", col("fingerprint").bitwiseAND(col("band")))
    return exploded.select(cell_id.alias("cell"), "fingerprint")


def _find_edges_in_cells(
    batches: Iterator[pa.RecordBatch], distance: int, pivots: int
) -> Iterator[pa.RecordBatch]:
    pivot_values = splitmix64(np.arange(1, pivots + 1))
    for cells, fingerprints in _rebatch_by_cell(batches):
        pivot_distances = np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ pivot_values
        ).astype(np.int8)
        order = np.lexsort((pivot_distances[:, 0], cells))
        fingerprints = fingerprints[order]
        roots = np.arange(len(order))
        for left, right in _iter_candidate_pairs(
            cells[order], pivot_distances[order], distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= distance
            )
            roots = _union_sets(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"left": fingerprints[non_roots], "right": fingerprints[roots[non_roots]]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows so that no cell spans two batches. The input must be sorted by cell."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_cells, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_cells
    yield buffer


def _iter_candidate_pairs(
    cells: np.ndarray, pivot_distances: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same cell whose pivot distances all differ by at most ``distance``.

    Rows are sorted by cell and distance to the first pivot, so each scans ahead only while that stays in range.
    """
    left = np.arange(len(cells))
    for step in range(1, len(cells)):
        left = left[left + step < len(cells)]
        left = left[
            (cells[left + step] == cells[left])
            & (pivot_distances[left + step, 0] - pivot_distances[left, 0] <= distance)
        ]
        if not len(left):
            return
        candidates = left[
            np.abs(pivot_distances[left + step] - pivot_distances[left]).max(axis=1)
            <= distance
        ]
        yield candidates, candidates + step


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each element to the smallest member of its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
