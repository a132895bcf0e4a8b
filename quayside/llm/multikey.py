"""Multikey quicksort (Bentley and Sedgewick, 1997) of the rows of a byte matrix."""

import numpy as np

from quayside.llm.arrays import sizes_to_offsets, concat_ranges

WORD_BYTES = 8


def multikey_quicksort(
    strings: np.ndarray, group_sizes: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices that sort the rows, within consecutive groups of ``group_sizes`` rows if given.

    The row width must be a multiple of eight. Each range is partitioned three ways on one eight-byte word
    of a pivot. Smaller and larger rows stay at that word while equal rows advance to the next, so common
    prefixes are never compared again. All active ranges are partitioned in a single vectorized pass.
    """
    num_rows = len(strings)
    num_words = strings.shape[1] // WORD_BYTES
    keys = np.ascontiguousarray(
        np.ascontiguousarray(strings).view(">u8").T, np.uint64
    ).ravel()
    sizes = np.array([num_rows]) if group_sizes is None else group_sizes
    starts, depths = sizes_to_offsets(sizes)[:-1], np.zeros(len(sizes), np.int64)
    order, rows = np.arange(num_rows), np.arange(num_rows)
    rng = np.random.default_rng(0)
    while True:
        # ``rows`` holds the concatenated row indices of the ranges; ``starts`` holds each range's output offset.
        is_active = (sizes > 1) & (depths < num_words)
        finished_ranges = np.flatnonzero(~is_active & (sizes > 0))
        if len(finished_ranges):
            finished_idx = concat_ranges(
                sizes_to_offsets(sizes)[finished_ranges], sizes[finished_ranges]
            )
            order[concat_ranges(starts[finished_ranges], sizes[finished_ranges])] = (
                rows[finished_idx]
            )
            rows = np.delete(rows, finished_idx)
        if not len(rows):
            return order
        starts, sizes, depths = (
            values.compress(is_active) for values in (starts, sizes, depths)
        )

        offsets = sizes_to_offsets(sizes)[:-1]
        current_keys = keys.take(rows + np.repeat(depths * num_rows, sizes))
        sample_a, sample_b, sample_c = current_keys.take(
            offsets + (rng.random((3, 1)) * sizes).astype(np.int64)
        )
        pivots = np.repeat(
            np.clip(
                sample_c, np.minimum(sample_a, sample_b), np.maximum(sample_a, sample_b)
            ),
            sizes,
        )
        partition_masks = [
            current_keys < pivots,
            current_keys == pivots,
            current_keys > pivots,
        ]
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64)
            for mask in partition_masks[:2]
        )
        rows = np.concatenate([rows.compress(mask) for mask in partition_masks])
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + 1, depths])


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's common prefix with the previous row, or -1 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    prefix_lengths = mismatches.argmax(axis=1)
    prefix_lengths[:1] = -1
    return prefix_lengths
