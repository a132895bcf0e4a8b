"""NumPy views of Arrow batches, and arithmetic on ragged arrays, for use inside tasks.

A ragged array is its values end to end, with ``offsets``: item i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1 << 12


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, of at most ``size`` bytes unless one text alone is larger."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(fitting, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries as a ragged array. Null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def normalize_code_points(
    texts: list[str], in_word: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points as a ragged array, with a space around each text and for what is in no word."""
    points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    table = np.bincount(points)
    for point in np.flatnonzero(table).tolist():
        table[point] = ord(chr(point).lower()[0]) if in_word(chr(point)) else SPACE
    return table[points], sizes_to_offsets([len(text) + 2 for text in texts])


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each value of a ragged array, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs. Sorts ``values`` in place."""
    values.sort()
    starts, sizes = runs(values)
    return values[starts], sizes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each integer: the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)
