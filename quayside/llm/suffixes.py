"""Suffix records shuffled by ``suffix_dedup``, and the per-task operations on them.

A *window* is a substring of ``length`` bytes. Shuffling one per position would multiply the corpus size by
that length, so each window is keyed by its *anchor* (minimizer): the position in the window where the hash
of the next ``head`` bytes is smallest. Equal windows have their anchors at the same offset, and adjacent
windows usually share an anchor. One record therefore represents dozens of windows. It stores the suffix
starting at the anchor (``after``), the preceding bytes in reverse (``before``), and the range of the anchor's
offsets within its windows (``least`` to ``most``). Every window in the corpus belongs to exactly one record.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import sizes_to_offsets, parent_indices, runs
from quayside.llm.multikey import WORD_BYTES, common_prefix_lengths, multikey_quicksort

_SEGMENT_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SIGN_BIT = np.uint64(1 << 63)


@dataclass(frozen=True)
class SuffixLayout:
    length: int
    head: int

    def __post_init__(self):
        if not WORD_BYTES <= self.head < self.length < 1 << _SEGMENT_BITS:
            raise ValueError(
                f"a head needs {WORD_BYTES} bytes or more, and a window more than that but under 65,536"
            )

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within a window."""
        return self.length - self.head

    @property
    def dtype(self) -> np.dtype:
        """The record dtype, laid out so that raw bytes sort by text and then by corpus position."""
        after_width, before_width = (
            -(-size // WORD_BYTES) * WORD_BYTES for size in (self.length, self.reach)
        )
        text_fields = [
            ("after", "u1", (after_width,)),
            ("before", "u1", (before_width,)),
            ("least", ">u2"),
            ("most", ">u2"),
        ]
        return np.dtype(
            [*text_fields, ("doc", ">u8"), ("twin", ">i8"), ("anchor", ">u4")]
        )

    def heads(self, records: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(records["after"][:, : self.head]).view(
            f"S{self.head}"
        )[:, 0]

    def records(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        tiebreakers: np.ndarray,
        downsample_factor: int = 1,
    ) -> Iterator[np.ndarray]:
        """Yield the records for a ragged array of texts, one bounded-size segment at a time.

        When sampling, only the first ``1 / downsample_factor`` of each segment is read.
        """
        dtype = self.dtype
        after_width = dtype["after"].shape[0]
        before_width = dtype["before"].shape[0]
        # Zero out bytes that fall outside all of a record's windows, so they need no storage.
        masks = sliding_window_view(
            np.repeat(np.uint8([255, 0]), after_width), after_width
        )[::-1]
        for start in range(0, len(data) - self.length + 1, 1 << _SEGMENT_BITS):
            segment = data[
                start : start
                + (1 << _SEGMENT_BITS) // downsample_factor
                + self.length
                - 1
            ]
            window_anchors = self._anchors(segment)
            text_ends = (
                offsets[
                    np.searchsorted(offsets, start, "right") : np.searchsorted(
                        offsets, start + len(segment)
                    )
                ]
                - start
            )
            for end in np.unique(text_ends).tolist():
                window_anchors[max(end - self.length + 1, 0) : end] = -1
            run_starts, run_lengths = runs(window_anchors)
            run_starts, run_lengths = (
                run_starts[window_anchors[run_starts] >= 0],
                run_lengths[window_anchors[run_starts] >= 0],
            )
            anchors = window_anchors[run_starts]
            max_offsets = anchors - run_starts
            min_offsets = max_offsets - run_lengths + 1
            text_indices = np.searchsorted(offsets, start + anchors, "right") - 1

            padded = np.pad(segment, (before_width, after_width))
            records = np.empty(len(anchors), dtype)
            records["after"] = (
                sliding_window_view(padded, after_width)[before_width + anchors]
                & masks[self.length - min_offsets]
            )
            reversed_windows = sliding_window_view(padded[::-1].copy(), before_width)
            records["before"] = (
                reversed_windows[len(segment) + after_width - anchors]
                & masks[max_offsets, :before_width]
            )
            records["least"], records["most"], records["anchor"] = (
                min_offsets,
                max_offsets,
                start + anchors - offsets[text_indices],
            )
            records["doc"], records["twin"] = (
                doc_ids[text_indices].view(np.uint64) ^ _SIGN_BIT,
                tiebreakers[text_indices],
            )
            yield records

    def window_counts(
        self, records: np.ndarray, skewed_heads: np.ndarray
    ) -> np.ndarray:
        """Return each record's split count: one per window if its head is in ``skewed_heads``, otherwise 1."""
        heads = self.heads(records)
        is_skewed = np.searchsorted(skewed_heads, heads, "right") > np.searchsorted(
            skewed_heads, heads
        )
        return np.where(
            is_skewed, records["most"].astype(np.int64) - records["least"] + 1, 1
        )

    def split(
        self, records: np.ndarray, counts: np.ndarray, step: int = 1
    ) -> np.ndarray:
        """Split records by the counts from ``window_counts`` and return every ``step``-th result."""
        if step == 1 and counts.sum() == len(records):
            return records
        split_offsets = sizes_to_offsets(counts)
        output_indices = np.arange(0, split_offsets[-1], step)
        source_indices = np.searchsorted(split_offsets, output_indices, "right") - 1
        splits = records.take(source_indices)
        split_rows = np.flatnonzero(counts[source_indices] > 1)
        anchor_offsets = (
            splits["least"][split_rows]
            + (output_indices - split_offsets[source_indices])[split_rows]
        )
        splits["least"][split_rows] = splits["most"][split_rows] = anchor_offsets
        splits["after"][split_rows] *= (
            np.arange(splits["after"].shape[1]) < self.length - anchor_offsets[:, None]
        )
        splits["before"][split_rows] *= (
            np.arange(splits["before"].shape[1]) < anchor_offsets[:, None]
        )
        return splits

    def pack(self, records: np.ndarray) -> tuple[bytes, bytes]:
        """Compress records into two buffers: byte-transposed numeric fields, and text without padding."""
        raw_bytes = records.view(np.uint8).reshape(len(records), -1)
        texts = np.hstack([records["before"][:, ::-1], records["after"]])
        numeric_bytes = raw_bytes[:, texts.shape[1] :].T.tobytes()
        return zstandard.compress(numeric_bytes), zstandard.compress(
            texts[self._used(records)]
        )

    def unpack(
        self, numeric_buffers: Sequence[bytes], text_buffers: Sequence[bytes]
    ) -> np.ndarray:
        """Decompress multiple ``pack`` outputs into a single record array."""
        after_width = self.dtype["after"].shape[0]
        before_width = self.dtype["before"].shape[0]
        numeric_width = self.dtype.itemsize - after_width - before_width
        byte_planes = np.hstack(
            [
                np.frombuffer(zstandard.decompress(buffer), np.uint8).reshape(
                    numeric_width, -1
                )
                for buffer in numeric_buffers
            ]
        )
        records = np.empty(byte_planes.shape[1], self.dtype)
        records.view(np.uint8).reshape(len(records), -1)[
            :, -numeric_width:
        ] = byte_planes.T
        padded = np.zeros((len(records), before_width + after_width), np.uint8)
        padded[self._used(records)] = np.frombuffer(
            b"".join(map(zstandard.decompress, text_buffers)), np.uint8
        )
        records["before"], records["after"] = (
            padded[:, before_width - 1 :: -1],
            padded[:, before_width:],
        )
        return records

    def repeats(self, records: np.ndarray) -> pa.RecordBatch:
        """Sort a bucket and return the span of each run of windows that duplicate earlier ones."""
        records = records.take(multikey_quicksort(records["after"]))
        forward_lcp = common_prefix_lengths(records["after"])
        shared_head_rows = np.flatnonzero(_max_neighbour_lcp(forward_lcp) >= self.head)
        records, forward_lcp = (
            records.take(shared_head_rows),
            forward_lcp[shared_head_rows],
        )

        # Within each group of records that share a head, sort again by the preceding bytes.
        backward_order = multikey_quicksort(
            records["before"], runs(np.cumsum(forward_lcp < self.head))[1]
        )
        backward_lcp = np.where(
            forward_lcp < self.head,
            -1,
            common_prefix_lengths(records["before"][backward_order]),
        )
        backward_ranks = np.argsort(backward_order)
        min_offsets = np.maximum(
            records["least"], self.length - _max_neighbour_lcp(forward_lcp)
        )
        max_offsets = np.minimum(
            records["most"], _max_neighbour_lcp(backward_lcp)[backward_ranks]
        )
        candidates = np.flatnonzero(min_offsets <= max_offsets)
        candidates = candidates[
            np.lexsort(
                [records[name][candidates] for name in ("anchor", "twin", "doc")]
            )
        ]
        min_offsets = min_offsets[candidates]
        max_offsets = max_offsets[candidates]

        # Windows are equal if their records share a long enough prefix in both directions. Keep the first occurrence.
        duplicate_mask = np.zeros((len(candidates), self.reach + 3), np.int8)
        for offset in range(self.reach + 1):
            active_rows = np.flatnonzero(
                (min_offsets <= offset) & (offset <= max_offsets)
            )
            forward_groups = _assign_prefix_group_ids(
                forward_lcp, self.length - offset
            )[candidates[active_rows]]
            backward_groups = _assign_prefix_group_ids(backward_lcp, offset)[
                backward_ranks[candidates[active_rows]]
            ]
            _, first_indices = np.unique(
                forward_groups * len(records) + backward_groups, return_index=True
            )
            duplicate_mask[np.delete(active_rows, first_indices), offset + 1] = 1

        transitions = np.diff(duplicate_mask)
        (run_rows, run_starts), (_, run_ends) = np.nonzero(transitions > 0), np.nonzero(
            transitions < 0
        )
        doc_ids, tiebreakers, anchors = (
            records[name][candidates[run_rows]] for name in ("doc", "twin", "anchor")
        )
        return pa.record_batch(
            {
                "doc": (doc_ids ^ _SIGN_BIT).view(np.int64),
                "twin": tiebreakers.astype(np.int64),
                "start": anchors - run_ends + 1,
                "end": anchors - run_starts + self.length,
            }
        )

    def _used(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of each record's text bytes, in forward order, that fall within one of its windows."""
        positions = np.arange(
            -records["before"].shape[1], records["after"].shape[1], dtype=np.int32
        )
        min_offsets, max_offsets = (
            records[name].astype(np.int32)[:, None] for name in ("least", "most")
        )
        return (positions >= -max_offsets) & (positions < self.length - min_offsets)

    def _anchors(self, segment: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each position, breaking hash ties by leftmost position."""
        words = np.ndarray(
            len(segment) - WORD_BYTES + 1, "<u8", segment, strides=1
        ).copy()
        num_heads = len(segment) - self.head + 1
        keys = np.zeros(num_heads, np.uint64)
        for shift in [
            *range(0, self.head - WORD_BYTES, WORD_BYTES),
            self.head - WORD_BYTES,
        ]:
            keys ^= words[shift : shift + num_heads]
            keys *= _HASH_MULTIPLIER
        position_mask = np.uint64((2 << _SEGMENT_BITS) - 1)
        keys &= ~position_mask
        keys |= np.arange(num_heads, dtype=np.uint64)
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            keys = np.minimum(keys[:-step], keys[step:])
            window_size += step
        return (keys & position_mask).view(np.int64)


def as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(f"S{records.dtype.itemsize}")


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix (LCP) that each sorted string shares with any other."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _assign_prefix_group_ids(lcp: np.ndarray, prefix_length: int) -> np.ndarray:
    """Assign the same group id to sorted strings that share their first ``prefix_length`` bytes."""
    return parent_indices(np.diff(np.flatnonzero(lcp < prefix_length), append=len(lcp)))
