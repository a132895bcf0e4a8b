"""Pack documents into fixed-length token sequences with balanced attention cost.

With intra-document attention, the cost of a sequence has a linear and a quadratic term in its chunk
lengths, so sequences with the same token count can take very different amounts of time. Chunks are
therefore assigned longest first, each to the lowest-cost sequence with enough remaining capacity.

Each document is split into sequence-length chunks plus a remainder. Chunks are hash-partitioned into
*pools* of bounded size, which mixes sources and spreads out long documents. Each pool is packed
independently into the minimum number of sequences, so its total padding is less than one sequence. A
chunk that fits in no sequence is split again to fill the one with the most remaining capacity.

A null or empty text produces only the end-of-document token. Every row is packed, including duplicates
and rows with a null id. Ties in length or cost go to the earlier chunk or sequence. Only ``doc_id`` and
``text`` are read, and empty input produces no chunks.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.arrays import iter_block_slices, parent_indices, concat_ranges
from quayside.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, pack_token_ids
from quayside.llm.workers import ship_package

SEQUENCE_TOKENS = 2048
POOL_BYTES = 8 << 20

_CHUNK_SCHEMA = "doc_id long, doc_tokens long, start long, ids binary"
_ENCODE_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class AttentionCost:
    """Chunk cost model. Defaults fit a 1024-wide transformer: causal attention is half the cost at 12 * 1024 tokens."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def of(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """Assignment of ``length`` tokens of chunk ``piece``, starting at ``skipped``, to ``offset`` in ``sequence``."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    cost_model: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk. Every token belongs to exactly one chunk.

    ``start`` is the chunk's token offset in its document, which has ``doc_tokens`` tokens in total. ``ids``
    holds its ``length`` token ids as little-endian uint32. ``offset`` is its position in sequence
    ``sequence_id``, whose upper 32 bits are the pool id. Each pool holds about ``pool_bytes`` of text.
    """
    if capacity < 1 or pool_bytes < 1:
        raise ValueError("sequences and pools must have room for a token")
    ship_package(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], _ENCODE_BATCH_BYTES):
                yield _tokenize_and_chunk(
                    batch[block], broadcast_vocabulary.value, capacity
                )
                # Arrow's allocator would otherwise retain each block's large buffers for the worker's lifetime.
                pa.default_memory_pool().release_unused()

    def pack_pool(
        pool_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = pool_key[0].as_py() << 32
        for chunks in _rebatch_by_bytes(
            batches, 2 * TOKEN_ID_DTYPE.itemsize * pool_bytes
        ):
            packed = _pack_chunks(chunks, capacity, cost_model, next_sequence_id)
            next_sequence_id = pc.max(packed["sequence_id"]).as_py() + 1
            yield packed

    return (
        texts.mapInArrow(chunk_documents, _CHUNK_SCHEMA)
        .withColumn(
            "pool",
            pmod(
                xxhash64("doc_id", "start", "ids"), lit(total_bytes // pool_bytes + 1)
            ),
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool, f"{_CHUNK_SCHEMA}, length long, sequence_id long, offset long"
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the chunk ``lengths`` for the attention mask."""
    sorted_chunks = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids")))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sorted_chunks.toDF("sequence_id", "pieces").select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def plan_balanced_packing(
    lengths: Sequence[int], capacity: int, cost_model: AttentionCost
) -> Iterator[Placement]:
    """Assign chunks of at most ``capacity`` tokens to the minimum number of sequences, in O(n log n) time."""
    pending = [(-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Chunk lengths never increase, so a sequence without enough space waits in ``fill_heap`` until they fit.
    cost_heap = [
        (0.0, sequence_idx, 0) for sequence_idx in range(-(-sum(lengths) // capacity))
    ]
    fill_heap: list[tuple[int, float, int]] = []
    while pending:
        neg_length, chunk_idx, chunk_offset = heapq.heappop(pending)
        length = -neg_length
        while fill_heap and (fill_heap[0][0] + length <= capacity or not cost_heap):
            used_tokens, sequence_cost, sequence_idx = heapq.heappop(fill_heap)
            heapq.heappush(cost_heap, (sequence_cost, sequence_idx, used_tokens))
        sequence_cost, sequence_idx, used_tokens = heapq.heappop(cost_heap)
        placed_tokens = min(length, capacity - used_tokens)
        yield Placement(
            chunk_idx, chunk_offset, placed_tokens, sequence_idx, used_tokens
        )
        heapq.heappush(
            fill_heap,
            (
                used_tokens + placed_tokens,
                sequence_cost + cost_model.of(placed_tokens),
                sequence_idx,
            ),
        )
        if placed_tokens < length:
            heapq.heappush(
                pending,
                (placed_tokens - length, chunk_idx, chunk_offset + placed_tokens),
            )


def _tokenize_and_chunk(
    docs: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> pa.RecordBatch:
    ids, offsets = vocabulary.encode(docs["text"])
    token_counts = np.diff(offsets)
    chunk_counts = -(-token_counts // capacity)
    doc_idx = parent_indices(chunk_counts)
    start = concat_ranges(0, chunk_counts) * capacity
    token_buffers = pack_token_ids(
        ids, np.append(offsets[doc_idx] + start, len(ids))
    ).cast(pa.binary())
    doc_ids = docs["doc_id"].take(doc_idx)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "doc_tokens": token_counts[doc_idx],
            "start": start,
            "ids": token_buffers,
        }
    )


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_bytes``. A pool fits in one unless skewed by duplicate rows."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    yield pa.Table.from_batches(buffer)


def _pack_chunks(
    chunks: pa.Table, capacity: int, cost_model: AttentionCost, first_sequence_id: int
) -> pa.RecordBatch:
    # Row order is not guaranteed, so sort to keep packing deterministic across task retries.
    order = pc.sort_indices(
        chunks,
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")],
    )
    token_buffers = chunks["ids"].to_numpy()[order.to_numpy()]
    placements = list(
        plan_balanced_packing(
            [len(buffer) // TOKEN_ID_DTYPE.itemsize for buffer in token_buffers],
            capacity,
            cost_model,
        )
    )
    ids = [
        token_buffers[p.piece][TOKEN_ID_DTYPE.itemsize * p.skipped :][
            : TOKEN_ID_DTYPE.itemsize * p.length
        ]
        for p in placements
    ]
    chunk_idx, chunk_offset, length, sequence_idx, sequence_offset = np.array(
        placements
    ).T
    metadata = (
        chunks.drop_columns("ids")
        .take(order.take(chunk_idx))
        .combine_chunks()
        .to_batches()[0]
    )
    return pa.record_batch(
        {
            "doc_id": metadata["doc_id"],
            "doc_tokens": metadata["doc_tokens"],
            "start": metadata["start"].to_numpy() + chunk_offset,
            "ids": pa.array(ids, pa.binary()),
            "length": length,
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": sequence_offset,
        }
    )
