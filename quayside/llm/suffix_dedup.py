"""Exact substring deduplication (Lee et al., 2022), using a sample sort of the corpus's suffixes.

Texts are treated as UTF-8 bytes. A byte is removed if it lies in a substring of ``length`` bytes that also
starts earlier: in a document with a smaller id, or earlier in the same one. Matches never cross documents,
may overlap, and are evaluated against the original input.

1. A sample of the suffixes (see ``suffixes``) is sorted, and evenly spaced ones become *splitters*.
2. Suffixes are range-partitioned by prefix. If a prefix is frequent enough to skew a bucket, its suffixes
   are split into individual windows, which are partitioned by their full content and then by corpus
   position, so that even a window with a billion copies is spread over many buckets.
3. Each bucket is sorted by multikey quicksort, and adjacent suffixes are compared. A splitter is the last
   suffix of its bucket, and is also added to the next bucket to find matches across the boundary.

A null text is treated as empty, and a text shorter than ``length`` is kept. Texts of any length are read in
bounded chunks. Null ids sort last. Different texts with the same id are separate documents, ordered by
their hashes. Duplicate rows count as one document, and all get the same result. No other column affects
the result. Empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    pmod,
    sort_array,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from quayside.llm.arrays import byte_view, runs, splitmix64, count_unique
from quayside.llm.rows import merge_spans, span, unique_column_name
from quayside.llm.suffixes import SuffixLayout, as_bytes
from quayside.llm.workers import ship_package
from quayside.operators.skew import split_by_bloom_filter
from quayside.sources.scratch import materialise, scratch_tables

MIN_REPEAT_BYTES = 100
HEAD_BYTES = 20
SUFFIXES_PER_BUCKET = 1 << 17
MAX_SAMPLES = 1 << 18

_SAMPLES_PER_RANGE = 64
# Extracting suffixes is expensive, so splitters are sampled from only one in this many parts of each text chunk.
_SAMPLED_PARTS = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    head: int = HEAD_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    most_samples: int = MAX_SAMPLES,
) -> DataFrame:
    """Add or replace ``removed``, the maximal duplicate ``(start, end)`` spans, and ``kept``, the remaining bytes.

    ``kept`` is binary, since a span may end inside a character; ``make_valid_utf8`` converts it to text.
    The parameters after ``length`` only affect performance. A prefix of ``head`` bytes determines a suffix's
    range, and a task sorts about ``bucket_suffixes`` suffixes at a time. The splitter sample is capped at
    about ``most_samples``; if that yields too few splitters, each range is hash-partitioned into several buckets.
    """
    ship_package(docs.sparkSession)
    layout = SuffixLayout(length, min(head, length - 1))
    doc_col, hash_col, spans_col = (
        unique_column_name(docs, name) for name in ("doc", "twin", "found")
    )
    keyed = docs.withColumn(
        doc_col, coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max))
    )
    # The text hash distinguishes documents that share an id. Every suffix carries it, so use zero if ids are unique.
    has_duplicate_ids = not keyed.groupBy(doc_col).count().filter("count > 1").isEmpty()
    keyed = keyed.withColumn(
        hash_col, xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    )
    texts = keyed.select(doc_col, hash_col, "text").toDF("doc", "twin", "text")
    spans = _find_duplicate_spans(
        texts.distinct() if has_duplicate_ids else texts,
        layout,
        bucket_suffixes,
        most_samples,
    )

    sorted_spans = sort_array(collect_list(span(col("start"), col("end"))))
    merged_spans = (
        spans.groupBy("doc", "twin")
        .agg(sorted_spans.alias("spans"))
        .withColumn("spans", merge_spans("spans"))
    )
    merged_spans = materialise(merged_spans.toDF(doc_col, hash_col, spans_col))
    # Prefilter with a Bloom filter, so the join shuffles only documents that may have duplicate spans.
    candidates, unmatched = split_by_bloom_filter(
        keyed, merged_spans, [doc_col, hash_col]
    )
    return (
        candidates.join(merged_spans, [doc_col, hash_col], "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("removed", coalesce(spans_col, array()))
        .withColumn("kept", _remove_spans("removed"))
        .drop(doc_col, hash_col, spans_col)
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Assigns suffixes to buckets. Range i covers (splitter i - 1, splitter i] and has ``parts`` buckets."""

    layout: SuffixLayout
    splitters: np.ndarray
    crowded: np.ndarray
    parts: int

    def deal(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the records to shuffle and their bucket ids, splitting records with hot prefixes into windows."""
        records = self.layout.split(
            records, self.layout.window_counts(records, self.crowded)
        )
        prefixes = self.layout.heads(records)
        hot_indices = np.flatnonzero(
            np.searchsorted(self.crowded, prefixes, "right")
            > np.searchsorted(self.crowded, prefixes)
        )
        range_ids = np.searchsorted(self.layout.heads(self.splitters), prefixes)
        range_ids[hot_indices] = np.searchsorted(
            as_bytes(self.splitters), as_bytes(records.take(hot_indices))
        )
        if self.parts == 1:
            return records, range_ids
        hashes = _hash_strings(records["after"][:, : self.layout.head])
        hashes[hot_indices] = _hash_strings(
            np.hstack([records["after"][hot_indices], records["before"][hot_indices]])
        )
        return records, range_ids * self.parts + (hashes % self.parts).astype(np.int64)

    def boundary(self, bucket: int) -> np.ndarray:
        """Return the last suffix of the range preceding this bucket's range, if there is one."""
        return self.splitters[: bucket // self.parts][-1:]


def _find_duplicate_spans(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int, most_samples: int
) -> DataFrame:
    partitioner = texts.sparkSession.sparkContext.broadcast(
        _build_range_partitioner(texts, layout, bucket_suffixes, most_samples)
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for records in _iter_suffix_records(batches, layout):
            buffer.append(partitioner.value.deal(records))
            n_buffered += len(buffer[-1][0])
            if n_buffered >= SUFFIXES_PER_BUCKET:
                yield _serialize_buckets(buffer, layout)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _serialize_buckets(buffer, layout)

    def find_bucket_duplicates(
        bucket: tuple[pa.Scalar, ...], blocks: pa.Table
    ) -> pa.Table:
        packed = list(zip(blocks["numbers"].to_pylist(), blocks["texts"].to_pylist()))
        if len(boundary := partitioner.value.boundary(bucket[0].as_py())):
            packed.append(layout.pack(boundary))
        return pa.Table.from_batches([layout.repeats(layout.unpack(*zip(*packed)))])

    blocks = texts.mapInArrow(
        partition_suffixes, "bucket long, numbers binary, texts binary"
    )
    return blocks.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "doc long, twin long, start long, end long"
    )


def _build_range_partitioner(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int, most_samples: int
) -> _RangePartitioner:
    samples_per_range = min(_SAMPLES_PER_RANGE, bucket_suffixes)
    chunk_parts = min(_SAMPLED_PARTS, bucket_suffixes // samples_per_range)
    sample_modulus = bucket_suffixes // (samples_per_range * chunk_parts)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sampled_records = []
            for records in _iter_suffix_records([batch], layout, chunk_parts):
                hashes = splitmix64(
                    splitmix64(records["doc"])
                    ^ splitmix64(records["twin"])
                    ^ records["anchor"]
                )
                sampled_records += [
                    record.tobytes() for record in records[hashes % sample_modulus == 0]
                ]
            yield pa.record_batch({"suffix": pa.array(sampled_records, pa.binary())})

    with scratch_tables(texts.sparkSession) as checkpoint:
        initial_sample = checkpoint(texts.mapInArrow(sample_suffixes, "suffix binary"))
        downsample_factor = initial_sample.count() // most_samples + 1
        downsampled = initial_sample.filter(
            pmod(xxhash64("suffix"), lit(downsample_factor)) == 0
        ).toArrow()
    sample = byte_view(downsampled["suffix"].combine_chunks())[0].view(layout.dtype)

    prefixes, counts = count_unique(layout.heads(sample).copy())
    hot_prefixes = prefixes[
        (counts > 1) & (2 * counts * downsample_factor >= samples_per_range)
    ]
    window_counts = layout.window_counts(sample, hot_prefixes)
    step = int(window_counts.sum()) // (2 * most_samples) + 1
    sorted_sample = np.sort(as_bytes(layout.split(sample, window_counts, step))).view(
        layout.dtype
    )
    return _RangePartitioner(
        layout,
        sorted_sample[samples_per_range::samples_per_range].copy(),
        hot_prefixes,
        downsample_factor * step,
    )


def _iter_suffix_records(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, chunk_parts: int = 1
) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from layout.records(
            *byte_view(batch["text"]),
            batch["doc"].to_numpy(),
            batch["twin"].to_numpy(),
            chunk_parts,
        )


def _serialize_buckets(
    partitioned: list[tuple[np.ndarray, np.ndarray]], layout: SuffixLayout
) -> pa.RecordBatch:
    """Serialize records as one compressed row per bucket. One row per suffix would use several times the disk space."""
    records = np.concatenate([as_bytes(records) for records, _ in partitioned])
    buckets = np.concatenate([buckets for _, buckets in partitioned])
    order = np.argsort(buckets, kind="stable")
    starts, _ = runs(buckets[order])
    numbers, texts = zip(
        *[
            layout.pack(records.take(indices).view(layout.dtype))
            for indices in np.split(order, starts[1:])
        ]
    )
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "numbers": numbers, "texts": texts}
    )


def _hash_strings(strings: np.ndarray) -> np.ndarray:
    return splitmix64(
        np.einsum("ij,j->i", strings, splitmix64(np.arange(1, strings.shape[1] + 1)))
    )


def _remove_spans(spans_col: str) -> Column:
    """Return the bytes of ``text`` not covered by any span. Casts to and from string preserve arbitrary bytes."""
    content = coalesce(col("text"), lit("")).cast("binary")
    starts = array_prepend(col(spans_col)["end"].cast("array<int>"), 0)
    ends = array_append(col(spans_col)["start"].cast("array<int>"), F.length(content))

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the text as a lambda argument so that it is cast once, rather than once per gap.
    return concat_ws("", transform(array(content), extract_gaps)[0]).cast("binary")
