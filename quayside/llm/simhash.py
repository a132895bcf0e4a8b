"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is lower-cased (A-Z only) and split on ASCII whitespace. Each run of ``shingle_size`` words, or all the
words of a shorter text, is joined by spaces and hashed with XXH64. A fingerprint bit is set if it is set
in more than half of those hashes; a tie leaves it clear. Fingerprints within Hamming distance ``distance``
are linked, and each connected component is a group. Fingerprints are deduplicated before the search.

Texts are never truncated. A text that is null or has no words gets fingerprint 0, which is linked like any
other. Rows with null or duplicate ids are matched on their text as usual. No other column is read,
regardless of its name. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from quayside.llm.arrays import (
    SPACE,
    iter_block_slices,
    byte_view,
    parent_indices,
    concat_ranges,
)
from quayside.llm.components import connected_components
from quayside.llm.pivots import find_spanning_edges
from quayside.llm.rows import document_key, filter_by_keys
from quayside.llm.workers import ship_package
from quayside.operators.skew import lookup_join
from quayside.sources.scratch import materialise, scratch_tables

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the minimum id in its group).

    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    grouped = fingerprints.join(
        _select_representatives(fingerprints, distance), "fingerprint", "left"
    )
    representative = coalesce("leader", "key")
    return grouped.select(
        "key.doc_id", "fingerprint", representative["doc_id"].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the lowest id (nulls last, ties broken by hash)."""
    fingerprints = _compute_fingerprints(docs, shingle_size)
    members = fingerprints.join(
        _select_representatives(fingerprints, distance), "fingerprint"
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialise(key_counts.filter(~col("leads") | (col("count") > 1)))
    deduplicated = filter_by_keys(docs, duplicate_keys, "anti")
    tied_representatives = duplicate_keys.filter("leads")
    if tied_representatives.isEmpty():
        return deduplicated
    tied_docs = filter_by_keys(docs, tied_representatives, "semi")
    tied_docs = tied_docs.select(document_key().alias("key"), struct("*").alias("row"))
    selected_row = min_by("row", xxhash64(col("row").cast("string")))
    return deduplicated.union(
        tied_docs.groupBy("key").agg(selected_row.alias("row")).select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, materialised so that the texts are read only once."""
    if shingle_size < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_size}")
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for block in iter_block_slices(texts):
            fingerprints[block] = _bitwise_majority_vote(
                *_hash_shingles(texts[block], shingle_size)
            )
        return pa.array(fingerprints)

    return materialise(
        docs.select(document_key().alias("key"), simhash("text").alias("fingerprint"))
    )


def _select_representatives(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to ``leader``, the key of the group's representative.

    The result is materialised.
    """
    with scratch_tables(fingerprints.sparkSession) as checkpoint:
        distinct = checkpoint(
            fingerprints.groupBy("fingerprint").agg(
                _min_key_nulls_last().alias("key"), count("*").alias("rows")
            )
        )
        components = connected_components(
            find_spanning_edges(distinct, distance, keep=checkpoint), checkpoint
        ).toDF("fingerprint", "root")
        roots = components.select(col("root").alias("fingerprint"), "root").distinct()
        members = distinct.join(components.union(roots), "fingerprint", "left").filter(
            "rows > 1 OR root IS NOT NULL"
        )
        members = members.withColumn("root", coalesce("root", "fingerprint"))
        representatives = members.groupBy("root").agg(
            _min_key_nulls_last().alias("leader")
        )
        return materialise(
            lookup_join(members, representatives, ["root"], "inner").select(
                "fingerprint", "leader"
            )
        )


def _min_key_nulls_last() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash as a row of eight big-endian bytes, and the number of shingles per text."""
    data, offsets = byte_view(texts)
    normalized = np.frombuffer(
        np.insert(data, offsets[1:], SPACE).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = normalized != SPACE
    is_word_end = np.roll(in_word, 1) & ~in_word
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    # Collapse whitespace to one space after every word, so that each shingle is a contiguous slice.
    collapsed = normalized[in_word | is_word_end]
    word_starts = np.concatenate([[0], np.flatnonzero(collapsed == SPACE) + 1])

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = (
        word_starts[
            first_words
            + np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
        ]
        - 1
    )
    content, seed = collapsed.tobytes(), HASH_SEED
    hashes = (
        xxh64_digest(content[start:end], seed)
        for start, end in zip(starts.data, ends.data)
    )
    return (
        np.fromiter(hashes, "S8", len(first_words)).view(np.uint8).reshape(-1, 8),
        shingle_counts,
    )


def _bitwise_majority_vote(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = parent_indices(counts) * 256
    histograms = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        for byte_values in hashes.T
    ]
    votes = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return np.packbits(2 * votes > counts[:, None], axis=1).view(">i8")[:, 0]
