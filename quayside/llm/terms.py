"""Feature hashing of texts into sparse term vectors.

Terms are lowercased words (runs of letters, marks and digits) and their prefixes of three to eight
characters, which let inflected and compound forms share features. As in BM25, a term's value saturates
towards 1 as its count grows, and does so more slowly in longer texts.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    SPACE,
    normalize_code_points,
    parent_indices,
    splitmix64,
    decode_strings,
    count_unique,
)
from quayside.llm.factorization import SparseVectors

BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS

_STEM_LENGTHS = range(3, 9)
# Text length, in words, at which a single occurrence of a term has the value 0.5.
_HALVING_WORDS = 100
_RADIX = 0x9E3779B97F4A7C15


def hash_vectorize(texts: pa.Array) -> SparseVectors:
    """Vectorize texts, using polynomial prefix hashes so that each word or stem hash takes one subtraction."""
    code_points, offsets = normalize_code_points(
        decode_strings(texts), lambda char: unicodedata.category(char)[0] in "LMN"
    )
    starts, ends = (np.flatnonzero(np.diff(code_points != SPACE)) + 1).reshape(-1, 2).T
    powers, inverse_powers = (
        np.cumprod(np.full(len(code_points), pow(_RADIX, exponent, 1 << 64), np.uint64))
        for exponent in (1, -1)
    )
    prefix_hashes = np.cumsum(code_points.view(np.uint64) * powers)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    text_keys = parent_indices(word_counts) << BUCKET_BITS
    start_hashes = prefix_hashes[starts - 1]
    shifts = inverse_powers[starts]

    def build_term_keys(
        word_indices: np.ndarray | slice, term_ends: np.ndarray
    ) -> np.ndarray:
        hashes = splitmix64(
            (prefix_hashes[term_ends - 1] - start_hashes[word_indices])
            * shifts[word_indices]
        )
        return text_keys[word_indices] | (hashes >> (64 - BUCKET_BITS)).view(np.int64)

    words_by_stem_length = {
        length: np.flatnonzero(ends - starts > length) for length in _STEM_LENGTHS
    }
    stem_keys = [
        build_term_keys(word_indices, starts[word_indices] + length)
        for length, word_indices in words_by_stem_length.items()
    ]
    term_keys, counts = count_unique(
        np.concatenate([build_term_keys(slice(None), ends), *stem_keys])
    )
    text_indices = term_keys >> BUCKET_BITS
    values = counts / (counts + np.sqrt(word_counts / _HALVING_WORDS)[text_indices])
    return SparseVectors(
        np.int32(term_keys & (NUM_BUCKETS - 1)),
        np.float32(values),
        np.bincount(text_indices, minlength=len(texts)),
    )
