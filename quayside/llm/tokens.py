"""Encode texts as token ids using a ``tokenizers`` file."""

import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.arrays import byte_view, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_word`` if the tokenizer ignores case, drops whitespace, and encodes each word independently of
    its neighbours and trailing punctuation. Each distinct word is then encoded only once, which produces
    the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Vocabulary":
        """Load a tokenizer file on the driver. Executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by ``end_id``, as a ragged array. Nulls are treated as empty."""
        encoder = _get_cached_encoder(self.definition)
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            id_bytes, offsets = byte_view(
                encoder.punctuated(words.dictionary).take(words.indices)
            )
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            id_bytes, offsets = byte_view(encoder.afresh(texts))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            id_bytes.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array of token ids into binary values of little-endian uint32s."""
    buffers = [None, pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _Encoder:
    """Encodes strings as packed token ids. Caches the first words seen, which include the frequent ones."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._keeps_plain_words = (
            self._tokenizer.model,
            _keeps_plain_words(self._tokenizer),
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def afresh(self, texts: pa.Array) -> pa.Array:
        ids, sizes = array("I"), []
        for text in texts.to_numpy(zero_copy_only=False):
            # Fast path: preprocessing dominates the cost of a single word but leaves lowercase ASCII words unchanged.
            if (
                self._keeps_plain_words
                and text.isascii()
                and text.isalpha()
                and text.islower()
            ):
                token_ids = [token.id for token in self._model.tokenize(text)]
            else:
                token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids.fromlist(token_ids)
            sizes.append(len(token_ids))
        return pack_token_ids(np.array(ids, TOKEN_ID_DTYPE), sizes_to_offsets(sizes))

    def punctuated(self, words: pa.Array) -> pa.Array:
        """Encode like ``afresh``, but look up ``Word,`` as ``word`` plus a comma to reduce cache misses."""
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_alpha = pc.ascii_is_alpha(stripped)
        empty = pa.scalar("", pa.large_string())
        base_words = pc.if_else(is_alpha, pc.ascii_lower(stripped), words)
        suffixes = pc.if_else(
            is_alpha, pc.ascii_ltrim(words, string.ascii_letters), empty
        )
        parts = pa.concat_arrays([base_words, suffixes]).dictionary_encode()
        ids = self._remembering(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], empty.cast(pa.large_binary())
        )

    def _remembering(self, words: pa.Array) -> pa.Array:
        """Encode like ``afresh``, but through the cache. ``words`` must be distinct."""
        match_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        all_words = pa.concat_arrays([self._words, words.take(cache_misses)])
        ids = pa.concat_arrays([self._ids, self.afresh(words.take(cache_misses))])
        if len(self._words) < _MAX_CACHED_WORDS:
            cacheable = np.flatnonzero(
                pc.binary_length(all_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
            )[:_MAX_CACHED_WORDS]
            self._words, self._ids = all_words.take(cacheable), ids.take(cacheable)
        return ids.take(cache_indices)


def _keeps_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether a word of lowercase ASCII letters reaches the tokenizer's model unsplit and unchanged."""
    word = string.ascii_lowercase
    normalized = (
        tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
    )
    pieces = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else [(normalized, None)]
    )
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return [piece for piece, _ in pieces] == [word] and not has_added_words


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return _Encoder(definition)
