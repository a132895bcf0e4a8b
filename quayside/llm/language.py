"""Language identification using rank-ordered character n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, in descending order of frequency.
N-grams are extracted from each lower-cased word, including its surrounding spaces. A text is assigned
the language with the smallest *out-of-place* distance to its own profile: the sum of the n-grams' rank
differences, with the maximum penalty for any n-gram missing from the language profile.

Frequency ties are broken by n-gram length, then by code point; distance ties are broken by language
name. Texts that are null or contain no letters are labelled ``und`` with score 0, as are all texts if
there are no profiles. Texts are never truncated. Training ignores rows with a null text or label and
does not deduplicate rows. No other columns are read.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from quayside.llm.arrays import (
    SPACE,
    iter_block_slices,
    normalize_code_points,
    parent_indices,
    concat_ranges,
    decode_strings,
    count_unique,
)
from quayside.llm.workers import ship_package

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Texts in a trained language score about 0.5 to 1; other languages in the same script score about 0.3.
MIN_SCORE = 0.35
# Profiles are collected and broadcast, so reject label columns with too many distinct values to be languages.
MAX_LANGUAGES = 1000

# N-grams are packed into integers, 16 bits per character. Code points above U+FFFF map into the surrogate range.
_NGRAM_BITS = 48
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, most frequent first. Languages are ordered by name."""

    grams: dict[str, np.ndarray]
    size: int


def fit_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build an n-gram profile of ``text`` for each ``lang``. Counts are pre-aggregated map-side to avoid skew."""
    ship_package(docs.sparkSession)
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    profiles = (
        labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"].alias("grams"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} distinct values")
    return LanguageProfiles(
        {row.lang: np.array(row.grams, np.int64) for row in profiles}, size
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, grams: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Add or replace a ``language`` struct column holding the predicted ``lang`` and its ``score``.

    The score is 1 - distance / maximum possible distance. It is 1 if the text's top ``grams`` n-grams
    all have the same rank in the language profile, and 0 if none of them appear in it.
    """
    return docs.withColumn("language", _predict_language(docs, profiles, grams))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows in one of ``languages`` (default: any trained language) that score at least ``min_score``.

    With no profiles and no ``languages``, no language can be ruled out, so every text containing a letter is kept.
    """
    if languages is None and not profiles.grams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, profiles, DOCUMENT_PROFILE_SIZE)
    allowed_languages = [
        name
        for name in (profiles.grams if languages is None else languages)
        if name != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, grams: int
) -> Column:
    ship_package(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("lang string, score double")
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rank_table = _RankTable(broadcast_profiles.value)
        for texts in batches:
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for block in iter_block_slices(texts) if len(rank_table.names) else ():
                names[block], scores[block] = rank_table.nearest(
                    decode_strings(texts[block]), grams
                )
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"]
            )

    return nearest_language("text")


class _RankTable:
    """Lookup table of every known n-gram's rank in each language, or -1 if the language's profile lacks it."""

    def __init__(self, profiles: LanguageProfiles):
        self.names = np.array(list(profiles.grams), object)
        self._penalty = profiles.size
        self._grams = np.unique(
            np.concatenate([[1 << _NGRAM_BITS], *profiles.grams.values()])
        )
        self._ranks = np.full(
            (len(self.names), len(self._grams)), -1, np.min_scalar_type(-profiles.size)
        )
        for ranks, ngrams in zip(self._ranks, profiles.grams.values()):
            ranks[np.searchsorted(self._grams, ngrams)] = np.arange(len(ngrams))

    def nearest(self, texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams, profile_sizes = _build_text_profiles(texts, min(size, self._penalty))
        text_idx = parent_indices(profile_sizes)
        text_ranks = concat_ranges(0, profile_sizes)
        ngram_idx = np.searchsorted(self._grams, ngrams)
        ngram_idx[self._grams[ngram_idx] != ngrams] = -1
        distances = np.empty((len(self.names), len(texts)))
        for lang_idx, ranks in enumerate(self._ranks):
            lang_ranks = ranks[ngram_idx]
            out_of_place = np.where(
                lang_ranks < 0, self._penalty, np.abs(lang_ranks - text_ranks)
            )
            distances[lang_idx] = np.bincount(text_idx, out_of_place, len(texts))
        scores = 1 - distances.min(axis=0) / (
            self._penalty * np.maximum(profile_sizes, 1)
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        return np.where(
            has_letters, self.names[distances.argmin(axis=0)], UNDETERMINED
        ), np.where(has_letters, scores, 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            block_counts = [
                count_unique(_grams(decode_strings(texts[block])) & _NGRAM_MASK)
                for block in iter_block_slices(texts)
            ]
            ngrams, counts = map(np.concatenate, zip(*block_counts))
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": totals}
            )


def _build_text_profiles(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated profiles of the texts and the length of each profile."""
    tagged_ngrams, counts = count_unique(_grams(texts))
    text_idx = tagged_ngrams >> _NGRAM_BITS
    # A composite integer key lets a single sort order by text, then descending count, then n-gram.
    max_count = counts.max(initial=0)
    sorted_keys = np.sort(
        (text_idx * max_count + max_count - counts) * len(tagged_ngrams)
        + np.arange(len(tagged_ngrams))
    )
    num_distinct = np.bincount(text_idx, minlength=len(texts))
    profile_sizes = np.minimum(num_distinct, size)
    return (
        tagged_ngrams[
            sorted_keys[
                concat_ranges(np.cumsum(num_distinct) - num_distinct, profile_sizes)
            ]
            % max(len(tagged_ngrams), 1)
        ]
        & _NGRAM_MASK,
        profile_sizes,
    )


def _grams(texts: list[str]) -> np.ndarray:
    """Return every n-gram occurrence, with the index of its text packed into the high bits."""
    codes, offsets = normalize_code_points(
        texts, lambda character: unicodedata.category(character)[0] in "LM"
    )
    non_bmp_idx = np.flatnonzero(codes > 0xFFFF)
    codes[non_bmp_idx] = 0xD800 + codes[non_bmp_idx] % 0x800
    in_word = codes != SPACE
    unigrams = parent_indices(np.diff(offsets)) << _NGRAM_BITS | codes
    bigrams = unigrams[1:] | codes[:-1] << 16
    trigrams = bigrams[1:] | codes[:-2] << 32
    return np.concatenate(
        [
            unigrams[in_word],
            bigrams[in_word[1:] | in_word[:-1]],
            trigrams[in_word[1:-1]],
        ]
    )
