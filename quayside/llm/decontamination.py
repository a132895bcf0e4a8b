"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

A *window* is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter. A
document word is a *hit* if it falls within an occurrence of a window.

Both sides hash their word n-grams and keep the minimum hash of each sliding window as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the window's words, so every shared
window has a shared fingerprint. Joining on fingerprint produces seed matches, which are extended word by
word in both directions. The result is exact, since hashes only generate candidates. Items that share a
passage, such as an instruction, are grouped before the join, so they do not cause fan-out.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z converted to lower case. Null
or empty text has no words, and text is never truncated. Each row is evaluated on its own text, even if
ids are null or duplicated. Items with a null id produce hits but are omitted from ``item_ids``, which is
deduplicated. Other columns are ignored, regardless of name. An empty benchmark produces no hits.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.rows import document_key, filter_by_keys, merge_spans, span
from quayside.sources.scratch import materialise

WINDOW_WORDS = 13
NGRAM_WORDS = 8
CONTAMINATION_THRESHOLD_PERCENT = 5

# Java regex looks up single characters in a bitmap but tests ranges one by one, which is several times slower.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum number of longs in the broadcast fingerprint bitmap, regardless of benchmark size.
_BITMAP_LONGS = 1 << 21


@dataclass(frozen=True)
class _WinnowingScheme:
    """Parameters for matching windows of ``shortest`` to ``longest`` words using n-grams of ``gram`` words."""

    gram: int
    shortest: int
    longest: int

    @property
    def reach(self) -> int:
        """Number of words to extend a seed beyond its n-gram to cover any window that selected it."""
        return self.longest - self.gram


def find_benchmark_hits(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each distinct document with a hit.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Spans are maximal runs of hit words, zero-based and
    end-exclusive. ``gram`` trades off fingerprint count against seed count, and does not affect the result.
    """
    if not 1 <= gram <= window:
        raise ValueError(f"a gram must have between 1 and {window} words, not {gram}")
    item_words_df = _tokenize_words(benchmark_df, col("item_id")).withColumn(
        "window", least(size("words"), lit(window))
    )
    doc_words_df = _tokenize_words(docs_df, document_key().alias("key")).withColumn(
        "n_words", size("words").cast("long")
    )
    window_lengths = [
        row.window for row in item_words_df.select("window").distinct().collect()
    ]
    matches_df = reduce(
        DataFrame.unionByName,
        (
            _find_matching_spans(doc_words_df, item_words_df, scheme)
            for scheme in _build_winnowing_schemes(window_lengths, window, gram)
        ),
    )

    hit_positions = flatten(
        transform(
            "runs",
            lambda match_span: sequence(match_span["start"], match_span["end"] - 1),
        )
    )
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    return (
        matches_df.groupBy("key", "n_words")
        .agg(collect_set("run").alias("runs"), item_ids.alias("item_ids"))
        .withColumn(
            "hit",
            transform(
                sort_array(array_distinct(hit_positions)),
                lambda pos: span(pos, pos + 1),
            ),
        )
        .withColumns({"n_hit": size("hit").cast("long"), "spans": merge_spans("hit")})
        .select("key", "n_words", "n_hit", "spans", "item_ids")
    )


def compute_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each row.

    A document is contaminated if it has a hit and at least ``threshold_percent`` percent of its words are hits.
    """
    hits_df = find_benchmark_hits(
        docs_df, benchmark_df, window, min(NGRAM_WORDS, window)
    ).drop("n_words")
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    return (
        docs_df.select("doc_id", document_key().alias("key"), n_words.alias("n_words"))
        .join(hits_df, "key", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(threshold_percent))
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that ``compute_contamination`` flags as contaminated, leaving the rest unchanged."""
    hits_df = find_benchmark_hits(
        docs_df, benchmark_df, window, min(NGRAM_WORDS, window)
    )
    return filter_by_keys(
        docs_df,
        materialise(hits_df.filter(_is_contaminated(threshold_percent)).select("key")),
        "anti",
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("n_hit") > 0) & (
        col("n_hit") * 100 >= col("n_words") * threshold_percent
    )


def _tokenize_words(df: DataFrame, id_col: Column) -> DataFrame:
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = octet_length("text") == F.length("text")
    lowercase_text = when(is_ascii, lower("text")).otherwise(
        translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return df.select(
        id_col,
        coalesce(
            regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0), array()
        ).alias("words"),
    )


def _build_winnowing_schemes(
    window_lengths: list[int], window: int, gram: int
) -> list[_WinnowingScheme]:
    """Build one scheme for full windows, plus one per power-of-two length bucket that contains shorter items."""
    bucket_starts = {
        1 << (length.bit_length() - 1)
        for length in window_lengths
        if 0 < length < window
    }
    short_schemes = [
        _WinnowingScheme(min(gram, start), start, min(2 * start, window) - 1)
        for start in sorted(bucket_starts)
    ]
    return [_WinnowingScheme(gram, window, window), *short_schemes]


def _find_matching_spans(
    doc_words_df: DataFrame, item_words_df: DataFrame, scheme: _WinnowingScheme
) -> DataFrame:
    """Join on fingerprint and keep the seed matches that extend to a full window of the benchmark item."""
    index_df = _build_passage_index(item_words_df, scheme)
    seeds_df = _prefilter_by_bitmap(
        _compute_fingerprints(doc_words_df, scheme), index_df
    ).join(index_df, "fingerprint")

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        word_matches = zip_with(
            doc_words,
            item_words,
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return (array_position(array_append(word_matches, False), False) - 1).cast(
            "int"
        )

    left_match_len = common_prefix_length(reverse("left"), reverse("its_left"))
    right_match_len = common_prefix_length(col("right"), col("its_right"))
    seeds_df = seeds_df.withColumns(
        {"behind": left_match_len, "ahead": right_match_len}
    )
    match_span = span(col("position") - col("behind"), col("position") + col("ahead"))
    covers_window = col("behind") + col("ahead") >= col("window")
    return seeds_df.filter(covers_window).select(
        "key", "n_words", "item_ids", match_span.alias("run")
    )


def _build_passage_index(
    item_words_df: DataFrame, scheme: _WinnowingScheme
) -> DataFrame:
    """Group benchmark items by fingerprint and context words, collecting the ``item_ids`` of each group.

    The index is much larger than its input, so it is materialised to let Spark plan the join from its actual size.
    """
    fingerprints_df = _compute_fingerprints(
        item_words_df.filter(col("window").between(scheme.shortest, scheme.longest)),
        scheme,
    )
    grouped = fingerprints_df.groupBy(
        "fingerprint",
        "window",
        col("left").alias("its_left"),
        col("right").alias("its_right"),
    )
    return materialise(
        grouped.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _compute_fingerprints(df: DataFrame, scheme: _WinnowingScheme) -> DataFrame:
    """Explode ``words`` into one row per ``fingerprint``, with its ``position`` and context words.

    Seed extension only needs the ``left`` and ``right`` context, which avoids joining back to the full text.
    The generated code for each window must stay small, or the JVM will not compile it.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    last_start = size("words") - scheme.shortest
    windows_df = _with_ngram_hashes(df, scheme.gram).withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )

    window_start = col("at")
    hashes = [
        get("grams", window_start + offset)
        for offset in range(scheme.shortest - scheme.gram + 1)
    ]
    min_hash = least(*hashes) if len(hashes) > 1 else hashes[0]
    rightmost_min_pos = coalesce(
        *[
            when(value == min_hash, window_start + offset)
            for offset, value in reversed(list(enumerate(hashes)))
        ]
    )
    # After the first window, emit a fingerprint only if the incoming hash is the minimum or the outgoing one was.
    is_new_fingerprint = (
        (window_start == 0)
        | (hashes[-1] == min_hash)
        | (get("grams", window_start - 1) < min_hash)
    )
    position = col("position")
    left_context = F.slice(
        "words",
        greatest(position - scheme.reach, lit(0)) + 1,
        least(position, lit(scheme.reach)),
    )
    right_context = F.slice("words", position + 1, scheme.longest)
    return (
        windows_df.filter(is_new_fingerprint)
        .withColumns({"fingerprint": min_hash, "position": rightmost_min_pos})
        .select(
            *passthrough_cols,
            "fingerprint",
            "position",
            left_context.alias("left"),
            right_context.alias("right"),
        )
    )


def _with_ngram_hashes(df: DataFrame, gram: int) -> DataFrame:
    """Add the hash of the n-gram starting at each word, by repeatedly combining pairs of shorter n-gram hashes."""
    df = df.withColumn("grams", transform("words", lambda word: xxhash64(word)))
    ngram_length = 1
    while ngram_length < gram:
        offset = min(ngram_length, gram - ngram_length)
        shifted_hashes = F.slice("grams", offset + 1, size("grams"))
        df = df.withColumn(
            "grams",
            zip_with(
                "grams", shifted_hashes, lambda left, right: xxhash64(left, right)
            ),
        )
        ngram_length += offset
    return df


def _prefilter_by_bitmap(fingerprints_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Use a broadcast bitmap to drop nearly all fingerprints absent from the benchmark before any shuffle."""
    slot = shiftright("fingerprint", 6).bitwiseAND(_BITMAP_LONGS - 1)
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap_df = index_df.groupBy(slot.alias("slot")).agg(bit_or(bit_mask).alias("bits"))
    joined_df = fingerprints_df.withColumn("slot", slot).join(
        broadcast(bitmap_df), "slot"
    )
    return joined_df.filter(col("bits").bitwiseAND(bit_mask) != 0).drop("slot", "bits")
