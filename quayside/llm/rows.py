"""DataFrame helpers shared by the operators. They use built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    struct,
    xxhash64,
    zip_with,
)

from quayside.operators.skew import FILTER_KEYS, split_by_bloom_filter

# Keys are fixed-width, so this limit keeps the broadcast hash table to a few tens of megabytes.
MOST_BROADCAST_KEYS = 250_000


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even if their ids are null or duplicated.

    Duplicate rows get the same key.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the documents whose ``document_key`` is (``semi``) or is not (``anti``) in ``keys.key``.

    ``keys`` is counted, so it should be materialised. Small key sets are broadcast to avoid shuffling text.
    If the keys fit a Bloom filter, only documents that pass it are shuffled. Every strategy returns the same rows.
    """
    key_col = unique_column_name(docs, "key")
    keys = keys.select(col("key").alias(key_col))
    keyed = docs.withColumn(key_col, document_key())
    n_keys = keys.count()
    if n_keys <= MOST_BROADCAST_KEYS:
        return keyed.join(broadcast(keys), key_col, f"left_{how}").drop(key_col)
    candidates, unmatched = (
        split_by_bloom_filter(keyed, keys, [key_col])
        if n_keys <= FILTER_KEYS
        else (keyed, keyed.limit(0))
    )
    filtered = candidates.join(keys, key_col, f"left_{how}")
    return (filtered.unionByName(unmatched) if how == "anti" else filtered).drop(
        key_col
    )


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(column: str) -> Column:
    """Merge adjacent or overlapping spans in an array column. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(column, lambda x, i: has_gap(get(column, i - 1), x))
    last_spans = F.filter(column, lambda x, i: has_gap(x, get(column, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: span(first["start"], last["end"])
    )
