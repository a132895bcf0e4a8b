"""MERGE on a declared but unenforced key, for a single batch or an ordered sequence of batches.

Follows SQL semantics. Keys compare with ``=``, so a key containing a null never matches. Every matched
target row, including duplicates, takes the source's values, including nulls. All unmatched source rows
are inserted, including duplicates. Two rows in a batch must not update the same target row.

Each source row carries its batch's *merge order* in ``TURN``. However many batches there are, a key
keeps the rows from its first occurrence, and those end up with the values from its last batch. A
whole backlog therefore needs one shuffle by key, the same as a single batch.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unhex,
    when,
)

from quayside.errors import AmbiguousMerge, SchemaMismatch
from quayside.functions.digests import row_digest
from quayside.functions.text import column
from quayside.operators.skew import (
    FILTER_KEYS,
    KeyProfile,
    has_key,
    key_hash,
    profile_keys,
    split_by_bloom_filter,
    with_group_aggregates,
)

# Merge order column: any orderable type, never null. A source without it is a single batch.
TURN = "_turn"

# A source is small if it is within the row limit and the target is larger by at least this ratio.
SMALL_SOURCE_ROWS = FILTER_KEYS
SMALL_SOURCE_RATIO = 8

_ROWS = "_rows"
_HELD_ROWS = "_held_rows"
_FIRST_ROWS = "_first_rows"
_FIRST_TURN = "_first_turn"
_LAST_TURN = "_last_turn"
_VALUES = "_values"
_HASH = "_hash"
_DIGEST = "_digest"


class Comparison(NamedTuple):
    """A target and a source, profiled once for reuse by any merge strategy.

    ``near`` is a superset of the target rows that share a key with the source; ``far`` holds the rest.
    If ``in_order`` is set, shuffled rows are returned in key order. ``is_narrow`` indicates that
    ``near`` was selected by a Bloom filter.
    """

    near: DataFrame
    far: DataFrame
    source: DataFrame
    keys: Sequence[str]
    profile: KeyProfile
    in_order: bool = False
    is_narrow: bool = False

    def with_source(self, df: DataFrame) -> "Comparison":
        """Replace the source with a subset of its rows, which may have extra columns or a different merge order.

        This lets rows selected by a join be profiled beforehand, without running the join.
        """
        return self._replace(source=df)

    def narrowed(self) -> "Comparison":
        """Prefilter the target by the source's keys. Useful for a source of any size that matches few rows."""
        if self.is_narrow:
            return self
        candidates, unmatched = split_by_bloom_filter(self.near, self.source, self.keys)
        return self._replace(
            near=candidates, far=self.far.unionByName(unmatched), is_narrow=True
        )


def compare_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    profile: KeyProfile | None = None,
) -> Comparison:
    """Profile the keys on both sides. The source is read again later, so it must be deterministic.

    A small source's keys are broadcast as a Bloom filter, so only target rows that might match are
    shuffled. To skip profiling, pass a ``profile`` computed on supersets of both inputs.
    """
    if not keys:
        raise SchemaMismatch("a merge needs a key")
    if TURN not in source.columns:
        source = source.withColumn(TURN, lit(1))
    common_dtypes = dict(set(target.dtypes) & set(source.dtypes))
    if mismatched_keys := [key for key in keys if key not in common_dtypes]:
        raise SchemaMismatch(
            f"both sides must have, with the same type, the key columns {', '.join(mismatched_keys)}"
        )
    profile = profile or profile_keys(keys, target, source)
    target_count, source_count = profile.sizes
    if source_count > min(SMALL_SOURCE_ROWS, target_count / SMALL_SOURCE_RATIO):
        return Comparison(target, target.limit(0), source, keys, profile)
    return Comparison(
        *split_by_bloom_filter(target, source, keys),
        source,
        keys,
        profile,
        is_narrow=True,
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge one batch, updating all non-key columns by default. With no columns to update, only insert.

    Eagerly raises ``AmbiguousMerge`` if two source rows would update the same target row.
    """
    update_columns = resolve_update_columns(target.columns, keys, update_columns)
    comparison = compare_keys(target, source, keys)
    if not update_columns:
        return target.unionByName(inserted(comparison))
    if not find_duplicate_keys(source, keys).isEmpty():
        ambiguous_keys = (
            count_key_occurrences(filter_duplicate_key_candidates(comparison))
            .filter("would_fail")
            .select(*map(column, keys))
        )
        if example := ambiguous_keys.first():
            raise AmbiguousMerge(
                f"several rows of the batch match the key {example.asDict()}"
            )
    return upsert_in_order(comparison, update_columns)


def upsert_in_order(
    comparison: Comparison, update_columns: Sequence[str] | None = None
) -> DataFrame:
    """Upsert the source batches in merge order and return all rows. Assumes no batch matches ambiguously."""
    updates = _exists_in_target() | (col(_LAST_TURN) > col(_FIRST_TURN))
    return _apply_merge(
        comparison, update_columns, inserts=_is_first_occurrence(), updates=updates
    )


def upsert_latest(
    comparison: Comparison,
    update_columns: Sequence[str] | None = None,
    stored_turn: Column | None = None,
) -> DataFrame:
    """Upsert each key's latest record and return all rows. A key must be unique within its last batch.

    If the target stores its own merge order in ``stored_turn``, only newer source rows update it.
    """
    updates = (
        _exists_in_target()
        if stored_turn is None
        else _exists_in_target() & (col(_LAST_TURN) > stored_turn)
    )
    inserts = ~_exists_in_target() & (col(TURN) == col(_LAST_TURN))
    return _apply_merge(comparison, update_columns, inserts, updates)


def inserted(comparison: Comparison) -> DataFrame:
    """Return the source rows whose key has no match in the target or an earlier batch."""
    candidates = comparison.near
    keys = comparison.keys
    target_keys = candidates.select(*map(column, keys)).filter(has_key(keys))
    combined = _union_with_key_stats(
        comparison._replace(near=target_keys), candidates.columns, keys
    )
    return combined.filter(~has_key(keys) | _is_first_occurrence()).select(
        *map(column, candidates.columns)
    )


def inserted_by_content(comparison: Comparison) -> DataFrame:
    """Return the source rows not already in the target or an earlier batch, using null-safe equality."""
    columns = comparison.near.columns
    combined = _union_with_key_stats(
        _key_by_digest(comparison), [*columns, _DIGEST], [_DIGEST]
    )
    return combined.filter(_is_first_occurrence()).select(*map(column, columns))


def distinct_new_rows(comparison: Comparison) -> DataFrame:
    """Return the distinct source rows that are not in the target."""
    hashed = _key_by_digest(comparison)
    distinct_source = hashed.source.select(
        *map(column, comparison.near.columns), _DIGEST
    ).distinct()
    return distinct_source.join(hashed.near.distinct(), _DIGEST, "left_anti").drop(
        _DIGEST
    )


def filter_duplicate_key_candidates(
    comparison: Comparison, batch: str = TURN
) -> Comparison:
    """Filter the comparison to keys duplicated within a ``batch`` value, allowing a few false positives.

    Only these keys can match ambiguously. They are rare, so checking them alone is cheap.
    """
    keys = comparison.keys
    candidates, source = (
        df.filter(has_key(keys)).withColumn(_HASH, key_hash(keys))
        for df in (comparison.near, comparison.source)
    )
    duplicates = find_duplicate_keys(source, [_HASH, batch])
    candidates, source = (
        split_by_bloom_filter(df, duplicates, [_HASH])[0].drop(_HASH)
        for df in (candidates, source)
    )
    return comparison._replace(near=candidates, far=candidates.limit(0), source=source)


def count_key_occurrences(comparison: Comparison) -> DataFrame:
    """Return match statistics for each key in each batch, including null keys.

    ``batch_rows`` counts the key's rows in that batch and ``held_rows`` those in the target.
    ``delivered_before`` is true if an earlier batch has the key. Assuming all earlier batches are applied,
    ``matched_rows`` counts the rows that the key matches, and ``would_fail`` is true if that match is
    ambiguous.
    """
    keys = comparison.keys
    combined = _union_target_and_source(
        comparison._replace(near=comparison.near.select(*map(column, keys))), keys
    )
    if comparison.profile.hot is None:
        # Without hot keys, map-side aggregation is unnecessary, so the count and window can share one shuffle.
        combined = combined.repartition(*map(column, keys))
    counts = combined.groupBy(*map(column, keys), TURN).agg(count("*").alias(_ROWS))
    aggregates = {
        _HELD_ROWS: F.sum(when(col(TURN).isNull(), col(_ROWS)).otherwise(0)),
        _FIRST_TURN: F.min(TURN),
        _FIRST_ROWS: min_by(_ROWS, TURN),
    }
    occurrences = with_group_aggregates(
        counts, keys, aggregates, comparison.profile
    ).filter(col(TURN).isNotNull())
    is_matched = has_key(keys) & ~_is_first_occurrence()
    existing_count = when(_exists_in_target(), col(_HELD_ROWS)).otherwise(
        col(_FIRST_ROWS)
    )
    return occurrences.select(
        *map(column, keys),
        TURN,
        col(_ROWS).alias("batch_rows"),
        col(_HELD_ROWS).alias("held_rows"),
        (col(TURN) > col(_FIRST_TURN)).alias("delivered_before"),
        when(is_matched, existing_count).otherwise(0).alias("matched_rows"),
        (is_matched & (col(_ROWS) > 1)).alias("would_fail"),
    )


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``version`` per key (nulls sort lowest), plus all rows with a null key."""
    value_columns = [name for name in df.columns if name not in keys]
    by_key = df.filter(has_key(keys)).groupBy(key_hash(keys), *map(column, keys))
    latest = by_key.agg(max_by(_struct(value_columns), _struct(version)).alias(_VALUES))
    return df.filter(~has_key(keys)).unionByName(
        latest.select(*map(column, keys), f"{_VALUES}.*")
    )


def get_latest_records(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, plus all rows with a null key. ``TURN`` must be unique per row.

    Spark applies the window limit to each input partition, so earlier versions are not shuffled.
    """
    null_key_salt = when(~has_key(keys), col(TURN))
    latest_first = Window.partitionBy(
        key_hash(keys), *map(column, keys), null_key_salt
    ).orderBy(desc(TURN))
    return (
        source.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, ignoring keys that contain a null."""
    counts = (
        df.filter(has_key(keys))
        .groupBy(*map(column, keys))
        .agg(count("*").alias(_HELD_ROWS))
    )
    return counts.filter(col(_HELD_ROWS) > 1).drop(_HELD_ROWS)


def resolve_update_columns(
    columns: Sequence[str], keys: Sequence[str], requested: Sequence[str] | None = None
) -> list[str]:
    """Validate and return the requested update columns, defaulting to all non-key columns."""
    value_columns = [name for name in columns if name not in keys]
    if invalid := [name for name in requested or () if name not in value_columns]:
        raise SchemaMismatch(
            f"cannot update {', '.join(invalid)}: part of the key, or no such column"
        )
    return value_columns if requested is None else list(requested)


def _apply_merge(
    comparison: Comparison,
    update_columns: Sequence[str] | None,
    inserts: Column,
    updates: Column,
) -> DataFrame:
    """Return the target, null-key and inserted rows, applying each key's latest values where ``updates`` holds."""
    candidates = comparison.near
    unmatched = comparison.far
    keys = comparison.keys
    columns_to_update = resolve_update_columns(candidates.columns, keys, update_columns)
    # Wrap the values in a struct so that a null value is not mistaken for a missing match.
    latest_aggregates = {
        _LAST_TURN: F.max(TURN),
        _VALUES: max_by(_struct(columns_to_update), TURN),
    }
    combined = _union_with_key_stats(
        comparison, candidates.columns, keys, latest_aggregates
    ).filter(col(TURN).isNull() | ~has_key(keys) | inserts)
    should_update = has_key(keys) & col(_LAST_TURN).isNotNull() & updates
    merged = combined.withColumn(
        _VALUES, when(should_update, col(_VALUES)).otherwise(_struct(columns_to_update))
    )
    unchanged_columns = [
        column(name) for name in candidates.columns if name not in columns_to_update
    ]
    return unmatched.unionByName(merged.select(*unchanged_columns, f"{_VALUES}.*"))


def _key_by_digest(comparison: Comparison) -> Comparison:
    """Add a content digest to source rows, and project target rows to just the digest to reduce the shuffle."""
    digest = unhex(row_digest(comparison.near.schema)).alias(_DIGEST)
    return comparison._replace(
        near=comparison.near.select(digest),
        source=comparison.source.select("*", digest),
    )


def _union_target_and_source(
    comparison: Comparison, columns: Sequence[str]
) -> DataFrame:
    """Union the target and source rows. ``TURN`` is null for target rows."""
    source = comparison.source.select(*map(column, columns), TURN)
    return source.unionByName(comparison.near, allowMissingColumns=True)


def _union_with_key_stats(
    comparison: Comparison,
    columns: Sequence[str],
    keys: Sequence[str],
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Union both sides, adding each key's target row count and earliest merge order."""
    aggregates = {
        _HELD_ROWS: _count_target_rows(),
        _FIRST_TURN: F.min(TURN),
        **(extra_aggregates or {}),
    }
    return with_group_aggregates(
        _union_target_and_source(comparison, columns),
        keys,
        aggregates,
        comparison.profile,
        comparison.in_order,
    )


def _count_target_rows() -> Column:
    return count_if(col(TURN).isNull())


def _exists_in_target() -> Column:
    return col(_HELD_ROWS) > 0


def _is_first_occurrence() -> Column:
    """Return whether a source row's key is absent from the target and all earlier batches."""
    return ~_exists_in_target() & (col(TURN) == col(_FIRST_TURN))


def _struct(columns: Sequence[str]) -> Column:
    return struct(*map(column, columns))
