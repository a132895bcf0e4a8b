"""Skew-tolerant joins and window functions.

A single stream, delivery, key or table may account for a third of any input. Aggregations handle this
through map-side partial aggregation. Joins and windows do not, so the library routes joins through
``lookup_join`` and runs ``profile_keys`` before applying a window. Non-skewed groups then use a
regular window, which costs one shuffle, and hot keys are split across many tasks. Both paths return
the same rows, so the profile affects only performance.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quayside.errors import SchemaMismatch
from quayside.functions.text import column
from quayside.sources.scratch import Materialiser, materialise

# Keys with fewer rows than this are not worth splitting, regardless of their share of the data.
LEAST_HOT_ROWS = 20_000
# Expected number of sampled rows for a key of that size. Determines the profiling sample rate.
PROBES_PER_HOT_KEY = 100
# Maximum Bloom filter size in 64-bit words, and the number of keys up to which it stays effective.
FILTER_WORDS = 2**21
FILTER_KEYS = 16 * FILTER_WORDS

_KEY_HASH = "_key_hash"
_GROUP = "_group"
_SLICE = "_slice"
_CARRY = "_carry"


class KeyProfile(NamedTuple):
    """The row count of each profiled table, and a predicate matching hot keys (None if there are none)."""

    keys: Sequence[str]
    sizes: list[int]
    hot: Column | None


class MergeableAggregate(NamedTuple):
    """An aggregate and a function that merges two of its partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = MergeableAggregate(F.max, greatest)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a null-safe hash of the key columns. Collisions are possible, so use it only as a prefilter."""
    return xxhash64(*map(column, keys))


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, [column(key).isNotNull() for key in keys])


def profile_keys(keys: Sequence[str], *tables: DataFrame) -> KeyProfile:
    """Count each table's rows and detect hot keys, which have more rows than the average per task.

    Only the key columns are read. Table row counts are exact, while key frequencies are estimated from
    a sample of one row in a few hundred, so very little is shuffled. There are always fewer hot keys
    than shuffle partitions, regardless of data size.
    """
    num_partitions = int(
        tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_rate = PROBES_PER_HOT_KEY / max(LEAST_HOT_ROWS, PROBES_PER_HOT_KEY)
    # Every row is counted under the null hash, so that group holds the grand total and sorts first.
    sampled_hashes = when(rand(0) < sample_rate, array(lit(None), key_hash(keys)))
    tagged_df = reduce(
        DataFrame.union,
        [
            df.select(lit(index).alias("_table"), *map(column, keys))
            for index, df in enumerate(tables)
        ],
    )
    table_sizes = array(
        *[count_if(col("_table") == index) for index in range(len(tables))]
    )
    top_counts = (
        tagged_df.select("_table", explode_outer(sampled_hashes).alias("hash"))
        .groupBy("hash")
        .agg(count("*").alias("rows"), table_sizes.alias("sizes"))
        .filter(col("hash").isNull() | (col("rows") > LEAST_HOT_ROWS * sample_rate))
        .orderBy(desc("rows"), "hash")
        .take(num_partitions)
    )
    if not top_counts:
        return KeyProfile(keys, [0] * len(tables), None)
    grand_total, *key_counts = top_counts
    hot_hashes = [
        row.hash
        for row in key_counts
        if row.rows / sample_rate > grand_total.rows / num_partitions
    ]
    return KeyProfile(
        keys, grand_total.sizes, key_hash(keys).isin(hot_hashes) if hot_hashes else None
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has at most one row per join key.

    Spark broadcasts the table if its runtime size allows. Otherwise adaptive query execution splits a
    hot key's rows across many tasks, but only if both sides come directly from a shuffle and nothing
    depends on the join's output partitioning. Joining an aggregate back to its input violates the first
    condition, and a second join on the same keys violates the other. Adding an internal hash column to
    the join keys satisfies both, and gives the sort a cheap numeric prefix.
    """
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (rows, table)
        )
        if left_type != right_type:
            raise SchemaMismatch(
                f"{key} is {left_type} on one side of a join and {right_type} on the other"
            )
    hash_col = {_KEY_HASH: key_hash(keys)}
    return (
        rows.withColumns(hash_col)
        .join(table.withColumns(hash_col), [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def optional_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` on keys that are often null. Null keys never match, so they bypass the join."""
    joined_df = lookup_join(rows.filter(has_key(keys)), table, keys)
    return joined_df.unionByName(rows.filter(~has_key(keys)), allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches in ``build_df`` and definite non-matches.

    The keys of ``build_df`` populate a Bloom filter in which each key sets three bits of one word. The
    filter has at most ``FILTER_WORDS`` rows regardless of key count, so it is safe to broadcast. With
    ``FILTER_KEYS`` keys it still rejects five in six non-matching rows.
    """
    hash_col = key_hash(keys)
    word_index = pmod(hash_col, lit(FILTER_WORDS))
    # A shift uses only the low six bits of its distance, so these are three disjoint bit ranges of the hash.
    bit_positions = [
        shiftrightunsigned(hash_col, offset).cast("int") for offset in (46, 52, 58)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def split_by_exact_match(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join, shuffling distinct keys instead of rows. Suits keys with many rows.

    False positives from the table's Bloom filter populate a second filter. A row that passes only the first
    is a definite match, so only the few that pass both are joined. Both inputs are scanned several times.
    """
    candidates_df, rejected_df = split_by_bloom_filter(rows, table, keys)
    false_positives_df = lookup_join(
        candidates_df.select(*map(column, keys)).distinct(), table, keys, "left_anti"
    )
    ambiguous_df, confirmed_df = split_by_bloom_filter(
        candidates_df, false_positives_df, keys
    )
    matched_df, unmatched_df = (
        lookup_join(ambiguous_df, table, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return confirmed_df.unionByName(matched_df), rejected_df.unionByName(unmatched_df)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    profile: KeyProfile,
    in_order: bool = False,
) -> DataFrame:
    """Add group-level aggregates to each row, like an unordered window. Key comparison is null-safe.

    Hot groups use map-side aggregation instead of the window. There are fewer of them than shuffle
    partitions, so their aggregates are broadcast and their rows are never shuffled.

    ``profile`` may cover a subset of the keys, which is cheaper. If it has no hot keys, no group can be
    hot; otherwise the full key is profiled. ``in_order`` range-partitions by key, at the cost of a
    sampling pass, so that the output is in key order.
    """
    if profile.hot is not None and set(profile.keys) != set(keys):
        profile = profile_keys(keys, rows)
    group_window = Window.partitionBy(
        *([] if in_order else [key_hash(keys)]), *map(column, keys)
    )
    non_skewed_df = _partition_non_skewed_rows(rows, keys, profile, in_order)
    non_skewed_df = non_skewed_df.withColumns(
        {name: agg.over(group_window) for name, agg in aggregates.items()}
    )
    if profile.hot is None:
        return non_skewed_df
    skewed_df = rows.filter(profile.hot).withColumn(_GROUP, struct(*map(column, keys)))
    aggregated_df = skewed_df.groupBy(_GROUP).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return non_skewed_df.unionByName(
        skewed_df.join(broadcast(aggregated_df), _GROUP, "left").drop(_GROUP)
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    total: MergeableAggregate,
    value: Column,
    name: str,
    profile: KeyProfile,
    include_own: bool = True,
    keep: Materialiser = materialise,
) -> DataFrame:
    """Add a running aggregate of ``value`` within each group, like a window ordered by ``order_by``.

    Hot groups are split into evenly sized range partitions, which ``keep`` materialises. The window runs
    within each partition, and its result is merged with the aggregate of the group's preceding partitions.
    """

    def running_agg(partition_col: Column) -> Column:
        window = Window.partitionBy(partition_col, *keys).orderBy(*order_by)
        return total.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
        )

    non_skewed_df = _partition_non_skewed_rows(rows, keys, profile).withColumn(
        name, running_agg(key_hash(keys))
    )
    if profile.hot is None:
        return non_skewed_df
    skewed_df = keep(_range_partition(rows.filter(profile.hot), [*keys, *order_by]))
    joined_df = skewed_df.withColumn(name, running_agg(col(_SLICE))).join(
        _compute_partition_offsets(skewed_df, keys, total, value), _SLICE, "left"
    )
    offset = when(col(_GROUP) == struct(*keys), col(_CARRY))
    return non_skewed_df.unionByName(
        joined_df.select(*rows.columns, total.combine(offset, col(name)).alias(name))
    )


def with_row_index(
    rows: DataFrame,
    order_by: Sequence[Column],
    name: str,
    keep: Materialiser = materialise,
) -> DataFrame:
    """Add a global 0-based row index in the given order, with one shuffle and no single-partition sort."""
    sorted_df = _range_partition(rows, order_by).sortWithinPartitions(*order_by)
    # The generated ID is the partition ID shifted left by 33 bits, plus the row's index within the partition.
    local_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    indexed_df = keep(sorted_df.withColumn(name, local_index))
    joined_df = indexed_df.join(
        _compute_partition_offsets(indexed_df, [], SUM, lit(1)), _SLICE, "left"
    )
    return joined_df.select(
        *map(column, rows.columns), SUM.combine(col(_CARRY), col(name)).alias(name)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if there are fewer partitions than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def _partition_non_skewed_rows(
    rows: DataFrame, keys: Sequence[str], profile: KeyProfile, in_order: bool = False
) -> DataFrame:
    """Filter out hot keys and repartition the rest, so that later steps on the same keys need no shuffle."""
    non_skewed_df = rows if profile.hot is None else rows.filter(~profile.hot)
    return (
        non_skewed_df.repartitionByRange if in_order else non_skewed_df.repartition
    )(*map(column, keys))


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and add the partition ID. Bounds are sampled, so materialise the result before reusing it."""
    return rows.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id())


def _compute_partition_offsets(
    df: DataFrame, keys: Sequence[str], total: MergeableAggregate, value: Column
) -> DataFrame:
    """Return, per range partition, the group that continues into it and its aggregate over preceding partitions.

    Only one group can span a partition's lower bound, so the result has at most one row per shuffle
    partition, regardless of data size, and is safe to broadcast.
    """
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals_df = df.groupBy(struct(*keys).alias(_GROUP), _SLICE).agg(
        total.aggregate(value).alias(_CARRY)
    )
    offsets_df = subtotals_df.withColumn(
        _CARRY, total.aggregate(col(_CARRY)).over(preceding_window)
    )
    return broadcast(offsets_df.filter(col(_CARRY).isNotNull()))
