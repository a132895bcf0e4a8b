import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from quayside import SchemaMismatch
from quayside.operators import skew
from quayside.operators.intervals import range_join
from quayside.operators.skew import (
    MAX,
    SUM,
    lookup_join,
    with_row_index,
    optional_lookup,
    profile_keys,
    running,
    split_by_bloom_filter,
    split_by_exact_match,
    repartition_if_small,
    with_group_aggregates,
)
from tests.support import (
    assert_values,
    at,
    get_final_plan,
    create_df,
    settings,
    measure_shuffle_bytes,
)

ROW_COUNT = 90_000
SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has a third of the rows and all other keys are unique."""
    return spark.range(ROW_COUNT, numPartitions=8).withColumn(
        "k", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )


def get_max_task_share(df) -> float:
    partitions = (
        df.groupBy(spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("total"))
        .collect()
    )
    return max(partition.rows for partition in partitions) / ROW_COUNT


def test_profile_flags_only_high_frequency_keys_as_hot(spark, skewed):
    _, row_counts, is_hot = profile_keys(["k"], skewed, skewed.limit(7))
    assert row_counts == [ROW_COUNT, 7]
    assert skewed.filter(~is_hot & (col("k") == 0)).isEmpty()
    assert skewed.filter(is_hot).count() == ROW_COUNT // 3
    assert profile_keys(["id"], skewed).hot is None
    assert profile_keys(["k"], skewed.limit(100)).hot is None
    assert profile_keys(["k"], skewed.limit(0)).sizes == [0]


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    profile = profile_keys(["k"], skewed)
    with settings(spark, SMALL_TASKS_CONF):
        totals_df = with_group_aggregates(
            skewed, ["k"], {"total": F.count("*")}, profile
        )
        assert_values(
            totals_df.groupBy("total").count(),
            [(1, ROW_COUNT * 2 // 3), (ROW_COUNT // 3, ROW_COUNT // 3)],
        )
        assert get_max_task_share(totals_df) < 0.15
        assert (
            get_max_task_share(
                running(skewed, ["k"], ["id"], SUM, lit(1), "total", profile)
            )
            < 0.15
        )


def test_hot_key_is_distributed_with_aqe_disabled(spark, skewed):
    df = skewed.withColumn("content", col("k").cast("string"))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        totals_df = with_group_aggregates(
            df, ["k", "content"], {"total": F.count("*")}, profile_keys(["k"], df)
        )
        assert get_max_task_share(totals_df) < 0.15


def test_bloom_filter_at_capacity_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 64)
    df, keys_df = (
        spark.range(count).select(nullif("id", lit(0)).alias("k"))
        for count in (ROW_COUNT, 16 * 64)
    )
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["k"])
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert candidates_df.count() + unmatched_df.count() == ROW_COUNT
    assert candidates_df.count() < ROW_COUNT / 5


def test_lookup_join_against_own_aggregate_uses_skew_join(spark, skewed):
    with settings(spark, SMALL_TASKS_CONF):
        joined_df = (
            lookup_join(skewed, skewed.groupBy("k").count(), ["k"])
            .groupBy("k")
            .agg(F.max("id"), F.max("count"))
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(SchemaMismatch):
        lookup_join(
            create_df(spark, "k int", []), create_df(spark, "k bigint", []), ["k"]
        )


@pytest.mark.parametrize(
    ("total", "combine", "include_own"), [(SUM, int.__add__, True), (MAX, max, False)]
)
def test_running_totals(spark, either_path, total, combine, include_own):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, "a", "a", "a", str(n)]), n, rng.randint(-5, 9))
        for n in range(300)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        totals = list(accumulate((row[2] for row in group), combine))
        expected += [
            (*row, acc)
            for row, acc in zip(group, totals if include_own else [None, *totals])
        ]
    df = create_df(spark, "k string, n int, v bigint", rows)
    with settings(spark, SMALL_TASKS_CONF):
        profile = profile_keys(["k"], df)
        assert_values(
            running(df, ["k"], ["n"], total, col("v"), "total", profile, include_own),
            expected,
        )


def test_row_index_is_contiguous_and_ordered_across_partitions(spark):
    ids = random.Random(2).sample(range(10**9), 500)
    with settings(spark, SMALL_TASKS_CONF):
        indexed_df = with_row_index(
            create_df(spark, "id bigint", [(n,) for n in ids]), [col("id")], "place"
        )
        assert_values(indexed_df, [(n, index) for index, n in enumerate(sorted(ids))])


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert repartition_if_small(partitioned_df) is partitioned_df


def test_range_join_matches_points_to_enclosing_intervals(spark):
    rng = random.Random(3)
    points = [
        (rng.choice(["a", "b", None]), at(rng.randint(-50, 50))) for _ in range(60)
    ]
    starts = [rng.randint(-50, 50) for _ in range(60)]
    durations = [-1, 0, 1e-6, 1, 2, 7, 40, 10**9]
    intervals = [
        (rng.choice(["a", "b", None]), at(start), at(start + rng.choice(durations)))
        for start in starts
    ]
    intervals.append(("a", at(0), None))
    expected = Counter(
        (point_key, timestamp, start, end)
        for point_key, timestamp in points
        for interval_key, start, end in intervals
        if point_key and point_key == interval_key and end and start < timestamp < end
    )
    joined_df = range_join(
        create_df(spark, "k string, t timestamp", points),
        create_df(spark, "k string, s timestamp, e timestamp", intervals),
        ["k"],
        at="t",
        start="s",
        end="e",
    )
    assert_values(joined_df.select("k", "t", "s", "e"), expected.elements())


def test_optional_lookup_does_not_shuffle_null_keys(spark):
    df = spark.range(10_000).selectExpr("if(id < 2, id, NULL) AS k")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = optional_lookup(
            df,
            create_df(spark, "k bigint, v string", [(1, "one"), (None, "none")]),
            ["k"],
        )
        assert_values(
            joined_df.groupBy("k", "v").count(),
            [(0, None, 1), (1, "one", 1), (None, None, 9998)],
        )
        assert measure_shuffle_bytes(joined_df) < 1000


@pytest.mark.parametrize("words", [1, 16, skew.FILTER_WORDS])
def test_split_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    rows = [("a", key) for key in [None, *range(900)]] * 2
    lookup_keys = range(0, 1200, 3)
    lookup_df = create_df(
        spark, "k bigint", [(key,) for key in [None, 0, *lookup_keys]]
    )
    matched_df, unmatched_df = split_by_exact_match(
        create_df(spark, "v string, k bigint", rows), lookup_df, ["k"]
    )
    assert_values(matched_df, [row for row in rows if row[1] in lookup_keys])
    assert_values(unmatched_df, [row for row in rows if row[1] not in lookup_keys])
