import random

import pytest
from pyspark.sql.functions import col, lit, struct

from quayside import AmbiguousMerge, SchemaMismatch, merge
from quayside.operators import merge as merge_module
from quayside.operators.merge import (
    TURN,
    compare_keys,
    distinct_new_rows,
    inserted_by_content,
    upsert_in_order,
    upsert_latest,
)
from tests.support import (
    assert_values,
    get_final_plan,
    create_df,
    settings,
    measure_shuffle_bytes,
)

SCHEMA = "k bigint, a string, b double"


@pytest.fixture
def target(spark):
    return create_df(
        spark,
        SCHEMA,
        [(1, "old", 1.0), (1, "twin", 2.0), (2, "kept", 3.0), (None, "no key", 4.0)],
    )


def test_updates_matched_rows_and_inserts_unmatched_rows(spark, target, either_path):
    source_df = create_df(
        spark,
        SCHEMA,
        [(1, None, 9.0), (3, "new", 5.0), (3, "new", 5.0), (None, "no key", 4.0)],
    )
    assert_values(
        merge(target, source_df, ["k"]),
        [(1, None, 9.0)] * 2
        + [(2, "kept", 3.0)]
        + [(3, "new", 5.0)] * 2
        + [(None, "no key", 4.0)] * 2,
    )


def test_updates_only_specified_columns(spark, target):
    source_df = create_df(spark, SCHEMA, [(1, "new", None), (3, "new", 5.0)])
    merged_df = merge(target, source_df, ["k"], ["b"]).filter("k IN (1, 3)")
    assert merged_df.columns == target.columns
    assert_values(merged_df, [(1, "old", None), (1, "twin", None), (3, "new", 5.0)])


def test_rejects_multiple_source_rows_matching_one_target_row(
    spark, target, either_path
):
    with pytest.raises(AmbiguousMerge, match="'k': 2"):
        merge(target, create_df(spark, SCHEMA, [(2, "same", 1.0)] * 2), ["k"])


def test_insert_only_merge_allows_duplicate_matches(spark, target):
    source_df = create_df(
        spark, SCHEMA, [(2, "x", 1.0), (2, "y", 1.0), (3, "new", 5.0)]
    )
    assert_values(
        merge(target, source_df, ["k"], []).filter("k > 1"),
        [(2, "kept", 3.0), (3, "new", 5.0)],
    )


def test_composite_key_containing_null_never_matches(spark):
    schema = "`a.b` int, `c``d` string, v int"
    rows = [(1, None, 1), (None, "x", 1), (1, "x", 1)]
    merged_df = merge(
        create_df(spark, schema, rows),
        create_df(spark, schema, [(*row[:2], 2) for row in rows]),
        ["a.b", "c`d"],
    )
    assert_values(
        merged_df,
        [(1, None, 1), (None, "x", 1), (1, None, 2), (None, "x", 2), (1, "x", 2)],
    )


def test_handles_empty_source_or_target(spark, target):
    assert merge(target, target.limit(0), ["k"]).count() == 4
    assert merge(target.limit(0), target, ["k"]).count() == 4


@pytest.mark.parametrize(
    ("keys", "updates"), [([], None), (["k"], ["k"]), (["k"], ["c"]), (["c"], None)]
)
def test_rejects_invalid_key_or_update_columns(target, keys, updates):
    with pytest.raises(SchemaMismatch):
        merge(target, target, keys, updates)


def test_rejects_mismatched_key_types(target):
    with pytest.raises(SchemaMismatch, match="same type"):
        merge(target, target.withColumn("k", col("k").cast("int")), ["k"])


def test_content_comparison_is_null_safe(spark, either_path):
    existing_rows = [(None, None, None), (1, "", float("nan"))]
    new_rows = [(1, None, 0.0), (1, None, 0.0), (None, "", None), (1, " ", 1.0)]
    comparison = compare_keys(
        create_df(spark, SCHEMA, existing_rows),
        create_df(spark, SCHEMA, existing_rows * 3 + new_rows),
        ["k"],
    )
    assert_values(inserted_by_content(comparison), new_rows)
    assert_values(distinct_new_rows(comparison), set(new_rows))


@pytest.mark.parametrize("new_rows", [inserted_by_content, distinct_new_rows])
def test_keyless_insert_shuffles_only_hashes_of_target_rows(spark, new_rows):
    def make_wide_df(ids: range):
        payload_expr = "array_join(transform(sequence(1, 50), n -> md5(concat(id, '-', n))), '') AS v"
        return spark.range(ids.start, ids.stop).selectExpr("id", payload_expr)

    inserted_df = new_rows(
        compare_keys(make_wide_df(range(1000)), make_wide_df(range(900, 1100)), ["id"])
    )
    assert inserted_df.count() == 100
    assert measure_shuffle_bytes(inserted_df) < 300 * 1600


def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, either_path):
    rng = random.Random(1)
    schema = "k int, version int, n int"
    rows = [(rng.randrange(6), rng.choice([None, 1, 2, 3]), n) for n in range(60)]
    target_df = create_df(spark, schema, [])
    sequence_col = struct("version", "n")
    for batch in (rows[:20], rows[40:], rows[20:40], rows[:30]):
        source_df = create_df(spark, schema, batch).withColumn(TURN, sequence_col)
        target_df = upsert_latest(
            compare_keys(target_df, source_df, ["k"]), stored_turn=sequence_col
        ).checkpoint()
    latest_by_key = {
        row[0]: row for row in sorted(rows, key=lambda row: (row[1] or 0, row[2]))
    }
    assert_values(target_df, latest_by_key.values())


def test_small_source_shuffles_only_matched_target_rows(spark, monkeypatch):
    target_df = spark.range(1000).withColumn("v", lit("old"))
    source_df = spark.range(995, 1005).withColumn("v", lit("new"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        comparison = compare_keys(target_df, source_df, ["id"])
        assert comparison.near.count() == 5
        assert "BroadcastHashJoin" in get_final_plan(comparison.far)
        assert_values(
            upsert_in_order(comparison).groupBy("v").count(),
            [("old", 995), ("new", 10)],
        )

        monkeypatch.setattr(merge_module, "SMALL_SOURCE_ROWS", 9)
        plan = get_final_plan(merge(target_df, source_df, ["id"]))
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == plan.count("Window [") == 1
