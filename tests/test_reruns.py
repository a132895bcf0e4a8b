"""Reruns must not lose or duplicate rows, and must keep the file layout efficient for later runs."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, struct

from quayside import (
    BatchId,
    Destination,
    land_deliveries,
    sync_changes,
    write_batch,
    write_source,
)
from quayside.modes import APPEND, TRUNCATE_INSERT, UPSERT
from quayside.plans import loads, merges, merges_sql
from quayside.sources.tables import RECORD_KEY, declared_schema
from tests.backlogs import generate_random_backlog
from tests.support import (
    assert_matches_sql,
    assert_values,
    at,
    create_df,
    settings,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (merges.merge_collapsed_backlog, RECORD_KEY),
        (merges.merge_partial_update, merges.ACCOUNT_KEY),
    ],
)
def test_rerun_on_extended_then_corrected_log_matches_fresh_run(
    spark, tmp_path, job, key
):
    backlog = generate_random_backlog(21)
    full_log = backlog.batch_records
    log_versions = [
        full_log[: len(full_log) // 2],
        full_log,
        [record | {"status": "corrected"} for record in full_log],
    ]
    for run, records in enumerate(log_versions):
        data_dir = write_tables(
            tmp_path / str(run), **backlog._replace(batch_records=records)._asdict()
        )
        merged_df = job(
            spark,
            data_dir,
            loads.create_destination(spark, data_dir, tmp_path / "out", key).path,
        )
        assert_matches_sql(
            merged_df, data_dir, getattr(merges_sql, job.__name__.upper())
        )


@pytest.mark.parametrize(
    ("mode", "held"), [(APPEND, "aba"), (TRUNCATE_INSERT, "a"), (UPSERT, "a")]
)
def test_write_source_skips_unchanged_data_but_applies_corrections_and_reverts(
    spark, tmp_path, mode, held
):
    Destination.create(spark, tmp_path, "k int, v string", ["k"])
    source_versions = [
        create_df(spark, "k int, v string", [(1, value)]) for value in "aaba"
    ]
    assert [
        write_source(Destination(spark, tmp_path), df, mode, "run")
        for df in source_versions
    ] == [True, False, True, True]
    assert_values(Destination(spark, tmp_path).read(), [(1, value) for value in held])


def test_incremental_sync_uses_per_stream_cursor(spark, tmp_path):
    schema = "stream_id string, k int, v string, updated_at timestamp"
    replica = Destination.create(
        spark, tmp_path, f"{schema}, last_run int", ["stream_id", "k"]
    )
    first_rows = [
        ("a", 1, "old", at(1)),
        ("a", 2, "old", at(5)),
        ("a", 3, "gone", at(2)),
        ("b", 1, "old", None),
    ]
    second_rows = [
        ("a", 1, "missed", at(4)),
        ("a", 2, None, at(5)),
        ("a", 4, "missed", None),
        ("b", 1, "new", at(0)),
    ]
    runs = [(first_rows, 1), (second_rows, 2), (first_rows, 2)]
    assert [
        sync_changes(replica, create_df(spark, schema, rows), run) for rows, run in runs
    ] == [True, True, False]
    expected = [
        ("a", 1, "old", 1),
        ("a", 2, None, 2),
        ("a", 3, "gone", 1),
        ("b", 1, "new", 2),
    ]
    assert_values(replica.read().drop("updated_at"), expected)


def test_small_changes_after_large_merge_rewrite_only_affected_files(
    spark, tmp_path, hot_keys
):
    def count_rewritten_files(apply_change) -> int:
        files_before = destination.snapshot().files()
        apply_change()
        return len(files_before - destination.snapshot().files())

    def refresh_one_stream():
        delivery = {
            "delivery_id": 1,
            "stream_id": "s12",
            "run_id": "r",
            "batch_seq": 1,
            "payload_sha256": "x",
        }
        deliveries_df = create_df(
            spark, declared_schema("batch_deliveries"), [delivery | {"sent_at": at(0)}]
        )
        with destination.transaction() as transaction:
            land_deliveries(
                transaction,
                deliveries_df,
                df.withColumn("delivery_id", lit(1).cast("long")),
                TRUNCATE_INSERT,
            )

    df = spark.range(16_000).selectExpr(
        "format_string('s%02d', id div 1000) AS stream_id", "id AS record_id", "id AS v"
    )
    hot_key_df = spark.range(8000).selectExpr(
        "'s03' AS stream_id", "-1L AS record_id", "id AS v"
    )
    destination = Destination.create(spark, tmp_path, df.schema, RECORD_KEY)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        },
    ):
        write_batch(
            destination,
            df.union(hot_key_df).repartition(12),
            APPEND,
            BatchId("r", "s", 1, ""),
        )
        write_batch(
            destination,
            df.filter("record_id % 2 = 0"),
            UPSERT,
            BatchId("r", "s", 2, ""),
        )
    rows_per_file = [
        row[1]
        for row in destination.read().groupBy(input_file_name()).count().collect()
    ]
    assert len(rows_per_file) == 12 and max(rows_per_file) < 4000

    updates_df = df.filter(col("record_id").between(7000, 7050))
    assert (
        1
        <= count_rewritten_files(
            lambda: write_batch(
                destination, updates_df, UPSERT, BatchId("r", "s", 3, "")
            )
        )
        <= 2
    )
    assert 1 <= count_rewritten_files(refresh_one_stream) <= 2
    assert destination.read().count() == 24_000


@pytest.mark.parametrize(
    "job", [loads.upsert_load, loads.sync_all_streams, merges.merge_collapsed_backlog]
)
def test_large_merges_write_files_with_non_overlapping_key_ranges(spark, tiny_dir, job):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        keyed_df = job(spark, tiny_dir).filter("record_id IS NOT NULL")
    key = struct(*RECORD_KEY)
    key_ranges = sorted(
        row[1:]
        for row in keyed_df.groupBy(input_file_name())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    assert len(key_ranges) == 8 and all(
        previous[1] <= current[0] for previous, current in pairwise(key_ranges)
    )
