"""Jobs must not shuffle rows that they only pass through, append or delete."""

import random

from quayside.modes import APPEND, KEYLESS_INSERT, UPSERT
from quayside.operators.deliveries import LEDGER_SCHEMA, with_history
from quayside.plans import loads, streams
from tests.backlogs import build_sync_config
from tests.support import (
    assert_values,
    at,
    measure_job_shuffle_bytes,
    create_df,
    write_tables,
)

KEYS = range(100)
NOTE_BYTES = 10_000
# Approximate size of a single shuffle with one row per key.
SINGLE_SHUFFLE_BYTES = len(KEYS) * NOTE_BYTES


def make_wide_rows(stream_id: str, keys=KEYS) -> list[dict]:
    """Build rows with a random, incompressible note that dominates the shuffle size."""
    rng = random.Random(f"{stream_id} {keys}")
    return [
        {
            "stream_id": stream_id,
            "record_id": key,
            "note": rng.randbytes(NOTE_BYTES // 2).hex(),
        }
        for key in keys
    ]


def make_batch_inputs(
    *batches: list[dict], seconds_apart: int = 1
) -> dict[str, list[dict]]:
    """Build the delivery log and records for the given batches, numbered from 1."""
    deliveries, records = [], []
    for batch_seq, rows in enumerate(batches, 1):
        batch = {
            "stream_id": rows[0]["stream_id"],
            "run_id": "a",
            "batch_seq": batch_seq,
            "payload_sha256": str(batch_seq),
        }
        deliveries.append(
            batch | {"delivery_id": batch_seq, "sent_at": at(batch_seq * seconds_apart)}
        )
        records += [
            row | {"delivery_id": batch_seq, "row_no": row_no}
            for row_no, row in enumerate(rows)
        ]
    return {"batch_deliveries": deliveries, "batch_records": records}


def assert_rows_equal(actual_df, expected_rows: list[dict]) -> None:
    columns = ["stream_id", "record_id", "note"]
    assert_values(
        actual_df.select(columns),
        [tuple(map(row.get, columns)) for row in expected_rows],
    )


def test_refresh_does_not_shuffle_truncated_retained_or_new_rows(spark, tmp_path):
    new_rows = make_wide_rows("wiped", range(100, 200))
    data_dir = write_tables(
        tmp_path,
        target_rows=make_wide_rows("wiped") + make_wide_rows("kept"),
        **make_batch_inputs(new_rows),
    )
    loaded_df, shuffle_bytes = measure_job_shuffle_bytes(
        spark, lambda: streams.stream_refresh(spark, data_dir)
    )
    assert_rows_equal(loaded_df, make_wide_rows("kept") + new_rows)
    assert 0 < shuffle_bytes < SINGLE_SHUFFLE_BYTES / 4


def test_mixed_mode_sync_shuffles_passthrough_rows_only_for_sorting(spark, tmp_path):
    modes = {"added": APPEND, "merged": UPSERT, "keyless": KEYLESS_INSERT}
    batches = [
        [{"stream_id": "merged", "record_id": 1}],
        make_wide_rows("added"),
        [{"stream_id": "keyless", "record_id": 50}],
    ]
    existing_rows = make_wide_rows("left alone") + make_wide_rows("merged", [1])
    data_dir = write_tables(
        tmp_path / "in",
        target_rows=existing_rows,
        **make_batch_inputs(*batches),
        **build_sync_config(modes),
    )
    destination = loads.create_destination(spark, data_dir, tmp_path / "out")
    _, shuffle_bytes = measure_job_shuffle_bytes(
        spark, lambda: loads.publish_destinations(spark, data_dir, destination.path)
    )
    assert_rows_equal(
        destination.read(),
        make_wide_rows("left alone") + [row for rows in batches for row in rows],
    )
    assert 0 < shuffle_bytes < 2.25 * SINGLE_SHUFFLE_BYTES


def test_large_micro_batch_does_not_shuffle_unmatched_target_rows(spark, tmp_path):
    changes = [{"stream_id": "busy", "record_id": key} for key in range(99, 400)]
    data_dir = write_tables(
        tmp_path, target_rows=make_wide_rows("busy"), **make_batch_inputs(changes)
    )
    loaded_df, shuffle_bytes = measure_job_shuffle_bytes(
        spark, lambda: streams.stream_upsert(spark, data_dir)
    )
    assert_rows_equal(loaded_df, make_wide_rows("busy")[:99] + changes)
    assert 0 < shuffle_bytes < SINGLE_SHUFFLE_BYTES / 4


def test_quarantine_shuffles_only_failed_batch_records(spark, tmp_path):
    row = {"stream_id": "busy", "record_id": -1}
    data_dir = write_tables(
        tmp_path,
        target_rows=[row],
        **make_batch_inputs([row, row], make_wide_rows("busy"), [row, row]),
    )
    outcomes_df, shuffle_bytes = measure_job_shuffle_bytes(
        spark, lambda: loads.upsert_skip_failed_batches(spark, data_dir)
    )
    assert_values(
        outcomes_df.drop("stream_id"),
        [(1, "failed", 0, 0), (2, "applied", 100, 0), (3, "failed", 0, 0)],
    )
    assert 0 < shuffle_bytes < 2.5 * SINGLE_SHUFFLE_BYTES


def test_appended_rows_are_shuffled_only_during_compaction(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **make_batch_inputs(
            make_wide_rows("early"), make_wide_rows("late"), seconds_apart=10 * 86_400
        ),
    )
    totals_df, shuffle_bytes = measure_job_shuffle_bytes(
        spark, lambda: loads.compact_appended_loads(spark, data_dir)
    )
    assert_values(totals_df, [("early", 100, 100, None), ("late", 100, 100, None)])
    assert 0 < shuffle_bytes < 1.5 * SINGLE_SHUFFLE_BYTES


def test_history_lookup_skips_already_processed_deliveries(spark):
    log = make_batch_inputs(*[[{"stream_id": "busy"}]] * 3)["batch_deliveries"]
    log = [
        entry | {"write_mode": APPEND, "outcome": "applied"}
        for entry in [*log, log[1] | {"delivery_id": 4}]
    ]
    history_df = with_history(
        create_df(spark, LEDGER_SCHEMA, log).drop("outcome"),
        create_df(spark, LEDGER_SCHEMA, log[:3]),
    )
    assert_values(history_df.select("delivery_id", "is_new"), [(2, False), (4, True)])
