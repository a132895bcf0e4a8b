"""Loading a whole backlog at once must give the same result as loading its deliveries sequentially."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from quayside import Destination, MissingDestination, SchemaMismatch, land_deliveries
from quayside.modes import (
    APPEND,
    INSERT_ONLY,
    KEYLESS_INSERT,
    STREAM_MODES,
    TRUNCATE_INSERT,
    UPSERT,
    WRITE_MODES,
)
from quayside.operators import conflicts
from quayside.plans import loads, merges
from quayside.sinks.backlog import read_ledger
from quayside.sinks.destination import QUARANTINE, Transaction
from quayside.sources.scratch import shared_folder
from quayside.sources.tables import read_table
from tests.backlogs import (
    STREAMS,
    Backlog,
    build_sync_config,
    simulate_sequential_load,
    generate_random_backlog,
    with_ambiguous_delivery,
)
from tests.support import (
    assert_same_rows,
    assert_values,
    at,
    create_df,
    collect_dicts,
    write_tables,
)


def same_mode_for_all_streams(mode: str) -> dict[str, str]:
    return dict.fromkeys(STREAMS, mode)


def run_load(spark, data_dir, out_dir, mode, where="true") -> Destination:
    destination = loads.create_destination(spark, data_dir, out_dir)
    deliveries_df = read_table(spark, data_dir, "batch_deliveries").filter(where)
    with destination.transaction() as transaction:
        land_deliveries(
            transaction,
            deliveries_df,
            read_table(spark, data_dir, "batch_records"),
            mode,
        )
    return destination


def build_backlog(*batches: tuple[int, list[int]]) -> Backlog:
    """Build a single-stream backlog from (batch_seq, keys) pairs given in delivery order."""
    base_row = dict.fromkeys(["account_id", "amount", "note", "tags", "updated_at"]) | {
        "stream_id": "busy"
    }
    deliveries, rows = [], []
    for delivery_id, (batch_seq, keys) in enumerate(batches, 1):
        batch = {
            "stream_id": "busy",
            "run_id": "a",
            "batch_seq": batch_seq,
            "payload_sha256": str(keys),
        }
        deliveries.append(
            batch | {"delivery_id": delivery_id, "sent_at": at(delivery_id)}
        )
        for row_no, key in enumerate(keys):
            rows.append(
                base_row
                | {
                    "delivery_id": delivery_id,
                    "row_no": row_no,
                    "record_id": key,
                    "status": str(batch_seq),
                }
            )
    return Backlog([], deliveries, rows)


@pytest.mark.parametrize("mode", WRITE_MODES)
def test_write_mode_matches_sequential_load(spark, tmp_path, mode):
    backlog = generate_random_backlog(1, repeats=0.01)
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    expected = simulate_sequential_load(backlog, same_mode_for_all_streams(mode)).rows
    assert_same_rows(run_load(spark, data_dir, tmp_path / "out", mode).read(), expected)


@pytest.mark.parametrize("mode", [UPSERT, INSERT_ONLY, KEYLESS_INSERT])
def test_merge_mode_matches_sequential_load_with_hot_key(
    spark, tmp_path, hot_keys, mode
):
    backlog = generate_random_backlog(2, repeats=0.01)
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    expected = simulate_sequential_load(backlog, same_mode_for_all_streams(mode)).rows
    assert_same_rows(run_load(spark, data_dir, tmp_path / "out", mode).read(), expected)


@pytest.mark.parametrize("mode", STREAM_MODES)
def test_incremental_load_matches_sequential_load(spark, tmp_path, mode):
    backlog = with_ambiguous_delivery(generate_random_backlog(3), 42)
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    run_load(spark, data_dir, tmp_path / "out", mode, col("sent_at") < at(38))
    destination = run_load(spark, data_dir, tmp_path / "out", mode)
    assert_same_rows(
        destination.read(),
        simulate_sequential_load(backlog, same_mode_for_all_streams(mode)).rows,
    )


def test_late_arriving_truncate_replays_subsequent_batches(spark, tmp_path):
    backlog = build_backlog((1, [1]), (2, [2]), (1, [1]), (2, [2]), (3, [3]))
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    run_load(spark, data_dir, tmp_path / "out", TRUNCATE_INSERT, "delivery_id <> 3")
    destination = run_load(spark, data_dir, tmp_path / "out", TRUNCATE_INSERT)
    assert_values(destination.read().select("record_id"), [(1,), (2,), (3,)])
    assert read_ledger(destination.snapshot()).count() == 5


def test_empty_first_batch_truncates_destination_and_preserves_schema(spark, tmp_path):
    backlog = build_backlog((1, []))._replace(
        target_rows=[{"stream_id": "busy", "record_id": 1}]
    )
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    refreshed_df = loads.refresh_load(spark, data_dir)
    assert refreshed_df.isEmpty()
    assert refreshed_df.dtypes == read_table(spark, data_dir, "target_rows").dtypes


def test_sync_handles_mixed_modes_rejected_streams_and_interruption(
    spark, tmp_path, monkeypatch
):
    modes = dict(zip(STREAMS, [UPSERT, TRUNCATE_INSERT, KEYLESS_INSERT]))
    backlog = with_ambiguous_delivery(generate_random_backlog(4), 30)
    data_dir = write_tables(
        tmp_path / "in",
        **backlog._asdict(),
        **build_sync_config(modes | {"fourth": "Append"})
    )
    out_dir = str(tmp_path / "out")
    expected = simulate_sequential_load(backlog, modes)
    loads.create_destination(spark, data_dir, out_dir)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "replace", raise_interrupt)
        loads.sync_all_streams(spark, data_dir, out_dir)
    assert_same_rows(Destination(spark, out_dir).read(), backlog.target_rows)

    assert_same_rows(loads.sync_all_streams(spark, data_dir, out_dir), expected.rows)
    report = {
        row["stream_id"]: row
        for row in collect_dicts(loads.sync_report(spark, data_dir, out_dir))
    }
    assert_same_rows(Destination(spark, out_dir).read(), expected.rows)
    (failed_id,) = [
        delivery_id
        for delivery_id, (outcome, _, _) in expected.merges.items()
        if outcome == "failed"
    ]
    assert (report["busy"]["status"], report["busy"]["failed_delivery_id"]) == (
        "stopped",
        failed_id,
    )
    assert (report["fourth"]["status"], report["fourth"]["refusal"]) == (
        "refused",
        "unknown_mode",
    )
    assert report["second"]["status"] == "synced"
    assert not list(Path(shared_folder(spark)).glob("stage-*"))


def test_stopped_stream_is_reported_with_failed_delivery(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        **build_backlog((1, [1, 1]), (2, [1, 1, 2]), (3, [3]))._asdict()
    )
    loads.create_destination(spark, data_dir, tmp_path / "out")
    assert_values(
        loads.upsert_load(spark, data_dir, tmp_path / "out").select("record_id"),
        [(1,), (1,)],
    )
    report_df = Destination(spark, tmp_path / "out").read(loads.REPORT)
    assert_values(report_df.select("stream_id", "delivery_id"), [("busy", 2)])


def test_stopped_stream_resumes_and_quarantines_failed_batch_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", **build_backlog((1, [1]), (2, [1, 1, 2]), (3, [3]))._asdict()
    )
    loads.create_destination(spark, data_dir, tmp_path / "out")
    loads.upsert_load(spark, data_dir, tmp_path / "out")
    for _ in range(2):
        loads.upsert_skip_failed_batches(spark, data_dir, tmp_path / "out")
        destination = Destination(spark, tmp_path / "out")
        assert_values(destination.read().select("record_id"), [(1,), (3,)])
        assert_values(
            destination.read(QUARANTINE).select("delivery_id", "record_id"),
            [(2, 1), (2, 1), (2, 2)],
        )


def assert_skips_match_model(spark, tmp_path, backlog):
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    expected = simulate_sequential_load(
        backlog, same_mode_for_all_streams(UPSERT), skip_failed=True
    )
    loads.create_destination(spark, data_dir, tmp_path / "out")
    outcomes_df = loads.upsert_skip_failed_batches(spark, data_dir, tmp_path / "out")
    assert_values(
        outcomes_df.drop("stream_id"),
        [(delivery_id, *result) for delivery_id, result in expected.merges.items()],
    )
    destination = Destination(spark, tmp_path / "out")
    assert_same_rows(destination.read(), expected.rows)

    failed_ids = {
        delivery_id
        for delivery_id, (outcome, _, _) in expected.merges.items()
        if outcome == "failed"
    }
    stream_by_delivery = {
        delivery["delivery_id"]: delivery["stream_id"]
        for delivery in backlog.batch_deliveries
    }
    quarantined_rows = [
        row for row in backlog.batch_records if row["delivery_id"] in failed_ids
    ]
    quarantined_rows = [
        row
        for row in quarantined_rows
        if row["stream_id"] == stream_by_delivery[row["delivery_id"]]
    ]
    assert failed_ids
    assert_values(
        destination.read(QUARANTINE).select("delivery_id", "row_no"),
        [(row["delivery_id"], row["row_no"]) for row in quarantined_rows],
    )


def test_skips_failed_batches(spark, tmp_path):
    assert_skips_match_model(spark, tmp_path, generate_random_backlog(5, repeats=0.3))


def test_skips_failed_batches_when_stream_exceeds_task_limit(
    spark, tmp_path, monkeypatch, hot_keys
):
    monkeypatch.setattr(conflicts, "CLAIMS_PER_TASK", 6)
    assert_skips_match_model(spark, tmp_path, generate_random_backlog(6, repeats=0.3))


def test_each_failure_in_conflict_chain_lets_next_delivery_succeed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(conflicts, "CLAIMS_PER_TASK", 8)
    backlog = build_backlog(*[(i, [i, i, i + 1]) for i in range(1, 12)])
    assert_skips_match_model(spark, tmp_path, backlog)


def test_compaction_reduces_file_count_without_reloading_deliveries(spark, tmp_path):
    backlog = generate_random_backlog(7)
    data_dir = write_tables(tmp_path / "in", **backlog._asdict())
    out_dir = tmp_path / "out"
    for cutoff in (10, 20):
        files_before = (
            run_load(spark, data_dir, out_dir, APPEND, col("sent_at") < at(cutoff))
            .snapshot()
            .files()
        )
    loads.compact_appended_loads(
        spark, data_dir, out_dir, settled_before=at(99).isoformat()
    )
    destination = Destination(spark, out_dir)
    assert len(destination.snapshot().files()) < len(files_before)
    assert_same_rows(
        destination.read(),
        simulate_sequential_load(backlog, same_mode_for_all_streams(APPEND)).rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        loads.resume_append_after_stop,
        merges.merge_collapsed_backlog,
        merges.repair_duplicate_keys,
    ],
)
def test_job_is_idempotent(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path / "in",
        **generate_random_backlog(8)._asdict(),
        **build_sync_config(same_mode_for_all_streams(APPEND))
    )
    if job is not loads.resume_append_after_stop:
        loads.create_destination(spark, data_dir, tmp_path / "out")
    first_run_rows = collect_dicts(job(spark, data_dir, tmp_path / "out"))
    assert first_run_rows
    assert_same_rows(job(spark, data_dir, tmp_path / "out"), first_run_rows)


def test_missing_table_is_never_created(spark, tmp_path):
    with pytest.raises(MissingDestination):
        loads.create_destination(spark, str(tmp_path / "nowhere"), tmp_path / "out")
    assert not Destination(spark, tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job",
    [loads.sync_all_streams, loads.publish_destinations, merges.merge_partial_update],
)
def test_nonexistent_destination_path_raises(spark, tiny_dir, tmp_path, job):
    with pytest.raises(MissingDestination):
        job(spark, tiny_dir, tmp_path / "mistyped")
    assert not (tmp_path / "mistyped").exists()


def test_upsert_without_update_columns_only_inserts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", **build_backlog((1, [1]), (2, [1, 1, 2]))._asdict()
    )
    key_columns = ["stream_id", "record_id"]
    destination = Destination.create(
        spark, tmp_path / "out", "stream_id string, record_id bigint", key_columns
    )
    with destination.transaction() as transaction:
        input_dfs = [
            read_table(spark, data_dir, table)
            for table in ("batch_deliveries", "batch_records")
        ]
        land_deliveries(transaction, *input_dfs, UPSERT)
    assert_values(destination.read(), [("busy", 1), ("busy", 2)])


def test_rejects_unknown_mode_and_key_without_stream_id(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **build_backlog((1, [1]))._asdict())
    with pytest.raises(ValueError, match="unknown write mode"):
        run_load(spark, data_dir, tmp_path / "out", "merge")
    empty_df = create_df(spark, "delivery_id bigint", [])
    destination = loads.create_destination(
        spark, data_dir, tmp_path / "other", key=["record_id"]
    )
    with pytest.raises(
        SchemaMismatch, match="stream_id"
    ), destination.transaction() as transaction:
        land_deliveries(transaction, empty_df, empty_df, UPSERT)
