"""Test each outcome of the delivery and merge reports against hand-written expected rows."""

from quayside.plans import deliveries, merges
from tests.cases import STREAMS, delivery, held, records, token
from tests.support import assert_values, at

FULL_REFRESH_MODE = "truncate_insert"


def test_load_token_is_salted_only_for_later_refresh_batches(run):
    log = [
        delivery(1, "append", 2, epoch="e"),
        delivery(2, FULL_REFRESH_MODE, 1, epoch="e"),
        delivery(3, FULL_REFRESH_MODE, 2, epoch="e"),
    ]
    log += [delivery(4, FULL_REFRESH_MODE, 2), delivery(5, "unlisted")]
    expected = [
        (1, False, token("r|append|2||c1")),
        (2, False, token("r|truncate_insert|1||c2")),
        (3, True, token("r|truncate_insert|2|e|c3")),
        (4, True, None),
    ]
    assert_values(
        run(deliveries.load_token, sync_streams=STREAMS, batch_deliveries=log), expected
    )


def test_assigns_epochs_and_actions_to_refresh_deliveries(run):
    log = [
        delivery(delivery_id, FULL_REFRESH_MODE, batch_seq, "same")
        for delivery_id, batch_seq in enumerate([2, 1, 2, 2, 1, 2], 1)
    ]
    rows = records(2, 7, stream_id=FULL_REFRESH_MODE)
    result_df = run(
        deliveries.truncate_epochs,
        sync_streams=STREAMS,
        batch_deliveries=[*log, delivery(7)],
        batch_records=rows,
    )
    expected = [
        (1, 0, "append", True),
        (2, 1, "truncate_and_load", True),
        (3, 1, "append", True),
        (4, 1, "skip", True),
        (5, 2, "truncate_only", False),
        (6, 2, "append", False),
    ]
    assert_values(
        result_df.select("delivery_id", "epoch_no", "action", "superseded"), expected
    )


def test_batch_loads_once_per_writer_epoch(run):
    attempts = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (2, None),
        (2, None),
        (3, "a"),
        (3, "a"),
        (1, "c"),
        (2, "c"),
    ]
    log = [
        delivery(n, FULL_REFRESH_MODE, batch_seq, "same", epoch=epoch)
        for n, (batch_seq, epoch) in enumerate(attempts, 1)
    ]
    result_df = run(
        deliveries.refresh_double_loads, sync_streams=STREAMS, batch_deliveries=log
    )
    assert_values(result_df, [(2, FULL_REFRESH_MODE, 1, "r", 2, 4)])


def test_run_summary_aggregates_deliveries_and_errors(run):
    log = [
        delivery(1, checksum="a"),
        delivery(2, checksum="a"),
        delivery(3, checksum="b"),
        delivery(4, batch_seq=2),
    ]
    errors = [
        (1, 1, "auth"),
        (1, 1, "auth"),
        (2, 4, "transport"),
        (3, None, "auth"),
        (4, 99, "auth"),
    ]
    result_df = run(
        deliveries.run_summary,
        batch_deliveries=[*log, delivery(5, run_id="next")],
        write_errors=[
            dict(zip(["error_id", "delivery_id", "error_kind"], error))
            for error in errors
        ],
    )
    assert_values(
        result_df,
        [
            ("append", "r", 4, 2, 1, 1, at(1), at(4), 2, 1),
            ("append", "next", 1, 1, 0, 0, at(5), at(5), 0, 0),
        ],
    )


def test_delivery_completeness_statuses(run):
    log = [
        delivery(delivery_id, row_count=count)
        for delivery_id, count in enumerate([1, 2, 0, None, 0], 1)
    ]
    rows = sum((records(delivery_id, 7) for delivery_id in (1, 2, 3, 4, 6)), [])
    expected = [
        (1, 1, 1, "complete"),
        (2, 2, 1, "short"),
        (3, 0, 1, "surplus"),
        (4, None, 1, "uncounted"),
        (5, 0, 0, "complete"),
        (6, None, 1, "unlogged"),
    ]
    assert_values(
        run(
            deliveries.delivery_completeness, batch_deliveries=log, batch_records=rows
        ).drop("stream_id"),
        expected,
    )


def test_source_freshness_reports_hours_since_last_delivery(run):
    log = [delivery(1), delivery(2, "upsert", sent_at=at(3 * 3600))]
    rows = records(1, 7, updated_at=at(-5)) + records(9, 7, updated_at=at(99))
    result_df = run(
        deliveries.source_freshness,
        sync_streams=STREAMS[:3],
        batch_deliveries=log,
        batch_records=rows,
    )
    expected = [
        ("append", at(1), at(-5), 2),
        ("upsert", at(3 * 3600), None, 0),
        (FULL_REFRESH_MODE, None, None, None),
    ]
    assert_values(result_df.drop("write_mode"), expected)


def test_merge_preview_counts_each_row_once(run):
    result_df = run(
        merges.merge_preview,
        target_rows=held(1, 1, 2, None, tags='["é"]') + held(2, 3),
        batch_deliveries=[delivery(1), delivery(2)],
        batch_records=records(1, None, 4, 4, 4, 4, 2, 3, 1, 1, 1, tags=["é"]),
    )
    assert_values(result_df, [(1, "append", 1, 4, 2, 3), (2, "append", 0, 0, 0, 0)])


def test_duplicate_merge_key_fails_only_when_already_in_target(run):
    result_df = run(
        merges.merge_multi_match_keys,
        target_rows=held(1, 1, 1),
        batch_deliveries=[delivery(1), delivery(2)],
        batch_records=records(1, 1, 1, 2, 2, 3, None, None)
        + records(2, 3, 3)
        + records(9, 1, 1),
    )
    assert_values(
        result_df.drop("stream_id"),
        [
            (1, 1, 2, 3, False, True),
            (1, 2, 2, 0, False, False),
            (2, 3, 2, 0, True, True),
        ],
    )


def test_detects_stale_overwrites(run):
    timestamps = {1: [at(4), at(8), at(6)], 2: [at(7), at(8), None], 3: [at(0)]}
    rows = [
        row | {"updated_at": ts}
        for n in timestamps
        for row, ts in zip(records(n, 1, 1, 1), timestamps[n])
    ]
    log = [delivery(1), delivery(2), delivery(3, checksum="c1")]
    result_df = run(
        merges.stale_overwrite_audit,
        target_rows=held(1, updated_at=at(5)),
        batch_deliveries=log,
        batch_records=rows,
    )
    assert_values(
        result_df,
        [(1, 0, "append", 1, at(4), at(5)), (2, 0, "append", 1, at(7), at(8))],
    )


def test_refresh_diff_counts_retained_added_and_removed_rows(run):
    result_df = run(
        merges.refresh_diff,
        target_rows=held(1, 1, 2, None)
        + held(1, stream_id="emptied")
        + held(1, stream_id="idle"),
        batch_deliveries=[delivery(1), delivery(2), delivery(3, "emptied")],
        batch_records=records(1, 2) + records(2, 1, None, 3),
    )
    assert_values(
        result_df,
        [
            ("append", 4, 3, 2, 1, 2, False),
            ("emptied", 1, 0, 0, 0, 1, True),
            ("idle", 1, 1, 1, 0, 0, False),
        ],
    )
