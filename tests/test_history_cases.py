"""Test each outcome of the load job and failure reports against hand-written expected rows."""

from datetime import date

from quayside.plans import history
from tests.cases import STREAMS, delivery, job, records, token
from tests.support import assert_values, at


def make_chain_id(delivery_id: int, stream_id: str = "append") -> str:
    return "load_" + token(f"r|{stream_id}|1||c{delivery_id}")


def test_load_decision_selects_retry_action(run):
    upsert_chain_id = make_chain_id(9, "upsert")
    refresh_chain_id = make_chain_id(10, "truncate_insert")
    decisions_df = run(
        history.load_decision,
        sync_streams=STREAMS,
        batch_deliveries=[
            *[delivery(delivery_id) for delivery_id in range(1, 7)],
            delivery(7, row_count=0),
            delivery(8, "truncate_insert", row_count=0),
            delivery(9, "upsert"),
            delivery(10, "truncate_insert"),
            delivery(11, "truncate_insert", 2),
            delivery(12, "unlisted"),
        ],
        load_jobs=[
            job(f"{make_chain_id(1)}_1"),
            job(f"{make_chain_id(2)}_0"),
            job(f"{make_chain_id(3)}_0", "RUNNING"),
            job(f"{make_chain_id(4)}_0", code=400),
            job(f"{make_chain_id(5)}_0", code=503),
            *[job(f"{make_chain_id(6)}_{index}", code=503) for index in range(64)],
            job(f"{upsert_chain_id}_0"),
            job(f"{refresh_chain_id}_0", code=400),
        ],
    )
    expected = [
        (1, False, "submit", f"{make_chain_id(1)}_0"),
        (2, False, "skip", None),
        (3, False, "wait", f"{make_chain_id(3)}_0"),
        (4, False, "stop", None),
        (5, False, "submit", f"{make_chain_id(5)}_1"),
        (6, False, "refuse", None),
        (7, False, "skip", None),
        (8, True, "truncate_only", None),
        (9, True, "prepare_and_submit", f"{upsert_chain_id}_1"),
        (10, True, "prepare_and_submit", f"{refresh_chain_id}_1"),
        (11, False, "submit", None),
    ]
    assert_values(decisions_df, expected)


def test_error_reason_takes_precedence_over_http_status(run):
    jobs = [
        *[job("throttled", code=403, reason="rateLimitExceeded")] * 2,
        job("other case", code=403, reason="RateLimitExceeded"),
        *[job(str(code), code=code) for code in (399, 400, 408, 429, 499, 500)],
        job("no code", error_result="failed"),
        job("committed", reason="backendError"),
        job("running", "RUNNING", 400),
    ]
    permanent_by_status = {
        399: False,
        400: True,
        408: False,
        429: False,
        499: True,
        500: False,
    }
    expected = [
        ("throttled", 403, False, "reason"),
        ("other case", 403, True, "status"),
        ("no code", None, False, "status"),
    ]
    expected += [
        (str(code), code, permanent, "status")
        for code, permanent in permanent_by_status.items()
    ]
    assert_values(run(history.classify_job_failures, load_jobs=jobs), expected)


def test_classifies_write_errors_as_permanent_or_retryable(run):
    cases = [
        ("auth", {}, True),
        ("api", {"http_code": 404}, True),
        ("api", {"http_code": 404, "reasons": [None, "tableUnavailable"]}, False),
        ("api", {"http_code": 429}, False),
        ("api", {}, False),
        ("database", {"class_names": ["Custom", "IntegrityError"]}, True),
        ("database", {"class_names": ["OperationalError", "MyDataError"]}, False),
        ("encode", {}, True),
        ("encode", {"class_names": ["MemoryError"]}, False),
        ("refresh", {"oauth_error": "invalid_grant"}, True),
        ("refresh", {"oauth_error": "invalid_grant", "flagged_transient": True}, False),
        ("refresh", {"oauth_error": "slow_down", "message": "invalid_grant"}, False),
        ("refresh", {"oauth_error": "", "message": "got access_denied again"}, True),
        ("refresh", {"message": "ACCESS_DENIED"}, False),
        ("transport", {"http_code": 400}, False),
        (None, {"http_code": 400}, False),
    ]
    errors = [
        {"error_id": error_id, "error_kind": kind} | fields
        for error_id, (kind, fields, _) in enumerate(cases)
    ]
    expected = [
        (error_id, kind, permanent)
        for error_id, (kind, _, permanent) in enumerate(cases)
    ]
    assert_values(run(history.classify_write_errors, write_errors=errors * 2), expected)


def test_load_reconciliation_statuses(run):
    row_counts = {1: [2], 4: [2, 2], 5: [None], 6: [1], 7: [3], 99: [5]}
    jobs = [
        job(f"{make_chain_id(n)}_{index}", output_rows=count)
        for n in row_counts
        for index, count in enumerate(row_counts[n])
    ]
    jobs += [
        job(f"{make_chain_id(8, 'upsert')}_9", output_rows=7),
        job(f"{make_chain_id(8, 'upsert')}_10", output_rows=1),
    ]
    reconciled_df = run(
        history.reconcile_loads,
        sync_streams=STREAMS,
        batch_deliveries=[
            *map(delivery, range(1, 8)),
            delivery(8, "upsert"),
            delivery(9, checksum="c1"),
        ],
        batch_records=sum(
            (records(n, 1, 2) for n in (1, 3, 4, 5, 6, 7, 9)),
            records(8, 1, stream_id="upsert"),
        ),
        load_jobs=[*jobs, jobs[0], job(f"{make_chain_id(3)}_0", code=500)],
    )
    expected = [
        (1, 2, 1, 2, "ok"),
        (2, 0, 0, None, "empty"),
        (3, 2, 0, None, "missing"),
        (4, 2, 2, 2, "doubled"),
        (5, 2, 1, None, "uncounted"),
        (6, 2, 1, 1, "short"),
        (7, 2, 1, 3, "surplus"),
        (8, 1, 2, 1, "ok"),
        (None, None, 1, 5, "unexpected"),
    ]
    assert_values(reconciled_df.drop("token"), expected)


def test_chain_anomalies_reports_jobs_missed_by_retry(run):
    jobs = [
        job(f"{make_chain_id(1)}_0", "PENDING"),
        *[job(f"{make_chain_id(1)}_{index}") for index in (1, 3, 64, "02", "02")],
    ]
    expected = [
        ("0", "live_not_last", False),
        ("3", "behind_gap", True),
        ("64", "over_cap", True),
        ("02", "no_chain", True),
    ]
    result_df = run(history.chain_anomalies, load_jobs=jobs).drop("token")
    assert_values(
        result_df, [(f"{make_chain_id(1)}_{index}", *rest) for index, *rest in expected]
    )


def test_selects_action_for_job_id_conflict(run):
    log = [
        delivery(1),
        delivery(2, "upsert"),
        delivery(3, "truncate_insert"),
        delivery(4, "truncate_insert", 2, epoch="e"),
        delivery(5, "truncate_insert", 2),
        delivery(6, "unlisted"),
    ]
    actions = {
        1: "attach",
        2: "retry",
        3: "retry",
        4: "attach",
        5: "fail",
        6: "fail",
        7: "fail",
        None: "fail",
    }
    errors = [
        {"error_id": n or 0, "delivery_id": n, "error_kind": "api", "http_code": 409}
        for n in actions
    ]
    errors.append(errors[0] | {"error_id": 9, "http_code": 400})
    result_df = run(
        history.submit_conflict_actions,
        sync_streams=STREAMS,
        batch_deliveries=log,
        write_errors=errors,
    )
    assert_values(
        result_df,
        [
            (delivery_id or 0, delivery_id, action)
            for delivery_id, action in actions.items()
        ],
    )


def test_late_commit_flags_only_other_committed_jobs_spanning_truncate(run):
    jobs = [
        *[job("stray", ended_at=at(6), output_rows=3)] * 2,
        job("ends then", ended_at=at(5)),
        job("starts then", created_at=at(5), ended_at=at(6)),
        job("failed", code=500, ended_at=at(6)),
        job("elsewhere", table_name="other", ended_at=at(6)),
        job(f"{make_chain_id(5, 'truncate_insert')}_0", ended_at=at(6)),
    ]
    log = [
        delivery(5, "truncate_insert"),
        delivery(3, "truncate_insert", 2),
        delivery(4),
    ]
    result_df = run(
        history.late_commit_after_truncate,
        sync_streams=STREAMS,
        batch_deliveries=log,
        load_jobs=jobs,
    )
    assert_values(result_df, [(5, "stray", "truncate_insert", at(5), at(6), 3)])


def test_aggregates_load_usage_by_utc_day(run):
    jobs = [
        *[job("a", input_bytes=10, output_rows=2, reason="quotaExceeded")] * 2,
        job("b", code=403, reason="quotaExceeded", input_bytes=5, output_rows=9),
        job("c", code=400),
        job("d", "RUNNING", created_at=at(-1)),
    ]
    expected = [
        ("shop", date(2026, 3, 1), 3, 1, 2, 1, 15, 5, 2),
        ("shop", date(2026, 2, 28), 1, 0, 0, 0, 0, 0, 0),
    ]
    assert_values(run(history.daily_load_usage, load_jobs=jobs), expected)


def test_retry_outcomes_counts_recovered_failures(run):
    jobs = [
        job(f"{make_chain_id(1)}_0", code=503),
        job(f"{make_chain_id(1)}_1", code=503),
        job(f"{make_chain_id(1)}_2"),
    ]
    jobs += [job(f"{make_chain_id(2)}_0", code=400), job("no chain", code=400)]
    expected = [("failed", 503, False, 2, 2, 1), ("failed", 400, True, 1, 0, 0)]
    assert_values(run(history.retry_outcomes, load_jobs=jobs * 2), expected)


def test_dataset_location_uses_latest_job_with_location(run):
    jobs = [
        job("a", job_location="US"),
        job("b", job_location="asia-east1", created_at=at(1)),
        job("c", created_at=at(2)),
    ]
    jobs += [
        job("d", job_location="EU", table_schema="europe"),
        job("e", table_schema="unknown"),
    ]
    expected = [
        ("sales", "asia-east1", 3, 1, True),
        ("europe", "EU", 1, 0, False),
        ("unknown", None, 1, 1, None),
    ]
    assert_values(
        run(history.dataset_locations, load_jobs=jobs).drop("table_catalog"), expected
    )
