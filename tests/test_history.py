"""Test edge cases of the delivery and load job reports that the sample tables do not cover."""

from collections import Counter, defaultdict

import pytest

from quayside.plans import deliveries, deliveries_sql, history, history_sql
from quayside.sources.tables import RECORD_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_values,
    at,
    collect_dicts,
    read_stored_rows,
    write_tables,
)

BASE_JOB = {
    "table_catalog": "c",
    "table_schema": "s",
    "table_name": "t",
    "state": "DONE",
    "created_at": at(0),
}


def make_load_job_chain(hex_digit: str, indexes, **overrides) -> list[dict]:
    return [
        BASE_JOB | {"job_id": f"load_{hex_digit * 32}_{index}"} | overrides
        for index in indexes
    ]


def make_delivery(delivery_id: int, **overrides) -> dict:
    defaults = {
        "stream_id": "s",
        "run_id": "r",
        "batch_seq": 1,
        "payload_sha256": "same",
        "sent_at": at(delivery_id),
    }
    return defaults | {"delivery_id": delivery_id} | overrides


@pytest.fixture(scope="module")
def chains_dir(spark, tmp_path_factory) -> str:
    jobs = [
        *make_load_job_chain("0", [1, 2]),
        *make_load_job_chain("1", range(63), error_result="invalid"),
        *make_load_job_chain("2", range(70), state="RUNNING"),
        *make_load_job_chain("3", [0], state="PENDING") * 3,
        *make_load_job_chain("3", [1, 3, 10**9, 10**25]),
        *make_load_job_chain("4", ["00", "1\n", "-1", ""]),
        *make_load_job_chain("A", [0]),
    ]
    return write_tables(tmp_path_factory.mktemp("chains"), load_jobs=jobs)


def test_chain_traversal_stops_at_first_gap_or_max_length(spark, chains_dir):
    assert_values(
        history.load_chain_state(spark, chains_dir),
        [
            ("0" * 32, 0, "empty", None, 2),
            ("1" * 32, 63, "failed", f"load_{'1' * 32}_62", 0),
            ("2" * 32, 64, "exhausted", f"load_{'2' * 32}_63", 6),
            ("3" * 32, 2, "committed", f"load_{'3' * 32}_1", 3),
        ],
    )


@pytest.mark.parametrize(
    "job", [history.chain_anomalies, history.reconcile_loads, history.retry_outcomes]
)
def test_chain_edge_cases_match_reference_sql(spark, chains_dir, job):
    assert_matches_sql(
        job(spark, chains_dir), chains_dir, getattr(history_sql, job.__name__.upper())
    )


def test_back_to_back_jobs_do_not_overlap(spark, tmp_path, either_path):
    intervals = [
        ("touching", 0, 5),
        ("touching", 5, 9),
        ("busy", 0, 9),
        ("busy", 1, 2),
        ("busy", 3, 4),
        ("busy", 3, 3),
    ]
    jobs = [
        BASE_JOB
        | {
            "job_id": str(job_id),
            "table_name": table,
            "created_at": at(start),
            "ended_at": at(end),
        }
        for job_id, (table, start, end) in enumerate(intervals)
    ]
    overlaps_df = history.overlapping_loads(
        spark, write_tables(tmp_path, load_jobs=jobs * 2)
    )
    assert_values(overlaps_df, [("c", "s", "busy", 2, at(1), 3)])


def test_detects_gaps_between_one_and_max_batch_seq(spark, tmp_path, either_path):
    log = [
        make_delivery(n, batch_seq=batch_seq)
        for n, batch_seq in enumerate([-4, 0, 3, 3, 4, 2**31 - 1])
    ]
    gaps_df = deliveries.batch_sequence_gaps(
        spark, write_tables(tmp_path, batch_deliveries=log)
    )
    assert_values(gaps_df, [("s", "r", 1, 2), ("s", "r", 5, 2**31 - 2)])


def test_detects_replay_with_mismatched_rows(spark, tmp_path):
    notes_by_delivery = {1: ["a", "b"], 2: ["b", "a"], 3: ["a", "B"], 4: [], 5: ["c"]}
    records = [
        {"delivery_id": delivery_id, "stream_id": "s", "row_no": row_no, "note": note}
        for delivery_id, notes in notes_by_delivery.items()
        for row_no, note in enumerate(notes)
    ]
    log = [
        make_delivery(1),
        make_delivery(2),
        make_delivery(3),
        make_delivery(4),
        make_delivery(5, payload_sha256="other"),
    ]
    data_dir = write_tables(tmp_path, batch_deliveries=log, batch_records=records)
    mismatches_df = deliveries.replay_mismatches(spark, data_dir)
    assert_values(mismatches_df, [(3, "s", 1, 2, 2), (4, "s", 1, 0, 2)])
    assert_matches_sql(mismatches_df, data_dir, deliveries_sql.REPLAY_MISMATCHES)


def test_digests_match_if_and_only_if_rows_match(spark, data_dir, tmp_path):
    edge_cases = [
        {},
        {"note": ""},
        {"note": "null"},
        {"status": ""},
        {"tags": []},
        {"tags": [None]},
        {"tags": ["a", "b"]},
    ]
    edge_cases += [
        {"tags": ["b", "a"]},
        {"updated_at": at(0)},
        {"updated_at": at(1e-6)},
    ]
    log = read_stored_rows(data_dir, "batch_deliveries") + [
        make_delivery(-i) for i in range(1, len(edge_cases) + 1)
    ]
    records = read_stored_rows(data_dir, "batch_records")
    records += [
        row | {"delivery_id": -i, "stream_id": "s", "row_no": 0}
        for i, row in enumerate(edge_cases, 1)
    ]
    row_counts = defaultdict(Counter)
    for row in records:
        row_counts[row["delivery_id"], row["stream_id"]][
            repr([row.get(name) for name in RECORD_COLUMNS])
        ] += 1
    contents = {
        entry["delivery_id"]: frozenset(
            row_counts[entry["delivery_id"], entry["stream_id"]].items()
        )
        for entry in log
    }
    min_ids = {
        content: delivery_id
        for delivery_id, content in sorted(contents.items(), reverse=True)
    }

    digests_df = deliveries.batch_digest(
        spark, write_tables(tmp_path, batch_deliveries=log, batch_records=records)
    )
    expected = [
        (delivery_id, sum(n for _, n in content), min_ids[content])
        for delivery_id, content in contents.items()
    ]
    assert_values(digests_df.drop("digest"), expected)
    digest_rows = collect_dicts(digests_df)
    assert len({(row["digest"], row["same_as"]) for row in digest_rows}) == len(min_ids)
    assert len({row["digest"] for row in digest_rows}) == len(min_ids)
