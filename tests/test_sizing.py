"""Approximate results must be within their documented error bounds of the exact values."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from quayside.plans import json_columns, sizing
from tests.support import (
    assert_values,
    at,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
    write_tables,
)


def assert_quantile(estimate: int, values: list[int], quantile: float) -> None:
    sorted_values, count = sorted(values), len(values)
    min_rank = math.floor((quantile - 0.005) * count)
    max_rank = math.ceil((quantile + 0.005) * count)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


def make_timed_jobs(data_dir: str) -> dict[str | None, list[dict]]:
    jobs_by_location = defaultdict(list)
    for job in {
        row["job_id"]: row for row in read_stored_rows(data_dir, "load_jobs")
    }.values():
        has_valid_end_time = (
            job["ended_at"] is not None and job["ended_at"] >= job["created_at"]
        )
        if (
            job["state"] == "DONE"
            and job["error_result"] is None
            and has_valid_end_time
        ):
            jobs_by_location[job["job_location"]].append(
                job | {"took": job["ended_at"] - job["created_at"]}
            )
    return jobs_by_location


def test_approx_distinct_key_counts(spark, data_dir, tmp_path):
    target_rows = read_stored_rows(data_dir, "target_rows")
    batch_records = read_stored_rows(data_dir, "batch_records")
    target_rows += [{"stream_id": "no keys", "record_id": None}]
    target_rows += [{"stream_id": "large", "record_id": key} for key in range(30_000)]
    batch_records += [
        {"stream_id": "large", "record_id": key} for key in range(20_000, 60_000)
    ]
    ids_by_stream = defaultdict(lambda: ([], []))
    for side, rows in enumerate([target_rows, batch_records]):
        for row in rows:
            ids_by_stream[row["stream_id"]][side].append(row["record_id"])

    baseline_df = sizing.approx_key_uniqueness(
        spark,
        write_tables(
            tmp_path / "a", target_rows=target_rows, batch_records=batch_records
        ),
    )
    assert baseline_df.count() == len(ids_by_stream)
    for stream_id, target_count, source_count, *estimates in collect_tuples(
        baseline_df
    ):
        target_ids, source_ids = ids_by_stream[stream_id]
        assert (target_count, source_count) == (len(target_ids), len(source_ids))
        assert estimates == [
            pytest.approx(len(set(ids) - {None}), rel=0.05)
            for ids in (target_ids, source_ids, target_ids + source_ids)
        ]
    duplicated_dir = write_tables(
        tmp_path / "b",
        target_rows=target_rows[::-1] * 2,
        batch_records=batch_records * 2,
    )
    count_cols = ["held_rows", "delivered_rows"]
    assert_values(
        sizing.approx_key_uniqueness(spark, duplicated_dir).drop(*count_cols),
        collect_tuples(baseline_df.drop(*count_cols)),
    )


def test_approx_hot_keys(spark, data_dir, tmp_path):
    records = read_stored_rows(data_dir, "batch_records")
    records += [{"stream_id": "null", "account_id": None, "record_id": 2**60 + 1}] * (
        len(records) // 90
    )
    actual = collect_tuples(
        sizing.approx_hot_keys(spark, write_tables(tmp_path, batch_records=records))
    )
    columns = ["stream_id", "account_id", "record_id"]
    total = len(records)
    counts = Counter(
        (name, None if row[name] is None else str(row[name]))
        for row in records
        for name in columns
    )
    assert {value for value, count in counts.items() if count >= total / 100} <= {
        row[:2] for row in actual
    }
    for name, value, estimate, total_rows in actual:
        assert total_rows == total
        assert counts[name, value] >= total / 200 >= abs(estimate - counts[name, value])


def test_approx_load_latency(spark, data_dir):
    jobs_by_location = make_timed_jobs(data_dir)
    actual = collect_dicts(sizing.approx_load_latency(spark, data_dir))
    assert len(actual) == len(jobs_by_location)
    for row in actual:
        durations_ms = [
            job["took"] // timedelta(milliseconds=1)
            for job in jobs_by_location[row["job_location"]]
        ]
        assert (row["job_count"], row["max_ms"]) == (
            len(durations_ms),
            max(durations_ms),
        )
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_ms"], durations_ms, percentile / 100)


def test_approx_json_sizes(spark, data_dir):
    jobs = {
        "recipient": json_columns.json_struct,
        "parcels": json_columns.json_array,
        "attrs": json_columns.json_map,
    }
    stats_by_column = {
        row["column_name"]: row
        for row in collect_dicts(sizing.approx_json_sizes(spark, data_dir))
    }
    for name, job in jobs.items():
        sizes = [
            len(text.encode())
            for _, text in collect_tuples(
                job(spark, data_dir).filter(col(name).isNotNull())
            )
        ]
        row = stats_by_column[name]
        assert (row["cell_count"], row["total_bytes"], row["max_bytes"]) == (
            len(sizes),
            sum(sizes),
            max(sizes),
        )
        assert_quantile(row["p50_bytes"], sizes, 0.5)
        assert_quantile(row["p99_bytes"], sizes, 0.99)


def test_approx_json_sizes_with_all_null_columns(spark, tmp_path):
    sizes_df = sizing.approx_json_sizes(
        spark, write_tables(tmp_path, shipments=[{"shipment_id": 1}])
    )
    assert_values(
        sizes_df,
        [(name, 0, 0, None, None, None) for name in ("recipient", "parcels", "attrs")],
    )


def test_load_time_regression_coefficients_and_holdout_error(spark, data_dir, tmp_path):
    jobs = read_stored_rows(data_dir, "load_jobs")
    constant_size_job = {
        "state": "DONE",
        "job_location": "constant",
        "input_bytes": 100,
        "created_at": at(0),
    }
    jobs += [
        constant_size_job | {"job_id": str(seconds), "ended_at": at(seconds)}
        for seconds in (1, 2, 6)
    ]
    input_dir = write_tables(tmp_path, load_jobs=jobs)
    cutoff = datetime(2026, 3, 22, tzinfo=UTC)
    expected = {}
    for location, timed_jobs in make_timed_jobs(input_dir).items():
        sized_jobs = [job for job in timed_jobs if job["input_bytes"] is not None]
        points = [
            (
                job["created_at"] < cutoff,
                job["input_bytes"] / 1000,
                job["took"].total_seconds(),
            )
            for job in sized_jobs
        ]
        train, test = (
            [point[1:] for point in points if point[0] == is_train]
            for is_train in (True, False)
        )
        if location is not None and train:
            xs, ys = zip(*train)
            slope, intercept = (
                statistics.linear_regression(xs, ys)
                if len(set(xs)) > 1
                else (0, statistics.mean(ys))
            )
            mae = (
                statistics.mean(abs(intercept + slope * x - y) for x, y in test)
                if test
                else None
            )
            expected[location] = pytest.approx(
                [len(train), len(test), intercept, slope, mae]
            )
    assert {
        location: rest
        for location, *rest in collect_tuples(sizing.load_time_model(spark, input_dir))
    } == expected
