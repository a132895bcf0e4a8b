"""Every job with a DuckDB reference query must return the same rows and types as that query."""

import importlib
import random
from importlib.util import find_spec

import pytest

from quayside.cli import jobs
from quayside.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, read_stored_rows, write_tables

# Maps each table to its non-nullable columns and whether duplicate rows are allowed.
OUTPUT_CONTRACTS = {
    "sync_streams": ("stream_id table_name write_mode", False),
    "batch_deliveries": (
        "delivery_id stream_id run_id batch_seq sent_at payload_sha256",
        False,
    ),
    "batch_records": ("delivery_id row_no stream_id", False),
    "target_rows": ("stream_id", True),
    "raw_records": ("message_id batch_id stream_id received_at", True),
    "shipments": ("shipment_id", False),
    "load_jobs": (
        "job_id table_catalog table_schema table_name state created_at",
        True,
    ),
    "write_errors": ("error_id raised_at", True),
    "endpoint_columns": (
        "table_catalog table_schema table_name column_name ordinal_position",
        False,
    ),
    "catalog_tables": (
        "table_catalog table_schema table_name table_type created_at",
        True,
    ),
    "orders": ("o_orderkey", False),
    "lineitem": ("l_orderkey", True),
}


def get_sql_statement(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_JOBS = {name: job for name, job in jobs().items() if get_sql_statement(job)}
# Streaming jobs are checked against dirty data in their own tests, which stop and restart them.
BATCH_JOBS = [name for name in SQL_JOBS if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    """Write the tiny dataset with nulls and duplicates wherever allowed, and skewed record and order keys."""

    def make_dirty_rows(table: str) -> list[dict]:
        rows = read_stored_rows(tiny_dir, table)
        required_cols, allows_duplicates = OUTPUT_CONTRACTS.get(
            table, (" ".join(rows[0]), True)
        )
        for row in rows:
            # Seed from the row's content so that duplicate rows stay identical.
            rng = random.Random(str(row))
            row |= {
                name: None
                for name in row
                if name not in required_cols.split() and rng.random() < 0.1
            }
            if table == "lineitem" and rng.random() < 0.33:
                row["l_orderkey"] = 1
            if table in ("batch_records", "target_rows") and rng.random() < 0.33:
                row["record_id"] = 1
        return rows + rows[::4] if allows_duplicates else rows

    return write_tables(
        tmp_path_factory.mktemp("rough"),
        **{table: make_dirty_rows(table) for table in SCHEMAS},
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, spark) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        SQL_JOBS[name](spark, data_dir), data_dir, get_sql_statement(SQL_JOBS[name])
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql_on_dirty_data(spark, rough_dir, hot_keys, name):
    assert_matches_sql(
        SQL_JOBS[name](spark, rough_dir), rough_dir, get_sql_statement(SQL_JOBS[name])
    )


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables(spark, empty_dir, name):
    row_count = jobs()[name](spark, empty_dir).count()
    assert row_count == (3 if name == "approx_json_sizes" else 0)
