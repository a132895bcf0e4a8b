"""Test every outcome of the catalog checks against hand-written expected results."""

import pytest

from quayside import DeclaredColumn, Destination, UnloadableType, destination_schema
from quayside.plans import catalog
from tests.cases import actual, declared, job, stream, table
from tests.support import assert_values, at, write_tables


def test_detects_each_schema_drift_type(run):
    types = {
        "same": "Int32",
        "missing": "Utf8",
        "odd": "Duration(SECOND)",
        "retyped": "Utf8",
        "strict": "Int64",
    }
    result_df = run(
        catalog.schema_drift,
        endpoint_columns=[
            *(declared("t", *column) for column in types.items()),
            declared("planned", "a"),
        ],
        catalog_columns=[
            actual("t", "same", "integer"),
            actual("t", "strict", nullable="NO"),
            *[actual("t", column) for column in ("extra", "extra", "odd", "retyped")],
            actual("undeclared", "a"),
        ],
    )
    expected = [
        ("missing", "missing", "STRING", None),
        ("extra", "extra", None, "INT64"),
        ("odd", "unrenderable", None, "INT64"),
        ("retyped", "type", "STRING", "INT64"),
        ("strict", "nullability", "INT64", "INT64"),
    ]
    assert_values(
        result_df.select("column_name", "drift", "expected_type", "actual_type"),
        expected,
    )


def test_preflight_reports_each_status(run):
    cases = {
        "ready": {"table_catalog": "", "default_catalog": "shop"},
        "no_dataset": {"table_schema": ""},
        "no_catalog": {"table_catalog": None, "default_catalog": ""},
        "dataset_missing": {"table_schema": "Sales"},
        "table_missing": {"table_name": "bills "},
        "not_a_table": {"table_name": "a view"},
    }
    streams = [
        stream("append", status, **overrides) for status, overrides in cases.items()
    ]
    tables = [table("bills"), table("a view", "VIEW")]
    result_df = run(
        catalog.destination_preflight, sync_streams=streams, catalog_tables=tables * 2
    )
    assert_values(
        result_df,
        [
            (status, None if status == "no_catalog" else "shop", status)
            for status in cases
        ],
    )


def test_detects_orphaned_staging_tables(run):
    active, idle = (f"{name}__stage_{'0a' * 8}" for name in ("bills", "gone"))
    tables = [
        table(name, size_bytes=5)
        for name in (
            "bills",
            active,
            active,
            idle,
            active.upper(),
            f"__stage_{'0a' * 8}",
        )
    ]
    jobs = [job("a", table_name=active), *[job("b", "PENDING", table_name=active)] * 2]
    result_df = run(catalog.orphan_stage_tables, catalog_tables=tables, load_jobs=jobs)
    expected = [(active, "bills", True, 5, 2, False), (idle, "gone", False, 5, 0, True)]
    assert_values(result_df.drop("table_catalog", "table_schema"), expected)


def test_lists_datasets(run):
    tables = [
        *[table("a", size_bytes=5)] * 2,
        table("b", "VIEW"),
        table("c", "MATERIALIZED VIEW", created_at=at(9)),
    ]
    tables += [
        table("d", "EXTERNAL", table_schema="Sales"),
        table("e", "VIEW", table_schema="INFORMATION_SCHEMA"),
    ]
    expected = [
        ("shop", "sales", 1, 2, 0, 5, at(9)),
        ("shop", "Sales", 0, 0, 1, 0, at(0)),
    ]
    assert_values(run(catalog.list_datasets, catalog_tables=tables), expected)


def test_detects_primary_key_drift(run):
    keys = [("both", "PRIMARY KEY"), ("theirs", "PRIMARY KEY"), ("ours", "FOREIGN KEY")]
    result_df = run(
        catalog.key_drift,
        catalog_tables=[table("t")],
        endpoint_columns=[
            declared(*column, key_position=1)
            for column in [("t", "both"), ("t", "ours"), ("planned", "a")]
        ],
        catalog_keys=[
            actual("t", column) | {"constraint_type": constraint_type}
            for column, constraint_type in keys
        ],
    )
    assert_values(
        result_df.select("column_name", "drift"),
        [("ours", "missing"), ("theirs", "extra")],
    )


def test_detects_shared_destinations(run):
    streams = [
        stream("append"),
        stream("truncate_insert", table_catalog=None, default_catalog="shop"),
    ]
    streams += [
        stream("upsert", table_name="own"),
        *[stream("append", name, table_schema="") for name in "ab"],
    ]
    assert_values(
        run(catalog.shared_destinations, sync_streams=streams),
        [("shop", "sales", "bills", 2, 1, "append")],
    )


def test_stream_readiness_reports_each_blocker(run):
    # Table name -> (declared column type, catalog columns, expected blocker for an append).
    cases = {
        "ready": ("Struct<Duration: Int8>", [("a", "STRING"), ("optional",)], None),
        "flat duration": ("Duration(SECOND)", [("a",)], "unloadable_type"),
        "nested duration": (
            "List<Duration(SECOND)>",
            [("a", "STRING")],
            "unloadable_type",
        ),
        "retyped": ("Utf8", [("a",)], "schema_drift"),
        "strict": ("Int64", [("a",), ("needed", "DATE", "NO")], "unfilled_column"),
    }
    other_cases = {
        "undeclared": "undeclared",
        "absent": "table_missing",
        "upsert": "no_key",
        "merge": "unknown_mode",
    }
    result_df = run(
        catalog.stream_readiness,
        sync_streams=[
            *[
                stream("append", name, table_name=name)
                for name in [*cases, "undeclared", "absent"]
            ],
            *[stream(mode, table_name="ready") for mode in ("upsert", "merge")],
        ],
        catalog_tables=[table(name) for name in [*cases, "undeclared"]],
        endpoint_columns=[declared(name, "a", case[0]) for name, case in cases.items()],
        catalog_columns=[
            actual(name, *column) for name, case in cases.items() for column in case[1]
        ],
    )
    assert_values(
        result_df.select("stream_id", "blocker"),
        [*((name, case[2]) for name, case in cases.items()), *other_cases.items()],
    )


def test_provisioning_idempotently_registers_only_missing_loadable_tables(
    spark, tmp_path
):
    columns = [
        declared("new", "id", key_position=1, required=True),
        declared("new", "spot", "Struct<at: Point, to: List<Point>>", 2),
        declared(
            "deep",
            "z",
            "Struct<a: Point, b: Map<Utf8, Duration(SECOND)>, c: Union<Int8>>",
        ),
        declared("deep", "a", "Duration(SECOND)", 2),
        declared("cut", "a", "List<Struct<b: Int8>"),
        declared("there", "a"),
        declared("a view", "a"),
        declared("nowhere", "a", table_schema=""),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        endpoint_columns=columns,
        catalog_tables=[table("there"), table("a view", "VIEW")] * 2,
    )
    expected = [
        ("new", "create", None, None, None, 1),
        ("deep", "refused", "z", "z.b<item>", "rejected", 1),
        ("cut", "refused", "a", "a", "malformed", 0),
        ("there", "exists", None, None, None, 0),
        ("a view", "name_taken", None, None, None, 0),
        ("nowhere", "no_dataset", None, None, None, 0),
    ]
    for _ in range(2):
        result_df = catalog.provision_destinations(spark, data_dir, tmp_path / "out")
        assert_values(result_df.drop("table_catalog", "table_schema"), expected)
    registry = Destination(spark, tmp_path / "out")
    expected_ddl = (
        "`id` INT64 NOT NULL, `spot` STRING",
        "PRIMARY KEY (`id`) NOT ENFORCED",
    )
    assert_values(registry.read().select("column_list", "key_clause"), [expected_ddl])
    assert_values(
        registry.read(catalog.REFUSALS).select("failed_path"),
        [("z.b<item>",), ("a",), ("a",)],
    )
    warnings_df = registry.read(catalog.WARNINGS).selectExpr(
        "array_join(degraded_paths, ' ') AS paths"
    )
    assert_values(warnings_df, [("spot.at spot.to[]",), ("z.a",)])


@pytest.mark.parametrize(
    "canonical",
    ["List<Duration(SECOND)>", "Struct<a: Union<Int8>>", "Map<List<Int8>, Utf8>"],
)
def test_rejects_column_with_unloadable_nested_type(canonical):
    with pytest.raises(UnloadableType, match="column c"):
        destination_schema([DeclaredColumn("c", canonical)])
