from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from quayside import (
    DeclaredColumn,
    Destination,
    SchemaMismatch,
    conform,
    conform_checked,
    destination_schema,
)
from quayside.modes import APPEND
from quayside.plans import casting
from quayside.sinks.destination import QUARANTINE
from quayside.sources.tables import declared_schema
from tests.support import (
    assert_same_rows,
    assert_values,
    at,
    create_df,
    collect_dicts,
    settings,
    collect_tuples,
    write_tables,
)

# (source type, declared canonical type, {input: expected output}); None marks an invalid input.
CAST_CASES = [
    (
        "string",
        "Int64",
        {
            " +007 ": 7,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "1.0": None,
        },
    ),
    (
        "string",
        "Int64",
        {"": None, "1\n": None, "\t1": None, "١": None, "1e3": None, "0" * 60 + "5": 5},
    ),
    (
        "string",
        "Boolean",
        {" TRUE": True, "False": False, "yes": None, "1": None, "falſe": None},
    ),
    (
        "string",
        "Decimal128(18, 2)",
        {"0.005": Decimal("0.01"), "-0.005": Decimal("-0.01"), ".5": None, "1.": None},
    ),
    (
        "string",
        "Decimal128(18, 2)",
        {"9999999999999999.995": None, "0." + "4" * 80: Decimal("0.44"), "1,5": None},
    ),
    (
        "string",
        "Decimal128(18, 2)",
        {"0" * 60 + "1.5": Decimal("1.50"), "9" * 60: None, "1e2": None},
    ),
    (
        "string",
        "Date32",
        {
            "0001-01-01": date(1, 1, 1),
            "0000-01-01": None,
            "2026-02-30": None,
            "2026-3-1": None,
        },
    ),
    (
        "string",
        "Float64",
        {"1e3": 1000.0, "-Infinity": float("-inf"), "1e999": None, "1d": None},
    ),
    (
        "string",
        "Timestamp(MICROSECOND, UTC)",
        {
            "2026-03-01 00:00:00": at(0),
            "2026-03-01T18:00:00.5+18:00": at(0.5),
            "2026-03-01T00:00:00-00:30": at(1800),
            "2026-03-01T00:00:00+18:01": None,
            "2026-03-01T24:00:00Z": None,
            "2026-03-01T00:00:60": None,
            "2026-03-01T00:00:00.1234567": None,
            "2026-03-01": None,
        },
    ),
    (
        "string",
        "Timestamp(MICROSECOND)",
        {"2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30), "2026-03-08": None},
    ),
    ("string", "Time64(MICROSECOND)", {" 23:59:59.5": "23:59:59.5", "24:00:00": None}),
    (
        "string",
        "Decimal256(76, 38)",
        {"+001.10": "1.1", "1" * 39: None, "0." + "1" * 39: None, "x": None},
    ),
    ("string", "FixedSizeBinary(2)", {"é": "é".encode(), "a": None}),
    ("bigint", "Int8", {-128: -128, 128: None}),
    ("bigint", "UInt16", {65535: 65535, -1: None}),
    ("decimal(20,0)", "UInt64", {Decimal(2**63 - 1): 2**63 - 1, Decimal(2**63): None}),
    ("decimal(9,1)", "Int32", {Decimal("2.0"): 2, Decimal("2.5"): None}),
    ("double", "Int64", {2.0: 2, 2.5: None, 2.0**63: None, float("inf"): None}),
    (
        "bigint",
        "Float64",
        {2**53: 2.0**53, 2**53 + 1: None, 2**62: 2.0**62, 2**63 - 1: None},
    ),
    ("string", "Float64", {"1e-999": None, "0e-999": 0.0, "0.1": 0.1}),
    ("double", "Float16", {65504.0: 65504.0, 7e4: None}),
    ("timestamp", "Date32", {at(0): date(2026, 3, 1)}),
    (
        "date",
        "Timestamp(SECOND, UTC)",
        {date(2026, 3, 8): datetime(2026, 3, 8, tzinfo=UTC)},
    ),
    ("timestamp", "Utf8", {at(0): "2026-03-01T00:00:00+00:00"}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source", "canonical", "outcomes"), CAST_CASES)
def test_casts(spark, source, canonical, outcomes, ansi):
    schema = destination_schema([DeclaredColumn("v", canonical)])
    df = create_df(spark, f"v {source}", [(value,) for value in [*outcomes, None]])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = collect_dicts(conform_checked(df, schema))
    assert [row["v"] for row in actual] == [*outcomes.values(), None]
    assert [row["problems"] is not None for row in actual] == [
        value is None for value in outcomes.values()
    ] + [False]


def test_float_underflow_is_invalid(spark):
    result_df = conform_checked(
        create_df(spark, "v double", [(1e-60,), (0.0,), (0.5,)]),
        StructType.fromDDL("v float"),
    )
    assert collect_tuples(result_df.selectExpr("v", "problems[0].problem")) == [
        (None, "invalid"),
        (0.0, None),
        (0.5, None),
    ]


def test_columns_are_matched_by_name(spark):
    df = create_df(spark, "extra int, b array<int>, a smallint", [(0, [1, None], 2)])
    conformed_df = conform(
        df, StructType.fromDDL("a bigint not null, b string, c date")
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "string"), ("c", "date")]
    assert collect_tuples(conformed_df) == [(2, "[1,null]", None)]


@pytest.mark.parametrize("declared", ["other int not null", "a date"])
def test_incompatible_schema_fails_before_reading_rows(spark, declared):
    with pytest.raises(SchemaMismatch):
        conform(create_df(spark, "a int", []), StructType.fromDDL(declared))


def test_null_in_required_column_fails(spark):
    with pytest.raises(PySparkException, match="a value of a is missing"):
        conform(
            create_df(spark, "a int", [(None,)]), StructType.fromDDL("a int not null")
        ).collect()


@pytest.fixture
def messages(spark, tmp_path) -> str:
    base_message = {
        "batch_id": 1,
        "stream_id": "s",
        "received_at": at(0),
        "record_id": "1",
    }
    rows = [
        base_message | {"message_id": 1, "extra": "{cut"},
        base_message | {"message_id": 2, "record_id": None, "paid": " maybe "},
        base_message | {"message_id": 3, "batch_id": 2},
    ]
    return write_tables(tmp_path / "in", raw_records=rows * 2)


def test_invalid_messages_are_quarantined_once_with_raw_values_and_reasons(
    spark, messages, tmp_path
):
    for _ in range(2):
        loaded_df = casting.raw_records_load(spark, messages, tmp_path / "out")
        assert_values(loaded_df.select("message_id", "extra"), [(1, "{cut"), (3, None)])
        (quarantined_row,) = collect_dicts(
            Destination(spark, tmp_path / "out").read(QUARANTINE)
        )
        assert (quarantined_row["message_id"], quarantined_row["paid"]) == (
            2,
            " maybe ",
        )
        reasons = [tuple(problem.values()) for problem in quarantined_row["problems"]]
        assert reasons == [
            ("record_id", "missing", None),
            ("paid", "invalid", " maybe "),
        ]


@pytest.mark.parametrize(
    "job", [casting.conform_rejects, casting.conform_strict_batches]
)
def test_rerun_is_idempotent(spark, messages, tmp_path, job):
    first_run_rows = collect_dicts(job(spark, messages, tmp_path / "out"))
    assert len(first_run_rows) == 2
    assert_same_rows(job(spark, messages, tmp_path / "out"), first_run_rows)


def test_load_conforms_source_rows_to_declared_schema(spark, tmp_path):
    columns = [
        ("id", 1, "Int8", True, 1),
        ("when", 3, "Date32", None, None),
        ("parts", 2, "List<Utf8>", False, None),
    ]
    field_names = [
        "column_name",
        "ordinal_position",
        "canonical_type",
        "required",
        "key_position",
    ]
    columns_df = create_df(
        spark,
        declared_schema("endpoint_columns"),
        [dict(zip(field_names, row)) for row in columns],
    )
    source_df = create_df(
        spark, "parts array<string>, id string", [(["a"], "1"), (None, "300")]
    )
    loaded_df = casting.load_declared_table(
        source_df, columns_df, APPEND, tmp_path / "out"
    )
    assert collect_tuples(loaded_df) == [(1, '["a"]', None)]
    snapshot = Destination(spark, tmp_path / "out").snapshot()
    assert snapshot.key == ["id"]
    assert (
        collect_dicts(snapshot.read(QUARANTINE))[0]["problems"][0]["raw_value"] == "300"
    )
