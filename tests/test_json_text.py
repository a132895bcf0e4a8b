import base64
import json
import logging
import math
import time
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from quayside import Destination, UnloadableType, json_text_columns
from quayside.functions.strict_json import json_kind, parse_string_array
from quayside.plans import json_columns
from quayside.sinks.destination import QUARANTINE
from tests.support import (
    assert_same_rows,
    assert_values,
    at,
    get_final_plan,
    create_df,
    collect_dicts,
    settings,
    read_stored_rows,
    collect_tuples,
    write_tables,
)

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
TEXT_STRATEGY = st.text(
    st.sampled_from('\\"u001FABé中😀/\x00\x0b\x1f\x7f\n\t\u2028'), max_size=12
)
FEW_EXAMPLES = examples(
    max_examples=3,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def render_json_text(spark, sql: str) -> str | None:
    return json_text_columns(spark.sql(f"SELECT {sql} AS cell")).first().cell


def get_strict_json_type(text: str | None) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    if text is None:
        return "absent"
    try:
        return JSON_TYPE_NAMES.get(
            type(json.loads(text, parse_constant=reject_constant, parse_int=float)),
            "number",
        )
    except ValueError:
        return "invalid"


def finite_or_none(number: float | None) -> float | None:
    return number if number is not None and math.isfinite(number) else None


@FEW_EXAMPLES
@given(
    st.lists(
        st.dictionaries(
            TEXT_STRATEGY,
            st.none() | st.lists(st.none() | TEXT_STRATEGY, max_size=3),
            max_size=3,
        ),
        min_size=60,
    )
)
def test_string_escaping_matches_python_json(spark, cells):
    df = create_df(
        spark,
        "cell map<string,array<string>>",
        [(list(cell.items()),) for cell in cells],
    )
    expected = [
        (json.dumps(cell, ensure_ascii=False, separators=(",", ":")),) for cell in cells
    ]
    assert collect_tuples(json_text_columns(df)) == expected


@pytest.mark.parametrize(
    ("sql", "text"),
    [
        ("CAST(NULL AS struct<a:date>)", None),
        (
            "named_struct('a', CAST(NULL AS struct<b:date>), 'c.d', NULL)",
            '{"a":null,"c.d":null}',
        ),
        (
            "array(double('NaN'), double('-Infinity'), NULL, 0.5d)",
            "[null,null,null,0.5]",
        ),
        ("array(0.1f)", "[0.10000000149011612]"),
        (
            "array(CAST(0 AS decimal(38,9)), -0.000000001)",
            '["0.000000000","-0.000000001"]',
        ),
        ("array(TIME'01:02:03', TIME'01:02:03.5')", '["01:02:03","01:02:03.500000"]'),
        ("array(TIMESTAMP_NTZ'2026-03-08 02:30:00')", '["2026-03-08T02:30:00"]'),
        (
            "array(TIMESTAMP'1969-12-31 23:59:59.000007Z')",
            '["1969-12-31T23:59:59.000007+00:00"]',
        ),
        ("map(true, 1, false, NULL)", '{"True":1,"False":null}'),
        (
            "map(10.0d, map(X'00FF', DATE'0001-01-01'))",
            '{"10.0":{"AP8=":"0001-01-01"}}',
        ),
        ("parse_json('{\"a\": [1, null]}')", '{"a":[1,null]}'),
    ],
)
def test_serializes_leaf_values(spark, sql, text):
    assert render_json_text(spark, sql) == text


def test_long_binary_is_base64_encoded_without_line_breaks(spark):
    data = bytes(range(256)) * 4
    expected = base64.b64encode(data).decode()
    assert json.loads(
        render_json_text(spark, f"map(X'{data.hex()}', X'{data.hex()}')")
    ) == {expected: expected}


@pytest.mark.parametrize(
    ("schema", "path"),
    [
        ("c struct<a:array<interval day>>", r"c\.a\[\]"),
        ("c map<string,interval year>", "c<item>"),
        ("c array<map<struct<a:int>,int>>", r"c\[\]<key>"),
    ],
)
def test_rejects_unsupported_types_with_field_path(spark, tmp_path, schema, path):
    df = spark.read.schema(schema).parquet()
    with pytest.raises(UnloadableType, match=path):
        json_columns.load_nested(df, df.schema, [], tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_warns_once_per_column_with_variant_fields(spark, caplog):
    with caplog.at_level(logging.WARNING):
        text = render_json_text(
            spark,
            "named_struct('a', CAST(1 AS variant), 'b', array(CAST('x' AS variant)))",
        )
    assert text == '{"a":"1","b":["x"]}'
    (warning,) = caplog.messages
    assert "cell.a: variant; cell.b[]: variant" in warning


@pytest.mark.parametrize(
    ("key_type", "keys"), [(pa.string(), ["a", "a"]), (pa.float64(), [math.nan])]
)
def test_invalid_map_key_raises_despite_last_win_policy(
    spark, tmp_path, key_type, keys
):
    map_array = pa.array([[(key, 1) for key in keys]], pa.map_(key_type, pa.int32()))
    pq.write_table(pa.table({"cell": map_array}), tmp_path / "maps.parquet")
    with settings(spark, {"spark.sql.mapKeyDedupPolicy": "LAST_WIN"}), pytest.raises(
        PySparkException, match="map key"
    ):
        json_text_columns(spark.read.parquet(str(tmp_path / "maps.parquet"))).collect()


def test_preserves_column_names_nullability_and_metadata(spark):
    schema = (
        StructType()
        .add("a.b", ArrayType(DateType()), False, {"comment": "days"})
        .add("n", "integer")
    )
    serialized_df = json_text_columns(
        create_df(spark, schema, [([date(2026, 3, 1)], 1)])
    )
    assert serialized_df.schema[0] == StructField(
        "a.b", StringType(), False, {"comment": "days"}
    )
    assert collect_tuples(serialized_df) == [('["2026-03-01"]', 1)]
    assert json_text_columns(serialized_df) is serialized_df


def test_serialization_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, tiny_dir
):
    plan = get_final_plan(json_columns.json_map_typed_keys(spark, tiny_dir))
    assert not any(term in plan for term in ("Exchange", "Python", "recipient"))


def test_nested_table_load(spark, data_dir, tmp_path):
    loaded_df = json_columns.nested_table_load(spark, data_dir, tmp_path / "out")
    shipments = {
        row["shipment_id"]: row for row in read_stored_rows(data_dir, "shipments")
    }
    invalid_ids = {
        row["shipment_id"]
        for row in collect_dicts(json_columns.json_key_failures(spark, data_dir))
    }
    assert loaded_df.columns == list(next(iter(shipments.values())))
    assert_values(
        loaded_df.select("shipment_id"),
        [(shipment_id,) for shipment_id in shipments.keys() - invalid_ids],
    )
    quarantined_df = Destination(spark, tmp_path / "out").read(QUARANTINE)
    assert_values(
        quarantined_df.select("shipment_id"),
        [(shipment_id,) for shipment_id in invalid_ids],
    )

    single_column_jobs = [
        "struct",
        "array",
        "map",
        "temporal",
        "decimal_binary",
        "map_typed_keys",
    ]
    for job in (getattr(json_columns, f"json_{name}") for name in single_column_jobs):
        expected_df = job(spark, data_dir).filter(
            ~col("shipment_id").isin(*invalid_ids)
        )
        assert_same_rows(loaded_df.select(expected_df.columns), expected_df)
    scalar_cols = [
        "shipment_id",
        "updated_at",
        "carrier",
        "pieces",
        "weight_kg",
        "freight",
        "tracking_no",
        "insured_value",
    ]
    expected = [
        {name: row[name] for name in scalar_cols}
        for shipment_id, row in shipments.items()
        if shipment_id not in invalid_ids
    ]
    assert_same_rows(loaded_df.select(scalar_cols), expected)
    for row in collect_dicts(loaded_df):
        source = shipments[row["shipment_id"]]
        headers, bands = (
            json.loads(row[name] or "null", object_pairs_hook=list)
            for name in ("headers", "rate_bands")
        )
        assert headers == (
            source["headers"]
            and [(entry["key"], entry["value"]) for entry in source["headers"]]
        )
        assert (bands and [(float(key), count) for key, count in bands]) == source[
            "rate_bands"
        ]
    assert json_columns.nested_table_load(
        spark, data_dir, tmp_path / "out"
    ).count() == len(expected)


def test_loads_edge_case_values_and_quarantines_invalid_map_keys(spark, tmp_path):
    shipments = [
        {"shipment_id": 1},
        {
            "shipment_id": 2,
            "headers": [],
            "rate_bands": [(1e7, None)],
            "customs": {"duty": Decimal(0), "seal": b""},
        },
        {
            "shipment_id": 3,
            "timeline": {"booked": datetime(1900, 1, 1), "scans": [None, at(0.5)]},
        },
        {
            "shipment_id": 4,
            "headers": [{"key": "a"}, None, {"key": "A"}, {"key": "a"}, {"value": "b"}],
        },
        {"shipment_id": 5, "rate_bands": [(1.0, 1), (math.inf, 2), (1.0, 3)]},
    ]
    data_dir = write_tables(tmp_path, shipments=shipments)
    loaded = {
        row["shipment_id"]: row
        for row in collect_dicts(json_columns.nested_table_load(spark, data_dir))
    }
    assert sorted(loaded) == [1, 2, 3]
    assert set(loaded[1].values()) == {1, None}
    assert (loaded[2]["headers"], loaded[2]["customs"]) == (
        "{}",
        '{"duty":"0.000000","seal":""}',
    )
    assert loaded[3]["timeline"] == (
        '{"due":null,"booked":"1900-01-01T00:00:00","scans":[null,"2026-03-01T00:00:00.500000+00:00"]}'
    )
    assert_values(
        json_columns.json_key_failures(spark, data_dir),
        [
            (4, "headers", 2, "null_key"),
            (4, "headers", 4, "repeated_key"),
            (4, "headers", 5, "null_key"),
            (5, "rate_bands", 2, "nonfinite_key"),
            (5, "rate_bands", 3, "repeated_key"),
        ],
    )


def test_finite_floats_round_trip_and_nonfinite_become_null(spark, data_dir):
    sensors = {
        row["shipment_id"]: row["sensor"]
        for row in read_stored_rows(data_dir, "shipments")
    }
    actual = collect_dicts(json_columns.json_nonfinite(spark, data_dir))
    assert len(actual) == len(sensors)
    for row in actual:
        sensor = sensors[row["shipment_id"]]
        battery, temps = (
            (sensor["battery"], sensor["temps"]) if sensor else (None, None)
        )
        temps = temps and [finite_or_none(temp) for temp in temps]
        finite_temps = [temp for temp in temps or [] if temp is not None]
        assert json.loads(row["sensor"] or "null") == (
            sensor and {"battery": finite_or_none(battery), "temps": temps}
        )
        assert row["battery"] == finite_or_none(battery)
        expected_counts = (
            (None, None) if temps is None else (len(temps), temps.count(None))
        )
        assert (row["temp_count"], row["null_temps"]) == expected_counts
        assert (row["min_temp"], row["max_temp"]) == (
            min(finite_temps, default=None),
            max(finite_temps, default=None),
        )


def test_opaque_json_audit_matches_python_json(spark, data_dir):
    messages = {
        row["message_id"]: row for row in read_stored_rows(data_dir, "raw_records")
    }
    expected = [
        (message_id, row["stream_id"], get_strict_json_type(row["extra"]))
        for message_id, row in messages.items()
    ]
    assert_values(json_columns.opaque_json_audit(spark, data_dir), expected)


@FEW_EXAMPLES
@given(
    st.lists(
        st.lists(
            st.sampled_from([*'[]{},: "\\-.e01\n\x01', '"a"', "null", "NaN"]),
            max_size=7,
        ),
        min_size=300,
    )
)
def test_json_kind_matches_python_json_on_random_text(spark, token_lists):
    # Synthetic inputs: almost-valid JSON, deep nesting and very long values.
    texts = ["".join(tokens) for tokens in token_lists]
    texts += [
        None,
        "{'a':1}",
        "[1,]",
        "01",
        "1 2",
        '{"a":1,"a":2}',
        "{1:2}",
        "truefalse",
        "\ufeff1",
        "\u00a01",
        "1\f",
    ]
    texts += [
        "[" * 300 + "]" * 300,
        "[" * 300 + "]" * 299,
        json.dumps(["\\" * 50_000] + [0] * 50_000),
    ]
    texts += [json.dumps([[0]] * 200_000)[:-1]]
    classified_df = create_df(
        spark, "text string", [(text,) for text in texts]
    ).withColumn("kind", json_kind(col("text")))
    assert collect_tuples(classified_df) == [
        (text, get_strict_json_type(text)) for text in texts
    ]


def test_json_kind_classifies_deeply_nested_input_within_time_limit(spark):
    depth = 100_000
    expected = {
        "[" * depth + "]" * depth: "array",
        '{"a":[1,' * depth + "2" + '],"b":3}' * depth: "object",
        "[" * depth + "]" * (depth - 1) + "}": "invalid",
        "[" * depth + '1,"a":2' + "]" * depth: "invalid",
        '{"a":' * depth + "1,2" + "}" * depth: "invalid",
        "[" * depth + "]" * depth + ",[]": "invalid",
    }
    start_time = time.monotonic()
    classified_df = create_df(
        spark, "text string", [(text,) for text in expected]
    ).select(json_kind(col("text")).alias("kind"))
    assert [kind for (kind,) in collect_tuples(classified_df)] == list(
        expected.values()
    )
    assert time.monotonic() - start_time < 30


def test_parse_string_array_accepts_only_strict_json_string_arrays(spark):
    valid = {' [ "a\\u00e9\\n" , null, "null" ] ': ["aé\n", None, "null"], "[]": []}
    invalid = dict.fromkeys(
        ["[1]", "['a']", '["a",]', '["a"] x', '[["a"]]', '"a"', "null", "", None]
    )
    df = create_df(spark, "text string", [(text,) for text in valid | invalid])
    assert (
        dict(collect_tuples(df.withColumn("items", parse_string_array(col("text")))))
        == valid | invalid
    )
