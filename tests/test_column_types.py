import re

import pytest
from pyspark.sql.functions import col

from quayside import DeclaredColumn, UnloadableType
from quayside.functions.type_map import to_canonical, to_native, to_spark
from quayside.operators.catalog import with_native_type
from quayside.plans import column_types
from quayside.sources.schemas import resolve_spark_type
from quayside.sources.tables import TABLE_KEY
from tests.support import (
    assert_values,
    create_df,
    read_stored_rows,
    collect_tuples,
    write_tables,
)

READ_CASES = {
    " int ": "Int64",
    "string( 10 )": "Utf8",
    "STRING (10)": None,
    "numeric": "Decimal128(38, 9)",
    "BigDecimal( 007 )": "Decimal256(007, 0)",
    "DECIMAL(99,1)": "Decimal128(99, 1)",
    "ARRAY<STRUCT<a\nINT64>>": "Json",
    "DATE\n": None,
    "NUMERIC(١)": None,
    "": None,
}
WRITE_CASES = {
    " UInt64 ": ("INT64", None),
    "int64": (None, "unmapped"),
    "Timestamp(SECOND)": ("DATETIME", None),
    "Timestamp(SECOND, +01:00)": ("TIMESTAMP", None),
    "List<Duration(SECOND)>": ("STRING", None),
    "Decimal256( 038 ,9)": ("NUMERIC(38, 9)", None),
    "Decimal128(38, 8)": ("BIGNUMERIC(38, 8)", None),
    "Decimal128(30, 15)": ("BIGNUMERIC(30, 15)", None),
    "Decimal256(76, 38)": ("BIGNUMERIC(76, 38)", None),
    "Decimal256(39, 0)": (None, "too_wide"),
    f"Decimal256({10**30}, 9)": (None, "too_wide"),
    f"Decimal256(9, {10**30})": (None, "invalid_shape"),
    "Decimal128(0, 0)": (None, "invalid_shape"),
    "Duration": (None, "unloadable"),
    "Interval(DAY_TIME)": (None, "unloadable"),
    "Durations": (None, "unmapped"),
    None: (None, "unmapped"),
}
# Synthetic cases: well-formed types of every shape, plus truncated and malformed ones.
NESTED_TYPES = [
    "Struct<a: Decimal128(18, 2), b c: List<Map<Utf8, Timestamp(SECOND, +01:00)>>, d: Uuid>",
    "Map<Dictionary<Int8, List<Utf8>>, RunEndEncoded<Int32, Struct<a: Union<Int8, Utf8>>>>",
    "Map<Struct<a: Duration(SECOND)>, FixedSizeList<Interval, 3>>",
    " LargeList< Null > ",
    "List<Extension<a, b>>",
    "List<" * 40 + "Int8" + ">" * 40,
    "Struct<>",
    "Struct<a>",
    "Struct<: Int8>",
    "Struct<a: >",
    "Struct<a: Int8,>",
    "Map<Utf8>",
    "List<Dictionary<Int8>>",
    "List<Int8",
    "List<Int8>>",
    "List<Int8> x",
    "List<List<Int8>x>",
    "List<Int8><Int8>",
    "List<Time32(SECOND>)",
]
LIST_TYPES = ("List", "LargeList", "FixedSizeList")
SUPPORTED_TYPE_PATTERN = "Null|Boolean|(Large)?Utf8|(Large|FixedSize)?Binary|Timestamp|(U?Int|Float|Decimal|Date|Time)[0-9]+"


class MalformedTypeError(Exception):
    pass


def arguments(text: str) -> list[str]:
    parts, bracket_stack = [""], []
    for char in text:
        if char in "<(":
            bracket_stack.append(">)"["<(".index(char)])
        elif char in ">)" and (not bracket_stack or bracket_stack.pop() != char):
            raise MalformedTypeError
        if char == "," and not bracket_stack:
            parts.append("")
        else:
            parts[-1] += char
    if bracket_stack:
        raise MalformedTypeError
    return [part.strip(" ") for part in parts]


def walk_type(path: str, type_str: str, is_key: bool = False) -> list[tuple]:
    name = re.match("[^<(]*", type_str)[0]
    has_type_args = type_str[len(name) :].startswith("<")
    name = name.strip(" ")
    if not type_str or (has_type_args and not type_str.endswith(">")):
        raise MalformedTypeError
    type_args = (
        arguments(type_str[type_str.index("<") + 1 : -1]) if has_type_args else []
    )
    if name in ("Duration", "Interval", "Union") or (
        is_key and name in ("Struct", "Map", *LIST_TYPES)
    ):
        return [(path, type_str, "rejected")]
    if not has_type_args or name not in (
        "Struct",
        "Map",
        "Dictionary",
        "RunEndEncoded",
        *LIST_TYPES,
    ):
        return [
            (
                path,
                type_str,
                "clean" if re.fullmatch(SUPPORTED_TYPE_PATTERN, name) else "degraded",
            )
        ]
    if "" in type_args or (len(type_args) < 2 and name not in ("Struct", *LIST_TYPES)):
        raise MalformedTypeError
    if name in LIST_TYPES:
        return walk_type(f"{path}[]", type_args[0])
    if name == "Map":
        return walk_type(f"{path}<key>", type_args[0], True) + walk_type(
            f"{path}<item>", type_args[1]
        )
    if name != "Struct":
        return walk_type(path, type_args[1], is_key)
    fields = [re.fullmatch("([^:<]+):(.*)", arg) for arg in type_args]
    if None in fields:
        raise MalformedTypeError
    return [
        leaf
        for field in fields
        for leaf in walk_type(f"{path}.{field[1].strip(' ')}", field[2].strip(" "))
    ]


def get_leaf_fields(columns: list[dict]) -> list[tuple]:
    leaf_fields = []
    for column in columns:
        name, type_str = column["column_name"], (column["canonical_type"] or "").strip(
            " "
        )
        if type_str.startswith(
            tuple(f"{container}<" for container in ("Struct", "Map", *LIST_TYPES))
        ):
            try:
                leaves = walk_type(name, type_str)
            except MalformedTypeError:
                leaves = [(name, type_str, "malformed")]
            leaf_fields += [
                (*(column[key] for key in TABLE_KEY), name, *leaf) for leaf in leaves
            ]
    return leaf_fields


def test_native_types_map_to_canonical(spark):
    native_df = create_df(spark, "native string", [(native,) for native in READ_CASES])
    assert (
        dict(
            collect_tuples(
                native_df.withColumn("canonical", to_canonical(col("native")))
            )
        )
        == READ_CASES
    )


def test_canonical_types_map_to_native_or_are_rejected(spark):
    result_df = with_native_type(
        create_df(
            spark, "canonical_type string", [(canonical,) for canonical in WRITE_CASES]
        )
    )
    assert {
        canonical: tuple(outcome) for canonical, *outcome in collect_tuples(result_df)
    } == WRITE_CASES


def test_resolve_spark_type_matches_catalog_type_mapping(spark, data_dir):
    types = {
        row["canonical_type"] for row in read_stored_rows(data_dir, "endpoint_columns")
    } | WRITE_CASES.keys()
    declared_df = create_df(
        spark, "canonical string", [(canonical,) for canonical in types]
    )
    native_df = declared_df.withColumn("native", to_native(col("canonical")))
    round_trip_df = native_df.withColumn("landed", to_canonical(col("native")))
    for canonical, spark_type in collect_tuples(
        round_trip_df.select("canonical", to_spark(col("landed")))
    ):
        if spark_type is None:
            with pytest.raises(UnloadableType, match="column c of type"):
                resolve_spark_type(DeclaredColumn("c", canonical))
        else:
            assert resolve_spark_type(DeclaredColumn("c", canonical)) == spark_type


def test_unloadable_duration_error_suggests_cast():
    with pytest.raises(UnloadableType, match="cast it to Utf8 or Int64"):
        resolve_spark_type(DeclaredColumn("wait", "Duration(SECOND)"))


def test_nested_type_check_matches_recursive_descent_parser(spark, data_dir, tmp_path):
    columns = read_stored_rows(data_dir, "endpoint_columns")
    columns += [
        columns[0] | {"column_name": f"odd {n}", "canonical_type": text}
        for n, text in enumerate(NESTED_TYPES)
    ]
    expected = get_leaf_fields(columns)
    assert {leaf[-1] for leaf in expected} == {
        "clean",
        "degraded",
        "rejected",
        "malformed",
    }
    assert_values(
        column_types.nested_type_check(
            spark, write_tables(tmp_path, endpoint_columns=columns)
        ),
        expected,
    )
