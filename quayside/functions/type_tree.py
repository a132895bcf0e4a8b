"""Flatten a declared nested type into leaf fields and classify their JSON compatibility.

A type such as ``Struct<a: List<Int64>>`` is expanded within its row, one level per iteration, so a
catalog of any size is validated without a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from quayside.functions.text import (
    has_balanced_brackets,
    evaluate_once,
    is_full_match,
    count_chars,
)

LIST_TYPES = ("List", "LargeList", "FixedSizeList")
CONTAINER_TYPES = ("Struct", "Map", *LIST_TYPES)
ENCODED_TYPES = ("Dictionary", "RunEndEncoded")

# Leaf types that JSON serialization would corrupt, and those that it preserves.
UNSUPPORTED_TYPES = ("Duration", "Interval", "Union")
SUPPORTED_LEAF_PATTERN = (
    r"Null|Boolean|Utf8|LargeUtf8|Binary|LargeBinary|FixedSizeBinary|Timestamp"
    r"|(?:Int|UInt|Float|Decimal|Date|Time)\d+"
)


def is_nested(declared_type: Column) -> Column:
    return declared_type.rlike(rf"\A(?:{'|'.join(CONTAINER_TYPES)})<")


def leaves(column_name: Column, declared_type: Column) -> Column:
    """Return an array of ``(path, leaf_type, is_key, verdict)``, one per leaf of a column's declared type.

    The verdict is 'clean', 'degraded' (loaded as plain text) or 'rejected' (fails the load). A type
    that cannot be parsed returns a single entry with the verdict 'malformed'.
    """
    leaf_nodes = aggregate(
        sequence(lit(0), count_chars(declared_type, "<")),
        array(
            _build_node(
                column_name,
                declared_type,
                lit(False),
                when(~_has_balanced_type_brackets(declared_type), "malformed"),
            )
        ),
        lambda acc, _: flatten(transform(acc, _expand_node)),
    )
    malformed_result = array(
        _build_node(column_name, declared_type, lit(False), lit("malformed"))
    )
    return evaluate_once(
        leaf_nodes,
        lambda nodes: when(
            array_contains(nodes["verdict"], "malformed"), malformed_result
        ).otherwise(nodes),
    )


def _build_node(
    path: Column, type_str: Column, is_key: Column, verdict: Column | None = None
) -> Column:
    """Build a type tree node. Its verdict is null until it is identified as a leaf."""
    verdict = lit(None).cast("string") if verdict is None else verdict
    return struct(
        path.alias("path"),
        type_str.alias("leaf_type"),
        is_key.alias("is_key"),
        verdict.alias("verdict"),
    )


def _expand_node(node: Column) -> Column:
    """Return an array of the node's children or, for a leaf, the node itself with its verdict set."""
    path = node["path"]
    type_str = node["leaf_type"]
    is_key = node["is_key"]
    type_name = trim(regexp_extract(type_str, r"\A[^<(]*", 0))
    args_str = regexp_extract(type_str, r"(?s)<(.*)>\z", 1)
    has_type_args = type_str.rlike(r"\A[^<(]*<")
    is_malformed = (
        type_str.isNull()
        | (type_str == "")
        | (
            has_type_args
            & ~(type_str.endswith(">") & _has_balanced_type_brackets(args_str))
        )
    )
    verdict = (
        when(is_malformed, "malformed")
        .when(
            type_name.isin(*UNSUPPORTED_TYPES)
            | (is_key & type_name.isin(*CONTAINER_TYPES)),
            "rejected",
        )
        .when(
            has_type_args & type_name.isin(*CONTAINER_TYPES, *ENCODED_TYPES), lit(None)
        )
        .when(is_full_match(type_name, SUPPORTED_LEAF_PATTERN), "clean")
        .otherwise("degraded")
    )
    children = evaluate_once(
        _split_type_arguments(args_str),
        lambda type_args: _build_child_nodes(type_name, type_args, path, is_key),
    )
    return evaluate_once(
        coalesce(node["verdict"], verdict),
        lambda resolved_verdict: when(resolved_verdict.isNull(), children).otherwise(
            array(_build_node(path, type_str, is_key, resolved_verdict))
        ),
    )


def _build_child_nodes(
    type_name: Column, type_args: Column, path: Column, is_key: Column
) -> Column:
    """Build a type's child nodes. A missing argument or field name yields an untyped child, later marked malformed."""

    def build_child(
        path_suffix: Column | str, type_str: Column, child_is_key: Column | bool = False
    ) -> Column:
        return _build_node(concat(path, lit(path_suffix)), type_str, lit(child_is_key))

    def parse_struct_field(type_arg: Column) -> Column:
        field_name, field_type = (
            trim(regexp_extract(type_arg, r"(?s)\A([^:<]+):(.*)", group))
            for group in (1, 2)
        )
        return build_child(concat(lit("."), field_name), field_type)

    first_arg = get(type_args, 0)
    second_arg = get(type_args, 1)
    return (
        when(array_contains(type_args, ""), array(build_child("", lit(""))))
        .when(type_name == "Struct", transform(type_args, parse_struct_field))
        .when(
            type_name == "Map",
            array(
                build_child("<key>", first_arg, True), build_child("<item>", second_arg)
            ),
        )
        .when(type_name.isin(*LIST_TYPES), array(build_child("[]", first_arg)))
        .otherwise(array(build_child("", second_arg, is_key)))
    )


def _split_type_arguments(args_str: Column) -> Column:
    """Split type arguments on commas, rejoining fragments that were split inside brackets."""

    def merge_fragment(acc: Column, fragment: Column) -> Column:
        last_arg = try_element_at(acc, lit(-1))
        merged = array_append(
            F.slice(acc, 1, size(acc) - 1), concat_ws(",", last_arg, fragment)
        )
        has_unclosed_bracket = count_chars(last_arg, "<(") > count_chars(last_arg, ">)")
        return when(has_unclosed_bracket, merged).otherwise(array_append(acc, fragment))

    type_args = aggregate(
        split(args_str, ","), array().cast("array<string>"), merge_fragment
    )
    return transform(type_args, lambda type_arg: trim(type_arg))


def _has_balanced_type_brackets(type_str: Column) -> Column:
    return has_balanced_brackets(type_str, "<(", ">)")
