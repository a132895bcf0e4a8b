"""Build table descriptions and DDL from catalog extracts and declared columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from quayside.functions.text import empty_to_null, quote_identifier
from quayside.functions.type_map import refusal, to_canonical, to_native
from quayside.functions.type_tree import is_nested, leaves
from quayside.modes import STREAM_MODES
from quayside.operators.skew import lookup_join
from quayside.sources.tables import TABLE_KEY

BASE_TABLE = "BASE TABLE"
PRIMARY_KEY = "PRIMARY KEY"
SYSTEM_DATASET = "INFORMATION_SCHEMA"
DATASET_KEY = ["table_catalog", "table_schema"]
READY = "ready"


def get_user_tables(tables: DataFrame) -> DataFrame:
    """Return the distinct tables and views, excluding system tables."""
    return tables.filter(col("table_schema") != SYSTEM_DATASET).distinct()


def resolve_catalog(streams: DataFrame) -> DataFrame:
    """Fill in each stream's ``table_catalog`` from its default; null if both are unset."""
    resolved = coalesce(
        empty_to_null(col("table_catalog")), empty_to_null(col("default_catalog"))
    )
    return streams.withColumn("table_catalog", resolved)


def check_destinations(streams: DataFrame, tables: DataFrame) -> DataFrame:
    """Validate each stream's destination and add ``verdict``: 'ready', or the reason it cannot be loaded."""
    datasets = tables.select(*DATASET_KEY, lit(True).alias("dataset_exists")).distinct()
    table_types = tables.select(*TABLE_KEY, "table_type").distinct()
    verdict = (
        when(empty_to_null(col("table_schema")).isNull(), "no_dataset")
        .when(col("table_catalog").isNull(), "no_catalog")
        .when(col("dataset_exists").isNull(), "dataset_missing")
        .when(col("table_type").isNull(), "table_missing")
        .when(col("table_type") != BASE_TABLE, "not_a_table")
        .otherwise(READY)
    )
    joined = lookup_join(
        lookup_join(resolve_catalog(streams), datasets, DATASET_KEY),
        table_types,
        TABLE_KEY,
    )
    return joined.select(*streams.columns, verdict.alias("verdict"))


def check_streams(settings: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each configured stream's destination and ``write_mode``, with any validation error in ``refusal``."""
    mode = col("write_mode")
    verdict = col("verdict")
    reason = when(mode.isNull() | ~mode.isin(*STREAM_MODES), "unknown_mode").when(
        verdict != READY, verdict
    )
    return check_destinations(settings, tables).select(
        "stream_id", *TABLE_KEY, mode, reason.alias("refusal")
    )


def with_native_type(declared_columns: DataFrame) -> DataFrame:
    """Add each declared column's ``native_type``, or an ``error`` if its type cannot be mapped."""
    canonical = col("canonical_type")
    typed_columns = declared_columns.withColumn("native_type", to_native(canonical))
    return typed_columns.withColumn(
        "error", when(col("native_type").isNull(), refusal(canonical))
    )


def with_type_errors(declared_columns: DataFrame) -> DataFrame:
    """Apply ``with_native_type`` and also validate the leaf fields of nested types.

    ``error`` may also be 'malformed' or 'rejected', and ``failed_path`` is the path of the first error.
    ``degraded_paths`` lists the leaf fields that fall back to strings. Each distinct type is parsed once.
    """
    canonical = trim("canonical_type")

    def filter_leaves(*verdicts: str) -> Column:
        return F.filter("leaves", lambda leaf: leaf["verdict"].isin(*verdicts))

    nested_types = (
        declared_columns.filter(is_nested(canonical))
        .select("canonical_type")
        .distinct()
    )
    parsed_types = nested_types.withColumn("leaves", leaves(lit(""), canonical)).select(
        "canonical_type",
        get(filter_leaves("malformed", "rejected"), 0).alias("leaf"),
        filter_leaves("degraded")["path"].alias("steps"),
    )
    name, error = col("column_name"), col("error")
    error_columns = {
        "error": coalesce(error, "leaf.verdict"),
        "failed_path": when(error.isNotNull(), name).otherwise(
            concat(name, "leaf.path")
        ),
        "degraded_paths": coalesce(
            transform("steps", lambda path: concat(name, path)), array()
        ),
    }
    return (
        lookup_join(
            with_native_type(declared_columns), parsed_types, ["canonical_type"]
        )
        .withColumns(error_columns)
        .drop("leaf", "steps")
    )


def describe_tables(
    tables: DataFrame, columns: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return one row per table, with ``columns`` (name, canonical type, nullable) and ``primary_key``.

    The collected arrays are the output itself, and their size is bounded by the table's column count.
    """
    description = struct(
        col("column_name").alias("name"),
        to_canonical(col("data_type")).alias("type"),
        (col("is_nullable") != "NO").alias("nullable"),
    )
    column_lists = columns.groupBy(*TABLE_KEY).agg(
        _collect_ordered("ordinal_position", description).alias("columns")
    )
    key_column = struct("constraint_name", "column_name")
    key_lists = (
        keys.filter(col("constraint_type") == PRIMARY_KEY)
        .groupBy(*TABLE_KEY)
        .agg(
            _collect_ordered("ordinal_position", key_column)["column_name"].alias(
                "primary_key"
            )
        )
    )
    user_tables = get_user_tables(tables.select(*TABLE_KEY, "table_type"))
    joined = user_tables.join(column_lists, TABLE_KEY, "left").join(
        key_lists, TABLE_KEY, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("columns", "primary_key")}
    )


def build_table_definitions(typed_columns: DataFrame) -> DataFrame:
    """Return one row per declared table, with its CREATE TABLE clauses or its first invalid column.

    Expects the output of ``with_native_type`` or ``with_type_errors``.
    """
    name = quote_identifier(col("column_name"))
    definition = concat_ws(" ", name, "native_type", when(col("required"), "NOT NULL"))
    column_error = when(
        col("error").isNotNull(), struct("ordinal_position", "column_name", "error")
    )
    tables = typed_columns.groupBy(*TABLE_KEY).agg(
        _collect_ordered("ordinal_position", definition).alias("columns"),
        _collect_ordered("key_position", name).alias("key"),
        F.min(column_error).alias("fault"),
    )
    is_valid = col("fault").isNull()
    key_clause = concat(
        lit("PRIMARY KEY ("), array_join("key", ", "), lit(") NOT ENFORCED")
    )
    return tables.select(
        *TABLE_KEY,
        qualified_name().alias("qualified_name"),
        when(is_valid, array_join("columns", ", ")).alias("column_list"),
        when(is_valid & (size("key") > 0), key_clause).alias("key_clause"),
        col("fault.column_name").alias("failed_column"),
        "fault.error",
    )


def qualified_name() -> Column:
    return concat_ws(".", *[quote_identifier(col(part)) for part in TABLE_KEY])


def _collect_ordered(position_column: str, item: Column) -> Column:
    """Collect ``item`` into an array ordered by position and column name, skipping null positions.

    Duplicate rows are removed on the map side.
    """
    sortable_item = when(
        col(position_column).isNotNull(),
        struct(position_column, "column_name", item.alias("item")),
    )
    return sort_array(collect_set(sortable_item))["item"]
