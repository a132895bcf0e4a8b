"""Conform rows to a destination schema: match columns by name, reorder, cast and serialise nested values."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from quayside.errors import SchemaMismatch
from quayside.functions.casts import is_conformed, safe_cast
from quayside.functions.json_text import (
    NESTED_TYPES,
    to_compact_json,
    find_string_fallback_leaves,
    has_invalid_map_key,
    json_text,
)
from quayside.functions.text import column

logger = logging.getLogger(__name__)

PROBLEMS = "problems"


def json_text_columns(df: DataFrame) -> DataFrame:
    """Serialise each struct, array, map and variant column to a JSON string.

    Preserves names, positions, nullability and metadata. Types that serialisation would corrupt raise
    ``UnloadableType`` before any row is read. Logs one warning per column whose leaf fields have no
    JSON representation.
    """
    if not any(
        isinstance(field.dataType, (*NESTED_TYPES, VariantType)) for field in df.schema
    ):
        return df
    return df.select(*map(_serialize_nested_column, df.schema))


def find_invalid_map_key_columns(schema: StructType) -> Column:
    """Return, per row, the names of columns whose map keys would make ``json_text_columns`` fail."""
    nested_fields = [
        field for field in schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    names = [
        when(has_invalid_map_key(column(field.name), field), field.name)
        for field in nested_fields
    ]
    return array_compact(array(*names).cast("array<string>"))


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select and cast the declared columns, then append those in ``keep``. An invalid value fails the job.

    Other columns are dropped. A missing column is filled with nulls if it is nullable, and raises
    ``SchemaMismatch`` if it is required.
    """
    projected = _select_declared_columns(df, schema, keep)

    def cast_or_fail(field: StructField) -> Column:
        source_field = projected.schema[field.name]
        value = safe_cast(column(field.name), source_field, field)
        if _can_fail(source_field, field):
            error = _classify_cast_error(value, field)
            failure = raise_error(concat(lit(f"a value of {field.name} is "), error))
            value = coalesce(value, when(error.isNotNull(), failure))
        return value.alias(field.name, metadata=field.metadata)

    return projected.select(*map(cast_or_fail, schema), *map(column, keep))


def conform_checked(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``conform``, but set invalid values to null and report them in the ``problems`` column.

    Each entry has the ``column_name``, whether the value is 'missing' or 'invalid', and its
    ``raw_value`` as a string. The array is null for valid rows.
    """
    projected = _select_declared_columns(df, schema, keep)
    casts = {
        f"_cast_{index}": safe_cast(
            column(field.name), projected.schema[field.name], field
        )
        for index, field in enumerate(schema)
    }
    values = dict(zip(schema.names, map(col, casts)))
    checks = [
        struct(
            lit(field.name).alias("column_name"),
            _classify_cast_error(values[field.name], field).alias("problem"),
            column(field.name).try_cast("string").alias("raw_value"),
        )
        for field in schema
        if _can_fail(projected.schema[field.name], field)
    ]
    check_array = array(*checks).cast(
        "array<struct<column_name:string,problem:string,raw_value:string>>"
    )
    has_errors = coalesce(
        lit(None), *[check["problem"] for check in checks]
    ).isNotNull()
    errors = when(
        has_errors, F.filter(check_array, lambda check: check["problem"].isNotNull())
    )
    return projected.withColumns(casts).select(
        *[
            values[field.name].alias(field.name, metadata=field.metadata)
            for field in schema
        ],
        *map(column, keep),
        errors.alias(PROBLEMS),
    )


def _serialize_nested_column(field: StructField) -> Column:
    if isinstance(field.dataType, NESTED_TYPES):
        if fallback_leaves := "; ".join(find_string_fallback_leaves(field)):
            logger.warning(
                "Column %s has values with no JSON form, which land as text: %s",
                field.name,
                fallback_leaves,
            )
        json_string = json_text(column(field.name), field)
    elif isinstance(field.dataType, VariantType):
        json_string = to_compact_json(column(field.name))
    else:
        return column(field.name)
    # The empty string is never used; it only makes Spark keep the column non-nullable.
    return (json_string if field.nullable else coalesce(json_string, lit(""))).alias(
        field.name, metadata=field.metadata
    )


def _select_declared_columns(
    df: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Select the declared columns without casting, serialising nested columns that are declared as strings."""
    source_fields = {field.name: field for field in df.schema}
    if missing := [
        field.name
        for field in schema
        if field.name not in source_fields and not field.nullable
    ]:
        raise SchemaMismatch(f"the rows lack required columns: {', '.join(missing)}")

    def get_source_column(field: StructField) -> Column:
        if field.name not in source_fields:
            return lit(None).alias(field.name)
        return (
            _serialize_nested_column(source_fields[field.name])
            if isinstance(field.dataType, StringType)
            else column(field.name)
        )

    return df.select(*map(get_source_column, schema), *map(column, keep))


def _can_fail(source_field: StructField, field: StructField) -> bool:
    return not is_conformed(source_field, field) or (
        source_field.nullable and not field.nullable
    )


def _classify_cast_error(cast_value: Column, field: StructField) -> Column:
    null_error = lit(None if field.nullable else "missing")
    return when(column(field.name).isNull(), null_error).when(
        cast_value.isNull(), "invalid"
    )
