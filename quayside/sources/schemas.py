"""Map a source schema to canonical types, and canonical types to a destination schema.

Applies the ``type_map`` rules to a single table's columns on the driver, without running a Spark job.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CalendarIntervalType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
    YearMonthIntervalType,
)

from quayside.errors import SchemaMismatch, UnloadableType
from quayside.functions.casts import CANONICAL_TYPE
from quayside.functions.decimals import NATIVE_DECIMALS, SPARK_DECIMAL_DIGITS
from quayside.functions.json_text import MAP_ENTRIES, find_string_fallback_leaves
from quayside.functions.type_map import (
    DECIMAL_PATTERN,
    READ_RULES,
    SPARK_TYPES,
    UNLOADABLE_FAMILIES,
    WRITE_RULES,
    to_native,
)
from quayside.functions.type_tree import CONTAINER_TYPES, UNSUPPORTED_TYPES

# Matches nested leaf or map key types that JSON encoding would corrupt, but not field names (which end in a colon).
_REJECTED_PART = rf"[<,:] *({'|'.join(UNSUPPORTED_TYPES)}) *[(<,>]|\bMap< *({'|'.join(CONTAINER_TYPES)})<"

_CANONICAL_NAMES = {
    BooleanType: "Boolean",
    ByteType: "Int8",
    ShortType: "Int16",
    IntegerType: "Int32",
    LongType: "Int64",
    FloatType: "Float32",
    DoubleType: "Float64",
    StringType: "Utf8",
    CharType: "Utf8",
    VarcharType: "Utf8",
    BinaryType: "Binary",
    DateType: "Date32",
    TimeType: "Time64(MICROSECOND)",
    TimestampNTZType: "Timestamp(MICROSECOND)",
    TimestampType: "Timestamp(MICROSECOND, UTC)",
    VariantType: "Json",
    NullType: "Null",
    DayTimeIntervalType: "Duration(MICROSECOND)",
    YearMonthIntervalType: "Interval(YEAR_MONTH)",
    CalendarIntervalType: "Interval(MONTH_DAY_NANO)",
}


class DeclaredColumn(NamedTuple):
    name: str
    canonical_type: str | None
    nullable: bool = True


def canonical_name(dtype: DataType) -> str:
    """Return the canonical name of a Spark type. Unknown types keep their Spark name, which matches no rule."""
    if isinstance(dtype, DecimalType):
        return f"Decimal128({dtype.precision}, {dtype.scale})"
    if isinstance(dtype, ArrayType):
        return f"List<{canonical_name(dtype.elementType)}>"
    if isinstance(dtype, MapType):
        return (
            f"Map<{canonical_name(dtype.keyType)}, {canonical_name(dtype.valueType)}>"
        )
    if isinstance(dtype, StructType):
        fields = ", ".join(
            f"{field.name}: {canonical_name(field.dataType)}" for field in dtype
        )
        return f"Struct<{fields}>"
    return _CANONICAL_NAMES.get(type(dtype), dtype.simpleString())


def resolve_spark_type(column: DeclaredColumn) -> str:
    """Return the Spark type used to store a column. Raises ``UnloadableType`` if it has no native type."""
    canonical = (column.canonical_type or "").strip(" ")
    if native_type := _first_match(canonical, WRITE_RULES):
        return SPARK_TYPES.get(_first_match(native_type, READ_RULES), "string")
    reason = "no rule maps it"
    if decimal_match := re.fullmatch(DECIMAL_PATTERN, canonical, re.ASCII):
        precision, scale = map(int, decimal_match.groups())
        fits = any(
            precision - scale <= int_digits and scale <= max_scale
            for int_digits, max_scale in NATIVE_DECIMALS.values()
        )
        if fits and precision >= max(1, scale):
            return (
                f"decimal({precision},{scale})"
                if precision <= SPARK_DECIMAL_DIGITS
                else "string"
            )
        reason = "no native decimal has that shape"
    elif (family := re.match(r"\w*", canonical)[0]) in UNLOADABLE_FAMILIES:
        reason = f"a load cannot fill it; cast it to {UNLOADABLE_FAMILIES[family]}"
    raise UnloadableType(
        f"column {column.name} of type {column.canonical_type} is refused: {reason}"
    )


def destination_schema(columns: Sequence[DeclaredColumn]) -> StructType:
    """Build the destination schema for declared columns, storing each canonical type in field metadata.

    Raises ``UnloadableType`` for unsupported types, including nested ones that JSON encoding would corrupt.
    """
    for name, canonical, _ in columns:
        if match := re.search(_REJECTED_PART, canonical or ""):
            raise UnloadableType(
                f"column {name} of type {canonical} is refused: cast its {match[1] or match[2]} to text"
            )
    spark_types = [DataType.fromDDL(resolve_spark_type(column)) for column in columns]
    return StructType(
        [
            StructField(name, spark_type, nullable, {CANONICAL_TYPE: canonical})
            for (name, canonical, nullable), spark_type in zip(columns, spark_types)
        ]
    )


def is_loadable(canonical: Column) -> Column:
    """Check whether ``destination_schema`` accepts a type. Unlike ``to_native``, this inspects nested types."""
    return to_native(canonical).isNotNull() & ~canonical.rlike(_REJECTED_PART)


def landing_schema(source: StructType) -> StructType:
    """Derive a source's destination schema: widen numerics, store nested columns as strings, keep other types."""
    for field in source:
        find_string_fallback_leaves(field)
    schema = destination_schema(
        [DeclaredColumn(f.name, canonical_name(f.dataType), f.nullable) for f in source]
    )
    for target_field, field in zip(schema, source):
        target_field.metadata = {
            name: value for name, value in field.metadata.items() if name != MAP_ENTRIES
        }
    return schema


def get_declared_schema_and_key(columns_df: DataFrame) -> tuple[StructType, list[str]]:
    """Return the destination schema and key columns from one table's ``endpoint_columns`` rows."""
    rows = columns_df.orderBy("ordinal_position", "column_name").collect()
    if not rows:
        raise SchemaMismatch("a table must declare a column")
    columns = [
        DeclaredColumn(row.column_name, row.canonical_type, not row.required)
        for row in rows
    ]
    key_cols = sorted(
        (row.key_position, row.column_name)
        for row in rows
        if row.key_position is not None
    )
    return destination_schema(columns), [name for _, name in key_cols]


def _first_match(text: str, rules: Mapping[str, str]) -> str | None:
    return next(
        (
            result
            for rule, result in rules.items()
            if re.fullmatch(rule, text, re.ASCII | re.DOTALL)
        ),
        None,
    )
