"""Strict casts: a value that the declared type cannot represent becomes null.

Spark's built-in casts parse 'yes' as true and '2026' as a date, truncate fractions when casting to integers,
and depend on the session time zone and ANSI mode. These casts avoid all of that and accept one format per type.

Only fractions are rounded: half up to a decimal's scale, or to the nearest float. Integer column values
that a float cannot represent exactly are rejected, as are numbers that would underflow to zero.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, regexp_replace, trim, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import SchemaMismatch
from quayside.functions.decimals import (
    count_fractional_digits,
    count_integer_digits,
    exact_text,
)
from quayside.functions.json_text import FLOAT_TYPES, finite_or_null, scalar_to_string
from quayside.functions.text import is_full_match
from quayside.functions.type_map import DECIMAL_PATTERN
from quayside.functions.utc import to_utc_ntz, from_utc_ntz

# Field metadata key for the declared canonical type, whose range may be narrower than that of
# the underlying Spark type.
CANONICAL_TYPE = "canonical_type"

_NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}"
_TZ_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_NON_FINITE_PATTERN = r"NaN|[+-]?Infinity"

_PATTERNS_BY_TYPE = (
    (BooleanType, r"(?i:true|false)"),
    (IntegralType, r"[+-]?\d+"),
    (DecimalType, _NUMBER_PATTERN),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _DATETIME_PATTERN),
)
_TEMPORAL_TYPES = (DateType, TimestampNTZType, TimestampType)
_FLOAT_MAX_VALUES = {"Float16": 65504.0, "Float32": 3.4028234663852886e38}


def can_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a cast between two scalar types is supported. Individual values may still be rejected."""
    if (
        source_type == target_type
        or isinstance(source_type, NullType)
        or isinstance(target_type, StringType)
    ):
        return True
    if isinstance(source_type, StringType):
        return isinstance(
            target_type, (BooleanType, NumericType, BinaryType, *_TEMPORAL_TYPES)
        )
    return any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in (NumericType, _TEMPORAL_TYPES)
    )


def is_conformed(source_field: StructField, target_field: StructField) -> bool:
    """Return whether the source field is already known to match the target field's type and range."""
    canonical_type = target_field.metadata.get(CANONICAL_TYPE)
    same_type = (
        source_field.dataType.simpleString() == target_field.dataType.simpleString()
    )
    return same_type and canonical_type in (
        None,
        source_field.metadata.get(CANONICAL_TYPE),
    )


def safe_cast(
    value: Column, source_field: StructField, target_field: StructField
) -> Column:
    """Cast a scalar to the target field's type, returning null for invalid or out-of-range values."""
    if is_conformed(source_field, target_field):
        return value
    source_type = source_field.dataType
    target_type = target_field.dataType
    if not can_cast(source_type, target_type):
        raise SchemaMismatch(
            f"{target_field.name}: {source_type.simpleString()} cannot become {target_type.simpleString()}"
        )
    if source_type == target_type or isinstance(source_type, NullType):
        converted = value.cast(target_type)
    elif isinstance(target_type, StringType):
        converted = scalar_to_string(value, source_type)
    elif isinstance(source_type, StringType):
        converted = _parse_string(value, target_type)
    elif isinstance(source_type, NumericType):
        converted = _cast_numeric(value, source_type, target_type)
    else:
        converted = _cast_temporal(value, source_type, target_type)
    return _null_if_out_of_range(
        converted, target_field.metadata.get(CANONICAL_TYPE, "").strip(" "), target_type
    )


def _parse_string(value: Column, target_type: DataType) -> Column:
    if isinstance(target_type, BinaryType):
        return value.cast(target_type)
    text = trim(value)
    if isinstance(target_type, TimestampType):
        with_offset = when(
            is_full_match(text, _DATETIME_PATTERN + _TZ_OFFSET_PATTERN), text
        ).when(is_full_match(text, _DATETIME_PATTERN), concat(text, lit("Z")))
        return with_offset.try_cast(target_type)
    if isinstance(target_type, FLOAT_TYPES):
        number = text.try_cast(target_type)
        is_numeric = is_full_match(text, rf"{_NUMBER_PATTERN}(?:[eE][+-]?\d+)?")
        underflows = (number == 0) & text.rlike(r"\A[^eE]*[1-9]")
        return when(
            is_numeric & ~underflows, finite_or_null(number).cast(target_type)
        ).when(is_full_match(text, _NON_FINITE_PATTERN), number)
    type_pattern = next(
        pattern
        for family, pattern in _PATTERNS_BY_TYPE
        if isinstance(target_type, family)
    )
    return when(is_full_match(text, type_pattern), text.try_cast(target_type))


def _cast_numeric(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType) and isinstance(source_type, FLOAT_TYPES):
        # Spark clamps 2**63 to the largest bigint, which compares equal to it as a double.
        return when((converted == value) & (value < 2.0**63), converted)
    if isinstance(target_type, IntegralType) and isinstance(source_type, DecimalType):
        return when(value % 1 == 0, converted)
    if isinstance(target_type, FLOAT_TYPES) and isinstance(source_type, IntegralType):
        return when(
            (converted.try_cast("bigint") == value) & (converted < 2.0**63), converted
        )
    if isinstance(target_type, FloatType):
        return when(
            (finite_or_null(converted).isNull() == finite_or_null(value).isNull())
            & ((converted != 0) | (value == 0)),
            converted,
        )
    return converted


def _cast_temporal(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    timestamp_ntz = (
        to_utc_ntz(value)
        if isinstance(source_type, TimestampType)
        else value.cast("timestamp_ntz")
    )
    return (
        from_utc_ntz(timestamp_ntz)
        if isinstance(target_type, TimestampType)
        else timestamp_ntz.cast(target_type)
    )


def _null_if_out_of_range(
    value: Column, canonical_type: str, spark_type: DataType
) -> Column:
    """Replace values that the canonical type cannot represent with null."""
    if int_match := re.fullmatch(r"(U?)Int(8|16|32|64)", canonical_type):
        range_size = 2 ** int(int_match[2])
        min_value = 0 if int_match[1] else -range_size // 2
        return when(
            value.between(min_value, min(min_value + range_size, 2**63) - 1), value
        )
    if canonical_type in _FLOAT_MAX_VALUES:
        return when(
            finite_or_null(value).isNull()
            | (F.abs(value) <= _FLOAT_MAX_VALUES[canonical_type]),
            value,
        )
    if binary_match := re.fullmatch(r"FixedSizeBinary\((\d+)\)", canonical_type):
        return when(length(value) == float(binary_match[1]), value)
    if re.fullmatch(r"Time(32|64)\(.*\)", canonical_type):
        return when(is_full_match(trim(value), _TIME_PATTERN), trim(value))
    if (decimal_match := re.fullmatch(DECIMAL_PATTERN, canonical_type)) and isinstance(
        spark_type, StringType
    ):
        precision = int(decimal_match[1])
        scale = int(decimal_match[2])
        number = exact_text(regexp_replace(trim(value), r"\A\+(?=\d)", ""))
        in_range = (count_integer_digits(number) <= precision - scale) & (
            count_fractional_digits(number) <= scale
        )
        return when(in_range, number)
    return value
