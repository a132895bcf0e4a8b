"""Mappings between native, canonical and Spark column types.

*Native* types are the warehouse's (``NUMERIC(18, 2)``). *Canonical* types are the Arrow-style
names shared by sources and destinations (``Decimal128(18, 2)``). *Spark* types store the
values (``decimal(18,2)``). The mappings intentionally do not round-trip: nested and JSON
columns are read as ``Json`` and written as ``STRING``. Types that match no rule are left unmapped.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from quayside.functions.decimals import SPARK_DECIMAL_DIGITS, narrowest_native_decimal
from quayside.functions.text import (
    is_full_match,
    empty_to_null,
    lookup_value,
    anchor_pattern,
)

# Regex for a trimmed, upper-case native type -> canonical type.
READ_RULES = {
    r"INT64|INT|SMALLINT|INTEGER|BIGINT|TINYINT|BYTEINT": "Int64",
    r"FLOAT64|FLOAT": "Float64",
    r"BOOL|BOOLEAN": "Boolean",
    r"STRING|STRING\(\s*\d+\s*\)|GEOGRAPHY|INTERVAL": "Utf8",
    r"BYTES|BYTES\(\s*\d+\s*\)": "Binary",
    r"DATE": "Date32",
    r"TIME": "Time64(MICROSECOND)",
    r"DATETIME": "Timestamp(MICROSECOND)",
    r"TIMESTAMP": "Timestamp(MICROSECOND, UTC)",
    r"JSON|(?:ARRAY|STRUCT|RANGE)<.*>": "Json",
    r"NUMERIC|DECIMAL": "Decimal128(38, 9)",
    r"BIGNUMERIC|BIGDECIMAL": "Decimal256(76, 38)",
    r"(?:NUMERIC|DECIMAL)\(\s*(\d+)\s*,\s*(\d+)\s*\)": "Decimal128($1, $2)",
    r"(?:BIGNUMERIC|BIGDECIMAL)\(\s*(\d+)\s*,\s*(\d+)\s*\)": "Decimal256($1, $2)",
    r"(?:NUMERIC|DECIMAL)\(\s*(\d+)\s*\)": "Decimal128($1, 0)",
    r"(?:BIGNUMERIC|BIGDECIMAL)\(\s*(\d+)\s*\)": "Decimal256($1, 0)",
}

# Regex for a trimmed canonical type -> native type. Decimals are mapped by precision and scale instead.
WRITE_RULES = {
    r"Boolean": "BOOL",
    r"U?Int(?:8|16|32|64)": "INT64",
    r"Float(?:16|32|64)": "FLOAT64",
    r"Utf8|LargeUtf8|Json|Object": "STRING",
    r"(?:List|LargeList|FixedSizeList|Struct|Map)<.*>": "STRING",
    r"Binary|LargeBinary|FixedSizeBinary\(\d+\)": "BYTES",
    r"Date32|Date64": "DATE",
    r"Time(?:32|64)\(.*\)": "TIME",
    r"Timestamp\([^,)]+\)": "DATETIME",
    r"Timestamp\([^,)]+,[^)]+\)": "TIMESTAMP",
}

# Canonical type produced by READ_RULES -> equivalent Spark type.
SPARK_TYPES = {
    "Int64": "bigint",
    "Float64": "double",
    "Boolean": "boolean",
    "Utf8": "string",
    "Binary": "binary",
    "Date32": "date",
    "Timestamp(MICROSECOND)": "timestamp_ntz",
    "Timestamp(MICROSECOND, UTC)": "timestamp",
}

# Type family that cannot be loaded from Parquet -> suggested cast target.
UNLOADABLE_FAMILIES = {"Duration": "Utf8 or Int64", "Interval": "Utf8"}

# Captures precision and scale, without leading zeros.
DECIMAL_PATTERN = r"Decimal(?:128|256)\(\s*0*(\d+)\s*,\s*0*(\d+)\s*\)"


def normalize_native_type(native_type: Column) -> Column:
    return upper(trim(native_type))


def to_canonical(native_type: Column) -> Column:
    """Map a native type to its canonical type, or null if it is unmapped."""
    return _apply_first_matching_rule(normalize_native_type(native_type), READ_RULES)


def to_native(canonical_type: Column) -> Column:
    """Return the native type used to create a column, or null if unsupported (see ``refusal`` for the reason)."""
    precision, scale = (
        digits.try_cast("int")
        for digits in _extract_precision_and_scale(canonical_type)
    )
    type_params = format_string("(%d, %d)", precision, scale)
    decimal_type = when(
        _is_valid_precision_and_scale(precision, scale),
        concat(narrowest_native_decimal(precision - scale, scale), type_params),
    )
    return coalesce(
        _apply_first_matching_rule(trim(canonical_type), WRITE_RULES), decimal_type
    )


def refusal(canonical_type: Column) -> Column:
    """Return the reason ``to_native`` returned null: 'unloadable', 'unmapped', 'invalid_shape' or 'too_wide'."""
    precision, scale = _extract_precision_and_scale(canonical_type)
    # Compare as digit strings, since a declared precision may overflow any integer type.
    is_invalid_decimal = (precision == "0") | (
        _numeric_sort_key(scale) > _numeric_sort_key(precision)
    )
    return (
        when(unloadable_family(canonical_type).isNotNull(), "unloadable")
        .when(
            is_decimal(canonical_type),
            when(is_invalid_decimal, "invalid_shape").otherwise("too_wide"),
        )
        .otherwise("unmapped")
    )


def is_decimal(canonical_type: Column) -> Column:
    return is_full_match(trim(canonical_type), DECIMAL_PATTERN)


def unloadable_family(canonical_type: Column) -> Column:
    """Return 'Duration' or 'Interval' for types that cannot be loaded from Parquet, otherwise null."""
    family_pattern = rf"\A({'|'.join(UNLOADABLE_FAMILIES)})(?![\p{{L}}\p{{N}}_])"
    return empty_to_null(regexp_extract(trim(canonical_type), family_pattern, 1))


def to_spark(canonical_type: Column) -> Column:
    """Map a ``to_canonical`` result to a Spark type that stores its values losslessly."""
    return when(
        canonical_type.isNotNull(),
        coalesce(_lookup_spark_type(canonical_type), lit("string")),
    )


def carried_as_text(canonical_type: Column) -> Column:
    """Check whether the type falls back to string because Spark Parquet tables have no equivalent."""
    return when(canonical_type.isNotNull(), _lookup_spark_type(canonical_type).isNull())


def _lookup_spark_type(canonical_type: Column) -> Column:
    precision, scale = (
        digits.try_cast("int")
        for digits in _extract_precision_and_scale(canonical_type)
    )
    fits_spark_decimal = _is_valid_precision_and_scale(precision, scale) & (
        precision <= SPARK_DECIMAL_DIGITS
    )
    decimal_type = when(
        fits_spark_decimal, format_string("decimal(%d,%d)", precision, scale)
    )
    return coalesce(lookup_value(canonical_type, SPARK_TYPES), decimal_type)


def _apply_first_matching_rule(source_type: Column, rules: Mapping[str, str]) -> Column:
    def resolve_target_type(pattern: str, target: str) -> Column | str:
        return (
            regexp_replace(source_type, anchor_pattern(pattern), target)
            if "$" in target
            else target
        )

    # Fast path: most types appear literally in a rule, so a map lookup avoids regex matching.
    exact_matches = {
        name: target
        for rule, target in rules.items()
        for name in rule.split("|")
        if re.fullmatch(rule, name)
    }
    regex_cases = [
        when(is_full_match(source_type, rule), resolve_target_type(rule, target))
        for rule, target in rules.items()
    ]
    return coalesce(lookup_value(source_type, exact_matches), *regex_cases)


def _extract_precision_and_scale(canonical_type: Column) -> list[Column]:
    return [
        regexp_extract(trim(canonical_type), anchor_pattern(DECIMAL_PATTERN), group)
        for group in (1, 2)
    ]


def _is_valid_precision_and_scale(precision: Column, scale: Column) -> Column:
    return (precision >= 1) & (scale <= precision)


def _numeric_sort_key(digits: Column) -> Column:
    return struct(length(digits).alias("length"), digits.alias("digits"))
