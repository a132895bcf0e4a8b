"""Serialise nested values as strict, compact JSON.

Destinations store structs, arrays and maps as strings. ``to_json`` alone is lossy: it drops null
fields, truncates timestamps to milliseconds in the session time zone, quotes NaN, writes decimals
as numbers and allows duplicate map keys. This module therefore traverses each column's type once
and rewrites its leaves to values that ``to_json`` serialises correctly, producing one expression
per column.
"""

from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    base64,
    coalesce,
    concat,
    exists,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    raise_error,
    regexp_extract,
    replace,
    struct,
    to_json,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CalendarIntervalType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from quayside.errors import UnloadableType
from quayside.functions.text import evaluate_once
from quayside.functions.utc import to_utc_ntz

# Field metadata flag for an array of key/value structs that represents a map.
MAP_ENTRIES = "map_entries"

NESTED_TYPES = (StructType, ArrayType, MapType)
INTERVAL_TYPES = (DayTimeIntervalType, YearMonthIntervalType, CalendarIntervalType)
FLOAT_TYPES = (FloatType, DoubleType)

_JSON_NATIVE_TYPES = (NullType, BooleanType, IntegralType, StringType, BinaryType)
_STRINGIFIED_TYPES = (DecimalType, DateType, TimeType, TimestampType, TimestampNTZType)

_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
# Control characters whose \u escape contains a hex letter, which Spark writes in upper case.
_HEX_LETTER_ESCAPE_CODES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def json_text(value: Column, field: StructField) -> Column:
    """Serialise a nested column to JSON. Nulls are preserved; an invalid map key fails the job."""
    if field.metadata.get(MAP_ENTRIES):
        dtype = _map_type_from_entries(field)
        json_value = _build_string_keyed_map(
            value["key"], value["value"], dtype, field.name
        )
    else:
        dtype = field.dataType
        json_value = _to_json_compatible(value, dtype, field.name)
    # Spark's subexpression elimination serialises the value only once, unless the expression contains a lambda.
    return (
        evaluate_once(to_json(json_value, _JSON_OPTIONS), _lowercase_unicode_escapes)
        if _needs_lambda(dtype)
        else to_compact_json(json_value)
    )


def to_compact_json(value: Column) -> Column:
    """Serialise a value made of strings, integers and booleans to JSON, keeping null fields."""
    return _lowercase_unicode_escapes(to_json(value, _JSON_OPTIONS))


def scalar_to_string(value: Column, dtype: DataType) -> Column:
    """Format a scalar as a string: ISO-8601 for times, base64 for binary, plain notation for decimals."""
    if isinstance(dtype, TimestampType):
        return concat(_format_iso_time(to_utc_ntz(value)), lit("+00:00"))
    if isinstance(dtype, (TimestampNTZType, TimeType)):
        return _format_iso_time(value)
    if isinstance(dtype, BinaryType):
        return translate(base64(value), "\r\n", "")
    if isinstance(dtype, FloatType):
        return value.cast("double").cast("string")
    # Unlike a plain cast outside ANSI mode, try_cast never writes a decimal in scientific notation.
    return value.try_cast("string")


def map_key_to_string(key: Column, dtype: DataType) -> Column:
    """Convert a map key to a JSON object key, or null if it has no valid string representation."""
    if isinstance(dtype, BooleanType):
        return when(key, "True").when(~key, "False")
    if isinstance(dtype, FLOAT_TYPES):
        return finite_or_null(key).cast("string")
    return scalar_to_string(key, dtype)


def map_keys_as_strings(value: Column, field: StructField) -> Column:
    """Return a map column's JSON object keys in stored order, with null for each invalid key."""
    if field.metadata.get(MAP_ENTRIES):
        return _stringify_keys(value["key"], _map_type_from_entries(field))
    return _stringify_keys(map_keys(value), field.dataType)


def has_invalid_map_key(value: Column, field: StructField) -> Column:
    """Return whether an invalid map key at any depth would make ``json_text`` fail on this value."""
    if field.metadata.get(MAP_ENTRIES):
        has_invalid_key = _map_contains_invalid_key(
            value["key"], value["value"], _map_type_from_entries(field)
        )
    else:
        has_invalid_key = _contains_invalid_key(value, field.dataType)
    return coalesce(has_invalid_key, lit(False))


def first_map_key_error(value: Column, field: StructField) -> Column:
    """Return the reason ``json_text`` would fail on this value, or null if it would succeed.

    For a top-level map, the reason describes the first invalid entry: 'null_key', 'nonfinite_key' or
    'repeated_key'. For a nested map it is 'unusable_key'.
    """
    error_code = lit("unusable_key")
    if field.metadata.get(MAP_ENTRIES) or isinstance(field.dataType, MapType):
        raw_keys = value["key"] if field.metadata.get(MAP_ENTRIES) else map_keys(value)

        def classify_first_invalid_key(string_keys: Column) -> Column:
            # The keys match the deduplicated valid keys up to the first invalid one.
            matches = zip_with(
                string_keys,
                array_distinct(array_compact(string_keys)),
                lambda key, valid_key: key == valid_key,
            )
            index = (
                array_position(
                    transform(matches, lambda is_match: is_match.eqNullSafe(True)),
                    False,
                )
                - 1
            ).cast("int")
            reason = when(get(raw_keys, index).isNull(), "null_key").when(
                get(string_keys, index).isNull(), "nonfinite_key"
            )
            return when(index >= 0, reason.otherwise("repeated_key"))

        error_code = coalesce(
            evaluate_once(
                map_keys_as_strings(value, field), classify_first_invalid_key
            ),
            error_code,
        )
    return when(has_invalid_map_key(value, field), error_code)


def finite_or_null(number: Column) -> Column:
    """Widen a float to a double, replacing NaN and infinities with null."""
    # Spark sorts NaN above infinity, so one comparison rules out NaN and both infinities.
    return when(F.abs(number) < float("inf"), number.cast("double"))


def find_string_fallback_leaves(field: StructField) -> list[str]:
    """List the path and type of each leaf that has no JSON representation and falls back to a string.

    Raises ``UnloadableType`` where a string would corrupt the value: intervals and map keys of a nested type.
    """
    dtype = (
        _map_type_from_entries(field)
        if field.metadata.get(MAP_ENTRIES)
        else field.dataType
    )
    return _collect_string_fallbacks(dtype, field.name)


def _collect_string_fallbacks(dtype: DataType, path: str) -> list[str]:
    if isinstance(dtype, INTERVAL_TYPES):
        raise UnloadableType(
            f"{path} is {dtype.simpleString()}, which cannot be loaded; "
            "cast it to ISO-8601 text or to a count of its unit"
        )
    if isinstance(dtype, MapType) and isinstance(dtype.keyType, NESTED_TYPES):
        raise UnloadableType(
            f"{path}<key> is {dtype.keyType.simpleString()}, but a JSON object key must be a scalar"
        )
    if isinstance(dtype, NESTED_TYPES):
        return [
            leaf
            for suffix, child_type in _get_child_types(dtype)
            for leaf in _collect_string_fallbacks(child_type, path + suffix)
        ]
    if isinstance(dtype, _JSON_NATIVE_TYPES + _STRINGIFIED_TYPES + FLOAT_TYPES):
        return []
    return [f"{path}: {dtype.simpleString()}"]


def _get_child_types(dtype: DataType) -> list[tuple[str, DataType]]:
    """Return a (column path suffix, type) pair for each direct child of a type."""
    if isinstance(dtype, StructType):
        return [(f".{field.name}", field.dataType) for field in dtype]
    if isinstance(dtype, ArrayType):
        return [("[]", dtype.elementType)]
    if isinstance(dtype, MapType):
        return [("<key>", dtype.keyType), ("<item>", dtype.valueType)]
    return []


def _needs_rewrite(dtype: DataType) -> bool:
    if isinstance(dtype, (StructType, ArrayType)):
        return any(
            _needs_rewrite(child_type) for _, child_type in _get_child_types(dtype)
        )
    return not isinstance(dtype, _JSON_NATIVE_TYPES)


def _needs_lambda(dtype: DataType) -> bool:
    """Return whether any array or map in the type has elements that need rewriting."""
    predicate = _needs_lambda if isinstance(dtype, StructType) else _needs_rewrite
    return any(predicate(child_type) for _, child_type in _get_child_types(dtype))


def _contains_map(dtype: DataType) -> bool:
    return isinstance(dtype, MapType) or any(
        _contains_map(child_type) for _, child_type in _get_child_types(dtype)
    )


def _to_json_compatible(value: Column, dtype: DataType, path: str) -> Column:
    if not _needs_rewrite(dtype):
        return value
    if isinstance(dtype, StructType):
        struct_columns = [
            _to_json_compatible(
                value[field.name], field.dataType, f"{path}.{field.name}"
            ).alias(field.name)
            for field in dtype
        ]
        return when(value.isNotNull(), struct(*struct_columns))
    if isinstance(dtype, ArrayType):
        return transform(
            value,
            lambda item: _to_json_compatible(item, dtype.elementType, f"{path}[]"),
        )
    if isinstance(dtype, MapType):
        return _build_string_keyed_map(map_keys(value), map_values(value), dtype, path)
    if isinstance(dtype, FLOAT_TYPES):
        return finite_or_null(value)
    return scalar_to_string(value, dtype)


def _build_string_keyed_map(
    keys: Column, values: Column, dtype: MapType, path: str
) -> Column:
    """Build a map with string keys, validated explicitly so that ``mapKeyDedupPolicy=LAST_WIN`` cannot hide duplicates."""
    if _needs_rewrite(dtype.valueType):
        values = transform(
            values,
            lambda item: _to_json_compatible(item, dtype.valueType, f"{path}<item>"),
        )
    key_error = raise_error(f"{path} has a null, non-finite or repeated map key")
    return when(_has_null_or_duplicate_keys(keys, dtype), key_error).otherwise(
        map_from_arrays(_stringify_keys(keys, dtype), values)
    )


def _stringify_keys(keys: Column, dtype: MapType) -> Column:
    if dtype.keyType == StringType():
        return keys
    return transform(keys, lambda key: map_key_to_string(key, dtype.keyType))


def _has_null_or_duplicate_keys(keys: Column, dtype: MapType) -> Column:
    """Return whether any key is null or duplicated once stringified. Most types can be checked without converting."""
    if not isinstance(dtype.keyType, (BooleanType, IntegralType, *_STRINGIFIED_TYPES)):
        keys = _stringify_keys(keys, dtype)
    return array_size(array_except(keys, array(lit(None)))) < array_size(keys)


def _contains_invalid_key(value: Column, dtype: DataType) -> Column:
    if not _contains_map(dtype):
        return lit(False)
    if isinstance(dtype, StructType):
        field_checks = [
            _contains_invalid_key(value[field.name], field.dataType) for field in dtype
        ]
        return array_contains(array(*field_checks), True)
    if isinstance(dtype, ArrayType):
        return exists(
            value, lambda item: _contains_invalid_key(item, dtype.elementType)
        )
    return _map_contains_invalid_key(map_keys(value), map_values(value), dtype)


def _map_contains_invalid_key(keys: Column, values: Column, dtype: MapType) -> Column:
    return _has_null_or_duplicate_keys(keys, dtype) | _contains_invalid_key(
        values, ArrayType(dtype.valueType)
    )


def _map_type_from_entries(field: StructField) -> MapType:
    entry_type = field.dataType.elementType
    return MapType(entry_type["key"].dataType, entry_type["value"].dataType)


def _format_iso_time(value: Column) -> Column:
    """Format as ISO-8601, with no fraction for whole seconds and exactly six fractional digits otherwise."""
    text = replace(value.cast("string"), lit(" "), lit("T"))
    padded = concat(text, lit("00000"))
    return regexp_extract(padded, r"\A[^:]++:\d\d:\d\d(?:\.\d{6})?", 0)


def _lowercase_unicode_escapes(text: Column) -> Column:
    lowercased = reduce(
        lambda acc, replacement: replace(acc, *replacement),
        _build_escape_replacements(),
        text,
    )
    return when(text.contains("\\u00"), lowercased).otherwise(text)


@cache
def _build_escape_replacements() -> list[tuple[Column, Column]]:
    # Temporarily replace escaped backslashes with NUL, which never appears unescaped in JSON, so that
    # the characters after them are not mistaken for an escape sequence.
    hex_replacements = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_ESCAPE_CODES
    ]
    return [
        (lit(old), lit(new))
        for old, new in [("\\\\", "\0"), *hex_replacements, ("\0", "\\\\")]
    ]
