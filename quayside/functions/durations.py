"""Convert durations to the two formats that destinations support: microseconds or ISO-8601 strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DayTimeIntervalType,
    MapType,
    StructType,
)

from quayside.errors import SchemaMismatch
from quayside.functions.text import column


def duration_micros(duration: Column) -> Column:
    seconds = duration.cast("interval day to second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def duration_text(duration: Column) -> Column:
    """Such as ``-P1DT2H3M4.000005S``, where a day is 24 hours."""
    micros = duration_micros(duration)

    def extract_component(unit_seconds: int, modulus: int | None = None) -> Column:
        total_units = F.abs(call_function("div", micros, lit(unit_seconds * 1_000_000)))
        return total_units % modulus if modulus else total_units

    sign = when(micros < 0, "-").otherwise("")
    components = [
        extract_component(86_400),
        extract_component(3600, 24),
        extract_component(60, 60),
        extract_component(1, 60),
        F.abs(micros % 1_000_000),
    ]
    return when(
        duration.isNotNull(), format_string("%sP%dDT%dH%dM%d.%06dS", sign, *components)
    )


DURATION_CONVERTERS = {"micros": duration_micros, "text": duration_text}


def cast_durations(df: DataFrame, formats_by_path: Mapping[str, str]) -> DataFrame:
    """Cast durations at the given column paths, such as ``legs[].wait`` or ``waits<item>``, to 'micros' or 'text'.

    Nulls are preserved at every nesting level. Unlisted durations are left as is, and a destination will reject them.
    """
    unmatched = dict(formats_by_path)

    def cast_nested(value: Column, dtype: DataType, path: str) -> Column:
        if not any(target_path.startswith(path) for target_path in formats_by_path):
            return value
        if (
            isinstance(dtype, DayTimeIntervalType)
            and formats_by_path.get(path) in DURATION_CONVERTERS
        ):
            return DURATION_CONVERTERS[unmatched.pop(path)](value)
        if isinstance(dtype, StructType):
            struct_columns = [
                cast_nested(
                    value[child.name], child.dataType, f"{path}.{child.name}"
                ).alias(child.name)
                for child in dtype
            ]
            return when(value.isNotNull(), struct(*struct_columns))
        if isinstance(dtype, ArrayType):
            return transform(
                value, lambda item: cast_nested(item, dtype.elementType, f"{path}[]")
            )
        if isinstance(dtype, MapType):
            with_cast_keys = transform_keys(
                value, lambda key, _: cast_nested(key, dtype.keyType, f"{path}<key>")
            )
            return transform_values(
                with_cast_keys,
                lambda _, item: cast_nested(item, dtype.valueType, f"{path}<item>"),
            )
        return value

    columns = [
        cast_nested(column(field.name), field.dataType, field.name).alias(
            field.name, metadata=field.metadata
        )
        for field in df.schema
    ]
    if unmatched:
        raise SchemaMismatch(
            f"these name no duration, or neither of the forms {' and '.join(DURATION_CONVERTERS)}: {unmatched}"
        )
    return df.select(columns)
