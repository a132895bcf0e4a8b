"""Decimals of up to 76 digits, stored as strings because Spark's maximum precision is 38."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, regexp_extract, regexp_replace, when

from quayside.functions.text import is_full_match

SPARK_DECIMAL_DIGITS = 38

# Warehouse decimal types, narrowest first: (max integer digits, max fractional digits).
NATIVE_DECIMALS = {"NUMERIC": (29, 9), "BIGNUMERIC": (38, 38)}


def narrowest_native_decimal(
    integer_digits: Column, fractional_digits: Column
) -> Column:
    """Return the narrowest native decimal type that fits the digit counts, or null if none does."""
    return coalesce(
        *[
            when(
                (integer_digits <= max_integer_digits)
                & (fractional_digits <= max_fractional_digits),
                name,
            )
            for name, (
                max_integer_digits,
                max_fractional_digits,
            ) in NATIVE_DECIMALS.items()
        ]
    )


def exact_text(text: Column) -> Column:
    """Normalise a decimal string to its shortest plain notation, or return null if it is invalid."""
    unpadded = regexp_replace(text, r"\A(-?)0+(?=\d)", "$1")
    normalised = regexp_replace(unpadded, r"(?:(\.\d*[1-9])|\.)0*+\z", "$1")
    return when(
        is_full_match(text, r"-?\d+(?:\.\d+)?"),
        regexp_replace(normalised, r"\A-0\z", "0"),
    )


def count_integer_digits(number: Column) -> Column:
    return length(regexp_extract(number, r"\A-?0*(\d*)", 1))


def count_fractional_digits(number: Column) -> Column:
    return length(regexp_extract(number, r"\.(\d+)", 1))
