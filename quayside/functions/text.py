"""Helpers for building string column expressions."""

import re
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    forall,
    instr,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to the entire string. Unlike ``$``, the end anchor does not allow a trailing newline."""
    return rf"(?s)\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(anchor_pattern(pattern))


def count_chars(text: Column, characters: str) -> Column:
    """Count the occurrences of any of ``characters`` in the string."""
    return length(text) - length(translate(text, characters, ""))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(part) for entry in mapping.items() for part in entry]), key
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), func)[0]


def has_balanced_brackets(text: Column, open_chars: str, close_chars: str) -> Column:
    """Check whether brackets are balanced, ignoring other characters. Runs in O(n log n) at any nesting depth.

    A bracket's depth is derived from its position and its rank among the opening or closing brackets. The two
    alternate at each depth, so sorting both by depth and position aligns the matching pairs.
    """
    brackets = regexp_replace(text, f"[^{re.escape(open_chars + close_chars)}]+", "")
    # Fast path: removing adjacent pairs is enough for shallow nesting, which covers nearly all inputs.
    for _ in range(3):
        brackets = regexp_replace(
            brackets,
            "|".join(re.escape(a + b) for a, b in zip(open_chars, close_chars)),
            "",
        )

    def sort_by_depth(
        chars: Column,
        bracket_chars: Column,
        depth_fn: Callable[[Column, Column], Column],
    ) -> Column:
        indexed = transform(
            chars,
            lambda char, pos: struct(
                pos.alias("at"), instr(bracket_chars, char).alias("kind")
            ),
        )
        matches = F.filter(indexed, lambda x: x["kind"] > 0)
        return sort_array(
            transform(
                matches,
                lambda x, rank: array(depth_fn(x["at"], rank), x["at"], x["kind"]),
            )
        )

    def all_pairs_match(chars: Column) -> Column:
        opening = sort_by_depth(
            chars, lit(open_chars), lambda pos, rank: 2 * rank - pos
        )
        closing = sort_by_depth(
            chars, lit(close_chars), lambda pos, rank: pos - 2 * rank - 1
        )
        pair_matches = zip_with(
            opening,
            closing,
            lambda left, right: (right[0] >= 0) & (left[2] == right[2]),
        )
        return forall(pair_matches, lambda is_match: is_match.eqNullSafe(True))

    return evaluate_once(
        brackets,
        lambda remaining: coalesce(
            (remaining == "") | evaluate_once(split(remaining, ""), all_pairs_match),
            lit(False),
        ),
    )


def quote_identifier(name: Column) -> Column:
    """Quote an identifier with backticks, escaping embedded backticks by doubling them."""
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


@cache
def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
