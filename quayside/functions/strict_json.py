"""JSON validation against the RFC 8259 grammar.

Spark's JSON readers are lenient: they accept single quotes or NaN, and ignore trailing content after
the first value. These checks enforce the grammar strictly. All repetition quantifiers are possessive,
so matching uses constant stack space regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

from quayside.functions.text import (
    has_balanced_brackets,
    evaluate_once,
    is_full_match,
    lookup_value,
)

_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UNQUOTED_VALUE_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
)

# Tokenization replaces each string with \x01 and each other scalar value with \x02.
_VALUE_TOKEN_PATTERN = r"[\x01\x02]"
# A regex can validate token order, but bracket matching needs a separate check.
_ITEM_PATTERN = (
    rf"(?:\[(?!\])|\{{\x01:)*+(?:{_VALUE_TOKEN_PATTERN}|\[\]|\{{\}})[\]}}]*+"
)
_TOKEN_SEQUENCE_PATTERN = rf"{_ITEM_PATTERN}(?:,(?:\x01:)?+{_ITEM_PATTERN})*+"

_KIND_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def is_valid_json(text: Column) -> Column:
    """Check whether the entire string is a single valid JSON value. Supports any nesting depth."""
    tokenized = regexp_replace(text, _STRING_PATTERN, "\x01")
    tokenized = translate(
        regexp_replace(tokenized, _UNQUOTED_VALUE_PATTERN, "\x02"), " \t\n\r", ""
    )

    def matches_grammar(tokens: Column) -> Column:
        # Rewrite each comma to close and reopen its container, so it only balances in the right container type.
        rewritten = replace(
            replace(tokens, lit(",\x01:"), lit("}{")), lit(","), lit("][")
        )
        return is_full_match(tokens, _TOKEN_SEQUENCE_PATTERN) & has_balanced_brackets(
            rewritten, "[{", "]}"
        )

    return ~text.rlike(_VALUE_TOKEN_PATTERN) & evaluate_once(tokenized, matches_grammar)


def json_kind(text: Column) -> Column:
    """Return the top-level JSON type, 'absent' for null input or 'invalid' for malformed JSON."""
    first_char = regexp_extract(text, r"\S", 0)
    return (
        when(text.isNull(), "absent")
        .when(
            is_valid_json(text),
            coalesce(lookup_value(first_char, _KIND_BY_FIRST_CHARACTER), lit("number")),
        )
        .otherwise("invalid")
    )


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array of strings and nulls. Return null for any other input."""
    element_pattern = rf"(?:{_STRING_PATTERN}|null){_WHITESPACE_PATTERN}"
    array_pattern = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{element_pattern}(?:,{_WHITESPACE_PATTERN}{element_pattern})*+)?\]{_WHITESPACE_PATTERN}"
    return when(is_full_match(text, array_pattern), from_json(text, "array<string>"))
