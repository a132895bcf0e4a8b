"""Idempotency tokens and job IDs for warehouse loads.

A batch's *token* is derived from its identity and content. Its load attempts form a *chain* of
jobs: ``load_<token>_0``, ``load_<token>_1`` and so on. A retry derives the same token and finds
the earlier attempts, so it never loads the rows twice.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from quayside.functions.text import is_full_match
from quayside.modes import KEYLESS_INSERT, TRUNCATE_INSERT, UPSERT

TOKEN_DIGITS = 32
_JOB_ID_PREFIX = "load_"
_CHAIN_JOB_ID_PATTERN = rf"{_JOB_ID_PREFIX}[0-9a-f]{{{TOKEN_DIGITS}}}_(?:0|[1-9]\d*)"


def starts_full_refresh() -> Column:
    """Return whether a delivery starts a full refresh. Requires the ``write_mode`` column."""
    return (col("write_mode") == TRUNCATE_INSERT) & (col("batch_seq") == 1)


def is_destructive() -> Column:
    """Return whether loading a delivery first truncates a table, so an earlier commit cannot be relied on."""
    return col("write_mode").isin(UPSERT, KEYLESS_INSERT) | starts_full_refresh()


def is_salted() -> Column:
    """Return whether this is a later refresh batch, salted with the epoch so it never matches a truncated load."""
    return (col("write_mode") == TRUNCATE_INSERT) & (col("batch_seq") > 1)


def build_idempotency_token() -> Column:
    """Build a delivery's idempotency token, or null if a required epoch is missing."""
    salt = when(is_salted(), col("epoch")).otherwise("")
    hash_input = concat_ws(
        "|",
        "run_id",
        "stream_id",
        col("batch_seq").cast("string"),
        salt,
        "payload_sha256",
    )
    return when(salt.isNotNull(), substring(sha2(hash_input, 256), 1, TOKEN_DIGITS))


def build_chain_job_id(token: Column, index: Column) -> Column:
    return concat(lit(_JOB_ID_PREFIX), token, lit("_"), index.cast("string"))


def extract_job_token(job_id: Column) -> Column:
    """Extract the token from a chain job ID, or null for other writers' jobs."""
    return when(
        is_full_match(job_id, _CHAIN_JOB_ID_PATTERN),
        substring(job_id, len(_JOB_ID_PREFIX) + 1, TOKEN_DIGITS),
    )


def extract_job_index(job_id: Column) -> Column:
    """Extract the attempt index from a chain job ID, or null if it exceeds nine digits (far beyond any real chain)."""
    digits = substring_index(job_id, "_", -1)
    return when(length(digits) < 10, digits.try_cast("int"))
