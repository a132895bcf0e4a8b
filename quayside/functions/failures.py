"""Classify failures as permanent or retryable. Unrecognised failures default to retryable."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, when

# Service error reasons for throttling, followed by the full set of transient reasons.
THROTTLING_REASONS = ("rateLimitExceeded", "quotaExceeded")
TRANSIENT_REASONS = (
    *THROTTLING_REASONS,
    "backendError",
    "internalError",
    "tableUnavailable",
)
# Transient HTTP client errors: Request Timeout and Too Many Requests.
TRANSIENT_HTTP_CODES = (408, 429)
# PEP 249 exception classes that the same statement would raise again.
PERMANENT_DATABASE_ERRORS = (
    "ProgrammingError",
    "NotSupportedError",
    "IntegrityError",
    "DataError",
)
# RFC 6749 error codes that only new credentials can fix.
PERMANENT_OAUTH_ERRORS = (
    "access_denied",
    "invalid_client",
    "invalid_grant",
    "invalid_request",
    "invalid_scope",
    "unauthorized_client",
    "unsupported_grant_type",
)


def contains_any(array: Column, values: Sequence[str]) -> Column:
    """Return whether an array contains any of the given values; false for a null array."""
    return _null_to_false(arrays_overlap(array, lit(list(values))))


def is_permanent_http_error(http_code: Column, reasons: Column) -> Column:
    """Return whether an HTTP error is permanent. Reasons take precedence because throttling also returns a 4xx."""
    is_client_error = http_code.between(400, 499) & ~http_code.isin(
        *TRANSIENT_HTTP_CODES
    )
    return ~contains_any(reasons, TRANSIENT_REASONS) & _null_to_false(is_client_error)


def is_permanent_job_failure() -> Column:
    """Return whether a failed job in ``load_jobs`` has a permanent error."""
    return is_permanent_http_error(col("http_code"), col("errors.reason"))


def is_permanent_write_error() -> Column:
    """Return whether a ``write_errors`` row is a permanent error. The result is never null."""
    error_kind = col("error_kind")
    class_names = col("class_names")
    oauth_error = col("oauth_error")
    bad_credentials = when(
        oauth_error != "", oauth_error.isin(*PERMANENT_OAUTH_ERRORS)
    ).otherwise(col("message").rlike("|".join(PERMANENT_OAUTH_ERRORS)))
    return _null_to_false(
        when(error_kind == "auth", True)
        .when(
            error_kind == "api",
            is_permanent_http_error(col("http_code"), col("reasons")),
        )
        .when(
            error_kind == "database",
            contains_any(class_names, PERMANENT_DATABASE_ERRORS),
        )
        .when(error_kind == "encode", ~contains_any(class_names, ["MemoryError"]))
        .when(
            error_kind == "refresh",
            ~_null_to_false(col("flagged_transient")) & bad_credentials,
        )
    )


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
