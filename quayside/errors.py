"""Load errors. Each leaves the destination unchanged and indicates whether it is retryable."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

logger = logging.getLogger(__name__)

# SQLSTATE classes: data exception, constraint violation, and an error raised by the query itself.
_FAULTS_IN_DATA = ("22", "23", "P0")


class LandingError(Exception):
    """Base class for this library's errors. ``permanent`` is true if a retry would fail the same way."""

    permanent = True


class UnloadableType(LandingError):
    """A column's type cannot be stored losslessly in a destination."""


class SchemaMismatch(LandingError):
    """Rows or settings do not match the declared schema."""


class BadValue(LandingError):
    """A value cannot be cast, is missing, or is a map key that JSON cannot represent."""


class MissingDestination(LandingError):
    """The destination does not exist. Loads never create one automatically."""


class AmbiguousMerge(LandingError):
    """Multiple rows in one batch would update the same destination row."""


class RetryableFailure(LandingError):
    """A storage, memory or cluster failure that may be transient."""

    permanent = False


class ConcurrentWrite(RetryableFailure):
    """Another writer committed first."""


@contextmanager
def classified_failures() -> Iterator[None]:
    """Re-raise Spark and system errors as ``LandingError``, retryable unless known to be permanent."""
    try:
        yield
    except (PySparkException, Py4JJavaError, OSError, MemoryError) as error:
        summary = (
            str(getattr(error, "java_exception", error)).partition("\n")[0]
            or type(error).__name__
        )
        if isinstance(error, PySparkException) and (
            error.getSqlState() or ""
        ).startswith(_FAULTS_IN_DATA):
            raise BadValue(summary) from error
        if isinstance(error, (AnalysisException, TypeError, ValueError)):
            raise LandingError(summary) from error
        raise RetryableFailure(summary) from error


def with_retries[Result](
    load: Callable[[], Result], attempts: int = 3, initial_delay: float = 1.0
) -> Result:
    """Run a load up to ``attempts`` times, retrying transient failures with exponential backoff (in seconds)."""
    for attempt in range(attempts - 1):
        try:
            return classified_failures()(load)()
        except RetryableFailure as error:
            logger.warning("Attempt %d of %d failed: %s", attempt + 1, attempts, error)
            sleep(initial_delay * 2**attempt)
    return classified_failures()(load)()
