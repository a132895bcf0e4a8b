"""Content hashes for rows and batches."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructField, TimestampType

from quayside.functions.text import column

# JSON preserves field boundaries and distinguishes nulls from strings; these options keep microsecond precision.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_NUM_HASH_LANES = 3


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return the SHA-256 hex digest of the given columns. Nulls hash alike and differ from empty strings."""

    def to_hash_input(field: StructField) -> Column:
        # Epoch microseconds are as precise as a formatted timestamp and much cheaper to serialise.
        if isinstance(field.dataType, TimestampType):
            return unix_micros(column(field.name)).alias(field.name)
        return column(field.name)

    return sha2(
        to_json(struct(*map(to_hash_input, fields)), _LOSSLESS_JSON_OPTIONS), 256
    )


def multiset_digest(digest: Column) -> Column:
    """Aggregate non-null row digests into one digest that is order-independent but sensitive to duplicates.

    Each digest is hashed into several 64-bit lanes, and each lane is summed. Sums allow map-side
    aggregation and, unlike XOR, do not cancel out pairs of identical rows.
    """
    lane_sums = [
        F.sum(xxhash64(lit(lane), digest).cast("decimal(28,0)"))
        for lane in range(_NUM_HASH_LANES)
    ]
    return sha2(
        concat_ws(
            "|", *[total.cast("string") for total in (count(digest), *lane_sums)]
        ),
        256,
    )


def empty_multiset_digest() -> Column:
    """Return the ``multiset_digest`` of an empty input."""
    return sha2(lit("0"), 256)
