"""Read stored tables as streams, so backfills use the same code path as live data.

Each micro-batch is one transaction and is retried in full on failure. However, a batch with scattered
keys rewrites most of the destination, so prefer a few large batches when processing a backlog.
"""

import math
from collections.abc import Iterator, Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.errors import LandingError
from quayside.functions.text import column
from quayside.operators.skew import with_row_index
from quayside.sinks.destination import ROWS, Destination, Snapshot
from quayside.sources.files import literal_glob
from quayside.sources.scratch import scratch_tables

BATCH_BYTES = 8 * 2**30
# Split the input into at least this many chunks so that progress is checkpointed incrementally.
MIN_PERIODS = 3


def file_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or directory in place, with no ordering guarantee.

    Each micro-batch reads up to ``batch_bytes`` of files, or a single larger file. A restart picks up
    newly added files. Files must not be modified after they are read.
    """
    # The default maxFileAge would skip late files more than a week older than the newest one processed.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = _validate_stream_path(str(path).rstrip("/")).rpartition(
        "/"
    )
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def ordered_stream(
    df: DataFrame,
    time_col: str,
    unique_key: Sequence[str],
    staging_dir: str,
    batch_rows: int | None = None,
) -> Iterator[DataFrame]:
    """Append rows to ``staging_dir`` in ordered chunks, yielding a stream over it after each chunk.

    The file source orders files only by modification time, so the caller must drain the stream before
    requesting the next chunk. Chunks are ordered by ``time_col``, then ``unique_key``. A restart appends
    all rows not yet staged, including late-arriving ones.

    Chunk size is a fraction of the input, so the chunk count does not grow with it. ``batch_rows`` caps
    the size instead, which makes total work quadratic for a sink that rewrites its table on every chunk.
    """
    spark = df.sparkSession
    staging = Destination.create(spark, staging_dir, df.schema)
    default_size = math.ceil(df.count() / MIN_PERIODS)
    size = max(1, default_size if batch_rows is None else min(batch_rows, default_size))
    with scratch_tables(spark) as persist:
        pending = df.join(staging.read(), list(unique_key), "left_anti")
        indexed = persist(
            with_row_index(
                pending,
                [column(name) for name in (time_col, *unique_key)],
                "_place",
                persist,
            )
        )
        pending_count = indexed.count()
        # Yield once even with no pending rows: a previous run may not have processed its last chunk.
        for start in range(0, pending_count or 1, size):
            with staging.transaction() as transaction:
                if pending_count:
                    transaction.append(
                        indexed.filter(
                            col("_place").between(start, start + size - 1)
                        ).drop("_place")
                    )
            yield spark.readStream.schema(df.schema).parquet(
                _committed_files_glob(transaction)
            )


def _committed_files_glob(snapshot: Snapshot) -> str:
    """Return a glob matching a snapshot's data files, excluding those left by uncommitted writes."""
    names = ",".join(basename(location) for location in snapshot.locations()) or "none"
    return f"{_validate_stream_path(snapshot.path)}/{ROWS}/{{{names}}}"


def _validate_stream_path(path: str) -> str:
    """Return the escaped path, rejecting glob metacharacters because they make Spark stream duplicate rows."""
    if any(character in path for character in "*?[]{}\\"):
        raise LandingError(
            f"cannot stream from {path}, whose name has a wildcard, bracket or backslash"
        )
    return literal_glob(path)
