"""Incrementally sync a replica with the changes since each stream's saved cursor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, lit, pmod, when

from quayside.operators.skew import FILTER_WORDS, key_hash, lookup_join
from quayside.sinks.batches import replace_by_key
from quayside.sinks.destination import Destination

CURSORS = "cursors"
LAST_RUN = "last_run"


def sync_changes(
    replica: Destination,
    source_df: DataFrame,
    run_number: int,
    stream_col: str = "stream_id",
    cursor_col: str = "updated_at",
) -> bool:
    """Upsert changed rows from a source with unique keys. Return False if the run is not newer than the last.

    A stream's cursor is the latest change time read from it. Without a cursor, all its rows are read;
    otherwise only those at or after it, so changes with an older or null timestamp are missed. Nothing is
    deleted. Rows, cursors and the run number are committed atomically. If the replica has a ``last_run``
    column, it is set to the run number for each row read. The source is read twice and must not change between reads.
    """
    with replica.transaction() as transaction:
        if run_number <= transaction.marks.get(LAST_RUN, run_number - 1):
            return False
        cursor = col("_cursor")
        cursor_projection = [stream_col, col(cursor_col).alias("_cursor")]
        cursors = transaction.read(CURSORS, source_df.select(cursor_projection).schema)
        candidate_df = (
            _prefilter_by_cursor(source_df, cursors, stream_col, cursor_col)
            if transaction.has(CURSORS)
            else source_df
        )
        changed_df = lookup_join(candidate_df, cursors, [stream_col]).filter(
            cursor.isNull() | (col(cursor_col) >= cursor)
        )
        upserted_df = replace_by_key(
            transaction, changed_df.withColumn(LAST_RUN, lit(run_number))
        )
        updated_cursors = (
            cursors.unionByName(upserted_df.select(cursor_projection))
            .groupBy(stream_col)
            .agg(F.max(cursor).alias("_cursor"))
        )
        transaction.replace(updated_cursors, CURSORS)
        transaction.marks[LAST_RUN] = run_number
    return True


def _prefilter_by_cursor(
    source_df: DataFrame, cursors: DataFrame, stream_col: str, cursor_col: str
) -> DataFrame:
    """Return a superset of the rows to sync, to avoid shuffling old rows in the cursor join.

    Streams are hashed into at most ``FILTER_WORDS`` buckets, so the minimum cursor per bucket is safe to broadcast.
    """
    cursor = col("_cursor")
    min_cursor = col("_earliest")
    bucket = pmod(key_hash([stream_col]), lit(FILTER_WORDS))
    streams_by_bucket = lookup_join(
        source_df.select(stream_col).distinct(), cursors, [stream_col]
    ).groupBy(bucket.alias("_slot"))
    bucket_cursors = streams_by_bucket.agg(
        when(bool_and(cursor.isNotNull()), F.min(cursor)).alias("_earliest")
    )
    joined_df = source_df.join(
        broadcast(bucket_cursors), bucket == col("_slot"), "left"
    )
    return joined_df.filter(min_cursor.isNull() | (col(cursor_col) >= min_cursor)).drop(
        "_slot", "_earliest"
    )
