"""Write a stream to a destination with exactly-once semantics.

Spark checkpoints progress after the sink has written, so a failure between the two steps replays the
micro-batch. To make writes idempotent, the batch ID is committed atomically with the data, and
batches that were already committed are skipped.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quayside.modes import APPEND, TRUNCATE_INSERT, validate_write_mode
from quayside.sinks.batches import write_rows
from quayside.sinks.destination import Destination, Transaction
from quayside.sinks.upkeep import BATCHES_PER_COMPACTION, compact_all
from quayside.sources.files import Folder

BatchWriter = Callable[[Transaction, DataFrame, int], None]


def write_stream(
    stream: DataFrame,
    destination: Destination,
    mode: str,
    checkpoint_dir: str,
    update_columns: Sequence[str] | None = None,
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch using ``mode``; the caller sets the trigger and starts it.

    A new checkpoint rereads the source from the beginning, so in ``truncate_insert`` mode its first
    batch truncates the destination again.
    """
    validate_write_mode(mode)

    def write_batch(
        transaction: Transaction, batch_df: DataFrame, batch_id: int
    ) -> None:
        already_truncated = mode == TRUNCATE_INSERT and batch_id > 0
        write_rows(
            transaction, batch_df, APPEND if already_truncated else mode, update_columns
        )

    return transactional_writer(stream, destination, checkpoint_dir, write_batch)


def transactional_writer(
    stream: DataFrame,
    destination: Destination,
    checkpoint_dir: str,
    write_batch: BatchWriter,
    after_commit: Callable[[int], None] | None = None,
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` once per micro-batch, each in its own transaction.

    ``after_commit`` is called with the batch ID after the rows become visible and before Spark
    checkpoints its progress. A missing destination fails immediately rather than on the first batch.
    """
    destination.snapshot()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder(destination.spark, checkpoint_dir).read_text("metadata")
        )["id"]
        last_batch_key = f"last batch of {query_id}"
        with destination.transaction() as transaction:
            if batch_id <= transaction.marks.get(last_batch_key, -1):
                # Upstream stateful operators commit their state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(transaction, batch_df, batch_id)
            transaction.marks[last_batch_key] = batch_id
        if after_commit:
            after_commit(batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_all(destination)

    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
