"""Continuous jobs. Each drains its input in micro-batches and returns the table that it keeps.

Files are read where they lie: in the folder ``source``, or else in the table's own. A micro-batch takes
at most ``batch_bytes`` of them, or a share of a log, which ``batch_deliveries`` may bound. A job's checkpoint
lies in its destination's folder, so running it again with the same ``out_dir`` goes on from there.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.failures import is_permanent_write_error
from quayside.functions.utc import truncate_to_utc_hour
from quayside.modes import APPEND, KEYLESS_INSERT, TRUNCATE_INSERT
from quayside.operators.catalog import check_streams
from quayside.operators.chains import build_chain_report
from quayside.operators.conform import conform
from quayside.operators.deliveries import (
    BATCH_KEY,
    SENT_ORDER,
    first_sendings,
    join_records,
    join_records_prefiltered,
    with_write_mode,
)
from quayside.operators.merge import distinct_new_rows
from quayside.plans.casting import quarantine_bad_messages
from quayside.plans.loads import open_destination
from quayside.sinks.backlog import land_deliveries
from quayside.sinks.batches import (
    compare_with_target,
    replace_by_key,
    upsert_by_version,
    write_rows,
)
from quayside.sinks.destination import Destination, Transaction
from quayside.sources.scratch import output_folder
from quayside.sources.tables import RECORD_KEY, declared_schema, read_table, table_path
from quayside.streaming.feeds import BATCH_BYTES, file_stream, ordered_stream
from quayside.streaming.sinks import (
    BatchWriter,
    run_available_now,
    transactional_writer,
)

logger = logging.getLogger(__name__)

NEWEST_MESSAGE = """
    stream_id string, record_id bigint not null, message_id bigint, amount decimal(18,2), paid boolean,
    due_on date, updated_at timestamp_ltz, extra string"""
# The columns that the destination of ``stream_upsert`` has beside those of ``target_rows``.
SENT_POSITION = "sent_at timestamp_ltz, delivery_id bigint, row_no int"


class PlannedStop(Exception):
    """Ends a stream between a commit and the saving of its progress."""


def stream_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append records as they arrive, exactly once; those of replays and unlogged deliveries never land.

    The drained table has the rows of ``append_load``, however the stream is cut into micro-batches.
    """
    destination = open_destination(spark, data_dir, out_dir)
    deliveries = _materialise_deduplicated_deliveries(destination, data_dir)

    def write(transaction: Transaction, records: DataFrame, _: int) -> None:
        write_rows(transaction, join_records(deliveries, records), APPEND)

    return _run_stream_into(
        destination,
        _read_table_stream(spark, data_dir, "batch_records", source, batch_bytes),
        write,
    )


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep each key at the record that was sent last, in whatever order the records arrive.

    A stored row remembers when it was sent, so an older record that arrives late cannot replace it.
    """
    position = [*SENT_ORDER, "row_no"]
    destination = open_destination(spark, data_dir, out_dir, more_columns=SENT_POSITION)
    deliveries = _materialise_deduplicated_deliveries(destination, data_dir)

    def write(transaction: Transaction, records: DataFrame, _: int) -> None:
        upsert_by_version(
            transaction,
            join_records_prefiltered(deliveries, records),
            position,
            keep_newer=True,
            reorder=False,
        )

    records = _read_table_stream(spark, data_dir, "batch_records", source, batch_bytes)
    return _run_stream_into(destination, records, write).drop(*position)


def stream_keyless_insert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Insert each distinct record once. The table itself is the memory, so repeats never expire."""

    def write(transaction: Transaction, records: DataFrame, _: int) -> None:
        comparison = compare_with_target(
            transaction, conform(records, transaction.schema), KEYLESS_INSERT
        )
        transaction.append(distinct_new_rows(comparison))

    destination = open_destination(spark, data_dir, out_dir)
    return _run_stream_into(
        destination,
        _read_table_stream(spark, data_dir, "batch_records", source, batch_bytes),
        write,
    )


def stream_raw_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Cast text messages, quarantine the bad ones, and keep each key's newest version.

    The newest version has the greatest ``updated_at``, and then the greatest ``message_id``. A message
    that comes late or twice therefore changes nothing.
    """

    def write(transaction: Transaction, messages: DataFrame, _: int) -> None:
        typed = quarantine_bad_messages(transaction, messages)
        upsert_by_version(
            transaction, typed, ["updated_at", "message_id"], keep_newer=True
        )

    destination = Destination.create(
        spark, output_folder(spark, out_dir), NEWEST_MESSAGE, RECORD_KEY
    )
    return _run_stream_into(
        destination,
        _read_table_stream(spark, data_dir, "raw_records", source, batch_bytes),
        write,
    )


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_deliveries: int | None = None,
) -> DataFrame:
    """Run full refreshes from a stream of deliveries, emptying a destination whenever its read restarts.

    The ledger of landed batches is committed with the rows, so the drained table has the rows of
    ``refresh_load`` even after a restart.
    """
    destination = open_destination(spark, data_dir, out_dir)
    for deliveries in _stream_deliveries_by_period(
        destination, data_dir, batch_deliveries
    ):
        run_available_now(
            _build_delivery_writer(destination, data_dir, deliveries, TRUNCATE_INSERT)
        )
    return destination.read()


def stream_sync_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after_batch: int | None = 0,
    batch_deliveries: int | None = None,
) -> DataFrame:
    """Sync all streams continuously, each by its own write mode, and prove that a restart is safe.

    As a recovery drill, the job stops when ``stop_after_batch`` is committed but not acknowledged,
    and starts again from its saved progress. Pass ``None`` to run without the drill.
    """

    def stop_once(batch_id: int) -> None:
        if batch_id == stop_after_batch:
            raise PlannedStop(f"after batch {batch_id}")

    destination = open_destination(spark, data_dir, out_dir)
    with destination.transaction() as transaction:
        checked = check_streams(
            *[
                read_table(spark, data_dir, name)
                for name in ("sync_streams", "catalog_tables")
            ]
        )
        streams = transaction.replace(checked, "streams").filter(
            col("refusal").isNull()
        )
    for deliveries in _stream_deliveries_by_period(
        destination, data_dir, batch_deliveries
    ):
        writer = _build_delivery_writer(
            destination,
            data_dir,
            with_write_mode(deliveries, streams),
            after_commit=stop_once,
        )
        try:
            run_available_now(writer)
        except StreamingQueryException as stop:
            if PlannedStop.__name__ not in str(stop):
                raise
            logger.info(
                "Restarting the sync of %s after a planned stop", destination.path
            )
            run_available_now(writer)
    return destination.read()


def stream_chain_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep each batch's load state current as job history arrives; a late job may close a gap."""
    return _upsert_streaming_aggregate(
        build_chain_report(
            _read_table_stream(spark, data_dir, "load_jobs", source, batch_bytes)
        ),
        ["token"],
        out_dir,
    )


def stream_failure_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Keep counts of permanent and retryable failures per UTC hour and kind, for alerting.

    An error counts once however often it is reported, and in its own hour however late it comes. One
    without a kind is 'unknown'.
    """
    errors = _read_table_stream(spark, data_dir, "write_errors", source, batch_bytes)
    return _upsert_streaming_aggregate(
        _aggregate_hourly_failures(errors), ["hour_start", "error_kind"], out_dir
    )


def _aggregate_hourly_failures(errors: DataFrame) -> DataFrame:
    permanent = col("permanent")
    return (
        errors.select(
            "error_id",
            truncate_to_utc_hour(col("raised_at")).alias("hour_start"),
            coalesce("error_kind", lit("unknown")).alias("error_kind"),
            is_permanent_write_error().alias("permanent"),
        )
        .dropDuplicates(["error_id"])
        .groupBy("hour_start", "error_kind")
        .agg(
            count_if(permanent).alias("permanent_errors"),
            count_if(~permanent).alias("retryable_errors"),
        )
    )


def _upsert_streaming_aggregate(
    summary: DataFrame, key: Sequence[str], out_dir: str | None
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate after each micro-batch.

    There is no watermark, because rows may repeat or come late by any amount.
    """

    def write(transaction: Transaction, changed: DataFrame, _: int) -> None:
        replace_by_key(transaction, changed)

    folder = output_folder(summary.sparkSession, out_dir)
    destination = Destination.create(summary.sparkSession, folder, summary.schema, key)
    run_available_now(
        transactional_writer(
            summary, destination, _checkpoint_path(folder), write
        ).outputMode("update")
    )
    return destination.read()


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, source: str, batch_bytes: int
) -> DataFrame:
    return file_stream(
        spark,
        source or table_path(data_dir, table),
        declared_schema(table),
        batch_bytes,
    )


def _run_stream_into(
    destination: Destination, stream: DataFrame, write: BatchWriter
) -> DataFrame:
    run_available_now(
        transactional_writer(
            stream, destination, _checkpoint_path(destination.path), write
        )
    )
    return destination.read()


def _materialise_deduplicated_deliveries(
    destination: Destination, data_dir: str
) -> DataFrame:
    """The deliveries that are no replay, worked out once for all micro-batches."""
    deliveries = read_table(destination.spark, data_dir, "batch_deliveries").select(
        *BATCH_KEY, *SENT_ORDER
    )
    with destination.transaction() as transaction:
        return transaction.replace(
            first_sendings(deliveries).select("stream_id", *SENT_ORDER),
            "first_sendings",
        )


def _stream_deliveries_by_period(
    destination: Destination, data_dir: str, size: int
) -> Iterator[DataFrame]:
    deliveries = read_table(destination.spark, data_dir, "batch_deliveries")
    return ordered_stream(
        deliveries, "sent_at", ["delivery_id"], f"{destination.path}/inbox", size
    )


def _build_delivery_writer(
    destination: Destination,
    data_dir: str,
    deliveries: DataFrame,
    mode: str | None = None,
    after_commit: Callable[[int], None] | None = None,
) -> DataStreamWriter:
    records = read_table(destination.spark, data_dir, "batch_records")

    def write(transaction: Transaction, offered: DataFrame, _: int) -> None:
        # Each start of a stream has a session of its own. Staged rows belong to the destination's
        # session instead, which keeps its generated code from one start to the next.
        land_deliveries(
            transaction, transaction.stage(offered), records, mode, reorder=False
        )

    return transactional_writer(
        deliveries, destination, _checkpoint_path(destination.path), write, after_commit
    )


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


JOBS = [
    stream_append,
    stream_upsert,
    stream_keyless_insert,
    stream_raw_upsert,
    stream_refresh,
    stream_sync_restart,
    stream_chain_state,
    stream_failure_counts,
]
