"""Jobs that load delivered batches into their streams' destinations."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit
from pyspark.sql.types import StructType

from quayside.functions.utc import timestamp_literal
from quayside.modes import APPEND, INSERT_ONLY, KEYLESS_INSERT, TRUNCATE_INSERT, UPSERT
from quayside.operators.chains import assign_load_actions
from quayside.operators.deliveries import (
    BATCH_KEY,
    DELIVERY_KEY,
    FAILED,
    first_sendings,
    join_records,
    with_write_mode,
)
from quayside.sinks.backlog import (
    MERGE_COUNTS,
    MERGE_COUNTS_SCHEMA,
    land_deliveries,
    read_ledger,
)
from quayside.sinks.batches import write_rows
from quayside.sinks.destination import REPORT, Destination
from quayside.sinks.sync import publish_destination_view, sync
from quayside.sinks.upkeep import compact
from quayside.sources.scratch import output_folder
from quayside.sources.tables import (
    TABLE_KEY,
    RECORD_KEY,
    declared_schema,
    read_table,
    table_path,
)

SUBMITTED = "submitted"


def create_destination(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    key: Sequence[str] = RECORD_KEY,
    more_columns: str | None = None,
) -> Destination:
    """Create the destination table for all streams, seeded from ``target_rows``, which must exist."""
    return Destination.create(
        spark,
        out_dir,
        _build_destination_schema(more_columns),
        key,
        table_path(data_dir, "target_rows"),
    )


def open_destination(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    key: Sequence[str] = RECORD_KEY,
    more_columns: str | None = None,
) -> Destination:
    """Open the table ``create_destination`` created at ``out_dir``, or a new scratch table if it is None."""
    return Destination.for_job(
        spark,
        out_dir,
        _build_destination_schema(more_columns),
        key,
        table_path(data_dir, "target_rows"),
    )


def sync_all_streams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each configured stream's batches into its destination using the stream's write mode.

    Streams with an unknown mode or a missing table are refused before any write. The ``report`` table
    records each stream's outcome. A run interrupted at any point is safe to restart.
    """
    return _sync(spark, data_dir, out_dir).read()


def sync_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the sync and return each stream's outcome: synced, stopped, refused or unlisted."""
    return _sync(spark, data_dir, out_dir).read(REPORT)


def publish_destinations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view: str = "",
    first_sync_before: str = "2026-03-15T00:00:00Z",
) -> DataFrame:
    """Publish the destinations as a Spark catalog view, sync twice, and summarize the view at each step.

    The view adds the stream's table identifier to each row and excludes refused and unlisted streams.
    Its name defaults to one derived from the destination path. ``sync_no`` is 0 before any sync, 1
    after syncing the deliveries sent before ``first_sync_before``, and 2 after syncing all deliveries.
    """
    settings, catalog = (
        read_table(spark, data_dir, table)
        for table in ("sync_streams", "catalog_tables")
    )
    destination = open_destination(spark, data_dir, out_dir)
    view = (
        view
        or f"destinations_{hashlib.sha256(destination.path.encode()).hexdigest()[:16]}"
    )
    table_ids = publish_destination_view(destination, settings, catalog, view)

    def summarize_view(sync_no: int) -> DataFrame:
        metrics = (
            spark.table(view)
            .groupBy(*TABLE_KEY)
            .agg(
                count("*").alias("row_count"),
                count_distinct("record_id").alias("key_count"),
                F.sum(col("amount").cast("decimal(28,2)")).alias("total_amount"),
                F.max("updated_at").alias("newest_updated_at"),
            )
        )
        return table_ids.withColumn("sync_no", lit(sync_no)).join(
            metrics, TABLE_KEY, "left"
        )

    deliveries, records = _read_delivery_log(spark, data_dir)
    report = summarize_view(0)
    for sync_no, to_sync in enumerate(
        [
            deliveries.filter(col("sent_at") < timestamp_literal(first_sync_before)),
            deliveries,
        ],
        1,
    ):
        sync(destination, settings, catalog, to_sync, records)
        report = report.unionByName(summarize_view(sync_no))
    return report.fillna(0, ["row_count", "key_count"])


def append_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each batch exactly once, regardless of how many times it was delivered.

    Deliveries are deduplicated by stream, run, batch number and checksum, keeping the first. Rows are
    never merged or deleted, so duplicate rows and null keys are preserved. Records with no entry in
    the delivery log are not loaded.
    """
    return _load_all_deliveries(spark, data_dir, out_dir, APPEND).read()


def refresh_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run full refreshes: each batch 1 truncates its stream's destination, and later batches append.

    Batch 1 truncates even if it is a replay or has no rows. Any other batch is skipped only if it was
    loaded since the last truncation, so a batch removed by a truncation is reloaded when resent.
    Streams without deliveries keep their rows.
    """
    return _load_all_deliveries(spark, data_dir, out_dir, TRUNCATE_INSERT).read()


def upsert_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert batches in order on the declared key, stopping a stream at an ambiguous match.

    Replays are skipped. A source row overwrites every target row with the same key, regardless of
    which is newer, and is inserted if it has no match or a null key. If two rows in a delivery match
    the same target row, neither that delivery nor any later one in its stream is applied.

    The ``report`` table lists each stopped stream and the delivery that failed.
    """
    destination = open_destination(spark, data_dir, out_dir)
    with destination.transaction() as transaction:
        land_deliveries(transaction, *_read_delivery_log(spark, data_dir), UPSERT)
        failed_deliveries = read_ledger(transaction).filter(col("outcome") == FAILED)
        transaction.replace(
            failed_deliveries.select(*DELIVERY_KEY, "run_id", "batch_seq", "sent_at"),
            REPORT,
        )
    return destination.read()


def upsert_skip_failed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert in order, quarantining ambiguous batches instead of stopping, and return delivery outcomes.

    Each delivery is reported as 'applied', 'replay' or 'failed', with its inserted and updated row
    counts. A failed delivery writes nothing, so its new keys remain unmatched for later deliveries.
    """
    snapshot = _load_all_deliveries(
        spark, data_dir, out_dir, UPSERT, skip_failed=True
    ).snapshot()
    counts = snapshot.read(MERGE_COUNTS, MERGE_COUNTS_SCHEMA)
    outcomes = (
        read_ledger(snapshot)
        .select(*DELIVERY_KEY, "outcome")
        .join(counts, "delivery_id", "left")
    )
    return outcomes.fillna(0, ["inserted_rows", "updated_rows"])


def merge_insert_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert rows whose key is not in the destination, without updating existing rows.

    Keys are matched against the destination as it was before the delivery, so all of a delivery's rows
    with a new or null key are inserted. Replays are skipped, and no delivery can fail.
    """
    return _load_all_deliveries(spark, data_dir, out_dir, INSERT_ONLY).read()


def keyless_insert_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert batches into keyless tables, skipping rows that already exist.

    Rows are compared on all columns using exact, null-safe equality. Duplicate new rows within a
    delivery are all inserted because they all exist in the source; resending them is a no-op.
    """
    return _load_all_deliveries(spark, data_dir, out_dir, KEYLESS_INSERT).read()


def resume_append_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the append batches that the job history shows as uncommitted and retryable.

    Each row includes the job ID its batch was submitted with. Submitted batches are recorded in the
    same transaction as the rows, so restarts are idempotent even when the job history is stale.
    """
    streams = read_table(spark, data_dir, "sync_streams").filter(
        col("write_mode") == APPEND
    )
    batches = first_sendings(
        with_write_mode(read_table(spark, data_dir, "batch_deliveries"), streams)
    )
    pending = assign_load_actions(
        batches, read_table(spark, data_dir, "load_jobs")
    ).filter(col("action") == "submit")

    lineage_schema = StructType.fromDDL("delivery_id bigint, row_no int, job_id string")
    schema = StructType([*lineage_schema, *declared_schema("target_rows")])
    destination = Destination.create(
        spark, output_folder(spark, out_dir), schema, ["delivery_id", "row_no"]
    )
    with destination.transaction() as transaction:
        pending = pending.select(*BATCH_KEY, "delivery_id", "job_id")
        new_batches = transaction.append(
            pending.join(
                transaction.read(SUBMITTED, pending.schema), BATCH_KEY, "left_anti"
            ),
            SUBMITTED,
        )
        write_rows(
            transaction,
            join_records(new_batches, read_table(spark, data_dir, "batch_records")),
            APPEND,
        )
    return destination.read()


def compact_appended_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settled_before: str = "2026-03-15T00:00:00Z",
) -> DataFrame:
    """Append deliveries sent before ``settled_before``, compact the files, then append the rest.

    Returns per-stream totals from the written table. Compaction preserves the ledger, so the earlier
    deliveries are not reloaded when the full delivery log is processed.
    """
    destination = open_destination(spark, data_dir, out_dir)
    deliveries, records = _read_delivery_log(spark, data_dir)
    with destination.transaction() as transaction:
        land_deliveries(
            transaction,
            deliveries.filter(col("sent_at") < timestamp_literal(settled_before)),
            records,
            APPEND,
        )
    compact(destination)
    with destination.transaction() as transaction:
        land_deliveries(transaction, deliveries, records, APPEND)

    baseline = (
        read_table(spark, data_dir, "target_rows")
        .groupBy("stream_id")
        .agg(count("*").alias("rows_before"))
    )
    totals = (
        destination.read()
        .groupBy("stream_id")
        .agg(
            count("*").alias("row_count"),
            F.sum(col("amount").cast("decimal(28,2)")).alias("total_amount"),
        )
    )
    appended_rows = col("row_count") - coalesce("rows_before", lit(0))
    joined = totals.join(baseline, "stream_id", "left")
    return joined.select(
        "stream_id", "row_count", appended_rows.alias("appended_rows"), "total_amount"
    )


def _build_destination_schema(more_columns: str | None) -> StructType:
    extra_fields = StructType.fromDDL(more_columns) if more_columns else ()
    return StructType([*declared_schema("target_rows"), *extra_fields])


def _sync(spark: SparkSession, data_dir: str, out_dir: str | None) -> Destination:
    settings, catalog = (
        read_table(spark, data_dir, table)
        for table in ("sync_streams", "catalog_tables")
    )
    destination = open_destination(spark, data_dir, out_dir)
    sync(destination, settings, catalog, *_read_delivery_log(spark, data_dir))
    return destination


def _load_all_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    mode: str,
    skip_failed: bool = False,
) -> Destination:
    """Load all deliveries with the given write mode, ignoring per-stream settings."""
    destination = open_destination(spark, data_dir, out_dir)
    with destination.transaction() as transaction:
        land_deliveries(
            transaction, *_read_delivery_log(spark, data_dir), mode, skip_failed
        )
    return destination


def _read_delivery_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "batch_deliveries"), read_table(
        spark, data_dir, "batch_records"
    )


JOBS = [
    sync_all_streams,
    sync_report,
    publish_destinations,
    append_load,
    refresh_load,
    upsert_load,
    upsert_skip_failed_batches,
    merge_insert_only,
    keyless_insert_load,
    resume_append_after_stop,
    compact_appended_loads,
]
