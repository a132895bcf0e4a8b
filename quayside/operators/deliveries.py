"""Deduplicate deliveries (individual attempts to send a stream's batch) and decide which to apply.

Senders retry unacknowledged batches, so a batch may be delivered many times. A delivery with the
same batch identity and checksum as an earlier one is a *replay*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, struct, when

from quayside.functions.load_ids import starts_full_refresh
from quayside.modes import KEYLESS_INSERT, TRUNCATE_INSERT
from quayside.operators.merge import TURN
from quayside.operators.skew import lookup_join, split_by_bloom_filter
from quayside.sources.scratch import Materialiser, materialise

# Join key between records and their delivery.
DELIVERY_KEY = ["delivery_id", "stream_id"]
# Deduplication key shared by all deliveries of the same batch.
BATCH_KEY = ["payload_sha256", "stream_id", "run_id", "batch_seq"]
# Sort key that orders deliveries by send time.
SENT_ORDER = ["sent_at", "delivery_id"]

# Delivery outcomes.
APPLIED = "applied"
REPLAY = "replay"
SUPERSEDED = "superseded"
FAILED = "failed"

# One row per delivery that a destination has processed.
LEDGER_SCHEMA = """
    delivery_id bigint, stream_id string, run_id string, batch_seq int, payload_sha256 string,
    sent_at timestamp_ltz, write_mode string, outcome string"""


def sent_order() -> Column:
    return struct(*SENT_ORDER)


def first_sendings(
    deliveries: DataFrame,
    batch_key: Sequence[str] = BATCH_KEY,
    order_by: Sequence[str] = SENT_ORDER,
) -> DataFrame:
    """Return the first delivery of each batch, dropping replays.

    Spark applies the window limit to each input partition before the shuffle, so even a heavily
    retried batch shuffles at most one row per partition.
    """
    ranked = deliveries.withColumn(
        "_sending", row_number().over(Window.partitionBy(*batch_key).orderBy(*order_by))
    )
    return ranked.filter("_sending = 1").drop("_sending")


def with_is_first(
    deliveries: DataFrame,
    batch_key: Sequence[str] = BATCH_KEY,
    order_by: Sequence[str] = SENT_ORDER,
) -> DataFrame:
    """Add ``is_first``, which is true for a batch's first delivery and null for its replays."""
    first_deliveries = first_sendings(deliveries, batch_key, order_by).select(
        "delivery_id", lit(True).alias("is_first")
    )
    return deliveries.join(first_deliveries, "delivery_id", "left")


def join_records(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Inner join records to the given deliveries, adding the delivery columns to each record."""
    return lookup_join(records, deliveries, DELIVERY_KEY, "inner")


def join_records_prefiltered(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Run ``join_records`` on a subset of the log, Bloom-filtering records before the shuffle. Reads ``deliveries`` twice."""
    return join_records(
        deliveries, split_by_bloom_filter(records, deliveries, DELIVERY_KEY)[0]
    )


def join_records_with_merge_order(
    deliveries: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the given deliveries' records, with send order as their merge order (``TURN``)."""
    return join_records(
        deliveries.select(*DELIVERY_KEY, sent_order().alias(TURN)), records
    )


def received_rows(records: DataFrame) -> DataFrame:
    return records.groupBy(*DELIVERY_KEY).agg(count("*").alias("received_rows"))


def with_write_mode(deliveries: DataFrame, streams: DataFrame) -> DataFrame:
    """Add each stream's ``write_mode`` to its deliveries, dropping deliveries of other streams."""
    return lookup_join(
        deliveries, streams.select("stream_id", "write_mode"), ["stream_id"], "inner"
    )


def with_truncations(deliveries: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``emptying``, the stream's last truncating delivery, and ``wiped``, true for deliveries before it.

    ``emptying`` is a struct of that delivery's ``SENT_ORDER`` columns and ``extra_columns``.
    """
    sort_key = struct(*SENT_ORDER, *extra_columns)
    last_truncations = (
        deliveries.filter(starts_full_refresh())
        .groupBy("stream_id")
        .agg(F.max(sort_key).alias("emptying"))
    )
    is_superseded = coalesce(sort_key < col("emptying"), lit(False))
    return lookup_join(deliveries, last_truncations, ["stream_id"]).withColumn(
        "wiped", is_superseded
    )


def with_history(
    deliveries: DataFrame,
    ledger: DataFrame,
    resume_stopped: bool = False,
    keep: Materialiser = materialise,
) -> DataFrame:
    """Return the pending deliveries, flagged ``is_new``, together with their relevant ledger entries.

    A delivery is pending if it is not in the ledger, unless a failed merge has stopped its stream. A
    full refresh needs its stream's whole history; other deliveries need only earlier deliveries of the
    same batch. A few new deliveries can therefore be resolved without the full ledger, even if the input
    also includes all the processed ones. ``keep`` materialises both parts.
    """
    recent_entries = ledger.filter(
        col("delivery_id") >= deliveries.agg(F.min("delivery_id")).scalar()
    )
    pending = deliveries.join(recent_entries, "delivery_id", "left_anti")
    if not resume_stopped:
        stopped_streams = (
            ledger.filter(col("outcome") == FAILED).select("stream_id").distinct()
        )
        pending = lookup_join(pending, stopped_streams, ["stream_id"], "left_anti")

    processed = ledger.drop("outcome")
    is_refresh = col("write_mode") == TRUNCATE_INSERT
    pending = keep(pending.select(*processed.columns, lit(True).alias("is_new")))
    stream_history = lookup_join(
        processed,
        pending.filter(is_refresh).select("stream_id").distinct(),
        ["stream_id"],
        "left_semi",
    )
    batch_history = lookup_join(
        processed,
        pending.filter(~is_refresh).select(BATCH_KEY).distinct(),
        BATCH_KEY,
        "left_semi",
    )
    history = stream_history.unionByName(batch_history).withColumn("is_new", lit(False))
    return pending.unionByName(keep(history))


def assign_outcomes(history: DataFrame, refreshes: bool = True) -> DataFrame:
    """Decide which new deliveries to apply, without reading their records.

    Assigns an ``outcome`` to the new deliveries from ``with_history``. Those before the stream's last
    truncation are superseded, since their rows would be deleted anyway. Of the rest, each batch's first
    delivery is applied, with ledger entries ranked first. Keyless inserts also apply replays, because they
    deduplicate by row content. If a truncation arrives late, it deletes the rows of already loaded
    deliveries that were sent after it, so those are returned for reloading with ``is_new`` false.

    Set ``refreshes`` to false to skip a join when no delivery belongs to a full refresh.
    """
    columns = history.columns
    if refreshes:
        history = with_truncations(history, "is_new").withColumn(
            "emptied_now", col("emptying.is_new")
        )
    else:
        history = history.withColumns({"wiped": lit(False), "emptied_now": lit(False)})
    outcome = (
        when(col("wiped"), SUPERSEDED)
        .when(col("is_first") | (col("write_mode") == KEYLESS_INSERT), APPLIED)
        .otherwise(REPLAY)
    )
    return (
        with_is_first(history, [*BATCH_KEY, "wiped"], ["is_new", *SENT_ORDER])
        .withColumn("outcome", outcome)
        .filter(col("is_new") | (col("emptied_now") & (col("outcome") == APPLIED)))
        .select(*columns, "outcome")
    )
