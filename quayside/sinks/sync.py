"""Sync all configured streams: validate their settings, load pending deliveries, and report the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from quayside.operators.catalog import check_streams
from quayside.operators.deliveries import (
    APPLIED,
    DELIVERY_KEY,
    FAILED,
    REPLAY,
    SUPERSEDED,
    with_write_mode,
)
from quayside.sinks.backlog import land_deliveries, read_ledger
from quayside.sinks.destination import REPORT, ROWS, Destination
from quayside.sources.tables import TABLE_KEY

ADDRESSES = "addresses"


def sync(
    destination: Destination,
    settings: DataFrame,
    catalog: DataFrame,
    deliveries: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Load each stream's deliveries using the write mode in ``settings``, and return the sync report.

    Streams with an unknown mode, or whose target is not a base table in ``catalog``, are rejected before
    any write. Rejected and unconfigured streams keep their existing rows. The data, ledger and report
    are committed atomically, so an interrupted run is safe to retry.
    """
    with destination.transaction() as transaction:
        streams = transaction.stage(check_streams(settings, catalog))
        land_deliveries(
            transaction,
            with_write_mode(deliveries, streams.filter(col("refusal").isNull())),
            records,
        )
        return transaction.replace(
            _summarise_stream_outcomes(streams, deliveries, read_ledger(transaction)),
            REPORT,
        )


def publish_destination_view(
    destination: Destination, settings: DataFrame, catalog: DataFrame, view: str
) -> DataFrame:
    """Publish a view of valid streams' rows with their target table identifiers; return the distinct identifiers."""
    valid_streams = check_streams(settings, catalog).filter(col("refusal").isNull())
    with destination.transaction() as transaction:
        streams = transaction.replace(
            valid_streams.select("stream_id", *TABLE_KEY), ADDRESSES
        )
        transaction.publish(
            view,
            f"SELECT * FROM {ADDRESSES} JOIN {ROWS} USING (stream_id)",
            [ADDRESSES, ROWS],
        )
    return streams.select(*TABLE_KEY).distinct()


def _summarise_stream_outcomes(
    streams: DataFrame, deliveries: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the status and delivery counts by outcome for each stream that is configured or has deliveries."""
    outcome = col("outcome")
    counts = (
        deliveries.select(*DELIVERY_KEY)
        .join(ledger.select("delivery_id", "outcome"), "delivery_id", "left")
        .groupBy("stream_id")
        .agg(
            *[
                count_if(outcome == name).alias(f"{name}_deliveries")
                for name in (APPLIED, REPLAY, SUPERSEDED)
            ],
            count_if(outcome.isNull()).alias("pending_deliveries"),
            F.min(when(outcome == FAILED, col("delivery_id"))).alias(
                "failed_delivery_id"
            ),
        )
    )
    status = (
        when(col("refusal").isNotNull(), "refused")
        .when(col("write_mode").isNull(), "unlisted")
        .when(col("failed_delivery_id").isNotNull(), "stopped")
        .otherwise("synced")
    )
    count_cols = [name for name in counts.columns if name.endswith("_deliveries")]
    report = streams.join(counts, "stream_id", "full").fillna(0, count_cols)
    return report.select(
        "stream_id",
        "write_mode",
        status.alias("status"),
        "refusal",
        *count_cols,
        "failed_delivery_id",
    )
