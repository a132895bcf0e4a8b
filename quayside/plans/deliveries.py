"""Reports on the batch delivery log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from quayside.functions.digests import (
    multiset_digest,
    empty_multiset_digest,
    row_digest,
)
from quayside.functions.failures import is_permanent_write_error
from quayside.functions.load_ids import (
    build_idempotency_token,
    starts_full_refresh,
    is_salted,
)
from quayside.functions.utc import MICROS_PER_HOUR, micros_between
from quayside.modes import TRUNCATE_INSERT
from quayside.operators.deliveries import (
    BATCH_KEY,
    DELIVERY_KEY,
    SENT_ORDER,
    received_rows,
    sent_order,
    with_truncations,
    with_write_mode,
)
from quayside.operators.skew import (
    MAX,
    SUM,
    KeyProfile,
    lookup_join,
    profile_keys,
    running,
    repartition_if_small,
    with_group_aggregates,
)
from quayside.sources.tables import RECORD_COLUMNS, read_table

_RUN_KEY = ["stream_id", "run_id"]


def read_configured_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries of configured streams and add each stream's ``write_mode``."""
    return with_write_mode(
        read_table(spark, data_dir, "batch_deliveries"),
        read_table(spark, data_dir, "sync_streams"),
    )


def batch_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent digest per delivery; ``same_as`` is the lowest delivery ID with the same rows."""
    content_key = ["record_count", "digest"]
    digests_df = _compute_delivery_digests(spark, data_dir).select(
        "delivery_id", *content_key
    )
    first_deliveries_df = digests_df.groupBy(*content_key).agg(
        F.min("delivery_id").alias("same_as")
    )
    return lookup_join(digests_df, first_deliveries_df, content_key).select(
        "delivery_id", *content_key, "same_as"
    )


def replay_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replays whose rows differ from the first delivery of the same batch.

    Loads trust the checksum and skip replays without reading them, so rows found only in a replay are lost.
    """
    digests_df = _compute_delivery_digests(spark, data_dir)
    delivery_struct = struct(*SENT_ORDER, "record_count", "digest")
    first_deliveries_df = digests_df.groupBy(*BATCH_KEY).agg(
        F.min(delivery_struct).alias("first")
    )
    mismatches_df = lookup_join(
        digests_df, first_deliveries_df, BATCH_KEY, "inner"
    ).filter(col("digest") != col("first.digest"))
    return mismatches_df.select(
        *DELIVERY_KEY,
        col("first.delivery_id").alias("first_delivery_id"),
        "record_count",
        col("first.record_count").alias("first_record_count"),
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest delivery time and latest record update time for each configured stream.

    ``silent_hours`` is the number of whole hours between the stream's last delivery and the last delivery
    across all streams. The metrics are null for streams with no deliveries.
    """
    latest_updates_df = (
        read_table(spark, data_dir, "batch_records")
        .groupBy(*DELIVERY_KEY)
        .agg(F.max("updated_at").alias("newest"))
    )
    deliveries_df = read_table(spark, data_dir, "batch_deliveries")
    activity_df = (
        deliveries_df.join(latest_updates_df, DELIVERY_KEY, "left")
        .groupBy("stream_id")
        .agg(
            F.max("sent_at").alias("last_sent_at"),
            F.max("newest").alias("newest_updated_at"),
        )
    )
    max_sent_at = deliveries_df.agg(F.max("sent_at")).scalar()
    lag_hours = floor(
        micros_between(col("last_sent_at"), max_sent_at) / MICROS_PER_HOUR
    )
    streams_df = read_table(spark, data_dir, "sync_streams").select(
        "stream_id", "write_mode"
    )
    return streams_df.join(activity_df, "stream_id", "left").withColumn(
        "silent_hours", lag_hours
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received row counts with the sender's declared counts and detect unlogged deliveries.

    ``verdict`` is 'complete', 'short' or 'surplus'; 'uncounted' if the sender declared no count; or
    'unlogged' for rows with no entry in the delivery log.
    """
    logged_df = read_table(spark, data_dir, "batch_deliveries").select(
        *DELIVERY_KEY,
        col("row_count").alias("declared_rows"),
        lit(True).alias("logged"),
    )
    declared_count = col("declared_rows")
    received_count = col("received_rows")
    status = (
        when(col("logged").isNull(), "unlogged")
        .when(declared_count.isNull(), "uncounted")
        .when(received_count < declared_count, "short")
        .when(received_count > declared_count, "surplus")
        .otherwise("complete")
    )
    return (
        logged_df.join(
            received_rows(read_table(spark, data_dir, "batch_records")),
            DELIVERY_KEY,
            "full",
        )
        .fillna(0, ["received_rows"])
        .select(*DELIVERY_KEY, declared_count, received_count, status.alias("verdict"))
    )


def load_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each delivery's idempotency token from its identity, refresh epoch and checksum.

    A retry derives the same token, so it can look up the jobs from earlier attempts. Full-refresh batches
    after the first are ``salted`` with the epoch so they never match a load that has since been truncated.
    Their token is null if the epoch is unknown.
    """
    deliveries_df = read_configured_deliveries(spark, data_dir)
    return deliveries_df.select(
        "delivery_id",
        is_salted().alias("salted"),
        build_idempotency_token().alias("token"),
    )


def truncate_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each full-refresh delivery's load action and whether a later truncation supersedes it.

    ``epoch_no`` is the running count of truncations per stream. ``action`` is 'truncate_and_load' or
    'truncate_only' for batch 1. For any other batch it is 'append' on the first delivery in an epoch and
    'skip' on replays.
    """
    deliveries_df, profile = _read_refresh_deliveries(spark, data_dir)
    with_epoch_df = _with_epoch_no(with_truncations(deliveries_df), profile)
    with_first_delivery_df = with_group_aggregates(
        with_epoch_df, [*BATCH_KEY, "epoch_no"], {"first": F.min(sent_order())}, profile
    )
    truncate_action = when(col("received_rows").isNull(), "truncate_only").otherwise(
        "truncate_and_load"
    )
    action = (
        when(starts_full_refresh(), truncate_action)
        .when(sent_order() == col("first"), "append")
        .otherwise("skip")
    )
    return with_first_delivery_df.join(
        received_rows(read_table(spark, data_dir, "batch_records")),
        DELIVERY_KEY,
        "left",
    ).select(
        *DELIVERY_KEY,
        "epoch_no",
        action.alias("action"),
        col("wiped").alias("superseded"),
    )


def refresh_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full-refresh batches that may have been loaded twice because a restarted writer lost its epoch.

    Between two truncations, a batch gets one token per distinct epoch it is sent with, plus a new token
    for each delivery without an epoch. ``loads`` counts these tokens.
    """
    load_count = when(col("epoch").isNull(), col("sendings")).otherwise(1)
    deliveries_df, profile = _read_refresh_deliveries(spark, data_dir)
    return (
        _with_epoch_no(deliveries_df, profile)
        .filter(is_salted())
        .groupBy(*BATCH_KEY, "epoch_no", "epoch")
        .agg(count("*").alias("sendings"), F.min(sent_order()).alias("first"))
        .groupBy(*BATCH_KEY, "epoch_no")
        .agg(
            F.sum(load_count).alias("loads"),
            F.min("first")["delivery_id"].alias("first_delivery_id"),
        )
        .filter(col("loads") > 1)
        .select(
            "first_delivery_id", "stream_id", "epoch_no", "run_id", "batch_seq", "loads"
        )
    )


def batch_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing batch sequence numbers in each run."""
    seq = col("batch_seq")
    batches_df = (
        read_table(spark, data_dir, "batch_deliveries")
        .filter(seq >= 1)
        .select(*_RUN_KEY, seq)
    )
    profile = profile_keys(_RUN_KEY, batches_df)
    with_previous_df = running(
        batches_df.distinct(),
        _RUN_KEY,
        ["batch_seq"],
        MAX,
        seq,
        "previous",
        profile,
        include_own=False,
    )
    previous_seq = coalesce("previous", lit(0))
    gaps_df = with_previous_df.filter(previous_seq < seq - 1)
    return gaps_df.select(
        *_RUN_KEY,
        (previous_seq + 1).alias("first_missing"),
        (seq - 1).alias("last_missing"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stream's runs: batches, replays, batches resent with a different payload, and errors."""
    error_counts_df = (
        read_table(spark, data_dir, "write_errors")
        .select(
            "error_id", "delivery_id", is_permanent_write_error().alias("permanent")
        )
        .distinct()
        .groupBy("delivery_id")
        .agg(
            count("*").alias("error_count"),
            count_if("permanent").alias("permanent_errors"),
        )
    )
    deliveries_df = (
        read_table(spark, data_dir, "batch_deliveries")
        .join(error_counts_df, "delivery_id", "left")
        .fillna(0, ["error_count", "permanent_errors"])
        .withColumns(
            {
                "deliveries": lit(1),
                "first_sent_at": col("sent_at"),
                "last_sent_at": col("sent_at"),
            }
        )
    )
    delivery_count = F.sum("deliveries").alias("deliveries")
    shared_aggs = [
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("error_count").alias("error_count"),
        F.sum("permanent_errors").alias("permanent_errors"),
    ]
    payloads_df = deliveries_df.groupBy(*BATCH_KEY).agg(delivery_count, *shared_aggs)
    batches_df = payloads_df.groupBy(*_RUN_KEY, "batch_seq").agg(
        count("*").alias("payloads"), delivery_count, *shared_aggs
    )
    return batches_df.groupBy(*_RUN_KEY).agg(
        delivery_count,
        count("*").alias("batches"),
        F.sum(col("deliveries") - col("payloads")).alias("replays"),
        count_if(col("payloads") > 1).alias("changed_batches"),
        *shared_aggs,
    )


def _compute_delivery_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery with its ``record_count`` and the ``digest`` of its rows."""
    records_df = repartition_if_small(read_table(spark, data_dir, "batch_records"))
    digests_df = (
        records_df.select(
            *DELIVERY_KEY,
            row_digest(records_df.select(RECORD_COLUMNS).schema).alias("digest"),
        )
        .groupBy(*DELIVERY_KEY)
        .agg(
            count("*").alias("record_count"),
            multiset_digest(col("digest")).alias("digest"),
        )
    )
    return (
        read_table(spark, data_dir, "batch_deliveries")
        .join(digests_df, DELIVERY_KEY, "left")
        .withColumn("digest", coalesce("digest", empty_multiset_digest()))
        .fillna(0, ["record_count"])
    )


def _read_refresh_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, KeyProfile]:
    """Return the deliveries of full-refresh streams and a profile of their hot ``stream_id`` keys."""
    deliveries_df = read_configured_deliveries(spark, data_dir).filter(
        col("write_mode") == TRUNCATE_INSERT
    )
    return deliveries_df, profile_keys(["stream_id"], deliveries_df)


def _with_epoch_no(deliveries_df: DataFrame, profile: KeyProfile) -> DataFrame:
    """Add ``epoch_no``, the running count of destination truncations per stream, including the current delivery."""
    truncation_flag = starts_full_refresh().cast("bigint")
    return running(
        deliveries_df,
        ["stream_id"],
        SENT_ORDER,
        SUM,
        truncation_flag,
        "epoch_no",
        profile,
    )


JOBS = [
    batch_digest,
    replay_mismatches,
    source_freshness,
    delivery_completeness,
    load_token,
    truncate_epochs,
    refresh_double_loads,
    batch_sequence_gaps,
    run_summary,
]
