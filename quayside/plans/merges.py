"""Bulk merges, merge dry runs, and audits of the unenforced primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when

from quayside.functions.load_ids import starts_full_refresh
from quayside.modes import TRUNCATE_INSERT
from quayside.operators.conflicts import filter_conflict_candidates
from quayside.operators.conform import json_text_columns
from quayside.operators.deliveries import (
    BATCH_KEY,
    DELIVERY_KEY,
    SENT_ORDER,
    first_sendings,
    join_records,
    with_truncations,
)
from quayside.operators.merge import (
    TURN,
    deduplicate_by_version,
    compare_keys,
    find_duplicate_keys,
    count_key_occurrences,
)
from quayside.operators.skew import (
    MAX,
    has_key,
    key_hash,
    lookup_join,
    optional_lookup,
    profile_keys,
    running,
)
from quayside.plans.loads import open_destination
from quayside.sinks.batches import KEYLESS_ROWS, replace_keyless_rows, upsert_by_version
from quayside.sources.tables import RECORD_COLUMNS, RECORD_KEY, read_table

ACCOUNT_KEY = ["stream_id", "account_id", "record_id"]

_ROW_COLUMNS = ["stream_id", *RECORD_COLUMNS]
# Sort key for log order. It is unique per record, so there are no ties.
_LOG_ORDER = ["delivery_id", "row_no"]


def merge_collapsed_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the backlog in a single merge, using the latest version of each key by ``updated_at``.

    Rows with a null key are deduplicated on all columns and inserted. Rerunning picks up additions
    and corrections to the log without creating duplicates.
    """
    records = read_table(spark, data_dir, "batch_records")
    destination = open_destination(spark, data_dir, out_dir)
    with destination.transaction() as transaction:
        upsert_by_version(
            transaction,
            records.filter(has_key(RECORD_KEY)),
            ["updated_at", *_LOG_ORDER],
        )
        replace_keyless_rows(
            transaction,
            records.filter(~has_key(RECORD_KEY)).select(_ROW_COLUMNS).distinct(),
        )
    return destination.read()


def merge_partial_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the last logged row for each composite key, updating only ``status`` and ``updated_at``.

    The merge key is the stream, account and record ID. Existing rows from ``target_rows`` keep their
    other columns. Unmatched rows, including any with a null key column, are inserted with all columns.
    Rerunning picks up additions and corrections to the log without creating duplicates.
    """
    records = read_table(spark, data_dir, "batch_records")
    keyed_records = records.filter(has_key(ACCOUNT_KEY))
    destination = open_destination(spark, data_dir, out_dir, ACCOUNT_KEY)
    with destination.transaction() as transaction:
        if transaction.has(KEYLESS_ROWS):
            # Rows inserted by a previous run came entirely from the log, so overwrite all their columns.
            target_keys = (
                read_table(spark, data_dir, "target_rows")
                .select(*ACCOUNT_KEY)
                .distinct()
            )
            upsert_by_version(
                transaction,
                lookup_join(keyed_records, target_keys, ACCOUNT_KEY, "left_anti"),
                _LOG_ORDER,
            )
            keyed_records = lookup_join(
                keyed_records, target_keys, ACCOUNT_KEY, "left_semi"
            )
        upsert_by_version(
            transaction,
            keyed_records,
            _LOG_ORDER,
            update_columns=["status", "updated_at"],
        )
        replace_keyless_rows(transaction, records.filter(~has_key(ACCOUNT_KEY)))
    return destination.read()


def merge_multi_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each delivery and flag those that would fail its merge.

    Duplicates are allowed for a new key. They fail the merge if the key already exists in the
    destination or appeared in an earlier delivery of the same stream.
    """
    deliveries = read_table(spark, data_dir, "batch_deliveries")
    target, records = (
        read_table(spark, data_dir, table).filter(has_key(RECORD_KEY))
        for table in ("target_rows", "batch_records")
    )
    comparison = filter_conflict_candidates(
        compare_keys(target, records, RECORD_KEY), deliveries
    )
    duplicate_keys = count_key_occurrences(comparison).filter(col("batch_rows") > 1)
    return duplicate_keys.select(
        f"{TURN}.delivery_id",
        "record_id",
        "stream_id",
        "batch_rows",
        "held_rows",
        "delivered_before",
        "would_fail",
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each delivery independently and count the rows it would insert, update or leave unchanged.

    Each row falls into exactly one category: null key, new key, unchanged (equal to every matching
    target row) or changed (different from at least one matching target row).
    """
    values = struct(*[name for name in RECORD_COLUMNS if name not in RECORD_KEY])
    # If min equals max, all target rows for the key are identical. Otherwise any source row changes at least one.
    target_versions = (
        read_table(spark, data_dir, "target_rows")
        .filter(has_key(RECORD_KEY))
        .groupBy(key_hash(RECORD_KEY), *RECORD_KEY)
        .agg(when(F.min(values) == F.max(values), F.min(values)).alias("only_version"))
        .select(*RECORD_KEY, "only_version", lit(True).alias("is_held"))
    )
    is_unchanged = values.eqNullSafe(col("only_version"))
    categories = {
        "null_key_rows": col("record_id").isNull(),
        "new_rows": col("record_id").isNotNull() & col("is_held").isNull(),
        "changed_rows": col("is_held") & ~is_unchanged,
        "unchanged_rows": is_unchanged,
    }
    counts = (
        json_text_columns(read_table(spark, data_dir, "batch_records"))
        .transform(optional_lookup, target_versions, RECORD_KEY)
        .groupBy(*DELIVERY_KEY)
        .agg(
            *[count_if(condition).alias(name) for name, condition in categories.items()]
        )
    )
    deliveries = read_table(spark, data_dir, "batch_deliveries").select(*DELIVERY_KEY)
    return deliveries.join(counts, DELIVERY_KEY, "left").fillna(0, list(categories))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations: null keys, exact duplicates and conflicting rows.

    The key is not enforced, so loads can introduce violations. ``versions`` is the number of distinct
    rows per key. Rows with a null key are reported as one group per stream.
    """
    key_counts = (
        read_table(spark, data_dir, "target_rows")
        .groupBy(_ROW_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*RECORD_KEY)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
    )
    violation = (
        when(col("record_id").isNull(), "null_key")
        .when(col("versions") > 1, "conflict")
        .when(col("row_count") > 1, "copies")
    )
    return key_counts.withColumn("problem", violation).filter(
        col("problem").isNotNull()
    )


def repair_duplicate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest row for each key, rewriting only the files that contain duplicate keys.

    Ties on ``updated_at`` are broken by the remaining columns in descending order, so the result is
    deterministic. All rows with a null key are preserved.
    """
    version_columns = ["updated_at", "account_id", "status", "amount", "note", "tags"]
    destination = open_destination(spark, data_dir, out_dir)
    with destination.transaction() as transaction:
        duplicate_keys = transaction.stage(
            find_duplicate_keys(transaction.read(), RECORD_KEY)
        )
        files = transaction.files_holding(duplicate_keys, RECORD_KEY)
        transaction.rewrite(
            files,
            deduplicate_by_version(
                transaction.read_files(files), RECORD_KEY, version_columns
            ),
        )
    return destination.read()


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale rows that would overwrite newer data because merges do not compare timestamps.

    ``newest_before`` is the maximum ``updated_at`` for the key across the destination and earlier
    deliveries. Replays are excluded, and rows with a null timestamp are never considered stale.
    """
    target, records = (
        read_table(spark, data_dir, table).filter(has_key([*RECORD_KEY, "updated_at"]))
        for table in ("target_rows", "batch_records")
    )
    deliveries = first_sendings(read_table(spark, data_dir, "batch_deliveries")).select(
        "stream_id", *SENT_ORDER
    )
    target_latest = target.groupBy(*RECORD_KEY).agg(
        F.max("updated_at").alias("updated_at")
    )
    # Target rows have null delivery columns, so they sort first. Within a delivery, sort oldest
    # first so that rows from the same delivery never mark each other as stale.
    order = [*SENT_ORDER, "updated_at", "row_no"]
    versions = (
        join_records(deliveries, records)
        .select(*RECORD_KEY, *order)
        .unionByName(target_latest, allowMissingColumns=True)
    )
    key_profile = profile_keys(RECORD_KEY, records)
    with_running_max = running(
        versions,
        RECORD_KEY,
        order,
        MAX,
        col("updated_at"),
        "newest_before",
        key_profile,
    )
    stale_rows = with_running_max.filter(col("updated_at") < col("newest_before"))
    return stale_rows.select(
        "delivery_id", "row_no", *RECORD_KEY, "updated_at", "newest_before"
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run full refreshes and count the rows they would keep, add and remove per stream.

    Rows are compared on all columns, including duplicates, so a changed row counts as one removal and
    one addition. ``emptied`` flags streams that would end up with no rows.
    """
    deliveries = read_table(spark, data_dir, "batch_deliveries").withColumn(
        "write_mode", lit(TRUNCATE_INSERT)
    )
    applied = first_sendings(
        with_truncations(deliveries)
        .filter(~col("wiped"))
        .select(*BATCH_KEY, *SENT_ORDER)
    )
    truncated_streams = (
        deliveries.filter(starts_full_refresh())
        .select("stream_id", lit(0).alias("after"))
        .distinct()
    )

    target = lookup_join(
        read_table(spark, data_dir, "target_rows"), truncated_streams, ["stream_id"]
    ).fillna(1, ["after"])
    incoming = json_text_columns(
        join_records(
            applied.select(*DELIVERY_KEY), read_table(spark, data_dir, "batch_records")
        )
    )
    stream_counts = (
        target.withColumn("before", lit(1))
        .unionByName(
            incoming.select(
                *_ROW_COLUMNS, lit(0).alias("before"), lit(1).alias("after")
            )
        )
        .groupBy(_ROW_COLUMNS)
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .groupBy("stream_id")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum(least("before", "after")).alias("kept_rows"),
        )
    )
    return stream_counts.withColumns(
        {
            "added_rows": col("rows_after") - col("kept_rows"),
            "removed_rows": col("rows_before") - col("kept_rows"),
            "emptied": col("rows_after") == 0,
        }
    )


JOBS = [
    merge_collapsed_backlog,
    merge_partial_update,
    merge_multi_match_keys,
    merge_preview,
    key_audit,
    repair_duplicate_keys,
    stale_overwrite_audit,
    refresh_diff,
]
