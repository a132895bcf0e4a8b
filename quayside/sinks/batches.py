"""Write a single batch of any schema to a destination."""

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quayside.functions.digests import multiset_digest, row_digest
from quayside.functions.load_ids import TOKEN_DIGITS
from quayside.functions.text import column
from quayside.modes import (
    APPEND,
    COMPARISON_MODES,
    INSERT_ONLY,
    KEYLESS_INSERT,
    TRUNCATE_INSERT,
    validate_write_mode,
)
from quayside.operators.conform import conform
from quayside.operators.merge import (
    TURN,
    Comparison,
    resolve_update_columns,
    compare_keys,
    inserted,
    inserted_by_content,
    get_latest_records,
    merge,
    upsert_latest,
)
from quayside.operators.skew import has_key, split_by_bloom_filter
from quayside.sinks.destination import ROWS, Destination, Snapshot, Transaction
from quayside.sinks.upkeep import BATCHES_PER_COMPACTION, compact_all

logger = logging.getLogger(__name__)

# Table of idempotency tokens for the batches whose rows are in the destination.
LOADS = "loads"
# Table of the keyless rows that ``replace_keyless_rows`` has written to the destination.
KEYLESS_ROWS = "keyless_rows"
# Table of loaded full-source versions, and the ``marks`` key that identifies the latest one.
SOURCE_VERSIONS = "source_versions"
LAST_SOURCE_VERSION = "last source version"

# Maps each insert-if-absent mode to the function that selects its rows to insert.
INSERTED_ROWS = {INSERT_ONLY: inserted, KEYLESS_INSERT: inserted_by_content}


@dataclass(frozen=True)
class BatchId:
    """Batch identifier for idempotent writes. ``batch_seq`` starts at 1 in each read of the source.

    ``checksum`` distinguishes a retry from a restarted read that returned different rows. If omitted,
    it is computed from the rows, at the cost of an extra pass over them.
    """

    run_id: str
    stream_id: str
    batch_seq: int
    checksum: str | None = None

    @property
    def token(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[
            :TOKEN_DIGITS
        ]


def write_batch(
    destination: Destination,
    df: DataFrame,
    mode: str,
    batch: BatchId | None = None,
    update_columns: Sequence[str] | None = None,
) -> bool:
    """Land a batch whole or not at all. Returns false, changing nothing, if it landed before.

    The first batch of a refresh always lands, since its return means that the read restarted. It
    wipes the record of landed batches with the rows, so batches that are sent again land again.
    A refresh without an identity is such a first batch.
    """
    validate_write_mode(mode)
    if mode == TRUNCATE_INSERT and batch and batch.batch_seq != 1:
        mode = APPEND
    if not batch and mode != TRUNCATE_INSERT:
        logger.warning(
            "A batch for %s has no identity, so a retry may land it twice",
            destination.path,
        )
    if destination.snapshot().version % BATCHES_PER_COMPACTION == 0:
        compact_all(destination)
    with destination.transaction() as transaction:
        df = conform(df, transaction.schema)
        needs_checksum = (
            batch is not None and batch.checksum is None and mode != TRUNCATE_INSERT
        )
        if needs_checksum:
            df = transaction.stage(df)
            batch = replace(batch, checksum=content_digest(df))
        if batch and mode != TRUNCATE_INSERT and not record_load(transaction, batch):
            return False
        _apply_write_mode(transaction, df, mode, update_columns, staged=needs_checksum)
    return True


def write_source(
    destination: Destination, df: DataFrame, mode: str, run_id: str
) -> bool:
    """Write a full source that provides no checksum. Return False without changing anything on a retry.

    A retry has the same run ID and content as the last loaded version. Anything else is written, even
    previously seen content, since a source may be corrected and then reverted.
    """
    validate_write_mode(mode)
    with destination.transaction() as transaction:
        df = transaction.stage(conform(df, transaction.schema))
        source_version = {"run_id": run_id, "digest": content_digest(df)}
        if transaction.marks.get(LAST_SOURCE_VERSION) == source_version:
            return False
        _apply_write_mode(transaction, df, mode, None, staged=True)
        entry_df = transaction.spark.sql(
            "SELECT :run_id AS run_id, :digest AS digest", source_version
        )
        transaction.append(
            entry_df.withColumn("version", lit(transaction.version + 1)),
            SOURCE_VERSIONS,
        )
        transaction.marks[LAST_SOURCE_VERSION] = source_version
    return True


def write_rows(
    transaction: Transaction,
    df: DataFrame,
    mode: str,
    update_columns: Sequence[str] | None = None,
) -> None:
    """Conform rows to the destination schema and write them in the given mode within a transaction."""
    validate_write_mode(mode)
    _apply_write_mode(
        transaction, conform(df, transaction.schema), mode, update_columns
    )


def upsert_by_version(
    transaction: Transaction,
    df: DataFrame,
    version: Sequence[str],
    update_columns: Sequence[str] | None = None,
    keep_newer: bool = False,
    reorder: bool = True,
) -> None:
    """Upsert the row with the highest ``version`` per key (nulls rank lowest), and insert all keyless rows.

    The version must be unique per row, so that no match is ambiguous. With ``keep_newer`` the
    destination also stores the version, and a row never replaces a newer one. The result is then
    independent of arrival order and batching. Older versions are dropped on the map side.
    With ``reorder=False``, target rows that cannot match keep their existing order, even for a large batch.
    """
    version_struct = struct(*map(column, version))
    key = transaction.key
    df = conform(df.withColumn(TURN, version_struct), transaction.schema, keep=[TURN])
    df = transaction.hold(get_latest_records(df, key))
    files = transaction.files_holding(df, key)
    comparison = compare_keys(transaction.read_files(files), df, key)._replace(
        in_order=True
    )
    if not reorder:
        comparison = comparison.narrowed()
    transaction.rewrite(
        files,
        upsert_latest(
            comparison, update_columns, version_struct if keep_newer else None
        ),
        in_order=True,
    )


def replace_by_key(transaction: Transaction, df: DataFrame) -> DataFrame:
    """Upsert rows whose keys are non-null and unique in both source and target, as in an aggregate.

    Files containing the keys are rewritten with the new rows replacing the old. Only the new rows and
    their candidate matches are shuffled, once, which also clusters them by key.
    Return the new rows, staged until the transaction ends.
    """
    key = transaction.key
    df = transaction.stage(conform(df, transaction.schema))
    files = transaction.files_holding(df, key)
    candidate_df, unmatched_df = split_by_bloom_filter(
        transaction.read_files(files), df, key
    )
    combined_df = df.withColumn("_new", lit(True)).unionByName(
        candidate_df.withColumn("_new", lit(False))
    )
    is_replaced = (
        has_key(key)
        & ~col("_new")
        & F.max("_new").over(Window.partitionBy(*map(column, key)))
    )
    merged_df = (
        combined_df.repartitionByRange(*map(column, key))
        .withColumn("_replaced", is_replaced)
        .filter("NOT _replaced")
    )
    transaction.rewrite(
        files,
        unmatched_df.unionByName(merged_df.drop("_new", "_replaced")),
        in_order=True,
    )
    return df


def replace_keyless_rows(transaction: Transaction, df: DataFrame) -> None:
    """Write a source's full set of keyless rows, replacing those written by an earlier call.

    A merge cannot match keyless rows, so merging the source again would duplicate them. They are tracked
    in an auxiliary table, and only the difference is inserted or deleted.
    """
    previous_df = (
        transaction.read(KEYLESS_ROWS) if transaction.has(KEYLESS_ROWS) else None
    )
    df = transaction.replace(conform(df, transaction.schema), KEYLESS_ROWS)
    if previous_df is None:
        transaction.append(df)
        return
    deleted_df = transaction.stage(previous_df.exceptAll(df))
    files = transaction.files_holding(deleted_df, transaction.key)
    transaction.rewrite(
        files,
        transaction.read_files(files)
        .exceptAll(deleted_df)
        .union(df.exceptAll(previous_df)),
    )


def get_match_columns(snapshot: Snapshot, mode: str) -> list[str]:
    """Return the columns to match on: the key, or all columns for a keyless insert if no key is declared."""
    return snapshot.key or (snapshot.schema.names if mode == KEYLESS_INSERT else [])


def compare_with_target(
    transaction: Transaction, df: DataFrame, mode: str
) -> Comparison:
    """Compare conformed rows with the target rows they may match in the given write mode."""
    key = get_match_columns(transaction, mode)
    return compare_keys(transaction.rows_near(df, key), df, key)


def append_missing(
    transaction: Transaction,
    df: DataFrame,
    unique_key: Sequence[str],
    table: str = ROWS,
) -> None:
    """Append only rows whose key is not in the table, so that reruns are idempotent."""
    transaction.append(
        df.join(transaction.read(table, df.schema), list(unique_key), "left_anti"),
        table,
    )


def record_load(transaction: Transaction, batch: BatchId) -> bool:
    """Note that a batch lands in this transaction; returns false if it landed before."""
    entry_df = transaction.spark.sql("SELECT :token AS token", {"token": batch.token})
    if (
        transaction.has(LOADS)
        and not transaction.read(LOADS).filter(col("token") == batch.token).isEmpty()
    ):
        return False
    transaction.append(entry_df, LOADS)
    return True


def content_digest(df: DataFrame) -> str:
    """Compute a checksum of a flat DataFrame that is independent of row order and partitioning."""
    return (
        df.select(row_digest(df.schema).alias("digest"))
        .agg(multiset_digest(col("digest")))
        .first()[0]
    )


def _apply_write_mode(
    transaction: Transaction,
    df: DataFrame,
    mode: str,
    update_columns: Sequence[str] | None,
    staged: bool = False,
) -> None:
    key = transaction.key
    if mode in COMPARISON_MODES and not staged:
        # A comparison reads its input several times, and the caller's query may be non-deterministic.
        df = transaction.stage(df)
    if mode == APPEND:
        transaction.append(df)
    elif mode == TRUNCATE_INSERT:
        transaction.replace(df)
        transaction.drop(LOADS)
    elif mode in (KEYLESS_INSERT, INSERT_ONLY) or not resolve_update_columns(
        df.columns, key, update_columns
    ):
        transaction.append(
            INSERTED_ROWS.get(mode, inserted)(
                compare_with_target(transaction, df, mode)
            )
        )
    else:
        files = transaction.files_holding(df, key)
        transaction.rewrite(
            files, merge(transaction.read_files(files), df, key, update_columns)
        )
