"""Load a backlog of deliveries across multiple streams and write modes in one transaction.

The destination stores the rows of all streams, identified by ``stream_id``, and a ledger of
processed deliveries. The result is equivalent to loading the deliveries sequentially, but the
number of Spark jobs does not depend on the number of streams or deliveries.

Replays and full refreshes are resolved from the delivery log. Append-only records are then filtered
in place, and the rest are joined to their deliveries once for all modes. Merge conflicts are
detected from the row keys, and all modes share a single write.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from quayside.concurrency import run_concurrently
from quayside.errors import SchemaMismatch
from quayside.functions.load_ids import starts_full_refresh
from quayside.modes import (
    APPEND,
    COMPARISON_MODES,
    INSERT_ONLY,
    TRUNCATE_INSERT,
    UPSERT,
    WRITE_MODES,
    validate_write_mode,
)
from quayside.operators.conflicts import (
    find_all_failures,
    count_changes,
    find_first_failures,
)
from quayside.operators.conform import conform
from quayside.operators.deliveries import (
    APPLIED,
    DELIVERY_KEY,
    FAILED,
    LEDGER_SCHEMA,
    assign_outcomes,
    join_records_prefiltered,
    sent_order,
    with_history,
)
from quayside.operators.merge import (
    TURN,
    Comparison,
    resolve_update_columns,
    compare_keys,
    filter_duplicate_key_candidates,
    upsert_in_order,
)
from quayside.operators.skew import (
    lookup_join,
    split_by_bloom_filter,
    split_by_exact_match,
)
from quayside.sinks.batches import INSERTED_ROWS, compare_with_target
from quayside.sinks.destination import QUARANTINE, Snapshot, Transaction

LEDGER = "deliveries"
MERGE_COUNTS = "merge_counts"
MERGE_COUNTS_SCHEMA = "delivery_id bigint, inserted_rows bigint, updated_rows bigint"


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Return each processed delivery and its outcome. A stopped stream's last delivery is 'failed'."""
    return snapshot.read(LEDGER, LEDGER_SCHEMA)


def land_deliveries(
    transaction: Transaction,
    deliveries: DataFrame,
    records: DataFrame,
    mode: str | None = None,
    skip_failed: bool = False,
    reorder: bool = True,
) -> None:
    """Load deliveries not yet in the ledger, using ``mode`` if given and their ``write_mode`` otherwise.

    All deliveries of a stream must have the same mode.

    An upsert with an ambiguous match stops its stream: that delivery is recorded as failed, and
    later ones stay pending. With ``skip_failed`` the stream continues instead, even if it stopped
    in an earlier run. Failed batches are then quarantined in full, and the ``merge_counts`` table
    records the insert and update counts of the others.

    Rewritten files are clustered by key. With ``reorder=False``, unchanged and appended rows keep
    their existing order, which avoids shuffling the table in every streaming micro-batch.
    """
    key = transaction.key
    if key and "stream_id" not in key:
        raise SchemaMismatch(
            f"the key of {transaction.path} must include stream_id, or streams would match each other"
        )
    if mode is not None:
        deliveries = deliveries.withColumn("write_mode", lit(mode))
    if not resolve_update_columns(transaction.schema.names, key):
        deliveries = deliveries.replace(UPSERT, INSERT_ONLY, "write_mode")
    ledger = read_ledger(transaction)
    if transaction.has(LEDGER):
        history = with_history(
            deliveries, ledger, resume_stopped=skip_failed, keep=transaction.stage
        )
    else:
        history = deliveries.select(
            *ledger.drop("outcome").columns, lit(True).alias("is_new")
        )
    outcomes = transaction.stage(
        assign_outcomes(history, refreshes=mode in (None, TRUNCATE_INSERT))
    )
    if backlog := _get_pending_rows(transaction, outcomes, records):
        _write_backlog(transaction, backlog, outcomes, skip_failed, reorder)
    if skip_failed:
        _quarantine_failures(transaction, records)


class _Backlog(NamedTuple):
    """Conformed rows per write mode, with ``TURN`` for comparison modes. Full refreshes append after truncating."""

    by_mode: dict[str, DataFrame]
    # Streams truncated by a full refresh, if any.
    emptied: DataFrame | None


def _write_backlog(
    transaction: Transaction,
    backlog: _Backlog,
    outcomes: DataFrame,
    skip_failed: bool,
    reorder: bool,
) -> None:
    key = transaction.key
    ledger_columns = outcomes.drop("is_new").columns
    lookups = [(backlog.emptied, ["stream_id"]), (backlog.by_mode.get(UPSERT), key)]
    lookups = [lookup for lookup in lookups if lookup[0] is not None]
    files, shared_comparison = run_concurrently(
        transaction.spark,
        partial(transaction.files_holding_any, lookups),
        partial(_build_shared_comparison, transaction, backlog),
    )
    target_df = transaction.read_files(files)
    if backlog.emptied is not None:
        _, target_df = split_by_exact_match(target_df, backlog.emptied, ["stream_id"])
    # A merge can cluster its rows during its own shuffle. With multiple modes, all rows are clustered afterwards.
    in_order = not reorder or backlog.by_mode.keys() == {UPSERT}
    if UPSERT in backlog.by_mode:
        comparison = compare_keys(
            target_df,
            backlog.by_mode[UPSERT],
            key,
            shared_comparison and shared_comparison.profile,
        )
        if len(backlog.by_mode) > 1:
            # The files also contain streams that use other modes, which the merge cannot match.
            comparison = comparison.narrowed()
        target_df, outcomes = _upsert(
            transaction, comparison, outcomes, skip_failed, in_order
        )
    insert_dfs = [
        _get_rows_to_insert(backlog, mode, shared_comparison)
        for mode in backlog.by_mode
        if mode != UPSERT
    ]
    # Writes that only add rows skip the shuffle that clusters them by key.
    write = (
        partial(transaction.rewrite, files, in_order=in_order)
        if lookups
        else transaction.append
    )
    run_concurrently(
        transaction.spark,
        partial(write, reduce(DataFrame.unionByName, insert_dfs, target_df)),
        partial(
            transaction.append, outcomes.filter("is_new").select(ledger_columns), LEDGER
        ),
    )


def _get_pending_rows(
    transaction: Transaction, outcomes: DataFrame, records: DataFrame
) -> _Backlog | None:
    """Return the pending rows grouped by write mode, or None if there are no deliveries to process.

    Delivery IDs increase along the log, so pushing their range down to the scan lets a small backlog skip old records.
    """
    effective_mode = (
        when(col("write_mode") == TRUNCATE_INSERT, APPEND)
        .otherwise(col("write_mode"))
        .alias("_mode")
    )
    agg_exprs = [
        F.min("delivery_id"),
        F.max("delivery_id"),
        bool_or(starts_full_refresh()),
    ]
    mode_stats = outcomes.groupBy(effective_mode).agg(*agg_exprs).take(len(WRITE_MODES))
    if not mode_stats:
        return None
    modes, min_ids, max_ids, refresh_flags = zip(*mode_stats)
    for mode in modes:
        validate_write_mode(mode)

    applied_df = outcomes.filter(col("outcome") == APPLIED)
    in_range_df = records.filter(col("delivery_id").between(min(min_ids), max(max_ids)))
    pending_df = applied_df.select(
        *DELIVERY_KEY, sent_order().alias(TURN), effective_mode
    )
    is_append = col("_mode") == APPEND
    by_mode = {}
    if comparison_modes := sorted(COMPARISON_MODES.intersection(modes)):
        joined_df = join_records_prefiltered(pending_df.filter(~is_append), in_range_df)
        conformed_df = transaction.hold(
            conform(joined_df, transaction.schema, keep=[TURN, "_mode"])
        )
        by_mode = {
            mode: conformed_df.filter(col("_mode") == mode).drop("_mode")
            for mode in comparison_modes
        }
    if APPEND in modes:
        append_df, _ = split_by_exact_match(
            in_range_df, pending_df.filter(is_append), DELIVERY_KEY
        )
        by_mode[APPEND] = conform(append_df, transaction.schema)
    truncated_streams = (
        applied_df.filter(starts_full_refresh()).select("stream_id")
        if any(refresh_flags)
        else None
    )
    return _Backlog(by_mode, truncated_streams)


def _build_shared_comparison(
    transaction: Transaction, backlog: _Backlog
) -> Comparison | None:
    """Build one comparison for the insert-if-absent modes, including any upserts so they can reuse its profile."""
    insert_modes = sorted(INSERTED_ROWS.keys() & backlog.by_mode.keys())
    source_dfs = [
        df for mode, df in backlog.by_mode.items() if mode in COMPARISON_MODES
    ]
    return (
        compare_with_target(
            transaction, reduce(DataFrame.union, source_dfs), insert_modes[0]
        )
        if insert_modes
        else None
    )


def _get_rows_to_insert(
    backlog: _Backlog, mode: str, shared_comparison: Comparison | None
) -> DataFrame:
    """Return the rows to insert for a mode that never updates existing rows."""
    source_df = backlog.by_mode[mode]
    if mode not in COMPARISON_MODES:
        return source_df
    comparison = shared_comparison.with_source(source_df)
    return INSERTED_ROWS[mode](
        comparison.narrowed() if len(backlog.by_mode) > 1 else comparison
    )


def _upsert(
    transaction: Transaction,
    comparison: Comparison,
    outcomes: DataFrame,
    skip_failed: bool,
    in_order: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the merged target rows and the outcomes with failed deliveries marked."""
    handle_failures = _skip_failures if skip_failed else _stop_at_failures
    valid_df, outcomes = handle_failures(
        transaction,
        comparison.source,
        filter_duplicate_key_candidates(comparison),
        outcomes,
    )
    comparison = comparison.with_source(valid_df)
    if skip_failed:
        transaction.append(count_changes(comparison), MERGE_COUNTS)
    return upsert_in_order(comparison._replace(in_order=in_order)), outcomes


def _stop_at_failures(
    transaction: Transaction, rows: DataFrame, repeats: Comparison, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep the rows before each stream's first failure, and the outcomes up to and including it."""
    first_failures = transaction.stage(
        find_first_failures(repeats).withColumnRenamed(TURN, "_stop")
    )
    stop_position = col("_stop")
    valid_df = lookup_join(rows, first_failures, ["stream_id"]).filter(
        stop_position.isNull() | (col(TURN) < stop_position)
    )
    processed_outcomes = lookup_join(outcomes, first_failures, ["stream_id"]).filter(
        stop_position.isNull() | (sent_order() <= stop_position)
    )
    outcome = when(sent_order() == stop_position, FAILED).otherwise(col("outcome"))
    return valid_df.drop(stop_position), processed_outcomes.withColumn(
        "outcome", outcome
    )


def _skip_failures(
    transaction: Transaction, rows: DataFrame, repeats: Comparison, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter out the rows of failed deliveries and mark their outcomes as failed."""
    failed_df = transaction.stage(find_all_failures(repeats, transaction.stage))
    failure_flags = failed_df.select(
        f"{TURN}.delivery_id", "stream_id", lit(FAILED).alias("failure")
    )
    updated_outcomes = outcomes.join(failure_flags, DELIVERY_KEY, "left").withColumn(
        "outcome", coalesce("failure", "outcome")
    )
    candidate_df, valid_df = split_by_bloom_filter(rows, failed_df, ["stream_id", TURN])
    return (
        valid_df.unionByName(
            lookup_join(candidate_df, failed_df, ["stream_id", TURN], "left_anti")
        ),
        updated_outcomes,
    )


def _quarantine_failures(transaction: Transaction, records: DataFrame) -> None:
    """Quarantine failed deliveries not already quarantined, including those that stopped a stream in an earlier run."""
    failed_df = (
        read_ledger(transaction).filter(col("outcome") == FAILED).select(*DELIVERY_KEY)
    )
    quarantined_ids = (
        transaction.read(QUARANTINE, failed_df.schema).select("delivery_id").distinct()
    )
    missing_df = failed_df.join(quarantined_ids, "delivery_id", "left_anti")
    min_id, max_id = missing_df.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if min_id is not None:
        in_range_df = records.filter(col("delivery_id").between(min_id, max_id))
        transaction.append(
            join_records_prefiltered(missing_df, in_range_df), QUARANTINE
        )
