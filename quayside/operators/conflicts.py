"""Detect ambiguous merges in a backlog of deliveries, and count the changes made by the rest.

A delivery fails if it contains a duplicate key that exists in the destination when it is merged. These
functions read only key columns, and take a comparison whose key includes ``stream_id`` and whose ``TURN``
is the send order. To find failures, the output of ``filter_conflict_candidates`` is enough and much cheaper.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from quayside.functions.text import column
from quayside.operators.deliveries import join_records_with_merge_order
from quayside.operators.merge import (
    TURN,
    Comparison,
    filter_duplicate_key_candidates,
    count_key_occurrences,
)
from quayside.operators.skew import SUM, has_key, lookup_join, profile_keys, running
from quayside.sources.scratch import Materialiser

# Maximum number of claims (delivery/key pairs that may conflict) that one task resolves sequentially.
CLAIMS_PER_TASK = 4096

_DELIVERY = ["stream_id", TURN]


def filter_conflict_candidates(
    comparison: Comparison, deliveries: DataFrame
) -> Comparison:
    """Filter a comparison to the given deliveries' records whose key is duplicated within some delivery.

    Records are filtered before they are joined to their deliveries, to keep the join small.
    """
    candidates = filter_duplicate_key_candidates(comparison, "delivery_id")
    return candidates.with_source(
        join_records_with_merge_order(deliveries, candidates.source.drop(TURN))
    )


def find_first_failures(comparison: Comparison) -> DataFrame:
    """Return the ``stream_id`` and merge order of each stream's first failing delivery, if any."""
    failing = count_key_occurrences(comparison).filter("would_fail")
    return failing.groupBy("stream_id").agg(F.min(TURN).alias(TURN))


def find_all_failures(comparison: Comparison, keep: Materialiser) -> DataFrame:
    """Return the ``stream_id`` and merge order of every failing delivery, assuming failures are skipped.

    A failed delivery inserts nothing, which can let a later one succeed, so outcomes are interdependent.
    Only *claims* matter: delivery/key pairs whose key is duplicated within some delivery. Streams with
    few claims are resolved sequentially. While any stream exceeds the limit, each pass resolves deliveries
    with no unresolved dependencies, plus each stream's earliest claims, so long chains need few passes.
    No claims are dropped. ``keep`` materialises a DataFrame to truncate the lineage between passes.
    """
    claims = keep(
        count_key_occurrences(comparison)
        .filter(has_key(comparison.keys))
        .select(
            *_DELIVERY,
            struct(*map(column, comparison.keys)).alias("key"),
            (col("batch_rows") > 1).alias("repeated"),
            (col("held_rows") > 0).alias("held"),
        )
    )
    pass_results = []
    while (
        not claims.groupBy("stream_id")
        .count()
        .filter(col("count") > CLAIMS_PER_TASK)
        .isEmpty()
    ):
        pass_results.append(keep(_resolve_claims_once(claims, keep)))
        claims = keep(_get_unresolved_claims(claims, pass_results[-1]))
    outcomes = reduce(
        DataFrame.unionByName, pass_results, _resolve_sequentially(claims)
    )
    return outcomes.filter("fails").select(*_DELIVERY)


def count_changes(comparison: Comparison) -> DataFrame:
    """Count ``inserted_rows`` and ``updated_rows`` per upserted delivery. Assumes no delivery fails."""
    insert_count = when(col("matched_rows") == 0, col("batch_rows")).otherwise(0)
    deliveries = count_key_occurrences(comparison).groupBy(
        col(TURN)["delivery_id"].alias("delivery_id")
    )
    return deliveries.agg(
        F.sum(insert_count).alias("inserted_rows"),
        F.sum("matched_rows").alias("updated_rows"),
    )


def _resolve_claims_once(claims: DataFrame, keep: Materialiser) -> DataFrame:
    """Run one resolution pass, returning ``fails`` for each delivery in ``claims`` (null if unresolved)."""
    first_occurrences = claims.groupBy("key").agg(F.min(TURN).alias("first_turn"))
    deliveries = keep(
        lookup_join(claims, first_occurrences, ["key"], "inner")
        .groupBy(*_DELIVERY)
        .agg(
            count("*").alias("claims"),
            _is_certain_to_fail(),
            bool_or(col("repeated") & (col("first_turn") < col(TURN))).alias("waits"),
        )
    )
    profile = profile_keys(["stream_id"], deliveries)
    deliveries = running(
        deliveries,
        ["stream_id"],
        [TURN],
        SUM,
        col("claims"),
        "claims_so_far",
        profile,
        keep=keep,
    )
    within_limit = col("claims_so_far") <= CLAIMS_PER_TASK
    sequential_outcomes = _resolve_sequentially(
        lookup_join(claims, deliveries.filter(within_limit), [TURN], "left_semi")
    )
    fails = when(col("doomed"), True).when(~col("waits"), False)
    return sequential_outcomes.unionByName(
        deliveries.filter(~within_limit).select(*_DELIVERY, fails.alias("fails"))
    )


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    """Resolve each stream's deliveries in merge order. The caller must limit the claims per stream."""
    deliveries = claims.groupBy(*_DELIVERY).agg(
        _is_certain_to_fail(),
        collect_list("key").alias("keys"),
        collect_list(when(col("repeated"), col("key"))).alias("repeats"),
    )
    queues = deliveries.groupBy("stream_id").agg(
        sort_array(collect_list(struct(TURN, "doomed", "keys", "repeats"))).alias(
            "queue"
        )
    )

    def build_state(inserted_keys: Column, fails: Column) -> Column:
        return struct(inserted_keys.alias("inserted"), fails.alias("fails"))

    def apply_delivery(acc: Column, delivery: Column) -> Column:
        fails = delivery["doomed"] | arrays_overlap(
            acc["inserted"], delivery["repeats"]
        )
        inserted_keys = when(fails, acc["inserted"]).otherwise(
            concat(acc["inserted"], delivery["keys"])
        )
        return build_state(inserted_keys, array_append(acc["fails"], fails))

    empty_keys = F.slice(col("queue")[0]["keys"], 1, 0)
    failure_flags = aggregate(
        "queue", build_state(empty_keys, array().cast("array<boolean>")), apply_delivery
    )["fails"]
    stream_outcomes = queues.select(
        "stream_id", f"queue.{TURN}", failure_flags.alias("fails")
    )
    return stream_outcomes.select("stream_id", inline(arrays_zip(TURN, "fails")))


def _get_unresolved_claims(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return unresolved deliveries' claims, also setting ``held`` for keys in an earlier applied delivery."""
    with_outcomes = lookup_join(claims, outcomes, _DELIVERY, "inner")
    inserted_keys = (
        with_outcomes.filter(~col("fails"))
        .groupBy("key")
        .agg(F.min(TURN).alias("inserted_at"))
    )
    key_exists = col("held") | coalesce(col("inserted_at") < col(TURN), lit(False))
    unresolved = lookup_join(
        with_outcomes.filter(col("fails").isNull()), inserted_keys, ["key"]
    )
    return unresolved.withColumn("held", key_exists).select(claims.columns)


def _is_certain_to_fail() -> Column:
    """Return whether a delivery duplicates a key that exists regardless of any unresolved deliveries."""
    return bool_or(col("repeated") & col("held")).alias("doomed")
