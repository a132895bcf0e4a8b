"""Derive each batch's load state and retry action from the job history.

A job chain runs from index 0 to the first missing index, and its last job determines its state. At
most 64 jobs are considered, so a few 64-bit masks describe it fully. Aggregating them with bitwise OR
needs constant state and no sort or list, whatever the chain length, in both batch and streaming queries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    getbit,
    lit,
    try_add,
    when,
)

from quayside.functions.failures import is_permanent_job_failure
from quayside.functions.load_ids import (
    build_chain_job_id,
    build_idempotency_token,
    starts_full_refresh,
    is_destructive,
    extract_job_index,
    extract_job_token,
)
from quayside.operators.skew import optional_lookup

MAX_CHAIN_LENGTH = 64


def is_active() -> Column:
    return col("state") != "DONE"


def has_committed() -> Column:
    return ~is_active() & col("error_result").isNull()


def has_failed() -> Column:
    return ~is_active() & col("error_result").isNotNull()


def get_job_statuses(jobs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return each job's ID, chain token, index, status flags and ``extra_columns``, without deduplicating."""
    return jobs.withColumn("token", extract_job_token(col("job_id"))).select(
        "job_id",
        "token",
        when(col("token").isNotNull(), extract_job_index(col("job_id"))).alias("index"),
        is_active().alias("live"),
        has_committed().alias("committed"),
        (has_failed() & is_permanent_job_failure()).alias("hopeless"),
        *extra_columns,
    )


def aggregate_chain_states(job_statuses: DataFrame) -> DataFrame:
    """Aggregate job statuses into one row per token. Duplicate input rows affect only ``ignored_jobs``."""
    bit = when(col("index") < MAX_CHAIN_LENGTH, expr("shiftleft(1L, index)"))

    def build_mask(condition: Column) -> Column:
        return coalesce(bit_or(when(condition, bit)), lit(0))

    chains = (
        job_statuses.filter(col("token").isNotNull())
        .groupBy("token")
        .agg(
            count("*").alias("jobs"),
            build_mask(lit(True)).alias("indexes"),
            *[
                build_mask(col(status)).alias(status)
                for status in ("live", "committed", "hopeless")
            ],
        )
    )
    # Adding 1 clears exactly the trailing ones. It overflows only if there are 63 of them.
    trailing_ones = col("indexes").bitwiseAND(bitwise_not(try_add("indexes", lit(1))))
    chains = chains.withColumn(
        "next_index", coalesce(bit_count(trailing_ones), lit(MAX_CHAIN_LENGTH - 1))
    )
    last_index = when(col("next_index") > 0, col("next_index") - 1)
    state = (
        when(col("next_index") == 0, "empty")
        .when(col("next_index") == MAX_CHAIN_LENGTH, "exhausted")
        .when(getbit("live", last_index) == 1, "running")
        .when(getbit("committed", last_index) == 1, "committed")
        .otherwise("failed")
    )
    return chains.select(
        "token",
        "next_index",
        state.alias("chain_state"),
        build_chain_job_id(col("token"), last_index).alias("last_job_id"),
        (col("jobs") - col("next_index")).alias("ignored_jobs"),
        (getbit("hopeless", last_index) == 1).alias("failed_for_good"),
    )


def build_chain_report(jobs: DataFrame) -> DataFrame:
    """Return each token's state and next available index from batch or streaming job history."""
    job_statuses = get_job_statuses(jobs).withColumn("hopeless", lit(False)).distinct()
    return aggregate_chain_states(job_statuses).select(
        "token", "next_index", "chain_state", "last_job_id", "ignored_jobs"
    )


def assign_load_actions(deliveries: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``destructive``, ``action`` and ``job_id`` to deliveries, which must include ``write_mode``."""
    with_chain_state = optional_lookup(
        deliveries.withColumn("token", build_idempotency_token()),
        aggregate_chain_states(get_job_statuses(jobs)),
        ["token"],
    )
    state = col("chain_state")
    action = (
        when(
            col("row_count") == 0,
            when(starts_full_refresh(), "truncate_only").otherwise("skip"),
        )
        .when(state == "exhausted", "refuse")
        .when(state == "running", "wait")
        .when(is_destructive(), "prepare_and_submit")
        .when(state == "committed", "skip")
        .when(col("failed_for_good"), "stop")
        .otherwise("submit")
    )
    next_job_id = build_chain_job_id(col("token"), coalesce("next_index", lit(0)))
    job_id = when(col("action").isin("submit", "prepare_and_submit"), next_job_id).when(
        col("action") == "wait", col("last_job_id")
    )
    with_action = with_chain_state.withColumn("action", action)
    return with_action.select(
        *deliveries.columns,
        is_destructive().alias("destructive"),
        "action",
        job_id.alias("job_id"),
    )
