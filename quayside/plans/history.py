"""Reports on warehouse load job history and write errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    max_by,
    struct,
    when,
)

from quayside.functions.failures import (
    THROTTLING_REASONS,
    TRANSIENT_REASONS,
    contains_any,
    is_permanent_job_failure,
    is_permanent_write_error,
)
from quayside.functions.load_ids import (
    build_idempotency_token,
    starts_full_refresh,
    is_destructive,
    is_salted,
    extract_job_token,
)
from quayside.functions.utc import to_utc_date
from quayside.operators.catalog import DATASET_KEY, resolve_catalog
from quayside.operators.chains import (
    MAX_CHAIN_LENGTH,
    build_chain_report,
    aggregate_chain_states,
    assign_load_actions,
    has_committed,
    has_failed,
    get_job_statuses,
)
from quayside.operators.deliveries import DELIVERY_KEY, received_rows
from quayside.operators.intervals import range_join
from quayside.operators.skew import (
    SUM,
    lookup_join,
    optional_lookup,
    profile_keys,
    running,
)
from quayside.plans.deliveries import read_configured_deliveries
from quayside.sources.tables import TABLE_KEY, read_table

HTTP_CONFLICT = 409
# Locations where a job can be looked up by ID alone.
MULTI_REGIONS = ("US", "EU")


def load_chain_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and next available index of each batch's load job chain.

    The chain is traversed from index 0 to the first gap, and the last job reached sets the state to
    'running', 'committed' or 'failed'. A chain is 'empty' if it has no job 0, and 'exhausted' at 64
    jobs. Unreached jobs are counted as ignored.
    """
    return build_chain_report(read_table(spark, data_dir, "load_jobs"))


def load_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the retry action for each delivery: skip, wait, submit, stop or refuse.

    An empty batch is skipped or only truncates the target. An exhausted chain is refused, and a
    running job is awaited. A ``destructive`` load clears its target first, so it is always prepared
    and resubmitted. Other loads are skipped after a commit, stopped after a permanent failure, and
    otherwise submitted with the next available job ID.
    """
    actions = assign_load_actions(
        read_configured_deliveries(spark, data_dir),
        read_table(spark, data_dir, "load_jobs"),
    )
    return actions.select("delivery_id", "destructive", "action", "job_id")


def classify_job_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failed load job as permanent or retryable, and report which rule applied.

    A transient error reason, such as throttling, makes a failure retryable regardless of HTTP status.
    Otherwise a client error other than 408 or 429 is permanent.
    """
    decided_by = when(
        contains_any(col("errors.reason"), TRANSIENT_REASONS), "reason"
    ).otherwise("status")
    failed_jobs = read_table(spark, data_dir, "load_jobs").filter(has_failed())
    return failed_jobs.select(
        "job_id",
        "http_code",
        is_permanent_job_failure().alias("permanent"),
        decided_by.alias("decided_by"),
    ).distinct()


def classify_write_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify API, network, authentication, database and encoding errors as permanent or retryable."""
    errors = read_table(spark, data_dir, "write_errors")
    return errors.select(
        "error_id", "error_kind", is_permanent_write_error().alias("permanent")
    ).distinct()


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch committed exactly once and in full, and find commits with no matching delivery.

    The verdict for each idempotency token is 'ok', 'missing' or 'doubled', or, for row count issues,
    'short', 'surplus' or 'uncounted'. It is 'empty' if there was nothing to load, and 'unexpected' if
    no delivery matches. A destructive load may commit more than once because it overwrites its
    earlier attempts.
    """
    expected = (
        read_configured_deliveries(spark, data_dir)
        .withColumns(
            {"token": build_idempotency_token(), "destructive": is_destructive()}
        )
        .filter(col("token").isNotNull())
        .groupBy("token")
        .agg(F.min(struct(*DELIVERY_KEY, "destructive")).alias("first"))
        .select("token", "first.*")
        .join(
            received_rows(read_table(spark, data_dir, "batch_records")),
            DELIVERY_KEY,
            "left",
        )
        .withColumn("expected_rows", coalesce("received_rows", lit(0)))
    )
    # Indexes have no leading zeros, so sorting by length and then lexically gives numeric order at any size.
    index_order = struct(length("job_id"), "job_id")
    commits = (
        get_job_statuses(read_table(spark, data_dir, "load_jobs"), "output_rows")
        .filter(col("committed") & col("token").isNotNull())
        .select("job_id", "token", "output_rows")
        .distinct()
        .groupBy("token")
        .agg(
            count("*").alias("commits"),
            max_by("output_rows", index_order).alias("loaded_rows"),
        )
    )
    expected_rows = col("expected_rows")
    loaded_rows = col("loaded_rows")
    commit_count = col("commits")
    verdict = (
        when(col("delivery_id").isNull(), "unexpected")
        .when(commit_count == 0, when(expected_rows == 0, "empty").otherwise("missing"))
        .when((commit_count > 1) & ~col("destructive"), "doubled")
        .when(loaded_rows.isNull(), "uncounted")
        .when(loaded_rows < expected_rows, "short")
        .when(loaded_rows > expected_rows, "surplus")
        .otherwise("ok")
    )
    joined = expected.join(commits, "token", "full").fillna(0, ["commits"])
    return joined.select(
        "token",
        "delivery_id",
        expected_rows,
        commit_count,
        loaded_rows,
        verdict.alias("verdict"),
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries and committed retries for each type of job failure.

    This validates the failure classification against job history: a permanent type that succeeds on
    retry is abandoned too early, and a retryable type that never succeeds wastes quota.
    """
    jobs = read_table(spark, data_dir, "load_jobs")
    statuses = get_job_statuses(
        jobs, has_failed().alias("failed"), "error_result", "http_code"
    )
    attempts = (
        statuses.filter(col("index") < MAX_CHAIN_LENGTH).drop("job_id").distinct()
    )
    retries = attempts.select(
        "token", (col("index") - 1).alias("index"), col("committed").alias("healed")
    )
    return (
        attempts.filter("failed")
        .join(retries, ["token", "index"], "left")
        .groupBy("error_result", "http_code", col("hopeless").alias("permanent"))
        .agg(
            count("*").alias("failed_jobs"),
            count("healed").alias("retried_jobs"),
            count_if("healed").alias("healed_jobs"),
        )
    )


def chain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List jobs a retry would miss: in no chain, over the length limit, after a gap, or running mid-chain."""
    jobs = get_job_statuses(read_table(spark, data_dir, "load_jobs"))
    chains = aggregate_chain_states(jobs).select("token", "next_index")
    index = col("index")
    next_index = col("next_index")
    anomaly = (
        when(col("token").isNull(), "no_chain")
        .when(index.isNull() | (index >= MAX_CHAIN_LENGTH), "over_cap")
        .when(index > next_index, "behind_gap")
        .when(col("live") & (index < next_index - 1), "live_not_last")
    )
    flagged = optional_lookup(jobs, chains, ["token"]).select(
        "job_id", "token", anomaly.alias("anomaly"), "committed"
    )
    return flagged.filter(col("anomaly").isNotNull()).distinct()


def late_commit_after_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that started before a full refresh truncated their table and committed after it.

    These loads leave stale rows behind. The truncating batch's own jobs are excluded because they
    are awaited before the truncation.
    """
    streams = resolve_catalog(read_table(spark, data_dir, "sync_streams"))
    truncations = (
        lookup_join(
            read_table(spark, data_dir, "batch_deliveries"),
            streams,
            ["stream_id"],
            "inner",
        )
        .filter(starts_full_refresh())
        .select(
            *TABLE_KEY,
            *DELIVERY_KEY,
            "sent_at",
            build_idempotency_token().alias("own_token")
        )
    )
    commits = (
        read_table(spark, data_dir, "load_jobs")
        .filter(has_committed())
        .select(
            *TABLE_KEY,
            "job_id",
            "created_at",
            "ended_at",
            col("output_rows").alias("stray_rows")
        )
        .distinct()
    )
    return (
        range_join(
            truncations,
            commits,
            TABLE_KEY,
            at="sent_at",
            start="created_at",
            end="ended_at",
        )
        .filter(~extract_job_token(col("job_id")).eqNullSafe(col("own_token")))
        .select(
            "delivery_id", "job_id", "stream_id", "sent_at", "ended_at", "stray_rows"
        )
    )


def submit_conflict_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the action for each job ID conflict: attach to the existing job, retry or fail.

    A destructive load retries because the existing job's rows may have been deleted. A batch whose
    identity is unknown cannot be matched to the job, so it fails.
    """
    conflicts = (
        read_table(spark, data_dir, "write_errors")
        .filter((col("error_kind") == "api") & (col("http_code") == HTTP_CONFLICT))
        .select("error_id", "delivery_id")
        .distinct()
    )
    actions = (
        read_configured_deliveries(spark, data_dir)
        .filter(~is_salted() | col("epoch").isNotNull())
        .select(
            "delivery_id",
            when(is_destructive(), "retry").otherwise("attach").alias("action"),
        )
    )
    conflict_actions = optional_lookup(conflicts, actions, ["delivery_id"])
    return conflict_actions.fillna("fail", ["action"]).select(
        *conflicts.columns, "action"
    )


def daily_load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load jobs, bytes and throttling per catalog and UTC day, for quota monitoring."""
    committed = col("committed")
    failed = col("failed")

    def sum_if(column_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column_name))), lit(0))

    jobs = read_table(spark, data_dir, "load_jobs").select(
        "job_id",
        "table_catalog",
        to_utc_date(col("created_at")).alias("load_date"),
        has_committed().alias("committed"),
        has_failed().alias("failed"),
        contains_any(col("errors.reason"), THROTTLING_REASONS).alias("throttled"),
        "input_bytes",
        "output_rows",
    )
    return (
        jobs.distinct()
        .groupBy("table_catalog", "load_date")
        .agg(
            count("*").alias("job_count"),
            count_if(committed).alias("committed_jobs"),
            count_if(failed).alias("failed_jobs"),
            count_if(failed & col("throttled")).alias("throttled_jobs"),
            sum_if("input_bytes", lit(True)).alias("input_bytes"),
            sum_if("input_bytes", failed).alias("wasted_bytes"),
            sum_if("output_rows", committed).alias("loaded_rows"),
        )
    )


def dataset_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's location from the job history, and whether a retry must specify it.

    Outside the multi-regions, looking up a job by ID also requires its location. A retry without it
    would see an empty chain and load the batch again. ``job_location`` is the latest non-null job
    location, and ``unlocated_jobs`` counts the jobs with a null location.
    """
    location = col("job_location")
    latest_location = F.max(when(location.isNotNull(), struct("created_at", location)))
    return (
        read_table(spark, data_dir, "load_jobs")
        .select("job_id", *DATASET_KEY, "created_at", location)
        .distinct()
        .groupBy(*DATASET_KEY)
        .agg(
            latest_location["job_location"].alias("job_location"),
            count("*").alias("job_count"),
            count_if(location.isNull()).alias("unlocated_jobs"),
        )
        .withColumn("must_be_named", ~location.isin(*MULTI_REGIONS))
    )


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with concurrent load jobs, using a running sum over start and end events.

    A job is active over the half-open interval [created_at, ended_at), so a job that starts exactly
    when another ends does not overlap it.
    """
    jobs = (
        read_table(spark, data_dir, "load_jobs")
        .filter(col("ended_at") > col("created_at"))
        .select("job_id", *TABLE_KEY, "created_at", "ended_at")
    )
    is_start = col("event") == "created_at"
    deltas = (
        jobs.distinct()
        .unpivot(TABLE_KEY, ["created_at", "ended_at"], "event", "at")
        .groupBy(*TABLE_KEY, "at")
        .agg(
            count_if(is_start).alias("started"),
            F.sum(when(is_start, 1).otherwise(-1)).alias("change"),
        )
    )
    return (
        running(
            deltas,
            TABLE_KEY,
            ["at"],
            SUM,
            col("change"),
            "active",
            profile_keys(TABLE_KEY, jobs),
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.max("active").alias("peak_jobs"),
            F.min(struct(-col("active"), "at"))["at"].alias("first_peak_at"),
            F.sum("started").alias("job_count"),
        )
        .filter(col("peak_jobs") > 1)
    )


JOBS = [
    load_chain_state,
    load_decision,
    classify_job_failures,
    classify_write_errors,
    reconcile_loads,
    retry_outcomes,
    chain_anomalies,
    late_commit_after_truncate,
    submit_conflict_actions,
    daily_load_usage,
    dataset_locations,
    overlapping_loads,
]
