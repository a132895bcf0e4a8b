"""DuckDB reference queries for the jobs in ``history``."""

from quayside.plans.common_sql import TABLE_KEY, DISTINCT_JOBS, to_utc_timestamp_sql

_TRANSIENT = "['rateLimitExceeded', 'quotaExceeded', 'backendError', 'internalError', 'tableUnavailable']"
_FATAL_CODES = """[
    'access_denied', 'invalid_client', 'invalid_grant', 'invalid_request', 'invalid_scope', 'unauthorized_client',
    'unsupported_grant_type']"""
_CLIENT_ERROR = (
    "(http_code BETWEEN 400 AND 499 AND http_code NOT IN (408, 429)) IS TRUE"
)
_REASONS = "list_transform(errors, lambda e: e.reason)"
_COMMITTED = "state = 'DONE' AND error_result IS NULL"
_FAILED = "state = 'DONE' AND error_result IS NOT NULL"

TOKENED_DELIVERIES = """(
    SELECT
        *,
        write_mode = 'truncate_insert' AND batch_seq > 1 AS salted,
        write_mode = 'truncate_insert' AND batch_seq = 1 AS empties,
        write_mode IN ('upsert', 'keyless_insert') OR empties AS destructive,
        left(sha256(
            run_id || '|' || stream_id || '|' || batch_seq || '|' || if(salted, epoch, '') || '|' || payload_sha256
        ), 32) AS token
    FROM batch_deliveries JOIN sync_streams USING (stream_id))"""

_CHAIN_ID = "'^load_([0-9a-f]{32})_(0|[1-9][0-9]*)$'"
_CHAINED_JOBS = f"""(
    SELECT *, n < 64 AND n = row_number() OVER (PARTITION BY token ORDER BY n) - 1 AS walked
    FROM (
        SELECT
            *, nullif(regexp_extract(job_id, {_CHAIN_ID}, 1), '') AS token,
            try_cast(regexp_extract(job_id, {_CHAIN_ID}, 2) AS HUGEINT) AS n
        FROM {DISTINCT_JOBS}))"""

LOAD_CHAIN_STATE = f"""
SELECT
    token, (count(*) FILTER (walked))::INTEGER AS next_index,
    CASE next_index WHEN 0 THEN 'empty' WHEN 64 THEN 'exhausted' ELSE last(
        CASE WHEN state <> 'DONE' THEN 'running' WHEN error_result IS NULL THEN 'committed' ELSE 'failed' END
        ORDER BY n) FILTER (walked) END AS chain_state,
    last(job_id ORDER BY n) FILTER (walked) AS last_job_id,
    count(*) FILTER (NOT walked) AS ignored_jobs
FROM {_CHAINED_JOBS}
WHERE token IS NOT NULL
GROUP BY token"""

CLASSIFY_JOB_FAILURES = f"""
SELECT job_id, http_code, NOT heals AND {_CLIENT_ERROR} AS permanent, if(heals, 'reason', 'status') AS decided_by
FROM (SELECT *, list_has_any({_REASONS}, {_TRANSIENT}) IS TRUE AS heals FROM {DISTINCT_JOBS} WHERE {_FAILED})"""

CLASSIFY_WRITE_ERRORS = f"""
SELECT error_id, error_kind, CASE error_kind
    WHEN 'auth' THEN true
    WHEN 'api' THEN list_has_any(reasons, {_TRANSIENT}) IS NOT TRUE AND {_CLIENT_ERROR}
    WHEN 'database' THEN
        list_has_any(class_names, ['ProgrammingError', 'NotSupportedError', 'IntegrityError', 'DataError'])
    WHEN 'encode' THEN list_contains(class_names, 'MemoryError') IS NOT TRUE
    WHEN 'refresh' THEN CASE
        WHEN flagged_transient THEN false
        WHEN oauth_error <> '' THEN list_contains({_FATAL_CODES}, oauth_error)
        ELSE len(list_filter({_FATAL_CODES}, lambda code: contains(message, code))) > 0 END
    END IS TRUE AS permanent
FROM (SELECT DISTINCT * FROM write_errors)"""

LOAD_DECISION = f"""
SELECT
    delivery_id, destructive,
    CASE
        WHEN row_count = 0 THEN if(empties, 'truncate_only', 'skip')
        WHEN chain_state = 'exhausted' THEN 'refuse'
        WHEN chain_state = 'running' THEN 'wait'
        WHEN destructive THEN 'prepare_and_submit'
        WHEN chain_state = 'committed' THEN 'skip'
        WHEN chain_state = 'failed' AND permanent THEN 'stop'
        ELSE 'submit' END AS action,
    CASE
        WHEN action LIKE '%submit' THEN 'load_' || token || '_' || coalesce(next_index, 0)
        WHEN action = 'wait' THEN last_job_id END AS job_id
FROM {TOKENED_DELIVERIES}
LEFT JOIN ({LOAD_CHAIN_STATE}) USING (token)
LEFT JOIN ({CLASSIFY_JOB_FAILURES}) failure ON failure.job_id = last_job_id"""

RECONCILE_LOADS = f"""
WITH expected AS (
    SELECT token, delivery_id, destructive, (
        SELECT count(*) FROM batch_records r WHERE r.delivery_id = d.delivery_id AND r.stream_id = d.stream_id
    ) AS expected_rows
    FROM {TOKENED_DELIVERIES} d
    WHERE token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY delivery_id) = 1
), loaded AS (
    SELECT token, count(*) AS jobs, last(output_rows ORDER BY n) AS loaded_rows
    FROM {_CHAINED_JOBS} WHERE token IS NOT NULL AND {_COMMITTED} GROUP BY token
)
SELECT token, delivery_id, expected_rows, coalesce(jobs, 0) AS commits, loaded_rows, CASE
    WHEN delivery_id IS NULL THEN 'unexpected'
    WHEN expected_rows = 0 AND commits = 0 THEN 'empty'
    WHEN commits = 0 THEN 'missing'
    WHEN commits > 1 AND NOT destructive THEN 'doubled'
    WHEN loaded_rows IS NULL THEN 'uncounted'
    WHEN loaded_rows < expected_rows THEN 'short'
    WHEN loaded_rows > expected_rows THEN 'surplus'
    ELSE 'ok' END AS verdict
FROM expected FULL JOIN loaded USING (token)"""

RETRY_OUTCOMES = f"""
SELECT
    f.error_result, f.http_code, permanent, count(*) AS failed_jobs, count(r.job_id) AS retried_jobs,
    count(*) FILTER (r.state = 'DONE' AND r.error_result IS NULL) AS healed_jobs
FROM {_CHAINED_JOBS} f
JOIN ({CLASSIFY_JOB_FAILURES}) c ON c.job_id = f.job_id
LEFT JOIN {_CHAINED_JOBS} r ON r.token = f.token AND r.n = f.n + 1 AND r.n < 64
WHERE f.n < 64
GROUP BY 1, 2, 3"""

CHAIN_ANOMALIES = f"""
SELECT job_id, token, CASE
    WHEN token IS NULL THEN 'no_chain'
    WHEN n >= 64 THEN 'over_cap'
    WHEN NOT walked THEN 'behind_gap'
    WHEN state <> 'DONE' AND n < 63 AND lead(n) OVER (PARTITION BY token ORDER BY n) = n + 1 THEN 'live_not_last'
    END AS anomaly, {_COMMITTED} AS committed
FROM {_CHAINED_JOBS}
QUALIFY anomaly IS NOT NULL"""

LATE_COMMIT_AFTER_TRUNCATE = f"""
SELECT delivery_id, job_id, stream_id, sent_at, ended_at, output_rows AS stray_rows
FROM {TOKENED_DELIVERIES} d JOIN {_CHAINED_JOBS} j
    ON j.table_catalog = coalesce(nullif(d.table_catalog, ''), d.default_catalog)
    AND j.table_schema = d.table_schema AND j.table_name = d.table_name
WHERE empties AND {_COMMITTED} AND created_at < sent_at AND ended_at > sent_at AND j.token IS DISTINCT FROM d.token"""

SUBMIT_CONFLICT_ACTIONS = f"""
SELECT
    error_id, delivery_id, CASE WHEN token IS NULL THEN 'fail' WHEN destructive THEN 'retry' ELSE 'attach' END AS action
FROM (SELECT DISTINCT * FROM write_errors) LEFT JOIN {TOKENED_DELIVERIES} USING (delivery_id)
WHERE error_kind = 'api' AND http_code = 409"""

DAILY_LOAD_USAGE = f"""
SELECT
    table_catalog, {to_utc_timestamp_sql("created_at")}::DATE AS load_date, count(*) AS job_count,
    count(*) FILTER ({_COMMITTED}) AS committed_jobs,
    count(*) FILTER ({_FAILED}) AS failed_jobs,
    count(*) FILTER ({_FAILED} AND list_has_any({_REASONS}, ['rateLimitExceeded', 'quotaExceeded'])) AS throttled_jobs,
    coalesce(sum(j.input_bytes), 0)::BIGINT AS input_bytes,
    coalesce(sum(j.input_bytes) FILTER ({_FAILED}), 0)::BIGINT AS wasted_bytes,
    coalesce(sum(output_rows) FILTER ({_COMMITTED}), 0)::BIGINT AS loaded_rows
FROM {DISTINCT_JOBS} j
GROUP BY 1, 2"""

DATASET_LOCATIONS = f"""
SELECT *, job_location NOT IN ('US', 'EU') AS must_be_named FROM (
    SELECT
        table_catalog, table_schema,
        last(job_location ORDER BY created_at, job_location) FILTER (job_location IS NOT NULL) AS job_location,
        count(*) AS job_count, count(*) - count(j.job_location) AS unlocated_jobs
    FROM {DISTINCT_JOBS} j
    GROUP BY table_catalog, table_schema)"""

OVERLAPPING_LOADS = f"""
WITH used AS (SELECT * FROM {DISTINCT_JOBS} WHERE ended_at > created_at), starts AS (
    SELECT {TABLE_KEY}, a.job_id, a.created_at, count(*) AS active
    FROM used a JOIN used b USING ({TABLE_KEY})
    WHERE b.created_at <= a.created_at AND a.created_at < b.ended_at
    GROUP BY ALL
)
SELECT
    {TABLE_KEY}, max(active) AS peak_jobs, first(created_at ORDER BY active DESC, created_at) AS first_peak_at,
    count(*) AS job_count
FROM starts
GROUP BY ALL
HAVING peak_jobs > 1"""
