"""DuckDB SQL equivalents of the ``streams`` jobs' results after all input has been processed."""

from quayside.plans.casting_sql import RAW_RECORDS_LOAD
from quayside.plans.common_sql import (
    DEDUPLICATED_DELIVERY_ROWS,
    RECORDS,
    ROW_COLUMNS,
    to_utc_timestamp_sql,
)
from quayside.plans.history_sql import CLASSIFY_WRITE_ERRORS, LOAD_CHAIN_STATE
from quayside.plans.loads_sql import APPEND_LOAD, REFRESH_LOAD, SYNC_ALL_STREAMS

STREAM_APPEND = APPEND_LOAD

STREAM_REFRESH = REFRESH_LOAD

STREAM_SYNC_RESTART = SYNC_ALL_STREAMS

STREAM_CHAIN_STATE = LOAD_CHAIN_STATE

STREAM_UPSERT = f"""
WITH winners AS (
    SELECT {ROW_COLUMNS} FROM {DEDUPLICATED_DELIVERY_ROWS}
    QUALIFY record_id IS NULL
        OR row_number() OVER (PARTITION BY stream_id, record_id ORDER BY place DESC, row_no DESC) = 1
)
SELECT winners.* FROM winners LEFT JOIN target_rows USING (stream_id, record_id)
UNION ALL
SELECT {ROW_COLUMNS} FROM target_rows ANTI JOIN winners USING (stream_id, record_id)"""

STREAM_KEYLESS_INSERT = f"""
SELECT {ROW_COLUMNS} FROM target_rows UNION ALL (SELECT {ROW_COLUMNS} FROM {RECORDS} EXCEPT SELECT {ROW_COLUMNS} FROM target_rows)"""

STREAM_RAW_UPSERT = f"""
SELECT stream_id, record_id, message_id, amount, paid, due_on, updated_at, extra
FROM ({RAW_RECORDS_LOAD})
QUALIFY row_number() OVER (
    PARTITION BY stream_id, record_id ORDER BY updated_at DESC NULLS LAST, message_id DESC) = 1"""

STREAM_FAILURE_COUNTS = f"""
SELECT
    date_trunc('hour', {to_utc_timestamp_sql("raised_at")}) AT TIME ZONE 'UTC' AS hour_start,
    coalesce(error_kind, 'unknown') AS error_kind,
    count(*) FILTER (permanent) AS permanent_errors, count(*) FILTER (NOT permanent) AS retryable_errors
FROM ({CLASSIFY_WRITE_ERRORS}) JOIN (SELECT DISTINCT error_id, raised_at FROM write_errors) USING (error_id)
GROUP BY 1, 2"""
