"""DuckDB SQL equivalents of the jobs in ``deliveries``."""

from quayside.plans.common_sql import DEDUPLICATED_DELIVERIES, VALUE_COLUMNS
from quayside.plans.history_sql import CLASSIFY_WRITE_ERRORS, TOKENED_DELIVERIES

_RECEIVED_COUNTS = "(SELECT delivery_id, stream_id, count(*) AS received FROM batch_records GROUP BY ALL)"
_REFRESH_DELIVERIES = """(
    SELECT *, count(*) FILTER (batch_seq = 1) OVER (PARTITION BY stream_id ORDER BY sent_at, delivery_id) AS epoch_no
    FROM batch_deliveries JOIN sync_streams USING (stream_id)
    WHERE write_mode = 'truncate_insert')"""

REPLAY_MISMATCHES = f"""
WITH contents AS (
    SELECT delivery_id, stream_id, count(*) AS n, list_sort(list(struct_pack(record_id, {VALUE_COLUMNS}))) AS content
    FROM batch_records GROUP BY ALL
)
SELECT
    d.delivery_id, d.stream_id, f.delivery_id AS first_delivery_id,
    coalesce(own.n, 0) AS record_count, coalesce(original.n, 0) AS first_record_count
FROM batch_deliveries d JOIN {DEDUPLICATED_DELIVERIES} f USING (stream_id, run_id, batch_seq, payload_sha256)
LEFT JOIN contents own ON (own.delivery_id, own.stream_id) = (d.delivery_id, d.stream_id)
LEFT JOIN contents original ON (original.delivery_id, original.stream_id) = (f.delivery_id, f.stream_id)
WHERE own.content IS DISTINCT FROM original.content"""

SOURCE_FRESHNESS = """
SELECT
    stream_id, write_mode, max(sent_at) AS last_sent_at, max(updated_at) AS newest_updated_at,
    (epoch_us((SELECT max(sent_at) FROM batch_deliveries)) - epoch_us(last_sent_at)) // 3600000000 AS silent_hours
FROM sync_streams LEFT JOIN batch_deliveries USING (stream_id) LEFT JOIN batch_records USING (delivery_id, stream_id)
GROUP BY stream_id, write_mode"""

DELIVERY_COMPLETENESS = f"""
SELECT delivery_id, stream_id, row_count AS declared_rows, coalesce(received, 0) AS received_rows, CASE
    WHEN run_id IS NULL THEN 'unlogged'
    WHEN declared_rows IS NULL THEN 'uncounted'
    WHEN received_rows < declared_rows THEN 'short'
    WHEN received_rows > declared_rows THEN 'surplus'
    ELSE 'complete' END AS verdict
FROM batch_deliveries FULL JOIN {_RECEIVED_COUNTS} USING (delivery_id, stream_id)"""

LOAD_TOKEN = f"SELECT delivery_id, salted, token FROM {TOKENED_DELIVERIES}"

TRUNCATE_EPOCHS = f"""
SELECT
    delivery_id, stream_id, epoch_no,
    CASE
        WHEN batch_seq = 1 THEN if(received IS NULL, 'truncate_only', 'truncate_and_load')
        WHEN row_number() OVER (
            PARTITION BY stream_id, epoch_no, run_id, batch_seq, payload_sha256 ORDER BY sent_at, delivery_id) > 1
            THEN 'skip'
        ELSE 'append' END AS action,
    epoch_no < max(epoch_no) OVER (PARTITION BY stream_id) AS superseded
FROM {_REFRESH_DELIVERIES} LEFT JOIN {_RECEIVED_COUNTS} USING (delivery_id, stream_id)"""

REFRESH_DOUBLE_LOADS = f"""
SELECT
    first(delivery_id ORDER BY sent_at, delivery_id) AS first_delivery_id, stream_id, epoch_no, run_id, batch_seq,
    count(DISTINCT epoch) + count(*) FILTER (epoch IS NULL) AS loads
FROM {_REFRESH_DELIVERIES}
WHERE batch_seq > 1
GROUP BY stream_id, epoch_no, run_id, batch_seq, payload_sha256
HAVING loads > 1"""

BATCH_SEQUENCE_GAPS = """
SELECT
    stream_id, run_id,
    lag(batch_seq, 1, 0) OVER (PARTITION BY stream_id, run_id ORDER BY batch_seq) + 1 AS first_missing,
    batch_seq - 1 AS last_missing
FROM (SELECT DISTINCT stream_id, run_id, batch_seq FROM batch_deliveries WHERE batch_seq >= 1)
QUALIFY first_missing <= last_missing"""

RUN_SUMMARY = f"""
WITH runs AS (
    SELECT
        stream_id, run_id, count(*) AS deliveries, count(DISTINCT batch_seq) AS batches,
        count(*) - count(DISTINCT (batch_seq, payload_sha256)) AS replays,
        count(DISTINCT batch_seq) FILTER (payloads > 1) AS changed_batches,
        min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM (
        SELECT *, count(DISTINCT payload_sha256) OVER (PARTITION BY stream_id, run_id, batch_seq) AS payloads
        FROM batch_deliveries)
    GROUP BY ALL
), failures AS (
    SELECT stream_id, run_id, count(*) AS total, count(*) FILTER (permanent) AS lasting
    FROM ({CLASSIFY_WRITE_ERRORS})
    JOIN (SELECT DISTINCT error_id, delivery_id FROM write_errors) USING (error_id)
    JOIN batch_deliveries USING (delivery_id)
    GROUP BY ALL
)
SELECT runs.*, coalesce(total, 0) AS error_count, coalesce(lasting, 0) AS permanent_errors
FROM runs LEFT JOIN failures USING (stream_id, run_id)"""
