"""DuckDB reference queries for the expected output of the jobs in ``loads``."""

from quayside.plans.catalog_sql import DESTINATION_PREFLIGHT
from quayside.plans.common_sql import (
    DEDUPLICATED_DELIVERIES,
    DEDUPLICATED_DELIVERY_ROWS,
    RECORDS,
    ROW_COLUMNS,
    VALUE_COLUMNS,
)
from quayside.plans.history_sql import LOAD_DECISION

APPEND_LOAD = f"SELECT {ROW_COLUMNS} FROM target_rows UNION ALL SELECT {ROW_COLUMNS} FROM {DEDUPLICATED_DELIVERY_ROWS}"

_SINCE_LAST_TRUNCATE = """(
    SELECT * FROM batch_deliveries d
    WHERE NOT EXISTS (
        SELECT 1 FROM batch_deliveries e
        WHERE e.stream_id = d.stream_id AND e.batch_seq = 1
            AND (e.sent_at, e.delivery_id) > (d.sent_at, d.delivery_id)))"""

REFRESH_LOAD = f"""
SELECT {ROW_COLUMNS} FROM target_rows
WHERE stream_id NOT IN (SELECT stream_id FROM batch_deliveries WHERE batch_seq = 1)
UNION ALL
SELECT {ROW_COLUMNS}
FROM {RECORDS} JOIN (
    SELECT * FROM {_SINCE_LAST_TRUNCATE}
    QUALIFY row_number() OVER (
        PARTITION BY stream_id, run_id, batch_seq, payload_sha256 ORDER BY sent_at, delivery_id) = 1
) USING (delivery_id, stream_id)"""

# Flag each delivered row as matched (its key exists at merge time) and ambiguous (a multi-match that fails the merge).
_MATCHED_ROWS = f"""(
    SELECT *, matched AND count(*) OVER (PARTITION BY delivery_id, record_id) > 1 AS ambiguous
    FROM (
        SELECT *, record_id IS NOT NULL AND (
            rank() OVER (PARTITION BY stream_id, record_id ORDER BY place) > 1
            OR EXISTS (SELECT 1 FROM target_rows t WHERE t.stream_id = r.stream_id AND t.record_id = r.record_id)
        ) AS matched
        FROM {DEDUPLICATED_DELIVERY_ROWS} r))"""

UPSERT_LOAD = f"""
WITH applied AS (
    SELECT * FROM {_MATCHED_ROWS}
    QUALIFY NOT bool_or(ambiguous) OVER (PARTITION BY stream_id ORDER BY sent_at, delivery_id)
), inserted AS (
    SELECT {ROW_COLUMNS} FROM target_rows UNION ALL SELECT {ROW_COLUMNS} FROM applied WHERE NOT matched
), last_update AS (
    SELECT {ROW_COLUMNS} FROM applied WHERE matched
    QUALIFY row_number() OVER (PARTITION BY stream_id, record_id ORDER BY place DESC) = 1
)
SELECT u.* FROM inserted JOIN last_update u USING (stream_id, record_id)
UNION ALL
SELECT * FROM inserted ANTI JOIN last_update USING (stream_id, record_id)"""

MERGE_INSERT_ONLY = f"SELECT {ROW_COLUMNS} FROM target_rows UNION ALL SELECT {ROW_COLUMNS} FROM {_MATCHED_ROWS} WHERE NOT matched"

KEYLESS_INSERT_LOAD = f"""
SELECT {ROW_COLUMNS} FROM (
    SELECT {ROW_COLUMNS}, NULL AS sent_at, NULL AS delivery_id FROM target_rows
    UNION ALL
    SELECT {ROW_COLUMNS}, sent_at, delivery_id FROM {RECORDS} JOIN batch_deliveries USING (delivery_id, stream_id))
QUALIFY rank() OVER (PARTITION BY stream_id, record_id, {VALUE_COLUMNS} ORDER BY sent_at NULLS FIRST, delivery_id) = 1"""

_CHECKED_STREAMS = f"""(
    SELECT stream_id, write_mode, CASE
        WHEN write_mode NOT IN ('append', 'truncate_insert', 'upsert', 'keyless_insert') THEN 'unknown_mode'
        ELSE nullif(verdict, 'ready') END AS refusal
    FROM sync_streams JOIN ({DESTINATION_PREFLIGHT}) USING (stream_id))"""

SYNC_ALL_STREAMS = f"""
WITH accepted AS (SELECT stream_id, write_mode FROM {_CHECKED_STREAMS} WHERE refusal IS NULL)
SELECT {ROW_COLUMNS} FROM target_rows ANTI JOIN accepted USING (stream_id)
UNION ALL
SELECT {ROW_COLUMNS} FROM (
    SELECT *, 'append' AS write_mode FROM ({APPEND_LOAD})
    UNION ALL SELECT *, 'truncate_insert' FROM ({REFRESH_LOAD})
    UNION ALL SELECT *, 'upsert' FROM ({UPSERT_LOAD})
    UNION ALL SELECT *, 'keyless_insert' FROM ({KEYLESS_INSERT_LOAD})
) JOIN accepted USING (stream_id, write_mode)"""

SYNC_REPORT = f"""
WITH stops AS (
    SELECT stream_id, 'upsert' AS write_mode, min(place) AS stop FROM {_MATCHED_ROWS} WHERE ambiguous GROUP BY stream_id
), placed AS (
    SELECT
        *, {{'sent': sent_at, 'id': delivery_id}} AS place,
        write_mode = 'truncate_insert' AND delivery_id NOT IN (SELECT delivery_id FROM {_SINCE_LAST_TRUNCATE}) AS wiped
    FROM batch_deliveries LEFT JOIN {_CHECKED_STREAMS} USING (stream_id) LEFT JOIN stops USING (stream_id, write_mode)
), outcomes AS (
    SELECT stream_id, delivery_id, CASE
        WHEN write_mode IS NULL OR refusal IS NOT NULL OR (stop IS NOT NULL AND place > stop) THEN 'pending'
        WHEN place = stop THEN 'failed'
        WHEN wiped THEN 'superseded'
        WHEN write_mode <> 'keyless_insert' AND row_number() OVER (
            PARTITION BY stream_id, run_id, batch_seq, payload_sha256, wiped ORDER BY place) > 1 THEN 'replay'
        ELSE 'applied' END AS outcome
    FROM placed
)
SELECT
    stream_id, write_mode,
    CASE
        WHEN write_mode IS NULL THEN 'unlisted'
        WHEN refusal IS NOT NULL THEN 'refused'
        WHEN bool_or(outcome = 'failed') THEN 'stopped'
        ELSE 'synced' END AS status,
    refusal,
    count(*) FILTER (outcome = 'applied') AS applied_deliveries,
    count(*) FILTER (outcome = 'replay') AS replay_deliveries,
    count(*) FILTER (outcome = 'superseded') AS superseded_deliveries,
    count(*) FILTER (outcome = 'pending') AS pending_deliveries,
    min(delivery_id) FILTER (outcome = 'failed') AS failed_delivery_id
FROM {_CHECKED_STREAMS} FULL JOIN outcomes USING (stream_id)
GROUP BY stream_id, write_mode, refusal"""

RESUME_APPEND_AFTER_STOP = f"""
SELECT delivery_id, row_no, job_id, {ROW_COLUMNS}
FROM {RECORDS}
JOIN {DEDUPLICATED_DELIVERIES} USING (delivery_id, stream_id)
JOIN sync_streams USING (stream_id)
JOIN ({LOAD_DECISION}) USING (delivery_id)
WHERE write_mode = 'append' AND action = 'submit'"""

COMPACT_APPENDED_LOADS = f"""
SELECT
    stream_id,
    count(*) AS row_count,
    count(*) - (SELECT count(*) FROM target_rows t WHERE t.stream_id = landed.stream_id) AS appended_rows,
    sum(amount) AS total_amount
FROM ({APPEND_LOAD}) landed
GROUP BY stream_id"""

PUBLISH_DESTINATIONS = f"""
WITH addresses AS (
    SELECT stream_id, coalesce(nullif(table_catalog, ''), default_catalog) AS table_catalog, table_schema, table_name
    FROM sync_streams SEMI JOIN (FROM ({SYNC_REPORT}) WHERE status IN ('synced', 'stopped')) USING (stream_id)),
early AS (FROM batch_deliveries WHERE sent_at < '2026-03-15 00:00:00+00'),
seen AS (
    SELECT 0 AS sync_no, * FROM target_rows
    UNION ALL BY NAME SELECT 1 AS sync_no, * FROM (WITH batch_deliveries AS (FROM early) FROM ({SYNC_ALL_STREAMS}))
    UNION ALL BY NAME SELECT 2 AS sync_no, * FROM ({SYNC_ALL_STREAMS}))
SELECT
    table_catalog, table_schema, table_name, sync_no, count(seen.stream_id) AS row_count,
    count(DISTINCT record_id) AS key_count, sum(amount) AS total_amount, max(updated_at) AS newest_updated_at
FROM (FROM addresses, (VALUES (0), (1), (2)) syncs(sync_no)) LEFT JOIN seen USING (stream_id, sync_no)
GROUP BY ALL"""
