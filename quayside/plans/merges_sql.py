"""DuckDB reference queries for the expected output of the jobs in ``merges``."""

from quayside.plans.common_sql import (
    DEDUPLICATED_DELIVERY_ROWS,
    RECORDS,
    ROW_COLUMNS,
    VALUE_COLUMNS,
)
from quayside.plans.loads_sql import REFRESH_LOAD

MERGE_COLLAPSED_BACKLOG = f"""
WITH source AS (
    SELECT {ROW_COLUMNS} FROM {RECORDS} WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stream_id, record_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC, row_no DESC) = 1
    UNION ALL
    SELECT DISTINCT {ROW_COLUMNS} FROM {RECORDS} WHERE record_id IS NULL
)
SELECT source.* FROM target_rows JOIN source USING (stream_id, record_id)
UNION ALL SELECT {ROW_COLUMNS} FROM target_rows ANTI JOIN source USING (stream_id, record_id)
UNION ALL SELECT {ROW_COLUMNS} FROM source ANTI JOIN target_rows USING (stream_id, record_id)"""

MERGE_PARTIAL_UPDATE = f"""
WITH source AS (
    SELECT {ROW_COLUMNS} FROM {RECORDS}
    QUALIFY account_id IS NULL OR record_id IS NULL
        OR row_number() OVER (PARTITION BY stream_id, account_id, record_id ORDER BY delivery_id DESC, row_no DESC) = 1
)
SELECT stream_id, record_id, account_id, s.status, t.amount, t.note, t.tags, s.updated_at
FROM target_rows t JOIN source s USING (stream_id, account_id, record_id)
UNION ALL SELECT {ROW_COLUMNS} FROM target_rows ANTI JOIN source USING (stream_id, account_id, record_id)
UNION ALL SELECT {ROW_COLUMNS} FROM source ANTI JOIN target_rows USING (stream_id, account_id, record_id)"""

MERGE_MULTI_MATCH_KEYS = """
WITH mentions AS (
    SELECT
        delivery_id, record_id, stream_id, count(*) AS batch_rows,
        row_number() OVER (PARTITION BY stream_id, record_id ORDER BY sent_at, delivery_id) > 1 AS delivered_before
    FROM batch_records JOIN batch_deliveries USING (delivery_id, stream_id)
    WHERE record_id IS NOT NULL
    GROUP BY delivery_id, record_id, stream_id, sent_at
), held AS (SELECT stream_id, record_id, count(*) AS n FROM target_rows GROUP BY ALL)
SELECT
    delivery_id, record_id, stream_id, batch_rows, coalesce(n, 0) AS held_rows, delivered_before,
    n IS NOT NULL OR delivered_before AS would_fail
FROM mentions LEFT JOIN held USING (stream_id, record_id)
WHERE batch_rows > 1"""

MERGE_PREVIEW = f"""
WITH compared AS (
    SELECT r.delivery_id, r.stream_id, r.row_no, CASE
        WHEN r.record_id IS NULL THEN 'null_key'
        WHEN count(t.record_id) = 0 THEN 'new'
        WHEN bool_and(r.content IS NOT DISTINCT FROM t.content) THEN 'unchanged'
        ELSE 'changed' END AS kind
    FROM (SELECT *, struct_pack({VALUE_COLUMNS}) AS content FROM {RECORDS}) r
    LEFT JOIN (SELECT *, struct_pack({VALUE_COLUMNS}) AS content FROM target_rows) t
        ON r.stream_id = t.stream_id AND r.record_id = t.record_id
    GROUP BY r.delivery_id, r.stream_id, r.row_no, r.record_id
)
SELECT
    delivery_id, stream_id,
    count(*) FILTER (kind = 'null_key') AS null_key_rows,
    count(*) FILTER (kind = 'new') AS new_rows,
    count(*) FILTER (kind = 'changed') AS changed_rows,
    count(*) FILTER (kind = 'unchanged') AS unchanged_rows
FROM batch_deliveries LEFT JOIN compared USING (delivery_id, stream_id)
GROUP BY ALL"""

KEY_AUDIT = f"""
SELECT
    stream_id, record_id, count(*) AS row_count, count(DISTINCT struct_pack({VALUE_COLUMNS})) AS versions,
    CASE WHEN record_id IS NULL THEN 'null_key' WHEN versions = 1 THEN 'copies' ELSE 'conflict' END AS problem
FROM target_rows
GROUP BY stream_id, record_id
HAVING record_id IS NULL OR count(*) > 1"""

REPAIR_DUPLICATE_KEYS = f"""
SELECT {ROW_COLUMNS} FROM target_rows
QUALIFY record_id IS NULL OR row_number() OVER (
    PARTITION BY stream_id, record_id
    ORDER BY updated_at DESC NULLS LAST, account_id DESC NULLS LAST, status DESC NULLS LAST,
        amount DESC NULLS LAST, note DESC NULLS LAST, tags DESC NULLS LAST) = 1"""

STALE_OVERWRITE_AUDIT = f"""
WITH sent AS {DEDUPLICATED_DELIVERY_ROWS}
SELECT * FROM (
    SELECT delivery_id, row_no, stream_id, record_id, updated_at, greatest(
        (SELECT max(updated_at) FROM target_rows t WHERE t.stream_id = r.stream_id AND t.record_id = r.record_id),
        (SELECT max(updated_at) FROM sent e
            WHERE e.stream_id = r.stream_id AND e.record_id = r.record_id AND e.place < r.place)
    ) AS newest_before
    FROM sent r)
WHERE updated_at < newest_before"""

REFRESH_DIFF = f"""
WITH copies AS (
    SELECT {ROW_COLUMNS}, count(*) FILTER (side = 'before') AS b, count(*) FILTER (side = 'after') AS a
    FROM (SELECT {ROW_COLUMNS}, 'before' AS side FROM target_rows UNION ALL SELECT *, 'after' FROM ({REFRESH_LOAD}))
    GROUP BY ALL
)
SELECT
    stream_id, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after, sum(least(a, b))::BIGINT AS kept_rows,
    rows_after - kept_rows AS added_rows, rows_before - kept_rows AS removed_rows, rows_after = 0 AS emptied
FROM copies
GROUP BY stream_id"""
