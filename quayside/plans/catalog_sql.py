"""DuckDB SQL equivalents of the jobs in ``catalog``."""

from quayside.plans.column_types_sql import (
    MAP_TYPES_READ,
    MAP_TYPES_WRITE,
    to_canonical_sql,
)
from quayside.plans.common_sql import TABLE_KEY, DISTINCT_JOBS, json_of

_TABLES = "(SELECT DISTINCT * FROM catalog_tables)"
_COLUMNS = f"(SELECT DISTINCT * FROM catalog_columns JOIN ({MAP_TYPES_READ}) USING ({TABLE_KEY}, column_name))"
_DECLARED = f"(SELECT * FROM endpoint_columns JOIN ({MAP_TYPES_WRITE}) USING ({TABLE_KEY}, column_name))"


def _quote_identifier(name: str) -> str:
    return f"'`' || replace({name}, '`', '``') || '`'"


LIST_DATASETS = f"""
SELECT
    table_catalog, table_schema,
    count(*) FILTER (table_type = 'BASE TABLE') AS base_tables,
    count(*) FILTER (table_type IN ('VIEW', 'MATERIALIZED VIEW')) AS views,
    count(*) - base_tables - views AS other_tables,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
    max(created_at) AS newest_created_at
FROM {_TABLES}
WHERE table_schema <> 'INFORMATION_SCHEMA'
GROUP BY table_catalog, table_schema"""

DISCOVER_ENDPOINTS = f"""
WITH described AS (
    SELECT
        {TABLE_KEY}, count(*) AS total, count(*) FILTER (NOT mapped) AS unmapped,
        list(
            {{'name': column_name, 'type': canonical_type, 'nullable': is_nullable <> 'NO'}}
            ORDER BY ordinal_position, column_name) AS items
    FROM {_COLUMNS} GROUP BY ALL
), keyed AS (
    SELECT {TABLE_KEY}, list(column_name ORDER BY ordinal_position, column_name) AS names
    FROM (SELECT DISTINCT * FROM catalog_keys) WHERE constraint_type = 'PRIMARY KEY' GROUP BY ALL
)
SELECT
    {TABLE_KEY}, table_type,
    coalesce({json_of("items")}, '[]') AS columns_json, coalesce({json_of("names")}, '[]') AS primary_key_json,
    coalesce(total, 0) AS column_count, coalesce(unmapped, 0) AS unmapped_columns
FROM {_TABLES} LEFT JOIN described USING ({TABLE_KEY}) LEFT JOIN keyed USING ({TABLE_KEY})
WHERE table_schema <> 'INFORMATION_SCHEMA'"""

DEFINE_DESTINATION_TABLES = f"""
SELECT
    {TABLE_KEY},
    concat_ws('.', {_quote_identifier("table_catalog")}, {_quote_identifier("table_schema")}, {_quote_identifier("table_name")}) AS qualified_name,
    CASE WHEN count(d.error) = 0 THEN string_agg(
        {_quote_identifier("column_name")} || ' ' || native_type || if(required, ' NOT NULL', ''), ', '
        ORDER BY ordinal_position, column_name) END AS column_list,
    CASE WHEN count(d.error) = 0 THEN 'PRIMARY KEY (' || string_agg(
        {_quote_identifier("column_name")}, ', ' ORDER BY key_position, column_name
    ) FILTER (key_position IS NOT NULL) || ') NOT ENFORCED' END AS key_clause,
    first(column_name ORDER BY ordinal_position, column_name) FILTER (d.error IS NOT NULL) AS failed_column,
    first(d.error ORDER BY ordinal_position, column_name) FILTER (d.error IS NOT NULL) AS error
FROM {_DECLARED} d
GROUP BY {TABLE_KEY}"""

SCHEMA_DRIFT = f"""
SELECT * FROM (
    SELECT
        {TABLE_KEY}, column_name,
        CASE
            WHEN c.ordinal_position IS NULL THEN 'missing'
            WHEN d.ordinal_position IS NULL THEN 'extra'
            WHEN native_type IS NULL THEN 'unrenderable'
            WHEN NOT mapped OR c.canonical_type <> {to_canonical_sql("native_type")} THEN 'type'
            WHEN (required IS TRUE) <> (is_nullable = 'NO') THEN 'nullability' END AS drift,
        native_type AS expected_type, data_type AS actual_type
    FROM {_DECLARED} d FULL JOIN {_COLUMNS} c USING ({TABLE_KEY}, column_name))
SEMI JOIN (SELECT {TABLE_KEY} FROM endpoint_columns INTERSECT SELECT {TABLE_KEY} FROM catalog_columns) USING ({TABLE_KEY})
WHERE drift IS NOT NULL"""

KEY_DRIFT = f"""
WITH declared AS (SELECT {TABLE_KEY}, column_name FROM endpoint_columns WHERE key_position IS NOT NULL),
actual AS (SELECT {TABLE_KEY}, column_name FROM catalog_keys WHERE constraint_type = 'PRIMARY KEY')
SELECT * FROM (
    SELECT *, 'missing' AS drift FROM (FROM declared EXCEPT FROM actual)
    UNION ALL SELECT *, 'extra' FROM (FROM actual EXCEPT FROM declared))
SEMI JOIN (SELECT {TABLE_KEY} FROM endpoint_columns INTERSECT SELECT {TABLE_KEY} FROM catalog_tables) USING ({TABLE_KEY})"""

SHARED_DESTINATIONS = f"""
SELECT
    {TABLE_KEY}, count(*) AS stream_count, count(*) FILTER (write_mode = 'truncate_insert') AS refreshing_streams,
    min(stream_id) AS first_stream_id
FROM (SELECT * REPLACE (coalesce(nullif(table_catalog, ''), default_catalog) AS table_catalog) FROM sync_streams)
WHERE table_catalog <> '' AND table_schema <> ''
GROUP BY ALL
HAVING stream_count > 1"""

DESTINATION_PREFLIGHT = """
SELECT stream_id, resolved_catalog, CASE
    WHEN coalesce(s.table_schema, '') = '' THEN 'no_dataset'
    WHEN resolved_catalog IS NULL THEN 'no_catalog'
    WHEN count(t.table_name) = 0 THEN 'dataset_missing'
    WHEN NOT bool_or(t.table_name = s.table_name) THEN 'table_missing'
    WHEN NOT bool_or(t.table_name = s.table_name AND table_type = 'BASE TABLE') THEN 'not_a_table'
    ELSE 'ready' END AS verdict
FROM (
    SELECT *, coalesce(nullif(table_catalog, ''), nullif(default_catalog, '')) AS resolved_catalog FROM sync_streams) s
LEFT JOIN catalog_tables t ON t.table_catalog = resolved_catalog AND t.table_schema = s.table_schema
GROUP BY stream_id, resolved_catalog, s.table_schema"""

_BAD_NESTED = r"""regexp_matches(canonical_type, '^ *(Struct|Map|\w*List)<') AND (
    regexp_matches(canonical_type, '\b(Duration|Interval|Union) *[(<,>]|Map< *(Struct|Map|\w*List)<|[<,:] *[,>]')
    OR len(string_split(canonical_type, '<')) <> len(string_split(canonical_type, '>')))"""

STREAM_READINESS = f"""
SELECT
    stream_id, write_mode,
    CASE
        WHEN write_mode NOT IN ('append', 'truncate_insert', 'upsert', 'keyless_insert') THEN 'unknown_mode'
        WHEN verdict <> 'ready' THEN verdict
        WHEN keyed IS NULL THEN 'undeclared'
        WHEN unloadable > 0 THEN 'unloadable_type'
        WHEN write_mode = 'upsert' AND NOT keyed THEN 'no_key'
        WHEN drifted > 0 THEN 'schema_drift'
        WHEN unfilled > 0 THEN 'unfilled_column' END AS blocker,
    coalesce(unloadable, 0) AS unloadable_columns, coalesce(drifted, 0) AS drifted_columns,
    coalesce(unfilled, 0) AS unfilled_columns
FROM (
    SELECT * REPLACE (resolved_catalog AS table_catalog)
    FROM sync_streams JOIN ({DESTINATION_PREFLIGHT}) USING (stream_id))
LEFT JOIN (
    SELECT
        {TABLE_KEY}, count(*) FILTER (native_type IS NULL OR {_BAD_NESTED}) AS unloadable,
        bool_or(key_position IS NOT NULL) AS keyed
    FROM {_DECLARED} GROUP BY ALL) USING ({TABLE_KEY})
LEFT JOIN (
    SELECT {TABLE_KEY}, count(*) AS drifted FROM ({SCHEMA_DRIFT}) WHERE drift IN ('missing', 'type') GROUP BY ALL
) USING ({TABLE_KEY})
LEFT JOIN (
    SELECT {TABLE_KEY}, count(DISTINCT column_name) AS unfilled
    FROM catalog_columns ANTI JOIN endpoint_columns USING ({TABLE_KEY}, column_name)
    WHERE is_nullable = 'NO' GROUP BY ALL
) USING ({TABLE_KEY})"""

ORPHAN_STAGE_TABLES = f"""
SELECT
    {TABLE_KEY}, target_name,
    EXISTS (
        SELECT 1 FROM catalog_tables t
        WHERE (t.table_catalog, t.table_schema, t.table_name) = (s.table_catalog, s.table_schema, s.target_name)
    ) AS target_exists,
    size_bytes, coalesce(jobs, 0) AS job_count, coalesce(all_done, true) AS droppable
FROM (
    SELECT *, left(table_name, -24) AS target_name FROM {_TABLES}
    WHERE regexp_full_match(table_name, '(?s).+__stage_[0-9a-f]{{16}}')) s
LEFT JOIN (SELECT {TABLE_KEY}, count(*) AS jobs, bool_and(state = 'DONE') AS all_done FROM {DISTINCT_JOBS} GROUP BY ALL)
USING ({TABLE_KEY})"""
