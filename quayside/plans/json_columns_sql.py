"""DuckDB reference queries for the jobs in ``json_columns``."""

from quayside.plans.common_sql import (
    format_iso_timestamp,
    json_of,
    to_utc_timestamp_sql,
)


def _format_iso_instant(timestamp_expr: str) -> str:
    return f"{format_iso_timestamp(to_utc_timestamp_sql(timestamp_expr))} || '+00:00'"


def _transform_map_keys(map_expr: str, key_expr: str) -> str:
    return f"map_from_entries(list_transform(map_entries({map_expr}), lambda e: {{'k': {key_expr}, 'v': e.value}}))"


def _build_json_query(name: str, fields: str) -> str:
    subquery = f"SELECT shipment_id, CASE WHEN {name} IS NOT NULL THEN struct_pack({fields}) END AS cell FROM shipments"
    return f"SELECT shipment_id, {json_of('cell')} AS {name} FROM ({subquery})"


JSON_STRUCT = f"SELECT shipment_id, {json_of('recipient')} AS recipient FROM shipments"

JSON_ARRAY = f"SELECT shipment_id, {json_of('parcels')} AS parcels FROM shipments"

JSON_MAP = f"SELECT shipment_id, {json_of('attrs')} AS attrs FROM shipments"

JSON_MAP_TYPED_KEYS = _build_json_query(
    "tallies",
    f"""
    by_leg := {_transform_map_keys("tallies.by_leg", "e.key::VARCHAR")},
    by_flag := {_transform_map_keys("tallies.by_flag", "if(e.key, 'True', 'False')")},
    by_day := {_transform_map_keys("tallies.by_day", "e.key::VARCHAR")},
    by_time := {_transform_map_keys("tallies.by_time", _format_iso_instant("e.key"))}""",
)

JSON_TEMPORAL = _build_json_query(
    "timeline",
    f"""
    due := timeline.due::VARCHAR,
    booked := {format_iso_timestamp("timeline.booked")},
    scans := list_transform(timeline.scans, lambda s: {_format_iso_instant("s")})""",
)

JSON_DECIMAL_BINARY = _build_json_query(
    "customs", "duty := customs.duty::VARCHAR, seal := to_base64(customs.seal)"
)

JSON_KEY_FAILURES = """
WITH headers AS (
    SELECT shipment_id, unnest(headers).key AS key, generate_subscripts(headers, 1) AS n FROM shipments
), bands AS (
    SELECT shipment_id, unnest(map_keys(rate_bands)) AS key, generate_subscripts(map_keys(rate_bands), 1) AS n
    FROM shipments
)
SELECT shipment_id, column_name, n::INTEGER AS entry_no, problem FROM (
    SELECT shipment_id, 'headers' AS column_name, n, CASE
        WHEN key IS NULL THEN 'null_key'
        WHEN n > min(n) OVER (PARTITION BY shipment_id, key) THEN 'repeated_key' END AS problem
    FROM headers
    UNION ALL
    SELECT shipment_id, 'rate_bands', n, CASE
        WHEN NOT isfinite(key) THEN 'nonfinite_key'
        WHEN n > min(n) OVER (PARTITION BY shipment_id, key) THEN 'repeated_key' END
    FROM bands)
WHERE problem IS NOT NULL"""

JSON_READ_BACK = r"""
WITH parsed AS (
    SELECT stream_id, record_id, CASE WHEN regexp_full_match(
        regexp_replace(tags, '"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"', 'null', 'g'),
        '[ \t\n\r]*\[[ \t\n\r]*(null[ \t\n\r]*(,[ \t\n\r]*null[ \t\n\r]*)*)?\][ \t\n\r]*'
    ) THEN from_json(tags, '["VARCHAR"]') END AS items
    FROM target_rows
)
SELECT stream_id, record_id, generate_subscripts(items, 1)::INTEGER AS element_no, unnest(items) AS tag FROM parsed"""
