"""DuckDB SQL equivalents of the jobs in ``extracts``."""

from quayside.plans.common_sql import (
    DEDUPLICATED_DELIVERY_ROWS,
    ROW_COLUMNS,
    format_iso_timestamp,
    json_of,
    to_utc_timestamp_sql,
)

_CURSOR = "TIMESTAMPTZ '2026-03-15 00:00:00+00'"

SCAN_TYPED = """
SELECT
    shipment_id, carrier, pieces::BIGINT AS pieces, freight, updated_at, timeline.due AS due, timeline.booked AS booked
FROM shipments
WHERE freight >= 100 AND carrier IS NOT NULL"""

READ_PAGE_KEYSET = f"""
SELECT
    shipment_id, (row_number() OVER (ORDER BY updated_at, shipment_id))::INTEGER AS row_no, updated_at, carrier, freight
FROM shipments
WHERE updated_at > {_CURSOR} OR (updated_at = {_CURSOR} AND shipment_id > 100)
QUALIFY row_no <= 100"""

READ_PAGE_OFFSET = """
SELECT
    o_orderkey, (row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey) - 200)::INTEGER AS row_no,
    o_orderdate, o_custkey, o_orderstatus, o_totalprice
FROM orders
QUALIFY row_no BETWEEN 1 AND 100"""

PAGED_TABLE_EXTRACT = f"""
SELECT
    shipment_id, n // 100 + 1 AS batch_seq, (n % 100 + 1)::INTEGER AS row_no, updated_at, carrier,
    pieces::BIGINT AS pieces, freight, {json_of("recipient")} AS recipient, {json_of("parcels")} AS parcels
FROM (SELECT *, row_number() OVER (ORDER BY shipment_id) - 1 AS n FROM shipments)"""

INCREMENTAL_EXTRACT = f"""
SELECT shipment_id, updated_at, carrier, freight, {json_of("attrs")} AS attrs, max(updated_at) OVER () AS next_cursor
FROM shipments
WHERE updated_at >= {_CURSOR}"""

EXPORT_BATCHES_PARQUET = f"""
SELECT delivery_id, row_no, run_id, batch_seq, {to_utc_timestamp_sql("sent_at")}::DATE AS sent_on, {ROW_COLUMNS} FROM {DEDUPLICATED_DELIVERY_ROWS}"""

EXPORT_NESTED_ORDERS = f"""
SELECT o_orderkey, o_custkey, {json_of("items")} AS lines
FROM orders LEFT JOIN (
    SELECT l_orderkey, list(
        struct_pack(l_linenumber, l_partkey, l_returnflag, l_shipdate := {format_iso_timestamp("l_shipdate")})
        ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_returnflag NULLS FIRST, l_shipdate NULLS FIRST
    ) AS items
    FROM lineitem GROUP BY l_orderkey
) ON l_orderkey = o_orderkey"""
