"""DuckDB SQL fragments shared by the queries of multiple jobs."""

TABLE_KEY = "table_catalog, table_schema, table_name"
VALUE_COLUMNS = "account_id, status, amount, note, tags, updated_at"
ROW_COLUMNS = f"stream_id, record_id, {VALUE_COLUMNS}"


def json_of(value: str) -> str:
    """Build a SQL expression that serializes a value to compact JSON with lowercase escapes; null stays null."""
    tokens = rf"regexp_extract_all(to_json({value})::VARCHAR, '\\u....|\\.|[^\\]+')"
    normalized_tokens = rf"list_transform({tokens}, lambda p: CASE WHEN p LIKE '\u%' THEN lower(p) ELSE p END)"
    return f"CASE WHEN {value} IS NOT NULL THEN array_to_string({normalized_tokens}, '') END"


def format_iso_timestamp(timestamp_ntz: str) -> str:
    """Build a SQL expression that formats a timestamp without time zone as an ISO 8601 string."""
    return f"replace(strftime({timestamp_ntz}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def to_utc_timestamp_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


RECORDS = f"(SELECT * REPLACE ({json_of('tags')} AS tags) FROM batch_records)"

DEDUPLICATED_DELIVERIES = """(
    SELECT * FROM batch_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY stream_id, run_id, batch_seq, payload_sha256 ORDER BY sent_at, delivery_id) = 1)"""

DEDUPLICATED_DELIVERY_ROWS = f"""(
    SELECT r.*, d.run_id, d.batch_seq, d.sent_at, {{'sent': d.sent_at, 'id': d.delivery_id}} AS place
    FROM {RECORDS} r JOIN {DEDUPLICATED_DELIVERIES} d USING (delivery_id, stream_id))"""

DISTINCT_JOBS = "(SELECT DISTINCT * FROM load_jobs)"
