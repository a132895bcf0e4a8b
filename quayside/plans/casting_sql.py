"""DuckDB reference queries for the jobs in ``casting``."""

# Deduplicated messages, with typed values alongside the raw strings.
_MESSAGES = r"""(
    SELECT *, (id IS NULL OR (amount IS NOT NULL AND money IS NULL) OR (paid IS NOT NULL AND flag IS NULL)
        OR (due_on IS NOT NULL AND due IS NULL) OR (updated_at IS NOT NULL AND moment IS NULL)) AS bad
    FROM (
        SELECT
            *,
            CASE WHEN regexp_full_match(record_id, ' *[+-]?[0-9]+ *') THEN try_cast(record_id AS BIGINT) END AS id,
            CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN try_cast(round(
                try_cast(regexp_extract(amount, '[+-]?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(38, 3)), 2) AS DECIMAL(18, 2))
            END AS money,
            CASE lower(trim(paid, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
            CASE WHEN regexp_full_match(due_on, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(due_on, ' ') >= '0001'
                THEN try_cast(due_on AS DATE) END AS due,
            CASE WHEN part.day >= '0001' AND part.clock < '24' AND part.hours || part.minutes <= '1800' THEN
                try_cast(part.day || ' ' || part.clock || '+00' AS TIMESTAMPTZ) - to_minutes(coalesce(
                    try_cast(part.sign || part.hours AS INTEGER) * 60 + try_cast(part.sign || part.minutes AS INTEGER),
                    0))
            END AS moment
        FROM (
            SELECT DISTINCT *, regexp_extract(
                updated_at,
                '^ *(\d{4}-\d\d-\d\d)[T ](\d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))? *$',
                ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
            FROM raw_records)))"""

RAW_RECORDS_LOAD = f"""
SELECT
    message_id, stream_id, id AS record_id, money AS amount, flag AS paid, due AS due_on, moment AS updated_at, extra
FROM {_MESSAGES} WHERE NOT bad"""

CONFORM_REJECTS = f"""
WITH m AS {_MESSAGES}
SELECT message_id, column_name, stream_id, if(raw_value IS NULL, 'missing', 'invalid') AS problem, raw_value FROM (
    SELECT message_id, stream_id, 'record_id' AS column_name, record_id AS raw_value FROM m WHERE id IS NULL
    UNION ALL SELECT message_id, stream_id, 'amount', amount FROM m WHERE money IS NULL
    UNION ALL SELECT message_id, stream_id, 'paid', paid FROM m WHERE flag IS NULL
    UNION ALL SELECT message_id, stream_id, 'due_on', due_on FROM m WHERE due IS NULL
    UNION ALL SELECT message_id, stream_id, 'updated_at', updated_at FROM m WHERE moment IS NULL)
WHERE raw_value IS NOT NULL OR column_name = 'record_id'"""

CONFORM_STRICT_BATCHES = f"""
SELECT
    stream_id, batch_id, count(*) AS message_count, count(*) FILTER (bad) AS bad_messages,
    min(message_id) FILTER (bad) AS first_bad_message, if(bad_messages = 0, message_count, 0) AS landed_rows
FROM {_MESSAGES}
GROUP BY stream_id, batch_id"""

CONFORM_WIDEN = """
SELECT
    shipment_id, try_cast(s.tracking_no AS BIGINT) AS tracking_no, pieces::BIGINT AS pieces,
    weight_kg::DOUBLE AS weight_kg, NULL::VARCHAR AS depot,
    s.tracking_no IS NULL OR try_cast(s.tracking_no AS BIGINT) IS NOT NULL AS loadable
FROM shipments s"""

WIDE_DECIMAL_CARRY = r"""
WITH parts AS (
    SELECT
        shipment_id, insured_value AS text,
        regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS valid,
        coalesce(nullif(ltrim(split_part(text, '.', 1), '-0'), ''), '0') AS whole,
        rtrim(split_part(text, '.', 2), '0') AS fraction,
        whole || if(fraction = '', '', '.' || fraction) AS magnitude
    FROM shipments
)
SELECT
    shipment_id,
    CASE WHEN valid THEN if(text LIKE '-%' AND magnitude <> '0', '-', '') || magnitude END AS exact_text,
    CASE
        WHEN NOT valid THEN 'invalid'
        WHEN valid AND length(whole) <= 29 AND length(fraction) <= 9 THEN 'NUMERIC'
        WHEN valid AND length(whole) <= 38 AND length(fraction) <= 38 THEN 'BIGNUMERIC'
        WHEN valid THEN 'too_wide' END AS fits,
    CASE WHEN fits = 'NUMERIC' THEN try_cast(exact_text AS DECIMAL(38, 9)) END AS narrow_value
FROM parts"""
