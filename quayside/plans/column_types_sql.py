"""DuckDB SQL equivalents of the jobs in ``column_types``."""

from quayside.plans.common_sql import TABLE_KEY

_DECIMAL_PATTERN = r"'^Decimal(?:128|256)\(\s*(\d+)\s*,\s*(\d+)\s*\)$'"
_COLUMNS = "(SELECT DISTINCT * FROM catalog_columns)"
_DECLARED = "(SELECT *, trim(canonical_type, ' ') AS declared FROM endpoint_columns)"


def to_canonical_sql(native: str) -> str:
    """Build a SQL expression that maps a trimmed, uppercase native type to its canonical type."""
    native_decimal_pattern = (
        r"'^(?:BIG)?(?:NUMERIC|DECIMAL)\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$'"
    )
    return rf"""CASE
        WHEN {native} IN ('INT64', 'INT', 'SMALLINT', 'INTEGER', 'BIGINT', 'TINYINT', 'BYTEINT') THEN 'Int64'
        WHEN {native} IN ('FLOAT64', 'FLOAT') THEN 'Float64'
        WHEN {native} IN ('BOOL', 'BOOLEAN') THEN 'Boolean'
        WHEN regexp_full_match({native}, 'STRING(\(\s*\d+\s*\))?|GEOGRAPHY|INTERVAL') THEN 'Utf8'
        WHEN regexp_full_match({native}, 'BYTES(\(\s*\d+\s*\))?') THEN 'Binary'
        WHEN {native} = 'DATE' THEN 'Date32'
        WHEN {native} = 'TIME' THEN 'Time64(MICROSECOND)'
        WHEN {native} = 'DATETIME' THEN 'Timestamp(MICROSECOND)'
        WHEN {native} = 'TIMESTAMP' THEN 'Timestamp(MICROSECOND, UTC)'
        WHEN regexp_full_match({native}, '(?s)JSON|(ARRAY|STRUCT|RANGE)<.*>') THEN 'Json'
        WHEN {native} IN ('NUMERIC', 'DECIMAL') THEN 'Decimal128(38, 9)'
        WHEN {native} IN ('BIGNUMERIC', 'BIGDECIMAL') THEN 'Decimal256(76, 38)'
        WHEN regexp_matches({native}, {native_decimal_pattern}) THEN format(
            'Decimal{{}}({{}}, {{}})', if({native} LIKE 'BIG%', 256, 128), regexp_extract({native}, {native_decimal_pattern}, 1),
            coalesce(nullif(regexp_extract({native}, {native_decimal_pattern}, 2), ''), '0'))
    END"""


def to_native_sql(canonical: str) -> str:
    """Build a SQL expression that maps a trimmed canonical type to its native type."""
    precision, scale = _extract_precision_and_scale(canonical)
    return rf"""CASE
        WHEN {canonical} = 'Boolean' THEN 'BOOL'
        WHEN regexp_full_match({canonical}, 'U?Int(8|16|32|64)') THEN 'INT64'
        WHEN {canonical} IN ('Float16', 'Float32', 'Float64') THEN 'FLOAT64'
        WHEN {canonical} IN ('Utf8', 'LargeUtf8', 'Json', 'Object') THEN 'STRING'
        WHEN regexp_full_match({canonical}, '(?s)(List|LargeList|FixedSizeList|Struct|Map)<.*>') THEN 'STRING'
        WHEN regexp_full_match({canonical}, 'Binary|LargeBinary|FixedSizeBinary\(\d+\)') THEN 'BYTES'
        WHEN {canonical} IN ('Date32', 'Date64') THEN 'DATE'
        WHEN regexp_full_match({canonical}, '(?s)Time(32|64)\(.*\)') THEN 'TIME'
        WHEN regexp_full_match({canonical}, 'Timestamp\([^,)]+\)') THEN 'DATETIME'
        WHEN regexp_full_match({canonical}, 'Timestamp\([^,)]+,[^)]+\)') THEN 'TIMESTAMP'
        WHEN {precision} < 1 OR {scale} > {precision} THEN NULL
        WHEN {precision} <= 38 AND {scale} <= 9 AND {precision} - {scale} <= 29 THEN 'NUMERIC(' || {precision} || ', ' || {scale} || ')'
        WHEN {precision} <= 76 AND {scale} <= 38 AND {precision} - {scale} <= 38 THEN 'BIGNUMERIC(' || {precision} || ', ' || {scale} || ')'
    END"""


def _extract_precision_and_scale(canonical: str) -> list[str]:
    return [
        f"try_cast(regexp_extract({canonical}, {_DECIMAL_PATTERN}, {group}) AS HUGEINT)"
        for group in (1, 2)
    ]


MAP_TYPES_READ = f"""
SELECT {TABLE_KEY}, column_name, {to_canonical_sql("native")} AS canonical_type, canonical_type IS NOT NULL AS mapped
FROM (SELECT *, upper(trim(data_type, ' ')) AS native FROM {_COLUMNS})"""

_FAMILY = (
    r"nullif(regexp_extract(declared, '^(Duration|Interval)($|[^\pL\pN_])', 1), '')"
)

MAP_TYPES_WRITE = f"""
SELECT {TABLE_KEY}, column_name, native_type, CASE
    WHEN native_type IS NOT NULL THEN NULL
    WHEN {_FAMILY} IS NOT NULL THEN 'unloadable'
    WHEN p < 1 OR s > p THEN 'invalid_shape'
    WHEN p IS NOT NULL THEN 'too_wide'
    ELSE 'unmapped' END AS error
FROM (
    SELECT *, {to_native_sql("declared")} AS native_type, {_extract_precision_and_scale("declared")[0]} AS p, {_extract_precision_and_scale("declared")[1]} AS s
    FROM {_DECLARED})"""

DECIMAL_NATIVE_CHOICE = f"""
SELECT {TABLE_KEY}, column_name, native_type, error
FROM ({MAP_TYPES_WRITE}) JOIN {_DECLARED} USING ({TABLE_KEY}, column_name)
WHERE regexp_matches(declared, {_DECIMAL_PATTERN})"""

SPARK_TYPES_FROM_CATALOG = f"""
SELECT
    {TABLE_KEY}, column_name,
    CASE
        WHEN canonical_type = 'Int64' THEN 'bigint'
        WHEN canonical_type = 'Float64' THEN 'double'
        WHEN canonical_type IN ('Boolean', 'Binary') THEN lower(canonical_type)
        WHEN canonical_type = 'Date32' THEN 'date'
        WHEN canonical_type LIKE 'Timestamp%' THEN if(canonical_type LIKE '%,%', 'timestamp', 'timestamp_ntz')
        WHEN p BETWEEN 1 AND 38 AND s <= p THEN 'decimal(' || p || ',' || s || ')'
        WHEN mapped THEN 'string' END AS spark_type,
    spark_type = 'string' AND canonical_type <> 'Utf8' AS carried_as_text
FROM (SELECT *, {_extract_precision_and_scale("canonical_type")[0]} AS p, {_extract_precision_and_scale("canonical_type")[1]} AS s FROM ({MAP_TYPES_READ}))"""

UNLOADABLE_COLUMNS = f"""
SELECT
    {TABLE_KEY}, column_name, family, if(family = 'Duration', 'Utf8 or Int64', 'Utf8') AS cast_to,
    count(*) OVER (PARTITION BY {TABLE_KEY}) AS blocking_columns, table_type IS NOT NULL AS table_exists
FROM (SELECT *, {_FAMILY} AS family FROM {_DECLARED})
LEFT JOIN (SELECT DISTINCT * FROM catalog_tables) USING ({TABLE_KEY})
WHERE family IS NOT NULL"""

TYPE_ROUND_TRIP = f"""
WITH used AS (
    SELECT upper(trim(data_type, ' ')) AS native_type, count(*) AS columns, count(DISTINCT ({TABLE_KEY})) AS tables
    FROM {_COLUMNS} GROUP BY 1
), first_read AS (SELECT *, {to_canonical_sql("native_type")} AS canonical_type FROM used
), written AS (SELECT *, {to_native_sql("canonical_type")} AS written_type FROM first_read
), reread AS (SELECT *, {to_canonical_sql("written_type")} AS reread_type FROM written)
SELECT
    native_type, canonical_type, written_type, reread_type, coalesce(reread_type = canonical_type, false) AS stable,
    columns AS column_count, tables AS table_count
FROM reread"""
