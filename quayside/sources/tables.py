"""Input tables and their explicit schemas. Schema inference is never used."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.json_text import MAP_ENTRIES
from quayside.sources.files import literal_glob

# Fully qualified warehouse table identifier: project, dataset and table name.
TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
# The business columns of a delivered record.
RECORD_COLUMNS = [
    "record_id",
    "account_id",
    "status",
    "amount",
    "note",
    "tags",
    "updated_at",
]
# Primary key (declared but not enforced) of the destination table shared by all streams.
RECORD_KEY = ["stream_id", "record_id"]

_TABLE_KEY_SCHEMA = "table_catalog string, table_schema string, table_name string"

SCHEMAS = {
    # Per-stream configuration: write mode and destination table identifier.
    "sync_streams": f"stream_id string, write_mode string, {_TABLE_KEY_SCHEMA}, default_catalog string",
    # Delivery log: one row, with a unique ID, each time a batch is sent.
    "batch_deliveries": """
        delivery_id bigint, stream_id string, run_id string, batch_seq int, sent_at timestamp_ltz,
        epoch string, payload_sha256 string, row_count bigint""",
    # The records in each delivery.
    "batch_records": """
        delivery_id bigint, row_no int, stream_id string, record_id bigint, account_id bigint,
        status string, amount decimal(18,2), note string, tags array<string>, updated_at timestamp_ltz""",
    # Existing destination rows before the first delivery.
    "target_rows": """
        stream_id string not null, record_id bigint, account_id bigint, status string,
        amount decimal(18,2), note string, tags string, updated_at timestamp_ltz""",
    # Raw messages with unparsed string values. A message may be delivered more than once.
    "raw_records": """
        message_id bigint, batch_id bigint, stream_id string, received_at timestamp_ltz,
        record_id string, amount string, paid string, due_on string, updated_at string, extra string""",
    # A source table with wide and nested types.
    "shipments": """
        shipment_id bigint not null, updated_at timestamp_ltz, carrier string, pieces smallint,
        weight_kg float, freight decimal(38,9), tracking_no decimal(20,0), insured_value string,
        recipient struct<name:string, verified:boolean, floor:int, address:struct<street:string, city:string>>,
        parcels array<struct<sku:string, qty:bigint, marks:array<string>>>,
        attrs map<string,string>,
        timeline struct<due:date, booked:timestamp_ntz, scans:array<timestamp_ltz>>,
        customs struct<duty:decimal(38,6), seal:binary>,
        sensor struct<battery:float, temps:array<double>>,
        tallies struct<
            by_leg:map<int,int>, by_flag:map<boolean,int>, by_day:map<date,int>, by_time:map<timestamp_ltz,int>>,
        rate_bands map<double,int>,
        headers array<struct<key:string, value:string>>""",
    # Warehouse job history with each job's last observed state. May contain duplicates.
    "load_jobs": f"""
        job_id string, {_TABLE_KEY_SCHEMA}, job_location string, state string, created_at timestamp_ltz,
        ended_at timestamp_ltz, input_bytes bigint, output_rows bigint, error_result string, http_code int,
        errors array<struct<reason:string, message:string>>""",
    # Errors reported by the writer. May contain duplicates.
    "write_errors": """
        error_id bigint, delivery_id bigint, raised_at timestamp_ltz, error_kind string,
        class_names array<string>, http_code int, reasons array<string>, flagged_transient boolean,
        oauth_error string, message string""",
    # User-declared columns of the destination tables.
    "endpoint_columns": f"""
        {_TABLE_KEY_SCHEMA}, column_name string, ordinal_position int, canonical_type string, required boolean,
        key_position int""",
    # Three warehouse catalog extracts, taken at different times. May contain duplicates.
    "catalog_tables": f"{_TABLE_KEY_SCHEMA}, table_type string, created_at timestamp_ltz, size_bytes bigint",
    "catalog_columns": f"{_TABLE_KEY_SCHEMA}, column_name string, ordinal_position int, is_nullable string, data_type string",
    "catalog_keys": f"""
        {_TABLE_KEY_SCHEMA}, constraint_name string, constraint_type string, column_name string, ordinal_position int""",
    # A parent and a child source table.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}

# Map columns stored as arrays of entries, because their keys may be null or duplicated.
_ENTRY_LISTS = {"shipments": ["headers"]}


@cache
def declared_schema(table: str) -> StructType:
    schema = StructType.fromDDL(SCHEMAS[table])
    for name in _ENTRY_LISTS.get(table, []):
        schema[name].metadata = {MAP_ENTRIES: True}
    return schema


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(declared_schema(table)).parquet(
        literal_glob(table_path(data_dir, table))
    )
