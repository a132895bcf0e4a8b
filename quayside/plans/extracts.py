"""Jobs for full, paginated and incremental reads of source tables, and for exports to flat Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from quayside.functions.utc import timestamp_literal, to_utc_date
from quayside.operators.conform import json_text_columns
from quayside.operators.deliveries import (
    BATCH_KEY,
    SENT_ORDER,
    first_sendings,
    join_records,
)
from quayside.operators.nesting import aggregate_as_json
from quayside.operators.paging import paginate, get_keyset_page, get_offset_page
from quayside.sinks.destination import Destination
from quayside.sinks.exports import export
from quayside.sources.scratch import output_folder, scratch_tables
from quayside.sources.tables import RECORD_COLUMNS, read_table

CURSOR = "cursor_micros"


def scan_typed(
    spark: SparkSession, data_dir: str, least_freight: int = 100
) -> DataFrame:
    """Read selected columns, in canonical types, for shipments with a carrier and freight >= ``least_freight``."""
    shipments_df = read_table(spark, data_dir, "shipments")
    filtered_df = shipments_df.filter(
        (col("freight") >= least_freight) & col("carrier").isNotNull()
    )
    pieces = col("pieces").cast("bigint")
    return filtered_df.select(
        "shipment_id",
        "carrier",
        pieces,
        "freight",
        "updated_at",
        "timeline.due",
        "timeline.booked",
    )


def read_page_keyset(
    spark: SparkSession,
    data_dir: str,
    after_time: str = "2026-03-15T00:00:00Z",
    after_id: int = 100,
    size: int = 100,
) -> DataFrame:
    """Fetch the page of shipments after a keyset cursor. The ID breaks timestamp ties so no rows are skipped."""
    cursor = {"updated_at": timestamp_literal(after_time), "shipment_id": lit(after_id)}
    shipments_df = read_table(spark, data_dir, "shipments").select(
        "shipment_id", "updated_at", "carrier", "freight"
    )
    return get_keyset_page(shipments_df, cursor, size).select(
        "shipment_id", "row_no", "updated_at", "carrier", "freight"
    )


def read_page_offset(
    spark: SparkSession, data_dir: str, offset: int = 200, size: int = 100
) -> DataFrame:
    """Fetch one page of orders using offset pagination, sorted by order date and key."""
    value_columns = ["o_orderdate", "o_custkey", "o_orderstatus", "o_totalprice"]
    orders_df = read_table(spark, data_dir, "orders").select(
        "o_orderkey", *value_columns
    )
    return get_offset_page(
        orders_df, ["o_orderdate", "o_orderkey"], offset, size
    ).select("o_orderkey", "row_no", *value_columns)


def paged_table_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 100
) -> DataFrame:
    """Export all shipments in numbered, fixed-size batches ordered by ID, with nested columns as JSON strings."""
    value_columns = [
        "updated_at",
        "carrier",
        "pieces",
        "freight",
        "recipient",
        "parcels",
    ]
    shipments_df = read_table(spark, data_dir, "shipments").withColumn(
        "pieces", col("pieces").cast("bigint")
    )
    with scratch_tables(spark) as materialize:
        pages_df = paginate(
            shipments_df.select("shipment_id", *value_columns),
            ["shipment_id"],
            size,
            materialize,
        )
        return export(
            pages_df.select("shipment_id", "batch_seq", "row_no", *value_columns),
            output_folder(spark, out_dir),
        )


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_cursor: str = "2026-03-15T00:00:00Z",
) -> DataFrame:
    """Export shipments updated since the saved cursor, advance the cursor, and return the exported rows.

    The cursor is inclusive because more rows with the same timestamp may have arrived. It is committed
    atomically with the rows, so an interrupted run restarts from the previous cursor.
    """
    shipments_df = read_table(spark, data_dir, "shipments")
    source_df = json_text_columns(
        shipments_df.select("shipment_id", "updated_at", "carrier", "freight", "attrs")
    )
    source_df = source_df.withColumn("next_cursor", col("updated_at"))
    destination = Destination.create(
        spark, output_folder(spark, out_dir), source_df.schema
    )
    with destination.transaction() as transaction:
        saved_cursor_micros = transaction.marks.get(CURSOR)
        cursor = (
            timestamp_literal(first_cursor)
            if saved_cursor_micros is None
            else timestamp_micros(lit(saved_cursor_micros))
        )
        changed_df = source_df.filter(col("updated_at") >= cursor)
        (next_cursor_micros,) = changed_df.agg(unix_micros(F.max("updated_at"))).first()
        if next_cursor_micros is None:
            return source_df.limit(0)
        next_cursor = timestamp_micros(lit(next_cursor_micros))
        bounded_df = changed_df.filter(col("updated_at") <= next_cursor)
        written_df = transaction.append(
            bounded_df.withColumn("next_cursor", next_cursor)
        )
        transaction.marks[CURSOR] = next_cursor_micros
    return written_df


def export_batches_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate delivered batches and export them, partitioned by UTC send date."""
    deliveries_df = first_sendings(
        read_table(spark, data_dir, "batch_deliveries").select(*BATCH_KEY, *SENT_ORDER)
    )
    with_date_df = deliveries_df.withColumn("sent_on", to_utc_date(col("sent_at")))
    records_df = join_records(
        with_date_df, read_table(spark, data_dir, "batch_records")
    )
    records_df = records_df.select(
        "delivery_id",
        "row_no",
        "run_id",
        "batch_seq",
        "sent_on",
        "stream_id",
        *RECORD_COLUMNS
    )
    return export(records_df, output_folder(spark, out_dir), partition_by=["sent_on"])


def export_nested_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export orders with their line items aggregated into a JSON string column, which is null if there are none."""
    line_items_df = read_table(spark, data_dir, "lineitem").select(
        col("l_orderkey").alias("o_orderkey"),
        "l_linenumber",
        "l_partkey",
        "l_returnflag",
        "l_shipdate",
    )
    orders_df = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    nested_df = orders_df.join(
        aggregate_as_json(line_items_df, ["o_orderkey"], "lines"), "o_orderkey", "left"
    )
    return export(nested_df, output_folder(spark, out_dir))


JOBS = [
    scan_typed,
    read_page_keyset,
    read_page_offset,
    paged_table_extract,
    incremental_extract,
    export_batches_parquet,
    export_nested_orders,
]
