"""Batch loading with acknowledgements: each batch is committed, or permanently rejected with its error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import NumericType, StructField, StructType

from quayside.errors import with_retries
from quayside.functions.casts import is_conformed, safe_cast
from quayside.functions.json_text import NESTED_TYPES, first_map_key_error
from quayside.operators.conform import conform
from quayside.operators.paging import paginate
from quayside.operators.skew import lookup_join
from quayside.sinks.destination import Destination
from quayside.sources.schemas import DeclaredColumn, destination_schema, landing_schema
from quayside.sources.scratch import scratch_tables
from quayside.sources.tables import declared_schema, read_table

ACKNOWLEDGEMENTS = "acknowledgements"
COMMITTED = "committed"
PERMANENT = "permanent"


def shipment_schema() -> StructType:
    """Return the destination schema for shipments, with the unsigned tracking number as a signed 64-bit column."""
    (signed_field,) = destination_schema([DeclaredColumn("tracking_no", "Int64")])
    fields = landing_schema(declared_schema("shipments"))
    return StructType(
        [signed_field if field.name == signed_field.name else field for field in fields]
    )


def acknowledged_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 10,
    attempts: int = 3,
) -> DataFrame:
    """Load shipments in atomic batches of ``size`` rows and acknowledge every batch.

    A batch with a value that does not fit the destination schema is marked 'permanent' and never retried;
    the first failing column, shipment and problem are reported. Storage and memory failures are retried,
    up to ``attempts`` attempts in total. A specified destination must already exist with ``shipment_schema()``.
    """

    def load() -> DataFrame:
        destination = Destination.for_job(
            spark, out_dir, shipment_schema(), ["shipment_id"]
        )
        with scratch_tables(spark) as materialiser:
            batches_df = paginate(
                read_table(spark, data_dir, "shipments"),
                ["shipment_id"],
                size,
                materialiser,
            )
            return load_with_acknowledgements(destination, batches_df, "shipment_id")

    return with_retries(load, attempts).withColumnRenamed(
        "failed_row", "failed_shipment"
    )


def load_with_acknowledgements(
    destination: Destination, df: DataFrame, id_col: str
) -> DataFrame:
    """Append the unacknowledged batches, identified by ``batch_seq``, and return all acknowledgements.

    ``id_col`` must be unique. Rows and acknowledgements are committed atomically, and ``landed_rows``
    is counted from the written files.
    """
    with destination.transaction() as transaction:
        existing_acks_df = transaction.read(
            ACKNOWLEDGEMENTS, df.select("batch_seq").schema
        )
        df = lookup_join(
            df, existing_acks_df.select("batch_seq"), ["batch_seq"], "left_anti"
        )
        checks = _build_column_checks(df.schema, transaction.schema, col(id_col))
        batches_df = transaction.stage(
            df.groupBy("batch_seq").agg(F.min(coalesce(*checks)).alias("fault"))
        )
        valid_df = lookup_join(
            df, batches_df.filter(col("fault").isNotNull()), ["batch_seq"], "left_anti"
        )
        written_df = transaction.append(conform(valid_df, transaction.schema))
        counts_df = (
            written_df.select(id_col)
            .join(df.select(id_col, "batch_seq"), id_col)
            .groupBy("batch_seq")
            .count()
        )
        new_acks_df = batches_df.join(counts_df, "batch_seq", "left").select(
            "batch_seq",
            when(col("fault").isNull(), COMMITTED).otherwise(PERMANENT).alias("ack"),
            "fault.failed_column",
            "fault.failed_row",
            "fault.problem",
            coalesce("count", lit(0)).alias("landed_rows"),
        )
        transaction.append(new_acks_df, ACKNOWLEDGEMENTS)
    return destination.read(ACKNOWLEDGEMENTS)


def _build_column_checks(
    source_schema: StructType, target_schema: StructType, row_id: Column
) -> Sequence[Column]:
    """Build an error struct, null if valid, for each target column in the source. Errors sort by column, then row."""

    def get_error_code(field: StructField) -> Column:
        value = col(field.name)
        source_field = source_schema[field.name]
        null_check = when(
            value.isNull(), lit(None if field.nullable else "missing").cast("string")
        )
        if isinstance(source_field.dataType, NESTED_TYPES):
            return null_check.otherwise(first_map_key_error(value, source_field))
        if is_conformed(source_field, field):
            return null_check
        cast_error = (
            "overflow" if isinstance(source_field.dataType, NumericType) else "invalid"
        )
        return null_check.when(
            safe_cast(value, source_field, field).isNull(), cast_error
        )

    def build_error_struct(index: int, name: str, error_code: Column) -> Column:
        location = [
            lit(index).alias("place"),
            lit(name).alias("failed_column"),
            row_id.alias("failed_row"),
        ]
        return when(
            error_code.isNotNull(), struct(*location, error_code.alias("problem"))
        )

    common_fields = [
        field for field in target_schema if field.name in source_schema.names
    ]
    return [
        build_error_struct(index, field.name, get_error_code(field))
        for index, field in enumerate(common_fields)
    ]


JOBS = [acknowledged_load]
