"""Jobs that serialize nested columns to JSON strings, validate them and parse them back.

The JSON is compact and leaves non-ASCII characters unescaped. Null fields and elements are written
as JSON null, while a top-level null stays SQL null.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    from_json,
    lit,
    map_keys,
    posexplode,
    row_number,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quayside.concurrency import run_concurrently
from quayside.functions.json_text import has_invalid_map_key, map_keys_as_strings
from quayside.functions.strict_json import json_kind, parse_string_array
from quayside.operators.conform import (
    conform,
    json_text_columns,
    find_invalid_map_key_columns,
)
from quayside.operators.skew import repartition_if_small
from quayside.sinks.batches import append_missing
from quayside.sinks.destination import QUARANTINE, Destination
from quayside.sources.schemas import landing_schema
from quayside.sources.scratch import output_folder
from quayside.sources.tables import RECORD_KEY, declared_schema, read_table


def nested_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load shipments into a table that stores each nested column as a JSON string."""
    shipments = repartition_if_small(read_table(spark, data_dir, "shipments"))
    return load_nested(
        shipments, declared_schema("shipments"), ["shipment_id"], out_dir
    )


def load_nested(
    df: DataFrame, schema: StructType, unique_key: Sequence[str], out_dir: str | None
) -> DataFrame:
    """Create a flat table from the nested ``schema``, load ``df`` into it and return its contents.

    A row with a map key that is not a valid JSON key is quarantined in full. The load is idempotent.
    """
    spark = df.sparkSession
    destination = Destination.create(
        spark, output_folder(spark, out_dir), landing_schema(schema), unique_key
    )
    flagged = df.withColumn("bad_columns", find_invalid_map_key_columns(schema))
    is_valid = size("bad_columns") == 0
    with destination.transaction() as transaction:
        run_concurrently(
            spark,
            lambda: append_missing(
                transaction,
                conform(flagged.filter(is_valid), transaction.schema),
                unique_key,
            ),
            lambda: append_missing(
                transaction, flagged.filter(~is_valid), unique_key, QUARANTINE
            ),
        )
    return destination.read()


def json_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize a struct as a JSON object with every field, in schema order."""
    return _read_column_as_json(spark, data_dir, "recipient")


def json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize an array with nested structs and arrays to JSON, preserving order, duplicates and nulls."""
    return _read_column_as_json(spark, data_dir, "parcels")


def json_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize a map as a JSON object in stored order. A duplicate key fails the job."""
    return _read_column_as_json(spark, data_dir, "attrs")


def json_map_typed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize maps with integer, boolean, date and timestamp keys as JSON objects with string keys."""
    return _read_column_as_json(spark, data_dir, "tallies")


def json_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize nested dates and timestamps as ISO-8601; timezone-aware values use UTC with ``+00:00``."""
    return _read_column_as_json(spark, data_dir, "timeline")


def json_decimal_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize nested decimals as full-precision strings and nested binary values as base64."""
    return _read_column_as_json(spark, data_dir, "customs")


def json_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize nested floats with NaN and infinities as null, and summarize the values parsed back."""
    serialized = _read_column_as_json(spark, data_dir, "sensor")
    parsed = serialized.withColumn(
        "parsed", from_json("sensor", "battery double, temps array<double>")
    )
    temps = col("parsed.temps")
    return parsed.select(
        *serialized.columns,
        "parsed.battery",
        array_size(temps).alias("temp_count"),
        (array_size(temps) - array_size(array_compact(temps))).alias("null_temps"),
        array_min(temps).alias("min_temp"),
        array_max(temps).alias("max_temp"),
    )


def json_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List map entries whose keys cannot be serialized as JSON object keys and would fail a load.

    ``problem`` is 'null_key', 'nonfinite_key', or 'repeated_key' for a duplicate of an earlier key in
    the same map. Entries are numbered from 1 in stored order.
    """
    shipments = read_table(spark, data_dir, "shipments")
    keys_by_column = {
        "headers": col("headers.key"),
        "rate_bands": map_keys("rate_bands"),
    }

    def explode_invalid_maps(name: str) -> DataFrame:
        column = col(name)
        field = shipments.schema[name]
        null_flags = transform(keys_by_column[name], lambda key: key.isNull())
        keys = arrays_zip(
            map_keys_as_strings(column, field).alias("text"), null_flags.alias("absent")
        )
        return shipments.filter(has_invalid_map_key(column, field)).select(
            "shipment_id",
            lit(name).alias("column_name"),
            posexplode(keys).alias("place", "key"),
        )

    entries = reduce(DataFrame.unionByName, map(explode_invalid_maps, keys_by_column))
    key_window = Window.partitionBy("shipment_id", "column_name", "key.text").orderBy(
        "place"
    )
    problem = (
        when(col("key.absent"), "null_key")
        .when(col("key.text").isNull(), "nonfinite_key")
        .when(row_number().over(key_window) > 1, "repeated_key")
    )
    entry_no = (col("place") + 1).alias("entry_no")
    flagged = entries.select(
        "shipment_id", "column_name", entry_no, problem.alias("problem")
    )
    return flagged.filter(col("problem").isNotNull())


def json_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the loaded ``tags`` JSON into one row per element, skipping values that are not string arrays."""
    elements = read_table(spark, data_dir, "target_rows").select(
        *RECORD_KEY, posexplode(parse_string_array(col("tags"))).alias("place", "tag")
    )
    return elements.select(*RECORD_KEY, (col("place") + 1).alias("element_no"), "tag")


def opaque_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pass-through JSON against the strict grammar to catch downstream parse failures early.

    ``json_kind`` is the value's JSON type, 'absent' for SQL null, or 'invalid' for anything other than
    exactly one JSON value.
    """
    messages = read_table(spark, data_dir, "raw_records")
    return messages.select(
        "message_id", "stream_id", json_kind(col("extra")).alias("json_kind")
    ).distinct()


def _read_column_as_json(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return json_text_columns(
        read_table(spark, data_dir, "shipments").select("shipment_id", name)
    )


JOBS = [
    nested_table_load,
    json_struct,
    json_array,
    json_map,
    json_map_typed_keys,
    json_temporal,
    json_decimal_binary,
    json_nonfinite,
    json_key_failures,
    json_read_back,
    opaque_json_audit,
]
