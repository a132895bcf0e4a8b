"""Jobs that map and validate column types across a catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, trim

from quayside.functions.text import lookup_value
from quayside.functions.type_map import (
    UNLOADABLE_FAMILIES,
    carried_as_text,
    is_decimal,
    normalize_native_type,
    to_canonical,
    to_native,
    to_spark,
    unloadable_family,
)
from quayside.functions.type_tree import is_nested, leaves
from quayside.operators.catalog import with_native_type
from quayside.operators.skew import lookup_join, repartition_if_small
from quayside.sources.tables import TABLE_KEY, read_table

_COLUMN_KEY = [*TABLE_KEY, "column_name"]


def map_types_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each warehouse column to its canonical type, or null if the native type is unknown."""
    columns_df = (
        read_table(spark, data_dir, "catalog_columns")
        .select(*_COLUMN_KEY, "data_type")
        .distinct()
    )
    mapped_df = columns_df.select(
        *_COLUMN_KEY, to_canonical(col("data_type")).alias("canonical_type")
    )
    return mapped_df.withColumn("mapped", col("canonical_type").isNotNull())


def map_types_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each declared column to the native type used to create it, or report why the mapping fails.

    ``error`` is 'unloadable' for durations and intervals, 'invalid_shape' or 'too_wide' for decimals,
    and 'unmapped' for a type with no mapping rule.
    """
    return with_native_type(read_table(spark, data_dir, "endpoint_columns")).select(
        *_COLUMN_KEY, "native_type", "error"
    )


def decimal_native_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose NUMERIC or BIGNUMERIC for each declared decimal based on its precision and scale."""
    decimals_df = read_table(spark, data_dir, "endpoint_columns").filter(
        is_decimal(col("canonical_type"))
    )
    return with_native_type(decimals_df).select(*_COLUMN_KEY, "native_type", "error")


def spark_types_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each warehouse column to a Spark type that represents it losslessly."""
    canonical_type = col("canonical_type")
    return map_types_read(spark, data_dir).select(
        *_COLUMN_KEY,
        to_spark(canonical_type).alias("spark_type"),
        carried_as_text(canonical_type).alias("carried_as_text")
    )


def unloadable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duration and interval columns that block table creation, with a suggested cast for each."""
    unloadable_df = (
        read_table(spark, data_dir, "endpoint_columns")
        .select(*_COLUMN_KEY, unloadable_family(col("canonical_type")).alias("family"))
        .filter(col("family").isNotNull())
        .withColumn("cast_to", lookup_value(col("family"), UNLOADABLE_FAMILIES))
    )
    existing_tables_df = read_table(spark, data_dir, "catalog_tables").select(
        *TABLE_KEY, lit(True).alias("table_exists")
    )
    blocked_tables_df = (
        unloadable_df.groupBy(*TABLE_KEY)
        .agg(count("*").alias("blocking_columns"))
        .join(existing_tables_df.distinct(), TABLE_KEY, "left")
        .fillna(False, ["table_exists"])
    )
    return lookup_join(unloadable_df, blocked_tables_df, TABLE_KEY, "inner")


def nested_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leaf fields of each declared nested type and flag those that do not serialize cleanly to JSON.

    A leaf is 'clean', 'degraded' if it is loaded as a plain string, or 'rejected' if it fails the load
    (durations, intervals, unions and nested map keys). A type that cannot be parsed produces a single
    'malformed' row.
    """
    declared_type = trim("canonical_type")
    nested_df = repartition_if_small(
        read_table(spark, data_dir, "endpoint_columns").filter(is_nested(declared_type))
    )
    return nested_df.select(
        *_COLUMN_KEY, inline(leaves(col("column_name"), declared_type))
    ).drop("is_key")


def type_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each native type in use is converted in a read/write round trip.

    A type is ``stable`` if the written type maps back to the same canonical type. JSON and nested types
    are not stable because they are written as STRING.
    """
    type_usage_df = (
        read_table(spark, data_dir, "catalog_columns")
        .select(*_COLUMN_KEY, "data_type")
        .distinct()
        .groupBy(
            *TABLE_KEY, normalize_native_type(col("data_type")).alias("native_type")
        )
        .count()
        .groupBy("native_type")
        .agg(F.sum("count").alias("column_count"), count("*").alias("table_count"))
    )
    is_stable = coalesce(col("reread_type") == col("canonical_type"), lit(False))
    return (
        type_usage_df.withColumn("canonical_type", to_canonical(col("native_type")))
        .withColumn("written_type", to_native(col("canonical_type")))
        .withColumn("reread_type", to_canonical(col("written_type")))
        .withColumn("stable", is_stable)
        .select(
            "native_type",
            "canonical_type",
            "written_type",
            "reread_type",
            "stable",
            "column_count",
            "table_count",
        )
    )


JOBS = [
    map_types_read,
    map_types_write,
    decimal_native_choice,
    spark_types_from_catalog,
    unloadable_columns,
    nested_type_check,
    type_round_trip,
]
