"""Jobs that cast values to their declared types and quarantine or flag those that fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quayside.functions.decimals import (
    count_fractional_digits,
    count_integer_digits,
    exact_text,
    narrowest_native_decimal,
)
from quayside.modes import TRUNCATE_INSERT
from quayside.operators.conform import PROBLEMS, conform_checked
from quayside.operators.skew import lookup_join, repartition_if_small
from quayside.sinks.batches import append_missing, write_rows
from quayside.sinks.destination import QUARANTINE, Destination, Transaction
from quayside.sources.schemas import get_declared_schema_and_key
from quayside.sources.scratch import output_folder
from quayside.sources.tables import read_table

TYPED_MESSAGE_SCHEMA = """
    message_id bigint, stream_id string, record_id bigint not null, amount decimal(18,2), paid boolean,
    due_on date, updated_at timestamp_ltz, extra string"""
MESSAGE_KEY = ["message_id"]

_TEXT_BATCH_KEY = ["stream_id", "batch_id"]
_ORIGINAL = "original"


def cast_messages(raw_df: DataFrame) -> DataFrame:
    """Cast messages to the typed schema, keeping the ``original`` strings and recording any ``problems``."""
    with_original_df = raw_df.withColumn(_ORIGINAL, struct(*raw_df.columns))
    return conform_checked(
        with_original_df, StructType.fromDDL(TYPED_MESSAGE_SCHEMA), keep=[_ORIGINAL]
    )


def quarantine_bad_messages(transaction: Transaction, raw_df: DataFrame) -> DataFrame:
    """Deduplicate and cast messages, quarantine invalid ones with their raw values and errors, and return the rest."""
    is_invalid = col(PROBLEMS).isNotNull()
    checked_df = transaction.stage(
        cast_messages(raw_df.distinct()).withColumn(
            _ORIGINAL, when(is_invalid, col(_ORIGINAL))
        )
    )
    append_missing(
        transaction,
        checked_df.filter(is_invalid).select(f"{_ORIGINAL}.*", PROBLEMS),
        MESSAGE_KEY,
        QUARANTINE,
    )
    return checked_df.filter(~is_invalid).drop(_ORIGINAL, PROBLEMS)


def raw_records_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast raw messages and load each exactly once, quarantining those with an invalid value.

    Leading and trailing spaces are ignored. Otherwise each type accepts one format: plain digits, true or
    false, and ISO-8601 dates and timestamps, in UTC unless they specify an offset. Amounts are rounded to
    cents. Only ``record_id`` is non-nullable, and ``extra`` is loaded without parsing.
    """
    destination = Destination.create(
        spark, output_folder(spark, out_dir), TYPED_MESSAGE_SCHEMA, MESSAGE_KEY
    )
    with destination.transaction() as transaction:
        valid_df = quarantine_bad_messages(
            transaction, read_table(spark, data_dir, "raw_records")
        )
        append_missing(transaction, valid_df, MESSAGE_KEY)
    return destination.read()


def conform_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a report for the source's owner of every value that is missing or cannot be cast."""
    rejects_df = (
        cast_messages(read_table(spark, data_dir, "raw_records"))
        .select("message_id", "stream_id", inline_outer(PROBLEMS))
        .filter(col("problem").isNotNull())
        .select("message_id", "column_name", "stream_id", "problem", "raw_value")
        .distinct()
    )
    key_cols = ["message_id", "column_name"]
    quarantine = Destination.create(
        spark, output_folder(spark, out_dir), rejects_df.schema, key_cols
    )
    with quarantine.transaction() as transaction:
        append_missing(transaction, rejects_df, key_cols)
    return quarantine.read()


def conform_strict_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each raw batch atomically and return per-batch statistics. One invalid value fails its whole batch."""
    schema = f"{TYPED_MESSAGE_SCHEMA}, batch_id bigint"
    destination = Destination.create(
        spark, output_folder(spark, out_dir), schema, MESSAGE_KEY
    )
    with destination.transaction() as transaction:
        checked_df = conform_checked(
            read_table(spark, data_dir, "raw_records").distinct(), transaction.schema
        )
        messages_df = transaction.stage(
            checked_df.withColumn("bad", col(PROBLEMS).isNotNull()).drop(PROBLEMS)
        )
        batch_stats_df = messages_df.groupBy(*_TEXT_BATCH_KEY).agg(
            count("*").alias("message_count"),
            count_if("bad").alias("bad_messages"),
            F.min(when(col("bad"), col("message_id"))).alias("first_bad_message"),
        )
        batches_df = transaction.replace(batch_stats_df, "batches")
        failed_df = batches_df.filter(col("bad_messages") > 0)
        append_missing(
            transaction,
            lookup_join(messages_df, failed_df, _TEXT_BATCH_KEY, "left_anti").drop(
                "bad"
            ),
            MESSAGE_KEY,
        )
    loaded_counts_df = (
        destination.read()
        .groupBy(*_TEXT_BATCH_KEY)
        .agg(count("*").alias("landed_rows"))
    )
    return batches_df.join(loaded_counts_df, _TEXT_BATCH_KEY, "left").fillna(
        0, ["landed_rows"]
    )


def load_declared_table(
    df: DataFrame, declaration_df: DataFrame, mode: str, out_dir: str | None = None
) -> DataFrame:
    """Load rows of any schema into the table defined by the ``endpoint_columns`` rows in ``declaration_df``.

    Columns are matched by name and cast to their canonical types. A row with a missing or out-of-range
    value is quarantined, with that value recorded as a string in its ``problems``.
    """
    spark = df.sparkSession
    schema, key_cols = get_declared_schema_and_key(declaration_df)
    checked_df = conform_checked(repartition_if_small(df), schema)
    destination = Destination.create(
        spark, output_folder(spark, out_dir), schema, key_cols
    )
    with destination.transaction() as transaction:
        checked_df = transaction.stage(checked_df)
        write_rows(transaction, checked_df.filter(col(PROBLEMS).isNull()), mode)
        write_quarantine = (
            transaction.replace if mode == TRUNCATE_INSERT else transaction.append
        )
        write_quarantine(checked_df.filter(col(PROBLEMS).isNotNull()), QUARANTINE)
    return destination.read()


def conform_widen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform shipments to a narrower schema: widen numeric types, fill a missing column and flag overflow.

    An unsigned tracking number that overflows a signed 64-bit integer never wraps around: it becomes
    null, and its row is marked as not ``loadable``.
    """
    target_schema = StructType.fromDDL(
        "shipment_id bigint not null, tracking_no bigint, pieces bigint, weight_kg double, depot string"
    )
    conformed_df = conform_checked(
        read_table(spark, data_dir, "shipments"), target_schema
    )
    return conformed_df.select(
        *target_schema.names, col(PROBLEMS).isNull().alias("loadable")
    )


def wide_decimal_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preserve decimals of up to 76 digits as lossless strings, and downcast those that fit NUMERIC.

    ``fits`` is the narrowest native type that holds the value without rounding, 'too_wide' if there is
    none, or 'invalid' for a non-numeric string.
    """
    raw_value = col("insured_value")
    decimal_str = col("exact_text")
    native_type = narrowest_native_decimal(
        count_integer_digits(decimal_str), count_fractional_digits(decimal_str)
    )
    fits = when(decimal_str.isNotNull(), coalesce(native_type, lit("too_wide"))).when(
        raw_value.isNotNull(), "invalid"
    )
    narrow_value = when(col("fits") == "NUMERIC", decimal_str.try_cast("decimal(38,9)"))
    return (
        read_table(spark, data_dir, "shipments")
        .withColumn("exact_text", exact_text(raw_value))
        .withColumn("fits", fits)
        .select("shipment_id", "exact_text", "fits", narrow_value.alias("narrow_value"))
    )


JOBS = [
    raw_records_load,
    conform_rejects,
    conform_strict_batches,
    conform_widen,
    wide_decimal_carry,
]
