"""Low-cost estimates for sizing merges, batches and timeouts.

Each job aggregates its input with fixed-size sketches or sums that support map-side combining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    octet_length,
    percentile_approx,
    regr_slope,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from quayside.functions.utc import timestamp_literal, micros_between
from quayside.operators.chains import has_committed
from quayside.operators.conform import json_text_columns
from quayside.operators.skew import lookup_join
from quayside.sources.tables import RECORD_KEY, read_table

# The theta sketch retains the 2**13 smallest hashes: it is exact below that cardinality and within about 1.1% above.
# Unlike Spark's HLL sketch, its estimate is unaffected by row order or duplicates.
THETA_LOG_ENTRIES = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size has a count error below 0.1% of the total rows.
TRACKED_VALUES = 3000
HOT_KEY_FRACTION = 0.0075
SKETCH_GROUPS = 1024


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct keys per stream in the target, in the delivered records and after merging the two.

    Row counts are exact. Key counts exclude nulls; they are exact up to a few thousand keys and accurate
    to within a few percent above that.
    """

    def build_key_sketches(table: str, side: str) -> DataFrame:
        keys = read_table(spark, data_dir, table).select(*RECORD_KEY)
        sketch = theta_sketch_agg("record_id", THETA_LOG_ENTRIES)
        return keys.groupBy("stream_id").agg(
            count("*").alias(f"{side}_rows"), sketch.alias(side)
        )

    merged_sketch = coalesce(
        theta_union("held", "delivered", THETA_LOG_ENTRIES), "held", "delivered"
    )
    return (
        build_key_sketches("target_rows", "held")
        .join(build_key_sketches("batch_records", "delivered"), "stream_id", "full")
        .select(
            "stream_id",
            "held_rows",
            "delivered_rows",
            theta_sketch_estimate("held").alias("held_keys"),
            theta_sketch_estimate("delivered").alias("delivered_keys"),
            theta_sketch_estimate(merged_sketch).alias("merged_keys"),
        )
        .fillna(0)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that could skew a merge.

    Reports every value found in at least 1% of rows and none found in fewer than 0.5%. Stream, account
    and record IDs are profiled separately, and null counts as a value.
    """
    key_columns = ["stream_id", "account_id", "record_id"]
    max_tracked = lit(TRACKED_VALUES)
    top_k = lit(int(1 / HOT_KEY_FRACTION) + 20)

    def estimate_top_k(name: str) -> Column:
        sketch = call_function("approx_top_k_combine", col(name), max_tracked)
        top_values = call_function("approx_top_k_estimate", sketch, top_k)
        return top_values.cast(
            "array<struct<key_value:string,estimated_rows:bigint>>"
        ).alias(name)

    # Merge the partial sketches in two stages so that no single task receives all of them. The second
    # stage groups by a constant so that an empty table returns no rows instead of an empty sketch.
    sketches = [
        call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
        for name in key_columns
    ]
    return (
        read_table(spark, data_dir, "batch_records")
        .select(*key_columns, (spark_partition_id() % SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(count("*").alias("rows"), *sketches)
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total_rows"), *map(estimate_top_k, key_columns))
        .unpivot("total_rows", key_columns, "key_column", "frequent")
        .select("key_column", inline("frequent"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * HOT_KEY_FRACTION)
    )


def approx_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load latency percentiles per location to help set polling timeouts."""
    duration_ms = expr("micros div 1000")
    return (
        _read_job_durations(spark, data_dir)
        .groupBy("job_location")
        .agg(
            count("*").alias("job_count"),
            *_percentiles(duration_ms, [50, 95, 99], "ms"),
            F.max(duration_ms).alias("max_ms"),
        )
    )


def approx_json_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the byte size of nested columns serialised as JSON to help choose batch sizes."""
    nested_columns = ["recipient", "parcels", "attrs"]

    def build_size_stats(name: str) -> Column:
        size = col(name)
        return struct(
            count(size).alias("cell_count"),
            coalesce(F.sum(size), lit(0)).alias("total_bytes"),
            F.max(size).alias("max_bytes"),
            *_percentiles(size, [50, 99], "bytes"),
        ).alias(name)

    json_values = json_text_columns(
        read_table(spark, data_dir, "shipments").select(*nested_columns)
    )
    sizes = json_values.select(
        *[octet_length(name).cast("bigint").alias(name) for name in nested_columns]
    )
    profiles = sizes.agg(*map(build_size_stats, nested_columns)).unpivot(
        [], nested_columns, "column_name", "profile"
    )
    return profiles.select("column_name", "profile.*")


def load_time_model(
    spark: SparkSession, data_dir: str, test_from: str = "2026-03-22T00:00:00Z"
) -> DataFrame:
    """Fit a linear regression of load time on payload size per location and evaluate it on later jobs.

    Each model is a least-squares fit to the committed jobs created before ``test_from``. ``test_mae``
    is its mean absolute error in seconds on the remaining jobs. Use the model to estimate how large
    a batch can be before polling times out.
    """
    jobs = (
        _read_job_durations(spark, data_dir)
        .filter(col("job_location").isNotNull() & col("input_bytes").isNotNull())
        .withColumns({"kb": col("input_bytes") / 1e3, "seconds": col("micros") / 1e6})
    )
    is_train = col("created_at") < timestamp_literal(test_from)
    slope = when(F.min("kb") < F.max("kb"), regr_slope("seconds", "kb")).otherwise(0.0)
    models = (
        jobs.filter(is_train)
        .groupBy("job_location")
        .agg(
            count("*").alias("train_jobs"),
            (avg("seconds") - slope * avg("kb")).alias("base_seconds"),
            slope.alias("seconds_per_kb"),
        )
    )
    prediction_error = (
        col("base_seconds") + col("seconds_per_kb") * col("kb") - col("seconds")
    )
    test_metrics = (
        lookup_join(jobs.filter(~is_train), models, ["job_location"], "inner")
        .groupBy("job_location")
        .agg(
            count("*").alias("test_jobs"),
            avg(F.abs(prediction_error)).alias("test_mae"),
        )
    )
    return (
        models.join(test_metrics, "job_location", "left")
        .fillna(0, ["test_jobs"])
        .select(
            "job_location",
            "train_jobs",
            "test_jobs",
            "base_seconds",
            "seconds_per_kb",
            "test_mae",
        )
    )


def _read_job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct committed jobs with their duration in ``micros``."""
    jobs = read_table(spark, data_dir, "load_jobs").filter(
        has_committed() & (col("ended_at") >= col("created_at"))
    )
    duration_micros = micros_between(col("created_at"), col("ended_at"))
    return jobs.select(
        "job_id",
        "job_location",
        "created_at",
        "input_bytes",
        duration_micros.alias("micros"),
    ).distinct()


def _percentiles(column: Column, percentiles: list[int], unit: str) -> list[Column]:
    """Estimate several percentiles from a single sketch so that the results are monotonic."""
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}_{unit}")
        for index, percentile in enumerate(percentiles)
    ]


JOBS = [
    approx_key_uniqueness,
    approx_hot_keys,
    approx_load_latency,
    approx_json_sizes,
    load_time_model,
]
