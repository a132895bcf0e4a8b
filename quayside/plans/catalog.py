"""Jobs that discover, define and validate warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    size,
    when,
)

from quayside.functions.json_text import to_compact_json
from quayside.functions.text import anchor_pattern
from quayside.functions.type_map import to_canonical, to_native
from quayside.modes import TRUNCATE_INSERT, UPSERT
from quayside.operators.catalog import (
    BASE_TABLE,
    DATASET_KEY,
    PRIMARY_KEY,
    check_destinations,
    check_streams,
    build_table_definitions,
    describe_tables,
    resolve_catalog,
    get_user_tables,
    with_type_errors,
    with_native_type,
)
from quayside.operators.chains import is_active
from quayside.operators.skew import lookup_join
from quayside.sinks.batches import append_missing
from quayside.sinks.destination import REPORT, Destination
from quayside.sources.scratch import output_folder
from quayside.sources.tables import TABLE_KEY, read_table

VIEW_TYPES = ("VIEW", "MATERIALIZED VIEW")
# Matches the name of a merge's staging table. The capture group is the target table name.
STAGE_NAME_PATTERN = anchor_pattern(r"(.+)__stage_[0-9a-f]{16}")

UNMAPPED = "unmapped_columns"
REFUSALS = "refusals"
WARNINGS = "warnings"


def list_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a connection's datasets with their table counts, view counts and total size."""
    table_type = col("table_type")
    return (
        get_user_tables(read_table(spark, data_dir, "catalog_tables"))
        .groupBy(*DATASET_KEY)
        .agg(
            count_if(table_type == BASE_TABLE).alias("base_tables"),
            count_if(table_type.isin(*VIEW_TYPES)).alias("views"),
            count_if(~table_type.isin(BASE_TABLE, *VIEW_TYPES)).alias("other_tables"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
            F.max("created_at").alias("newest_created_at"),
        )
    )


def discover_endpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Describe each table: its ordered columns with their canonical types, and its primary key.

    Existing descriptions are overwritten. Columns of unknown type get a null type and are listed
    in the ``unmapped_columns`` table.
    """
    tables_df, columns_df, keys_df = (
        read_table(spark, data_dir, f"catalog_{suffix}")
        for suffix in ("tables", "columns", "keys")
    )
    endpoints_df = describe_tables(tables_df, columns_df, keys_df).select(
        *TABLE_KEY,
        "table_type",
        to_compact_json(col("columns")).alias("columns_json"),
        to_compact_json(col("primary_key")).alias("primary_key_json"),
        size("columns").cast("bigint").alias("column_count"),
        size(F.filter("columns.type", lambda type_name: type_name.isNull()))
        .cast("bigint")
        .alias("unmapped_columns"),
    )
    destination = Destination.create(
        spark, output_folder(spark, out_dir), endpoints_df.schema, TABLE_KEY
    )
    with destination.transaction() as transaction:
        affected_df = transaction.replace(endpoints_df).filter(
            col("unmapped_columns") > 0
        )
        unmapped_df = lookup_join(
            columns_df, affected_df, TABLE_KEY, "left_semi"
        ).filter(to_canonical(col("data_type")).isNull())
        transaction.replace(
            unmapped_df.select(*TABLE_KEY, "column_name", "data_type").distinct(),
            UNMAPPED,
        )
    return destination.read()


def define_destination_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Render the DDL for each declared table's columns and unenforced key, or reject the table before creation.

    Accepted definitions are written to the main table, and rejections to the ``refusals`` table.
    """
    tables_df = build_table_definitions(
        with_native_type(read_table(spark, data_dir, "endpoint_columns"))
    )
    ddl_cols = ["column_list", "key_clause"]
    error_cols = ["failed_column", "error"]
    destination = Destination.create(
        spark,
        output_folder(spark, out_dir),
        tables_df.drop(*error_cols).schema,
        TABLE_KEY,
    )
    with destination.transaction() as transaction:
        tables_df = transaction.stage(tables_df)
        accepted_df = transaction.replace(
            tables_df.filter(col("error").isNull()).drop(*error_cols)
        )
        rejected_df = transaction.replace(
            tables_df.filter(col("error").isNotNull()).drop(*ddl_cols), REFUSALS
        )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def provision_destinations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register declared tables that are missing from the warehouse, and reject any that could never be loaded.

    The outcome is 'refused' for an invalid column or nested leaf field; otherwise it is 'no_dataset',
    'exists', 'name_taken' if a non-table object has the name, or 'create'. Only 'create' tables are added
    to the registry, idempotently, with their native columns and key. The ``refusals`` side table lists the
    paths of invalid leaf fields, and ``warnings`` lists those that will be loaded as plain strings.
    """
    definition_cols = [*TABLE_KEY, "qualified_name", "column_list", "key_clause"]
    schema = ", ".join(f"{name} string" for name in definition_cols)
    registry = Destination.create(
        spark, output_folder(spark, out_dir), schema, TABLE_KEY
    )
    existing_df = (
        read_table(spark, data_dir, "catalog_tables")
        .select(*TABLE_KEY, "table_type")
        .distinct()
    )
    outcome = (
        when(col("error").isNotNull(), "refused")
        .when(col("table_schema") == "", "no_dataset")
        .when(col("table_type") == BASE_TABLE, "exists")
        .when(col("table_type").isNotNull(), "name_taken")
        .otherwise("create")
    )
    with registry.transaction() as transaction:
        columns_df = transaction.stage(
            with_type_errors(read_table(spark, data_dir, "endpoint_columns"))
        )
        errors_df = columns_df.select(
            *TABLE_KEY,
            col("column_name").alias("failed_column"),
            "failed_path",
            "error",
        )
        rejected_df = transaction.replace(
            errors_df.filter(col("error").isNotNull()), REFUSALS
        )
        degraded_df = columns_df.filter(size("degraded_paths") > 0).select(
            *TABLE_KEY, "column_name", "degraded_paths"
        )
        warning_counts_df = (
            transaction.replace(degraded_df, WARNINGS)
            .groupBy(*TABLE_KEY)
            .agg(count("*").alias("warned_columns"))
        )
        outcomes_df = (
            build_table_definitions(columns_df)
            .join(existing_df, TABLE_KEY, "left")
            .withColumn("outcome", outcome)
        )
        report_df = transaction.replace(outcomes_df, REPORT)
        append_missing(
            transaction,
            report_df.filter(col("outcome") == "create").select(definition_cols),
            TABLE_KEY,
        )
    return (
        report_df.join(rejected_df.drop("error"), [*TABLE_KEY, "failed_column"], "left")
        .join(warning_counts_df, TABLE_KEY, "left")
        .fillna(0, ["warned_columns"])
        .select(
            *TABLE_KEY,
            "outcome",
            "failed_column",
            "failed_path",
            col("error").alias("reason"),
            "warned_columns",
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between existing tables and their declared schemas.

    A column is 'missing' from the table, 'extra' in it, 'unrenderable' if its declared type has no
    native equivalent, or differs in 'type' or 'nullability'. Types are compared in canonical form, so
    aliases such as INT and INT64 match.
    """
    declared_df = (
        read_table(spark, data_dir, "endpoint_columns")
        .withColumn("expected_type", to_native(col("canonical_type")))
        .select(
            *TABLE_KEY,
            "column_name",
            "expected_type",
            to_canonical(col("expected_type")).alias("expected"),
            coalesce("required", lit(False)).alias("required"),
        )
    )
    columns_df = read_table(spark, data_dir, "catalog_columns")
    actual_df = (
        columns_df.drop("ordinal_position")
        .distinct()
        .select(
            *TABLE_KEY,
            "column_name",
            col("data_type").alias("actual_type"),
            to_canonical(col("data_type")).alias("actual"),
            (col("is_nullable") == "NO").alias("enforced"),
        )
    )
    drift = (
        when(col("actual_type").isNull(), "missing")
        .when(col("required").isNull(), "extra")
        .when(col("expected_type").isNull(), "unrenderable")
        .when(~col("expected").eqNullSafe(col("actual")), "type")
        .when(col("required") != col("enforced"), "nullability")
    )
    drift_df = (
        declared_df.join(actual_df, [*TABLE_KEY, "column_name"], "full")
        .select(
            *TABLE_KEY,
            "column_name",
            drift.alias("drift"),
            "expected_type",
            "actual_type",
        )
        .filter(col("drift").isNotNull())
    )
    return _filter_common_tables(drift_df, declared_df, columns_df)


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between an existing table's primary key and its declared key.

    Merges match on the declared key, while downstream consumers rely on the catalog's. A column is
    'missing' from the catalog's key or 'extra' in it; key column order is ignored.
    """
    declared_df = read_table(spark, data_dir, "endpoint_columns")
    declared_key_df = declared_df.filter(col("key_position").isNotNull()).select(
        *TABLE_KEY, "column_name", "key_position"
    )
    catalog_key_df = (
        read_table(spark, data_dir, "catalog_keys")
        .filter(col("constraint_type") == PRIMARY_KEY)
        .select(*TABLE_KEY, "column_name", "constraint_type")
        .distinct()
    )
    drift = when(col("constraint_type").isNull(), "missing").when(
        col("key_position").isNull(), "extra"
    )
    drift_df = (
        declared_key_df.join(catalog_key_df, [*TABLE_KEY, "column_name"], "full")
        .select(*TABLE_KEY, "column_name", drift.alias("drift"))
        .filter(col("drift").isNotNull())
    )
    return _filter_common_tables(
        drift_df, declared_df, read_table(spark, data_dir, "catalog_tables")
    )


def shared_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables written by multiple streams, where one stream's full refresh would delete the others' rows."""
    streams_df = resolve_catalog(read_table(spark, data_dir, "sync_streams"))
    return (
        streams_df.filter(
            col("table_catalog").isNotNull() & (col("table_schema") != "")
        )
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("stream_count"),
            count_if(col("write_mode") == TRUNCATE_INSERT).alias("refreshing_streams"),
            F.min("stream_id").alias("first_stream_id"),
        )
        .filter(col("stream_count") > 1)
    )


def destination_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every stream's destination exists, since a load never creates one.

    ``verdict`` is 'ready' or the first failed check: 'no_dataset' or 'no_catalog' in the stream config, or
    'dataset_missing', 'table_missing' or 'not_a_table' in the warehouse. This job is read-only.
    """
    tables_df = read_table(spark, data_dir, "catalog_tables")
    checked_df = check_destinations(
        read_table(spark, data_dir, "sync_streams"), tables_df
    )
    return checked_df.select(
        "stream_id", col("table_catalog").alias("resolved_catalog"), "verdict"
    )


def stream_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first issue that would block each configured stream from loading into the warehouse.

    ``blocker`` is the sync's own rejection reason, if any. Otherwise it is 'undeclared' if no column is
    declared for the stream's table, 'unloadable_type' if a column has no native type or has a leaf field that
    JSON serialisation would corrupt, 'no_key' for an upsert without a declared key, 'schema_drift' if a
    declared column is missing from the table or has a different type, or 'unfilled_column' if the table has
    an undeclared NOT NULL column. It is null if the stream is ready.
    """
    stream_config_df = read_table(spark, data_dir, "sync_streams")
    checked_df = check_streams(
        stream_config_df, read_table(spark, data_dir, "catalog_tables")
    )
    columns_df = read_table(spark, data_dir, "endpoint_columns")
    declared_df = (
        with_type_errors(columns_df)
        .groupBy(*TABLE_KEY)
        .agg(
            count("error").alias("unloadable_columns"),
            count("key_position").alias("key_columns"),
        )
    )
    unfilled_df = (
        read_table(spark, data_dir, "catalog_columns")
        .filter(col("is_nullable") == "NO")
        .join(columns_df, [*TABLE_KEY, "column_name"], "left_anti")
        .groupBy(*TABLE_KEY)
        .agg(count_distinct("column_name").alias("unfilled_columns"))
    )
    drift_df = (
        schema_drift(spark, data_dir)
        .filter(col("drift").isin("missing", "type"))
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("drifted_columns"))
    )
    blocker = coalesce(
        "refusal",
        when(col("key_columns").isNull(), "undeclared")
        .when(col("unloadable_columns") > 0, "unloadable_type")
        .when((col("write_mode") == UPSERT) & (col("key_columns") == 0), "no_key")
        .when(col("drifted_columns") > 0, "schema_drift")
        .when(col("unfilled_columns") > 0, "unfilled_column"),
    )
    count_cols = ["unloadable_columns", "drifted_columns", "unfilled_columns"]
    streams_df = lookup_join(
        checked_df,
        declared_df.join(drift_df, TABLE_KEY, "left").join(
            unfilled_df, TABLE_KEY, "left"
        ),
        TABLE_KEY,
    )
    return streams_df.select(
        "stream_id", "write_mode", blocker.alias("blocker"), *count_cols
    ).fillna(0, count_cols)


def orphan_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging tables orphaned by merges. A table is safe to drop if it has no active load job.

    A merge loads its batch into a staging table and drops the table afterwards. If the drop fails after
    the batch is acknowledged, it is never retried.
    """
    tables_df = read_table(spark, data_dir, "catalog_tables")
    staging_tables_df = (
        tables_df.filter(col("table_name").rlike(STAGE_NAME_PATTERN))
        .select(
            *TABLE_KEY,
            regexp_extract("table_name", STAGE_NAME_PATTERN, 1).alias("target_name"),
            "size_bytes",
        )
        .distinct()
    )
    targets_df = tables_df.select(
        *DATASET_KEY,
        col("table_name").alias("target_name"),
        lit(True).alias("target_exists"),
    )
    job_stats_df = (
        read_table(spark, data_dir, "load_jobs")
        .filter(col("table_name").rlike(STAGE_NAME_PATTERN))
        .select("job_id", *TABLE_KEY, "state")
        .distinct()
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("job_count"), (~bool_or(is_active())).alias("droppable"))
    )
    return (
        lookup_join(
            staging_tables_df, targets_df.distinct(), [*DATASET_KEY, "target_name"]
        )
        .join(job_stats_df, TABLE_KEY, "left")
        .fillna({"target_exists": False, "job_count": 0, "droppable": True})
        .select(
            *TABLE_KEY,
            "target_name",
            "target_exists",
            "size_bytes",
            "job_count",
            "droppable",
        )
    )


def _filter_common_tables(
    df: DataFrame, left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    common_tables_df = (
        left_df.select(*TABLE_KEY)
        .distinct()
        .join(right_df.select(*TABLE_KEY).distinct(), TABLE_KEY)
    )
    return lookup_join(df, common_tables_df, TABLE_KEY, "left_semi")


JOBS = [
    list_datasets,
    discover_endpoints,
    define_destination_tables,
    provision_destinations,
    schema_drift,
    key_drift,
    shared_destinations,
    destination_preflight,
    stream_readiness,
    orphan_stage_tables,
]
