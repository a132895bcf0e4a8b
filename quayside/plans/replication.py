"""Full-table replication jobs: discover the schema, map the types, create the destination and load it."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    size,
    when,
)

from quayside.concurrency import run_concurrently
from quayside.functions.type_map import to_native
from quayside.modes import INSERT_ONLY, TRUNCATE_INSERT, UPSERT, WRITE_MODES
from quayside.sinks.batches import write_batch, write_source
from quayside.sinks.destination import Destination
from quayside.sources.files import literal_glob
from quayside.sources.schemas import DeclaredColumn, destination_schema, landing_schema
from quayside.sources.scratch import materialise, output_folder
from quayside.sources.tables import TABLE_KEY, table_path

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    table_catalog string, table_schema string, table_name string, status string, failure string, row_count bigint"""


def replicate_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "lineitem",
    key: str = "l_orderkey,l_linenumber",
    refreshes: int = 2,
) -> DataFrame:
    """Replicate a table by full refresh, inferring its schema at runtime.

    Each refresh overwrites the previous one. Unsupported types are rejected before the destination is
    created. ``key`` is a comma-separated list of columns recorded as the unenforced primary key.
    """
    source = spark.read.parquet(literal_glob(table_path(data_dir, table)))
    schema = landing_schema(source.schema)
    destination = Destination.create(
        spark, output_folder(spark, out_dir), schema, key.split(",") if key else []
    )
    for _ in range(refreshes):
        write_batch(destination, source, TRUNCATE_INSERT)
    return destination.read()


def replicate_tables(
    catalog: DataFrame,
    selection: DataFrame,
    out_dir: str | None = None,
    max_workers: int = 4,
) -> DataFrame:
    """Replicate the selected catalog tables, each with its own schema, key and write mode.

    ``catalog`` is the output of ``describe_tables``. ``selection`` contains each table's identifier,
    Parquet ``source`` path and ``write_mode``. A null mode defaults to upsert for tables with a primary
    key and to full refresh otherwise. Because schemas differ, each table runs as a separate Spark job,
    up to ``max_workers`` at a time. A failure in one table does not stop the others.

    Returns a ``status`` per table: 'copied', 'unchanged', 'failed', 'refused' or 'not_selected'.
    A table is 'unchanged' only if its content matches the last replicated version. ``problem`` holds
    the failure message, or the reason the table was or would be rejected.
    """
    spark = catalog.sparkSession
    folder = output_folder(spark, out_dir)
    plan = materialise(plan_replication(catalog, selection))
    valid_tables = plan.filter(col("source").isNotNull() & col("refusal").isNull())
    results = []
    for tables in batched(valid_tables.toLocalIterator(), 16 * max_workers):
        results += run_concurrently(
            spark,
            *[partial(_copy_table, spark, table, folder) for table in tables],
            at_once=max_workers,
        )
    status = coalesce(
        "status", when(col("source").isNull(), "not_selected").otherwise("refused")
    )
    return plan.join(
        spark.createDataFrame(results, _OUTCOME_SCHEMA), TABLE_KEY, "left"
    ).select(
        *TABLE_KEY,
        "write_mode",
        array_size("columns").alias("column_count"),
        array_size("primary_key").alias("key_columns"),
        status.alias("status"),
        coalesce("failure", "refusal").alias("problem"),
        "row_count",
    )


def reload_versions(
    snapshots: Sequence[tuple[str, DataFrame]],
    key: Sequence[str],
    modes: Sequence[str],
    out_dir: str | None = None,
) -> DataFrame:
    """Load successive snapshots of a source into one destination per write mode.

    ``snapshots`` holds ``(run_id, DataFrame)`` pairs. Retrying the previous snapshot is a no-op. Returns
    each destination's rows after every load, tagged with ``write_mode`` and the snapshot number ``offer_no``.
    """
    spark = snapshots[0][1].sparkSession
    schema = landing_schema(snapshots[0][1].schema)
    folder = output_folder(spark, out_dir)
    destinations = {
        mode: Destination.create(spark, f"{folder}/{mode}", schema, key)
        for mode in modes
    }

    def load_snapshot(
        mode: str, snapshot_no: int, run_id: str, source: DataFrame
    ) -> DataFrame:
        write_source(destinations[mode], source, mode, run_id)
        return (
            destinations[mode]
            .read()
            .withColumns({"write_mode": lit(mode), "offer_no": lit(snapshot_no)})
        )

    results = []
    for snapshot_no, snapshot in enumerate(snapshots, 1):
        results += run_concurrently(
            spark,
            *[partial(load_snapshot, mode, snapshot_no, *snapshot) for mode in modes],
        )
    return reduce(DataFrame.unionByName, results)


def plan_replication(catalog: DataFrame, selection: DataFrame) -> DataFrame:
    """Resolve each table's write mode and set ``refusal`` if its destination cannot be created."""
    has_primary_key = size("primary_key") > 0
    mode = col("write_mode")
    column_names = col("columns.name")
    rejection_reason = (
        when(col("columns").isNull(), "not_in_catalog")
        .when(size("columns") == 0, "no_columns")
        .when(
            exists(
                "columns.type",
                lambda canonical_type: to_native(canonical_type).isNull(),
            ),
            "unmapped_type",
        )
        .when(size(array_except("primary_key", column_names)) > 0, "unknown_key_column")
        .when(~mode.isin(*WRITE_MODES), "unknown_mode")
        .when(mode.isin(UPSERT, INSERT_ONLY) & ~has_primary_key, "no_key")
    )
    return (
        catalog.join(selection, TABLE_KEY, "full")
        .withColumn(
            "write_mode",
            coalesce(mode, when(has_primary_key, UPSERT).otherwise(TRUNCATE_INSERT)),
        )
        .withColumn("refusal", rejection_reason)
    )


def replica_path(folder: str, identifier: list[str]) -> str:
    """Return the path of a table's replica, escaping each identifier part to prevent path traversal."""
    return "/".join(
        [
            folder,
            *(quote(part, safe="").replace(".", "%2E") or "%" for part in identifier),
        ]
    )


def _copy_table(spark: SparkSession, table: Row, folder: str) -> tuple:
    identifier = [table[part] for part in TABLE_KEY]
    try:
        schema = destination_schema(
            [DeclaredColumn(*column) for column in table.columns]
        )
        source = spark.read.parquet(table.source)
        destination = Destination.create(
            spark, replica_path(folder, identifier), schema, table.primary_key
        )
        was_written = write_source(destination, source, table.write_mode, "replication")
        return (
            *identifier,
            "copied" if was_written else "unchanged",
            None,
            destination.read().count(),
        )
    except Exception as error:
        logger.exception("Could not copy %s", ".".join(identifier))
        return (
            *identifier,
            "failed",
            f"{type(error).__name__}: {error}".splitlines()[0],
            None,
        )


JOBS = [replicate_table]
