"""Destination maintenance: compact small files and find unreferenced files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from quayside.sinks.destination import ROWS, VERSION_DIGITS, Destination
from quayside.sources.files import Folder, literal_glob

SMALL_FILE_BYTES = 32 * 2**20
# Every batch adds a few small files to each table, so writers run compaction at this interval.
BATCHES_PER_COMPACTION = 100


def compact(
    destination: Destination,
    table: str = ROWS,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact a table's small files without changing its data or any other table.

    The main data table is sorted by key so that later merges touch fewer files.
    The delivery ledger is a separate table, so load history survives compaction.
    """
    with destination.transaction() as transaction:
        small_files = transaction.files_smaller_than(small_file_bytes, table)
        if len(small_files) > 1:
            df = transaction.read_files(small_files, table)
            sorts_by_key = table == ROWS and transaction.key
            transaction.rewrite(
                small_files, df if sorts_by_key else df.hint("rebalance"), table
            )


def compact_all(destination: Destination) -> None:
    """Compact the main data table and all auxiliary tables."""
    for table in destination.snapshot().tables:
        compact(destination, table)


def superseded_files(destination: Destination, retained_versions: int = 1) -> DataFrame:
    """Return the ``path`` and ``size_bytes`` of files unreferenced by the last ``retained_versions`` versions.

    These files were either replaced or orphaned by a job that failed before committing. The library
    never deletes them, because readers may still be using an older version. Files from writes that
    may still commit, and files adopted from an existing table, are excluded.
    """
    if retained_versions < 1:
        raise ValueError("the current version must be kept")
    spark = destination.spark
    # A replaced file is never referenced again, so only the oldest retained version needs checking.
    oldest = destination.snapshot(
        max(1, destination.snapshot().version - retained_versions + 1)
    )
    referenced = [
        literal_glob(location)
        for table in oldest.tables
        for location in oldest.locations(table)
    ]

    write_glob = f"*/{'[0-9]' * VERSION_DIGITS}-*"
    has_writes = Folder(spark, destination.path).last_name(write_glob) is not None
    files_df = _list_files(
        spark, [f"{literal_glob(destination.path)}/{write_glob}"] if has_writes else []
    )
    file_version = regexp_extract(
        "path", rf".*/(\d{{{VERSION_DIGITS}}})-[0-9a-f]{{32}}/", 1
    ).try_cast("bigint")
    return files_df.filter(file_version <= oldest.version).join(
        _list_files(spark, referenced), "path", "left_anti"
    )


def _list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Recursively list the files in directories matching ``patterns``, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(patterns))
    )
    return files_df.select("path", col("length").alias("size_bytes"))
