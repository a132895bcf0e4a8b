"""Export data as folders of plain, flat Parquet that any tool can load."""

import uuid
from collections.abc import Sequence
from posixpath import split

from pyspark.sql import DataFrame

from quayside.errors import LandingError, classified_failures
from quayside.functions.text import column
from quayside.operators.conform import json_text_columns
from quayside.sources.files import Folder, FolderAllocator, literal_glob

_MARKER = "_EXPORT"


def export(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` with nested columns as JSON, replacing any previous export at the path, and read it back.

    Files are written to a sibling staging folder that is then swapped in, so a failed write leaves the
    previous export intact. A replaced export is retained next to the new one as ``.NAME.replaced-*``.
    A non-empty folder that is not an export is rejected.
    """
    spark = df.sparkSession
    flat_df = json_text_columns(df)
    target = Folder(spark, path)
    if target.exists() and not target.has(_MARKER) and not target.is_empty():
        raise LandingError(f"{path} is not an earlier export, and will not be replaced")
    if partition_by:
        # Rebalance to avoid small files while still splitting very large partitions across tasks.
        flat_df = flat_df.hint("rebalance", *partition_by)

    parent, name = split(target.path)
    allocator = FolderAllocator(spark, parent)
    staging_name = allocator.new_name(f".{name}.incoming-")
    try:
        with classified_failures():
            flat_df.write.parquet(
                f"{parent}/{staging_name}", partitionBy=partition_by or None
            )
            Folder(spark, f"{parent}/{staging_name}").publish(_MARKER, b"")
            if target.exists():
                allocator.rename(name, f".{name}.replaced-{uuid.uuid4().hex}")
            allocator.rename(staging_name, name)
    finally:
        allocator.remove_all()
    return (
        spark.read.schema(flat_df.schema)
        .parquet(literal_glob(target.path))
        .select(*map(column, flat_df.columns))
    )
