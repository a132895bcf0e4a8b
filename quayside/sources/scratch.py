"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import LandingError
from quayside.sources.files import FolderAllocator, literal_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"

# A function that writes a DataFrame to storage and reads it back, such as ``materialise``.
Materialiser = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without: it gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise LandingError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="quayside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique output path under the shared directory."""
    return (
        str(out_dir) if out_dir else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a new path under the shared directory and read it back.

    The result is computed once and survives executor loss. Unlike a checkpoint, Parquet files support
    column pruning and give Spark accurate size statistics, so the data is broadcast only when it is
    actually small.
    """
    spark = rows.sparkSession
    return materialise_at(
        spark, rows, f"{shared_folder(spark)}/kept-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a ``Materialiser`` whose tables are deleted when the context exits."""
    allocator = FolderAllocator(spark, shared_folder(spark))
    try:
        yield lambda rows: materialise_at(
            spark, rows, f"{allocator.path}/{allocator.new_name('stage-')}"
        )
    finally:
        allocator.remove_all()


def materialise_at(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Like ``materialise``, but write to the new directory ``location`` and read back with the given session."""
    # Dictionary encoding costs more than it saves on data read only a few times, and distorts size estimates.
    rows.write.option("parquet.enable.dictionary", "false").parquet(location)
    return spark.read.schema(rows.schema).parquet(literal_glob(location))
