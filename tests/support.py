"""Helpers for building small inputs and for comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.sources.tables import SCHEMAS, declared_schema

START = datetime(2026, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(declared_schema(name))
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving the DataFrame's order."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def assert_values(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(collect_tuples(df)) == Counter(expected)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, converting timezone-aware timestamps to UTC datetimes."""
    return _cast_to_utc(df.toArrow()).to_pylist()


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return _cast_to_utc(pa.table(connection.sql(query)))


def to_multiset(rows: Iterable[dict]) -> Counter:
    """Convert flat rows to a multiset, treating NaN values as equal."""
    return Counter(
        tuple(sorted((name, _normalize_nan(value)) for name, value in row.items()))
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    actual_rows, expected_rows = (
        to_multiset(collect_dicts(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:2]!s:.900}; "
            f"{missing.total()} missing rows, such as {list(missing)[:2]!s:.900}"
        )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    actual = _cast_to_utc(df.toArrow())
    expected = run_duckdb_query(data_dir, query)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> list[int]:
    """Run a query and return the output row count of each scan. AQE must be disabled."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scans = execution.executedPlan().collectLeaves()
    return [
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    ]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run a query with AQE disabled and return the total size of its shuffled rows in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def measure_job_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Run a job with automatic broadcast joins disabled and return its result and total shuffle write bytes."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = job()
    return result, get_total_shuffle_write() - bytes_before


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_nan(value):
    return ("float", "nan") if isinstance(value, float) and math.isnan(value) else value


def _cast_to_utc(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(dtype) and dtype.tz
            else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
