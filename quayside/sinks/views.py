"""Spark catalog views over lists of Parquet paths, for querying a destination with plain SQL."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from posixpath import split

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quayside.sources.files import literal_glob


def define_view(
    spark: SparkSession, name: str, query: str, tables: Mapping[str, str]
) -> None:
    """Create or alter a persistent view in a single statement. ``tables`` maps CTE names to their SQL."""
    ctes = ", ".join(
        f"{_quote_identifier(table)} AS ({statement})"
        for table, statement in tables.items()
    )
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS WITH {ctes} {query}"
    )


def build_file_query(
    spark: SparkSession, schema: StructType, root: str, locations: Sequence[str]
) -> str:
    """Build a SQL query over ``locations``. Adopted files (those outside ``root``) may be missing columns."""
    globs_by_dir = defaultdict(list)
    for location in locations:
        directory, subpath = (
            (root, location[len(root) + 1 :])
            if location.startswith(f"{root}/")
            else split(location)
        )
        globs_by_dir[directory].append(literal_glob(subpath))

    def build_select(available_cols: Sequence[str]) -> str:
        values = [
            _quote_identifier(name) if name in available_cols else "NULL"
            for name in schema.names
        ]
        casts = [
            f"CAST({value} AS {field.dataType.simpleString()})"
            for value, field in zip(values, schema)
        ]
        return "SELECT " + ", ".join(
            f"{cast} AS {_quote_identifier(name)}"
            for cast, name in zip(casts, schema.names)
        )

    queries = []
    for directory, globs in globs_by_dir.items():
        pattern = f"{literal_glob(directory)}/{{{','.join(globs)}}}"
        available_cols = (
            schema.names if directory == root else spark.read.parquet(pattern).columns
        )
        queries.append(
            f"{build_select(available_cols)} FROM parquet.{_quote_identifier(pattern)}"
        )
    return " UNION ALL ".join(queries) or f"{build_select([])} WHERE false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
