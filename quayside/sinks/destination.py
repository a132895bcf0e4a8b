"""A destination: a folder of Parquet tables that are committed together atomically.

Spark can neither overwrite a Parquet table that it is reading nor commit two tables at once, yet
rows must be committed together with their load record. So every write goes to a new subfolder,
and a small numbered manifest in ``_versions`` then lists the current paths. A job that fails
before the manifest is published makes no visible changes.

Each destination supports one writer at a time. A concurrent writer is rejected on file systems where
rename does not overwrite, such as HDFS. Superseded files are retained for readers that still use them.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from operator import and_, or_
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, try_validate_utf8, xxhash64
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from quayside.errors import (
    ConcurrentWrite,
    MissingDestination,
    SchemaMismatch,
    classified_failures,
)
from quayside.functions.json_text import NESTED_TYPES, find_string_fallback_leaves
from quayside.functions.text import column
from quayside.operators.skew import key_hash, lookup_join
from quayside.sinks.views import define_view, build_file_query
from quayside.sources.files import Folder, FolderAllocator, literal_glob, path_of
from quayside.sources.scratch import output_folder, scratch_tables

logger = logging.getLogger(__name__)

# The destination's main table. Ledgers, quarantines and reports are auxiliary tables.
ROWS = "rows"
QUARANTINE = "quarantine"
REPORT = "report"

# Zero-padded width of the version number in manifest file names and data folder prefixes.
VERSION_DIGITS = 12
# File lookups for more rows than this first probe with a sample of one in ``KEYS_PER_PROBE`` keys.
LARGE_SEARCH_ROWS = 100_000
KEYS_PER_PROBE = 32

_VERSIONS = "_versions"
# Key types whose Parquet min/max statistics are safe to use for row group pruning.
_RANGED_TYPES = (IntegralType, StringType)


class Snapshot:
    """The destination as of a specific version."""

    def __init__(self, spark: SparkSession, path: str, version: int, state: dict):
        self.spark = spark
        self.path = path
        self.version = version
        self.key: list[str] = state["key"]
        # Small metadata values committed with the rows, such as cursors and stream progress.
        self.marks: dict = state["marks"]
        self._tables: dict = state["tables"]

    @property
    def schema(self) -> StructType:
        """The declared schema, with its nullability and metadata."""
        return self._schema_of(ROWS)

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(
        self, table: str = ROWS, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with ``fallback_schema``, if given."""
        if self.has(table):
            return self._scan(self._schema_of(table), self.locations(table))
        if fallback_schema is None:
            raise MissingDestination(f"{self.path} has no table {table}")
        return self._scan(fallback_schema, [])

    def locations(self, table: str = ROWS) -> list[str]:
        """Return the folders and files that make up a table, for use by external readers."""
        return [
            name if ":/" in name else f"{self.path}/{name}"
            for name in self._tables[table]["paths"]
        ]

    def files(self, table: str = ROWS) -> set[str]:
        return set(map(path_of, self.read(table).inputFiles()))

    def files_smaller_than(self, size: int, table: str = ROWS) -> set[str]:
        if not self.locations(table):
            return set()
        small_files_df = self.read(table).filter(col("_metadata.file_size") < size)
        return _file_names(small_files_df.select("_metadata.file_path"))

    def read_files(self, files: Iterable[str], table: str = ROWS) -> DataFrame:
        return self._scan(self._schema_of(table), sorted(files))

    def _schema_of(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(self, schema: StructType | str, locations: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*map(literal_glob, locations))
        # limit(0) lets the optimizer eliminate joins with an empty table.
        return df if locations else df.limit(0)


class Transaction(Snapshot):
    """Changes that are written eagerly but committed atomically. The transaction reads its own writes.

    Multiple threads may use it concurrently, as long as they modify different tables.
    """

    def __init__(self, spark: SparkSession, path: str, version: int, state: dict):
        super().__init__(spark, path, version, state)
        self._state = state
        self._unchanged = json.dumps(state)
        self._written = FolderAllocator(spark, path)
        self._ending = ExitStack()
        self._keep = self._ending.enter_context(scratch_tables(spark))

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame in the shared folder until the transaction ends."""
        return self._keep(df)

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the transaction ends. It must be deterministic, as lost partitions are recomputed."""
        self._ending.callback(df.unpersist)
        return df.persist()

    def rows_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the target rows that share a key with ``df``.

        Only row groups that overlap the input's key range are read. Changes to recent keys
        therefore skip the older part of a table that is clustered by key.
        """
        return (
            self.read().filter(_build_key_range_filter(df, keys))
            if self.locations()
            else self.read()
        )

    def files_holding(self, df: DataFrame, keys: Sequence[str]) -> set[str]:
        """Return a superset of the files that share a key with ``df``, scanning key columns pruned as in ``rows_near``."""
        return self.files_holding_any([(df, keys)])

    def files_holding_any(
        self, lookups: Sequence[tuple[DataFrame, Sequence[str]]]
    ) -> set[str]:
        """Run ``files_holding`` for several DataFrames, each with its own key columns, in one scan."""
        if not lookups or not self.locations():
            return set()
        if not all(keys for _, keys in lookups):
            return self.files()
        in_range = reduce(or_, [_build_key_range_filter(*lookup) for lookup in lookups])
        hashes = explode(array(*[key_hash(keys) for _, keys in lookups]))
        source_hashes = reduce(
            DataFrame.union,
            [df.select(key_hash(keys).alias("hash")) for df, keys in lookups],
        )

        def find_matching_files(df: DataFrame, hash_filter: Column) -> set[str]:
            candidate_df = df.filter(in_range).select(
                "*", col("_metadata.file_path").alias("_file")
            )
            target_hashes = candidate_df.select("_file", hashes.alias("hash")).filter(
                hash_filter
            )
            matched_df = lookup_join(
                target_hashes,
                source_hashes.filter(hash_filter).distinct(),
                ["hash"],
                "left_semi",
            )
            return _file_names(matched_df.toDF("hash", "file_path"))

        if source_hashes.count() <= LARGE_SEARCH_ROWS:
            return find_matching_files(self.read(), lit(True))
        # A sample of a large key set finds most files. Only the remaining files are scanned for the other keys.
        is_sampled = col("hash") % KEYS_PER_PROBE == 0
        matched_files = find_matching_files(self.read(), is_sampled)
        remaining_files = self.files() - matched_files
        return (
            matched_files
            | find_matching_files(self.read_files(remaining_files), ~is_sampled)
            if remaining_files
            else matched_files
        )

    def append(self, df: DataFrame, table: str = ROWS) -> DataFrame:
        """Append rows that already match the table's schema, and return them as read from the new files."""
        entry = self._tables.setdefault(
            table, {"schema": df.schema.jsonValue(), "paths": []}
        )
        schema = self._schema_of(table)
        if _get_column_types(df.schema) != _get_column_types(schema):
            raise SchemaMismatch(
                f"{table} is {schema.simpleString()}, but the rows are {df.schema.simpleString()}"
            )
        name = self._written.new_name(f"{table}/{_pad_version(self.version + 1)}-")
        aligned_df = (
            df if df.columns == schema.names else df.select(*map(column, schema.names))
        )
        aligned_df.write.parquet(f"{self.path}/{name}")
        entry["paths"].append(name)
        return self._scan(schema, [f"{self.path}/{name}"])

    def replace(self, df: DataFrame, table: str = ROWS) -> DataFrame:
        """Overwrite the table with ``df``."""
        if self.has(table):
            self._tables[table]["paths"] = []
        return self.append(df, table)

    def drop(self, table: str) -> None:
        """Remove an auxiliary table from the manifest, if it exists."""
        self._tables.pop(table, None)

    def rewrite(
        self, files: set[str], df: DataFrame, table: str = ROWS, in_order: bool = False
    ) -> None:
        """Replace the given files with ``df``, leaving the other files unchanged.

        Rows of the main table are clustered by key, unless they are already ``in_order``. Each new
        file then covers a narrow key range, so the next small merge also rewrites few files.
        """
        if files:
            affected_folders = set(map(dirname, files))
            other_locations = [
                location
                for location in self.locations(table)
                if location not in affected_folders
            ]
            expanded_files = [
                file
                for file in sorted(self.files(table))
                if dirname(file) in affected_folders
            ]
            retained_locations = [
                location
                for location in dict.fromkeys([*other_locations, *expanded_files])
                if location not in files
            ]
            self._tables[table]["paths"] = [
                location.removeprefix(f"{self.path}/")
                for location in retained_locations
            ]
        self.append(
            (
                _cluster_by_key(df, self.key)
                if table == ROWS and self.key and not in_order
                else df
            ),
            table,
        )

    def publish(
        self,
        view: str,
        query: str = f"SELECT * FROM {ROWS}",
        tables: Sequence[str] = (ROWS,),
    ) -> None:
        """Register a query over the given tables as a Spark catalog view, refreshed on every commit."""
        self._state.setdefault("views", {})[view] = {
            "query": query,
            "tables": list(tables),
        }

    def _adopt(self, location: str) -> None:
        df = self._scan(self.schema, [location])
        if all(
            location in (file, dirname(file)) for file in map(path_of, df.inputFiles())
        ):
            self._tables[ROWS]["paths"].append(location)
        else:
            # Partition values are encoded in folder names and would be lost when reading individual files.
            self.append(df)

    @contextmanager
    def _committing(self, versions: Folder) -> Iterator["Transaction"]:
        with classified_failures():
            try:
                with self._ending:
                    yield self
            except BaseException:
                self._written.remove_all()
                raise
            self._commit(versions)
        # If the job fails here, its views stay one commit behind until a later transaction completes.
        for view, definition in self._state.get("views", {}).items():
            define_view(
                self.spark,
                view,
                definition["query"],
                {table: self._as_sql(table) for table in definition["tables"]},
            )

    def _commit(self, versions: Folder) -> None:
        state = json.dumps(self._state)
        if self.version and state == self._unchanged:
            return
        if not versions.publish(_version_file(self.version + 1), state.encode()):
            self._written.remove_all()
            raise ConcurrentWrite(
                f"another writer changed {self.path} after version {self.version}"
            )
        logger.info("Committed version %d of %s", self.version + 1, self.path)

    def _as_sql(self, table: str) -> str:
        return build_file_query(
            self.spark, self._schema_of(table), self.path, self.locations(table)
        )


class Destination:
    """A handle to a destination folder. Reads and writes fail if the destination has not been created."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Folder(spark, f"{path}/{_VERSIONS}")
        self.spark, self.path = spark, dirname(self._versions.path)
        self._last_seen = 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        existing: str | None = None,
    ) -> "Destination":
        """Create a destination, unless one with the same schema and key already exists at the path.

        ``key`` is recorded for merges and audits, but never enforced. ``existing`` is a Parquet table
        that provides the initial rows. Its files are registered in place, and only copied if it is partitioned.
        They are never modified or deleted, and no other process may do so while the destination references them.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        _validate_declaration(schema, key)
        destination = cls(spark, path)
        if destination.exists():
            return destination._expecting(schema, key)
        state = {
            "key": list(key),
            "marks": {},
            "tables": {ROWS: {"schema": schema.jsonValue(), "paths": []}},
        }
        with Transaction(spark, destination.path, 0, state)._committing(
            destination._versions
        ) as transaction:
            if existing is not None:
                table = Folder(spark, existing)
                if not table.exists():
                    raise MissingDestination(f"there is no table at {existing}")
                transaction._adopt(table.path)
        return destination

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        schema: StructType,
        key: Sequence[str],
        existing: str | None = None,
    ) -> "Destination":
        """Return the destination at ``out_dir`` if given, otherwise create one in the shared folder.

        An explicit destination must already exist: creating it here would let a mistyped path reload all data.
        """
        if out_dir:
            return cls(spark, out_dir)._expecting(schema, key)
        return cls.create(spark, output_folder(spark, None), schema, key, existing)

    def exists(self) -> bool:
        return self._versions.has(_version_file(1))

    def publish(self, view: str) -> None:
        """Register the main table as a Spark catalog view, refreshed on every commit."""
        with self.transaction() as transaction:
            transaction.publish(view)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the current version, or of an earlier one whose files are still retained."""
        return Snapshot(self.spark, self.path, *self._load(version))

    def read(
        self, table: str = ROWS, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, fallback_schema)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        with Transaction(self.spark, self.path, *self._load())._committing(
            self._versions
        ) as transaction:
            yield transaction

    def _expecting(self, schema: StructType, key: Sequence[str]) -> "Destination":
        if not self.exists():
            expected = f"the key {' '.join(key)} and the schema '{schema.toDDL()}'"
            raise MissingDestination(
                f"there is no destination at {self.path}; create it with {expected}"
            )
        actual = self.snapshot()
        if (_get_column_types(actual.schema), actual.key) != (
            _get_column_types(schema),
            list(key),
        ):
            raise SchemaMismatch(
                f"{self.path} is already {actual.schema.simpleString()} with key {actual.key}"
            )
        return self

    def _current_version(self) -> int:
        """Find the latest version by exponential search from the last one seen.

        Versions are contiguous, so no directory listing is needed.
        """
        latest, step = self._last_seen, 1
        while self._versions.has(_version_file(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._versions.has(_version_file(latest + step))
        self._last_seen = latest
        return latest

    def _load(self, version: int | None = None) -> tuple[int, dict]:
        current = self._current_version()
        if not current:
            raise MissingDestination(
                f"there is no destination at {self.path}; create it before loading"
            )
        version = current if version is None else version
        if not 1 <= version <= current:
            raise MissingDestination(
                f"{self.path} has versions 1 to {current}, not {version}"
            )
        return version, json.loads(self._versions.read_text(_version_file(version)))


def _pad_version(version: int) -> str:
    return f"{version:0{VERSION_DIGITS}d}"


def _version_file(version: int) -> str:
    return f"{_pad_version(version)}.json"


def _cluster_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort by key, salting with a hash of the values to spread hot keys across tasks."""
    excluded_types = (*NESTED_TYPES, VariantType)
    hash_columns = [
        column(field.name)
        for field in df.schema
        if not isinstance(field.dataType, excluded_types)
    ]
    salted_df = df.withColumn(
        "_spread", xxhash64(lit(0), *hash_columns)
    ).repartitionByRange(*map(column, key), "_spread")
    return salted_df.drop("_spread").sortWithinPartitions(*map(column, key))


def _file_names(df: DataFrame) -> set[str]:
    """Collect the distinct ``file_path`` values. The result is no larger than Spark's own file listing."""
    return {
        path_of(row.file_path) for row in df.select("file_path").distinct().collect()
    }


def _build_key_range_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a range predicate covering all keys in ``df``, with literal bounds to allow predicate pushdown."""
    keys_df = df.select(*map(column, keys))

    def build_min_max(field: StructField) -> Column:
        min_max = [agg_func(column(field.name)) for agg_func in (F.min, F.max)]
        # Invalid UTF-8 would be altered when converted to a literal, so it is not used as a bound.
        return array(
            *(
                map(try_validate_utf8, min_max)
                if isinstance(field.dataType, StringType)
                else min_max
            )
        )

    prunable_fields = [
        field for field in keys_df.schema if isinstance(field.dataType, _RANGED_TYPES)
    ]
    key_stats = (
        keys_df.select(*map(build_min_max, prunable_fields)).first()
        if prunable_fields
        else ()
    )
    bounds = [
        (column(field.name), min_max)
        for field, min_max in zip(prunable_fields, key_stats)
        if None not in min_max
    ]
    return reduce(
        and_,
        [key.isNull() | key.between(*min_max) for key, min_max in bounds],
        lit(True),
    )


def _validate_declaration(schema: StructType, key: Sequence[str]) -> None:
    for field in schema:
        find_string_fallback_leaves(field)
    if len({name.lower() for name in schema.names}) < len(schema):
        raise SchemaMismatch(
            f"column names must differ by more than case: {', '.join(schema.names)}"
        )
    if unknown_columns := [name for name in key if name not in schema.names]:
        raise SchemaMismatch(
            f"the key names unknown columns: {', '.join(unknown_columns)}"
        )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
