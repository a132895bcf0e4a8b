"""Web archives as a Spark data source named ``warc``: plain, gzipped whole, or gzipped by record.

The reader plans partitions of whole files, of about ``partition_bytes`` each, or smaller if that gives
fewer than ``least_partitions``. It parses a record's headers first, and holds Spark's predicates on the
record type, the other header columns and the length against them. A block is decoded only if its record
passes, and only if the schema has ``payload`` or ``http_head``. A header that is absent is null. An empty
folder or file has no rows, and a damaged file fails the read with its name.

Predicates are taken only with the option ``push_filters``, because Spark 4.1 keeps one Python reader for
all the queries on a loaded DataFrame, which would then share their filters. ``read_warc`` uses it safely.

The writer takes the same columns; only ``record_type`` is needed, and unknown ones are ignored. A null
payload is empty, and a missing id, date or digest of a response is filled in. Tasks write hidden files of
about ``file_bytes``, and only those of the attempts that Spark accepts get their names, so a task that
runs twice adds its records once. It adds to a folder, and never overwrites.

Paths are those that Arrow's file systems reach, such as local, ``hdfs://``, ``s3://`` and ``gs://``.
"""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    labelled_digest,
    scan_records,
    split_block,
)
from quayside.llm.workers import ship_package

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
# ``headers`` holds the headers that have no dedicated column, keyed by lowercase name.
HEADER_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in HEADER_COLUMNS),
        "content_length long, headers map<string, string>, file string",
    ]
)
FULL_SCHEMA = f"{HEADER_SCHEMA}, http_head binary, payload binary"
PARTITION_BYTES = 16 << 20
FILE_BYTES = 128 << 20

_WRITE_BATCH_SIZE = 64
_BATCH_BYTES = 1 << 20
_BATCH_RECORDS = 4096
_COMPARISONS: dict[type[ds.Filter], Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values or (None if None in values else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | str | None = None,
    payloads: bool = True,
    **options,
) -> DataFrame:
    """Read WARC records from a file or directory. If ``payloads`` is false, no blocks are decoded.

    ``predicate`` is pushed down. Later filters on the result are not, so the DataFrame is safe to reuse.
    """
    register_warc(spark)
    options.setdefault("least_partitions", spark.sparkContext.defaultParallelism)
    reader = (
        spark.read.format("warc")
        .schema(FULL_SCHEMA if payloads else HEADER_SCHEMA)
        .options(**options)
    )
    if predicate is None:
        return reader.load(path)
    # Always true, but acts as a pushdown barrier: Spark never moves a filter past a non-deterministic one.
    barrier = spark_partition_id() >= 0
    return reader.load(path, push_filters="true").where(predicate).where(barrier)


def write_warc(records: DataFrame, path: str, **options) -> None:
    register_warc(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(path)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        reader_cls = (
            FilteringWarcReader
            if self.options.get("push_filters") == "true"
            else WarcReader
        )
        partition_bytes = int(self.options.get("partition_bytes", PARTITION_BYTES))
        return reader_cls(
            self.options["path"],
            schema,
            partition_bytes,
            int(self.options.get("least_partitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; use the mode 'append'"
            )
        options = self.options
        return WarcWriter(
            options["path"],
            int(options.get("file_bytes", FILE_BYTES)),
            int(options.get("level", 1)),
        )


class WarcReader(ds.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int = PARTITION_BYTES,
        least_partitions: int = 1,
    ):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._least_partitions = max(least_partitions, 1)
        self._filters: list[ds.Filter] = []

    def partitions(self) -> list[ds.InputPartition]:
        files = sorted(
            _list_visible_files(self._path), key=lambda file: (-file.size, file.path)
        )
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) // self._least_partitions,
        )
        file_groups, remaining_bytes = [[]], target_bytes
        for file in files:
            if file.size > remaining_bytes and file_groups[-1]:
                file_groups.append([])
                remaining_bytes = target_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_blocks = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with io.BufferedReader(
            _resolve_path(self._path)[0].open_input_file(path), 1 << 16
        ) as file:
            try:
                for headers, read_block in scan_records(file):
                    extra_headers = dict(headers)
                    row = {
                        column: extra_headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": int(extra_headers.pop("content-length")),
                        "headers": extra_headers,
                        "file": path,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_blocks:
                            row["http_head"], row["payload"] = split_block(
                                headers, read_block()
                            )
                        yield row
            except (CorruptArchiveError, EOFError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


class FilteringWarcReader(WarcReader):
    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(
        self, path: str, file_bytes: int = FILE_BYTES, compression_level: int = 1
    ):
        self._files, self._folder = _resolve_path(path)
        self._file_bytes = file_bytes
        self._level = compression_level
        self._files.create_dir(self._folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        members = (
            self._member(row, now) for batch in iterator for row in _iter_rows(batch)
        )
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with self._files.open_output_stream(
                self._draft(file_names[-1]), compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: self._files.move(
                        self._draft(name), f"{self._folder}/{name}"
                    ),
                    file_names,
                )
            )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for message in filter(None, messages):
            for name in message.names:
                self._files.delete_file(self._draft(name))

    def _draft(self, name: str) -> str:
        return f"{self._folder}/_{name}.open"

    def _member(self, row: dict, default_date: str) -> bytes:
        if row.get("record_type") is None:
            raise ValueError("every record needs a record_type")
        payload = row.get("payload") or b""
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        headers.setdefault("WARC-Date", default_date)
        if row["record_type"] == "response" and row.get("payload_digest") is None:
            headers["WARC-Payload-Digest"] = labelled_digest(payload)
        reserved_names = {"content-length", "warc-record-id", *map(str.lower, headers)}
        extra_headers = [
            (name, value)
            for name, value in row.get("headers") or ()
            if value is not None
        ]
        headers |= {
            name: value
            for name, value in extra_headers
            if name.lower() not in reserved_names
        }
        return encode_record(
            headers, (row.get("http_head") or b"") + payload, self._level
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting a few at a time to avoid holding the batch in memory twice."""
    for start in range(0, len(batch), _WRITE_BATCH_SIZE):
        yield from batch[start : start + _WRITE_BATCH_SIZE].to_pylist()


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it. As in Spark, local paths are not percent-decoded."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).rstrip("/"))
    return fs.LocalFileSystem(), os.path.abspath(path)


def _list_visible_files(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_path(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    files = [
        file
        for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
    ]
    return [
        file for file in files if not re.search("/[._]", file.path.removeprefix(root))
    ]


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, *_COMPARISONS)
    )
    return is_supported and condition.attribute in {
        (column,) for column in (*HEADER_COLUMNS, "content_length")
    }


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )
