"""All archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from quayside.llm import queries
from quayside.llm.page_archive import archive_pages, read_archived_pages
from quayside.llm.warc import (
    FilteringWarcReader,
    WarcReader,
    WarcSource,
    WarcWriter,
    read_warc,
)
from quayside.llm.warc_records import CorruptArchiveError, encode_record
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import assert_values, create_df, read_stored_rows, collect_tuples

SCHEMA = (
    StructType()
    .add("record_type", "string")
    .add("target_uri", "string")
    .add("payload", "binary")
)
FOREIGN = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 9\r\n\r\nWARC/1.0\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n  folded\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def pages(spark, rows):
    return with_colliding_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_in_process(path, *filters):
    reader = FilteringWarcReader(str(path), SCHEMA)
    assert list(reader.pushFilters(list(filters))) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(FOREIGN),
        gzip.compress(b"".join(FOREIGN)),
        b"".join(map(gzip.compress, FOREIGN)),
    ],
    ids=["plain", "gzipped whole", "gzipped by record"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    expected = [
        ("warcinfo", None, b"WARC/1.0\n"),
        ("response", "http://a.example/ folded", b"body"),
    ]
    assert read_in_process(tmp_path) == expected
    assert (
        read_in_process(tmp_path / "a.warc", ds.EqualTo(("record_type",), "response"))
        == expected[1:]
    )


def test_filtered_out_payload_is_not_decoded(tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, generate_text(1, 50_000).encode(), 1)
    )
    corrupt_record[10_000:-100] = bytes(len(corrupt_record) - 10_100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"fine", 1)
    )
    assert read_in_process(
        tmp_path, ds.Not(ds.EqualTo(("record_type",), "resource"))
    ) == [("metadata", None, b"fine")]
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_in_process(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        FOREIGN[1][:-8],
        encode_record({"WARC-Type": "x"}, b"y" * 99, 1)[:-12],
        b"no archive",
        b"WARC/1.0\r\n\r\n",
    ],
    ids=["cut plain", "cut member", "other file", "no length"],
)
def test_corruption_is_detected_in_skipped_records(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(CorruptArchiveError):
        read_in_process(tmp_path, ds.IsNull(("record_type",)))


def test_only_committed_task_attempt_is_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), file_bytes=1)
    batch = pa.record_batch(
        {"record_type": ["resource"] * 3, "payload": [b"a", None, b"c"]}
    )
    _ = writer.write(iter([batch]))
    commit_message = writer.write(iter([batch]))
    assert read_in_process(tmp_path) == []
    writer.commit([commit_message])
    assert sorted(payload for *_, payload in read_in_process(tmp_path)) == [
        b"",
        b"a",
        b"c",
    ]
    assert len(WarcReader(str(tmp_path), SCHEMA, partition_bytes=1).partitions()) == 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.warc.gz")
    )
    with pytest.raises(ValueError, match="append"):
        WarcSource({"path": str(tmp_path)}).writer(SCHEMA, overwrite=True)


@pytest.mark.parametrize(
    ("least", "expected"), [(1, [6]), (3, [2, 2, 2]), (50, [1] * 6)]
)
def test_small_files_are_distributed_across_requested_partitions(
    tmp_path, least, expected
):
    for i in range(6):
        (tmp_path / f"{i}.warc").write_bytes(b"".join(FOREIGN))
    splits = [
        partition.value
        for partition in WarcReader(
            str(tmp_path), SCHEMA, least_partitions=least
        ).partitions()
    ]
    assert (
        list(map(len, splits)) == expected
        and len({path for paths in splits for path in paths}) == 6
    )


def test_predicate_pushdown_matches_spark_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(FOREIGN))
    for condition, expected in [
        (
            "record_type IN ('response', 'x') AND target_uri LIKE 'http://%'",
            ["response"],
        ),
        ("NOT target_uri <=> 'x' AND content_length < 10", ["warcinfo"]),
        ("target_uri NOT LIKE '%zzz%'", ["response"]),
    ]:
        result_df = read_warc(spark, str(tmp_path), condition, payloads=False).select(
            "record_type"
        )
        assert not re.search(
            "Filter .*target_uri",
            result_df._jdf.queryExecution().executedPlan().toString(),
        )
        assert [row.record_type for row in result_df.collect()] == expected


@pytest.mark.parametrize("where", [None, "content_length > 0"])
def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path, where):
    (tmp_path / "a.warc").write_bytes(b"".join(FOREIGN))
    records_df = read_warc(spark, str(tmp_path), where).select("record_type")
    union_df = records_df.filter("record_type = 'response'").union(
        records_df.filter("record_type = 'warcinfo'")
    )
    assert (
        sorted(collect_tuples(union_df))
        == sorted(collect_tuples(records_df))
        == [("response",), ("warcinfo",)]
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    special_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = generate_text(1, 300_000)
    rows = [
        (5, "http://a.example/\r\nWARC-Type: x", special_html, "revisit", 4),
        (4, None, special_html, "response", None),
        (None, "http://b.example/", special_html, "revisit", 4),
        (1, "u", None, "response", None),
        (2, "u", "", "revisit", 1),
        (7, "u", long_html, "response", None),
        (7, "u", long_html, "revisit", 7),
    ]
    archive_pages(pages(spark, [row[:3] for row in rows]), str(tmp_path / "with space"))
    expected = [
        (page_id, len((html or "").encode()), digest(html), *rest)
        for page_id, _, html, *rest in rows
    ]
    assert_values(
        read_archived_pages(spark, str(tmp_path / "with space")).drop("url"), expected
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive_pages(
        pages(
            spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
        ),
        str(tmp_path),
        3,
    )
    records = sorted(
        (record_type, payload) for record_type, _, payload in read_in_process(tmp_path)
    )
    assert records == [
        ("response", b"ab"),
        ("response", b"ab"),
        ("response", b"abc"),
        ("revisit", b""),
    ]


def test_empty_table_round_trips(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "out"))
    assert read_archived_pages(spark, str(tmp_path / "out")).collect() == []


def test_page_records_job_round_trips(spark, data_dir):
    first_ids, expected = {}, []
    for page_id, html in sorted(
        (row["page_id"], row["html"]) for row in read_stored_rows(data_dir, "pages")
    ):
        expected.append(
            (
                page_id,
                len(html.encode()),
                digest(html),
                "revisit" if html in first_ids else "response",
                first_ids.get(html),
            )
        )
        first_ids.setdefault(html, page_id)
    assert_values(queries.page_records(spark, data_dir).drop("url"), expected)
