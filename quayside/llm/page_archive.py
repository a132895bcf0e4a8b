"""Store web pages as WARC records, deduplicated by payload.

Pages must have ``page_id``, ``url`` and ``html``; no other columns are read. Among pages with identical
payloads, the first by id (nulls last) and then url becomes a ``response``, and the rest become ``revisit``
records that refer to it. Every row produces one record, so a duplicate row is a revisit of the same page.
Null html becomes an empty payload and a null url becomes ``about:blank``. Empty input produces an archive
with no files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    first,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from quayside.llm.warc import read_warc, write_warc
from quayside.sources.scratch import materialise

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# conv() emits base32hex digits, which must be translated to the standard RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write the pages to ``path``. Payloads smaller than ``min_revisit_bytes`` are always stored as responses.

    Duplicates are combined map-side before the shuffle, so a very common payload does not become a hot key.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("long")
    url = coalesce("url", lit("about:blank"))
    page = struct(
        page_id.isNull().alias("lacks_id"), page_id.alias("id"), url.alias("url")
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    pages = pages.select(
        page.alias("page"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    large_pages = pages.filter(length("payload") >= min_revisit_bytes)

    page_metadata = materialise(
        large_pages.select("page", "content", *_payload_metadata_columns())
    )
    originals = (
        page_metadata.groupBy("content", "size", "sha1")
        .agg(F.min("page").alias("page"))
        .select(page_metadata.columns)
    )
    revisits = page_metadata.exceptAll(originals).join(
        originals.select("content", col("page").alias("original")), "content"
    )
    responses = large_pages.groupBy("content").agg(
        F.min("page").alias("page"), first("payload").alias("payload")
    )
    if min_revisit_bytes > 0:
        small_pages = pages.filter(length("payload") < min_revisit_bytes).drop(
            "content"
        )
        responses = responses.unionByName(small_pages, allowMissingColumns=True)
    records = responses.select("*", *_payload_metadata_columns()).unionByName(
        revisits, allowMissingColumns=True
    )
    write_warc(records.select(*_record_columns()), path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    The size and base32 SHA-1 digest are recomputed from the stored payload. For revisits, only headers are
    read; the size, digest and ``refers_to`` page id come from the referenced response.
    """
    page_columns = [
        col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        "record_type",
        col("target_uri").alias("url"),
    ]
    responses = read_warc(spark, path, col("record_type") == "response")
    responses = materialise(
        responses.select(*page_columns, "record_id", *_payload_metadata_columns())
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), "size", "sha1"
    ).distinct()
    revisits = read_warc(spark, path, col("record_type") == "revisit", payloads=False)
    revisits = revisits.select(*page_columns, col("refers_to").alias("record_id")).join(
        originals, "record_id", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        col("size").cast("long").alias("payload_bytes"),
        _hex_to_base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _payload_metadata_columns() -> list[Column]:
    return [length("payload").alias("size"), F.sha1("payload").alias("sha1")]


def _record_columns() -> list[Column]:
    """Build the WARC record columns.

    Only responses that a revisit may reference need a deterministic id; the writer generates the rest.
    """
    is_revisit = col("original").isNotNull()
    headers = {
        PAGE_ID_HEADER: col("page.id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": col("original.url"),
    }
    return [
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(
            ~is_revisit & col("content").isNotNull(), _build_response_id("page")
        ).alias("record_id"),
        when(is_revisit, _build_response_id("original")).alias("refers_to"),
        col("page.url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), _hex_to_base32(col("sha1"))).alias("payload_digest"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary").alias("http_head"),
        col("payload"),
    ]


def _build_response_id(page_col: str) -> Column:
    """Build a name-based (version 3) UUID from the page id and payload hash."""
    digest = md5(concat_ws(":", col(f"{page_col}.id"), F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    groups = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
