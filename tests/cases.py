"""Input row builders for test cases with hand-computed expected results."""

import hashlib

from tests.support import at

BILLS = {"table_catalog": "shop", "table_schema": "sales", "table_name": "bills"}


def stream(mode: str, name: str | None = None, **more) -> dict:
    """Build a stream settings row. The stream ID defaults to the write mode."""
    return {"stream_id": name or mode, "write_mode": mode} | BILLS | more


STREAMS = [
    stream(mode) for mode in ("append", "truncate_insert", "upsert", "keyless_insert")
]


def delivery(
    number: int,
    stream_id: str = "append",
    batch_seq: int = 1,
    checksum: str | None = None,
    **more,
) -> dict:
    """Build a delivery row sent at second ``number``. The default checksum is unique to the delivery."""
    batch_key = {"stream_id": stream_id, "run_id": "r", "batch_seq": batch_seq}
    return (
        batch_key
        | {
            "payload_sha256": checksum or f"c{number}",
            "delivery_id": number,
            "sent_at": at(number),
        }
        | more
    )


def records(
    number: int, *keys: int | None, stream_id: str = "append", **values
) -> list[dict]:
    delivery_key = {"delivery_id": number, "stream_id": stream_id}
    return [
        delivery_key | {"row_no": row_no, "record_id": key} | values
        for row_no, key in enumerate(keys)
    ]


def held(*keys: int | None, stream_id: str = "append", **values) -> list[dict]:
    return [{"stream_id": stream_id, "record_id": key} | values for key in keys]


def token(identity: str) -> str:
    return hashlib.sha256(identity.encode()).hexdigest()[:32]


def job(
    job_id: str,
    state: str = "DONE",
    code: int | None = None,
    reason: str | None = None,
    **more,
) -> dict:
    """Build a load job row. A DONE job counts as failed if it has an HTTP status code, otherwise as committed."""
    error_fields = {
        "error_result": code and "failed",
        "http_code": code,
        "errors": reason and [{"reason": reason}],
    }
    return (
        {"job_id": job_id, "state": state, "created_at": at(0)}
        | BILLS
        | error_fields
        | more
    )


def table(name: str, kind: str = "BASE TABLE", **more) -> dict:
    return BILLS | {"table_name": name, "table_type": kind, "created_at": at(0)} | more


def declared(
    name: str, column: str, canonical: str | None = "Int64", position: int = 1, **more
) -> dict:
    column_spec = {
        "column_name": column,
        "ordinal_position": position,
        "canonical_type": canonical,
    }
    return BILLS | {"table_name": name} | column_spec | more


def actual(
    name: str, column: str, native_type: str = "INT64", nullable: str = "YES"
) -> dict:
    column_spec = {
        "column_name": column,
        "ordinal_position": 1,
        "data_type": native_type,
        "is_nullable": nullable,
    }
    return BILLS | {"table_name": name} | column_spec
