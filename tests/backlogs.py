"""Random backlog generators and a reference implementation that loads deliveries sequentially."""

import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from typing import NamedTuple

from tests.support import at

STREAMS = ["busy", "second", "third", "fourth", "idle"]
ROW_COLUMNS = [
    "stream_id",
    "record_id",
    "account_id",
    "status",
    "amount",
    "note",
    "tags",
    "updated_at",
]


class Backlog(NamedTuple):
    target_rows: list[dict]
    batch_deliveries: list[dict]
    batch_records: list[dict]


class LoadResult(NamedTuple):
    rows: list[dict]
    # Maps each upsert's delivery ID to (outcome, rows inserted, rows updated).
    merges: dict[int, tuple[str, int, int]]


def generate_random_backlog(
    seed: int, num_deliveries: int = 90, repeats: float = 0.04
) -> Backlog:
    """Generate replays, restarted reads, timestamp ties, empty batches, null keys and a hot key (~1/3 of rows)."""
    rng = random.Random(seed)

    def make_record(stream: str, key: int | None) -> dict:
        return {
            "stream_id": stream,
            "record_id": key,
            "account_id": rng.choice([None, 1]),
            "status": rng.choice([None, "", "open", "Open"]),
            "amount": rng.choice([None, Decimal("1.50")]),
            "note": None,
            "tags": rng.choice([None, [], ["é", None, "\x1f"]]),
            "updated_at": rng.choice([None, at(0)]),
        }

    def sample_keys(count: int) -> list[int | None]:
        keys = [
            rng.choice([None, key, key, key]) for key in rng.sample(range(1, 25), count)
        ]
        keys += [0] if keys and rng.random() < 0.9 else []
        return keys + [key for key in keys if rng.random() < repeats]

    target_rows = [
        _flatten_record(make_record(stream, key))
        for stream in STREAMS[::2]
        for key in sample_keys(6) + sample_keys(3)
    ]
    deliveries, rows = [], []
    for delivery_id in rng.sample(range(1, num_deliveries + 1), num_deliveries):
        if deliveries and rng.random() < 0.2:
            template = rng.choice(deliveries)
            batch = [
                row for row in rows if row["delivery_id"] == template["delivery_id"]
            ]
        else:
            stream = rng.choices(STREAMS[:-1], weights=[9, 1, 1, 1])[0]
            template = {
                "stream_id": stream,
                "run_id": rng.choice(["a", "b"]),
                "batch_seq": rng.randint(2 if stream == "third" else 1, 12),
                "payload_sha256": f"checksum {delivery_id}",
            }
            batch = [make_record(stream, key) for key in sample_keys(rng.randint(0, 3))]
        deliveries.append(
            template
            | {
                "delivery_id": delivery_id,
                "sent_at": at(rng.randint(0, num_deliveries // 2)),
            }
        )
        rows += [
            row | {"delivery_id": delivery_id, "row_no": row_no}
            for row_no, row in enumerate(batch)
        ]
    rows.append(make_record("busy", 1) | {"delivery_id": 0, "row_no": 0})
    rows.append(make_record("idle", 1) | {"delivery_id": 1, "row_no": 99})
    return Backlog(target_rows, deliveries, rows)


def with_ambiguous_delivery(backlog: Backlog, seconds: int) -> Backlog:
    """Add a delivery with a duplicated hot key to the ``busy`` stream."""
    delivery = {
        "delivery_id": -1,
        "stream_id": "busy",
        "run_id": "a",
        "batch_seq": 2,
        "payload_sha256": "twice",
    }
    duplicates = [
        dict.fromkeys(ROW_COLUMNS) | delivery | {"row_no": row_no, "record_id": 0}
        for row_no in (0, 1)
    ]
    deliveries = [*backlog.batch_deliveries, delivery | {"sent_at": at(seconds)}]
    return Backlog(backlog.target_rows, deliveries, backlog.batch_records + duplicates)


def build_sync_config(modes: dict[str, str]) -> dict[str, list[dict]]:
    """Build the settings and catalog rows needed to sync each stream with its write mode."""
    table_key = {
        "table_catalog": "shop",
        "table_schema": "sales",
        "table_name": "bills",
    }
    return {
        "sync_streams": [
            {"stream_id": stream, "write_mode": mode, **table_key}
            for stream, mode in modes.items()
        ],
        "catalog_tables": [
            {**table_key, "table_type": "BASE TABLE", "created_at": at(0)}
        ],
    }


def simulate_sequential_load(
    backlog: Backlog, modes: dict[str, str], skip_failed: bool = False
) -> LoadResult:
    tables = defaultdict(list)
    seen_batches = defaultdict(set)
    stopped_streams = set()
    merges = {}
    for row in backlog.target_rows:
        tables[row["stream_id"]].append(row)
    records_by_delivery = defaultdict(list)
    for row in backlog.batch_records:
        records_by_delivery[row["delivery_id"], row["stream_id"]].append(
            _flatten_record(row)
        )

    for delivery in sorted(
        backlog.batch_deliveries, key=lambda d: (d["sent_at"], d["delivery_id"])
    ):
        stream = delivery["stream_id"]
        delivery_id = delivery["delivery_id"]
        mode, table, batch = (
            modes.get(stream),
            tables[stream],
            records_by_delivery[delivery_id, stream],
        )
        if mode is None or stream in stopped_streams:
            continue
        if mode == "truncate_insert" and delivery["batch_seq"] == 1:
            table.clear()
            seen_batches[stream].clear()
        batch_key = (
            delivery["run_id"],
            delivery["batch_seq"],
            delivery["payload_sha256"],
        )
        if batch_key in seen_batches[stream] and mode != "keyless_insert":
            merges[delivery_id] = ("replay", 0, 0)
            continue
        seen_batches[stream].add(batch_key)

        existing_keys = {row["record_id"] for row in table} - {None}
        matched = [row for row in batch if row["record_id"] in existing_keys]
        if mode == "keyless_insert":
            table += [row for row in batch if row not in table]
        elif mode == "insert_only":
            table += [row for row in batch if row not in matched]
        elif mode != "upsert":
            table += batch
        elif any(
            count > 1 for count in Counter(row["record_id"] for row in matched).values()
        ):
            merges[delivery_id] = ("failed", 0, 0)
            stopped_streams |= set() if skip_failed else {stream}
        else:
            updates = {row["record_id"]: row for row in matched}
            merges[delivery_id] = (
                "applied",
                len(batch) - len(matched),
                sum(row["record_id"] in updates for row in table),
            )
            table[:] = [updates.get(row["record_id"], row) for row in table]
            table += [row for row in batch if row not in matched]
    return LoadResult([row for table in tables.values() for row in table], merges)


def _flatten_record(record: dict) -> dict:
    tags = (
        None
        if record["tags"] is None
        else json.dumps(record["tags"], ensure_ascii=False, separators=(",", ":"))
    )
    return {name: record[name] for name in ROW_COLUMNS} | {"tags": tags}
