from pathlib import Path

import pytest

from quayside import BatchId, Destination, superseded_files, write_batch
from quayside.modes import APPEND, TRUNCATE_INSERT, UPSERT
from quayside.sinks import batches
from quayside.sinks.destination import Snapshot
from tests.support import assert_values, create_df, collect_tuples

SCHEMA = "k bigint, v string"


@pytest.fixture
def destination(spark, tmp_path):
    return Destination.create(spark, tmp_path / "a table [50%]", SCHEMA, ["k"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def superseded(destination: Destination, kept_versions: int = 1) -> set[str]:
    return {
        path for path, _ in collect_tuples(superseded_files(destination, kept_versions))
    }


def list_snapshot_files(snapshot: Snapshot) -> set[str]:
    return {file for table in snapshot.tables for file in snapshot.files(table)}


def test_only_files_unreferenced_by_retained_versions_are_superseded(destination, rows):
    assert superseded(destination) == set()
    for batch_number in range(1, 4):
        write_batch(
            destination,
            rows((1, str(batch_number))),
            UPSERT,
            BatchId("run", "stream", batch_number, "same"),
        )
    v2_files, v3_files, v4_files = (
        list_snapshot_files(destination.snapshot(version)) for version in (2, 3, 4)
    )
    assert superseded(destination) == (v2_files | v3_files) - v4_files
    assert superseded(destination, kept_versions=2) == v2_files - v3_files != set()
    assert superseded(destination, kept_versions=9) == set()
    assert all(Path(file.removeprefix("file:")).exists() for file in v2_files)


def test_uncommitted_and_external_files_are_never_superseded(spark, tmp_path, rows):
    rows((1, "old")).write.parquet(str(tmp_path / "old"))
    destination = Destination.create(
        spark, tmp_path / "new", SCHEMA, ["k"], str(tmp_path / "old")
    )
    write_batch(destination, rows((1, "new")), TRUNCATE_INSERT)
    with destination.transaction() as transaction:
        transaction.replace(rows((1, "newer")))
        assert superseded(destination) == set()
    assert superseded(destination) == destination.snapshot(2).files()


def test_duplicate_batch_is_skipped_after_compaction(destination, rows, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 4)
    write_args = [
        (rows((n, "a")), APPEND, BatchId("run", "stream", n, "same"))
        for n in (1, 2, 3, 4, 2)
    ]
    assert [write_batch(destination, *args) for args in write_args] == [True] * 4 + [
        False
    ]
    snapshot = destination.snapshot()
    assert len(snapshot.files()) == len(snapshot.files(batches.LOADS)) == 2
    assert_values(snapshot.read(), [(key, "a") for key in range(1, 5)])
