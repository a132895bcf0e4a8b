import logging
from pathlib import Path

import pytest

from quayside import (
    AmbiguousMerge,
    BadValue,
    BatchId,
    ConcurrentWrite,
    Destination,
    LandingError,
    MissingDestination,
    SchemaMismatch,
    UnloadableType,
    compact,
    write_batch,
)
from quayside.modes import APPEND, INSERT_ONLY, KEYLESS_INSERT, TRUNCATE_INSERT, UPSERT
from quayside.sinks import destination as destination_module
from quayside.sinks.batches import LOADS, content_digest
from quayside.sources.files import Folder
from quayside.sources.scratch import CHECKPOINT_DIR, shared_folder
from tests.support import assert_values, at, create_df, count_scanned_rows, settings

SCHEMA = "k bigint, v string"


@pytest.fixture
def destination(spark, tmp_path):
    return Destination.create(spark, tmp_path / "a table [50%]", SCHEMA, ["k"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def batch(batch_seq: int, checksum: str | None = "same") -> BatchId:
    return BatchId("run", "stream", batch_seq, checksum)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_write_to_missing_destination_fails_without_creating_it(spark, tmp_path, rows):
    with pytest.raises(MissingDestination):
        write_batch(
            Destination(spark, tmp_path / "absent"), rows((1, "a")), APPEND, batch(1)
        )
    assert not (tmp_path / "absent").exists()


@pytest.mark.parametrize(
    ("schema", "key", "error"),
    [
        ("k bigint, K string", [], SchemaMismatch),
        (SCHEMA, ["other"], SchemaMismatch),
        ("waits array<interval day to second>", [], UnloadableType),
    ],
)
def test_create_rejects_invalid_definition_before_writing(
    spark, tmp_path, schema, key, error
):
    with pytest.raises(error):
        Destination.create(spark, tmp_path / "table", schema, key)
    assert not (tmp_path / "table").exists()


def test_create_on_existing_table_preserves_rows_and_validates_schema(
    spark, destination, rows
):
    write_batch(destination, rows((1, "a")), APPEND, batch(1))
    assert_values(
        Destination.create(spark, destination.path, SCHEMA, ["k"]).read(), [(1, "a")]
    )
    with pytest.raises(SchemaMismatch):
        Destination.create(spark, destination.path, "k int, v string", ["k"])


@pytest.mark.parametrize("mode", [APPEND, UPSERT, INSERT_ONLY, KEYLESS_INSERT])
def test_write_batch_is_idempotent(destination, rows, mode):
    written = [
        write_batch(destination, rows((None, "a"), (1, "b")), mode, batch(1))
        for _ in range(2)
    ]
    assert written == [True, False]
    assert_values(destination.read(), [(None, "a"), (1, "b")])


def test_batch_without_checksum_is_deduplicated_by_content(destination, rows):
    batch_dfs = [rows((1, "a"), (2, "b")), rows((2, "b"), (1, "a")), rows((1, "a"))]
    assert [
        write_batch(destination, df, APPEND, batch(1, None)) for df in batch_dfs
    ] == [True, False, True]


def test_missing_batch_id_logs_warning(destination, rows, caplog):
    with caplog.at_level(logging.WARNING):
        assert write_batch(destination, rows((1, "a")), APPEND)
    assert "no identity" in caplog.text


def test_restarted_refresh_reloads_truncated_batches(destination, rows):
    first_df = rows((1, "a"))
    second_df = rows((2, "b"))
    attempts = [
        (first_df, 1),
        (second_df, 2),
        (second_df, 2),
        (first_df, 1),
        (second_df, 2),
    ]
    written = [
        write_batch(destination, df, TRUNCATE_INSERT, batch(batch_seq))
        for df, batch_seq in attempts
    ]
    assert written == [True, True, False, True, True]
    assert_values(destination.read(), [(1, "a"), (2, "b")])
    write_batch(destination, rows(), TRUNCATE_INSERT, batch(1))
    assert destination.read().isEmpty()


def test_keyless_table_accepts_keyless_insert_and_rejects_upsert(spark, tmp_path, rows):
    destination = Destination.create(spark, tmp_path / "table", SCHEMA)
    write_batch(destination, rows((None, None), (None, None)), KEYLESS_INSERT, batch(1))
    write_batch(destination, rows((None, None), (None, "")), KEYLESS_INSERT, batch(2))
    assert_values(destination.read(), [(None, None), (None, None), (None, "")])
    with pytest.raises(SchemaMismatch, match="needs a key"):
        write_batch(destination, rows((1, "a")), UPSERT, batch(3))


def test_failed_batch_is_rolled_back_and_can_be_retried(
    spark, tmp_path, destination, rows
):
    write_batch(destination, rows((1, "a")), UPSERT, batch(1))
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(AmbiguousMerge):
        write_batch(destination, rows((1, "b"), (1, "c"), (2, "d")), UPSERT, batch(2))
    with pytest.raises(BadValue, match="a value of k is invalid"):
        write_batch(
            destination,
            create_df(spark, "k string", [("7",), ("seven",)]),
            APPEND,
            batch(2),
        )
    assert list_parquet_files(tmp_path) == files_before
    assert not list(Path(shared_folder(spark)).glob("stage-*"))
    assert write_batch(destination, rows((1, "b")), UPSERT, batch(2))
    assert_values(destination.read(), [(1, "b")])


def test_transaction_commits_atomically_with_snapshot_isolation(destination, rows):
    write_batch(destination, rows((1, "old")), APPEND, batch(1))
    before_df = destination.read()
    with destination.transaction() as transaction:
        transaction.replace(rows((1, "new")))
        transaction.marks["cursor"] = 5
        assert_values(transaction.read(), [(1, "new")])
        assert_values(destination.read(), [(1, "old")])
        assert destination.snapshot().marks == {}
    assert destination.snapshot().marks == {"cursor": 5}
    assert_values(destination.read(), [(1, "new")])
    assert_values(before_df, [(1, "old")])


def test_commit_fails_after_concurrent_write(destination, rows):
    with pytest.raises(ConcurrentWrite), destination.transaction() as stale_transaction:
        stale_transaction.append(rows((1, "slower")))
        write_batch(destination, rows((1, "faster")), APPEND, batch(1))
    assert_values(destination.read(), [(1, "faster")])


def test_upsert_rewrites_only_matched_files(spark, tmp_path, rows):
    existing_path = tmp_path / "old table"
    spark.range(40, numPartitions=4).selectExpr("id AS k", "'old' AS v").write.parquet(
        str(existing_path)
    )
    original_files = list_parquet_files(existing_path)
    destination = Destination.create(
        spark, tmp_path / "new table", SCHEMA, ["k"], str(existing_path)
    )
    files_before = destination.snapshot().files()
    assert list_parquet_files(tmp_path) == original_files

    write_batch(destination, rows((3, "new"), (99, "new")), UPSERT, batch(1))
    assert len(files_before - destination.snapshot().files()) == 1
    write_batch(destination, rows((39, "new")), UPSERT, batch(2))
    assert len(files_before - destination.snapshot().files()) == 2
    assert_values(
        destination.read(),
        [(k, "new" if k in (3, 39, 99) else "old") for k in [*range(40), 99]],
    )
    assert list_parquet_files(existing_path) == original_files


def test_imported_table_preserves_partition_values(spark, tmp_path, rows):
    rows((1, "a"), (2, "b")).write.partitionBy("v").parquet(str(tmp_path / "old"))
    destination = Destination.create(
        spark, tmp_path / "new", SCHEMA, ["k"], str(tmp_path / "old")
    )
    write_batch(destination, rows((1, "c")), UPSERT, batch(1))
    assert_values(destination.read(), [(1, "c"), (2, "b")])


def test_compaction_preserves_rows_and_load_history(destination, rows):
    for batch_seq in range(1, 4):
        write_batch(destination, rows((batch_seq, "a")), APPEND, batch(batch_seq))
    compact(destination)
    compact(destination, LOADS)
    snapshot = destination.snapshot()
    assert len(snapshot.files()) == len(snapshot.files(LOADS)) == 1
    assert not write_batch(destination, rows((2, "a")), APPEND, batch(2))
    assert_values(destination.read(), [(1, "a"), (2, "a"), (3, "a")])


def test_content_digest_ignores_only_row_order(spark):
    schema = "a string, b string, t timestamp"
    datasets = [
        [],
        [(None, None, None)],
        [("", None, None)],
        [(None, "", None)],
        [("null", None, None)],
        [("a", "b", at(0))],
        [("a", "b", at(1e-6))],
        [("a", "b", at(0))] * 2,
        [("a", "b", at(0)), ("c", "d", None)],
    ]
    digests = [
        content_digest(create_df(spark, schema, dataset)) for dataset in datasets
    ]
    assert len(set(digests)) == len(datasets)
    assert (
        content_digest(create_df(spark, schema, reversed(datasets[-1])).repartition(3))
        == digests[-1]
    )


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get(CHECKPOINT_DIR)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    class FakeSparkContext:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class FakeSparkSession:
        conf, sparkContext = {}, FakeSparkContext()

    with pytest.raises(LandingError, match=CHECKPOINT_DIR):
        shared_folder(FakeSparkSession())


def test_time_travel_reads_earlier_version(destination, rows):
    for value in "ab":
        write_batch(destination, rows((1, value)), TRUNCATE_INSERT)
    assert_values(destination.snapshot(2).read(), [(1, "a")])
    with pytest.raises(MissingDestination, match="versions 1 to 3"):
        destination.snapshot(4)


def test_file_lookup_prunes_files_outside_key_range(spark, tmp_path, monkeypatch, rows):
    existing_df = spark.range(40, numPartitions=4).selectExpr(
        "nullif(id, 0) AS k", "'old' AS v"
    )
    existing_df.write.parquet(str(tmp_path / "old"))
    lookup_dfs = []
    monkeypatch.setattr(destination_module, "_file_names", lookup_dfs.append)
    with Destination.create(
        spark, tmp_path / "new", SCHEMA, ["k"], str(tmp_path / "old")
    ).transaction() as transaction:
        transaction.files_holding(rows((31, "a"), (99, "a"), (None, "a")), ["k"])
        assert lookup_dfs[0].select("file_path").distinct().count() == 2
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert count_scanned_rows(lookup_dfs[0])[0] == 20


def test_large_file_lookup_includes_files_with_single_matching_key(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(destination_module, "LARGE_SEARCH_ROWS", 0)
    spark.range(5000, numPartitions=5).selectExpr(
        "id AS k", "'old' AS v"
    ).write.parquet(str(tmp_path / "old"))
    with Destination.create(
        spark, tmp_path / "new", SCHEMA, ["k"], str(tmp_path / "old")
    ).transaction() as transaction:
        files = transaction.files_holding(
            rows(*[(k, "a") for k in [*range(1000), 2500, 4500]]), ["k"]
        )
        assert_values(
            transaction.read_files(files).selectExpr("k div 1000").distinct(),
            [(0,), (2,), (4,)],
        )


def test_upsert_matches_string_keys_with_invalid_utf8(spark, tmp_path):
    destination = Destination.create(
        spark, tmp_path / "table", "k string, v int", ["k"]
    )
    # Synthetic data: one key is a byte that is not valid UTF-8.
    keys_df = spark.sql("SELECT explode(array('a', string(X'FF'))) AS k")
    for batch_seq in (1, 2):
        write_batch(
            destination,
            keys_df.selectExpr("k", f"{batch_seq} AS v"),
            UPSERT,
            batch(batch_seq),
        )
    assert_values(destination.read().select("v"), [(2,), (2,)])


def test_latest_version_lookup_uses_few_existence_checks(
    spark, destination, monkeypatch
):
    for version in range(2, 71):
        with destination.transaction() as transaction:
            transaction.marks["version"] = version
        assert Destination(spark, destination.path).snapshot().version == version
    checked_names, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: checked_names.append(name) or original_has(folder, name),
    )
    monkeypatch.delattr(Folder, "last_name")
    assert Destination(spark, destination.path).snapshot().marks == {"version": 70}
    assert len(checked_names) <= 14


def test_published_view_reflects_only_committed_changes(spark, destination, rows):
    destination.publish("published_rows")
    assert spark.table("published_rows").dtypes == destination.read().dtypes
    assert_values(spark.table("published_rows"), [])
    write_batch(destination, rows((1, "a")), APPEND, batch(1))
    write_batch(destination, rows((2, "b")), APPEND, batch(2))
    write_batch(destination, rows((2, "c")), UPSERT, batch(3))
    with pytest.raises(KeyboardInterrupt), destination.transaction() as transaction:
        transaction.append(rows((3, "uncommitted")))
        raise KeyboardInterrupt
    assert_values(
        spark.newSession().sql("SELECT * FROM published_rows"), [(1, "a"), (2, "c")]
    )


def test_published_view_null_fills_columns_missing_from_imported_table(spark, tmp_path):
    spark.range(1).toDF("k").write.parquet(str(tmp_path / "old, short"))
    Destination.create(
        spark, tmp_path / "new", SCHEMA, ["k"], str(tmp_path / "old, short")
    ).publish("widened_rows")
    assert_values(spark.table("widened_rows"), [(0, None)])
