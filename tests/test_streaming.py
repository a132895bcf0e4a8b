"""A stream that stops between a write and its acknowledgement must neither lose nor repeat rows."""

from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from quayside import Destination, LandingError, MissingDestination, write_stream
from quayside.modes import APPEND, KEYLESS_INSERT, TRUNCATE_INSERT, UPSERT
from quayside.plans import loads, streams, streams_sql
from quayside.sources.tables import declared_schema
from quayside.streaming import sinks
from quayside.streaming.feeds import file_stream, ordered_stream
from quayside.streaming.sinks import run_available_now, transactional_writer
from tests.backlogs import (
    STREAMS,
    build_sync_config,
    simulate_sequential_load,
    generate_random_backlog,
    with_ambiguous_delivery,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_values,
    at,
    create_df,
    read_stored_rows,
    write_tables,
)

SCHEMA = "k bigint, v string"


@pytest.fixture(scope="module")
def odd_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """A random backlog, beside logs in which every row comes three times. Streamed tables have three files each."""
    logs = {
        table: read_stored_rows(tiny_dir, table) * 3
        for table in ("raw_records", "load_jobs", "write_errors")
    }
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in (generate_random_backlog(11)._asdict() | logs).items():
        (folder / f"{table}.parquet").mkdir()
        for part in range(3):
            third = pa.Table.from_pylist(
                rows[part::3], to_arrow_schema(declared_schema(table))
            )
            pq.write_table(third, folder / f"{table}.parquet" / f"{part}.parquet")
    return str(folder)


@pytest.fixture
def inbox(spark, tmp_path):
    """Drop a file into a folder, and get the stream of that folder, one file at a time."""
    folder = str(tmp_path / "inbox")

    def drop(*rows: tuple):
        create_df(spark, SCHEMA, rows).coalesce(1).write.mode("append").parquet(folder)
        return (
            spark.readStream.schema(SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(folder)
        )

    return drop


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_append,
        streams.stream_upsert,
        streams.stream_keyless_insert,
        streams.stream_raw_upsert,
        streams.stream_refresh,
        streams.stream_chain_state,
        streams.stream_failure_counts,
    ],
)
def test_a_restart_hands_a_micro_batch_over_again(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    committed, batches = count(), []

    def stop_at_the_second(batch_id: int) -> None:
        batches.append(batch_id)
        if next(committed) == 1:
            raise streams.PlannedStop

    def writer(stream, destination, checkpoint, write, _=None):
        return transactional_writer(
            stream, destination, checkpoint, write, stop_at_the_second
        )

    monkeypatch.setattr(streams, "transactional_writer", writer)
    if job in (
        streams.stream_append,
        streams.stream_upsert,
        streams.stream_keyless_insert,
        streams.stream_refresh,
    ):
        position = streams.SENT_POSITION if job is streams.stream_upsert else None
        loads.create_destination(
            spark, odd_dir, tmp_path / "out", more_columns=position
        )
    run = partial(
        job,
        spark,
        odd_dir,
        tmp_path / "out",
        **({} if job is streams.stream_refresh else {"batch_bytes": 1}),
    )
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        run()
    assert_matches_sql(run(), odd_dir, getattr(streams_sql, job.__name__.upper()))
    assert batches == [0, 1, 2]


def test_a_stopped_merge_stays_stopped_across_a_restart(spark, tmp_path):
    modes = dict(zip(STREAMS, [UPSERT, KEYLESS_INSERT, APPEND, TRUNCATE_INSERT]))
    backlog = with_ambiguous_delivery(generate_random_backlog(12), 20)
    expected = simulate_sequential_load(backlog, modes)
    assert ("failed", 0, 0) in expected.merges.values()
    data_dir = write_tables(tmp_path, **backlog._asdict(), **build_sync_config(modes))
    assert_same_rows(
        streams.stream_sync_restart(spark, data_dir, stop_after_batch=1), expected.rows
    )


def test_a_stream_goes_on_from_its_saved_progress(spark, tmp_path, inbox):
    destination = Destination.create(spark, tmp_path / "out", SCHEMA, ["k"])
    for rows in ([(1, "a"), (None, "b")], [(1, "c"), (2, "d")]):
        run_available_now(
            write_stream(inbox(*rows), destination, UPSERT, str(tmp_path / "progress"))
        )
    assert_values(destination.read(), [(1, "c"), (2, "d"), (None, "b")])


def test_a_new_read_of_a_refresh_empties_the_destination_once(spark, tmp_path, inbox):
    destination = Destination.create(spark, tmp_path / "out", SCHEMA)
    inbox((1, "a"))
    stream = inbox((2, "b"))
    for read in ("first", "second"):
        run_available_now(
            write_stream(stream, destination, TRUNCATE_INSERT, str(tmp_path / read))
        )
        assert_values(destination.read(), [(1, "a"), (2, "b")])


def test_a_long_stream_folds_its_small_files(spark, tmp_path, inbox, monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 3)
    destination = Destination.create(spark, tmp_path / "out", SCHEMA, ["k"])
    for number in range(4):
        stream = inbox((number, "a"))
    run_available_now(
        write_stream(stream, destination, APPEND, str(tmp_path / "progress"))
    )
    assert len(destination.snapshot().files()) == 2
    assert_values(destination.read(), [(number, "a") for number in range(4)])


def test_a_missing_destination_fails_before_the_stream_starts(spark, tmp_path, inbox):
    with pytest.raises(MissingDestination):
        write_stream(
            inbox((1, "a")),
            Destination(spark, tmp_path / "absent"),
            APPEND,
            str(tmp_path / "progress"),
        )


def test_a_delivery_that_is_logged_late_still_lands(spark, tmp_path):
    backlog = generate_random_backlog(13)
    on_time = backlog._replace(batch_deliveries=backlog.batch_deliveries[10:])
    early = write_tables(tmp_path / "early", **on_time._asdict())
    streams.stream_refresh(
        spark, early, loads.create_destination(spark, early, tmp_path / "out").path
    )
    refreshed = streams.stream_refresh(
        spark, write_tables(tmp_path / "late", **backlog._asdict()), tmp_path / "out"
    )
    assert_same_rows(
        refreshed,
        simulate_sequential_load(backlog, dict.fromkeys(STREAMS, TRUNCATE_INSERT)).rows,
    )


def test_a_restart_takes_in_the_files_that_a_table_has_gained(spark, tmp_path):
    for ids, total in [(range(5), 5), (range(3, 9), 9)]:
        errors = create_df(
            spark,
            declared_schema("write_errors"),
            [{"error_id": n, "raised_at": at(n)} for n in ids],
        )
        errors.coalesce(1).write.mode("append").parquet(
            str(tmp_path / "write_errors.parquet")
        )
        counts = streams.stream_failure_counts(spark, str(tmp_path), tmp_path / "out")
        assert_values(counts, [(at(0), "unknown", 0, total)])


def test_a_table_of_many_files_is_read_in_place_in_bounded_batches(spark, tmp_path):
    table, sizes = tmp_path / "many, many files", []
    spark.range(40, numPartitions=40).write.parquet(str(table))
    ten_files = 10 * max(file.stat().st_size for file in table.glob("*.parquet"))
    stream = file_stream(spark, str(table), spark.range(0).schema, ten_files)
    writer = stream.writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count()))
    run_available_now(writer.option("checkpointLocation", str(tmp_path / "progress")))
    assert sizes == [10] * 4
    assert len(list(tmp_path.rglob("*.parquet"))) == 40
    with pytest.raises(LandingError, match="bracket"):
        file_stream(spark, str(tmp_path / "[files]"), spark.range(0).schema)


@pytest.mark.parametrize(
    ("batch_rows", "released"), [(100, [4, 8, 10]), (3, [3, 6, 9, 10])]
)
def test_a_log_with_a_single_time_is_released_in_bounded_periods(
    spark, tmp_path, batch_rows, released
):
    log = create_df(
        spark,
        "id bigint, sent_at timestamp",
        [(number, at(0)) for number in reversed(range(10))],
    )
    periods = ordered_stream(log, "sent_at", ["id"], str(tmp_path), batch_rows)
    inboxes = [
        sorted(row.id for row in Destination(spark, tmp_path).read().collect())
        for _ in periods
    ]
    assert inboxes == [list(range(size)) for size in released]


def test_a_long_log_takes_no_more_periods_than_a_short_one(spark, tmp_path):
    log = spark.range(300_000).selectExpr("id", "timestamp_seconds(id) AS sent_at")
    periods = ordered_stream(log, "sent_at", ["id"], str(tmp_path))
    assert [Destination(spark, tmp_path).read().count() for _ in periods] == [
        100_000,
        200_000,
        300_000,
    ]
