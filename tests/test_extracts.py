import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quayside import BadValue, Destination, LandingError, export
from quayside.operators import paging
from quayside.operators.nesting import aggregate_as_json
from quayside.plans import catalog, extracts
from quayside.sinks.destination import Transaction
from quayside.sources.scratch import shared_folder
from tests.support import (
    assert_same_rows,
    assert_values,
    at,
    get_final_plan,
    create_df,
    collect_dicts,
    settings,
    collect_tuples,
    write_tables,
)

RECORD_POSITIONS = [(None, 1), (5, 2), (5, 3), (5, 4), (7, 0), (None, 9), (2, 8)]


@pytest.mark.parametrize("top_n_rows", [0, 100])
def test_offset_pagination_has_no_overlaps_or_gaps(spark, monkeypatch, top_n_rows):
    monkeypatch.setattr(paging, "TOP_N_ROWS", top_n_rows)
    df = create_df(spark, "t int, id int", RECORD_POSITIONS)
    pages = [
        paging.get_offset_page(df, ["t", "id"], offset, 3).orderBy("row_no")
        for offset in (0, 3, 6, 9)
    ]
    assert [[row[1] for row in collect_tuples(page_df)] for page_df in pages] == [
        [8, 2, 3],
        [4, 0, 1],
        [9],
        [],
    ]


def test_keyset_pagination_keeps_ties(spark):
    page_df = paging.get_keyset_page(
        create_df(spark, "t int, id int", RECORD_POSITIONS),
        {"t": lit(5), "id": lit(2)},
        9,
    )
    assert_values(page_df, [(5, 3, 1), (5, 4, 2), (7, 0, 3)])


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(freight" in get_final_plan(
            extracts.scan_typed(spark, tiny_dir)
        )
        plan = get_final_plan(extracts.read_page_keyset(spark, tiny_dir))
    assert "GreaterThan(updated_at" in plan
    assert "TakeOrderedAndProject" in plan


def test_cursor_is_committed_atomically_with_rows(spark, tmp_path, monkeypatch):
    def run_extract(*timestamps):
        shipments = [
            {"shipment_id": shipment_id, "updated_at": ts}
            for shipment_id, ts in enumerate(timestamps)
        ]
        data_dir = write_tables(tmp_path / f"in {len(timestamps)}", shipments=shipments)
        extracted_df = extracts.incremental_extract(
            spark, data_dir, tmp_path / "out", at(10).isoformat()
        )
        return sorted(collect_tuples(extracted_df.select("shipment_id", "next_cursor")))

    def append_then_interrupt(transaction, df):
        original_append(transaction, df)
        raise KeyboardInterrupt

    assert run_extract(at(9), None) == []
    original_append = Transaction.append
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "append", append_then_interrupt)
        run_extract(at(9), None, at(10))
    assert run_extract(at(9), None, at(10), at(20)) == [(2, at(20)), (3, at(20))]
    assert run_extract(at(9), None, at(10), at(20), at(20)) == [
        (3, at(20)),
        (4, at(20)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        extracts.export_batches_parquet,
        extracts.paged_table_extract,
        extracts.export_nested_orders,
    ],
)
def test_export_overwrites_previous_output_with_plain_parquet(
    spark, tiny_dir, tmp_path, job
):
    scratch_paths = set(Path(shared_folder(spark)).iterdir())
    first_run_rows = collect_dicts(job(spark, tiny_dir, tmp_path / "out"))
    job(spark, tiny_dir, tmp_path / "out")
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), first_run_rows)
    files = list((tmp_path / "out").rglob("*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == len(first_run_rows)
    assert {file.parent.name for file in files} == {
        f"sent_on={row['sent_on']}" if "sent_on" in row else "out"
        for row in first_run_rows
    }
    assert not any(field.type.num_fields for field in pq.read_schema(files[0]))
    assert set(Path(shared_folder(spark)).iterdir()) == scratch_paths


def test_export_preserves_previous_output_on_failure_and_rejects_unrelated_directories(
    spark, tmp_path
):
    export(spark.range(2), str(tmp_path / "out"))
    with pytest.raises(BadValue):
        export(
            spark.range(2).selectExpr("map(double('NaN'), id) AS bands"),
            str(tmp_path / "out"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert_values(spark.read.parquet(str(tmp_path / "out")), [(0,), (1,)])
    with pytest.raises(LandingError, match="not an earlier export"):
        export(spark.range(2), str(tmp_path))


def test_endpoint_discovery_is_idempotent(spark, tiny_dir, tmp_path):
    first_run_rows = collect_dicts(
        catalog.discover_endpoints(spark, tiny_dir, tmp_path)
    )
    assert_same_rows(
        catalog.discover_endpoints(spark, tiny_dir, tmp_path), first_run_rows
    )


def test_rejected_table_definitions_are_written_separately(spark, tiny_dir, tmp_path):
    tables_df = catalog.define_destination_tables(spark, tiny_dir, tmp_path)
    destination = Destination(spark, tmp_path)
    assert destination.read().filter("column_list IS NULL").isEmpty()
    assert (
        destination.read(catalog.REFUSALS).count()
        == tables_df.filter("error IS NOT NULL").count()
        > 0
    )


def test_json_aggregation_preserves_order_for_skewed_key(spark, either_path):
    children = [(0, i % 50 or None, "],[") for i in range(600)]
    children += [(parent_key, 1, None) for parent_key in range(1, 30)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        json_by_key = dict(
            collect_tuples(
                aggregate_as_json(
                    create_df(spark, "k int, n int, s string", children), ["k"], "items"
                )
            )
        )
    assert len(json_by_key) == 30
    for parent_key, json_text in json_by_key.items():
        group_rows = sorted(
            (child for child in children if child[0] == parent_key),
            key=lambda child: child[1] or 0,
        )
        assert json_text == json.dumps(
            [{"n": n, "s": s} for _, n, s in group_rows], separators=(",", ":")
        )
