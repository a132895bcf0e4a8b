import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quayside.llm import queries
from quayside.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import assert_colliding_columns_preserved, documents
from tests.support import collect_dicts, settings, read_stored_rows, collect_tuples

NUM_KEYS = 40_000
TREE = ShardTree.regular(16)


def get_shard_assignments(spark, *trees):
    shard_cols = [
        tree.shard_of(col("id")).alias(f"in_{i}") for i, tree in enumerate(trees)
    ]
    return collect_tuples(spark.range(NUM_KEYS).select(shard_cols))


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree(
        [
            Shard(0, "a", "x", 1),
            Shard(1, "a", "x", 2),
            Shard(2, "a", "y", 3),
            Shard(7, "b", "x", 4),
        ]
    )
    counts = Counter(shard for (shard,) in get_shard_assignments(spark, tree))
    assert counts == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 10 for shard in tree.shards}, rel=0.05
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moved = [
        after
        for before, after in get_shard_assignments(spark, TREE, ShardTree.regular(17))
        if before != after
    ]
    assert set(moved) == {16} and len(moved) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_rebalancing_stays_within_pinned_rack(spark):
    expanded_tree = ShardTree(
        [*TREE.shards, Shard(16, "region-0", "rack-1")],
        pinned={("region-0", "rack-1"): 4},
    )
    moves = {
        pair
        for pair in get_shard_assignments(spark, TREE, expanded_tree)
        if pair[0] != pair[1]
    }
    assert moves == {(shard, 16) for shard in range(4, 8)}


def test_no_rows_move_within_unchanged_region(spark):
    reweighted_tree = ShardTree([Shard(0, "region-0", "rack-0", 3), *TREE.shards[1:]])
    assert all(
        after < 8
        for before, after in get_shard_assignments(spark, TREE, reweighted_tree)
        if before != after
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    edge_cases = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "long " * 100_000)]
    docs = documents(spark, [*((doc_id, "text") for doc_id in range(300)), *edge_cases])
    sharded_df = assign_shards(docs, TREE, ties=["text"])
    assignments = collect_tuples(sharded_df.select("shard", "slot", "doc_id", "text"))
    assert len(assignments) == 305
    assert_contiguous_slots([row[:2] for row in assignments])
    assert_colliding_columns_preserved(sharded_df, "shard", "slot")
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = assign_shards(docs.repartition(5), TREE, ties=["text"])
        assert set(
            collect_tuples(repartitioned_df.select("shard", "slot", "doc_id", "text"))
        ) == set(assignments)


def test_written_shards_contain_all_rows(spark, tmp_path):
    write_shards(
        spark.range(50).toDF("doc_id"), ShardTree.regular(2), str(tmp_path / "out")
    )
    assert sorted(
        partition_dir.name for partition_dir in (tmp_path / "out").glob("shard=*")
    ) == ["shard=0", "shard=1"]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 50


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x"), Shard(0, "b", "x")]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_document_shards_query(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(data_dir, "documents")
    }
    actual = collect_dicts(queries.document_shards(spark, data_dir))
    sizes_and_checksums = {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual
    }
    assert sizes_and_checksums == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row["grown_shard"] in (row["shard"], 16) for row in actual)
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in actual])
