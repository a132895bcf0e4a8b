import math

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.neighbours import (
    BUILD_BEAM_WIDTH,
    MAX_DEGREE,
    PRUNING_ALPHA,
    SEARCH_BEAM_WIDTH,
    GraphIndex,
)
from quayside.llm.pruned_graph import PrunedGraph
from tests.llm.corpus import with_colliding_columns
from tests.support import create_df, read_stored_rows, collect_tuples


def create_vectors_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_search_keeps_high_recall_with_dense_cluster():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 64))
    points[:1000] = points[0] + 0.1 * points[:1000]
    points = l2_normalize(points).astype(np.float32)
    graph = PrunedGraph.build(points, MAX_DEGREE, BUILD_BEAM_WIDTH, PRUNING_ALPHA)
    beams, visited = graph.search(points[::20], SEARCH_BEAM_WIDTH)
    exact_neighbours = np.argsort(-points[::20] @ points.T)[:, 1:6]
    assert (
        np.mean(
            [
                np.isin(expected, beam).mean()
                for expected, beam in zip(exact_neighbours, beams)
            ]
        )
        >= 0.95
    )
    assert (visited >= 0).sum(axis=1).mean() < len(points) / 10


@pytest.mark.parametrize(
    ("relaxation", "expected"), [(1.0, {19, 21}), (1.3, {15, 19, 21, 25})]
)
def test_pruning_keeps_one_edge_per_direction_and_longer_edges_if_relaxed(
    relaxation, expected
):
    angles = np.linspace(0, 1, 41)
    arc = np.stack([np.cos(angles), np.sin(angles)], axis=1, dtype=np.float32)
    graph = PrunedGraph(arc, np.full((41, 12), -1), np.array([0]))
    graph._prune(
        np.array([20]), np.array([[*range(10, 20), *range(21, 31)]]), relaxation
    )
    assert set(graph.edges[20]) - {-1} == expected


def test_query_has_high_recall_and_exact_cosine_scores(spark, data_dir):
    rows = sorted(
        read_stored_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    points = l2_normalize(np.array([row["embedding"] for row in rows]))
    actual = collect_tuples(queries.nearest_embeddings(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (n, rank) for n in ids if n % 50 == 0 for rank in range(1, 6)
    ]
    hits = 0
    for query_id, _, vec_id, score in actual:
        cosines = points @ points[ids.index(query_id)]
        assert score == pytest.approx(cosines[ids.index(vec_id)], abs=1e-14)
        hits += ids.index(vec_id) in np.argsort(-cosines)[1:6]
    assert hits >= 0.9 * len(actual)


def test_every_query_block_searches_every_shard(spark):
    vectors_df = create_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(600, 8)).tolist())
    )
    index = GraphIndex.build(vectors_df, shard_vectors=200)
    query_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.shards == 4 and index.rows.count() == 600
    assert sorted(collect_tuples(index.nearest(query_df, 3, block=16))) == sorted(
        collect_tuples(index.nearest(query_df, 3))
    )
    assert index.recall(query_df, 3, beam=16) >= 0.95


def test_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    duplicates = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)]
    edge_cases = [
        (None, [1.0, 0.0]),
        (100, [1.0, 0.0]),
        (7, [0.0, 1e200]),
        (8, [1.0, 2.0, 2.0]),
        (9, [3.0, 0.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*enumerate(invalid_vectors), *duplicates, *edge_cases, (10, [5.0])]
    )
    result = GraphIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id IS NULL OR vec_id <= 101"), 2
    )
    assert sorted(collect_tuples(result)) == [
        (7, 1, 100, 0.0),
        (7, 2, 101, 0.0),
        (8, 1, 9, 1 / 3),
        (9, 1, 8, 1 / 3),
        (100, 1, 101, 1.0),
        (100, 2, 102, 1.0),
        (101, 1, 100, 1.0),
        (101, 2, 102, 1.0),
    ]


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert GraphIndex.build(empty_df).nearest(single_row_df, 5).collect() == []
    assert GraphIndex.build(single_row_df).nearest(empty_df, 5).collect() == []
