"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards of bounded size, so dense regions do not cause skew. Each
shard's graph is built in a single task. Every block of queries is then cogrouped with every shard. Beam
search generates candidates, which are rescored in double precision using the original vectors.

Inputs must have ``vec_id`` and ``embedding``; no other columns are read. Rows are dropped if the id is
null, or if the vector is null, empty, all zeros, or contains a null or non-finite value. Rows are
deduplicated, and only vectors of the same dimension are compared. Ties in score go to the smaller id.
If an id has several vectors, each is a separate candidate, but as queries they share one ranking. An
empty index or query set produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, runs
from quayside.llm.pruned_graph import PrunedGraph
from quayside.llm.workers import ship_package
from quayside.sources.scratch import materialise

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 16384
MAX_DEGREE = 48
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 160
PRUNING_ALPHA = 1.2

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_SEARCH_BATCH_SIZE = 256

type _Proposer = Callable[[PrunedGraph, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """Sharded index whose materialised ``rows`` hold each vector's ``shard``, ``node``, ``edges`` and ``is_entry``.

    Vectors with the same direction share a node, so duplicates cannot fill each other's adjacency lists.
    """

    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_vectors: int = VECTORS_PER_SHARD,
        max_degree: int = MAX_DEGREE,
        beam: int = BUILD_BEAM_WIDTH,
        alpha: float = PRUNING_ALPHA,
    ) -> "GraphIndex":
        """Build the index. Queries search every shard, so set ``shard_vectors`` as high as task memory allows."""
        ship_package(vectors.sparkSession)
        num_shards = vectors.count() // shard_vectors + 1
        sharded_df = _filter_valid_vectors(vectors).withColumn(
            "shard", _hash_partition_id(num_shards)
        )

        def build_shard(shard: pa.Table) -> pa.Table:
            points, node_ids = np.unique(
                _l2_normalize(_to_scaled_matrix(shard)), axis=0, return_inverse=True
            )
            graph = PrunedGraph.build(points, max_degree, beam, alpha)
            edges = pa.FixedSizeListArray.from_arrays(
                graph.edges[node_ids].ravel(), max_degree
            ).cast(pa.list_(pa.int32()))
            graph_columns = {
                "node": node_ids,
                "edges": edges,
                "is_entry": np.isin(node_ids, graph.entries),
            }
            return pa.table(
                dict(zip(shard.column_names, shard.columns)) | graph_columns
            )

        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded_df.dtypes)
        schema = f"{input_schema}, node long, edges array<int>, is_entry boolean"
        return cls(
            materialise(
                sharded_df.groupBy("dimensions", "shard").applyInArrow(
                    build_shard, schema
                )
            ),
            num_shards,
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        beam: int = SEARCH_BEAM_WIDTH,
        block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``k`` neighbours of each query, excluding its own id.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (cosine similarity).
        """
        return self._best(
            queries,
            k,
            block,
            lambda graph, query_vectors: graph.search(query_vectors, max(beam, k + 1))[
                0
            ],
        )

    def recall(
        self, queries: DataFrame, k: int, beam: int = SEARCH_BEAM_WIDTH
    ) -> float:
        """Return the recall@k of ``nearest`` against brute-force search, or 1 if there are no true neighbours."""

        def get_all_nodes(graph: PrunedGraph, query_vectors: np.ndarray) -> np.ndarray:
            return np.broadcast_to(
                np.arange(len(graph.points)), (len(query_vectors), len(graph.points))
            )

        approx_matches = (
            self.nearest(queries, k, beam)
            .select("query_id", "vec_id", lit(1).alias("found"))
            .distinct()
        )
        ground_truth = self._best(queries, k, QUERIES_PER_BLOCK, get_all_nodes).join(
            approx_matches, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            coalesce(try_divide(count("found"), count("*")), lit(1.0))
        ).first()[0]

    def _best(
        self, queries: DataFrame, k: int, block: int, get_candidates: _Proposer
    ) -> DataFrame:
        ship_package(queries.sparkSession)
        queries = materialise(_filter_valid_vectors(queries))
        num_blocks = queries.count() // block + 1
        replicated_queries = queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        replicated_index = self.rows.withColumn(
            "block", _explode_partition_ids(num_blocks)
        )
        group_keys = ["dimensions", "shard", "block"]
        cogrouped = replicated_index.groupBy(*group_keys).cogroup(
            replicated_queries.groupBy(*group_keys)
        )
        matches = cogrouped.applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, k, get_candidates
            ),
            from_arrow_schema(_MATCH_SCHEMA),
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_df = (
        vectors.where(is_valid)
        .select(col("vec_id").cast("long"), "embedding")
        .distinct()
    )
    return valid_df.withColumn("dimensions", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, get_candidates: _Proposer
) -> pa.Table:
    """Return the top ``k`` matches for each query among the vectors of its candidate nodes."""
    if not shard.num_rows or not queries.num_rows:
        return _MATCH_SCHEMA.empty_table()
    shard = _drop_excess_duplicates(shard, k).sort_by("node")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(shard)
    node_starts, node_sizes = runs(shard["node"].to_numpy())
    edges = shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    entry_points = np.flatnonzero(shard["is_entry"].to_numpy()[node_starts])
    graph = PrunedGraph(
        _l2_normalize(vectors[node_starts]), edges[node_starts], entry_points
    )

    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries)
    norms = _l2_norms(vectors)
    query_norms = _l2_norms(query_vectors)
    unit_queries = _l2_normalize(query_vectors)
    match_ids, match_scores = [], []
    for start in range(0, len(query_vectors), _SEARCH_BATCH_SIZE):
        for query_idx, nodes in enumerate(
            get_candidates(graph, unit_queries[start : start + _SEARCH_BATCH_SIZE]),
            start,
        ):
            rows = concat_ranges(
                node_starts[nodes[nodes >= 0]], node_sizes[nodes[nodes >= 0]]
            )
            rows = rows[ids[rows] != query_ids[query_idx]]
            scores = (vectors[rows] * query_vectors[query_idx]).sum(axis=1) / (
                norms[rows] * query_norms[query_idx]
            )
            top_k = np.lexsort((ids[rows], -scores))[:k]
            match_ids.append(ids[rows[top_k]])
            match_scores.append(scores[top_k])
    match_query_ids = query_ids[
        parent_indices(np.array([len(matches) for matches in match_ids]))
    ]
    return pa.table(
        [match_query_ids, np.concatenate(match_ids), np.concatenate(match_scores)],
        schema=_MATCH_SCHEMA,
    )


def _drop_excess_duplicates(shard: pa.Table, k: int) -> pa.Table:
    """Keep the ``k`` + 1 smallest ids per distinct vector: at most ``k`` can match, and one may be the query's own."""
    _, group_ids = np.unique(_to_scaled_matrix(shard), axis=0, return_inverse=True)
    order = np.lexsort((shard["vec_id"].to_numpy(), group_ids))
    group_sizes = np.bincount(group_ids)
    return shard.take(
        order[
            concat_ranges(
                sizes_to_offsets(group_sizes)[:-1], np.minimum(group_sizes, k + 1)
            )
        ]
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as float64, each scaled losslessly by a power of two to avoid overflow when squared."""
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)
