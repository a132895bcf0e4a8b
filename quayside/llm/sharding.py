"""Stable shard assignment over a weighted tree of regions, racks and shards (after Weil et al., 2006).

A key is routed down the tree by weighted rendezvous hashing. At each level, every child gets an exponentially
distributed score from a hash of the key and the child's name, with its weight as the rate, and the lowest
score is selected. Each child therefore receives keys in proportion to its weight, and a key moves between
two children only if the weight of one of them has changed.

Assignment depends only on the key and the tree. Equal keys share a shard, as do null keys. Text is not
read. Output columns replace existing columns of the same name. Empty input produces empty output.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    get,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from quayside.llm.rows import unique_column_name

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, leads_to: int>>>"


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


@dataclass(frozen=True)
class ShardTree:
    """A weighted hierarchy of regions, racks and shards.

    The weight of a region or rack is the sum of its children's, unless ``pinned`` overrides it with an
    entry for ``(region,)`` or ``(region, rack)``.

    Adding a shard moves rows only to that shard if it is in a new region, or if its rack's weight is pinned.
    Otherwise its region's weight increases, and rows move to all shards in that region.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self):
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError(
                "a tree needs at least one shard, and a different number for each"
            )
        if not all(
            0 < weight < math.inf
            for weight in [
                *(shard.weight for shard in self.shards),
                *self.pinned.values(),
            ]
        ):
            raise ValueError("weights must be positive and finite")

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards 0 to ``n_shards`` - 1, filling racks and regions in order."""
        racks = [number // shards_per_rack for number in range(n_shards)]
        return cls(
            [
                Shard(n, f"region-{rack // racks_per_region}", f"rack-{rack}")
                for n, rack in enumerate(racks)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. The key is hashed as a string so that its type does not matter."""
        key_hash = xxhash64(key.cast("string"))

        def score_child(child: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, child["name"]), 11) + 1
            ) / float(1 << 53)
            return struct(
                (-log(uniform) / child["weight"]).alias("time"),
                child["leads_to"].alias("leads_to"),
            )

        node_id = lit(0)
        for level in self._levels():
            children = get(from_json(lit(json.dumps(level)), _LEVEL_SCHEMA), node_id)
            node_id = array_min(transform(children, score_child))["leads_to"]
        return node_id

    def _levels(self) -> list[list[list[dict]]]:
        """Return the children of each node, level by level from the root.

        ``leads_to`` is a child's index in the next level, or its shard number if it is a leaf.
        """
        nodes = {shard.path: (shard.weight, shard.number) for shard in self.shards}
        levels = []
        while () not in nodes:
            children_by_parent = defaultdict(list)
            for path, (weight, node_id) in nodes.items():
                children_by_parent[path[:-1]].append(
                    {
                        "name": json.dumps(path),
                        "weight": float(weight),
                        "leads_to": node_id,
                    }
                )
            levels.insert(0, list(children_by_parent.values()))
            nodes = {
                path: (
                    self.pinned.get(
                        path, math.fsum(child["weight"] for child in children)
                    ),
                    index,
                )
                for index, (path, children) in enumerate(children_by_parent.items())
            }
        return levels


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless zero-based index within the shard.

    Slots follow a deterministic pseudo-random order based on the key and the tie-breaker columns ``ties``,
    which spread out the rows of a hot key. Rows that are equal in all of these get consecutive slots.
    To avoid numbering a whole shard in one task, the order is split into hash ranges, each numbered
    separately and offset by the row count of the preceding ranges.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(1, (16 * n_partitions // len(tree.shards)).bit_length())
    order_col, range_col, offset_col = (
        unique_column_name(df, name) for name in ("order", "part", "before")
    )
    sharded = df.withColumns(
        {"shard": tree.shard_of(col(key)), order_col: xxhash64(key, *ties)}
    )
    sharded = sharded.withColumn(range_col, shiftright(order_col, 64 - range_bits))

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(range_col))
    offsets = (
        sharded.groupBy("shard", range_col)
        .count()
        .select("shard", range_col, (running_total - col("count")).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", range_col).orderBy(order_col, key, *ties)
    )
    numbered = sharded.join(offsets, ["shard", range_col]).withColumn(
        "slot", col(offset_col) + row_number - 1
    )
    return numbered.drop(order_col, range_col, offset_col)


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write rows with their slots as Parquet, partitioned by ``shard``. The path must not already exist."""
    assign_shards(df, tree, key).write.partitionBy("shard").parquet(path)
