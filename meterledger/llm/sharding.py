"""Assign documents to shards by descending a weighted hash tree.

Shards are the leaves of a tree of regions and racks.  A document draws a number
for each shard from the hash of its id and the shard's name, weighted by the
shard.  The draw of a rack or region is the best below it, so a document
descends from the best region to its best rack and shard, and a region is as
likely as its shards together.  A draw depends on its shard alone, so a change
of weights moves documents only into or out of the subtrees whose weights
change, and one more shard takes documents only into itself.  The cost of a
document grows with the number of shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.llm.rows import free_names

# Hash buckets per shard, in which rows are numbered separately.
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Node:
    """A shard (``shard`` is set) or a group of nodes."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Node:
    """A tree of ``shards`` equal shards: full regions first, then what is left in a region of its own."""
    per_region = per_rack * racks
    regions = []
    for r in range(0, shards, per_region):
        own = []
        for k in range(r, min(r + per_region, shards), per_rack):
            leaves = tuple(Node(f"shard {s}", shard=s) for s in range(k, min(k + per_rack, r + per_region, shards)))
            own.append(Node(f"rack {k // per_rack}", leaves))
        regions.append(Node(f"region {r // per_region}", tuple(own)))
    return Node("all", tuple(regions))


def best_draw(key: Column, node: Node) -> Column:
    """The least draw below ``node`` and the shard that made it, as a struct."""
    if not node.children:
        # The least of exponential draws with rates w falls on a shard with probability w / sum of w.
        number = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + 0.5) * F.lit(2.0 ** -53)
        return F.struct((-F.log(number) / F.lit(float(node.weight))).alias("draw"), F.lit(node.shard).alias("shard"))
    draws = [best_draw(key, c) for c in node.children if c.weight > 0]
    return F.least(*draws) if len(draws) > 1 else draws[0]


def assign_shards(documents: DataFrame, tree: Node, id_col: str = "doc_id", name: str = "shard") -> DataFrame:
    """``documents`` with the shard of each row, which its id and the tree decide; null ids share one."""
    return documents.withColumn(name, best_draw(F.col(id_col), tree)["shard"].cast("int"))


def number_slots(sharded: DataFrame, order: list[str], shard_col: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered within hash buckets and shifted by the sizes of the
    buckets before, so no task ever holds a whole shard.  ``order`` settles the
    numbers; rows equal in all of it are interchangeable.
    """
    bucket, inside, of_shard, of_bucket, start = free_names(
        sharded.columns, "slot_bucket", "slot_inside", "of_shard", "of_bucket", "slot_start")
    bucketed = sharded.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)).cast("int"))
    before = Window.partitionBy(of_shard).orderBy(of_bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(F.col(shard_col).alias(of_shard), F.col(bucket).alias(of_bucket)).agg(F.count(F.lit(1)).alias(start))
              .select(of_shard, of_bucket, F.coalesce(F.sum(start).over(before), F.lit(0)).alias(start)))
    own = Window.partitionBy(shard_col, bucket).orderBy(*order)
    return (bucketed.withColumn(inside, F.row_number().over(own) - 1)
            .join(starts, (F.col(shard_col) == F.col(of_shard)) & (F.col(bucket) == F.col(of_bucket)))
            .withColumn(name, (F.col(start) + F.col(inside)).cast("long"))
            .drop(bucket, inside, of_shard, of_bucket, start))
