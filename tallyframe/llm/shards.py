"""Placement of documents on shards by a hierarchical weighted hash tree.

A key descends from the regions to the racks to the shards.  At each level
every child draws ``-ln(u) / weight`` with a ``u`` hashed from the key and the
child's name, and the smallest draw wins (weighted rendezvous hashing).  A
child's draw doesn't depend on its siblings, so a changed weight moves keys
only into or out of that child's subtree.  A shard that is added opens a region
of its own, so it takes keys from all others and nothing moves between them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_positions
from tallyframe.sources.tables import read_table

#: Shards by region and rack, with their weights.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS = 24


def even_tree(shards: int, racks: int = 3, regions: int = 2) -> Tree:
    """Equal shards 0, 1, ... in ``racks`` equal racks in each of ``regions`` equal regions."""
    size, rest = divmod(shards, racks * regions)
    if rest or not size:
        raise ValueError(f"{shards} shards can't fill {regions} regions of {racks} racks evenly")
    numbers = iter(range(shards))
    return {f"region{i}": {f"rack{j}": {next(numbers): 1.0 for _ in range(size)} for j in range(racks)}
            for i in range(regions)}


def with_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, with the next number, in a new region."""
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return {**tree, f"region-of-{number}": {"rack0": {number: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, Mapping) else float(node)


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard of ``key`` in ``tree``, an int.  Null is a key like any other."""
    names = [name for name in tree if _weight(tree[name]) > 0]
    below = [shard_of(key, tree[name], f"{path}/{name}") if isinstance(tree[name], Mapping) else F.lit(int(name))
             for name in names]
    if len(names) == 1:
        return below[0]

    def draw(i: int) -> Column:
        # The hash's upper 52 bits, as a number between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{names[i]}"), key), 12)
        return F.struct((-F.log((bits + 0.5) / float(1 << 52)) / _weight(tree[names[i]])).alias("draw"), F.lit(i).alias("i"))

    winner = F.least(*map(draw, range(len(names))))["i"]
    return reduce(lambda rest, i: F.when(winner == i, below[i]).otherwise(rest), range(len(names) - 1), below[-1])


def place_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Per row of ``docs`` its size, checksum, shard, place in the shard, and shard in the ``grown`` tree.

    ``size`` is the text's UTF-8 bytes plus 8 for the key; a null text has none and the checksum 0.
    Places run from 0 without gaps in the order of ``doc_id``; rows with equal ids share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"),
                         shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    return with_positions(placed, ["doc_id", "text_crc32", "size"], ["shard"], "slot").withColumn("slot", F.col("slot") - 1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on ``SHARDS`` shards by their id alone, and where they'd be with one more."""
    tree = even_tree(SHARDS)
    placed = place_documents(read_table(spark, data_dir, "documents"), tree, with_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
