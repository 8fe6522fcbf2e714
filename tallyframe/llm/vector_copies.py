"""Near-duplicate vectors through a robust-pruned graph built on overlapping shards.

Vectors are dealt to the cells of a bounded sample of centres, each to its two
nearest.  Every cell's graph keeps, per node, close neighbours in different
directions (robust pruning, as in DiskANN); the lists that a node gets in its
cells are united.  Each vector then searches the cells around it: from the
medoid and its own node it expands the best node known, and goes on as long as
nodes in range turn up.  Links are verified in double precision and count at both
ends, also where only one end searches the other's cell.  A sample is audited
against all vectors, and the search widens until it finds enough links of nodes
with few of them as well as of those with many.

Equal vectors are one node.  Vectors so close to a cell's centre that any two
of them must be linked form its core: they are counted, not compared, so a
group of near-copies that holds a third of all rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.session import checkpointed
from tallyframe.sources.tables import read_table

SIMILARITY = 0.95
CELL_NODES = 1000
MOST_CELLS = 4096
#: The most nodes, and the most searches, that one task handles at once.
BLOCK = 3000
DEGREE = 24
#: Nodes that a query expands at a time, and pairs that are compared at a time.
BEAM = 8
PAIRS = 50_000
AUDITED = 2000
RECALL = 0.98

#: Two vectors at most half the angle from a centre are at most the whole angle apart.
_CORE = float(np.cos(np.arccos(SIMILARITY) / 2)) + 1e-9
_FOUND = "node bigint, other bigint, links bigint"


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 1))


def _unit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Vectors of length 1; null for a null or zero vector or one with a null or non-finite component."""
    for batch in batches:
        rows = []
        for value in batch.to_pylist():
            vector = np.array([np.nan if x is None else x for x in value or []], np.float64)
            length = np.sqrt(vector @ vector) if len(vector) else 0.0
            rows.append((vector / length).tolist() if np.isfinite(length) and length > 0 else None)
        yield pa.array(rows, pa.list_(pa.float64()))


def _centres(nodes: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` vectors of a sample by hash, no two of them linked."""
    sample = _matrix([row.vector for row in nodes.orderBy(F.xxhash64("node"), "node").limit(4 * count).collect()])
    chosen: list[int] = []
    for i in range(len(sample)):
        if len(chosen) < count and (not chosen or (sample[chosen] @ sample[i]).max() < 0.9):
            chosen.append(i)
    return sample[chosen]


def prune(vectors: np.ndarray, degree: int = DEGREE, slack: float = 1.2) -> np.ndarray:
    """Each row's neighbours, -1 where it has fewer.

    Half of them are the nearest, which keeps groups of near-copies connected.  The others are the
    next ones that aren't much nearer to a chosen one than to the row, which lead further away.
    """
    near = min(len(vectors) - 1, 4 * degree)
    chosen = np.full((len(vectors), degree), -1)
    if near < 1:
        return chosen
    likeness = vectors @ vectors.T
    np.fill_diagonal(likeness, -2)
    candidates = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
    for i, some in enumerate(candidates):
        some = some[np.argsort(-likeness[i, some], kind="stable")]
        gap = 1 - likeness[i, some]
        between = 1 - likeness[np.ix_(some, some)]
        filled = min(degree // 2, near)
        chosen[i, :filled] = some[:filled]
        alive = np.all(slack * between[:filled] > gap, axis=0)
        alive[:filled] = False
        while filled < degree and alive.any():
            k = int(alive.argmax())
            chosen[i, filled] = some[k]
            filled += 1
            alive[k] = False
            alive &= slack * between[k] > gap
    return np.hstack([chosen, _branches(likeness, int((vectors @ vectors.mean(axis=0)).argmax()), degree)])


def _branches(likeness: np.ndarray, medoid: int, near: int) -> np.ndarray:
    """Further neighbours that form a tree from the medoid, -1 where a row has fewer.

    In a dense group the nodes in its middle are everyone's neighbours and have only each other, so
    those around them would never be found.  Here each node hangs on one of the ``near`` most alike
    nodes that are closer to the medoid, the one with the fewest branches.
    """
    order = np.argsort(-likeness[medoid], kind="stable")
    order = np.concatenate([[medoid], order[order != medoid]])
    branches: list[list[int]] = [[] for _ in order]
    for k, node in enumerate(order[1:], 1):
        inner = order[:k]
        if k > near:
            inner = inner[np.argpartition(-likeness[node, inner], near - 1)[:near]]
        branches[min(inner, key=lambda i: len(branches[i]))].append(node)
    table = np.full((len(order), max(map(len, branches))), -1)
    for i, some in enumerate(branches):
        table[i, :len(some)] = some
    return table


def search(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, own: np.ndarray, effort: int) -> np.ndarray:
    """For each query, the likeness of every node that the search came upon, -2 for others.

    ``own`` is the query's node, or -1.  A query expands the ``BEAM`` best nodes it knows at a time
    until it has expanded ``effort``, and all that are nearly in range however many turn up.
    """
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    known = np.full((len(queries), len(vectors)), -2.0)
    waiting = np.full(known.shape, -2.0, np.float32)

    def meet(rows: np.ndarray, nodes: np.ndarray) -> None:
        for at in range(0, len(rows), PAIRS):
            row, node = rows[at:at + PAIRS], nodes[at:at + PAIRS]
            known[row, node] = waiting[row, node] = np.einsum("ij,ij->i", queries[row], vectors[node])

    rows = np.arange(len(queries))
    meet(rows, np.full(len(rows), medoid))
    meet(rows[own >= 0], own[own >= 0])
    beam, expanded = min(BEAM, len(vectors)), 0
    while True:
        ready = waiting > SIMILARITY - 0.05
        if expanded < effort:
            best = np.argpartition(-waiting, beam - 1, axis=1)[:, :beam]
            np.put_along_axis(ready, best, np.take_along_axis(waiting, best, axis=1) > -2, axis=1)
            expanded += beam
        rows, nodes = np.nonzero(ready)
        if not len(rows):
            return known
        waiting[ready] = -2
        reached = np.zeros(known.shape, bool)
        for at in range(0, len(rows), PAIRS):
            to = neighbours[nodes[at:at + PAIRS]]
            reached[np.repeat(rows[at:at + PAIRS], to.shape[1])[to.ravel() >= 0], to[to >= 0]] = True
        meet(*np.nonzero(reached & (known == -2)))


def _graph(group: pd.DataFrame) -> pd.DataFrame:
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "near": [nodes[row[row >= 0]] for row in prune(_matrix(group["vector"]))]})


def _searcher(effort: int):
    def find(group: pd.DataFrame) -> pd.DataFrame:
        """Per query how many vectors it links with here, and links that connect what is connected."""
        asked, nodes = group[group["asks"]], group[~group["asks"]].drop_duplicates("node")
        if not len(asked) or not len(nodes):
            return pd.DataFrame({"node": [], "other": [], "links": []}, dtype="int64")
        ids, vectors = nodes["node"].to_numpy(), _matrix(nodes["vector"])
        place = pd.Series(np.arange(len(ids)), ids)
        width = max(1, max(map(len, nodes["near"])))
        neighbours = np.full((len(ids), width), -1)
        for i, near in enumerate(nodes["near"]):
            local = place.reindex(near).dropna().to_numpy(int)
            neighbours[i, :len(local)] = local
        queries = asked["node"].to_numpy()
        own = place.reindex(queries).fillna(-1).to_numpy(int)
        linked = search(vectors, neighbours, _matrix(asked["vector"]), own, effort) >= SIMILARITY
        linked[np.flatnonzero(own >= 0), own[own >= 0]] = False
        counted = linked & nodes["home"].to_numpy()[None, :]
        links = counted @ nodes["copies"].to_numpy()
        # A node that doesn't search the home cell of a query that finds it has this link from here.
        searched = np.stack(nodes["cells"])
        homes = np.stack(asked["cells"])[:, 0]
        one_way = counted & ~(searched[None, :, :] == homes[:, None, None]).any(axis=2)
        back = asked["copies"].to_numpy() @ one_way
        own_links = pd.DataFrame({"node": np.concatenate([queries, ids]), "other": np.concatenate([queries, ids]),
                                  "links": np.concatenate([links, back])})
        # Everything that is linked here takes the smallest id it can reach.
        asked_root, node_root = queries.copy(), ids.copy()
        queries_at, nodes_at = np.nonzero(linked)
        while len(queries_at):
            before = node_root.copy()
            np.minimum.at(asked_root, queries_at, node_root[nodes_at])
            np.minimum.at(node_root, nodes_at, asked_root[queries_at])
            if (before == node_root).all():
                break
        roots = pd.DataFrame({"node": np.concatenate([queries, ids]), "other": np.concatenate([asked_root, node_root])})
        roots = roots[roots["node"] != roots["other"]].drop_duplicates().assign(links=0)
        return pd.concat([own_links, roots])

    return find


def _cells(nodes: DataFrame, centres: np.ndarray, width: int) -> DataFrame:
    """``nodes`` with their nearest cells in order, and whether they belong to the first one's core."""
    sent = nodes.sparkSession.sparkContext.broadcast(centres)

    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            likeness = _matrix(batch.to_pylist()) @ sent.value.T if len(batch) else np.zeros((0, 1))
            order = np.argsort(-likeness, axis=1, kind="stable")[:, :width]
            core = np.take_along_axis(likeness, order[:, :1], axis=1)[:, 0] >= _CORE
            yield pa.StructArray.from_arrays([pa.array(order.tolist(), pa.list_(pa.int32())), pa.array(core)], ["cells", "core"])

    dealt = F.arrow_udf(nearest, "struct<cells: array<int>, core: boolean>").asNondeterministic()
    return nodes.withColumn("dealt", dealt("vector")).select("node", "vector", "copies", "dealt.*").transform(checkpointed)


def _blocks(index: DataFrame, asks: DataFrame) -> DataFrame:
    """``(cell, core, parts, chunks)``: into how many blocks a cell's nodes and searches are cut.

    It has at most two rows per centre.
    """
    nodes = index.groupBy("cell", "core").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    searches = asks.groupBy("cell", "core").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    return F.broadcast(nodes.join(searches, ["cell", "core"]))


def _search_all(dealt: DataFrame, width: int, effort: int) -> DataFrame:
    """``_FOUND`` rows of all searches of the ``width`` cells nearest to each node."""
    reach = F.slice("cells", 1, width).alias("cells")
    index = (dealt.select("node", "vector", "copies", reach, F.posexplode(F.slice("cells", 1, 2)).alias("rank", "cell"),
                          F.col("core").alias("central"))
             .withColumn("home", F.col("rank") == 0).withColumn("core", F.col("home") & F.col("central")))
    asks = (dealt.select("node", "vector", "copies", reach, F.posexplode(F.slice("cells", 1, width)).alias("rank", "cell"),
                         F.col("core").alias("central"))
            .withColumn("core", F.explode(F.array(F.lit(False), F.lit(True))))
            .where(~(F.col("core") & F.col("central") & (F.col("rank") == 0))))
    blocks = _blocks(index, asks)
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    placed = index.join(blocks, ["cell", "core"])
    built = (placed.select("cell", "core", part, "node", "vector").groupBy("cell", "core", "part")
             .applyInPandas(_graph, "node bigint, near array<bigint>"))
    united = built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    stored = (placed.join(united, "node")
              .select("cell", "core", part, F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                      F.lit(False).alias("asks"), "node", "vector", "copies", "cells", "near", "home"))
    asked = (asks.join(blocks, ["cell", "core"])
             .select("cell", "core", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).alias("chunk"), F.lit(True).alias("asks"),
                     "node", "vector", "copies", "cells", F.array().cast("array<bigint>"), F.lit(False)))
    return stored.union(asked).groupBy("cell", "core", "part", "chunk").applyInPandas(_searcher(effort), _FOUND)


def _missed(nodes: DataFrame, links: DataFrame, central: DataFrame) -> float:
    """The share of its links that ``links`` lacks for a sampled node, on average, where it is largest.

    The sampled nodes are compared with all others.  Those with few links and those with many are
    averaged apart, by the power of two of their number, so that a large group doesn't hide what small
    ones miss.  Links of equal vectors and those within a core, which are counted and not searched,
    are left out.
    """
    sample = nodes.orderBy(F.xxhash64("node", F.lit(2)), "node").limit(AUDITED).select("node", "vector").collect()
    sent = nodes.sparkSession.sparkContext.broadcast(([row.node for row in sample], _matrix([row.vector for row in sample])))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = sent.value
        for frame in frames:
            linked = vectors @ _matrix(frame["vector"]).T >= SIMILARITY
            yield pd.DataFrame({"node": ids, "real": linked @ frame["copies"].to_numpy()})

    real = nodes.select("vector", "copies").mapInPandas(count, "node bigint, real bigint").groupBy("node").agg(F.sum("real").alias("real"))
    counted = central.select("node", F.col("links").alias("counted"))
    known = F.coalesce("counted", F.lit(0))
    shares = (real.join(nodes.select("node", "copies"), "node").join(links, "node", "left").join(counted, "node", "left")
              .select((F.col("real") - F.col("copies") - known).alias("real"), (F.coalesce("links", F.lit(0)) - known).alias("found"))
              .where("real > 0").groupBy(F.floor(F.log2("real"))).agg(F.avg(1 - F.col("found") / F.col("real")).alias("missed")))
    return shares.agg(F.max("missed")).first()[0] or 0.0


def vector_groups(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors`` with its ``embedding``.

    Two vectors link if their cosine is at least ``SIMILARITY``.  Null and zero vectors and those
    with a null or non-finite component link with nothing.  Rows that repeat a vector link with
    each other.  All vectors have the same number of components.
    """
    unit = F.arrow_udf(_unit, "array<double>").asNondeterministic()
    rows = vectors.select("vec_id", unit("embedding").alias("vector")).transform(checkpointed)
    nodes = (rows.where("vector is not null").groupBy("vector")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).transform(checkpointed))
    centres = _centres(nodes, min(MOST_CELLS, 1 + nodes.count() // CELL_NODES))
    alone = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not len(centres):
        return alone
    dealt = _cells(nodes, centres, len(centres))
    cores = (dealt.where("core").groupBy(F.col("cells")[0].alias("cell"))
             .agg(F.sum("copies").alias("members"), F.min("node").alias("first")))
    central = (dealt.where("core").withColumn("cell", F.col("cells")[0]).join(F.broadcast(cores), "cell")
               .select("node", F.col("first").alias("other"), (F.col("members") - F.col("copies")).alias("links")))
    width, effort = 4, DEGREE
    while True:
        found = _search_all(dealt, width, effort).union(central).transform(checkpointed)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        if width >= len(centres) and effort >= BLOCK or _missed(nodes, links, central) <= 1 - RECALL:
            break
        width, effort = 2 * width, 4 * effort
    roots = components(found.where("node <> other").select("node", "other"))
    known = (rows.where("vector is not null").join(nodes, "vector").join(links, "node", "left").join(roots, "node", "left")
             .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return known.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(
        alone.join(rows.where("vector is null").select("vec_id"), "vec_id", "left_semi"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding its number of near-duplicates, its component, and whether it is the one to keep."""
    return vector_groups(read_table(spark, data_dir, "embeddings"))
