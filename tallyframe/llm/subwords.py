"""Sampled subword encodings without repeats, and their decoding.

A text is a lattice: every way to cut it into pieces of a SentencePiece
vocabulary is a path.  Training on several segmentations of one text makes a
model robust, and drawing them without replacement avoids repeats.  The search
is the Gumbel top-k one (Kool et al., 2019): each path has a Gumbel-perturbed
log probability, and a set of paths the highest one in it, which can be drawn
before the set is split.  Best first, a found path leaves behind the sets of
paths that part from it at each of its nodes, and the next path is the best of
those.  All draws follow from the row's key, so a rerun gives the same result
however the rows are partitioned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.byte_words import SpanHasher, chunks, limit_batches, mix, utf8
from tallyframe.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
#: A lattice takes some hundred times the size of its text, and each core has one at a time.
CHUNK_BYTES = 3 << 16
#: How many lists of pieces are decoded at once.
DECODED_ROWS = 100

_ENCODED = "struct<segmentations: array<struct<pieces: array<int>, log_inclusion: double>>, restored: boolean>"
_SPACE = 32
_TABLE_BITS = 18
_OPENING = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """A vocabulary: pieces by hash, and each id's bytes for decoding.

    ``slot`` finds most pieces at once from the upper bits of their hash; those that share these
    bits with another are ``crowded`` and need a search in the sorted ``hashes``.  ``reach`` is the
    length of the longest piece for the first bytes of a text, or more.
    """

    hashes: np.ndarray
    ids: np.ndarray
    log_p: np.ndarray
    lengths: np.ndarray
    slot: np.ndarray
    crowded: np.ndarray
    reach: np.ndarray
    byte_ids: np.ndarray
    pool: np.ndarray
    first: np.ndarray


def _opening(data: np.ndarray) -> np.ndarray:
    """For each byte a slot of ``reach`` by the ``_OPENING`` bytes from there, as far as there are any."""
    key = np.zeros(len(data), np.uint32)
    for k in range(_OPENING):
        key *= np.uint32(0x9E3779B1)
        key[:max(len(data) - k, 0)] += data[k:]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - _TABLE_BITS)


def load_pieces(model_file: str) -> Pieces:
    """The vocabulary of a SentencePiece model with spaces at the start of pieces only.

    A piece's probability is that of a unigram model.  A byte-pair model holds merge ranks
    instead; they count as frequency ranks with probabilities in inverse proportion.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, scores, byte_ids = {}, {}, np.full(256, -1, np.int32)
    spelled = [b""] * len(model)
    for i in range(len(model)):
        if model.is_byte(i):
            spelled[i] = bytes([int(model.id_to_piece(i)[3:5], 16)])
            byte_ids[spelled[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            spelled[i] = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " not in spelled[i][1:] and b"\n" not in spelled[i]:
                texts[i], scores[i] = spelled[i], model.get_score(i)
    ids = np.array(list(texts), np.int32)
    score = np.array([scores[i] for i in texts])
    if score.min() < -1000:
        weight = 1 / (10 - score)
        score = np.log(weight / weight.sum())
    size = np.array([len(t) for t in texts.values()])
    data = np.frombuffer(b"".join(texts.values()), np.uint8)
    end = np.cumsum(size)
    hashes = SpanHasher(data)(end - size, end)
    order = np.argsort(hashes)
    hashes = hashes[order]
    upper = hashes >> np.uint64(64 - _TABLE_BITS)
    slot = np.zeros(1 << _TABLE_BITS, np.int32)
    slot[upper] = np.arange(len(hashes))
    crowded = np.bincount(upper.astype(np.int64), minlength=len(slot)) > 1
    reach = np.full(1 << _TABLE_BITS, _OPENING - 1)
    long = size >= _OPENING
    np.maximum.at(reach, _opening(data)[(end - size)[long]], size[long])
    first = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
    return Pieces(hashes, ids[order], score[order], np.unique(size), slot, crowded, reach, byte_ids,
                  np.frombuffer(b"".join(spelled), np.uint8), first)


class Lattice(NamedTuple):
    """Edges of all distinct stretches of text between spaces, in order of their start.

    Node ``i`` has the edges ``first[i]:first[i + 1]``.  Given that a path reaches an edge's start,
    it takes the edge with probability ``p``; ``below`` adds those of the edges before it at the node.
    """

    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    p: np.ndarray
    below: np.ndarray


def build_lattice(data: np.ndarray, left: np.ndarray, pieces: Pieces) -> Lattice:
    """The lattice over ``data``, whose stretches end ``left`` bytes after each byte's start."""
    span = SpanHasher(data)
    starts, lengths, found = [], [], []
    # Pieces start with a character, and most places open no long one.
    at = np.flatnonzero((data & 0xC0) != 0x80)
    reach = np.minimum(left, pieces.reach[_opening(data)])
    for size in pieces.lengths:
        at = at[reach[at] >= size]
        hashes = span(at, at + size)
        upper = hashes >> np.uint64(64 - _TABLE_BITS)
        slot = pieces.slot[upper]
        hit = pieces.hashes[slot] == hashes
        others = np.flatnonzero(pieces.crowded[upper] & ~hit)
        slot[others] = np.minimum(np.searchsorted(pieces.hashes, hashes[others]), len(pieces.hashes) - 1)
        hit[others] = pieces.hashes[slot[others]] == hashes[others]
        starts.append(at[hit])
        lengths.append(np.full(hit.sum(), size))
        found.append(slot[hit])
    start, length, slot = map(np.concatenate, (starts, lengths, found))
    # Characters without a piece of their own are spelled in bytes.
    char = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(char, len(data)))
    own = np.zeros(len(data) + 1, bool)
    width_at = np.zeros(len(data), np.int64)
    width_at[char] = width
    own[start[length == width_at[start]]] = True
    spelled = np.flatnonzero(np.repeat(~own[char], width))
    piece = np.concatenate([pieces.ids[slot], pieces.byte_ids[data[spelled]]])
    score = np.concatenate([pieces.log_p[slot], np.full(len(spelled), pieces.log_p.min() - 1)])
    start, length = np.concatenate([start, spelled]), np.concatenate([length, np.ones(len(spelled), np.int64)])
    order = np.argsort(start, kind="stable")
    start, length, piece, score = start[order], length[order], piece[order], score[order]
    first = np.searchsorted(start, np.arange(len(data) + 1))
    # The log mass of all paths from a node to its stretch's end, nearest nodes first.
    farthest = left.max() if len(left) else 0
    # Short integers are sorted far faster.
    distance = left[start].astype(np.uint16 if farthest < 1 << 16 else np.int64)
    by_left = np.argsort(distance, kind="stable")
    near = np.concatenate([[0], np.cumsum(np.bincount(distance, minlength=farthest + 1)[1:])])
    node, size, value = start[by_left], length[by_left], score[by_left]
    # The last entry of ``mass`` stands for every stretch's end.
    to = np.where(size == left[node], len(data) + 1, node + size)
    mass = np.append(np.full(len(data) + 1, -np.inf), 0.0)
    runs = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
    width = np.diff(np.append(runs, len(node)))
    run_at = np.searchsorted(runs, near)
    with np.errstate(divide="ignore"):
        for low, high, one, last in zip(near, near[1:], run_at, run_at[1:]):
            if low == high:
                continue
            value[low:high] += mass[to[low:high]]
            run = runs[one:last] - low
            best = np.maximum.reduceat(value[low:high], run)
            best = np.where(np.isfinite(best), best, 0.0)
            spread = np.exp(value[low:high] - np.repeat(best, width[one:last]))
            mass[node[runs[one:last]]] = best + np.log(np.add.reduceat(spread, run))
    total = np.empty(len(start))
    total[by_left] = value
    reached = np.isfinite(mass[start])
    p = np.exp(np.where(reached, total - np.where(reached, mass[start], 0.0), -np.inf))
    sums = np.concatenate([[0.0], np.cumsum(p)])
    return Lattice(first, piece, length, p, sums[:-1] - sums[first[start]])


def _uniform(seed: np.ndarray, row: np.ndarray, offset: np.ndarray, use: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on a row's seed, the place in its text and their use."""
    bits = mix(mix(seed + np.uint64(use))[row] ^ (offset.astype(np.uint64) * _STEP))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0 ** 52


def segment(texts: pa.Array, keys: pa.Array, pieces: Pieces, samples: int) -> pa.Array:
    """Up to ``samples`` distinct segmentations of each text, in order of their perturbed probability."""
    data, bounds = utf8(texts)
    filled = np.flatnonzero(np.diff(bounds))
    # The model puts a space before each text.
    data = np.insert(data, bounds[filled], _SPACE)
    begin = bounds[filled] + np.arange(len(filled))
    end = np.append(begin[1:], len(data))[:len(filled)]
    seed = mix(keys.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))[filled]
    results: list[list[tuple[np.ndarray, float]]] = [[] for _ in range(len(texts))]
    if len(filled):
        start = np.flatnonzero(data == _SPACE)
        stop = np.append(start[1:], len(data))
        _, kind_at, kind = np.unique(SpanHasher(data)(start, stop), return_index=True, return_inverse=True)
        size = (stop - start)[kind_at]
        base = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(base, size)
        lattice = build_lattice(data[place + np.repeat(start[kind_at], size)], np.repeat(size, size) - place, pieces)
        node_of = base[kind]
        row = np.searchsorted(begin, start, "right") - 1
        found = _search(lattice, start, stop, node_of, row, begin, end, seed, samples, len(data))
        for text, paths in zip(filled, found):
            results[text] = [(lattice.piece[edges], score) for edges, score in paths]
    flat = [pair for result in results for pair in result]
    sizes = np.concatenate([[0], np.cumsum([len(p) for p, _ in flat])]).astype(np.int32)
    ids = np.concatenate([p for p, _ in flat]) if flat else np.zeros(0, np.int32)
    inner = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(sizes), pa.array(ids, pa.int32())),
         pa.array([score for _, score in flat], pa.float64())], ["pieces", "log_inclusion"])
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum([len(r) for r in results])]), pa.int32()), inner)


def _draw_paths(lattice: Lattice, start, stop, node_of, row, begin, seed, use: int, size: int) -> np.ndarray:
    """An independent random path through every stretch: the edge taken at each byte, or -1."""
    taken = np.full(size, -1, np.int32)
    at, node, last, owner = start.copy(), node_of.copy(), stop, row
    while len(at):
        edge = lattice.first[node]
        end = lattice.first[node + 1] - 1
        draw = _uniform(seed, owner, at - begin[owner], use)
        more = np.arange(len(at))
        while more.size:
            step = edge[more]
            more = more[(step < end[more]) & (draw[more] >= lattice.below[step] + lattice.p[step])]
            edge[more] += 1
        taken[at] = edge
        length = lattice.length[edge]
        at, node = at + length, node + length
        going = at < last
        at, node, last, owner = at[going], node[going], last[going], owner[going]
    return taken


def _search(lattice, start, stop, node_of, row, begin, end, seed, samples, size):
    """For each text its paths, as edges, with their log inclusion probabilities."""
    with np.errstate(divide="ignore"):
        log_p = np.log(lattice.p)
        log_rest = np.log1p(-np.minimum(lattice.p, 1.0))
    rows = len(begin)
    top = -np.log(-np.log(_uniform(seed, np.arange(rows), np.zeros(rows, np.int64), 1)))
    taken, offsets, bests, edges, firsts, log_path = [], [], [], [], [], []
    from_offset = np.zeros(rows, np.int64)
    used: dict[tuple[int, int], list[int]] = {}
    alive = np.ones(rows, bool)
    path = _draw_paths(lattice, start, stop, node_of, row, begin, seed, 2, size)
    for turn in range(samples):
        # The sets of paths that leave this one at each of its nodes, and the best of each set.
        offset = np.flatnonzero(path >= 0)
        edge = path[offset]
        first = np.searchsorted(offset, np.append(begin, size))
        owner = np.repeat(np.arange(rows), np.diff(first))
        sums = np.concatenate([[0.0], np.cumsum(log_p[edge])])
        inside = sums[:-1] - sums[first[:-1]][owner] + log_rest[edge]
        noise = np.log(-np.log(_uniform(seed, owner, offset - begin[owner], 1000 + turn)))
        best = -np.logaddexp(-top[owner], noise - inside)
        best[(offset < from_offset[owner]) | ~alive[owner]] = -np.inf
        taken.append(path)
        offsets.append(offset)
        edges.append(edge)
        bests.append(best)
        firsts.append(first)
        log_path.append(np.where(alive, sums[first[1:]] - sums[first[:-1]], -np.inf))
        leader = np.full((turn + 1, rows), -1, np.int64)
        height = np.full((turn + 1, rows), -np.inf)
        for s in range(turn + 1):
            height[s] = np.maximum.reduceat(bests[s], firsts[s][:-1])
            spot = np.flatnonzero(bests[s] == np.repeat(height[s], np.diff(firsts[s])))
            whose = np.searchsorted(firsts[s], spot, "right") - 1
            leader[s, whose[::-1]] = spot[::-1]
        parent = height.argmax(axis=0)
        threshold = height.max(axis=0)
        if turn == samples - 1:
            break
        alive = np.isfinite(threshold)
        top = np.where(alive, threshold, 0.0)
        path = _draw_paths(lattice, start, stop, node_of, row, begin, seed, 3 + turn, size)
        nodes = np.array([offsets[parent[r]][leader[parent[r], r]] for r in range(rows)])
        stretch = np.searchsorted(start, nodes, "right") - 1
        from_offset = nodes + 1
        draws = _uniform(seed, np.arange(rows), nodes - begin, 2000 + turn)
        noises = np.log(-np.log(_uniform(seed, np.arange(rows), nodes - begin, 3000 + turn)))
        for r in np.flatnonzero(alive):
            s, node = parent[r], nodes[r]
            slot = leader[s, r]
            path[begin[r]:node] = taken[s][begin[r]:node]
            unit = stretch[r]
            shift = node_of[unit] - start[unit]
            gone = used.setdefault((s, node), [int(edges[s][slot])])
            left = [e for e in range(lattice.first[node + shift], lattice.first[node + shift + 1])
                    if e not in gone and lattice.p[e] > 0]
            weight = np.cumsum(lattice.p[left])
            chosen = left[min(int(np.searchsorted(weight, draws[r] * weight[-1], "right")), len(left) - 1)]
            gone.append(chosen)
            rest = sum(lattice.p[e] for e in left if e != chosen)
            before = sum_before(log_p, edges[s], firsts[s][r], slot)
            bests[s][slot] = -np.logaddexp(-top[r], noises[r] - before - np.log(rest)) if rest > 0 else -np.inf
            at = node
            path[node:stop[unit]] = -1
            while True:
                path[at] = chosen
                at += lattice.length[chosen]
                if at >= stop[unit]:
                    break
                low, high = lattice.first[at + shift], lattice.first[at + shift + 1]
                draw = _uniform(seed[r:r + 1], np.zeros(1, int), np.array([at - begin[r]]), 4000 + turn)[0]
                chosen = min(low + int(np.searchsorted(np.cumsum(lattice.p[low:high]), draw, "right")), high - 1)
    found = []
    with np.errstate(over="ignore", divide="ignore"):
        for r in range(rows):
            paths = []
            for s in range(samples):
                if np.isfinite(log_path[s][r]):
                    above = log_path[s][r] - threshold[r]
                    score = above if above < -30 else float(np.log(-np.expm1(-np.exp(above))))
                    paths.append((edges[s][firsts[s][r]:firsts[s][r + 1]], score))
            found.append(paths)
    return found


def sum_before(log_p: np.ndarray, edges: np.ndarray, first: int, slot: int) -> float:
    """The log probability of a path up to its edge number ``slot``."""
    return float(log_p[edges[first:slot]].sum())


def join_pieces(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts that lists of piece ids spell, without the space that encoding put in front."""
    ids = ids.fill_null([]) if ids.null_count else ids
    flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    count = pa.compute.list_value_length(ids).to_numpy(zero_copy_only=False)
    size = np.diff(pieces.first)[flat]
    ends = np.cumsum(size)
    data = pieces.pool[np.arange(size.sum()) + np.repeat(pieces.first[flat] - ends + size, size)]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(count)])]
    filled = np.flatnonzero(np.diff(bounds))
    keep = np.ones(len(data), bool)
    keep[bounds[filled]] = False
    bounds = bounds - np.searchsorted(bounds[filled], bounds, "left")
    return pa.Array.from_buffers(pa.large_string(), len(ids), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[keep])]).cast(pa.string())


def decode(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    """The texts that lists of piece ids spell, joined a few lists at a time."""
    parts = [join_pieces(ids.slice(at, DECODED_ROWS), pieces) for at in range(0, len(ids), DECODED_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def restored(segmentations: pa.ListArray, texts: pa.Array, pieces: Pieces, samples: int) -> pa.Array:
    """Whether a text has ``samples`` segmentations that all decode to it; a null or empty text needs none."""
    owner = pa.compute.list_parent_indices(segmentations)
    same = pa.compute.equal(decode(segmentations.flatten().field("pieces"), pieces), texts.take(owner).cast(pa.string()))
    right = np.bincount(owner.filter(same).to_numpy(zero_copy_only=False), minlength=len(texts))
    return pa.array((right == samples) | (np.diff(utf8(texts)[1]) == 0))


def encoder(pieces: Broadcast, samples: int = SAMPLES):
    """A column function of text and 64-bit row key: distinct segmentations, and whether they decode to the text.

    A null or empty text has none, and a text with fewer ways to cut it than ``samples`` has all
    of them.  Rows with a null key draw like those with key 0.  One Python worker encodes and
    decodes, so that each core needs the memory of one.
    """

    def encoded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        found = segment(texts, keys, pieces.value, samples)
        return pa.StructArray.from_arrays([found, restored(found, texts, pieces.value, samples)], ["segmentations", "restored"])

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            parts, at = [], 0
            for chunk in chunks(texts, CHUNK_BYTES):
                parts.append(encoded(chunk, keys.slice(at, len(chunk))))
                at += len(chunk)
            yield pa.concat_arrays(parts) if parts else encoded(texts, keys)

    return F.arrow_udf(encode, _ENCODED).asNondeterministic()


def encode_documents(docs: DataFrame, model_file: str | None = None, samples: int = SAMPLES) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and ``segmentations``, and whether they decode to its text.

    ``model_file`` defaults to the byte-pair model in the folder that TOKENIZER_DIR names.  The
    driver reads the vocabulary, some tens of thousands of pieces, and sends it to the executors.
    """
    limit_batches(docs.sparkSession)
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    encoded = docs.select("doc_id", encoder(pieces, samples)("text", F.xxhash64("doc_id")).alias("encoded"))
    return encoded.select("doc_id", F.size(F.get("encoded.segmentations", F.lit(0))["pieces"]).alias("n_pieces"),
                          "encoded.restored", "encoded.segmentations")


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its sampled segmentations with their log inclusion probabilities."""
    return encode_documents(read_table(spark, data_dir, "documents"))
