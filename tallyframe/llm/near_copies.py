"""Near-duplicate documents by ordered MinHash sketches, verified by banded alignment.

A document's shingles are runs of five words, labelled with how often the same run came
before.  Each of ``TABLES`` hash functions picks the two with the smallest hashes, and the
pair, in the order of the text, names a bucket (Marcais et al., 2019).  Unlike sets of
shingles, this tells a text from one with the same passages in another order.  Short
texts are also sketched by runs of two words.

Each text of a bucket is first compared with the bucket's leader.  Only texts of a bucket
that are in different groups afterwards are then compared with each other, all of them, a
block at a time.  Counts of words rule out nearly all pairs before any alignment, and never
a pair with an edit similarity of at least ``SIMILARITY``.  Such pairs are linked, and
linked documents form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.alignment import edits_within
from tallyframe.llm.byte_words import chunks, hashed_words, limit_batches, mix
from tallyframe.llm.components import components
from tallyframe.session import checkpointed
from tallyframe.sources.tables import read_table

SHINGLE = 5
#: Of pairs with a fifth of their words changed at random, so many tables miss one in fifty.
TABLES = 100
#: Texts of at most so many words are also found by their word pairs.
SHORT = 125
SIMILARITY = 0.8
#: How many texts with a common leader a task compares with as many others at once.
BLOCK = 2048
#: The same for texts that are aligned with each other, which takes far longer.
ALIGNED_BLOCK = 256
#: Words are counted in this many slots, up to 255 each.
SLOTS = 128
#: Long texts fill those slots, so before an alignment words are counted in this many.
FINE_SLOTS = 4096
#: In a block, a text counts once for each so many words.
BLOCK_WORDS = 512
#: Up to this count a slot's words are compared with all others at once; the rest only bounds them.
LEVELS = 8
#: Lists of buckets and of texts are sent to every task up to this length, and dealt beyond it.
BROADCAST_ROWS = 500_000

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Multiplying by an odd number only changes the order of hashes.
_ORDERS = mix(np.arange(1, TABLES + 1, dtype=np.uint64)) | np.uint64(1)

_SKETCH = "struct<n_words: int, digest: array<bigint>, buckets: array<bigint>, slots: binary>"


def _labelled_shingles(owner: np.ndarray, first: np.ndarray, word: np.ndarray, length: int) -> np.ndarray:
    """For each word the hash of the shingle that starts there, and of how many like it came before."""
    left = first[owner + 1] - np.arange(len(word))
    shingle = np.zeros(len(word), np.uint64)
    for k in range(length):
        part = np.zeros(len(word), np.uint64)
        part[:max(len(word) - k, 0)] = word[k:]
        shingle = mix(shingle + np.where(left > k, part, np.uint64(k)))
    keyed = mix(shingle + owner.astype(np.uint64))
    order = np.argsort(keyed, kind="stable")
    fresh = np.concatenate([[True], keyed[order][1:] != keyed[order][:-1]])
    run = np.flatnonzero(fresh)
    repeat = np.empty(len(word), np.uint64)
    repeat[order] = np.arange(len(word)) - np.repeat(run, np.diff(np.append(run, len(word))))
    return mix(shingle ^ (repeat * np.uint64(0x9E3779B97F4A7C15)))


def _where_least(hashes: np.ndarray, owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text the place of its least hash."""
    found = np.flatnonzero(hashes == np.minimum.reduceat(hashes, starts)[owner])
    return found if len(found) == len(starts) else found[np.unique(owner[found], return_index=True)[1]]


def _ordered_minima(word: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """The buckets of texts with ``count`` words each, at least one, by their runs of ``length`` words."""
    first = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(count)), count)
    # A run starts at each word that enough others follow; a shorter text is a single run.
    runs = np.maximum(count - length + 1, 1)
    starting = np.arange(len(word)) - first[owner] < runs[owner]
    shingle, owner = _labelled_shingles(owner, first, word, length)[starting], owner[starting]
    starts = np.concatenate([[0], np.cumsum(runs)[:-1]])
    buckets = np.empty((len(count), TABLES), np.uint64)
    for table, order in enumerate(_ORDERS):
        hashes = shingle * order
        one = _where_least(hashes, owner, starts)
        hashes[one] = _LAST
        other = _where_least(hashes, owner, starts)
        early, late = shingle[np.minimum(one, other)], shingle[np.maximum(one, other)]
        buckets[:, table] = mix(mix(early + np.uint64(table)) + late + np.uint64(length))
    return buckets


def sketch_texts(texts: pa.Array) -> pa.Array:
    """Word count, a digest of the word sequence, the buckets (none without words) and word counts of each text."""
    found, word = hashed_words(texts)
    count = np.diff(found.first)
    owner = np.repeat(np.arange(len(count)), count)
    place = (np.arange(len(word)) - found.first[owner]).astype(np.uint64)
    digest = np.zeros((len(count), 2), np.uint64)
    filled = np.flatnonzero(count)
    buckets = [np.zeros(0, np.uint64)] * len(count)
    slots = np.zeros((len(count), SLOTS), np.uint8)
    if len(filled):
        for k, salt in enumerate((np.uint64(1), np.uint64(1 << 40))):
            digest[filled, k] = np.add.reduceat(mix(word ^ mix(place + salt)), found.first[filled])
        counted = np.bincount(owner * SLOTS + (word % np.uint64(SLOTS)).astype(np.int64), minlength=len(count) * SLOTS)
        slots = np.minimum(counted, 255).astype(np.uint8).reshape(-1, SLOTS)
        for text, row in zip(filled, _ordered_minima(word, count[filled], SHINGLE)):
            buckets[text] = row
        short = np.flatnonzero((count > 0) & (count <= SHORT))
        if len(short):
            rows = _ordered_minima(word[np.isin(owner, short)], count[short], 2)
            for text, row in zip(short, rows):
                buckets[text] = np.concatenate([buckets[text], row])
    ends = np.cumsum([0, *map(len, buckets)])
    return pa.StructArray.from_arrays([
        pa.array(count, pa.int32()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1) * 2, pa.int32()),
                                 pa.array(digest.ravel().view(np.int64))),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                 pa.array(np.concatenate([np.zeros(0, np.uint64), *buckets]).view(np.int64))),
        pa.array([row.tobytes() for row in slots], pa.binary()),
    ], ["n_words", "digest", "buckets", "slots"])


def _sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = [sketch_texts(chunk) for chunk in chunks(batch)]
        yield pa.concat_arrays(parts) if parts else sketch_texts(batch)


def _sequence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text's words as four bytes each."""
    for batch in batches:
        rows = []
        for chunk in chunks(batch):
            found, word = hashed_words(chunk)
            word = word.astype(np.uint32)
            rows += [word[i:j].tobytes() for i, j in zip(found.first, found.first[1:])]
        yield pa.array(rows, pa.binary())


def _most_edits(longest):
    return np.floor((1 - SIMILARITY) * longest + 1e-9)


def _may_match(slots_a: np.ndarray, slots_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the word counts of each pair of texts, of ``n_a`` and ``n_b`` words, allow the edit similarity."""
    longest = np.maximum(n_a, n_b)
    # What full slots don't count is the rest of a text's words.
    above = np.minimum(n_a - slots_a.sum(axis=1, dtype=np.int64), n_b - slots_b.sum(axis=1, dtype=np.int64))
    return np.minimum(slots_a, slots_b).sum(axis=1, dtype=np.int64) + above >= longest - _most_edits(longest)


def _slots(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SLOTS)


def _fine_slots(column: pa.Array) -> np.ndarray:
    """Word counts of each word sequence in ``FINE_SLOTS`` slots."""
    slots = np.empty((len(column), FINE_SLOTS), np.uint8)
    for row, words in enumerate(column):
        word = (np.frombuffer(words.as_py(), np.uint32) % FINE_SLOTS).astype(np.int64)
        slots[row] = np.minimum(np.bincount(word, minlength=FINE_SLOTS), 255)
    return slots


def _countable(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right, *n_words in batches:
        yield pa.array(_may_match(_slots(left), _slots(right), *(n.to_numpy(zero_copy_only=False) for n in n_words)), pa.bool_())


def _alike(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether two word sequences have the edit similarity."""
    for left, right in batches:
        result = []
        for one, other in zip(left, right):
            a, b = (np.frombuffer(x.as_py(), np.uint32) for x in (one, other))
            longest = max(len(a), len(b))
            most = int(_most_edits(longest))
            shared = np.minimum(*(np.bincount(x & 4095, minlength=4096) for x in (a, b))).sum()
            result.append(bool(shared >= longest - most) and edits_within(a.tolist(), b.tolist(), most) is not None)
        yield pa.array(result, pa.bool_())


def _comparable(a: pa.StructArray, b: pa.StructArray, slots_a: np.ndarray, slots_b: np.ndarray) -> np.ndarray:
    """For each text of ``a`` and of ``b`` whether they are in different groups and their word counts allow a link."""
    (n_a, group_a), (n_b, group_b) = (
        [x.field(name).to_numpy(zero_copy_only=False) for name in ("n_words", "component")] for x in (a, b))
    (reached_a, above_a), (reached_b, above_b) = _levels(slots_a, n_a), _levels(slots_b, n_b)
    # The dot product counts common words, each slot's up to the highest level.
    common = reached_a @ reached_b.T + np.minimum(above_a[:, None], above_b)
    longest = np.maximum(n_a[:, None], n_b)
    needed = longest - _most_edits(longest)
    return (common >= needed) & (np.minimum(n_a[:, None], n_b) >= needed) & (group_a[:, None] != group_b)


def _levels(slots: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column for each slot and level that its count reaches, and how many words lie above all levels."""
    reached = [slots >= level for level in range(1, LEVELS + 1)]
    return np.concatenate(reached, axis=1).astype(np.float32), n_words - np.minimum(slots, LEVELS).sum(axis=1, dtype=np.int64)


def _partnered(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The texts of two blocks that may match one of the other block, from another group."""
    for left, right in batches:
        rows = []
        for one, other in zip(left, right):
            a, b = one.values, other.values
            match = _comparable(a, b, _slots(a.field("slots")), _slots(b.field("slots")))
            rows.append(a.field("member").filter(pa.array(match.any(axis=1))).to_pylist()
                        + b.field("member").filter(pa.array(match.any(axis=0))).to_pylist())
        yield pa.array(rows, pa.list_(pa.int64()))


def _across(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Links between two blocks of texts, as many as it takes to join the groups that belong together.

    Texts that have a leader in common among their ``earlier`` ones, if given, are compared there.
    """
    for left, right in batches:
        rows = []
        for one, other in zip(left, right):
            a, b = one.values, other.values
            words_a, words_b = ([np.frombuffer(w.as_py(), np.uint32).tolist() for w in x.field("words")] for x in (a, b))
            (id_a, group_a), (id_b, group_b) = ([x.field(name).to_pylist() for name in ("member", "component")] for x in (a, b))
            earlier_a, earlier_b = ([set(seen) for seen in x.field("earlier").to_pylist()]
                                    if x.type.get_field_index("earlier") >= 0 else [set()] * len(x) for x in (a, b))
            match = _comparable(a, b, _fine_slots(a.field("words")), _fine_slots(b.field("words")))
            joined: dict[int, int] = {}

            def root(group: int) -> int:
                while group in joined:
                    group = joined[group]
                return group

            found, tried = [], set()
            for i, j in zip(*(x.tolist() for x in np.nonzero(match))):
                pair = min(id_a[i], id_b[j]), max(id_a[i], id_b[j])
                low, high = sorted((root(group_a[i]), root(group_b[j])))
                if low == high or pair in tried or not earlier_a[i].isdisjoint(earlier_b[j]):
                    continue
                tried.add(pair)
                if edits_within(words_a[i], words_b[j], int(_most_edits(max(len(words_a[i]), len(words_b[j]))))) is not None:
                    joined[high] = low
                    found.append({"a": pair[0], "b": pair[1]})
            rows.append(found)
        yield pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, to be sent to every task if there are at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _shared(classes: DataFrame) -> DataFrame:
    """A row for each member of a bucket that has several, with the bucket's ``size`` and its leader."""
    # There are far more postings than anything else here, so they are dealt once for both the size and the leader.
    bucket = Window.partitionBy("bucket")
    mine = F.struct(F.xxhash64("member").alias("draw"), "member", "n_words")
    return (classes.select("member", "n_words", F.explode("buckets").alias("bucket"))
            .select("member", "n_words", F.count("*").over(bucket).alias("size"), F.min(mine).over(bucket).alias("leader"))
            .where("size > 1")
            .select("member", "n_words", "size", F.col("leader.member").alias("leader"), F.col("leader.n_words").alias("leader_words")))


def _sequences(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """The word sequences of ``docs``, which has their keys as ``doc``."""
    return (texts.join(docs.transform(checkpointed).transform(_sent_if_few), "doc")
            .select("doc", F.arrow_udf(_sequence, "binary").asNondeterministic()("text").alias("words")).dropDuplicates(["doc"]))


def _led_pairs(postings: DataFrame, slots: DataFrame) -> DataFrame:
    """Pairs of a bucket's member and leader that may match; ``first`` are those to compare at once.

    These are all from buckets of two, and one for each member of larger buckets.  In a large group
    of copies, they leave few others between different groups.
    """
    longest, shortest = F.greatest("n_words", "leader_words"), F.least("n_words", "leader_words")
    pairs = (postings.where("member <> leader").where(shortest >= longest * SIMILARITY - 1e-9)
             .select(F.col("member").alias("a"), F.col("leader").alias("b"), F.col("n_words").alias("n_a"), F.col("leader_words").alias("n_b"), "size")
             .groupBy("a", "b", "n_a", "n_b").agg(F.min("size").alias("size")))
    first = F.min(F.xxhash64("b")).over(Window.partitionBy("a"))
    return (pairs.join(slots.toDF("a", "slots_a"), "a").join(slots.toDF("b", "slots_b"), "b")
            .where(F.arrow_udf(_countable, "boolean")("slots_a", "slots_b", "n_a", "n_b"))
            .select("a", "b", ((F.col("size") == 2) | (F.xxhash64("b") == first)).alias("first")))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs that are not in one group of ``roots`` yet."""
    return (pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
            .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))


def _blocks(placed: DataFrame, columns: list[str], block: int) -> DataFrame:
    """Pairs of blocks ``a`` and ``b`` that bring together all texts of a leader which are in different groups.

    Texts of the leader's largest group need no comparison with each other, so they are in ``b`` only.
    """
    sizes = placed.groupBy("leader", "component").agg(F.sum(F.ceil(F.col("n_words") / BLOCK_WORDS)).alias("n"))
    mixed = (sizes.groupBy("leader").agg(F.sum("n").alias("size"), F.max(F.struct("n", "component")).alias("most"))
             .where("size > most.n")
             .select("leader", F.ceil((F.col("size") - F.col("most.n")) / block).alias("n_a"), F.ceil(F.col("size") / block).alias("n_b"),
                     F.col("most.component").alias("main")))
    met = placed.join(mixed, "leader").withColumn("text", F.struct(*columns))
    # Each text goes straight to all pairs of blocks that it is part of.
    sides = [met.where(where).select("leader", F.expr(f"pmod(xxhash64(member), n_{own})").alias(f"block_{own}"),
                                     F.explode(F.expr(f"sequence(0L, n_{other} - 1)")).alias(f"block_{other}"),
                                     F.lit(own).alias("side"), "text")
             for own, other, where in (("a", "b", "component <> main"), ("b", "a", "true"))]
    pair = ["leader", "block_a", "block_b"]
    return (sides[0].unionByName(sides[1]).repartition(4 * placed.sparkSession.sparkContext.defaultParallelism, *pair)
            .groupBy(*pair).agg(*(F.collect_list(F.when(F.col("side") == side, F.col("text"))).alias(side) for side in "ab")))


def _links_left(postings: DataFrame, slots: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts that share a bucket and are not in one group of ``roots`` yet.

    Buckets of one common passage mostly have the same few leaders, so texts are compared once for
    each leader that they share, not for each bucket.  Counts of words first leave those that may
    match any other.  Only their words are sent, and aligned where they meet, so that no list of
    pairs is ever written.
    """
    placed = (postings.where("size > 2").select("leader", "member", "n_words").distinct()
              .join(roots.withColumnRenamed("node", "member"), "member", "left")
              .withColumn("component", F.coalesce("component", "member")).transform(checkpointed))
    partnered = F.arrow_udf(_partnered, "array<bigint>").asNondeterministic()
    met = (_blocks(placed.join(slots, "member"), ["member", "n_words", "component", "slots"], BLOCK)
           .select("leader", F.explode(partnered("a", "b")).alias("member")).distinct()
           .join(placed, ["leader", "member"]).transform(checkpointed))
    leaders = met.groupBy("member").agg(F.collect_set("leader").alias("leaders"))
    words = _sequences(texts, met.select(F.col("member").alias("doc")).distinct()).withColumnRenamed("doc", "member")
    members = (met.join(leaders, "member").join(words, "member")
               .withColumn("earlier", F.expr("filter(leaders, x -> x < leader)")).drop("leaders").transform(checkpointed))
    across = F.arrow_udf(_across, "array<struct<a: bigint, b: bigint>>").asNondeterministic()
    return (_blocks(members, ["member", "n_words", "component", "words", "earlier"], min(BLOCK, ALIGNED_BLOCK))
            .select(F.inline(across("a", "b"))).distinct().transform(checkpointed))


def _linked(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The components that verified links between classes form."""
    postings = classes.transform(_shared).transform(checkpointed)
    slots = classes.select("member", "slots")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.transform(checkpointed)
        words = _sequences(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
        # Many pairs have the same leader as ``b``, so they are dealt by ``a`` when they are aligned.
        return (pairs.join(words.toDF("b", "words_b"), "b").join(words.toDF("a", "words_a"), "a")
                .where(F.arrow_udf(_alike, "boolean")("words_a", "words_b")).select("a", "b").transform(checkpointed))

    led = _led_pairs(postings, slots).transform(checkpointed)
    links = verified(led.where("first").select("a", "b"))
    roots = components(links).transform(checkpointed)
    more = verified(_apart(led.where("not first"), roots))
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links).transform(checkpointed)
    more = _links_left(postings, slots, roots, texts)
    return roots if more.isEmpty() else components(links.union(more))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, class_id)``: each document's group, named by its smallest key.

    Documents with the same words are one group from the start and are compared once.  A text
    without words (null, empty, only punctuation) is in a group of its own.  Rows that share a
    key share a group; rows with a null key are left out.  Keys are integers.
    """
    limit_batches(docs.sparkSession)
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    sketches = (texts.withColumn("sketch", F.arrow_udf(_sketch, _SKETCH).asNondeterministic()("text"))
                .select("doc", "sketch.*").transform(checkpointed))
    worded = sketches.where("n_words > 0")
    same = ["digest", "n_words"]
    named = worded.groupBy(*same).agg(F.min("doc").alias("member")).transform(checkpointed)
    classes = (worded.join(named.withColumnRenamed("member", "doc").transform(_sent_if_few), ["doc", *same], "left_semi")
               .withColumnRenamed("doc", "member"))
    roots = _linked(classes, texts).withColumnRenamed("node", "member")
    named = named.join(roots, "member", "left").withColumn("member", F.coalesce("component", "member"))
    group = (worded.join(named.select(*same, "member"), same)
             .select("doc", "member").union(sketches.where("n_words = 0").select("doc", "doc")))
    return group.groupBy(F.col("doc").alias(key)).agg(F.min("member").alias("class_id"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names its group, with their columns as they were.

    Rows with a null id are kept.
    """
    dropped = copy_groups(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its group of near-duplicates, and whether it is the one to keep."""
    groups = copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("keep", F.col("doc_id") == F.col("class_id"))
