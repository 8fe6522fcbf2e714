"""Operators on documents against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import textwrap

import pyarrow as pa
import pytest

from tallyframe.llm import contamination, licenses, near_copies, shards
from tallyframe.llm.alignment import edits_within
from tallyframe.llm.components import components

DOCS = "doc_id long, text string, label string, matches string"


def _prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_banded_edit_distance_equals_the_full_one():
    draw = random.Random(5)
    for _ in range(3000):
        a = [draw.randrange(4) for _ in range(draw.randrange(12))]
        b = [x for x in a if draw.random() < 0.8] + [draw.randrange(4) for _ in range(draw.randrange(3))]
        most, real = draw.randrange(10), _edits(a, b)
        assert edits_within(a, b, most) == (real if real <= most else None)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 400)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {400: 400, 500: 400}
    assert got == want


def test_near_copies_are_grouped_and_others_left_alone(spark):
    base, other = _prose(1, 300), _prose(2, 300)
    near = base[:]
    near[40] = near[200] = "changed"
    texts = [" ".join(base), " ".join(near), " ".join(base).upper() + "!", " ".join(other), "", None, "one two",
             "one two", " ".join(base[:150] + other[:150])]
    got = {r.doc_id: r.class_id for r in near_copies.copy_groups(_docs(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    kept = near_copies.without_copies(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "label", "matches"]
    assert {r.doc_id for r in kept.collect()} == {0, 3, 4, 5, 6, 8}


@pytest.mark.parametrize("changed", [0.05, 0.1, 0.15, 0.19])
def test_near_copies_are_found_down_to_the_similarity(spark, changed):
    draw, texts = random.Random(8), []
    for i in range(100):
        base = _prose(1000 + i, draw.choice([10, 30, 100, 300]))
        near = base[:]
        for at in draw.sample(range(len(base)), int(changed * len(base))):
            near[at] = f"new{at}"
        texts += [" ".join(base), " ".join(near)]
    got = {r.doc_id: r.class_id for r in near_copies.copy_groups(_docs(spark, texts)).collect()}
    assert sum(got[i + 1] == i for i in range(0, 200, 2)) >= 98
    assert all(got[i] == i for i in range(0, 200, 2))


def test_copies_among_many_texts_with_a_common_passage(spark):
    passage, texts = _prose(50, 60), []
    for i in range(60):
        # Two families that share the passage only, and texts with nothing else in common.
        own = _prose(51 + i % 2, 40) if i < 40 else _prose(100 + i, 40)
        own[i % 40] = f"own{i}"
        texts.append(" ".join(passage + own))
    got = {r.doc_id: r.class_id for r in near_copies.copy_groups(_docs(spark, texts)).collect()}
    assert got == {i: i % 2 if i < 40 else i for i in range(60)}


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 16)
    draw, texts = random.Random(21), []
    passage = _prose(70, 30)
    for family in range(12):
        base = passage + _prose(300 + family, 50)
        for _ in range(6):
            near = [word if draw.random() > 0.04 else "other" for word in base]
            texts.append(near if draw.random() < 0.8 else near[40:] + near[:40])
    root = list(range(len(texts)))
    for j, b in enumerate(texts):
        for i, a in enumerate(texts[:j]):
            if _edits(a, b) <= 0.2 * max(len(a), len(b)):
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    got = {r.doc_id: r.class_id for r in near_copies.copy_groups(_docs(spark, map(" ".join, texts))).collect()}
    assert got == dict(enumerate(root)) and 12 < len(set(root)) < 40


def test_a_word_repeated_often_does_not_make_texts_alike():
    texts = ["again " * 300 + f"{other} " * 200 for other in ("one", "two")]
    texts.append(texts[0] + "again " * 20)
    found = near_copies.sketch_texts(pa.array(texts))
    slots, n = near_copies._slots(found.field("slots")), found.field("n_words").to_numpy()
    assert near_copies._may_match(slots[[0, 0]], slots[[1, 2]], n[[0, 0]], n[[1, 2]]).tolist() == [False, True]


def test_long_texts_with_a_common_passage_are_told_apart_by_their_words():
    draw = random.Random(1)
    passage = [f"p{i}" for i in range(400)]
    texts = [" ".join(passage + [f"w{draw.randrange(10 ** 6)}" for _ in range(400)]) for _ in range(6)]
    texts = pa.array([*texts, texts[0] + " more"])
    n_words, _, _, slots = near_copies.sketch_texts(texts).flatten()
    counts, n = near_copies._slots(slots), n_words.to_numpy()
    assert near_copies._may_match(counts[:5], counts[1:6], n[:5], n[1:6]).all()
    each = pa.array(range(7))
    rows = pa.StructArray.from_arrays([each, n_words, each, slots, next(near_copies._sequence(iter([texts])))],
                                      ["member", "n_words", "component", "slots", "words"])
    block = pa.ListArray.from_arrays(pa.array([0, 7], pa.int32()), rows)
    pairs = next(near_copies._across(iter([(block, block)])))[0].as_py()
    assert {(x["a"], x["b"]) for x in pairs} == {(0, 6)}


def test_a_large_group_of_near_copies_gives_no_more_links_than_texts():
    base = _prose(5, 200)
    texts = pa.array([" ".join([*base[:i], "own", *base[i + 1:]]) for i in range(60)])
    each = pa.array(range(60))
    n_words, _, _, slots = near_copies.sketch_texts(texts).flatten()
    rows = pa.StructArray.from_arrays([each, n_words, each, slots, next(near_copies._sequence(iter([texts])))],
                                      ["member", "n_words", "component", "slots", "words"])
    block = pa.ListArray.from_arrays(pa.array([0, 60], pa.int32()), rows)
    links = next(near_copies._across(iter([(block, block)])))[0].as_py()
    assert len(links) == 59 and {x[end] for x in links for end in "ab"} == set(range(60))
    assert next(near_copies._partnered(iter([(block, block)])))[0].as_py() == [*range(60)] * 2


def test_postings_are_dealt_once(spark):
    classes = spark.createDataFrame([(1, 5, [7, 8]), (2, 6, [8, 9]), (3, 7, [8, 9])], "member long, n_words int, buckets array<long>")
    shared = near_copies._shared(classes)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(bucket") == 1
    got = shared.collect()
    assert sorted((r.member, r.size) for r in got) == [(1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
    assert all(len({(r.leader, r.leader_words) for r in got if r["size"] == size}) == 1 for size in (2, 3))


def test_no_documents(spark):
    assert near_copies.copy_groups(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("block_words", [10, 500_000])
def test_benchmark_passages_equal_brute_force(spark, block_words, monkeypatch):
    monkeypatch.setattr(contamination.item_blocks, "__defaults__", (block_words,))
    item, short = _prose(3, 25), ["only", "three", "words"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Only three, words"), (3, None), (None, "x"), (4, "")],
                                  "item_id long, text string")
    rest = _prose(4, 40)
    texts = [" ".join(rest), " ".join(rest[:7] + item[5:17] + rest[7:]), " ".join(item[:9]), " ".join(rest + short),
             None, " ".join(item + item).upper()]
    found = _docs(spark, texts).select("doc_id", contamination.matches(items, contamination.F.col("text")).alias("matches"))
    got = {r.doc_id: [tuple(m) for m in r.matches] for r in found.collect()}
    assert got[0] == got[2] == got[4] == []
    assert got[1] == [(1, 5, 7, 12)]
    assert got[3] == [(2, 0, 40, 3)]
    assert got[5] == [(1, 0, 0, 25), (1, 0, 25, 25)]
    assert {r.doc_id for r in contamination.without_contaminated(_docs(spark, texts), items).collect()} == {0, 2, 4}


def test_suffix_array_is_sorted():
    word = contamination.np.array([random.Random(6).randrange(3) for _ in range(300)], contamination.np.uint64)
    order = contamination.suffix_array(word, 512)
    suffixes = [tuple(word[i:]) for i in order]
    assert suffixes == sorted(suffixes)


def test_licences(spark):
    texts = ["Released under the MIT License.", "x\nLicensed under CC BY-NC 4.0.\ny", None, "all rights\nreserved",
             "The rights are reserved, all of them", "mit licensed"]
    docs = _docs(spark, texts)
    found = licenses.notice_matches(docs).collect()
    got = {(r.doc_id, r.label) for r in found if r.line is not None}
    want = {(i, n.label) for i, text in enumerate(texts) for line in (text or "").split("\n") for n in licenses.NOTICES
            for found in [set(re.findall("[a-z0-9]+", line.lower()))]
            if len(found & set(n.text.split())) >= 0.8 * len(set(n.text.split()))
            and found >= set(n.named.split()) and not found & set(n.unless.split())}
    assert got == want and (1, "cc-by-nc") in got
    assert {(r.doc_id, r.label) for r in found} == want | {(3, "all-rights-reserved")}
    places = {r.doc_id: [tuple(p) for p in r.places] for r in docs.select(
        "doc_id", licenses.phrase_places(licenses.F.col("text"), licenses.PHRASES).alias("places")).collect() if r.places}
    assert places == {0: [("mit", 3)], 1: [("cc-by", 3)]}


@pytest.mark.parametrize("before", [0, 20, 45, 200])
def test_wrapped_licence_notices(spark, before):
    texts = [" ".join(_prose(9, before)) + "\n" + "\n".join(textwrap.wrap(n.text, min(40, 2 * len(n.text) // 3))) + "\n"
             + " ".join(_prose(10, before)) for n in licenses.NOTICES]
    got = {(r.doc_id, r.label) for r in licenses.notice_matches(_docs(spark, texts)).where("containment = 1").collect()}
    assert got == {(i, n.label) for i, n in enumerate(licenses.NOTICES)}


def test_a_licence_is_told_by_its_name(spark):
    texts = {"Released under the Apache License.": set(),
             "Released under the GNU General Public License": set(),
             "Licensed under the Mozilla Public License, Version 2.0": {"mpl"},
             "Licensed under CC BY 4.0": set(),
             "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"cc-by"},
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"cc-by-nc"},
             "This work is licensed under a Creative Commons\nAttribution-Non-Commercial 4.0 International License.": {"cc-by-nc"},
             "Licensed under CC\nBY-NC 4.0": {"cc-by-nc"}}
    found = licenses.notice_matches(_docs(spark, list(texts))).collect()
    assert [{r.label for r in found if r.doc_id == i} for i in range(len(texts))] == list(texts.values())


def test_growing_the_tree_moves_rows_only_to_the_new_shard(spark):
    tree = shards.even_tree(24)
    rows = shards.place_documents(_docs(spark, ["é"] * 3000 + [None]), tree, shards.with_shard(tree)).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 200
    for shard in range(24):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places))) and 80 < len(places) < 175
    assert {r["size"] for r in rows} == {8, 10}


def test_a_changed_weight_moves_rows_only_into_or_out_of_its_subtree(spark):
    tree = shards.even_tree(8, racks=2, regions=2)
    heavier = {**tree, "region1": {**tree["region1"], "rack0": {4: 3.0, 5: 1.0}}}
    ids = spark.range(4000).select(shards.shard_of(shards.F.col("id"), tree).alias("a"),
                                   shards.shard_of(shards.F.col("id"), heavier).alias("b")).where("a <> b").collect()
    assert ids and all(r.b in (4, 5, 6, 7) for r in ids)
