"""Text models, encodings, archives, pages and vectors; all inputs are made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import archives, ordinal, subwords, vector_copies
from tallyframe.llm.main_text import main_text
from tallyframe.session import fresh_dir


def test_four_ordered_grades_on_held_out_texts(spark):
    draw = random.Random(1)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1600):
        grade = i % 4
        text = draw.choices(plain, k=40) + draw.choices(["bad", "awful", "vile", "nasty"], k=3 * grade)
        draw.shuffle(text)
        rows.append((i, " ".join(text), grade))
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = ordinal.fit_labelled(table.where("doc_id < 1200"), table, "grade")
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) >= 0).all()
    held = table.where("doc_id >= 1200").select("grade", ordinal.grading(model, table["text"]).alias("g")).collect()
    means = [np.mean([r.g.expected for r in held if r.grade == g]) for g in range(4)]
    assert means[0] < 0.3 < 0.6 < means[1] and means == sorted(means)
    assert all(list(r.g.tails) == sorted(r.g.tails, reverse=True) for r in held)


def test_no_labels_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert ordinal.fit_labelled(docs, none, "grade") is None
    assert docs.select(ordinal.grading(None, docs["text"]).alias("g")).where("g.expected is null").count() == 3
    some = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "doc_id long, grade int")
    model = ordinal.fit_labelled(docs, some, "grade")
    assert docs.select(ordinal.grading(model, docs["text"]).alias("g")).where("g.expected is null").count() == 0


@pytest.fixture(scope="module")
def pieces():
    return subwords.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE))


def test_segmentations_are_distinct_and_decode(pieces):
    texts = ["the idiot.", None, "", "a", "日本 x\n\n yé▁ 😀  z ", " ", "word " * 500]
    found = subwords.segment(pa.array(texts), pa.array(range(len(texts))), pieces, 4).to_pylist()
    assert found[1] == found[2] == []
    for text, samples in zip(texts, found):
        ids = [tuple(s["pieces"]) for s in samples]
        assert len(set(ids)) == len(ids)
        decoded = subwords.join_pieces(pa.array(ids, pa.list_(pa.int32())), pieces).to_pylist()
        assert decoded == [text] * len(ids)
    alone = subwords.segment(pa.array(texts[4:5]), pa.array([4]), pieces, 4).to_pylist()
    assert alone == found[4:5]


def test_the_lattice_has_every_piece_of_the_vocabulary_and_looks_few_up(pieces, monkeypatch):
    text = " unquestionably naïve übermäßig the 北京 xq".encode()
    data = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(data == 32)[1:], len(data))
    left = ends[np.searchsorted(ends, np.arange(len(data)), "right")] - np.arange(len(data))
    looked_up, hasher = [], subwords.SpanHasher

    class Counted(hasher):
        def __call__(self, start, end):
            looked_up.append(len(start))
            return super().__call__(start, end)

    monkeypatch.setattr(subwords, "SpanHasher", Counted)
    lattice = subwords.build_lattice(data, left, pieces)
    ids = set(pieces.ids.tolist())
    known = {pieces.pool[i:j].tobytes(): n for n, (i, j) in enumerate(zip(pieces.first, pieces.first[1:])) if n in ids}
    want = {(i, known[text[i:j]]) for i in range(len(text)) for j in range(i + 1, i + left[i] + 1) if text[i:j] in known}
    start = np.repeat(np.arange(len(data)), np.diff(lattice.first))
    assert want == {x for x in zip(start.tolist(), lattice.piece.tolist()) if x[1] in ids}
    assert sum(looked_up) < 0.8 * sum(np.sum(left >= size) for size in pieces.lengths)


def test_all_segmentations_of_a_document_are_decoded_by_one_worker(spark):
    docs = spark.createDataFrame([(i, f"the idiot no. {i}") for i in range(250)] + [(250, None), (251, "")], "doc_id long, text string")
    encoded = subwords.encode_documents(docs)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    rows = encoded.collect()
    assert len(rows) == 252 and all(r.restored for r in rows)
    assert all(len(r.segmentations) == (2 if r.doc_id < 250 else 0) for r in rows)


def test_a_segmentation_of_another_text_is_not_restored(pieces):
    texts = pa.array(["the idiot.", "the idiom.", None, ""])
    found = subwords.segment(texts, pa.array(range(4)), pieces, 2)
    assert subwords.restored(found, texts, pieces, 2).to_pylist() == [True] * 4
    assert subwords.restored(found, pa.array(["the idiot.", "the idiot.", None, ""]), pieces, 2).to_pylist() == [True, False, True, True]


def test_draws_follow_the_probabilities_without_replacement(pieces):
    n = 20_000
    found = subwords.segment(pa.array(["thes"] * n), pa.array(range(n)), pieces, 2).to_pylist()
    first = collections.Counter(tuple(s[0]["pieces"]) for s in found)
    both = collections.Counter(tuple(tuple(x["pieces"]) for x in s) for s in found)
    (a, p), (b, q) = [(k, v / n) for k, v in first.most_common(2)]
    assert abs(both[a, b] / n - p * q / (1 - p)) < 0.02 and not any(x == y for x, y in both)


def test_archives_round_trip_and_are_deterministic(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    seen = []
    for _ in range(2):
        folder = fresh_dir(spark, "archives-test")
        manifest = archives.write_archives(pages, folder)
        got = {r.page_id: r for r in archives.read_archives(manifest, folder).collect()}
        seen.append([open(f"{folder}/{r.name}".removeprefix("file:"), "rb").read() for r in manifest.orderBy("name").collect()])
    assert seen[0] == seen[1]
    assert {k: (r.payload_bytes, r.record_type, r.refers_to) for k, r in got.items()} == {
        1: (1800, "revisit", 2), 2: (1800, "response", None), 3: (5, "response", None), 4: (5, "response", None),
        5: (0, "response", None), 6: (3000, "response", None)}
    assert got[5].payload_digest == "da39a3ee5e6b4b0d3255bfef95601890afd80709"


def test_archives_end_at_a_compressed_size_and_are_read_by_several_tasks(spark):
    draw = random.Random(4)
    rows = [(i, "u", "".join(draw.choices("abcdefgh <>", k=4000))) for i in range(60)]
    folder = fresh_dir(spark, "archives-test")
    manifest = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, 20_000)
    files = manifest.orderBy("name").collect()
    assert len(files) > 3 and all(20_000 <= f.n_bytes < 25_000 for f in files[:-1])
    read = archives.read_archives(manifest, folder)
    assert read.select(archives.F.spark_partition_id()).distinct().count() > 3
    assert sorted(r.page_id for r in read.collect()) == list(range(60))


def test_only_the_article_is_extracted():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <div id="cookie-notice">We use cookies. Accept, please.</div><div class="sidebar"><p>Popular: a, b.</p></div>
      <main><h1>Title</h1><p>It is long, really: words &amp; more.<p>Second <b>bo</b>ld  one, fine.</p>
      <form>Send us, now</form><div class="comments"><p>Great post, I liked it, really.</p></div></main>
      <footer>c, 2026.</footer></body></html>"""
    assert main_text(page) == "Title It is long, really: words & more. Second bold one, fine."
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("just text") == "just text"


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("inner", ["<div><p>{0}</p><p>{0}</p></div>", "<ul><li>{0}</li><li>{0}</li></ul>",
                                   "<blockquote><p>{0}</p></blockquote>"])
def test_title_and_lead_beside_a_long_part_are_kept(wrapper, inner):
    long = "A long sentence, with commas, goes on; and on. " * 20
    page = (f"<body><div><ul><li>Home</li><li>About</li></ul></div><{wrapper}><h1>Title</h1><p>Lead</p>"
            f"{inner.format(long)}<p>End</p></{wrapper}></body>")
    text = main_text(page)
    assert text.startswith("Title Lead A long") and text.endswith("on. End")


@pytest.mark.parametrize("name", ["content has-sidebar", "page no-sidebar", "with-comments"])
def test_a_wrapper_that_mentions_a_layout_part_is_kept(name):
    page = (f'<body><div class="{name}"><h1>Title</h1><p>A long sentence, with commas, goes on.</p><p>More, here.</p>'
            '<div class="sidebar"><p>Popular: a, b.</p></div></div></body>')
    assert main_text(page) == "Title A long sentence, with commas, goes on. More, here."


@pytest.mark.parametrize("icon", ['<svg class="i"/>', '<svg><g><path d="M0 0"/></g><title>Icon</title></svg>',
                                  "<svg><foreignObject><div>Icon</div></foreignObject></svg>"])
def test_drawings_are_left_out_and_formulas_kept(icon):
    page = (f"<body><article><h1>Title{icon}</h1><p>A long sen{icon}tence, with commas, goes on.</p>"
            "<p>So <math><mi>x</mi><mo>=</mo><mspace/><mn>1</mn></math>, as said.</p></article></body>")
    assert main_text(page) == "Title A long sentence, with commas, goes on. So x=1, as said."


def test_a_drawing_left_open_ends_at_the_next_block():
    assert main_text("<body><h1>Title<svg><g></h1><p>A sentence, with a comma.</p></body>") == "Title A sentence, with a comma."


def test_vector_groups_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    some = np.concatenate([base, base[:20] + draw.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 5, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(some)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = {r.vec_id: r for r in vector_copies.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = some / np.linalg.norm(some, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(some))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[60 + i].component_id == got[i].component_id == i for i in range(20))
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902))


def test_every_member_of_a_dense_group_is_found():
    draw = np.random.default_rng(8)
    middle = np.eye(64)[0]
    around = draw.normal(size=(1500, 64)) * draw.uniform(0.005, 0.02, (1500, 1)) + middle
    some = np.concatenate([around, draw.normal(size=(300, 64))])
    some /= np.linalg.norm(some, axis=1, keepdims=True)
    known = vector_copies.search(some, vector_copies.prune(some), some, np.full(len(some), -1), 24)
    real = some @ some.T >= 0.95
    assert (known[:1500] >= 0.95).sum() == real[:1500].sum()
