"""Operators on pages, messages and vectors. All contents are made up for the tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sanitas.llm.page_text import extract_page_text, match_trees, tree_of
from sanitas.llm.quotations import rebuild_conversations
from sanitas.llm.vector_links import _compare, _tasks, link_similar_vectors


def page(title, *paragraphs, banner="Read our weekly letter"):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return f'<html><head><title>x</title><script>var a="<p>";</script></head><body><nav><a href="/">Home {title}</a></nav><div class="cookie-notice">We &amp; cookies {title}</div><article><h1>{title}</h1><div>{banner}</div>{body}<div class="comments"><p>First! {title}</div></article><footer>{title}</footer>'


def test_wrapper_keeps_what_varies_inside_the_article(spark):
    rows = [(i, f"http://a.example/{i}", page(f"T{i}", f"One &lt;{i}&gt;\n two", f"<b>Three {i}<br>four"), "x") for i in range(4)]
    rows += [(8, "http://b.example/1", page("Only", "alone"), "x"), (9, None, None, "x"), (10, "http://a.example/z", "", "x"), (11, "http://c.example", "plain text", "x")]
    got = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert [got[i] for i in range(4)] == [f"T{i}\n\nOne <{i}> two\n\nThree {i} four" for i in range(4)]
    assert got[8] == "Only\n\nRead our weekly letter\n\nalone" and got[9] == got[10] == "" and got[11] == "plain text"


def test_simple_tree_matching_skips_inserted_nodes():
    tree = lambda labels: tree_of("r", [(label, [], slot) for slot, label in enumerate(labels)])
    assert match_trees(tree("xyz"), tree("xnz")) == (3, [(0, 0), (2, 2)])
    assert match_trees(tree("aybxa"), tree("bxya")) == (4, [(2, 0), (3, 1), (4, 3)])


def texts_of(spark, pages):
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_headings_and_articles_with_odd_names_stay(spark):
    headed = [f"<ul><li>Home</ul><article><h1>Notes</h1><p>Body {i}</article>" for i in range(5)]
    assert texts_of(spark, headed) == [f"Notes\n\nBody {i}" for i in range(5)]
    named = [f'<div>Start {i}</div><div class="social-history"><p>The mill town and its people, part {i}.<p>More of it.</div>' for i in range(5)]
    assert all(t.endswith(f"part {i}.\n\nMore of it.") for i, t in enumerate(texts_of(spark, named)))
    commented = [f'<div>Short {i}</div><div class="comments"><p>{"A long reply. " * 20}{i}</div>' for i in range(5)]
    assert texts_of(spark, commented) == [f"Short {i}" for i in range(5)]


def test_alignment_alone_finds_the_article(spark):
    extra = ["", "<ul><li>Sale</ul>"]
    pages = [f"<div><a>Home</a> <a>News</a></div>{extra[i % 2]}<section><b>Title {i}</b><div>Text {i}</div></section><div>All rights reserved</div>" for i in range(8)]
    assert texts_of(spark, pages) == [f"Title {i}\n\nText {i}" for i in range(8)]


def test_deep_and_long_pages_are_read(spark):
    deep = "<div>" * 5000 + "<p>deep</p>"
    long = "".join(f"<section><h2>Part {i}</h2><p>Text {i}</section>" for i in range(2000))
    assert texts_of(spark, [deep, long, long + "<p>end"]) == ["deep", *["\n\n".join(f"Part {i}\n\nText {i}" for i in range(2000)) + end for end in ("", "\n\nend")]]


def test_conversations_follow_their_quotations(spark):
    rows = [
        (1, "Where is the key?"),
        (2, "> Where is the  key?\n\nUnder the mat."),
        (3, "Ann wrote:\n> > Where is the key?\n> Under the mat.\nThanks!"),
        (4, "> never sent\nHello"),
        (5, None),
        (6, "> Thanks!\nWelcome"),
        (None, "lost"),
    ]
    got = {r.message_id: (r.conversation, r.parent, r.reply_depth, r.text) for r in rebuild_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, None, 0, "Where is the key?"), 2: (1, 1, 1, "Under the mat."), 3: (1, 2, 2, "Thanks!"), 4: (4, None, 0, "Hello"), 5: (5, None, 0, ""), 6: (1, 3, 3, "Welcome")}


def test_vector_links_equal_brute_force(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rnd.normal(size=16) * (0.1 if i % 3 else 0.6)).tolist()) for i in range(400)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (402, None), (403, []), (404, [0.0] * 16), (405, [float("nan")] * 16), (406, [1.0, None]), (407, [1.0, 0.0]), (408, [2.0, 0.1])]
    got = {r.vec_id: r for r in link_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), pivots=8).collect()}
    unit = np.array([r[1] for r in rows[:402]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(402)
    for _ in range(30):
        label = np.where(near, label[None, :], 999).min(axis=1)
    assert [got[i].n_links for i in range(402)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component for i in range(402)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(402, 407)) and got[408].component == 407 and len(got) == 409


def test_vectors_of_one_cell_are_sent_to_few_tasks(spark):
    vectors = spark.range(20_000).select("id", F.lit(1).cast("long").alias("copies"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("vector"))
    assert _tasks(vectors.withColumn("cells", F.array(F.lit(0)))).count() == 20_000


def test_a_task_of_several_tiles_finds_every_link():
    rnd = np.random.default_rng(2)
    vectors = rnd.normal(size=(1500, 8))[rnd.integers(0, 1500, 5000)] + rnd.normal(size=(5000, 8)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    copies = rnd.integers(1, 4, 5000)
    for left in (np.full(5000, True), np.arange(5000) % 5 > 0):
        right = left if left.all() else ~left
        task = pd.DataFrame({"id": np.arange(5000) + 7, "copies": copies, "vector": list(vectors), "is_left": left, "is_right": right})
        found = _compare(0.9)(task)
        met = near & (left[:, None] & right[None, :] | right[:, None] & left[None, :])
        label = np.arange(5000)
        while not np.array_equal(label, lower := np.minimum(label, np.where(met, label[None, :], 5000).min(axis=1))):
            label = lower
        some = np.flatnonzero(met.any(axis=1))
        assert found["id"].tolist() == (some + 7).tolist() and found["links"].tolist() == (met @ copies)[some].tolist()
        assert found["first"].tolist() == (label[some] + 7).tolist()
