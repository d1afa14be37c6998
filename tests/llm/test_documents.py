"""Operators on document texts. All texts, credentials and insults here are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sanitas.llm.decontamination import drop_contaminated, find_contained_items
from sanitas.llm.line_templates import drop_recurring_lines
from sanitas.llm.mixing import mix_to_targets
from sanitas.llm.passages import drop_repeated_passages, repeated_passages
from sanitas.llm.secret_scan import read_ledger, scan_versions
from sanitas.llm.simhash import fingerprint, keep_one_per_group, near_duplicates, tree_links
from sanitas.llm.toxicity import drop_toxic, score_toxicity

SCHEMA = "doc_id long, text string, lang string, _key string"
WORDS = [a + b + c for a in ("ba", "do", "ki", "lu", "me") for b in ("ran", "sto", "vil", "pes") for c in ("", "da", "ri", "mo", "ten")]


def prose(rnd, sentences, words=9):
    return " ".join(" ".join(rnd.choice(WORDS) for _ in range(words)).capitalize() + "." for _ in range(sentences))


def table(spark, texts, lang="en"):
    """Documents by id, with a column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, lang, "x") for i, t in enumerate(texts)], SCHEMA)


def test_recurring_templates_go_and_copies_stay(spark):
    rnd = random.Random(1)
    bodies = [[prose(rnd, 1), prose(rnd, 2)] for _ in range(20)]
    texts = ["\n".join([b[0], f"Page {i} of the printed report", b[1]]) for i, b in enumerate(bodies)]
    copied = "\n".join(prose(rnd, 1) for _ in range(4))
    rows = table(spark, [*texts, *[copied] * 30, None, "", "Page 7 of the printed report"])
    got = drop_recurring_lines(rows)
    assert got.columns == rows.columns
    text = {r.doc_id: r.text for r in got.collect()}
    assert [text[i] for i in range(20)] == ["\n".join(b) for b in bodies]
    assert all(text[i] == copied for i in range(20, 50))
    assert (text[50], text[51], text[52]) == (None, "", "")
    assert drop_recurring_lines(rows.limit(0)).count() == 0


def test_many_copies_do_not_hide_a_recurring_line(spark):
    rnd = random.Random(9)
    line = "Printed for the members of the society"
    texts = [f"{prose(rnd, 1)}\n{line}\n{prose(rnd, 2)}" for _ in range(15)]
    got = drop_recurring_lines(table(spark, [*texts, *[texts[0]] * 300])).collect()
    assert not any(line in r.text for r in got) and all(r.text.count("\n") == 1 for r in got)


def test_a_header_and_footer_on_every_document_go(spark):
    rnd = random.Random(10)
    header, footer = "The weekly letter of the society", "Printed by the society for its members"
    bodies = [prose(rnd, 6) for _ in range(30)]
    original = [prose(rnd, 1) for _ in range(12)]
    # Copies that each have a sentence of their own keep their lines.
    edited = ["\n".join([*original[:i], prose(rnd, 1), *original[i + 1 :]]) for i in range(12)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, [*(f"{header}\n{b}\n{footer}" for b in bodies), *edited])).collect()}
    assert [got[i] for i in range(42)] == [*bodies, *edited]


def test_a_position_that_varies_becomes_a_wildcard(spark):
    rnd = random.Random(2)
    texts = [f"{prose(rnd, 1)}\nPosted in the archive by {name} for all readers\n{prose(rnd, 1)}" for name in WORDS[:25]]
    got = [r.text for r in drop_recurring_lines(table(spark, texts)).collect()]
    assert not any("Posted" in t for t in got) and all(t.count("\n") == 1 for t in got)


def test_passages_leave_all_places_but_the_first(spark):
    rnd = random.Random(3)
    passage, own = prose(rnd, 7), [prose(rnd, 3) for _ in range(3)]
    texts = [f"{own[0]} {passage}", f"{own[1]} {passage} {own[2]}", "", None, passage.upper(), "Short one. " * 40]
    found = {r.doc_id: (r.start, r.end, r.kept_in) for r in repeated_passages(table(spark, texts)).collect()}
    assert found == {1: (len(own[1]) + 1, len(own[1]) + 1 + len(passage), [0]), 4: (0, len(passage), [0]), 5: (11, 439, [5])}
    cut = {r.doc_id: r for r in drop_repeated_passages(table(spark, texts)).collect()}
    assert cut[1].text == f"{own[1]}  {own[2]}" and cut[0].text == texts[0] and cut[3].text is None and cut[4].text == ""
    assert "".join(texts[1][s.start : s.end] for s in cut[1].kept_spans) == cut[1].text


def test_ledger_scans_no_blob_twice(spark, scratch):
    texts = ['é password = "hunter2222"', None, "AKIA" + "Q" * 16 + " " + "0af1" * 6, "token: abc", 'é password = "hunter2222"']
    ledger = f"{scratch}/ledger"
    for _ in range(2):
        got = {r.doc_id: [tuple(s) for s in r.spans] for r in scan_versions(table(spark, texts), ledger).collect()}
        assert got == {0: [(2, 24, "assign")], 1: [], 2: [(0, 20, "access"), (21, 45, "hex")], 3: [], 4: [(2, 24, "assign")]}
        rows = read_ledger(spark, ledger)
        assert rows.count() == 4 * 3 and rows.select("blob", "rule").distinct().count() == 4 * 3
    assert hashlib.sha256(b"").hexdigest() in {r.blob for r in rows.collect()}


def test_items_are_found_in_long_documents(spark):
    rnd = random.Random(4)
    items = [prose(rnd, n) for n in (2, 5, 9)]
    near = items[2].split()
    near[40] = "changed"
    texts = [f"{prose(rnd, 300)} {items[0].upper()} {prose(rnd, 300)}", " ".join(near), prose(rnd, 50), items[1][: len(items[1]) // 2], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    rows = table(spark, texts)
    assert {(r.doc_id, r.item_id) for r in find_contained_items(rows, benchmark).collect()} == {(0, 0), (1, 2)}
    assert {r.doc_id for r in drop_contaminated(rows, benchmark).collect()} == {2, 3, 4, 5}
    assert find_contained_items(rows, benchmark.limit(0)).count() == 0


def test_tree_search_equals_brute_force():
    import numpy as np

    rnd = np.random.default_rng(5)
    base = rnd.integers(0, 2**64, 300, np.uint64)
    points = np.concatenate([base, base ^ (np.uint64(1) << rnd.integers(0, 64, 300, np.uint64)) ^ np.uint64(6)])
    first = tree_links(points, 4)
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    label = np.arange(len(points))
    for _ in range(20):
        label = np.where(near, label[None, :], len(points)).min(axis=1)
    assert (first == label).all()


def test_near_duplicates_group_and_one_stays(spark):
    rnd = random.Random(6)
    long = prose(rnd, 300)
    texts = [long, prose(rnd, 20), f"{long} extra", long, None, "", " \n ", "two words"]
    got = {r.doc_id: r.component for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 4, 7: 7}
    assert {r.doc_id for r in keep_one_per_group(table(spark, texts)).collect()} == {0, 1, 4, 7}
    assert fingerprint("A b c d", 4) == fingerprint("a  b\tc\nd", 4) != fingerprint("á b c d", 4)


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(7)
    toxic = [i % 5 == 0 for i in range(600)]
    texts = [prose(rnd, 12) + (f" You {rnd.choice(['grobnik', 'sluzzard'])}{rnd.choice(['', 's', 'ish'])}." if t else "") for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    got = score_toxicity(table(spark, [*texts, None, ""]), labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.98 * len(held)


def test_documents_called_toxic_are_dropped(spark):
    # Equal texts of which two in five are labelled toxic all score about 0.4.
    rows = table(spark, ["You grobnik."] * 200)
    labels = spark.createDataFrame([(i, int(i % 5 < 2)) for i in range(200)], "doc_id long, toxic int")
    scored = score_toxicity(rows, labels).agg(F.min("score"), F.max("score"), F.min("predicted")).first()
    assert 0.3 < scored[0] <= scored[1] < 0.5 and scored[2] == 1
    assert drop_toxic(rows, labels, rows).count() == 0


def test_mixture_meets_the_targets(spark):
    rnd = random.Random(8)
    other = lambda t: t.replace("a", "ö").replace("i", "ü")
    a, b = table(spark, [prose(rnd, 20) for _ in range(90)]), table(spark, [other(prose(rnd, 20)) for _ in range(30)], "de").withColumn("doc_id", F.col("doc_id") + 100)
    docs = a.unionByName(b).unionByName(table(spark, [None, ""]).withColumn("doc_id", F.col("doc_id") + 900))
    got = mix_to_targets(docs, a.unionByName(b), {"en": 0.5, "de": 0.5}).collect()
    total = {x: sum(r.rate * r.tokens for r in got if r.lang == x) for x in ("en", "de")}
    assert len(got) == 122 and total["de"] == pytest.approx(total["en"], rel=0.02) and min(r.copies for r in got) >= 1
    with pytest.raises(ValueError):
        mix_to_targets(docs, a, {"en": 0.5, "fr": 0.5})
    for labelled in (a.limit(0), a.withColumn("lang", F.lit(None).cast("string"))):
        unmixed = mix_to_targets(docs, labelled, {"en": 1.0})
        assert unmixed.schema.simpleString() == mix_to_targets(docs, a, {"en": 1.0}).schema.simpleString()
        assert {(r.rate, r.copies) for r in unmixed.collect()} == {(1.0, 1)}


def test_a_notice_goes_from_documents_with_little_text_of_their_own(spark):
    rnd = random.Random(11)
    notice = "\n".join(prose(rnd, 1) for _ in range(5))
    bodies = [prose(rnd, 8) for _ in range(200)]
    original = [prose(rnd, 1) for _ in range(12)]
    edited = ["\n".join([*original[: i % 12], prose(rnd, 1), *original[i % 12 + 1 :]]) for i in range(60)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, [*(f"{b}\n{notice}" for b in bodies), *edited])).collect()}
    assert [got[i] for i in range(260)] == [*bodies, *edited]


def test_two_templates_that_open_alike_both_go(spark):
    rnd = random.Random(12)
    forms = ["Sent to the archive by {} for all readers", "Sent to the printer with {} in two colours"]
    texts = [f"{prose(rnd, 1)}\n{forms[i % 2].format(name)}\n{prose(rnd, 2)}" for i, name in enumerate(WORDS[:80])]
    got = [r.text for r in drop_recurring_lines(table(spark, texts)).collect()]
    assert not any("Sent to" in t for t in got) and all(t.count("\n") == 1 for t in got)


def test_a_passage_inside_longer_sentences_is_found(spark):
    rnd = random.Random(13)
    words = lambda n: " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))
    shared = words(80)
    first, second = f"{words(40)} {shared} {words(30)}.", f"{words(25)} {shared} {words(50)}."
    found = repeated_passages(table(spark, [first, second, words(200)])).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(1, [0])]
    start = second.index(shared)
    assert start <= found[0].start and found[0].end <= start + len(shared) + 1 and found[0].n_words >= 55
