"""Spelling variants against a comparison of all pairs. All words are made up for the test."""

import random
from collections import Counter

import sanitas.llm.spelling as spelling
from sanitas.llm.spelling import count_words, group_variants


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words):
    out = {}
    for w, n in words.items():
        around = [x for x in words if near(w, x)]
        best = min(around, key=lambda x: (-words[x], x), default=None)
        form = best if best and words[best] >= 2 * n else None
        out[w] = (form, n, len(around), words[form] if form else None)

    def root(w):
        return root(out[w][0]) if out[w][0] else w

    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


def variants(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(frame).collect()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)  # cells of several blocks
    rnd = random.Random(1)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(5, 7))): 3 * 2 ** rnd.randint(0, 9) for _ in range(900)}
    words |= {"a" * n: n for n in (3000, 3001, 3002)}
    assert variants(spark.createDataFrame(list(words.items()), "word string, n long")) == expected(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Haven haven, HAVEN! havén Éclair-éclair 3house4", None, "", "havén\nhavén tiny " + "x " * 9_000 + "house houses_house", "haven"]
    counted = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n long"), min_count=1)
    assert {r.word: r.n for r in counted.collect()} == Counter({"haven": 4, "havén": 3, "Éclair": 1, "éclair": 1, "house": 3, "houses": 1})
    assert variants(counted.where("n >= 3")) == {"haven": (None, "haven", 4, 1, None), "havén": (None, "havén", 3, 1, None), "house": (None, "house", 3, 0, None)}
    assert variants(counted.limit(0)) == {}
