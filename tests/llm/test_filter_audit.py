"""The audit of filters against one that runs every order. All texts are made up for the test."""

from itertools import permutations

from sanitas.llm.filter_audit import audit_filters, judge_texts, lattice_edges

LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, LONG, "a"),
    (2, LONG, "a"),
    (2, LONG, "b"),
    (3, "short", None),
    (4, "SHORT AND LOUD $", ""),
    (5, " ".join(["same"] * 60), "a"),
    (6, None, "a"),
    (7, "", "b"),
    (8, LONG.upper(), "b"),
    (None, LONG, "b"),
    (9, f"{LONG} {LONG} | Ä", "b"),
]
FAILS = ["", "E", "E", "A", "ACD", "B", "A", "AE", "C", "", "BD"]


def test_texts_are_judged_and_orders_add_up(spark):
    documents = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, None, 0), (4, 0, 1), (5, 1, None), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    judged = judge_texts(documents, labels)
    marked = {1: (1, 0), 2: (1, 1), 4: (0, 1), 5: (1, 0)}
    expected = sorted((r[2] or "", f, *marked.get(r[0], (0, 0))) for r, f in zip(ROWS, FAILS, strict=True))
    assert sorted((r.part, "".join(f for f in "ABCDE" if r[f]), int(r.good), int(r.toxic)) for r in judged.collect()) == expected

    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(judged).collect()}
    steps, total = {}, {}
    for part in {"a", "b", ""}:
        for order in permutations("ABCDE"):
            left, gone = [r for r in expected if r[0] == part], []
            unique = lambda f, rows=tuple(left): sum(r[1] == f for r in rows)
            for k, f in enumerate(order):
                hit, redundant = [r for r in left if f in r[1]], sum(f in r[1] for r in gone)
                left, gone = [r for r in left if f not in r[1]], gone + hit
                steps[part, "".join(order), k + 1] = (len(left), len(hit), redundant, unique(f), sum(r[2] for r in hit), sum(r[3] for r in hit))
                total[part, f] = total.get((part, f), 0) + len(hit)
    assert got == {(p, o, k): (*v, total[p, o[k - 1]]) for (p, o, k), v in steps.items()}
    assert audit_filters(judged.limit(0)).count() == 0


def test_every_edge_counts_the_orders_that_take_it():
    taken = [(sum(1 << f for f in order[:k]), order[k]) for order in permutations(range(4)) for k in range(4)]
    assert {(s, f): w for s, f, w in lattice_edges(4)} == {edge: taken.count(edge) for edge in taken}
