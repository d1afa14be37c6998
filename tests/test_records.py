import random
from datetime import datetime

from sanitas.operators import records
from sanitas.operators.components import bipartite_components, connected_components
from sanitas.operators.records import patient_history, possible_duplicates
from sanitas.session import saved


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(f"r{i:03d}", f"k{rnd.randrange(40)}") for i in range(120)]
    # A long chain, so several rounds are needed.
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(30)] + [(f"c{i:03d}", f"chain{i + 1}") for i in range(30)]
    df = spark.createDataFrame(edges, "registro string, chave string")
    got = {r.registro: r.component for r in bipartite_components(df, "registro", "chave").collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for rec, key in edges:
        a, b = find(rec), find("key:" + key)
        if a != b:
            parent[a] = b
    groups = {}
    for rec, _ in edges:
        groups.setdefault(find(rec), set()).add(rec)
    for members in groups.values():
        assert {got[m] for m in members} == {min(members)}


def test_a_chain_of_a_thousand_records_is_one_person(spark):
    edges = [(f"r{i:04d}", f"k{i + d}") for i in range(1000) for d in (0, 1)]
    got = bipartite_components(spark.createDataFrame(edges, "registro string, chave string"), "registro", "chave")
    assert {(r.component) for r in got.collect()} == {"r0000"}
    assert got.count() == 1000


def test_components_ignore_nulls_self_links_and_repeats(spark):
    rows = [(1, 2), (2, 1), (2, 3), (5, 5), (None, 7), (9, 8), (9, 8)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b")
    assert sorted(map(tuple, got.collect())) == [(2, 1), (3, 1), (9, 8)]
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def _within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_possible_duplicates_equal_a_plain_comparison_of_all_names(spark):
    rnd = random.Random(3)
    stems = ["ana lima", "jo paz", "a", "ab", "bia"]
    rows = []
    for i in range(150):
        name = list(rnd.choice(stems))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(name) + 1)
            name[at : at + rnd.randrange(2)] = rnd.choice(["", "x", "a"])
        rows.append((f"p{i:03d}", rnd.choice([1, 2, None]), "".join(name)))
    rows += [("q1", 3, "  JOÃO   Sá "), ("q2", 3, "joao sa"), ("q3", 3, "joao sā"), ("q4", 3, None), ("q5", 3, " "), ("q6", 3, "")]
    got = [tuple(r) for r in possible_duplicates(spark.createDataFrame(rows, "codigo string, cod_municipio long, nome_completo string")).collect()]
    plain = [(c, m, " ".join((n or "").lower().translate(str.maketrans("ãáà", "aaa")).split())) for c, m, n in rows]
    wanted = {(a[0], b[0], a[1], int(a[2] != b[2])) for a in plain for b in plain if a[0] < b[0] and a[1] == b[1] and a[1] and a[2] and b[2] and _within_one_edit(a[2], b[2])}
    assert len(got) == len(set(got)) and set(got) == wanted and ("q1", "q2", 3, 0) in wanted


def test_possible_duplicates_write_no_row_for_each_character(spark, monkeypatch):
    written = []
    monkeypatch.setattr(records, "saved", lambda df: written.append(df.count()) or saved(df))
    rows = [(f"p{i:02d}", 1, f"nome muito comprido {i:02d}") for i in range(50)]
    found = possible_duplicates(spark.createDataFrame(rows, "codigo string, cod_municipio long, nome_completo string")).count()
    # Two numbers from 00 to 49 share their tens or their ones.
    assert found == 5 * 45 + 10 * 10
    assert written and max(written) <= 2 * found


def test_records_are_linked_through_numbers(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(records, "bipartite_components", lambda edges, record, key: seen.append(dict(edges.dtypes)[record]) or bipartite_components(edges, record, key))
    ids = [f"{n:032x}" for n in range(4)]
    raw = spark.createDataFrame([("b", 1, ids[0], "1" * 11), ("b", 1, ids[0], "1" * 11), ("a", 2, ids[1], "1" * 11), ("a", 3, ids[3], None)], "arquivo string, linha long, codigo string, cpf string")
    fhir = spark.createDataFrame([("c", 1, ids[1], "2" * 11)], raw.schema)
    hl7 = spark.createDataFrame([("d", 1, ids[2], None)], "arquivo string, mensagem int, codigo string, cpf string")
    got = sorted(map(tuple, records.link_patient_records(raw, fhir, hl7).collect()))
    assert got == [("fhir|c|1", "fhir|c|1", 3), ("hl7|d|1", "hl7|d|1", 1), ("raw|a|2", "fhir|c|1", 3), ("raw|a|3", "raw|a|3", 1), ("raw|b|1", "fhir|c|1", 3)]
    assert seen == ["bigint"]


def test_history_has_a_version_for_each_change(spark):
    day = lambda d: datetime(2025, 3, d)
    one, two = "0" * 31 + "1", "0" * 31 + "2"
    rows = [
        (one, "35.0", "Sim", " a01 ", "f1", 1, day(1)),
        (one, "35.0", "Sim", " a01 ", "f1", 1, day(1)),
        (one, "35", "SIM", "A01", "f2", 1, day(2)),
        (one, "36", "SIM", "A01", "f3", 1, day(3)),
        (one, "35", "SIM", "A01", "f3", 2, day(3)),
        (one, "x", "SIM", " ", "f4", 1, day(4)),
        (one, None, "sim", None, "f5", 1, day(5)),
        (one, "35", "SIM", "A01", "f6", 1, day(6)),
        (two, None, None, None, "f1", 2, day(1)),
    ]
    raw = spark.createDataFrame(rows, "codigo string, cod_municipio string, convenio string, cid_10 string, arquivo string, linha long, recebido_em timestamp")
    got = sorted(tuple(r)[1:] for r in patient_history(raw).collect() if r.codigo.endswith("1"))
    assert got == [(1, 35, True, "A01", day(1), day(4)), (2, None, True, None, day(4), day(6)), (3, 35, True, "A01", day(6), None)]
    assert [tuple(r)[1:] for r in patient_history(raw).collect() if r.codigo.endswith("2")] == [(1, None, False, None, day(1), None)]
