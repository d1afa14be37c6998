"""Outbreak detection and hospital siting, checked against plain loops over made-up rows."""

import math
import random
from datetime import date, datetime, timedelta

from sanitas.operators.sites import plan_sites
from sanitas.operators.surveillance import detect_outbreaks, diagnosis_cases


def message(control, sent, place="3550308", code="A09.1", field=11):
    """A made-up admission message."""
    pid = ["PID"] + [""] * 12
    pid[field] = f"Street^{place}"
    return f"MSH|^~\\&|a|b|c|d|{sent}||ADT^A01|{control}|P\nEVN|A01\n{'|'.join(pid)}\nDG1|1||{code}"


def test_cases_are_counted_once_per_control_id(spark):
    monday = date(2025, 3, 3)
    files = [
        ("b.hl7", message("1", "20250309235959", code=" i10 "), datetime(2025, 3, 10)),
        ("a.hl7", message("1", "20250310000000"), datetime(2025, 3, 11)),
        ("c.hl7", "\n".join([message("2", "20250303000000", field=12), message("3", "bad"), message("4", "20250303000000", place="12"), message("5", "20250303000000", code=" ")]), datetime(2025, 3, 10)),
        ("d.hl7", message("", "20250303000000") + "\n" + message("", "20250303000000"), datetime(2025, 3, 10)),
    ]
    got = sorted(tuple(r) for r in diagnosis_cases(spark.createDataFrame(files, "arquivo string, conteudo string, recebido_em timestamp")).collect())
    assert got == [(monday, 35, "A09")] * 3 + [(monday, 35, "I10")]


def test_outbreaks_equal_a_plain_loop(spark):
    rnd = random.Random(2)
    weeks = [date(2025, 1, 6) + timedelta(days=7 * i) for i in range(24)]
    counts = {(w, uf, c): n for w in weeks for uf in (11, 35) for c in ("A09", "J11") if (n := rnd.choice([0, 0, 1, 2, 2, 9]))}
    counts |= {(w, 50, "B01"): 4 for w in weeks}
    rows = [k for k, n in counts.items() for _ in range(n)]
    got = {tuple(r)[:3]: (r.casos, r.media, r.limite) for r in detect_outbreaks(spark.createDataFrame(rows, "semana date, codigo_uf int, categoria string")).collect()}
    wanted = {}
    for (w, uf, c), n in counts.items():
        before = [counts.get((w - timedelta(days=7 * i), uf, c), 0) for i in range(1, 9)]
        mean = sum(before) / 8
        limit = mean + 2 * math.sqrt(sum((x - mean) ** 2 for x in before) / 8)
        if w >= min(weeks) + timedelta(days=56) and n >= 3 and n > limit + 1e-6:
            wanted[w, uf, c] = (n, mean, limit)
    assert got.keys() == wanted.keys() and wanted
    assert all(math.isclose(a, b) for k in got for a, b in zip(got[k], wanted[k]))
    assert detect_outbreaks(spark.createDataFrame([], "semana date, codigo_uf int, categoria string")).count() == 0


def test_sites_reach_most_people_first(spark):
    # Places 0.3 degrees apart on the equator: each reaches one neighbour on either side.
    places = [(i, f"m{i}", 0.0, 0.3 * i) for i in range(1, 8)] + [(9, "m9", None, None)]
    municipios = spark.createDataFrame(places, "codigo_ibge long, nome string, latitude double, longitude double")
    lacking = spark.createDataFrame([(1, 5), (2, 1), (2, 1), (3, 5), (5, 2), (6, 4), (9, 99), (None, 7)], "cod_municipio long, pacientes long")
    got = sorted(tuple(r) for r in plan_sites(lacking, municipios).collect())
    assert [(r[0], r[1], r[5], r[6]) for r in got] == [(1, 2, 12, 6), (2, 5, 6, 0)]
    assert got[0][2:5] == ("m2", 0.0, 0.6)
    assert [r.ordem for r in plan_sites(lacking, municipios, n=1).collect()] == [1]
    assert plan_sites(lacking.limit(0), municipios).count() == 0
