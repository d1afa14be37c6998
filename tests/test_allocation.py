"""Placement policies against plain loops over small made-up tables."""

import math
import random

import pytest

from sanitas.functions.icd import classify
from sanitas.operators import allocation

SPECIALTIES = ["Clínica Geral", "Pneumologia", " pneumologia ", "Cardiologia", "Oncologia", "Pediatria"]
CODES = ["J45", "I10", "C50.1", "A00", None, ""]


def km(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def fold(text, accents=str.maketrans("ãáàâéêíîóôõúûç", "aaaaeeiiooouuc")):
    return text.lower().strip().translate(accents)


class World:
    """Municipalities in a strip about 200 km long, two of them without a point."""

    def __init__(self, spark, seed):
        rnd = random.Random(seed)
        self.points = {m: (rnd.uniform(-1, 1), rnd.uniform(0, 0.4)) for m in range(1, 13)} | {13: None, 14: None}
        self.hospitals = {
            f"h{i:02}": (rnd.randint(1, 12), rnd.sample(SPECIALTIES, rnd.randint(0, 3)), rnd.choice([None, 0, 1, 2, 5])) for i in range(20)
        }
        self.doctors = {f"d{i:02}": (rnd.randint(1, 14), rnd.choice([*SPECIALTIES, "", None])) for i in range(60)}
        self.patients = {f"p{i:03}": (rnd.choice([*range(1, 15), 1, 1, 1, None]), rnd.choice(CODES)) for i in range(150)}
        self.municipios = spark.createDataFrame([(m, *(p or (None, None))) for m, p in self.points.items()], "codigo_ibge long, latitude double, longitude double")
        self.hospitais = spark.createDataFrame(
            [(h, m, s, b, *self.points[m]) for h, (m, s, b) in self.hospitals.items()],
            "codigo string, municipio_id long, especialidades array<string>, leitos_totais int, latitude double, longitude double",
        )
        self.medicos = spark.createDataFrame([(d, s, m) for d, (m, s) in self.doctors.items()], "codigo string, especialidade string, municipio_id long")
        self.pacientes = spark.createDataFrame([(p, p, m, c) for p, (m, c) in self.patients.items()], "codigo string, nome_completo string, cod_municipio long, cid_10 string")
        codes = spark.createDataFrame([(c,) for c in CODES if c], "c string")
        self.scored = {r[0]: fold(r[1]) for r in codes.select("c", classify("c", "scored")).collect()}
        self.pipeline = {r[0]: fold(r[1]) for r in codes.select("c", classify("c", "pipeline")).collect()}

    def ranked(self, patient, hospitals=None):
        """(priority, -score, hospital) within 50 km, best first."""
        m, code = self.patients[patient]
        if not code or not self.points.get(m):
            return []
        found = []
        for h in hospitals or self.hospitals:
            hm, listed, _ = self.hospitals[h]
            far = km(self.points[m], self.points[hm])
            if far <= 50:
                has = self.scored[code] in map(fold, listed)
                found.append((1 if has else 2, -((1000 if has else 500) - far + (100 if hm == m else 0)), h))
        return sorted(found)


@pytest.fixture(scope="module", params=[1, 2])
def world(spark, request):
    return World(spark, request.param)


def test_nearest_hospital_that_treats_the_diagnosis(world):
    got = {r.codigo: r.hospital_alocado_id for r in allocation.allocate_patients_nearest(world.pacientes, world.hospitais, world.municipios).collect()}
    assert len(got) == len(world.patients)
    pool = [h for h, (_, s, _) in world.hospitals.items() if "clinica geral" in map(fold, s)] or list(world.hospitals)
    for p, (m, code) in world.patients.items():
        if code == "":  # stored patients have a catalog code or null
            continue
        able = [h for h, (_, s, _) in world.hospitals.items() if code and world.pipeline[code] in map(fold, s)]
        point = world.points.get(m)
        if point:
            want = min(able or world.hospitals, key=lambda h: (round(km(point, world.points[world.hospitals[h][0]]), 6), h))
            assert got[p] == want
        elif able:
            assert got[p] == min(able)
        else:
            assert got[p] in pool


def test_doctors_are_linked_by_tier(world):
    links = {}
    for r in allocation.allocate_doctors_tiered(world.medicos, world.hospitais, world.municipios).collect():
        links.setdefault(r.medico_id, set()).add(r.hospital_id)
    loader = str.maketrans("ãíó", "aio")
    for d, (m, specialty) in world.doctors.items():
        found = []
        if specialty and world.points[m]:
            for h, (hm, listed, _) in world.hospitals.items():
                far = km(world.points[m], world.points[hm])
                if listed and far <= 30:
                    has = fold(specialty, loader) in [fold(s, loader) for s in listed]
                    found.append(((1 if has else 2) + (0 if hm == m else 2), round(far, 6), h))
        assert links.get(d, set()) == {h for _, _, h in sorted(found)[:3]}


def test_scored_shortlists_and_placements(world):
    got = {}
    for r in allocation.rank_hospitals_for_patients(world.pacientes, world.hospitais, world.municipios).collect():
        got.setdefault(r.patient_id, {})[r.rank] = (r.priority, -r.score, r.hospital_id)
    placed = {r.patient_id: r.allocated_hospital_id for r in allocation.allocate_patients_scored(world.pacientes, world.hospitais, world.municipios).collect()}
    assert set(placed) == set(world.patients)
    for p in world.patients:
        want = world.ranked(p)[:3]
        assert [h for _, _, h in want] == [got.get(p, {}).get(r + 1, (0, 0, None))[2] for r in range(len(want))]
        assert len(got.get(p, {})) == len(want)
        assert [s for _, s, _ in want] == pytest.approx([got[p][r + 1][1] for r in range(len(want))])
        assert placed[p] == (want[0][2] if want else None)


def test_beds_are_kept_to_and_none_stays_free_while_a_patient_waits(world):
    rows = allocation.allocate_patients_capacity(world.pacientes, world.hospitais, world.municipios).collect()
    assert sorted(r.patient_id for r in rows) == sorted(world.patients)
    free = {h: beds or 0 for h, (_, _, beds) in world.hospitals.items()}
    for r in rows:
        if r.hospital_id:
            free[r.hospital_id] -= 1
            assert r.hospital_id in [h for _, _, h in world.ranked(r.patient_id)]
    assert min(free.values()) >= 0
    still_free = [h for h, n in free.items() if n]
    for r in rows:
        if not r.hospital_id and still_free:
            assert not world.ranked(r.patient_id, still_free)
    assert any(r.hospital_id for r in rows) and any(r.hospital_id is None and world.ranked(r.patient_id) for r in rows)


def test_local_doctors_equal_a_plain_loop(spark):
    rnd = random.Random(6)
    person = lambda name, i: (f"{name}{i}", rnd.choice([35, None, 35, 35]), rnd.choice([1, 2]), rnd.choice(["Pediatria", "pediatria", "Geriatria", None]), -23 + rnd.uniform(0, 0.4), -46 + round(rnd.uniform(0, 0.4), 1))
    schema = "id string, estado int, municipio long, especialidade string, latitude double, longitude double"
    doctors, hospitals = [person("d", i) for i in range(80)], [person("h", i) for i in range(60)]
    got = {r.medico_id: r.hospitais for r in allocation.allocate_doctors_local(spark.createDataFrame(doctors, schema), spark.createDataFrame(hospitals, schema)).collect()}
    want = {}
    for d in doctors:
        close = sorted((round(far, 6), h[0], h[3]) for h in hospitals if h[1:3] == d[1:3] and d[1] and (far := km(d[4:], h[4:])) <= 30)
        same = [x[1] for x in close if d[3] and x[2] == d[3]]
        want[d[0]] = (same or [x[1] for x in close])[:3]
    assert got == want and len({len(x) for x in want.values()}) > 1
