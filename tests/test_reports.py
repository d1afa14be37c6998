"""Reports and quality checks on a few made-up rows whose answers are worked out by hand."""

from datetime import datetime

import pytest

from sanitas.operators import allocation, quality
from sanitas.operators.entities import EntityLoad, type_states
from sanitas.plans import reports

#: Kilometres in a tenth of a degree of longitude on the equator.
TENTH = 11.119493


@pytest.fixture(scope="module")
def t(spark):
    """The stored tables: three hospitals, three doctors, five patients."""
    make = spark.createDataFrame
    return {
        "estados": make([(35, "SP", "São Paulo"), (33, "RJ", "Rio de Janeiro")], "codigo_uf int, uf string, nome string"),
        "municipios": make(
            [(1, "Centro", 35, 0.0, 0.0), (2, "Vila", 35, 0.0, 0.1), (3, "Longe", 33, 5.0, 5.0), (4, "Sem ponto", 33, None, None)],
            "codigo_ibge long, nome string, codigo_uf int, latitude double, longitude double",
        ),
        "cid10": make([("J45", "Asma"), ("A00", "Cólera")], "codigo string, descricao string"),
        "hospitais": make(
            [("h1", "Geral", 1, ["Clínica Geral", "Pneumologia"], 2, 0.0, 0.0), ("h2", "Anexo", 2, [" pneumologia "], 0, 0.0, 0.1), ("h3", "Novo", 3, [], None, 5.0, 5.0)],
            "codigo string, nome string, municipio_id long, especialidades array<string>, leitos_totais int, latitude double, longitude double",
        ),
        "medicos": make([("d1", "Ana", "Pneumologia", 1), ("d2", "Bia", " ", 2), ("d3", "Caio", "Cardiologia", 4)], "codigo string, nome_completo string, especialidade string, municipio_id long"),
        "pacientes": make(
            [
                ("p1", "1", "Eva", "F", 1, True, "J45", "h1"),
                ("p2", "2", "Davi", "M", 1, False, "J45", "h1"),
                ("p3", "3", "Clara", None, 2, True, "A00", "h1"),
                ("p4", "4", "Bruno", "M", 3, False, "J45", "h3"),
                ("p5", "5", "Alice", "F", None, None, None, None),
            ],
            "codigo string, cpf string, nome_completo string, genero string, cod_municipio long, convenio boolean, cid_10 string, hospital_alocado_id string",
        ),
        "medico_hospital_associacao": make([("d1", "h1"), ("d1", "h2"), ("d3", "h1")], "medico_id string, hospital_id string"),
    }


def rows(df):
    return [tuple(round(v, 3) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_counts_of_patients(t):
    p = t["pacientes"]
    assert rows(reports.kpi_counts(p, t["medicos"], t["hospitais"])) == [(5, 3, 3)]
    assert set(rows(reports.patients_by_gender(p))) == {("Masculino", 2), ("Feminino", 2), ("Não especificado", 1)}
    assert set(rows(reports.patients_by_insurance(p))) == {(True, 2), (False, 2), (None, 1)}
    assert rows(reports.insured_share(p)) == [(0.4,)]
    assert rows(reports.insured_share(p.limit(0))) == [(None,)]
    assert set(rows(reports.insurance_by_municipality(p))) == {(1, 2, 1, 0.5), (2, 1, 1, 1.0), (3, 1, 0, 0.0), (None, 1, 0, 0.0)}


def test_occupancy_per_hospital_and_state(t):
    occupancy = reports.hospital_occupancy(t["hospitais"], t["pacientes"])
    assert {(r[0], *r[4:]) for r in rows(occupancy)} == {("h1", 2, 3, 1.5), ("h2", 0, 0, 0.0), ("h3", 0, 1, 0.0)}
    assert set(rows(reports.occupancy_by_state(occupancy, t["hospitais"], t["municipios"], t["estados"]))) == {(35, "São Paulo", 2, 2, 3, 1.5), (33, "Rio de Janeiro", 1, 0, 1, 0.0)}


def test_doctors_and_their_hospitals(t):
    links = t["medico_hospital_associacao"]
    assert set(rows(reports.doctor_workload_histogram(links))) == {("1 Hospital", 1), ("2 Hospitais", 1)}
    staff = reports.staff_per_hospital(t["hospitais"], links, t["medicos"], t["pacientes"])
    assert sorted(rows(staff)) == [("h1", "Geral", 2, ["Cardiologia", "Pneumologia"], 3, 1.5), ("h2", "Anexo", 1, ["Pneumologia"], 0, 0.0), ("h3", "Novo", 0, [], 1, None)]
    listing = reports.report_doctor_allocations(links, t["medicos"], t["hospitais"], t["municipios"])
    assert [(r.medico, r.municipio_medico, r.hospital, r.municipio_hospital) for r in listing.collect()] == [
        ("Ana", "Centro", "Anexo", "Vila"), ("Ana", "Centro", "Geral", "Centro"), ("Caio", "Sem ponto", "Geral", "Centro"),
    ]


def test_who_can_take_part_in_placement(t):
    doctors = allocation.eligible_doctors(t["medicos"], t["municipios"])
    assert [r.codigo for r in doctors.collect()] == ["d1"]
    assert {r.codigo for r in allocation.eligible_hospitals(t["hospitais"], t["municipios"]).collect()} == {"h1", "h2"}
    assert {r.codigo for r in allocation.hospitals_with_specialty(t["hospitais"], "PNEUMOLOGIA").collect()} == {"h1", "h2"}
    assert {r.codigo for r in allocation.hospitals_with_specialty(t["hospitais"], "clinica geral").collect()} == {"h1"}
    assert rows(allocation.doctor_allocation_stats(t["medico_hospital_associacao"].where("medico_id = 'd1'"), doctors)) == [(1, 1, 0, 2, 2)]


def test_locations(t):
    places = reports.hospital_locations(t["hospitais"])
    assert {r.codigo for r in places.collect()} == {"h1", "h2", "h3"}
    assert rows(reports.hospital_centroid(places)) == [(1.667, 1.7)]


def test_diagnoses(t):
    p, places = t["pacientes"], t["municipios"]
    assert rows(reports.top_diagnoses(p, t["cid10"])) == [("J45 - Asma", 3), ("A00 - Cólera", 1)]
    assert set(rows(reports.diagnoses_by_state(p, places))) == {(35, "Pneumologia", 2, 1), (35, "Infectologia", 1, 1), (33, "Pneumologia", 1, 0), (None, "Clínica Geral", 1, 0)}
    assert set(rows(reports.approx_top_diagnoses_by_state(p, places))) == {(35, "J45", 2.0), (35, "A00", 1.0), (33, "J45", 1.0)}
    assert set(rows(reports.approx_top_diagnoses_by_state(p, places, share=0.5))) == {(35, "J45", 2.0), (33, "J45", 1.0)}


def test_distance_to_care(t):
    p, h, m = t["pacientes"], t["hospitais"], t["municipios"]
    assert set(rows(reports.distance_to_care_by_state(p, h, m))) == {(35, 3, round(TENTH / 3, 3), round(TENTH, 3), 1), (33, 1, 0.0, 0.0, 0)}
    assert set(rows(reports.approx_distance_quantiles_by_state(p, h, m))) == {(35, 3, 0.0, round(TENTH, 3)), (33, 1, 0.0, 0.0)}
    gap = {r[:2]: r[2:] for r in rows(reports.specialty_gap_by_municipality(p, h, m))}
    assert gap[1, "Pneumologia"] == (2, 0.0, 2) and gap[2, "Infectologia"] == (1, None, 0)
    assert gap[3, "Pneumologia"][0] == 1 and gap[3, "Pneumologia"][1] > 700 and gap[3, "Pneumologia"][2] == 0


def test_listings_and_search(t):
    assert [r.codigo for r in reports.list_entities(t["hospitais"], "hospitais").collect()] == ["h2", "h1", "h3"]
    assert [r.paciente for r in reports.report_patient_allocations(t["pacientes"], t["hospitais"], t["municipios"]).collect()] == ["Bruno", "Clara", "Davi", "Eva"]
    found = {term: {r.codigo for r in reports.search_entities(t["medicos"], "medicos", term).collect()} for term in ("AN", "card", "c_i", "\\", "")}
    assert found == {"AN": {"d1"}, "card": {"d3"}, "c_i": {"d3"}, "\\": set(), "": {"d1", "d2", "d3"}}


def test_orphan_references(spark, t):
    assert quality.foreign_key_orphans(t).collect() == []
    broken = t | {"cid10": t["cid10"].where("codigo = 'A00'"), "hospitais": t["hospitais"].where("codigo <> 'h1'")}
    assert set(rows(quality.foreign_key_orphans(broken))) == {
        ("pacientes.cid_10", "J45", 3), ("pacientes.hospital_alocado_id", "h1", 3), ("medico_hospital_associacao.hospital_id", "h1", 2),
    }


def test_row_rules_keys_and_rejects(spark):
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)
    raw = [
        ("35", "SP", "São Paulo", "a.csv", 1, early), ("35", "SPX", "São Paulo", "a.csv", 2, early), ("x", "AA", "?", "a.csv", 3, early),
        ("35", "SP", "S. Paulo", "b.csv", 1, late), ("33", "RJ", "Rio", "b.csv", 2, late), ("33", "RJ", "Rio", "b.csv", 2, late),
    ]
    load = EntityLoad("estados", type_states(spark.createDataFrame(raw, "codigo_uf string, uf string, nome string, arquivo string, linha long, recebido_em timestamp")), ["codigo_uf"])
    assert set(rows(load.stored)) == {(35, "SP", "S. Paulo"), (33, "RJ", "Rio")}
    assert rows(quality.row_constraint_violations([load])) == [("estados", "a.csv", 2, ["uf:length"])]
    assert set(rows(quality.duplicate_keys([load]))) == {("estados", "codigo_uf", "35", 2, "b.csv", 1), ("estados", "codigo_uf", "33", 2, "b.csv", 2)}
    assert set(rows(load.rejected)) == {("estados", "a.csv", 1, "repetida", 1), ("estados", "a.csv", 2, "regra", 1), ("estados", "a.csv", 3, "chave_invalida", 1), ("estados", "b.csv", 2, "repetida", 1)}
    assert set(rows(load.quarantine_counts())) == {("estados", "repetida", 2), ("estados", "regra", 1), ("estados", "chave_invalida", 1)}


def test_shares_of_placed_patients(t):
    scored = allocation.allocate_patients_scored(t["pacientes"], t["hospitais"], t["municipios"])
    # p1, p2 at home with their specialty; p3 without it in the next town's h2 or h1; p4 at home without it; p5 nowhere.
    assert rows(allocation.patient_allocation_stats(scored)) == [(5, 4, 0.8, 2, 0.5, 4, 1.0)]
    assert rows(allocation.patient_allocation_stats(scored.limit(0))) == [(0, 0, None, 0, None, 0, None)]
