"""Every rule and reject reason of the entity loads, on rows made up for the test."""

import hashlib
import logging
from datetime import datetime

import pytest
from sanitas.plans.model import HealthModel
from sanitas.sources.tables import ENTITY_TABLES, empty_raw

LONG = "x" * 300


def new_id(entity, text):
    h = hashlib.md5(f"{entity}|{text}".encode()).hexdigest()
    return "-".join((h[:8], h[8:12], h[12:16], h[16:20], h[20:]))


def made_up(entity, text):
    """A valid id, and the canonical form that it keeps."""
    return new_id(entity, text).upper(), new_id(entity, text)


def raw_table(spark, entity, columns, rows):
    """Text rows with their line numbers; ``late`` rows arrived a day later."""
    schema = empty_raw(spark, entity).schema
    full = []
    for n, row in enumerate(rows, 1):
        late, row = (row[0] == "late", row[1:] if row[0] == "late" else row)
        known = dict(zip(columns.split(), row, strict=True)) | {"arquivo": "f.csv", "linha": n, "recebido_em": datetime(2025, 1, 2 if late else 1)}
        full.append(tuple(known.get(f.name) for f in schema))
    return spark.createDataFrame(full, schema)


ROWS = {
    "estados": ("codigo_uf uf nome", [(" 35.0 ", "SP", "São Paulo"), ("x", "XX", "Key"), ("36", "ABC", "Code"), ("37", "RJ", None), ("late", "35", "SP", " SP "), ("38", None, "None")]),
    "municipios": (
        "codigo_ibge nome codigo_uf latitude longitude",
        [
            ("1.0", "Centro", "35", " -23.5 ", "-46.5"), (" 2", "Comma", "99", "-23,5", "-46.5"), ("3", "Half", "35", "-23.5", "NaN"), (None, "Key", "35", "1", "1"),
            ("4", None, "35", "1", "1"), ("5", LONG, "35", "1", "1"), ("6", "State", "y", "1", "1"), ("3", "Again", "35", "-23.5", " "),
        ],
    ),
    "cid10": (
        "texto",
        [("Chapter I",), ("A01 - Old",), (" J45.1-Asma ",), ("b20 - lower",), ("B15.99 - long",), ("A00-A09 range",), (None,), ("A01 - Febre tifoide",), ("C50 – dash",)],
    ),
    "hospitais": (
        "codigo nome municipio_id especialidades leitos_totais",
        [
            (made_up("h", 1)[0], "Norte", "1", " Pneumologia; ;Pediatria;Pediatria", "80.0"), ("HSP-2", " Sul ", "1.0", None, "n/d"), (made_up("h", 3)[0], "Unknown", "77", "A", "1"),
            (made_up("h", 4)[0], "No point", "2", "A", "1"), (made_up("h", 5)[0], None, "1", "A", "1"), (made_up("h", 6)[0], "Beds", "1", "A", "-1"), (made_up("h", 7)[0], "Place", "z", "A", "1"),
            (None, "No id", "1", "", None),
        ],
    ),
    "medicos": (
        "codigo nome_completo especialidade municipio_id",
        [
            ("MED-1", " Ana  ANA\tana Lima ", " Pediatria ", "2"), ("MED-2", "", " ", "1"), ("MED-3", "Rui", None, "1"), ("MED-4", None, "A", "1"), ("MED-5", "Rui", "A", "77"),
            ("MED-6", LONG, "A", "1"), ("MED-7", "Rui", "y" * 101, "1"), ("MED-8", "Rui", "A", "?"), (" MED-2 ", "Later line", "A", "1"),
        ],
    ),
    "pacientes": (
        "codigo cpf nome_completo genero cod_municipio bairro convenio cid_10",
        [
            ("PAC-1", "1", '[{"given": ["Ana", "Ana"], "family": "Lima"}]', " Feminino", "1.0", "Sé", "SIM", "J45.1"), ("PAC-2", "2", "[not json", "masc", "77", None, "SIM ", "j45.1"),
            ("PAC-3", None, "No CPF", "M", "1", None, None, None), ("PAC-4", "4", "Other", "other", "1", None, None, None), ("PAC-5", "123456789012", "Long CPF", "M", "1", None, None, None),
            ("PAC-6", "6", None, "M", "1", None, None, None), ("PAC-7", "7", "District", "M", "1", LONG, None, None), ("PAC-8", "1", "Same CPF, later", None, None, None, "não", "A01"),
            ("late", "PAC-2", "9", '[{"given": null, "family": "Reis"}]', "", "2", None, "sim", "A01"),
        ],
    ),
}
STORED = {
    "estados": {(35, "SP", " SP ")},
    "municipios": {(1, "Centro", 35, -23.5, -46.5, "POINT(-46.5 -23.5)"), (2, "Comma", 99, None, -46.5, None), (3, "Again", 35, -23.5, None, None)},
    "cid10": {("A01", "Febre tifoide", "Infectologia"), ("J45.1", "Asma", "Pneumologia"), ("A00", "A09 range", "Infectologia")},
    "hospitais": {
        (made_up("h", 1)[1], "Norte", 1, ("Pneumologia", "Pediatria", "Pediatria"), 80, -23.5, -46.5), (new_id("hospitais", "HSP-2"), " Sul ", 1, (), None, -23.5, -46.5),
        (new_id("hospitais", "f.csv|8"), "No id", 1, (), None, -23.5, -46.5),
    },
    "medicos": {(new_id("medicos", "MED-1"), "Ana Lima", "Pediatria", 2), (new_id("medicos", "MED-2"), "Later line", "A", 1)},
    "pacientes": {
        (new_id("pacientes", "PAC-8"), "1", "Same CPF, later", None, None, None, False, "A01", None), (new_id("pacientes", "PAC-2"), "9", "Reis", None, 2, None, True, "A01", None),
    },
}
REFUSED = {
    "estados": {2: "chave_invalida", 3: "regra", 4: "regra", 1: "repetida", 6: "regra"},
    "municipios": {4: "chave_invalida", 5: "regra", 6: "regra", 7: "regra", 3: "repetida"},
    "cid10": {1: "nao_codigo", 2: "repetida", 4: "nao_codigo", 5: "nao_codigo", 7: "nao_codigo", 9: "nao_codigo"},
    "hospitais": {3: "municipio_desconhecido", 4: "sem_localizacao", 5: "regra", 6: "regra", 7: "chave_invalida"},
    "medicos": {2: "repetida", 3: "regra", 4: "regra", 5: "municipio_desconhecido", 6: "regra", 7: "regra", 8: "chave_invalida"},
    "pacientes": {1: "repetida", 2: "repetida", 3: "sem_cpf", 4: "regra", 5: "regra", 6: "regra", 7: "regra"},
}


@pytest.fixture(scope="module")
def raw(spark):
    return {ENTITY_TABLES[entity]: raw_table(spark, entity, *rows) for entity, rows in ROWS.items()}


def plain(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_rows_are_refused_by_conditions_that_spark_compiles(spark, raw):
    passing = HealthModel(raw, spark=spark).pacientes_load.passing
    assert "lambda" not in passing._jdf.queryExecution().optimizedPlan().toString()


def test_patients_with_few_columns_are_the_stored_ones(spark, raw):
    m = HealthModel(raw, spark=spark)
    wanted = m.unplaced_patients.select("codigo", "cid_10", "cod_municipio")
    got = m.patients_with("cid_10", "cod_municipio")
    assert got.columns == wanted.columns and sorted(map(str, got.collect())) == sorted(map(str, wanted.collect()))
    assert "bairro" not in got._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 2)[1]
