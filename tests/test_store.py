"""Files and batches into the versioned store."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sanitas.plans import store

HOSPITALS = "codigo string, nome string, especialidades array<string>, leitos_totais int"


def test_append_keeps_stored_rows_and_can_be_repeated(spark, scratch):
    store.write_stored(spark.createDataFrame([("a", "A", ["x"], 1)], HOSPITALS), scratch, "hospitais")
    batch = spark.createDataFrame([(9, None, "novo", "a"), (2, None, "novo", "b"), (3, None, "novo", None)], "leitos_totais int, especialidades array<string>, nome string, codigo string")
    want = [("a", "A", ["x"], 1), ("b", "novo", [], 2)]
    assert sorted(map(tuple, store.append_table(spark, scratch, "hospitais", batch.limit(0)).collect())) == want[:1]
    for _ in range(2):
        assert sorted(map(tuple, store.append_table(spark, scratch, "hospitais", batch).collect())) == want
    refused = store.read_stored(spark, scratch, "hospitais_recusados").collect()
    assert {(r.codigo, r.motivo) for r in refused} == {("a", "repetida"), (None, "chave_invalida"), ("b", "repetida")}
    store.write_stored(spark.createDataFrame([("c", "C", [], 1)], HOSPITALS), scratch, "hospitais")
    assert store.read_stored(spark, scratch, "hospitais").count() == 1


@pytest.fixture()
def folder(scratch):
    """Made-up entity files of several formats, with a manifest."""
    texts = {
        "estados.csv": "codigo_uf,uf,nome,latitude,longitude\n35,SP,São Paulo,-23.5,-46.6\n",
        "municipios.jsonl": '{"ibge_code": 1, "city_name": "Centro", "lat": -23.5, "lon": -46.6, "state_code": 35}\n{"ibge_code": "x", "city_name": "?"}\n',
        "hospitais.xml": "<r><Hospital><codigo>H</codigo><nome>Geral</nome><municipio_id>1</municipio_id><especialidades>Pneumologia</especialidades></Hospital></r>",
        "medicos.csv": "nome_completo,codigo,cidade,especialidade\nAna Lima,D,1,Pneumologia\n",
        "pacientes.csv": "ID_PACIENTE,CPF_PACIENTE,NOME,SEXO,COD_CIDADE\nP,1,Bia,F,1\nQ,,Caio,M,1\n",
    }
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    with open(os.path.join(scratch, "manifesto.json"), "w", encoding="utf-8") as fh:
        json.dump({name.split(".")[0]: [name] for name in texts}, fh)
    return scratch


def test_sql_in_another_session_follows_the_store(spark, scratch):
    one = spark.createDataFrame([("a", "A", ["x"], 1)], HOSPITALS)
    store.write_stored(one, scratch, "hospitais")
    store.attach_store(spark, scratch, "saude_teste")
    other = spark.newSession()
    ask = lambda: [r.codigo for r in other.sql("SELECT codigo FROM saude_teste.hospitais ORDER BY codigo").collect()]
    assert ask() == ["a"]
    store.append_table(spark, scratch, "hospitais", one.withColumn("codigo", F.lit("b")))
    assert ask() == ["a", "b"]
    store.write_stored(one.withColumn("codigo", F.lit("c")), scratch, "hospitais")
    assert ask() == ["c"]
    store.write_stored(spark.createDataFrame([("J45", "Asma", "Pneumologia")], "codigo string, descricao string, especialidade string"), scratch, "cid10")
    assert other.table("saude_teste.cid10").count() == 1
