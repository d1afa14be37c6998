"""Whole jobs on the smallest sample: schemas, keys and cross-job invariants."""

import pytest
from pyspark.sql import functions as F

from sanitas.plans import jobs

KEYED = [
    (jobs.load_states, ["codigo_uf"]),
    (jobs.load_municipalities, ["codigo_ibge"]),
    (jobs.load_hospitals, ["codigo"]),
    (jobs.load_doctors, ["codigo"]),
    (jobs.load_patients, ["codigo"]),
    (jobs.hospital_occupancy, ["codigo"]),
    (jobs.allocate_doctors_tiered, ["medico_id", "hospital_id"]),
]


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_keys_are_unique(spark, small, job, key):
    df = job(spark, small)
    assert set(key) <= set(df.columns)
    dupes = df.groupBy(*key).count().where(F.col("count") > 1).count()
    assert dupes == 0


def test_patients_unique_per_cpf(spark, small):
    p = jobs.load_patients(spark, small).where(F.col("cpf").isNotNull())
    assert p.count() == p.select("cpf").distinct().count()


def test_occupancy_counts_match_allocation(spark, small):
    occ = jobs.hospital_occupancy(spark, small)
    assert occ.columns == ["codigo", "nome", "lat", "lon", "leitos_totais", "leitos_ocupados", "taxa_ocupacao"]
    placed = jobs.load_patients(spark, small).where(F.col("hospital_alocado_id").isNotNull()).count()
    assert occ.agg(F.sum("leitos_ocupados")).first()[0] == placed


def test_links_at_most_three_per_doctor(spark, small):
    links = jobs.allocate_doctors_tiered(spark, small)
    assert links.groupBy("medico_id").count().agg(F.max("count")).first()[0] <= 3


def test_quarantine_and_stored_account_for_every_raw_patient(spark, small):
    stats = jobs.patient_load_stats(spark, small).first()
    raw = spark.read.parquet(f"{small}/pacientes_raw.parquet").count()
    assert stats["lidas"] == raw
    assert stats["mantidas"] == jobs.load_patients(spark, small).count()


def test_top_diagnoses_is_ten_at_most(spark, small):
    top = jobs.top_diagnoses(spark, small).collect()
    assert len(top) <= 10
    totals = [r["total_pacientes"] for r in top]
    assert totals == sorted(totals, reverse=True)


def test_query_tables_binds_parameters(spark, small):
    sql = "SELECT count(*) AS n FROM pacientes WHERE convenio = :c"
    yes = jobs.query_tables(spark, small, sql, {"c": True}).first()["n"]
    no = jobs.query_tables(spark, small, sql, {"c": False}).first()["n"]
    assert yes + no == jobs.load_patients(spark, small).count()


def test_pool_fallback_same_whether_broadcast_or_shuffled(spark, small, monkeypatch):
    from sanitas.operators import allocation
    from sanitas.plans.model import HealthModel

    m = HealthModel.from_folder(spark, small)
    base = m.pacientes_load.stored
    broadcast = allocation.allocate_patients_nearest(base, m.hospitais, m.municipios)
    monkeypatch.setattr(allocation, "POOL_BROADCAST_ROWS", 0)
    shuffled = allocation.allocate_patients_nearest(base, m.hospitais, m.municipios)
    a = broadcast.select("codigo", "hospital_alocado_id")
    b = shuffled.select("codigo", "hospital_alocado_id")
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert a.count() == base.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
