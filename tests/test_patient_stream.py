"""The incremental patient load against the batch load. All records are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sanitas.operators import allocation
from sanitas.operators.entities import STORED_COLUMNS, EntityLoad, type_patients
from sanitas.plans import reports, store
from sanitas.streaming import occupancy, patients

RAW = "codigo string, cpf string, nome_completo string, genero string, cod_municipio string, bairro string, convenio string, cid_10 string, fonte string, arquivo string, linha long, recebido_em timestamp"


@pytest.fixture(scope="module")
def references(spark):
    places = spark.createDataFrame([(1, "A", 35, -23.5, -46.6), (2, "B", 35, -22.9, -47.1)], "codigo_ibge long, nome string, codigo_uf int, latitude double, longitude double")
    catalog = spark.createDataFrame([("J45",), ("I10",)], "codigo string")
    hospitals = spark.createDataFrame(
        [("h1", "Norte", 1, ["Pneumologia"], 9, -23.5, -46.6), ("h2", "Sul", 2, ["Cardiologia"], 2, -22.9, -47.1), ("h3", "Leste", 2, [], 0, -22.9, -47.1)],
        "codigo string, nome string, municipio_id long, especialidades array<string>, leitos_totais int, latitude double, longitude double",
    )
    return places, catalog, hospitals


def files(rnd, count, rows=25):
    """Files in which ids and CPFs meet again and again, some records arriving late."""
    start = datetime(2025, 1, 1)
    for n in range(count):
        yield [
            (
                f"p{rnd.randint(0, 30)}", rnd.choice([None, *map(str, range(12))]), "Ana Lima", "F", str(rnd.choice([1, 2, 3])), None, "Sim", rnd.choice(["J45", "I10", None]),
                "csv", f"f{n}.csv", line, start + timedelta(days=n - rnd.choice([0, 0, 0, 2])),
            )
            for line in range(rows)
        ]


def values(frame):
    return sorted(map(repr, frame.collect()))


def test_stream_equals_batch_load_and_reads_only_its_own_keys(spark, references, scratch):
    places, catalog, hospitals = references
    landing, target, checkpoint = (f"{scratch}/{name}" for name in ("landing", "store", "checkpoint"))
    batches = list(files(random.Random(3), 4))
    run = lambda job: job(spark, spark.readStream.schema(RAW).option("maxFilesPerTrigger", 1).parquet(landing), *references, target, checkpoint)
    for part in (batches[:2], batches[2:]):  # the second part after a stop
        for rows in part:
            spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(landing)
        occupied = run(occupancy.stream_hospital_occupancy)

    raw = spark.read.schema(RAW).parquet(landing)
    batch = EntityLoad("pacientes", type_patients(raw, places, catalog), ["codigo"], extra_keys=[["cpf"]])
    placed = allocation.allocate_patients_nearest(batch.stored, hospitals, places).select(*STORED_COLUMNS["pacientes"], "hospital_alocado_id")
    got = patients.publish_patients(spark, target)
    assert got.count() > 5 and values(got) == values(placed)
    assert values(occupied) == values(reports.hospital_occupancy(hospitals, placed))
    assert values(store.read_stored(spark, target, "pacientes_rejeitados")) == values(batch.rejected)

    # One more record changes one CPF, and nothing else is written.
    spark.createDataFrame([("p99", "99", "Bia", "F", "1", None, None, None, "csv", "late.csv", 1, datetime(2025, 3, 1))], RAW).coalesce(1).write.mode("append").parquet(landing)
    run(occupancy.stream_hospital_occupancy)
    changes = spark.read.parquet(f"{target}/{patients.CHANGES}")
    last = changes.where(F.col("lote") == changes.agg(F.max("lote")).first()[0]).collect()
    assert [(r.cpf, r.hospital_alocado_id) for r in last] == [("99", "h1")]


def test_changes_follow_an_id_to_another_cpf(spark, scratch):
    columns = "codigo string, cpf string, recebido_em timestamp, arquivo string, linha long, hospital_alocado_id string, _motivo string"
    row = lambda code, cpf, day, hospital, reason=None: (code, cpf, datetime(2025, 1, day), "f.csv", 1, hospital, reason)
    batches = [
        [row("a", "1", 1, "h1"), row("b", "1", 2, "h2"), row("c", "3", 2, "h3", "regra")],
        [row("b", "2", 3, "h3")],  # a takes the place that b leaves
        [row("b", "1", 1, "h1"), row("a", "1", 4, None)],  # b's record is an old one
    ]
    told = [{r.cpf: (r.hospital_anterior, r.hospital_alocado_id) for r in patients.note_changes(spark.createDataFrame(b, columns), n, scratch).collect()} for n, b in enumerate(batches)]
    assert told == [{"1": (None, "h2")}, {"1": ("h2", "h1"), "2": (None, "h3")}, {"1": ("h1", None)}]


def test_batches_share_the_hospital_lookups(spark, references, scratch, capsys):
    row = ("p1", "1", "Ana", "F", "1", None, None, "J45", "csv", "f.csv", 1, datetime(2025, 1, 1))
    spark.createDataFrame([row], RAW).write.parquet(f"{scratch}/landing")
    query = patients.start_patient_stream(spark.readStream.schema(RAW).parquet(f"{scratch}/landing"), *references, f"{scratch}/store", f"{scratch}/checkpoint")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    # Finding the nearest hospitals takes windows and aggregates, placing a batch's patients only joins.
    assert "Join" in plan and "Window" not in plan and "Aggregate" not in plan
