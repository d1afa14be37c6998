"""Hospital occupancy kept current while patient files stream in.

After every micro-batch of the patient stream, ``sanitas.streaming.patients.note_changes``
tells whose CPFs the batch concerned, and the hospitals of the patients stored there before and
now. A re-sent patient thus leaves the old hospital's count and joins the new one's. The counts
after the batch are those after the batch before it, a row for each hospital, and these moves.

Restarts: the counts after each batch lie in a folder of their own,
``<store>/_ocupacao/lote=<batch id>``. A batch that Spark repeats starts from the
counts before it and overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.plans import reports
from sanitas.plans.store import read_stored, write_stored
from sanitas.streaming.patients import note_changes, start_patient_stream

COUNTS, OCCUPANCY_TABLE = "_ocupacao", "ocupacao"


def count_moves(changes: DataFrame) -> DataFrame:
    """How many patients each hospital has more than before the changes: (codigo, leitos_ocupados)."""
    came = changes.select(F.col("hospital_alocado_id").alias("codigo"), F.lit(1).alias("n"))
    left = changes.select(F.col("hospital_anterior").alias("codigo"), F.lit(-1).alias("n"))
    return came.unionByName(left).where("codigo is not null").groupBy("codigo").agg(F.sum("n").alias("leitos_ocupados"))


def stream_hospital_occupancy(
    spark: SparkSession,
    source: DataFrame,
    municipios: DataFrame,
    catalog: DataFrame,
    hospitais: DataFrame,
    store: str,
    checkpoint: str,
) -> DataFrame:
    """Run the patient stream over every file available now, updating the
    occupancy table after each batch, and return the occupancy table."""

    def update_occupancy(rows: DataFrame, batch_id: int) -> None:
        counts = count_moves(note_changes(rows, batch_id, store))
        folder = f"{store.rstrip('/')}/{COUNTS}"
        if batch_id > 0:
            counts = counts.unionByName(spark.read.schema(counts.schema).parquet(f"{folder}/lote={batch_id - 1}"))
        counts.groupBy("codigo").agg(F.sum("leitos_ocupados").alias("leitos_ocupados")).write.mode("overwrite").parquet(f"{folder}/lote={batch_id}")
        occupied = spark.read.schema(counts.schema).parquet(f"{folder}/lote={batch_id}")
        write_stored(reports.occupancy_of_counts(hospitais, occupied), store, OCCUPANCY_TABLE)

    start_patient_stream(source, municipios, catalog, hospitais, store, checkpoint, after_batch=update_occupancy).awaitTermination()
    return read_stored(spark, store, OCCUPANCY_TABLE)
