"""Incremental patient load: patient files as a stream, each row read and placed once.

Each micro-batch of newly arrived rows is cleaned, checked and allocated, and
appended to ``<store>/_pacientes_lidos/lote=<batch id>``. The key rules, the latest record of
each patient id and then of each CPF, only compare arrival times, so they don't
depend on how the rows came in batches. :func:`publish_patients` applies them to all
rows so far and writes the stored table and its rejected rows.

:func:`note_changes` tells after a batch what it changed, for tables that are kept
current meanwhile. It keeps a narrow log of which id came to or left which CPF,
``<store>/_pacientes_mudancas/lote=<batch id>``, and looks up there only the ids and CPFs of the batch.

Restarts: the checkpoint holds the files read so far. A batch that Spark repeats
after a crash overwrites its own folders and looks only at those of earlier batches, so
nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sanitas.operators import allocation, entities
from sanitas.operators.dedupe import ARRIVAL_ORDER, latest_per_key
from sanitas.operators.entities import EntityLoad
from sanitas.plans.store import read_stored, write_stored
from sanitas.session import saved

CHANGES, READ_ROWS = "_pacientes_mudancas", "_pacientes_lidos"
STORED_COLUMNS = [*entities.STORED_COLUMNS["pacientes"], "hospital_alocado_id"]
LOG_SCHEMA = "codigo string, chegada struct<recebido_em: timestamp, arquivo: string, linha: bigint>, hospital_alocado_id string, cpf string, saiu boolean, lote long"


def start_patient_stream(
    source: DataFrame,
    municipios: DataFrame,
    catalog: DataFrame,
    hospitais: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the incremental load of the streaming raw patient rows ``source``.

    ``municipios``, ``catalog`` and ``hospitais`` are the stored reference
    tables (read once, static). With ``available_now`` the query reads every
    file present and stops; otherwise it keeps watching for new files.
    ``after_batch`` is called with each batch's cleaned and allocated rows and its id.
    """
    typed = entities.type_patients(source, municipios, catalog)
    placed = allocation.allocate_patients_nearest(typed, hospitais, municipios, keep=saved).select(*STORED_COLUMNS, *ARRIVAL_ORDER, "_motivo")

    def keep_rows(rows: DataFrame, batch_id: int) -> None:
        path = f"{store.rstrip('/')}/{READ_ROWS}/lote={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        if after_batch is not None:
            after_batch(rows.sparkSession.read.schema(rows.schema).parquet(path), batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return placed.writeStream.foreachBatch(keep_rows).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def note_changes(rows: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Log what a batch's ``rows`` change, and return who is stored under each CPF concerned.

    The log has a row for each id whose latest record the batch brought, and one with
    ``saiu`` for the CPF that the id had before, if it was another. Returns
    (cpf, hospital_anterior, hospital_alocado_id): the hospitals of the patient stored before and after the batch.
    """
    spark, log = rows.sparkSession, f"{store.rstrip('/')}/{CHANGES}"
    came = rows.where("_motivo is null").select("codigo", "cpf", F.struct(*ARRIVAL_ORDER).alias("chegada"), "hospital_alocado_id")
    newest = latest_per_key(came, ["codigo"], ["chegada"])
    # The first batch has no log to read yet.
    earlier = spark.read.schema(LOG_SCHEMA).parquet(log).where(F.col("lote") < batch_id) if batch_id else spark.createDataFrame([], LOG_SCHEMA)

    known = latest_per_key(earlier.where("not saiu").join(newest.select("codigo"), "codigo", "left_semi"), ["codigo"], ["lote"])
    known = known.select("codigo", F.col("cpf").alias("_cpf"), F.col("chegada").alias("_chegada"))
    newer = newest.join(known, "codigo", "left").where("_chegada is null or _chegada < chegada")
    comes = F.struct("cpf", F.lit(False).alias("saiu"))
    leaves = F.when(F.col("_cpf") != F.col("cpf"), F.struct(F.col("_cpf").alias("cpf"), F.lit(True).alias("saiu")))
    noted = newer.select("codigo", "chegada", "hospital_alocado_id", F.inline(F.array_compact(F.array(comes, leaves))))
    noted.write.mode("overwrite").parquet(f"{log}/lote={batch_id}")

    new = spark.read.schema(noted.schema).parquet(f"{log}/lote={batch_id}").withColumn("lote", F.lit(batch_id).cast("long"))
    concerned = earlier.join(new.select("cpf"), "cpf", "left_semi").unionByName(new)
    state = F.struct("saiu", "chegada", "hospital_alocado_id")
    ids = concerned.groupBy("cpf", "codigo").agg(F.max_by(state, "lote").alias("now"), F.max_by(state, F.when(F.col("lote") < batch_id, F.col("lote"))).alias("before"))

    def stored(when: str) -> Column:
        return F.max_by(f"{when}.hospital_alocado_id", F.when(~F.col(f"{when}.saiu"), F.col(f"{when}.chegada")))

    return ids.groupBy("cpf").agg(stored("before").alias("hospital_anterior"), stored("now").alias("hospital_alocado_id"))


def publish_patients(spark: SparkSession, store: str) -> DataFrame:
    """Make the stored patients table of all rows so far, with its rejected rows, and return it."""
    load = EntityLoad("pacientes", spark.read.parquet(f"{store.rstrip('/')}/{READ_ROWS}"), ["codigo"], extra_keys=[["cpf"]])
    load.keep_stored()
    write_stored(load.stored_full.select(*STORED_COLUMNS), store, "pacientes")
    write_stored(load.rejected, store, "pacientes_rejeitados")
    return read_stored(spark, store, "pacientes")


def load_patients_incremental(
    spark: SparkSession,
    source: DataFrame,
    municipios: DataFrame,
    catalog: DataFrame,
    hospitais: DataFrame,
    store: str,
    checkpoint: str,
) -> DataFrame:
    """Run the incremental load over every file available now and return the
    stored patients table."""
    start_patient_stream(source, municipios, catalog, hospitais, store, checkpoint).awaitTermination()
    return publish_patients(spark, store)
