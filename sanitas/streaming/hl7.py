"""HL7 admission messages from a file stream, one event per control id.

Each micro-batch of newly arrived files is split into messages and read for
its MSH header (control id, event, send time) and its first PID segment
(patient id, name, gender); messages without a usable PID are skipped. Within
the batch the first occurrence of each control id wins, by receipt time, then
file, then message number. Ids already stored are dropped, so a re-sent
message is ignored, and the new events are appended to the events table.

Exactly once: every batch writes its own folder
(``<out>/eventos/lote=<batch id>``) and compares only against the folders of
earlier batches, so a batch replayed after a crash overwrites its own output
and the checkpoint resumes after the last committed batch. The comparison
reads only the control ids of the stored events.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.sources import hl7

EVENT_COLUMNS = ["controle", "arquivo", "mensagem", "evento", "enviado_em", "codigo", "nome_completo", "genero"]
FIRST_BY = ("recebido_em", "arquivo", "mensagem")


def admission_events(files: DataFrame) -> DataFrame:
    """One row per message with a usable PID: header fields, patient fields
    and the file's ``recebido_em``."""
    msgs = hl7.message_header(hl7.split_messages(files, keep=("arquivo", "recebido_em")))
    keep = ("arquivo", "recebido_em", "mensagem", "controle", "evento", "enviado_em")
    return hl7.patients_from_messages(msgs, keep=keep).drop("cpf")


def first_per_control(events: DataFrame) -> DataFrame:
    """The first occurrence of each control id by receipt time, file, message.

    A ``min_by`` aggregate, combined map-side, so a control id re-sent many
    times reaches its reducer as one partial row per task.
    """
    payload = [c for c in events.columns if c != "controle"]
    first = F.min_by(F.struct(*payload), F.struct(*FIRST_BY)).alias("_f")
    return events.groupBy("controle").agg(first).select("controle", *[F.col(f"_f.{c}").alias(c) for c in payload])


def ingest_hl7_admissions(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the admission stream over every file available now and return the
    events table (one row per control id)."""
    events_path = f"{out.rstrip('/')}/eventos"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = first_per_control(admission_events(batch))
        try:
            seen = spark.read.parquet(events_path).where(F.col("lote") != batch_id).select("controle")
            new = new.join(seen, new["controle"].eqNullSafe(seen["controle"]), "left_anti")
        except AnalysisException:
            pass
        new.select(*EVENT_COLUMNS, "recebido_em").write.mode("overwrite").parquet(f"{events_path}/lote={batch_id}")

    query = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    try:
        return spark.read.parquet(events_path).select(*EVENT_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], "controle string, arquivo string, mensagem int, evento string, enviado_em timestamp, codigo string, nome_completo string, genero string")
