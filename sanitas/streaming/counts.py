"""Daily counts of incoming patient rows per extract day and format, from a stream.

A row's day is the ``yyyyMMdd`` date right after the first underscore of its
file name, else the UTC date it was received. Files may arrive up to
``lateness`` after their day, so a day stays open until the latest arrival
seen is that far past the day's end; then its counts are final and written
once.

Each micro-batch is reduced to one partial row per (day, format, file) and
written to its own folder (``<out>/_parciais/lote=<batch id>``). A replayed
batch overwrites its folder, so nothing is counted twice. Days that closed in
a batch are written to ``<out>/dias/lote=<batch id>``. The partials are a few
numbers per file, so re-reading them per batch stays cheap next to the rows.
When the input ends, days still open are counted from the partials.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LATENESS = timedelta(days=47)
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def extract_day(arquivo: Column | str = "arquivo", recebido_em: Column | str = "recebido_em") -> Column:
    """The ``yyyyMMdd`` after the first underscore of the file name, else the receipt date in UTC."""
    a = F.col(arquivo) if isinstance(arquivo, str) else arquivo
    r = F.col(recebido_em) if isinstance(recebido_em, str) else recebido_em
    digits = F.regexp_extract(a, r"^[^_]*_([0-9]{8})", 1)
    received = F.date_from_unix_date(F.floor(F.unix_micros(r) / DAY_MICROS).cast("int"))
    return F.coalesce(F.try_to_date(F.when(digits != "", digits), "yyyyMMdd"), received)


def _partials(rows: DataFrame) -> DataFrame:
    return rows.select("fonte", "arquivo", "recebido_em", extract_day().alias("dia")).groupBy("dia", "fonte", "arquivo").agg(
        F.count(F.lit(1)).alias("linhas"), F.max("recebido_em").alias("ultimo")
    )


def _daily(partials: DataFrame) -> DataFrame:
    start = F.unix_date("dia").cast("long") * DAY_MICROS
    return partials.groupBy("dia", "fonte").agg(
        F.sum("linhas").cast("long").alias("linhas"),
        F.count_distinct("arquivo").alias("arquivos"),
        F.floor((F.unix_micros(F.max("ultimo")) - F.first(start)) / F.lit(HOUR_MICROS)).cast("long").alias("atraso_max_horas"),
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


PARTIAL_SCHEMA = "dia date, fonte string, arquivo string, linhas long, ultimo timestamp, lote long"
DAILY_SCHEMA = "dia date, fonte string, linhas long, arquivos long, atraso_max_horas long, lote long"


def daily_patient_counts(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, lateness: timedelta = LATENESS) -> DataFrame:
    """Run the count stream over every file available now; return one row per
    (dia, fonte): closed days as emitted, open days counted at the end."""
    parts_path, days_path = f"{out.rstrip('/')}/_parciais", f"{out.rstrip('/')}/dias"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _partials(batch).write.mode("overwrite").parquet(f"{parts_path}/lote={batch_id}")
        parts = spark.read.parquet(parts_path)
        latest = parts.agg(F.max("ultimo")).first()[0]
        if latest is None:
            return
        emitted = _read_or_empty(spark, days_path, DAILY_SCHEMA).where(F.col("lote") != batch_id).select("dia", "fonte")
        closed = parts.where(F.date_add(F.col("dia"), 1) <= F.lit(latest - lateness).cast("date"))
        done = _daily(closed.drop("lote")).join(emitted, ["dia", "fonte"], "left_anti")
        done.write.mode("overwrite").parquet(f"{days_path}/lote={batch_id}")

    query = source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    emitted = _read_or_empty(spark, days_path, DAILY_SCHEMA).drop("lote")
    parts = _read_or_empty(spark, parts_path, PARTIAL_SCHEMA).drop("lote")
    still_open = _daily(parts).join(emitted.select("dia", "fonte"), ["dia", "fonte"], "left_anti")
    return emitted.unionByName(still_open).select("dia", "fonte", "linhas", "arquivos", "atraso_max_horas")
