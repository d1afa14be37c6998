"""Disease surveillance on admission messages: weeks with unusually many cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.text import utrim
from sanitas.session import saved
from sanitas.sources.hl7 import first_segment, message_header, split_messages

#: Weeks before a week that it is compared with.
WEEKS_BEFORE = 8


def _seven_digits(field: Column) -> Column:
    """The first '^'-part of exactly seven digits: a municipality code."""
    return F.get(F.filter(F.split(field, r"\^"), lambda part: part.rlike(r"^[0-9]{7}$")), 0)


def diagnosis_cases(files: DataFrame) -> DataFrame:
    """One row per admission: semana (its Monday, in UTC), codigo_uf and categoria.

    Messages that share a control id are one admission, told by the first of
    them by receipt, file and position; a message without a control id stands
    for itself. Those without a send time, a municipality or a diagnosis are
    left out.
    """
    messages = message_header(split_messages(files, keep=("arquivo", "recebido_em")))
    pid = F.split(first_segment(F.col("texto"), "PID"), r"\|", -1)
    dg1 = F.split(first_segment(F.col("texto"), "DG1"), r"\|", -1)
    place = F.coalesce(_seven_digits(F.get(pid, 11)), _seven_digits(F.get(pid, 12)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("enviado_em") / 86400).cast("int"))
    facts = messages.select(
        F.coalesce(F.concat(F.lit("c:"), F.when(F.col("controle") != "", F.col("controle"))), F.concat_ws(":", F.lit("m"), "mensagem", "arquivo")).alias("_id"),
        F.struct("recebido_em", "arquivo", "mensagem").alias("_place"),
        F.struct(
            F.trunc(day, "week").alias("semana"),
            F.substring(place, 1, 2).cast("int").alias("codigo_uf"),
            F.substring(F.upper(utrim(F.get(dg1, 3))), 1, 3).alias("categoria"),
        ).alias("_case"),
    )
    first = facts.groupBy("_id").agg(F.min_by("_case", "_place").alias("_case")).select("_case.*")
    return first.where(F.col("semana").isNotNull() & F.col("codigo_uf").isNotNull() & (F.col("categoria") != ""))


def detect_outbreaks(cases: DataFrame, min_cases: int = 3) -> DataFrame:
    """Weeks in which a diagnosis is unusually frequent in a state.

    A week stands out with at least ``min_cases`` cases and more than the mean
    plus two standard deviations of the eight weeks before, in which weeks without cases
    count as zero. Weeks without eight weeks of input before them are not judged.

    Returns (semana, codigo_uf, categoria, casos, media, limite).
    """
    weekly = saved(cases.groupBy("semana", "codigo_uf", "categoria").agg(F.count(F.lit(1)).alias("casos")))
    earliest = weekly.agg(F.min("semana")).first()[0]
    before = Window.partitionBy("codigo_uf", "categoria").orderBy(F.unix_date("semana")).rangeBetween(-7 * WEEKS_BEFORE, -1)
    total = F.coalesce(F.sum("casos").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("casos") * F.col("casos")).over(before), F.lit(0))
    # Whole numbers up to the root keep equal weeks at a deviation of exactly zero.
    deviation = F.sqrt((WEEKS_BEFORE * F.col("_squares") - F.col("_total") * F.col("_total")).cast("double")) / WEEKS_BEFORE
    judged = weekly.select("*", total.alias("_total"), squares.alias("_squares")).where(F.col("semana") >= F.date_add(F.lit(earliest).cast("date"), 7 * WEEKS_BEFORE))
    judged = judged.withColumn("media", F.col("_total") / WEEKS_BEFORE).withColumn("limite", F.col("media") + 2 * deviation)
    return judged.where((F.col("casos") >= min_cases) & (F.col("casos") > F.col("limite") + 1e-6)).select("semana", "codigo_uf", "categoria", "casos", "media", "limite")
