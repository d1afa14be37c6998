"""HL7 v2 files: splitting into messages and reading the patient segment.

A small file is handled inside its own row with array expressions (split,
filter, positional explode), so no shuffle is needed and a file never waits
for another. A large one is read line by line, by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.functions.text import utrim
from sanitas.sources.files import decoded_name, read_text


def split_messages(files: DataFrame, text_col: str = "conteudo", keep: tuple[str, ...] = ("arquivo",)) -> DataFrame:
    """One row per message: ``keep`` columns, ``mensagem`` (1-based) and ``texto``.

    Lines end at LF, CRLF or CR; each line is stripped and empty lines are
    dropped. A message starts at every line beginning with 'MSH'; text before
    the first such line is dropped. Message lines are joined with LF.
    """
    lines = F.filter(F.transform(F.split(F.col(text_col), r"\r\n|\r|\n"), utrim), lambda x: x != "")
    joined = F.array_join(lines, "\n")
    parts = F.split(joined, r"\n(?=MSH)")
    df = files.select(*keep, parts.alias("_parts"))
    df = df.select(
        *keep,
        F.when(F.get(F.col("_parts"), 0).startswith("MSH"), 1).otherwise(0).alias("_shift"),
        F.posexplode("_parts").alias("_pos", "texto"),
    )
    df = df.where(F.col("texto").startswith("MSH"))
    return df.select(*keep, (F.col("_pos") + F.col("_shift")).cast("int").alias("mensagem"), "texto")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def first_segment(texto: Column, name: str) -> Column:
    """The first segment whose name (field 0) is ``name``, or null."""
    segs = F.split(texto, "\n")
    return F.get(F.filter(segs, lambda s: F.substring_index(s, "|", 1) == name), 0)


def patients_from_messages(messages: DataFrame, keep: tuple[str, ...] = ("arquivo", "mensagem")) -> DataFrame:
    """One patient row per message from its first PID segment.

    codigo: field 3 up to its first '~' and '^' (null if empty); nome_completo:
    field 5 up to its first '~', 'given family' from 'family^given' (one part:
    that part), empty when absent; genero: field 8 up to its first '^', null
    when absent or empty; cpf: always null. Messages without a PID, or whose
    PID stops before field 3, are skipped.
    """
    pid = first_segment(F.col("texto"), "PID")
    df = messages.select(*keep, F.split(pid, r"\|", -1).alias("_f"))
    df = df.where(F.size("_f") > 3)
    f3 = F.substring_index(F.substring_index(_field(F.col("_f"), 3), "~", 1), "^", 1)
    f5 = F.substring_index(F.coalesce(_field(F.col("_f"), 5), F.lit("")), "~", 1)
    parts = F.split(f5, r"\^", -1)
    name = F.when(F.size(parts) >= 2, utrim(F.concat_ws(" ", F.get(parts, 1), F.get(parts, 0)))).otherwise(utrim(f5))
    f8 = F.substring_index(_field(F.col("_f"), 8), "^", 1)
    return df.select(
        *keep,
        F.when(f3 != "", f3).alias("codigo"),
        name.alias("nome_completo"),
        F.when(f8 != "", f8).alias("genero"),
        F.lit(None).cast("string").alias("cpf"),
    )


def message_header(messages: DataFrame) -> DataFrame:
    """Adds controle (MSH item 9), evento (item 8) and enviado_em (item 6 as
    UTC yyyyMMddHHmmss) to each message."""
    msh = F.split(F.substring_index(F.col("texto"), "\n", 1), r"\|", -1)
    sent = F.get(msh, 6)
    return messages.select(
        "*",
        F.get(msh, 9).alias("controle"),
        F.get(msh, 8).alias("evento"),
        F.when(sent.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(F.concat(sent, F.lit("+0000")), F.lit("yyyyMMddHHmmssxx"))).alias("enviado_em"),
    )


def scan_hl7_files(spark: SparkSession, paths: str | list[str], which: Column | None = None) -> DataFrame:
    """Read whole HL7 files (one row per file: arquivo, conteudo), those for which ``which`` holds."""
    df = read_text(spark, paths, wholetext=True).where(F.lit(True) if which is None else which)
    return df.select(decoded_name(F.col("_metadata.file_name")).alias("arquivo"), F.col("value").alias("conteudo"))


def messages_from_lines(lines: DataFrame) -> DataFrame:
    """As :func:`split_messages`, from the lines of files: path, arquivo, linha and texto.

    ``linha`` grows within a file, and its upper bits (from the 34th on) name the piece of the file
    that one task has read. Message starts are counted within each piece; the
    starts in all pieces before it are added from a small table of sums.
    """
    lines = lines.select("path", "arquivo", "linha", F.shiftright("linha", 33).alias("piece"), utrim("texto").alias("texto")).where("texto != ''")
    start = F.col("texto").startswith("MSH").cast("int")
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("path", "piece").agg(F.sum(start).alias("starts")).select("path", "piece", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("earlier"))
    within = F.sum(start).over(Window.partitionBy("path", "piece").orderBy("linha"))
    numbered = lines.withColumn("within", within).join(pieces, ["path", "piece"]).withColumn("mensagem", (F.col("within") + F.col("earlier")).cast("int"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("linha", "texto"))), lambda x: x["texto"]), "\n")
    return numbered.where("mensagem > 0").groupBy("path", "arquivo", "mensagem").agg(joined.alias("texto")).drop("path")


def scan_hl7_messages(spark: SparkSession, paths: str | list[str], whole_bytes: int = 32 << 20) -> DataFrame:
    """The messages of HL7 files: (arquivo, mensagem, texto). Files over ``whole_bytes`` are split between tasks."""
    whole = scan_hl7_files(spark, paths, F.col("_metadata.file_size") <= whole_bytes)
    large = read_text(spark, paths).where(F.col("_metadata.file_size") > whole_bytes)
    lines = large.select(F.col("_metadata.file_path").alias("path"), decoded_name(F.col("_metadata.file_name")).alias("arquivo"), F.monotonically_increasing_id().alias("linha"), F.col("value").alias("texto"))
    return split_messages(whole).unionByName(messages_from_lines(lines))
