"""Person-level views of patient records: CPF deduplication, record linkage, similar names and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.ids import repair_id
from sanitas.functions.numbers import parse_long
from sanitas.functions.text import WS_CLASS, cpf_key, fold_full, insurance_flag, utrim
from sanitas.operators.components import bipartite_components
from sanitas.operators.dedupe import ARRIVAL_ORDER, latest_per_key
from sanitas.session import saved


def deduplicate_patients(pacientes_raw: DataFrame) -> DataFrame:
    """One row per person (the 11 CPF digits): the newest record's fields, how many
    raw rows carry the CPF and the distinct ids seen. One aggregate, combined
    map-side, so a CPF shared by many rows does not pile up in one task."""
    df = pacientes_raw.withColumn("_cpf", cpf_key("cpf")).where(F.col("_cpf").isNotNull())
    winner = F.max_by(F.struct("codigo", "nome_completo", "cod_municipio", "cid_10"), F.struct(*ARRIVAL_ORDER))
    out = df.groupBy("_cpf").agg(
        winner.alias("_w"),
        F.count(F.lit(1)).alias("registros"),
        F.sort_array(F.collect_set("codigo")).alias("codigos"),
    )
    return out.select(
        F.col("_cpf").alias("cpf"),
        F.col("_w.codigo").alias("codigo"),
        F.col("_w.nome_completo").alias("nome_completo"),
        F.col("_w.cod_municipio").alias("cod_municipio"),
        F.col("_w.cid_10").alias("cid_10"),
        "registros",
        "codigos",
    )


def repaired_ids(hospitais_raw: DataFrame, medicos_raw: DataFrame, pacientes_raw: DataFrame) -> DataFrame:
    """The repaired id of every distinct source row of the three entity tables."""
    parts = []
    for entity, raw in (("hospitais", hospitais_raw), ("medicos", medicos_raw), ("pacientes", pacientes_raw)):
        rows = raw.select("arquivo", "linha", "codigo").dropDuplicates(["arquivo", "linha"])
        parts.append(
            rows.select(
                F.lit(entity).alias("entidade"),
                "arquivo",
                "linha",
                F.col("codigo").alias("codigo_original"),
                repair_id("codigo", entity).alias("codigo"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def link_patient_records(raw: DataFrame, fhir: DataFrame, hl7: DataFrame) -> DataFrame:
    """Group records from all sources into persons: records sharing a repaired id
    or the same 11 CPF digits belong together, transitively.

    ``raw`` has arquivo, linha, codigo, cpf; ``fhir`` arquivo, linha, codigo,
    cpf; ``hl7`` arquivo, mensagem, codigo, cpf. Exact repeats are one record.
    """
    recs = (
        raw.select(F.concat_ws("|", F.lit("raw"), "arquivo", F.col("linha").cast("string")).alias("registro"), "arquivo", "linha", "codigo", "cpf")
        .unionByName(fhir.select(F.concat_ws("|", F.lit("fhir"), "arquivo", F.col("linha").cast("string")).alias("registro"), "arquivo", "linha", "codigo", "cpf"))
        .unionByName(hl7.select(F.concat_ws("|", F.lit("hl7"), "arquivo", F.col("mensagem").cast("string")).alias("registro"), "arquivo", F.col("mensagem").cast("long").alias("linha"), "codigo", "cpf"))
    )
    recs = recs.dropDuplicates(["registro"])
    keyed = recs.select(
        "registro",
        F.concat(F.lit("id:"), repair_id("codigo", "pacientes")).alias("_id"),
        F.concat(F.lit("cpf:"), cpf_key("cpf")).alias("_cpf"),
    )
    # Records are numbered once, so that the rounds of the search sort and send numbers, not long keys.
    keyed = saved(keyed.withColumn("_n", F.monotonically_increasing_id()))
    edges = keyed.select("_n", F.col("_id").alias("chave")).unionByName(
        keyed.where(F.col("_cpf").isNotNull()).select("_n", F.col("_cpf").alias("chave"))
    )
    labels = saved(keyed.select("_n", "registro").join(bipartite_components(edges, "_n", "chave"), "_n").select("registro", "component"))
    persons = labels.groupBy("component").agg(F.min("registro").alias("pessoa"), F.count(F.lit(1)).alias("tamanho"))
    return labels.join(persons, "component").select("registro", "pessoa", "tamanho")


def possible_duplicates(pacientes: DataFrame) -> DataFrame:
    """Pairs of patients of one municipality whose names are equal or one character apart.

    Case, accents and extra spaces don't matter; blank names take no part. Two
    names are one insertion, deletion or replacement apart only if they agree
    once a character is left out of either or both. So each distinct name of
    a municipality is keyed by itself and by what remains without each of its
    characters, names that share a key are compared, and only then do patients join.
    Keys and names meet as numbers, since each name has a key for every character.

    Returns (codigo_a, codigo_b, cod_municipio, diferenca), codigo_a being the
    smaller id and diferenca 0 for equal names, else 1. Each pair comes once.
    """
    name = F.regexp_replace(fold_full("nome_completo"), f"{WS_CLASS}+", " ")
    people = saved(pacientes.select("codigo", "cod_municipio", name.alias("name")).where(F.col("cod_municipio").isNotNull() & (F.col("name") != "")))
    names = saved(people.groupBy("cod_municipio", "name").agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.monotonically_increasing_id()))
    key = lambda text: F.xxhash64("cod_municipio", text)
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: key(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))))
    keyed = names.select("id", F.explode(F.array_distinct(F.array_append(without, key(F.col("name"))))).alias("key"))
    # Few names share a key, as they all are one character longer than the same text or that text, so a list of them is short.
    # Nearly every key is new, so nothing would be gained by making lists before the keys are sent.
    sharing = keyed.repartition("key").groupBy("key").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    meeting = sharing.select("ids", F.explode("ids").alias("id")).select("id", F.explode("ids").alias("with")).where("id < with").distinct()
    # Once written, their size is known, and if they are few the names needn't be shuffled to meet them.
    meeting = saved(meeting)
    near = (
        meeting.join(names.select("id", "cod_municipio", "name"), "id")
        .join(names.select(F.col("id").alias("with"), F.col("name").alias("other")), "with")
        .where(F.levenshtein("name", "other", 1) == 1)
        .select("cod_municipio", "name", "other", F.lit(1).alias("diferenca"))
    )
    alike = near.unionByName(names.where("n > 1").select("cod_municipio", "name", F.col("name").alias("other"), F.lit(0).alias("diferenca")))
    pairs = people.join(alike, ["cod_municipio", "name"]).join(people.select("cod_municipio", F.col("name").alias("other"), F.col("codigo").alias("_with")), ["cod_municipio", "other"])
    return pairs.where((F.col("codigo") < F.col("_with")) | ((F.col("diferenca") == 1) & (F.col("codigo") != F.col("_with")))).select(
        F.least("codigo", "_with").alias("codigo_a"), F.greatest("codigo", "_with").alias("codigo_b"), "cod_municipio", "diferenca"
    )


def patient_history(pacientes_raw: DataFrame) -> DataFrame:
    """The versions of each patient over all files: municipality, insurance and diagnosis, and when they held.

    Of rows received at the same time only the last by file and line counts. They
    are reduced to one before versions are told apart, so an id that fills a
    large part of the input doesn't fill one task. A version ends where the next
    one starts; the latest one has no end. A state may return later.
    """
    rows = pacientes_raw.select(
        repair_id("codigo", "pacientes").alias("codigo"),
        *ARRIVAL_ORDER,
        F.struct(
            parse_long("cod_municipio").alias("cod_municipio"),
            insurance_flag("convenio").alias("convenio"),
            F.upper(F.when(utrim("cid_10") != "", utrim("cid_10"))).alias("cid_10"),
        ).alias("state"),
    )
    in_time = Window.partitionBy("codigo").orderBy("recebido_em")
    before = F.lag(F.struct("state")).over(in_time)
    changes = latest_per_key(rows, ["codigo", "recebido_em"]).withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state")))
    return changes.select(
        "codigo",
        F.row_number().over(in_time).alias("versao"),
        "state.*",
        F.col("recebido_em").alias("valido_de"),
        F.lead("recebido_em").over(in_time).alias("valido_ate"),
    )
