"""Typing, cleaning and validating the raw entity tables.

Each ``type_*`` function keeps every raw row (exact copies included), types and
cleans its columns, and adds two audit columns:

* ``_regras``: every stored-table rule the row breaks, as sorted
  ``column:null`` / ``column:length`` / ``column:check`` tags;
* ``_motivo``: the first reason the row cannot be stored, in the order
  ``chave_invalida``, ``sem_cpf``, ``municipio_desconhecido``,
  ``sem_localizacao``, ``regra`` (null when the row may be stored).

:class:`EntityLoad` then keeps the latest row per key and derives the stored
table, the rejected rows and the quarantine counts from the same plan.

Municipalities, states and the diagnosis catalog are reference dimensions of
fixed size (about 5,700 places, 27 states and at most the ICD-10 code space),
so joins against them are broadcast; the entity tables are never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions.geo import point_wkt
from sanitas.functions.icd import classify, code_of_line, description_of_line
from sanitas.functions.ids import repair_id
from sanitas.functions.numbers import parse_double, parse_int, parse_long
from sanitas.functions.text import (
    clean_name,
    fhir_name_or_clean,
    insurance_flag,
    normalize_gender,
    split_specialties,
    utrim,
)
from sanitas.operators.dedupe import ARRIVAL_ORDER, latest_per_key
from sanitas.session import saved

PROVENANCE = ["arquivo", "linha", "recebido_em"]

STORED_COLUMNS = {
    "estados": ["codigo_uf", "uf", "nome"],
    "municipios": ["codigo_ibge", "nome", "codigo_uf", "latitude", "longitude", "localizacao"],
    "cid10": ["codigo", "descricao", "especialidade"],
    "hospitais": ["codigo", "nome", "municipio_id", "especialidades", "leitos_totais", "latitude", "longitude"],
    "medicos": ["codigo", "nome_completo", "especialidade", "municipio_id"],
    "pacientes": ["codigo", "cpf", "nome_completo", "genero", "cod_municipio", "bairro", "convenio", "cid_10"],
}
#: Why a row can't be stored, in the order in which reasons are looked for.
REASONS = ("nao_codigo", "chave_invalida", "sem_cpf", "municipio_desconhecido", "sem_localizacao", "regra")
KEYS = {
    "estados": ["codigo_uf"],
    "municipios": ["codigo_ibge"],
    "cid10": ["codigo"],
    "hospitais": ["codigo"],
    "medicos": ["codigo"],
    "pacientes": ["codigo"],
}


def _rules(*checks: tuple[Column, str]) -> Column:
    """Sorted tags of the rules a row breaks.

    The tags are put in order here and nulls are taken out as a set, since a function
    with a lambda would keep all that the conditions work out from being compiled.
    """
    tags = [F.when(cond, F.lit(tag)) for cond, tag in sorted(checks, key=lambda check: check[1])]
    return F.array_except(F.array(*tags), F.array(F.lit(None).cast("string")))


def _not_null(c: str) -> tuple[Column, str]:
    return F.col(c).isNull(), f"{c}:null"


def _max_len(c: str, n: int) -> tuple[Column, str]:
    return F.coalesce(F.length(c) > n, F.lit(False)), f"{c}:length"


def _first_reason(*steps: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in steps:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _finish(df: DataFrame, drops: Sequence[tuple[Column, str]]) -> DataFrame:
    """Attach ``_motivo``: the first drop step that applies, then any rule failure."""
    steps = list(drops) + [(F.size("_regras") > 0, "regra")]
    return df.withColumn("_motivo", _first_reason(*steps))


def municipality_points(municipios: DataFrame) -> DataFrame:
    """Stored municipalities as a small lookup: code, state and point."""
    return municipios.select(
        F.col("codigo_ibge").alias("_m_codigo"),
        F.col("codigo_uf").alias("_m_uf"),
        F.col("latitude").alias("_m_lat"),
        F.col("longitude").alias("_m_lon"),
    )


def type_states(raw: DataFrame) -> DataFrame:
    df = raw.select(
        parse_int("codigo_uf").alias("codigo_uf"),
        F.col("uf"),
        F.col("nome"),
        *PROVENANCE,
    )
    df = df.withColumn(
        "_regras", _rules(_not_null("uf"), _max_len("uf", 2), _not_null("nome"), _max_len("nome", 100))
    )
    return _finish(df, [(F.col("codigo_uf").isNull(), "chave_invalida")])


def type_municipalities(raw: DataFrame) -> DataFrame:
    df = raw.select(
        parse_long("codigo_ibge").alias("codigo_ibge"),
        F.col("nome"),
        parse_int("codigo_uf").alias("codigo_uf"),
        parse_double("latitude").alias("latitude"),
        parse_double("longitude").alias("longitude"),
        *PROVENANCE,
    )
    df = df.withColumn("localizacao", point_wkt("latitude", "longitude"))
    df = df.withColumn("_regras", _rules(_not_null("nome"), _max_len("nome", 255), _not_null("codigo_uf")))
    return _finish(df, [(F.col("codigo_ibge").isNull(), "chave_invalida")])


def type_icd_catalog(sheet: DataFrame) -> DataFrame:
    """Code lines of the catalog sheet's first column (``linha``, ``texto``).

    Non-code lines are kept with ``_motivo`` 'nao_codigo' so they can be counted.
    """
    code = code_of_line("texto")
    df = sheet.select(
        code.alias("codigo"),
        F.when(code.isNotNull(), description_of_line("texto")).alias("descricao"),
        F.col("linha"),
    )
    df = df.withColumn("especialidade", F.when(F.col("codigo").isNotNull(), classify("codigo", "pipeline")))
    df = df.withColumn("_regras", F.array().cast("array<string>"))
    return df.withColumn("_motivo", F.when(F.col("codigo").isNull(), F.lit("nao_codigo")))


def type_hospitals(raw: DataFrame, municipios: DataFrame) -> DataFrame:
    points = F.broadcast(municipality_points(municipios))
    df = raw.select(
        repair_id("codigo", "hospitais").alias("codigo"),
        F.col("nome"),
        parse_long("municipio_id").alias("municipio_id"),
        split_specialties("especialidades").alias("especialidades"),
        parse_int("leitos_totais").alias("leitos_totais"),
        *PROVENANCE,
    )
    df = df.join(points, df["municipio_id"] == points["_m_codigo"], "left")
    df = df.withColumn("latitude", F.col("_m_lat")).withColumn("longitude", F.col("_m_lon"))
    df = df.withColumn(
        "_regras",
        _rules(
            _not_null("nome"),
            _max_len("nome", 255),
            (F.coalesce(F.col("leitos_totais") < 0, F.lit(False)), "leitos_totais:check"),
        ),
    )
    df = _finish(
        df,
        [
            (F.col("municipio_id").isNull(), "chave_invalida"),
            (F.col("_m_codigo").isNull(), "municipio_desconhecido"),
            (F.col("latitude").isNull() | F.col("longitude").isNull(), "sem_localizacao"),
        ],
    )
    return df.drop("_m_codigo", "_m_uf", "_m_lat", "_m_lon")


def type_doctors(raw: DataFrame, municipios: DataFrame) -> DataFrame:
    points = F.broadcast(municipality_points(municipios))
    df = raw.select(
        repair_id("codigo", "medicos").alias("codigo"),
        clean_name("nome_completo").alias("nome_completo"),
        utrim("especialidade").alias("especialidade"),
        parse_long("municipio_id").alias("municipio_id"),
        *PROVENANCE,
    )
    df = df.join(points.select("_m_codigo"), df["municipio_id"] == points["_m_codigo"], "left")
    df = df.withColumn(
        "_regras",
        _rules(
            _not_null("especialidade"),
            _max_len("especialidade", 100),
            _not_null("nome_completo"),
            _max_len("nome_completo", 255),
        ),
    )
    df = _finish(
        df,
        [
            (F.col("municipio_id").isNull(), "chave_invalida"),
            (F.col("_m_codigo").isNull(), "municipio_desconhecido"),
        ],
    )
    return df.drop("_m_codigo")


def type_patients(raw: DataFrame, municipios: DataFrame, catalog: DataFrame, require_cpf: bool = True) -> DataFrame:
    """Clean patient rows; unknown municipality or diagnosis codes become null.

    With ``require_cpf`` (the default) rows without a CPF are marked 'sem_cpf'.
    Extra columns of ``raw`` beyond the canonical ones (such as ``origem``) are kept.
    """
    known_munis = F.broadcast(municipios.select(F.col("codigo_ibge").alias("_m_codigo")))
    known_codes = F.broadcast(catalog.select(F.col("codigo").alias("_c_codigo")))
    extra = [c for c in raw.columns if c not in STORED_COLUMNS["pacientes"] + PROVENANCE + ["fonte"]]
    df = raw.select(
        repair_id("codigo", "pacientes").alias("codigo"),
        F.col("cpf"),
        fhir_name_or_clean("nome_completo").alias("nome_completo"),
        F.col("nome_completo").alias("_name"),
        normalize_gender("genero").alias("genero"),
        parse_long("cod_municipio").alias("_cod_municipio"),
        F.col("bairro"),
        insurance_flag("convenio").alias("convenio"),
        F.col("cid_10").alias("_cid_10"),
        *PROVENANCE,
        *extra,
    )
    df = df.join(known_munis, df["_cod_municipio"] == known_munis["_m_codigo"], "left")
    df = df.join(known_codes, df["_cid_10"] == known_codes["_c_codigo"], "left")
    df = df.withColumn("cod_municipio", F.col("_m_codigo")).withColumn("cid_10", F.col("_c_codigo"))
    df = df.drop("_m_codigo", "_c_codigo", "_cod_municipio", "_cid_10")
    # Cleaning makes no name null, nor longer unless it came as a list, so most are judged as they came. A filter
    # on the reasons, which Spark applies before the columns are made, then doesn't clean each name once more.
    may_be_long = (F.length("_name") > 255) | F.col("_name").contains("[")
    too_long, tag = _max_len("nome_completo", 255)
    df = df.withColumn(
        "_regras",
        _rules(
            (F.coalesce(~F.col("genero").isin("M", "F"), F.lit(False)), "genero:check"),
            _max_len("cpf", 11),
            (F.col("_name").isNull(), "nome_completo:null"),
            (may_be_long & too_long, tag),
            _max_len("bairro", 150),
        ),
    )
    drops = [(F.col("cpf").isNull(), "sem_cpf")] if require_cpf else []
    return _finish(df.drop("_name"), drops)


@dataclass
class EntityLoad:
    """One entity's typed rows and everything derived from them.

    ``typed`` holds every raw row with ``_motivo``/``_regras``; ``stored`` is one
    row per key after the latest-arrival rule (patients are also made unique
    per CPF); ``rejected`` lists every distinct source row that was not stored,
    with its reason and how many raw copies it had.
    """

    entity: str
    typed: DataFrame
    keys: list[str]
    order: tuple[str, ...] = ARRIVAL_ORDER
    extra_keys: list[list[str]] = field(default_factory=list)
    _stored: DataFrame | None = None

    @property
    def passing(self) -> DataFrame:
        return self.typed.where(F.col("_motivo").isNull()).drop("_motivo", "_regras")

    @property
    def stored_full(self) -> DataFrame:
        """Stored rows with their provenance columns."""
        if self._stored is None:
            df = latest_per_key(self.passing, self.keys, self.order)
            for k in self.extra_keys:
                nulls = df.where(F.col(k[0]).isNull())
                df = latest_per_key(df.where(F.col(k[0]).isNotNull()), k, self.order).unionByName(nulls)
            self._stored = df
        return self._stored

    def keep_stored(self) -> None:
        """Write the stored rows once, for jobs that need them both for their table and to tell what was refused."""
        self._stored = saved(self.stored_full)

    @property
    def stored(self) -> DataFrame:
        return self.stored_full.select(*STORED_COLUMNS[self.entity])

    @property
    def rejected(self) -> DataFrame:
        prov = [c for c in ("origem", "arquivo", "linha") if c in self.typed.columns]
        # Reasons are compared by their place in the list, as numbers are cheaper to aggregate than text.
        reasons = F.array(*[F.lit(r) for r in REASONS])
        rows = self.typed.select(*prov, F.array_position(reasons, F.col("_motivo")).alias("_reason"), F.lit(0).alias("_won"))
        won = self.stored_full.select(*prov, F.lit(None).cast("long").alias("_reason"), F.lit(1).alias("_won"))
        counted = rows.unionByName(won).groupBy(*prov).agg(
            F.count_if(F.col("_won") == 0).alias("copias"), F.min("_reason").alias("_reason"), F.max("_won").alias("_won")
        )
        copies = F.when(F.col("_reason").isNull(), F.col("copias") - F.col("_won")).otherwise(F.col("copias"))
        reason = F.coalesce(F.get(reasons, F.col("_reason").cast("int") - 1), F.lit("repetida"))
        out = counted.withColumn("copias", copies).where("copias > 0")
        return out.select(F.lit(self.entity).alias("entidade"), *prov, reason.alias("motivo"), "copias")

    def quarantine_counts(self) -> DataFrame:
        """Raw rows not stored, per first reason: (entidade, motivo, linhas)."""
        reasons = self.typed.where(F.col("_motivo").isNotNull()).select("_motivo", F.lit(1).alias("_n"))
        repeats = self.passing.select(F.lit("repetida").alias("_motivo"), F.lit(1).alias("_n")).unionByName(
            self.stored_full.select(F.lit("repetida").alias("_motivo"), F.lit(-1).alias("_n"))
        )
        counts = reasons.unionByName(repeats).groupBy("_motivo").agg(F.sum("_n").cast("long").alias("linhas"))
        return counts.where(F.col("linhas") > 0).select(
            F.lit(self.entity).alias("entidade"), F.col("_motivo").alias("motivo"), "linhas"
        )
