"""Diagnosis catalog jobs: unknown codes, placeholder registration, rule variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.icd import classify


def unknown_icd_codes(pacientes_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Patient codes (as given, untrimmed) missing from the catalog, with row counts.

    Only rows with a CPF count; null and empty codes are ignored. Counting is
    combined map-side, and the catalog (bounded by the ICD-10 code space) is
    broadcast to the anti join.
    """
    used = (
        pacientes_raw.where(F.col("cpf").isNotNull() & F.col("cid_10").isNotNull() & (F.col("cid_10") != ""))
        .groupBy(F.col("cid_10").alias("codigo"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    return used.join(F.broadcast(catalog.select("codigo")), "codigo", "left_anti")


def placeholder_description(code: F.Column) -> F.Column:
    return F.concat(F.lit("CID (código "), code, F.lit(") - Criado Automaticamente"))


def placeholders(catalog: DataFrame, pacientes_raw: DataFrame) -> DataFrame:
    """A catalog row for each unknown code of at most 10 characters, with the loader rule's specialty."""
    unknown = unknown_icd_codes(pacientes_raw, catalog).where(F.length("codigo") <= 10)
    return unknown.select(
        "codigo",
        placeholder_description(F.col("codigo")).alias("descricao"),
        classify("codigo", "loader").alias("especialidade"),
    )


def register_unknown_icd(catalog: DataFrame, pacientes_raw: DataFrame) -> DataFrame:
    """The catalog, its rows unchanged, plus the placeholders for unknown codes. No code appears twice."""
    return catalog.select("codigo", "descricao", "especialidade").unionByName(placeholders(catalog, pacientes_raw))


def classify_codes(codes: DataFrame, col: str = "codigo") -> DataFrame:
    """Each distinct code with its specialty under the three rule variants."""
    d = codes.select(F.col(col).alias("codigo")).distinct()
    return d.select(
        "codigo",
        classify("codigo", "pipeline").alias("pipeline"),
        classify("codigo", "scored").alias("scored"),
        classify("codigo", "loader").alias("loader"),
    )
