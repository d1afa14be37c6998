"""Where new hospitals would bring care to the most people who lack it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.allocation import municipality_pairs
from sanitas.session import saved


def plan_sites(lacking: DataFrame, municipios: DataFrame, n: int = 10, km: float = 50.0) -> DataFrame:
    """Choose up to ``n`` municipalities for new hospitals, one after another.

    ``lacking`` has cod_municipio and pacientes: how many people there lack care.
    Each time the place that reaches most of those still lacking it within
    ``km`` is chosen, the smallest code among equals. Places without a point
    neither get a hospital nor are reached by one. Distances are computed once
    per pair of places; each choice is then one small aggregate.

    Returns ordem (from 1), codigo_ibge, nome, latitude, longitude,
    pacientes_atendidos (newly reached) and pacientes_restantes (still lacking).
    """
    located = municipios.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    demand = saved(
        lacking.groupBy(F.col("cod_municipio").alias("_hm"))
        .agg(F.sum("pacientes").cast("long").alias("pacientes"))
        .join(located.select(F.col("codigo_ibge").alias("_hm"), F.col("latitude").alias("_hlat"), F.col("longitude").alias("_hlon")), "_hm")
    )
    sites = located.select(F.col("codigo_ibge").alias("_dm"), F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))
    reach = saved(municipality_pairs(sites, demand.drop("pacientes"), km).join(demand.select("_hm", "pacientes"), "_hm").select("_dm", "_hm", "pacientes"))
    left = demand.agg(F.sum("pacientes")).first()[0] or 0
    chosen: list[tuple[int, int, int, int]] = []
    while left and len(chosen) < n:
        reached = reach.where(F.col("_dm").isin([code for _, code, _, _ in chosen])).select("_hm")
        best = reach.join(reached, "_hm", "left_anti").groupBy("_dm").agg(F.sum("pacientes").alias("gain")).orderBy(F.desc("gain"), "_dm").first()
        left -= best.gain
        chosen.append((len(chosen) + 1, best._dm, best.gain, left))
    plan = demand.sparkSession.createDataFrame(chosen, "ordem int, codigo_ibge long, pacientes_atendidos long, pacientes_restantes long")
    return plan.join(municipios, "codigo_ibge").select("ordem", "codigo_ibge", "nome", "latitude", "longitude", "pacientes_atendidos", "pacientes_restantes")
