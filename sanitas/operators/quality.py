"""Data-quality jobs over typed entity rows and the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.operators.dedupe import winners_with_counts
from sanitas.operators.entities import EntityLoad


def row_constraint_violations(loads: list[EntityLoad]) -> DataFrame:
    """Every distinct source row (after the key and reference drops) that breaks
    a stored-table rule, with all its sorted reasons."""
    parts = []
    for load in loads:
        if "arquivo" not in load.typed.columns:
            continue
        bad = load.typed.where(F.col("_motivo") == "regra").select(
            F.lit(load.entity).alias("entidade"), "arquivo", "linha", F.col("_regras").alias("motivos")
        )
        parts.append(bad.dropDuplicates(["arquivo", "linha"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(loads: list[EntityLoad]) -> DataFrame:
    """Key values carried by more than one valid row, with the winning source row."""
    parts = []
    for load in loads:
        rows = load.passing
        key_sets = [load.keys] + load.extra_keys
        for keys in key_sets:
            key = keys[0]
            valid = rows.where(F.col(key).isNotNull())
            if load.entity == "cid10":
                valid = valid.withColumn("arquivo", F.lit(None).cast("string"))
            counted = winners_with_counts(valid, [key], load.order)
            parts.append(
                counted.where(F.col("ocorrencias") > 1).select(
                    F.lit(load.entity).alias("entidade"),
                    F.lit(key).alias("chave"),
                    F.col(key).cast("string").alias("valor"),
                    "ocorrencias",
                    "arquivo_vencedor",
                    "linha_vencedora",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (referencing table, column, referenced table, column) for the eight foreign keys.
FOREIGN_KEYS = [
    ("municipios", "codigo_uf", "estados", "codigo_uf"),
    ("hospitais", "municipio_id", "municipios", "codigo_ibge"),
    ("medicos", "municipio_id", "municipios", "codigo_ibge"),
    ("pacientes", "cod_municipio", "municipios", "codigo_ibge"),
    ("pacientes", "cid_10", "cid10", "codigo"),
    ("pacientes", "hospital_alocado_id", "hospitais", "codigo"),
    ("medico_hospital_associacao", "medico_id", "medicos", "codigo"),
    ("medico_hospital_associacao", "hospital_id", "hospitais", "codigo"),
]


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Referenced values missing from their target table, with referencing row counts.

    One pass over a table counts all its references per value, combined map-side,
    so only one row per distinct value meets the anti join.
    """

    def references(src: str) -> DataFrame:
        each = [
            F.struct(F.lit(f"{src}.{col}").alias("relacao"), F.lit(dst).alias("_alvo"), F.col(col).cast("string").alias("valor"))
            for table, col, dst, _ in FOREIGN_KEYS
            if table == src
        ]
        return tables[src].select(F.explode(F.array(*each)).alias("_r")).select("_r.*")

    sources = dict.fromkeys(src for src, _, _, _ in FOREIGN_KEYS)
    targets = dict.fromkeys((dst, col) for _, _, dst, col in FOREIGN_KEYS)
    used = reduce(DataFrame.unionByName, map(references, sources)).where(F.col("valor").isNotNull())
    known = reduce(DataFrame.unionByName, [tables[dst].select(F.lit(dst).alias("_alvo"), F.col(col).cast("string").alias("valor")) for dst, col in targets])
    counted = used.groupBy("relacao", "_alvo", "valor").agg(F.count(F.lit(1)).alias("linhas"))
    return counted.join(known, ["_alvo", "valor"], "left_anti").select("relacao", "valor", "linhas")
