"""Reading the raw entity tables (Parquet, as the file readers hand them over)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.sources.files import CSV_HEADERS

RAW_TABLES = (
    "estados_raw",
    "municipios_raw",
    "cid10_planilha",
    "hospitais_raw",
    "medicos_raw",
    "pacientes_raw",
    "pacientes_fhir",
    "mensagens_hl7",
    "envios_pacientes",
)

# Raw table behind each stored entity.
ENTITY_TABLES = {
    "estados": "estados_raw",
    "municipios": "municipios_raw",
    "cid10": "cid10_planilha",
    "hospitais": "hospitais_raw",
    "medicos": "medicos_raw",
    "pacientes": "pacientes_raw",
}


def empty_raw(spark: SparkSession, entity: str) -> DataFrame:
    """The raw table of an entity for which no file came."""
    if entity == "cid10":
        return spark.createDataFrame([], "linha long, texto string")
    columns = ", ".join(f"{c} string" for c in CSV_HEADERS[entity].values())
    return spark.createDataFrame([], f"{columns}, arquivo string, linha long, recebido_em timestamp")


def read_table(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """``root/name.parquet`` (a file or a folder of part files).

    A table stored as one small file with a single row group is read by one
    task, leaving every other core idle through all the row-wise cleaning that
    follows. On a local master, ``spread`` deals such a scan round-robin over the
    cores. On a cluster, tables are never shuffled for this.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if spread and spark.sparkContext.master.startswith("local"):
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


class RawTables:
    """Lazy access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
