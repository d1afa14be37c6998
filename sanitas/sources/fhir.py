"""FHIR Patient resources: reading JSON lines and flattening to patient columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.sources.files import decoded_name

FHIR_SCHEMA = (
    "resourceType string, id string, gender string, "
    "name array<struct<family:string,given:array<string>>>, "
    "identifier array<struct<system:string,value:string>>, "
    "managingOrganization struct<identifier:struct<value:string>>"
)


def flatten_patients(resources: DataFrame, keep: tuple[str, ...] = ("arquivo",)) -> DataFrame:
    """One row per resource whose resourceType is exactly 'Patient'.

    nome_completo: the first name entry's given names then family, single
    spaces, null parts left out (null when there is no name entry); genero:
    upper-cased first letter of gender (null when empty); cpf: value of the
    last identifier whose system is exactly 'cpf'; cod_municipio: the managing
    organisation's identifier value. No name cleaning is done here.
    """
    first = F.get(F.col("name"), 0)
    parts = F.concat(F.coalesce(first["given"], F.array().cast("array<string>")), F.array(first["family"]))
    cpfs = F.filter(F.col("identifier"), lambda x: x["system"] == "cpf")
    return resources.where(F.col("resourceType") == "Patient").select(
        *keep,
        F.col("id").alias("codigo"),
        F.when(F.size("name") > 0, F.array_join(parts, " ")).alias("nome_completo"),
        F.when(F.col("gender") != "", F.upper(F.substring("gender", 1, 1))).alias("genero"),
        F.when(F.size(cpfs) > 0, F.element_at(cpfs, -1)["value"]).alias("cpf"),
        F.col("managingOrganization.identifier.value").alias("cod_municipio"),
    )


def scan_fhir_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read resources from JSON-lines files, skipping invalid lines, plus the file name."""
    df = spark.read.schema(FHIR_SCHEMA).option("mode", "DROPMALFORMED").json(paths)
    return df.withColumn("arquivo", decoded_name(F.col("_metadata.file_name")))
