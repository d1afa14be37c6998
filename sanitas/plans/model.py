"""The stored tables, derived lazily from raw tables.

:class:`HealthModel` wires the entity loads together in dependency order
(states, municipalities, catalog, hospitals, doctors, patients, links). Every
property is a lazy DataFrame plan; nothing is computed until a caller acts on
it, and Catalyst prunes what a given report does not need.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.operators import allocation, entities
from sanitas.operators.dedupe import ARRIVAL_ORDER
from sanitas.operators.entities import PROVENANCE, EntityLoad
from sanitas.session import materialize
from sanitas.sources import fhir, hl7
from sanitas.sources.tables import ENTITY_TABLES, RawTables


class HealthModel:
    """``raw`` maps raw table names to DataFrames."""

    def __init__(self, raw: RawTables | Mapping[str, DataFrame], unknown_icd: str = "null", materialize_dimensions: bool = True, spark: SparkSession | None = None):
        self.raw = raw
        self.materialize_dimensions = materialize_dimensions
        self.spark: SparkSession = spark or raw.spark
        if unknown_icd not in ("null", "register"):
            raise ValueError("unknown_icd must be 'null' or 'register'")
        self.unknown_icd = unknown_icd

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> "HealthModel":
        return cls(RawTables(spark, root), **kw)

    # -------------------------------------------------------------- loads

    @cached_property
    def estados_load(self) -> EntityLoad:
        return EntityLoad("estados", entities.type_states(self.raw["estados_raw"]), ["codigo_uf"])

    @cached_property
    def municipios_load(self) -> EntityLoad:
        return EntityLoad("municipios", entities.type_municipalities(self.raw["municipios_raw"]), ["codigo_ibge"])

    @cached_property
    def cid10_load(self) -> EntityLoad:
        return EntityLoad("cid10", entities.type_icd_catalog(self.raw["cid10_planilha"]), ["codigo"], order=("linha",))

    @cached_property
    def hospitais_load(self) -> EntityLoad:
        return EntityLoad("hospitais", entities.type_hospitals(self.raw["hospitais_raw"], self.municipios), ["codigo"])

    @cached_property
    def medicos_load(self) -> EntityLoad:
        return EntityLoad("medicos", entities.type_doctors(self.raw["medicos_raw"], self.municipios), ["codigo"])

    @cached_property
    def pacientes_load(self) -> EntityLoad:
        typed = entities.type_patients(self.raw["pacientes_raw"], self.municipios, self.catalog_for_patients)
        return EntityLoad("pacientes", typed, ["codigo"], extra_keys=[["cpf"]])

    def all_sources_load(self, require_cpf: bool = True) -> EntityLoad:
        """Patients from tabular files, FHIR resources and HL7 messages under one set of rules; ``origem`` tells which."""
        raw = self.raw["pacientes_raw"].drop("fonte").withColumn("origem", F.lit("arquivo"))
        resources = fhir.flatten_patients(self.raw["pacientes_fhir"], keep=PROVENANCE).withColumn("origem", F.lit("fhir"))
        messages = hl7.split_messages(self.raw["mensagens_hl7"], keep=("arquivo", "recebido_em"))
        admitted = hl7.patients_from_messages(messages, keep=("arquivo", "mensagem", "recebido_em"))
        admitted = admitted.withColumn("linha", F.col("mensagem").cast("long")).drop("mensagem").withColumn("origem", F.lit("hl7"))
        union = raw.unionByName(resources, allowMissingColumns=True).unionByName(admitted, allowMissingColumns=True)
        typed = entities.type_patients(union, self.municipios, self.catalog_for_patients, require_cpf=require_cpf)
        return EntityLoad("pacientes", typed, ["codigo"], extra_keys=[["cpf"]])

    # ------------------------------------------------------------- tables

    # Reference dimensions and hospitals are small next to patients and are
    # read by nearly every job: each is materialised once per model, which
    # also keeps the plans built on top of them short.

    @cached_property
    def estados(self) -> DataFrame:
        return self._keep(self.estados_load.stored)

    @cached_property
    def municipios(self) -> DataFrame:
        return self._keep(self.municipios_load.stored)

    @cached_property
    def cid10(self) -> DataFrame:
        return self._keep(self.cid10_load.stored)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialize_dimensions else df

    @property
    def catalog_for_patients(self) -> DataFrame:
        """The catalog patients are checked against: the stored catalog, or the
        catalog extended with placeholders for unknown codes."""
        if self.unknown_icd == "register":
            from sanitas.operators.catalog import register_unknown_icd

            return register_unknown_icd(self.cid10, self.raw["pacientes_raw"])
        return self.cid10

    @cached_property
    def hospitais(self) -> DataFrame:
        return self._keep(self.hospitais_load.stored)

    @cached_property
    def medicos(self) -> DataFrame:
        return self.medicos_load.stored

    @property
    def unplaced_patients(self) -> DataFrame:
        """Stored patients without a hospital, for jobs that don't need the nearest-hospital search."""
        return self.pacientes_load.stored

    def patients_with(self, *columns: str) -> DataFrame:
        """Stored patients without a hospital: their id and only these columns, so that picking the stored rows sends no others."""
        typed = self.pacientes_load.typed.select("codigo", "cpf", *ARRIVAL_ORDER, *columns, "_motivo", "_regras")
        return EntityLoad("pacientes", typed, ["codigo"], extra_keys=[["cpf"]]).stored_full.select("codigo", *columns)

    @cached_property
    def pacientes(self) -> DataFrame:
        """Stored patients with their nearest-hospital allocation."""
        return self.placed(self.unplaced_patients).select(*entities.STORED_COLUMNS["pacientes"], "hospital_alocado_id")

    def placed(self, patients: DataFrame) -> DataFrame:
        """Patients with their nearest hospital, in ``hospital_alocado_id``."""
        return allocation.allocate_patients_nearest(patients, self.hospitais, self.municipios)

    @cached_property
    def links(self) -> DataFrame:
        """The doctor-hospital link table (tiered allocation)."""
        return allocation.allocate_doctors_tiered(self.medicos, self.hospitais, self.municipios)

    def table(self, name: str) -> DataFrame:
        tables = {
            "estados": lambda: self.estados,
            "municipios": lambda: self.municipios,
            "cid10": lambda: self.cid10,
            "hospitais": lambda: self.hospitais,
            "medicos": lambda: self.medicos,
            "pacientes": lambda: self.pacientes,
            "medico_hospital_associacao": lambda: self.links,
        }
        if name not in tables:
            raise KeyError(f"unknown stored table {name!r}")
        return tables[name]()

    STORED_TABLES = ("estados", "municipios", "cid10", "hospitais", "medicos", "pacientes", "medico_hospital_associacao")

    def use_stored(self, name: str, table: DataFrame) -> None:
        """Build later tables on this stored table instead of loading it from its raw one."""
        setattr(self, name, table)

    def load(self, name: str) -> EntityLoad:
        return getattr(self, f"{name}_load")

    def loads(self) -> list[EntityLoad]:
        return [self.load(name) for name in ENTITY_TABLES]

    def quarantine_report(self) -> DataFrame:
        """Raw rows that did not reach the stored tables, per entity and first reason."""
        parts = [load.quarantine_counts() for load in self.loads()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
