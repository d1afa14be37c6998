"""Batch jobs, each a function of (spark, folder of raw tables) returning a DataFrame.

These are the entry points a scheduler or notebook calls. Every job reads the
raw entity tables from ``root`` (``<root>/<table>.parquet``) and derives what
it needs from them through :class:`~sanitas.plans.model.HealthModel`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.text import decode_array
from sanitas.operators import allocation, catalog, entities, quality, records, sites, surveillance
from sanitas.operators.entities import EntityLoad
from sanitas.plans import etl, reports
from sanitas.plans import store as stored
from sanitas.plans.model import HealthModel
from sanitas.session import checkpoint_dir, saved
from sanitas.sources import fhir, files, hl7, manifest, uploads, workbook


#: Parts that the doctors of one city are dealt over where they meet its hospitals.
CITY_PARTS = 32


def _model(spark: SparkSession, root: str, **kw) -> HealthModel:
    return HealthModel.from_folder(spark, root, **kw)


# ------------------------------------------------------------------ loads


# Each load writes the stored table and, beside it, the refused rows with their
# reason to ``store`` (by default a new one in the shared checkpoint folder),
# logs the counts, and returns the stored table.


def new_store(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/store-{uuid.uuid4().hex}"


def load_states(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Stored states: typed, one row per state code."""
    return etl.load_entity(_model(spark, root), "estados", store or new_store(spark), strict)


def load_municipalities(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Stored municipalities: numeric keys, parsed points, WKT location."""
    return etl.load_entity(_model(spark, root), "municipios", store or new_store(spark), strict)


def load_icd_catalog(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Stored diagnosis catalog from the code sheet, with each code's specialty."""
    return etl.load_entity(_model(spark, root), "cid10", store or new_store(spark), strict)


def load_hospitals(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Stored hospitals: repaired ids, located municipality, specialty list, beds."""
    return etl.load_entity(_model(spark, root), "hospitais", store or new_store(spark), strict)


def load_doctors(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Stored doctors: repaired ids, cleaned names, trimmed specialty, known municipality."""
    return etl.load_entity(_model(spark, root), "medicos", store or new_store(spark), strict)


def load_patients(spark: SparkSession, root: str, store: str | None = None, strict: bool = False) -> DataFrame:
    """Stored patients: cleaned, unique per id and CPF, with their allocated hospital."""
    return etl.load_entity(_model(spark, root), "pacientes", store or new_store(spark), strict)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows not stored, per entity and first reason."""
    return _model(spark, root).quarantine_report()


def patient_load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, dropped for missing CPF, rejected, stored and placed."""
    m = _model(spark, root)
    typed = m.pacientes_load.typed.select(F.col("_motivo"), F.lit(1).alias("_raw"), F.lit(0).alias("_kept"), F.lit(0).alias("_placed"))
    stored = m.pacientes.select(
        F.lit(None).cast("string").alias("_motivo"),
        F.lit(0).alias("_raw"),
        F.lit(1).alias("_kept"),
        F.when(F.col("hospital_alocado_id").isNotNull(), 1).otherwise(0).alias("_placed"),
    )
    u = typed.unionByName(stored)
    agg = u.agg(
        F.sum("_raw").cast("long").alias("lidas"),
        F.count_if(F.col("_motivo") == "sem_cpf").alias("sem_cpf"),
        F.sum("_kept").cast("long").alias("mantidas"),
        F.sum("_placed").cast("long").alias("alocadas"),
    )
    return agg.select(
        "lidas",
        "sem_cpf",
        (F.col("lidas") - F.col("sem_cpf") - F.col("mantidas")).alias("rejeitadas"),
        "mantidas",
        "alocadas",
        F.when(F.col("mantidas") > 0, F.lit(100.0) * F.col("alocadas") / F.col("mantidas")).otherwise(F.lit(0.0)).alias("pct_alocadas"),
    )


def load_patients_all_sources(spark: SparkSession, root: str, exigir_cpf: bool = True, store: str | None = None, strict: bool = False) -> DataFrame:
    """Patients from tabular files, FHIR resources and HL7 messages, cleaned together."""
    return etl.load_all_sources(_model(spark, root), store or new_store(spark), exigir_cpf, strict)


# ------------------------------------------------------------- allocation


def allocate_patients_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Each stored patient's nearest hospital treating the diagnosis."""
    return _model(spark, root).pacientes.select("codigo", "hospital_alocado_id")


def allocate_doctors_tiered(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The doctor-hospital link table by four tiers of place and specialty, written to ``store``."""
    m = _model(spark, root)
    return etl.write_links(m.medicos, m.hospitais, m.municipios, store or new_store(spark))


def eligible_doctors(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return allocation.eligible_doctors(m.medicos, m.municipios)


def eligible_hospitals(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return allocation.eligible_hospitals(m.hospitais, m.municipios)


def doctor_allocation_stats(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return allocation.doctor_allocation_stats(m.links, allocation.eligible_doctors(m.medicos, m.municipios))


def radius_join(spark: SparkSession, root: str, km: float = 30.0) -> DataFrame:
    """Doctor-hospital pairs whose municipalities lie within ``km``."""
    m = _model(spark, root)
    pts = m.municipios.select(F.col("codigo_ibge").alias("_m"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    d = m.medicos.select(F.col("codigo").alias("medico_id"), F.col("municipio_id").alias("_dm"))
    h = m.hospitais.select(F.col("codigo").alias("hospital_id"), F.col("municipio_id").alias("_hm"))
    dm = d.select("_dm").distinct().join(F.broadcast(pts.toDF("_dm", "_dlat", "_dlon")), "_dm")
    hm = h.select("_hm").distinct().join(F.broadcast(pts.toDF("_hm", "_hlat", "_hlon")), "_hm")
    pairs = allocation.municipality_pairs(dm, hm, km)
    # All doctors and hospitals of a city meet on one key. Dealing the doctors
    # over parts, each with all the hospitals, splits the largest city.
    h = h.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CITY_PARTS - 1))))
    near = d.join(pairs, "_dm").withColumn("_part", F.pmod(F.xxhash64("medico_id"), F.lit(CITY_PARTS)).cast("int"))
    return near.join(h, ["_hm", "_part"]).select("medico_id", "hospital_id", "distance_km")


def hospitals_with_specialty(spark: SparkSession, root: str, especialidade: str = "Clínica Geral") -> DataFrame:
    return allocation.hospitals_with_specialty(_model(spark, root).hospitais, especialidade)


def rank_hospitals_for_patients(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return allocation.rank_hospitals_for_patients(m.unplaced_patients, m.hospitais, m.municipios)


def allocate_patients_scored(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return allocation.allocate_patients_scored(m.unplaced_patients, m.hospitais, m.municipios)


def patient_allocation_stats(spark: SparkSession, root: str) -> DataFrame:
    return allocation.patient_allocation_stats(allocate_patients_scored(spark, root))


def unplaced_patients_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.unplaced_patients_by_specialty(allocate_patients_scored(spark, root))


def allocate_patients_capacity(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return allocation.allocate_patients_capacity(m.patients_with("cid_10", "cod_municipio"), m.hospitais, m.municipios)


# ---------------------------------------------------------------- reports


def kpi_counts(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.kpi_counts(m.unplaced_patients, m.medicos, m.hospitais)


def patients_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return reports.patients_by_gender(_model(spark, root).unplaced_patients)


def patients_by_insurance(spark: SparkSession, root: str) -> DataFrame:
    return reports.patients_by_insurance(_model(spark, root).unplaced_patients)


def insured_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.insured_share(_model(spark, root).unplaced_patients)


def hospital_occupancy(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.hospital_occupancy(m.hospitais, m.pacientes)


def occupancy_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    occ = reports.hospital_occupancy(m.hospitais, m.pacientes)
    return reports.occupancy_by_state(occ, m.hospitais, m.municipios, m.estados)


def doctor_workload_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.doctor_workload_histogram(_model(spark, root).links)


def hospital_locations(spark: SparkSession, root: str) -> DataFrame:
    return reports.hospital_locations(_model(spark, root).hospitais)


def hospital_centroid(spark: SparkSession, root: str) -> DataFrame:
    return reports.hospital_centroid(reports.hospital_locations(_model(spark, root).hospitais))


def top_diagnoses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    m = _model(spark, root)
    return reports.top_diagnoses(m.unplaced_patients, m.cid10, k)


def report_doctor_allocations(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.report_doctor_allocations(m.links, m.medicos, m.hospitais, m.municipios)


def report_patient_allocations(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.report_patient_allocations(m.pacientes, m.hospitais, m.municipios)


def list_entities(spark: SparkSession, root: str, entidade: str = "hospitais") -> DataFrame:
    return reports.list_entities(_model(spark, root).table(entidade), entidade)


def search_entities(spark: SparkSession, root: str, entidade: str = "medicos", termo: str = "an") -> DataFrame:
    return reports.search_entities(_model(spark, root).table(entidade), entidade, termo)


def staff_per_hospital(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.staff_per_hospital(m.hospitais, m.links, m.medicos, m.pacientes)


def diagnoses_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.diagnoses_by_state(m.unplaced_patients, m.municipios)


def insurance_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return reports.insurance_by_municipality(_model(spark, root).unplaced_patients)


def distance_to_care_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.distance_to_care_by_state(m.pacientes, m.hospitais, m.municipios)


def specialty_gap_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.specialty_gap_by_municipality(m.unplaced_patients, m.hospitais, m.municipios)


def plan_hospital_sites(spark: SparkSession, root: str, n: int = 10, km: float = 50.0) -> DataFrame:
    """The municipalities whose new hospitals would reach most patients without their specialty nearby."""
    m = _model(spark, root)
    gaps = reports.specialty_gap_by_municipality(m.unplaced_patients, m.hospitais, m.municipios, km)
    return sites.plan_sites(gaps.where("hospitais_50km = 0"), m.municipios, n, km)


def approx_distance_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.approx_distance_quantiles_by_state(m.pacientes, m.hospitais, m.municipios)


def approx_top_diagnoses_by_state(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return reports.approx_top_diagnoses_by_state(m.unplaced_patients, m.municipios)


def approx_distinct_patients_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_patients_by_municipality(_model(spark, root).raw["pacientes_raw"])


# ------------------------------------------------------------ data quality


def check_row_constraints(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return quality.row_constraint_violations(m.loads())


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return quality.duplicate_keys(m.loads())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    m.use_stored("medicos", saved(m.medicos))  # read as a source, as a target and for the links
    return quality.foreign_key_orphans({t: m.table(t) for t in HealthModel.STORED_TABLES})


def unknown_icd_codes(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return catalog.unknown_icd_codes(m.raw["pacientes_raw"], m.cid10)


def register_unknown_icd(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return catalog.register_unknown_icd(m.cid10, m.raw["pacientes_raw"])


def classify_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return catalog.classify_codes(m.raw["pacientes_raw"], "cid_10")


def repair_ids(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return records.repaired_ids(m.raw["hospitais_raw"], m.raw["medicos_raw"], m.raw["pacientes_raw"])


# ---------------------------------------------------------------- persons


def deduplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    return records.deduplicate_patients(_model(spark, root).raw["pacientes_raw"])


def link_patient_records(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    fp = fhir.flatten_patients(m.raw["pacientes_fhir"], keep=("arquivo", "linha"))
    hp = hl7.patients_from_messages(hl7.split_messages(m.raw["mensagens_hl7"]))
    return records.link_patient_records(m.raw["pacientes_raw"], fp, hp)


def find_possible_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Patients probably registered twice under different ids, for a clerk to review.

    Loaded and uploaded patients are compared together; where both have an id,
    the uploaded record counts.
    """
    m = _model(spark, root)
    sent = saved(uploads.read_uploads(m.raw["envios_pacientes"], "pacientes"))
    uploaded = saved(EntityLoad("pacientes", entities.type_patients(sent, m.municipios, m.cid10), ["codigo"], extra_keys=[["cpf"]]).stored.select("codigo", "nome_completo", "cod_municipio"))
    others = m.patients_with("nome_completo", "cod_municipio").join(uploaded.select("codigo"), "codigo", "left_anti")
    return records.possible_duplicates(others.unionByName(uploaded))


def track_patient_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each patient's municipality, insurance or diagnosis changed."""
    return records.patient_history(_model(spark, root).raw["pacientes_raw"])


# -------------------------------------------------------------------- HL7


def detect_diagnosis_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a diagnosis is unusually frequent in a state."""
    return surveillance.detect_outbreaks(surveillance.diagnosis_cases(_model(spark, root).raw["mensagens_hl7"]))


def scan_hl7_messages(spark: SparkSession, root: str) -> DataFrame:
    return hl7.split_messages(_model(spark, root).raw["mensagens_hl7"])


def hl7_patients(spark: SparkSession, root: str) -> DataFrame:
    return hl7.patients_from_messages(hl7.split_messages(_model(spark, root).raw["mensagens_hl7"]))



# ------------------------------------------------------------ entity files


def scan_csv_entities(spark: SparkSession, folder: str, entity: str = "pacientes") -> DataFrame:
    """Headed CSV files of one entity as all-text canonical columns plus arquivo."""
    return files.read_csv_entities(spark, folder, entity)


def scan_jsonl_entities(spark: SparkSession, folder: str, entity: str = "pacientes") -> DataFrame:
    """JSON Lines files of one entity as all-text canonical columns plus arquivo."""
    return files.read_jsonl_entities(spark, folder, entity)


def scan_excel_entities(spark: SparkSession, folder: str, entity: str = "pacientes") -> DataFrame:
    """The first sheet of each workbook of one entity as all-text canonical columns plus arquivo."""
    return workbook.read_excel_entities(spark, folder, entity)


def scan_xml_entities(spark: SparkSession, folder: str, entity: str = "pacientes") -> DataFrame:
    """XML files of one entity, one row per complete record element."""
    return files.read_xml_entities(spark, folder, entity)


def scan_fhir_patients(spark: SparkSession, folder: str) -> DataFrame:
    """FHIR Patient resources (JSON lines) flattened to patient columns."""
    return fhir.flatten_patients(fhir.scan_fhir_files(spark, folder))


def decode_specialty_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Each specialty text of the raw hospitals as a list, as doctor placement
    (``medicos``) and patient placement (``pacientes``) read exported arrays."""
    texts = _model(spark, root).raw["hospitais_raw"].select("especialidades").distinct()
    return texts.select("especialidades", decode_array("especialidades").alias("medicos"), decode_array("especialidades", braced_only=True).alias("pacientes"))


# ------------------------------------------------------------------ SQL

# Insured patients per state, a typical dashboard question over the stored tables.
INSURED_BY_STATE_SQL = """
SELECT e.uf, e.nome AS estado, count(*) AS pacientes
FROM pacientes p
JOIN municipios m ON p.cod_municipio = m.codigo_ibge
JOIN estados e ON m.codigo_uf = e.codigo_uf
WHERE p.convenio = :convenio
GROUP BY e.uf, e.nome
ORDER BY pacientes DESC, e.uf
"""


def query_tables(spark: SparkSession, root: str, sql: str = INSURED_BY_STATE_SQL, args: dict | None = None) -> DataFrame:
    """Caller SQL, with bound parameters, over the seven stored tables."""
    m = _model(spark, root)
    # Only tables whose name occurs in the text are built.
    tables = {name: m.table(name) for name in m.STORED_TABLES if name in sql.lower()}
    return stored.query_tables(spark, tables, sql, {"convenio": True} if args is None and sql is INSURED_BY_STATE_SQL else args)


def ingest_manifest(spark: SparkSession, folder: str, manifest_path: str) -> DataFrame:
    """Read every file the manifest lists into its entity's table, whatever its
    format, and count the records each file gave (entidade, arquivo, linhas)."""
    return manifest.ingest_manifest(spark, folder, manifest_path)
