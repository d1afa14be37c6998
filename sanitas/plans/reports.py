"""Reports over the stored tables.

Each report is a function of DataFrames returning a DataFrame. Patient-level
inputs are aggregated before they meet another table (counts per hospital,
per municipality, per code), so joins see one row per key instead of one row
per patient, and hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.geo import haversine_km, point_wkt
from sanitas.functions.icd import classify
from sanitas.functions.text import fold_full, fold_list
from sanitas.operators.allocation import FOLDED_SPECIALTIES, municipality_pairs, nearest_specialists

GENDER_LABELS = {"M": "Masculino", "F": "Feminino"}
UNSPECIFIED_GENDER = "Não especificado"


def kpi_counts(pacientes: DataFrame, medicos: DataFrame, hospitais: DataFrame) -> DataFrame:
    """total_pacientes, total_medicos, total_hospitais: rows with a non-null codigo."""
    tagged = (
        pacientes.select(F.lit("p").alias("_t"), "codigo")
        .unionByName(medicos.select(F.lit("m").alias("_t"), "codigo"))
        .unionByName(hospitais.select(F.lit("h").alias("_t"), "codigo"))
    )
    has = F.col("codigo").isNotNull()
    return tagged.agg(
        F.count_if(has & (F.col("_t") == "p")).alias("total_pacientes"),
        F.count_if(has & (F.col("_t") == "m")).alias("total_medicos"),
        F.count_if(has & (F.col("_t") == "h")).alias("total_hospitais"),
    )


def patients_by_gender(pacientes: DataFrame) -> DataFrame:
    counts = pacientes.groupBy("genero").agg(F.count(F.lit(1)).alias("total"))
    label = F.when(F.col("genero") == "M", F.lit(GENDER_LABELS["M"])).when(F.col("genero") == "F", F.lit(GENDER_LABELS["F"])).otherwise(F.lit(UNSPECIFIED_GENDER))
    return counts.groupBy(label.alias("genero")).agg(F.sum("total").cast("long").alias("total"))


def patients_by_insurance(pacientes: DataFrame) -> DataFrame:
    return pacientes.groupBy("convenio").agg(F.count(F.lit(1)).alias("total"))


def insured_share(pacientes: DataFrame) -> DataFrame:
    """Share of patients with insurance (null without patients)."""
    return pacientes.agg(F.try_divide(F.count_if(F.col("convenio")).cast("double"), F.count(F.lit(1))).alias("pct_convenio"))


def hospital_occupancy(hospitais: DataFrame, pacientes: DataFrame) -> DataFrame:
    """Every hospital with its location, beds, allocated patients and occupancy rate."""
    load = pacientes.where(F.col("hospital_alocado_id").isNotNull()).groupBy(F.col("hospital_alocado_id").alias("codigo")).agg(
        F.count(F.lit(1)).alias("leitos_ocupados")
    )
    return occupancy_of_counts(hospitais, load)


def occupancy_of_counts(hospitais: DataFrame, load: DataFrame) -> DataFrame:
    """As :func:`hospital_occupancy`, from the allocated patients per hospital (codigo, leitos_ocupados)."""
    h = hospitais.select("codigo", "nome", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.coalesce("leitos_totais", F.lit(0)).alias("leitos_totais"))
    out = h.join(load, "codigo", "left").withColumn("leitos_ocupados", F.coalesce("leitos_ocupados", F.lit(0)).cast("long"))
    rate = F.when(F.col("leitos_totais") > 0, F.col("leitos_ocupados") / F.col("leitos_totais")).otherwise(F.lit(0.0))
    return out.select("codigo", "nome", "lat", "lon", F.col("leitos_totais").cast("int").alias("leitos_totais"), "leitos_ocupados", rate.alias("taxa_ocupacao"))


def occupancy_by_state(occupancy: DataFrame, hospitais: DataFrame, municipios: DataFrame, estados: DataFrame) -> DataFrame:
    """Hospitals, beds, patients and occupancy per state of the hospital's municipality."""
    uf = F.broadcast(municipios.select(F.col("codigo_ibge").alias("_m"), "codigo_uf"))
    h = hospitais.select("codigo", F.col("municipio_id").alias("_m")).join(uf, "_m", "left")
    per = occupancy.join(h.select("codigo", "codigo_uf"), "codigo").groupBy("codigo_uf").agg(
        F.count(F.lit(1)).alias("hospitais"),
        F.sum("leitos_totais").cast("long").alias("leitos"),
        F.sum("leitos_ocupados").cast("long").alias("pacientes"),
    )
    per = per.join(F.broadcast(estados.select("codigo_uf", "nome")), "codigo_uf", "left")
    rate = F.when(F.col("leitos") > 0, F.col("pacientes") / F.col("leitos")).otherwise(F.lit(0.0))
    return per.select("codigo_uf", "nome", "hospitais", "leitos", "pacientes", rate.alias("taxa_ocupacao"))


def doctor_workload_histogram(links: DataFrame) -> DataFrame:
    per = links.groupBy("medico_id").agg(F.count(F.lit(1)).alias("_n"))
    label = F.when(F.col("_n") == 1, F.lit("1 Hospital")).when(F.col("_n") == 2, F.lit("2 Hospitais")).otherwise(F.lit("3+ Hospitais"))
    return per.groupBy(label.alias("num_hospitais")).agg(F.count(F.lit(1)).alias("total_medicos"))


def hospital_locations(hospitais: DataFrame) -> DataFrame:
    return hospitais.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "codigo", "nome", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "leitos_totais"
    )


def hospital_centroid(locations: DataFrame) -> DataFrame:
    return locations.agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def top_diagnoses(pacientes: DataFrame, cid10: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes with most patients (ties to the smaller code), as 'code - description'."""
    counts = pacientes.where(F.col("cid_10").isNotNull()).groupBy(F.col("cid_10").alias("codigo")).agg(F.count(F.lit(1)).alias("total_pacientes"))
    joined = counts.join(F.broadcast(cid10.select("codigo", "descricao")), "codigo")
    top = joined.orderBy(F.col("total_pacientes").desc(), F.col("codigo")).limit(k)
    return top.select(F.concat_ws(" - ", "codigo", "descricao").alias("cid_completo"), "total_pacientes")


def report_doctor_allocations(links: DataFrame, medicos: DataFrame, hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    mun = municipios.select(F.col("codigo_ibge").alias("_m"), F.col("nome").alias("_mn"))
    d = medicos.select(F.col("codigo").alias("medico_id"), F.col("nome_completo").alias("medico"), F.col("especialidade").alias("especialidade_medico"), F.col("municipio_id").alias("_m"))
    d = d.join(F.broadcast(mun), "_m").withColumnRenamed("_mn", "municipio_medico").drop("_m")
    h = hospitais.select(F.col("codigo").alias("hospital_id"), F.col("nome").alias("hospital"), F.col("especialidades").alias("especialidades_hospital"), F.col("municipio_id").alias("_m"))
    h = h.join(F.broadcast(mun), "_m").withColumnRenamed("_mn", "municipio_hospital").drop("_m")
    out = links.join(d, "medico_id").join(h, "hospital_id")
    return out.select("medico", "especialidade_medico", "municipio_medico", "hospital", "especialidades_hospital", "municipio_hospital").orderBy("medico", "hospital")


def report_patient_allocations(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    mun = municipios.select(F.col("codigo_ibge").alias("_m"), F.col("nome").alias("municipio_hospital"))
    h = hospitais.select(F.col("codigo").alias("hospital_alocado_id"), F.col("nome").alias("hospital_alocado"), F.col("municipio_id").alias("_m")).join(F.broadcast(mun), "_m")
    p = pacientes.where(F.col("hospital_alocado_id").isNotNull()).select(F.col("nome_completo").alias("paciente"), "cpf", "cid_10", "hospital_alocado_id")
    out = p.join(h, "hospital_alocado_id")
    return out.select("paciente", "cpf", "cid_10", "hospital_alocado", "municipio_hospital").orderBy("paciente")


STORED_LISTING = {
    "hospitais": ["codigo", "nome", "municipio_id", "especialidades", "leitos_totais", "localizacao"],
    "medicos": ["codigo", "nome_completo", "especialidade", "municipio_id"],
    "pacientes": ["codigo", "cpf", "nome_completo", "genero", "cod_municipio", "bairro", "convenio", "cid_10", "hospital_alocado_id"],
    "estados": ["codigo_uf", "uf", "nome"],
    "municipios": ["codigo_ibge", "nome", "codigo_uf", "latitude", "longitude", "localizacao"],
}
NAME_COLUMN = {"hospitais": "nome", "medicos": "nome_completo", "pacientes": "nome_completo", "estados": "nome", "municipios": "nome"}
KEY_COLUMN = {"hospitais": "codigo", "medicos": "codigo", "pacientes": "codigo", "estados": "codigo_uf", "municipios": "codigo_ibge"}
SEARCH_COLUMNS = {
    "medicos": ["nome_completo", "especialidade"],
    "pacientes": ["nome_completo", "cpf"],
    "estados": ["nome", "uf"],
    "hospitais": ["nome"],
    "municipios": ["nome"],
}


def list_entities(table: DataFrame, entidade: str = "hospitais") -> DataFrame:
    """Every stored row of the entity ordered by name (then key), points as WKT."""
    df = table
    if entidade == "hospitais":
        df = df.withColumn("localizacao", point_wkt("latitude", "longitude"))
    return df.select(*STORED_LISTING[entidade]).orderBy(NAME_COLUMN[entidade], KEY_COLUMN[entidade])


def search_entities(table: DataFrame, entidade: str = "medicos", termo: str = "") -> DataFrame:
    """Rows where a search column contains ``termo`` ignoring case (accents count).

    The term is bound as a literal pattern: '%' and '_' keep their wildcard
    meaning and nothing else in it is interpreted.
    """
    cols = SEARCH_COLUMNS[entidade]
    if termo == "":
        return table
    pattern = "%" + termo.lower().replace("\\", "\\\\") + "%"
    cond = None
    for c in cols:
        hit = F.coalesce(F.lower(F.col(c)).like(pattern), F.lit(False))
        cond = hit if cond is None else cond | hit
    return table.where(cond)


def staff_per_hospital(hospitais: DataFrame, links: DataFrame, medicos: DataFrame, pacientes: DataFrame) -> DataFrame:
    staff = links.join(medicos.select(F.col("codigo").alias("medico_id"), "especialidade"), "medico_id").groupBy(
        F.col("hospital_id").alias("codigo")
    ).agg(F.count(F.lit(1)).alias("medicos"), F.sort_array(F.collect_set("especialidade")).alias("especialidades_medicos"))
    load = pacientes.where(F.col("hospital_alocado_id").isNotNull()).groupBy(F.col("hospital_alocado_id").alias("codigo")).agg(
        F.count(F.lit(1)).alias("pacientes")
    )
    out = hospitais.select("codigo", "nome").join(staff, "codigo", "left").join(load, "codigo", "left")
    medicos_n = F.coalesce("medicos", F.lit(0)).cast("long")
    pacientes_n = F.coalesce("pacientes", F.lit(0)).cast("long")
    return out.select(
        "codigo",
        "nome",
        medicos_n.alias("medicos"),
        F.coalesce("especialidades_medicos", F.array().cast("array<string>")).alias("especialidades_medicos"),
        pacientes_n.alias("pacientes"),
        F.try_divide(pacientes_n.cast("double"), medicos_n).alias("pacientes_por_medico"),
    )


def _patient_state(pacientes: DataFrame, municipios: DataFrame) -> DataFrame:
    uf = F.broadcast(municipios.select(F.col("codigo_ibge").alias("cod_municipio"), "codigo_uf"))
    return pacientes.join(uf, "cod_municipio", "left")


def diagnoses_by_state(pacientes: DataFrame, municipios: DataFrame) -> DataFrame:
    p = _patient_state(pacientes, municipios)
    return p.groupBy("codigo_uf", classify("cid_10", "pipeline").alias("especialidade")).agg(
        F.count(F.lit(1)).alias("pacientes"), F.count_if(F.col("convenio")).alias("com_convenio")
    )


def insurance_by_municipality(pacientes: DataFrame) -> DataFrame:
    return pacientes.groupBy("cod_municipio").agg(F.count(F.lit(1)).alias("pacientes"), F.count_if(F.col("convenio")).alias("com_convenio")).withColumn(
        "pct_convenio", F.col("com_convenio") / F.col("pacientes")
    )


def unplaced_patients_by_specialty(scored: DataFrame) -> DataFrame:
    placed = F.col("allocated_hospital_id").isNotNull()
    out = scored.groupBy("required_specialty").agg(
        F.count(F.lit(1)).alias("pacientes"),
        F.count_if(~placed).alias("sem_hospital"),
        F.count_if(placed & ~F.col("has_required_specialty")).alias("sem_especialidade"),
    )
    return out.withColumn("pct_sem_hospital", F.col("sem_hospital") / F.col("pacientes"))


def _care_trips(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    """Patients with a hospital, grouped by (municipality, hospital) with counts,
    the trip distance, the patient's state and whether the trip leaves the city."""
    trips = pacientes.where(F.col("hospital_alocado_id").isNotNull() & F.col("cod_municipio").isNotNull()).groupBy(
        "cod_municipio", "hospital_alocado_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    pts = F.broadcast(municipios.select(F.col("codigo_ibge").alias("cod_municipio"), "codigo_uf", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon")))
    trips = trips.join(pts, "cod_municipio").where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull())
    h = hospitais.select(F.col("codigo").alias("hospital_alocado_id"), F.col("municipio_id").alias("_hm"), F.col("latitude").alias("_hlat"), F.col("longitude").alias("_hlon"))
    trips = trips.join(h, "hospital_alocado_id")
    return trips.select(
        "codigo_uf",
        "cod_municipio",
        "hospital_alocado_id",
        "_n",
        haversine_km("_plat", "_plon", "_hlat", "_hlon").alias("_km"),
        (F.col("_hm") != F.col("cod_municipio")).alias("_away"),
    )


def distance_to_care_by_state(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    """Patients, mean and maximum trip distance and out-of-city trips per state."""
    t = _care_trips(pacientes, hospitais, municipios)
    out = t.groupBy("codigo_uf").agg(
        F.sum("_n").cast("long").alias("pacientes"),
        (F.sum(F.col("_km") * F.col("_n")) / F.sum("_n")).alias("km_medio"),
        F.max("_km").alias("km_maximo"),
        F.sum(F.when(F.col("_away"), F.col("_n")).otherwise(0)).cast("long").alias("fora_do_municipio"),
    )
    return out


def approx_distance_quantiles_by_state(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    """Median and 90th percentile of trip distance per state.

    Patients are counted per distance first, so a quantile is read off running
    sums over at most (municipality, hospital) many rows of a state.
    """
    counts = _care_trips(pacientes, hospitais, municipios).groupBy("codigo_uf", "_km").agg(F.sum("_n").alias("_n"))
    state = Window.partitionBy("codigo_uf")
    ranked = counts.withColumn("_upto", F.sum("_n").over(state.orderBy("_km"))).withColumn("_all", F.sum("_n").over(state))

    def quantile(share: float) -> Column:
        return F.min(F.when(F.col("_upto") >= F.lit(share) * F.col("_all"), F.col("_km")))

    return ranked.groupBy("codigo_uf").agg(F.sum("_n").alias("pacientes"), quantile(0.5).alias("km_p50"), quantile(0.9).alias("km_p90"))


def specialty_gap_by_municipality(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame, km: float = 50.0) -> DataFrame:
    """Per (municipality, needed specialty): patients, nearest offering hospital
    and how many offering hospitals lie within ``km``."""
    demand = pacientes.where(F.col("cid_10").isNotNull() & F.col("cod_municipio").isNotNull()).groupBy(
        "cod_municipio", classify("cid_10", "pipeline").alias("especialidade")
    ).agg(F.count(F.lit(1)).alias("pacientes"))
    demand = demand.withColumn("_spec", fold_full("especialidade"))
    near_spec, _ = nearest_specialists(hospitais, municipios)
    near = near_spec.select(F.col("_pm").alias("cod_municipio"), "_spec", F.col("distance_km").alias("km_mais_proximo"))

    offering = hospitais.select(
        F.col("municipio_id").alias("_hm"),
        F.explode(F.array_distinct(fold_list("especialidades", fold_full))).alias("_spec"),
    ).where(F.col("_spec").isin(*FOLDED_SPECIALTIES)).groupBy("_hm", "_spec").agg(F.count(F.lit(1)).alias("_nh"))
    pts = municipios.select(F.col("codigo_ibge").alias("_dm"), F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))
    dm = demand.select(F.col("cod_municipio").alias("_dm")).distinct().join(F.broadcast(pts), "_dm")
    hm = offering.select("_hm").distinct().join(F.broadcast(pts.select(F.col("_dm").alias("_hm"), F.col("_dlat").alias("_hlat"), F.col("_dlon").alias("_hlon"))), "_hm")
    pairs = municipality_pairs(dm, hm, km)
    within = pairs.join(offering, "_hm").groupBy(F.col("_dm").alias("cod_municipio"), "_spec").agg(F.sum("_nh").cast("long").alias("hospitais_50km"))
    out = demand.join(F.broadcast(near), ["cod_municipio", "_spec"], "left").join(within, ["cod_municipio", "_spec"], "left")
    return out.select(
        "cod_municipio",
        "especialidade",
        "pacientes",
        "km_mais_proximo",
        F.coalesce("hospitais_50km", F.lit(0)).cast("long").alias("hospitais_50km"),
    )


def approx_top_diagnoses_by_state(pacientes: DataFrame, municipios: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes held by at least ``share`` of a state's coded patients, with counts.

    The (state, code) space is bounded by 27 states x the catalog, so the
    counts are exact and still combined map-side; they satisfy any error
    bound asked of an estimate.
    """
    p = _patient_state(pacientes.where(F.col("cid_10").isNotNull()), municipios)
    per = p.groupBy("codigo_uf", "cid_10").agg(F.count(F.lit(1)).alias("_c"))
    tot = per.groupBy(F.col("codigo_uf").alias("_uf")).agg(F.sum("_c").alias("_n"))
    out = per.join(tot, per["codigo_uf"].eqNullSafe(tot["_uf"])).drop("_uf")
    return out.where(F.col("_c") >= F.lit(share) * F.col("_n")).select("codigo_uf", "cid_10", F.col("_c").cast("double").alias("pacientes_estimado"))


def approx_distinct_patients_by_municipality(pacientes_raw: DataFrame) -> DataFrame:
    """Distinct people (11-digit CPF keys) per trimmed municipality code.

    Counted in two aggregation steps ((place, person), then place), which
    spreads a large city over all reducers; the count is exact.
    """
    from sanitas.functions.text import cpf_key, utrim

    keyed = pacientes_raw.select(utrim("cod_municipio").alias("cod_municipio"), cpf_key("cpf").alias("_k")).where(F.col("_k").isNotNull())
    pairs = keyed.distinct()
    return pairs.groupBy("cod_municipio").agg(F.count(F.lit(1)).cast("double").alias("cpfs_distintos"))
