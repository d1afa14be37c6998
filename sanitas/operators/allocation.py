"""Placing patients and doctors at hospitals by specialty and distance.

No policy depends on bed counts or on earlier placements (except the capacity
variant), so each person is placed independently. Hospitals take their
municipality's point, which makes every ranking depend only on the person's
(municipality, specialty) pair, never on the person. The policies therefore
rank *distinct keys* and join the answer back to people: distance work stops
growing with the number of patients, and the largest city is one key rather
than a skewed window. Key tables are bounded by municipalities x specialties
and are broadcast when joined back.

Hospitals are first reduced to *sites*: per (municipality, specialty) only the
few hospitals that can ever win (smallest ids) survive, using a windowed
top-k that Spark limits map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.functions.geo import haversine_km
from sanitas.functions.icd import ALL_SPECIALTIES, GENERAL, classify
from sanitas.functions.text import fold_full, fold_list, fold_loader, utrim
from sanitas.operators.spatial import DISTANCE_DECIMALS, candidates_in_crowds, k_nearest, radius_join
from sanitas.session import materialize, saved

FOLDED_SPECIALTIES = sorted({s.lower().translate(str.maketrans("ãáàâéêíîóôõúûç", "aaaaeeiiooouuc")) for s in ALL_SPECIALTIES})
GENERAL_FOLDED = "clinica geral"


def _top_k(df: DataFrame, keys: list[str], order: list, k: int, rank_col: str = "_rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _points(municipios: DataFrame, prefix: str) -> DataFrame:
    return municipios.select(
        F.col("codigo_ibge").alias(f"{prefix}m"),
        F.col("latitude").alias(f"{prefix}lat"),
        F.col("longitude").alias(f"{prefix}lon"),
    )


def municipality_pairs(left_munis: DataFrame, right_munis: DataFrame, km: float) -> DataFrame:
    """Pairs of located municipalities within ``km``: (_dm, _hm, distance_km).

    Inputs carry (_dm, _dlat, _dlon) and (_hm, _hlat, _hlon). A place is paired
    with itself at distance 0.
    """
    return radius_join(left_munis, right_munis, km, "_dlat", "_dlon", "_hlat", "_hlon").select(
        "_dm", "_hm", "distance_km"
    )


# ---------------------------------------------------------------- eligibility


def eligible_doctors(medicos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Doctors with a non-blank specialty whose municipality has a point."""
    pts = F.broadcast(_points(municipios, "_"))
    df = medicos.where(utrim("especialidade") != "").join(pts, medicos["municipio_id"] == pts["_m"])
    df = df.where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    return df.select("codigo", "especialidade", "municipio_id", F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))


def eligible_hospitals(hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    """Hospitals in a located municipality that list at least one specialty."""
    pts = F.broadcast(_points(municipios, "_"))
    df = hospitais.drop("latitude", "longitude").join(pts, hospitais["municipio_id"] == pts["_m"])
    df = df.where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull() & (F.size("especialidades") > 0))
    return df.select("codigo", "especialidades", "municipio_id", F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))


def hospitals_with_specialty(hospitais: DataFrame, especialidade: str = GENERAL) -> DataFrame:
    """Hospitals listing the specialty, ignoring case, surrounding spaces and accents."""
    target = fold_full(F.lit(especialidade))
    return hospitais.where(F.array_contains(fold_list("especialidades", fold_full), target)).select("codigo", "nome")


# ------------------------------------------------------- nearest (unbounded)


def _specialist_sites(hospitais: DataFrame) -> DataFrame:
    """Per (municipality, folded specialty): the smallest hospital id listing it.

    Only specialties some diagnosis can ask for are kept, which bounds the
    table by municipalities x 20.
    """
    items = hospitais.select(
        F.col("codigo").alias("_h"),
        F.col("municipio_id").alias("_hm"),
        F.col("latitude").alias("_hlat"),
        F.col("longitude").alias("_hlon"),
        F.explode(F.array_distinct(fold_list("especialidades", fold_full))).alias("_spec"),
    ).where(F.col("_spec").isin(*FOLDED_SPECIALTIES))
    return items.groupBy("_hm", "_spec").agg(
        F.min("_h").alias("_h"), F.first("_hlat").alias("_hlat"), F.first("_hlon").alias("_hlon")
    )


def _position_index(ids: DataFrame, id_col: str, prefix_len: int = 3) -> DataFrame:
    """0-based position of each id in ascending order, computed in parallel.

    Ids are bucketed by their first characters (which keeps the order); each
    bucket is ranked on its own and shifted by the sizes of the buckets before
    it. Only the small table of bucket sizes is ranked globally.
    """
    b = ids.select(F.col(id_col).alias("_id"), F.substring(id_col, 1, prefix_len).alias("_bucket"))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket", (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy("_id")) - 1)
    return local.join(F.broadcast(offsets), "_bucket").select(F.col("_id").alias(id_col), (F.col("_local") + F.col("_off")).cast("long").alias("_pos"))


def hash_index(c: str) -> F.Column:
    """The first 15 hex digits of the MD5 of the text, as a non-negative integer."""
    return F.conv(F.substring(F.md5(F.col(c)), 1, 15), 16, 10).cast("long")


def _located_places(municipios: DataFrame) -> DataFrame:
    return _points(municipios, "_p").where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull())


def nearest_specialists(hospitais: DataFrame, municipios: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each specialty is found, for every place rather than every person.

    Returns two small tables, bounded by municipalities x specialties:

    * ``(_pm, _spec, _near_spec, distance_km)``: per located municipality and folded
      specialty, the nearest hospital listing it;
    * ``(_spec, _spec_min)``: per folded specialty, the smallest hospital id listing it.
    """
    sites = _specialist_sites(hospitais)
    spec_first = sites.groupBy("_spec").agg(F.min("_h").alias("_spec_min"))
    place_specs = _located_places(municipios).select("*", F.explode(F.array(*[F.lit(x) for x in FOLDED_SPECIALTIES])).alias("_spec"))
    place_specs = place_specs.join(F.broadcast(spec_first.select("_spec")), "_spec", "left_semi")
    near = k_nearest(place_specs, sites, 1, ["_pm", "_spec"], "_h", "_plat", "_plon", "_hlat", "_hlon", on=["_spec"])
    return near.select("_pm", "_spec", F.col("_h").alias("_near_spec"), "distance_km"), spec_first


def nearest_hospitals(hospitais: DataFrame, municipios: DataFrame) -> DataFrame:
    """``(_pm, _near_any)``: the nearest hospital of each located municipality."""
    sites = hospitais.groupBy(F.col("municipio_id").alias("_hm")).agg(
        F.min("codigo").alias("_h"), F.first("latitude").alias("_hlat"), F.first("longitude").alias("_hlon")
    )
    near = k_nearest(_located_places(municipios), sites, 1, ["_pm"], "_h", "_plat", "_plon", "_hlat", "_hlon")
    return near.select("_pm", F.col("_h").alias("_near_any"))


# Largest hospital pool (one id and position per row) sent whole to every task.
POOL_BROADCAST_ROWS = 1_000_000


def allocate_patients_nearest(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda lookup: lookup) -> DataFrame:
    """Nearest hospital treating each patient's diagnosis, with fallbacks.

    The needed specialty is the default rule's specialty of ``cid_10``, folded.
    The first case that applies decides:

    1. a code, and some hospital lists its specialty: the nearest such hospital
       when the patient's municipality has a point, else the one with the
       smallest id (with a latitude but no longitude every distance is infinite);
    2. located: the nearest hospital of any kind (smallest id without a longitude);
    3. not located: a hospital from the general pool (those listing Clínica
       Geral, or all when none do), ordered by id, at position
       hash(patient id) mod pool size;
    4. no hospitals at all: null.

    Distances compare rounded to six decimals; ties go to the smallest id.
    The policy is evaluated once per (municipality, specialty) and joined back
    to patients through broadcast lookups, so patient rows are shuffled only
    for the pool fallback. ``keep`` is applied to these lookups: for a stream of patients
    it writes them once, so that not every batch works them out again.
    Returns ``pacientes`` with ``hospital_alocado_id``.
    """
    near_spec, spec_first = nearest_specialists(hospitais, municipios)
    near_spec, spec_first, near_any = keep(near_spec.drop("distance_km")), keep(spec_first), keep(nearest_hospitals(hospitais, municipios))

    # Pool size and the smallest hospital id are the only numbers the driver
    # needs; one small aggregate over the hospitals gives both.
    flags = hospitais.select("codigo", F.array_contains(fold_list("especialidades", fold_full), GENERAL_FOLDED).alias("_g"))
    stats = flags.agg(F.count(F.lit(1)).alias("n"), F.count_if("_g").alias("g"), F.min("codigo").alias("first")).first()
    n_all, n_general, all_min = int(stats["n"]), int(stats["g"]), stats["first"]
    pool = flags.where(F.col("_g")) if n_general > 0 else flags
    pool_size = n_general if n_general > 0 else n_all

    pts = F.broadcast(_points(municipios, "_p"))
    p = pacientes.join(pts, pacientes["cod_municipio"] == pts["_pm"], "left")
    p = p.withColumn("_spec", F.when(F.col("cid_10").isNotNull(), fold_full(classify("cid_10", "pipeline"))))
    p = p.join(F.broadcast(spec_first), "_spec", "left")
    p = p.join(F.broadcast(near_spec), ["_pm", "_spec"], "left")
    p = p.join(F.broadcast(near_any), ["_pm"], "left")
    full = F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
    choice = (
        F.when(F.col("_spec_min").isNotNull(), F.when(full, F.col("_near_spec")).otherwise(F.col("_spec_min")))
        .when(full, F.col("_near_any"))
        .when(F.col("_plat").isNotNull(), F.lit(all_min).cast("string"))
    )
    in_pool = F.col("_spec_min").isNull() & F.col("_plat").isNull()
    p = p.withColumn("_choice", choice)
    if pool_size > 0:
        indexed = keep(_position_index(pool.select("codigo"), "codigo").select(F.col("codigo").alias("_pool_h"), F.col("_pos")))
        # Patients outside the pool get a negative, spread-out key so the join
        # has no hot null key.
        pos = F.when(in_pool, F.pmod(hash_index("codigo"), F.lit(pool_size))).otherwise(
            -1 - F.pmod(F.xxhash64("codigo"), F.lit(1 << 20))
        )
        # The pool's size is counted above, so the lookup is broadcast only
        # when that count proves it small; patient rows then stay in place.
        # A larger pool is joined by shuffle on the position key.
        if pool_size <= POOL_BROADCAST_ROWS:
            indexed = F.broadcast(indexed)
        p = p.withColumn("_pos", pos).join(indexed, "_pos", "left")
        alloc = F.coalesce(F.col("_choice"), F.col("_pool_h"))
    else:
        alloc = F.col("_choice")
    p = p.withColumn("hospital_alocado_id", alloc)
    return p.drop("_choice", "_pos", "_pool_h", "_pm", "_plat", "_plon", "_spec", "_spec_min", "_near_spec", "_near_any")


# ---------------------------------------------------------- tiered doctors


def allocate_doctors_tiered(medicos: DataFrame, hospitais: DataFrame, municipios: DataFrame, km: float = 30.0, k: int = 3) -> DataFrame:
    """Doctor-hospital links by four tiers of place and specialty.

    Tier 1: same municipality, hospital lists the doctor's specialty; 2: same
    municipality, not listed; 3: another municipality within ``km``, listed;
    4: as 3, not listed. Matching uses the loader fold (only ã, í, ó are
    folded). Per doctor the first ``k`` by tier, distance, hospital id are kept;
    a doctor without candidates gets no row.
    """
    return ranked_doctor_links(medicos, hospitais, municipios, km, k).where("ordem is not null").select("medico_id", "hospital_id")


def ranked_doctor_links(medicos: DataFrame, hospitais: DataFrame, municipios: DataFrame, km: float = 30.0, k: int = 3) -> DataFrame:
    """As :func:`allocate_doctors_tiered`, with the place of each hospital in the doctor's list
    (``ordem``, from 1). An eligible doctor without candidates has a row of nulls."""
    ed = eligible_doctors(medicos, municipios).select(
        F.col("codigo").alias("medico_id"),
        F.col("municipio_id").alias("_dm"),
        fold_loader("especialidade").alias("_s"),
        F.col("latitude").alias("_dlat"),
        F.col("longitude").alias("_dlon"),
    )
    eh = eligible_hospitals(hospitais, municipios)
    keys = ed.select("_dm", "_s").distinct()
    dm = ed.select("_dm", "_dlat", "_dlon").distinct()
    hm = eh.select(F.col("municipio_id").alias("_hm"), F.col("latitude").alias("_hlat"), F.col("longitude").alias("_hlon")).distinct()
    pairs = municipality_pairs(dm, hm, km)
    hosp = eh.select(F.col("codigo").alias("hospital_id"), F.col("municipio_id").alias("_hm"), fold_list("especialidades", fold_loader).alias("_items"))
    cand = keys.join(pairs, "_dm").join(hosp, "_hm")
    listed = F.array_contains("_items", F.col("_s"))
    same = F.col("_dm") == F.col("_hm")
    tier = F.when(same & listed, 1).when(same, 2).when(listed, 3).otherwise(4)
    cand = cand.withColumn("_tier", tier)
    top = _top_k(cand, ["_dm", "_s"], [F.col("_tier"), F.round("distance_km", DISTANCE_DECIMALS), F.col("hospital_id")], k)
    return ed.join(top.select("_dm", "_s", "hospital_id", F.col("_rank").alias("ordem")), ["_dm", "_s"], "left").select("medico_id", "hospital_id", "ordem")


def doctor_allocation_stats(links: DataFrame, eligible: DataFrame) -> DataFrame:
    """Eligible, placed and unplaced doctors, staffed hospitals and links (one row)."""
    e = eligible.select(F.lit(1).alias("_e"), F.lit(None).cast("string").alias("medico_id"), F.lit(None).cast("string").alias("hospital_id"), F.lit(0).alias("_l"))
    lk = links.select(F.lit(0).alias("_e"), "medico_id", "hospital_id", F.lit(1).alias("_l"))
    out = e.unionByName(lk).agg(
        F.sum("_e").cast("long").alias("medicos_elegiveis"),
        F.count_distinct("medico_id").alias("medicos_alocados"),
        F.count_distinct("hospital_id").alias("hospitais_com_medicos"),
        F.sum("_l").cast("long").alias("associacoes"),
    )
    return out.select(
        "medicos_elegiveis",
        "medicos_alocados",
        (F.col("medicos_elegiveis") - F.col("medicos_alocados")).alias("medicos_sem_hospital"),
        "hospitais_com_medicos",
        "associacoes",
    )


# --------------------------------------------------------- scored patients


def _listed_sites(hospitais: DataFrame) -> DataFrame:
    """Every hospital with each folded specialty a patient may require, and whether it lists it."""
    h = hospitais.select(
        F.col("codigo").alias("hospital_id"),
        F.col("municipio_id").alias("_hm"),
        fold_list("especialidades", fold_full).alias("_items"),
        F.explode(F.array(*[F.lit(s) for s in FOLDED_SPECIALTIES])).alias("_rf"),
    )
    return h.select("hospital_id", "_hm", "_rf", F.array_contains("_items", F.col("_rf")).alias("_listed"))


def _candidate_sites(hospitais: DataFrame, k: int) -> DataFrame:
    """Per (municipality, folded required specialty, listed or not): the ``k``
    smallest hospital ids. Inside one municipality all hospitals share a point,
    so nothing else can reach a top-``k`` shortlist."""
    return _top_k(_listed_sites(hospitais), ["_hm", "_rf", "_listed"], [F.col("hospital_id")], k).drop("_rank")


def _candidates(sites: DataFrame, municipios: DataFrame, km: float) -> DataFrame:
    """Every hospital of ``sites`` within ``km`` of each located municipality, with its score there.

    Listing the required specialty: priority 1, score 1000 - km; not listing
    it: priority 2, score 500 - km; the same municipality adds 100.
    """
    located = municipios.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = municipality_pairs(_points(located, "_d"), _points(located, "_h"), km)
    bonus = F.when(F.col("_dm") == F.col("_hm"), F.lit(100.0)).otherwise(F.lit(0.0))
    return sites.join(F.broadcast(pairs), "_hm").select(
        "_dm",
        "_rf",
        "hospital_id",
        F.col("distance_km").alias("_dist"),
        F.col("_listed").alias("has_required_specialty"),
        F.when(F.col("_listed"), 1).otherwise(2).alias("priority"),
        (F.when(F.col("_listed"), F.lit(1000.0)).otherwise(F.lit(500.0)) - F.col("distance_km") + bonus).alias("score"),
        F.col("_hm").alias("municipio_id"),
    )


def _best_first() -> list[F.Column]:
    return [F.col("priority"), F.col("score").desc(), F.col("hospital_id")]


def hospital_shortlists(hospitais: DataFrame, municipios: DataFrame, km: float, k: int) -> DataFrame:
    """The ``k`` best hospitals for each (municipality, folded required specialty).

    At most municipalities x specialties x ``k`` rows, however many patients there are.
    """
    return _top_k(_candidates(_candidate_sites(hospitais, k), municipios, km), ["_dm", "_rf"], _best_first(), k, "rank")


def _with_need(pacientes: DataFrame) -> DataFrame:
    """Patients with their municipality and required specialty as the keys of a shortlist; no code, no specialty."""
    coded = F.col("cid_10").isNotNull() & (F.col("cid_10") != "")
    p = pacientes.withColumn("required_specialty", classify("cid_10", "scored")).withColumn("_dm", F.col("cod_municipio"))
    return p.withColumn("_rf", F.when(coded, fold_full("required_specialty")))


def rank_hospitals_for_patients(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame, km: float = 50.0, k: int = 3) -> DataFrame:
    """Scored shortlist of up to ``k`` hospitals within ``km`` per patient.

    With the required specialty (scored rule): priority 1, score 1000 - km;
    without: priority 2, score 500 - km; the same municipality adds 100.
    Ordered by priority, score descending, hospital id. Patients with no
    diagnosis code or no point get no candidates.
    """
    p = _with_need(pacientes).select(F.col("codigo").alias("patient_id"), "required_specialty", "_dm", "_rf")
    return p.join(F.broadcast(hospital_shortlists(hospitais, municipios, km, k)), ["_dm", "_rf"]).select(
        "patient_id",
        F.col("rank").cast("int").alias("rank"),
        "hospital_id",
        F.round("_dist", 2).alias("distance_km"),
        "has_required_specialty",
        "required_specialty",
        F.col("priority").cast("int").alias("priority"),
        "score",
        F.col("municipio_id").cast("long").alias("municipio_id"),
    )


def allocate_patients_scored(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame, km: float = 50.0) -> DataFrame:
    """Every patient with its best-scored hospital, or unplaced with null hospital fields."""
    best = F.broadcast(hospital_shortlists(hospitais, municipios, km, k=1))
    return _with_need(pacientes).join(best, ["_dm", "_rf"], "left").select(
        F.col("codigo").alias("patient_id"),
        F.col("nome_completo").alias("patient_name"),
        "cid_10",
        "required_specialty",
        F.col("hospital_id").alias("allocated_hospital_id"),
        F.round("_dist", 2).alias("distance_km"),
        F.coalesce("has_required_specialty", F.lit(False)).alias("has_required_specialty"),
        F.col("priority").cast("int").alias("allocation_priority"),
        F.col("cod_municipio").alias("patient_municipio"),
        F.col("municipio_id").cast("long").alias("hospital_municipio"),
        F.coalesce(F.col("cod_municipio") == F.col("municipio_id"), F.lit(False)).alias("same_municipio"),
    )


def patient_allocation_stats(scored: DataFrame) -> DataFrame:
    """Placed patients and their share; specialty and same-city shares of the placed."""
    placed = F.col("allocated_hospital_id").isNotNull()
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(placed).alias("alocados"),
        F.count_if(placed & F.col("has_required_specialty")).alias("com_especialidade"),
        F.count_if(placed & F.col("same_municipio")).alias("mesmo_municipio"),
    )
    return agg.select(
        "total",
        "alocados",
        F.try_divide(F.col("alocados").cast("double"), F.col("total")).alias("pct_alocados"),
        "com_especialidade",
        F.try_divide(F.col("com_especialidade").cast("double"), F.col("alocados")).alias("pct_com_especialidade"),
        "mesmo_municipio",
        F.try_divide(F.col("mesmo_municipio").cast("double"), F.col("alocados")).alias("pct_mesmo_municipio"),
    )


# ------------------------------------------------------------ local doctors


def allocate_doctors_local(medicos: DataFrame, hospitais: DataFrame, km: float = 30.0, k: int = 3) -> DataFrame:
    """Up to ``k`` nearby same-city hospitals per doctor, exact specialty first.

    Both inputs have ``id, estado, municipio, especialidade, latitude,
    longitude`` with per-row points. Candidates share state and municipality
    and lie within ``km``. The ``k`` nearest with exactly the same specialty
    are taken; only when there are none, the ``k`` nearest of any specialty.
    Ties go to the smaller hospital id. Every doctor gets one row with an
    ordered, possibly empty list.
    """
    d = medicos.select(
        F.col("id").alias("medico_id"),
        F.col("estado").alias("_uf"),
        F.col("municipio").alias("_m"),
        F.col("especialidade").alias("_esp"),
        F.col("latitude").alias("_dlat"),
        F.col("longitude").alias("_dlon"),
    )
    h = hospitais.select(
        F.col("id").alias("_h"),
        F.col("estado").alias("_uf"),
        F.col("municipio").alias("_m"),
        F.col("especialidade").alias("_esp"),
        F.col("latitude").alias("_hlat"),
        F.col("longitude").alias("_hlon"),
    ).where(F.col("_uf").isNotNull() & F.col("_m").isNotNull())
    dd = d.where(F.col("_uf").isNotNull() & F.col("_m").isNotNull())

    def nearest(doctors: DataFrame, hospitals: DataFrame, on: list[str]) -> DataFrame:
        pairs = candidates_in_crowds(doctors, hospitals, k, "_h", "_dlat", "_dlon", "_hlat", "_hlon", max_km=km, on=on)
        return _top_k(pairs, ["medico_id"], [F.round("distance_km", DISTANCE_DECIMALS), F.col("_h")], k, "rank").select("medico_id", "_h", "rank")

    exact = saved(nearest(dd.where(F.col("_esp").isNotNull()), h, ["_uf", "_m", "_esp"]))
    rest = dd.join(exact.select("medico_id").distinct(), "medico_id", "left_anti").drop("_esp")
    found = exact.unionByName(nearest(rest, h.drop("_esp"), ["_uf", "_m"]))
    lists = found.groupBy("medico_id").agg(F.sort_array(F.collect_list(F.struct("rank", "_h"))).alias("_l"))
    out = d.select("medico_id").join(lists, "medico_id", "left")
    return out.select("medico_id", F.coalesce(F.transform("_l", lambda x: x["_h"]), F.array().cast("array<string>")).alias("hospitais"))


# -------------------------------------------------------- capacity-aware


# Parts in which the patients of one municipality and specialty are numbered.
NUMBERING_PARTS = 256


def _numbered(patients: DataFrame) -> DataFrame:
    """Number the patients of each (_dm, _rf) from 1 in ``_n``, without sorting any one group in a single task."""
    p = patients.withColumn("_part", F.pmod(F.xxhash64("patient_id"), F.lit(NUMBERING_PARTS)))
    before = Window.partitionBy("_dm", "_rf").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = p.groupBy("_dm", "_rf", "_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_dm", "_rf", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_dm", "_rf", "_part").orderBy("patient_id"))
    return p.withColumn("_n", within).join(starts, ["_dm", "_rf", "_part"]).withColumn("_n", F.col("_n") + F.col("_start")).drop("_part", "_start")


def _grant_beds(candidates: DataFrame, demand: DataFrame, beds: DataFrame) -> DataFrame:
    """How many patients of each (_dm, _rf) every hospital takes: candidate rows with ``_beds``.

    In each round a group asks its best hospitals that still have beds for as
    many as it has waiting, and a hospital serves the best-scored groups first.
    A group is turned away only where a hospital fills up, so the rounds end when
    no group has both a patient waiting and a free bed within reach.
    """
    group_order = Window.partitionBy("_dm", "_rf").orderBy(*_best_first()).rowsBetween(Window.unboundedPreceding, -1)
    bed_order = (
        Window.partitionBy("hospital_id").orderBy("priority", F.col("score").desc(), "_dm", "_rf").rowsBetween(Window.unboundedPreceding, -1)
    )
    granted = None
    waiting, free = demand, beds
    while True:
        asks = candidates.join(free.where("_free > 0"), "hospital_id").join(waiting.where("_waiting > 0"), ["_dm", "_rf"])
        asks = asks.withColumn("_asked", F.least("_free", F.col("_waiting") - F.coalesce(F.sum("_free").over(group_order), F.lit(0)))).where("_asked > 0")
        given = F.least("_asked", F.col("_free") - F.coalesce(F.sum("_asked").over(bed_order), F.lit(0)))
        new = materialize(asks.withColumn("_beds", given).where("_beds > 0").select(*candidates.columns, "_beds"))
        if granted is not None and new.isEmpty():
            return granted.groupBy(*candidates.columns).agg(F.sum("_beds").alias("_beds"))
        granted = new if granted is None else materialize(granted.unionByName(new))
        placed = granted.groupBy("_dm", "_rf").agg(F.sum("_beds").alias("_placed"))
        used = granted.groupBy("hospital_id").agg(F.sum("_beds").alias("_used"))
        waiting = demand.join(placed, ["_dm", "_rf"], "left").select("_dm", "_rf", (F.col("_waiting") - F.coalesce("_placed", F.lit(0))).alias("_waiting"))
        free = beds.join(used, "hospital_id", "left").select("hospital_id", (F.col("_free") - F.coalesce("_used", F.lit(0))).alias("_free"))


def allocate_patients_capacity(pacientes: DataFrame, hospitais: DataFrame, municipios: DataFrame, km: float = 50.0) -> DataFrame:
    """Scored allocation that respects bed counts.

    Hospitals are ranked as in :func:`rank_hospitals_for_patients`, but all those
    within ``km`` count, not a shortlist. No hospital takes more patients than it
    has beds (null counts as none), and no patient is left unplaced while one
    of them has a free bed. Beds are settled between hospitals and groups of
    patients that share a municipality and specialty; only then do the patients
    of a group take its beds, the best ones by ``choice`` first.

    Returns one row per patient: patient_id, required_specialty, and hospital_id,
    distance_km, has_required_specialty, priority and choice (1: the group's best
    hospital), which are null when unplaced.
    """
    p = _with_need(pacientes).select(F.col("codigo").alias("patient_id"), "required_specialty", "_dm", "_rf")
    p = saved(p)
    seeking = p.where(F.col("_dm").isNotNull() & F.col("_rf").isNotNull()).select("patient_id", "_dm", "_rf")
    demand = materialize(seeking.groupBy("_dm", "_rf").agg(F.count(F.lit(1)).alias("_waiting")))
    beds = materialize(hospitais.where("leitos_totais > 0").select(F.col("codigo").alias("hospital_id"), F.col("leitos_totais").cast("long").alias("_free")))
    open_sites = _listed_sites(hospitais.where("leitos_totais > 0"))
    candidates = saved(_candidates(open_sites, municipios, km).join(demand.select("_dm", "_rf"), ["_dm", "_rf"], "left_semi"))
    taken = _grant_beds(candidates, demand, beds)

    best_first = Window.partitionBy("_dm", "_rf").orderBy(*_best_first())
    last = F.sum("_beds").over(best_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seats = taken.withColumn("_last", last).withColumn("choice", F.row_number().over(best_first))
    seats = seats.withColumn("_n", F.explode(F.sequence(F.col("_last") - F.col("_beds") + 1, F.col("_last"))))
    seats = seats.select("_dm", "_rf", "_n", "hospital_id", F.round("_dist", 2).alias("distance_km"), "has_required_specialty", "priority", "choice")
    placed = _numbered(seeking).join(seats, ["_dm", "_rf", "_n"]).drop("_dm", "_rf", "_n")
    return p.select("patient_id", "required_specialty").join(placed, "patient_id", "left")
