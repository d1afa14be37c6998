import math
import random

from sanitas.operators.spatial import candidates_in_crowds, k_nearest, radius_join

EARTH_KM = 6371.0


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1.0, math.sqrt(a)))


def _points(seed, n, prefix):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        # Clustered points plus some near the poles and the 180th meridian.
        if i % 10 == 0:
            lat, lon = rnd.uniform(88, 90), rnd.uniform(-180, 180)
        elif i % 10 == 1:
            lat, lon = rnd.uniform(-5, 5), rnd.choice([179.9, -179.9]) + rnd.uniform(-0.05, 0.05)
        else:
            lat, lon = -15 + rnd.uniform(-1.5, 1.5), -47 + rnd.uniform(-1.5, 1.5)
        pts.append((f"{prefix}{i}", lat, lon))
    pts.append((f"{prefix}none", None, 10.0))
    return pts


def test_radius_join_matches_brute_force(spark):
    left = _points(1, 150, "a")
    right = _points(2, 60, "b")
    km = 40.0
    ldf = spark.createDataFrame(left, "lid string, llat double, llon double")
    rdf = spark.createDataFrame(right, "rid string, rlat double, rlon double")
    got = {(r.lid, r.rid) for r in radius_join(ldf, rdf, km, "llat", "llon", "rlat", "rlon").collect()}
    want = set()
    for a, la, lo in left:
        for b, lb, lob in right:
            if la is None or lb is None:
                continue
            if _hav(la, lo, lb, lob) <= km:
                want.add((a, b))
    assert got == want
    assert want


def test_k_nearest_matches_brute_force(spark):
    left = _points(3, 80, "p")
    right = _points(4, 25, "h")
    ldf = spark.createDataFrame(left, "pid string, plat double, plon double")
    rdf = spark.createDataFrame(right, "hid string, hlat double, hlon double")
    got = k_nearest(ldf, rdf, 3, ["pid"], "hid", "plat", "plon", "hlat", "hlon").collect()
    got_map = {}
    for r in got:
        got_map.setdefault(r.pid, {})[r["rank"]] = r.hid
    for a, la, lo in left:
        if la is None:
            assert a not in got_map
            continue
        cands = sorted((round(_hav(la, lo, lb, lob), 6), b) for b, lb, lob in right if lb is not None)
        want = [b for _, b in cands[:3]]
        assert [got_map[a][k] for k in (1, 2, 3)] == want


def test_crowded_cubes_hold_the_nearest_and_few_others(spark):
    rnd = random.Random(5)
    # A made-up city with a dense centre, where most people live too, thin outskirts, and one lonely place.
    spot = lambda spread: (-23.5 + rnd.gauss(0, spread), -46.6 + rnd.gauss(0, spread))
    near = [(f"b{i}", *spot(0.01 if i % 4 else 0.15), i % 2) for i in range(3000)] + [("alone", -10.0, -40.0, 0)]
    there = [(f"a{i}", *spot(0.01 if i % 20 else 0.15), i % 2) for i in range(200)] + [("far", -10.1, -40.0, 0), ("none", None, 1.0, 0)]
    ldf = spark.createDataFrame(there, "lid string, llat double, llon double, town int")
    rdf = spark.createDataFrame(near, "rid string, rlat double, rlon double, town int")
    found = {}
    for r in candidates_in_crowds(ldf, rdf, 3, "rid", "llat", "llon", "rlat", "rlon", max_km=30.0, on=["town"]).collect():
        found.setdefault(r.lid, []).append((round(r.distance_km, 6), r.rid))
    total = 0
    for a, la, lo, town in there:
        want = sorted((round(d, 6), b) for b, lb, lob, t in near if la is not None and t == town and (d := _hav(la, lo, lb, lob)) <= 30)
        assert sorted(found.get(a, []))[:3] == want[:3]
        total += len(want)
    assert sum(map(len, found.values())) < total / 10
