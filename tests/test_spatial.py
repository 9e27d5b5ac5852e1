"""Municipality placement checked against a plain-Python ray-casting brute force."""

import math

from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.operators import spatial as G


def on_segment(px, py, a, b):
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"]) \
        and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"])


def inside_ring(px, py, ring):
    c = False
    for a, b in zip(ring, ring[1:]):
        if (a["y"] > py) != (b["y"] > py):
            x = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
            if px < x:
                c = not c
    return c


def contains(poly, px, py):
    outer = poly[0]
    if not (any(on_segment(px, py, a, b) for a, b in zip(outer, outer[1:])) or inside_ring(px, py, outer)):
        return False
    for hole in poly[1:]:
        if not any(on_segment(px, py, a, b) for a, b in zip(hole, hole[1:])) and inside_ring(px, py, hole):
            return False
    return True


def brute(store, munis):
    out = {}
    for s in store:
        ids = [m["id"] for m in munis for poly in (m["geom"] or []) if poly and contains(poly, s["longitude"], s["latitude"])]
        out[s["id"]] = min(ids) if ids else None
    return out


def test_assign_matches_brute_force(spark, small):
    store = [r.asDict(recursive=True) for r in spark.read.parquet(f"{small}/occurrence_store.parquet").collect()]
    munis = [r.asDict(recursive=True) for r in spark.read.parquet(f"{small}/municipality.parquet").collect()]
    got = {r.id: r.municipality_id for r in jobs.assign_municipality(spark, small).collect()}
    assert got == brute(store, munis)


def test_polygon_with_hole_and_edges(spark):
    # Two squares and points made up for the test: one square has a hole, they share a border.
    square = [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}],
              [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 2.0}, {"x": 1.0, "y": 1.0}]]
    right = [[{"x": 4.0, "y": 0.0}, {"x": 8.0, "y": 0.0}, {"x": 8.0, "y": 4.0}, {"x": 4.0, "y": 4.0}, {"x": 4.0, "y": 0.0}]]
    m = spark.createDataFrame(
        [(2, "7", "A", "SP", [square], None), (1, "8", "B", "SP", [right], None)],
        "id int, city_code string, city_name string, state_code string, "
        "geom array<array<array<struct<x:double,y:double>>>>, created_at timestamp_ntz")
    pts = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 1.5, 1.0), (4, 2.0, 4.0), (5, 4.0, 2.0), (6, 9.0, 9.0)],
        "id long, longitude double, latitude double")
    got = {r.id: r.municipality_id for r in G.assign_points(pts, m).collect()}
    # (1.5, 1.5) is strictly inside the hole; (1.5, 1.0) lies on the hole's edge, so it stays inside;
    # (4, 2) lies on the shared border, where the smaller id wins.
    assert got == {1: 2, 2: None, 3: 2, 4: 2, 5: 1, 6: None}


def test_boundary_report(spark, small):
    rows = jobs_boundary = G.boundary_report(spark.read.parquet(f"{small}/municipality.parquet")).collect()
    assert len(rows) == 42 and all(r.polygons >= 1 for r in jobs_boundary if r.valid)


def test_nearest_is_true_minimum(spark, small):
    from geoledger.functions.geometry import EARTH_RADIUS_KM
    anchors = {r.municipality_id: (r.anchor.y, r.anchor.x)
               for r in G.municipality_anchors(spark.read.parquet(f"{small}/municipality.parquet")).collect()}
    for r in jobs.nearest_municipality(spark, small).collect():
        def hav(a):
            p1, p2 = math.radians(r.latitude), math.radians(a[0])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(a[1] - r.longitude) / 2) ** 2
            return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))
        best = min(anchors, key=lambda k: (round(hav(anchors[k]), 9), k))
        assert r.municipality_id == best
        assert math.isclose(r.distance_km, hav(anchors[best]), rel_tol=1e-9)


def test_by_municipality_sums_to_store(spark, small):
    total = sum(r.occurrences for r in jobs.occurrences_by_municipality(spark, small).collect())
    assert total == spark.read.parquet(f"{small}/occurrence_store.parquet").count()


def _load(spark, small):
    store = [r.asDict(recursive=True) for r in spark.read.parquet(f"{small}/occurrence_store.parquet").collect()]
    munis = [r.asDict(recursive=True) for r in spark.read.parquet(f"{small}/municipality.parquet").collect()]
    return store, munis


def test_mismatch_and_category_counts_match_brute_force(spark, small):
    store, munis = _load(spark, small)
    placed = brute(store, munis)
    by_id = {m["id"]: m for m in munis}

    def fold(v):
        return None if v is None else v.strip().lower()
    exp = set()
    for s in store:
        mid = placed[s["id"]]
        if mid is None:
            continue
        m = by_id[mid]
        if not (fold(s["city_name"]) == fold(m["city_name"]) and fold(s["state_code"]) == fold(m["state_code"])) \
                or s["city_name"] is None or s["state_code"] is None:
            exp.add(s["id"])
    got = {r.id for r in jobs.city_name_mismatch(spark, small).collect()}
    assert got == exp
    counts = {}
    for s in store:
        k = (placed[s["id"]], s["category"])
        counts[k] = counts.get(k, 0) + 1
    got_counts = {(r.municipality_id, r.category): r.total_occurrences
                  for r in jobs.municipality_category_counts(spark, small).collect()}
    assert got_counts == counts


def test_density_areas(spark, small):
    store, munis = _load(spark, small)

    def ring_area(r):
        return abs(sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(r, r[1:]))) / 2

    placed = brute(store, munis)
    for r in jobs.municipality_density(spark, small).collect():
        m = next(x for x in munis if x["id"] == r.municipality_id)
        area = 0.0
        for poly in m["geom"] or []:
            outer = poly[0]
            mean_lat = sum(p["y"] for p in outer[:-1]) / (len(outer) - 1)
            deg2 = ring_area(outer) - sum(ring_area(h) for h in poly[1:])
            area += deg2 * 111.32 ** 2 * math.cos(math.radians(mean_lat))
        assert math.isclose(r.area_km2, area, rel_tol=1e-9)
        n = sum(1 for v in placed.values() if v == r.municipality_id)
        assert r.occurrences == n and math.isclose(r.density, n / area, rel_tol=1e-9)


def test_shuffle_join_path_agrees(spark, small):
    store = spark.read.parquet(f"{small}/occurrence_store.parquet").select("id", "latitude", "longitude")
    m = spark.read.parquet(f"{small}/municipality.parquet")
    wide = {r.id: r.municipality_id for r in G.assign_points(store, m).collect()}
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        shuffled = G.assign_points(store, m, broadcast_max_bytes=0)
        got = {r.id: r.municipality_id for r in shuffled.collect()}
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert got == wide


def test_municipality_without_boundary_has_no_density(spark, small):
    from geoledger.operators.spatial import municipality_density
    boundaries = spark.read.parquet(f"{small}/municipality.parquet")
    store = spark.read.parquet(f"{small}/occurrence_store.parquet")
    lost = boundaries.limit(1).withColumn("id", F.lit(-1)).withColumn("geom", F.lit(None).cast(boundaries.schema["geom"].dataType))
    found = {r.municipality_id: r for r in municipality_density(store, boundaries.union(lost)).collect()}
    assert len(found) == 43 and found[-1].density is None and found[-1].occurrences == 0
