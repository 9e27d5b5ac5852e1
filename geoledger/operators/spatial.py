"""Placing occurrence points in municipality polygons, and measures built on that placement.

Polygons are bucketed into a regular grid of `cell_deg`-degree cells covering each outer ring's
bounding box, and the candidates of each cell are kept together as one array.  Every point
then joins exactly one grid row (broadcast when the grid's estimated size is small, a shuffle
join on the cell otherwise) and is tested against its few candidates with Spark's higher-order array
functions: no Python, no per-pair rows, one output row per point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.geometry import (
    EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km, polygon_contains, ring_area_deg2, ring_edges, ring_mean_point,
)
from geoledger.functions.text import strip_text

DEFAULT_CELL_DEG = 0.1
# Boundary grids up to this estimated size are broadcast to every task; larger ones are
# shuffle-joined on the grid cell.  A polygon is copied into every cell its bounding box covers,
# so the estimate counts the polygon edges each cell carries (80 bytes per edge in an array of structs).
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
BYTES_PER_EDGE = 80
# More than the diagonal of a one-degree cell at the equator.
CELL_DIAMETER_KM = 160.0


def _grid_for_join(grid: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The grid marked for broadcast when its estimated size is within `max_bytes`."""
    edges = F.aggregate(F.col("cands"), F.lit(0).cast("long"),
                        lambda acc, c: acc + F.size(F.flatten(c["rings"])).cast("long"))
    carried = grid.agg(F.coalesce(F.sum(edges), F.lit(0)).alias("n")).collect()[0].n
    return F.broadcast(grid) if carried * BYTES_PER_EDGE <= max_bytes else grid


def polygon_grid(municipality: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per grid cell touched by some polygon bounding box: gx, gy and `cands`, an array of
    (municipality_id, city_name, state_code, rings), each ring as its edges."""
    polys = municipality.select(
        F.col("id").alias("municipality_id"), "city_name", "state_code",
        F.posexplode("geom").alias("_pi", "polygon"))
    outer = F.try_element_at("polygon", F.lit(1))
    xs = F.transform(outer, lambda p: p["x"])
    ys = F.transform(outer, lambda p: p["y"])
    g = F.lit(cell_deg)
    boxed = polys.filter(F.size(outer) > 0).withColumns({
        "_gx0": F.floor(F.array_min(xs) / g), "_gx1": F.floor(F.array_max(xs) / g),
        "_gy0": F.floor(F.array_min(ys) / g), "_gy1": F.floor(F.array_max(ys) / g),
    })
    cells = (boxed.withColumn("rings", F.transform("polygon", ring_edges)).withColumn("gx", F.explode(F.sequence("_gx0", "_gx1")))
             .withColumn("gy", F.explode(F.sequence("_gy0", "_gy1"))))
    cand = F.struct("municipality_id", "city_name", "state_code", "rings")
    return cells.groupBy("gx", "gy").agg(F.collect_list(cand).alias("cands"))


def assign_points(points: DataFrame, municipality: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                  x: str = "longitude", y: str = "latitude",
                  broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """`points` plus municipality_id, municipality_name and municipality_state of the containing
    municipality (smallest id when several contain the point; NULL when none does)."""
    grid = _grid_for_join(polygon_grid(municipality, cell_deg), broadcast_max_bytes)
    g = F.lit(cell_deg)
    keyed = points.withColumns({"_gx": F.floor(F.col(x) / g), "_gy": F.floor(F.col(y) / g)})
    joined = keyed.join(grid, (keyed["_gx"] == grid["gx"]) & (keyed["_gy"] == grid["gy"]), "left")
    px, py = F.col(x), F.col(y)
    inside = F.filter(F.coalesce(F.col("cands"), F.array()), lambda c: polygon_contains(c["rings"], px, py))
    best = F.array_min(F.transform(inside, lambda c: F.struct(
        c["municipality_id"].alias("id"), c["city_name"].alias("name"), c["state_code"].alias("state"))))
    return joined.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.id").alias("municipality_id"),
        F.col("_best.name").alias("municipality_name"),
        F.col("_best.state").alias("municipality_state"))


def assign_municipality(store: DataFrame, municipality: DataFrame) -> DataFrame:
    """Per stored row: id and the containing municipality's id (NULL when none)."""
    return assign_points(store.select("id", "latitude", "longitude"), municipality) \
        .select("id", "municipality_id")


def occurrences_by_municipality(store: DataFrame, municipality: DataFrame) -> DataFrame:
    """Per municipality (zero counts included), plus one NULL row for points inside none."""
    placed = assign_points(store.select("id", "latitude", "longitude", "occurrence_date"), municipality)
    agg = placed.groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("occurrence_date").alias("first_occurrence_date"),
        F.max("occurrence_date").alias("last_occurrence_date"))
    m = municipality.select(F.col("id").alias("_mid"), "city_name", "state_code")
    joined = m.join(agg, m["_mid"] == agg["municipality_id"], "full")
    return joined.select(
        F.coalesce("_mid", "municipality_id").alias("municipality_id"), "city_name", "state_code",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        "first_occurrence_date", "last_occurrence_date")


def _fold(c: Column) -> Column:
    return F.lower(strip_text(c))


def city_name_mismatch(store: DataFrame, municipality: DataFrame) -> DataFrame:
    """Stored rows inside a municipality whose typed city or state names another one."""
    placed = assign_points(store.select("id", "city_name", "state_code", "latitude", "longitude"), municipality)
    match = (_fold(F.col("city_name")) == _fold(F.col("municipality_name"))) \
        & (_fold(F.col("state_code")) == _fold(F.col("municipality_state")))
    return (placed.filter(F.col("municipality_id").isNotNull() & ~F.coalesce(match, F.lit(False)))
            .select("id", "city_name", "state_code", "municipality_id", "municipality_name", "municipality_state"))


def municipality_areas(municipality: DataFrame) -> DataFrame:
    """Per municipality: area_km2 from planar ring areas scaled by the cosine of the ring's mean
    latitude (outer ring minus holes, summed over polygons)."""
    def polygon_km2(poly: Column) -> Column:
        outer = F.try_element_at(poly, F.lit(1))
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
        deg2 = ring_area_deg2(outer) - F.aggregate(holes, F.lit(0.0), lambda acc, h: acc + ring_area_deg2(h))
        mean_lat = F.radians(ring_mean_point(outer)["y"])
        return deg2 * KM_PER_DEGREE * KM_PER_DEGREE * F.cos(mean_lat)
    area = F.aggregate(F.coalesce("geom", F.array()), F.lit(0.0), lambda acc, p: acc + polygon_km2(p))
    return municipality.select(F.col("id").alias("municipality_id"), area.alias("area_km2"))


def municipality_density(store: DataFrame, municipality: DataFrame) -> DataFrame:
    """Occurrences per square kilometre for each municipality; NULL for one without an area."""
    placed = assign_municipality(store, municipality)
    counts = placed.filter(F.col("municipality_id").isNotNull()).groupBy("municipality_id") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    areas = municipality_areas(municipality)
    return (areas.join(counts, "municipality_id", "left")
            .withColumn("occurrences", F.coalesce("occurrences", F.lit(0)).cast("bigint"))
            .withColumn("density", F.try_divide("occurrences", "area_km2")))


def municipality_anchors(municipality: DataFrame) -> DataFrame:
    """Per municipality: the mean of its first polygon's outer ring (closing point left out)."""
    ring = F.try_element_at(F.try_element_at("geom", F.lit(1)), F.lit(1))
    return municipality.filter(F.size("geom") > 0).select(
        F.col("id").alias("municipality_id"), ring_mean_point(ring).alias("anchor"))


def nearest_municipality(store: DataFrame, municipality: DataFrame) -> DataFrame:
    """For stored points inside no municipality: the nearest anchor by great-circle distance.

    Points are compared only with anchors that can be nearest somewhere in their one-degree cell:
    by the triangle inequality, those no farther from the cell's centre than its nearest anchor
    plus the cell's diameter. There are at most 64,800 cells, whatever the number of points.
    """
    placed = assign_points(store.select("id", "latitude", "longitude"), municipality)
    outside = placed.filter(F.col("municipality_id").isNull()).select(
        "id", "latitude", "longitude", F.floor("longitude").alias("_cx"), F.floor("latitude").alias("_cy"))
    cells = outside.select("_cx", "_cy").distinct().agg(F.collect_list(F.struct("_cx", "_cy"))).scalar()
    by_cell = municipality_anchors(municipality).select("municipality_id", "anchor", F.explode(cells).alias("_c")).select(
        "municipality_id", "anchor", "_c._cx", "_c._cy",
        haversine_km(F.col("_c._cy") + 0.5, F.col("_c._cx") + 0.5, F.col("anchor.y"), F.col("anchor.x"),
                     EARTH_RADIUS_KM).alias("_d"))
    least = by_cell.groupBy("_cx", "_cy").agg(F.min("_d").alias("_least"))
    near = (by_cell.join(least, ["_cx", "_cy"]).filter(F.col("_d") <= F.col("_least") + CELL_DIAMETER_KM)
            .groupBy("_cx", "_cy").agg(F.collect_list(F.struct("municipality_id", "anchor")).alias("_anchors")))
    lat, lon = F.col("latitude"), F.col("longitude")
    scored = F.transform(F.coalesce("_anchors", F.array()), lambda a: F.struct(
        haversine_km(lat, lon, a["anchor"]["y"], a["anchor"]["x"], EARTH_RADIUS_KM).alias("d"),
        a["municipality_id"].alias("id")))
    best = F.array_min(scored)
    return outside.join(near, ["_cx", "_cy"], "left").select(
        "id", "latitude", "longitude", best["id"].alias("municipality_id"), best["d"].alias("distance_km"))


def municipality_category_counts(store: DataFrame, municipality: DataFrame) -> DataFrame:
    """Rows per (municipality located by the point, category)."""
    placed = assign_points(store.select("id", "category", "latitude", "longitude"), municipality)
    return placed.groupBy("municipality_id", "category").agg(F.count(F.lit(1)).alias("total_occurrences"))


def boundary_report(municipality: DataFrame) -> DataFrame:
    """Per boundary row: polygon, ring and point counts and whether it is well formed."""
    geom = F.coalesce("geom", F.array())
    rings = F.flatten(geom)
    n_points = F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r))

    def ring_ok(r: Column) -> Column:
        closed = (F.try_element_at(r, F.lit(1))["x"] == F.try_element_at(r, F.lit(-1))["x"]) \
            & (F.try_element_at(r, F.lit(1))["y"] == F.try_element_at(r, F.lit(-1))["y"])
        finite = F.forall(r, lambda p: p.isNotNull() & p["x"].between(-180, 180) & p["y"].between(-90, 90))
        return (F.size(r) >= 4) & F.coalesce(closed, F.lit(False)) & finite
    valid = (~F.coalesce(strip_text("city_name") == "", F.lit(True))
             & F.coalesce(strip_text("state_code").rlike(r"^\p{L}{2}$"), F.lit(False))
             & (F.size(geom) >= 1)
             & F.forall(geom, lambda poly: F.coalesce(F.size(poly), F.lit(0)) >= 1)
             & F.forall(rings, lambda r: F.coalesce(ring_ok(r), F.lit(False))))
    return municipality.select(
        "id", "city_code", "city_name", "state_code",
        F.size(geom).cast("int").alias("polygons"), F.size(rings).cast("int").alias("rings"),
        n_points.cast("int").alias("points"), F.coalesce(valid, F.lit(False)).alias("valid"))


# --- DuckDB statements of the results over `municipality` ------------------------------------------------

BOUNDARY_REPORT_SQL = r"""
WITH g AS (SELECT *, coalesce(geom, []) AS gg FROM municipality),
f AS (SELECT *, flatten(gg) AS rings FROM g)
SELECT id, city_code, city_name, state_code, CAST(len(gg) AS INT) AS polygons, CAST(len(rings) AS INT) AS rings,
  CAST(coalesce(list_sum(list_transform(rings, lambda r: len(r))), 0) AS INT) AS points,
  coalesce(
    city_name IS NOT NULL AND regexp_replace(city_name, '^\s+|\s+$', '', 'g') <> ''
    AND regexp_full_match(regexp_replace(coalesce(state_code, ''), '^\s+|\s+$', '', 'g'), '\p{L}{2}')
    AND len(gg) >= 1 AND list_bool_and(list_transform(gg, lambda p: len(coalesce(p, [])) >= 1))
    AND coalesce(list_bool_and(list_transform(rings, lambda r:
          len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y
          AND list_bool_and(list_transform(r, lambda p: p IS NOT NULL AND p.x BETWEEN -180 AND 180
                                                         AND p.y BETWEEN -90 AND 90)))), true),
    false) AS valid
FROM f
"""


# Point placement as a DuckDB statement: every (point, polygon) pair is tested with list lambdas.
_EDGES = "list_zip(r[1:len(r) - 1], r[2:len(r)])"
_CROSS = ("len(list_filter(" + _EDGES + ", lambda e: (e[1].y > py) <> (e[2].y > py) "
          "AND px < e[1].x + (py - e[1].y) * (e[2].x - e[1].x) / (e[2].y - e[1].y))) % 2 = 1")
_ON = ("len(list_filter(" + _EDGES + ", lambda e: (e[2].x - e[1].x) * (py - e[1].y) - (e[2].y - e[1].y) * (px - e[1].x) = 0 "
       "AND px BETWEEN least(e[1].x, e[2].x) AND greatest(e[1].x, e[2].x) "
       "AND py BETWEEN least(e[1].y, e[2].y) AND greatest(e[1].y, e[2].y))) > 0")

PLACED_POINTS_SQL = f"""
WITH polys AS (SELECT m.id AS mid, m.city_name AS m_city, m.state_code AS m_state, unnest(m.geom) AS poly
               FROM municipality m),
pairs AS (SELECT s.id, s.longitude AS px, s.latitude AS py, p.mid, p.poly FROM occurrence_store s, polys p),
tested AS (SELECT id, mid,
  (SELECT ({_ON.replace('r[', 'poly[1][').replace('len(r)', 'len(poly[1])')})
       OR ({_CROSS.replace('r[', 'poly[1][').replace('len(r)', 'len(poly[1])')})) AS in_outer,
  len(list_filter(poly[2:], lambda r: NOT ({_ON}) AND ({_CROSS}))) > 0 AS in_hole
  FROM pairs)
SELECT s.*, t.mid AS municipality_id FROM occurrence_store s
LEFT JOIN (SELECT id, MIN(mid) AS mid FROM tested WHERE in_outer AND NOT in_hole GROUP BY id) t ON s.id = t.id
"""

ASSIGN_MUNICIPALITY_SQL = f"SELECT id, municipality_id FROM ({PLACED_POINTS_SQL})"

OCCURRENCES_BY_MUNICIPALITY_SQL = f"""
WITH placed AS ({PLACED_POINTS_SQL}),
agg AS (SELECT municipality_id, COUNT(*) AS occurrences, MIN(occurrence_date) AS first_occurrence_date,
          MAX(occurrence_date) AS last_occurrence_date FROM placed GROUP BY municipality_id)
SELECT coalesce(m.id, a.municipality_id) AS municipality_id, m.city_name, m.state_code,
  coalesce(a.occurrences, 0) AS occurrences, a.first_occurrence_date, a.last_occurrence_date
FROM municipality m FULL JOIN agg a ON m.id = a.municipality_id
"""

CITY_NAME_MISMATCH_SQL = rf"""
WITH placed AS ({PLACED_POINTS_SQL})
SELECT p.id, p.city_name, p.state_code, p.municipality_id, m.city_name AS municipality_name,
  m.state_code AS municipality_state
FROM placed p JOIN municipality m ON p.municipality_id = m.id
WHERE NOT coalesce(lower(regexp_replace(p.city_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(m.city_name, '^\s+|\s+$', '', 'g'))
               AND lower(regexp_replace(p.state_code, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(m.state_code, '^\s+|\s+$', '', 'g')), false)
"""

MUNICIPALITY_CATEGORY_COUNTS_SQL = f"""
SELECT municipality_id, category, COUNT(*) AS total_occurrences FROM ({PLACED_POINTS_SQL}) GROUP BY ALL
"""

_RING_AREA = "abs(list_sum(list_transform(list_zip(r[1:len(r) - 1], r[2:len(r)]), lambda e: e[1].x * e[2].y - e[2].x * e[1].y))) / 2"

MUNICIPALITY_DENSITY_SQL = f"""
WITH polys AS (SELECT id, unnest(geom) AS poly FROM municipality),
areas AS (SELECT id, SUM((
    (SELECT {_RING_AREA.replace('r[', 'poly[1][').replace('len(r)', 'len(poly[1])')})
    - coalesce(list_sum(list_transform(poly[2:], lambda r: {_RING_AREA})), 0))
    * 111.32 * 111.32 * cos(radians(list_avg(list_transform(poly[1][1:len(poly[1]) - 1], lambda q: q.y))))) AS area_km2
  FROM polys GROUP BY id),
counts AS (SELECT municipality_id, COUNT(*) AS n FROM ({PLACED_POINTS_SQL}) WHERE municipality_id IS NOT NULL GROUP BY ALL)
SELECT m.id AS municipality_id, coalesce(a.area_km2, 0.0) AS area_km2, coalesce(c.n, 0) AS occurrences,
  coalesce(c.n, 0) / coalesce(a.area_km2, 0.0) AS density
FROM municipality m LEFT JOIN areas a ON a.id = m.id LEFT JOIN counts c ON c.municipality_id = m.id
"""

NEAREST_MUNICIPALITY_SQL = f"""
WITH anchors AS (SELECT id AS mid,
    list_avg(list_transform(geom[1][1][1:len(geom[1][1]) - 1], lambda q: q.x)) AS ax,
    list_avg(list_transform(geom[1][1][1:len(geom[1][1]) - 1], lambda q: q.y)) AS ay FROM municipality WHERE len(geom) > 0),
outside AS (SELECT id, latitude, longitude FROM ({PLACED_POINTS_SQL}) WHERE municipality_id IS NULL),
d AS (SELECT o.id, o.latitude, o.longitude, a.mid,
  2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(a.ay) - radians(o.latitude)) / 2), 2)
    + cos(radians(o.latitude)) * cos(radians(a.ay)) * pow(sin((radians(a.ax) - radians(o.longitude)) / 2), 2)))) AS dist
  FROM outside o, anchors a)
SELECT id, latitude, longitude, arg_min(mid, (dist, mid)) AS municipality_id, MIN(dist) AS distance_km FROM d GROUP BY ALL
"""
