"""Map layers over the stored occurrences: density cells, marker clusters, samples and hotspots.

Nothing here ships detail rows to one machine: heat and cluster layers are per-cell aggregates,
and the samples choose rows by a seeded hash so they are exact, repeatable and independent of
partitioning.
"""

from __future__ import annotations

import math

from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.geometry import (
    EARTH_RADIUS_KM, cell_width, haversine_km, mercator_cell_x, mercator_cell_y,
)
from geoledger.functions.text import html_escape
from geoledger.session import checkpoint_dir

CITY = ("city_name", "state_code")


def _n() -> Column:
    return F.count(F.lit(1))


def with_cells(df: DataFrame, zoom: int, cell_px: int, prefix: str = "") -> DataFrame:
    """Add Web Mercator cell columns cx, cy at one zoom."""
    w = cell_width(zoom, cell_px)
    return df.withColumns({
        f"{prefix}cx": mercator_cell_x("longitude", w).cast("bigint"),
        f"{prefix}cy": mercator_cell_y("latitude", w).cast("bigint"),
    })


def heat_grid(store: DataFrame, zoom: int = 8, cell_px: int = 15) -> DataFrame:
    """Point count and mean position per non-empty map cell at one zoom."""
    cells = with_cells(store.select("latitude", "longitude"), zoom, cell_px)
    return cells.groupBy("cx", "cy").agg(
        _n().alias("points"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
    ).select(F.lit(zoom).cast("int").alias("zoom"), "cx", "cy", "points", "latitude", "longitude")


def marker_clusters(store: DataFrame, zooms: tuple[int, ...] = tuple(range(19)), cell_px: int = 80) -> DataFrame:
    """Count and centroid of points per map cell at several zooms.

    Cells nest: the cell width doubles exactly from one zoom to the next, so a cell at zoom z is
    the cell at the finest zoom Z shifted right by Z - z bits.  Points are aggregated once at Z
    (count and coordinate sums), then those fine cells are rolled up to every requested zoom.
    """
    finest = max(zooms)
    fine = with_cells(store.select("latitude", "longitude"), finest, cell_px).groupBy("cx", "cy").agg(
        _n().alias("n"), F.sum("latitude").alias("slat"), F.sum("longitude").alias("slon"))
    levels = F.explode(F.array(*[F.lit(z) for z in sorted(set(zooms))])).alias("zoom")
    rolled = (fine.select(levels, "cx", "cy", "n", "slat", "slon")
              .withColumn("_shift", (F.lit(finest) - F.col("zoom")).cast("int"))
              .select(F.col("zoom").cast("int").alias("zoom"),
                      F.expr("shiftright(cx, _shift)").alias("cx"), F.expr("shiftright(cy, _shift)").alias("cy"),
                      "n", "slat", "slon"))
    return rolled.groupBy("zoom", "cx", "cy").agg(
        F.sum("n").alias("points"), (F.sum("slat") / F.sum("n")).alias("latitude"),
        (F.sum("slon") / F.sum("n")).alias("longitude"))


def seeded_uniform(seed: int, key: Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and a row key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)


def seeded_sample(df: DataFrame, size: int, seed: int, key: str = "id") -> DataFrame:
    """Exactly min(size, rows) distinct rows, uniform without replacement, chosen by a seeded hash.

    The rows with the `size` smallest draws are kept.  To avoid funnelling every partition's top
    rows into one task, rows are first filtered by a threshold that lets through about
    size + 8 * sqrt(size) + 64 rows; should that ever let through too few (probability below
    1e-15), the filter opens up to all rows, so the result is exact in every case.
    """
    u = seeded_uniform(seed, F.col(key))
    drawn = df.withColumn("_u", u)
    total = drawn.agg(F.count(F.lit(1))).scalar()
    margin = size + 8.0 * math.sqrt(size) + 64.0
    p = F.least(F.lit(1.0), F.lit(margin) / F.greatest(total, F.lit(1)))
    passing = drawn.agg(F.count_if(F.col("_u") < p)).scalar()
    short = passing < F.least(F.lit(size), total)
    return drawn.filter((F.col("_u") < p) | short).orderBy("_u", key).limit(size).drop("_u")


def marker_popup() -> Column:
    """The popup text of one report's marker."""
    return F.concat(
        F.lit("<b>Categoria:</b> "), html_escape("category"),
        F.lit("<br><b>Cidade:</b> "), html_escape("city_name"), F.lit("/"), html_escape("state_code"),
        F.lit("<br><b>Data:</b> "), html_escape(F.date_format("occurrence_date", "yyyy-MM-dd")),
        F.lit("<br><b>ID:</b> "), html_escape("id"))


def sample_markers(store: DataFrame, size: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of stored rows with their marker popup text."""
    sample = seeded_sample(store.select("id", "latitude", "longitude", "category", *CITY, "occurrence_date"),
                           size, seed)
    return sample.select("id", "latitude", "longitude", marker_popup().alias("popup"))


def stratified_sample(df: DataFrame, groups: list[str], k: int, seed: int, key: str = "id",
                      splits: int = 64) -> DataFrame:
    """Exactly min(k, rows of the group) rows per group, uniform without replacement.

    Two rounds keep a hot group from landing in one task: first the top-k draws per
    (group, split) with the rows hashed over `splits` splits, then the top-k per group among those
    at most k * splits survivors.
    """
    u = seeded_uniform(seed, F.col(key))
    drawn = df.withColumns({"_u": u, "_split": F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(splits))})
    first = Window.partitionBy(*groups, "_split").orderBy("_u", key)
    kept = drawn.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    second = Window.partitionBy(*groups).orderBy("_u", key)
    return kept.withColumn("_r", F.row_number().over(second)).filter(F.col("_r") <= k).drop("_u", "_split", "_r")


def stratified_city_sample(store: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to k seeded uniform rows per (city_name, state_code)."""
    cols = store.select("id", *CITY, "category", "occurrence_date")
    return stratified_sample(cols, list(CITY), k, seed)


def radius_search(store: DataFrame, lat: float = -23.5, lon: float = -47.5, radius_km: float = 10.0) -> DataFrame:
    """Rows within `radius_km` great-circle distance of (lat, lon), with the distance.

    A bounding box around the circle is applied first; it is a plain range filter on latitude and
    longitude, so it reaches the Parquet scan and skips row groups far from the centre.
    """
    pts = store.select("id", "latitude", "longitude")
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.000001 + 1e-9
    if abs(lat) + dlat < 89.0:
        ang = min(1.0, math.sin(radius_km / EARTH_RADIUS_KM) / math.cos(math.radians(abs(lat) + dlat)))
        dlon = math.degrees(math.asin(ang)) * 1.000001 + 1e-9
        pts = pts.filter(F.col("latitude").between(lat - dlat, lat + dlat)
                         & F.col("longitude").between(lon - dlon, lon + dlon))
    dist = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    return pts.withColumn("distance_km", dist).filter(F.col("distance_km") <= radius_km).select("id", "distance_km")


def heavy_hitter_cells(store: DataFrame, phi: float = 0.005, zoom: int = 8, cell_px: int = 15) -> DataFrame:
    """Cells holding at least phi of all rows.

    Counts are exact (partially aggregated per task, one shuffle of at most one row per cell and
    task), which meets any error allowance; the threshold uses the total as a scalar subquery.
    """
    cells = heat_grid(store, zoom, cell_px)
    total = cells.agg(F.sum("points")).scalar()
    return cells.filter(F.col("points") >= total * F.lit(phi)).select("cx", "cy", "points")


def space_time_hotspots(store: DataFrame, zoom: int = 8, cell_px: int = 15) -> DataFrame:
    """Getis-Ord Gi* of every map cell and week with reports: how far it and its neighbours exceed chance.

    The cube spans all cells and weeks between the least and the greatest with reports. Its empty cells
    count in the mean, the deviation and the neighbourhoods, but are never built: each cell with reports
    adds its count to the up to 27 cells around it, and sums and sizes follow from the cube's edges.
    """
    week = F.date_trunc("week", "occurrence_date").cast("date")
    dated = store.filter(F.col("occurrence_date").isNotNull())
    counts = (with_cells(dated, zoom, cell_px).withColumn("cw", F.floor(F.unix_date(week) / 7))
              .groupBy("cx", "cy", "cw").agg(F.min(week).alias("week"), _n().alias("n")))
    axes = ("cx", "cy", "cw")
    edges = counts.agg(*[f(c).alias(f"{name}_{c}") for c in axes for name, f in (("low", F.min), ("high", F.max))],
                       F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    total, squares = edges.total or 0, edges.squares or 0
    size = math.prod((edges[f"high_{c}"] or 0) - (edges[f"low_{c}"] or 0) + 1 for c in axes)
    mean, deviation = total / size, math.sqrt(size * squares - total * total) / size

    steps = F.explode(F.array(*[F.struct(*[F.lit(d).alias(c) for c, d in zip(axes, s)])
                                for s in product((-1, 0, 1), repeat=3)])).alias("s")
    here = (F.col("s.cx") == 0) & (F.col("s.cy") == 0) & (F.col("s.cw") == 0)
    near = (counts.select("*", steps)
            .select(*[(F.col(c) + F.col(f"s.{c}")).alias(c) for c in axes], "n",
                    F.when(here, F.col("n")).alias("own"), F.when(here, F.col("week")).alias("week"))
            .groupBy(*axes).agg(F.max("week").alias("week"), F.max("own").alias("occurrences"), F.sum("n").alias("nearby"))
            .filter(F.col("occurrences").isNotNull()))
    k = reduce(lambda a, b: a * b, [
        F.least(F.col(c) + 1, F.lit(edges[f"high_{c}"])) - F.greatest(F.col(c) - 1, F.lit(edges[f"low_{c}"])) + 1 for c in axes]).cast("double")
    spread = F.lit(deviation) * F.sqrt((F.lit(float(size)) * k - k * k) / F.lit(float(max(size - 1, 1))))
    return near.select("cx", "cy", "week", "occurrences", "nearby",
                       F.when(spread > 0, (F.col("nearby") - F.lit(mean) * k) / spread).alias("z_score"))


def hot_cell_components(spark: SparkSession, store: DataFrame, zoom: int = 8, cell_px: int = 15,
                        factor: float = 2.0, checkpoint_every: int = 4) -> DataFrame:
    """Connected areas of hot cells (points >= factor * mean points per non-empty cell).

    Cells touching in any of 8 directions are adjacent.  Components are found by minimum-label
    propagation over the adjacency edges, with pointer jumping: each round every cell takes the
    least label among itself and its neighbours, then the label held by the cell its label names;
    rounds stop when no label changes.  Labels are cached per round and
    checkpointed to the shared checkpoint folder every `checkpoint_every` rounds.
    """
    checkpoint_dir(spark)
    cells = heat_grid(store, zoom, cell_px).select("cx", "cy", "points")
    mean = cells.agg(F.avg("points")).scalar()
    hot = cells.filter(F.col("points") >= F.lit(factor) * mean).checkpoint()
    shift = F.lit(1 << 32)

    def label_of(x: Column, y: Column) -> Column:
        return x * shift + y

    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                                  for dx in (-1, 0, 1) for dy in (-1, 0, 1)])).alias("o")
    nb = hot.select("cx", "cy", offsets).select(
        "cx", "cy", (F.col("cx") + F.col("o.dx")).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy"))
    edges = nb.join(hot.select(F.col("cx").alias("ncx"), F.col("cy").alias("ncy")), ["ncx", "ncy"]) \
        .select("cx", "cy", "ncx", "ncy").checkpoint()
    labels = hot.select("cx", "cy", label_of(F.col("cx"), F.col("cy")).alias("label")).checkpoint()
    for round_no in count(1):
        nl = labels.select(F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("label").alias("nlabel"))
        step = edges.join(nl, ["ncx", "ncy"]).groupBy("cx", "cy").agg(F.min("nlabel").alias("label"))
        # Pointer jumping: also take the label currently held by the cell a label names.  That
        # cell lies in the same area and holds a label no greater, so labels stay within their
        # area while the number of rounds drops from the area's diameter to about its logarithm.
        held = step.select(label_of(F.col("cx"), F.col("cy")).alias("_via"), F.col("label").alias("_held"))
        step = (step.join(held, step["label"] == held["_via"], "left")
                .select("cx", "cy", F.least(F.col("label"), F.coalesce(F.col("_held"), F.col("label"))).alias("label")))
        # Cached, and materialised by the change count itself: one job per round.  Every few
        # rounds the labels are checkpointed to the shared folder so lineage stays short.
        step = step.checkpoint() if round_no % checkpoint_every == 0 else step.cache()
        changed = step.join(labels.withColumnRenamed("label", "old"), ["cx", "cy"]) \
            .filter(F.col("label") != F.col("old")).count()
        labels.unpersist()
        labels = step
        if changed == 0:
            break
    area = labels.groupBy("label").agg(F.count(F.lit(1)).alias("area_cells"))
    out = hot.join(labels, ["cx", "cy"]).join(area, "label")
    area_points = out.groupBy("label").agg(F.sum("points").alias("area_points"))
    return out.join(area_points, "label").select(
        "cx", "cy", "points",
        F.floor(F.col("label") / shift).cast("bigint").alias("area_cx"),
        F.pmod(F.col("label"), shift).cast("bigint").alias("area_cy"),
        "area_cells", "area_points")


# --- DuckDB statements of the results over `occurrence_store` ---------------------------------------

def _cell_sql(zoom: int, cell_px: int) -> str:
    w = f"(256.0 * pow(2, {zoom}) / {cell_px})"
    lat = "greatest(least(latitude, 85.051129), -85.051129)"
    return (f"CAST(floor((longitude + 180.0) / 360.0 * {w}) AS BIGINT) AS cx, "
            f"CAST(floor((1.0 - ln(tan(pi() / 4 + radians({lat}) / 2)) / pi()) / 2.0 * {w}) AS BIGINT) AS cy")


HEAT_GRID_SQL = f"""
SELECT 8 AS zoom, cx, cy, COUNT(*) AS points, AVG(latitude) AS latitude, AVG(longitude) AS longitude
FROM (SELECT latitude, longitude, {_cell_sql(8, 15)} FROM occurrence_store) GROUP BY cx, cy
"""

MARKER_CLUSTERS_SQL = " UNION ALL ".join(
    f"SELECT {z} AS zoom, cx, cy, COUNT(*) AS points, AVG(latitude) AS latitude, AVG(longitude) AS longitude "
    f"FROM (SELECT latitude, longitude, {_cell_sql(z, 80)} FROM occurrence_store) GROUP BY cx, cy"
    for z in range(19))

RADIUS_SEARCH_SQL = """
SELECT id, d AS distance_km FROM (
  SELECT id, 2 * 6371.0088 * asin(sqrt(least(1.0,
    pow(sin((radians(latitude) - radians(-23.5)) / 2), 2)
    + cos(radians(-23.5)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-47.5)) / 2), 2)))) AS d
  FROM occurrence_store) WHERE d <= 10
"""

HEAVY_HITTER_CELLS_SQL = f"""
SELECT cx, cy, COUNT(*) AS points FROM (SELECT {_cell_sql(8, 15)} FROM occurrence_store)
GROUP BY cx, cy HAVING COUNT(*) >= 0.005 * (SELECT COUNT(*) FROM occurrence_store)
"""

HOT_CELL_COMPONENTS_SQL = f"""
WITH RECURSIVE cells AS (
  SELECT cx, cy, COUNT(*) AS points FROM (SELECT {_cell_sql(8, 15)} FROM occurrence_store) GROUP BY cx, cy),
hot AS (SELECT * FROM cells WHERE points >= 2 * (SELECT AVG(points) FROM cells)),
edges AS (SELECT a.cx, a.cy, b.cx AS ncx, b.cy AS ncy FROM hot a JOIN hot b
          ON abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1),
walk(cx, cy, scx, scy) AS (
  SELECT cx, cy, cx, cy FROM hot
  UNION SELECT e.ncx, e.ncy, w.scx, w.scy FROM walk w JOIN edges e ON e.cx = w.cx AND e.cy = w.cy),
lab AS (SELECT cx, cy, min((scx, scy)) AS a FROM walk GROUP BY cx, cy),
sized AS (SELECT lab.*, h.points, COUNT(*) OVER (PARTITION BY a) AS area_cells,
                 SUM(h.points) OVER (PARTITION BY a) AS area_points
          FROM lab JOIN hot h USING (cx, cy))
SELECT cx, cy, points, a[1] AS area_cx, a[2] AS area_cy, area_cells, CAST(area_points AS BIGINT) AS area_points FROM sized
"""

SPACE_TIME_HOTSPOTS_SQL = f"""
WITH cells AS (SELECT cx, cy, CAST(date_trunc('week', occurrence_date) AS DATE) AS week, COUNT(*) AS n
  FROM (SELECT occurrence_date, {_cell_sql(8, 15)} FROM occurrence_store WHERE occurrence_date IS NOT NULL) GROUP BY ALL),
cube AS (SELECT x.cx, y.cy, CAST(w.week AS DATE) AS week FROM (SELECT unnest(range(MIN(cx), MAX(cx) + 1)) AS cx FROM cells) x,
  (SELECT unnest(range(MIN(cy), MAX(cy) + 1)) AS cy FROM cells) y,
  (SELECT unnest(range(MIN(week), MAX(week) + 1, INTERVAL 7 DAY)) AS week FROM cells) w),
s AS (SELECT COUNT(*) AS size, AVG(coalesce(n, 0)) AS m, stddev_pop(coalesce(n, 0)) AS d FROM cube LEFT JOIN cells USING (cx, cy, week)),
near AS (SELECT c.cx, c.cy, c.week, c.n, SUM(o.n) AS nearby FROM cells c JOIN cells o ON o.cx BETWEEN c.cx - 1 AND c.cx + 1
  AND o.cy BETWEEN c.cy - 1 AND c.cy + 1 AND o.week BETWEEN c.week - 7 AND c.week + 7 GROUP BY ALL),
reach AS (SELECT n.*, (SELECT COUNT(*) FROM range(-1, 2) a(i) WHERE cx + i BETWEEN (SELECT MIN(cx) FROM cells) AND (SELECT MAX(cx) FROM cells))
  * (SELECT COUNT(*) FROM range(-1, 2) a(i) WHERE cy + i BETWEEN (SELECT MIN(cy) FROM cells) AND (SELECT MAX(cy) FROM cells))
  * (SELECT COUNT(*) FROM range(-1, 2) a(i) WHERE week + CAST(7 * i AS INT) BETWEEN (SELECT MIN(week) FROM cells) AND (SELECT MAX(week) FROM cells)) AS k
  FROM near n)
SELECT cx, cy, week, n AS occurrences, CAST(nearby AS BIGINT) AS nearby,
  (nearby - m * k) / nullif(d * sqrt((size * k - k * k) / nullif(size - 1, 0)), 0) AS z_score FROM reach, s
"""
