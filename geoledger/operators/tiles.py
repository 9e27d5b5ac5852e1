"""The occurrence map in tiles: clusters where reports are many, single reports where a tile holds few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.operators.layers import _cell_sql, marker_popup, with_cells
from geoledger.operators.skew import lookup
from geoledger.session import materialize
from geoledger.sources.geojson import feature_json

CELL_PX = 16
TILE = ["zoom", "tile_x", "tile_y"]
# Tiles down to this zoom are few (at most 87,381), so they may be broadcast. Each deeper one holds at most
# 4 ** (max_zoom - 9) tiles of the finest zoom.
WIDE_ZOOM = 8


def _up(column: str, levels: Column) -> Column:
    """A cell or tile number `levels` zooms further out."""
    return F.call_function("shiftright", F.col(column), levels.cast("int"))


def map_tiles(store: DataFrame, max_points: int = 2000, max_zoom: int = 18) -> DataFrame:
    """One row per cluster or single report: zoom, tile_x, tile_y, cx, cy, id, reports, latitude, longitude, popup.

    A tile with more than `max_points` reports shows one cluster per cell, and the tiles within it join the map at the
    next zoom. Other tiles, and all at `max_zoom`, show their reports singly. Clusters have no id and no popup.

    A tile within a crowded one is never more crowded, so the zoom at which a report stands alone is the number of
    crowded tiles around it. That is worked out once for each tile of the finest zoom.
    """
    rows = with_cells(store, max_zoom, CELL_PX).withColumns({"fx": F.shiftright("cx", 4), "fy": F.shiftright("cy", 4)})
    cells = materialize(rows.groupBy("fx", "fy", "cx", "cy").agg(
        F.count("*").alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon")), "map-cells")
    finest = cells.groupBy("fx", "fy").agg(F.sum("n").alias("n"))
    out = F.lit(max_zoom) - F.col("zoom")
    around = (finest.select("fx", "fy", "n", F.explode(F.sequence(F.lit(0), F.lit(max(max_zoom - 1, 0)))).alias("zoom"))
              .where(F.col("zoom") < max_zoom).withColumns({"tile_x": _up("fx", out), "tile_y": _up("fy", out)}))
    crowded = materialize(around.groupBy(*TILE).agg(F.sum("n").alias("total")).where(F.col("total") > max_points).select(*TILE), "crowded-tiles")
    wide = F.col("zoom") <= WIDE_ZOOM
    inside = around.where(wide).join(F.broadcast(crowded.where(wide)), TILE).unionByName(around.where(~wide).join(crowded.where(~wide), TILE))
    depths = materialize(
        finest.withColumn("crowded", F.lit(0)).unionByName(inside.select("fx", "fy", F.lit(0).alias("n"), F.lit(1).alias("crowded")))
        .groupBy("fx", "fy").agg(F.sum("n").alias("n"), F.sum("crowded").alias("depth")), "map-depths")

    place = {"cx": _up("cx", out), "cy": _up("cy", out)}
    tile = {"tile_x": F.shiftright("cx", 4), "tile_y": F.shiftright("cy", 4)}
    clusters = (cells.join(depths.where("depth > 0").select("fx", "fy", "depth"), ["fx", "fy"])
                .select("cx", "cy", "n", "lat", "lon", F.explode(F.sequence(F.lit(0), F.col("depth") - 1)).alias("zoom"))
                .withColumns(place).groupBy("zoom", "cx", "cy")
                .agg(F.sum("n").alias("reports"), (F.sum("lat") / F.sum("n")).alias("latitude"), (F.sum("lon") / F.sum("n")).alias("longitude"))
                .withColumns({"id": F.lit(None).cast("long"), "popup": F.lit(None).cast("string")}))
    single = (lookup(rows, depths, ["fx", "fy"], "n").withColumn("zoom", F.col("depth")).withColumns(place)
              .withColumns({"reports": F.lit(1).cast("long"), "popup": marker_popup()}))
    columns = ["cx", "cy", "id", "reports", "latitude", "longitude", "popup"]
    return (clusters.select("zoom", *columns).unionByName(single.select("zoom", *columns)).withColumns(tile)
            .select(F.col("zoom").cast("int").alias("zoom"), "tile_x", "tile_y", *columns))


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Each tile as one GeoJSON FeatureCollection, `zoom=Z/tile_x=X/tile_y=Y/part-….txt` in the new folder `path`.

    Features are written line by line in the order of a tile's rows, so no tile has to fit into memory.
    """
    order = Window.partitionBy(*TILE).orderBy("cx", "cy", "id")
    opening = F.when(F.row_number().over(order) == 1, '{"type":"FeatureCollection","features":[').otherwise(",")
    closing = F.when(F.lead(F.lit(1)).over(order).isNull(), "]}").otherwise("")
    lines = tiles.withColumn("feature", feature_json(tiles, ["id", "reports", "popup"]))
    (lines.select(*TILE, F.concat(opening, "feature", closing).alias("value"))
     .write.partitionBy(*TILE).option("compression", "none").text(path))


# --- DuckDB statement of the tiles over `occurrence_store` -------------------------------------------

def _tiles_sql(max_points: int = 2000, max_zoom: int = 18) -> str:
    levels = " UNION ALL ".join(f"SELECT {z} AS zoom, id, latitude, longitude, {_cell_sql(z, CELL_PX)} FROM occurrence_store"
                                for z in range(max_zoom + 1))
    return f"""
WITH placed AS (SELECT *, cx // 16 AS tile_x, cy // 16 AS tile_y FROM ({levels})),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY zoom, tile_x, tile_y) > {max_points} AND zoom < {max_zoom} AS crowded FROM placed),
shown AS (SELECT *, coalesce(lag(crowded) OVER (PARTITION BY id ORDER BY zoom), true) AS joined FROM counted)
SELECT zoom, tile_x, tile_y, cx, cy, CASE WHEN NOT crowded THEN id END AS id, COUNT(*) AS reports,
  AVG(latitude) AS latitude, AVG(longitude) AS longitude
FROM shown WHERE joined GROUP BY ALL
"""


MAP_TILES_SQL = _tiles_sql()
