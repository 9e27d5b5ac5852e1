"""Point, map-cell and distance expressions.

Points are `struct<x:double, y:double>` with x the longitude and y the latitude in degrees
(EPSG:4326); polygons are arrays of rings, each ring an array of such points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest latitude the Web Mercator projection covers.
MERCATOR_MAX_LAT = 85.051129
# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088
# Kilometres per degree at the equator, used for planar area estimates.
KM_PER_DEGREE = 111.32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct; x is the longitude."""
    return F.struct(_col(lon).alias("x"), _col(lat).alias("y"))


def cell_width(zoom: Column | int, cell_px: int) -> Column:
    """Number of map cells across the world at a zoom level."""
    return F.lit(256.0) * F.pow(F.lit(2.0), zoom if isinstance(zoom, Column) else F.lit(float(zoom))) / F.lit(float(cell_px))


def mercator_cell_x(lon: Column | str, width: Column) -> Column:
    return F.floor((_col(lon) + 180.0) / 360.0 * width)


def mercator_cell_y(lat: Column | str, width: Column) -> Column:
    clamped = F.greatest(F.least(_col(lat), F.lit(MERCATOR_MAX_LAT)), F.lit(-MERCATOR_MAX_LAT))
    phi = F.radians(clamped)
    return F.floor((1.0 - F.ln(F.tan(F.lit(math.pi / 4) + phi / 2.0)) / math.pi) / 2.0 * width)


def haversine_km(lat1: Column | str | float, lon1: Column | str | float,
                 lat2: Column | str | float, lon2: Column | str | float,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    def c(v):
        return F.lit(float(v)) if isinstance(v, (int, float)) else _col(v)
    p1, p2 = F.radians(c(lat1)), F.radians(c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(c(lon2)) - F.radians(c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2.0 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def ring_edges(ring: Column) -> Column:
    """Consecutive point pairs (a, b) of a ring, as an array of structs."""
    return F.arrays_zip(
        F.slice(ring, 1, F.size(ring) - 1).alias("a"),
        F.slice(ring, 2, F.size(ring) - 1).alias("b"),
    )


def _crossings(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges a ray from (px, py) towards +x crosses (even-odd rule)."""
    def crosses(e: Column) -> Column:
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        straddles = (ay > py) != (by > py)
        x_at = ax + (py - ay) * (bx - ax) / (by - ay)
        return straddles & (px < x_at)
    return F.size(F.filter(edges, crosses))


def _on_boundary(edges: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies exactly on one of the edges."""
    def on_edge(e: Column) -> Column:
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        return (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)) \
            & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) & (cross == 0)
    return F.exists(edges, on_edge)


def polygon_contains(rings: Column, px: Column, py: Column) -> Column:
    """Point in polygon: inside or on the outer ring, and not strictly inside any hole.

    `rings` holds the `ring_edges` of each ring, so that they are paired once and not for every point.
    """
    outer = F.try_element_at(rings, F.lit(1))
    in_outer = _on_boundary(outer, px, py) | (_crossings(outer, px, py) % 2 == 1)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda h: ~_on_boundary(h, px, py) & (_crossings(h, px, py) % 2 == 1))
    return in_outer & ~in_hole


def ring_area_deg2(ring: Column) -> Column:
    """Absolute planar shoelace area of a closed ring, in square degrees."""
    twice = F.aggregate(
        ring_edges(ring), F.lit(0.0),
        lambda acc, e: acc + e["a"]["x"] * e["b"]["y"] - e["b"]["x"] * e["a"]["y"],
    )
    return F.abs(twice) / 2.0


def ring_mean_point(ring: Column) -> Column:
    """Mean of a closed ring's points, closing point left out, as a point struct."""
    open_ring = F.slice(ring, 1, F.size(ring) - 1)
    n = F.size(open_ring)
    sx = F.aggregate(open_ring, F.lit(0.0), lambda acc, p: acc + p["x"])
    sy = F.aggregate(open_ring, F.lit(0.0), lambda acc, p: acc + p["y"])
    return F.struct((sx / n).alias("x"), (sy / n).alias("y"))
