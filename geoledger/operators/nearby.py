"""Reports near each other in space and time: incidents, and problems that follow one another.

Points fall into map cells so small that all points of one cell are within the radius of each other. A
search then works on cells: only pairs of neighbouring cells that both hold reports are looked at, and
equal places count once. Places of a crowded cell are kept in blocks of bounded size, and two blocks are
compared until the first match, so a crowded spot never forms all its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.geometry import EARTH_RADIUS_KM, haversine_km
from geoledger.operators.graph import components
from geoledger.operators.skew import lookup, shuffled
from geoledger.session import materialize

#: Distinct places of a cell that are compared at once.
BLOCK_PLACES = 64
PLACE = ["day", "latitude", "longitude"]


@dataclass(frozen=True)
class Grid:
    """Cells whose points are all within `radius_km`, and how far cells within reach can lie apart."""

    radius_km: float
    side: float
    columns: int
    columns_away: int
    rows_away: int = 2

    @staticmethod
    def over(points: DataFrame, radius_m: float) -> Grid:
        """A grid for `points`; meridians converge, so reach in columns depends on the farthest latitude."""
        angle = radius_m / 1000 / EARTH_RADIUS_KM
        side = math.degrees(angle) / math.sqrt(2) * (1 - 1e-6)
        columns = math.ceil(360 / side)
        farthest = points.agg(F.coalesce(F.max(F.abs("latitude")), F.lit(0.0))).first()[0]
        shrink = math.sin(angle / 2) / max(math.cos(math.radians(min(farthest, 90.0))), 1e-12)
        away = math.degrees(2 * math.asin(min(1.0, shrink))) * columns / 360
        return Grid(radius_m / 1000, side, columns, min(int(away) + 1, columns // 2))

    def cell(self) -> dict[str, Column]:
        """Cell columns `row` and `column` of a point; columns go round the Earth."""
        return {"row": F.floor(F.col("latitude") / self.side),
                "column": F.pmod(F.floor((F.col("longitude") + 180.0) / 360.0 * self.columns), F.lit(self.columns))}

    def near(self, a: Column, b: Column) -> Column:
        return haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= self.radius_km

    def neighbours(self, spans: range, half: bool) -> Column:
        """Steps to the cells within reach; with `half`, one of each two opposite steps."""
        rows, columns = (range(-n, n + 1) for n in (self.rows_away, self.columns_away))
        steps = [s for s in product(rows, columns, spans) if not half or s > (0, 0, 0)]
        return F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(s, ("rows", "columns", "spans"))]) for s in steps]))

    def reached(self, cells: DataFrame, spans: range, half: bool) -> DataFrame:
        """`cells` (row, column, span and others) once for each neighbour cell, whose place replaces their own."""
        return cells.withColumn("step", self.neighbours(spans, half)).withColumns({
            "row": F.col("row") + F.col("step.rows"), "span": F.col("span") + F.col("step.spans"),
            "column": F.pmod(F.col("column") + F.col("step.columns"), F.lit(self.columns))}).drop("step")


def _blocks(places: DataFrame, cells: DataFrame, key: list[str]) -> DataFrame:
    """Places of each cell (node) in arrays of about `BLOCK_PLACES`, numbered from 0."""
    parts = F.ceil(F.col("places") / BLOCK_PLACES)
    return (lookup(places.select(*key, *PLACE), cells.select(*key, "node", "places"), key, "places")
            .groupBy("node", F.pmod(F.xxhash64(*PLACE), parts).alias("block")).agg(F.collect_list(F.struct(*PLACE)).alias("at")))


def _meeting(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """`pairs` of nodes (u, v) with every two blocks of theirs (`here`, `there`)."""
    return (pairs.join(shuffled(left.select(F.col("node").alias("u"), F.col("at").alias("here"))), "u")
            .join(shuffled(right.select(F.col("node").alias("v"), F.col("at").alias("there"))), "v"))


def incident_members(reports: DataFrame, radius_m: float = 100, days: int = 7) -> DataFrame:
    """The incident of each report (id, category, occurrence_date, latitude, longitude, incident_id).

    incident_id is the least id of the incident.

    Reports of one category within `radius_m` and `days` of each other belong together, and so does every
    chain of them. Reports without date, category or place stand alone.
    """
    reports = reports.select("id", "category", "occurrence_date", "latitude", "longitude")
    usable = F.col("occurrence_date").isNotNull() & F.col("category").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    grid = Grid.over(reports, radius_m)
    key = ["category", "row", "column", "span"]
    rows = reports.where(usable).withColumn("day", F.unix_date("occurrence_date")).withColumns(
        grid.cell() | {"span": F.floor(F.col("day") / (days + 1))})
    places = materialize(rows.groupBy(*key, *PLACE).agg(F.min("id").alias("least"), F.count("*").alias("reports")), "places")
    cells = materialize(places.groupBy(*key).agg(F.min("least").alias("node"), F.count("*").alias("places"),
                                                 F.sum("reports").alias("reports")), "cells")
    blocks = materialize(_blocks(places, cells, key), "blocks")
    crowded = F.col("places") > BLOCK_PLACES
    pairs = materialize(
        grid.reached(cells.select(*key, F.col("node").alias("u"), crowded.alias("u_crowded")), range(-1, 2), half=True)
        .join(shuffled(cells.select(*key, F.col("node").alias("v"), crowded.alias("v_crowded"))), key)
        .select("u", "v", (F.col("u_crowded") | F.col("v_crowded")).alias("crowded")), "cell-pairs")

    def linked(some: DataFrame, of: DataFrame) -> DataFrame:
        match = F.exists("here", lambda a: F.exists("there", lambda b: (F.abs(a["day"] - b["day"]) <= days) & grid.near(a, b)))
        return _meeting(some.select("u", "v"), of, of).where(match).select("u", "v").distinct()

    # Crowded neighbours nearly always meet in their first blocks. Only cells still apart after that
    # are compared in full.
    links = materialize(linked(pairs, blocks.where("block = 0")), "cell-links")
    roots = components(links)
    if not pairs.where("crowded").isEmpty():
        apart = (pairs.where("crowded").join(shuffled(roots.toDF("u", "u_root")), "u", "left")
                 .join(shuffled(roots.toDF("v", "v_root")), "v", "left")
                 .where(F.coalesce("u_root", "u") != F.coalesce("v_root", "v")))
        roots = components(links.union(linked(apart, blocks)))
    found = cells.join(shuffled(roots), "node", "left").select(*key, "reports", F.coalesce("root", "node").alias("incident_id"))
    return (lookup(rows, found, key, "reports").select(*reports.columns, "incident_id")
            .union(reports.where(~usable).withColumn("incident_id", F.col("id"))))


def incidents(members: DataFrame) -> DataFrame:
    """Category, reports, first and last date and mean place of each incident."""
    return members.groupBy("incident_id").agg(
        F.min("category").alias("category"), F.count("*").alias("reports"), F.min("occurrence_date").alias("first_date"),
        F.max("occurrence_date").alias("last_date"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))


def category_followups(reports: DataFrame, radius_m: float = 200, days: int = 30) -> DataFrame:
    """How often a report of one category is followed by one of another, 1 to `days` days later within `radius_m`.

    Per ordered pair of categories: reports of the first, how many of them have a follower of the second, and
    the lift of that share over the share among reports of all categories (null where nothing is followed).
    """
    rows = reports.where("occurrence_date is not null and category is not null and latitude is not null and longitude is not null")
    grid = Grid.over(rows, radius_m)
    rows = rows.withColumn("day", F.unix_date("occurrence_date")).withColumns(grid.cell() | {"span": F.floor(F.col("day") / days)})
    cell = ["row", "column", "span"]
    counts = materialize(rows.groupBy(*cell, *PLACE, "category").agg(F.count("*").alias("reports")), "places")

    def numbered(places: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
        cells = materialize(places.groupBy(*key).agg(F.count("*").alias("places"))
                            .withColumn("node", F.monotonically_increasing_id()), "cells")
        return cells, _blocks(places, cells, key)

    earlier, earlier_blocks = numbered(counts.select(*cell, *PLACE).distinct(), cell)
    later, later_blocks = numbered(counts, [*cell, "category"])
    pairs = (grid.reached(earlier.select(*cell, F.col("node").alias("u")), range(2), half=False)
             .join(shuffled(later.select(*cell, F.col("category").alias("next_category"), F.col("node").alias("v"))), cell)
             .select("u", "v", "next_category"))
    followed = F.filter("here", lambda a: F.exists("there", lambda b: (b["day"] - a["day"]).between(1, days) & grid.near(a, b)))
    places = _meeting(pairs, earlier_blocks, later_blocks).select("next_category", F.inline(followed)).distinct()
    found = (places.join(shuffled(counts.select(*PLACE, "category", "reports")), PLACE)
             .groupBy("category", "next_category").agg(F.sum("reports").alias("followed")))
    per_category = counts.groupBy("category").agg(F.sum("reports").alias("reports"))
    of_next = found.groupBy("next_category").agg(F.sum("followed").alias("any"))
    total = counts.agg(F.sum("reports")).first()[0]
    every = per_category.select("category", "reports", F.explode(
        per_category.agg(F.collect_list("category")).scalar()).alias("next_category"))
    share = F.col("followed") / F.col("reports")
    return (every.join(found, ["category", "next_category"], "left").join(of_next, "next_category", "left")
            .withColumn("followed", F.coalesce("followed", F.lit(0)))
            .select("category", "next_category", "reports", "followed", (share / (F.col("any") / F.lit(total))).alias("lift")))
