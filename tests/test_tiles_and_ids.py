"""Map tiles and lasting report ids. All rows are made up for the tests."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.operators.tiles import map_tiles, write_tiles
from geoledger.plans import numbering

from helpers import duck, duck_rows, same_rows, spark_rows

RAW = "id string, occurrence_date string, category string, description string, city_name string, state_code string, " \
      "latitude string, longitude string, source_file string, received_at timestamp_ntz"
STORE = "id long, occurrence_date date, category string, city_name string, state_code string, latitude double, longitude double"


def test_each_tile_is_one_geojson_file(spark, tmp_path):
    rows = [(i, None, '<a "b">', None, "SP", -10.0 - i % 7, -50.0 - i % 5 / 10) for i in range(60)] + [
        (100 + i, None, "crowd", "x", "SP", -20.0, -45.0) for i in range(30)]
    tiles = map_tiles(spark.createDataFrame(rows, STORE), max_points=10, max_zoom=10).checkpoint()
    write_tiles(tiles, str(tmp_path / "tiles"))
    found = tiles.collect()
    assert sorted(r.id for r in found if r.id is not None) == sorted(r[0] for r in rows)
    singles = Counter((r.zoom, r.tile_x, r.tile_y) for r in found if r.id is not None)
    assert max(n for (zoom, _, _), n in singles.items() if zoom < 10) <= 10 and max(singles.values()) >= 30
    assert sum(r.reports for r in found if r.zoom == 0) == len(rows)
    files = list((tmp_path / "tiles").rglob("part-*"))
    shown = Counter()
    for file in files:
        tile = tuple(int(p.split("=")[1]) for p in Path(file).parts[-4:-1])
        shown[tile] = len(json.loads(file.read_text())["features"])
    assert shown == Counter((r.zoom, r.tile_x, r.tile_y) for r in found) and len(files) == len(shown)


def test_map_without_reports(spark, tmp_path):
    tiles = map_tiles(spark.createDataFrame([], STORE))
    write_tiles(tiles, str(tmp_path / "tiles"))
    assert tiles.collect() == []


def report(i, text="x", lat="-10.5"):
    return (i, "2024-02-03", " leak ", text, "town", "sp", lat, "-50.25", "f", datetime(2024, 3, 1))


def test_reports_keep_their_ids(spark):
    first = [report("0", f"t{i}") for i in range(25)] + [report(None, "t1"), report("", "alone"), report("7", "own")] + [report("8", "same")] * 30
    later = first + [report(None, "new"), report(" 00 ", "t2"), report(None, "zero", "0"), report(None, "zero", "-0")]
    used = spark.range(100)

    def run(rows):
        reports = numbering.unnumbered_reports(spark.createDataFrame(rows, RAW))
        return {r.description: r for r in numbering.assign_ids(spark, reports, used, "test_report_ids", bits=8).collect()}
    before, after = run(first), run(later)
    assert set(before) == {f"t{i}" for i in range(25)} | {"alone"} and set(after) == set(before) | {"new", "zero"}
    assert before["t1"].deliveries == 2 and after["t2"].deliveries == 2 and after["zero"].deliveries == 2
    assert all(after[text].id == r.id for text, r in before.items())
    # 156 numbers are free, so several are drawn twice at first.
    assert len({r.id for r in after.values()}) == len(after) and all(100 <= r.id < 256 for r in after.values())


def test_ids_of_the_feed(spark, small, odd):
    for tables in (small, odd):
        found = jobs.assign_report_ids(spark, tables)
        columns = [c for c in found.columns if c != "id"]
        assert same_rows(spark_rows(found, columns), duck_rows(duck(tables), numbering.UNNUMBERED_REPORTS_SQL, columns))
        again = jobs.assign_report_ids(spark, tables)
        assert again.exceptAll(found).isEmpty() and found.groupBy("id").count().where("count > 1").isEmpty()
        assert found.join(jobs._store(spark, tables), "id", "left_semi").isEmpty()
        assert found.select(F.min("id")).first()[0] >= 0
