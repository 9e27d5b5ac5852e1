"""Versions, repairs, merged sources and counts on cells, each against a plain restatement. All rows are made up."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.operators import disclosure, layers, recovery, trends
from geoledger.operators import validation as V
from geoledger.plans.integration import integrate
from geoledger.session import read_table
from geoledger.sources.geojson import with_feature_checks

RAW = "id string, occurrence_date string, category string, description string, city_name string, state_code string, " \
      "latitude string, longitude string, source_file string, received_at timestamp_ntz"


def test_each_repair(spark):
    at = datetime(2024, 1, 1)

    def row(i, day="2024-02-03", lat="-10.5", lon="-50.25", category="leak"):
        return (str(i), day, category, None, "x", "SP", lat, lon, "f", at)
    rows = [row(1), row(2), row(2), row(3, " 3/2/2024 "), row(4, "31/02/2024"), row(5, lat="-10,5"), row(6, lat="-1,0,5"),
            row(7, lat="-50.25", lon="-10.5"), row(8, "03/02/2024", "-50,25", "-10,5"), row(8, "03/02/2024", "-50,25", "-10,5"),
            row(9, category=" "), row(10, lat="-10,5"), row(10), row(11, lat="80", lon="80"), row(12, "2/3/2024", category=None)]
    tagged = recovery.tag_repaired(spark.createDataFrame(rows, RAW))
    found = {r.id: r for r in recovery.recovered_rows(tagged).collect()}
    assert {i: r.repairs for i, r in found.items()} == {
        2: "copies", 3: "date", 5: "comma", 7: "swap", 8: "copies; date; comma; swap"}
    assert all((r.occurrence_date, r.latitude, r.longitude) == (date(2024, 2, 3), -10.5, -50.25) for r in found.values())
    assert {r.id for r in V.rejected_rows(tagged).collect()} == {4, 6, 9, 10, 11, 12}


def test_recovered_ids_are_new(spark, odd):
    valid = jobs.validate_occurrences(spark, odd).select("id")
    recovered = jobs.recover_quarantined_rows(spark, odd)
    assert recovered.join(valid, "id").isEmpty() and not recovered.isEmpty()
    assert recovered.groupBy("id").count().where("count > 1").isEmpty()


def test_integrating_own_result_changes_nothing(spark, odd):
    feed = V.validate(read_table(spark, odd, "occurrence_raw")).checkpoint()
    features = with_feature_checks(read_table(spark, odd, "occurrence_geojson")).drop("source_file")
    store, boundaries = read_table(spark, odd, "occurrence_store"), read_table(spark, odd, "municipality")
    once = integrate(feed, features, store, boundaries).checkpoint()
    again = integrate(feed, features, once.drop("municipality_id", "source"), boundaries)
    assert once.count() == once.select("id").distinct().count()
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    assert {r.source for r in once.select("source").distinct().collect()} == {"feed", "feature", "store"}


STORE = "id long, occurrence_date date, category string, city_name string, state_code string, latitude double, longitude double, n int"


def stored(seed, n=600, days=120):
    rng = random.Random(seed)
    rows = [(i, date(2024, 1, 3) + timedelta(rng.randint(0, days)) if i % 50 else None, rng.choice("ab"), rng.choice(["x", None]), "SP",
             -10 + rng.uniform(0, 3), -50 + rng.choice([0.1, rng.uniform(0, 4)]), 1) for i in range(n)]
    return rows + [(n + i, date(2024, 3, 20), "a", "x", "SP", -10.0, -50.0, 1) for i in range(40)]


def test_hotspots_equal_dense_cube(spark):
    store = spark.createDataFrame(stored(1), STORE)
    cells = layers.with_cells(store.where("occurrence_date is not null"), 8, 15).select("cx", "cy", "occurrence_date").collect()
    at = np.array([(r.cx, r.cy, (r.occurrence_date - date(2024, 1, 1)).days // 7) for r in cells])
    low = at.min(axis=0)
    cube = np.zeros(at.max(axis=0) - low + 1)
    np.add.at(cube, tuple((at - low).T), 1)
    found = layers.space_time_hotspots(store).collect()
    assert sum(r.occurrences for r in found) == len(cells) and len(found) == (cube > 0).sum()
    for r in found:
        place = np.array([r.cx, r.cy, (r.week - date(2024, 1, 1)).days // 7]) - low
        around = cube[tuple(slice(max(0, i - 1), i + 2) for i in place)]
        k, n = around.size, cube.size
        z = (around.sum() - cube.mean() * k) / (cube.std() * np.sqrt((n * k - k * k) / (n - 1)))
        assert (r.occurrences, r.nearby) == (cube[tuple(place)], around.sum()) and r.z_score == pytest.approx(z)
    assert [r.z_score for r in layers.space_time_hotspots(store.limit(0).union(store.where("id = 1"))).collect()] == [None]
    assert layers.space_time_hotspots(store.limit(0)).collect() == []


def test_open_data_hides_small_groups(spark):
    store = spark.createDataFrame(stored(2), STORE)
    published, left = disclosure.published_counts(store, k=4)
    reports = [r.reports for r in published.collect()]
    assert min(reports) >= 4 and sum(reports) + left.agg(F.coalesce(F.sum("reports"), F.lit(0))).first()[0] == store.count()
    assert left.where("reports >= 4").isEmpty() and published.select("zoom").distinct().count() > 2


def test_response_gaps_equal_day_loop(spark):
    rng = random.Random(5)
    rows = []
    for city in ("x", None, "y"):
        for day in range(200):
            n = 7 if rng.random() < 0.04 else int(rng.random() < 0.05)
            rows += [(len(rows) + i, date(2024, 1, 1) + timedelta(day), "a", city, "SP", 0.0, 0.0, 1) for i in range(n if city != "y" or day < 120 else 0)]
    counts = defaultdict(lambda: defaultdict(int))
    for r in rows:
        counts[r[3]][r[1].toordinal()] += 1
    first, last = min(min(c) for c in counts.values()), max(max(c) for c in counts.values())
    right = []
    for city, per_day in counts.items():
        burst, gaps, run = None, [], 0
        for day in range(first, last + 1):
            before = [per_day.get(d, 0) for d in range(day - 28, day)]
            n = per_day.get(day, 0)
            if burst is None:
                if day - 28 >= first and n >= 5 and n > np.mean(before) + 3 * np.std(before):
                    burst = day
                continue
            run = 0 if n else run + 1
            gaps.append((run, run - day - 1))
        if burst is not None:
            size, start = max(gaps, default=(0, 0))
            right.append((city, "SP", "a", date.fromordinal(burst), size, date.fromordinal(-start) if size else None))
    found = trends.category_response_gaps(spark.createDataFrame(rows, STORE))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(right, key=repr) and right
