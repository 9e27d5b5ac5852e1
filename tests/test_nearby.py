"""Incidents and follow-ups against every pair compared. All reports are made up."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from geoledger.operators import graph, nearby
from geoledger.session import materialize

SCHEMA = "id long, category string, occurrence_date date, latitude double, longitude double, node long"
DAY = date(2024, 1, 1)


def km(a, b):
    lat, lon, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def incidents_plain(rows, radius_m=100, days=7):
    root = {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    usable = [r for r in rows if None not in r[:5]]
    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[1] == b[1] and abs((a[2] - b[2]).days) <= days and km(a[3:5], b[3:5]) <= radius_m / 1000:
                x, y = find(a[0]), find(b[0])
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in root}


def members(spark, rows, **options):
    found = nearby.incident_members(spark.createDataFrame(rows, SCHEMA).repartition(4), **options)
    assert found.columns == ["id", "category", "occurrence_date", "latitude", "longitude", "incident_id"]
    return {r.id: r.incident_id for r in found.collect()}


def spread(seed, n, size, lat=-23.5, lon=-46.6):
    """Random reports over `size` degrees, with missing values."""
    rng = random.Random(seed)
    rows = [(i, rng.choice(["leak", "tree"]), DAY + timedelta(rng.randint(0, 40)), lat + rng.uniform(0, size), lon + rng.uniform(0, size), 1)
            for i in rng.sample(range(10 * n), n)]
    return rows + [(-1, None, DAY, lat, lon, 1), (-2, "leak", None, lat, lon, 1), (-3, "leak", None, lat, lon, 1)]


@pytest.mark.parametrize("lat, lon, size", [(-23.5, -46.6, 0.02), (-23.5, -46.6, 0.004), (69.9, 179.995, 0.01), (0.0, -0.002, 0.006)])
def test_incidents_equal_all_pairs(spark, monkeypatch, lat, lon, size):
    monkeypatch.setattr(nearby, "BLOCK_PLACES", 4)
    rows = [(i, c, d, y, x - 360 if x is not None and x > 180 else x, n) for i, c, d, y, x, n in spread(4, 300, size, lat, lon)]
    assert members(spark, rows) == incidents_plain(rows)


def test_long_chain_is_one_incident(spark):
    rows = [(i, "leak", DAY + timedelta(5 * i), -10 + i * 0.0008, -50.0, 1) for i in range(400)]
    assert set(members(spark, rows).values()) == {0}


def test_crowded_spots(spark):
    """Thousands of reports at one point, beside two crowds that no pair of reports connects."""
    one = [(i, "leak", DAY + timedelta(i % 300), -10.0, -50.0, 1) for i in range(10_000)]
    rng = random.Random(6)
    west = [(20_000 + i, "leak", DAY, -9.0 + rng.uniform(0, 2e-4), -50.0 - rng.uniform(0, 2e-4), 1) for i in range(300)]
    east = [(30_000 + i, "leak", DAY, -9.0 + rng.uniform(0, 2e-4), -50.0 + 0.00093 + rng.uniform(0, 2e-4), 1) for i in range(300)]
    assert km((-9.0, -50.0), (-9.0, -49.99907)) > 0.1
    found = members(spark, one + west + east)
    assert {found[r[0]] for r in one} == {0} and {found[r[0]] for r in west} == {20_000} and {found[r[0]] for r in east} == {30_000}


def test_incident_summary(spark):
    rows = [(5, "leak", DAY, 1.0, 2.0, 1), (3, "leak", DAY + timedelta(1), 1.0002, 2.0, 1), (9, "leak", None, 1.0, 2.0, 1)]
    found = {r.incident_id: r for r in nearby.incidents(nearby.incident_members(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert {i: (r.reports, r.first_date, r.last_date) for i, r in found.items()} == {
        3: (2, DAY, DAY + timedelta(1)), 9: (1, None, None)}
    assert found[3].latitude == pytest.approx(1.0001)
    assert nearby.incidents(nearby.incident_members(spark.createDataFrame([], SCHEMA))).collect() == []


@pytest.mark.parametrize("block", [64, 3])
def test_followups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nearby, "BLOCK_PLACES", block)
    rows = spread(8, 250, 0.012) + [(-4, "never", DAY, 5.0, -60.0, 1)]
    rows += [(9000 + i, *r[1:]) for i, r in enumerate(rows[:40])]
    dated = [r for r in rows if None not in r[:5]]
    reports, followed, total = defaultdict(int), defaultdict(int), defaultdict(int)
    for a in dated:
        reports[a[1]] += 1
        for c in {b[1] for b in dated if 1 <= (b[2] - a[2]).days <= 30 and km(a[3:5], b[3:5]) <= 0.2}:
            followed[a[1], c] += 1
            total[c] += 1
    found = {(r.category, r.next_category): r for r in nearby.category_followups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(a, b) for a in reports for b in reports}
    for (a, b), r in found.items():
        assert (r.reports, r.followed) == (reports[a], followed[a, b])
        assert r.lift == (pytest.approx(followed[a, b] / reports[a] / (total[b] / len(dated))) if total[b] else None)


def broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_places_with_followers_are_found_without_broadcast(spark):
    """Only categories, which stay few, may go to every task; small files say little of the rows in them."""
    found = nearby.category_followups(spark.createDataFrame(spread(8, 250, 0.012), SCHEMA))
    assert "BroadcastHashJoin [u#" not in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert "BroadcastHashJoin [v#" not in plan and "BroadcastHashJoin [day#" not in plan
    assert "SortMergeJoin [u#" in plan and "SortMergeJoin [v#" in plan


def test_linked_cells_are_compared_without_broadcast(spark, monkeypatch):
    written = []
    for module in (nearby, graph):
        monkeypatch.setattr(module, "materialize", lambda df, label: (written.append((label, broadcasts(df))), materialize(df, label))[1])
    assert len(set(members(spark, spread(4, 300, 0.004)).values())) > 1
    # Blocks look up crowded cells by broadcast: at most ten thousand, however many cells there are.
    assert {label for label, n in written if n} <= {"blocks"}
