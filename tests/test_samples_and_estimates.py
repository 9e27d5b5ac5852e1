"""Samples, approximate answers and generated data, against brute force on the same rows."""

import math

from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.operators import layers as L
from geoledger.operators import profiling as P
from geoledger.plans import synthetic as SY


def test_sample_is_exact_size_and_stable(spark, small):
    store = spark.read.parquet(f"{small}/occurrence_store.parquet")
    n = store.count()
    a = {r.id for r in L.seeded_sample(store, 100, 42).collect()}
    b = {r.id for r in L.seeded_sample(store.repartition(7), 100, 42).collect()}
    assert len(a) == 100 and a == b
    assert len(L.seeded_sample(store, n + 50, 42).collect()) == n


def test_stratified_sample_sizes(spark, small):
    store = spark.read.parquet(f"{small}/occurrence_store.parquet")
    got = L.stratified_sample(store, ["city_name", "state_code"], 3, 42, splits=4)
    sizes = {(r.city_name, r.state_code): r.n for r in got.groupBy("city_name", "state_code").agg(F.count("*").alias("n")).collect()}
    exp = {(r.city_name, r.state_code): min(3, r.n) for r in store.groupBy("city_name", "state_code").agg(F.count("*").alias("n")).collect()}
    assert sizes == exp
    again = {r.id for r in L.stratified_sample(store.repartition(5), ["city_name", "state_code"], 3, 42, splits=4).collect()}
    assert again == {r.id for r in got.collect()}


def test_popup_escapes_html(spark):
    # A row made up for the test, with markup in its text.
    rows = spark.createDataFrame([(1, -23.0, -46.0, "<script>", "A&B", "SP", None)],
                                 "id long, latitude double, longitude double, category string, city_name string, state_code string, occurrence_date date")
    popup = L.sample_markers(rows).collect()[0].popup
    assert popup == "<b>Categoria:</b> &lt;script&gt;<br><b>Cidade:</b> A&amp;B/SP<br><b>Data:</b> <br><b>ID:</b> 1"


def test_distinct_ids_within_bound(spark, small):
    raw = spark.read.parquet(f"{small}/occurrence_raw.parquet")
    est = {r.city: r.distinct_ids for r in P.approx_distinct_ids_per_city(raw).collect()}
    from geoledger.functions.parse import id_key
    from geoledger.functions.text import normalize_name
    exact = {r.city: r.n for r in raw.select(normalize_name("city_name").alias("city"), id_key("id").alias("k"))
             .groupBy("city").agg(F.count_distinct("k").alias("n")).collect()}
    for city, n in exact.items():
        assert abs(est[city] - n) <= (2 if n < 40 else 0.05 * n)


def test_lag_quantiles_within_rank_bound(spark, small):
    raw = spark.read.parquet(f"{small}/occurrence_raw.parquet")
    lags = P.with_arrival_lag(raw).filter(F.col("_day").isNotNull())
    from geoledger.functions.text import normalize_name
    per_city = {}
    for r in lags.select(normalize_name("city_name").alias("city"), "_lag_days").collect():
        per_city.setdefault(r.city, []).append(r._lag_days)
    for r in P.approx_arrival_lag_quantiles(raw).collect():
        values = sorted(per_city[r.city])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_exact(spark, small):
    got = {(r.cx, r.cy): r.points for r in jobs.approx_heavy_hitter_cells(spark, small).collect()}
    cells = {(r.cx, r.cy): r.points for r in jobs.heat_grid(spark, small).collect()}
    total = sum(cells.values())
    assert got == {k: v for k, v in cells.items() if v >= 0.005 * total}


def test_hot_components_connected(spark, small):
    rows = jobs.hot_cell_components(spark, small).collect()
    cells = {(r.cx, r.cy): r for r in rows}
    for r in rows:
        same = [c for c in rows if (c.area_cx, c.area_cy) == (r.area_cx, r.area_cy)]
        assert r.area_cells == len(same) and r.area_points == sum(c.points for c in same)
        assert (r.area_cx, r.area_cy) == min((c.cx, c.cy) for c in same)
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                nb = cells.get((r.cx + dx, r.cy + dy))
                if nb:
                    assert (nb.area_cx, nb.area_cy) == (r.area_cx, r.area_cy)


def test_generated_rows(spark, small):
    m = spark.read.parquet(f"{small}/municipality.parquet")
    n = 5000
    df = SY.generate(spark, m, n=n, seed=3)
    rows = df.collect()
    assert len(rows) == n + 4 and len({r.id for r in rows}) == n + 4
    again = SY.generate(spark, m.repartition(3), n=n, seed=3)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    k = m.count()
    counts = {}
    for r in rows[:]:
        counts[(r.city_name, r.state_code)] = counts.get((r.city_name, r.state_code), 0) + 1
    p = 1 / k
    for c in counts.values():
        assert abs(c - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 4
    planted = {r.id: r for r in rows if int(r.id) > n}
    assert planted[str(n + 1)].occurrence_date == "data_invalida" and planted[str(n + 3)].latitude is None


def test_category_model_accuracy(spark, data_root):
    from geoledger.operators.learning import train_category_model
    store = spark.read.parquet(f"{data_root}/sf0.01/occurrence_store.parquet")
    assert train_category_model(store).held_out_accuracy >= 0.85


def test_hot_components_long_chain(spark):
    """A 30-cell chain of dense cells is one area; sparse far cells are not hot."""
    from geoledger.operators.layers import hot_cell_components
    w = 256 * 2 ** 8 / 15

    def centre(cx, cy):
        lon = (cx + 0.5) / w * 360 - 180
        lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (cy + 0.5) / w))))
        return lat, lon
    # Points made up for the test: a dense east-west chain and single points in far-apart cells.
    rows = []
    for i in range(30):
        lat, lon = centre(1000 + i, 2000)
        rows += [(len(rows) + k, lat, lon) for k in range(10)]
    for j in range(200):
        lat, lon = centre(100 + 3 * j, 500)
        rows.append((len(rows), lat, lon))
    store = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    out = hot_cell_components(spark, store).collect()
    assert len(out) == 30
    assert {(r.area_cx, r.area_cy, r.area_cells, r.area_points) for r in out} == {(1000, 2000, 30, 300)}
