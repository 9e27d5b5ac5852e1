"""Forecast and clustering outputs checked against plain-Python computations."""

from datetime import timedelta

from geoledger import jobs


def test_forecast_is_weekday_mean_of_recent_weeks(spark, small):
    store = spark.read.parquet(f"{small}/occurrence_store.parquet").filter("occurrence_date IS NOT NULL").collect()
    cities = {}
    for r in store:
        cities.setdefault((r.city_name, r.state_code), {}).setdefault(r.occurrence_date, 0)
        cities[(r.city_name, r.state_code)][r.occurrence_date] += 1
    out = jobs.forecast_daily_counts(spark, small).collect()
    assert len(out) == 28 * len(cities)
    key = max(cities, key=lambda k: sum(cities[k].values()))
    days = cities[key]
    last = max(d for c in cities.values() for d in c)
    history = [last - timedelta(days=i) for i in range(56)]
    assert {r.forecast_date for r in out} == {last + timedelta(days=i) for i in range(1, 29)}
    for r in (x for x in out if (x.city_name, x.state_code) == key):
        assert r.forecast_date == last + timedelta(days=r.horizon)
        same = [d for d in history if d.weekday() == r.forecast_date.weekday()]
        expected = sum(days.get(d, 0) for d in same) / len(same) if same else 0.0
        assert abs(r.forecast - expected) < 1e-9 and r.history_days == len(same)


def test_kmeans_summary(spark, small):
    rows = jobs.kmeans_occurrence_clusters(spark, small).collect()
    assert len(rows) == 8
    assert sum(r.points for r in rows) == spark.read.parquet(f"{small}/occurrence_store.parquet").count()
    assert all(r.mean_distance_km >= 0 for r in rows)


def test_no_points_give_no_clusters(spark):
    from geoledger.operators.learning import kmeans_clusters
    assigned, summary = kmeans_clusters(spark.createDataFrame([], "id long, latitude double, longitude double"))
    assert assigned.collect() == [] and summary.collect() == []


def test_category_seen_only_in_held_out_rows_is_a_miss(spark):
    from geoledger.operators.learning import train_category_model
    rows = [(i, "water on the road", "Leak") for i in range(1, 11)] + [(15, "cat in a tree", "Animal")]
    trained = train_category_model(spark.createDataFrame(rows, "id long, description string, category string"))
    assert (trained.held_out_rows, trained.held_out_accuracy) == (3, 2 / 3)
