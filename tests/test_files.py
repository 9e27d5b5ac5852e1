"""CSV and GeoJSON round trips on rows built here, including awkward values."""

import pytest
from pyspark.sql import functions as F

from geoledger import jobs
from geoledger.session import new_work_path
from geoledger.sources.csv import normalize_header, read_csv_text, write_csv
from geoledger.sources.geojson import parsed_features, with_feature_checks


def test_header_binding(spark):
    path = new_work_path(spark, "t-csv")
    df = spark.createDataFrame([("x", "1", "SP", "extra")], "`City Name` string, ` ID ` string, STATE_CODE string, other string")
    write_csv(df, path)
    got = read_csv_text(spark, path, ("id", "city_name", "state_code")).collect()
    assert [tuple(r) for r in got] == [("1", "x", "SP")]
    assert normalize_header(" City Name ") == "city_name"


def test_repeated_headers_refused(spark):
    path = new_work_path(spark, "t-csv-dup")
    write_csv(spark.createDataFrame([("1", "2")], "`ID` string, ` id` string"), path)
    with pytest.raises(ValueError):
        read_csv_text(spark, path, ("id",))


def test_values_survive(spark):
    path = new_work_path(spark, "t-csv-values")
    values = ['a, "quoted"\nline two', "  padded\t", "NA", "", None, "ação"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, description string")
    write_csv(df, path)
    got = {r.id: r.description for r in read_csv_text(spark, path, ("id", "description")).collect()}
    assert got == {"0": values[0], "1": values[1], "2": None, "3": None, "4": None, "5": "ação"}


def test_feature_checks(spark):
    # Feature lines invented for the test, one per problem.
    lines = [
        (1, '{"type":"Feature","properties":{"id":"7","category":"A\\u00e7"},"geometry":{"type":"Point","coordinates":[-46.5,-23.5]}}'),
        (2, '{"type": "Feature"'),
        (3, '{"type":"Thing","properties":{},"geometry":null}'),
        (4, '{"type":"Feature","properties":[],"geometry":null}'),
        (5, '{"type":"Feature","properties":{},"geometry":null}'),
        (6, '{"type":"Feature","properties":{},"geometry":{"type":"Polygon","coordinates":[]}}'),
        (7, '{"type":"Feature","properties":{},"geometry":{"type":"Point","coordinates":["-46.5",-23.5]}}'),
        (8, '{"type":"Feature","properties":{"id":1.5},"geometry":{"type":"Point","coordinates":[1,2,3]}}'),
        (9, ''),
    ]
    df = spark.createDataFrame(lines, "line_id long, feature string")
    checked = with_feature_checks(df)
    got = {r.line_id: r.problem for r in checked.collect()}
    assert got == {1: None, 2: "not_json", 3: "not_feature", 4: "no_properties", 5: "no_geometry",
                   6: "not_point", 7: "bad_coordinates", 8: "bad_coordinates", 9: "not_json"}
    row = parsed_features(checked).collect()[0]
    assert (row.id, row.category, row.latitude, row.longitude) == (7, "Aç", -23.5, -46.5)


def test_feature_collections_round_trip(spark, small):
    from geoledger.sources.geojson import read_feature_collections, write_feature_collections
    store = spark.read.parquet(f"{small}/occurrence_store.parquet")
    path = new_work_path(spark, "t-fc")
    shards = write_feature_collections(store, path, ["id", "category"], max_features=100)
    assert shards == -(-store.count() // 100)
    back = parsed_features(with_feature_checks(read_feature_collections(spark, path)))
    got = sorted((r.id, r.category, r.latitude, r.longitude) for r in back.collect())
    exp = sorted((r.id, r.category, r.latitude, r.longitude) for r in store.collect())
    assert got == exp


def test_wkt_round_trip(spark):
    from geoledger.sources.tables import point_wkt, wkt_point
    df = spark.createDataFrame([((-46.5, -23.25),), (None,)], "geom struct<x: double, y: double>")
    back = df.select(point_wkt("geom").alias("t")).select(wkt_point("t").alias("g")).collect()
    assert back[0].g.x == -46.5 and back[0].g.y == -23.25 and back[1].g is None


def test_text_after_a_feature_is_not_json(spark):
    from geoledger.sources.geojson import with_feature_checks
    feature = '{"type":"Feature","properties":{"id":1},"geometry":{"type":"Point","coordinates":[1,2]}}'
    lines = [feature, feature + " junk", feature + feature, feature + "," + feature, feature + ' ,"#1"', " " + feature + " "]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, feature string")
    got = {r.line_id: r.problem for r in with_feature_checks(df).collect()}
    assert got == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: None}


def test_each_csv_file_is_bound_by_its_own_header(spark):
    from geoledger.sources.csv import read_csv_text
    path = new_work_path(spark, "t-headers")
    spark.createDataFrame([("1", "10")], "Latitude string, longitude string").write.option("header", True).csv(path)
    spark.createDataFrame([("20", "x", "2")], "longitude string, extra string, latitude string").write.option(
        "header", True).mode("append").csv(path)
    got = {tuple(r) for r in read_csv_text(spark, path, ("latitude", "longitude")).collect()}
    assert got == {("1", "10"), ("2", "20")}


def test_wide_files_and_padded_headers(spark):
    path = new_work_path(spark, "t-wide")
    wide = spark.range(1).select(*[F.lit(str(i)).alias(f"extra {i}") for i in range(150)], F.lit("7").alias("\t ID \t"),
                                 F.lit("x, latitude and id").alias("Latitude "))
    write_csv(wide, path)
    for same_header in (False, True):
        assert [tuple(r) for r in read_csv_text(spark, path, ("latitude", "id"), same_header=same_header).collect()] == [("x, latitude and id", "7")]
    with pytest.raises(ValueError):
        read_csv_text(spark, path, ("id", "longitude"))


def test_one_header_is_checked_while_reading(spark):
    path = new_work_path(spark, "t-other-header")
    for columns in ("latitude string, longitude string", "longitude string, latitude string"):
        spark.createDataFrame([("1", "10")], columns).write.option("header", True).mode("append").csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, path, ("latitude", "longitude"), same_header=True).collect()


def test_generated_file_keeps_its_planted_rows(spark, small):
    """An empty category is written as an empty field, which reads back as missing, as any blank does."""
    rows = {r.id: r for r in jobs.generate_occurrences(spark, small, n=20).collect()}
    assert len(rows) == 24
    assert (rows["21"].occurrence_date, rows["22"].category, rows["23"].latitude) == ("data_invalida", None, None)
    assert (rows["24"].latitude, rows["24"].longitude) == ("80.0", "120.0")


def test_split_features_equal_checks_without_parsing_again(spark):
    """The lines are made up; the second is cut off on purpose."""
    from geoledger.sources.geojson import split_features
    line = ('{"type": "Feature", "properties": {"id": "7", "occurrence_date": "2024-02-01", "category": "Leak"}, '
            '"geometry": {"type": "Point", "coordinates": [-46.5, -23.5]}}')
    texts = [line, line[:60], None, "", line.replace("Point", "Polygon"), line.replace("-46.5", '"-46.5"'), line]
    lines = spark.createDataFrame([(i, "f", x) for i, x in enumerate(texts)], "line_id long, source_file string, feature string")
    good, bad = split_features(lines)
    checked = with_feature_checks(lines)
    assert sorted(map(repr, good.collect())) == sorted(map(repr, parsed_features(checked.drop("source_file")).collect()))
    want = checked.where("problem is not null").select("line_id", "source_file", "feature", "problem")
    assert sorted(map(repr, bad.collect())) == sorted(map(repr, want.collect())) != []
    assert not any("parse_json" in df._jdf.queryExecution().executedPlan().toString().lower() for df in (good, bad))
