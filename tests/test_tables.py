"""Stored tables: staged replacement, refused loads, exactly-once merges and layouts."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from geoledger.operators import merge as MG
from geoledger.plans import maintenance as MT
from geoledger.plans import stages as ST
from geoledger.session import new_work_path
from geoledger.sources import tables as TB

OCC = TB.OCCURRENCES_DDL


# Stored rows made up for the test.
def occ_rows(spark, rows):
    full = [(i, date(2024, 1, 1), c, None, "X", "SP", -23.0, -46.0, (-46.0, -23.0), None) for i, c in rows]
    return spark.createDataFrame(full, OCC)


def test_replace_is_idempotent_and_failed_replace_keeps_old(spark):
    root = new_work_path(spark, "t-replace")
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = occ_rows(spark, [(1, "A"), (2, "B")])
    TB.replace(spark, name, first, root)
    TB.replace(spark, name, first, root)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]
    bad = occ_rows(spark, [(3, "C")]).withColumn("category", F.raise_error("boom"))
    with pytest.raises(Exception):
        TB.replace(spark, name, bad, root)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]


def test_refused_load_keeps_previous_tables(spark):
    root = new_work_path(spark, "t-load")
    names = ST.TableNames(occurrences=f"o_{uuid.uuid4().hex[:8]}", rejected=f"r_{uuid.uuid4().hex[:8]}")
    clean = occ_rows(spark, [(1, "A"), (2, "B")]).drop("created_at")
    rejected = spark.createDataFrame([(9, "data inválida", "x", "A", "1", "2")],
                                     "id long, reason string, occurrence_date string, category string, latitude string, longitude string")
    summary, counts = ST.load_occurrences(spark, clean, rejected, root, names)
    assert all(r.loaded for r in summary.collect()) and counts == {"stored_rows": 2, "stored_rejected": 1}
    stamped = {r.created_at for r in spark.table(names.occurrences).collect()}
    assert len(stamped) == 1
    dup = occ_rows(spark, [(5, "A"), (5, "B"), (6, "x" * 101)]).drop("created_at")
    summary, counts = ST.load_occurrences(spark, dup, rejected, root, names)
    got = {r.constraint_name: r.violations for r in summary.collect()}
    assert got["unique_id"] == 1 and got["category_length"] == 1
    assert not any(r.loaded for r in summary.collect())
    assert sorted(r.id for r in spark.table(names.occurrences).collect()) == [1, 2]


def test_batch_applies_once(spark):
    root = new_work_path(spark, "t-merge")
    name = f"t_{uuid.uuid4().hex[:8]}"
    TB.replace(spark, name, occ_rows(spark, [(1, "A"), (2, "B")]), root)
    batch = occ_rows(spark, [(2, "Z"), (3, "C")]).drop("created_at")
    counts = MT.apply_batch(spark, name, batch, root, "b1").collect()[0]
    assert (counts.inserted, counts.updated, counts.unchanged) == (1, 1, 0)
    after = {r.id: (r.category, r.created_at) for r in spark.table(name).collect()}
    assert {k: v[0] for k, v in after.items()} == {1: "A", 2: "Z", 3: "C"}
    MT.apply_batch(spark, name, batch, root, "b1")
    again = {r.id: (r.category, r.created_at) for r in spark.table(name).collect()}
    assert again == after
    MT.apply_batch(spark, name, occ_rows(spark, [(4, "D")]).drop("created_at"), root, "b2")
    MT.apply_batch(spark, name, batch, root, "b1")
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2, 3, 4]


def test_load_switches_both_tables_or_none(spark, monkeypatch):
    root, tag = new_work_path(spark, "t-both"), uuid.uuid4().hex[:8]
    names = ST.TableNames(occurrences=f"o_{tag}", rejected=f"r_{tag}")
    rejected = spark.createDataFrame([], TB.REJECTED_DDL)
    ST.load_occurrences(spark, occ_rows(spark, [(1, "A")]), rejected, root, names)
    stage, publish = TB.stage, TB.publish

    def broken_stage(spark, name, *rest):
        if name == names.rejected:
            raise OSError("storage is full")
        return stage(spark, name, *rest)
    monkeypatch.setattr(TB, "stage", broken_stage)
    with pytest.raises(OSError):
        ST.load_occurrences(spark, occ_rows(spark, [(2, "B")]), rejected, root, names)
    assert [r.id for r in spark.table(names.occurrences).collect()] == [1]
    monkeypatch.setattr(TB, "stage", stage)

    def broken_publish(spark, name, version):
        if name == names.rejected:
            raise OSError("stopped")
        publish(spark, name, version)
    monkeypatch.setattr(TB, "publish", broken_publish)
    quarantined = spark.createDataFrame([(9, "r", "d", "c", "1", "2", None)], TB.REJECTED_DDL)
    with pytest.raises(OSError):
        ST.load_occurrences(spark, occ_rows(spark, [(3, "C")]), quarantined, root, names)
    monkeypatch.setattr(TB, "publish", publish)
    ST.finish_switch(spark, names)
    assert [r.id for r in spark.table(names.occurrences).collect()] == [3]
    assert [r.id for r in spark.table(names.rejected).collect()] == [9]


def test_latest_per_id_keeps_greatest_line(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 12, "b"), (1, 11, "c"), (2, 1, "d")], "id long, line_id long, v string")
    got = {r.id: r.v for r in MG.latest_per_id(df, "line_id").collect()}
    assert got == {1: "b", 2: "d"}


def test_month_partitions_are_pruned(spark, small):
    path = new_work_path(spark, "t-month")
    TB.write_partitioned_by_month(spark.read.parquet(f"{small}/occurrence_store.parquet"), path)
    plan = TB.read_date_range(spark, path, "2024-03-01", "2024-05-31")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "occurrence_month" in plan


def test_box_scan_pushes_filters(spark, small):
    path = new_work_path(spark, "t-box")
    store = spark.read.parquet(f"{small}/occurrence_store.parquet")
    TB.write_spatially_clustered(store, path, files=4)
    assert spark.read.parquet(path).count() == store.count()
    plan = TB.read_box(spark, path, -23.8, -23.2, -47.9, -47.3)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "latitude" in plan


def test_z_order_key_interleaves(spark):
    df = spark.createDataFrame([(-90.0, -180.0), (90.0, 180.0)], "latitude double, longitude double")
    keys = [r[0] for r in df.select(TB.z_order_key()).collect()]
    assert keys[0] == 0 and keys[1] == (1 << 32) - 1


def test_run_all_stages_end_to_end_and_rerun(spark):
    """A clean batch with one planted defect of each kind loads, builds views and layers, and a
    rerun leaves the same measures."""
    rows = []
    for i in range(1, 41):
        rows.append((str(i), f"2024-01-{(i % 28) + 1:02d}", ["Furto", "Roubo"][i % 2], "texto", ["a", "b", "c"][i % 3],
                     "SP", f"{-23 - i / 100:.6f}", f"{-46 - i / 100:.6f}", "f.csv", None))
    rows += [("41", "data_invalida", "Furto", "x", "a", "SP", "-23.1", "-46.1", "f.csv", None),
             ("42", "2024-01-02", "", "x", "a", "SP", "-23.1", "-46.1", "f.csv", None),
             ("43", "2024-01-02", "Furto", "x", "a", "SP", None, "-46.1", "f.csv", None),
             ("44", "2024-01-02", "Furto", "x", "a", "SP", "80", "120", "f.csv", None)]
    raw = spark.createDataFrame(rows, "id string, occurrence_date string, category string, description string, "
                                      "city_name string, state_code string, latitude string, longitude string, "
                                      "source_file string, received_at timestamp_ntz")
    root = new_work_path(spark, "t-run")
    names = ST.TableNames(occurrences=f"o_{uuid.uuid4().hex[:8]}", rejected=f"r_{uuid.uuid4().hex[:8]}")
    first = {r.measure: r.value for r in ST.run_all_stages(spark, raw, root, names).collect()}
    assert first["raw_rows"] == 44 and first["valid_rows"] == 40 and first["rejected_rows"] == 4
    assert first["loaded"] == 1 and first["stored_rows"] == 40 and first["stored_rejected"] == 4
    assert first["heat_rows"] == 40 and first["sample_rows"] == 40 and first["city_rows"] == 3
    assert first["view_rows"] == 3 + 2 + 28 + 6
    again = {r.measure: r.value for r in ST.run_all_stages(spark, raw, root, names).collect()}
    assert again == first


def _compare_merge(spark, tables, merged, batch_sql):
    from helpers import duck, norm
    con = duck(tables)
    cols = ["id", "occurrence_date", "category", "description", "city_name", "state_code", "latitude", "longitude"]
    exp_sql = f"""
        WITH b AS ({batch_sql})
        SELECT {', '.join(cols)}, created_at, false AS from_batch FROM occurrence_store WHERE id NOT IN (SELECT id FROM b)
        UNION ALL SELECT {', '.join(cols)}, NULL AS created_at, true FROM b"""
    exp = {r[0]: r for r in con.sql(exp_sql).fetchall()}
    got = {r.id: r for r in merged.collect()}
    assert set(got) == set(exp)
    for i, e in exp.items():
        g = got[i]
        assert tuple(norm(g[c]) for c in cols) == tuple(norm(x) for x in e[:len(cols)])
        if not e[-1]:
            assert g.created_at == e[len(cols)]


def test_upsert_matches_statement(spark, small):
    from geoledger import jobs
    from geoledger.operators.validation import CLEAN_ROWS_SQL
    merged = jobs.upsert_occurrences(spark, small)
    _compare_merge(spark, small, merged, f"SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE id IS NOT NULL")


def test_geojson_merge_matches_statement(spark, small):
    from geoledger import jobs
    from geoledger.operators.validation import _sql_strip, _sql_title
    from geoledger.sources.geojson import INGEST_GEOJSON_FEATURES_SQL
    batch = f"""
        SELECT id, occurrence_date, {_sql_title(_sql_strip('category'))} AS category, description,
          {_sql_title(_sql_strip('city_name'))} AS city_name, upper({_sql_strip('state_code')}) AS state_code,
          latitude, longitude
        FROM ({INGEST_GEOJSON_FEATURES_SQL})
        WHERE id IS NOT NULL AND category IS NOT NULL AND category NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA',
          '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
          AND NOT regexp_full_match(category, '[\\x{{0009}}-\\x{{000d}}\\x{{001c}}-\\x{{0020}}\\x{{0085}}\\x{{00a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*')
          AND latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1"""
    merged = jobs.merge_geojson_into_store(spark, small)
    _compare_merge(spark, small, merged, batch)


def test_validation_stage_outputs(spark, small):
    from geoledger.operators import validation as V
    from geoledger.sources.csv import read_csv_text
    from geoledger.sources.geojson import parsed_features, read_feature_lines, with_feature_checks
    raw = spark.read.parquet(f"{small}/occurrence_raw.parquet")
    out = new_work_path(spark, "t-stage")
    tagged, counts = ST.validate_stage(spark, raw, out)
    assert counts["raw_rows"] == raw.count() == counts["valid_rows"] + counts["rejected_rows"]
    feats = parsed_features(with_feature_checks(read_feature_lines(spark, f"{out}/clean_geojson")))
    clean = V.clean_rows(tagged)
    assert sorted((r.id, r.latitude, r.longitude) for r in feats.collect()) == \
        sorted((r.id, r.latitude, r.longitude) for r in clean.collect())
    rejected = read_csv_text(spark, f"{out}/rejected_csv", ("id", "reason"))
    assert rejected.count() == counts["rejected_rows"]


def test_batch_is_computed_once_for_its_merge(spark, tmp_path):
    from pyspark.sql import functions as F
    seen = spark.sparkContext.accumulator(0)

    def look(x):
        seen.add(1)
        return x
    name, root = "merged_once", str(tmp_path)
    TB.replace(spark, name, occ_rows(spark, [(1, "A"), (2, "B")]), root, TB.OCCURRENCE_BUCKETS)
    batch = occ_rows(spark, [(2, "C"), (3, "D"), (4, "E")]).drop("created_at").withColumn("category", F.udf(look, "string")("category"))
    assert tuple(MT.apply_batch(spark, name, batch, root, "b").first()) == (2, 1, 0)
    assert seen.value == 3
    assert {r.id: r.category for r in spark.table(name).collect()} == {1: "A", 2: "C", 3: "D", 4: "E"}
