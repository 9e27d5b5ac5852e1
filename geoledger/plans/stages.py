"""The stages of a load: validate, load under constraints, define views, build map layers.

Each stage replaces its outputs completely (staged, then switched), so running a stage again, or
restarting a run that stopped part way, ends in the same state as one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.operators import layers as L
from geoledger.operators import summaries as S
from geoledger.operators import validation as V
from geoledger.session import checkpoint_dir
from geoledger.sources import tables as TB

LENGTH_LIMITS = (("category_length", "category", 100), ("city_length", "city_name", 150),
                 ("state_length", "state_code", 2))


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the stored tables and views of one deployment."""

    occurrences: str = "occurrences"
    rejected: str = "rejected_occurrences"
    by_city: str = "vw_occurrences_by_city"
    by_category: str = "vw_occurrences_by_category"
    daily: str = "vw_daily_occurrences"
    ranking: str = "vw_city_category_ranking"


CLEAN_FEATURE_PROPERTIES = ["id", "occurrence_date", "category", "description", "city_name", "state_code",
                            "latitude", "longitude"]


def validate_stage(spark: SparkSession, raw: DataFrame, out_root: str) -> tuple[DataFrame, dict[str, int]]:
    """Validate a raw table once and write the stage's outputs under `out_root`.

    The tagged rows are checkpointed (shared checkpoint folder) so validation runs once for all
    outputs.  Writes clean rows as GeoJSON point features (`clean_geojson/`, one per line),
    quarantined rows with their reasons as headed CSV (`rejected_csv/`) and the counts
    (`counts/`).  Returns the checkpointed tagged rows and the counts.
    """
    from geoledger.sources.csv import write_csv
    from geoledger.sources.geojson import write_features
    checkpoint_dir(spark)
    tagged = V.tag(raw).checkpoint()
    root = out_root.rstrip("/")
    write_features(V.clean_rows(tagged), f"{root}/clean_geojson", CLEAN_FEATURE_PROPERTIES,
                   date_columns=("occurrence_date",))
    write_csv(V.rejected_rows(tagged), f"{root}/rejected_csv")
    counts_df = V.validation_counts(tagged)
    counts_df.write.mode("overwrite").parquet(f"{root}/counts")
    row = spark.read.parquet(f"{root}/counts").collect()[0]
    return tagged, row.asDict()


def validate_csv_stage(spark: SparkSession, csv_path: str, out_root: str) -> tuple[DataFrame, dict[str, int]]:
    """`validate_stage` over a headed raw CSV folder, columns bound by normalised header name."""
    from geoledger.sources.csv import read_csv_text
    return validate_stage(spark, read_csv_text(spark, csv_path, V.RECORD_COLUMNS), out_root)


def constraint_summary(clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Violations per stored-table constraint, in one aggregate pass over each input.

    unique_id counts non-null ids minus distinct non-null ids.
    """
    c = clean.agg(
        F.count_if(F.col("id").isNull()).alias("not_null_id"),
        F.count_if(F.col("category").isNull()).alias("not_null_category"),
        F.count_if(F.col("latitude").isNull()).alias("not_null_latitude"),
        F.count_if(F.col("longitude").isNull()).alias("not_null_longitude"),
        F.count_if(F.col("geom").isNull()).alias("not_null_geom"),
        (F.count("id") - F.count_distinct("id")).alias("unique_id"),
        *[F.count_if(F.length(col) > n).alias(name) for name, col, n in LENGTH_LIMITS],
    )
    r = rejected.agg(F.count_if(F.col("reason").isNull()).alias("not_null_reason"))
    names = [f.name for f in c.schema.fields] + ["not_null_reason"]
    wide = c.unionByName(r, allowMissingColumns=True).agg(*[F.sum(n).alias(n) for n in names])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("constraint_name"),
                                           F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
                                  for n in names]))
    return wide.select(stacked.alias("s")).select("s.*")


LOAD_DDL = "name STRING, base STRING, version STRING"


def finish_switch(spark: SparkSession, names: TableNames) -> None:
    """Complete a load that was stopped after one of its two tables had been switched."""
    log = f"{names.occurrences}__load"
    steps = spark.table(log).collect() if spark.catalog.tableExists(log) else []
    current = {r.name: TB.current_version(spark, r.name) for r in steps}
    if any(current[r.name] == r.version for r in steps):
        for r in steps:
            if current[r.name] == r.base:
                TB.publish(spark, r.name, r.version)


def load_occurrences(spark: SparkSession, clean: DataFrame, rejected: DataFrame, root: str,
                     names: TableNames = TableNames()) -> tuple[DataFrame, dict[str, int]]:
    """Replace both stored tables with the batch when no constraint is violated.

    Returns the per-constraint summary (with `loaded`) and the row counts of both tables after
    the attempt.  Nothing is written before all checks pass.  Both tables are written in full and
    noted before either is switched; on failure they keep their previous contents, and a run
    stopped between the two switches is completed by the next load.
    """
    TB.create_if_missing(spark, names.occurrences, TB.OCCURRENCES_DDL, root, TB.OCCURRENCE_BUCKETS)
    TB.create_if_missing(spark, names.rejected, TB.REJECTED_DDL, root)
    finish_switch(spark, names)
    summary = constraint_summary(clean, rejected).collect()
    loaded = all(r.violations == 0 for r in summary)
    if loaded:
        at = TB.load_time()
        staged = {
            names.occurrences: TB.stage(spark, names.occurrences, TB.stamp(clean, at).select(*TB.OCCURRENCE_COLUMNS),
                                        root, TB.OCCURRENCE_BUCKETS),
            names.rejected: TB.stage(spark, names.rejected, TB.stamp(rejected, at).select(*TB.REJECTED_COLUMNS), root),
        }
        steps = [(name, TB.current_version(spark, name), version) for name, version in staged.items()]
        TB.replace(spark, f"{names.occurrences}__load", spark.createDataFrame(steps, LOAD_DDL), root)
        for name, version in staged.items():
            TB.publish(spark, name, version)
    counts = {"stored_rows": TB.row_count(spark, names.occurrences),
              "stored_rejected": TB.row_count(spark, names.rejected)}
    out = spark.createDataFrame([(r.constraint_name, r.violations, loaded) for r in summary],
                                "constraint_name string, violations bigint, loaded boolean")
    return out, counts


# The four summary views as Spark SQL over a stored occurrences table `{t}`.  Views keep the SQL,
# so reading one later reflects the table's contents at that time.
VIEW_SQL = {
    "by_city": """
        SELECT city_name, state_code, COUNT(*) AS total_occurrences,
          MIN(occurrence_date) AS first_occurrence_date, MAX(occurrence_date) AS last_occurrence_date,
          AVG(latitude) AS latitude, AVG(longitude) AS longitude,
          named_struct('x', AVG(longitude), 'y', AVG(latitude)) AS geom
        FROM {t} GROUP BY city_name, state_code
        ORDER BY total_occurrences DESC, city_name ASC NULLS LAST, state_code ASC NULLS LAST""",
    "by_category": """
        SELECT category, COUNT(*) AS total_occurrences,
          CAST(CAST((COUNT(*) * 20000 + SUM(COUNT(*)) OVER ()) DIV (2 * SUM(COUNT(*)) OVER ()) AS DECIMAL(20,0))
               / 100 AS DECIMAL(5,2)) AS percentage
        FROM {t} GROUP BY category ORDER BY total_occurrences DESC, category ASC NULLS LAST""",
    "daily": """
        SELECT occurrence_date, COUNT(*) AS total_occurrences FROM {t}
        GROUP BY occurrence_date ORDER BY occurrence_date ASC NULLS LAST""",
    "ranking": """
        SELECT city_name, state_code, category, COUNT(*) AS total_occurrences FROM {t}
        GROUP BY city_name, state_code, category
        ORDER BY total_occurrences DESC, city_name ASC NULLS LAST, state_code ASC NULLS LAST,
                 category ASC NULLS LAST""",
}


def create_views(spark: SparkSession, table: str, names: TableNames = TableNames()) -> DataFrame:
    """Create or replace the four catalog views over `table`; one row per view with its row count."""
    views = {"by_city": names.by_city, "by_category": names.by_category, "daily": names.daily,
             "ranking": names.ranking}
    for key, view in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {VIEW_SQL[key].format(t=table)}")
    counts = None
    for view in views.values():
        one = spark.table(view).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(view).alias("view_name"), "total_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def build_map_layers(spark: SparkSession, store: DataFrame, root: str, sample_size: int = 2000,
                     seed: int = 42) -> DataFrame:
    """Write the heat, sample, cities and centre layers as tables under `root`; one row per layer
    with its row count, counted from the written tables (nothing is collected)."""
    layers = {
        "heat": S.heat_points(store),
        "sample": L.sample_markers(store, sample_size, seed),
        "cities": S.city_markers(store),
        "centre": S.map_center(store),
    }
    counts = None
    for name, df in layers.items():
        path = f"{root.rstrip('/')}/layer_{name}"
        df.write.mode("overwrite").parquet(path)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("layer"), "total_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_all_stages(spark: SparkSession, raw: DataFrame, root: str, names: TableNames = TableNames()) -> DataFrame:
    """Validate, load, define views and build layers in order, stopping at the first failure.

    Validation (`validate_stage`) runs once, checkpointed, and also writes the clean GeoJSON,
    the quarantine CSV and the counts.  Output: one row per measure.
    """
    tagged, counts = validate_stage(spark, raw, f"{root}/validated")
    measures: dict[str, int | None] = {
        "raw_rows": counts["raw_rows"], "valid_rows": counts["valid_rows"], "rejected_rows": counts["rejected_rows"],
    }
    summary, stored = load_occurrences(spark, V.clean_rows(tagged), V.rejected_rows(tagged), root, names)
    rows = summary.collect()
    loaded = all(r.loaded for r in rows)
    measures["violations"] = sum(r.violations for r in rows)
    measures["loaded"] = 1 if loaded else 0
    measures.update(stored)
    measures.update({"view_rows": None, "heat_rows": None, "sample_rows": None, "city_rows": None})
    if loaded:
        views = create_views(spark, names.occurrences, names).collect()
        measures["view_rows"] = sum(r.total_rows for r in views)
        layers = {r.layer: r.total_rows for r in
                  build_map_layers(spark, spark.table(names.occurrences), f"{root}/layers").collect()}
        measures.update({"heat_rows": layers["heat"], "sample_rows": layers["sample"],
                         "city_rows": layers["cities"]})
    order = ["raw_rows", "valid_rows", "rejected_rows", "violations", "loaded", "stored_rows", "stored_rejected",
             "view_rows", "heat_rows", "sample_rows", "city_rows"]
    return spark.createDataFrame([(k, measures[k]) for k in order], "measure string, value bigint")


# --- DuckDB statements of the results -------------------------------------------------------------------

def _duckdb_sql():
    from geoledger.operators.summaries import (
        CITY_CATEGORY_RANKING_SQL, CITY_MARKERS_SQL, DAILY_OCCURRENCES_SQL, OCCURRENCES_BY_CATEGORY_SQL,
        OCCURRENCES_BY_CITY_SQL,
    )
    from geoledger.operators.validation import TAGGED_RAW_SQL, _sql_missing_to_null, _sql_strip, _sql_title
    clean = f"""
      SELECT p_id AS id, {_sql_title(_sql_strip(_sql_missing_to_null('category')))} AS category,
        {_sql_title(_sql_strip(_sql_missing_to_null('city_name')))} AS city_name,
        upper({_sql_strip(_sql_missing_to_null('state_code'))}) AS state_code, p_lat AS latitude, p_lon AS longitude
      FROM tagged WHERE reason = ''"""
    checks = f"""
WITH tagged AS ({TAGGED_RAW_SQL}), clean AS ({clean}),
c AS (SELECT count_if(id IS NULL) AS not_null_id, count_if(category IS NULL) AS not_null_category,
        count_if(latitude IS NULL) AS not_null_latitude, count_if(longitude IS NULL) AS not_null_longitude,
        count_if(longitude IS NULL OR latitude IS NULL) AS not_null_geom,
        COUNT(id) - COUNT(DISTINCT id) AS unique_id, count_if(length(category) > 100) AS category_length,
        count_if(length(city_name) > 150) AS city_length, count_if(length(state_code) > 2) AS state_length,
        (SELECT count_if(reason IS NULL) FROM tagged WHERE reason <> '') AS not_null_reason FROM clean),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME constraint_name VALUE violations)
SELECT constraint_name, CAST(violations AS BIGINT) AS violations,
  (SELECT SUM(violations) FROM u) = 0 AS loaded FROM u
"""
    views = f"""
SELECT 'vw_occurrences_by_city' AS view_name, COUNT(*) AS total_rows FROM ({OCCURRENCES_BY_CITY_SQL})
UNION ALL SELECT 'vw_occurrences_by_category', COUNT(*) FROM ({OCCURRENCES_BY_CATEGORY_SQL})
UNION ALL SELECT 'vw_daily_occurrences', COUNT(*) FROM ({DAILY_OCCURRENCES_SQL})
UNION ALL SELECT 'vw_city_category_ranking', COUNT(*) FROM ({CITY_CATEGORY_RANKING_SQL})
"""
    layers = f"""
SELECT 'heat' AS layer, COUNT(*) AS total_rows FROM occurrence_store WHERE latitude IS NOT NULL AND longitude IS NOT NULL
UNION ALL SELECT 'sample', least(2000, COUNT(*)) FROM occurrence_store
UNION ALL SELECT 'cities', COUNT(*) FROM ({CITY_MARKERS_SQL})
UNION ALL SELECT 'centre', 1
"""
    return checks, views, layers


LOAD_OCCURRENCES_SQL, CREATE_VIEWS_SQL, BUILD_MAP_LAYERS_SQL = _duckdb_sql()


def _run_all_sql():
    from geoledger.operators.validation import TAGGED_RAW_SQL, _sql_missing_to_null, _sql_strip, _sql_title
    name = _sql_title(_sql_strip(_sql_missing_to_null("city_name")))
    cat = _sql_title(_sql_strip(_sql_missing_to_null("category")))
    state = f"upper({_sql_strip(_sql_missing_to_null('state_code'))})"
    return f"""
WITH tagged AS ({TAGGED_RAW_SQL}),
clean AS (SELECT p_id AS id, p_date AS d, {cat} AS category, {name} AS city_name, {state} AS state_code,
            p_lat AS latitude, p_lon AS longitude FROM tagged WHERE reason = ''),
v AS (SELECT count_if(id IS NULL) + count_if(category IS NULL) + count_if(latitude IS NULL)
        + count_if(longitude IS NULL) + count_if(latitude IS NULL OR longitude IS NULL)
        + (COUNT(id) - COUNT(DISTINCT id)) + count_if(length(category) > 100) + count_if(length(city_name) > 150)
        + count_if(length(state_code) > 2) AS violations FROM clean),
m AS (SELECT (SELECT COUNT(*) FROM tagged) AS raw_rows, (SELECT COUNT(*) FROM clean) AS valid_rows,
        (SELECT count_if(reason <> '') FROM tagged) AS rejected_rows, v.violations,
        CASE WHEN v.violations = 0 THEN 1 ELSE 0 END AS loaded FROM v),
views AS (SELECT (SELECT COUNT(DISTINCT (city_name, state_code)) FROM clean)
        + (SELECT COUNT(DISTINCT category) FROM clean) + (SELECT COUNT(DISTINCT d) FROM clean)
        + (SELECT COUNT(*) FROM (SELECT DISTINCT city_name, state_code, category FROM clean)) AS n)
SELECT measure, value FROM (
  SELECT 'raw_rows' AS measure, raw_rows AS value FROM m
  UNION ALL SELECT 'valid_rows', valid_rows FROM m
  UNION ALL SELECT 'rejected_rows', rejected_rows FROM m
  UNION ALL SELECT 'violations', violations FROM m
  UNION ALL SELECT 'loaded', loaded FROM m
  UNION ALL SELECT 'stored_rows', CASE WHEN loaded = 1 THEN valid_rows ELSE 0 END FROM m
  UNION ALL SELECT 'stored_rejected', CASE WHEN loaded = 1 THEN rejected_rows ELSE 0 END FROM m
  UNION ALL SELECT 'view_rows', CASE WHEN loaded = 1 THEN (SELECT n FROM views) END FROM m
  UNION ALL SELECT 'heat_rows', CASE WHEN loaded = 1 THEN valid_rows END FROM m
  UNION ALL SELECT 'sample_rows', CASE WHEN loaded = 1 THEN least(2000, valid_rows) END FROM m
  UNION ALL SELECT 'city_rows', CASE WHEN loaded = 1 THEN (SELECT COUNT(DISTINCT (city_name, state_code)) FROM clean) END FROM m)
"""


RUN_ALL_STAGES_SQL = _run_all_sql()
