"""Named jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding `<table>.parquet` files and returns a
DataFrame.  Jobs that write (files, stored tables, models) write beneath the session's shared
checkpoint folder in a fresh sub-folder per run, and return what they read back.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.parse import parse_date, parse_id, parse_number
from geoledger.functions.text import is_blank, null_if_missing
from geoledger.operators import arrivals as A
from geoledger.operators import disclosure as D
from geoledger.operators import history as H
from geoledger.operators import layers as L
from geoledger.operators import learning as ML
from geoledger.operators import nearby as N
from geoledger.operators import profiling as P
from geoledger.operators import recovery as RC
from geoledger.operators import spatial as G
from geoledger.operators import summaries as S
from geoledger.operators import tiles as TL
from geoledger.operators import trends as T
from geoledger.operators import validation as V
from geoledger.plans import integration as IN
from geoledger.plans import maintenance as MT
from geoledger.plans import numbering as NU
from geoledger.plans import stages as ST
from geoledger.plans import synthetic as SY
from geoledger.session import checkpoint_dir, materialize, new_work_path, read_table
from geoledger.sources import tables as TB
from geoledger.sources.csv import read_csv_text, write_csv
from geoledger.sources.geojson import parsed_features, read_feature_lines, split_features, with_feature_checks, write_features

RAW = "occurrence_raw"
GEOJSON = "occurrence_geojson"
STORE = "occurrence_store"
MUNICIPALITY = "municipality"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW, spread=True)


# --- validation ---------------------------------------------------------------------------

def tag_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with all the validation rules it fails, in rule order."""
    return V.tag_reasons(_raw(spark, tables_dir))


def validate_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, normalised, typed points of the raw feed.

    Runs the whole validation stage: clean rows are also written as GeoJSON features, the
    quarantine as CSV and the raw, valid and rejected counts as a table, under a fresh folder.
    """
    tagged, _ = ST.validate_stage(spark, _raw(spark, tables_dir), new_work_path(spark, "validated"))
    return V.clean_rows(tagged)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw rows with their reasons and original text."""
    return V.rejected_rows(V.tag(_raw(spark, tables_dir)))


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, valid, rejected and multi-reason row counts."""
    return V.validation_counts(V.tag(_raw(spark, tables_dir)))


def rejection_summary_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per rule label and per exact reason combination."""
    return V.rejection_summary(V.tag(_raw(spark, tables_dir)))


def rule_invalid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose date is missing or not a real day in an accepted form."""
    raw = _raw(spark, tables_dir)
    return raw.filter(parse_date("occurrence_date").isNull()).select("id", "occurrence_date", "source_file")


def rule_blank_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose category is missing or only white space."""
    raw = _raw(spark, tables_dir)
    return raw.filter(is_blank("category")).select("id", "category", "source_file")


def rule_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a missing or non-numeric latitude or longitude."""
    raw = _raw(spark, tables_dir)
    return (raw.filter(parse_number("latitude").isNull() | parse_number("longitude").isNull())
            .select("id", "latitude", "longitude", "source_file"))


def rule_outside_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose numeric coordinates fall outside the national bounding box."""
    raw = _raw(spark, tables_dir).select(
        "id", "latitude", "longitude",
        parse_number("latitude").alias("lat"), parse_number("longitude").alias("lon"))
    inside = V.BRAZIL_BOX.contains(F.col("lat"), F.col("lon"))
    return raw.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~inside)


def rule_duplicate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row whose id key occurs on two or more rows, with the number of copies."""
    raw = _raw(spark, tables_dir).select("id", *V.SALT_COLUMNS)
    df = V.with_id_copies(raw)
    return df.filter(F.col("_copies") > 1).select("id", F.col("_id_key").alias("id_key"),
                                                  F.col("_copies").alias("copies"))


# --- summaries of the stored table ---------------------------------------------------------

def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORE)


def occurrences_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and state: total, first and last date and centroid."""
    return S.occurrences_by_city(_store(spark, tables_dir))


def occurrences_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: total and percentage of all rows."""
    return S.occurrences_by_category(_store(spark, tables_dir))


def daily_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per occurrence date, gaps not filled."""
    return S.daily_occurrences(_store(spark, tables_dir))


def city_category_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per city, state and category, largest first."""
    return S.city_category_ranking(_store(spark, tables_dir))


def map_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latitude and longitude over all stored rows."""
    return S.map_center(_store(spark, tables_dir))


def heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored point for the heat layer."""
    return S.heat_points(_store(spark, tables_dir))


def city_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One marker per city at its centroid, with popup and tooltip."""
    return S.city_markers(_store(spark, tables_dir))


def category_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its city's rows."""
    return S.category_share_by_city(_store(spark, tables_dir))


def city_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts with subtotals by state, city and category."""
    return S.city_category_rollup(_store(spark, tables_dir))


def top_categories_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent categories per city, ties kept."""
    return S.top_categories_per_city(_store(spark, tables_dir))


def monthly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts per category with the change from the previous month."""
    return T.monthly_category_trend(_store(spark, tables_dir))


def rolling_7day_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: the day's rows and the trailing seven-day total."""
    return T.rolling_7day_city_counts(_store(spark, tables_dir))


def daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City days far above their previous four weeks."""
    return T.daily_anomalies(_store(spark, tables_dir))


def weekly_category_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of weekly counts per category."""
    return T.weekly_category_slope(_store(spark, tables_dir))


def forecast_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-week day-of-week forecast of each city's daily counts."""
    return T.forecast_daily_counts(_store(spark, tables_dir))


def category_response_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of days without reports after a burst, per city and category."""
    return T.category_response_gaps(_store(spark, tables_dir))


def emerging_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that stored reports suddenly use far more than in the weeks before."""
    return T.emerging_terms(_store(spark, tables_dir))


def resolve_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that stored reports of one kind, close in space and time, belong to.

    The incident of each report is written as a table (id, incident_id) beneath the job's folder.
    """
    members = materialize(N.incident_members(_store(spark, tables_dir)), "incident-reports")
    members.select("id", "incident_id").write.parquet(f"{new_work_path(spark, 'incidents')}/members")
    return N.incidents(members)


def category_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often stored reports of one category are followed nearby by another within weeks."""
    return N.category_followups(_store(spark, tables_dir))


# --- map layers ----------------------------------------------------------------------------

def heat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point counts per Web Mercator cell at zoom 8 with 15-pixel cells."""
    return L.heat_grid(_store(spark, tables_dir))


def marker_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker clusters per cell for zooms 0 to 18 with 80-pixel cells."""
    return L.marker_clusters(_store(spark, tables_dir))


def sample_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of at most 2,000 stored rows with popup text."""
    return L.sample_markers(_store(spark, tables_dir))


def stratified_city_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 seeded rows per city."""
    return L.stratified_city_sample(_store(spark, tables_dir))


def radius_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows within 10 km of (-23.5, -47.5)."""
    return L.radius_search(_store(spark, tables_dir))


def build_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map in tiles, each written as its own GeoJSON file: clusters where reports are many, else single reports."""
    tiles = materialize(TL.map_tiles(_store(spark, tables_dir)), "map-tiles")
    TL.write_tiles(tiles, new_work_path(spark, "tiles-geojson"))
    return tiles.drop("popup")


def space_time_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells and weeks scored by how far their reports, with those around them, exceed chance."""
    return L.space_time_hotspots(_store(spark, tables_dir))


def publish_open_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts on the finest map cells that still hold several reports.

    A table beneath the job's folder reports how many rows were published and how many suppressed.
    """
    published, suppressed = D.published_counts(_store(spark, tables_dir))
    published.select("reports", F.lit("published").alias("outcome")).union(
        suppressed.select("reports", F.lit("suppressed"))).groupBy("outcome").agg(F.sum("reports").alias("rows")) \
        .write.parquet(f"{new_work_path(spark, 'open-data')}/counts")
    return published


def approx_heavy_hitter_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells holding at least 0.5% of stored rows."""
    return L.heavy_hitter_cells(_store(spark, tables_dir))


def hot_cell_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas of dense map cells."""
    return L.hot_cell_components(spark, _store(spark, tables_dir))


# --- profiles of the raw feed and the batch --------------------------------------------------

def occurrence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each raw record and the period in which it was current."""
    return H.occurrence_history(_raw(spark, tables_dir))


def recover_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows that load after a plain repair.

    Rows that still fail are written as the new quarantine beneath the job's folder, with the reasons left.
    """
    tagged = materialize(RC.tag_repaired(_raw(spark, tables_dir)), "recovery")
    V.rejected_rows(tagged).write.parquet(f"{new_work_path(spark, 'recovered')}/quarantine")
    return RC.recovered_rows(tagged)


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each past day's load added to and withdrew from the clean table; the rows lie in a table of changes."""
    days, changes = A.replay(spark, _raw(spark, tables_dir), _table_name("replay"), new_work_path(spark, "replay"))
    return A.daily_loads(days, changes)


def nowcast_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's latest daily counts, corrected for reports still to arrive."""
    return A.nowcast_daily_counts(_raw(spark, tables_dir))


def feed_format_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column and month, how far the written formats moved from the month before."""
    return A.feed_format_drift(_raw(spark, tables_dir))


def source_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received, accepted and rejected per landing file, with the arrival span."""
    return P.source_file_report(V.tag(_raw(spark, tables_dir)))


def rejection_rate_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rejected rows per normalised city and arrival month."""
    return P.rejection_rate_by_city_month(V.tag(_raw(spark, tables_dir)))


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw category spelling with its normalised category and count."""
    return P.normalize_categories(_raw(spark, tables_dir))


def normalize_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw city spelling with its normalised name and count."""
    return P.normalize_city_names(_raw(spark, tables_dir))


def city_accent_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised city spellings that differ only by accents, to pick one spelling per city."""
    return P.city_accent_variants(_raw(spark, tables_dir))


def duplicate_id_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each repeated raw id."""
    return P.duplicate_id_groups(_raw(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records delivered more than once verbatim."""
    return P.exact_duplicate_rows(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, dated rows and rows more than three days late."""
    return P.late_arrivals(_raw(spark, tables_dir))


def late_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose dated rows mostly arrived more than three days late."""
    return P.late_landing_files(_raw(spark, tables_dir))


def approx_distinct_ids_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per normalised city."""
    return P.approx_distinct_ids_per_city(_raw(spark, tables_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per normalised city."""
    return P.approx_arrival_lag_quantiles(_raw(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows that would break a stored-table constraint, by constraint."""
    return P.constraint_violations(V.validate(_raw(spark, tables_dir)))


def store_batch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update, unchanged or keep per id when the clean batch meets the store."""
    return P.batch_diff(_store(spark, tables_dir), V.validate(_raw(spark, tables_dir)))


def near_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored reports likely describing the same problem."""
    return P.near_duplicate_pairs(_store(spark, tables_dir))


# --- municipality boundaries ------------------------------------------------------------------

def _municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MUNICIPALITY)


def assign_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality polygon containing each stored point."""
    return G.assign_municipality(_store(spark, tables_dir), _municipality(spark, tables_dir))


def occurrences_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored points and their date range per municipality polygon, zero counts included."""
    return G.occurrences_by_municipality(_store(spark, tables_dir), _municipality(spark, tables_dir))


def city_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose typed city and state disagree with the containing polygon."""
    return G.city_name_mismatch(_store(spark, tables_dir), _municipality(spark, tables_dir))


def municipality_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per square kilometre per municipality."""
    return G.municipality_density(_store(spark, tables_dir), _municipality(spark, tables_dir))


def nearest_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest municipality anchor for stored points outside every polygon."""
    return G.nearest_municipality(_store(spark, tables_dir), _municipality(spark, tables_dir))


def municipality_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per municipality (located by the point) and category."""
    return G.municipality_category_counts(_store(spark, tables_dir), _municipality(spark, tables_dir))


# --- files, stored tables and stages -----------------------------------------------------------

def read_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records written as a headed CSV folder and read back as text, bound by header name."""
    path = new_work_path(spark, "raw-csv")
    write_csv(_raw(spark, tables_dir).select(*V.RECORD_COLUMNS), path)
    return read_csv_text(spark, path, V.RECORD_COLUMNS, same_header=True)


REJECTED_CSV_COLUMNS = ("id", "reason", "occurrence_date", "category", "latitude", "longitude")


def write_rejected_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows written as a headed CSV folder (replacing earlier contents) and read back."""
    path = new_work_path(spark, "rejected-csv")
    rejected = V.rejected_rows(V.tag(_raw(spark, tables_dir)))
    write_csv(rejected, path)
    return read_csv_text(spark, path, REJECTED_CSV_COLUMNS, same_header=True)


CLEAN_PROPERTIES = ["id", "occurrence_date", "category", "description", "city_name", "state_code",
                    "latitude", "longitude"]


def write_clean_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows written as GeoJSON point features, one per line, and read back."""
    path = new_work_path(spark, "clean-geojson")
    clean = V.validate(_raw(spark, tables_dir))
    write_features(clean, path, CLEAN_PROPERTIES, date_columns=("occurrence_date",))
    v = F.col("_v")
    back = read_feature_lines(spark, path).select(F.try_parse_json("feature").alias("_v"))
    return back.select(
        F.try_variant_get(v, "$.properties.id", "bigint").alias("id"),
        *[F.try_variant_get(v, f"$.properties.{c}", "string").alias(c)
          for c in ("occurrence_date", "category", "description", "city_name", "state_code")],
        F.try_variant_get(v, "$.properties.latitude", "double").alias("latitude"),
        F.try_variant_get(v, "$.properties.longitude", "double").alias("longitude"),
        F.try_variant_get(v, "$.geometry.type", "string").alias("geometry_type"),
        F.try_variant_get(v, "$.geometry.coordinates[0]", "double").alias("geometry_x"),
        F.try_variant_get(v, "$.geometry.coordinates[1]", "double").alias("geometry_y"))


def _checked_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_feature_checks(read_table(spark, tables_dir, GEOJSON, spread=True))


def ingest_geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed point rows of the well-formed exported feature lines.

    Rejected lines are quarantined (line_id, source_file, feature, problem) in a folder beside
    the job's other outputs.
    """
    root = new_work_path(spark, "geojson-ingest")
    checked = _checked_features(spark, tables_dir).checkpoint()
    checked.filter(F.col("problem").isNotNull()).select("line_id", "source_file", "feature", "problem") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    checked.agg(F.count_if(F.col("problem").isNull()).alias("accepted_lines"),
                F.count_if(F.col("problem").isNotNull()).alias("rejected_lines")) \
        .write.mode("overwrite").parquet(f"{root}/counts")
    return parsed_features(checked.drop("source_file"))


def geojson_line_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first problem of every exported feature line that fails ingestion."""
    return _checked_features(spark, tables_dir).filter(F.col("problem").isNotNull()) \
        .select("line_id", "source_file", "problem")


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored occurrences table after replacing its contents with the batch twice."""
    root = new_work_path(spark, "full-refresh")
    name = _table_name("occurrences")
    batch = _store(spark, tables_dir).select(*TB.OCCURRENCE_COLUMNS)
    TB.replace(spark, name, batch, root, TB.OCCURRENCE_BUCKETS)
    TB.replace(spark, name, batch, root, TB.OCCURRENCE_BUCKETS)
    return spark.table(name)


def date_range_scan(spark: SparkSession, tables_dir: str, start: str = "2024-03-01",
                    end: str = "2024-05-31") -> DataFrame:
    """Stored rows dated within [start, end], read from a month-partitioned copy of the table."""
    path = new_work_path(spark, "by-month")
    TB.write_partitioned_by_month(_store(spark, tables_dir), path)
    return TB.read_date_range(spark, path, start, end).select("id", "occurrence_date", "category", "city_name")


def spatial_layout_box_scan(spark: SparkSession, tables_dir: str, lat_min: float = -23.8, lat_max: float = -23.2,
                            lon_min: float = -47.9, lon_max: float = -47.3) -> DataFrame:
    """Stored rows inside a latitude/longitude box, read from a Z-ordered copy of the table."""
    path = new_work_path(spark, "z-ordered")
    TB.write_spatially_clustered(_store(spark, tables_dir), path)
    return TB.read_box(spark, path, lat_min, lat_max, lon_min, lon_max).select("id", "latitude", "longitude")


def load_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint check of the clean batch, and the load of both stored tables when it passes."""
    root = new_work_path(spark, "load")
    tagged = V.tag(_raw(spark, tables_dir)).checkpoint()
    summary, counts = ST.load_occurrences(spark, V.clean_rows(tagged), V.rejected_rows(tagged), root, _names())
    spark.createDataFrame([(counts["stored_rows"], counts["stored_rejected"])],
                          "stored_rows long, stored_rejected long").write.mode("overwrite").parquet(f"{root}/counts")
    return summary


def create_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four summary views defined over the stored table, with their row counts."""
    name = _table_name("occurrences")
    spark.catalog.createTable(name, path=f"{tables_dir.rstrip('/')}/{STORE}.parquet", source="parquet")
    return ST.create_views(spark, name)


def build_map_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat, sample, city and centre layers written as tables, with their sizes."""
    return ST.build_map_layers(spark, _store(spark, tables_dir), new_work_path(spark, "layers"))


def run_all_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation, loading, views and layers from the raw table, with one row per measure."""
    return ST.run_all_stages(spark, _raw(spark, tables_dir), new_work_path(spark, "run"), _names())


def upsert_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after merging the clean batch by id."""
    root = new_work_path(spark, "upsert")
    name = _table_name("occurrences")
    TB.replace(spark, name, _store(spark, tables_dir).select(*TB.OCCURRENCE_COLUMNS), root, TB.OCCURRENCE_BUCKETS)
    batch = V.validate(_raw(spark, tables_dir)).filter(F.col("id").isNotNull())
    MT.apply_batch(spark, name, batch, root, batch_id="occurrence_raw").write.mode("overwrite").parquet(f"{root}/counts")
    return spark.table(name)


def merge_geojson_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after merging well-formed exported features by id (greatest line wins)."""
    root = new_work_path(spark, "geojson-merge")
    name = _table_name("occurrences")
    TB.replace(spark, name, _store(spark, tables_dir).select(*TB.OCCURRENCE_COLUMNS), root, TB.OCCURRENCE_BUCKETS)
    features, rejected = split_features(read_table(spark, tables_dir, GEOJSON, spread=True))
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    batch = IN.feature_batch(features)
    MT.apply_batch(spark, name, batch, root, batch_id="occurrence_geojson").write.mode("overwrite") \
        .parquet(f"{root}/counts")
    return spark.table(name)


def integrate_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of occurrences from the validated feed, the exported features and the store.

    Beneath the job's folder lie the quarantines of both new sources and the row counts per source.
    """
    root, name = new_work_path(spark, "integration"), _table_name("integrated_occurrences")
    tagged = materialize(V.tag(_raw(spark, tables_dir)), "tagged")
    V.rejected_rows(tagged).write.parquet(f"{root}/rejected_rows")
    features, rejected = split_features(read_table(spark, tables_dir, GEOJSON, spread=True))
    rejected.write.parquet(f"{root}/rejected_features")
    merged = IN.integrate(materialize(V.clean_rows(tagged), "clean"), features, _store(spark, tables_dir), _municipality(spark, tables_dir))
    TB.replace(spark, name, materialize(merged, "integrated"), root, TB.OCCURRENCE_BUCKETS)
    spark.table(name).groupBy("source").agg(F.count("*").alias("rows")).write.parquet(f"{root}/counts")
    return spark.table(name)


def assign_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting ids for valid reports without one of their own. Later runs over the same folder use the same register."""
    raw = _raw(spark, tables_dir)
    used = (raw.select(parse_id("id").alias("id")).unionByName(ingest_geojson_features(spark, tables_dir).select("id"))
            .unionByName(_store(spark, tables_dir).select("id")))
    register = f"report_ids_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"
    return NU.assign_ids(spark, NU.unnumbered_reports(raw), used, register)


def export_layers_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City markers and heat cells written as GeoJSON point features and read back."""
    path = new_work_path(spark, "layers-geojson")
    store = _store(spark, tables_dir)
    key_text = F.coalesce(F.col("city_name"), F.lit("")).cast("string")
    cities = S.city_markers(store).select(
        F.lit("cities").alias("layer"),
        F.concat(key_text, F.lit("/"), F.coalesce(F.col("state_code"), F.lit(""))).alias("feature_key"),
        F.col("total_occurrences").alias("total"), "popup", "tooltip", "latitude", "longitude")
    cells = L.heat_grid(store).select(
        F.lit("cells").alias("layer"),
        F.concat(F.col("cx").cast("string"), F.lit("/"), F.col("cy").cast("string")).alias("feature_key"),
        F.col("points").alias("total"), F.lit(None).cast("string").alias("popup"),
        F.lit(None).cast("string").alias("tooltip"), "latitude", "longitude")
    both = cities.unionByName(cells)
    write_features(both, path, ["layer", "feature_key", "total", "popup", "tooltip"])
    v = F.col("_v")
    back = read_feature_lines(spark, path).select(F.try_parse_json("feature").alias("_v"))
    return back.select(
        F.try_variant_get(v, "$.properties.layer", "string").alias("layer"),
        F.try_variant_get(v, "$.properties.feature_key", "string").alias("feature_key"),
        F.try_variant_get(v, "$.properties.total", "bigint").alias("total"),
        F.try_variant_get(v, "$.geometry.coordinates[0]", "double").alias("longitude"),
        F.try_variant_get(v, "$.geometry.coordinates[1]", "double").alias("latitude"))


def load_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of each boundary row; well-formed rows replace the stored boundary table."""
    root = new_work_path(spark, "municipalities")
    m = _municipality(spark, tables_dir)
    report = G.boundary_report(m).checkpoint()
    valid = report.filter("valid").select("id")
    name = _table_name("municipalities")
    TB.create_if_missing(spark, name, TB.MUNICIPALITIES_DDL, root)
    TB.replace(spark, name, TB.conform(m.join(valid, "id", "left_semi"), TB.MUNICIPALITIES_DDL), root)
    m.join(report.filter(~F.col("valid")).select("id"), "id", "left_semi") \
        .write.mode("overwrite").parquet(f"{root}/quarantine")
    return report


def generate_occurrences(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 7) -> DataFrame:
    """A synthetic raw occurrence file from the municipality list, written as CSV and read back."""
    path = new_work_path(spark, "generated")
    write_csv(SY.generate(spark, _municipality(spark, tables_dir), n=n, seed=seed), path)
    return read_csv_text(spark, path, V.RECORD_COLUMNS, same_header=True)


def _names() -> "ST.TableNames":
    suffix = uuid.uuid4().hex[:8]
    return ST.TableNames(occurrences=f"occurrences_{suffix}", rejected=f"rejected_occurrences_{suffix}")


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


# --- models --------------------------------------------------------------------------------

def kmeans_occurrence_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """k spatial clusters of stored points: centre, size and mean distance to the centre."""
    _, summary = ML.kmeans_clusters(_store(spark, tables_dir), k=k)
    return summary


def predict_blank_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested categories for raw rows rejected with a blank category, from a model trained on
    stored descriptions; the model is saved and its held-out accuracy recorded beside it."""
    trained = ML.train_category_model(_store(spark, tables_dir))
    path = new_work_path(spark, "category-model")
    trained.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(trained.held_out_accuracy, trained.held_out_rows)],
                          "held_out_accuracy double, held_out_rows long").write.mode("overwrite").parquet(f"{path}/metrics")
    raw = _raw(spark, tables_dir)
    blank = raw.filter(is_blank("category") & null_if_missing("description").isNotNull()).select("id", "description")
    return ML.predict_categories(trained.model, blank).select("id", "description", "predicted_category")


def validated_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city totals, date span and centroid of the freshly validated raw feed."""
    return S.occurrences_by_city(V.validate(_raw(spark, tables_dir)))
