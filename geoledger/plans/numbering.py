"""Lasting ids for reports that came without one, or under a placeholder that many reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.geometry import make_point
from geoledger.functions.parse import id_key
from geoledger.operators.skew import lookup
from geoledger.operators.validation import RECORD_COLUMNS, clean_rows, with_row_rules
from geoledger.session import materialize

CONTENT = ["occurrence_date", "category", "description", "city_name", "state_code", "latitude", "longitude"]


def placeholder_ids(raw: DataFrame, min_records: int = 20) -> DataFrame:
    """Id keys under which at least `min_records` different records came: id_key and its number of rows."""
    keyed = raw.select(id_key("id").alias("id_key"), *RECORD_COLUMNS)
    common = materialize(keyed.where("id_key is not null").groupBy("id_key").agg(F.count("*").alias("rows"))
                         .where(F.col("rows") >= min_records), "common-ids")
    return (lookup(keyed, common, ["id_key"], "rows").groupBy("id_key", "rows")
            .agg(F.count_distinct(F.struct(*RECORD_COLUMNS)).alias("records"))
            .where(F.col("records") >= min_records).select("id_key", "rows"))


def unnumbered_reports(raw: DataFrame, min_records: int = 20) -> DataFrame:
    """Valid reports without an id of their own: their cleaned columns and deliveries, one row per different report."""
    placeholders = materialize(placeholder_ids(raw, min_records), "placeholder-ids")
    keyed = raw.select(id_key("id").alias("id_key"), *RECORD_COLUMNS)
    rows = keyed.where("id_key is null").unionByName(lookup(keyed, placeholders, ["id_key"], "rows").drop("rows"))
    # Only the chosen rows are parsed.
    passing = with_row_rules(rows).where("not (_bad_date or _blank_category or _bad_coords or _outside)")
    return clean_rows(passing.withColumn("reason", F.lit(""))).groupBy(*CONTENT).agg(F.count("*").alias("deliveries"))


def new_ids(reports: DataFrame, used: DataFrame, bits: int = 53) -> DataFrame:
    """A number of its own for each `digest` of `reports`, none of them in `used` (id).

    Numbers are drawn by hashing, so no task hands them out. Those already taken are drawn again. With 53 bits
    they stay exact in readers of JSON. Far more numbers than reports must be free.
    """
    left, given, draw = reports.select("digest"), None, 0
    while given is None or not left.isEmpty():
        drawn = left.select("digest", F.pmod(F.xxhash64("digest", F.lit(draw)), F.lit(1 << bits)).alias("id")).join(used, "id", "left_anti")
        if given is not None:
            drawn = drawn.join(given, "id", "left_anti")
        drawn = drawn.groupBy("id").agg(F.min("digest").alias("digest")).select("digest", "id")
        given = materialize(drawn if given is None else given.unionByName(drawn), "new-ids")
        left, draw = reports.select("digest").join(given, "digest", "left_anti"), draw + 1
    return given


def assign_ids(spark: SparkSession, reports: DataFrame, used: DataFrame, register: str, bits: int = 53) -> DataFrame:
    """`reports` with an id each, kept in the table `register` (digest, id) from run to run.

    A report that the register knows keeps its id, and new ones are added to it. `used` (id) lists the numbers that
    new ids must avoid. One run at a time may write to a register.
    """
    # Adding zero turns -0.0 into 0.0, which is the same place.
    content = F.struct(*[F.col(c) + F.lit(0.0) if c in ("latitude", "longitude") else F.col(c) for c in CONTENT])
    reports = materialize(reports.withColumn("digest", F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)), "reports")
    if not spark.catalog.tableExists(register):
        spark.sql(f"CREATE TABLE {register} (digest STRING, id BIGINT) USING parquet")
    known = spark.table(register)
    taken = used.select("id").unionByName(known.select("id")).where("id is not null").distinct()
    new_ids(reports.join(known, "digest", "left_anti"), taken, bits).write.mode("append").saveAsTable(register)
    return (reports.join(spark.table(register), "digest")
            .select("id", *CONTENT, make_point("longitude", "latitude").alias("geom"), "deliveries"))


# --- DuckDB statement of the reports, without their ids, over `occurrence_raw` -----------------------

def _reports_sql() -> str:
    from geoledger.operators.validation import CLEAN_ROWS_SQL, TAGGED_RAW_SQL
    record = ", ".join(f"'{c}': {c}" for c in RECORD_COLUMNS)
    chosen = f"""SELECT * FROM ({TAGGED_RAW_SQL}) WHERE NOT (f1 OR f2 OR f3 OR f4) AND (id_key IS NULL OR id_key IN (
      SELECT id_key FROM ({TAGGED_RAW_SQL}) WHERE id_key IS NOT NULL GROUP BY id_key HAVING COUNT(DISTINCT {{{record}}}) >= 20))"""
    clean = CLEAN_ROWS_SQL.replace(TAGGED_RAW_SQL, chosen).replace("WHERE reason = ''", "")
    return f"SELECT {', '.join(CONTENT)}, geom, COUNT(*) AS deliveries FROM ({clean}) GROUP BY ALL"


UNNUMBERED_REPORTS_SQL = _reports_sql()
