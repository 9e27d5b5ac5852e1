"""Stored tables: Parquet folders registered in the Spark catalog, replaced by staging.

A replacement writes the new contents as a fresh version (its own folder and catalog table)
first, and only then points the table's name at it (`CREATE OR REPLACE VIEW name AS SELECT *
FROM version`).  Readers resolving the name see the old or the new version, never a
half-written one, and a write that fails leaves the name as it was.  Old versions are left in
place for the operator's retention policy.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stored table layouts (Spark DDL).
OCCURRENCES_DDL = ("id BIGINT, occurrence_date DATE, category STRING, description STRING, city_name STRING, "
                   "state_code STRING, latitude DOUBLE, longitude DOUBLE, geom STRUCT<x: DOUBLE, y: DOUBLE>, "
                   "created_at TIMESTAMP_NTZ")
REJECTED_DDL = ("id BIGINT, reason STRING, occurrence_date STRING, category STRING, latitude STRING, "
                "longitude STRING, created_at TIMESTAMP_NTZ")
MUNICIPALITIES_DDL = ("id INT, city_code STRING, city_name STRING, state_code STRING, "
                      "geom ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>, created_at TIMESTAMP_NTZ")

# Stored occurrences are bucketed by id so merges and diffs by id do not reshuffle the store.
# The number of buckets is a minimum: tables get one for every `ROWS_PER_BUCKET` rows.
OCCURRENCE_BUCKETS = (32, "id")
ROWS_PER_BUCKET = 2_000_000

OCCURRENCE_COLUMNS = ("id", "occurrence_date", "category", "description", "city_name", "state_code",
                      "latitude", "longitude", "geom", "created_at")
REJECTED_COLUMNS = ("id", "reason", "occurrence_date", "category", "latitude", "longitude", "created_at")


def load_time() -> datetime:
    """One load timestamp (local wall clock, no time zone) for every row of a load."""
    return datetime.now().replace(microsecond=(datetime.now().microsecond // 1000) * 1000)


def stamp(df: DataFrame, at: datetime) -> DataFrame:
    """Set created_at to the load time."""
    return df.withColumn("created_at", F.lit(at).cast("timestamp_ntz"))


def version_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v-{datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def create_if_missing(spark: SparkSession, name: str, ddl: str, root: str,
                      bucket: tuple[int, str] | None = None) -> None:
    """Create an empty stored table with the given layout unless it exists (catalog DDL only,
    no Spark job)."""
    if not spark.catalog.tableExists(name):
        path = version_path(root, name)
        version = f"{name}__{path.rsplit('/', 1)[-1].replace('-', '_')}"
        clustered = f" CLUSTERED BY ({bucket[1]}) SORTED BY ({bucket[1]}) INTO {bucket[0]} BUCKETS" if bucket else ""
        spark.sql(f"CREATE TABLE {version} ({ddl}) USING parquet{clustered} LOCATION '{path}'")
        publish(spark, name, version)


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """`df` with exactly the columns and types of a stored table's layout; columns it lacks are NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in StructType.fromDDL(ddl)])


def stage(spark: SparkSession, name: str, df: DataFrame, root: str, bucket: tuple[int, str] | None = None) -> str:
    """Write `df` as a new, not yet visible version of `name`; returns the version's table name.

    With `bucket=(n, column)` the version is bucketed and sorted by that column, so later joins
    on it (merges, diffs) read it already partitioned and only shuffle the other side.
    """
    path = version_path(root, name)
    version = f"{name}__{path.rsplit('/', 1)[-1].replace('-', '_')}"
    writer = df
    if bucket:
        bucket = max(bucket[0], -(-df.count() // ROWS_PER_BUCKET)), bucket[1]
        writer = df.repartition(bucket[0], bucket[1])
    w = writer.write.mode("errorifexists").format("parquet").option("path", path)
    if bucket:
        w = w.bucketBy(bucket[0], bucket[1]).sortBy(bucket[1])
    w.saveAsTable(version)
    return version


def publish(spark: SparkSession, name: str, version: str) -> None:
    """Point `name` at a staged version (one catalog update, so readers see old or new)."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")


def current_version(spark: SparkSession, name: str) -> str | None:
    """The version that `name` points at, None when there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    text = [r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "View Text"]
    return text[0].rsplit(" ", 1)[-1] if text else name


def replace(spark: SparkSession, name: str, df: DataFrame, root: str, bucket: tuple[int, str] | None = None) -> str:
    """Stage `df` as a new version of table `name` under `root`, then switch the table to it."""
    version = stage(spark, name, df, root, bucket)
    publish(spark, name, version)
    return version


def row_count(spark: SparkSession, name: str) -> int:
    return spark.table(name).count()


def write_partitioned_by_month(df: DataFrame, path: str, date_col: str = "occurrence_date",
                               part_col: str = "occurrence_month") -> None:
    """Write `df` partitioned by the month of `date_col` (NULL dates in their own partition).

    Small months are written by one task each; adaptive execution splits large ones over several.
    """
    (df.withColumn(part_col, F.date_format(F.col(date_col), "yyyy-MM"))
     .hint("rebalance", part_col).write.mode("overwrite").partitionBy(part_col).parquet(path))


def read_date_range(spark: SparkSession, path: str, start: str, end: str, date_col: str = "occurrence_date",
                    part_col: str = "occurrence_month") -> DataFrame:
    """Rows with start <= date <= end, reading only the month partitions overlapping the range."""
    lo, hi = start[:7], end[:7]
    df = spark.read.parquet(path)
    return df.filter(F.col(part_col).between(lo, hi)
                     & F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _spread_bits(v):
    """Spread the low 16 bits of v to the even bit positions (for Morton order)."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def z_order_key(lat: str = "latitude", lon: str = "longitude") -> F.Column:
    """Morton (Z-order) key of a point quantised to 16 bits per axis; nearby points get near keys."""
    qx = F.floor((F.col(lon) + 180.0) / 360.0 * 65535).cast("long")
    qy = F.floor((F.col(lat) + 90.0) / 180.0 * 65535).cast("long")
    return _spread_bits(qx).bitwiseOR(F.shiftleft(_spread_bits(qy), 1))


def write_spatially_clustered(df: DataFrame, path: str, files: int | None = None,
                              max_records_per_file: int = 1_000_000) -> None:
    """Write `df` range-partitioned and sorted by Z-order key, so each file covers a compact area
    and its latitude/longitude statistics let box filters skip it."""
    keyed = df.withColumn("_z", z_order_key())
    ranged = keyed.repartitionByRange(files, "_z") if files else keyed.repartitionByRange("_z")
    (ranged.sortWithinPartitions("_z").drop("_z").write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))


def read_box(spark: SparkSession, path: str, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Rows inside a latitude/longitude box, edges inside; the range filters reach the Parquet scan."""
    return spark.read.parquet(path).filter(
        F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max))


def point_wkt(geom: str = "geom") -> F.Column:
    """A point struct as well-known text, `POINT(x y)`."""
    return F.concat(F.lit("POINT("), F.col(f"{geom}.x").cast("string"), F.lit(" "),
                    F.col(f"{geom}.y").cast("string"), F.lit(")"))


def wkt_point(text: str = "geom") -> F.Column:
    """A `POINT(x y)` well-known text as a point struct (NULL when it is not one)."""
    pattern = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"
    x = F.regexp_extract(F.col(text), pattern, 1).try_cast("double")
    y = F.regexp_extract(F.col(text), pattern, 2).try_cast("double")
    return F.when(F.col(text).rlike(pattern), F.struct(x.alias("x"), y.alias("y")))


def import_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                partitions: int, properties: dict[str, str] | None = None,
                geom_columns: tuple[str, ...] = ("geom",)) -> DataFrame:
    """Read a database table over JDBC in `partitions` parallel range queries on a numeric column;
    WKT point columns come back as point structs."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    for g in geom_columns:
        if g in df.columns:
            df = df.withColumn(g, wkt_point(g))
    return df


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                geom_columns: tuple[str, ...] = ("geom",), partitions: int | None = None) -> None:
    """Replace a database table with `df` over JDBC; point columns travel as WKT text.

    `truncate=true` keeps the target's definition (indexes, grants, geometry typmods) and only
    replaces its rows; each Spark partition writes over its own connection.
    """
    out = df
    for g in geom_columns:
        if g in df.columns:
            out = out.withColumn(g, point_wkt(g))
    if partitions:
        out = out.repartition(partitions)
    (out.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


# --- DuckDB statements of the results over `occurrence_store` ---------------------------------------

FULL_REFRESH_SQL = """
SELECT id, occurrence_date, category, description, city_name, state_code, latitude, longitude, geom, created_at
FROM occurrence_store
"""
DATE_RANGE_SCAN_SQL = """
SELECT id, occurrence_date, category, city_name FROM occurrence_store
WHERE occurrence_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
"""
SPATIAL_LAYOUT_BOX_SCAN_SQL = """
SELECT id, latitude, longitude FROM occurrence_store
WHERE latitude BETWEEN -23.8 AND -23.2 AND longitude BETWEEN -47.9 AND -47.3
"""
