"""Alerts while reports of one category pile up in one municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.text import normalize_name
from geoledger.operators import validation as V
from geoledger.operators.spatial import assign_points
from geoledger.streaming.jobs import _run, as_instant, raw_stream
from geoledger.streaming.state import EpochTables

PLACE = ["municipality_id", "category"]
RUN_DDL = "municipality_id int, category string, started timestamp_ntz, ended timestamp_ntz, reports long, earliest array<timestamp_ntz>"


def different_reports(raw: DataFrame) -> DataFrame:
    """A stream of valid records, each with its first arrival; `first_seen` equals `last_seen` in the batch that brought it.

    Spark's state store keeps one row per different record, so copies in later batches are known as such. All rows that
    break a rule share one row without `record`: a filter here would parse every field again for each rule.
    """
    record = F.sha2(F.to_json(F.struct(*V.RECORD_COLUMNS), {"ignoreNullFields": "false"}), 256)
    judged = V.with_row_rules(raw).withColumn("_valid", F.expr("not (_bad_date or _blank_category or _bad_coords or _outside)"))
    keys = {"record": record, "category": normalize_name("category"), "latitude": F.col("_lat"), "longitude": F.col("_lon")}
    now = F.current_timestamp()
    return (judged.select(*[F.when(F.col("_valid"), value).alias(name) for name, value in keys.items()],
                          "received_at", now.alias("seen"))
            .groupBy(*keys)
            .agg(F.min("received_at").alias("received_at"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))


def runs_in_slices(placed: DataFrame, gap_hours: int, min_reports: int) -> DataFrame:
    """Reports of a place within one slice of `gap_hours`: they always belong to one surge, so they are summed up first.

    `earliest` are the times of the first `min_reports` of them. Each task keeps only that many before the shuffle.
    """
    rows = placed.withColumn("slice", F.floor(F.unix_micros(as_instant("received_at")) / (gap_hours * 3_600_000_000)))
    first = Window.partitionBy(*PLACE, "slice").orderBy("received_at")
    earliest = (rows.select(*PLACE, "slice", "received_at").withColumn("place", F.row_number().over(first))
                .where(F.col("place") <= min_reports).groupBy(*PLACE, "slice").agg(F.array_sort(F.collect_list("received_at")).alias("earliest")))
    sums = rows.groupBy(*PLACE, "slice").agg(
        F.min("received_at").alias("started"), F.max("received_at").alias("ended"), F.count("*").alias("reports"))
    return sums.join(earliest, [*PLACE, "slice"]).drop("slice")


def joined_runs(runs: DataFrame, gap_hours: int, min_reports: int) -> DataFrame:
    """Runs of one place that follow within `gap_hours` joined to surges; `latest` marks the last one of each place."""
    order = Window.partitionBy(*PLACE).orderBy("started", "ended")
    starts = F.coalesce(F.col("started") > F.timestamp_add("HOUR", F.lit(gap_hours), F.lag("ended").over(order)), F.lit(True))
    surges = (runs.withColumn("starts", starts.cast("int"))
              .withColumn("surge", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*PLACE, "surge").agg(
                  F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("reports").alias("reports"),
                  F.slice(F.array_sort(F.flatten(F.collect_list("earliest"))), 1, min_reports).alias("earliest")))
    return surges.withColumn("latest", F.col("surge") == F.max("surge").over(Window.partitionBy(*PLACE))).drop("surge")


def stream_surge_alerts(spark: SparkSession, landing: str, municipality: DataFrame, work_dir: str, gap_hours: int = 6,
                        min_reports: int = 3, files_per_batch: int | None = 1) -> DataFrame:
    """Surges of at least `min_reports` reports: municipality_id, category, started, ended, alerted_at, reports.

    A surge is a run of reports of one category in one municipality, each received at most `gap_hours` after the one
    before. Files must come in order of received_at. Copies of a record count once; points outside every municipality
    are left out. The batch in which a surge gets its report number `min_reports` appends it to the table `alerts`,
    once. Only the latest surge of each place is carried from batch to batch.
    """
    tables = EpochTables(spark, f"{work_dir}/tables")

    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.where("record is not null and first_seen = last_seen").select("category", "latitude", "longitude", "received_at")
        tables.write("placed", assign_points(new, municipality).where("municipality_id is not null").select(*PLACE, "received_at"), epoch)
        placed = spark.read.schema("municipality_id int, category string, received_at timestamp_ntz").parquet(f"{tables.root}/placed/epoch={epoch}")
        before = tables.read("open", RUN_DDL, before=epoch)
        runs = runs_in_slices(placed, gap_hours, min_reports).unionByName(before)
        tables.write("surges", joined_runs(runs, gap_hours, min_reports), epoch)
        surges = spark.read.schema(f"{RUN_DDL}, latest boolean").parquet(f"{tables.root}/surges/epoch={epoch}")
        alerted = before.where(F.col("reports") >= min_reports).select(*PLACE, "started")
        tables.write_all({
            "alerts": surges.where(F.col("reports") >= min_reports).join(alerted, [*PLACE, "started"], "left_anti")
            .select(*PLACE, "started", F.get("earliest", F.lit(min_reports - 1)).alias("alerted_at")),
            "closed": surges.where("not latest").drop("latest"),
            "open": surges.where("latest").drop("latest")}, epoch)
        tables.commit(epoch)

    _run(different_reports(raw_stream(spark, landing, files_per_batch)), work_dir, handle)
    found = tables.log("closed", RUN_DDL).unionByName(tables.final("open", RUN_DDL)).where(F.col("reports") >= min_reports)
    return found.select(*PLACE, "started", "ended", F.get("earliest", F.lit(min_reports - 1)).alias("alerted_at"), "reports")
