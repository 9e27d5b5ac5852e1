"""Merging a batch of clean rows into the stored occurrences by id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.operators.skew import shuffled
from geoledger.sources.tables import OCCURRENCE_COLUMNS

COMPARED = ("occurrence_date", "category", "description", "city_name", "state_code", "latitude", "longitude")


def merge_by_id(store: DataFrame, batch: DataFrame, at: datetime) -> DataFrame:
    """Store rows whose id is not in the batch, plus every batch row stamped with `at`.

    Batch ids must be unique and non-null.  One shuffle join on id; as ids are unique on both
    sides no key is hot.
    """
    batch_rows = batch.select(*[c for c in OCCURRENCE_COLUMNS if c != "created_at"]) \
        .withColumn("created_at", F.lit(at).cast("timestamp_ntz"))
    kept = store.join(shuffled(batch.select("id")), "id", "left_anti").select(*OCCURRENCE_COLUMNS)
    return kept.unionByName(batch_rows)


def merge_counts(store: DataFrame, batch: DataFrame) -> DataFrame:
    """One row: inserted (batch ids new to the store), updated (present, some column differs) and
    unchanged (present, all compared columns equal, NULL equal to NULL)."""
    s = store.select("id", *[F.col(c).alias(f"_s_{c}") for c in COMPARED]).withColumn("_in_s", F.lit(True))
    j = batch.select("id", *COMPARED).join(shuffled(s), "id", "left")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    present = F.col("_in_s").isNotNull()
    return j.agg(F.count_if(~present).alias("inserted"), F.count_if(present & ~same).alias("updated"),
                 F.count_if(present & same).alias("unchanged"))


def latest_per_id(df: DataFrame, order_col: str) -> DataFrame:
    """For ids on several rows keep the row with the greatest `order_col` (aggregate, no window):
    max_by over a struct pre-aggregates per task, so a hot id never gathers its rows in one task."""
    cols = [c for c in df.columns if c != "id"]
    agg = df.groupBy("id").agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return agg.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols])
