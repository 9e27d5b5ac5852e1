"""Applying a batch to a stored table exactly once.

A batch is identified by a name and a content fingerprint (row count and an order-independent
sum of row hashes, computed on the executors).  Applying it stages the merged table as a new
version, records (batch, fingerprint, version) in the table's batch log, and only then switches
the table to that version.  A restart that finds the batch in the log does not merge again.  It
only finishes the switch, and only while the table is still at the version the batch was merged
into, so replaying an old batch never undoes later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.operators.merge import merge_by_id, merge_counts
from geoledger.session import materialize
from geoledger.sources import tables as TB

LOG_DDL = "batch_id STRING, fingerprint STRING, version STRING, base STRING, applied_at TIMESTAMP_NTZ"


def fingerprint(df: DataFrame) -> str:
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")).alias("h")).collect()[0]
    return f"{row.n}:{row.h}"


def apply_batch(spark: SparkSession, table: str, batch: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Merge `batch` into `table` by id once; returns the inserted/updated/unchanged counts."""
    log = f"{table}__batches"
    TB.create_if_missing(spark, log, LOG_DDL, root)
    # Fingerprint, counts and merge all read the batch: what it is computed from is read only once.
    batch = materialize(batch, "batch")
    fp = fingerprint(batch)
    done = spark.table(log).filter((F.col("batch_id") == batch_id) & (F.col("fingerprint") == fp)).collect()
    if done:
        if TB.current_version(spark, table) == done[0].base:
            TB.publish(spark, table, done[0].version)
        return spark.createDataFrame([(0, 0, 0)], "inserted long, updated long, unchanged long")
    current, base = spark.table(table), TB.current_version(spark, table)
    counts = merge_counts(current, batch).collect()[0]
    at = TB.load_time()
    version = TB.stage(spark, table, merge_by_id(current, batch, at), root, TB.OCCURRENCE_BUCKETS)
    entry = spark.createDataFrame([(batch_id, fp, version, base, at)], LOG_DDL)
    TB.replace(spark, log, spark.table(log).unionByName(entry), root)
    TB.publish(spark, table, version)
    return spark.createDataFrame([tuple(counts)], "inserted long, updated long, unchanged long")
