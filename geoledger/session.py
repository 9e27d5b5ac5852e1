"""Session helpers: table access, shared work folders and a default session for scripts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "geoledger-work"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """A Parquet table `<tables_dir>/<name>.parquet`.

    With `spread`, a scan yielding fewer splits than the cluster's default parallelism (a small
    file with one row group, say) is round-robin repartitioned so per-row work uses every core.
    Large inputs already arrive in many splits and are left alone.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin repartition `df` to the default parallelism when it has fewer partitions.

    Sessions without a local SparkContext (Spark Connect) leave `df` as it is.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(target) if current < target else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When the session names none, a folder under the SQL warehouse is registered, so that
    checkpoints and job outputs always land in storage every executor can reach.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = f"{warehouse.rstrip('/')}/{WORK_SUBDIR}/checkpoints"
    if sc and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) for one job's outputs, beside the checkpoints."""
    base = checkpoint_dir(spark)
    return f"{base}/{WORK_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back, which also cuts its lineage."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(master: str = "local[*]", app_name: str = "geoledger", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as the session time zone."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
