"""Attach per-group counts to rows without letting one hot key land in a single task.

A plain `count().over(Window.partitionBy(key))` sends every row of a key to one task, so a key
holding a third of the data would be processed by one core.  Here counts are aggregated first
(partial aggregation collapses a hot key before the shuffle) and joined back:

* keys holding at least `hot_share` of all rows are *hot*.  There can be at most
  `1 / hot_share` of them whatever the data size, so that set is broadcast;
* rows of a hot key get a salt in `[0, splits)` with `splits = ceil(rows / rows_per_split)`,
  and the hot key's count row is repeated once per salt; cold rows get salt 0;
* the final join is on (key, salt), so a hot key is spread over `splits` tasks.

Keys compare null-safely: all NULL keys form one group, as in SQL's GROUP BY.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.session import checkpoint_dir

HOT_SHARE = 1e-4
ROWS_PER_SPLIT = 1_000_000


def _null_safe(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for lk, rk in pairs:
        c = left[lk].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def with_group_count(df: DataFrame, keys: list[str], name: str,
                     hot_share: float = HOT_SHARE, rows_per_split: int = ROWS_PER_SPLIT,
                     salt_columns: tuple[str, ...] = ()) -> DataFrame:
    """`df` plus column `name` = number of rows of `df` sharing the values of `keys`.

    `salt_columns` tell rows of one key apart. Name narrow columns that differ between them; by
    default all columns are read for it.
    """
    # The counts feed three consumers (the total, the hot set and the join side).  They are
    # checkpointed once to the shared checkpoint folder, a narrow (key, count) table, so the
    # aggregation runs once instead of once per consumer.
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).checkpoint()
    total = counts.agg(F.coalesce(F.sum(name), F.lit(0))).scalar()

    hk = [f"_hot_k{i}" for i in range(len(keys))]
    hot = (counts.filter(F.col(name) >= total * F.lit(hot_share))
           .select(*[F.col(k).alias(h) for k, h in zip(keys, hk)],
                   F.greatest(F.lit(1), F.ceil(F.col(name) / F.lit(rows_per_split))).cast("int").alias("_splits")))
    hot = F.broadcast(hot)

    rows = df.join(hot, _null_safe(df, hot, list(zip(keys, hk))), "left").drop(*hk)
    row_hash = F.xxhash64(*[F.col(c) for c in salt_columns or df.columns])
    rows = rows.withColumn(
        "_salt", F.when(F.col("_splits") > 1, F.pmod(row_hash, F.col("_splits"))).otherwise(F.lit(0)).cast("int")
    ).drop("_splits")

    ck = [f"_cnt_k{i}" for i in range(len(keys))]
    side = counts.join(hot, _null_safe(counts, hot, list(zip(keys, hk))), "left")
    side = side.select(
        *[F.col(k).alias(c) for k, c in zip(keys, ck)], F.col(name),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)).alias("_cnt_salt"),
    )
    cond = _null_safe(rows, side, list(zip(keys, ck))) & (rows["_salt"] == side["_cnt_salt"])
    return rows.join(side, cond, "left").drop(*ck, "_salt", "_cnt_salt")


def shuffled(side: DataFrame) -> DataFrame:
    """`side` of a join that grows with the data: both sides are shuffled, it is never broadcast.

    Spark judges a table by the size of its files. Compressed, ten megabytes of them can hold a hundred
    of rows, all of which the driver would have to collect for a broadcast.
    """
    return side.hint("merge")


def lookup(rows: DataFrame, side: DataFrame, keys: list[str], weight: str, hot_share: float = HOT_SHARE) -> DataFrame:
    """`rows` joined to `side`, which has one row for each value of `keys` and its rows' number as `weight`.

    Keys of at least `hot_share` of all rows are looked up by broadcast, at most `1 / hot_share` of them,
    so no task receives all rows of a hot key. Rows without a match go; null keys match nothing.
    """
    total = side.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    is_hot = F.col(weight) >= max(2, total * hot_share)
    hot = F.broadcast(side.where(is_hot))
    return rows.join(hot, keys).unionByName(
        rows.join(hot.select(*keys), keys, "left_anti").join(shuffled(side.where(~is_hot)), keys))
