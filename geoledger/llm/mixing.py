"""Mixing sources to target weights by pivotal dependent rounding of copy probabilities."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.words import materialize, repeat_rows, word_count

GROUP_ROWS = 4096
STATE = "source string, doc_id string, size long, copies long, part double, level int, row long"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size, weight and target for a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together the targets make
    `share` of all sizes. No target exceeds `most` times its source; what is cut off goes to the
    others by weight. With sources ordered by the level at which each one is full, the common level
    follows from running sums in one step.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    full = weighted.withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = ((share * total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    levels = full.withColumn("level", level)
    common = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
        (F.col("cap") / F.col("weight")).alias("full_at"), "level"))).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size", "weight", F.coalesce(F.least(
        F.col("cap"), common * F.col("weight")), F.col("cap")).alias("target"))


def pivot_rows(rows: pd.DataFrame, draws: np.ndarray, last: bool) -> pd.DataFrame:
    """Round the fractional copies of one group's rows until at most one stays fractional.

    Two fractional rows exchange words: one gains as many expected words as the other loses, until
    one of them holds a whole copy or none. The direction is drawn so that each row's expectation
    is unchanged, and the group's expected words stay exactly the same. With `last`, the remaining
    row is rounded by its own draw.
    """
    part, size = rows["part"].to_numpy(copy=True), rows["size"].to_numpy(float)
    held = -1
    for i in np.flatnonzero((part > 0) & (part < 1)):
        if held < 0:
            held = i
            continue
        a, b, x, y = size[held], size[i], part[held], part[i]
        up = min((1 - x) * a, y * b)
        down = min(x * a, (1 - y) * b)
        if draws[i] * (up + down) < down:
            fixed_first = up == (1 - x) * a
            x, y = (1.0, y - up / b) if fixed_first else (x + up / a, 0.0)
        else:
            fixed_first = down == x * a
            x, y = (0.0, y + down / b) if fixed_first else (x - down / a, 1.0)
        x, y = (round(v) if abs(v - round(v)) < 1e-12 else v for v in (x, y))
        part[held], part[i] = x, y
        held = next((k for k in (held, i) if 0 < part[k] < 1), -1)
    if last and held >= 0:
        part[held] = float(draws[held] < part[held])
    return rows.assign(part=part)


def _rounding(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "row"], ascending=[False, True], ignore_index=True)
        start = int(group["row"].iloc[0]) & 0xFFFFFFFF
        draws = np.random.default_rng([seed, start, len(group), int(group["level"].iloc[0])]).random(len(group))
        return pivot_rows(group, draws, last)
    return run


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
        weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 7) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken (copies times size) for every document.

    A document's expected copies are its source's target over its source's size. The whole part is
    given outright. The fractions are rounded by pivotal sampling in groups of about 4,096
    documents of one source; what remains fractional of each group is rounded again with that of
    other groups, level by level, as in a reduction tree. Sources come within one document of
    their target. Documents without words have no copies beyond the whole part. Repeated rows are
    separate documents unless all three columns agree and they fall to the same draw; null sources
    form one source, and an empty table gives an empty result. Reruns agree.
    """
    size = word_count(F.col("text")) if size is None else size
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       size.alias("size"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = materialize(rows, "sizes")
    targets = materialize(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).drop("n"),
        weights, share, most), "targets")
    t = targets.withColumnRenamed("source", "source_")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (rows.join(t, F.col("source").eqNullSafe(F.col("source_")), "left")
             .withColumn("expected", expected)
             .select("source", F.col("doc_id").cast("string"), "size", F.floor("expected").alias("copies"),
                     F.when(F.col("size") > 0, F.col("expected") - F.floor("expected")).otherwise(0.0).alias("part"),
                     F.lit(0).alias("level"), F.xxhash64(F.lit(seed), "doc_id", "size").alias("row")))
    settled = []
    widest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    while True:
        groups = -(-widest // GROUP_ROWS)
        key = F.pmod(F.xxhash64("row", "level"), F.lit(max(groups, 1)))
        run = _rounding(seed, last=groups <= 1)
        state = materialize(state.groupBy("source", key.alias("bin")).applyInPandas(run, STATE), "rounding")
        settled.append(state.where("part = 0 OR part = 1"))
        if groups <= 1:
            break
        state = state.where("part > 0 AND part < 1").withColumn("level", F.col("level") + 1)
        widest = groups
    done = settled[0]
    for s in settled[1:]:
        done = done.union(s)
    copies = F.col("copies") + F.col("part").cast("long")
    return (done.withColumn("copies", copies).join(t, F.col("source").eqNullSafe(F.col("source_")), "left")
            .select(F.col("doc_id").cast(id_type), "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs`, each as often as `mix` takes it; id, text and source tell rows apart.

    Rows with null or empty text have no size and are taken only as often as the whole part of their
    source's share says. Rows that agree in id, text and source share their copies; an empty table stays empty.
    """
    key = F.concat_ws(":", F.xxhash64("text", "source"), "doc_id")
    taken = mix(docs.select(key.alias("key"), "text", "source"), id_col="key", **options)
    return repeat_rows(docs, taken.select(F.col("doc_id").alias("key"), F.col("copies").alias("times")), key)
