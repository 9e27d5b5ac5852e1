"""The prefix tree of a set of conversations: which openings they share, and what storing each once saves.

Equal conversations first collapse into one weighted sequence, so a conversation that a third of the
corpus repeats costs as much as any other. Sequences that another one continues are told from leaves by an
anti-join, and the prefixes of what is left are added up. A prefix is known by a 128-bit digest of its
turns, so no step holds a conversation or a list of its members in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.words import arrow_schema, materialize, record_batch, word_count

NODE = ["p1", "p2"]
PARENT = ["q1", "q2"]
#: A node with at least this share of all nodes as children is looked up by broadcast; so at most 10,000 are.
HOT_SHARE = 1e-4


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """A row for every conversation and depth from 0: digests of the prefix and its parent, words, whether it ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(True).alias("real"), "turn", F.xxhash64(role, text).alias("t1"),
        F.xxhash64(F.lit(1), text, role).alias("t2"), word_count(text).alias("words"))
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(False).alias("real"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "t1", "t2")],
        F.lit(0).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("real", "turn", "t1", "t2")

    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def so_far(t: str) -> Column:
        return F.bit_xor(F.when(F.col("real"), F.xxhash64("depth", t)).otherwise(F.lit(0))).over(until)
    numbered = rows.union(roots).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    return (numbered.select("*", so_far("t1").alias("p1"), so_far("t2").alias("p2"))
            .select("conv_id", "depth", "words", *NODE, F.lag("p1").over(order).alias("q1"),
                    F.lag("p2").over(order).alias("q2"), F.lead("depth").over(order).isNull().alias("ends")))


def _parents(tops: DataFrame, nodes: DataFrame) -> DataFrame:
    """`tops` (parent digest, node digest) with the parent's conv_id; parents of many nodes meet no shuffle."""
    total = nodes.agg(F.count("*")).first()[0]
    parents = nodes.select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("parent_conv_id"),
                           (F.col("n_children") >= max(2, total * HOT_SHARE)).alias("hot"))
    hot = F.broadcast(parents.where("hot").drop("hot"))
    return (tops.join(hot, PARENT).select(*NODE, "parent_conv_id").union(
        tops.join(hot, PARENT, "left_anti").join(parents.where("not hot").drop("hot"), PARENT).select(*NODE, "parent_conv_id")))


def _end_lists(members: DataFrame) -> DataFrame:
    """Ascending conv_ids of the conversations that end at each node, in lists of bounded length."""
    schema = "p1 long, p2 long, conv_ids array<long>"
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p1, p2 = (batch.column(i).to_numpy() for i in (0, 1))
                start = np.flatnonzero(np.concatenate([[True], (np.diff(p1) != 0) | (np.diff(p2) != 0)]))
                lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(p1)).astype(np.int32)), batch.column(2))
                yield pa.RecordBatch.from_arrays([pa.array(p1[start]), pa.array(p2[start]), lists.cast(fields[2].type)],
                                                 schema=fields)
    key = [*NODE, "conv_id"]
    return members.select(*key).repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(run, schema)


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix tree of `turns` (conv_id, turn, role, text), and the conversations ending at each.

    A node is a distinct run of first turns, from the root without any. Nodes have the digests p1 and p2, conv_id
    (the smallest member), depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included) and saved_tokens (words that storing each node of the subtree once saves). End lists
    have p1, p2 and conv_ids, ascending; a long list comes in several rows, each with later ids than the one before.

    Null turn numbers come first and equal ones in a fixed order; null roles and texts are empty; rows without
    conv_id are left out. Repeated rows are repeated turns. `ids` (conv_id) adds conversations that may have no
    turns. Without any conversation there are no nodes. The turns of one conversation pass through one task, in
    order and spilled to disk when many.
    """
    known = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select("conv_id"))
    rows = materialize(_prefixes(turns, known), "prefixes")
    members = rows.where("ends")
    sequences = members.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    steps = materialize(rows.join(sequences.select("conv_id", "n"), "conv_id"), "sequences")
    leaves = (steps.where("ends").select("conv_id", *NODE)
              .join(steps.where("not ends").select(*NODE), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf")))
    nodes = materialize(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.sum("n").alias("n_convs"),
        F.min("q1").alias("q1"), F.min("q2").alias("q2")), "nodes")
    # The smallest member of a node is also that of the nodes below it on its own way, so each sequence
    # owns its nodes from some depth on, and every node has one owner.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = (steps.join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
            .select(*NODE, "leaf", (F.col("n") * F.sum("words").over(onward)
                                    - F.sum(F.when(F.col("depth") >= F.col("top"), F.col("words")).otherwise(0)).over(onward)).alias("saved"))
            .groupBy(*NODE).agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    children = nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    counted = materialize(nodes.join(children, NODE, "left").fillna(0, ["n_children"]).join(owned, "conv_id"), "nodes")
    tops = counted.where("depth > 0 and depth = top")
    result = (counted.join(_parents(tops, counted), NODE, "left").join(sums, NODE)
              .select(*NODE, "conv_id", "depth",
                      F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
                      "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return result, _end_lists(members)


def end_digests(end_lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined conv_ids (ends_sha256), read list by list."""
    schema = "p1 long, p2 long, ends_sha256 string"
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for p1, p2, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (p1, p2):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (p1, p2), hashlib.sha256(ids.encode())
            if done:
                yield record_batch(done, fields)
                done = []
        if node:
            yield record_batch([(*node, state.hexdigest())], fields)
    return (end_lists.select(*NODE, F.col("conv_ids")[0].alias("first"), F.array_join("conv_ids", ",").alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids").mapInArrow(run, schema))
