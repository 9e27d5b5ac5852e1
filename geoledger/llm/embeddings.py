"""Near-duplicate groups of embedding vectors of one label, found within cells of a spherical k-means.

Equal vectors collapse into one before anything else. Labels with many vectors are divided into cells, and
a vector also visits every other cell whose border it is near. Vectors are then compared cell by cell in
blocks of bounded size, as matrix products. A block reports how many links each vector has and one link for
each vector that reaches another, never all pairs, so dense groups of near copies stay cheap to pass on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from geoledger.operators.graph import components
from geoledger.llm.words import materialize

#: Vectors of a label that one cell should hold, and the number of cells of all labels together.
CELL_ROWS = 4096
MAX_CELLS = 1 << 16
#: Vectors for each cell that the k-means learns from.
SAMPLE_ROWS = 64
ITERATIONS = 8
#: Distance to a cell's border within which a vector visits that cell. Vectors of cosine 0.98 are 0.2
#: apart; only the part of it that crosses the border counts, in 64 dimensions typically 0.025.
BORDER = 0.1
#: Vectors of one cell compared at once, and rows of one matrix product.
BLOCK_ROWS = 8192
PRODUCT_ROWS = 512

KEY = ["label", "width", "d1", "d2"]


def _usable(v: Column) -> Column:
    """Whether a vector has a direction: not null, only finite numbers, not all zero."""
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(v, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one width as rows of length 1."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine of each row to its own."""
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:k]]
    for _ in range(ITERATIONS):
        cell = np.argmax(rows @ centres.T, axis=1)
        order = np.argsort(cell, kind="stable")
        found, start = np.unique(cell[order], return_index=True)
        sums = np.add.reduceat(rows[order], start)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[found] = np.where(length > 0, sums / np.where(length > 0, length, 1), centres[found])
    return centres


def _fit(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Centres of every label (and vector width) that fills more than one cell."""
    sizes = vectors.groupBy("label", "width").agg(F.count("*").alias("rows"))
    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    large = sizes.where(F.col("rows") > max(CELL_ROWS, total // MAX_CELLS)).withColumn(
        "cells", F.ceil(F.col("rows") / max(CELL_ROWS, total // MAX_CELLS)).cast("int"))
    if large.isEmpty():
        return {}
    draw = F.pmod("d1", F.lit(1 << 20)) / float(1 << 20)
    sample = vectors.join(F.broadcast(large), ["label", "width"]).where(draw * F.col("rows") < SAMPLE_ROWS * F.col("cells"))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates(["d1", "d2"]).sort_values(["d1", "d2"])
        centres = _centres(_units(pa.array(part["vector"])), int(part["cells"].iloc[0]))
        return pd.DataFrame({"label": part["label"].iloc[:1], "width": part["width"].iloc[:1], "centres": [centres.ravel()]})
    schema = f"label {vectors.schema['label'].dataType.simpleString()}, width int, centres array<double>"
    return {(r.label, r.width): np.array(r.centres).reshape(-1, r.width)
            for r in sample.groupBy("label", "width").applyInPandas(run, schema).collect()}


def _cells(rows: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Cells of each row, its own first, then those whose border is near."""
    near = rows @ centres.T
    home = np.argmax(near, axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    visits = near[np.arange(len(rows)), home][:, None] - near <= BORDER * apart
    visits[np.arange(len(rows)), home] = False
    return [np.concatenate([[h], np.flatnonzero(v)]) for h, v in zip(home, visits)]


def _placed(nodes: DataFrame, centres: dict[tuple, np.ndarray]) -> DataFrame:
    schema = StructType([*nodes.schema, StructField("cells", ArrayType(IntegerType()))])
    fields = to_arrow_schema(schema)
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        for batch in batches:
            cells = np.full(batch.num_rows, None, object)
            keys = pd.DataFrame({"label": batch["label"].to_pylist(), "width": batch["width"].to_pylist()})
            for key, at in keys.groupby(["label", "width"]).indices.items():
                known = shared.value.get(key)
                cells[at] = [[0]] * len(at) if known is None else pd.Series(
                    _cells(_units(batch["vector"].take(pa.array(at))), known)).to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), fields[-1].type)], schema=fields)
    return nodes.mapInArrow(run, schema)


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining the groups of `a` and `b` pairwise; every row points at its least member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def _compared(table: pa.Table, threshold: float) -> pa.Table:
    """Links of a block's own vectors: how many each has, and the least vector its group reaches here."""
    node, copies, home = (table[c].to_numpy() for c in ("node", "copies", "home"))
    own = np.flatnonzero((home == table["cell"][0].as_py()) & (table["part"].to_numpy() == table["i"][0].as_py()))
    other = np.flatnonzero(table["part"].to_numpy() == table["j"][0].as_py())
    rows = _units(table["vector"].combine_chunks())
    # Two vectors of different cells count only where each visits the other's cell, so both count the link.
    homes, home_at = np.unique(home[other], return_inverse=True)
    cells = table["cells"].combine_chunks().take(pa.array(own))
    visited, of = cells.flatten().to_numpy(), np.repeat(np.arange(len(own)), cells.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
    mutual = np.zeros((len(own), len(homes)), bool)
    if len(homes):
        mutual[of[homes[at] == visited], at[homes[at] == visited]] = True
    links, root = np.zeros(len(own), np.int64), np.arange(len(node))
    for start in range(0, len(own), PRODUCT_ROWS):
        some = own[start:start + PRODUCT_ROWS]
        a, b = np.nonzero((rows[some] @ rows[other].T >= threshold) & mutual[start:start + PRODUCT_ROWS][:, home_at])
        a, b = some[a], other[b]
        a, b = a[a != b], b[a != b]
        links[start:start + len(some)] = np.bincount(np.searchsorted(own, a), copies[b], len(own))[start:start + len(some)]
        root = _merged(root, a, b)
    told = np.union1d(own[links > 0], np.flatnonzero(root != np.arange(len(node))))
    count = np.zeros(len(node), np.int64)
    count[own] = links
    return pa.table({"node": node[told], "links": count[told], "root": node[root[told]]})


def near_duplicates(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = 0.98, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors of its label at `threshold` cosine or more), component_id
    (the least vec_id reachable by links, itself included) and kept (whether it represents its component).

    Vectors that are null, empty or zero, that hold nulls or numbers that aren't finite, or that have no label
    link with nothing; so do vectors of different width. Repeated rows are vectors of their own that link with
    each other, and each keeps its row. An empty table gives an empty result.

    No pair below the threshold is linked. A pair above it is missed if a cell's border parts it by more than
    `BORDER`, which is rare; a label of up to `CELL_ROWS` vectors is one cell and misses none.
    """
    named = embeddings.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    keyed = named.select("vec_id", F.when(_usable(F.col("vector")), F.col("label")).alias("label"), F.size("vector").alias("width"),
                         F.xxhash64("vector").alias("d1"), F.xxhash64(F.lit(1), "vector").alias("d2"), "vector")
    usable = keyed.where("label is not null")
    nodes = usable.groupBy(*KEY).agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = materialize(_placed(nodes, _fit(usable)).withColumn("node", F.monotonically_increasing_id()), "vectors")

    cell = ["label", "width", "cell"]
    inside = nodes.select("node", "label", "width", "copies", "vector", "cells", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell"))
    large = (inside.groupBy(*cell).agg(F.count("*").alias("rows")).where(F.col("rows") > block_rows)
             .select(*cell, F.ceil(F.col("rows") / block_rows).cast("int").alias("parts")))
    split = (inside.join(F.broadcast(large), cell, "left").fillna(1, ["parts"])
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")))
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    meets = F.array_union(F.transform(parts, lambda i: F.struct(i.alias("i"), F.col("part").alias("j"))),
                          F.when(F.col("home") == F.col("cell"), F.transform(parts, lambda j: F.struct(F.col("part").alias("i"), j.alias("j"))))
                          .otherwise(F.array().cast("array<struct<i:int,j:int>>")))
    blocks = split.withColumn("meet", F.explode(meets)).select("*", "meet.i", "meet.j").drop("meet", "parts")
    found = materialize(blocks.groupBy(*cell, "i", "j").applyInArrow(
        lambda table: _compared(table, threshold), "node long, links long, root long"), "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    known = nodes.select(*KEY, "node", "copies", "least").join(links, "node", "left").join(roots, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(least, "root").select(*KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (keyed.drop("vector").join(known, KEY, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
