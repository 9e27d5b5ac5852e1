"""Packing tokenised documents into fixed windows whose sources keep to target proportions."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.words import arrow_schema, map_rows, materialize

#: How a byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id {id}, source string, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a `tokenizers` file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items()
             if t not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str | None, end_id: int) -> np.ndarray:
    """Ids of a whole text, encoded in one call (calls for single words cost more than their merges), and the end id."""
    ids = encoding.encode_to_numpy(text, allowed_special="all") if text else ()
    return np.append(ids, end_id).astype("<u4")


def tokenize(docs: DataFrame, vocabulary_path: str, id_col: str, text_col: str, source_col: str,
             end_id: int) -> DataFrame:
    """doc_id, source, tokens (16-bit where all ids fit, else 32-bit) and doc_tokens, the end id included."""
    def run(doc_id, source, text):
        ids = token_ids(vocabulary(vocabulary_path), text, end_id)
        return doc_id, source, ids.astype("<u2").tobytes() if ids.max() < 65536 else ids.tobytes(), len(ids)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, run, f"doc_id {id_type}, source string, tokens binary, doc_tokens long")


def serve(queues: dict, shares: dict, credit: dict, window: int, chunk: int) -> list[tuple[int, int, int]]:
    """Deficit round-robin: the order in which parts (document, start, length) are laid down.

    Each round credits every source with its share of a window. A source sends chunks of its next
    document while its credit covers them and keeps the rest of the credit for the next window.
    """
    order = []
    heads = {s: (0, 0) for s in queues}
    while heads:
        for s in list(heads):
            at, pos = heads[s]
            credit[s] += max(shares.get(s, 0.0) * window, 1.0)
            while at < len(queues[s]):
                doc, size = queues[s][at]
                start = pos
                while pos < size and credit[s] >= min(chunk, size - pos):
                    step = min(chunk, size - pos)
                    credit[s] -= step
                    pos += step
                if pos > start:
                    order.append((doc, start, pos - start))
                if pos < size:
                    break
                at, pos = at + 1, 0
            if at < len(queues[s]):
                heads[s] = at, pos
            else:
                del heads[s]
    return order


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Where sequences begin: full windows, then the rest in powers of two, which need no padding."""
    starts = list(range(0, total - total % window, window))
    at, rest = total - total % window, total % window
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            starts.append(at)
            at += 1 << bit
    return np.array(starts, np.int64)


def _pack_bin(window: int, chunk: int, schema: pa.Schema):
    def run(docs: pa.Table, state: pa.Table) -> pa.Table:
        rows = docs.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending")]).to_pydict()
        if not rows["doc_id"]:
            return schema.empty_table()
        sizes = rows["doc_tokens"]
        queues = defaultdict(list)
        for i, source in enumerate(rows["source"]):
            queues[source].append((i, sizes[i]))
        start = state.to_pydict()
        shares = dict(zip(start["source"], start["share"]))
        credit = defaultdict(float, zip(start["source"], start["credit"]))
        doc, begin, length = map(np.array, zip(*serve(queues, shares, credit, window, chunk)))
        at = np.concatenate([[0], np.cumsum(length)])
        seq = sequence_starts(int(at[-1]), window)
        cuts = np.union1d(at[:-1], seq)
        part = np.searchsorted(at, cuts, "right") - 1
        lengths = np.diff(np.append(cuts, at[-1]))
        starts = begin[part] + cuts - at[part]
        which = np.searchsorted(seq, cuts, "right") - 1
        tokens = [np.frombuffer(t, f"<u{len(t) // n}") for t, n in zip(rows["tokens"], sizes)]
        doc = doc[part]
        ids = [tokens[d][a:a + n].astype("<u4").tobytes() for d, a, n in zip(doc.tolist(), starts.tolist(), lengths.tolist())]
        bin_id = docs["bin"][0].as_py()
        columns = [docs_column(rows["doc_id"], doc), docs_column(rows["source"], doc), starts, lengths, ids,
                   docs_column(sizes, doc), (bin_id << 32) + which, cuts - seq[which]]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return run


def docs_column(values: list, index: np.ndarray) -> list:
    return [values[i] for i in index.tolist()]


def pack(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", window: int = 1024, chunk: int = 256, end_id: int = 0,
         targets: dict[str | None, float] | None = None, bin_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents, each with its ids and its place in a sequence of at most `window` ids.

    Documents are spread over bins of about `bin_tokens` ids. In each, deficit round-robin over the
    sources' queues fills window after window, so that sources keep to `targets` (by default their
    share of all tokens); a source that runs dry leaves its share to the others. Credit is carried
    from window to window, and each bin starts with what its sources are owed by the bins before
    it. Every id lies in exactly one piece. Only the last few sequences of a bin are shorter than
    `window`; their lengths are powers of two.

    Null and empty texts consist of the end id alone. Null sources queue together. Repeated rows
    are packed once each, and an empty table gives an empty result.
    """
    tokens = materialize(tokenize(docs, vocabulary_path, id_col, text_col, source_col, end_id), "tokens")
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    bins = max(1, round(total / bin_tokens))
    tokens = tokens.withColumn("bin", F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(bins)))
    served = materialize(tokens.groupBy("bin", "source").agg(F.sum("doc_tokens").alias("n")), "bin-tokens")
    share = served.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("share"))
    if targets is not None:
        known = docs.sparkSession.createDataFrame(list(targets.items()), "source string, weight double")
        share = known.select("source", (F.col("weight") / F.lit(sum(targets.values()))).alias("share"))
    per_bin = served.groupBy("bin").agg(F.sum("n").alias("bin_n"))
    past = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("before", F.coalesce(F.sum("bin_n").over(past), F.lit(0)))
    of_source = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    owed = (served.withColumn("sent", F.coalesce(F.sum("n").over(of_source), F.lit(0))).join(per_bin, "bin")
            .join(share.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_")), "left")
            .select("bin", "source", F.coalesce("share", F.lit(0.0)).alias("share"),
                    (F.coalesce("share", F.lit(0.0)) * F.col("before") - F.col("sent")).alias("credit")))
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    ddl = PIECES.format(id=id_type)
    run = _pack_bin(window, chunk, arrow_schema(ddl))
    return tokens.groupBy("bin").cogroup(owed.groupBy("bin")).applyInArrow(run, ddl)
