"""SimHash near-duplicate groups, candidates found through a covering code of anchor points."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.operators.graph import components
from geoledger.llm.words import map_rows, materialize, repeat_rows

BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash: a bit is set when over half of the shingle hashes have it set."""
    words = text.encode("utf-8", "replace").translate(LOWER).split() if text else []
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


class AnchorCode:
    """Covering code of one block of bits: a Hamming code on the low bits, every value on the rest.

    The code is perfect with radius 1, so each value has exactly one nearest anchor, its home.
    """

    def __init__(self, width: int, reach: int):
        self.checks = (width + 1).bit_length() - 1
        n = 2 ** self.checks - 1
        self.parities = [sum(1 << i for i in range(n) if (i + 1) >> j & 1) for j in range(self.checks)]
        self.homes = [0] + [1 << i for i in range(n)]
        self.masks: list[list[int]] = [[] for _ in range(n + 1)]
        for weight in range(reach + 1):
            for bits in combinations(range(width), weight):
                syndrome = 0
                for i in bits:
                    syndrome ^= i + 1 if i < n else 0
                self.masks[syndrome].append(sum(1 << i for i in bits))

    def syndrome(self, value: Column) -> Column:
        parts = [F.bit_count(value.bitwiseAND(F.lit(m))) % 2 * F.lit(1 << j)
                 for j, m in enumerate(self.parities)]
        return sum(parts[1:], parts[0]).cast("int")


def _long_array(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Pairs (u, v), u < v, of the distinct longs in `prints.fp` that differ in at most `max_bits`.

    The bits are cut into `blocks`; two such values differ in at most `max_bits // blocks` bits of
    some block. There each value is copied to every anchor within the covering radius plus that
    many bits, which includes the other value's home anchor, where the two are compared.
    """
    homes, copies = [], []
    start = 0
    for b in range(blocks):
        width = BITS // blocks + (b >= blocks - BITS % blocks)
        code = AnchorCode(width, 1 + max_bits // blocks)
        part = F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << width) - 1))
        at = prints.select("fp", F.lit(b).alias("block"), part.alias("part"))
        at = at.withColumn("syndrome", code.syndrome(F.col("part")) + 1)
        home = F.element_at(_long_array(code.homes), F.col("syndrome"))
        masks = F.element_at(F.array(*[_long_array(m) for m in code.masks]), F.col("syndrome"))
        homes.append(at.select("block", F.col("part").bitwiseXOR(home).alias("anchor"),
                               F.col("fp").alias("u")))
        copies.append(at.select("block", "part", F.col("fp").alias("v"), F.explode(masks).alias("mask"))
                      .select("block", F.col("part").bitwiseXOR(F.col("mask")).alias("anchor"), "v"))
        start += width
    left, right = homes[0], copies[0]
    for h, c in zip(homes[1:], copies[1:]):
        left, right = left.union(h), right.union(c)
    near = ((left.block == right.block) & (left.anchor == right.anchor) & (left.u < right.v)
            & (F.bit_count(left.u.bitwiseXOR(right.v)) <= max_bits))
    return left.join(right, near).select("u", "v").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of `docs`.

    Texts whose fingerprints differ in at most `max_bits` bits are linked, links chain, and
    `component_id` is the least id in the chain. Equal fingerprints are gathered first, so copies
    cost nothing in the search, whatever their number. Null and empty texts share fingerprint zero
    and are linked like any other; a null id never names a group that has another id.

    Beyond four million different fingerprints the search cuts them into two wide blocks rather
    than three, which means more copies of each but far fewer chance meetings. Both are exact.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = materialize(map_rows(rows, lambda i, text: (i, fingerprint(text, shingle)),
                                f"doc_id {id_type}, fp long"), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    blocks = 3 if prints.count() < 4_000_000 else 2
    roots = components(links(prints.select("fp"), max_bits, blocks))
    rooted = materialize(prints.join(roots, prints.fp == roots.node, "left")
                         .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "roots")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(ids, "root").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of `docs` for each near-duplicate group: that of least doc_id, null first.

    Rows are told apart by id and text, so null and repeated ids cost no text its place.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("copy"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key", shingle=shingle, max_bits=max_bits)
    leads = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    first = F.when(F.row_number().over(Window.partitionBy("key").orderBy("key")) == 1, 1).otherwise(0)
    return repeat_rows(docs, leads.select("key", first.alias("times")), key)
