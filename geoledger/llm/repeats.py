"""Passages that occur more than once in a corpus, brought together without comparing all pairs.

Texts are sequences of units (words or bytes). Every window of `size` units has an anchor: its
`gram`-unit run of least hash. Equal windows have equal anchors, so only passages around anchors
that occur more than once need to meet. Windows that share one anchor position form a fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.words import (
    arrow_schema, materialize, mix, record_batch, split_words, window_hashes)

_POSITION = np.uint64(2 ** 31 - 1)
#: A filter over repeated anchors takes 2**30 bits (128 MB) at most. Beyond that it only lets more
#: fragments through; what is found stays the same.
FILTER_BITS = 30
COMBINED = 150_000
HOT_FRAGMENTS = 5_000
#: Copies of one window are compared in so many parts first.
WINDOW_PARTS = 256
PLACE = "doc_id {id}, copy long, start long, windows long"


def _side(grams: np.ndarray) -> np.ndarray:
    return (mix(grams) >> np.uint64(33)).astype(np.int64) | 1


@dataclass(frozen=True)
class Units:
    """How texts are cut: `size` units make a window, `gram` units an anchor."""
    size: int
    gram: int
    bytewise: bool = False

    def split(self, text: str | None) -> bytes | list[bytes]:
        return (text or "").encode("utf-8", "replace") if self.bytewise else split_words(text)

    def hashes(self, units: bytes | list[bytes]) -> np.ndarray:
        if self.bytewise:
            return np.frombuffer(units, np.uint8).astype(np.uint64) + np.uint64(1)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))

    def join(self, units: bytes | list[bytes]) -> bytes:
        return units if self.bytewise else b" ".join(units)

    def content(self, joined: bytes) -> bytes | list[bytes]:
        return joined if self.bytewise else joined.split(b" ")

    def fragments(self, units: bytes | list[bytes]) -> tuple[np.ndarray, ...]:
        """Anchor hash, first window, number of windows, left and right side of each fragment of a text.

        A window reaches `far` units or more beyond its anchor on one side at least. So fragments
        that share a window agree in their anchor and in the left or right side, a hash of what
        stands there (0 where the fragment ends sooner).
        """
        n = len(units) - self.size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), *np.zeros((4, 0), np.int64)
        grams = window_hashes(self.hashes(units), self.gram)
        least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        width, span = self.size - self.gram + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:n], least[width - span:])
        at = (least & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        windows, at = np.diff(first, append=n), at[first]
        far = (self.size - self.gram + 1) // 2
        left = np.where(at - far >= first, _side(grams[np.maximum(at - far, 0)]), 0)
        inside = at + self.gram + far < first + windows + self.size
        right = np.where(inside, _side(grams[np.minimum(at + far, len(grams) - 1)]), 0)
        return mix(grams[at]), first, windows, left, right  # least hashes crowd together


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, copy and text; `copy` tells apart rows that share an id but not a text."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("copy"),
                       F.coalesce(text_col, F.lit("")).alias("text"))


class Filter:
    """A bitmap over 64-bit values, read by every task: what was put in is always found again."""

    def __init__(self, values: DataFrame, spare: int = 16):
        """`values` has one column of longs, evenly spread; each gets `spare` bits or more."""
        name = values.columns[0]
        self.bits = min(FILTER_BITS, max(16, (spare * values.count()).bit_length()))
        at = F.shiftrightunsigned(name, 64 - self.bits)
        bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned({name}, {64 - self.bits}) & 63))")
        words = values.select(F.shiftrightunsigned(at, 6).alias("word"), bit.alias("bit")).groupBy("word").agg(
            F.bit_or("bit").alias("bits")).toArrow()
        bitmap = np.zeros(2 ** (self.bits - 6), np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.shared = values.sparkSession.sparkContext.broadcast(bitmap)

    def holds(self, values: np.ndarray) -> np.ndarray:
        bit = (values >> np.uint64(64 - self.bits)).astype(np.int64)
        return self.shared.value[bit >> 6] >> (bit & 63) & 1 == 1


def repeated_anchors(docs: DataFrame, units: Units) -> DataFrame:
    """Every anchor that occurs more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [units.fragments(units.split(t))[0] for t in batch.column(0).to_pylist()]
            anchors, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(np.minimum(times, 2))],
                                             names=["anchor", "times"])
    counted = docs.select("text").mapInArrow(run, "anchor long, times long").groupBy("anchor").agg(
        F.sum("times").alias("times"))
    return materialize(counted.where("times > 1").select("anchor"), "anchors")


def _order(place: tuple) -> tuple:
    return place[0] is not None, place[0], place[1], place[2]


def ranked_fragments(docs: DataFrame, units: Units, anchors: Filter, id_type: str) -> DataFrame:
    """Fragments at repeated anchors, `repeated` where an equal fragment lies earlier.

    Only hashes travel here. Each task marks what repeats within its own rows, so a passage that
    fills a third of the corpus meets itself once per task, not once per copy.
    """
    ddl = PLACE.format(id=id_type) + ", anchor long, left int, right int, fragment long, repeated boolean"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: dict[int, tuple] = {}
        later: list[tuple] = []
        for batch in batches:
            for doc_id, copy, text in zip(*(c.to_pylist() for c in batch.columns)):
                parts = units.split(text)
                found = units.fragments(parts)
                hit = anchors.holds(found[0])
                for anchor, start, n, left, right in zip(found[0][hit].view(np.int64).tolist(), *(x[hit].tolist() for x in found[1:])):
                    key = xxhash.xxh3_64_intdigest(units.join(parts[start:start + n + units.size - 1])) - 2 ** 63
                    row = doc_id, copy, start, n, anchor, left, right, key, False
                    known = firsts.setdefault(key, row)
                    if known is not row and known[:3] != row[:3]:
                        if _order(row) < _order(known):
                            firsts[key], row = row, known
                        own = key ^ (row[1] + row[2]) & 0xFFFFFFFFFFFF
                        later.append((*row[:7], own, True))
                if len(firsts) > COMBINED:
                    yield record_batch(list(firsts.values()), schema)
                    firsts = {}
                if len(later) > COMBINED:
                    yield record_batch(later, schema)
                    later = []
        for data in (list(firsts.values()), later):
            if data:
                yield record_batch(data, schema)

    place = Window.partitionBy("fragment").orderBy("repeated", "doc_id", "copy", "start")
    found = docs.mapInArrow(run, ddl).withColumn("repeated", F.col("repeated") | (F.dense_rank().over(place) > 1))
    return materialize(found.drop("fragment"), "fragments")


def contents(docs: DataFrame, units: Units, anchors: Filter, wanted: Filter, id_type: str) -> DataFrame:
    """The wanted fragments with the bytes they consist of."""
    ddl = PLACE.format(id=id_type) + ", anchor long, content binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, copy, text, seed in zip(*(c.to_pylist() for c in batch.columns)):
                parts = units.split(text)
                found = units.fragments(parts)
                hit = np.flatnonzero(anchors.holds(found[0]))
                places = np.fromiter((xxhash.xxh64_intdigest(s.to_bytes(8, "little"), seed % 2 ** 64)
                                      for s in found[1][hit].tolist()), np.uint64, len(hit))
                hit = hit[wanted.holds(places)]
                for anchor, start, n in zip(found[0][hit].view(np.int64).tolist(), *(x[hit].tolist() for x in found[1:3])):
                    out.append((doc_id, copy, start, n, anchor, units.join(parts[start:start + n + units.size - 1])))
            if out:
                yield record_batch(out, schema)
    rows = docs.select("doc_id", "copy", "text", F.xxhash64("doc_id", "copy"))  # goes on with `start` in `run`
    return materialize(rows.mapInArrow(run, ddl), "contents")


def windows_seen_before(fragments: DataFrame, units: Units, id_type: str) -> DataFrame:
    """Windows of `fragments` that also start earlier, one by one: doc_id, copy, start, windows.

    A window is known by a 128-bit hash. Its copies are dealt into parts by their place; each part
    finds its earliest copy before parts are compared, so no task meets all copies of a window.
    """
    ddl = PLACE.format(id=id_type) + ", window binary"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for batch in batches:
            for doc_id, copy, start, windows, joined in zip(*(c.to_pylist() for c in batch.columns)):
                parts = units.content(joined)
                out += [(doc_id, copy, start + i, 1, xxhash.xxh3_128_digest(units.join(parts[i:i + units.size])))
                        for i in range(windows)]
                if len(out) >= 50_000:
                    yield record_batch(out, schema)
                    out = []
        if out:
            yield record_batch(out, schema)
    place = F.struct("doc_id", "copy", "start")
    windows = materialize(fragments.select("doc_id", "copy", "start", "windows", "content").mapInArrow(run, ddl)
                          .withColumn("part", F.pmod(F.xxhash64(place), F.lit(WINDOW_PARTS))), "windows")
    earliest = windows.groupBy("window", "part").agg(F.min(place).alias("first")).withColumn(
        "first", F.min("first").over(Window.partitionBy("window")))
    return (windows.join(earliest, ["window", "part"]).where(~place.eqNullSafe(F.col("first")))
            .select("doc_id", "copy", "start", "windows"))


def repeated_windows(docs: DataFrame, units: Units, id_type: str,
                     search: Callable[[Iterator[tuple], Units], Iterator[tuple]]) -> DataFrame:
    """Ranges of windows that also start earlier: doc_id, copy, start, windows.

    Whole fragments that repeat are known by their hashes. Where different fragments agree in their
    anchor and in one side of it, the first of each is handed to `search`: it gets the fragments of
    many anchors, anchor by anchor in document order, as tuples (anchor, place, content), and gives
    (place, first window, number of windows) for what an earlier one holds too. Around some anchors
    lie too many different fragments for one task; there single windows are compared.
    """
    anchors = Filter(repeated_anchors(docs, units))
    ranked = ranked_fragments(docs, units, anchors, id_type)
    sides = F.array(*(F.when(F.col(c) != 0, F.xxhash64("anchor", c, F.lit(c))) for c in ("left", "right")))
    firsts = ranked.where("NOT repeated").select(
        F.xxhash64("doc_id", "copy", "start").alias("place"), F.explode(F.array_compact(sides)).alias("side"))
    shared = materialize(firsts.groupBy("side").agg(F.count("*").alias("n")).where("n > 1").select("side"), "shared-sides")
    wanted = Filter(materialize(firsts.join(shared, "side").select("place"), "wanted"), spare=256)
    fragments = contents(docs, units, anchors, wanted, id_type)
    common = materialize(fragments.groupBy("anchor").agg(F.count("*").alias("n"))
                         .where(F.col("n") > HOT_FRAGMENTS).select("anchor"), "common-anchors")
    common = F.broadcast(common)  # at most one anchor for every HOT_FRAGMENTS fragments
    single = windows_seen_before(fragments.join(common, "anchor", "left_semi"), units, id_type)
    ordered = (fragments.join(common, "anchor", "left_anti")
               .select("anchor", "doc_id", "copy", "start", "content").repartition("anchor")
               .sortWithinPartitions("anchor", "doc_id", "copy", "start"))
    ddl = PLACE.format(id=id_type)
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for anchor, doc_id, copy, start, content in zip(*(c.to_pylist() for c in batch.columns)):
                    yield anchor, (doc_id, copy, start), content
        found = []
        for (doc_id, copy, start), first, n in search(rows(), units):
            found.append((doc_id, copy, start + first, n))
            if len(found) >= 50_000:
                yield record_batch(found, schema)
                found = []
        if found:
            yield record_batch(found, schema)
    return (ordered.mapInArrow(run, ddl).union(single)
            .union(ranked.where("repeated").select("doc_id", "copy", "start", "windows")))


def removal_masks(n: int, size: int, ranges: list | None) -> np.ndarray:
    """Which of `n` units are covered by the windows of `ranges` (see `with_ranges`)."""
    edge = np.zeros(n + 1, np.int32)
    if ranges:
        start, windows = np.divmod(np.array(ranges), 2 ** 32)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + windows + size - 1, -1)
    return np.cumsum(edge[:n]) > 0


def with_ranges(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, copy, text, ...) with the array `ranges` of its repeated windows.

    A range is one number: its first window times 2**32, plus how many windows it has.
    """
    per_doc = found.groupBy("doc_id", "copy").agg(F.collect_list(F.col("start") * 2 ** 32 + F.col("windows")).alias("ranges"))
    per_doc = per_doc.withColumnsRenamed({"doc_id": "doc_id_", "copy": "copy_"})
    return docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col("doc_id_")) & (F.col("copy") == F.col("copy_")),
                     "left").drop("doc_id_", "copy_")
