"""Removal of repeated byte strings through suffix arrays built by external induced sorting."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from geoledger.llm.repeats import Units, keyed, removal_masks, repeated_windows, with_ranges
from geoledger.llm.words import map_rows

#: Queued suffixes kept in memory; the rest of the queues lies on disk.
MEMORY_ROWS = 8_000_000
#: Shards are sorted together up to this many bytes of text.
SORTED_BYTES = 1_000_000
PAD = 511


class DiskQueues:
    """First-in-first-out queues of suffixes by leading value, which together order them all.

    As suffixes arrive in order, a queue for each leading value does the work of a priority queue.
    """

    def __init__(self, memory_rows: int = MEMORY_ROWS):
        self.free, self.file = memory_rows, None
        self.queues: dict[int, list] = defaultdict(list)

    def put(self, block: np.ndarray, leading: np.ndarray) -> None:
        order = np.argsort(leading.astype(np.int16), kind="stable")
        block, leading = block[order], leading[order]
        ends = [*(np.flatnonzero(leading[1:] != leading[:-1]) + 1).tolist(), len(block)]
        start = 0
        for end in ends if len(block) else ():
            self.queues[int(leading[start])].append(self._kept(block[start:end]))
            start = end

    def _kept(self, part: np.ndarray):
        if len(part) <= self.free:
            self.free -= len(part)
            return part
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        self.file.write(part.tobytes())
        return at, len(part)

    def load(self, kept) -> np.ndarray:
        if isinstance(kept, np.ndarray):
            return kept
        self.file.seek(kept[0])
        return np.frombuffer(self.file.read(8 * kept[1]), np.int64)

    def drain(self, value: int) -> Iterator[tuple]:
        """Blocks of one queue until it stays empty, also those put in while it is read."""
        while self.queues.get(value):
            for in_memory, parts in groupby(self.queues.pop(value), lambda kept: isinstance(kept, np.ndarray)):
                for kept in [np.concatenate(list(parts))] if in_memory else parts:
                    yield kept, self.load(kept)


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _sorted_seeds(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffixes at `seeds` in order: the pieces between seeds are named by rank, and the
    shorter text of names is sorted by ranks of ever longer runs."""
    length = np.diff(seeds, append=len(text) - 1) + 1
    rank = _ranks(_packed(text, seeds, length, 0, 6))
    for start in range(6, int(length.max()), 4):
        open_ = np.flatnonzero(length > start)
        inner = _ranks(_ranks(rank[open_]) << 36 | _packed(text, seeds[open_], length[open_], start, 4))
        key = rank * (len(open_) + 1) + len(open_)
        key[open_] += inner - len(open_)
        rank = _ranks(key) if key.max() > 2 ** 40 else key
    rank = _ranks(rank)
    sizes = np.bincount(rank)
    rank = (np.cumsum(sizes) - sizes)[rank]
    tied, step = np.flatnonzero(sizes[_ranks(rank)] > 1), 1
    while len(tied):
        after = tied + step
        following = np.where(after < len(seeds), rank[np.minimum(after, len(seeds) - 1)] + 1, 0)
        key = rank[tied] * (len(seeds) + 1) + following
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        index = np.arange(len(tied))
        new_key = np.diff(key, prepend=-1) != 0
        group = np.maximum.accumulate(np.where(np.diff(rank[tied], prepend=-1) != 0, index, 0))
        first = np.maximum.accumulate(np.where(new_key, index, 0))
        rank[tied] += first - group
        alone = new_key & np.append(new_key[1:], True)
        tied, step = tied[~alone], step * 2
    return seeds[np.argsort(rank)]


def _packed(text: np.ndarray, seeds: np.ndarray, length: np.ndarray, start: int, n: int) -> np.ndarray:
    """Values `start` to `start + n` of each piece in one number; what lies past its end ranks last."""
    key = np.zeros(len(seeds), np.int64)
    for i in range(start, start + n):
        key = key << 9 | np.where(i < length, text[np.minimum(seeds + i, len(text) - 1)], PAD)
    return key


def sorted_suffixes(text: np.ndarray, memory_rows: int = MEMORY_ROWS) -> Iterator[np.ndarray]:
    """Start positions of all suffixes in order, in blocks.

    `text` has values below 511 and ends with 0, which occurs nowhere else. The suffixes that start
    a rise after a fall are sorted first. One pass upwards over the queues derives all falling
    suffixes from them, one pass downwards all rising ones: whoever stands before a suffix in the
    text is queued behind those with the same leading value.
    """
    n = len(text)
    text = text.astype(np.int64)
    step = np.sign(np.diff(text))
    last = np.where(step != 0, np.arange(n - 1), n - 1)
    last = np.minimum.accumulate(last[::-1])[::-1]
    rising = np.append(np.append(step, -1)[last] > 0, True)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = _sorted_seeds(text, seeds) if len(seeds) else seeds
    by_value = DiskQueues(memory_rows)
    by_value.put(seeds, text[seeds])
    falling, risers = DiskQueues(memory_rows), DiskQueues(memory_rows)
    values = np.unique(text).tolist()
    fallen, risen = defaultdict(list), defaultdict(list)

    def derive(block: np.ndarray, to: DiskQueues, kind: bool) -> None:
        before = block[block > 0] - 1
        before = before[rising[before] == kind]
        if len(before):
            to.put(before, text[before])

    for v in values:
        for kept, block in falling.drain(v):
            fallen[v].append(kept)
            derive(block, falling, False)
        for _, block in by_value.drain(v):
            derive(block, falling, False)
    for v in reversed(values):
        for kept, block in risers.drain(v):
            risen[v].append(kept)
            derive(block, risers, True)
        for kept in reversed(fallen[v]):
            derive(falling.load(kept)[::-1], risers, True)
    yield np.array([n - 1])
    for v in values:
        yield from map(falling.load, fallen[v])
        for kept in reversed(risen[v]):
            yield risers.load(kept)[::-1]


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether the suffixes at `a` and `b` share their first `size` values."""
    width = min(7, size)
    runs = np.zeros(len(text) - width + 1, np.int64)
    for i in range(width):
        runs = runs << 9 | text[i:i + len(runs)]
    same = np.arange(len(a))
    for at in [*range(size - width, 0, -width), 0]:
        same = same[runs[a[same] + at] == runs[b[same] + at]]
    out = np.zeros(len(a), bool)
    out[same] = True
    return out


def repeated_starts(text: np.ndarray, valid: np.ndarray, size: int) -> np.ndarray:
    """Marks `valid` positions whose `size` values also start at an earlier valid position."""
    order = np.concatenate(list(sorted_suffixes(text)))
    order = order[valid[order]]
    repeated = np.zeros(len(text), bool)
    if len(order) > 1:
        new = np.append(True, ~common_prefixes(text, order[:-1], order[1:], size))
        first = np.minimum.reduceat(order, np.flatnonzero(new))
        repeated[order] = order != first[np.cumsum(new) - 1]
    return repeated


def seen_before(fragments: Iterator[tuple], units: Units) -> Iterator[tuple]:
    """Windows that an earlier fragment of the same shard holds.

    Shards are sorted several at a time; equal windows always share a shard, and fragments of a
    shard come in document order, so the first in the text is the first in the corpus.
    """
    def search(batch: list[tuple]) -> Iterator[tuple]:
        text = np.concatenate([np.append(np.frombuffer(c, np.uint8).astype(np.int64) + 2, 1) for _, c in batch] + [[0]])
        ends = np.cumsum([len(c) + 1 for _, c in batch])
        valid = np.zeros(len(text), bool)
        for end, (_, c) in zip(ends.tolist(), batch):
            valid[end - 1 - len(c):end - units.size] = True
        edges = np.flatnonzero(np.diff(np.append(np.append(False, repeated_starts(text, valid, units.size)), False).astype(np.int8)))
        at = np.searchsorted(ends, edges[::2], "right")
        for which, first, end in zip(at.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
            place, content = batch[which]
            yield place, first - (int(ends[which]) - 1 - len(content)), end - first

    batch, held = [], 0
    for _, members in groupby(fragments, key=itemgetter(0)):
        shard = [(place, content) for (place, content), _ in groupby((m[1:] for m in members))]
        if len(shard) > 1:
            batch += shard
            held += sum(len(c) for _, c in shard)
        if held > SORTED_BYTES:
            yield from search(batch)
            batch, held = [], 0
    if batch:
        yield from search(batch)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_bytes: int = 100) -> DataFrame:
    """doc_id, copy, n_bytes, n_removed, n_spans and kept (binary) for every row of `docs`.

    A byte of the UTF-8 text goes when it lies in a string of `min_bytes` bytes that also starts
    earlier: in a document of smaller id, or further up in the same one. Overlaps count, and
    strings are judged on the input. `n_spans` counts the maximal runs removed. As cuts may fall
    within a character, what is kept is returned as bytes.

    Null and empty texts have no bytes. Rows that agree in id and text are one document and come
    out alike. Null ids sort first. An empty table gives an empty result.
    """
    units = Units(min_bytes, max(2, min_bytes // 3), bytewise=True)
    rows = keyed(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = repeated_windows(rows, units, id_type, seen_before)

    def cut(doc_id, copy, text, ranges):
        data = np.frombuffer(units.split(text), np.uint8)
        gone = removal_masks(len(data), min_bytes, ranges)
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0))
        kept = data[~gone].tobytes()
        return doc_id, copy, len(data), len(data) - len(kept), spans, kept
    return map_rows(with_ranges(rows, found), cut,
                    f"doc_id {id_type}, copy long, n_bytes long, n_removed long, n_spans long, kept binary")
