"""Tokens of two vocabularies matched over the same text, and how common each match is in the corpus.

A text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B). Where tokens of both end
at the same byte, the text falls into groups; tokens whose bytes overlap are linked. Every linked pair of
ids is counted over all documents, which shows how ids of one vocabulary carry over to the other.

Neither vocabulary merges across a single space between two words. Each distinct word of a batch is
therefore encoded once, and its ids stand for all its occurrences. The ids of every text are written once.

Documents are then aligned from their ids in three passes: for the distinct pairs, their counts, and the
lookup. A minimal perfect hash gives every pair its place in a dense vector of counts; each task fills one
such vector, and the vectors are added up in a tree. Pairs are dealt into slices of bounded size, so that
what a task holds doesn't grow with the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm.packing import vocabulary
from geoledger.llm.perfect_hash import PerfectHash, build
from geoledger.llm.words import arrow_schema, materialize, record_batch

#: Pairs whose counts a task holds at once.
PAIRS_PER_SLICE = 1 << 22
#: Entries of one transferred piece of a count vector.
BLOCK = 1 << 17
#: Vectors added up by one task.
FAN_IN = 32
#: Tokens a task should count for each entry of its vector, so that vectors stay small beside the texts.
TOKENS_PER_ENTRY = 8
#: Bytes of text encoded, and tokens of one vocabulary aligned, at once.
BATCH_BYTES = 4_000_000
BATCH_TOKENS = 500_000
#: Characters of joined words encoded in one call.
CALL_CHARACTERS = 50_000

#: A space between two words, where no vocabulary merges; white space is Unicode's.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_ODD_SPACE = r"^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]$|" \
             r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] | [\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
_SEPARATORS = (b",", b"|", b";", b"")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


class Encoders:
    """Both vocabularies with the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a = vocabulary(byte_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_length = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_length[self.a.encode_single_token(token)] = len(token)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.b_length = np.array([len(b) for b in self.b_bytes], np.int64)
        ids = range(max(len(self.a_length), len(pieces)))
        self.id_type = np.min_scalar_type(len(ids))
        self.written = np.array([b"%d%s" % (i, s) for i in ids for s in _SEPARATORS], object)
        self.written_length = np.array([len(w) for w in self.written], np.int64)

    def encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of both vocabularies for words joined by single spaces, and which words B can spell."""
        text = " ".join(words)
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
            yield self.a.encode_to_numpy(" " + text, disallowed_special=()), np.array(b, np.int64), np.ones(len(words), bool)
        elif len(words) == 1:
            yield np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(1, bool)
        else:
            half = len(words) // 2
            yield from self.encode(words[:half])
            yield from self.encode(words[half:])


@lru_cache(maxsize=1)
def encoders(byte_path: str, piece_path: str) -> Encoders:
    return Encoders(byte_path, piece_path)


def _calls(words: list[str]) -> Iterator[list[str]]:
    """Words to encode together; one that begins or ends with white space stands alone."""
    call, size = [], 0
    for word in words:
        alone = not word or word[0].isspace() or word[-1].isspace()
        if call and (alone or size > CALL_CHARACTERS):
            yield call
            call, size = [], 0
        if alone:
            yield [word]
        else:
            call.append(word)
            size += len(word) + 1
    if call:
        yield call


def _spread(values: np.ndarray, count: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `values` (`count` long each) named by `of`, one after the other, and where each one ends."""
    n = count[of]
    end = np.cumsum(n)
    return values[np.arange(n.sum()) + np.repeat((np.cumsum(count) - count)[of] - (end - n), n)], end


def _encoded(tools: Encoders, parts: pa.ListArray) -> list[pa.Array]:
    """Ids of both vocabularies for texts given as words; none for a text that B can't spell."""
    coded = parts.flatten().dictionary_encode()
    words, word_of = coded.dictionary, coded.indices.to_numpy()
    runs = [run for call in _calls(words.to_pylist()) for run in tools.encode(call)]
    *ids, known = (np.concatenate(part) for part in zip(*runs))
    word_end = np.cumsum((pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1) * known)
    first = parts.offsets.to_numpy().astype(np.int64) - parts.offsets[0].as_py()
    word_of = np.where(np.repeat(np.logical_and.reduceat(known[word_of], first[:-1]), np.diff(first)), word_of, len(words))
    out = []
    for side, length in zip(ids, (tools.a_length, tools.b_length)):
        count = np.diff(np.searchsorted(np.cumsum(length[side]), word_end, "right"), prepend=0)
        values, end = _spread(side.astype(tools.id_type), np.append(count, 0), word_of)
        start = (np.append(0, end)[first] * values.itemsize).astype(np.int32)
        out.append(pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(start), pa.py_buffer(values)]))
    return out


def _token_ids(texts: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Token ids of every text (doc_id, text) in both vocabularies, packed as `a` and `b`."""
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, a binary, b binary"
    fields = arrow_schema(schema)

    def run(batches):
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0)
            for part in _bounded(batch, size, BATCH_BYTES):
                text = part.column(1)
                full = pc.fill_null(pc.greater(pc.binary_length(text), 0), False)
                odd = pc.and_(full, pc.fill_null(pc.match_substring_regex(text, _ODD_SPACE), False))
                for chosen, split in ((pc.and_not(full, odd), lambda t: pc.split_pattern(t, " ")),
                                      (odd, lambda t: pa.array([_CUT.split(s) for s in t.to_pylist()], pa.list_(pa.string())))):
                    some = part.filter(chosen)
                    if some.num_rows:
                        ids = _encoded(encoders(*paths), split(some.column(1)))
                        yield pa.RecordBatch.from_arrays([some.column(0), *ids], schema=fields)
                empty = part.filter(pc.invert(full))
                if empty.num_rows:
                    none = pa.array([b""] * empty.num_rows, pa.binary())
                    yield pa.RecordBatch.from_arrays([empty.column(0), none, none], schema=fields)
    return texts.mapInArrow(run, schema)


def _bounded(batch: pa.RecordBatch, size: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about `limit` at most, by their `size`."""
    part = np.cumsum(size.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return (batch.slice(start, stop - start) for start, stop in zip(edges, edges[1:]) if stop > start)


def _unpacked(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts, one after the other, and how many each text has."""
    _, ends, ids = packed.buffers()
    ends = np.frombuffer(ends, np.int32)[packed.offset:packed.offset + len(packed) + 1].astype(np.int64) // kind.itemsize
    return (np.frombuffer(ids, kind, ends[-1]) if ends[-1] else np.zeros(0, kind))[ends[0]:], np.diff(ends)


@dataclass
class Aligned:
    """Texts aligned from their token ids; the counts are per text, `link_key` is the pair of ids of each link."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    link_key: np.ndarray
    tokens: tuple

    @staticmethod
    def of(tools: Encoders, packed_a: pa.Array, packed_b: pa.Array) -> Aligned:
        (a, n_a), (b, n_b) = (_unpacked(x, tools.id_type) for x in (packed_a, packed_b))
        a_end, b_end = np.cumsum(tools.a_length[a]), np.cumsum(tools.b_length[b])
        text_end = np.append(0, a_end)[np.cumsum(n_a)]
        ends = np.zeros(int(a_end[-1]) + 1 if len(a) else 1, np.int8)
        ends[a_end] = 1
        ends[b_end] += 2
        end = np.flatnonzero(ends)
        kind = ends[end]
        # Each stretch between two ends lies in one token of A and one of B, which makes it their link.
        link_a = np.cumsum(kind & 1) - (kind & 1)
        link_b = np.cumsum(kind >> 1) - (kind >> 1)
        shared = end[kind == 3]

        def per_text(at: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(at, text_end, "right"), prepend=0)
        return Aligned(n_a, n_b, per_text(shared), per_text(end), a[link_a].astype(np.int64) * len(tools.b_length) + b[link_b],
                       (a, b, a_end, b_end, shared, text_end))

    def per_text(self, per_link: np.ndarray) -> np.ndarray:
        """Sum over the links of each text."""
        total = np.append(0, np.cumsum(per_link, dtype=np.int64))
        end = np.cumsum(self.n_links)
        return total[end] - total[end - self.n_links]

    def written(self, tools: Encoders) -> pa.Array:
        """Each text's groups: ids of A, `|`, ids of B; groups parted by `;`."""
        a, b, a_end, b_end, shared, text_end = self.tokens
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        a_before = np.cumsum(np.bincount(a_group, minlength=len(shared)))
        b_before = np.append(0, np.cumsum(np.bincount(b_group, minlength=len(shared))))
        last = np.zeros(len(b), bool)
        last[(np.cumsum(self.n_b) - 1)[self.n_b > 0]] = True
        code = np.empty(len(a) + len(b), np.int64)
        code[np.arange(len(a)) + b_before[a_group]] = a.astype(np.int64) * 4 + (shared[a_group] == a_end)
        code[np.arange(len(b)) + a_before[b_group]] = b.astype(np.int64) * 4 + np.where(last, 3, np.where(shared[b_group] == b_end, 2, 0))
        start = np.append(0, np.cumsum(tools.written_length[code]))[np.append(0, np.cumsum(self.n_a + self.n_b))]
        return pa.StringArray.from_buffers(len(text_end), pa.py_buffer(start.astype(np.int32)), pa.py_buffer(b"".join(tools.written[code].tolist())))


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Batches with columns `a` and `b`, in parts of bounded size, and their alignment."""
    for batch in batches:
        for part in _bounded(batch, pc.binary_length(batch["a"]), BATCH_TOKENS * encoders(*paths).id_type.itemsize):
            yield part, Aligned.of(encoders(*paths), part["a"], part["b"])


def _distinct_pairs(ids: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Every linked pair of ids as one number, `key`."""
    def run(batches):
        seen = np.zeros(0, np.int64)
        for _, texts in _aligned(batches, paths):
            keys = np.unique(texts.link_key)
            new = keys[~np.isin(keys, seen, assume_unique=True)]
            seen = np.union1d(seen, new) if len(seen) < PAIRS_PER_SLICE else new
            yield pa.RecordBatch.from_arrays([pa.array(new)], ["key"])
    return ids.select("a", "b").mapInArrow(run, "key long").distinct()


def _hashes(pairs: DataFrame, slices: int) -> DataFrame:
    """One perfect hash for each slice of the pairs, with its keys in index order."""
    def run(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy().astype(np.uint64)
        sizes, bits = build(keys)
        ordered = np.empty_like(keys)
        ordered[PerfectHash(sizes, bits).index(keys)] = keys
        return pd.DataFrame({"slice": [part["slice"].iloc[0]], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()],
                             "keys": [ordered.tobytes()]})
    return (pairs.select("key", F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int").alias("slice"))
            .groupBy("slice").applyInPandas(run, "slice int, sizes array<long>, bits binary, keys binary"))


def _opened(row) -> PerfectHash:
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
    return PerfectHash(list(row["sizes"]), bits, np.frombuffer(row["keys"], np.uint64))


def _count_vectors(ids: DataFrame, paths: tuple[str, str], shared) -> DataFrame:
    """One dense vector of document counts for each task, in blocks."""
    fields = arrow_schema("block int, part long, counts binary")

    def run(batches):
        table, part = _opened(shared.value), 0
        counts = np.zeros(len(table.keys), np.int64)
        for batch, texts in _aligned(batches, paths):
            part = batch["part"][0].as_py()
            index = table.index(texts.link_key.astype(np.uint64))
            text = np.repeat(np.arange(batch.num_rows), texts.n_links)
            held = np.unique((text * len(counts) + index)[index >= 0])
            if len(held):
                counts += np.bincount(held % len(counts), minlength=len(counts))
        blocks = [(i // BLOCK, part, counts[i:i + BLOCK].tobytes()) for i in range(0, len(counts), BLOCK)
                  if counts[i:i + BLOCK].any()]
        if blocks:
            yield record_batch(blocks, fields)
    return ids.select("a", "b", F.spark_partition_id().cast("long").alias("part")).mapInArrow(run, "block int, part long, counts binary")


def _summed(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors added block by block, `FAN_IN` of them in one task at a time."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(c, np.int64) for c in group["counts"]))
        return pd.DataFrame({"block": group["block"].iloc[:1], "part": group["part"].iloc[:1], "counts": [total.tobytes()]})
    while True:
        parts = math.ceil(parts / FAN_IN)
        vectors = (vectors.withColumn("part", F.col("part") % parts).groupBy("block", "part")
                   .applyInPandas(add, "block int, part long, counts binary"))
        if parts == 1:
            return vectors


def _looked_up(ids: DataFrame, paths: tuple[str, str], shared) -> DataFrame:
    """Alignment of every text (row, doc_id, a, b), its links counted as far as they lie in one slice."""
    schema = f"row long, doc_id {ids.schema['doc_id'].dataType.simpleString()}, {ALIGNED}"
    fields = arrow_schema(schema)

    def run(batches):
        row, counts, best = shared.value
        table, tools = _opened(row), encoders(*paths)
        for batch, texts in _aligned(batches, paths):
            index = table.index(texts.link_key.astype(np.uint64))
            count = np.where(index >= 0, counts[index], 0) if len(counts) else np.zeros(len(index), np.int64)
            top = (index >= 0) & (count == best[texts.link_key // len(tools.b_length)])
            columns = [batch["row"], batch["doc_id"], texts.n_a, texts.n_b, texts.n_groups, texts.n_links,
                       texts.written(tools), texts.per_text(top), texts.per_text(count)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema=fields)
    return ids.select("row", "doc_id", "a", "b").mapInArrow(run, schema)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pairs_per_slice: int = PAIRS_PER_SLICE) -> DataFrame:
    """Per document: tokens in both vocabularies, their groups, and how usual its links are in the corpus.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, groups (`ids of A|ids of B;...`), n_best (links
    that no other link of the same A id exceeds in documents) and count_sum (documents of all links, added up).

    Both vocabularies see a space before the text; special tokens' names are plain text. A text that is null,
    empty, or that B can't spell byte by byte (it holds U+2581, say) has zeros and no groups. Repeated rows and
    ids each count as a document and keep their own row; an empty table gives an empty result.
    """
    spark, paths = docs.sparkSession, (byte_path, piece_path)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ids = materialize(_token_ids(named, paths).withColumn("row", F.monotonically_increasing_id()), "token-ids")
    pairs = materialize(_distinct_pairs(ids, paths), "pairs")
    n, size = pairs.count(), ids.agg(F.coalesce(F.sum(F.length("a")), F.lit(0))).first()[0]
    slices = max(1, math.ceil(n / pairs_per_slice))
    tasks = max(spark.sparkContext.defaultParallelism, size // encoders(*paths).id_type.itemsize // (TOKENS_PER_ENTRY * max(1, n // slices)))
    hashes = materialize(_hashes(pairs, slices), "pair-hashes")
    best = np.zeros(encoders(*paths).a.n_vocab, np.int64)
    vectors = []
    for i in range(slices):
        shared = spark.sparkContext.broadcast(_slice(hashes, i))
        vectors.append(materialize(_summed(_count_vectors(ids.coalesce(tasks), paths, shared), tasks), "pair-counts"))
        keys = np.frombuffer(shared.value["keys"], np.uint64).astype(np.int64)
        np.maximum.at(best, keys // len(encoders(*paths).b_length), _dense(vectors[i], len(keys)))
    parts = []
    for i in range(slices):
        row = _slice(hashes, i)
        parts.append(_looked_up(ids, paths, spark.sparkContext.broadcast((row, _dense(vectors[i], len(row["keys"]) // 8), best))))
    if slices == 1:
        return parts[0].drop("row")
    sums = (reduce(DataFrame.union, [p.select("row", "n_best", "count_sum") for p in parts]).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return parts[0].drop("n_best", "count_sum").join(sums, "row").drop("row")


def _slice(hashes: DataFrame, i: int) -> dict:
    row = hashes.where(F.col("slice") == i).first()
    return row.asDict() if row else {"sizes": [], "bits": b"", "keys": b""}


def _dense(vectors: DataFrame, size: int) -> np.ndarray:
    """One slice's counts as a single vector."""
    out = np.zeros(size, np.int64)
    for row in vectors.collect():
        counts = np.frombuffer(row["counts"], np.int64)
        out[row["block"] * BLOCK:row["block"] * BLOCK + len(counts)] = counts
    return out
