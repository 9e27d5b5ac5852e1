"""Word splitting and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoledger.session import materialize

#: One word, as a regular expression: what is not ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 (`bytes.split` parts exactly at the ASCII white space above)."""
    return text.encode("utf-8", "replace").split() if text else []


def as_lists(words: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive words as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), words)


def split_lists(texts: pa.Array) -> pa.ListArray:
    """`split_words` of all texts of an Arrow array at once."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten().cast(pa.binary())
    real = pc.greater(pc.binary_length(words), 0)
    owner = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())
    lengths = np.bincount(owner[real.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return as_lists(words.filter(real), lengths)


def word_count(text: Column) -> Column:
    """Number of words, computed by Spark; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of products of them spread evenly."""
    h = h * _MIX
    return (h ^ (h >> _SHIFT)) * _MIX


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive values, built by doubling run lengths."""
    out, length, done = None, 1, 0
    power = h
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if size & length:
            part = power[done:done + n]
            out = part if out is None else mix(out) + part
            done += length
        length *= 2
        if length > size:
            return mix(out)
        half = length // 2
        power = mix(power[:-half]) + power[half:]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of `n` positions lie in a window of `size` that starts where `starts` is true."""
    edge = np.zeros(n + 1, np.int32)
    edge[:len(starts)] += starts
    edge[size:size + len(starts)] -= starts
    return np.cumsum(edge[:n]) > 0


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of a Spark schema string; call it before tasks start."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """One Arrow batch from row tuples, of which there is at least one."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def map_rows(df: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply `function` to the values of each row, Arrow batch by Arrow batch."""
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield record_batch([function(*row) for row in zip(*(c.to_pylist() for c in batch.columns))], fields)
    return df.mapInArrow(run, schema)


def repeat_rows(docs: DataFrame, copies: DataFrame, key: Column) -> DataFrame:
    """Each row of `docs` as often as `copies` (key, times) says for its `key`; rows without an entry go.

    Entries of one key are added up. Where several rows of `docs` have the same key, one of them is
    repeated for all, so a key must tell apart all rows that are not copies of each other.
    """
    times = copies.groupBy("key").agg(F.sum("times").alias("times"), F.count("*").alias("rows"))
    carried = docs.select(key.alias("key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    joined = carried.join(materialize(times.where("times > 0"), "copies"), "key")
    single, repeated = joined.where("rows = 1"), joined.where("rows > 1")
    return (single.union(repeated.dropDuplicates(["key"]))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*"))
