"""Masked pseudo-likelihood of documents under a small network that sees both sides of each word."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm.words import arrow_schema, as_lists, materialize, record_batch, split_lists

#: Words are numbered within classes, so that a prediction takes two choices among 64.
CLASSES = MEMBERS = 64
RARE = 512
FREQUENT = CLASSES * MEMBERS - RARE - 1
SIDE = 3
WIDTH = 24
CHUNK = 16_384
#: Texts numbered together, places that follow each other in one run, and runs taken in one step.
TEXTS = 500
RUN = 32
STEP = 256
#: Runs scored together.
SCORED = 1024
#: Words of one class predicted together, so that their chances stay in the processor's cache.
PIECE = 240
#: No weight grows beyond this, so that the exponentials of all sums stay finite.
LARGEST = 3.4


def rare_class(word: bytes) -> int:
    """Words outside the vocabulary are told apart by their endings."""
    return FREQUENT + 1 + crc32(word[-3:]) % RARE


def count_words(docs: DataFrame) -> DataFrame:
    """word, ending (its `rare_class`) and n over all of `docs`, counted within each batch first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(split_lists(batch.column(0)).flatten())
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(counts.flatten(), schema)], schema=schema)
    ddl = "word binary, n long"
    schema = arrow_schema(ddl)
    ending = FREQUENT + 1 + F.crc32(F.substring("word", -3, 3)) % RARE
    return (docs.select("text").mapInArrow(run, ddl).groupBy("word").agg(F.sum("n").alias("n"))
            .select("word", ending.cast("int").alias("ending"), "n"))


class Network:
    """Embeddings of the words on both sides, weighted by distance, predict class and member."""

    #: The last weight of each class and member is its bias.
    SHAPES = {"words": (CLASSES * MEMBERS, WIDTH), "sides": (2 * SIDE, WIDTH), "bias": (WIDTH,),
              "classes": (CLASSES, WIDTH + 1), "members": (CLASSES, MEMBERS, WIDTH + 1)}

    def __init__(self, values: np.ndarray):
        at = 0
        for name, shape in self.SHAPES.items():
            n = int(np.prod(shape))
            setattr(self, name, values[at:at + n].reshape(shape))
            at += n
        self.member_bias = self.members[:, :, WIDTH]
        self.values = values

    @classmethod
    def zeros(cls) -> Network:
        return cls(np.zeros(sum(int(np.prod(s)) for s in cls.SHAPES.values()), np.float32))

    @classmethod
    def start(cls, seed: int = 5) -> Network:
        net = cls.zeros()
        rng = np.random.default_rng(seed)
        net.words[:] = rng.normal(0, 0.3, net.words.shape)
        net.sides[:] = 1 / SIDE
        return net

    @staticmethod
    def _neighbours(length: int) -> list[slice]:
        """Where the neighbours of a run's places lie among the values of the run with its margins."""
        return [slice(k * WIDTH, (k + length) * WIDTH) for k in range(2 * SIDE + 1) if k != SIDE]

    def _around(self, ids: np.ndarray, runs: np.ndarray, length: int, gaps: bool) -> tuple[np.ndarray, ...]:
        """The runs with their margins, the embeddings there, and by class: places (with `gaps`, all), words, hidden values."""
        near = ids[runs[:, None] + np.arange(-SIDE, length + SIDE)]
        seen = self.words.take(near, 0).reshape(len(runs), -1)
        total = np.empty((len(runs), length * WIDTH), np.float32)
        total[:] = np.tile(self.bias, length)
        part = np.empty_like(total)
        for side, k in zip(self.sides, self._neighbours(length)):
            total += np.multiply(seen[:, k], np.tile(side, length), out=part)
        target = near[:, SIDE:-SIDE].ravel()
        places = np.arange(len(target)) if gaps else np.flatnonzero(target)
        places = places[np.argsort((target[places] // MEMBERS).astype(np.uint8), kind="stable")]
        h = np.ones((len(places), WIDTH + 1), np.float32)
        h[:, :WIDTH] = np.tanh(total, out=total).reshape(-1, WIDTH)[places]
        return near, seen, places, target[places], h

    def _odds(self, target: np.ndarray, h: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For each piece of a class: the weights of all classes and of its members, the odds of both, and their two sums."""
        edges = np.searchsorted(target // MEMBERS, np.arange(CLASSES + 1)).tolist()
        ones = np.ones(MEMBERS, np.float32)
        both = np.concatenate([np.broadcast_to(self.classes, self.members.shape), self.members], 1)
        turned = np.ascontiguousarray(both.transpose(0, 2, 1))
        for c, (first, end) in enumerate(zip(edges, edges[1:])):
            for at in range(first, end, PIECE):
                rows = slice(at, min(at + PIECE, end))
                e = h[rows] @ turned[c]
                e = np.exp(e, out=e).reshape(-1, MEMBERS)
                yield c, rows, both[c], e, e @ ones

    def log_chances(self, ids: np.ndarray, at: np.ndarray, length: int = 1) -> np.ndarray:
        """Log-probability of the word at each place, given the words around it, for runs of `length` places from `at` on."""
        *_, places, target, h = self._around(ids, at, length, gaps=True)
        out, member = np.zeros(len(places)), target % MEMBERS
        for c, rows, _, odds, total in self._odds(target, h):
            own = odds[np.arange(1, len(odds), 2), member[rows]]
            out[places[rows]] = np.log(odds[::2, c] / total[::2] + 1e-12) + np.log(own / total[1::2] + 1e-12)
        return out

    def slope(self, ids: np.ndarray, runs: np.ndarray, out: Network) -> None:
        """Write to `out` how the log-probabilities of the words in the runs fall with each value."""
        near, seen, places, target, h = self._around(ids, runs, RUN, gaps=False)
        out.values[:] = 0
        back, member = np.empty_like(h), CLASSES + target % MEMBERS
        for c, rows, weights, error, total in self._odds(target, h):
            error /= total[:, None]
            error = error.reshape(-1, CLASSES + MEMBERS)
            error[:, c] -= 1
            error[np.arange(len(error)), member[rows]] -= 1
            np.matmul(error, weights, out=back[rows])
            both = error.T @ h[rows]
            out.classes += both[:CLASSES]
            out.members[c] += both[CLASSES:]
        back *= 1 - h * h
        wide = np.zeros((len(runs) * RUN, WIDTH), np.float32)
        wide[places] = back[:, :WIDTH]
        out.bias[:] = wide.sum(0)
        wide = wide.reshape(-1, RUN * WIDTH)
        words, part = np.zeros_like(seen), np.empty_like(wide)
        for i, k in enumerate(self._neighbours(RUN)):
            out.sides[i] = np.einsum("rk,rk->k", wide, seen[:, k]).reshape(RUN, WIDTH).sum(0)
            words[:, k] += np.multiply(wide, np.tile(self.sides[i], RUN), out=part)
        cells = near.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        np.add.at(out.words.reshape(-1), cells.ravel(), words.ravel())


class Learner:
    """Gradient descent in which each value's steps shrink with the slopes it has met (AdaGrad)."""

    def __init__(self, rate: float):
        self.net, self.rate = Network.start(), rate
        self.slope, self.met = Network.zeros(), np.zeros_like(self.net.values)
        self.part = np.empty_like(self.met)

    def learn(self, ids: np.ndarray, runs: np.ndarray) -> None:
        """One step on all words in the runs."""
        self.net.slope(ids, runs, self.slope)
        slope, part, values = self.slope.values, self.part, self.net.values
        self.met += np.multiply(slope, slope, out=part)
        np.sqrt(self.met, out=part)
        part += 1e-3
        np.divide(slope, part, out=part)
        part *= self.rate
        values -= part
        np.clip(values, -LARGEST, LARGEST, out=values)


def word_numbers(words: pa.Array, numbers: dict[bytes, int]) -> tuple[np.ndarray, pa.Array]:
    """The number of each word, and the words without one of their own, whose endings are looked up once each."""
    at = pc.index_in(words, value_set=pa.array(numbers, words.type))
    ids = np.array([*numbers.values(), 0], np.int64)[at.fill_null(-1).to_numpy()]
    rare = words.filter(at.is_null())
    endings = pc.binary_slice(rare, -3, None).dictionary_encode()
    classes = np.array([rare_class(e) for e in endings.dictionary.to_pylist()], np.int64)
    ids[at.is_null().to_numpy(zero_copy_only=False)] = classes[endings.indices.to_numpy()]
    return ids, rare


def in_runs(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts of these lengths as one row of word numbers, with gaps of 0 between them, and where its runs start."""
    row = np.zeros(len(ids) + SIDE * (len(lengths) + 1) + RUN, np.int64)
    row[np.arange(len(ids)) + SIDE * (1 + np.repeat(np.arange(len(lengths)), lengths))] = ids
    return row, np.arange(SIDE, len(row) - RUN - SIDE + 1, RUN)


def numbered(texts: pa.ListArray | list[list[bytes]], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Texts, each a list of words, as a row of word numbers with its runs."""
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.list_(pa.binary()))
    return in_runs(word_numbers(texts.flatten(), numbers)[0], texts.value_lengths().to_numpy())


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values("part")
    weight = parts["weight"].sum()
    values = np.average(np.stack(parts["values"].to_numpy()), axis=0, weights=parts["weight"])
    return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "part": parts["part"].iloc[:1] // 64, "weight": weight,
                         "values": [values.astype(np.float32)]})


def train(docs: DataFrame, numbers, rate: float = 0.15, step: int = STEP) -> np.ndarray:
    """Network values learned from all of `docs`.

    Every task passes once over its own rows, hides each word in turn and learns to predict it from
    the words around it. The networks, weighted by words read, are averaged 64 at a time.
    """
    ddl = "chunk int, part long, weight double, values array<float>"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        learner, rng, seen = Learner(rate), np.random.default_rng(part), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                ids, runs = numbered(split_lists(batch.column(0).slice(i, TEXTS)), numbers.value)
                runs = rng.permutation(runs)
                seen += np.count_nonzero(ids)
                for j in range(0, len(runs), step):
                    learner.learn(ids, runs[j:j + step])
        if seen:
            yield record_batch([(i, part, float(seen), learner.net.values[i * CHUNK:(i + 1) * CHUNK])
                                for i in range(-(-len(learner.net.values) // CHUNK))], schema)
    parts = materialize(docs.select("text").mapInArrow(run, ddl), "networks")
    top = parts.agg(F.max("part")).first()[0]
    while top is not None:
        parts = parts.groupBy("chunk", F.floor(F.col("part") / 64).alias("group")).applyInPandas(_average, ddl)
        if top < 64:
            rows = sorted(parts.collect(), key=lambda r: r.chunk)
            return np.concatenate([np.array(r["values"], np.float32) for r in rows])
        parts, top = materialize(parts, "networks"), top // 64
    return Network.start().values


def log_totals(counts: DataFrame, frequent: list) -> np.ndarray:
    """By word number: the log of how often words share it, 0 for the `frequent` words, which share none."""
    totals = np.zeros(CLASSES * MEMBERS)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[row.ending] = row.n
    for row in frequent:
        totals[row.ending] -= row.n
    return np.log(np.maximum(totals, 1))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, log_likelihood and mean_log_likelihood for every row of `docs`.

    The log-likelihood sums, over all words of the whole text, the log-probability of each word
    given the three words on either side. The most frequent 3,583 words have numbers of their own.
    Others share 512 classes by ending, within which each is as likely as it is frequent in the
    corpus, so that probabilities sum to one over all words of the corpus.

    Null and empty texts have no words and both likelihoods 0. Repeated rows score alike, up to
    rounding, and an empty table gives an empty result. Only the numbered words and the network, both
    of fixed size, pass through the driver; the counts of all other words are joined to the texts.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = materialize(count_words(rows), "word-counts")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    numbers = {bytes(r.word): i + 1 for i, r in enumerate(frequent)}
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(numbers)
    network = context.broadcast((train(rows, shared), log_totals(counts, frequent)))

    ddl = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, "
           "by_class double, row long, rare array<binary>")
    schema = arrow_schema(ddl)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        values, totals = network.value
        net, row = Network(values), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                doc_ids, texts = batch.slice(start, TEXTS).columns
                words = split_lists(texts)
                lengths = words.value_lengths().to_numpy()
                numbers, rare = word_numbers(words.flatten(), shared.value)
                ids, runs = in_runs(numbers, lengths)
                chances = np.concatenate([net.log_chances(ids, runs[i:i + SCORED], RUN) for i in range(0, len(runs), SCORED)])
                owner = np.repeat(np.arange(len(texts)), lengths)
                by_class = np.bincount(owner, chances[np.flatnonzero(ids) - SIDE] - totals[numbers], len(texts))
                n_rare = np.bincount(owner[numbers > FREQUENT], minlength=len(texts))
                columns = [doc_ids, lengths, by_class, np.arange(row, row + len(texts)), as_lists(rare, n_rare)]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, schema)], schema=schema)
                row += len(texts)
    scored = materialize(rows.mapInArrow(score, ddl), "scored")
    repeated = counts.where("n > 1").select("word", F.log("n").alias("share"))
    within = (scored.select("row", F.explode("rare").alias("word")).join(repeated, "word")
              .groupBy("row").agg(F.sum("share").alias("within")))
    total = F.col("by_class") + F.coalesce("within", F.lit(0.0))
    return scored.join(within, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        (total / F.greatest("n_words", F.lit(1))).alias("mean_log_likelihood"))
