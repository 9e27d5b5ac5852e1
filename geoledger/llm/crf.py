"""Language of each word in code-switched text by a linear-chain conditional random field."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.words import arrow_schema, record_batch

HASHED = 2 ** 17
PER_WORD = 16
#: Letter trigrams that start in one piece of a word.
STRIDE = PER_WORD - 8
CACHED_WORDS = 200_000
BATCH_WORDS = 400_000


def word_pieces(text: str) -> list[str]:
    """The words of a text in lower case, with their ends marked.

    Long words, and text written without spaces, come in pieces that overlap by two letters, so
    each letter trigram lies in exactly one piece.
    """
    out = []
    for word in text.lower().split():
        w = f"<{word}>"
        if len(w) <= STRIDE + 2:
            out.append(w)
        else:
            out += [w[i:i + STRIDE + 2] for i in range(0, len(w) - 2, STRIDE)]
    return out


def word_features(w: str, lexicon: set[str]) -> list[int]:
    """Hashed affixes, letter trigrams and, for pieces of the lexicon, the piece itself."""
    parts = ["b", "p" + w[:2], "p" + w[:3], "p" + w[:4], "s" + w[-2:], "s" + w[-3:], "s" + w[-4:]]
    parts += [w[i:i + 3] for i in range(len(w) - 2)]
    if w in lexicon:
        parts.append("w" + w)
    ids = [crc32(p.encode("utf-8", "replace")) % HASHED for p in parts]
    return (ids + [HASHED] * PER_WORD)[:PER_WORD]


def forward_backward(scores: list[np.ndarray], moves: np.ndarray,
                     count_changes: bool = True) -> tuple[list[np.ndarray], np.ndarray]:
    """Label probabilities of every word, and expected label changes over all sequences
    (zeros unless `count_changes`).

    Sequences run side by side, longest first, so each step is one array operation.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    at = np.concatenate([[0], np.cumsum(active)])
    labels = len(moves)
    flat = np.zeros((int(at[-1]), labels))
    places = [at[:n] + k for k, n in enumerate(lengths)]
    for k, i in enumerate(order):
        flat[places[k]] = np.exp(scores[i] - scores[i].max(1, keepdims=True))
    change = np.exp(moves)
    ahead = np.zeros_like(flat)
    for t in range(steps):
        a = flat[at[t]:at[t + 1]]
        if t:
            a = a * (ahead[at[t - 1]:at[t - 1] + active[t]] @ change)
        ahead[at[t]:at[t + 1]] = a / a.sum(1, keepdims=True)
    behind = np.ones_like(flat)
    for t in reversed(range(steps - 1)):
        right = flat[at[t + 1]:at[t + 2]] * behind[at[t + 1]:at[t + 2]]
        b = right @ change.T
        behind[at[t]:at[t] + len(b)] = b / b.sum(1, keepdims=True)
    probability = ahead * behind
    probability /= probability.sum(1, keepdims=True)
    expected = np.zeros_like(moves)
    if count_changes and steps > 1:
        right = (flat * behind)[at[1]:]
        left = ahead[np.arange(at[1], at[-1]) - np.repeat(active[:-1], active[1:])]
        total = ((left @ change) * right).sum(1, keepdims=True)
        expected = (left / total).T @ right * change
    out = [None] * len(scores)
    for k, i in enumerate(order):
        out[i] = probability[places[k]]
    return out, expected


@dataclass
class Field:
    """Learned weights of features and label changes, with a cache of word scores."""
    labels: list[str]
    lexicon: set[str]
    weights: np.ndarray
    moves: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    known: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        if self.known is None or len(self.rows) > CACHED_WORDS:
            self.rows, self.known = {}, np.zeros((0, len(self.labels)))
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            found = self.weights[np.array([word_features(w, self.lexicon) for w in new])].sum(1)
            self.rows.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.known = np.concatenate([self.known, found])
        return self.known[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def fit(texts: list[tuple[str, str]], epochs: int = 4, seed: int = 3) -> Field:
    """Learn from texts of one language each, cut into pieces and joined to code-switched sequences."""
    rng = np.random.default_rng(seed)
    labels = sorted({lang for _, lang in texts})
    pieces = []
    counts = Counter()
    for text, lang in texts:
        words = word_pieces(text)
        counts.update(set(words))
        while words:
            n = int(rng.integers(3, 40))
            pieces.append((words[:n], labels.index(lang)))
            words = words[n:]
    lexicon = {w for w, n in counts.items() if n >= 5}
    model = Field(labels, lexicon, np.zeros((HASHED + 1, len(labels))), np.zeros((len(labels),) * 2))
    ids = {w: word_features(w, lexicon) for w in {w for words, _ in pieces for w in words}}
    for epoch in range(epochs):
        order = rng.permutation(len(pieces))
        rate = 0.3 / (1 + epoch)
        for start in range(0, len(order), 256):
            batch = [pieces[i] for i in order[start:start + 256]]
            joined = [batch[i:i + 4] for i in range(0, len(batch), 4)]
            found = [np.array([ids[w] for words, _ in group for w in words]) for group in joined]
            truth = [np.concatenate([np.full(len(words), y) for words, y in group]) for group in joined]
            chance, moved = forward_backward([model.weights[f].sum(1) for f in found], model.moves)
            error = np.concatenate([np.eye(len(labels))[y] - p for y, p in zip(truth, chance)])
            np.add.at(model.weights, np.concatenate(found), rate * error[:, None, :] / PER_WORD)
            model.weights[HASHED] = 0
            for y in truth:
                np.add.at(moved, (y[:-1], y[1:]), -1)
            model.moves -= rate * moved / sum(map(len, truth))
    return model


def predict_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                      train: Column | None = None, texts_per_language: int = 300) -> DataFrame:
    """doc_id, lang_pred and score for every row of `docs`.

    About `texts_per_language` whole texts of each language, drawn by a hash among the rows where
    `train` holds and the language is known, teach the field. A document's language is the one
    most of its words are expected to have, its score their share. Words of more than eight letters
    count once for each of their pieces, so text without spaces weighs by its length.

    Texts that are null or have no letter are `und` with score 0, as is everything when no text
    has a known language. Repeated rows are labelled alike; an empty table gives an empty result.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known if train is None else known.where(train)
    drawn = F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(1_000_000))
    shares = {r[0]: texts_per_language / r[1] for r in known.groupBy(lang_col).count().collect()}
    taken = F.lit(False)
    for lang, share in shares.items():
        taken |= (F.col(lang_col) == lang) & (drawn < int(1_000_000 * min(1.0, share)))
    sample = known.where(taken).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).collect()
    model = fit(sorted((r.text, r.lang) for r in sample if r.text.strip()))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ddl = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = word_pieces(text) if text and any(map(str.isalpha, text)) else []
                held.append((doc_id, own))
                words += len(own)
                if words > BATCH_WORDS:
                    yield record_batch(labelled(held), schema)
                    held, words = [], 0
        if held:
            yield record_batch(labelled(held), schema)

    def labelled(held: list[tuple]) -> list[tuple]:
        field = shared.value
        texts = [i for i, (_, words) in enumerate(held) if words and field.labels]
        out = [(doc_id, "und", 0.0) for doc_id, _ in held]
        if not texts:
            return out
        scores = field.word_scores([w for i in texts for w in held[i][1]])
        ends = np.cumsum([len(held[i][1]) for i in texts])
        chance, _ = forward_backward(np.split(scores, ends[:-1]), field.moves, count_changes=False)
        for i, p in zip(texts, chance):
            share = p.mean(0)
            out[i] = held[i][0], field.labels[int(share.argmax())], float(min(share.max(), 1.0))
        return out
    return rows.mapInArrow(run, ddl)
