"""Removal of repeated word passages with suffix automata of the passages seen before."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm.repeats import Units, keyed, removal_masks, repeated_windows, with_ranges
from geoledger.llm.words import WORD_PATTERN, map_rows


class SuffixAutomaton:
    """All word sequences of the passages added so far, each state a set of equal continuations."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def add(self, words: list[bytes]) -> None:
        """Add one passage; sequences never run from one passage into another."""
        last = 0
        for w in words:
            last = self._extend(last, w)

    def _split(self, p: int, q: int, w: bytes) -> int:
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, w: bytes) -> int:
        q = self.next[last].get(w)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, q, w)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, w)
        return new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """Matching statistics: after each word, the length of the longest known sequence ending there."""
        state = length = 0
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state, length = self.next[state][w], length + 1
            yield length


def seen_before(fragments: Iterator[tuple], units: Units) -> Iterator[tuple]:
    """Windows that an earlier fragment of the same shard holds, found by matching statistics."""
    current, automaton, known, waiting, place_before = None, None, set(), None, None
    for shard, place, content in fragments:
        if shard != current:
            current, automaton, known, waiting, place_before = shard, None, set(), None, None
        if place == place_before:
            continue
        place_before = place
        words = units.content(content)
        if content in known:
            yield place, 0, len(words) - units.size + 1
            continue
        known.add(content)
        if automaton is None and waiting is not None:
            automaton = SuffixAutomaton()
            automaton.add(waiting)
        if automaton is not None:
            hit = np.fromiter(automaton.matches(words), np.int64, len(words))[units.size - 1:] >= units.size
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
            for first, end in edges.reshape(-1, 2).tolist():
                yield place, first, end - first
            automaton.add(words)
        waiting = words


def cut_words(text: str, gone: np.ndarray) -> str:
    """The text without the words marked in `gone`, the white space after them included."""
    kept, end = [], 0
    spans = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    for first, after in edges.reshape(-1, 2).tolist():
        kept.append(text[end:spans[first][0]])
        end = spans[after][0] if after < len(spans) else len(text)
    return "".join([*kept, text[end:]])


def without_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """`docs` with repeated passages cut from `text`, the layout of the rest unchanged.

    `n_chars`, where there is such a column, follows the new text. Documents that consist of
    repeated passages only stay, with an empty text.
    """
    units = _units(min_words)
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy"), "text", rest.alias("rest"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = repeated_windows(keyed(docs, "doc_id", "text"), units, id_type, seen_before)

    def cut(doc_id, copy, text, rest, ranges):
        if not ranges:
            return text, rest
        return cut_words(text, removal_masks(len(units.split(text)), min_words, ranges)), rest
    out = map_rows(with_ranges(rows, found), cut,
                   f"text string, rest {rows.schema['rest'].dataType.simpleString()}").select("text", "rest.*")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def _units(min_words: int) -> Units:
    return Units(min_words, max(2, min_words * 2 // 5))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 20) -> DataFrame:
    """doc_id, copy, n_words, n_removed and kept_text for every row of `docs`.

    A word goes when it lies in a run of `min_words` words that also starts earlier: in a document
    of smaller id, or further up in the same one. Runs are judged on the input. Kept words are
    joined by one space. Passages that may be known are brought to the shard of those they may
    equal, whose suffix automaton grows document by document; sending every automaton to every
    document would take work that grows with the square of the corpus.

    Null and empty texts have no words. Rows that agree in id and text are one document and come
    out alike. Null ids sort first. An empty table gives an empty result.
    """
    units = _units(min_words)
    rows = keyed(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = repeated_windows(rows, units, id_type, seen_before)

    def cut(doc_id, copy, text, ranges):
        words = units.split(text)
        gone = removal_masks(len(words), min_words, ranges)
        kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
        return doc_id, copy, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")
    return map_rows(with_ranges(rows, found), cut,
                    f"doc_id {id_type}, copy long, n_words long, n_removed long, kept_text string")
