"""Quality rules with thresholds learned per language and source from mergeable sketches."""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.words import covered, map_rows, materialize, split_words, window_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_stutters long"
#: Documents that the limits of the whole language count for beside a group's own.
LANGUAGE_WEIGHT = 10

#: Measured shares whose high values mark junk, and the smallest spread a limit allows for.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.5),
    "stutter_share": ("n_stutters / greatest(n_words, 1)", 0.02),
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 8-word windows, and
    words equal to the one before."""
    words = split_words(text)
    if not words:
        return 0, 0, 0, 0, 0, 0
    seen: set[str] = set()
    dup_lines = 0
    if "\n" in text:
        for line in text.split("\n"):
            if line in seen:
                dup_lines += 1
            elif line.strip(WHITE_SPACE):
                seen.add(line)
    repeated = 0
    if len(words) > REPEAT_WINDOW:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        _, which, times = np.unique(window_hashes(h, REPEAT_WINDOW), return_inverse=True,
                                    return_counts=True)
        if len(times) < len(which):
            repeated = int(covered(times[which] > 1, REPEAT_WINDOW, len(words)).sum())
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            dup_lines, repeated, sum(map(eq, words, words[1:])))


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))


def adaptive_limits(measured: DataFrame, spreads: float) -> DataFrame:
    """One row per language and source with an upper limit for each measure.

    Each group's values are summarised in KLL quantile sketches, built per task and merged in the
    shuffle, so a source holding most rows costs no more than any other. A limit lies `spreads`
    interquartile ranges above the third quartile. The range counts as no smaller than the
    measure's own least spread, so that even, clean sources keep all their documents. In a group of
    few documents junk could set its own limit. So each limit is a geometric mean of the group's own, weighted by
    its documents, and that of its language, which counts for `LANGUAGE_WEIGHT` documents.
    """
    def limits(*group: str) -> DataFrame:
        sketches = measured.groupBy(*group).agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
        found = []
        for m, (_, least) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            found.append((high + spreads * F.greatest(high - low, F.lit(least))).alias(f"{m}_limit"))
        return sketches.select(*group, "n", *found)
    own = limits("lang", "source")
    whole = limits("lang").drop("n").withColumnsRenamed({c: f"{c}_whole" for c in ["lang", *(f"{m}_limit" for m in MEASURES)]})
    share = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    return own.join(whole, F.col("lang").eqNullSafe(F.col("lang_whole"))).select("lang", "source", *[
        (F.pow(f"{m}_limit", share) * F.pow(f"{m}_limit_whole", 1 - share)).alias(f"{m}_limit") for m in MEASURES])


def measure(rows: DataFrame) -> DataFrame:
    """Rows of (row, lang, source, text) with their counts, verdict of the base rules and measures."""
    fields = rows.schema["row"].dataType.simpleString()
    counted = map_rows(rows, lambda row, lang, source, text: (row, lang, source, *text_counts(text)),
                       f"row {fields}, lang string, source string, {COUNTS}")
    return (counted.withColumn("base_failed", base_failed())
            .withColumns({m: F.expr(e) for m, (e, _) in MEASURES.items()}))


def verdict(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """`measured` with the limits of its language and source and the column `kept`."""
    limits = limits.withColumnsRenamed({"lang": "lang_", "source": "source_"})
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m) <= F.col(f"{m}_limit"), F.lit(True))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("lang_"))
                          & F.col("source").eqNullSafe(F.col("source_")), "left")
            .withColumn("kept", ~F.col("base_failed") & within)
            .drop("lang_", "source_"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source", spreads: float = 3.0) -> DataFrame:
    """Counts, `base_failed` and `kept` for every row of `docs`.

    A document is kept when it passes the base rules and none of its measures exceeds the limit of
    its language and source, which leans on the whole language where the source has few documents.
    Documents that fail the base rules do not influence the limits. Null languages and sources form
    groups of their own; null and empty texts have no words and fail.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    measured = materialize(measure(docs.select(
        F.struct(F.col(id_col).alias("doc_id")).alias("row"), F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))), "quality-counts")
    limits = adaptive_limits(measured.where(~F.col("base_failed")), spreads)
    return verdict(measured, limits).select("row.doc_id", "*").drop("row")


def keep_good(docs: DataFrame, spreads: float = 3.0) -> DataFrame:
    """The rows of `docs` (text, lang, source and any others) that `judge` keeps, unchanged."""
    parts = [F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text"]
    counts = materialize(measure(docs.select(F.struct(F.lit(1).alias("one")).alias("row"), *parts)).drop("row"),
                         "quality-counts")
    limits = adaptive_limits(counts.where(~F.col("base_failed")), spreads)
    return verdict(measure(docs.select(F.struct("*").alias("row"), *parts)), limits).where("kept").select("row.*")
