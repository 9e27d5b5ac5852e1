"""Quality scores learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.llm.quality_rules import text_counts
from geoledger.llm.words import arrow_schema, map_rows, materialize, split_words

FEATURES = 13
COLUMNS = [f"x{i}" for i in range(FEATURES)]


def features(text: str | None) -> list[float]:
    """What a text looks like, whatever its language: shares of symbols, capitals, repeats and so on."""
    n, chars, symbols, dup_lines, repeated, _ = text_counts(text)
    if not n:
        return [0.0] * FEATURES
    words = split_words(text)
    lines = text.count("\n") + 1
    capitals = sum(map(str.isupper, text))
    digits = sum(map(text.count, "0123456789"))
    twice = sum(a == b for a, b in zip(words, words[1:]))
    marks = sum(map(text.count, "!?|"))
    sample = np.array([symbols, capitals, digits, marks, chars - len("".join(filter(str.isalpha, text)))]) / chars
    return [*np.sqrt(sample).tolist(), float(np.log(n)), min(chars / n, 30.0) / 5, dup_lines / lines, repeated / n,
            twice / n, len(set(words)) / n, float(n < 5), np.log(n / lines)]


def summed(rows: DataFrame, of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Key and sums of what `of` makes of the labels and features (a 1 before them) of each batch, added up by key."""
    names = ["key", "n", *COLUMNS]
    ddl = ", ".join(f"{c} double" for c in names)
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                keys, sums = of(y, np.column_stack([np.ones(len(y)), *x]))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in (keys, *sums.T)], schema=schema)
    found = rows.select("y", *COLUMNS).mapInArrow(run, ddl).groupBy("key").agg(*[F.sum(c) for c in names[1:]])
    return np.array(found.sort("key").collect(), float).reshape(-1, len(names))


def products(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature times all features, bad rows before good ones."""
    return np.arange(2 * x.shape[1]), np.concatenate([x[y == kind].T @ x[y == kind] for kind in (0, 1)])


def by_score(weights: np.ndarray) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Rows of one label whose scores are nearly equal: within 0.01 near 0, within a hundredth further out."""
    def run(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(2 * np.round(100 * np.arcsinh(x @ weights)) + y, return_inverse=True)
        sums = np.zeros((len(keys), x.shape[1]))
        np.add.at(sums, at, x)
        return keys, sums
    return run


def fit_preferences(rows: DataFrame, steps: int = 40, decay: float = 1e-4) -> np.ndarray:
    """A constant and weights under which good rows (y = 1) outscore bad ones, by logistic loss on all pairs of the two.

    The loss of a pair depends only on its two scores. So each step sums up the rows whose scores are nearly
    equal and compares these sums; no pair is left out. Only the sums, at most some thousand, reach the driver.
    """
    squares = summed(rows, products)[:, 1:].reshape(-1, FEATURES + 1, FEATURES + 1)
    w = best = np.zeros(FEATURES + 1)
    if not len(squares) or not squares[:, 0, 0].all():
        return w
    bad_rows, good_rows = squares[:, 0, 0]
    pairs, least, step = bad_rows * good_rows, np.inf, w
    # Features are compared by their distance from the mean in standard deviations.
    total = squares.sum(0) / (bad_rows + good_rows)
    scale = np.diag([1, *1 / (np.sqrt(np.maximum(total.diagonal() - total[0] ** 2, 0)[1:]) + 1e-6)])
    scale[0, 1:] = -total[0, 1:] * scale.diagonal()[1:]
    squares = scale.T @ squares @ scale
    for _ in range(steps):
        sums = summed(rows, by_score(scale @ w))
        bad, good = (sums[sums[:, 0] % 2 == kind, 1:] @ scale for kind in (0, 1))
        ahead = (good @ w / good[:, 0])[:, None] - bad @ w / bad[:, 0]
        loss = good[:, 0] @ np.logaddexp(0, -ahead) @ bad[:, 0] / pairs + decay / 2 * w @ w
        if loss > least:
            step = step / 2
            if np.abs(step).max() < 1e-4:
                break
            w = best + step
            continue
        best, least = w, loss
        wrong = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
        slope = (good[:, 0] @ wrong @ bad - wrong @ bad[:, 0] @ good) / pairs + decay * w
        bend = wrong * (1 - wrong)
        curve = -good.T @ bend @ bad
        curve += curve.T
        for part, square, weight in ((good, squares[1], bend @ bad[:, 0]), (bad, squares[0], good[:, 0] @ bend)):
            between = part.T / part[:, 0]
            curve += between * weight @ part + (square - between @ part) * (weight @ part[:, 0] / part[:, 0].sum())
        step = np.append(0, -np.linalg.solve((curve / pairs + decay * np.eye(FEATURES + 1))[1:, 1:], slope[1:]))
        if -slope @ step < 1e-7:
            break
        w = best + step
    return scale @ best


def weighted(weights: np.ndarray) -> Column:
    return sum((F.col(c) * float(v) for c, v in zip(COLUMNS, weights[1:])), F.lit(float(weights[0])))


def score_quantile(scores: DataFrame, share: float) -> float:
    """The exact quantile of column `score`; only rows of the bins around it are put in order."""
    near = F.round(F.asinh("score") * 100)
    bins = sorted(scores.groupBy(near).count().collect())
    ends = np.cumsum([n for _, n in bins])
    place = share * (ends[-1] - 1)
    first, last = np.searchsorted(ends, [np.floor(place), np.ceil(place)], side="right")
    before = ends[first - 1] if first else 0
    inside = scores.where(near.between(bins[first][0], bins[last][0]))
    within = (place - before) / max(ends[last] - before - 1, 1)
    return inside.agg(F.percentile("score", F.lit(float(within)))).first()[0]


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", train: Column | None = None, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= `threshold`) for every row of `docs`.

    All labelled rows where `train` holds are compared in pairs of a good and a bad document. The cut
    lies at the quantile of their learned scores that leaves as large a share below it as is labelled
    bad; scores are shifted so that it falls on `threshold`.

    Null and empty texts have all features zero. Null labels and ids teach nothing. Without both
    kinds of labels every score is the same. Repeated rows score alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    measured = materialize(map_rows(rows, lambda i, text: (i, *features(text)),
                                    f"doc_id {id_type}, {', '.join(f'{c} double' for c in COLUMNS)}"), "features")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y")).where("y IN (0, 1)")
    known = known if train is None else known.where(train)
    labelled = materialize(measured.join(known, "doc_id").select("y", *COLUMNS), "labelled")
    bad = labelled.agg(F.avg(1 - F.col("y"))).first()[0]
    w = fit_preferences(labelled)
    cut = 0.0 if bad is None else score_quantile(labelled.select(weighted(w).alias("score")), bad)
    score = 1 / (1 + F.exp(-(weighted(w) - cut + float(np.log(threshold / (1 - threshold))))))
    return measured.select("doc_id", score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
