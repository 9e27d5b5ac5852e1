"""Small made-up corpora for the text operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, u long"


def prose(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n)]
    return " ".join(w + ("\n" if rng.random() < 0.05 else "") for w in words)


def rows(seed: int = 1, n: int = 60, words: int = 90) -> list[tuple]:
    """Invented texts with copies, near copies, a shared passage, nulls, empty and very long texts."""
    rng = random.Random(seed)
    passage = prose(rng, 40)
    texts = [prose(rng, rng.randint(1, 2 * words)) for _ in range(n)]
    texts[5] = texts[6] = texts[3]
    texts[8] = texts[7] + " tail"
    texts[11] = prose(rng, 10) + " " + passage + " " + prose(rng, 9)
    texts[12] = passage + "  " + prose(rng, 30) + "\t" + passage
    texts[14] = "x " * 300
    texts[15] = "ABC abc déf 中文 \U0001f600 '' \x1c \r\n <|endoftext|> end "
    texts[16] = prose(rng, 20_000)
    texts[17:22] = [None, "", " \n\t", "one", "Z" * 3000]
    out = [(i * 3, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", 1, "r", i)
           for i, t in enumerate(texts)]
    return out


def frame(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Documents with extra columns whose names could clash with inner ones."""
    return spark.createDataFrame(data, SCHEMA)
