"""Synthetic raw occurrence tables of any size, generated on the executors.

Every value is drawn from a hash of (seed, field, row number), so the same seed and size give
the same rows however the work is partitioned, and no state passes through the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.geometry import ring_mean_point

# Default categories of generated reports.
DEFAULT_CATEGORIES = ("Furto", "Roubo", "Acidente", "Iluminação pública", "Buraco na via", "Ocorrência ambiental")
# Words that generated descriptions are drawn from.
DESCRIPTION_WORDS = (
    "morador", "relata", "problema", "na", "rua", "desde", "ontem", "perto", "da", "escola", "praça",
    "esquina", "avenida", "noite", "manhã", "situação", "piorou", "pede", "providência", "urgente",
    "vizinhos", "reclamam", "local", "movimentado", "próximo", "ao", "mercado", "ponto", "de", "ônibus",
)
DESCRIPTION_LENGTH = 8
JITTER_DEG = 0.08
DAYS = 731


def _u(seed: int, tag: int, n: Column) -> Column:
    """Uniform draw in [0, 1) from (seed, field tag, row number)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), n), F.lit(1 << 53)).cast("double") / float(1 << 53)


def municipality_anchors(municipality: DataFrame) -> DataFrame:
    """Municipalities numbered 0..m-1 by id, with the mean of the distinct points of the first
    polygon's outer ring as anchor."""
    ring = F.array_distinct(F.try_element_at(F.try_element_at("geom", F.lit(1)), F.lit(1)))
    closed = F.concat(ring, F.slice(ring, 1, 1))
    m = municipality.select("id", "city_name", "state_code", ring_mean_point(closed).alias("anchor"))
    # The municipality list is small by nature; numbering it in one ordered window is cheap.
    numbered = F.row_number().over(Window.orderBy("id")).cast("long") - 1
    return m.select(numbered.alias("_k"), "city_name", "state_code", "anchor")


def generate(spark: SparkSession, municipality: DataFrame, n: int = 50_000, seed: int = 0,
             end_date: date = date(2024, 12, 31), categories: tuple[str, ...] = DEFAULT_CATEGORIES) -> DataFrame:
    """n generated rows (ids 1..n) plus four planted defective rows, all columns text.

    Rows meet their municipality in an ordinary join, so a list of any size works; Spark broadcasts
    a small one by itself.
    """
    anchors = municipality_anchors(municipality)
    m = anchors.count()
    if m == 0:
        raise ValueError("no municipalities to draw from")
    body = _draw(spark.range(1, n + 1), anchors, m, seed, end_date, categories)
    # The planted rows copy row 1; it is drawn again from a one-row range instead of being
    # filtered out of the generated table, which would generate every row a second time.
    first = _draw(spark.range(1, 2), anchors, m, seed, end_date, categories)
    return body.unionByName(planted_defects(first, n))


def _draw(ids: DataFrame, anchors: DataFrame, m: int, seed: int, end_date: date,
          categories: tuple[str, ...]) -> DataFrame:
    """Generated text rows for the row numbers in `ids` (column `id`)."""
    rows = ids.withColumnRenamed("id", "_n")
    rows = rows.withColumn("_k", F.floor(_u(seed, 1, F.col("_n")) * m).cast("long"))
    rows = rows.join(anchors, "_k")
    lat = F.col("anchor.y") + (_u(seed, 2, F.col("_n")) * 2 - 1) * JITTER_DEG
    lon = F.col("anchor.x") + (_u(seed, 3, F.col("_n")) * 2 - 1) * JITTER_DEG
    day = F.date_sub(F.lit(end_date), F.floor(_u(seed, 4, F.col("_n")) * DAYS).cast("int"))
    cats = F.array(*[F.lit(c) for c in categories])
    cat = F.element_at(cats, (F.floor(_u(seed, 5, F.col("_n")) * len(categories)) + 1).cast("int"))
    words = F.array(*[F.lit(w) for w in DESCRIPTION_WORDS])
    desc = F.concat_ws(" ", *[F.element_at(words, (F.floor(_u(seed, 10 + i, F.col("_n")) * len(DESCRIPTION_WORDS))
                                                   + 1).cast("int")) for i in range(DESCRIPTION_LENGTH)])
    return rows.select(
        F.col("_n").cast("string").alias("id"), F.date_format(day, "yyyy-MM-dd").alias("occurrence_date"),
        cat.alias("category"), desc.alias("description"), "city_name", "state_code",
        F.format_string("%.6f", lat).alias("latitude"), F.format_string("%.6f", lon).alias("longitude"))


def planted_defects(first: DataFrame, n: int) -> DataFrame:
    """Rows n+1..n+4: copies of generated row 1 with one defect each (a word as date, an empty
    category, a missing latitude, a point far outside the country)."""
    variants = F.explode(F.array(*[F.lit(i) for i in range(1, 5)])).alias("_d")
    d = F.col("_d")
    return first.select(variants, *first.columns).select(
        (F.lit(n) + d).cast("string").alias("id"),
        F.when(d == 1, F.lit("data_invalida")).otherwise(F.col("occurrence_date")).alias("occurrence_date"),
        F.when(d == 2, F.lit("")).otherwise(F.col("category")).alias("category"),
        "description", "city_name", "state_code",
        F.when(d == 3, F.lit(None).cast("string")).when(d == 4, F.lit("80.0")).otherwise(F.col("latitude"))
        .alias("latitude"),
        F.when(d == 4, F.lit("120.0")).otherwise(F.col("longitude")).alias("longitude"))
