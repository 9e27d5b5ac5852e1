"""Summaries of the stored occurrences table: the four views and related breakdowns.

All of them aggregate first (partial aggregation before the shuffle), so a city holding a large
share of the rows costs one pre-aggregated row per task, never one task holding its rows.
Windows only ever run over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.functions.geometry import make_point
from geoledger.functions.text import html_escape


def _n() -> Column:
    return F.count(F.lit(1))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, exact, rounded to 2 decimals with halves away from zero, as decimal(5,2).

    Integer arithmetic keeps it exact: round(10000 * p / w) = floor((20000 * p + w) / (2 * w)).
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    hundredths = F.floor((p * 20000 + w) / (w * 2)).cast("decimal(20,0)")
    return (hundredths / 100).cast("decimal(5,2)")


def occurrences_by_city(store: DataFrame) -> DataFrame:
    """Per (city_name, state_code): total, first and last date, and the planar centroid."""
    agg = store.groupBy("city_name", "state_code").agg(
        _n().alias("total_occurrences"),
        F.min("occurrence_date").alias("first_occurrence_date"),
        F.max("occurrence_date").alias("last_occurrence_date"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    return (agg.withColumn("geom", make_point("longitude", "latitude"))
            .orderBy(F.desc("total_occurrences"), F.asc_nulls_last("city_name"), F.asc_nulls_last("state_code")))


def occurrences_by_category(store: DataFrame) -> DataFrame:
    """Per category: total and its percentage of all rows."""
    agg = store.groupBy("category").agg(_n().alias("total_occurrences"))
    total = agg.agg(F.sum("total_occurrences")).scalar()
    return (agg.withColumn("percentage", percent_of(F.col("total_occurrences"), total))
            .orderBy(F.desc("total_occurrences"), F.asc_nulls_last("category")))


def daily_occurrences(store: DataFrame) -> DataFrame:
    """Rows per occurrence date; days without rows are absent."""
    return (store.groupBy("occurrence_date").agg(_n().alias("total_occurrences"))
            .orderBy(F.asc_nulls_last("occurrence_date")))


def city_category_ranking(store: DataFrame) -> DataFrame:
    """Rows per (city_name, state_code, category), largest first."""
    return (store.groupBy("city_name", "state_code", "category").agg(_n().alias("total_occurrences"))
            .orderBy(F.desc("total_occurrences"), F.asc_nulls_last("city_name"),
                     F.asc_nulls_last("state_code"), F.asc_nulls_last("category")))


def map_center(store: DataFrame) -> DataFrame:
    """One row: mean latitude and longitude over all rows (NULL when empty) and the row count."""
    return store.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                     _n().alias("rows"))


def heat_points(store: DataFrame) -> DataFrame:
    """Every point with both coordinates, repeats kept."""
    return store.select("latitude", "longitude").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def city_markers(store: DataFrame) -> DataFrame:
    """One marker per city at its centroid, with popup and tooltip text."""
    by_city = occurrences_by_city(store)
    t, s = html_escape("city_name"), html_escape("state_code")
    n = F.col("total_occurrences").cast("string")
    return by_city.select(
        "city_name", "state_code", "total_occurrences", "latitude", "longitude",
        F.concat(F.lit("<b>Cidade:</b> "), t, F.lit("/"), s, F.lit("<br><b>Total de ocorrências:</b> "), n)
        .alias("popup"),
        F.concat(t, F.lit(": "), n, F.lit(" ocorrências")).alias("tooltip"),
    )


def category_share_by_city(store: DataFrame) -> DataFrame:
    """Each category's share of its city's rows."""
    agg = store.groupBy("city_name", "state_code", "category").agg(_n().alias("total_occurrences"))
    city = Window.partitionBy("city_name", "state_code")
    return (agg.withColumn("city_total", F.sum("total_occurrences").over(city))
            .withColumn("share", percent_of("total_occurrences", "city_total")))


def city_category_rollup(store: DataFrame) -> DataFrame:
    """Counts by (state, city, category), (state, city), (state) and overall, told apart by level."""
    agg = store.rollup("state_code", "city_name", "category").agg(
        _n().alias("total_occurrences"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "category").when(F.col("_gid") == 1, "city")
             .when(F.col("_gid") == 3, "state").otherwise("total"))
    return agg.select(level.alias("level"), "state_code", "city_name", "category", "total_occurrences")


def top_categories_per_city(store: DataFrame, top: int = 3) -> DataFrame:
    """Categories ranked by count within each city; rank <= top, ties kept."""
    agg = store.groupBy("city_name", "state_code", "category").agg(_n().alias("total_occurrences"))
    w = Window.partitionBy("city_name", "state_code").orderBy(F.desc("total_occurrences"))
    return agg.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)


# --- DuckDB statements of the results over `occurrence_store` ---------------------------------------

def _pct_sql(part: str, whole: str) -> str:
    return f"CAST(((({part}) * 20000 + ({whole})) // (2 * ({whole}))) / 100 AS DECIMAL(5,2))"


OCCURRENCES_BY_CITY_SQL = """
SELECT city_name, state_code, COUNT(*) AS total_occurrences,
  MIN(occurrence_date) AS first_occurrence_date, MAX(occurrence_date) AS last_occurrence_date,
  AVG(latitude) AS latitude, AVG(longitude) AS longitude,
  {'x': AVG(longitude), 'y': AVG(latitude)} AS geom
FROM occurrence_store GROUP BY city_name, state_code
ORDER BY total_occurrences DESC, city_name NULLS LAST, state_code NULLS LAST
"""

OCCURRENCES_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS total_occurrences,
  {_pct_sql('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS percentage
FROM occurrence_store GROUP BY category ORDER BY total_occurrences DESC, category
"""

DAILY_OCCURRENCES_SQL = """
SELECT occurrence_date, COUNT(*) AS total_occurrences FROM occurrence_store
GROUP BY occurrence_date ORDER BY occurrence_date NULLS LAST
"""

CITY_CATEGORY_RANKING_SQL = """
SELECT city_name, state_code, category, COUNT(*) AS total_occurrences FROM occurrence_store
GROUP BY city_name, state_code, category
ORDER BY total_occurrences DESC, city_name NULLS LAST, state_code NULLS LAST, category NULLS LAST
"""

MAP_CENTER_SQL = """
SELECT AVG(latitude) AS latitude, AVG(longitude) AS longitude, COUNT(*) AS rows FROM occurrence_store
"""

HEAT_POINTS_SQL = """
SELECT latitude, longitude FROM occurrence_store WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

_ESC = ("replace(replace(replace(replace(replace(coalesce({c}, ''), '&', '&amp;'), '<', '&lt;'), "
        "'>', '&gt;'), '\"', '&quot;'), '''', '&#x27;')")

CITY_MARKERS_SQL = f"""
SELECT city_name, state_code, COUNT(*) AS total_occurrences, AVG(latitude) AS latitude,
  AVG(longitude) AS longitude,
  '<b>Cidade:</b> ' || {_ESC.format(c='city_name')} || '/' || {_ESC.format(c='state_code')}
    || '<br><b>Total de ocorrências:</b> ' || CAST(COUNT(*) AS VARCHAR) AS popup,
  {_ESC.format(c='city_name')} || ': ' || CAST(COUNT(*) AS VARCHAR) || ' ocorrências' AS tooltip
FROM occurrence_store GROUP BY city_name, state_code
"""

CATEGORY_SHARE_BY_CITY_SQL = f"""
SELECT city_name, state_code, category, COUNT(*) AS total_occurrences,
  SUM(COUNT(*)) OVER (PARTITION BY city_name, state_code) AS city_total,
  {_pct_sql('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY city_name, state_code)')} AS share
FROM occurrence_store GROUP BY city_name, state_code, category
"""

CITY_CATEGORY_ROLLUP_SQL = """
SELECT CASE grouping(state_code, city_name, category) WHEN 0 THEN 'category' WHEN 1 THEN 'city'
         WHEN 3 THEN 'state' ELSE 'total' END AS level,
  state_code, city_name, category, COUNT(*) AS total_occurrences
FROM occurrence_store GROUP BY ROLLUP (state_code, city_name, category)
"""

TOP_CATEGORIES_PER_CITY_SQL = """
SELECT * FROM (
  SELECT city_name, state_code, category, COUNT(*) AS total_occurrences,
    CAST(rank() OVER (PARTITION BY city_name, state_code ORDER BY COUNT(*) DESC) AS INT) AS rank
  FROM occurrence_store GROUP BY city_name, state_code, category) WHERE rank <= 3
"""
