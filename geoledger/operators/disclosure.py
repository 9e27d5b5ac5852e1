"""Open data that singles out no report: counts on the finest map cells that still hold several reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.operators.layers import _cell_sql, with_cells
from geoledger.session import materialize

GROUP = ["cx", "cy", "category", "month"]


def published_counts(reports: DataFrame, k: int = 5, finest: int = 14, coarsest: int = 4, cell_px: int = 80) -> tuple[DataFrame, DataFrame]:
    """Published groups (zoom, cx, cy, category, month, reports), and what is left over after the coarsest zoom.

    Zooms are taken from finest to coarsest. A cell's reports of one category and month are published where
    at least `k` of them are left; the others move on to the next coarser cell. Reports without a date share a
    month of their own. What is left over has the same columns and is to be suppressed.

    Cells nest exactly, so reports are counted once at the finest zoom and only counts move on.
    """
    left = (with_cells(reports.withColumn("month", F.trunc("occurrence_date", "month")), finest, cell_px)
            .groupBy(*GROUP).agg(F.count("*").alias("reports")))
    published = []
    for zoom in range(finest, coarsest - 1, -1):
        counts = materialize(left, "open-data")
        published.append(counts.where(F.col("reports") >= k).select(F.lit(zoom).alias("zoom"), *GROUP, "reports"))
        rest = counts.where(F.col("reports") < k)
        left = (rest.withColumns({c: F.shiftright(c, 1) for c in ("cx", "cy")})
                .groupBy(*GROUP).agg(F.sum("reports").alias("reports")))
    return reduce(DataFrame.union, published), rest.select(F.lit(coarsest).alias("zoom"), *GROUP, "reports")


# --- DuckDB statement of the result over `occurrence_store` ------------------------------------------

def _published_sql(finest: int = 14, coarsest: int = 4) -> str:
    parts = ["WITH r14 AS (SELECT id, category, latitude, longitude, date_trunc('month', occurrence_date) AS month FROM occurrence_store)"]
    for zoom in range(finest, coarsest - 1, -1):
        parts.append(f"g{zoom} AS (SELECT *, COUNT(*) OVER (PARTITION BY cx, cy, category, month) AS n "
                     f"FROM (SELECT id, category, latitude, longitude, month, {_cell_sql(zoom, 80)} FROM r{zoom}))")
        parts.append(f"r{zoom - 1} AS (SELECT id, category, latitude, longitude, month FROM g{zoom} WHERE n < 5)")
    return ", ".join(parts) + " UNION ALL ".join(
        f" SELECT {zoom} AS zoom, cx, cy, category, CAST(month AS DATE) AS month, COUNT(*) AS reports FROM g{zoom} WHERE n >= 5 GROUP BY ALL"
        for zoom in range(finest, coarsest - 1, -1))


PUBLISHED_COUNTS_SQL = _published_sql()
