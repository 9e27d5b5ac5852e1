"""How the feed arrives: past daily loads replayed, reports still to come, and formats that change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoledger.functions.parse import id_key
from geoledger.functions.text import normalize_name
from geoledger.operators.validation import RECORD_COLUMNS, clean_rows, with_row_rules
from geoledger.session import materialize
from geoledger.sources import tables as TB


def _passing(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the four rules which look at one row, with their parsed values."""
    return with_row_rules(raw).where("not (_bad_date or _blank_category or _bad_coords or _outside)")


# --- daily loads -------------------------------------------------------------------------------------

def arrival_days(raw: DataFrame) -> DataFrame:
    """Per id key and day of receipt: rows. Null ids share a key of their own."""
    return (raw.select(id_key("id").alias("id_key"), F.to_date("received_at").alias("arrival_date"))
            .groupBy("id_key", "arrival_date").agg(F.count("*").alias("rows")))


def daily_changes(raw: DataFrame, days: DataFrame) -> DataFrame:
    """What a load at the end of each day adds to the clean table, and what it withdraws.

    One row per change: arrival_date, change (`added` or `withdrawn`), id_key and the clean row's columns.
    `days` are the `arrival_days` of `raw`. A row is clean while its id has come once, so only a key that came once
    on its first day adds a row, and the next day on which the key comes withdraws it.
    """
    by_day = Window.partitionBy("id_key").orderBy("arrival_date")
    alone = (days.withColumns({"place": F.row_number().over(by_day), "withdrawn": F.lead("arrival_date").over(by_day)})
             .where("place = 1 and rows = 1").select(F.col("id_key").alias("key"), F.col("arrival_date").alias("added"), "withdrawn"))
    rows = clean_rows(_passing(raw).withColumn("reason", F.lit("")), id_key("id").alias("id_key"),
                      F.to_date("received_at").alias("arrival_date"))
    kept = rows.join(alone, F.col("id_key").eqNullSafe(F.col("key")) & (F.col("arrival_date") == F.col("added")))
    changes = F.array(F.struct(F.col("added").alias("arrival_date"), F.lit("added").alias("change")),
                      F.struct(F.col("withdrawn").alias("arrival_date"), F.lit("withdrawn").alias("change")))
    content = [c for c in rows.columns if c != "arrival_date"]
    return kept.select(F.inline(changes), *content).where("arrival_date is not null")


def replay(spark: SparkSession, raw: DataFrame, name: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The tables `<name>_days` and `<name>_changes`, written under `root`; those that exist are used as they are.

    So a replay that was stopped goes on after the last table it finished. Take a new name for other input.
    Changes lie in order of their days, so a past table is restored from the files up to its day.
    """
    days, changes = f"{name}_days", f"{name}_changes"
    if not spark.catalog.tableExists(days):
        TB.replace(spark, days, arrival_days(raw), root)
    if not spark.catalog.tableExists(changes):
        found = daily_changes(raw, spark.table(days))
        TB.replace(spark, changes, found.repartitionByRange("arrival_date", "id_key").sortWithinPartitions("arrival_date"), root)
    return spark.table(days), spark.table(changes)


def clean_as_of(changes: DataFrame, day: str) -> DataFrame:
    """The clean table as the load at the end of `day` left it."""
    known = changes.where(F.col("arrival_date") <= F.lit(day).cast("date"))
    withdrawn = known.where("change = 'withdrawn'").select(F.col("id_key").alias("key"))
    return (known.where("change = 'added'").join(withdrawn, F.col("id_key").eqNullSafe(F.col("key")), "left_anti")
            .drop("arrival_date", "change", "id_key"))


def daily_loads(days: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day with rows: how many were received, added and withdrawn, and the clean rows after its load."""
    counts = (days.select("arrival_date", F.col("rows").alias("received"), F.lit(0).alias("added"), F.lit(0).alias("withdrawn"))
              .unionByName(changes.select("arrival_date", F.lit(0).alias("received"), (F.col("change") == "added").cast("int").alias("added"),
                                          (F.col("change") == "withdrawn").cast("int").alias("withdrawn")))
              .groupBy("arrival_date").agg(*[F.sum(c).alias(c) for c in ("received", "added", "withdrawn")]))
    so_far = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("clean_rows", F.sum(F.col("added") - F.col("withdrawn")).over(so_far))


# --- reports still to come ---------------------------------------------------------------------------

def nowcast_daily_counts(raw: DataFrame, as_of: str = "2024-12-31", days: int = 60) -> DataFrame:
    """Per city and each of the last `days` + 1 days up to `as_of`: reports received by then, and how many to expect.

    A city's reports grow from one day after their date to the next by a factor that its earlier dates show. The
    reported count is multiplied by the factors of the days still to come (chain ladder). final_reports tells how
    many reports did arrive within `days`, later than `as_of` or not.

    Copies of a record count once, on the day the first one came. Reports received before their date are left out.
    Only counts per city, age of the date and lag leave the first aggregation, both bounded by `days`.
    """
    reports = _passing(raw).groupBy(*RECORD_COLUMNS, "_date").agg(F.to_date(F.min("received_at")).alias("received"))
    age, lag = F.date_diff(F.lit(as_of).cast("date"), "_date"), F.date_diff("received", "_date")
    cells = materialize(
        reports.where(lag >= 0)
        .select(normalize_name("city_name").alias("city"), F.least(age, F.lit(days + 1)).alias("age"),
                F.least(lag, F.lit(days + 1)).alias("lag"), (lag <= age).alias("known"))
        .groupBy("city", "age", "lag").agg(F.count("*").alias("n"), F.max("known").alias("known")), "nowcast")

    dates = (cells.where("known").select("city").distinct()
             .select("city", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("age"), F.lit(True).alias("listed")))
    counts = cells.where(F.col("age").between(0, days)).select(
        "city", "age", F.when(F.col("lag") <= F.col("age"), F.col("n")).alias("reported"),
        F.when(F.col("lag") <= days, F.col("n")).alias("final_reports"))
    first, last = F.greatest("lag", F.lit(1)), F.least("age", F.lit(days))
    growth = (cells.where(first <= last).select("city", "lag", "n", F.explode(F.sequence(first, last)).alias("age"))
              .select("city", "age", F.col("n").alias("by_then"), F.when(F.col("lag") < F.col("age"), F.col("n")).alias("day_before")))
    table = (dates.unionByName(counts, allowMissingColumns=True).unionByName(growth, allowMissingColumns=True)
             .groupBy("city", "age").agg(F.max("listed").alias("listed"),
                                         *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reported", "final_reports", "by_then", "day_before")])
             .where("listed"))
    factor = F.when(F.col("day_before") > 0, F.col("by_then") / F.col("day_before")).otherwise(1.0)
    to_come = Window.partitionBy("city").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    return table.withColumn("factors", F.coalesce(F.product(factor).over(to_come), F.lit(1.0))).select(
        "city", F.date_sub(F.lit(as_of).cast("date"), F.col("age")).alias("occurrence_date"), "reported",
        (F.col("reported") * F.col("factors")).alias("expected"), "final_reports")


# --- formats -----------------------------------------------------------------------------------------

def written_format(text: str | Column) -> Column:
    """How a value is written: letters in a row as `a`, each digit as `9`, each white space as a space, the rest as it is."""
    for pattern, sign in ((r"\p{L}+", "a"), (r"\p{Nd}", "9"), (r"(?U)\s", " ")):
        text = F.regexp_replace(text, pattern, sign)
    return text


def feed_format_drift(raw: DataFrame, columns: tuple[str, ...] = tuple(c for c in RECORD_COLUMNS if c != "description")) -> DataFrame:
    """Per column and month of receipt: formats, those never seen before, and how far their shares moved.

    drift is half the sum of the changes in share since the latest earlier month, so 0 means the same mix and 1 no
    format in common; it is null in the first month. Null is a format of its own.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), written_format(c).alias("format")) for c in columns]))
    counts = (raw.select(F.trunc(F.to_date("received_at"), "month").alias("month"), values.alias("value"))
              .groupBy("value.column_name", "value.format", "month").agg(F.count("*").alias("n")))
    by_month = Window.partitionBy("column_name", "format").orderBy("month")
    counts = counts.withColumns({"seen_in": F.lag("month").over(by_month), "n_then": F.lag("n").over(by_month)})

    # Every row has a value in every column, so all columns share their months and totals.
    months = Window.orderBy("month")
    totals = (raw.groupBy(F.trunc(F.to_date("received_at"), "month").alias("month")).agg(F.count("*").alias("rows"))
              .withColumns({"month_before": F.lag("month").over(months), "rows_before": F.lag("rows").over(months)}))
    before = F.when(F.col("seen_in") == F.col("month_before"), F.col("n_then")).otherwise(0)
    moved = F.sum(F.abs(F.col("n") / F.col("rows") - F.col("before") / F.col("rows_before")))
    gone = (F.col("rows_before") - F.sum("before")) / F.col("rows_before")
    is_new = F.col("seen_in").isNull()
    return (counts.join(F.broadcast(totals), "month").withColumn("before", before)
            .groupBy("column_name", "month", "rows", "rows_before")
            .agg(F.count("*").alias("formats"), F.count_if(is_new).alias("new_formats"),
                 F.coalesce(F.sum(F.when(is_new, F.col("n"))), F.lit(0)).alias("new_rows"), ((moved + gone) / 2).alias("drift"))
            .drop("rows_before"))


# --- DuckDB statements of the results over `occurrence_raw` ------------------------------------------

def _tagged_sql() -> tuple[str, str]:
    from geoledger.operators.profiling import _CITY_SQL
    from geoledger.operators.validation import TAGGED_RAW_SQL
    return TAGGED_RAW_SQL, _CITY_SQL


_TAGGED, _CITY = _tagged_sql()

DAILY_LOADS_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(received_at AS DATE) AS run FROM occurrence_raw),
rows AS (SELECT id_key, CAST(received_at AS DATE) AS day, NOT (f1 OR f2 OR f3 OR f4) AS good FROM ({_TAGGED})),
keys AS (SELECT id_key, MIN(day) AS added, bool_and(good) FILTER (day = first) AS good,
    COUNT(*) FILTER (day = first) AS n, MIN(day) FILTER (day > first) AS withdrawn
  FROM (SELECT *, MIN(day) OVER (PARTITION BY id_key) AS first FROM rows) GROUP BY id_key),
clean AS (SELECT added, withdrawn FROM keys WHERE good AND n = 1)
SELECT run AS arrival_date, (SELECT COUNT(*) FROM rows WHERE day = run) AS received,
  (SELECT COUNT(*) FROM clean WHERE added = run) AS added, (SELECT COUNT(*) FROM clean WHERE withdrawn = run) AS withdrawn,
  (SELECT COUNT(*) FROM clean WHERE added <= run AND (withdrawn IS NULL OR withdrawn > run)) AS clean_rows
FROM days
"""

NOWCAST_DAILY_COUNTS_SQL = f"""
WITH reports AS (
  SELECT coalesce({_CITY}, chr(0)) AS city, p_date AS day, CAST(MIN(received_at) AS DATE) - p_date AS lag
  FROM ({_TAGGED}) WHERE NOT (f1 OR f2 OR f3 OR f4)
  GROUP BY id, occurrence_date, category, description, city_name, state_code, latitude, longitude, p_date),
late AS (SELECT *, DATE '2024-12-31' - day AS age FROM reports WHERE lag >= 0),
dates AS (SELECT city, unnest(range(0, 61)) AS age FROM (SELECT DISTINCT city FROM late WHERE lag <= age)),
factors AS (
  SELECT city, d, coalesce(count_if(lag <= d) / nullif(count_if(lag < d), 0), 1) AS f
  FROM late JOIN (SELECT unnest(range(1, 61)) AS d) ON age >= d GROUP BY ALL),
counts AS (SELECT city, age, count_if(lag <= age) AS reported, count_if(lag <= 60) AS final_reports FROM late GROUP BY ALL),
growth AS (SELECT t.city, t.age, product(f) AS f FROM dates t JOIN factors x ON x.city = t.city AND d > t.age GROUP BY ALL)
SELECT nullif(t.city, chr(0)) AS city, DATE '2024-12-31' - CAST(t.age AS INT) AS occurrence_date, coalesce(reported, 0) AS reported,
  coalesce(reported, 0) * coalesce(f, 1.0) AS expected, coalesce(final_reports, 0) AS final_reports
FROM dates t LEFT JOIN counts USING (city, age) LEFT JOIN growth USING (city, age)
"""

# Unicode white space, which \\s alone does not cover here.
_SPACE = r"[\x{0009}-\x{000d} \x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_FORMATS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(date_trunc('month', received_at) AS DATE) AS month, coalesce('=' || regexp_replace(regexp_replace("
    f"regexp_replace({c}, '\\p{{L}}+', 'a', 'g'), '\\p{{Nd}}', '9', 'g'), '{_SPACE}', ' ', 'g'), 'null') AS format FROM occurrence_raw"
    for c in RECORD_COLUMNS if c != "description")

FEED_FORMAT_DRIFT_SQL = f"""
WITH counts AS (SELECT column_name, month, format, COUNT(*) AS n FROM ({_FORMATS}) GROUP BY ALL),
totals AS (SELECT column_name, month, SUM(n) AS total, lag(month) OVER w AS month_before, lag(SUM(n)) OVER w AS total_before
  FROM counts GROUP BY column_name, month WINDOW w AS (PARTITION BY column_name ORDER BY month)),
firsts AS (SELECT column_name, format, MIN(month) AS first FROM counts GROUP BY ALL),
news AS (SELECT column_name, month, COUNT(*) AS formats, count_if(month = first) AS new_formats,
    coalesce(SUM(n) FILTER (month = first), 0) AS new_rows FROM counts JOIN firsts USING (column_name, format) GROUP BY ALL),
shares AS (
  SELECT t.column_name, t.month, format, n / total AS share FROM totals t JOIN counts c ON c.column_name = t.column_name AND c.month = t.month
  UNION ALL
  SELECT t.column_name, t.month, format, -n / total_before FROM totals t JOIN counts c ON c.column_name = t.column_name AND c.month = month_before),
moves AS (SELECT column_name, month, SUM(abs(change)) / 2 AS drift
  FROM (SELECT column_name, month, format, SUM(share) AS change FROM shares GROUP BY ALL) GROUP BY ALL)
SELECT column_name, month, total AS rows, formats, new_formats, new_rows, CASE WHEN month_before IS NOT NULL THEN drift END AS drift
FROM totals JOIN news USING (column_name, month) JOIN moves USING (column_name, month)
"""
