"""Time-series views of the stored occurrences: monthly trend, rolling totals, anomalies, slopes
and a simple seasonal forecast.

Counts are aggregated per (group, day/week/month) first; windows then run over those small
per-group series, so even the busiest city contributes at most one row per day to a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoledger.functions.text import word_set

CITY = ("city_name", "state_code")


def _n():
    return F.count(F.lit(1))


def monthly_category_trend(store: DataFrame) -> DataFrame:
    """Per category and month (zero months included): total, previous month's total and change."""
    dated = store.filter(F.col("occurrence_date").isNotNull()).select(
        "category", F.trunc("occurrence_date", "month").alias("month"))
    counts = dated.groupBy("category", "month").agg(_n().alias("total_occurrences"))
    first = counts.agg(F.min("month")).scalar()
    last = counts.agg(F.max("month")).scalar()
    months = (counts.select("category").distinct()
              .select("category", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    filled = (months.join(counts, ["category", "month"], "left")
              .withColumn("total_occurrences", F.coalesce("total_occurrences", F.lit(0)).cast("bigint")))
    prev = F.lag("total_occurrences").over(Window.partitionBy("category").orderBy("month"))
    return (filled.withColumn("previous_total", prev)
            .withColumn("change", F.col("total_occurrences") - F.col("previous_total")))


def daily_city_counts(store: DataFrame) -> DataFrame:
    """Rows per (city_name, state_code, occurrence_date), dated rows only."""
    return (store.filter(F.col("occurrence_date").isNotNull())
            .groupBy(*CITY, "occurrence_date").agg(_n().alias("day_total")))


def rolling_7day_city_counts(store: DataFrame, days: int = 7) -> DataFrame:
    """Per city and day with rows: the day's total and the trailing `days`-day total."""
    daily = daily_city_counts(store)
    w = (Window.partitionBy(*CITY).orderBy(F.unix_date("occurrence_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("rolling_7day", F.sum("day_total").over(w).cast("bigint"))


def filled_daily_city_counts(store: DataFrame) -> DataFrame:
    """Per city, one row per calendar day from its first to its last dated row, zeros included."""
    daily = daily_city_counts(store)
    spans = daily.groupBy(*CITY).agg(F.min("occurrence_date").alias("_first"),
                                     F.max("occurrence_date").alias("_last"))
    days = spans.select(*[F.col(c).alias(f"_d_{c}") for c in CITY],
                        F.explode(F.sequence("_first", "_last")).alias("_d_date"))
    cond = [F.col(f"_d_{c}").eqNullSafe(F.col(c)) for c in CITY] + [F.col("_d_date") == F.col("occurrence_date")]
    return (days.join(daily, cond, "left")
            .select(*[F.col(f"_d_{c}").alias(c) for c in CITY], F.col("_d_date").alias("occurrence_date"),
                    F.coalesce(F.col("day_total"), F.lit(0)).cast("bigint").alias("day_total")))


def daily_anomalies(store: DataFrame, window_days: int = 28, min_total: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Days whose total is at least `min_total` and above mean + sigmas * sd of the previous days."""
    filled = filled_daily_city_counts(store)
    order = Window.partitionBy(*CITY).orderBy("occurrence_date")
    prior = order.rowsBetween(-window_days, -1)
    x = F.col("day_total").cast("double")
    scored = filled.withColumns({
        "_pos": F.row_number().over(order),
        "baseline_mean": F.avg(x).over(prior),
        "baseline_sd": F.stddev_pop(x).over(prior),
    })
    return (scored.filter((F.col("_pos") > window_days) & (F.col("day_total") >= min_total)
                          & (F.col("day_total") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
            .select(*CITY, "occurrence_date", "day_total", "baseline_mean", "baseline_sd"))


def category_response_gaps(store: DataFrame, window_days: int = 28, min_total: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Per city and category with a burst: its first burst and the longest run of days without reports after it.

    A burst is a day of at least `min_total` reports, above mean + sigmas * sd of the `window_days` days
    before it, all of which lie in the table's range of dates. Everything follows from the days with reports:
    sums over the days before count missing ones as zero, and a gap lies between two such days or reaches
    the table's last date. Of equally long gaps the earliest is named; without one, gap_days is 0.
    """
    groups = [*CITY, "category"]
    daily = (store.filter(F.col("occurrence_date").isNotNull()).groupBy(*groups, F.unix_date("occurrence_date").alias("day"))
             .agg(_n().alias("n")))
    first, last = daily.agg(F.min("day")).scalar(), daily.agg(F.max("day")).scalar()
    order = Window.partitionBy(*groups).orderBy("day")
    before = order.rangeBetween(-window_days, -1)
    total = F.coalesce(F.sum("n").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0))
    above = window_days * F.col("n") - total > sigmas * F.sqrt(window_days * squares - total * total)
    marked = daily.withColumn("burst", F.when((F.col("day") - window_days >= first) & (F.col("n") >= min_total) & above, F.col("day")))
    after = (marked.withColumn("first_burst", F.min("burst").over(order))
             .withColumn("gap_days", F.coalesce(F.lead("day").over(order), last + 1) - F.col("day") - 1)
             .filter(F.col("first_burst").isNotNull()))
    longest = after.groupBy(*groups).agg(F.min("first_burst").alias("first_burst"),
                                         F.max(F.struct("gap_days", (-F.col("day")).alias("order"))).alias("gap"))
    return longest.select(*groups, F.date_from_unix_date("first_burst").alias("first_burst"),
                          F.col("gap.gap_days").cast("bigint").alias("gap_days"),
                          F.when(F.col("gap.gap_days") > 0, F.date_from_unix_date((1 - F.col("gap.order")).cast("int"))).alias("gap_start"))


def weekly_category_slope(store: DataFrame) -> DataFrame:
    """Least-squares slope of weekly counts (zero weeks included) on week index, per category.

    With W weeks indexed 0..W-1 and zero weeks included, the sums over all weeks follow from the
    non-zero weeks alone: Sxx = W(W^2-1)/12 and Sxy = sum(x*y) - (W-1)/2 * sum(y), so no
    zero rows are materialised.
    """
    dated = store.filter(F.col("occurrence_date").isNotNull()).select(
        "category", F.date_trunc("week", "occurrence_date").cast("date").alias("week"))
    first = dated.agg(F.min("week")).scalar()
    last = dated.agg(F.max("week")).scalar()
    weeks = (F.datediff(last, first) / 7 + 1).cast("bigint")
    per_week = dated.groupBy("category", "week").agg(_n().alias("y"))
    idx = (F.datediff("week", first) / 7).cast("double")
    agg = per_week.groupBy("category").agg(F.sum("y").alias("sy"), F.sum(idx * F.col("y")).alias("sxy"))
    w = weeks.cast("double")
    sxx = w * (w * w - 1) / 12
    sxy = F.col("sxy") - (w - 1) / 2 * F.col("sy")
    return agg.select(
        "category", weeks.alias("weeks"), (F.col("sy") / w).alias("mean_per_week"),
        F.when(weeks > 1, sxy / sxx).alias("slope"))


def forecast_daily_counts(store: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Seasonal (day-of-week) forecast of each city's daily counts for the next `horizon_days`.

    The forecast for a future day is the city's mean count on the same weekday over the last
    `history_weeks` weeks before the table's last date, days without reports included. All cities
    are forecast for the same days.  Columns: city_name, state_code, forecast_date, horizon
    (1-based days ahead), forecast, history_days (days of history behind the mean).
    """
    dated = store.filter(F.col("occurrence_date").isNotNull())
    last = dated.agg(F.max("occurrence_date")).scalar()
    recent = F.when(F.col("occurrence_date") > F.date_sub(last, 7 * history_weeks), 1)
    per_day = dated.groupBy(*CITY, F.dayofweek("occurrence_date").alias("_dow")).agg(F.count(recent).alias("_n"))
    ahead = (dated.select(*[F.col(c).alias(f"_a_{c}") for c in CITY]).distinct()
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon"))
             .withColumn("forecast_date", F.date_add(last, F.col("horizon")))
             .withColumn("_a_dow", F.dayofweek("forecast_date")))
    cond = [F.col(f"_a_{c}").eqNullSafe(F.col(c)) for c in CITY] + [F.col("_a_dow") == F.col("_dow")]
    return ahead.join(per_day, cond, "left").select(
        *[F.col(f"_a_{c}").alias(c) for c in CITY], "forecast_date", "horizon",
        (F.coalesce(F.col("_n"), F.lit(0)) / F.lit(history_weeks)).alias("forecast"),
        F.lit(history_weeks).cast("bigint").alias("history_days"))


def emerging_terms(store: DataFrame, weeks: int = 8, min_reports: int = 5, min_score: float = 10.83) -> DataFrame:
    """Words that a week's reports use more often than the `weeks` weeks before it, beyond chance.

    score is the log-likelihood ratio of reports with and without the word, this week against those before.
    A word counts once per report. Weeks start on Monday; those without earlier reports find nothing.
    """
    reports = store.where("occurrence_date is not null and description is not null").select(
        F.trunc("occurrence_date", "week").alias("week"), word_set("description").alias("words"))

    def before(counts: DataFrame, column: str, *group: str) -> DataFrame:
        earlier = Window.partitionBy(*group).orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
        return counts.withColumn(f"{column}_before", F.coalesce(F.sum(column).over(earlier), F.lit(0)))
    totals = before(reports.groupBy("week").agg(_n().alias("total")), "total")
    words = before(reports.select("week", F.explode("words").alias("word")).groupBy("word", "week").agg(_n().alias("reports")),
                   "reports", "word")

    a, b, n, m = (F.col(c).cast("double") for c in ("reports", "reports_before", "total", "total_before"))

    def part(count, row, column):
        return F.when(count > 0, count * F.ln(count * (n + m) / (row * column))).otherwise(0.0)
    rest = n + m - a - b
    score = 2 * (part(a, n, a + b) + part(n - a, n, rest) + part(b, m, a + b) + part(m - b, m, rest))
    return (words.join(F.broadcast(totals), "week")  # one row per calendar week
            .where((m > 0) & (a >= min_reports) & (a * m > b * n)).withColumn("score", score).where(F.col("score") >= min_score)
            .select("week", "word", "reports", F.col("reports_before").alias("earlier_reports"), "score"))


# --- DuckDB statements of the results over `occurrence_store` ---------------------------------------

MONTHLY_CATEGORY_TREND_SQL = """
WITH d AS (SELECT category, CAST(date_trunc('month', occurrence_date) AS DATE) AS month
           FROM occurrence_store WHERE occurrence_date IS NOT NULL),
c AS (SELECT category, month, COUNT(*) AS n FROM d GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM d),
g AS (SELECT k.category, m.month, coalesce(c.n, 0) AS total_occurrences
      FROM (SELECT DISTINCT category FROM d) k CROSS JOIN m LEFT JOIN c USING (category, month))
SELECT category, month, total_occurrences,
  lag(total_occurrences) OVER (PARTITION BY category ORDER BY month) AS previous_total,
  total_occurrences - lag(total_occurrences) OVER (PARTITION BY category ORDER BY month) AS change
FROM g
"""

ROLLING_7DAY_CITY_COUNTS_SQL = """
WITH c AS (SELECT city_name, state_code, occurrence_date, COUNT(*) AS day_total FROM occurrence_store
           WHERE occurrence_date IS NOT NULL GROUP BY ALL)
SELECT city_name, state_code, occurrence_date, day_total,
  SUM(day_total) OVER (PARTITION BY city_name, state_code ORDER BY occurrence_date
                       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7day
FROM c
"""

DAILY_ANOMALIES_SQL = """
WITH c AS (SELECT city_name, state_code, occurrence_date AS d, COUNT(*) AS n FROM occurrence_store
           WHERE occurrence_date IS NOT NULL GROUP BY ALL),
s AS (SELECT city_name, state_code, MIN(d) AS lo, MAX(d) AS hi FROM c GROUP BY ALL),
g AS (SELECT city_name, state_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM s),
f AS (SELECT g.city_name, g.state_code, g.d, coalesce(c.n, 0) AS n FROM g LEFT JOIN c
      ON g.city_name IS NOT DISTINCT FROM c.city_name AND g.state_code IS NOT DISTINCT FROM c.state_code
      AND g.d = c.d),
w AS (SELECT *, row_number() OVER p AS pos,
        AVG(n) OVER (p ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
        STDDEV_POP(n) OVER (p ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_sd
      FROM f WINDOW p AS (PARTITION BY city_name, state_code ORDER BY d))
SELECT city_name, state_code, d AS occurrence_date, n AS day_total, baseline_mean, baseline_sd
FROM w WHERE pos > 28 AND n >= 5 AND n > baseline_mean + 3 * baseline_sd
"""

WEEKLY_CATEGORY_SLOPE_SQL = """
WITH d AS (SELECT category, CAST(date_trunc('week', occurrence_date) AS DATE) AS week
           FROM occurrence_store WHERE occurrence_date IS NOT NULL),
b AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM d),
wk AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
c AS (SELECT category, week, COUNT(*) AS n FROM d GROUP BY ALL),
g AS (SELECT k.category, (wk.week - b.lo) // 7 AS x, coalesce(c.n, 0) AS y
      FROM (SELECT DISTINCT category FROM d) k CROSS JOIN wk CROSS JOIN b LEFT JOIN c USING (category, week))
SELECT category, COUNT(*) AS weeks, AVG(y) AS mean_per_week, regr_slope(y, x) AS slope FROM g GROUP BY category
"""

CATEGORY_RESPONSE_GAPS_SQL = """
WITH daily AS (SELECT city_name, state_code, category, occurrence_date AS day, COUNT(*) AS n FROM occurrence_store
               WHERE occurrence_date IS NOT NULL GROUP BY ALL),
span AS (SELECT MIN(day) AS first, MAX(day) AS last FROM daily),
groups AS (SELECT DISTINCT city_name, state_code, category FROM daily),
days AS (SELECT g.*, CAST(unnest(range(first, last + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM groups g, span),
filled AS (SELECT d.*, coalesce(n, 0) AS n FROM days d LEFT JOIN daily y ON d.day = y.day AND d.category = y.category
  AND d.city_name IS NOT DISTINCT FROM y.city_name AND d.state_code IS NOT DISTINCT FROM y.state_code),
scored AS (SELECT *, COUNT(*) OVER w AS known, AVG(n) OVER w AS m, stddev_pop(n) OVER w AS s FROM filled
  WINDOW w AS (PARTITION BY city_name, state_code, category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
bursts AS (SELECT city_name, state_code, category, MIN(day) AS first_burst FROM scored
  WHERE known = 28 AND n >= 5 AND n > m + 3 * s GROUP BY ALL),
quiet AS (SELECT f.city_name, f.state_code, f.category, f.day, b.first_burst,
    f.day - CAST(row_number() OVER (PARTITION BY f.city_name, f.state_code, f.category ORDER BY f.day) AS INT) AS island
  FROM filled f JOIN bursts b ON f.category = b.category AND f.city_name IS NOT DISTINCT FROM b.city_name
    AND f.state_code IS NOT DISTINCT FROM b.state_code AND f.day > b.first_burst WHERE f.n = 0),
gaps AS (SELECT city_name, state_code, category, island, COUNT(*) AS gap_days, MIN(day) AS gap_start FROM quiet GROUP BY ALL),
best AS (SELECT * FROM gaps QUALIFY row_number() OVER (PARTITION BY city_name, state_code, category ORDER BY gap_days DESC, gap_start) = 1)
SELECT b.*, coalesce(g.gap_days, 0) AS gap_days, g.gap_start FROM bursts b LEFT JOIN best g ON b.category = g.category
  AND b.city_name IS NOT DISTINCT FROM g.city_name AND b.state_code IS NOT DISTINCT FROM g.state_code
"""

EMERGING_TERMS_SQL = """
WITH r AS (SELECT CAST(date_trunc('week', occurrence_date) AS DATE) AS week,
    list_distinct(regexp_extract_all(lower(description), '[\\p{L}\\p{Nd}]+')) AS words
  FROM occurrence_store WHERE occurrence_date IS NOT NULL AND description IS NOT NULL),
totals AS (SELECT week, COUNT(*) AS n FROM r GROUP BY week),
spans AS (SELECT t.week, t.n, SUM(e.n) AS m FROM totals t JOIN totals e ON e.week < t.week AND e.week >= t.week - 56 GROUP BY ALL),
terms AS (SELECT week, word, COUNT(*) AS a FROM (SELECT week, unnest(words) AS word FROM r) GROUP BY ALL),
counts AS (SELECT t.week, t.word, t.a, coalesce(SUM(e.a), 0) AS b FROM terms t
  LEFT JOIN terms e ON e.word = t.word AND e.week < t.week AND e.week >= t.week - 56 GROUP BY ALL),
cells AS (SELECT week, word, a, b, n, m, unnest([
    {'c': a, 'e': n * (a + b) / (n + m)}, {'c': n - a, 'e': n * (n + m - a - b) / (n + m)},
    {'c': b, 'e': m * (a + b) / (n + m)}, {'c': m - b, 'e': m * (n + m - a - b) / (n + m)}]) AS x
  FROM counts JOIN spans USING (week) WHERE a >= 5 AND a / n > b / m)
SELECT week, word, a AS reports, b AS earlier_reports, 2 * SUM(CASE WHEN x.c > 0 THEN x.c * ln(x.c / x.e) ELSE 0 END) AS score
FROM cells GROUP BY week, word, a, b HAVING score >= 10.83
"""
