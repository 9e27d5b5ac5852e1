"""Profiles of the raw feed and of batches against the store: files, cities, spellings,
repeated ids and records, arrival lags, constraint checks and change classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.parse import id_key, parse_date
from geoledger.functions.text import is_blank, normalize_name, normalize_name_or_null, word_set
from geoledger.operators.skew import with_group_count
from geoledger.operators.summaries import percent_of
from geoledger.operators.validation import RECORD_COLUMNS
from geoledger.session import checkpoint_dir

SECONDS_PER_DAY = 86400.0


def _n() -> Column:
    return F.count(F.lit(1))


def source_file_report(tagged: DataFrame) -> DataFrame:
    """Per landing file: rows, valid and rejected rows, first and last arrival."""
    return tagged.groupBy("source_file").agg(
        _n().alias("rows"),
        F.count_if(F.col("reason") == "").alias("valid_rows"),
        F.count_if(F.col("reason") != "").alias("rejected_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def rejection_rate_by_city_month(tagged: DataFrame) -> DataFrame:
    """Share of rejected rows per normalised city and arrival month."""
    keyed = tagged.select(normalize_name("city_name").alias("city"),
                          F.trunc(F.to_date("received_at"), "month").alias("month"), "reason")
    agg = keyed.groupBy("city", "month").agg(
        _n().alias("rows"), F.count_if(F.col("reason") != "").alias("rejected_rows"))
    return agg.withColumn("rejected_pct", percent_of("rejected_rows", "rows"))


def normalize_categories(raw: DataFrame) -> DataFrame:
    """Each distinct category spelling, whether it is blank, its normalised form and row count.

    Rows are counted per spelling first, so normalisation runs once per distinct text.
    """
    agg = raw.groupBy(F.col("category").alias("raw_category")).agg(_n().alias("rows"))
    blank = is_blank("raw_category")
    return agg.select("raw_category", blank.alias("blank"),
                      F.when(~blank, normalize_name("raw_category")).alias("normalized"), "rows")


def normalize_city_names(raw: DataFrame) -> DataFrame:
    """Each distinct city spelling, its normalised form (NULL when blank) and row count."""
    agg = raw.groupBy(F.col("city_name").alias("raw_city")).agg(_n().alias("rows"))
    return agg.select("raw_city", normalize_name_or_null("raw_city").alias("normalized"), "rows")


# Accented Latin letters and their unaccented forms (Portuguese and Spanish place names), in
# matching order: lower case, then upper case.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def fold_accents(c: Column | str) -> Column:
    """Lower case with accents removed from Latin letters (`São` and `Sao` fold alike)."""
    return F.lower(F.translate(F.col(c) if isinstance(c, str) else c, ACCENTED, UNACCENTED))


def city_accent_variants(raw: DataFrame) -> DataFrame:
    """Normalised city names that differ only by accents or case, grouped by their folded form.

    One row per folded key with two or more distinct normalised spellings: city_key, spellings,
    rows (raw rows under all of them) and names (the spellings, sorted, joined by ' | ').
    Counting happens per distinct raw spelling first, so the fold runs once per spelling.
    """
    per_spelling = raw.groupBy("city_name").agg(_n().alias("_rows"))
    named = (per_spelling.select(normalize_name_or_null("city_name").alias("name"), "_rows")
             .filter(F.col("name").isNotNull())
             .groupBy("name").agg(F.sum("_rows").alias("_rows")))
    grouped = named.groupBy(fold_accents("name").alias("city_key")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_rows").cast("bigint").alias("rows"),
        F.array_join(F.array_sort(F.collect_list("name")), " | ").alias("names"))
    return grouped.filter(F.col("spellings") >= 2)


def duplicate_id_groups(raw: DataFrame) -> DataFrame:
    """Per id key on two or more raw rows: rows, distinct records, files and arrival span."""
    keyed = raw.withColumn("id_key", id_key("id"))
    agg = keyed.groupBy("id_key").agg(
        _n().alias("rows"),
        F.count_distinct(F.struct(*RECORD_COLUMNS)).alias("distinct_records"),
        F.count_distinct("source_file").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.filter(F.col("rows") >= 2)


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Records (eight columns, exact text, NULLs equal) present on two or more rows."""
    agg = raw.groupBy(*RECORD_COLUMNS).agg(_n().alias("copies"), F.count_distinct("source_file").alias("files"))
    return agg.filter(F.col("copies") >= 2)


def with_arrival_lag(raw: DataFrame) -> DataFrame:
    """Add `_day` (the parsed occurrence date) and `_lag_days`, received_at minus that day's start."""
    day = parse_date("occurrence_date")
    lag_us = F.expr("timestampdiff(MICROSECOND, CAST(_day AS TIMESTAMP_NTZ), received_at)")
    return raw.withColumn("_day", day).withColumn("_lag_days", lag_us / 1e6 / SECONDS_PER_DAY)


def late_arrivals(raw: DataFrame, late_days: float = 3.0) -> DataFrame:
    """Per arrival day: rows, dated rows, rows over `late_days` late and the greatest lag."""
    df = with_arrival_lag(raw.select("occurrence_date", "received_at"))
    return df.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        _n().alias("rows"),
        F.count_if(F.col("_day").isNotNull()).alias("dated_rows"),
        F.count_if(F.col("_lag_days") > late_days).alias("late_rows"),
        F.max("_lag_days").alias("max_lag_days"),
    )


def late_landing_files(raw: DataFrame, late_days: float = 3.0, min_share: float = 0.5) -> DataFrame:
    """Landing files where more than `min_share` of the dated rows arrived over `late_days` late.

    Columns: source_file, rows, dated_rows, late_rows, late_share (late over dated rows),
    first_received.  Feeds that hold reports back and deliver them in batches show up here.
    """
    df = with_arrival_lag(raw.select("source_file", "occurrence_date", "received_at"))
    agg = df.groupBy("source_file").agg(
        _n().alias("rows"), F.count_if(F.col("_day").isNotNull()).alias("dated_rows"),
        F.count_if(F.col("_lag_days") > late_days).alias("late_rows"),
        F.min("received_at").alias("first_received"))
    return (agg.filter(F.col("dated_rows") > 0)
            .withColumn("late_share", F.col("late_rows") / F.col("dated_rows"))
            .filter(F.col("late_share") > min_share)
            .select("source_file", "rows", "dated_rows", "late_rows", "late_share", "first_received"))


def approx_distinct_ids_per_city(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per normalised city: exact rows and a HyperLogLog++ estimate of distinct id keys."""
    df = raw.select(normalize_name("city_name").alias("city"), id_key("id").alias("_key"))
    return df.groupBy("city").agg(_n().alias("rows"),
                                  F.approx_count_distinct("_key", rsd).alias("distinct_ids"))


def approx_arrival_lag_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per normalised city: dated rows and approximate 50th, 90th and 99th lag percentiles."""
    df = with_arrival_lag(raw.select("city_name", "occurrence_date", "received_at"))
    df = df.filter(F.col("_day").isNotNull()).withColumn("city", normalize_name("city_name"))
    q = F.percentile_approx("_lag_days", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy("city").agg(_n().alias("dated_rows"), q.alias("_q"))
    return agg.select("city", "dated_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# Stored-table constraints: name, maximum length in characters, column.
LENGTH_LIMITS = (("category_length", 100, "category"), ("city_length", 150, "city_name"),
                 ("state_length", 2, "state_code"))
NOT_NULL_COLUMNS = ("id", "category", "latitude", "longitude")


def constraint_violations(clean: DataFrame) -> DataFrame:
    """One row per clean row and constraint it breaks: constraint_name, id, value.

    All checks are evaluated in one pass: each row builds the list of its violations, which is
    exploded; the repeated-id check uses skew-safe per-id counts.
    """
    counted = with_group_count(clean.filter(F.col("id").isNotNull()).select("id"), ["id"], "_n") \
        .filter(F.col("_n") > 1).select("id").distinct().withColumn("_repeated", F.lit(True))
    df = clean.join(counted, "id", "left")
    checks = [(F.col("id").isNull(), "not_null_id", F.lit(None).cast("string"))]
    checks.append((F.col("_repeated").isNotNull(), "unique_id", F.col("id").cast("string")))
    for c in NOT_NULL_COLUMNS[1:]:
        checks.append((F.col(c).isNull(), f"not_null_{c}", F.lit(None).cast("string")))
    for name, limit, c in LENGTH_LIMITS:
        checks.append((F.length(c) > limit, name, F.col(c)))
    items = F.array(*[F.when(cond, F.struct(F.lit(name).alias("constraint_name"), value.alias("value")))
                      for cond, name, value in checks])
    return (df.select("id", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("v"))
            .select("v.constraint_name", "id", "v.value"))


COMPARED_COLUMNS = ("occurrence_date", "category", "description", "city_name", "state_code", "latitude",
                    "longitude")


def batch_diff(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Per id in either table: insert, keep, unchanged or update, and how many columns differ."""
    s = store.select("id", *[F.col(c).alias(f"_s_{c}") for c in COMPARED_COLUMNS]).withColumn("_in_s", F.lit(True))
    b = (batch.filter(F.col("id").isNotNull())
         .select("id", *[F.col(c).alias(f"_b_{c}") for c in COMPARED_COLUMNS]).withColumn("_in_b", F.lit(True)))
    j = s.join(b, "id", "full")
    differing = sum((F.when(~F.col(f"_s_{c}").eqNullSafe(F.col(f"_b_{c}")), 1).otherwise(0)
                     for c in COMPARED_COLUMNS), F.lit(0))
    both = F.col("_in_s").isNotNull() & F.col("_in_b").isNotNull()
    change = (F.when(F.col("_in_s").isNull(), "insert").when(F.col("_in_b").isNull(), "keep")
              .when(differing == 0, "unchanged").otherwise("update"))
    return j.select("id", change.alias("change"),
                    F.when(both, differing).otherwise(0).cast("int").alias("changed_columns"))


def near_duplicate_pairs(store: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of reports with the same city, state, day and category whose description word sets
    have Jaccard similarity >= threshold.

    Exact prefix filtering: within a group, order each word set by (word frequency in the group,
    word) and keep its first |x| - ceil(t|x|) + 1 words.  Two sets with Jaccard >= t always share a
    word in those prefixes, so joining on (group, prefix word) finds every qualifying pair without
    forming all pairs of a group; a length filter and the exact similarity then decide.
    """
    keys = ["city_name", "state_code", "occurrence_date", "category"]
    docs = (store.filter(F.col("description").isNotNull())
            .dropna(subset=keys)
            .select("id", *keys, word_set("description").alias("words"))
            .filter(F.size("words") > 0))
    # Word frequency within the group orders each set rarest-first, so prefixes hold rare words.
    exploded = docs.select("id", *keys, F.explode("words").alias("word"))
    freq = exploded.groupBy(*keys, "word").agg(_n().alias("freq"))
    ranked = (exploded.join(freq, keys + ["word"])
              .groupBy("id", *keys).agg(F.array_sort(F.collect_list(F.struct("freq", "word"))).alias("_ordered")))
    # The ranking feeds both sides of the candidate join and the final scoring: cut its lineage
    # once (reliable checkpoint in the shared checkpoint folder) instead of recomputing it.
    checkpoint_dir(store.sparkSession)
    ranked = ranked.checkpoint()
    size = F.size("_ordered")
    prefix_len = size - F.ceil(size * F.lit(threshold) - F.lit(1e-9)) + 1
    prefixes = ranked.select("id", *keys, size.alias("n"),
                             F.explode(F.slice("_ordered", 1, prefix_len)).alias("_p"))
    prefixes = prefixes.select("id", *keys, "n", F.col("_p.word").alias("token"))
    a = prefixes.select(*keys, "token", F.col("id").alias("id_a"), F.col("n").alias("na"))
    b = prefixes.select(*keys, "token", F.col("id").alias("id_b"), F.col("n").alias("nb"))
    cand = (a.join(b, keys + ["token"]).filter(F.col("id_a") < F.col("id_b"))
            .filter((F.col("nb") >= F.col("na") * threshold - 1e-9) & (F.col("na") >= F.col("nb") * threshold - 1e-9))
            .select("id_a", "id_b").distinct())
    words = ranked.select("id", F.transform("_ordered", lambda s: s["word"]).alias("w"))
    wa = words.select(F.col("id").alias("id_a"), F.col("w").alias("wa"))
    wb = words.select(F.col("id").alias("id_b"), F.col("w").alias("wb"))
    scored = cand.join(wa, "id_a").join(wb, "id_b").select(
        "id_a", "id_b", F.size(F.array_intersect("wa", "wb")).alias("_i"), F.size(F.array_union("wa", "wb")).alias("_u"))
    return (scored.filter(F.col("_i") >= F.col("_u") * F.lit(threshold) - 1e-9)
            .select("id_a", "id_b", (F.col("_i") / F.col("_u")).alias("similarity")))


# --- DuckDB statements of the results ------------------------------------------------------------------

def _raw_sql():
    from geoledger.operators.validation import TAGGED_RAW_SQL, _sql_missing_to_null, _sql_strip, _sql_title
    return TAGGED_RAW_SQL, _sql_missing_to_null, _sql_strip, _sql_title


_TAGGED, _MISSING, _STRIP, _TITLE = _raw_sql()
_CITY_SQL = _TITLE(_STRIP(_MISSING("city_name")))
_LAG_SQL = "(epoch_us(received_at) - epoch_us(CAST(p_date AS TIMESTAMP))) / 1e6 / 86400.0"

SOURCE_FILE_REPORT_SQL = f"""
WITH tagged AS ({_TAGGED})
SELECT source_file, COUNT(*) AS rows, count_if(reason = '') AS valid_rows, count_if(reason <> '') AS rejected_rows,
  MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM tagged GROUP BY source_file
"""

REJECTION_RATE_BY_CITY_MONTH_SQL = f"""
WITH tagged AS ({_TAGGED})
SELECT {_CITY_SQL} AS city, CAST(date_trunc('month', received_at) AS DATE) AS month, COUNT(*) AS rows,
  count_if(reason <> '') AS rejected_rows,
  CAST(((count_if(reason <> '') * 20000 + COUNT(*)) // (2 * COUNT(*))) / 100 AS DECIMAL(5,2)) AS rejected_pct
FROM tagged GROUP BY ALL
"""

NORMALIZE_CATEGORIES_SQL = f"""
WITH tagged AS ({_TAGGED})
SELECT category AS raw_category, bool_or(f2) AS blank,
  CASE WHEN bool_or(f2) THEN NULL ELSE {_TITLE(_STRIP(_MISSING('category')))} END AS normalized, COUNT(*) AS rows
FROM tagged GROUP BY category
"""

NORMALIZE_CITY_NAMES_SQL = f"""
SELECT city_name AS raw_city,
  CASE WHEN ({_MISSING('city_name')}) IS NULL OR {_STRIP('city_name')} = '' THEN NULL ELSE {_CITY_SQL} END AS normalized,
  COUNT(*) AS rows
FROM occurrence_raw GROUP BY city_name
"""

DUPLICATE_ID_GROUPS_SQL = f"""
WITH tagged AS ({_TAGGED})
SELECT id_key, COUNT(*) AS rows,
  COUNT(DISTINCT {{'a': id, 'b': occurrence_date, 'c': category, 'd': description, 'e': city_name,
                  'f': state_code, 'g': latitude, 'h': longitude}}) AS distinct_records,
  COUNT(DISTINCT source_file) AS files, MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM tagged GROUP BY id_key HAVING COUNT(*) >= 2
"""

CITY_ACCENT_VARIANTS_SQL = f"""
WITH n AS (
  SELECT {_CITY_SQL} AS name, COUNT(*) AS rows FROM occurrence_raw
  WHERE ({_MISSING('city_name')}) IS NOT NULL AND {_STRIP('city_name')} <> '' GROUP BY 1)
SELECT lower(strip_accents(name)) AS city_key, COUNT(*) AS spellings, SUM(rows) AS rows,
  string_agg(name, ' | ' ORDER BY name) AS names
FROM n GROUP BY 1 HAVING COUNT(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT id, occurrence_date, category, description, city_name, state_code, latitude, longitude,
  COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM occurrence_raw GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH tagged AS ({_TAGGED})
SELECT CAST(received_at AS DATE) AS arrival_date, COUNT(*) AS rows, count_if(p_date IS NOT NULL) AS dated_rows,
  count_if(coalesce({_LAG_SQL} > 3, false)) AS late_rows, MAX({_LAG_SQL}) AS max_lag_days
FROM tagged GROUP BY ALL
"""

LATE_LANDING_FILES_SQL = f"""
WITH tagged AS ({_TAGGED}),
a AS (SELECT source_file, COUNT(*) AS rows, count_if(p_date IS NOT NULL) AS dated_rows,
        count_if(coalesce({_LAG_SQL} > 3, false)) AS late_rows, MIN(received_at) AS first_received
      FROM tagged GROUP BY source_file)
SELECT source_file, rows, dated_rows, late_rows, late_rows / dated_rows AS late_share, first_received
FROM a WHERE dated_rows > 0 AND late_rows / dated_rows > 0.5
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH tagged AS ({_TAGGED}), clean AS (
  SELECT p_id AS id, {_TITLE(_STRIP(_MISSING('category')))} AS category,
    {_CITY_SQL} AS city_name, upper({_STRIP(_MISSING('state_code'))}) AS state_code,
    p_lat AS latitude, p_lon AS longitude
  FROM tagged WHERE reason = ''),
rep AS (SELECT id FROM clean WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
SELECT 'not_null_id' AS constraint_name, id, NULL::VARCHAR AS value FROM clean WHERE id IS NULL
UNION ALL SELECT 'unique_id', id, CAST(id AS VARCHAR) FROM clean WHERE id IN (SELECT id FROM rep)
UNION ALL SELECT 'not_null_category', id, NULL FROM clean WHERE category IS NULL
UNION ALL SELECT 'not_null_latitude', id, NULL FROM clean WHERE latitude IS NULL
UNION ALL SELECT 'not_null_longitude', id, NULL FROM clean WHERE longitude IS NULL
UNION ALL SELECT 'category_length', id, category FROM clean WHERE length(category) > 100
UNION ALL SELECT 'city_length', id, city_name FROM clean WHERE length(city_name) > 150
UNION ALL SELECT 'state_length', id, state_code FROM clean WHERE length(state_code) > 2
"""

STORE_BATCH_DIFF_SQL = f"""
WITH tagged AS ({_TAGGED}), b AS (
  SELECT p_id AS id, p_date AS occurrence_date, {_TITLE(_STRIP(_MISSING('category')))} AS category,
    {_MISSING('description')} AS description, {_CITY_SQL} AS city_name,
    upper({_STRIP(_MISSING('state_code'))}) AS state_code, p_lat AS latitude, p_lon AS longitude
  FROM tagged WHERE reason = '' AND p_id IS NOT NULL),
j AS (SELECT coalesce(s.id, b.id) AS id, s.id IS NOT NULL AS in_s, b.id IS NOT NULL AS in_b,
  CAST(s.occurrence_date IS DISTINCT FROM b.occurrence_date AS INT) + CAST(s.category IS DISTINCT FROM b.category AS INT)
  + CAST(s.description IS DISTINCT FROM b.description AS INT) + CAST(s.city_name IS DISTINCT FROM b.city_name AS INT)
  + CAST(s.state_code IS DISTINCT FROM b.state_code AS INT) + CAST(s.latitude IS DISTINCT FROM b.latitude AS INT)
  + CAST(s.longitude IS DISTINCT FROM b.longitude AS INT) AS d
  FROM occurrence_store s FULL JOIN b ON s.id = b.id)
SELECT id, CASE WHEN NOT in_s THEN 'insert' WHEN NOT in_b THEN 'keep' WHEN d = 0 THEN 'unchanged' ELSE 'update' END
  AS change, CAST(CASE WHEN in_s AND in_b THEN d ELSE 0 END AS INT) AS changed_columns FROM j
"""

NEAR_DUPLICATE_REPORTS_SQL = """
WITH d AS (
  SELECT id, city_name, state_code, occurrence_date, category,
    list_distinct(regexp_extract_all(lower(description), '[\\p{L}\\p{Nd}]+')) AS w
  FROM occurrence_store
  WHERE description IS NOT NULL AND city_name IS NOT NULL AND state_code IS NOT NULL
    AND occurrence_date IS NOT NULL AND category IS NOT NULL),
p AS (
  SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.w, b.w)) AS i,
    len(list_distinct(list_concat(a.w, b.w))) AS u
  FROM d a JOIN d b USING (city_name, state_code, occurrence_date, category)
  WHERE a.id < b.id AND len(a.w) > 0 AND len(b.w) > 0)
SELECT id_a, id_b, i / u AS similarity FROM p WHERE i >= u * 0.8 - 1e-9
"""
