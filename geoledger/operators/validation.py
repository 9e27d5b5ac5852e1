"""Validation of raw occurrence records.

Five rules judge every raw row; a row failing any of them is quarantined with every failed
rule's label, joined by `"; "` in rule order.  Rules 1-4 look at one row at a time; rule 5
(repeated id) looks at the whole input, so every copy of a repeated id fails, including a good
row sharing its id with a bad one.

The plan is: scan -> per-row parsing and rules 1-4 (one codegen stage) -> count per id key,
joined back with hot keys split (one shuffle) -> reason.  Clean and rejected rows are two
filters over that same tagged frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.geometry import make_point
from geoledger.functions.parse import (
    clean_token, id_key, parse_clean_date, parse_clean_number, parse_id,
)
from geoledger.functions.text import (
    is_blank, normalize_code, normalize_name, null_if_missing,
)
from geoledger.operators.skew import with_group_count

# The eight record columns of a raw occurrence row, in file order.
RECORD_COLUMNS = (
    "id", "occurrence_date", "category", "description", "city_name", "state_code", "latitude", "longitude",
)

# Quarantine labels of the five rules, in rule order.  They are output data, written into the
# reason column of rejected rows.
INVALID_DATE = "data inválida"
BLANK_CATEGORY = "categoria vazia"
MISSING_COORDINATES = "latitude/longitude ausente ou inválida"
OUTSIDE_BOX = "coordenada fora do Brasil"
DUPLICATE_ID = "id duplicado"
RULE_LABELS = (INVALID_DATE, BLANK_CATEGORY, MISSING_COORDINATES, OUTSIDE_BOX, DUPLICATE_ID)

REASON_SEPARATOR = "; "


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude/longitude rectangle in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)


# National bounding box of accepted coordinates; edges are inside.
BRAZIL_BOX = BoundingBox(lat_min=-34.0, lat_max=6.0, lon_min=-74.0, lon_max=-34.0)


def with_row_rules(raw: DataFrame, box: BoundingBox = BRAZIL_BOX) -> DataFrame:
    """Add parsed values and the four per-row rule flags (no shuffle).

    Added columns: `_date`, `_lat`, `_lon`, `_bad_date`, `_blank_category`, `_bad_coords`,
    `_outside`.  Each raw field is cleaned once (missing tokens to NULL, white space stripped) in
    its own projection, so the parsers reuse the cleaned text rather than repeating the clean-up.
    """
    cleaned = raw.withColumns({
        "_date_t": clean_token("occurrence_date"),
        "_lat_t": clean_token("latitude"),
        "_lon_t": clean_token("longitude"),
    })
    df = cleaned.withColumns({
        "_date": parse_clean_date("_date_t"),
        "_lat": parse_clean_number("_lat_t"),
        "_lon": parse_clean_number("_lon_t"),
    }).drop("_date_t", "_lat_t", "_lon_t")
    return df.withColumns({
        "_bad_date": F.col("_date").isNull(),
        "_blank_category": is_blank("category"),
        "_bad_coords": F.col("_lat").isNull() | F.col("_lon").isNull(),
        "_outside": F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
        & ~box.contains(F.col("_lat"), F.col("_lon")),
    })


#: Columns that validation reads anyway and that differ between rows of one id.
SALT_COLUMNS = ("occurrence_date", "latitude", "longitude")


def with_id_copies(df: DataFrame) -> DataFrame:
    """Add `_id_key` and `_copies` = raw rows sharing the id key (NULL keys form one group)."""
    return with_group_count(df.withColumn("_id_key", id_key("id")), ["_id_key"], "_copies",
                            salt_columns=tuple(c for c in SALT_COLUMNS if c in df.columns))


def tag(raw: DataFrame, box: BoundingBox = BRAZIL_BOX, labels: tuple[str, ...] = RULE_LABELS) -> DataFrame:
    """All rule flags plus `reason` (failed labels joined by '; ', empty when none) and `_fails`."""
    df = with_id_copies(with_row_rules(raw, box))
    df = df.withColumn("_duplicate", F.col("_copies") > 1)
    flags = ["_bad_date", "_blank_category", "_bad_coords", "_outside", "_duplicate"]
    reason = F.concat_ws(REASON_SEPARATOR, *[F.when(F.col(f), F.lit(label)) for f, label in zip(flags, labels)])
    fails = sum((F.col(f).cast("int") for f in flags), F.lit(0))
    return df.withColumns({"reason": reason, "_fails": fails})


def tag_reasons(raw: DataFrame, box: BoundingBox = BRAZIL_BOX) -> DataFrame:
    """Every raw row with its columns unchanged plus `reason`."""
    return tag(raw, box).select(*raw.columns, "reason")


def clean_rows(tagged: DataFrame, *more: Column) -> DataFrame:
    """Rows with an empty reason, typed and normalised; `more` columns follow."""
    return tagged.filter(F.col("reason") == "").select(
        parse_id("id").alias("id"),
        F.col("_date").alias("occurrence_date"),
        normalize_name("category").alias("category"),
        null_if_missing("description").alias("description"),
        normalize_name("city_name").alias("city_name"),
        normalize_code("state_code").alias("state_code"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        make_point("_lon", "_lat").alias("geom"),
        *more,
    )


def rejected_rows(tagged: DataFrame, *more: Column) -> DataFrame:
    """Rows with a reason, in the quarantine shape; text kept, missing tokens as NULL. `more` columns follow."""
    return tagged.filter(F.col("reason") != "").select(
        parse_id("id").alias("id"),
        F.col("reason"),
        null_if_missing("occurrence_date").alias("occurrence_date"),
        null_if_missing("category").alias("category"),
        null_if_missing("latitude").alias("latitude"),
        null_if_missing("longitude").alias("longitude"),
        *more,
    )


def validate(raw: DataFrame, box: BoundingBox = BRAZIL_BOX) -> DataFrame:
    """Clean, typed rows of a raw table."""
    return clean_rows(tag(raw, box))


def validation_counts(tagged: DataFrame) -> DataFrame:
    """One row: raw_rows, valid_rows, rejected_rows and multi_reason_rows (zeros when empty)."""
    return tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason") == "").alias("valid_rows"),
        F.count_if(F.col("reason") != "").alias("rejected_rows"),
        F.count_if(F.col("_fails") >= 2).alias("multi_reason_rows"),
    )


def rejection_summary(tagged: DataFrame, labels: tuple[str, ...] = RULE_LABELS) -> DataFrame:
    """Rejected rows per single rule label and per exact reason text."""
    rejected = tagged.filter(F.col("reason") != "").select("reason")
    per_reason = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    combos = per_reason.select(F.lit("combination").alias("kind"), F.col("reason").alias("label"), "rows")
    # Every reason is a '; '-joined subset of the labels, so rule totals come from the (small)
    # per-reason table rather than from another pass over the rows.
    rules = (per_reason
             .select(F.explode(F.split(F.col("reason"), REASON_SEPARATOR, -1)).alias("label"), "rows")
             .groupBy("label").agg(F.sum("rows").alias("rows"))
             .select(F.lit("rule").alias("kind"), "label", F.col("rows").cast("bigint").alias("rows")))
    return rules.unionByName(combos)


# --- DuckDB statements of what the validation queries return ----------------------
# `occurrence_raw` is the raw table.  The white-space class lists Unicode White_Space plus
# U+001C..U+001F; RE2's own \s is ASCII only.

_WS = r"[\x{0009}-\x{000d}\x{001c}-\x{0020}\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")) + ")"


def _sql_missing_to_null(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS_SQL} THEN NULL ELSE {col} END"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_title(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


SQL_DATE_RE = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?"
SQL_NUMBER_RE = "(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)"

# Raw rows with parsed values (p_date, p_lat, p_lon, id_key), rule flags f1..f5 and reason.
TAGGED_RAW_SQL = f"""
WITH t AS (
  SELECT *,
    {_sql_strip(_sql_missing_to_null('occurrence_date'))} AS d_t,
    {_sql_strip(_sql_missing_to_null('latitude'))} AS lat_t,
    {_sql_strip(_sql_missing_to_null('longitude'))} AS lon_t,
    {_sql_strip(_sql_missing_to_null('id'))} AS id_t
  FROM occurrence_raw
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_t, '{SQL_DATE_RE}')
          AND coalesce(CAST(nullif(regexp_extract(d_t, '{SQL_DATE_RE}', 5), '') AS INT), 0) <= 23
          AND coalesce(CAST(nullif(regexp_extract(d_t, '{SQL_DATE_RE}', 6), '') AS INT), 0) <= 59
          AND coalesce(CAST(nullif(regexp_extract(d_t, '{SQL_DATE_RE}', 7), '') AS INT), 0) <= 59
          AND CAST(regexp_extract(d_t, '{SQL_DATE_RE}', 1) AS INT) >= 1
      THEN TRY_CAST(printf('%04d-%02d-%02d',
             CAST(regexp_extract(d_t, '{SQL_DATE_RE}', 1) AS INT),
             CAST(regexp_extract(d_t, '{SQL_DATE_RE}', 2) AS INT),
             CAST(regexp_extract(d_t, '{SQL_DATE_RE}', 3) AS INT)) AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(lat_t, '{SQL_NUMBER_RE}') THEN TRY_CAST(lat_t AS DOUBLE) END AS p_lat,
    CASE WHEN regexp_full_match(lon_t, '{SQL_NUMBER_RE}') THEN TRY_CAST(lon_t AS DOUBLE) END AS p_lon,
    CASE WHEN id_t IS NULL THEN NULL
         WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN CAST(TRY_CAST(id_t AS HUGEINT) AS VARCHAR)
         ELSE id END AS id_key,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS p_id
  FROM t
), f AS (
  SELECT *,
    p_date IS NULL AS f1,
    ({_sql_missing_to_null('category')}) IS NULL
      OR regexp_full_match(category, '{_WS}*') AS f2,
    p_lat IS NULL OR p_lon IS NULL AS f3,
    p_lat IS NOT NULL AND p_lon IS NOT NULL
      AND NOT (p_lat BETWEEN -34 AND 6 AND p_lon BETWEEN -74 AND -34) AS f4,
    COUNT(*) OVER (PARTITION BY id_key) > 1 AS f5
  FROM p
)
SELECT *,
  concat_ws('; ',
    CASE WHEN f1 THEN '{INVALID_DATE}' END, CASE WHEN f2 THEN '{BLANK_CATEGORY}' END,
    CASE WHEN f3 THEN '{MISSING_COORDINATES}' END, CASE WHEN f4 THEN '{OUTSIDE_BOX}' END,
    CASE WHEN f5 THEN '{DUPLICATE_ID}' END) AS reason,
  CAST(f1 AS INT) + CAST(f2 AS INT) + CAST(f3 AS INT) + CAST(f4 AS INT) + CAST(f5 AS INT) AS fails
FROM f
"""

TAG_REASONS_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL})
SELECT id, occurrence_date, category, description, city_name, state_code, latitude, longitude,
       source_file, received_at, reason FROM tagged
"""

CLEAN_ROWS_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL})
SELECT p_id AS id, p_date AS occurrence_date,
  {_sql_title(_sql_strip(_sql_missing_to_null('category')))} AS category,
  {_sql_missing_to_null('description')} AS description,
  {_sql_title(_sql_strip(_sql_missing_to_null('city_name')))} AS city_name,
  upper({_sql_strip(_sql_missing_to_null('state_code'))}) AS state_code,
  p_lat AS latitude, p_lon AS longitude, {{'x': p_lon, 'y': p_lat}} AS geom
FROM tagged WHERE reason = ''
"""

REJECTED_ROWS_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL})
SELECT p_id AS id, reason,
  {_sql_missing_to_null('occurrence_date')} AS occurrence_date,
  {_sql_missing_to_null('category')} AS category,
  {_sql_missing_to_null('latitude')} AS latitude,
  {_sql_missing_to_null('longitude')} AS longitude
FROM tagged WHERE reason <> ''
"""

VALIDATION_COUNTS_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL})
SELECT COUNT(*) AS raw_rows, count_if(reason = '') AS valid_rows,
       count_if(reason <> '') AS rejected_rows, count_if(fails >= 2) AS multi_reason_rows
FROM tagged
"""

REJECTION_SUMMARY_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL}), r AS (SELECT reason FROM tagged WHERE reason <> '')
SELECT 'rule' AS kind, label, COUNT(*) AS rows
FROM (SELECT unnest(string_split(reason, '; ')) AS label FROM r) GROUP BY label
UNION ALL
SELECT 'combination' AS kind, reason AS label, COUNT(*) AS rows FROM r GROUP BY reason
"""

RULE_INVALID_DATE_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL}) SELECT id, occurrence_date, source_file FROM tagged WHERE f1
"""
RULE_BLANK_CATEGORY_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL}) SELECT id, category, source_file FROM tagged WHERE f2
"""
RULE_MISSING_COORDINATES_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL}) SELECT id, latitude, longitude, source_file FROM tagged WHERE f3
"""
RULE_OUTSIDE_BBOX_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL})
SELECT id, latitude, longitude, p_lat AS lat, p_lon AS lon FROM tagged WHERE f4
"""
RULE_DUPLICATE_ID_SQL = f"""
WITH tagged AS ({TAGGED_RAW_SQL})
SELECT id, id_key, COUNT(*) OVER (PARTITION BY id_key) AS copies FROM tagged QUALIFY copies > 1
"""

VALIDATED_CITY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_ROWS_SQL})
SELECT city_name, state_code, COUNT(*) AS total_occurrences, MIN(occurrence_date) AS first_occurrence_date,
  MAX(occurrence_date) AS last_occurrence_date, AVG(latitude) AS latitude, AVG(longitude) AS longitude,
  {{'x': AVG(longitude), 'y': AVG(latitude)}} AS geom
FROM clean GROUP BY city_name, state_code
"""
