"""Repairs of quarantined raw rows that have one plain correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoledger.functions.parse import clean_token, parse_date, parse_number
from geoledger.operators import validation as V
from geoledger.session import materialize

DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _with_repair(rows: DataFrame, name: str, applies: Column, values: dict[str, Column]) -> DataFrame:
    """Replace columns where `applies` holds and note the repair's name."""
    return (rows.withColumn("_applies", F.coalesce(applies, F.lit(False)))
            .withColumns({c: F.when(F.col("_applies"), v).otherwise(F.col(c)) for c, v in values.items()}
                         | {"_repairs": F.when(F.col("_applies"), F.array_append("_repairs", F.lit(name))).otherwise(F.col("_repairs"))})
            .drop("_applies"))


def merge_copies(raw: DataFrame) -> DataFrame:
    """Rows equal in all record columns become one."""
    return (raw.groupBy(*V.RECORD_COLUMNS).agg(F.count("*").alias("_rows"))
            .withColumn("_repairs", F.when(F.col("_rows") > 1, F.array(F.lit("copies"))).otherwise(F.array().cast("array<string>")))
            .drop("_rows"))


def read_day_first(rows: DataFrame) -> DataFrame:
    """A date written d/M/yyyy that is a real day counts as that day."""
    text = clean_token("occurrence_date")
    day = F.concat_ws("-", *[F.regexp_extract(text, DAY_FIRST, i) for i in (3, 2, 1)])
    with_day = rows.withColumn("_day", F.when(text.rlike(DAY_FIRST), day))
    return _with_repair(with_day, "date", parse_date("_day").isNotNull(), {"occurrence_date": F.col("_day")}).drop("_day")


def read_decimal_comma(rows: DataFrame) -> DataFrame:
    """A coordinate that is numeric once its only comma is a point counts as that number."""
    names = ("latitude", "longitude")
    pointed = rows.withColumns({f"_{c}": F.when(F.regexp_count(c, F.lit(",")) == 1, F.translate(c, ",", ".")) for c in names})
    fits = {c: F.coalesce(parse_number(f"_{c}").isNotNull(), F.lit(False)) for c in names}
    return _with_repair(pointed, "comma", fits["latitude"] | fits["longitude"],
                        {c: F.when(fits[c], F.col(f"_{c}")).otherwise(F.col(c)) for c in names}).drop("_latitude", "_longitude")


def exchange_coordinates(rows: DataFrame, box: V.BoundingBox = V.BRAZIL_BOX) -> DataFrame:
    """Numeric coordinates outside the box, but inside it once exchanged, are exchanged."""
    numbers = rows.withColumns({"_lat": parse_number("latitude"), "_lon": parse_number("longitude"),
                                "_exchanged": F.struct("latitude", "longitude")})
    lat, lon = F.col("_lat"), F.col("_lon")
    return _with_repair(numbers, "swap", ~box.contains(lat, lon) & box.contains(lon, lat),
                        {"latitude": F.col("_exchanged.longitude"), "longitude": F.col("_exchanged.latitude")}
                        ).drop("_lat", "_lon", "_exchanged")


def tag_repaired(raw: DataFrame) -> DataFrame:
    """The raw table after all repairs, judged anew by every validation rule; `_repairs` names those applied.

    Repeated ids are looked for in the whole repaired table, so a recovered row never shares its id with a
    row that was valid before.
    """
    repaired = exchange_coordinates(read_decimal_comma(read_day_first(merge_copies(raw))))
    return V.tag(materialize(repaired, "repaired"))


def recovered_rows(tagged: DataFrame) -> DataFrame:
    """Typed rows that pass thanks to a repair, with the repairs' names in order.

    A row that passes without any repair was valid before, so it isn't among them.
    """
    return V.clean_rows(tagged.where(F.size("_repairs") > 0), F.array_join("_repairs", "; ").alias("repairs"))


# --- DuckDB statement of the result over `occurrence_raw` --------------------------------------------

def _recovered_sql() -> str:
    number = f"(?i){V.SQL_NUMBER_RE[4:]}"
    fits = {c: f"coalesce(len({c}) - len(replace({c}, ',', '')) = 1 AND regexp_full_match({V._sql_strip(f'''replace({c}, ',', '.')''')}, '{number}'), false)"
            for c in ("latitude", "longitude")}
    value = {c: f"CASE WHEN regexp_full_match({V._sql_strip(V._sql_missing_to_null(c))}, '{number}') THEN "
                f"TRY_CAST({V._sql_strip(V._sql_missing_to_null(c))} AS DOUBLE) END" for c in ("latitude", "longitude")}
    day = V._sql_strip("occurrence_date")
    turned = f"try_strptime({day}, '%d/%m/%Y')"
    others = "id, category, description, city_name, state_code"
    out = "({a} IS NOT NULL AND {b} IS NOT NULL AND NOT ({a} BETWEEN -34 AND 6 AND {b} BETWEEN -74 AND -34) " \
          "AND {b} BETWEEN -34 AND 6 AND {a} BETWEEN -74 AND -34)".format(a=value["latitude"], b=value["longitude"])
    repaired = f"""
SELECT {others}, occurrence_date, CASE WHEN swap THEN longitude ELSE latitude END AS latitude,
  CASE WHEN swap THEN latitude ELSE longitude END AS longitude, NULL AS source_file, NULL AS received_at,
  concat_ws('; ', CASE WHEN n > 1 THEN 'copies' END, CASE WHEN turned THEN 'date' END, CASE WHEN comma THEN 'comma' END,
            CASE WHEN swap THEN 'swap' END) AS repairs
FROM (SELECT *, {out} AS swap FROM (
  SELECT {others}, n, regexp_full_match({day}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {turned} IS NOT NULL AS turned,
    CASE WHEN regexp_full_match({day}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {turned} IS NOT NULL
      THEN strftime({turned}, '%Y-%m-%d') ELSE occurrence_date END AS occurrence_date,
    {fits['latitude']} OR {fits['longitude']} AS comma,
    CASE WHEN {fits['latitude']} THEN replace(latitude, ',', '.') ELSE latitude END AS latitude,
    CASE WHEN {fits['longitude']} THEN replace(longitude, ',', '.') ELSE longitude END AS longitude
  FROM (SELECT {', '.join(V.RECORD_COLUMNS)}, COUNT(*) AS n FROM occurrence_raw GROUP BY ALL)))
"""
    judged = V.CLEAN_ROWS_SQL.replace("FROM occurrence_raw", f"FROM ({repaired})").replace("AS geom\nFROM", "AS geom, repairs\nFROM")
    return f"SELECT * FROM ({judged}) WHERE repairs <> ''"


RECOVERED_ROWS_SQL = _recovered_sql()
