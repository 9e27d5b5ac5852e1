"""GeoJSON point features, one Feature per line.

Writing turns each row into one JSON text with `properties` and a Point `geometry` with
coordinates [longitude, latitude]; one feature per line keeps the files splittable.  Reading
parses each line once into Spark's VARIANT type and checks the JSON types of the parts it
needs, so numbers written as strings, truncated lines or non-point geometries are caught
without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.geometry import make_point
from geoledger.session import materialize

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
# Problems of a feature line, in the order they are checked.
PROBLEMS = ("not_json", "not_feature", "no_properties", "no_geometry", "not_point", "bad_coordinates")


def feature_json(df: DataFrame, properties: list[str], lon: str = "longitude", lat: str = "latitude",
                 date_columns: tuple[str, ...] = ()) -> Column:
    """One GeoJSON Feature as JSON text; NULL properties are written as JSON null."""
    props = F.struct(*[(F.date_format(c, "yyyy-MM-dd") if c in date_columns else F.col(c)).alias(c)
                       for c in properties])
    geometry = F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), props.alias("properties"), geometry.alias("geometry"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_features(df: DataFrame, path: str, properties: list[str], lon: str = "longitude", lat: str = "latitude",
                   date_columns: tuple[str, ...] = ()) -> None:
    """Replace the folder at `path` with one Feature per line."""
    df.select(feature_json(df, properties, lon, lat, date_columns).alias("value")) \
        .write.mode("overwrite").option("compression", "none").text(path)


def with_feature_checks(df: DataFrame, text: str = "feature") -> DataFrame:
    """Add `_v` (the parsed VARIANT) and `problem`, the first failed check or NULL when well formed."""
    # The parser stops after one JSON value. In an array that must go on with a mark made from the
    # line itself, text after the feature is an error too.
    mark = F.concat(F.lit("#"), F.xxhash64(text).cast("string"))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), mark, F.lit('"]')))
    df = df.withColumn("_pair", pair)
    whole = (F.try_variant_get("_pair", "$[1]", "string") == mark) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    v = F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))
    df = df.withColumn("_v", v).drop("_pair")
    v = F.col("_v")
    top = F.schema_of_variant(v)
    ftype = F.try_variant_get(v, "$.type", "variant")
    props = F.try_variant_get(v, "$.properties", "variant")
    geom = F.try_variant_get(v, "$.geometry", "variant")
    gtype = F.try_variant_get(v, "$.geometry.type", "variant")
    coords = F.try_variant_get(v, "$.geometry.coordinates", "variant")
    c0 = F.try_variant_get(v, "$.geometry.coordinates[0]", "variant")
    c1 = F.try_variant_get(v, "$.geometry.coordinates[1]", "variant")
    c2 = F.try_variant_get(v, "$.geometry.coordinates[2]", "variant")

    def is_string(x: Column, value: str) -> Column:
        return (F.schema_of_variant(x) == "STRING") & (F.try_variant_get(x, "$", "string") == value)
    good_coords = (F.schema_of_variant(coords).startswith("ARRAY")
                   & F.coalesce(F.schema_of_variant(c0).rlike(NUMERIC_TYPES), F.lit(False))
                   & F.coalesce(F.schema_of_variant(c1).rlike(NUMERIC_TYPES), F.lit(False))
                   & c2.isNull())
    problem = (F.when(v.isNull() | ~top.startswith("OBJECT"), "not_json")
               .when(~F.coalesce(is_string(ftype, "Feature"), F.lit(False)), "not_feature")
               .when(~F.coalesce(F.schema_of_variant(props).startswith("OBJECT"), F.lit(False)), "no_properties")
               .when(geom.isNull() | F.coalesce(F.is_variant_null(geom), F.lit(True)), "no_geometry")
               .when(~F.coalesce(is_string(gtype, "Point"), F.lit(False)), "not_point")
               .when(~F.coalesce(good_coords, F.lit(False)), "bad_coordinates"))
    return df.withColumn("problem", problem)


def _string_prop(v: Column, name: str) -> Column:
    x = F.try_variant_get(v, f"$.properties.{name}", "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _typed_values() -> dict[str, Column]:
    """What a well-formed feature says, from its parsed VARIANT `_v`."""
    v = F.col("_v")
    idv = F.try_variant_get(v, "$.properties.id", "variant")
    id_type = F.schema_of_variant(idv)
    id_text = F.try_variant_get(idv, "$", "string")
    ident = (F.when(id_type.rlike(INTEGER_TYPES), F.try_variant_get(idv, "$", "bigint"))
             .when((id_type == "STRING") & id_text.rlike("^[0-9]+$"), id_text.try_cast("bigint")))
    date_text = _string_prop(v, "occurrence_date")
    day = F.when(date_text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    lon = F.try_variant_get(v, "$.geometry.coordinates[0]", "double")
    lat = F.try_variant_get(v, "$.geometry.coordinates[1]", "double")
    return {"id": ident, "occurrence_date": day,
            **{c: _string_prop(v, c) for c in ("category", "description", "city_name", "state_code")},
            "latitude": lat, "longitude": lon, "geom": make_point(lon, lat)}


def parsed_features(checked: DataFrame) -> DataFrame:
    """Typed rows of the well-formed features of a frame from `with_feature_checks`."""
    return checked.filter(F.col("problem").isNull()).select(
        *[c for c in checked.columns if c not in ("_v", "problem", "feature")],
        *[value.alias(name) for name, value in _typed_values().items()])


def split_features(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the well-formed `lines` (line_id, source_file, feature), and the others with their problem.

    Every line is parsed once. Filters on what was parsed would parse it again for each mention, so the
    parsed rows are written down before they are told apart.
    """
    values = _typed_values()
    rows = materialize(with_feature_checks(lines).select(
        "line_id", "source_file", F.when(F.col("problem").isNotNull(), F.col("feature")).alias("feature"), "problem",
        F.struct(*[value.alias(name) for name, value in values.items()]).alias("typed")), "features")
    return (rows.filter(F.col("problem").isNull()).select("line_id", *[f"typed.{name}" for name in values]),
            rows.filter(F.col("problem").isNotNull()).select("line_id", "source_file", "feature", "problem"))


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of feature lines as a `feature` text column."""
    return spark.read.text(path).withColumnRenamed("value", "feature")


def write_feature_collections(df: DataFrame, path: str, properties: list[str], key: str = "id",
                              max_features: int = 50_000, lon: str = "longitude", lat: str = "latitude",
                              date_columns: tuple[str, ...] = ()) -> int:
    """Replace the folder at `path` with FeatureCollection files, one per hash shard of `key`.

    The number of shards is ceil(rows / max_features), so no collection (and no task writing
    one) holds more than about `max_features` features.  Returns the number of shards.
    """
    n = df.count()
    shards = max(1, -(-n // max_features))
    feats = df.select(F.pmod(F.xxhash64(F.col(key)), F.lit(shards)).alias("_shard"),
                      feature_json(df, properties, lon, lat, date_columns).alias("_f"))
    collections = (feats.repartition(shards, "_shard").groupBy("_shard")
                   .agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                 F.array_join(F.collect_list("_f"), ","), F.lit("]}")).alias("value")))
    collections.select("value").write.mode("overwrite").option("compression", "none").text(path)
    return shards


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """FeatureCollection files as one `feature` JSON text per feature (each file is read whole by
    one task, so files should stay bounded, as `write_feature_collections` makes them)."""
    files = spark.read.option("wholetext", "true").text(path)
    feats = F.try_variant_get(F.try_parse_json("value"), "$.features", "array<variant>")
    return files.select(F.explode(feats).alias("_v")).select(F.to_json("_v").alias("feature"))


# --- DuckDB statements of the results -------------------------------------------------------------------

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
GEOJSON_CHECKS_SQL = f"""
SELECT *,
  CASE WHEN NOT coalesce(json_valid(feature), false) OR json_type(feature) <> 'OBJECT' THEN 'not_json'
       WHEN coalesce(json_type(feature, '$.type'), '') <> 'VARCHAR' OR feature->>'$.type' <> 'Feature' THEN 'not_feature'
       WHEN coalesce(json_type(feature, '$.properties'), '') <> 'OBJECT' THEN 'no_properties'
       WHEN coalesce(json_type(feature, '$.geometry'), 'NULL') = 'NULL' THEN 'no_geometry'
       WHEN coalesce(json_type(feature, '$.geometry.type'), '') <> 'VARCHAR'
            OR feature->>'$.geometry.type' <> 'Point' THEN 'not_point'
       WHEN coalesce(json_type(feature, '$.geometry.coordinates'), '') <> 'ARRAY'
            OR json_array_length(feature, '$.geometry.coordinates') <> 2
            OR coalesce(json_type(feature, '$.geometry.coordinates[0]'), '') NOT IN {_NUM}
            OR coalesce(json_type(feature, '$.geometry.coordinates[1]'), '') NOT IN {_NUM} THEN 'bad_coordinates'
  END AS problem
FROM occurrence_geojson
"""

GEOJSON_LINE_PROBLEMS_SQL = f"SELECT line_id, source_file, problem FROM ({GEOJSON_CHECKS_SQL}) WHERE problem IS NOT NULL"


def _str(name: str) -> str:
    return f"CASE WHEN json_type(feature, '$.properties.{name}') = 'VARCHAR' THEN feature->>'$.properties.{name}' END"


INGEST_GEOJSON_FEATURES_SQL = f"""
SELECT line_id,
  CASE WHEN json_type(feature, '$.properties.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(feature->>'$.properties.id' AS BIGINT)
       WHEN json_type(feature, '$.properties.id') = 'VARCHAR' AND regexp_full_match(feature->>'$.properties.id', '[0-9]+')
       THEN TRY_CAST(feature->>'$.properties.id' AS BIGINT) END AS id,
  CASE WHEN regexp_full_match({_str('occurrence_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST({_str('occurrence_date')} AS DATE) END AS occurrence_date,
  {_str('category')} AS category, {_str('description')} AS description, {_str('city_name')} AS city_name,
  {_str('state_code')} AS state_code,
  CAST(feature->>'$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
  CAST(feature->>'$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
  {{'x': CAST(feature->>'$.geometry.coordinates[0]' AS DOUBLE),
    'y': CAST(feature->>'$.geometry.coordinates[1]' AS DOUBLE)}} AS geom
FROM ({GEOJSON_CHECKS_SQL}) WHERE problem IS NULL
"""


def _clean_geojson_sql():
    from geoledger.operators.validation import CLEAN_ROWS_SQL
    return f"""
SELECT id, strftime(occurrence_date, '%Y-%m-%d') AS occurrence_date, category, description, city_name, state_code,
  latitude, longitude, 'Point' AS geometry_type, longitude AS geometry_x, latitude AS geometry_y
FROM ({CLEAN_ROWS_SQL})
"""


WRITE_CLEAN_GEOJSON_SQL = _clean_geojson_sql()


def _layers_sql():
    from geoledger.operators.layers import HEAT_GRID_SQL
    return f"""
SELECT 'cities' AS layer, coalesce(city_name, '') || '/' || coalesce(state_code, '') AS feature_key,
  COUNT(*) AS total, AVG(longitude) AS longitude, AVG(latitude) AS latitude
FROM occurrence_store GROUP BY city_name, state_code
UNION ALL
SELECT 'cells', CAST(cx AS VARCHAR) || '/' || CAST(cy AS VARCHAR), points, longitude, latitude FROM ({HEAT_GRID_SQL})
"""


EXPORT_LAYERS_GEOJSON_SQL = _layers_sql()
