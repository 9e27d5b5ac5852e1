"""One occurrence table from three sources: the validated feed, exported features and what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions.text import is_blank, normalize_code, normalize_name
from geoledger.operators import merge as MG
from geoledger.operators import validation as V
from geoledger.operators.skew import shuffled
from geoledger.operators.spatial import assign_points
from geoledger.session import materialize
from geoledger.sources.geojson import parsed_features

CARRIED = [c for c in MG.OCCURRENCE_COLUMNS if c != "created_at"]


def feature_batch(features: DataFrame) -> DataFrame:
    """Typed features ready to merge by id: those with an id, a category and a point inside the national box.

    Of an id on several lines the greatest line_id wins. Names are normalised as in validation.
    """
    fit = features.filter(F.col("id").isNotNull() & ~is_blank("category")
                          & V.BRAZIL_BOX.contains(F.col("latitude"), F.col("longitude")))
    return MG.latest_per_id(fit, "line_id").select(
        "id", "occurrence_date", normalize_name("category").alias("category"), "description",
        normalize_name("city_name").alias("city_name"), normalize_code("state_code").alias("state_code"),
        "latitude", "longitude", "geom")


def integrate(feed: DataFrame, features: DataFrame, store: DataFrame, municipality: DataFrame) -> DataFrame:
    """One row per id of any source, placed in its municipality, with its source.

    A row comes whole from the feed, else from the features, else from the store. Only a missing city or
    state is filled, from the municipality that contains the point. Feeding the result back as the store
    changes nothing. Rows without an id are left out. `features` are typed, or as `with_feature_checks` leaves them.
    """
    if "problem" in features.columns:
        features = parsed_features(features)
    merged, sources = None, [("feed", feed), ("feature", materialize(feature_batch(features), "feature-batch")), ("store", store)]
    for name, rows in sources:
        rows = rows.filter(F.col("id").isNotNull()).select(*CARRIED, F.lit(name).alias("source"))
        merged = rows if merged is None else merged.unionByName(rows.join(shuffled(merged.select("id")), "id", "left_anti"))
    placed = assign_points(merged, municipality)
    return placed.select(*[c for c in CARRIED if c not in ("city_name", "state_code")],
                         F.coalesce("city_name", normalize_name("municipality_name")).alias("city_name"),
                         F.coalesce("state_code", normalize_code("municipality_state")).alias("state_code"),
                         "municipality_id", "source").select(*CARRIED, "municipality_id", "source")


# --- DuckDB statement of the result -------------------------------------------------------------------

def _integrated_sql() -> str:
    from geoledger.operators.spatial import PLACED_POINTS_SQL
    from geoledger.operators.validation import CLEAN_ROWS_SQL, _sql_missing_to_null, _sql_strip, _sql_title
    from geoledger.sources.geojson import INGEST_GEOJSON_FEATURES_SQL

    def name(column: str) -> str:
        return _sql_title(_sql_strip(_sql_missing_to_null(column)))

    def code(column: str) -> str:
        return f"upper({_sql_strip(_sql_missing_to_null(column))})"
    columns = ", ".join(CARRIED)
    return f"""
WITH features AS (SELECT id, occurrence_date, {name('category')} AS category, description, {name('city_name')} AS city_name,
    {code('state_code')} AS state_code, latitude, longitude, geom FROM ({INGEST_GEOJSON_FEATURES_SQL})
  WHERE id IS NOT NULL AND {_sql_strip(_sql_missing_to_null('category'))} <> ''
    AND latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -34
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1),
every AS (SELECT {columns}, 'feed' AS source, 1 AS rank FROM ({CLEAN_ROWS_SQL}) UNION ALL SELECT {columns}, 'feature', 2 FROM features
  UNION ALL SELECT {columns}, 'store', 3 FROM occurrence_store),
merged AS (SELECT * FROM every WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rank) = 1),
placed AS ({PLACED_POINTS_SQL.replace('occurrence_store', 'merged')})
SELECT p.* EXCLUDE (city_name, state_code, rank), coalesce(p.city_name, {name('m.city_name')}) AS city_name,
  coalesce(p.state_code, {code('m.state_code')}) AS state_code
FROM placed p LEFT JOIN municipality m ON p.municipality_id = m.id
"""


INTEGRATED_SQL = _integrated_sql()
