"""Models trained with Spark ML: spatial k-means clusters and a category classifier.

Both train distributed (Spark ML estimators over DataFrames); nothing is fitted on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.functions.geometry import haversine_km


def kmeans_clusters(store: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 50) -> tuple[DataFrame, DataFrame]:
    """Cluster stored points (longitude, latitude) into k groups by Lloyd's iterations (k-means||
    initialisation).  Returns (per-point assignment, per-cluster summary with centre, size and mean
    great-circle distance to the centre). Without any point both are empty."""
    pts = store.select("id", "latitude", "longitude").filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if pts.isEmpty():
        return (pts.withColumn("cluster", F.lit(0)), store.sparkSession.createDataFrame(
            [], "cluster int, latitude double, longitude double, points long, mean_distance_km double"))
    feats = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats).select("id", "latitude", "longitude", F.col("cluster").cast("int"))
    centres = [(i, float(c[1]), float(c[0])) for i, c in enumerate(model.clusterCenters())]
    centre_df = store.sparkSession.createDataFrame(centres, "cluster int, centre_lat double, centre_lon double")
    joined = assigned.join(F.broadcast(centre_df), "cluster")
    summary = joined.groupBy("cluster", "centre_lat", "centre_lon").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(haversine_km("latitude", "longitude", "centre_lat", "centre_lon")).alias("mean_distance_km"))
    return assigned, summary.select("cluster", F.col("centre_lat").alias("latitude"),
                                    F.col("centre_lon").alias("longitude"), "points", "mean_distance_km")


@dataclass
class CategoryModel:
    model: PipelineModel
    held_out_accuracy: float
    held_out_rows: int


def train_category_model(store: DataFrame, holdout_mod: int = 5, num_features: int = 1 << 18) -> CategoryModel:
    """Multinomial naive Bayes on TF-IDF of description words, labelled by stored category.

    Rows whose id is divisible by `holdout_mod` are held out to measure accuracy. A category that only
    they have can't be predicted, so its rows count as misses.
    """
    labelled = store.select("id", "description", "category").filter(F.col("description").isNotNull())
    train = labelled.filter(F.pmod("id", F.lit(holdout_mod)) != 0)
    held = labelled.filter(F.pmod("id", F.lit(holdout_mod)) == 0)
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="description", outputCol="words", pattern=r"[\p{L}\p{Nd}]+", gaps=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial"),
    ])
    model = pipeline.fit(train)
    scored = predict_categories(model, held).agg(F.count_if(F.col("predicted_category") == F.col("category")).alias("hit"),
                                                 F.count(F.lit(1)).alias("n")).collect()[0]
    acc = (scored.hit / scored.n) if scored.n else float("nan")
    return CategoryModel(model, acc, scored.n)


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """`rows` (with `description`) plus predicted_category."""
    labels = model.stages[0].labels
    fitted = PipelineModel(stages=model.stages[1:])
    out = fitted.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(out).drop("words", "tf", "features", "rawPrediction", "probability", "prediction")
