"""Learned summaries of fire detections: a confidence classifier and spatial hotspots (MLlib)."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measured values the classifier may use; nothing that identifies a row or a place.
NUMERIC_FEATURES = ["brightness", "bright_t31", "frp", "scan", "track"]
CATEGORICAL_FEATURES = ["daynight", "satellite"]
HIGH_CONFIDENCE = 80
TRAIN_YEARS = tuple(range(2003, 2017))
SCORE_YEARS = (2017, 2018)


def _prepared(fires: DataFrame) -> DataFrame:
    f = fires.where(F.col("confidence").isNotNull())
    f = f.withColumn("label", (F.col("confidence") >= HIGH_CONFIDENCE).cast("double"))
    # Radiative power has a long right tail: model its logarithm.
    f = f.withColumn("log_frp", F.log1p(F.greatest(F.col("frp"), F.lit(0.0))))
    f = f.withColumn("t_diff", F.col("brightness") - F.col("bright_t31"))
    for c in CATEGORICAL_FEATURES:
        f = f.withColumn(c, F.coalesce(F.col(c), F.lit("?")))
    return f


def confidence_pipeline() -> Pipeline:
    numeric = ["brightness", "bright_t31", "log_frp", "scan", "track", "t_diff"]
    imputed = [f"{c}_i" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    stages += [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                                  outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4))
    return Pipeline(stages=stages)


def fit_confidence_model(fires: DataFrame) -> PipelineModel:
    """Fit on the training years (a distributed logistic regression)."""
    train = _prepared(fires).where(F.col("year").isin(*TRAIN_YEARS))
    return confidence_pipeline().fit(train)


def score_confidence(model: PipelineModel, fires: DataFrame) -> DataFrame:
    """``(year, index, confidence, probability)`` for every scored row, repeats included."""
    test = _prepared(fires).where(F.col("year").isin(*SCORE_YEARS))
    scored = model.transform(test)
    return scored.select("year", "index", "confidence", "label",
                         F.get(vector_to_array("probability"), 1).alias("probability"))


def confidence_metrics(scored: DataFrame, base_rate: float) -> dict:
    """Test AUC, log loss, and the log loss of always predicting the training base rate."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    eps = 1e-15
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    b = min(max(base_rate, eps), 1 - eps)
    ll_base = -(F.col("label") * F.lit(float(__import__("math").log(b)))
                + (1 - F.col("label")) * F.lit(float(__import__("math").log(1 - b))))
    row = scored.agg(F.avg(ll).alias("ll"), F.avg(ll_base).alias("ll_base")).first()
    return {"auc": auc, "log_loss": row["ll"], "base_log_loss": row["ll_base"]}


def fire_confidence_model(fires: DataFrame, model_path: str | None = None) -> tuple[DataFrame, dict]:
    """Train on 2003-2016, score 2017-2018; optionally store the model with its feature list."""
    model = fit_confidence_model(fires)
    base_rate = _prepared(fires).where(F.col("year").isin(*TRAIN_YEARS)).agg(F.avg("label")).first()[0]
    scored = score_confidence(model, fires)
    metrics = confidence_metrics(scored, base_rate)
    if model_path:
        model.write().overwrite().save(f"{model_path}/model")
        info = {"numeric": NUMERIC_FEATURES, "categorical": CATEGORICAL_FEATURES, "metrics": metrics,
                "label": f"confidence >= {HIGH_CONFIDENCE}"}
        spark = fires.sparkSession
        spark.createDataFrame([(json.dumps(info),)], "info string").coalesce(1).write.mode("overwrite").text(
            f"{model_path}/features")
    return scored.drop("label"), metrics


def fire_hotspot_kmeans(fires: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """k-means over valid fire locations: ``(cluster, center_x, center_y, fires, mean_distance_deg)``.

    MLlib runs the k-means|| initialisation and Lloyd iterations as
    distributed aggregations; only the k centres reach the driver.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    pts = fires.where(lon.isNotNull() & lat.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))
    vec = VectorAssembler(inputCols=["longitude", "latitude"], outputCol="features").transform(pts.select("longitude", "latitude"))
    model = KMeans(k=k, seed=seed, maxIter=30).fit(vec)
    centers = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    spark = fires.sparkSession
    cdf = spark.createDataFrame(centers, "cluster int, center_x double, center_y double")
    assigned = model.transform(vec).select(F.col("prediction").cast("int").alias("cluster"), "longitude", "latitude")
    joined = assigned.join(F.broadcast(cdf), "cluster")
    dist = F.sqrt((F.col("longitude") - F.col("center_x")) ** 2 + (F.col("latitude") - F.col("center_y")) ** 2)
    return joined.groupBy("cluster", "center_x", "center_y").agg(
        F.count(F.lit(1)).alias("fires"), F.avg(dist).alias("mean_distance_deg"))
