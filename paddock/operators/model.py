"""Lap-time prediction and driving-style clustering with Spark ML.

Both models train on distributed DataFrames (no sample is collected to the
driver): the regression solves its normal equations from per-partition
sums, and k-means updates its centres from per-partition partial sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

# Numeric gold columns a single sample offers as features for its lap's
# final time.
LAP_TIME_FEATURES = [
    "current_lap_num",
    "speed",
    "throttle",
    "steer",
    "brake",
    "gear",
    "rpm",
    "drs",
    "rev_light_percentage",
    "engine_temp",
    "current_lap_time_in_sec",
    "lap_distance_meters",
    "percentage_completed",
]

LABEL = "time_to_predict"


def _finite_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose features are all finite (NaN or infinite distances cannot train)."""
    cond = F.lit(True)
    for c in columns:
        value = F.col(c).cast("double")
        cond = cond & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return df.where(cond)


def split_by_session(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on sessions whose uid ends in an even digit, test on the rest."""
    last_digit = F.substring(F.col("session_uid"), -1, 1).cast("int")
    return gold.where(last_digit % 2 == 0), gold.where(last_digit % 2 == 1)


def lap_time_pipeline(features: list[str] | None = None) -> Pipeline:
    cols = features or LAP_TIME_FEATURES
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="skip")
    regression = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                                  solver="normal", regParam=1e-6)
    return Pipeline(stages=[assembler, regression])


def fit_lap_time_model(train: DataFrame, features: list[str] | None = None) -> PipelineModel:
    cols = features or LAP_TIME_FEATURES
    clean = _finite_features(train, cols + [LABEL]).select(
        *[F.col(c).cast("double").alias(c) for c in cols + [LABEL]]
    )
    return lap_time_pipeline(cols).fit(clean)


def _finite_or_zero(column: str):
    value = F.col(column).cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0)).alias(column)


def score_laps(model: PipelineModel, gold: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Predictions for every gold row: session, lap, lap seconds and prediction.

    A feature that is not finite (a NaN distance) is scored as zero, so every
    row gets a prediction.
    """
    cols = features or LAP_TIME_FEATURES
    rows = gold.select(
        F.col("session_uid").alias("_session"),
        F.col("current_lap_num").cast("int").alias("_lap"),
        F.col("current_lap_time_in_sec").cast("double").alias("_lap_sec"),
        *[_finite_or_zero(c) for c in cols],
    )
    scored = model.transform(rows)
    return scored.select(
        F.col("_session").alias("session_uid"),
        F.col("_lap").alias("current_lap_num"),
        F.col("_lap_sec").alias("current_lap_time_in_sec"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def lap_time_regression(gold: DataFrame) -> DataFrame:
    """Fit on the training sessions and predict every test row."""
    train, test = split_by_session(gold)
    model = fit_lap_time_model(train)
    return score_laps(model, test)


# Per-lap summary columns that describe how a lap was driven.
STYLE_FEATURES = ["avg_speed", "max_speed", "avg_throttle", "avg_brake", "brake_share", "avg_gear"]


def lap_style_features(silver: DataFrame) -> DataFrame:
    """One row per session and lap: speed, pedal and gear use."""
    return silver.groupBy("session_uid", "current_lap_num").agg(
        F.avg(F.col("speed").cast("double")).alias("avg_speed"),
        F.max(F.col("speed").cast("double")).alias("max_speed"),
        F.avg(F.col("throttle").cast("double") * 100).alias("avg_throttle"),
        F.avg(F.col("brake").cast("double") * 100).alias("avg_brake"),
        F.avg(F.when(F.col("brake") > 0, 1.0).otherwise(0.0)).alias("brake_share"),
        F.avg(F.col("gear").cast("double")).alias("avg_gear"),
        F.count(F.lit(1)).alias("samples"),
    )


def lap_style_clusters(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster laps into driving styles with k-means on scaled summaries.

    A lap with an average that is not finite gets a null style.
    """
    every = stored(lap_style_features(silver))
    laps = _finite_features(every, STYLE_FEATURES)
    assembler = VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="style")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(laps)
    styles = model.transform(laps).select("session_uid", "current_lap_num", F.col("style").cast("int").alias("style"))
    return every.join(styles, ["session_uid", "current_lap_num"], "left").select(
        "session_uid", "current_lap_num", "samples", *STYLE_FEATURES, "style"
    )


def lap_time_model_metrics(gold: DataFrame) -> DataFrame:
    """Test-set error of the lap-time model against predicting the training mean.

    One row: training and test rows, the model's RMSE, the RMSE of always
    predicting the training label mean, and their ratio (below 1 means the
    model helps).  The training mean is a single number taken to the driver.
    """
    train, test = split_by_session(gold)
    fitted = fit_lap_time_model(train)
    summary = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("m")).first()
    rows = test.select(F.col(LABEL).cast("double").alias(LABEL), *[_finite_or_zero(c) for c in LAP_TIME_FEATURES])
    predicted = fitted.transform(rows)
    error = F.col("prediction") - F.col(LABEL)
    baseline = F.lit(summary["m"]).cast("double") - F.col(LABEL)
    return predicted.agg(
        F.lit(summary["n"]).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(error * error)).alias("model_rmse"),
        F.sqrt(F.avg(baseline * baseline)).alias("mean_rmse"),
    ).withColumn("ratio", F.col("model_rmse") / F.col("mean_rmse"))
