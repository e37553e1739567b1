"""Predict a review's star rating from its text with Spark ML.

Text is lower-cased and split into word tokens, hashed into a fixed-width
term-frequency vector (no vocabulary to collect on the driver), weighted by
inverse document frequency and fed to a multinomial logistic regression.
Training is distributed: each iteration aggregates gradients across
partitions, and only the model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 13


def training_rows(records: DataFrame) -> DataFrame:
    """Latest version of each review with text and a score from 1 to 5."""
    latest = (records.where(F.col("reviewId").isNotNull())
              .groupBy("reviewId").agg(F.max(F.struct("landed_at", "seq", "content", "score")).alias("_v"))
              .select("reviewId", F.col("_v.content").alias("content"), F.col("_v.score").alias("score")))
    return (latest.where(F.col("content").isNotNull() & F.col("score").between(1, 5))
            .select("reviewId", F.coalesce(F.col("content"), F.lit("")).alias("text"),
                    (F.col("score") - 1).cast("double").alias("label")))


def rating_pipeline(num_features: int = NUM_FEATURES, max_iter: int = 30,
                    reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=max_iter, regParam=reg_param),
    ])


def fit_rating_model(training: DataFrame, **params) -> PipelineModel:
    return rating_pipeline(**params).fit(training)


def predict_ratings(model: PipelineModel, rows: DataFrame, text_col: str = "content") -> DataFrame:
    """Add predicted_score (1 to 5) and its probability to ``rows``."""
    prepared = rows.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    scored = model.transform(prepared)
    from pyspark.ml.functions import vector_to_array

    probs = vector_to_array("probability")
    return (scored.withColumn("predicted_score", (F.col("prediction") + 1).cast("int"))
            .withColumn("confidence", F.array_max(probs))
            .drop("text", "tokens", "tf", "features", "rawPrediction", "probability", "prediction"))


def held_out_accuracy(training: DataFrame, fraction: float = 0.2, seed: int = 7, **params) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on a held-out split."""
    train, test = training.randomSplit([1 - fraction, fraction], seed=seed)
    model = fit_rating_model(train, **params)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = test.agg(F.avg((F.col("label") == F.lit(top)).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)


# Labels by score: up to 2 negative, from 4 positive, else neutral.
SENTIMENTS = ["negative", "neutral", "positive"]


def sentiment_number(score: str) -> Column:
    """Place in ``SENTIMENTS`` of the label that a score stands for."""
    return F.when(F.col(score) >= 4, 2.0).when(F.col(score) <= 2, 0.0).when(F.col(score).isNotNull(), 1.0)


def fit_sentiment_model(records: DataFrame, **params) -> PipelineModel:
    """Learn the label of a review's score from its text, over all rows that have both."""
    rows = records.select(F.col("content").alias("text"), sentiment_number("score").alias("label"))
    rows = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"(?U)\S")).cache()
    model = fit_rating_model(rows, **params)
    rows.unpersist()
    return model


def predict_sentiment(model: PipelineModel, rows: DataFrame, text_col: str = "content") -> DataFrame:
    """Add ``sentiment``, which depends on the text alone; text without a letter or sign is neutral."""
    scored = model.transform(rows.withColumn("text", F.coalesce(F.col(text_col), F.lit(""))))
    label = F.element_at(F.array(*map(F.lit, SENTIMENTS)), F.col("prediction").cast("int") + 1)
    return scored.withColumn("sentiment", F.when(F.col("text").rlike(r"(?U)\S"), label).otherwise("neutral")).select(
        *rows.columns, "sentiment")
