"""Rating-from-text model: train on landed reviews, score new batch rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import rating_model as rm
from ratewise.plans.cleaning_jobs import new_batch_clean
from ratewise.sources.tables import REVIEW_RECORDS, read_table


def rating_from_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned new-batch reviews with the rating predicted from their text."""
    training = rm.training_rows(read_table(spark, folder, REVIEW_RECORDS)).cache()
    model = rm.fit_rating_model(training)
    training.unpersist()
    batch = new_batch_clean(spark, folder)
    out = rm.predict_ratings(model, batch).select(
        "batch_id", "line_no", "app_id", "reviewId", "score", "content", "predicted_score", "confidence")
    return out
