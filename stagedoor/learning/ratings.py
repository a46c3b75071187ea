"""Rating prediction from review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stagedoor.functions.text import words
from stagedoor.learning import STABLE_DECIMALS, NUM_HASH_FEATURES
from stagedoor.operators.sizing import repartition_if_small
from stagedoor.operators.survivors import last_per_key
from stagedoor.storage.scratch import materialize

# L2 penalty expressed as an equivalent number of reviews, so regularization weakens as the training set grows.
_RIDGE_PENALTY = 1.5


def predict_ratings(
    reviews: DataFrame, train_cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Predict ratings with ridge regression on L2-normalized hashed term frequencies.

    Reviews posted before ``train_cutoff`` are used for training, and the rest are scored.
    """
    rated_reviews = reviews.select(
        "reviewid", "posted_at", "score", "review_text"
    ).dropna(subset=["posted_at", "score"])
    latest_reviews = repartition_if_small(
        last_per_key(rated_reviews, ["reviewid"], ["posted_at", "score", "review_text"])
    )
    tokenized_reviews = materialize(
        latest_reviews.select(
            col("reviewid").alias("review_id"),
            col("score").alias("rating"),
            (col("posted_at").cast("date") < train_cutoff).alias("trains"),
            words("review_text").alias("words"),
        )
    )
    train_df = tokenized_reviews.filter("trains")
    scoring_df = tokenized_reviews.filter("NOT trains")

    num_examples = train_df.count()
    if not num_examples:
        return scoring_df.select("review_id", "rating", lit(0.0).alias("predicted"))

    def with_features(df: DataFrame) -> DataFrame:
        term_counts_df = HashingTF(
            inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES
        ).transform(df)
        return Normalizer(inputCol="counts", outputCol="features").transform(
            term_counts_df
        )

    regression = LinearRegression(
        labelCol="rating",
        predictionCol="predicted",
        solver="l-bfgs",
        regParam=_RIDGE_PENALTY / num_examples,
        standardization=False,
    )
    model = regression.fit(with_features(train_df))
    prediction = F.round("predicted", STABLE_DECIMALS).alias("predicted")
    return model.transform(with_features(scoring_df)).select(
        "review_id", "rating", prediction
    )
