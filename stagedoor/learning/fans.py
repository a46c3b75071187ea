"""Fan segmentation and retention prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_set,
    count_if,
    datediff,
    exists,
    exp,
    expr,
    inline,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    transform,
    year,
)

from stagedoor.functions.times import year_of
from stagedoor.learning import SEED, STABLE_DECIMALS
from stagedoor.models.visits import FAN_ID_COLUMN, collect_fan_dates
from stagedoor.session import run_in_parallel
from stagedoor.storage.scratch import materialize

_FEATURE_COLUMNS = ["visits", "first_year", "last_year"]
_KMEANS_RESTARTS = 3
_DAYS_PER_YEAR = 365.25


def segment_fans(attendance: DataFrame, count: int = 6) -> DataFrame:
    """Cluster fans with k-means on standardized features: log visit count, first year and last year.

    Fans with identical features are aggregated into one weighted point, so the training set size is
    bounded by the date range rather than the number of fans.
    """
    fans = materialize(
        collect_fan_dates(attendance).select(
            FAN_ID_COLUMN,
            array_size("dates").cast("bigint").alias("visits"),
            year_of(array_min("dates")).alias("first_year"),
            year_of(array_max("dates")).alias("last_year"),
        )
    )
    features = [log("visits"), col("first_year"), col("last_year")]
    stats = fans.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = array(
        *(
            (feature - (mean or 0.0)) / (stddev or 1.0)
            for feature, (mean, stddev) in zip(features, stats)
        )
    )
    points = (
        fans.groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("weight"))
        .withColumn("position", scaled_features)
    )
    points = materialize(points.orderBy(*_FEATURE_COLUMNS))
    assignments = assign_segments(points, _fit_centroids(points, count), count)
    return fans.join(assignments, _FEATURE_COLUMNS).select(
        FAN_ID_COLUMN, *_FEATURE_COLUMNS, col("segment").cast("bigint")
    )


def predict_fan_return(
    attendance: DataFrame, as_of: date = date(2021, 1, 1), horizon_years: int = 4
) -> DataFrame:
    """Predict the probability that each fan seen before ``as_of`` attends again within the next ``horizon_years``.

    The model is trained on a snapshot from ``horizon_years`` earlier, whose labels are known by
    ``as_of``. Later visits are used only to populate ``returned`` for evaluation.
    """
    histories = materialize(collect_fan_dates(attendance))
    train_df = _build_features_as_of(
        histories, add_months(lit(as_of), -12 * horizon_years), horizon_years
    )
    train_df = train_df.withColumns(
        {"features": array_to_vector(col("features")), "label": expr("int(returned)")}
    )
    scoring_df = _build_features_as_of(histories, lit(as_of), horizon_years)

    num_examples, num_positives = train_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        weights = model.coefficients.toArray().round(STABLE_DECIMALS).tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (
            1 + exp(-sum(terms, lit(round(model.intercept, STABLE_DECIMALS))))
        )
    else:
        # Fall back to a smoothed base rate when the training set is empty or has only one class.
        probability = lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        FAN_ID_COLUMN,
        "past_visits",
        "last_visit",
        "returned",
        probability.alias("probability"),
    )


def assign_segments(
    points: DataFrame, centroids: list[list[float]], count: int
) -> DataFrame:
    """Set each distinct point's ``segment`` to the index of the centroid nearest to its ``position``.

    While fewer than ``count`` clusters are non-empty, the point farthest from its centroid becomes a new centroid.
    """

    def squared_distance_to(centroid: list[float]) -> Column:
        return sum(
            (col("position")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        ).alias("distance")

    while True:
        candidates = (
            struct(squared_distance_to(centroid), lit(index).alias("segment"))
            for index, centroid in enumerate(centroids)
        )
        assignments = points.select("*", inline(array(array_min(array(*candidates)))))
        used_segments, farthest = assignments.agg(
            collect_set("segment"), F.max(struct("distance", "position"))
        ).first()
        if len(used_segments) >= count or not farthest or not farthest.distance:
            return assignments
        centroids = [
            *(centroids[segment] for segment in sorted(used_segments)),
            farthest.position,
        ]


def _fit_centroids(points: DataFrame, count: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means restart, or just the mean if there are too few points."""
    if points.count() <= count:
        return [[0.0] * len(_FEATURE_COLUMNS)]
    train_df = points.withColumn("features", array_to_vector(col("position")))
    kmeans = KMeans(k=count, weightCol="weight", tol=0.01)
    estimators = [
        kmeans.copy({kmeans.seed: SEED + restart})
        for restart in range(_KMEANS_RESTARTS)
    ]
    models = run_in_parallel(
        points.sparkSession, lambda estimator: estimator.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _build_features_as_of(
    histories: DataFrame, as_of: Column, horizon_years: int
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label for fans with a visit before ``as_of``."""
    horizon_end = add_months(as_of, 12 * horizon_years)
    snapshot_df = histories.select(
        FAN_ID_COLUMN,
        F.filter("dates", lambda visit: visit < as_of).alias("past"),
        exists("dates", lambda visit: (visit >= as_of) & (visit < horizon_end)).alias(
            "returned"
        ),
    ).filter("size(past) > 0")

    def count_recent_visits(lookback_years: int) -> Column:
        return array_size(
            F.filter(
                "past", lambda visit: visit >= add_months(as_of, -12 * lookback_years)
            )
        )

    recency = datediff(as_of, array_max("past")) / _DAYS_PER_YEAR
    tenure = datediff(as_of, array_min("past")) / _DAYS_PER_YEAR
    active_years = array_size(
        array_distinct(transform("past", lambda visit: year(visit)))
    )
    skewed_features = [
        recency,
        tenure,
        array_size("past"),
        active_years,
        count_recent_visits(2),
        count_recent_visits(5),
    ]
    return snapshot_df.select(
        FAN_ID_COLUMN,
        array_size("past").cast("bigint").alias("past_visits"),
        array_max("past").alias("last_visit"),
        "returned",
        array(recency, *map(log1p, skewed_features)).alias("features"),
    )
