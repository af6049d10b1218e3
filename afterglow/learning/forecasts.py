"""Predict application failure risk and duration.

Both models use only features known at submission time. High-cardinality features such as
application name and user are target-encoded by aggregating historical runs and joining the result.
A small generalised linear model uses the name's encoding as an offset, and fits regularised
corrections from the encodings, resource sizes and start time of day.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null
from afterglow.functions.dates import validate_date, first_of_month, yesterday
from afterglow.functions.numbers import DAY_MS, MINUTE_MS
from afterglow.operators.joins import skew_aware_join
from afterglow.scratch import materialize
from afterglow.sources.tables import Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS

CATEGORICAL_FEATURES = ["app_name", "app_user", "cluster_name", "spark_version"]
NUM_FOLDS = 5

# L2 regularisation strength. It is divided by the training row count, so it weakens with more data.
SHRINKAGE = 100


@dataclass(frozen=True)
class ModelFamily:
    """A GLM family and its ``link`` function.

    ``prior_runs`` is the weight, in runs, of the global mean when smoothing target encodings.
    ``uninformed`` is the fallback prediction when there is no training data.
    """

    name: str
    link: Callable[[Column], Column]
    prior_runs: float
    uninformed: float


# Failure rates need more smoothing: one run is far less informative about them than about duration.
FAILURE_FAMILY = ModelFamily(
    "binomial", lambda risk: F.ln(risk / (1 - risk)), prior_runs=4, uninformed=0.5
)
DURATION_FAMILY = ModelFamily(
    "gaussian", lambda mean: mean, prior_runs=0.25, uninformed=math.log(MINUTE_MS)
)


def predict_app_failure(
    spark: SparkSession, source: Source, *, score_from: str | None = None
) -> DataFrame:
    """Train on runs before ``score_from`` and predict the failure risk of the remaining runs."""
    failed = F.col("status") == "FAILED"
    runs = read_table(spark, source, APPLICATIONS).filter(
        "status IN ('FINISHED', 'FAILED')"
    )
    scored = _forecast(
        runs.withColumn("label", failed.cast("double")), score_from, FAILURE_FAMILY
    )
    return scored.select(
        *APP_KEY, failed.alias("failed"), F.col("forecast").alias("failure_risk")
    )


def predict_app_duration(
    spark: SparkSession, source: Source, *, score_from: str | None = None
) -> DataFrame:
    """Train on runs before ``score_from`` and predict the duration of the remaining runs."""
    runs = read_table(spark, source, APPLICATIONS).filter(
        "status = 'FINISHED' AND duration_ms > 0"
    )
    scored = _forecast(
        runs.withColumn("label", F.ln("duration_ms")), score_from, DURATION_FAMILY
    )
    return scored.select(
        *APP_KEY, "duration_ms", F.exp("forecast").alias("predicted_ms")
    )


def _forecast(
    examples: DataFrame, score_from: str | None, family: ModelFamily
) -> DataFrame:
    """Return the examples on or after ``score_from``, with the predicted ``label`` as ``forecast``.

    ``score_from`` defaults to the first day of yesterday's month. Only earlier labels are used for
    training, and predictions are clipped to their range.
    """
    is_train = F.col("dt") < validate_date(score_from or first_of_month(yesterday()))
    label_stats = (F.count("*"), F.avg("label"), F.min("label"), F.max("label"))
    count, mean, min_label, max_label = (
        examples.filter(is_train).agg(*label_stats).first()
    )
    if min_label == max_label:
        constant = F.lit(min_label if count else family.uninformed)
        return examples.filter(~is_train).withColumn("forecast", constant)

    # Use out-of-fold encodings for training rows to prevent target leakage.
    # Scoring rows get a separate fold, so their encodings use all of the training data.
    fold = F.when(is_train, F.pmod(F.hash("app_id"), F.lit(NUM_FOLDS))).otherwise(
        NUM_FOLDS
    )
    with_folds = examples.withColumn("fold", fold)
    encodings = materialize(
        _fit_target_encodings(with_folds.filter(is_train), family, mean),
        "track-records",
    )
    numeric_cols = _numeric_features()
    features = materialize(
        _apply_target_encodings(with_folds, encodings).withColumns(numeric_cols),
        "features",
    )

    input_cols = [
        *(f"{feature}_record" for feature in CATEGORICAL_FEATURES),
        *numeric_cols,
    ]
    vectors = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        features
    )
    estimator = GeneralizedLinearRegression(
        family=family.name,
        offsetCol="app_name_record",
        regParam=SHRINKAGE / count,
        tol=1e-3,
    )
    scored = estimator.fit(vectors.filter(is_train)).transform(
        vectors.filter(~is_train)
    )
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    # Round for reproducibility: the last digits depend on task completion order.
    return scored.withColumn("forecast", F.round(clipped, 9))


def _numeric_features() -> dict[str, Column]:
    time_of_day_angle = F.pmod("start_time", F.lit(DAY_MS)) * (2 * math.pi / DAY_MS)
    return {
        "log_executors": F.log1p(F.greatest("executor_count", F.lit(0))),
        "log_cores": F.log1p(F.greatest("total_cores", F.lit(0))),
        "log_memory": F.log1p(F.greatest("total_memory_mb", F.lit(0)) / 1024),
        "clock_sine": fill_null(F.sin(time_of_day_angle), 0),
        "clock_cosine": fill_null(F.cos(time_of_day_angle), 0),
    }


def _fit_target_encodings(
    train_df: DataFrame, family: ModelFamily, mean: float
) -> DataFrame:
    """Compute smoothed out-of-fold target encodings, relative to ``mean`` on the link scale."""

    def encode_out_of_fold(fold: int) -> Column:
        residual = F.when(F.col("fold") != fold, F.col("label") - mean)
        smoothed_mean = mean + fill_null(F.sum(residual), 0) / (
            F.count(residual) + family.prior_runs
        )
        return family.link(smoothed_mean) - family.link(F.lit(mean))

    return (
        train_df.unpivot(["fold", "label"], CATEGORICAL_FEATURES, "category", "value")
        .groupBy("category", "value")
        .agg(F.array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("by_fold"))
    )


def _apply_target_encodings(examples: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add each categorical feature's target encoding, using 0 for null or unseen values."""
    for feature in CATEGORICAL_FEATURES:
        feature_encodings = encodings.filter(F.col("category") == feature)
        lookup = feature_encodings.select(F.col("value").alias(feature), "by_fold")
        examples = (
            skew_aware_join(examples, lookup, [feature], "left")
            .withColumn(f"{feature}_record", fill_null(F.get("by_fold", "fold"), 0))
            .drop("by_fold")
        )
    return examples
