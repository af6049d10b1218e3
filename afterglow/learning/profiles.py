"""Cluster applications into workload profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.scratch import materialize_and_count
from afterglow.session import run_concurrently
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, STAGES

# Maps each feature to its source stage column, which is summed per application and log-transformed.
FEATURE_SOURCES = {
    "log_duration": "duration_ms",
    "log_input": "input_bytes",
    "log_shuffle": "shuffle_write_bytes",
    "log_output": "output_bytes",
}


def learn_workload_profiles(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    profiles: int = 5,
    restarts: int = 4,
) -> DataFrame:
    """Cluster applications by stage duration and data volume using k-means.

    Fits ``restarts`` models with different seeds and keeps the one with the lowest training cost.
    Profiles are numbered from the lightest workload to the heaviest.
    """
    feature_cols = (
        F.log1p(F.sum(F.greatest(column, F.lit(0)).cast("decimal(20, 0)"))).alias(name)
        for name, column in FEATURE_SOURCES.items()
    )
    apps = read_table(spark, source, STAGES, scope).groupBy(*APP_KEY).agg(*feature_cols)
    apps, count = materialize_and_count(apps, "workloads")
    if not count:
        return apps.withColumn("profile", F.lit(0))

    vectors = VectorAssembler(
        inputCols=[*FEATURE_SOURCES], outputCol="features"
    ).transform(apps)
    model = _fit_best_kmeans(vectors, restarts, k=profiles, tol=0.01)
    if len(model.clusterCenters()) < profiles:
        # k-means|| favours distant points; with many duplicates, two steps may find too few centres.
        model = _fit_best_kmeans(vectors, restarts, k=profiles, initSteps=2 * profiles)
    center_sums = [center.sum() for center in model.clusterCenters()]
    cluster_order = sorted(range(len(center_sums)), key=center_sums.__getitem__)
    profile_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(vectors).select(
        *apps.columns, profile_id.cast("int").alias("profile")
    )


def _fit_best_kmeans(vectors: DataFrame, restarts: int, **params) -> KMeansModel:
    models = run_concurrently(
        vectors.sparkSession,
        range(restarts),
        lambda seed: KMeans(seed=seed, **params).fit(vectors),
    )
    return min(models.values(), key=lambda model: model.summary.trainingCost)
