"""K-means segmentation of buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from orderscope.frames import run_concurrently
from orderscope.operators.reshape import aggregate
from orderscope.sources.scratch import materialize

SEGMENTS = 4

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_VECTORS_PER_TASK = 100_000
_MIN_TASKS = 8


def rfm_segments(buyers: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Add a `segment` column to the output of `rfm_values`, numbered by ascending spend.

    Frequency and monetary value are log-transformed so that a few outliers do not form their own
    clusters. All three features are standardized to give them equal weight.
    """
    features = [
        col("recency_days"),
        log("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]
    scaled_features = _standardize(buyers, features)
    centers = sorted(
        _fit_cluster_centers(buyers, scaled_features, num_segments),
        key=lambda center: center[::-1],
    )
    squared_distances = array(
        *(
            sum(F.pow(x - c, 2) for x, c in zip(scaled_features, center))
            for center in centers
        )
    ).cast("array<double>")
    nearest_index = array_position(squared_distances, array_min(squared_distances)) - 1
    return buyers.withColumn("segment", nearest_index.cast("int"))


def _standardize(buyers: DataFrame, features: list[Column]) -> list[Column]:
    feature_stats = buyers.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]


def _fit_cluster_centers(
    buyers: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    profiles = materialize(aggregate(buyers, *_RFM_COLUMNS, buyers=count("*")))
    num_profiles = profiles.count()
    if num_profiles == 0:
        return []
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    train_df = (
        profiles.repartition(
            max(num_profiles // _VECTORS_PER_TASK, _MIN_TASKS), *_RFM_COLUMNS
        )
        .sortWithinPartitions(*_RFM_COLUMNS)
        .select(array_to_vector(array(*features)).alias("features"), "buyers")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct vectors than segments.
        kmeans = KMeans(
            k=num_segments, weightCol="buyers", maxIter=100, tol=2e-3, solver="row"
        )
        return kmeans.setSeed(seed).fit(train_df)

    models = run_concurrently(buyers.sparkSession, SEEDS, fit_kmeans).values()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_profiles, 6)
    )
    return [center.tolist() for center in best_model.clusterCenters()]
