"""Cluster value bars into market regimes with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    try_divide,
)

from tickloom.functions.numeric import or_zero
from tickloom.operators.bars import BAR_KEY, MICROSTRUCTURE_COLUMNS
from tickloom.session import run_concurrently
from tickloom.workspace import materialize, save

N_REGIMES = 4
REGIME_FEATURES = ("hhi", "cs_vol", "pressure", "log_duration")

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def assign_bar_regimes(
    dataset: DataFrame, output_path: str, n_regimes: int = N_REGIMES
) -> DataFrame:
    """Assign each bar a `regime` based on concentration, dispersion, price pressure and duration.

    Regimes are fitted across all baskets and numbered by ascending mean log duration. The scaling
    statistics and per-regime feature means are saved under `<output_path>/models`.
    """
    bars = materialize(
        dataset.filter(col("cs_vol").isNotNull())
        .select(*BAR_KEY, "duration", *MICROSTRUCTURE_COLUMNS)
        .distinct()
        .withColumn("pressure", greatest(least("agg_imbalance", lit(1.0)), lit(-1.0)))
        .withColumn("log_duration", log("duration"))
    )
    scaling = save(
        bars.agg(
            count("*").alias("n_bars"),
            *(avg(name).alias(f"mean_{name}") for name in REGIME_FEATURES),
            *(stddev_pop(name).alias(f"spread_{name}") for name in REGIME_FEATURES),
        ),
        f"{output_path}/models/scaling",
    ).first()
    if not scaling.n_bars:
        return bars.select(*BAR_KEY, "duration", lit(0).alias("regime"))

    scaled_features = {
        name: or_zero(
            try_divide(
                col(name) - scaling[f"mean_{name}"], lit(scaling[f"spread_{name}"])
            )
        )
        for name in REGIME_FEATURES
    }
    clustered = _cluster(bars.withColumns(scaled_features), n_regimes)

    centroids = clustered.groupBy("prediction").agg(
        *(avg(name).alias(name) for name in REGIME_FEATURES)
    )
    cluster_order = [
        row.prediction
        for row in centroids.orderBy("log_duration", "prediction").collect()
    ]
    regime = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    save(
        centroids.select(regime.alias("regime"), *REGIME_FEATURES),
        f"{output_path}/models/regime_means",
    )
    return clustered.select(*BAR_KEY, "duration", regime.alias("regime"))


def _cluster(points: DataFrame, max_clusters: int) -> DataFrame:
    """Add each point's cluster ID as `prediction`. MLlib requires at least k distinct points."""
    n_clusters = len(points.select(*REGIME_FEATURES).distinct().take(max_clusters))
    if n_clusters == 1:
        return points.withColumn("prediction", lit(0))
    vectors = points.withColumn("features", array_to_vector(array(*REGIME_FEATURES)))
    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.01) for seed in _SEEDS
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
