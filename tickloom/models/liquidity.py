"""Liquidity classes: k-means over each symbol's activity, trade size and spread."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.trades import has_spread, is_trade
from tickloom.sources.storage import materialize

_FEATURES = ("log_trades", "log_size", "log_spread")

# A standard deviation below this is rounding error, so the feature is treated as constant.
_CONSTANT_BELOW = 1e-12

# k-means restarts with a new seed if it leaves a cluster empty or more than this fraction of the variance unexplained.
_MAX_UNEXPLAINED = 0.65
_MAX_STARTS = 10
_MAX_STEPS = 1_000


def cluster_by_liquidity(
    ticks: DataFrame, classes: int = 4, min_trades: int = 20
) -> DataFrame:
    """Return the three features and `cluster_id` for each symbol with at least `min_trades` quoted trades.

    Clusters are numbered from the least to the most actively traded.
    """
    symbol_stats = materialize(
        ticks.filter(is_trade() & has_spread())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_trades"),
            F.log(F.count("*")).alias("log_trades"),
            F.avg(F.log("trade_size")).alias("log_size"),
            F.avg(F.log((F.col("ask") - F.col("bid")) / F.col("ask"))).alias(
                "log_spread"
            ),
        )
        .filter(F.col("n_trades") >= min_trades)
    )
    point, total_sum_sq = _standardize_features(symbol_stats)
    points = symbol_stats.withColumn("point", point)
    cluster_id = _nearest_centroid(
        F.col("point"), sorted(_fit_centroids(points, classes, total_sum_sq))
    )
    return points.select("symbol", *_FEATURES, cluster_id.alias("cluster_id"))


def _standardize_features(df: DataFrame) -> tuple[Column, float]:
    """Return the features as an array of z-scores, and their total sum of squares over all symbols."""
    n_symbols, *moments = df.agg(
        F.count("*"), *[F.array(F.avg(f), F.stddev_pop(f)) for f in _FEATURES]
    ).first()
    z_scores = {
        name: (F.col(name) - m) / s
        for name, (m, s) in zip(_FEATURES, moments)
        if (s or 0) > _CONSTANT_BELOW
    }
    return F.array(
        *[F.round(z_scores.get(name, F.lit(0.0)), 9) for name in _FEATURES]
    ), n_symbols * len(z_scores)


def _fit_centroids(
    points: DataFrame, classes: int, total_sum_sq: float
) -> list[list[float]]:
    distinct_points = [
        row.point for row in points.select("point").distinct().take(classes + 1)
    ]
    if len(distinct_points) <= classes:
        return distinct_points or [[0.0] * len(_FEATURES)]
    features = points.select(array_to_vector("point").alias("features"))
    for seed in range(_MAX_STARTS):
        model = KMeans(k=classes, seed=seed, tol=1e-3, maxIter=_MAX_STEPS).fit(features)
        summary = model.summary
        all_nonempty = sum(size > 0 for size in summary.clusterSizes) == classes
        if (
            all_nonempty
            and summary.numIter < _MAX_STEPS
            and summary.trainingCost <= _MAX_UNEXPLAINED * total_sum_sq
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"none of {_MAX_STARTS} starts gave {classes} classes that explain enough of the variance"
    )


def _nearest_centroid(point: Column, centroids: list[list[float]]) -> Column:
    distances = F.array(
        *[
            sum((point[i] - coord) ** 2 for i, coord in enumerate(centroid))
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
