"""Detect anomalous minutes per symbol from trade size, spread, trade count and price range.

Each symbol's baseline is a multivariate Gaussian, so an unusual combination of otherwise typical
features is also flagged, such as a large price move on low volume. The model is fitted twice, the
second time without the first fit's outliers, so that anomalies do not inflate the baseline variance.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.trades import has_spread
from tickloom.operators.series import aggregate_per_minute
from tickloom.sources.storage import materialize

FEATURES = ("size", "spread", "pace", "move")

# The 99.9th percentile of the Mahalanobis distance for a four-dimensional Gaussian.
ANOMALY_THRESHOLD = 4.2973

# Added to every variance so that a constant feature cannot produce an infinite score.
_VARIANCE_FLOOR = 0.01

# Shrinks small-sample correlations towards zero, equivalent to adding this many uncorrelated minutes.
_PRIOR_MINUTES = 10


def score_minutes(ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Return each traded minute with its Mahalanobis `score` and the feature with the largest absolute z-score.

    Symbols with fewer than `min_minutes` inlier minutes have no baseline and get null scores.
    """
    minutes = materialize(_build_minute_features(ticks))
    inliers = (
        _with_mahalanobis_score(minutes, _fit(minutes))
        .filter(F.col("score") <= ANOMALY_THRESHOLD)
        .select(minutes.columns)
    )
    scored = _with_mahalanobis_score(
        minutes, _fit(inliers).filter(F.col("n_minutes") >= min_minutes)
    )
    z_scores = [
        F.struct(
            F.abs(_center_feature(f)) / F.sqrt(_cov(f, f)), F.lit(f).alias("feature")
        )
        for f in FEATURES
    ]
    return scored.select(
        *minutes.drop(*FEATURES).columns,
        "score",
        (F.col("score") > ANOMALY_THRESHOLD).alias("is_unusual"),
        F.when(F.col("score").isNotNull(), F.greatest(*z_scores)["feature"]).alias(
            "main_feature"
        ),
    )


def _build_minute_features(ticks: DataFrame) -> DataFrame:
    spread_bps = 20_000 * (F.col("ask") - F.col("bid")) / (F.col("ask") + F.col("bid"))
    metrics = {
        "total_size": F.sum("trade_size"),
        "spread_bps": F.avg(F.when(has_spread(), spread_bps)),
        "n_trades": F.count("*"),
        "range_bps": 10_000 * F.log(F.max("price") / F.min("price")),
    }
    minutes = aggregate_per_minute(
        ticks, *[metric.alias(name) for name, metric in metrics.items()]
    )
    features = [
        F.log1p(metric).alias(feature) for feature, metric in zip(FEATURES, metrics)
    ]
    return minutes.select("symbol", "minute_start", *metrics, *features)


def _fit(minutes: DataFrame) -> DataFrame:
    """Compute each symbol's feature means, covariance matrix and Cholesky factor."""
    pairs = list(combinations_with_replacement(FEATURES, 2))

    def covariance(a: str, b: str) -> Column:
        if a == b:
            return F.zeroifnull(F.var_pop(a)) + _VARIANCE_FLOOR
        return (
            F.zeroifnull(F.covar_pop(a, b))
            * F.regr_count(a, b)
            / (F.count("*") + _PRIOR_MINUTES)
        )

    model = minutes.groupBy("symbol").agg(
        F.count("*").alias("n_minutes"),
        *[F.avg(feature).alias(f"mean_{feature}") for feature in FEATURES],
        *[covariance(a, b).alias(f"cov_{a}_{b}") for a, b in pairs],
    )
    for a, b in pairs:
        residual = _cov(a, b) - sum(
            _root(c, a) * _root(c, b) for c in _preceding_features(a)
        )
        model = model.withColumn(
            f"root_{a}_{b}", F.sqrt(residual) if a == b else residual / _root(a, a)
        )
    return model


def _with_mahalanobis_score(minutes: DataFrame, model: DataFrame) -> DataFrame:
    """Whiten the features by forward substitution and add their Euclidean norm as `score`."""
    df = minutes.join(materialize(model), "symbol", "left")
    for feature in FEATURES:
        explained = sum(
            _root(other, feature) * F.col(f"white_{other}")
            for other in _preceding_features(feature)
        )
        df = df.withColumn(
            f"white_{feature}",
            (_center_feature(feature) - explained) / _root(feature, feature),
        )
    return df.withColumn(
        "score", F.sqrt(sum(F.col(f"white_{feature}") ** 2 for feature in FEATURES))
    )


def _preceding_features(feature: str) -> tuple[str, ...]:
    return FEATURES[: FEATURES.index(feature)]


def _center_feature(feature: str) -> Column:
    """Subtract the symbol's mean from a feature. Minutes without quotes are imputed with the mean spread."""
    return F.zeroifnull(F.col(feature) - F.col(f"mean_{feature}"))


def _cov(a: str, b: str) -> Column:
    return F.col(f"cov_{a}_{b}")


def _root(a: str, b: str) -> Column:
    return F.col(f"root_{a}_{b}")
