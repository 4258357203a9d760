"""Training on the earlier days and predicting the last one."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import filter_trades


def last_trade_date(ticks: DataFrame) -> Column:
    """The last day with trades, as a literal."""
    day = filter_trades(ticks).agg(F.unix_date(F.max("trade_date"))).first()[0]
    return F.date_from_unix_date(F.lit(day).cast("int"))


def fit_linear_score(
    estimator: Estimator, training: DataFrame, features: Mapping[str, Column]
) -> Column | None:
    """Fit a linear model to `label` and return its score as an expression; None without examples.

    Missing features count as zero. Scoring by expression keeps prediction inside generated code.
    """
    if training.isEmpty():
        return None
    values = [F.zeroifnull(feature.cast("double")) for feature in features.values()]
    model = estimator.fit(
        training.select(array_to_vector(F.array(*values)).alias("features"), "label")
    )
    return sum(
        (float(weight) * value for weight, value in zip(model.coefficients, values)),
        F.lit(model.intercept),
    )
