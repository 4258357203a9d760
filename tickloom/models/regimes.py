"""Volatility regimes (calm or turbulent) per minute, from a two-state hidden Markov model shared by all symbols.

Returns are binned into size classes relative to the symbol's median move. This puts all symbols
on one scale and prevents an outlier trade from getting a state of its own. The model is fitted with
Baum-Welch: tasks run forward-backward over whole symbol-days (at most 1,440 minutes), and each
task returns only 21 values: the log-likelihood and the expected counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import SYMBOL_DAY, compute_minute_returns
from tickloom.sources.storage import materialize

# Bin edges of the size classes, in multiples of the symbol's median non-zero move.
_CLASS_BOUNDS = (0.25, 0.5, 1.0, 1.5, 2.5, 4.0)
_N_CLASSES = len(_CLASS_BOUNDS) + 1

_DAYS_PER_BATCH = 1_000


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: initial state, transition and size class emission probabilities.

    State 0 is calm and state 1 is turbulent.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(
        cls, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> "RegimeModel":
        start, transition, emission = map(
            _laplace_smooth, (start, transition, emission)
        )
        order = np.argsort(emission @ np.arange(_N_CLASSES), kind="stable")
        return cls(start[order], transition[np.ix_(order, order)], emission[order])

    def infer(self, sequences: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each day's per-minute P(turbulent), and a flat array of the log-likelihood and expected counts."""
        lengths = sequences.map(len).to_numpy()
        mask = np.arange(lengths.max()) < lengths[:, None]
        observations = np.zeros(mask.shape, dtype=int)
        observations[mask] = np.concatenate(sequences.tolist())
        # Pad short sequences with a likelihood of 1 in both states, so padding does not affect the result.
        likelihood = np.where(mask[..., None], self.emission.T[observations], 1.0)

        forward = np.empty_like(likelihood)
        backward = np.ones_like(likelihood)
        scale = np.empty(mask.shape)
        for t in range(likelihood.shape[1]):
            joint = (
                forward[:, t - 1] @ self.transition if t else self.start
            ) * likelihood[:, t]
            scale[:, t] = joint.sum(axis=1)
            forward[:, t] = joint / scale[:, t, None]
        likelihood /= scale[..., None]
        for t in reversed(range(1, likelihood.shape[1])):
            backward[:, t - 1] = (likelihood[:, t] * backward[:, t]) @ self.transition.T

        posteriors = forward * backward
        transitions = self.transition * (
            forward[:, :-1][mask[:, 1:]].T @ (likelihood * backward)[:, 1:][mask[:, 1:]]
        )
        emissions = posteriors[mask].T @ np.eye(_N_CLASSES)[observations[mask]]
        counts = np.concatenate(
            [
                [np.log(scale).sum()],
                posteriors[:, 0].sum(axis=0),
                transitions.ravel(),
                emissions.ravel(),
            ]
        )
        return [
            posterior[:length, 1].clip(0, 1)
            for posterior, length in zip(posteriors, lengths)
        ], counts


def label_regimes(ticks: DataFrame, max_passes: int = 100) -> DataFrame:
    """Label each symbol-minute that has a return with `p_turbulent` (conditioned on the whole day) and its `regime`."""
    sequences = materialize(_build_daily_sequences(ticks))
    model = fit_regimes(sequences, max_passes)

    @F.pandas_udf("array<double>")
    def predict_p_turbulent(size_classes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                posterior
                for chunk in _iter_batches(size_classes)
                for posterior in model.infer(chunk)[0]
            ]
        )

    exploded = F.inline(F.arrays_zip("minutes", "p_turbulent"))
    return (
        sequences.withColumn("p_turbulent", predict_p_turbulent("minutes.size_class"))
        .select("symbol", exploded)
        .select(
            "symbol",
            "minutes.minute_start",
            "minutes.log_return",
            "p_turbulent",
            F.when(F.col("p_turbulent") > 0.5, "turbulent")
            .otherwise("calm")
            .alias("regime"),
        )
    )


def fit_regimes(
    sequences: DataFrame, max_passes: int, tolerance: float = 2e-4
) -> RegimeModel:
    """Run Baum-Welch until a pass improves the per-minute log-likelihood by less than `tolerance`."""
    pseudocounts = np.arange(_N_CLASSES) * 2.0
    model = RegimeModel.from_counts(
        np.ones(2), np.eye(2) * 8, np.array([pseudocounts[::-1], pseudocounts])
    )
    prev_avg_log_likelihood = -np.inf
    for _ in range(max_passes):
        totals = _expected_counts(sequences, model)
        if not len(totals):
            return model
        log_likelihood, start, transition, emission = np.split(totals, [1, 3, 7])
        model = RegimeModel.from_counts(
            start, transition.reshape(2, 2), emission.reshape(2, _N_CLASSES)
        )
        avg_log_likelihood = log_likelihood[0] / emission.sum()
        if avg_log_likelihood - prev_avg_log_likelihood < tolerance:
            return model
        prev_avg_log_likelihood = avg_log_likelihood
    raise ArithmeticError(f"the regime model did not settle in {max_passes} passes")


def _build_daily_sequences(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol and day, with a time-ordered `minutes` array."""
    returns = compute_minute_returns(ticks).withColumn(
        "move", F.abs("log_return") / F.sqrt("gap_minutes")
    )
    median_moves = returns.groupBy("symbol").agg(
        F.percentile_approx(F.nullifzero("move"), 0.5).alias("typical")
    )
    size_class = sum(
        F.when(F.col("move") > bound * F.col("typical"), 1).otherwise(0)
        for bound in _CLASS_BOUNDS
    )
    minute_struct = F.struct(
        "minute_start", "log_return", size_class.alias("size_class")
    )
    by_symbol_day = returns.join(median_moves, "symbol").groupBy(*SYMBOL_DAY)
    return by_symbol_day.agg(
        F.sort_array(F.collect_list(minute_struct)).alias("minutes")
    )


def _expected_counts(sequences: DataFrame, model: RegimeModel) -> np.ndarray:
    def sum_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [
            model.infer(chunk)[1]
            for batch in batches
            for chunk in _iter_batches(batch["size_class"])
        ]
        if counts:
            yield pd.DataFrame({"counts": [np.sum(counts, axis=0)]})

    partition_counts = (
        sequences.select("minutes.size_class")
        .mapInPandas(sum_counts, "counts array<double>")
        .collect()
    )
    return (
        np.sum([row.counts for row in partition_counts], axis=0)
        if partition_counts
        else np.empty(0)
    )


def _laplace_smooth(counts: np.ndarray) -> np.ndarray:
    return (counts + 1) / (counts + 1).sum(axis=-1, keepdims=True)


def _iter_batches(sequences: pd.Series) -> Iterator[pd.Series]:
    return (
        sequences.iloc[offset : offset + _DAYS_PER_BATCH]
        for offset in range(0, len(sequences), _DAYS_PER_BATCH)
    )
