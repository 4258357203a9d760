"""The market factor: the leading eigenvector of the correlation matrix of all symbols' returns.

The matrix is never materialized. It equals X @ X.T for the table X of normalized returns, so a
matrix-vector product takes two joins and two aggregations. The solver is locally optimal conjugate
gradient (Knyazev, 2001): each iteration picks the best linear combination of the current estimate, its
residual and the previous step. The vectors stay distributed; only their 3 x 3 inner products are collected.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.correlation import compute_normalized_returns
from tickloom.sources.storage import materialize

_MAX_ITERATIONS = 1_000


def fit_market_factor(ticks: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each symbol's factor `loading` and the factor's explained variance ratio.

    Converges when the residual norm is at most `tolerance` times the eigenvalue.
    """
    exploded = F.inline(F.arrays_zip("minutes", "returns")).alias("minute", "value")
    returns = materialize(
        compute_normalized_returns(ticks).select(
            "symbol", "n_returns", "trade_date", exploded
        )
    )
    # Near-uniform loadings are a good initial guess for a market factor, and the jitter breaks any symmetry.
    initial_loading = 1 + F.hash("symbol") / 2.0**32
    vectors = (
        returns.select("symbol", "n_returns")
        .distinct()
        .withColumn("residual", initial_loading)
    )
    basis = ["residual"]
    for _ in range(_MAX_ITERATIONS):
        vectors = materialize(_with_matvec_product(vectors, "residual", returns))
        n_symbols, eigenvalue, weights, residual_norm = _rayleigh_ritz(vectors, basis)
        estimate = _linear_combination(weights, "")
        matvec = _linear_combination(weights, "image_")
        if residual_norm <= tolerance * eigenvalue:
            explained_share = F.lit(eigenvalue / max(n_symbols, 1)).alias(
                "explained_share"
            )
            return vectors.select(
                "symbol", "n_returns", explained_share, estimate.alias("loading")
            )
        step_weights = {
            name: weight for name, weight in weights.items() if name != "estimate"
        }
        vectors = vectors.select(
            "symbol",
            "n_returns",
            estimate.alias("estimate"),
            matvec.alias("image_estimate"),
            _linear_combination(step_weights, "").alias("step"),
            _linear_combination(step_weights, "image_").alias("image_step"),
            (matvec - eigenvalue * estimate).alias("residual"),
        )
        basis = ["estimate", "residual", "step"]
    raise ArithmeticError(
        f"the market factor did not converge in {_MAX_ITERATIONS} steps"
    )


def _with_matvec_product(
    vectors: DataFrame, name: str, returns: DataFrame
) -> DataFrame:
    """Add `image_<name>`, the product of the correlation matrix and the vector in column `name`."""
    time_keys = ["trade_date", "minute"]
    market = (
        returns.join(vectors, "symbol")
        .groupBy(time_keys)
        .agg(F.sum(F.col("value") * F.col(name)).alias("move"))
    )
    terms = returns.join(market, time_keys).select(
        "symbol", (F.col("value") * F.col("move")).alias(f"image_{name}")
    )
    combined = vectors.unionByName(terms, allowMissingColumns=True)
    return combined.groupBy("symbol").agg(
        *[F.sum(column).alias(column) for column in combined.drop("symbol").columns]
    )


def _rayleigh_ritz(
    vectors: DataFrame, basis: list[str]
) -> tuple[int, float, dict[str, float], float]:
    """Return the symbol count and the eigenvalue, `basis` weights and residual norm of the leading unit Ritz vector."""

    def inner_products(left_prefix: str, right_prefix: str) -> Column:
        return F.array(
            *[
                F.sum(F.col(left_prefix + a) * F.col(right_prefix + b))
                for a, b in product(basis, basis)
            ]
        )

    matrix_exprs = [
        inner_products("", ""),
        inner_products("", "image_"),
        inner_products("image_", "image_"),
    ]
    n_symbols, basis_sums, *matrices = vectors.agg(
        F.count("*"), F.array(*map(F.sum, basis)), *matrix_exprs
    ).first()
    if not n_symbols:
        return 0, 0.0, dict.fromkeys(basis, 0.0), 0.0
    gram, projected, matvec_gram = (
        np.reshape(matrix, (len(basis), -1)) for matrix in matrices
    )

    norms = np.sqrt(np.diag(gram))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_independent = gram_eigenvalues > 1e-10
    orthonormal = (
        gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
        / norms[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    eigenvalue = float(eigenvalues[-1])
    weights = orthonormal @ eigenvectors[:, -1]
    if weights @ basis_sums < 0:
        weights = -weights
    residual_norm = float(
        np.sqrt(max(weights @ matvec_gram @ weights - eigenvalue**2, 0))
    )
    return n_symbols, eigenvalue, dict(zip(basis, weights.tolist())), residual_norm


def _linear_combination(weights: dict[str, float], prefix: str) -> Column:
    return sum(weight * F.col(prefix + name) for name, weight in weights.items())
