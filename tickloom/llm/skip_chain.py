"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorized over all tokens in a batch.

Linear-chain edges connect adjacent tokens, and skip edges connect distant, similar tokens. The graph has cycles,
so marginals come from loopy belief propagation, and training maximizes the Bethe approximation of the
likelihood. Label 0 means no entity. Edges never span texts, so a text's labels do not depend on its batch.
"""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.fitting import minimize

_SWEEPS = 6
# Cap on the total weight of the messages a head gets from its tails, since repeats are not independent evidence.
_MAX_VOICES = 3


@dataclass(frozen=True)
class TokenGraph:
    """CRF input. `features[f, t]` is the id of token t's f-th feature; `edges[edge_type]` has head and tail rows."""

    features: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class SkipChainField:
    """A CRF with log potentials `unary[label, feature]` and `pairwise[edge_type, head_label, tail_label]`."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        return _softmax(self._propagate(graph, self._scores(graph))[0])

    def _scores(self, graph: TokenGraph) -> np.ndarray:
        return sum(self.unary.take(feature, axis=1) for feature in graph.features)

    def _propagate(
        self, graph: TokenGraph, scores: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run belief propagation and return log beliefs and, per edge type, the log messages to heads and tails."""
        factors = np.exp(self.pairwise - self.pairwise.max(axis=(1, 2), keepdims=True))
        beliefs, messages = scores, [(0.0, 0.0)] * len(graph.edges)
        n_tails = [np.bincount(heads)[heads] for heads, _ in graph.edges]
        weights = [
            np.minimum(1, _MAX_VOICES / count, dtype=scores.dtype) for count in n_tails
        ]
        for _ in range(_SWEEPS):
            messages = [
                (
                    np.log(factor @ _softmax(beliefs.take(tails, axis=1) - to_tails))
                    * weight,
                    np.log(factor.T @ _softmax(beliefs.take(heads, axis=1) - to_heads)),
                )
                for (heads, tails), factor, weight, (to_heads, to_tails) in zip(
                    graph.edges, factors, weights, messages
                )
            ]
            beliefs = scores.copy()
            for endpoints, edge_messages in zip(graph.edges, messages):
                for tokens, incoming in zip(endpoints, edge_messages):
                    for belief, message in zip(beliefs, incoming):
                        np.add.at(belief, tokens, message)
        return beliefs, messages

    def loss(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the approximate negative log-likelihood of `labels` and its gradients for `unary` and `pairwise`."""
        scores = self._scores(graph)
        beliefs, messages = self._propagate(graph, scores)
        marginals = _softmax(beliefs)
        residuals = marginals - (np.arange(len(marginals))[:, None] == labels)
        degrees = np.bincount(np.hstack(graph.edges).ravel(), minlength=len(labels))
        loss = (residuals * scores).sum() + (degrees - 1) @ _plogp(marginals).sum(
            axis=0
        )

        pair_grads = np.zeros_like(self.pairwise)
        for (heads, tails), (to_heads, to_tails), table, grad in zip(
            graph.edges, messages, self.pairwise, pair_grads
        ):
            joint = (
                (beliefs[:, heads] - to_heads)[:, None]
                + (beliefs[:, tails] - to_tails)
                + table[:, :, None]
            )
            joint = _softmax(joint.reshape(table.size, -1))
            grad += joint.sum(axis=1).reshape(table.shape)
            np.subtract.at(grad, (labels[heads], labels[tails]), 1)
            loss += (grad * table).sum() - _plogp(joint).sum()

        features = graph.features.ravel()
        n_features = self.unary.shape[1]
        unary_grads = [
            np.bincount(features, np.tile(row, len(graph.features)), n_features)
            for row in residuals
        ]
        return loss, np.array(unary_grads), pair_grads


def fit_field(
    graph: TokenGraph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    l2_penalty: float = 0.1,
    max_iter: int = 80,
) -> SkipChainField:
    """Fit the CRF to `labels` with L2 regularization on all potentials."""
    n_unary = n_labels * n_features
    n_edge_types = len(graph.edges)

    def build_crf(x: np.ndarray) -> SkipChainField:
        return SkipChainField(
            x[:n_unary].reshape(n_labels, -1),
            x[n_unary:].reshape(n_edge_types, n_labels, n_labels),
        )

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, *grads = build_crf(x).loss(graph, labels)
        return (
            loss + l2_penalty / 2 * (x @ x),
            np.concatenate([g.ravel() for g in grads]) + l2_penalty * x,
        )

    return build_crf(
        minimize(
            objective, np.zeros(n_unary + n_edge_types * n_labels**2), max_iter
        ).astype(np.float32)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _plogp(probabilities: np.ndarray) -> np.ndarray:
    return probabilities * np.log(np.maximum(probabilities, 1e-30))
