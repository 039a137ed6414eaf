"""A skip-chain conditional random field (Sutton and McCallum, 2004), batched over many texts.

Adjacent tokens share one table of potentials, and mentions of the same entity share others. Skip
edges connect those mentions in a star graph, so any two are at most two edges apart. These edges
create cycles, so marginals are computed by loopy belief propagation. A star's centre averages its
incoming messages, so repetition alone neither produces nor suppresses a label. Arrays have one row
per label and one column per token or edge.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_SKIP_KINDS = 2

# Each sweep passes messages _CHAIN_STEPS tokens along the chain, and into and out of each star.
_NUM_SWEEPS = 3
_CHAIN_STEPS = 2
_SKIP_STEPS = 2

_MIN_LOG_PROB = -40
_LEARNING_RATE = 1.2
_L2_PENALTIES = (1e-5, 1e-3, 1e-3)


class Graph(NamedTuple):
    """The CRF graph for a batch of texts.

    `features` holds a weight row index for each template and token. `firsts` holds the index of
    each text's first token. The two rows of `skips` hold the endpoints of each skip edge, star
    centre first, and `skip_kinds` selects each edge's table of potentials.
    """

    features: np.ndarray
    firsts: np.ndarray
    skips: np.ndarray
    skip_kinds: np.ndarray


class Weights(NamedTuple):
    """Log potentials by feature and label, by label transition, and by skip kind and label pair."""

    token: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return _normalize(np.exp(np.maximum(logits - logits.max(axis=0), _MIN_LOG_PROB)))


class Beliefs:
    """Belief propagation state. Each token is clamped to its `fixed_labels` entry unless -1."""

    def __init__(self, weights: Weights, graph: Graph, fixed_labels: np.ndarray):
        logits = sum(
            weights.token.take(feature_ids, axis=0) for feature_ids in graph.features
        )
        clamped = np.flatnonzero(fixed_labels >= 0)
        logits[clamped] = _MIN_LOG_PROB
        logits[clamped, fixed_labels[clamped]] = 0
        self._graph = graph
        self._chain = np.exp(weights.chain)
        self._skip = np.exp(weights.skip)
        self._local = _softmax(np.ascontiguousarray(logits.T))
        self._from_left, self._from_right = np.ones_like(self._local), np.ones_like(
            self._local
        )

        self._linked, self._ends = np.unique(graph.skips.ravel(), return_inverse=True)
        self._own = np.log(self._local[:, self._linked])
        self._degrees = np.bincount(self._ends)[self._ends].astype(self._own.dtype)
        self._incoming = np.zeros((len(self._chain), len(self._ends)), self._own.dtype)
        self._received = np.zeros_like(self._own)
        self._pass_along_chain()
        for _ in range(_NUM_SWEEPS):
            self._pass_along_skips()
            self._pass_along_chain()

    def _pass_along_chain(self) -> None:
        for _ in range(_CHAIN_STEPS):
            forward = self._chain.T @ _normalize(self._local * self._from_left)
            backward = self._chain @ _normalize(self._local * self._from_right)
            self._from_left[:, 1:], self._from_right[:, :-1] = (
                forward[:, :-1],
                backward[:, 1:],
            )
            self._from_left[:, self._graph.firsts] = 1
            self._from_right[:, self._graph.firsts - 1] = 1

    def _from_chain(self) -> np.ndarray:
        chain_messages = (
            self._from_left[:, self._linked] * self._from_right[:, self._linked]
        )
        return self._own + np.log(chain_messages)

    def _outgoing(self, chain_logits: np.ndarray) -> np.ndarray:
        """Return the belief at each skip edge endpoint, excluding that edge's incoming message."""
        return _softmax(
            (chain_logits + self._received).take(self._ends, axis=1) - self._incoming
        )

    def _pass_along_skips(self) -> None:
        chain_logits = self._from_chain()
        kinds = np.tile(self._graph.skip_kinds, 2)
        for _ in range(_SKIP_STEPS):
            by_kind = self._skip @ self._outgoing(chain_logits)
            log_messages = np.log(
                sum(messages * (kinds == kind) for kind, messages in enumerate(by_kind))
            )
            self._incoming = (
                np.roll(log_messages, len(self._ends) // 2, axis=1) / self._degrees
            )
            self._received[:] = [np.bincount(self._ends, row) for row in self._incoming]
        self._local[:, self._linked] = _softmax(self._own + self._received)

    def marginals(self) -> np.ndarray:
        return _normalize(self._local * self._from_left * self._from_right)

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected label pair counts for chain edges and for skip edges."""

        def compute_counts(
            left: np.ndarray, potentials: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return potentials * (
                (left / (left * (potentials @ right)).sum(axis=0)) @ right.T
            )

        right_tokens = np.delete(np.arange(self._local.shape[1]), self._graph.firsts)
        left_beliefs = (self._local * self._from_left).take(right_tokens - 1, axis=1)
        right_beliefs = (self._local * self._from_right).take(right_tokens, axis=1)
        centre_beliefs, leaf_beliefs = np.hsplit(self._outgoing(self._from_chain()), 2)
        skip_counts = []
        for kind, potentials in enumerate(self._skip):
            mask = self._graph.skip_kinds == kind
            counts = compute_counts(
                centre_beliefs[:, mask], potentials, leaf_beliefs[:, mask]
            )
            skip_counts.append((counts + counts.T) / 2)
        return compute_counts(left_beliefs, self._chain, right_beliefs), np.array(
            skip_counts
        )


def _linear_chain_marginals(
    weights: Weights, graph: Graph, fixed_labels: np.ndarray
) -> np.ndarray:
    """Compute the marginals with all skip edges removed."""
    chain_graph = graph._replace(
        skips=graph.skips[:, :0], skip_kinds=graph.skip_kinds[:0]
    )
    return Beliefs(weights, chain_graph, fixed_labels).marginals()


def _recentre_skip_edges(
    graph: Graph, fixed_labels: np.ndarray, chain_marginals: np.ndarray
) -> Graph:
    """Recentre each star on the unclamped token with the most probable nonzero label."""
    centres, leaves = graph.skips
    star_ids = np.tile(centres, 2)
    tokens = graph.skips.ravel()
    confidence = np.where(
        fixed_labels[tokens] < 0, chain_marginals[1:, tokens].max(axis=0), -1
    )
    order = np.lexsort((tokens, -confidence, star_ids))
    new_centres = tokens[order][star_ids[order].searchsorted(centres)]
    return graph._replace(
        skips=np.array([new_centres, np.where(leaves == new_centres, centres, leaves)])
    )


def predict_marginals(
    weights: Weights, graph: Graph, fixed_labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Compute the marginals. A centre whose linear-chain probability for a nonzero label is at least
    `threshold` is clamped to that label, so it propagates to all its mentions at full strength.
    """
    chain_marginals = _linear_chain_marginals(weights, graph, fixed_labels)
    graph = _recentre_skip_edges(graph, fixed_labels, chain_marginals)
    clamped_labels = fixed_labels.copy()
    centres = np.unique(graph.skips[0])
    confident_centres = centres[
        (chain_marginals[1:, centres].max(axis=0) >= threshold)
        & (fixed_labels[centres] < 0)
    ]
    clamped_labels[confident_centres] = (
        chain_marginals[1:, confident_centres].argmax(axis=0) + 1
    )
    return Beliefs(weights, graph, clamped_labels).marginals()


def gradient(
    weights: Weights, graph: Graph, fixed_labels: np.ndarray, true_labels: np.ndarray
) -> Weights:
    """Compute the log-likelihood gradient for `true_labels`, where -1 marks an unknown label."""
    predicted = Beliefs(weights, graph, fixed_labels)
    observed = Beliefs(weights, graph, true_labels)
    feature_ids = graph.features.ravel()
    num_templates = len(graph.features)
    token_grads = [
        np.bincount(feature_ids, np.tile(errors, num_templates), len(weights.token))
        for errors in observed.marginals() - predicted.marginals()
    ]
    pair_grads = (
        empirical - expected
        for empirical, expected in zip(observed.pair_counts(), predicted.pair_counts())
    )
    return Weights(np.array(token_grads, weights.token.dtype).T, *pair_grads)


def train(
    batches: Sequence[tuple], num_features: int, num_labels: int, epochs: int, seed: int
) -> Weights:
    """Train with AdaGrad on batches of (graph, fixed_labels, true_labels).

    Return the weights averaged over the second half of the epochs. Feature 0 represents unknown
    features, and its weights stay 0.
    """
    shapes = (
        (num_features, num_labels),
        (num_labels, num_labels),
        (NUM_SKIP_KINDS, num_labels, num_labels),
    )
    weights = Weights(*(np.zeros(shape, np.float32) for shape in shapes))
    accumulators = [np.full(shape, 0.01, np.float32) for shape in shapes]
    rng = np.random.default_rng(seed)
    snapshots = []
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            graph, fixed_labels, true_labels = batches[batch_index]
            graph = _recentre_skip_edges(
                graph,
                fixed_labels,
                _linear_chain_marginals(weights, graph, fixed_labels),
            )
            grads = gradient(weights, graph, fixed_labels, true_labels)
            for table, grad, accumulator, l2_penalty in zip(
                weights, grads, accumulators, _L2_PENALTIES
            ):
                grad = grad - l2_penalty * table
                accumulator += grad * grad
                table += _LEARNING_RATE * grad / np.sqrt(accumulator)
            weights.token[0] = 0
        snapshots.append([table.copy() for table in weights])
    return Weights(
        *(np.mean(tables, axis=0) for tables in zip(*snapshots[epochs // 2 :]))
    )
