"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) over given candidate segments.

A labelling splits a passage into segments and assigns each a label. Its score is the sum of the segments' feature
weights for their labels and the transition weights between consecutive labels. Training uses the forward-backward
algorithm and tagging uses Viterbi decoding, both batched over many passages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import group_indices, is_run_start

OUTSIDE = 0

# The feature id used for padding and for unknown features. Its weight is always zero.
NO_FEATURE = 0

_IMPOSSIBLE = -1e6


class Segments(NamedTuple):
    """The candidate segments of one passage, each with its token positions and a row of feature ids.

    Segments with ``is_entity`` set can take any label except ``OUTSIDE``. The others can only be ``OUTSIDE``, and
    together cover every token.
    """

    start: np.ndarray
    end: np.ndarray
    is_entity: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights`` indexed by (feature, label) and ``transitions`` by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def best_labellings(
        self, passages: Sequence[Segments]
    ) -> list[list[tuple[int, int, int]]]:
        """Return the (start, end, label) of the entities in each passage's best labelling, using Viterbi decoding."""
        lattice = _Lattice(passages, self)
        alpha, prefix_scores = lattice.forward(np.maximum)
        path_scores = prefix_scores[lattice.source] + lattice.scores
        edges_by_target = np.argsort(lattice.target, kind="stable")
        incoming_offsets = np.searchsorted(
            lattice.target[edges_by_target], np.arange(len(alpha) + 1)
        )

        labellings = []
        for first_node, node in zip(lattice.first, lattice.last, strict=True):
            entities, label = [], alpha[node].argmax()
            while node > first_node:
                incoming_edges = edges_by_target[
                    incoming_offsets[node] : incoming_offsets[node + 1]
                ]
                source = lattice.source[
                    incoming_edges[path_scores[incoming_edges, label].argmax()]
                ]
                if label != OUTSIDE:
                    entities.append(
                        (int(source - first_node), int(node - first_node), int(label))
                    )
                node = source
                label = (alpha[source] + self.transitions[:, label]).argmax()
            labellings.append(entities[::-1])
        return labellings

    def gradient(
        self, passages: Sequence[Segments], gold_labels: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradient. ``gold_labels`` holds each segment's label, or -1 if off the gold path."""
        lattice = _Lattice(passages, self)
        (alpha, prefix_scores), (beta, suffix_scores) = lattice.forward(
            np.logaddexp
        ), lattice.backward(np.logaddexp)
        log_partition = np.logaddexp.reduce(alpha[lattice.last], axis=1)[
            group_indices(lattice.last - lattice.first + 1)
        ]
        context_scores = (
            prefix_scores[lattice.source]
            + suffix_scores[lattice.target]
            - log_partition[lattice.source, None]
        )
        segment_grad = -np.exp(context_scores + lattice.scores)
        transition_log_probs = (
            alpha[:, :, None]
            + self.transitions
            + beta[:, None, :]
            - log_partition[:, None, None]
        )
        transition_grad = -np.exp(transition_log_probs).sum(axis=0)

        labels = np.concatenate(gold_labels)
        gold_path = np.flatnonzero(labels >= 0)
        gold_path = gold_path[np.argsort(lattice.source[gold_path])]
        segment_grad[gold_path, labels[gold_path]] += 1
        is_adjacent = lattice.target[gold_path[:-1]] == lattice.source[gold_path[1:]]
        np.add.at(
            transition_grad,
            (labels[gold_path[:-1][is_adjacent]], labels[gold_path[1:][is_adjacent]]),
            1,
        )

        feature_ids = lattice.features.ravel()
        features_per_segment = lattice.features.shape[1]
        label_grads = [
            np.bincount(
                feature_ids, np.repeat(grad, features_per_segment), len(self.weights)
            )
            for grad in segment_grad.T
        ]
        weight_grad = np.column_stack(label_grads)
        weight_grad[NO_FEATURE] = 0
        return weight_grad, transition_grad


def fit_semi_crf(
    passages: Sequence[Segments],
    gold_labels: Sequence[np.ndarray],
    n_features: int,
    n_labels: int,
    epochs: int = 3,
) -> SemiCrf:
    """Maximise the conditional likelihood of ``gold_labels`` with AdaGrad, using a deterministic mini-batch order."""
    model = SemiCrf(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    squared_grad_sums = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(passages)), len(passages) // 64 + 1
        ):
            grads = model.gradient(
                [passages[i] for i in batch], [gold_labels[i] for i in batch]
            )
            for params, squared_grad_sum, grad in zip(
                (model.weights, model.transitions),
                squared_grad_sums,
                grads,
                strict=True,
            ):
                squared_grad_sum += grad**2
                params += grad / np.sqrt(squared_grad_sum)
    return model


class _Lattice:
    """A graph over a batch of passages, with token boundaries as nodes and candidate segments as scored edges."""

    def __init__(self, passages: Sequence[Segments], model: SemiCrf):
        self._start, self._end, is_entity, self.features = map(
            np.concatenate, zip(*passages, strict=True)
        )
        self._transitions = model.transitions
        n_tokens = np.array([passage.end.max() for passage in passages])
        self.last = np.cumsum(n_tokens + 1) - 1
        self.first = self.last - n_tokens
        node_offsets = self.first[
            group_indices([len(passage.start) for passage in passages])
        ]
        self.source, self.target = self._start + node_offsets, self._end + node_offsets
        is_allowed = is_entity[:, None] == (
            np.arange(len(model.transitions)) != OUTSIDE
        )
        self.scores = np.where(
            is_allowed,
            sum(model.weights[column] for column in self.features.T),
            _IMPOSSIBLE,
        )

    def forward(self, reduce_op: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores by (node, label): for prefixes ending in the label, and for those transitioning to it."""
        return self._sweep(
            reduce_op, self._transitions, self.source, self.target, self._end
        )

    def backward(self, reduce_op: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
        """Return backward scores, the equivalent of ``forward`` for the suffixes after each node."""
        return self._sweep(
            reduce_op, self._transitions.T, self.target, self.source, -self._start
        )

    def _sweep(
        self,
        reduce_op: np.ufunc,
        transitions: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        time_steps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        incoming_scores = np.full((self.last[-1] + 1, len(transitions)), _IMPOSSIBLE)
        outgoing_scores = np.zeros_like(incoming_scores)
        order = np.lexsort((target, time_steps))
        for edges in np.split(
            order, np.flatnonzero(is_run_start(time_steps[order]))[1:]
        ):
            group_starts = np.flatnonzero(is_run_start(target[edges]))
            nodes = target[edges[group_starts]]
            incoming_scores[nodes] = reduce_op.reduceat(
                outgoing_scores[source[edges]] + self.scores[edges], group_starts
            )
            outgoing_scores[nodes] = reduce_op.reduce(
                incoming_scores[nodes][:, :, None] + transitions, axis=1
            )
        return incoming_scores, outgoing_scores
