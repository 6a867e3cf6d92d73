"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a small neural
network is trained to generalise that assignment to any vector (Dong et al., "Learning Space
Partitions for Nearest Neighbor Search", 2020).
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 15
_GRAPH_BATCH_ROWS = 512
_SMOOTHING_PASSES = 20
_VOTING_PASSES = 10
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that scores the partitions for a vector."""

    centre: np.ndarray
    scale: float
    weights: tuple[np.ndarray, ...]

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.weights[-1])

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector, most likely to contain its neighbours first."""
        _, logits = _forward((vectors - self.centre) / self.scale, self.weights)
        return np.argsort(-logits, axis=1).astype(np.int32)


def fit_router(sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
    """Partition the k-NN graph of a non-empty sample, and train a router on the result."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    scale = float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0
    points = np.clip((sample - centre) / scale, -1e3, 1e3).astype(np.float32)
    graph = neighbour_graph(points)
    labels = partition_graph(points, graph, num_partitions)
    return Router(centre, scale, _train(points, labels[graph], num_partitions, rng))


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, including the point itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    half_sq_norms = (points * points).sum(axis=1) / 2
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _GRAPH_BATCH_ROWS):
        batch = slice(start, start + _GRAPH_BATCH_ROWS)
        graph[batch] = np.argpartition(
            half_sq_norms - points[batch] @ points.T, degree - 1
        )[:, :degree]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign the points to balanced partitions by recursive graph bisection."""
    labels = np.zeros(len(points), np.int64)
    stack = [(np.arange(len(points)), num_partitions)]
    while stack:
        members, num_parts = stack.pop()
        if num_parts < 2 or len(members) < 2:
            continue
        local_indices = np.full(len(points), -1)
        local_indices[members] = np.arange(len(members))
        neighbours = local_indices[graph[members]]
        edges = np.stack([np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]])
        num_lower_parts = num_parts // 2
        is_upper = _bisect(
            points[members], edges, len(members) * num_lower_parts // num_parts
        )
        labels[members[is_upper]] += num_lower_parts
        stack += [
            (members[~is_upper], num_lower_parts),
            (members[is_upper], num_parts - num_lower_parts),
        ]
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Split a graph into ``lower_size`` points and the rest, with a small edge cut.

    The projection onto the first principal component is smoothed along the edges to approximate
    the spectral cut. The cut is then refined by neighbour majority vote, keeping the sizes fixed.
    """
    src, dst = edges.ravel(), edges[::-1].ravel()
    degrees = np.maximum(np.bincount(src, minlength=len(points)), 1)

    def average_neighbours(scores: np.ndarray) -> np.ndarray:
        return np.bincount(src, scores[dst], len(points)) / degrees

    def is_upper(scores: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(scores, kind="stable")) >= lower_size

    centred = points - points.mean(axis=0)
    scores = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    for _ in range(_SMOOTHING_PASSES):
        scores = average_neighbours(scores - scores.mean())
    for _ in range(_VOTING_PASSES):
        scores = average_neighbours(is_upper(scores)) + scores / 2
    return is_upper(scores)


def _forward(
    points: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    points: np.ndarray,
    neighbour_labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Fit the partition distribution of each point's neighbours, using Adam and cross-entropy."""
    weights = []
    for fan_in, fan_out in (
        (points.shape[1], _HIDDEN_UNITS),
        (_HIDDEN_UNITS, num_partitions),
    ):
        weights += [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]
    weights = tuple(weight.astype(np.float32) for weight in weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )

    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        hidden, logits = _forward(points[batch], weights)
        logits_grad = np.exp(logits - logits.max(axis=1, keepdims=True))
        logits_grad /= logits_grad.sum(axis=1, keepdims=True)
        for labels in neighbour_labels[batch].T:
            logits_grad[np.arange(_BATCH_ROWS), labels] -= 1 / neighbour_labels.shape[1]
        hidden_grad = (logits_grad @ weights[2].T) * (hidden > 0)
        grads = (
            points[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        )

        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
