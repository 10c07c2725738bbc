"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn, Wagner, 2020).

The sample's k-NN graph is split into balanced partitions that cut few edges. A softmax classifier
is then trained to predict which partitions contain a vector's neighbours. Repeating this within
each partition squares the number of partitions without increasing the size of any one sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from meterlake.llm.learning import optimize_adam, softmax
from meterlake.llm.texts import offsets_of

_GRAPH_NEIGHBOURS = 32
_MIN_PART = 16
_SMOOTHING_PASSES = 30
_REFINING_PASSES = 8


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the row indices of each vector's ``degree`` nearest other vectors by inner product."""
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), 256):
        scores = vectors[start : start + 256] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        graph[start : start + 256] = np.argpartition(scores, -degree)[:, -degree:]
    return graph


def _rank_within(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, groups))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks


def _assign_balanced(affinity: np.ndarray) -> np.ndarray:
    """Greedily assign each row to its best partition with spare capacity, highest affinity first."""
    num_rows, num_partitions = affinity.shape
    labels = np.full(num_rows, -1)
    capacity = np.full(num_partitions, -(-num_rows // num_partitions))
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -1).argmax(1)
        accepted = (
            _rank_within(preferred, -affinity[unassigned, preferred])
            < capacity[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        capacity -= np.bincount(preferred[accepted], minlength=num_partitions)
    return labels


def _count_label_votes(
    nodes: np.ndarray, labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(nodes * shape[1] + labels, minlength=np.prod(shape)).reshape(
        shape
    )


def balanced_partition(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to ``2 ** levels`` balanced partitions by spectral bisection and label propagation."""
    num_nodes, degree = graph.shape
    node_ids = np.repeat(np.arange(num_nodes), degree)
    src, dst = np.concatenate(
        [[node_ids, graph.ravel()], [graph.ravel(), node_ids]], axis=1
    )
    labels = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        is_internal = labels[src] == labels[dst]
        sizes = np.bincount(labels)
        internal_src = src[is_internal]
        internal_dst = dst[is_internal]
        embedding = rng.normal(size=num_nodes)
        weights = np.bincount(internal_src, minlength=num_nodes) + 1
        for _ in range(_SMOOTHING_PASSES):
            embedding = (
                embedding
                + np.bincount(internal_src, embedding[internal_dst], num_nodes)
            ) / weights
            embedding -= (np.bincount(labels, embedding) / sizes)[labels]
        labels = 2 * labels + (2 * _rank_within(labels, embedding) >= sizes[labels])
    affinity = np.zeros((num_nodes, 1 << levels))
    for _ in range(_REFINING_PASSES):
        affinity = affinity / 2 + _count_label_votes(src, labels[dst], affinity.shape)
        labels = _assign_balanced(affinity)
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps L2-normalized vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def undivided(cls, dimensions: int) -> "Router":
        """Create a router that maps every vector to a single partition."""
        return cls(np.zeros((dimensions, 1)), np.zeros(1))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's most probable partition."""
        return (_l2_normalize(vectors) @ self.weights + self.bias).argmax(1)

    def log_probabilities(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each unit vector."""
        logits = unit_vectors @ self.weights + self.bias
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: first to a region, then to a partition with a globally sequential id."""

    top: Router
    regions: Sequence[Router]

    @property
    def dimensions(self) -> int:
        return len(self.top.weights)

    @property
    def partitions(self) -> int:
        return sum(len(router.bias) for router in self.regions)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition within each vector's most probable region."""
        regions = self.top.home(vectors)
        partition_ids = offsets_of([len(router.bias) for router in self.regions])[
            regions
        ]
        for region in np.unique(regions):
            partition_ids[regions == region] += self.regions[region].home(
                vectors[regions == region]
            )
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        unit_vectors = _l2_normalize(vectors)
        joint_log_probs = [
            region_log_probs[:, None] + router.log_probabilities(unit_vectors)
            for region_log_probs, router in zip(
                self.top.log_probabilities(unit_vectors).T, self.regions
            )
        ]
        return np.argsort(-np.hstack(joint_log_probs), axis=1, kind="stable")


def learn_router(
    sample: np.ndarray, max_partitions: int, seed: int, steps: int = 600
) -> Router:
    """Fit a router, rounding the partition count down to a power of two the sample can support."""
    num_rows, dimensions = sample.shape
    levels = max(min(max_partitions, num_rows // _MIN_PART), 1).bit_length() - 1
    if not levels:
        return Router.undivided(dimensions)
    weights, bias = np.zeros((dimensions, 1 << levels), np.float32), np.zeros(
        1 << levels, np.float32
    )
    # Normalize so that a few high-norm vectors do not dominate every neighbour list.
    unit_vectors = _l2_normalize(sample).astype(np.float32)
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(unit_vectors, min(_GRAPH_NEIGHBOURS, num_rows >> levels))
    labels = balanced_partition(graph, levels, rng)
    neighbourhoods = np.column_stack([np.arange(num_rows), graph])
    nodes = np.repeat(np.arange(num_rows), neighbourhoods.shape[1])
    soft_labels = (
        _count_label_votes(nodes, labels[neighbourhoods.ravel()], (num_rows, len(bias)))
        / neighbourhoods.shape[1]
    )

    mean = unit_vectors.mean(0)
    std = (unit_vectors - mean).std() + 1e-6
    features = (unit_vectors - mean) / std

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        batch_idx = rng.integers(num_rows, size=256)
        error = softmax(features[batch_idx] @ weights + bias) - soft_labels[batch_idx]
        return features[batch_idx].T @ error, error.sum(0)

    optimize_adam([weights, bias], [0.02, 0.02], compute_gradients, steps)
    weights = weights.astype(np.float64) / std
    return Router(weights, bias - mean @ weights)
