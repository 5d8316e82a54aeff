"""A small neural network that predicts a masked token from its context window.

The context embeddings pass through one tanh layer. The output is a hierarchical softmax built from
token frequencies: a softmax selects one of a few branches, and binary logistic nodes lead from
there to a token. This is exactly normalised, and a frequent token needs only the top-level softmax.
"""

from __future__ import annotations

import heapq
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from fundlake.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class NetworkConfig(NamedTuple):
    """Context tokens per side (``reach``), layer ``width`` (must be even) and branch count."""

    reach: int = 2
    width: int = 8
    branches: int = 24


class HuffmanTree(NamedTuple):
    """Huffman trees over the tokens, one for each branch.

    A token's path within its ``branch`` consists of the internal nodes in ``forks`` at
    ``offsets[token]:offsets[token + 1]``, and ``sides`` gives the direction at each, 1 or -1.
    ``biases`` holds the branches' log-counts followed by the internal nodes' log-odds.
    """

    branch: np.ndarray
    offsets: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    biases: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, num_branches: int) -> HuffmanTree:
        """Repeatedly merge the two least frequent trees until at most ``num_branches`` remain."""
        trees = sorted((int(count), [token]) for token, count in enumerate(counts))
        paths, odds = [[] for _ in counts], []
        while len(trees) > num_branches:
            (left_count, left), (right_count, right) = heapq.heappop(
                trees
            ), heapq.heappop(trees)
            for side, tokens in ((-1, left), (1, right)):
                for token in tokens:
                    paths[token].append((len(odds), side))
            odds.append(right_count / left_count)
            heapq.heappush(trees, (left_count + right_count, left + right))
        token_branches = np.empty(len(counts), np.intp)
        for branch_idx, (_, tokens) in enumerate(trees):
            token_branches[tokens] = branch_idx
        nodes, sides = (
            np.array([step for path in paths for step in path], np.int32)
            .reshape(-1, 2)
            .T
        )
        offsets = lengths_to_offsets(np.array([len(path) for path in paths]))
        biases = np.log([*(count for count, _ in trees), *odds])
        return cls(token_branches, offsets, nodes.copy(), sides.astype(np.int8), biases)


class _PathNodes(NamedTuple):
    """Internal nodes on a batch's paths, by level. Each level covers a prefix of the examples."""

    levels: np.ndarray
    example: np.ndarray
    fork: np.ndarray
    side: np.ndarray


class WindowNetwork:
    """A network whose layers are stored as contiguous row ranges of one ``parameters`` matrix.

    The last embedding is the padding token for positions beyond either end of a text. The last
    hidden unit is fixed at 1, so its weights act as the output biases.
    """

    def __init__(
        self, config: NetworkConfig, tree: HuffmanTree, parameters: np.ndarray
    ) -> None:
        self.shape = config
        self.tree = tree
        self.parameters = parameters
        self._depths = np.diff(tree.offsets).astype(np.int8)

    @classmethod
    def from_counts(
        cls, config: NetworkConfig, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network to predict the unigram distribution of ``counts`` in any context."""
        if config.width % 2:
            raise ValueError("The width of a network must be even")
        tree = HuffmanTree.from_counts(counts, config.branches)
        rng = np.random.default_rng(seed)
        input_dim = 2 * config.reach * config.width
        output_weights = np.zeros((len(tree.biases), config.width))
        output_weights[:, -1] = tree.biases
        embeddings = rng.normal(0, 0.1, (len(counts) + 1, config.width))
        hidden_weights = rng.normal(0, input_dim**-0.5, (input_dim, config.width))
        return cls(
            config,
            tree,
            np.vstack([embeddings, hidden_weights, output_weights], dtype=np.float32),
        )

    @property
    def edge(self) -> int:
        """The padding token ID, which is greater than every vocabulary token ID."""
        return len(self.tree.branch)

    def with_parameters(self, parameters: np.ndarray) -> WindowNetwork:
        """Return a network with the same architecture and the given parameters."""
        return type(self)(self.shape, self.tree, parameters)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its row of ``contexts``."""
        order, path_nodes = self._deepest_first(targets)
        _, _, branch_weights, node_weights = self._layers(self.parameters)
        _, hidden = self._encode(contexts.take(order, axis=0))
        logits = _centred_sigmoid(branch_weights @ hidden.T)
        target_logits = logits[self.tree.branch[targets[order]], np.arange(len(order))]
        margins = path_nodes.side * rowwise_dot(
            node_weights.take(path_nodes.fork, 0), hidden.take(path_nodes.example, 0)
        )
        losses = np.log(1 + np.exp(-np.abs(margins))) - np.minimum(margins, 0)
        branch_log_probs = np.empty(len(order))
        branch_log_probs[order] = target_logits - np.log(np.exp(logits).sum(axis=0))
        return branch_log_probs - np.bincount(
            order[path_nodes.example], losses, len(order)
        )

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, shaped like the parameters."""
        order, path_nodes = self._deepest_first(targets)
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        _, hidden_weights, branch_weights, node_weights = self._layers(self.parameters)
        grad = np.zeros_like(self.parameters)
        embedding_grad, hidden_weight_grad, branch_grad, node_grad = self._layers(grad)
        inputs, hidden = self._encode(contexts)

        branch_error = np.exp(_centred_sigmoid(branch_weights @ hidden.T))
        branch_error /= branch_error.sum(axis=0)
        branch_error[self.tree.branch[targets], np.arange(len(targets))] -= 1
        branch_grad[:] = branch_error @ hidden
        hidden_error = branch_error.T @ branch_weights

        path_weights = node_weights.take(path_nodes.fork, axis=0)
        activations = hidden.take(path_nodes.example, axis=0)
        node_error = (
            np.tanh(rowwise_dot(path_weights, activations) / 2) - path_nodes.side
        )[:, None] / 2
        _scatter_add(
            node_grad,
            path_nodes.fork,
            np.multiply(activations, node_error, out=activations),
        )
        path_weights *= node_error
        for start, end in pairwise(path_nodes.levels):
            hidden_error[: end - start] += path_weights[start:end]

        hidden_error *= 1 - hidden * hidden
        hidden_weight_grad[:] = inputs.T @ hidden_error
        _scatter_add(embedding_grad, contexts.ravel(), hidden_error @ hidden_weights.T)
        return grad

    def _layers(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Split ``matrix`` into views of the embedding, hidden, branch and internal-node layers."""
        input_dim = 2 * self.shape.reach * self.shape.width
        sizes = [
            0,
            self.edge + 1,
            input_dim,
            min(self.shape.branches, self.edge),
            len(matrix),
        ]
        return [matrix[start:end] for start, end in pairwise(accumulate(sizes))]

    def _encode(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings, hidden_weights, _, _ = self._layers(self.parameters)
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ hidden_weights)
        hidden[:, -1] = 1
        return inputs, hidden

    def _deepest_first(self, targets: np.ndarray) -> tuple[np.ndarray, _PathNodes]:
        """Return indices sorting the examples by descending depth, and path nodes in that order."""
        depths = self._depths[targets]
        order = np.argsort(-depths, kind="stable")
        level_offsets = lengths_to_offsets(
            len(targets) - np.bincount(depths).cumsum()[:-1]
        )
        level_idx = offsets_to_parent_indices(level_offsets)
        example_idx = np.arange(len(level_idx)) - level_offsets[level_idx]
        path_idx = self.tree.offsets[targets[order]][example_idx] + level_idx
        return order, _PathNodes(
            level_offsets,
            example_idx,
            self.tree.forks[path_idx],
            self.tree.sides[path_idx],
        )


def _centred_sigmoid(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    return logits


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each pair of corresponding rows."""
    return (left * right) @ np.ones(left.shape[1], left.dtype)


def _scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply ``matrix[row_indices] += values``, accumulating over duplicate indices.

    Viewing pairs of floats as complex numbers halves the work.
    """
    complex_dtype = np.result_type(matrix.dtype, np.complex64)
    width = matrix.shape[1] // 2
    flat_indices = (
        np.arange(matrix.size // 2).reshape(-1, width).take(row_indices, axis=0)
    )
    np.add.at(
        matrix.view(complex_dtype).ravel(),
        flat_indices.ravel(),
        values.view(complex_dtype).ravel(),
    )
