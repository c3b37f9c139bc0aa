"""Numerical routines for a hashed maximum-entropy language model (Goodman, 2001; Mikolov et al., 2011).

The model is a hierarchical softmax over a tree of frequency classes, whose depth grows with the vocabulary. The
probability of a token's leaf is a product of one small softmax per level: the class, the subclass, and so on down
to the word. The logits of each softmax are the log prior probabilities of its branches plus one weight row per
context feature. The row index is a hash of the feature and the tree node, so the weight table does not grow during
training. With all weights at zero, the model reduces to the unigram model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from newsdrift.llm.batches import combine_hashes, mix64, sequence_indices

BRANCHES = 16

# Lookback distances of each context feature: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = _BATCH_NODES = 4096
_CACHE_LINE_BYTES = 64
# A row that has been used n times has learning rate _STEP / (n + _PRIOR_USES), which regularizes rare features.
_STEP, _PRIOR_USES = 12.0, 100.0


class TreeLevel(NamedTuple):
    """One level of the class tree. `shares` holds the prior probabilities of each node's branches.

    `children` maps each leaf to its branch's flat index in `shares`, or to -1 if its path ends at a higher level.
    """

    shares: np.ndarray
    children: np.ndarray


def build_class_tree(masses: np.ndarray) -> list[TreeLevel]:
    """Build a tree with one leaf per mass, given in descending order. Branches split the remaining mass evenly."""
    # Clip masses to one count when splitting, so that near-zero leaves do not make the tree needlessly deep.
    clipped_cumsum = np.append(0, np.cumsum(masses.clip(1)))
    exact_cumsum = np.append(0, np.cumsum(masses))
    tree, nodes = [], np.array([[0, len(masses)]])
    while len(nodes):
        level = TreeLevel(
            np.empty((len(nodes), BRANCHES), np.float32),
            np.full(len(masses), -1, np.int32),
        )
        next_nodes = []
        for batch_start in range(0, len(nodes), _BATCH_NODES):
            starts, ends = nodes[batch_start : batch_start + _BATCH_NODES].T
            bounds = _branch_boundaries(clipped_cumsum, starts, ends)
            mass = np.diff(exact_cumsum[bounds])
            sizes = np.diff(bounds)
            level.shares[batch_start : batch_start + _BATCH_NODES] = mass / mass.sum(
                axis=1, keepdims=True
            )
            leaves = np.arange(sizes.sum()) + np.repeat(
                ends - np.cumsum(ends - starts), ends - starts
            )
            level.children[leaves] = np.repeat(
                np.arange(sizes.size) + batch_start * BRANCHES, sizes.ravel()
            )
            next_nodes.append(
                np.column_stack([bounds[:, :-1][sizes > 1], bounds[:, 1:][sizes > 1]])
            )
        tree.append(level)
        nodes = np.concatenate(next_nodes)
    return tree


def context_features(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each of `FEATURES` at every token. Positions before the start of a text are padded with a start marker."""
    positions = np.arange(len(tokens)) - offsets[sequence_indices(offsets)]
    features = np.empty((len(FEATURES), len(tokens)), np.uint64)
    for feature_idx, distances in enumerate(FEATURES):
        hashes = np.full(len(tokens), feature_idx + 1, np.uint64)
        for distance in distances:
            hashes = combine_hashes(
                hashes,
                np.where(
                    positions >= distance, np.roll(tokens, distance) + 1, 0
                ).astype(np.uint64),
            )
        features[feature_idx] = mix64(hashes)
    return features


class Scorer:
    """Scores tokens with a class tree and `weights`, which has one column per branch and a power-of-two row count."""

    def __init__(self, tree: list[TreeLevel], weights: np.ndarray) -> None:
        self._tree = tree
        self._factors = _cache_aligned_copy(np.exp(weights, dtype=np.float32))

    def gains(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each token's probability in context to its unigram probability."""
        gains = np.zeros(len(leaves))
        for batch, rows, priors, targets in _iter_softmax_batches(
            self._tree, len(self._factors), features, leaves
        ):
            factors = self._factors.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                factors *= self._factors.take(feature_rows, axis=0)
            gains[batch] += np.log(
                factors.take(targets) / np.einsum("tb,tb->t", factors, priors)
            )
        return gains


class Learner:
    """Trains a copy of `weights`. `uses` holds the update count of each weight row."""

    def __init__(
        self, tree: list[TreeLevel], weights: np.ndarray, uses: np.ndarray
    ) -> None:
        # The casts also replace unpickled dtype objects, which make `np.add.at` twenty times slower.
        self._tree = [
            TreeLevel(shares.astype(np.float32), children) for shares, children in tree
        ]
        self.weights = _cache_aligned_copy(weights)
        self.uses = uses.astype(np.uint32)

    def learn(self, features: np.ndarray, leaves: np.ndarray) -> None:
        """Take gradient steps on the log-likelihood of these tokens."""
        for _, rows, gradients, targets in _iter_softmax_batches(
            self._tree, len(self.weights), features, leaves
        ):
            row_weights = self.weights.take(rows, axis=0)
            gradients *= np.exp(row_weights.sum(axis=0))
            gradients *= (-1 / np.einsum("tb->t", gradients))[:, None]
            gradients.reshape(-1)[targets] += 1
            np.add.at(self.uses, rows.ravel(), np.uint32(1))
            learning_rates = _STEP / (
                self.uses.take(rows).astype(np.float32) + _PRIOR_USES
            )
            _scatter_add_rows(
                self.weights,
                rows.ravel(),
                row_weights,
                gradients * learning_rates[..., None],
            )


def _branch_boundaries(
    cum_mass: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each branch's first leaf, followed by the end index, for nodes spanning leaves `starts` to `ends`."""
    bounds = [starts]
    for n_remaining in range(BRANCHES, 1, -1):
        target = (
            cum_mass[bounds[-1]] + (cum_mass[ends] - cum_mass[bounds[-1]]) / n_remaining
        )
        bounds.append(
            np.minimum(
                np.maximum(
                    np.searchsorted(cum_mass, target, "right") - 1, bounds[-1] + 1
                ),
                ends,
            )
        )
    return np.stack([*bounds, ends], axis=1)


def _iter_softmax_batches(
    tree: list[TreeLevel], n_rows: int, features: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of softmax inputs, level by level. A token is included until it reaches its leaf.

    Each batch holds the token positions, the weight row indices for each feature, the branch priors at each token's
    node, and the flat indices of the target branches in those priors.
    """
    for level, (level_priors, leaf_children) in enumerate(tree):
        children = leaf_children.take(leaves)
        active = np.flatnonzero(children >= 0)
        for start in range(0, len(active), _BATCH_TOKENS):
            batch = active[start : start + _BATCH_TOKENS]
            branches = children.take(batch).astype(np.int64)
            nodes = branches // BRANCHES
            rows = (
                features.take(batch, axis=1).view(np.int64) + (nodes + BRANCHES**level)
            ) & (n_rows - 1)
            yield batch, rows, level_priors.take(nodes, axis=0), (
                np.arange(len(batch)) - nodes
            ) * BRANCHES + branches


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a float32 copy with each row aligned to one cache line, which halves the memory fetched per row."""
    buffer = np.empty(table.size + BRANCHES, np.float32)
    aligned = buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : table.size
    ].reshape(table.shape)
    aligned[:] = table
    return aligned


def _scatter_add_rows(
    table: np.ndarray, rows: np.ndarray, gathered: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates` to the rows just `gathered`. Faster than `np.add.at`, which only handles duplicate row indices."""
    positions = np.arange(len(rows), dtype=np.uint16)
    last_position = np.empty(len(table), np.uint16)
    last_position.put(rows, positions)
    duplicates = np.flatnonzero(last_position.take(rows) != positions)
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(
        rows, np.add(gathered, updates, out=gathered).view(row_dtype)
    )
    flat_indices = rows[duplicates] * BRANCHES + np.arange(BRANCHES)[:, None]
    np.add.at(
        table.reshape(-1),
        flat_indices.ravel(),
        updates.reshape(-1, BRANCHES).take(duplicates, axis=0).T.ravel(),
    )
