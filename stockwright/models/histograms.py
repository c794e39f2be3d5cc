"""Executor-side tree training: build per-bin label histograms and select the best splits from them.

Nodes are numbered from 1, and the children of node n are 2n and 2n + 1. A histogram stores a node's row count and
label sum per feature and bin as the real and imaginary parts of a complex number, so NumPy adds both in one operation.
Only the smaller child's histogram is built from rows; its sibling's is derived by subtraction from the parent.
The bin indices of several features are bit-packed into one word, so a single addition counts a row for all of them.
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row goes right if its bin for feature ``input`` exceeds ``cut``. ``rows`` and ``means`` hold one value per child.
SPLIT_DTYPE = [
    ("node", "i8"),
    ("input", "i2"),
    ("cut", "i4"),
    ("gain", "f8"),
    ("rows", "f8", 2),
    ("means", "f8", 2),
]
# Poisson(1) CDF: the probability that a bootstrap sample includes a row at most 0, 1, 2... times.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Rows and nodes are processed in chunks small enough to fit in the CPU cache.
CHUNK_ROWS, CHUNK_NODES = 2**15, 32
# Break-even ratio: counting one row by packed word saves the cost of marginalizing this many joint histogram cells.
CELLS_PER_ROW = 6

# The (feature, threshold, side) of each split from the root to a node.
Path = frozenset[tuple[int, int, int]]


class Block(NamedTuple):
    """A block of training rows: bit-packed bins, labels, and a random number per row for bootstrap sampling."""

    bins: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray | None = None

    def where(self, mask: np.ndarray) -> "Block":
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return Block(
            *[_take_unchecked(array, indices) for array in self if array is not None]
        )


class TreeLimits(NamedTuple):
    depth: int
    min_leaf: int


class Layout(NamedTuple):
    """Bit-packing layout: each feature's word index, bit offset and bit count. ``width`` is the maximum bin count."""

    places: list[tuple[int, int, int]]
    width: int

    @classmethod
    def of(cls, max_bin_indices: Sequence[int], width: int) -> "Layout":
        """Assign features to words, capped at two full-width features' bits and at 16 bits to fit the CPU cache."""
        bit_fields, word, shift = [], 0, 0
        for bits in map(int.bit_length, max_bin_indices):
            if shift and shift + bits > min(2 * (width - 1).bit_length(), 16):
                word, shift = word + 1, 0
            bit_fields.append((word, shift, bits))
            shift += bits
        return cls(bit_fields, width)

    def pack(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-feature arrays of bin indices into words."""
        words = np.zeros(
            (self.places[-1][0] + 1, len(bins[0])),
            np.min_scalar_type(max(self.width, 2**16) - 1),
        )
        for values, (word, shift, _) in zip(bins, self.places, strict=True):
            words[word] |= values.astype(words.dtype) << shift
        return words

    def on_side(
        self, words: np.ndarray, feature: int, threshold: int, side: int
    ) -> np.ndarray:
        word, shift, bits = self.places[feature]
        values = words[word] & (2**bits - 1 << shift)
        return values > threshold << shift if side else values <= threshold << shift

    def reaching(self, words: np.ndarray, path: Path) -> np.ndarray:
        mask = np.ones(words.shape[1], bool)
        for split in path:
            mask &= self.on_side(words, *split)
        return mask

    def count(self, nodes: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Build each node's histogram from its packed words and row statistics (see :func:`amounts`)."""
        histograms = np.zeros((len(nodes), len(self.places), self.width), complex)
        joint_sizes = {word: 2 ** (shift + bits) for word, shift, bits in self.places}
        sizes = np.array([len(stats) for _, stats in nodes])
        is_large = sizes * CELLS_PER_ROW >= sum(joint_sizes.values())
        for node in np.flatnonzero(is_large):
            self._count_by_word(histograms[node], joint_sizes, *nodes[node])
        if len(small := np.flatnonzero(~is_large)):
            words, stats = (
                np.concatenate(parts, -1)
                for parts in zip(*[nodes[node] for node in small], strict=True)
            )
            self._count_by_input(
                histograms.ravel(),
                (small * histograms[0].size).repeat(sizes[small]),
                words,
                stats,
            )
        return histograms

    def _count_by_word(
        self,
        histogram: np.ndarray,
        joint_sizes: dict,
        words: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        current_word = None
        for sums, (word, _, bits) in zip(histogram, self.places, strict=True):
            if word != current_word:
                current_word = word
                joint_hist = np.zeros(joint_sizes[word], complex)
                for chunk in _chunks(len(stats)):
                    np.add.at(joint_hist, words[word, chunk], stats[chunk])
            joint_hist = joint_hist.reshape(-1, 2**bits)
            sums[: 2**bits], joint_hist = joint_hist.sum(axis=0)[
                : self.width
            ], joint_hist.sum(axis=1)

    def _count_by_input(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        words: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        for chunk in _chunks(len(stats)):
            for feature, (word, shift, bits) in enumerate(self.places):
                bins = words[word, chunk] >> shift & 2**bits - 1
                np.add.at(
                    cells[feature * self.width :], offsets[chunk] + bins, stats[chunk]
                )


def _chunks(length: int, size: int = CHUNK_ROWS) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid. Skipping the bounds check is twice as fast."""
    return values.take(indices, axis=-1, mode="clip")


def bootstrap_draws(block: Block, seed: tuple[int, int] | None) -> np.ndarray:
    """Return each row's bootstrap count for a tree's seed, independent of partitioning. All ones without a seed."""
    if seed is None:
        return np.ones(len(block.labels), np.uint8)
    multiplier = (
        np.random.SeedSequence([part % 2**64 for part in seed]).generate_state(1) | 1
    )
    freqs = np.diff(np.rint(_POISSON_CDF * 2**16), prepend=0).astype(int)
    return _take_unchecked(
        np.arange(len(freqs), dtype=np.uint8).repeat(freqs),
        block.tickets * multiplier >> 16,
    )


def amounts(labels: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
    """Return per-row histogram statistics: the weight (real part) and the weighted label (imaginary part)."""
    stats = np.empty(len(labels), complex)
    stats.real = weights
    np.multiply(stats.real, labels, out=stats.imag)
    return stats


def best_splits(
    nodes: np.ndarray, histograms: np.ndarray, min_leaf: float
) -> np.ndarray:
    """Return the split that most reduces each node's squared error, as ``SPLIT_DTYPE`` records.

    If no split reduces the error, the gain is 0 and both child means equal the node's mean.
    """
    left = histograms.cumsum(axis=2).reshape(len(nodes), -1)
    totals, left_rows = left[:, -1], left.real.copy()
    splits = np.zeros(len(nodes), SPLIT_DTYPE)
    splits["node"], splits["means"] = (
        nodes,
        (totals.imag / np.maximum(totals.real, 1))[:, None],
    )

    right_rows = totals.real[:, None] - left_rows
    gains = left.imag * totals.real[:, None]
    gains -= totals.imag[:, None] * left_rows
    gains *= gains
    gains *= (left_rows >= min_leaf) & (right_rows >= min_leaf)
    left_rows *= right_rows
    gains /= np.maximum(left_rows, 1, out=left_rows)

    splittable = np.flatnonzero(gains.max(axis=1) > 0)
    best = gains.argmax(axis=1)[splittable]
    child_stats = np.stack(
        [left[splittable, best], totals[splittable] - left[splittable, best]], axis=-1
    )
    splits["input"][splittable], splits["cut"][splittable] = np.divmod(
        best, histograms.shape[2]
    )
    splits["rows"][splittable], splits["means"][splittable] = (
        child_stats.real,
        child_stats.imag / child_stats.real,
    )
    splits["gain"][splittable] = gains[splittable, best] / totals.real[splittable]
    return splits


def fit_subtree(
    block: Block, weights: np.ndarray, root: int, limits: TreeLimits, layout: Layout
) -> np.ndarray:
    """Fit the subtree at ``root`` on all rows that reach it, and return its splits.

    Only the smaller child's rows are copied. The larger child reuses its parent's arrays with a boolean mask.
    """
    in_bag = np.flatnonzero(weights > 0)
    node_data = [
        (
            _take_unchecked(block.bins, in_bag),
            amounts(
                _take_unchecked(block.labels, in_bag), _take_unchecked(weights, in_bag)
            ),
        )
    ]
    stack = [
        (
            np.array([root]),
            layout.count(node_data),
            node_data,
            [np.ones(len(in_bag), bool)],
        )
    ]
    all_splits = []
    while stack:
        nodes, histograms, node_data, masks = stack.pop()
        splits = best_splits(nodes, histograms, limits.min_leaf)
        all_splits.append(splits)
        parents = np.flatnonzero(splits["gain"] > 0).tolist()
        if int(nodes[0]).bit_length() >= limits.depth or not parents:
            continue
        splits, node_data, masks = (
            splits[parents],
            [node_data[i] for i in parents],
            [masks[i] for i in parents],
        )
        smaller_side, smaller_data = splits["rows"].argmin(axis=1), []
        conditions = zip(
            splits["input"].tolist(),
            splits["cut"].tolist(),
            smaller_side.tolist(),
            strict=True,
        )
        for (words, stats), mask, condition in zip(
            node_data, masks, conditions, strict=True
        ):
            smaller_mask = layout.on_side(words, *condition) & mask
            mask ^= smaller_mask
            (indices,) = smaller_mask.nonzero()
            smaller_data.append(
                (_take_unchecked(words, indices), _take_unchecked(stats, indices))
            )
        # The smaller children are listed first, then the larger ones.
        smaller_histograms = layout.count(smaller_data)
        children = (
            np.append(
                2 * splits["node"] + smaller_side, 2 * splits["node"] + 1 - smaller_side
            ),
            np.concatenate(
                [smaller_histograms, histograms[parents] - smaller_histograms]
            ),
            smaller_data + node_data,
            [np.ones(len(stats), bool) for _, stats in smaller_data] + masks,
        )
        stack += [
            [part[chunk] for part in children]
            for chunk in _chunks(2 * len(parents), CHUNK_NODES)
        ]
    return np.concatenate(all_splits)


def split_node_indices(splits: np.ndarray) -> np.ndarray:
    """Map a tree's splits, sorted by node, to indices in a flat list of the root followed by each split's children."""
    nodes = splits["node"]
    return np.where(
        nodes == 1, 0, 2 * np.searchsorted(nodes, nodes // 2) + 1 + nodes % 2
    )
