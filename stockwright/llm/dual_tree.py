"""Exact top-k inner product search over non-negative sparse vectors using dual trees (Ram and Gray, KDD 2012).

Items and documents are each indexed in a tree whose nodes store the element-wise maximum of their descendant rows.
The inner product of two nodes is therefore an upper bound on the score of any item-document pair below them. If the
bound is less than the lowest k-th best score among those items, all the pairs are pruned. All arithmetic uses integers.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from stockwright.llm.batches import lengths_to_offsets

FANOUT = 8
SPLITTING_TERMS = 62
# Sentinel row index for scores from a previous document tree. It sorts last in ties, so tied rows are still reported.
EARLIER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with row offsets ``starts`` and column indices ``terms``. Rows are non-empty, with distinct terms."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(len(self)), self.starts[1:] - self.starts[:-1])

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.starts[rows + 1] - self.starts[rows]
        offsets = lengths_to_offsets(lengths)
        indices = np.repeat(self.starts[rows] - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return SparseRows(
            offsets, self.terms[indices], self.values[indices], self.width
        )

    def maxima(self) -> Self:
        """Return the element-wise maximum of each group of ``FANOUT`` consecutive rows."""
        flat_indices = self.owners() // FANOUT * self.width + self.terms
        order = np.argsort(flat_indices, kind="stable")
        group_starts = np.flatnonzero(np.diff(flat_indices[order], prepend=-1))
        parents, terms = np.divmod(flat_indices[order[group_starts]], self.width)
        max_values = np.maximum.reduceat(self.values[order], group_starts)
        return SparseRows(
            lengths_to_offsets(np.bincount(parents)), terms, max_values, self.width
        )


class MaximaTree:
    """Tree of element-wise maxima. ``levels[0]`` holds the rows in ``order``; node n has children 8n to 8n + 7."""

    def __init__(self, rows: SparseRows):
        self.order = _order_by_shared_terms(rows)
        self.levels = [rows.take(self.order)]
        while len(self.levels) == 1 or len(self.levels[-1]) > 1:
            self.levels.append(self.levels[-1].maxima())

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        child_nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return child_nodes[child_nodes < len(self.levels[level - 1])]


class DualTreeSearch:
    """Search of one item tree against successive document trees, retaining each item's top-k scores across runs.

    ``initial_scores`` has one row per item with the top-k scores from other documents, descending and padded with 0.
    """

    def __init__(self, item_tree: MaximaTree, initial_scores: np.ndarray):
        self.scored_pairs = 0
        self._items = item_tree
        self._scores = initial_scores[item_tree.order]
        self._rows = np.full(initial_scores.shape, EARLIER)
        self._spread_out = np.zeros((item_tree.levels[0].width, FANOUT), np.int64)
        self._note_weakest()

    def run(self, doc_tree: MaximaTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, document row and score of each top-k hit in this tree. Ties go to the lower row index."""
        self._rows.fill(EARLIER)
        root = np.zeros(1, np.int64)
        self._visit(
            doc_tree, len(self._items.levels) - 1, root, len(doc_tree.levels) - 1, root
        )
        is_hit = (self._rows != EARLIER) & (self._scores > 0)
        return (
            self._items.order[np.nonzero(is_hit)[0]],
            self._rows[is_hit],
            self._scores[is_hit],
        )

    def _visit(
        self,
        doc_tree: MaximaTree,
        item_level: int,
        items: np.ndarray,
        level: int,
        nodes: np.ndarray,
    ) -> None:
        """Expand a set of item nodes against one document node, recursing into the pairs that cannot be pruned."""
        # Descend the item tree a level ahead, so individual items are bounded against leaves before any scoring.
        expand_items = item_level >= max(level - 1, 1)
        expand_docs = level > item_level
        if expand_items:
            items = self._items.children(item_level, items)
            item_level = item_level - 1
        if expand_docs:
            nodes = doc_tree.children(level, nodes)
            level = level - 1
        upper_bounds = self._products(
            self._items.levels[item_level].take(items),
            doc_tree.levels[level].take(nodes),
        )
        if level == 0:
            self._offer(items, doc_tree.order[nodes], upper_bounds)
            return
        for i in np.argsort(-upper_bounds.max(axis=0), kind="stable"):
            candidates = items[upper_bounds[:, i] >= self._weakest[item_level][items]]
            if len(candidates):
                self._visit(doc_tree, item_level, candidates, level, nodes[i : i + 1])

    def _products(self, items: SparseRows, documents: SparseRows) -> np.ndarray:
        self._spread_out[documents.terms, documents.owners()] = documents.values
        products = np.add.reduceat(
            self._spread_out[items.terms] * items.values[:, None], items.starts[:-1]
        )
        self._spread_out[documents.terms] = 0
        return products[:, : len(documents)]

    def _offer(self, items: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        self.scored_pairs += scores.size
        meets_threshold = scores.max(axis=1) >= self._weakest[0][items]
        if meets_threshold.any():
            items, scores = items[meets_threshold], scores[meets_threshold]
            all_rows = np.hstack(
                [self._rows[items], np.broadcast_to(rows, scores.shape)]
            )
            scores = np.hstack([self._scores[items], scores])
            top_k = np.lexsort((all_rows, -scores))[:, : self._scores.shape[1]]
            self._rows[items], self._scores[items] = (
                np.take_along_axis(arr, top_k, 1) for arr in (all_rows, scores)
            )
            self._note_weakest()

    def _note_weakest(self) -> None:
        """Update each item node's pruning threshold: the lowest score that could enter a descendant item's top k."""
        self._weakest = [np.maximum(self._scores[:, -1], 1)]
        for level in self._items.levels[1:]:
            self._weakest.append(
                np.minimum.reduceat(self._weakest[-1], np.arange(len(level)) * FANOUT)
            )


def _order_by_shared_terms(rows: SparseRows) -> np.ndarray:
    """Return a sort order that recursively partitions the rows by term presence, most balanced splits first."""
    doc_freqs = np.bincount(rows.terms, minlength=rows.width)
    split_terms = np.argsort(-doc_freqs * (len(rows) - doc_freqs), kind="stable")[
        :SPLITTING_TERMS
    ]
    term_bits = np.zeros(rows.width, np.int64)
    term_bits[split_terms] = 1 << np.arange(len(split_terms))[::-1]
    return np.argsort(
        np.bitwise_or.reduceat(term_bits[rows.terms], rows.starts[:-1]), kind="stable"
    )
