"""Train shallow gradient-boosted trees on all training rows. Each pass sums a level's histograms with no row shuffle.

The root histogram is computed once, then updated from each tree's leaves. Histograms are computed only for the
smaller child of each split, and its sibling's is derived by subtraction, so a pass processes only the smaller
children's rows.
Residuals are re-cached only every few rounds. In between, each pass subtracts the latest trees' predictions on the fly.
The pass for a tree's leaves also prefetches child histograms for the next root's most likely splits. If the best split
is among them, the second level needs no pass. A prefetch miss costs that pass but never changes a tree.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import add, or_
from pickle import loads
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressor

from stockwright.models.bagging import Node
from stockwright.models.binning import BinnedRows
from stockwright.models.ensemble import TreeEnsemble
from stockwright.models.histograms import (
    Block,
    Layout,
    TreeLimits,
    Path,
    amounts,
    best_splits,
    split_node_indices,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS_PER_CACHE, ROUNDS_PER_CHECKPOINT = 5, 50
# Above this many tasks, histograms are pre-aggregated on the executors with treeReduce.
MOST_RESULTS = 128
# Prefetch a candidate if its row fraction times the number of higher-ranked candidates is at most GUESSED_SHARE.
GUESSED_SPLITS, GUESSED_SHARE = 4, 0.2
MOST_SEARCHED_OBJECTS = 20_000
CHUNK_ROWS = 2**17
# Any other storage level would decompress the residuals on every pass.
CACHED = StorageLevel.MEMORY_AND_DISK_DESER
ROOT = Node(0, 1, frozenset(), 0, 0)

HistogramFn = Callable[[list[Path]], np.ndarray]


class TerminalNode(NamedTuple):
    """A leaf or the parent of two leaves, with its split and histogram."""

    node: Node
    split: np.void
    histogram: np.ndarray


def boost(settings: GBTRegressor, rows: BinnedRows) -> TreeEnsemble:
    """Fit the model configured by ``settings``: one tree on the labels, then gradient steps on the squared error."""
    limits = TreeLimits(settings.getMaxDepth(), settings.getMinInstancesPerNode())
    # Quantize leaf values to a tiny unit so residual sums are exact, and therefore reproducible on any cluster.
    sum_squares = rows.blocks.map(
        lambda block: math.ceil(np.square(block.labels, dtype=float).sum())
    ).sum()
    unit = 2.0 ** (math.isqrt(sum_squares * rows.row_count).bit_length() - 50)
    num_partitions = min(
        rows.blocks.getNumPartitions(), rows.blocks.context.defaultParallelism
    )
    chunks = rows.blocks.flatMap(_chunks).zipWithIndex().map(lambda pair: pair[::-1])
    residuals = cached = (
        chunks.partitionBy(num_partitions, int).values().persist(CACHED)
    )
    # Pickle the function once. Repeating this for each of hundreds of passes would stall all tasks.
    pickled_fn = cloudpickle.dumps(partial(_histograms, rows.layout))
    trees = []
    pending_trees = []
    terminals = []
    prefetch_paths = []
    step_size = 1
    try:
        for iteration in range(settings.getMaxIter()):
            if len(pending_trees) == ROUNDS_PER_CACHE:
                residuals, pending_trees = (
                    residuals.mapPartitions(
                        partial(_update_residuals, pending_trees, rows.layout)
                    ).persist(CACHED),
                    [],
                )
                if iteration % ROUNDS_PER_CHECKPOINT == 0:
                    residuals.checkpoint()
            get_histograms = _make_histogram_fn(residuals, pending_trees, pickled_fn)
            root_hist = (
                _next_root_histogram(
                    get_histograms, terminals, prefetch_paths, step_size, unit
                )
                if trees
                else get_histograms([ROOT.path])[0]
            )
            splits, terminals = _fit_tree(get_histograms, root_hist, limits)
            if cached is not residuals:
                cached.unpersist()
                cached = residuals
            step_size = 2 * settings.getStepSize() if trees else 1
            prefetch_paths = (
                _likely_children(
                    root_hist
                    - 1j * step_size * sum(map(_estimate_prediction_sums, terminals)),
                    limits,
                )
                if limits.depth > 1
                else []
            )
            splits["means"] = _leaf_values(splits["means"], step_size, unit)
            # The gradient is twice the residual, so the gain, which is quadratic in it, scales by four.
            splits["gain"] *= 4 if trees else 1
            trees, pending_trees = [*trees, splits], [*pending_trees, splits]
    finally:
        cached.unpersist()
        residuals.unpersist()
    return rows.ensemble(trees, 1.0, settings.getPredictionCol())


def _leaf_values(means: np.ndarray, step_size: float, unit: float) -> np.ndarray:
    return np.rint(means * step_size / unit) * unit


def _make_histogram_fn(
    errors: RDD, pending_trees: list[np.ndarray], pickled_fn: bytes
) -> HistogramFn:
    """Build a memoized function that returns a histogram per node path, computing all uncached paths in one pass."""
    cache = {}

    def get_histograms(paths: list[Path]) -> np.ndarray:
        if missing_paths := [path for path in paths if path not in cache]:
            partial_hists = errors.mapPartitions(
                lambda chunks: loads(pickled_fn)(pending_trees, missing_paths, chunks)
            )
            histograms = (
                partial_hists.treeReduce(add)
                if partial_hists.getNumPartitions() > MOST_RESULTS
                else sum(partial_hists.collect())
            )
            cache.update(zip(missing_paths, histograms, strict=True))
        return np.array([cache[path] for path in paths])

    return get_histograms


def _next_root_histogram(
    get_histograms: HistogramFn,
    terminals: list[TerminalNode],
    prefetch_paths: list[Path],
    step_size: float,
    unit: float,
) -> np.ndarray:
    """Compute the residual histogram after a tree. This always takes one pass, which also materializes a new cache."""
    leaves = {
        node: node.children(split) for node, split, _ in terminals if split["gain"] > 0
    }
    get_histograms(
        [smaller.path for smaller, _ in leaves.values()] + prefetch_paths or [ROOT.path]
    )
    root_hist = sum(terminal.histogram for terminal in terminals)
    for node, split, histogram in terminals:
        if node in leaves:
            smaller, larger = leaves[node]
            smaller_counts = get_histograms([smaller.path])[0].real
            root_hist.imag -= (
                _leaf_values(smaller.mean, step_size, unit) * smaller_counts
            )
            root_hist.imag -= _leaf_values(larger.mean, step_size, unit) * (
                histogram.real - smaller_counts
            )
        else:
            root_hist.imag -= (
                _leaf_values(split["means"][0], step_size, unit) * histogram.real
            )
    return root_hist


def _fit_tree(
    get_histograms: HistogramFn, root_hist: np.ndarray, limits: TreeLimits
) -> tuple[np.ndarray, list[TerminalNode]]:
    """Fit one tree level by level and return its splits and terminal nodes."""
    nodes, level_splits, terminals = [ROOT], [], []
    histograms, min_leaf = root_hist[None], (
        limits.min_leaf if limits.depth else math.inf
    )
    while True:
        splits = best_splits(
            np.array([node.number for node in nodes]), histograms, min_leaf
        )
        parents = np.flatnonzero(splits["gain"] > 0)
        level_splits.append(splits[parents] if level_splits else splits)
        is_last_level = len(level_splits) >= limits.depth or not len(parents)
        terminals += [
            terminal
            for terminal in map(TerminalNode, nodes, splits, histograms)
            if is_last_level or not terminal.split["gain"] > 0
        ]
        if is_last_level:
            return np.sort(np.concatenate(level_splits), order="node"), terminals
        smaller, larger = zip(
            *[nodes[parent].children(splits[parent]) for parent in parents], strict=True
        )
        smaller_hists = get_histograms([node.path for node in smaller])
        nodes, histograms = smaller + larger, np.concatenate(
            [smaller_hists, histograms[parents] - smaller_hists]
        )


def _estimate_prediction_sums(twig: TerminalNode) -> np.ndarray:
    """Estimate the sum of a terminal node's predictions per feature and bin, assuming independent features."""
    _, split, histogram = twig
    total = histogram[0].sum()
    means = np.full(histogram.shape, total.imag / total.real)
    means[split["input"]] = np.where(
        np.arange(histogram.shape[1]) <= split["cut"], *split["means"]
    )
    return means * histogram.real


def _likely_children(estimated_hist: np.ndarray, limits: TreeLimits) -> list[Path]:
    """Return paths to prefetch: the smaller child of the best split on each top-gain feature in ``estimated_hist``."""
    splits = best_splits(
        np.ones(len(estimated_hist), int), estimated_hist[:, None], limits.min_leaf
    )
    splits["input"] = np.arange(len(estimated_hist))
    top_splits = splits[np.argsort(-splits["gain"])[:GUESSED_SPLITS]]
    children = [ROOT.children(split)[0] for split in top_splits if split["gain"] > 0]
    max_rows = GUESSED_SHARE * estimated_hist[0].real.sum()
    return [
        child.path
        for rank, child in enumerate(children)
        if child.rows * rank <= max_rows
    ]


def _chunks(block: Block) -> Iterator[tuple]:
    """Chunk a block round-robin. Blocks are sorted, so contiguous slices would skew a node's rows onto a few tasks."""
    num_chunks = len(block.labels) // CHUNK_ROWS + 1
    for offset in range(num_chunks):
        yield block.bins[:, offset::num_chunks].copy(), block.labels[
            offset::num_chunks
        ].astype(float)


def _compute_residuals(trees: list[np.ndarray], layout: Layout, chunk: tuple) -> tuple:
    """Return a chunk's bins and its residuals after subtracting the predictions of the given shallow trees."""
    bins, residuals = chunk
    for splits in trees:
        row_nodes = np.zeros(len(residuals), np.min_scalar_type(2 * len(splits)))
        split_rules = zip(
            split_node_indices(splits).tolist(),
            splits["input"].tolist(),
            splits["cut"].tolist(),
            strict=True,
        )
        for i, (node_index, feature, cut) in enumerate(split_rules):
            row_nodes += (row_nodes == node_index) * (
                row_nodes.dtype.type(2 * i + 1 - node_index)
                + layout.on_side(bins, feature, cut, 1)
            )
        residuals = residuals - np.append(0, splits["means"]).take(
            row_nodes, mode="clip"
        )
    return bins, residuals


def _freeze_imports() -> None:
    """Exclude imported modules from the GC a worker runs after each task, which can take as long as a short pass."""
    if len(gc.get_objects()) > MOST_SEARCHED_OBJECTS:
        gc.collect()
        gc.freeze()


def _update_residuals(
    trees: list[np.ndarray], layout: Layout, chunks: Iterator[tuple]
) -> Iterator[tuple]:
    _freeze_imports()
    return (_compute_residuals(trees, layout, chunk) for chunk in chunks)


def _filter_by_paths(
    paths: list[Path], layout: Layout, chunks: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the bins and residuals of rows that match any of the paths, rebatched into full chunks."""
    buffer = []
    for bins, residuals in chunks:
        if sum(len(block.labels) for block in buffer) >= CHUNK_ROWS:
            yield _concat_blocks(buffer)
            buffer = []
        buffer.append(
            Block(bins, residuals).where(
                reduce(or_, (layout.reaching(bins, path) for path in paths))
            )
        )
    if buffer:
        yield _concat_blocks(buffer)


def _concat_blocks(blocks: list[Block]) -> tuple:
    return np.hstack([block.bins for block in blocks]), np.hstack(
        [block.labels for block in blocks]
    )


def _histograms(
    layout: Layout, trees: list[np.ndarray], paths: list[Path], chunks: Iterator[tuple]
) -> list:
    _freeze_imports()

    def build_histograms(block: Block) -> np.ndarray:
        rows_per_path = (
            block.where(layout.reaching(block.bins, path)) for path in paths
        )
        return layout.count(
            [(rows.bins, amounts(rows.labels)) for rows in rows_per_path]
        )

    return [
        sum(
            build_histograms(Block(*_compute_residuals(trees, layout, chunk)))
            for chunk in _filter_by_paths(paths, layout, chunks)
        )
    ]
