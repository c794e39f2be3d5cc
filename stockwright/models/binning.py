"""Bin training rows into cached blocks (about one byte per feature) and convert splits on bins into a model."""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Row

from stockwright.models.ensemble import Tree, TreeEnsemble
from stockwright.models.histograms import Block, Layout, split_node_indices
from stockwright.models.training import TrainingSet

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of quantiles per feature, computed over all rows, used to choose its bin edges.
QUANTILES = 2**16


@dataclass(frozen=True)
class BinnedRows:
    """A binned training set: one ``Block`` per partition, and the upper bin edges of each feature."""

    blocks: RDD
    edges: np.ndarray
    layout: Layout
    row_count: int

    def ensemble(
        self, trees: Sequence[np.ndarray], weight: float, prediction_col: str
    ) -> TreeEnsemble:
        """Build a model that sums the trees scaled by ``weight``. Each tree is an array of splits in node order."""
        gains = sum(
            np.bincount(splits["input"], splits["gain"], len(self.edges))
            for splits in trees
        )
        return TreeEnsemble(
            [self._tree(splits, weight) for splits in trees],
            gains / (gains.sum() or 1.0),
            prediction_col,
        )

    def _tree(self, splits: np.ndarray, weight: float) -> Tree:
        indices = split_node_indices(splits)
        num_nodes = 2 * len(splits) + 1
        values = np.append(0, splits["means"]) * weight
        tree = Tree(
            np.zeros(num_nodes, np.int16),
            np.full(num_nodes, np.inf),
            np.arange(num_nodes, dtype=np.int32),
            values,
        )
        tree.input[indices], tree.threshold[indices] = (
            splits["input"],
            self.edges[splits["input"], splits["cut"]],
        )
        tree.left[indices] = 2 * np.arange(len(splits)) + 1
        return tree


@contextmanager
def binned(training: TrainingSet, bins: int) -> Iterator[BinnedRows]:
    """Yield all training rows with each feature discretized into ``bins`` quantile bins, cached within the context."""
    batches = (
        training.numbers().mapInArrow(_pack_batches, "numbers binary, rows int").rdd
    )
    blocks = batches.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quantiles = batches.mapPartitions(
            partial(_quantiles, -(-training.row_count // QUANTILES))
        ).collect()
        edges = np.array(
            [_compute_bin_edges(values, bins) for values in np.hstack(quantiles)]
        )
        layout = Layout.of(np.isfinite(edges).sum(axis=1).tolist(), bins)
        blocks = batches.mapPartitionsWithIndex(
            partial(_build_block, edges, layout)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
        batches.unpersist()
        yield BinnedRows(blocks, edges, layout, training.row_count)
    finally:
        batches.unpersist()
        blocks.unpersist()


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        packed = b"".join(column.to_numpy().tobytes() for column in batch.columns)
        yield pa.record_batch(
            {"numbers": [packed], "rows": pa.array([len(batch)], pa.int32())}
        )


def _columns(batch: Row) -> np.ndarray:
    return np.frombuffer(batch.numbers).reshape(-1, batch.rows)


def _quantiles(stride: int, batches: Iterator[Row]) -> Iterator[np.ndarray]:
    """Sort each feature within a partition in ascending order and sample every ``stride``-th value."""
    if features := list(zip(*[_columns(batch)[:-1] for batch in batches], strict=True)):
        yield np.array(
            [
                np.sort(np.concatenate(parts))[stride // 2 :: stride].copy()
                for parts in features
            ]
        )


def _compute_bin_edges(quantiles: np.ndarray, bins: int) -> np.ndarray:
    """Place edges midway between adjacent values: one bin per value if they fit, else roughly equal-frequency bins."""
    values, counts = np.unique(quantiles, return_counts=True)
    edges, cum_counts = [], np.cumsum(counts)
    for edge, rank in zip(
        (values[:-1] + values[1:]) / 2,
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        strict=True,
    ):
        if len(values) <= bins or rank > (len(edges) + 1) * len(quantiles) / bins:
            edges.append(edge)
    return np.append(edges, [np.inf] * (bins - len(edges)))


def _build_block(
    edges: np.ndarray, layout: Layout, partition: int, batches: Iterator[Row]
) -> Iterator[Block]:
    binned_batches = [
        (layout.pack(list(map(np.searchsorted, edges, features))), labels.copy())
        for *features, labels in map(_columns, batches)
    ]
    if binned_batches:
        packed_bins, labels = map(np.hstack, zip(*binned_batches, strict=True))
        labels_f32 = labels.astype(np.float32)
        sampling_keys = np.random.default_rng(partition).integers(
            2**32, size=len(labels), dtype=np.uint32
        )
        yield Block(
            packed_bins,
            labels_f32 if np.array_equal(labels_f32, labels) else labels,
            sampling_keys,
        )
