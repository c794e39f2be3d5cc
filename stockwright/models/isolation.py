"""Isolation forest anomaly scores for short series (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

MLlib has no isolation forest. This implementation runs inside Spark tasks and fits one forest per SKU.
"""

import math
import sys
from collections.abc import Sequence
from itertools import batched, groupby

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SAMPLE = 256
# Series are scored in batches of about this many values, so their nodes fit in the CPU cache.
VALUES_AT_ONCE = 2**11


def _expected_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` values."""
    n = np.maximum(size, 3)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, size == 2)


def _batch_searchsorted(
    values: np.ndarray, start: np.ndarray, width: int, threshold: np.ndarray
) -> np.ndarray:
    """Binary search for each threshold in its own sorted segment of ``values``. ``width`` must be a power of two."""
    while width := width // 2:
        start = start + (values[width - 1 :].take(start) <= threshold) * width
    return start


def isolation_score(values: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Return anomaly scores between 0 and 1, higher for values that fewer random splits isolate.

    ``values`` is one series or one series per row, sorted ascending. Batching does not affect a series' scores.
    With a single feature, a tree node is just a range of the sorted values. Trees are not stored: all nodes at
    the same depth, across all trees and series, are split in a few vectorized operations.
    """
    count = values.shape[-1]
    sample_size = min(count, MAX_SAMPLE)
    if sample_size < 2:
        return np.full(values.shape, 0.5)
    rng = np.random.default_rng(seed)
    n_series = values.size // count
    width = 2 ** count.bit_length()
    padded = np.full((n_series, width), np.inf)
    in_sample = np.zeros((trees if count > sample_size else 1, n_series, width), bool)
    padded[:, :count], in_sample[..., :sample_size] = values, True
    if count > sample_size:
        in_sample[..., :count] = rng.permuted(in_sample[:, 0, :count], axis=1)[:, None]
    # Concatenate the series once per subsample. `sample_offsets` maps an index in `flat_values` to one in `samples`.
    source_idx = np.tile(np.arange(padded.size), len(in_sample))
    flat_values = padded.take(source_idx)
    in_sample = in_sample.ravel()
    samples = flat_values[in_sample]
    sample_offsets = np.cumsum(in_sample) - in_sample
    remaining_depth = _expected_path_length(np.arange(sample_size + 1))

    # `bounds` delimits the nodes of each series. Every series consumes the same sequence of random `draws`.
    low = np.add.outer(
        np.arange(n_series) * width, np.arange(trees) * padded.size % len(source_idx)
    ).ravel()
    high, bounds = low + count, np.arange(n_series + 1) * trees
    draws = np.zeros(0)
    n_drawn = np.zeros(n_series, int)
    path_deltas = np.zeros(padded.size)
    max_depth = math.ceil(math.log2(sample_size))
    for depth in range(max_depth + 1):
        start = sample_offsets.take(low)
        end = sample_offsets.take(high)
        node_sizes = end - start
        # Skip two-sample nodes: any split separates them, and their expected path length already includes it.
        splits = np.flatnonzero(node_sizes > (2 if depth < max_depth else sample_size))
        node_min = samples.take(start.take(splits))
        node_max = samples.take(end.take(splits) - 1)
        if not (is_splittable := node_min < node_max).all():
            splits = splits[is_splittable]
            node_min = node_min[is_splittable]
            node_max = node_max[is_splittable]
        path_lengths = (depth + remaining_depth).take(node_sizes)
        path_lengths[splits] = 0.0
        increments, decrements = (
            np.bincount(source_idx.take(idx), path_lengths, padded.size)
            for idx in (low, high)
        )
        path_deltas += increments - decrements

        low, high, bounds = (
            low.take(splits),
            high.take(splits),
            splits.searchsorted(bounds),
        )
        node_idx = np.arange(len(splits))
        per_series = np.diff(bounds)
        n_drawn += per_series
        draws = np.append(draws, rng.random(n_drawn.max() - len(draws)))
        threshold = node_min + draws.take(
            node_idx + (n_drawn - bounds[1:]).repeat(per_series)
        ) * (node_max - node_min)
        pivot = _batch_searchsorted(
            flat_values,
            low & -width,
            width,
            np.where(threshold < node_max, threshold, node_min),
        )
        left = node_idx + bounds[:-1].repeat(per_series)
        right = node_idx + bounds[1:].repeat(per_series)
        next_low, next_high = np.empty((2, 2 * len(splits)), int)
        next_low[left], next_high[left], next_low[right], next_high[right] = (
            low,
            pivot,
            pivot,
            high,
        )
        low, high, bounds = next_low, next_high, 2 * bounds

    mean_path_length = (
        np.cumsum(path_deltas.reshape(n_series, width)[:, :count], axis=1) / trees
    )
    return np.exp2(-mean_path_length / remaining_depth[sample_size]).reshape(
        values.shape
    )


def outlier_margin(
    values: np.ndarray, trees: int, contamination: float, seed: int
) -> np.ndarray:
    """Return the series' ``1 - contamination`` score quantile minus each value's score. Outliers are negative."""
    negated_scores = -isolation_score(values, trees, seed)
    return negated_scores - np.quantile(
        negated_scores, contamination, axis=-1, keepdims=True
    )


def outlier_margins(
    series: Sequence[np.ndarray], trees: int, contamination: float, seed: int
) -> list[np.ndarray]:
    """Compute :func:`outlier_margin` for each series, batching series of equal length."""
    lengths, margins = list(map(len, series)), {}
    for length, group in groupby(np.argsort(lengths).tolist(), lengths.__getitem__):
        for indices in batched(group, VALUES_AT_ONCE // length + 1):
            batch_margins = outlier_margin(
                np.stack([series[i] for i in indices]), trees, contamination, seed
            )
            margins.update(zip(indices, batch_margins, strict=True))
    return [margins[i] for i in range(len(series))]
