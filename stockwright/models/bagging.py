"""Train a random forest of deep trees on bootstrap samples of the full training set.

Near the root, nodes are few and large, so histograms are computed per partition and summed by node, with no row shuffle.
At deeper levels the histograms would be larger than the rows. Once a node is small enough, its rows are therefore
shuffled to one task, which fits its whole subtree. Trees have similar nodes, and a row is sent to a task only once,
however many of the task's nodes need it.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.regression import RandomForestRegressor

from stockwright.models.binning import BinnedRows
from stockwright.models.ensemble import TreeEnsemble
from stockwright.models.histograms import (
    Block,
    Layout,
    TreeLimits,
    Path,
    amounts,
    best_splits,
    bootstrap_draws,
    fit_subtree,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stop assigning nodes to a task once it could receive this many rows (about 20 bytes each).
MAX_ROWS_PER_TASK = 2**23


class Node(NamedTuple):
    tree: int
    number: int
    path: Path
    rows: float
    mean: float

    def children(self, split: np.void) -> list["Node"]:
        """Return the two child nodes in ascending order of row count."""
        paths = [
            self.path | {(int(split["input"]), int(split["cut"]), side)}
            for side in (0, 1)
        ]
        sides = enumerate(
            zip(paths, split["rows"].tolist(), split["means"].tolist(), strict=True)
        )
        return sorted(
            (Node(self.tree, 2 * self.number + side, *rest) for side, rest in sides),
            key=lambda n: n.rows,
        )


def grow_grove(settings: RandomForestRegressor, rows: BinnedRows) -> TreeEnsemble:
    """Fit a random forest using the tree count, tree limits, seed and histogram memory budget from ``settings``."""
    limits = TreeLimits(settings.getMaxDepth(), settings.getMinInstancesPerNode())
    seeds = [
        (settings.getSeed(), tree) if settings.getBootstrap() else None
        for tree in range(settings.getNumTrees())
    ]
    tree_splits, small_nodes = _split_large_nodes(
        rows, seeds, limits, settings.getMaxMemoryInMB()
    )
    if tasks := assign_nodes_to_tasks(small_nodes, 2 * rows.blocks.getNumPartitions()):
        rows_by_task = rows.blocks.flatMap(
            partial(_rows_per_task, tasks, rows.layout)
        ).partitionBy(len(tasks), int)
        tree_splits += rows_by_task.mapPartitionsWithIndex(
            partial(_fit_subtrees, tasks, seeds, limits, rows.layout)
        ).collect()
    trees = [
        _assemble_tree([splits for tree_id, splits in tree_splits if tree_id == tree])
        for tree in range(len(seeds))
    ]
    return rows.ensemble(trees, 1 / len(trees), settings.getPredictionCol())


def _assemble_tree(parts: list[np.ndarray]) -> np.ndarray:
    """Merge a tree's splits in node order, normalizing gains to sum to 1 so trees count equally in the importances."""
    splits = np.concatenate(parts)
    splits = splits[(splits["gain"] > 0) | (splits["node"] == 1)]
    splits = splits[splits["node"].argsort()]
    splits["gain"] /= splits["gain"].sum() or 1.0
    return splits


def _split_large_nodes(
    rows: BinnedRows, seeds: list, limits: TreeLimits, histogram_mb: int
) -> tuple[list, list[Node]]:
    """Split the roots and all nodes too large for a task, one level per pass. Return the splits and remaining nodes."""
    num_partitions = rows.blocks.getNumPartitions()
    # A histogram stores two values per bin edge, and finding its best split doubles the memory needed.
    max_task_rows = rows.row_count / num_partitions
    max_task_nodes = histogram_mb * 2**20 / (4 * rows.edges.nbytes)
    min_leaf = limits.min_leaf if limits.depth else math.inf

    def is_large(node: Node) -> bool:
        return (
            node.rows > max_task_rows
            or 2 ** (limits.depth + 1 - node.number.bit_length()) > max_task_nodes
        )

    def find_best_split(summed: tuple) -> tuple:
        (tree_id, node_id), histogram = summed
        return (tree_id, node_id), best_splits(
            np.array([node_id]), histogram[None], min_leaf
        )

    large_nodes = [
        Node(tree_id, 1, frozenset(), rows.row_count, 0.0)
        for tree_id in range(len(seeds))
    ]
    terms = {node: [(node.number, 1)] for node in large_nodes}
    parent_hists = None
    tree_splits = []
    small_nodes = []
    while large_nodes:
        partial_hists = rows.blocks.flatMap(
            partial(_histograms, terms, seeds, rows.layout)
        )
        level_hists = (
            partial_hists if parent_hists is None else partial_hists.union(parent_hists)
        ).reduceByKey(add, math.ceil(num_partitions / 4))
        splits, parents, large_nodes, terms, larger_child_by_parent = (
            level_hists.map(find_best_split).collectAsMap(),
            large_nodes,
            [],
            {},
            {},
        )
        for parent in parents:
            split = splits[parent.tree, parent.number]
            tree_splits.append((parent.tree, split))
            if split[0]["gain"] > 0 and parent.number.bit_length() < limits.depth:
                smaller, larger = parent.children(split[0])
                for child, sign in (smaller, 1), (larger, -1):
                    (large_nodes if is_large(child) else small_nodes).append(child)
                    if is_large(child):
                        terms.setdefault(smaller, []).append((child.number, sign))
                if is_large(larger):
                    larger_child_by_parent[parent.tree, parent.number] = (
                        larger.tree,
                        larger.number,
                    )
        parent_hists = level_hists.flatMap(
            partial(_route_parent_histogram, larger_child_by_parent)
        )
    return tree_splits, small_nodes


def _route_parent_histogram(heirs: dict, summed: tuple) -> list[tuple]:
    parent_key, histogram = summed
    return [(heirs[parent_key], histogram)] if parent_key in heirs else []


def _group_by_path(nodes: Iterable[Node]) -> dict[Path, list[Node]]:
    nodes_by_path = defaultdict(list)
    for node in nodes:
        nodes_by_path[node.path].append(node)
    return nodes_by_path


def _histograms(
    terms: dict[Node, list[tuple]], seeds: list, layout: Layout, block: Block
) -> Iterator[tuple]:
    """Yield each node's signed histogram, keyed by each node in its tree that it is added to or subtracted from."""
    for path, nodes in _group_by_path(terms).items():
        node_rows = block.where(layout.reaching(block.bins, path))
        for node in nodes:
            sample_weights = bootstrap_draws(node_rows, seeds[node.tree])
            (histogram,) = layout.count(
                [(node_rows.bins, amounts(node_rows.labels, sample_weights))]
            )
            yield from (
                ((node.tree, target_id), sign * histogram)
                for target_id, sign in terms[node]
            )


def assign_nodes_to_tasks(
    nodes: list[Node], least_tasks: int
) -> list[dict[Path, list[Node]]]:
    """Assign nodes to tasks with roughly equal load and a bounded row count.

    Nodes are ordered by mean label, since those with similar labels share the most rows.
    """
    target_load = sum(node.rows for node in nodes) / least_tasks
    tasks = []
    task_load = math.inf
    task_rows = 0
    for path, path_nodes in sorted(
        _group_by_path(nodes).items(), key=lambda item: item[1][0].mean
    ):
        if task_load >= target_load or task_rows >= MAX_ROWS_PER_TASK:
            tasks.append({})
            task_load = task_rows = 0
        tasks[-1][path] = path_nodes
        task_load = task_load + sum(node.rows for node in path_nodes)
        task_rows = task_rows + path_nodes[0].rows
    return tasks


def _rows_per_task(
    tasks: list[dict], layout: Layout, block: Block
) -> Iterator[tuple[int, tuple]]:
    for task, paths in enumerate(tasks):
        mask = np.zeros(len(block.labels), bool)
        for path in paths:
            mask |= layout.reaching(block.bins, path)
        yield task, tuple(block.where(mask))


def _fit_subtrees(
    tasks: list[dict],
    seeds: list,
    limits: TreeLimits,
    layout: Layout,
    task: int,
    pieces: Iterator[tuple],
) -> Iterator[tuple]:
    block = Block(*map(np.hstack, zip(*[piece for _, piece in pieces], strict=True)))
    for path, nodes in tasks[task].items():
        node_rows = block.where(layout.reaching(block.bins, path))
        for node in nodes:
            yield node.tree, fit_subtree(
                node_rows,
                bootstrap_draws(node_rows, seeds[node.tree]),
                node.number,
                limits,
                layout,
            )
