"""Per-shard M-tree (Ciaccia, Patella and Zezula, VLDB 1997) for maximum inner product search.

The inner product is not a metric, so vectors are divided by the maximum norm in the index and augmented with one
component that places them on the unit sphere. A higher score then means a shorter Euclidean distance to the query.
Distances are used only for pruning; results are ranked by score.
"""

from typing import NamedTuple

import numpy as np

FANOUT = 16
# Added to every search radius so that floating-point error never prunes a valid result.
DISTANCE_TOLERANCE = 1e-6
# Above this fraction of candidate pairs, a dense matrix product is cheaper than gathering individual pairs.
DENSE_SHARE = 1 / 8
MAX_PENDING_HITS = 2**20


class Page(NamedTuple):
    """A tree node. Leaf entries are indexed rows; routing entries have a child page and a covering radius."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Divide vectors by ``max_norm`` and append a component that gives them unit norm."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def score_to_distance(
    scores: np.ndarray, query_norms: np.ndarray, max_norm: float
) -> np.ndarray:
    """Convert scores to Euclidean distances from the unit-norm query. A zero query maps to the origin."""
    is_nonzero = query_norms > 0
    return np.sqrt(
        np.maximum(
            1
            + is_nonzero
            - 2 * scores / (np.where(is_nonzero, query_norms, 1) * max_norm),
            0,
        )
    )


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, max_norm: float, leaf_rows: int
) -> list[Page]:
    """Build a balanced tree over the rows and return its pages, root first."""
    points = project_to_sphere(vectors, max_norm)
    pages: dict[int, Page | None] = {}

    def compute_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - point, axis=1)

    def bisect_rows(rows: np.ndarray) -> list[np.ndarray]:
        pivot_a = points[rows[compute_distances(rows, points[rows[0]]).argmax()]]
        pivot_b = points[rows[compute_distances(rows, pivot_a).argmax()]]
        return np.array_split(
            rows[np.argsort(points[rows] @ (pivot_a - pivot_b), kind="stable")], 2
        )

    def add_page(rows: np.ndarray, parent: int | None) -> int:
        page_id = len(pages)
        pages[page_id] = None
        entries, radii, children = rows, np.zeros(len(rows)), []
        if len(rows) > leaf_rows:
            groups = [rows]
            while len(groups) < FANOUT and len(groups[0]) > leaf_rows:
                groups = [half for group in groups for half in bisect_rows(group)]
            entries = np.array(
                [
                    group[compute_distances(group, points[group].mean(axis=0)).argmin()]
                    for group in groups
                ]
            )
            radii = np.array(
                [
                    compute_distances(group, points[router]).max()
                    for group, router in zip(groups, entries)
                ]
            )
            children = [
                add_page(group, router) for group, router in zip(groups, entries)
            ]
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else compute_distances(entries, points[parent])
        )
        pages[page_id] = Page(
            ids[entries],
            vectors[entries],
            parent_distances,
            radii,
            np.array(children, np.int32),
        )
        return page_id

    add_page(np.argsort(ids, kind="stable"), None)
    return list(pages.values())


def _outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


class TopK:
    """Running top ``k`` rows per query. Slots start at a lower bound that a row must outrank."""

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self._floor = floor_scores[:, None], floor_ids[:, None]
        self.scores, self.ids = (np.repeat(part, k, axis=1) for part in self._floor)
        self._waiting, self._waiting_hits = [], 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Buffer the entries of a queries-by-ids score matrix that outrank the current k-th result."""
        rows, columns = np.nonzero(
            _outranks(
                scores,
                ids,
                self.scores[query_indices, -1:],
                self.ids[query_indices, -1:],
            )
        )
        self._waiting.append((query_indices[rows], scores[rows, columns], ids[columns]))
        self._waiting_hits += len(rows)
        if self._waiting_hits > MAX_PENDING_HITS:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the top-k results."""
        if self._waiting_hits:
            k = self.scores.shape[1]
            updated_queries = np.unique(
                np.concatenate([query_indices for query_indices, _, _ in self._waiting])
            )
            current_hits = (
                np.repeat(updated_queries, k),
                self.scores[updated_queries].ravel(),
                self.ids[updated_queries].ravel(),
            )
            query_indices, scores, ids = (
                np.concatenate(parts) for parts in zip(current_hits, *self._waiting)
            )
            order = np.lexsort((ids, -scores, query_indices))
            top_indices = order[
                np.searchsorted(query_indices[order], updated_queries)[:, None]
                + np.arange(k)
            ]
            self.scores[updated_queries], self.ids[updated_queries] = (
                scores[top_indices],
                ids[top_indices],
            )
        self._waiting, self._waiting_hits = [], 0

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every slot filled by a row."""
        is_filled = _outranks(self.scores, self.ids, *self._floor) & np.isfinite(
            self.scores
        )
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    Each query has a priority queue of pages, ordered by a lower bound on the distance to the page's subtree.
    In each iteration, every query pops its closest pages, twice as many as in the previous one, and each page is
    read once for all queries that popped it. A page or entry is pruned once its bound exceeds the search radius.
    """

    def __init__(
        self,
        pages: list[Page],
        max_norm: float,
        queries: np.ndarray,
        own_ids: np.ndarray | None,
        top_k: TopK,
    ):
        self.products = 0
        self._pages = pages
        self._longest = max_norm
        self._queries = queries
        self._own_ids = own_ids
        self._top = top_k
        self._lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        self._router_distances = np.zeros((len(queries), len(pages)))
        self._queues = np.full((len(queries), len(pages)), np.inf)
        self._queues[:, 0] = 0

    def run(self) -> TopK:
        pages_per_step = 1
        while True:
            radius = (
                score_to_distance(
                    self._top.scores[:, -1:], self._lengths, self._longest
                )
                + DISTANCE_TOLERANCE
            )
            self._queues[self._queues > radius] = np.inf
            closest_pages = np.argpartition(self._queues, pages_per_step - 1, axis=1)[
                :, :pages_per_step
            ]
            visit_mask = np.zeros(self._queues.shape, bool)
            np.put_along_axis(
                visit_mask,
                closest_pages,
                np.isfinite(np.take_along_axis(self._queues, closest_pages, axis=1)),
                axis=1,
            )
            if not visit_mask.any():
                return self._top
            self._queues[visit_mask] = np.inf
            for page_id in np.flatnonzero(visit_mask.any(axis=0)):
                query_indices = np.flatnonzero(visit_mask[:, page_id])
                self._visit(page_id, query_indices, radius[query_indices])
            self._top.settle()
            pages_per_step = min(2 * pages_per_step, len(self._pages))

    def _visit(
        self, page_id: int, query_indices: np.ndarray, radius: np.ndarray
    ) -> None:
        page = self._pages[page_id]
        # The triangle inequality gives a lower bound using only stored distances.
        lower_bounds = (
            np.abs(
                self._router_distances[query_indices, page_id, None]
                - page.parent_distances
            )
            - page.radii
        )
        scores = self._scores(
            self._queries[query_indices], page.vectors, lower_bounds <= radius
        )
        if len(page.children):
            distances = score_to_distance(
                scores, self._lengths[query_indices], self._longest
            )
            self._router_distances[np.ix_(query_indices, page.children)] = distances
            self._queues[np.ix_(query_indices, page.children)] = distances - page.radii
        else:
            if self._own_ids is not None:
                scores[self._own_ids[query_indices, None] == page.ids] = -np.inf
            self._top.offer(query_indices, scores, page.ids)

    def _scores(
        self, queries: np.ndarray, vectors: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Compute inner products for at least the candidate pairs. Skipped pairs score negative infinity."""
        if np.count_nonzero(candidate_mask) > DENSE_SHARE * candidate_mask.size:
            self.products += candidate_mask.size
            return queries @ vectors.T
        rows, columns = np.nonzero(candidate_mask)
        self.products += len(rows)
        scores = np.full(candidate_mask.shape, -np.inf)
        scores[rows, columns] = np.einsum("ij,ij->i", queries[rows], vectors[columns])
        return scores
