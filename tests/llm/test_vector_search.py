import math

import numpy as np
import pytest

from stockwright.llm.mtree import BestFirstSearch, TopK, bulk_load, project_to_sphere
from stockwright.llm.vector_search import MTreeIndex
from tests.llm.corpus import make_dataframe, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def generate_clustered_vectors(count, dim=4, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 100, (12, dim))
    return np.round(
        centers[rng.integers(12, size=count)] + rng.normal(0, 6, (count, dim))
    )


def search_one_tree(vectors, queries, k, leaf_rows=16):
    max_norm = np.linalg.norm(vectors, axis=1).max() or 1.0
    pages = bulk_load(np.arange(len(vectors)), vectors, max_norm, leaf_rows)
    top_k = TopK(np.full(len(queries), -np.inf), np.zeros(len(queries), int), k)
    search = BestFirstSearch(pages, max_norm, queries, None, top_k)
    return search.run(), search.products


def test_pages_store_correct_covering_radii_and_parent_distances():
    vectors = generate_clustered_vectors(900)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    pages = bulk_load(np.arange(900), vectors, max_norm, 8)
    points = project_to_sphere(vectors, max_norm)

    def get_subtree_ids(page):
        return np.concatenate(
            [get_subtree_ids(pages[child]) for child in page.children] or [page.ids]
        )

    assert sorted(get_subtree_ids(pages[0])) == list(range(900))
    for page in pages:
        for routing_id, radius, child in zip(page.ids, page.radii, page.children):
            distances = np.linalg.norm(points - points[routing_id], axis=1)
            assert distances[get_subtree_ids(pages[child])].max() == pytest.approx(
                radius
            )
            assert distances[pages[child].ids] == pytest.approx(
                pages[child].parent_distances
            )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(3000),
        np.random.default_rng(1).integers(-1, 2, (700, 3)) * 1.0,
        np.ones((300, 2)),
        np.zeros((40, 2)),
    ],
    ids=["clusters", "many ties", "copies", "zeros"],
)
def test_single_tree_returns_exact_top_k(vectors):
    queries = np.vstack([vectors[::17], -vectors[:3], vectors[:1] * 0])
    top_k, _ = search_one_tree(vectors, queries, 7)
    assert (
        top_k.ids == np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :7]
    ).all()


def test_pruning_skips_most_dot_products():
    vectors = generate_clustered_vectors(8000)
    _, num_dot_products = search_one_tree(vectors, vectors[:50], 5)
    assert num_dot_products < 0.15 * 50 * 8000


def test_distributed_index_matches_brute_force_with_edge_case_rows_and_skew(
    spread_spark,
):
    valid_rows = list(
        enumerate(
            generate_clustered_vectors(400).tolist()
            + [[90.0, 5.0, -3.0, 8.0]] * 200
            + [[0.0] * 4, [7.0], []]
        )
    )
    valid_rows.append(valid_rows[3])
    invalid_rows = [
        (700, None),
        (701, [1.0, None]),
        (702, [math.nan]),
        (703, [math.inf]),
        (None, [999.0] * 4),
    ]
    queries = valid_rows[::23] + valid_rows[600:603]
    vectors_df = add_conflicting_columns(
        make_dataframe(spread_spark, VECTORS_SCHEMA, valid_rows + invalid_rows),
        "id",
        "vector",
        "cell",
        "score",
    )
    index = MTreeIndex.build(vectors_df, shard_rows=60, leaf_rows=4)
    neighbors_df = index.search(
        make_dataframe(spread_spark, VECTORS_SCHEMA, queries * 2 + invalid_rows),
        6,
        skip_own_id=True,
        block_rows=9,
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_knn(
        valid_rows, queries, 6
    )
    assert index.shards.max() >= 200 / 60


def test_returns_all_neighbors_when_k_exceeds_row_count(spark):
    rows = [(1, [1.0, 2.0]), (2, [-3.0, 1.0]), (3, [2.0, 2.0])]
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, rows)
    neighbors_df = MTreeIndex.build(vectors_df, shard_rows=1).search(
        vectors_df, 20, skip_own_id=True
    )
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force_knn(rows, rows, 20)


def test_empty_index_returns_no_rows(spark):
    assert (
        MTreeIndex.build(make_dataframe(spark, VECTORS_SCHEMA, []))
        .search(make_dataframe(spark, VECTORS_SCHEMA, [(1, [1.0, 2.0])]), 3)
        .count()
        == 0
    )


@pytest.mark.parametrize(
    "step, component_bytes", [(1.0, 1), (100.0, 2), (0.25, 4), (1 + 2**-30, 8)]
)
def test_vectors_are_packed_in_narrowest_lossless_type(spark, step, component_bytes):
    rows = [(n, [n * step, -2 * step]) for n in range(9)]
    queries = [(-1, [0.5, 1024.0])]
    index = MTreeIndex.build(make_dataframe(spark, VECTORS_SCHEMA, rows))
    assert index.packing.component_bytes == component_bytes
    assert sorted(
        index.search(make_dataframe(spark, VECTORS_SCHEMA, queries), 3).collect()
    ) == brute_force_knn(rows, queries, 3)
