import random
from itertools import pairwise

import numpy as np
import pytest

from stockwright.llm.components import connected_components
from stockwright.llm.simhash import (
    block_masks,
    find_near_duplicate_links,
    drop_near_duplicates,
    label_components,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import find_hamming_pairs, reference_simhash, find_component_roots


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


@pytest.mark.parametrize(
    "distance, fingerprints", [(0, 10), (3, 10), (4, 10**5), (4, 10**10)]
)
def test_fingerprints_within_hamming_distance_match_on_at_least_one_mask(
    distance, fingerprints
):
    masks = block_masks(distance, fingerprints)
    rng = random.Random(1)
    assert (
        min((mask % 2**64).bit_count() for mask in masks) >= fingerprints.bit_length()
    )
    for _ in range(2000):
        difference = flip_bits(0, rng.sample(range(64), distance))
        assert any(difference & mask == 0 for mask in masks)


def test_groups_match_brute_force_with_edge_case_and_duplicate_rows(spark):
    base_text = generate_text(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        base_text,
        base_text.upper(),
        f"{base_text} end",
        generate_text(2, 70_000),
    ]
    texts += [generate_text(n, 30) for n in range(3, 30)]
    fingerprints = [reference_simhash(text) for text in texts]
    roots = find_component_roots(range(len(texts)), find_hamming_pairs(fingerprints))
    docs_df = add_conflicting_columns(
        documents(spark, texts), "fingerprint", "id", "node", "component_id"
    )
    actual = near_duplicate_groups(docs_df.union(docs_df.where("doc_id = 9"))).collect()
    expected = [(n, fingerprints[n], roots[n]) for n in [*range(len(texts)), 9]]
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted(expected)
    assert roots[10] == roots[9] == 8 and roots[2] == roots[1] == 0


def test_skewed_buckets_preserve_connectivity_without_pair_explosion(spread_spark):
    rng = random.Random(5)
    center = rng.getrandbits(63)
    cluster = {
        flip_bits(center, rng.sample(range(12), rng.randint(0, 4))) for _ in range(900)
    }
    outliers = {
        flip_bits(center, rng.sample(range(63), rng.randint(4, 9))) for _ in range(300)
    }
    fingerprints = sorted(cluster | outliers)
    nodes_df = make_dataframe(
        spread_spark, "node long, fingerprint long", enumerate(fingerprints)
    )
    edges = find_near_duplicate_links(nodes_df, 4, join_rows=6, tile_rows=60).collect()
    pairs = find_hamming_pairs(fingerprints)
    assert find_component_roots(
        range(len(fingerprints)), edges
    ) == find_component_roots(range(len(fingerprints)), pairs)
    assert len(edges) < len(pairs) / 4


@pytest.mark.parametrize("unsteady_bits", [12, 24, 64])
def test_label_components_matches_brute_force(unsteady_bits):
    rng = random.Random(unsteady_bits)
    center = rng.getrandbits(64)
    fingerprints = [
        flip_bits(center, rng.sample(range(64 - unsteady_bits, 64), rng.randint(0, 9)))
        for _ in range(700)
    ]
    roots = find_component_roots(
        range(len(fingerprints)), find_hamming_pairs(fingerprints)
    )
    assert (
        dict(enumerate(label_components(np.array(fingerprints, np.uint64), 4).tolist()))
        == roots
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(100, 300)],
        (900, 900),
        (7, chain[0]),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_dataframe(spark, "a long, b long", edges)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    rows = [("x y", 5), ("X  Y", 2), ("other words here", 9), ("x y", None)]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "text string, doc_id long", rows), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {2, 9, None}


def test_rows_with_same_id_are_deduplicated_by_text(spread_spark):
    text_a, text_b, text_c, text_d = (generate_text(n, 40) for n in range(4))
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (6, text_b),
        (7, text_c),
        (7, text_c),
        (7, text_c.upper()),
        (7, text_d),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spread_spark, "doc_id long, text string", rows),
        "id",
        "row",
        "fingerprint",
        "leader",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, text_a),
        (5, text_b),
        (7, text_c.upper()),
        (7, text_d),
    ]


def test_shared_id_does_not_link_dissimilar_texts(spark):
    base_text = generate_text(1, 900)
    unrelated_text = generate_text(2, 40)
    variants = (f"{base_text} end{n}" for n in range(99))
    near_duplicate = next(
        text
        for text in variants
        if 0 < (reference_simhash(text) ^ reference_simhash(base_text)).bit_count() <= 4
    )
    docs_df = make_dataframe(
        spark,
        "doc_id long, text string",
        [(1, base_text), (5, near_duplicate), (5, unrelated_text), (6, unrelated_text)],
    )
    actual = sorted(
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(docs_df).collect()
    )
    assert actual == [(1, 1), (5, 1), (5, 5), (6, 5)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
