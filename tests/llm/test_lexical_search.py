import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.batches import lengths_to_offsets
from stockwright.llm.dual_tree import FANOUT, DualTreeSearch, MaximaTree, SparseRows
from stockwright.llm.lexical_search import Bm25, count_terms, rank_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, k, k1=8, b=90):
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)

    def score(tf, terms):
        length_norm = 100 - b + b * tf.total() * len(doc_term_freqs) // total_terms
        idf = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t in terms & tf.keys()
        )

    results = []
    for query_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in extract_terms(text)
        }
        ranked = sorted(
            (-score(tf, terms), doc_id is None, doc_id) for doc_id, tf in doc_term_freqs
        )
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return Counter(results)


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        terms,
        matrix[rows, terms],
        matrix.shape[1],
    )


def generate_topic_rows(num_rows, seed, num_topics=8, max_weight=1000):
    """Generate a term-weight matrix where each row samples terms from a single topic's vocabulary."""
    rng = np.random.default_rng(seed)
    in_topic = np.arange(40 * num_topics) // 40 == rng.integers(
        num_topics, size=(num_rows, 1)
    )
    term_mask = in_topic & (
        (rng.random(in_topic.shape) < 0.2) | (np.arange(40 * num_topics) % 40 == 0)
    )
    return term_mask * rng.integers(1, max_weight + 1, term_mask.shape)


@given(st.lists(st.text(st.sampled_from("aAbZ9 _-\x00\x7f\x85é　😀")), min_size=1))
def test_count_terms_matches_regex_tokenization(texts):
    vocabulary = ["a", "ab", "z9", "é", "😀"]
    actual = count_terms(pa.array(["skipped", *texts])[1:], pa.array(vocabulary))
    assert actual["length"].tolist() == [len(extract_terms(text)) for text in texts]
    for text, term_ids, counts in zip(
        texts, actual["terms"].to_pylist(), actual["uses"].to_pylist(), strict=True
    ):
        tf = Counter(term.decode() for term in extract_terms(text))
        assert {vocabulary[term_id]: n for term_id, n in zip(term_ids, counts)} == {
            t: tf[t] for t in vocabulary if tf[t]
        }


def test_tree_nodes_store_maxima_of_descendant_rows():
    matrix = generate_topic_rows(150, 1)
    tree = MaximaTree(to_sparse_rows(matrix))
    assert [len(level) for level in tree.levels] == [150, 19, 3, 1]
    for height, level in enumerate(tree.levels):
        node_maxima = np.zeros((len(level), level.width), int)
        node_maxima[level.owners(), level.terms] = level.values
        assert (
            node_maxima
            == np.maximum.reduceat(
                matrix[tree.order], np.arange(0, 150, FANOUT**height)
            )
        ).all()


@pytest.mark.parametrize(
    "item_count, rows, highest",
    [(1, 1, 9), (3, 900, 1000), (600, 5, 1000), (70, 700, 1)],
)
def test_dual_tree_search_returns_exact_top_k(item_count, rows, highest):
    items = generate_topic_rows(item_count, 2, 2, highest)
    docs = generate_topic_rows(rows, 3, 2, highest)
    search = DualTreeSearch(
        MaximaTree(to_sparse_rows(items)), np.zeros((item_count, 4), int)
    )
    scores = items @ docs.T
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    expected = [
        (item, row, scores[item, row])
        for item in range(item_count)
        for row in top_k[item]
        if scores[item, row]
    ]
    assert sorted(zip(*search.run(MaximaTree(to_sparse_rows(docs))))) == sorted(
        expected
    )


def test_bounds_prune_most_pairs_and_warm_start_prunes_more():
    items = generate_topic_rows(100, 4)
    docs = generate_topic_rows(4000, 5)
    item_tree = MaximaTree(to_sparse_rows(items))
    document_tree = MaximaTree(to_sparse_rows(docs))
    best_scores = np.repeat((items @ docs.T).max(axis=1, keepdims=True), 3, axis=1)
    cold, warm = (
        DualTreeSearch(item_tree, initial_scores)
        for initial_scores in (0 * best_scores, best_scores)
    )
    cold.run(document_tree), warm.run(document_tree)
    assert warm.scored_pairs < cold.scored_pairs < 0.15 * 100 * 4000


@pytest.mark.parametrize(
    "scoring, sizes",
    [(Bm25(), {"block_terms": 200, "tree_terms": 300}), (Bm25(0, 100), {})],
)
def test_ranks_match_brute_force_with_edge_cases_ties_and_duplicates(
    spread_spark, scoring, sizes
):
    rng = random.Random(1)
    duplicate_text = generate_text(7, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, rng.randint(1, 60)) for n in range(200)],
        *[duplicate_text] * 100,
    ]
    docs = list(zip(rng.sample(range(-50, 900), len(texts)), texts))
    docs += [
        docs[20],
        (None, duplicate_text),
        (None, "ONE ÜNÏ"),
        (1000, f"{generate_text(9, 300_000)} needle"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(10 + n, generate_text(500 + n, 12)) for n in range(25)],
        (40, duplicate_text),
        (41, "unheard"),
    ]
    items += [(42, "NEEDLE needle"), (42, "one"), (None, texts[20])]
    conflicting_columns = (
        "terms",
        "item",
        "score",
        "rank",
        "length",
        "size",
        "position",
        "block",
    )
    docs_df = add_conflicting_columns(
        make_dataframe(spread_spark, "doc_id long, text string", docs),
        *conflicting_columns,
    )
    ranked_df = rank_documents(
        docs_df,
        add_conflicting_columns(
            make_dataframe(spread_spark, ITEMS_SCHEMA, items), *conflicting_columns
        ),
        5,
        scoring,
        **sizes,
    )
    assert Counter(map(tuple, ranked_df.collect())) == brute_force_bm25(
        docs, items, 5, scoring.k1_tenths, scoring.b_percent
    )


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), (["a"], []), ([None, "?"], ["a", None])]
)
def test_returns_no_matches_when_documents_or_queries_have_no_terms(
    spark, texts, asked
):
    ranked_df = rank_documents(
        documents(spark, texts), make_dataframe(spark, ITEMS_SCHEMA, enumerate(asked))
    )
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.count() == 0
    )
