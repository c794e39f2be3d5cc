"""Validate the corpus queries on full sample tables against SQL, Python references and held-out labels."""

import base64
import hashlib
import re
import zlib

import duckdb
import pandas as pd
import pytest

from stockwright.llm import queries
from stockwright.plans.directory import get_query_sql
from tests.comparison import assert_tables_equal
from tests.llm.corpus import make_dataframe
from tests.llm.plain import (
    find_hamming_pairs,
    build_tiktoken_encoder,
    reference_simhash,
    reference_mixing_targets,
    find_component_roots,
)


@pytest.fixture(scope="module")
def docs(realistic_folder):
    return (
        pd.read_parquet(f"{realistic_folder}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def per_document(spark, realistic_folder):
    return (
        lambda query: query(spark, realistic_folder)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [queries.nearest_vectors, queries.benchmark_matches, queries.infilling_digests],
)
def test_query_matches_reference_sql(spark, realistic_folder, query):
    with duckdb.connect() as connection:
        for table in ("embeddings", "documents", "benchmark"):
            connection.read_parquet(f"{realistic_folder}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(get_query_sql(query)).to_arrow_table()
    assert_tables_equal(query(spark, realistic_folder), expected)


def test_simhash_groups_match_brute_force(per_document, docs):
    actual = per_document(queries.simhash_groups)
    fingerprints = [reference_simhash(text) for text in docs.text]
    roots = find_component_roots(
        range(len(fingerprints)), find_hamming_pairs(fingerprints)
    )
    assert actual.fingerprint.tolist() == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert actual.component_id.tolist() == [docs.index[root] for root in roots.values()]


def test_redacts_only_secret_tokens(per_document, docs):
    actual = per_document(queries.secret_findings)
    expected = docs.text.str.replace(
        r'(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]", regex=True
    )
    assert actual.redacted.tolist() == expected.tolist()
    assert 0 < actual.n_secrets.sum() < actual.n_candidates.sum()


def test_archived_pages_link_each_revisit_to_original_response(
    spark, realistic_folder, tmp_path
):
    pages = [
        (-9, "a", "é"),
        (-2, "b", "é"),
        (-5, "c", "other"),
        (-7, None, None),
        (-8, "a", ""),
        (-11, "b", "é"),
    ]
    pages += pd.read_parquet(f"{realistic_folder}/pages.parquet").itertuples(
        index=False
    )
    make_dataframe(spark, "page_id long, url string, html string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    ):
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if first_id_by_payload.setdefault(payload, page_id) != page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert (
        sorted(map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()))
        == expected
    )
    assert [refers_to for *_, refers_to in expected[:6]] == [
        None,
        -11,
        None,
        -8,
        None,
        -11,
    ]


def test_toxicity_is_accurate_on_held_out_split(per_document, docs, realistic_folder):
    actual = per_document(queries.toxicity_scores)
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs.index
    ]
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.5)).all()
    )
    holdout = actual[actual.held_out].merge(
        pd.read_parquet(f"{realistic_folder}/labels.parquet"), on="doc_id"
    )
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.7
        and holdout.predicted[holdout.toxic == 0].mean() < 0.03
    )


def test_token_digests_match_tiktoken(spark, per_document, docs):
    actual = per_document(queries.token_digests)
    encoder = build_tiktoken_encoder(queries.load_tokenizer(spark))
    encoded = [(encoder.encode_ordinary(text), text) for text in docs.text]
    assert actual.values.tolist() == [
        [len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(text)]
        for token_ids, text in encoded
    ]


def test_source_mix_meets_targets_within_tolerance(per_document, docs):
    actual = per_document(queries.source_mix)
    assert actual["size"].tolist() == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in docs.text
    ]
    assert (actual.taken <= 3 * actual["size"]).all()
    source_totals = actual.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    weights = [queries.SOURCE_WEIGHTS[n % 3] for n in range(len(source_totals))]
    assert source_totals.target.tolist() == pytest.approx(
        reference_mixing_targets(source_totals["size"].tolist(), weights, 3)
    )
    assert ((actual.copies - actual.target / actual.source_size).abs() < 1).all()
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.01
    )
