import pytest
import regex
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from stockwright.llm.winnowing import (
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import reference_winnow


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (2, 4)])
def test_fingerprints_match_brute_force(spark, k, window):
    tied_hash_texts = ["la " * 60, "la di " * 40]
    texts = [
        *EDGE_CASE_TEXTS,
        *tied_hash_texts,
        *tied_hash_texts,
        *[generate_text(n, n) for n in range(2, 45)],
        generate_text(0, 60_000),
    ]
    actual = (
        fingerprint_documents(documents(spark, texts), k=k, window=window)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.fingerprint)) for row in actual] == [
        reference_winnow(text, k, window) for text in texts
    ]


def test_passage_at_guarantee_threshold_matches_at_correct_positions(spark):
    passages = [generate_text(100 + n, 12) for n in range(25)]
    left_texts = [
        f"{generate_text(200 + n, 30)} {passage} {generate_text(300 + n, 9)}"
        for n, passage in enumerate(passages)
    ]
    right_texts = [
        f"{generate_text(400 + n, 7)}, {passage.upper()}!"
        for n, passage in enumerate(passages)
    ]
    pairs_df = make_dataframe(
        spark,
        "left_id long, right_id long",
        [(n, 25 + n) for n in range(25)] + [(0, 1)],
    )
    matches = matching_positions(
        fingerprint_documents(documents(spark, left_texts + right_texts)), pairs_df
    ).collect()
    assert {(row.left_id, row.right_id) for row in matches} == {
        (n, 25 + n) for n in range(25)
    }
    assert all(
        row.left_positions[0] - 30 == row.right_positions[0] - 7 for row in matches
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    base_text = generate_text(1, 1500)
    edited_pair = (
        f"{base_text} {generate_text(2, 500)}",
        f"{base_text} {generate_text(3, 500)}",
    )
    pairs = [
        (base_text, base_text),
        edited_pair,
        (base_text, generate_text(4, 900)),
        (None, ""),
        ("", base_text),
    ]
    pairs += [
        ("😀😀 🎉🎉 !!!", "+-+-+ <<>> ###"),
        ("😀" * 500, ""),
        ("!!!", "???"),
        ("?!", "? !"),
    ]
    fingerprints_df = make_dataframe(spark, "a string, b string", pairs).select(
        winnow("a").alias("a"), winnow("b").alias("b")
    )
    scores = [
        score
        for (score,) in fingerprints_df.select(
            jaccard_similarity(col("a"), col("b"))
        ).collect()
    ]
    assert scores == [
        1.0,
        pytest.approx(0.6, abs=0.05),
        0.0,
        1.0,
        0.0,
        0.0,
        0.0,
        0.0,
        1.0,
    ]


def test_preserves_other_columns_and_avoids_python_udfs_and_shuffles(spark):
    docs_df = add_conflicting_columns(
        spark.range(2).selectExpr("id AS doc_id", "'one' AS text"),
        "fingerprint",
        "hash",
    )
    result_df = fingerprint_documents(docs_df)
    assert result_df.columns == docs_df.columns
    expected_fingerprint = f"0:{xxh64_intdigest(b'one', 42):X}"
    assert result_df.select(format_fingerprint(col("fingerprint")), "hash").first() == (
        expected_fingerprint,
        "kept",
    )
    assert not regex.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0
