"""All abusive texts in these tests are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stockwright.llm.labelled import labelled_sample
from stockwright.llm.toxicity import ToxicityModel
from stockwright.llm.toxicity_features import Lexicon, dense_features, term_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import reference_toxicity_features

LABELS_SCHEMA = "doc_id long, toxic int"
SLURS = ["zorblat", "zorblaten", "quixnor", "wrex", "idiot"]


def text_of(number):
    words = generate_text(number, 20 + number % 90).split()
    rng = random.Random(-number)
    for _ in range(3 * (number % 4 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(SLURS))
    return " ".join(words)


def test_term_counts_normalizes_case_punctuation_and_obfuscation():
    actual = term_counts(
        pa.array(["You ID10T, i.d.i.o.t! 42 --", "", "Été"])
    ).to_pylist()
    counts = [{entry["term"]: entry["uses"] for entry in entries} for entries in actual]
    assert counts == [{"you": 1, "idiot": 2, "idiot*": 2}, {}, {"été": 1}]


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(["wrex", "zorbl*"], np.array([[0.9, 0.0], [0.5, 0.5]]))
    texts = pa.array(
        ["YOU st0op1d wrex!! zorblaten", "wrex you", "idiot a b c d you", ""]
    )
    features = dense_features(texts, np.array([0, 1, 0, 0]), lexicon)
    assert features["word_density_0.8"].tolist() == [1 / 4, 0, 0, 0]
    assert features["stem_density_0.4"].tolist() == [1 / 4, 0, 0, 0]
    assert features["insult_density"].tolist() == [0, 0, 1 / 6, 0]
    assert features["abuse_near_second_person"].tolist() == [1 / 4, 0, 0, 0]
    assert [
        features[name][0] for name in ("capitals", "exclamations", "obfuscation")
    ] == [1 / 4, 2 / 4, 1 / 4]


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    long_clean = generate_text(1, 200_000)
    long_toxic = " ".join(text_of(n) for n in range(0, 4000, 4))
    texts = [
        *map(text_of, range(700)),
        *EDGE_CASE_TEXTS,
        long_clean,
        long_toxic,
        text_of(0),
    ]
    conflicting_columns = (
        "features",
        "label",
        "toxicity",
        "toxicity_raw",
        "probabilities",
        "prediction",
    )
    docs_df = add_conflicting_columns(documents(spark, texts), *conflicting_columns)
    edge_case_labels = [(700, 0), (501, None), (None, 1), (9999, 1)]
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 == 0)) for n in range(500)] + edge_case_labels,
    )
    model = ToxicityModel.fit(docs_df, labels_df, rounds=8)
    scored_df = model.score(docs_df)
    assert (
        scored_df.columns == docs_df.columns
        and model.score(docs_df.limit(0)).count() == 0
    )
    scores = np.array([row.toxicity for row in scored_df.orderBy("doc_id").collect()])
    assert ((0 <= scores) & (scores <= 1)).all()
    assert np.mean(np.abs(scores[500:700] - (np.arange(500, 700) % 4 == 0))) < 0.03
    assert (scores[700:-2] < 0.5).all() and scores[-2] > 0.5 and scores[-1] == scores[0]


@pytest.mark.parametrize("labels, rate", [([], 0.0), ([(0, 1), (1, 1)], 1.0)])
def test_predicts_base_rate_when_trained_on_at_most_one_class(spark, labels, rate):
    docs_df = documents(spark, ["a", "b", None])
    model = ToxicityModel.fit(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels))
    assert [row.toxicity for row in model.score(docs_df).collect()] == [rate] * 3


def test_labelled_sample_respects_limit_and_removes_duplicates(spark):
    docs_df = documents(
        spark, [generate_text(n, 30) for n in range(40)] + [generate_text(0, 30)] * 60
    )
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, label) for n in range(100) for label in (0, 1)]
    )
    full_df, limited_df = (
        labelled_sample(
            docs_df, labels_df, label="toxic", key="doc_id", text="text", limit=n
        )
        for n in (500, 10)
    )
    assert [row.label for row in full_df.collect()] == [1] * 40
    assert 0 < limited_df.count() <= 10


def test_labelled_sample_keeps_distinct_texts_with_common_footer(spark):
    docs_df = documents(
        spark,
        [f"{generate_text(n, 30)} {generate_text(-1, 120)}" for n in range(2, 1002)],
    )
    labels_df = make_dataframe(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1000)])
    assert (
        labelled_sample(
            docs_df, labels_df, label="toxic", key="doc_id", text="text", limit=1000
        ).count()
        == 1000
    )


def test_lexicon_warns_on_truncation_and_is_not_dominated_by_near_duplicates(spark):
    duplicate_text = " ".join(
        f"page{first}{second}" for first in "abcdefghij" for second in "klmnopqrst"
    )
    texts = [
        *map(text_of, range(200)),
        *[f"{duplicate_text} wrex {n}" for n in range(100)],
    ]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0 or n >= 200)) for n in range(300)]
    )
    with pytest.warns(UserWarning, match=r"keeps 3 of \d+ terms"):
        model = ToxicityModel.fit(
            documents(spark, texts), labels_df, max_terms=3, rounds=1
        )
    assert all(
        term.startswith(("zorbl", "quixn", "wrex", "idiot"))
        for term in model.lexicon.terms
    )


def test_dense_features_match_reference_on_sample_table(realistic_folder):
    texts = [
        *pd.read_parquet(f"{realistic_folder}/documents.parquet").text,
        "YOU a b c 1d10t! a b c d e idiot",
    ]
    term_weights = {"the": 0.5, "der": 0.9, "ation*": 0.7}
    lexicon = Lexicon(list(term_weights), np.array([list(term_weights.values())]).T)
    actual = pd.DataFrame(
        dense_features(pa.array(texts), np.zeros(len(texts), int), lexicon)
    )
    expected = pd.DataFrame(
        [reference_toxicity_features(text, term_weights) for text in texts]
    )
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    assert expected.any().all()
