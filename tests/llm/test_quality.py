import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stockwright.llm.hashed_text import HashedTexts
from stockwright.llm.quality import QualityModel, minimize, ordinal_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain import reference_latent_score

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = (1, 2, 4, 5)


def text_of(number, words=60):
    """Generate deliberately corrupted text: lower grades have more words uppercased and suffixed with "!!"."""
    num_corrupted = (3 - number % 4) * words // 3
    clean_words = generate_text(number, words).split()
    return " ".join(
        [f"{word.upper()}!!" for word in clean_words[:num_corrupted]]
        + clean_words[num_corrupted:]
    )


def test_ordinal_loss_and_gradients_match_reference():
    scores = np.array([-2.0, 0.3, 1.0, 4.0, 0.0])
    levels = np.array([0, 1, 3, 2, 1])
    thresholds = np.array([-1.0, 0.5, 2.0])

    def reference_loss(params):
        tail_probs = 1 / (
            1
            + np.exp(
                np.concatenate([[-np.inf], params[5:], [np.inf]]) - params[:5, None]
            )
        )
        return -np.log(-np.diff(tail_probs)[range(5), levels]).sum()

    params = np.concatenate([scores, thresholds])
    loss, *gradients = ordinal_loss(scores, levels, thresholds)
    assert loss == pytest.approx(reference_loss(params))
    numerical_gradients = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-5
        for step in np.eye(8) * 1e-5
    ]
    assert np.concatenate(gradients) == pytest.approx(numerical_gradients)


def test_optimizer_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    actual = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(3),
        50,
    )
    assert actual == pytest.approx(optimum, abs=0.01)


def test_hashed_features_are_independent_of_other_texts_in_batch():
    batches = ["Aa aa, 7"], ["x", "", "Aa aa, 7", "7"]
    single, batched = (
        HashedTexts.of(pa.array(texts), 1024).to_lists() for texts in batches
    )
    assert [column[0] for column in single.values()] == [
        column[2] for column in batched.values()
    ]


def test_predicts_grades_for_unseen_texts_and_scores_edge_cases(spark):
    texts = [
        *map(text_of, range(400)),
        text_of(3, 150_000),
        text_of(0),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts),
        "latent_score",
        "label",
        "expected_grade",
        "tail_probability",
    )
    ratings_df = make_dataframe(
        spark,
        RATINGS_SCHEMA,
        [(n, GRADES[n % 4]) for n in [*range(300), 0]]
        + [(402, 1), (301, None), (None, 9)],
    )
    model = QualityModel.fit(docs_df, ratings_df, buckets=2**14, iterations=20)
    assert model.grades == list(GRADES) and (np.diff(model.thresholds) > 0).all()

    scored_df = model.score(docs_df, 3)
    assert scored_df.columns == docs_df.columns
    rows = scored_df.orderBy("doc_id").collect()
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in rows[300:400]]
        )
        < 0.25
    )
    assert (
        rows[400].tail_probability > 0.9
        and rows[401].expected_grade == rows[0].expected_grade
    )
    assert [(row.expected_grade, row.tail_probability) for row in rows[402:405]] == [
        (1, 0)
    ] * 3
    selected = model.select(docs_df, 4).where("doc_id < 400").collect()
    assert {row.doc_id for row in selected} == {n for n in range(400) if n % 4 > 1}
    assert model.select(documents(spark, []), 4).count() == 0


@pytest.mark.parametrize("ratings, expected", [([], (0, 0)), ([(0, 3)], (3, 1))])
def test_predicts_constant_when_trained_on_at_most_one_grade(spark, ratings, expected):
    docs_df = documents(spark, ["a", None])
    scored_df = QualityModel.fit(
        docs_df, make_dataframe(spark, RATINGS_SCHEMA, ratings)
    ).score(docs_df, 2)
    assert [
        (row.expected_grade, row.tail_probability) for row in scored_df.collect()
    ] == [expected] * 2


def test_scores_match_reference_on_sample_table(spark, realistic_folder):
    path = f"{realistic_folder}/documents.parquet"
    model = QualityModel(
        list(GRADES),
        np.array([-1.0, 0.2, 1.5]),
        np.random.default_rng(1).normal(size=4096),
    )
    actual = model.score(spark.read.parquet(path), 4).orderBy("doc_id").toPandas()
    latent_scores = [
        reference_latent_score(text, model.weights)
        for text in pd.read_parquet(path).sort_values("doc_id").text
    ]
    tail_probs = 1 / (
        1
        + np.exp(
            np.array([-np.inf, *model.thresholds, np.inf])
            - np.array(latent_scores)[:, None]
        )
    )
    assert actual.tail_probability.tolist() == pytest.approx(tail_probs[:, 2], abs=1e-6)
    assert actual.expected_grade.tolist() == pytest.approx(
        -np.diff(tail_probs) @ GRADES, abs=1e-5
    )
