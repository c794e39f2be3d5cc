import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from stockwright.llm.mixing import (
    LandingLimits,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)
from tests.llm.corpus import make_dataframe, generate_text, add_conflicting_columns

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = np.array([900, 400, 400, 400, 70, 31, 30, 2, 0, 0])
    initial_probs = [0.2, 0.5, 0.5, 0.9, 0.0, 0.35, 1.0, 0.6, 0.5, 0.1]
    outcomes = []
    for seed in range(4000):
        probs = np.array(initial_probs)
        assert len(run_flight_phase(probs, sizes, random.Random(seed))) <= 2
        outcomes.append(probs)
    assert np.array(outcomes) @ sizes == pytest.approx(np.dot(initial_probs, sizes))
    assert np.sum(outcomes, axis=1) == pytest.approx(sum(initial_probs))
    assert np.mean(outcomes, axis=0) == pytest.approx(initial_probs, abs=0.03)


def test_meets_target_with_document_too_large_to_balance():
    sizes = np.array([5000, *range(300, 0, -6)])
    for seed in range(50):
        rng = random.Random(seed)
        probs = LandingLimits().approach(
            np.full(len(sizes), 0.3), sizes, np.ones(len(sizes)), 0.3 * sizes.sum(), rng
        )
        undecided = run_flight_phase(probs, sizes, rng)
        probs[undecided] = run_landing_phase(probs[undecided], sizes[undecided])
        assert probs @ sizes == pytest.approx(0.3 * sizes.sum(), rel=0.04)


def test_preserves_inclusion_probabilities_when_large_document_can_be_balanced():
    sizes = np.array([2000, 900, *range(300, 0, -6)])
    outcomes = np.full((1500, len(sizes)), 0.3)
    for seed, probs in enumerate(outcomes):
        run_flight_phase(probs, sizes, random.Random(seed))
    assert outcomes @ sizes == pytest.approx(0.3 * sizes.sum())
    assert outcomes.mean(axis=0) == pytest.approx(0.3, abs=0.04)


def test_single_attempt_preserves_totals_and_inclusion_probabilities_with_size_bands():
    sizes = np.array([5000, 290, 180, 90, 20])
    counts = np.array([1, 10, 20, 10, 5])
    initial_probs = np.full(5, 0.3)
    limits = LandingLimits(attempts=1)
    outcomes = np.array(
        [
            limits.approach(initial_probs, sizes, counts, 3750, random.Random(seed))
            for seed in range(3000)
        ]
    )
    assert outcomes @ (sizes * counts) == pytest.approx(
        3750
    ) and outcomes @ counts == pytest.approx(0.3 * 46)
    assert outcomes.mean(axis=0) == pytest.approx(0.3, abs=0.03)


def test_prioritizes_word_count_over_document_count_when_constraints_conflict():
    sizes = np.array([1000] + [50] * 60)
    for seed in range(20):
        probs = LandingLimits().approach(
            np.full(61, 0.5), sizes, np.ones(61), 2000, random.Random(seed)
        )
        assert np.round(probs) @ sizes == 2000


@pytest.mark.parametrize(
    ("sources", "documents", "long_ones", "length"),
    [(1, 20_000, 200, 20_000), (150, 640, 1, 30_000)],
)
def test_samples_long_documents_at_source_rate_across_blocks(
    spark, sources, documents, long_ones, length
):
    size = when(col("doc_id") < sources * long_ones, length).otherwise(
        1 + pmod(F.hash("doc_id"), 800)
    )
    docs_df = spark.range(sources * documents).selectExpr(
        "id AS doc_id", f"string(id % {sources}) AS source"
    )
    plan = plan_mix(docs_df, (1,), size=size, share=0.2, block_rows=64).toPandas()
    assert sorted(plan.doc_id) == list(range(sources * documents))
    assert plan.copies[plan["size"] == length].mean() == pytest.approx(0.2, abs=0.08)
    assert plan.copies[plan["size"] < length].mean() == pytest.approx(0.2, abs=0.01)
    sampled_sizes = (plan.copies * plan["size"]).groupby(plan.source).sum()
    assert sampled_sizes.tolist() == pytest.approx(
        plan.groupby("source").target.first().tolist(), rel=0.01
    )


def test_samples_extreme_size_outliers_at_source_rate(spark):
    size = (
        when(col("doc_id") < 100, 7500).when(col("doc_id") % 3 == 0, 400).otherwise(1)
    )
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id % 100) AS source"
    )
    plan = plan_mix(docs_df, (1,), size=size, share=0.2, block_rows=32).toPandas()
    assert sorted(plan.doc_id) == list(range(40_000))
    assert plan.copies[plan["size"] == 7500].mean() == pytest.approx(0.2, abs=0.12)
    sampled_sizes = (plan.copies * plan["size"]).groupby(plan.source).sum()
    assert sampled_sizes.tolist() == pytest.approx(
        plan.groupby("source").target.first().tolist(), abs=400
    )


def test_landing_phase_rounds_to_minimize_word_count_error():
    assert run_landing_phase(np.array([0.6, 0.6]), np.array([100, 10])) == (1, 0)
    assert run_landing_phase(np.array([0.7]), np.array([0])) == (1,)


def test_sources_meet_capped_targets_regardless_of_partitioning(spread_spark):
    rng = random.Random(1)
    sources = ["Z"] * 20 + ["a"] * 900 + ["é"] * 150 + [None] * 200
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.2))) for n, source in enumerate(sources)
    ] + [(-1, "b", 0)]
    docs_df = make_dataframe(
        spread_spark, "doc_id long, source string, tokens long", rows
    )
    plan, repartitioned_plan = (
        sorted(plan_mix(df, (5, 2, 1), size=col("tokens"), block_rows=64).collect())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert plan == repartitioned_plan

    sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in ("Z", "a", "b", "é", None)
    }
    remaining_budget = sum(sizes.values()) - 3 * sizes["Z"] - 3 * sizes["é"]
    for name, target in {
        "Z": 3 * sizes["Z"],
        "a": remaining_budget / 2,
        "b": 0,
        "é": 3 * sizes["é"],
        None: remaining_budget / 2,
    }.items():
        source_rows = [row for row in plan if row.source == name]
        rate = target / max(sizes[name], 1)
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[name], pytest.approx(target))
        ] * len(source_rows)
        assert {row.copies for row in source_rows} <= {np.floor(rate), np.ceil(rate)}
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.002
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=2
        )


def test_mix_handles_edge_case_and_duplicate_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (2, "a", None),
        (None, None, "p q\tr"),
        (4, "c", generate_text(1, 50_000)),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, rows),
        "copies",
        "unit",
        "size",
        "id",
        "stratum",
    )
    plan_df = plan_mix(docs_df, {"a": 1, None: 1}, max_repeats=2)
    plan_rows = {(row.doc_id, row.size, row.copies) for row in plan_df.collect()}
    assert plan_rows == {(1, 4, 2), (2, 0, 2), (None, 2, 2), (4, 50_000, 0)}
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in mixed_df.where("copies = 'kept'").collect()
    ) == {1: 4, 2: 2, None: 2}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_dataframe(spark, DOCS_SCHEMA, []), (5, 2, 1)).count() == 0
