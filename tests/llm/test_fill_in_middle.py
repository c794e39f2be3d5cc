import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.fill_in_middle import (
    UNITS,
    Sentinels,
    fill_in_middle,
    find_cuts,
    restore_text,
)
from stockwright.llm.rank_index import RankIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

ADDED_COLUMNS = "units", "form", "prefix_chars", "middle_chars", "output"


def reference_split(text, draws, unit):
    units = re.findall(r"\s*\S+|\s+", text, re.ASCII) if unit == "word" else list(text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def reference_transform(doc_id, text, unit, percent):
    digest = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    unit_count, prefix, middle, suffix = reference_split(text or "", draws[:2], unit)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return unit_count, "plain", None, None, text or ""
    if draws[3] % 100 < 80:
        return (
            unit_count,
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        unit_count,
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**31), max_size=60),
    st.integers(1, 30),
    st.integers(0, 127),
)
def test_rank_index_predicts_within_error_bound_and_selects_exact_offsets(
    gaps, repeats, max_error
):
    offsets = np.cumsum(gaps * repeats, dtype=np.int64)
    index = RankIndex.fit(offsets, max_error)
    ranks = np.arange(len(offsets))
    assert (np.abs(index.predict(ranks) - offsets) <= max_error).all()
    assert (index.select(ranks) == offsets).all()


def test_rank_index_uses_few_segments_for_prose():
    offsets = np.array(
        [match.start() for match in re.finditer(" ", generate_text(1, 50_000))]
    )
    index = RankIndex.fit(offsets)
    assert len(index.first_ranks) < len(offsets) / 400 and index.residuals.any()


@given(
    st.lists(
        st.tuples(
            st.text(st.sampled_from("ab \n\x0b\x1c\xa0é😀")),
            *[st.integers(0, 2**32)] * 2,
        ),
        min_size=1,
    ),
    st.sampled_from(UNITS),
)
def test_find_cuts_matches_reference_split(cases, unit):
    texts = pa.array(["skipped", *[text for text, *_ in cases]])[1:]
    actual = find_cuts(texts, np.array([draws for _, *draws in cases]), unit)
    expected = [reference_split(text, draws, unit) for text, *draws in cases]
    assert actual.T.tolist() == [
        [unit_count, len(prefix), len(middle)]
        for unit_count, prefix, middle, _ in expected
    ]


@pytest.mark.parametrize("unit, percent", [("word", 50), ("character", 100)])
def test_transforms_and_restores_edge_case_duplicate_and_long_texts(
    spark, unit, percent
):
    texts = [*EDGE_CASE_TEXTS, "has <M> inside", "<<P S> <", "  edges  "] * 8 + [
        generate_text(n, 200_000) for n in range(4)
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, "no id at all"),
        (-5, "a negative id"),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows),
        "whole",
        "lot",
        "cuts",
        "form",
    )
    result_df = fill_in_middle(docs_df, unit=unit, percent=percent)
    actual = result_df.select(
        "doc_id", *ADDED_COLUMNS, restore_text("output", "form"), "whole", "lot", "cuts"
    ).collect()
    expected = [
        (
            doc_id,
            *reference_transform(doc_id, text, unit, percent),
            text or "",
            *["kept"] * 3,
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_supports_custom_sentinels_and_empty_input(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    result_df = fill_in_middle(
        documents(spark, ["a <P> b"]), sentinels, percent=100, suffix_first_percent=0
    )
    output, restored = result_df.select(
        "output", restore_text("output", "form", sentinels)
    ).first()
    assert (
        re.findall(r"<\|fim_(\w+)\|>", output) == ["prefix", "suffix", "middle"]
        and restored == "a <P> b"
    )
    assert fill_in_middle(documents(spark, [])).count() == 0


@pytest.mark.parametrize("middle", ["", "<P>", "<P>x", ">M]", "|M|"])
def test_rejects_overlapping_sentinels(middle):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(middle=middle)
