"""Replay working memory stays bounded regardless of Spark's input batch size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from stockwright.operators import replay


def test_large_batch_replay_uses_bounded_memory_and_preserves_totals():
    num_series = 10_000
    num_days = 730
    rng = np.random.default_rng(4)
    series = pa.ListArray.from_arrays(
        np.arange(num_series + 1) * num_days,
        rng.integers(9, size=num_series * num_days),
    )
    field_names = [
        "opening",
        "target",
        "ticks",
        "minimum",
        "lead_time",
        "first_review",
        "period",
    ]
    policy_params = pa.StructArray.from_arrays(
        list(rng.integers(1, 30, size=(len(field_names), num_series))), field_names
    )
    tracemalloc.start()
    try:
        totals = replay.periodic_review(series, policy_params)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < series.nbytes / 4
    assert totals.equals(replay.periodic_review.__wrapped__(series, policy_params))
