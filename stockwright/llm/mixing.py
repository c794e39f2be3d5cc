"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source upsampled to 2.4 times its word count gets two copies of every document, and a third with probability 0.4.
Independent Bernoulli sampling would miss the target due to variance. The cube method instead moves the inclusion
probabilities to 0 or 1 along directions that preserve the source's expected word and document counts, until at most
two documents per source are undecided. Only these are rounded.

The same flight phase handles documents of every size, largest first. It runs on the whole source with smaller
documents aggregated into size buckets, then within blocks of those documents, and finally on the undecided remainder.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stockwright.functions.measures import sums
from stockwright.llm.columns import text_or_empty, unique_column_name, index_range
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.operators.ranking import rank_rows
from stockwright.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A probability within this distance of 0 or 1 is treated as decided.
TOLERANCE = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class LandingLimits:
    """Error tolerance and retry limit for flights that end on a document too large for its source to balance.

    If rounding that document would miss the target by a relative error above ``tolerance``, the flight phase is
    retried, up to ``attempts`` times in total, and the closest result is used. The second half of the attempts
    balances word counts only. Retrying prioritises the target over that document's inclusion probability; a single
    attempt preserves all inclusion probabilities.
    """

    tolerance: float = 0.005
    attempts: int = 24

    def __post_init__(self):
        if self.tolerance < 0 or self.attempts < 1:
            raise ValueError(
                "the tolerance must not be negative, and a source needs one attempt"
            )

    def approach(
        self,
        probs: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
        target: float,
        rng: random.Random,
    ) -> np.ndarray:
        """Return the first flight result within tolerance, else the best. Arguments follow :func:`run_flight_phase`."""
        results = []
        for attempt in range(self.attempts):
            new_probs = probs.copy()
            undecided = run_flight_phase(
                new_probs,
                sizes,
                rng,
                counts,
                keep_documents=2 * attempt < self.attempts,
            )
            to_round = undecided[np.logical_and.accumulate(counts[undecided] == 1)]
            results.append(
                (
                    abs(
                        (
                            run_landing_phase(new_probs[to_round], sizes[to_round])
                            - new_probs[to_round]
                        )
                        @ sizes[to_round]
                    ),
                    attempt,
                    new_probs,
                )
            )
            if results[-1][0] <= self.tolerance * target:
                break
        return min(results)[-1]


def word_count(text: Column | str) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 1024,
    landing: LandingLimits = LandingLimits(),
) -> DataFrame:
    """Return a sampling plan with each document's id, source, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list assigned cyclically to the
    sources in code point order, nulls last. A budget of ``share`` times the total size is allocated by weight.
    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.

    ``size`` defaults to the word count of ``text``; null and negative sizes count as 0. A null source is treated as
    a separate source, and sources of zero size are not sampled. Rows with the same id and source count as one
    document, with their sizes summed. Empty input yields an empty plan. Sampling is deterministic given the data
    and ``seed``, and a task holds about ``block_rows`` documents at a time regardless of source size. Documents of
    equal size are ordered by a hash of their ids to avoid bias.
    """
    if share < 0 or max_repeats < 1 or block_rows < 4:
        raise ValueError(
            "share must not be negative, max_repeats at least 1 and block_rows at least 4"
        )
    doc_size = greatest(
        word_count("text") if size is None else size.cast("long"), lit(0)
    )
    sizes_df = docs.select(
        col(key).alias("id"), _stratum(source).alias("stratum"), doc_size.alias("size")
    )
    units_df = materialize(
        sizes_df.groupBy("id", "stratum").agg(F.sum("size").alias("size"))
    )
    totals_df = units_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources_df = _with_targets(
        materialize(_with_weights(totals_df, weights)), share, max_repeats
    )

    doc_hash = xxhash64("id", "stratum", lit(seed))
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    num_blocks = ceil(col("documents") / block_rows)
    sampling_cols = {
        "lot": doc_hash,
        "copies": expected_copies,
        "blocks": num_blocks,
        "block": pmod(doc_hash, num_blocks),
        "documents": lit(1),
    }
    pending_df = lookup_join(
        units_df, sources_df.drop("weight"), "stratum"
    ).withColumns(sampling_cols)
    decided_df = _run_block_flights(
        _run_source_flights(materialize(pending_df), block_rows, landing),
        block_rows,
        landing,
    )
    key_cols = col("id").alias(key), col("stratum.source").alias(source)
    return decided_df.select(
        *key_cols, "size", "source_size", "target", col("copies").cast("int")
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Replicate each row of ``docs`` by its number of copies in ``plan``, preserving the input columns."""
    join_key = unique_column_name(docs, "unit")
    copies_col = unique_column_name(docs, "copies")
    key_struct = struct(col(key).alias("id"), _stratum(source).alias("stratum"))
    copies_df = plan.where("copies > 0").select(
        key_struct.alias(join_key), col("copies").alias(copies_col)
    )
    # The plan has one row per document, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    joined_df = docs.withColumn(join_key, key_struct).join(
        copies_df.hint("shuffle_hash"), join_key
    )
    return joined_df.withColumn(copies_col, explode(index_range(col(copies_col)))).drop(
        join_key, copies_col
    )


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: random.Random,
    counts: np.ndarray | None = None,
    *,
    keep_documents: bool = True,
) -> np.ndarray:
    """Move ``probs`` to 0 or 1 in place while the balancing constraints allow, and return the undecided indices.

    ``sizes`` must be sorted in descending order. Each step moves along the null space of the constraints until a
    probability reaches 0 or 1, with the sign chosen randomly so that expected values are preserved. Steps pivot on
    the largest undecided document, so only small ones are left to round. An entry may aggregate ``counts`` documents
    at their mean size. Such an entry balances earlier entries, and the flight stops when it would become the pivot.
    """
    counts = np.ones(len(sizes)) if counts is None else counts
    while (
        len(undecided := np.flatnonzero(_is_undecided(probs))) > 1 + keep_documents
        and counts[undecided[0]] == 1
    ):
        active_probs = probs[undecided]
        direction = _null_direction(
            active_probs, sizes[undecided], counts[undecided], keep_documents
        )
        is_increasing = direction > 0
        forward_step = 1 / (direction / (is_increasing - active_probs)).max()
        backward_step = 1 / (direction / (active_probs - ~is_increasing)).max()
        forward_prob = backward_step / (forward_step + backward_step)
        probs[undecided] += direction * (
            forward_step if rng.random() < forward_prob else -backward_step
        )
    return undecided


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> tuple[int, ...]:
    """Round the remaining probabilities to minimise word count error, breaking ties by document count error."""
    roundings = product((0, 1), repeat=len(probs))
    return min(
        roundings,
        key=lambda rounded: (
            abs((rounded - probs) @ sizes),
            abs((rounded - probs).sum()),
        ),
    )


def _is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > TOLERANCE) & (probs < 1 - TOLERANCE)


def _null_direction(
    probs: np.ndarray, sizes: np.ndarray, counts: np.ndarray, keep_documents: bool
) -> np.ndarray:
    """Return a null-space direction that raises ``probs[0]`` and least perturbs the rest, especially near 0 or 1."""
    if sizes[1] == (sizes[-1] if keep_documents else 0):
        # The other entries cannot offset a change to the first, so only rebalance among them.
        return np.pad([0.0, 1.0, -1.0], (0, len(sizes)))[: len(sizes)] / counts
    variances = probs[1:] * (1 - probs[1:])
    variances /= variances @ counts[1:]
    weights = variances * counts[1:]
    if not keep_documents:
        return np.concatenate([[1.0], -variances * sizes[0] / (weights @ sizes[1:])])
    deviations = sizes - weights @ sizes[1:]
    return np.concatenate(
        [
            [1.0],
            -variances
            * (
                1
                + deviations[0] * deviations[1:] / (weights @ np.square(deviations[1:]))
            ),
        ]
    )


def _stratum(source: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return struct(col(source).alias("source"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < np.inf for weight in values):
        raise ValueError("weights must be given, finite and not negative")
    source_name = col("stratum.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source_name.eqNullSafe(source), weight)
            for source, weight in zip(weights, values)
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_df = rank_rows(
        sources_df.withColumn("is_named", source_name.isNotNull()),
        "is_named",
        [source_name],
    )
    return ranked_df.select(
        *sources_df.columns,
        lit(values)[(col("position") - 1) % len(values)].alias("weight"),
    )


def _with_targets(sources_df: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until uncapped sources cover the shortfall."""
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * size_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))).cast("double"),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(capacity, weight * size_per_weight)
            )
        size_per_weight = (share * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _run_source_flights(
    pending_df: DataFrame, block_rows: int, landing: LandingLimits
) -> DataFrame:
    """Run one flight phase per source to decide its largest documents and adjust the expected copies of the rest.

    Documents are bucketed by size in powers of two. The largest-size buckets contribute one entry per document while
    they fit in a block, and each remaining bucket (at most 64) is aggregated into one entry. As a result, no
    remaining document has more than about 2 / ``block_rows`` of its source's words.
    """
    bucket_keys = ["stratum", "bits"]
    bucketed_df = pending_df.withColumn("bits", ceil(log2(col("size") + 1)))
    source_aggs = [F.max(name).alias(name) for name in ("copies", "target")]
    fits_in_block = (
        F.sum("documents").over(Window.partitionBy("stratum").orderBy(desc("bits")))
        <= block_rows
    )
    bucket_totals_df = materialize(
        bucketed_df.groupBy(*bucket_keys)
        .agg(*sums("size", "documents"), *source_aggs)
        .withColumn("fits", fits_in_block)
    )
    entries_df = union_by_name(
        [
            lookup_join(
                bucketed_df, bucket_totals_df.where("fits"), bucket_keys, "left_semi"
            ),
            bucket_totals_df.where("NOT fits").drop("fits"),
        ]
    )

    def run_source_flight(source_entries: pa.Table) -> pa.Table:
        return _run_flight_on_entries(source_entries, landing, lands=False)

    updated_df = materialize(
        entries_df.groupBy("stratum").applyInArrow(run_source_flight, entries_df.schema)
    )
    small_docs_df = lookup_join(
        bucketed_df.drop("copies"),
        updated_df.where("lot IS NULL").select(*bucket_keys, "copies"),
        bucket_keys,
    )
    return union_by_name([updated_df.where("lot IS NOT NULL"), small_docs_df]).drop(
        "bits"
    )


def _run_block_flights(
    df: DataFrame, block_rows: int, landing: LandingLimits
) -> DataFrame:
    """Run the flight phase per block, merging undecided rows until each source has one block for the landing phase."""

    def run_block_flight(block: pa.Table) -> pa.Table:
        is_last = block["blocks"][0].as_py() == 1
        return _run_flight_on_entries(
            block, landing if is_last else LandingLimits(attempts=1), lands=is_last
        )

    is_decided = col("copies") == floor("copies")
    merge_factor = block_rows // 2
    merged_block_cols = {
        "block": floor(col("block") / merge_factor),
        "blocks": ceil(col("blocks") / merge_factor),
    }
    decided_dfs = [df.where(is_decided)]
    while not (pending_df := df.where(~is_decided)).isEmpty():
        updated_df = pending_df.groupBy("stratum", "block").applyInArrow(
            run_block_flight, pending_df.schema
        )
        df = materialize(updated_df.withColumns(merged_block_cols))
        decided_dfs.append(df.where(is_decided))
    return union_by_name(decided_dfs)


def _run_flight_on_entries(
    entries: pa.Table, landing: LandingLimits, *, lands: bool
) -> pa.Table:
    """Update expected ``copies`` with one flight phase. Each entry has a ``documents`` count and a total ``size``."""
    counts = entries["documents"].to_numpy().astype(float)
    hashes = entries["lot"].fill_null(0).to_numpy()
    sizes = entries["size"].to_numpy() / counts
    order = np.lexsort((hashes, -sizes))
    entries, sizes = entries.take(order), sizes[order]
    probs, base_copies = np.modf(entries["copies"].to_numpy())
    rng = random.Random(hashes[order].tobytes())
    probs = landing.approach(
        probs, sizes, counts[order], entries["target"][0].as_py(), rng
    )
    is_undecided = _is_undecided(probs)
    extra_copies = np.round(probs)
    extra_copies[is_undecided] = (
        run_landing_phase(probs[is_undecided], sizes[is_undecided])
        if lands
        else probs[is_undecided]
    )
    return entries.set_column(
        entries.schema.get_field_index("copies"),
        "copies",
        pa.array(base_copies + extra_copies),
    )
