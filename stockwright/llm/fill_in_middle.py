"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) for training left-to-right models to infill.

Each text is split at two points and its middle is moved to the end. Cut points are sampled as ranks among the text's
unit boundaries, and a learned :class:`RankIndex` over all boundaries maps them to offsets. The Python UDF returns only
three integers per text; Spark rearranges the text natively, without a shuffle.
"""

from dataclasses import astuple, dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from stockwright.llm.batches import (
    from_utf8_buffer,
    text_batch_slices,
    to_numpy,
    to_utf8_buffer,
)
from stockwright.llm.columns import text_or_empty, unique_column_name
from stockwright.llm.rank_index import RankIndex

UNITS = ("word", "character")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They may not overlap, so adjacent text cannot form another sentinel."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for (i, sentinel), (j, other) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or i != j and sentinel in other:
                raise ValueError(f"the sentinels {sentinel!r} and {other!r} overlap")


def fill_in_middle(
    docs: DataFrame,
    sentinels: Sentinels = Sentinels(),
    *,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "word",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
) -> DataFrame:
    """Add ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text, ``output``.

    About ``percent`` percent of the texts are split at unit boundaries. A unit is a code point, or a word with its
    leading whitespace (trailing whitespace is its own unit). Of the split texts, ``suffix_first_percent`` percent use
    the form ``spm`` (suffix, prefix, middle) and the others use ``psm``. The remaining texts are ``plain``: unchanged,
    with null lengths. Null and empty texts are always ``plain``, as are texts containing a sentinel, which could not
    be restored. Identical cut points produce an empty middle.

    Sampling depends only on ``seed`` and the id (null is treated as an empty id), so duplicate rows get identical
    results. Cuts can fall anywhere in a text of any length, using memory linear in that length. Empty input produces
    an empty result.
    """
    if unit not in UNITS or not (
        0 <= percent <= 100 and 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"unit must be one of {UNITS}, and both shares between 0 and 100 percent"
        )

    @arrow_udf("units long, prefix_chars long, middle_chars long")
    def find_cuts_udf(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        draw_pairs = np.column_stack([to_numpy(first_draw), to_numpy(second_draw)])
        lengths = np.hstack(
            [
                find_cuts(texts[rows], draw_pairs[rows], unit)
                for rows in text_batch_slices(texts)
            ]
        )
        return pa.StructArray.from_arrays(
            list(lengths), ["units", "prefix_chars", "middle_chars"]
        )

    text_col, hash_col, cuts_col = (
        unique_column_name(docs, name) for name in ("whole", "lot", "cuts")
    )
    draws = [
        conv(substring(hash_col, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    has_sentinel = reduce(
        or_, [col(text_col).contains(sentinel) for sentinel in astuple(sentinels)]
    )
    should_split = (draws[2] % 100 < percent) & (col(text_col) != "") & ~has_sentinel
    form = (
        when(~should_split, "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    prefix_chars = col(cuts_col)["prefix_chars"]
    middle_chars = col(cuts_col)["middle_chars"]
    prefix = lit(sentinels.prefix), left(text_col, prefix_chars)
    middle = lit(sentinels.middle), substr(text_col, prefix_chars + 1, middle_chars)
    suffix = lit(sentinels.suffix), substr(text_col, prefix_chars + middle_chars + 1)
    is_plain = col("form") == "plain"
    is_spm = col("form") == "spm"
    output_columns = {
        "units": col(cuts_col)["units"],
        "prefix_chars": when(~is_plain, prefix_chars),
        "middle_chars": when(~is_plain, middle_chars),
        "output": when(is_plain, col(text_col))
        .when(is_spm, concat(*suffix, *prefix, *middle))
        .otherwise(concat(*prefix, *suffix, *middle)),
    }
    seeded_key = concat_ws("", lit(f"{seed}:"), col(key).cast("string"))
    return (
        docs.withColumns(
            {text_col: text_or_empty(text), hash_col: sha2(seeded_key, 256)}
        )
        .withColumns({cuts_col: find_cuts_udf(text_col, *draws[:2]), "form": form})
        .withColumns(output_columns)
        .drop(text_col, hash_col, cuts_col)
    )


def restore_text(output: str, form: str, sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns from :func:`fill_in_middle`."""
    context, middle = (
        substring_index(output, sentinels.middle, side) for side in (1, -1)
    )

    def extract(start: str, stop: str) -> Column:
        return substring_index(substring_index(context, start, -1), stop, 1)

    text = concat(
        extract(sentinels.prefix, sentinels.suffix),
        middle,
        extract(sentinels.suffix, sentinels.prefix),
    )
    return when(col(form) == "plain", col(output)).otherwise(text)


def find_cuts(texts: pa.Array, draws: np.ndarray, unit: str) -> np.ndarray:
    """Return a (3, n) array of each text's unit count, and its prefix and middle lengths in code points.

    ``draws`` has two random integers per text, each selecting one of its boundaries, including both ends. The texts are
    contiguous in one buffer, so they share one index, and each text's last boundary is the next text's first.
    """
    data, offsets = to_utf8_buffer(texts)
    boundaries = _unit_boundaries(data, offsets, unit)
    index = RankIndex.fit(boundaries)
    start_ranks = np.searchsorted(boundaries, offsets)
    unit_counts = np.diff(start_ranks)
    cut_offsets = index.select(
        start_ranks[:-1, None] + np.sort(draws % (unit_counts[:, None] + 1))
    )
    segments = from_utf8_buffer(
        data, np.append(np.column_stack([offsets[:-1], cut_offsets]), offsets[-1])
    )
    prefix_chars, middle_chars, _ = to_numpy(pc.utf8_length(segments)).reshape(-1, 3).T
    return np.array([unit_counts, prefix_chars, middle_chars])


def _unit_boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the end offset of the last."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if unit == "word":
        is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
        is_boundary[1 : len(data)] = is_whitespace[1:] & ~is_whitespace[:-1]
    else:
        is_boundary[:-1] = data >> 6 != 0b10
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
