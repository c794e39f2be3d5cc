"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), using built-in Spark functions.

Every k-gram of words is hashed, and the minimum of each ``window`` consecutive hashes is kept with its position.
Two texts that share ``window + k - 1`` consecutive words are guaranteed to share a selected hash, while a match of
fewer than ``k`` words never produces one. About ``2 / (window + 1)`` of the hashes are kept. No shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    bitwise_not,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from stockwright.llm.columns import let, long_array, text_or_empty, index_range

# Thai, kana and Han are written without spaces, so each of their characters counts as a word, as do emoji.
UNSPACED_SCRIPTS = r"\x{0E00}-\x{0E7F}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+|[{UNSPACED_SCRIPTS}\p{{So}}]"
)
STRETCH = 16
LOW_32_BITS_MASK = 2**32 - 1


def winnow(text: Column | str, *, k: int = 5, window: int = 8) -> Column:
    """Compute a text's fingerprint as an array of ``position`` (0-based k-gram start) and ``hash``, in position order.

    Case, punctuation and whitespace are ignored, but a text with no words is tokenized into non-whitespace characters.
    Ties for a window's minimum hash go to the rightmost. A text of fewer than ``k`` words is a single k-gram, and fewer
    than ``window`` hashes form a single window. Blank or null text has an empty fingerprint. Time and memory are linear
    in the text length.
    """
    if not (1 <= k < 64 and window >= 1):
        raise ValueError("k must be between 1 and 63, and a window must hold a hash")

    def widen_window(minima: Column, offset: Column) -> Column:
        return zip_with(
            minima, _skip(minima, offset), lambda left, right: least(left, right)
        )

    def select_min_hashes(hashes: Column) -> Column:
        # Compare hashes by their upper 32 bits. The lower 32 bits hold the inverted position as a tiebreaker.
        sort_keys = transform(
            hashes, lambda value, i: value.bitwiseOR(LOW_32_BITS_MASK).bitwiseXOR(i)
        )
        offsets = [
            min(2**power, window - 2**power)
            for power in range((window - 1).bit_length())
        ]
        minima = F.slice(
            aggregate(long_array(offsets), sort_keys, widen_window),
            1,
            _window_count(hashes, window),
        )
        positions = transform(
            array_distinct(minima),
            lambda key: bitwise_not(key).bitwiseAND(LOW_32_BITS_MASK),
        )
        return transform(
            positions,
            lambda i: struct(i.cast("int").alias("position"), hashes[i].alias("hash")),
        )

    return let(rolling_hashes(text, k), select_min_hashes)


def rolling_hashes(text: Column | str, k: int) -> Column:
    """Compute the cyclic polynomial rolling hash of every k-gram of words, in text order.

    Each hash is derived from the previous one: rotate by one bit, XOR out the outgoing word and XOR in the incoming
    one. Spark copies an array on every append, so the text is processed in short segments that advance in lockstep.
    """

    def hash_kgrams(token_hashes: Column, deltas: Column) -> Column:
        def advance(hashes: Column, inputs: Column, offset: Column) -> Column:
            return transform(
                hashes,
                lambda prev, i: _rotate_left(prev, 1).bitwiseXOR(
                    get(inputs, i * STRETCH + offset)
                ),
            )

        def append_step(steps: Column, offset: Column) -> Column:
            return concat(steps, array(advance(steps[offset], deltas, offset)))

        def to_text_order(steps: Column) -> Column:
            return flatten(
                transform(
                    steps[0], lambda _, i: transform(steps, lambda hashes: hashes[i])
                )
            )

        num_kgrams = _window_count(token_hashes, k)
        zeros = array_repeat(
            lit(0).cast("long"), ceil(num_kgrams / STRETCH).cast("int")
        )
        initial_offsets = index_range(least(size(token_hashes), lit(k)))
        initial_hashes = aggregate(
            initial_offsets,
            zeros,
            lambda acc, offset: advance(acc, token_hashes, offset),
        )
        return F.slice(
            aggregate(
                index_range(lit(STRETCH - 1)),
                array(initial_hashes),
                append_step,
                to_text_order,
            ),
            1,
            num_kgrams,
        )

    def hash_with_deltas(token_hashes: Column) -> Column:
        deltas = zip_with(
            token_hashes,
            _skip(token_hashes, lit(k)),
            lambda old, new: _rotate_left(old, k).bitwiseXOR(new),
        )
        return let(deltas, lambda bound_deltas: hash_kgrams(token_hashes, bound_deltas))

    words, chars = (
        regexp_extract_all(lower(text_or_empty(text)), lit(pattern), 0)
        for pattern in (WORD_PATTERN, r"\S")
    )
    tokens = let(
        words, lambda matches: when(size(matches) > 0, matches).otherwise(chars)
    )
    return let(transform(tokens, lambda token: xxhash64(token)), hash_with_deltas)


def fingerprint_documents(
    docs: DataFrame,
    *,
    text: str = "text",
    into: str = "fingerprint",
    k: int = 5,
    window: int = 8,
) -> DataFrame:
    """Add a :func:`winnow` fingerprint column. Duplicate rows get identical results, and empty input stays empty."""
    return docs.withColumn(into, winnow(text, k=k, window=window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity (0 to 1) of two fingerprints' hash sets. Two empty fingerprints score 1."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    similarity = try_divide(
        size(array_intersect(left_hashes, right_hashes)),
        size(array_union(left_hashes, right_hashes)),
    )
    return when(size(left) + size(right) == 0, 1.0).otherwise(similarity)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries, with the hash in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, " ")


def matching_positions(
    fingerprinted: DataFrame,
    pairs: DataFrame,
    *,
    key: str = "doc_id",
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Find the positions of matching passages for each ``left_id``, ``right_id`` document pair in ``pairs``.

    Returns one row per distinct pair and shared ``hash``, with its sorted ``left_positions`` and ``right_positions``.
    """
    entries = fingerprinted.select(col(key).alias("id"), inline(fingerprint))
    positions = entries.groupBy("id", "hash").agg(sort_array(collect_set("position")))
    return (
        pairs.select("left_id", "right_id")
        .distinct()
        .join(positions.toDF("left_id", "hash", "left_positions"), "left_id")
        .join(
            positions.toDF("right_id", "hash", "right_positions"), ["right_id", "hash"]
        )
        .select("left_id", "right_id", "hash", "left_positions", "right_positions")
    )


def _window_count(items: Column, window_size: int) -> Column:
    """Count the sliding windows over an array. A non-empty array shorter than ``window_size`` counts as one."""
    return greatest(size(items) - window_size + 1, least(size(items), lit(1)))


def _skip(items: Column, count: Column) -> Column:
    return F.slice(items, count.cast("int") + 1, size(items))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
