"""Column expression helpers shared across operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it per element in array functions."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is less than 1."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(array())


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in log2(n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    return let(
        values,
        lambda arr: aggregate(index_range(ceil(log2(size(arr) + 1))), arr, scan_step),
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs with one JVM call instead of one per element."""
    return from_json(lit(str([int(value) for value in values])), "array<long>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
