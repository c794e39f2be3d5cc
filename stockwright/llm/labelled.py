"""Size-limited sampling of labelled texts for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    crc32,
    get,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    split,
    transform,
    xxhash64,
)

from stockwright.llm.columns import let, text_or_empty
from stockwright.sources.workspace import materialize

SHINGLE_WORDS = 4


def is_held_out(key: str) -> Column:
    """Return whether the id is in the deterministic 20% holdout set reserved for model evaluation."""
    return crc32(col(key).cast("string").cast("binary")) % 5 == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, *, label: str, key: str, text: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by id hash, returning ``text``, ``label`` and ``digest``.

    Null labels and labels with no matching document are ignored. If an id has several labels, the highest is used.
    The sample is then deduplicated by text and label, with no other filtering.
    """
    texts = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    sampled_labels = (
        labels.select(col(key).alias("id"), col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    sample = texts.join(broadcast(sampled_labels), "id")
    return materialize(
        sample.groupBy(sha2("text", 256).alias("digest"), "label").agg(
            F.min("text").alias("text")
        )
    )


def min_shingle_hash(text: str) -> Column:
    """Return the text's minimum shingle hash, shared by most near-duplicates and some texts with a common passage."""

    def compute_min_hash(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - SHINGLE_WORDS, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *[get(words, start + i) for i in range(SHINGLE_WORDS)]
            ),
        )
        return array_min(hashes)

    return let(split(text, r"\s+"), compute_min_hash)
