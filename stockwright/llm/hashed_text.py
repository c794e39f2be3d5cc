"""Feature hashing of texts into sparse vectors of words, word shapes and shape bigrams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from stockwright.llm.batches import Words, to_list_array, to_numpy

# A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol, keeping the rest.
WORD_SHAPE_PATTERNS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}


@dataclass(frozen=True)
class HashedTexts:
    """Sparse feature matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    row_count: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_count: int) -> Self:
        """Vectorize texts as sqrt(feature count / word count), so long and short texts have the same scale."""
        words = Words.of(texts)
        shapes = words.forms
        for pattern, symbol in WORD_SHAPE_PATTERNS.items():
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        shape_hashes = _hash_strings(shapes, seed=1)[words.form]
        word_hashes = _hash_strings(
            pc.utf8_trim(pc.utf8_lower(words.forms), ".,;:"), seed=2
        )[words.form]
        bigram_starts = np.flatnonzero(words.owner[1:] == words.owner[:-1])
        is_repeat = words.form[bigram_starts] == words.form[bigram_starts + 1]
        bigram_hashes = (
            shape_hashes[bigram_starts] * 8191
            + shape_hashes[bigram_starts + 1] * 127
            + is_repeat
        )

        row_ids = np.concatenate([words.owner, words.owner, words.owner[bigram_starts]])
        indices = (
            row_ids * bucket_count
            + np.concatenate([word_hashes, shape_hashes, bigram_hashes]) % bucket_count
        )
        indices, counts = np.unique(indices, return_counts=True)
        rows, buckets = np.divmod(indices, bucket_count)
        return cls(
            len(texts),
            rows,
            buckets.astype(np.int32),
            np.sqrt(counts / words.counts()[rows], dtype=np.float32),
        )

    @classmethod
    def from_lists(cls, buckets: pa.Array, values: pa.Array) -> Self:
        rows = np.repeat(np.arange(len(buckets)), to_numpy(buckets.value_lengths()))
        return cls(
            len(buckets), rows, to_numpy(buckets.flatten()), to_numpy(values.flatten())
        )

    def to_lists(self) -> dict[str, pa.Array]:
        lengths = np.bincount(self.rows, minlength=self.row_count)
        return {
            "buckets": to_list_array(self.buckets, lengths),
            "values": to_list_array(self.values, lengths),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, the weighted sum of each text's features."""
        return np.bincount(
            self.rows, self.values * weights[self.buckets], self.row_count
        )

    def transposed_times(
        self, row_weights: np.ndarray, bucket_count: int
    ) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum of each bucket's values across texts."""
        return np.bincount(
            self.buckets, self.values * row_weights[self.rows], bucket_count
        )


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.cast(pa.binary()).dictionary_encode()
    hashes = np.array(
        [xxh32_intdigest(value, seed) for value in to_numpy(encoded.dictionary)],
        np.int64,
    )
    return hashes[to_numpy(encoded.indices)]
