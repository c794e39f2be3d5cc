"""Utilities for processing Arrow batches in size-bounded slices and splitting text into words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 * 2**20


def batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive row slices of about ``BATCH_BYTES``. A slice exceeds the limit by at most its last row."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Apply :func:`batch_slices` to the byte lengths of ``texts``, which must not contain nulls."""
    return batch_slices(to_numpy(pc.binary_length(texts)))


def to_numpy(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null ``texts``, and their offsets as in :func:`lengths_to_offsets`."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[large_strings.offset :][
        : len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 ``data`` and byte ``offsets`` without copying."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The whitespace-separated words of a text batch, in order, dictionary-encoded so each distinct word is analysed once."""

    text_count: int
    forms: pa.Array
    form: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
        return cls(
            len(texts),
            encoded.dictionary,
            to_numpy(encoded.indices),
            to_numpy(text_indices),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owner, minlength=self.text_count)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owner, word_values, self.text_count)
