"""Split text into the pre-tokens that byte-level BPE encodes independently.

Letter and digit classes depend on the regex engine's Unicode version. Token ids must match those the model was
trained on, so tiktoken's classification takes precedence wherever it differs from that of ``regex``.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
import tiktoken

# The published pre-tokenization pattern of the GPT-2 family of vocabularies.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VERSION_DEPENDENT_CLASSES = (r"\p{L}", r"\p{N}")


@dataclass(frozen=True)
class PreTokenizer:
    """Falls back to slow, explicit character classes (``spelled_out``) only for texts that match ``disputed``."""

    disputed: regex.Pattern
    spelled_out: regex.Pattern

    def split(self, text: str) -> list[str]:
        """Split the text into pre-tokens that concatenate back to the original."""
        pattern = (
            PRE_TOKEN_PATTERN
            if text.isascii() or not self.disputed.search(text)
            else self.spelled_out
        )
        return pattern.findall(text, concurrent=False)


@cache
def pre_tokenizer() -> PreTokenizer:
    """Build and cache a pre-tokenizer by comparing how ``regex`` and tiktoken classify every character."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    mismatches = set()
    explicit_pattern = PRE_TOKEN_PATTERN.pattern
    for char_class in VERSION_DEPENDENT_CLASSES:
        # tiktoken skips text that its pattern does not match, so the output contains only members of the class.
        probe = tiktoken.Encoding(
            "members", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        members = set(bytes(probe.encode_ordinary(characters)).decode())
        mismatches |= members.symmetric_difference(
            regex.findall(char_class, characters)
        )
        explicit_pattern = explicit_pattern.replace(
            char_class, _build_character_class(members)
        )
    # Prefilter with one wide range to reject most characters before checking the many narrow ranges.
    mismatch_pattern = (
        f"[{min(mismatches)}-{max(mismatches)}](?<={_build_character_class(mismatches)})"
        if mismatches
        else "(?!)"
    )
    return PreTokenizer(
        regex.compile(mismatch_pattern), regex.compile(explicit_pattern, regex.VERSION1)
    )


def _build_character_class(characters: set[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"
