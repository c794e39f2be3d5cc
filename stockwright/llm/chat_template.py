"""Chat template with vectorized formatting of conversations into a single Arrow buffer."""

import re
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.batches import to_list_array, lengths_to_offsets, to_numpy

# Scatter in chunks to bound memory: the indices take eight bytes per byte copied.
BYTES_PER_SCATTER = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``turn_open``, role, ``header_close``, text and ``turn_close``.

    These markers and the ``reserved`` strings are escaped in roles and texts by inserting a backslash after their
    first character, in addition to any backslashes already there. All other text is preserved byte for byte.
    """

    turn_open: str = "<|turn|>"
    header_close: str = "<|text|>"
    turn_close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_close: bool = False

    def __post_init__(self):
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )
        if any(
            control.startswith(other) for control, other in permutations(controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    def escape(self, texts: pa.Array) -> pa.Array:
        for first_char, suffixes in self._control_patterns():
            texts = pc.replace_substring_regex(
                texts, rf"({first_char})(\\*(?:{suffixes}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: str) -> str:
        if "\\" in text:
            for first_char, suffixes in self._control_patterns():
                text = re.sub(rf"({first_char})\\(\\*(?:{suffixes}))", r"\1\2", text)
        return text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into its (role, text) pairs."""
        turns = (
            turn.removesuffix(self.turn_close)
            for turn in formatted.split(self.turn_open)[1:]
        )
        return [
            tuple(map(self.unescape, turn.split(self.header_close))) for turn in turns
        ]

    def assemble(self, conversations: pa.ListArray) -> tuple[pa.Array, pa.Array]:
        """Format lists of (``role``, ``text``) turns and return the texts with (``start``, ``end``) loss mask spans.

        Each turn has five segments. Prefix sums of their lengths give the output offsets, and each segment array is
        then scattered into one preallocated buffer without creating Python strings.
        """
        turns = conversations.flatten()
        turn_counts = to_numpy(conversations.value_lengths())
        roles, texts = (
            self.escape(turns.field(name).cast(pa.string()))
            for name in ("role", "text")
        )
        turn_opens, header_closes, turn_closes = (
            pa.repeat(marker, len(turns)) for marker in self._controls()[:3]
        )
        segments = [turn_opens, roles, header_closes, texts, turn_closes]
        segment_offsets = len(segments) * lengths_to_offsets(turn_counts)

        byte_offsets = lengths_to_offsets(
            np.column_stack([pc.binary_length(segment) for segment in segments]).ravel()
        )
        buffer = pa.allocate_buffer(byte_offsets[-1])
        for i, segment in enumerate(segments):
            _scatter(
                segment,
                byte_offsets[i : -1 : len(segments)],
                np.frombuffer(buffer, np.uint8),
            )
        offset_buffer = pa.array(byte_offsets[segment_offsets], pa.int32()).buffers()[1]
        formatted = pa.StringArray.from_buffers(
            len(conversations), offset_buffer, buffer
        )

        char_offsets = lengths_to_offsets(
            np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
        )
        conversation_starts = np.repeat(char_offsets[segment_offsets[:-1]], turn_counts)
        segment_ends = (
            char_offsets[1:].reshape(-1, len(segments)) - conversation_starts[:, None]
        )
        is_trained = to_numpy(
            pc.is_in(turns.field("role"), pa.array(self.trained_roles, pa.string()))
        )
        _, _, header_end, text_end, turn_end = segment_ends[is_trained].T.astype(
            np.int32
        )
        mask_end = turn_end if self.train_on_turn_close else text_end
        spans = pa.StructArray.from_arrays([header_end, mask_end], ["start", "end"])
        return formatted, to_list_array(
            spans,
            np.diff(lengths_to_offsets(is_trained)[lengths_to_offsets(turn_counts)]),
        )

    def _controls(self) -> tuple[str, ...]:
        return self.turn_open, self.header_close, self.turn_close, *self.reserved

    def _control_patterns(self) -> list[tuple[str, str]]:
        """Group control strings by first character and return a (first character, suffixes) regex pair per group."""
        controls = self._controls()
        return [
            (
                re.escape(char),
                "|".join(
                    re.escape(control[1:]) for control in controls if control[0] == char
                ),
            )
            for char in sorted({control[0] for control in controls})
        ]


def _scatter(
    strings: pa.StringArray, target_offsets: np.ndarray, target: np.ndarray
) -> None:
    """Copy each string's bytes into ``target`` at the corresponding offset."""
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    for start in range(offsets[0], offsets[-1], BYTES_PER_SCATTER):
        end = min(start + BYTES_PER_SCATTER, offsets[-1])
        shifts = np.repeat(
            target_offsets - offsets[:-1], np.diff(np.clip(offsets, start, end))
        )
        target[np.arange(start, end) + shifts] = np.frombuffer(data_buffer, np.uint8)[
            start:end
        ]
