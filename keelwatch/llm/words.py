"""Tokenize a batch of UTF-8 texts into words and track their offsets."""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keelwatch.llm.batches import Ragged

_UNCLASSIFIED = 255


class Words(NamedTuple):
    """All words in a batch. ``starts`` and ``ends`` are byte offsets into the batch."""

    strings: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray


class CharacterClassifier:
    """Maps characters to zero-based class IDs, caching the result of ``rule`` per character."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._ascii = bytes(rule(chr(code_point)) for code_point in range(128)) + bytes(
            128
        )
        self._others = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.uint8)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class ID of the character each byte belongs to. Requires valid UTF-8."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii_idx]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._others[code_points] == _UNCLASSIFIED]
        ):
            self._others[code_point] = self._rule(chr(code_point))
        classes[non_ascii_idx] = self._others[code_points][
            np.cumsum(is_character_start(encoded)) - 1
        ]
        return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, preserving byte offsets."""
    return Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds)


def find_words(texts: Ragged, word_mask: np.ndarray) -> Words:
    """Extract maximal runs of bytes selected by ``word_mask``, splitting at text boundaries."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[texts.bounds] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    strings = Ragged.from_lengths(texts.values[word_mask], ends - starts).to_binary()
    return Words(strings, starts, ends, np.searchsorted(starts, texts.bounds))


def byte_to_char_offsets(
    texts: Ragged, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert batch byte offsets to character offsets within the texts at ``text_indices``."""
    continuation_idx = np.flatnonzero(~is_character_start(texts.values))
    text_starts = texts.bounds[text_indices]
    extra_bytes = np.searchsorted(continuation_idx, byte_offsets) - np.searchsorted(
        continuation_idx, text_starts
    )
    return (byte_offsets - text_starts - extra_bytes).astype(np.int32)


def group_matches_by_text(
    texts: Ragged, text_indices: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group matches into one list of structs per text. They must be sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(texts.size + 1)).astype(np.int32)
    matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, matches)
