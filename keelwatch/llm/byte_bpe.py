"""A batch-oriented byte-level BPE tokenizer, loaded from a ``tokenizers`` file.

Byte-level BPE splits text into pre-tokens (roughly words with their leading space) and applies
merges to each one independently. This module vectorizes pre-tokenization over a batch. Merging and
character classification (letter, digit or whitespace) are delegated to the ``tokenizers`` library,
so the token ids match the library's exactly.
"""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from keelwatch.llm.batches import Ragged
from keelwatch.llm.words import CharacterClassifier, is_character_start

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LETTER, _DIGIT, _SYMBOL, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Limits for the per-worker cache of pre-token ids, which uses about 70 MB when full.
_CACHE_MAX_ENTRIES = 1 << 19
_CACHE_MAX_KEY_BYTES = 32

# Tokenizer files map printable bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + i for i, byte in enumerate(sorted({*range(256)} - _PRINTABLE_BYTES))
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}
_CODEPOINT_TABLE = np.array(
    [_BYTE_TO_CODEPOINT.get(byte, byte) for byte in range(256)], "<u2"
)

_TOKEN_ID = attrgetter("id")


class ByteBpe:
    """A tokenizer that can be broadcast. Each worker builds its lookup tables lazily."""

    def __init__(self, definition: str):
        self._definition = definition

    def __reduce__(self):
        return ByteBpe, (self._definition,)

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file, by default the standard one in ``$TOKENIZER_DIR``."""
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise ValueError(
                    f"give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
        definition = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(definition)):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves its input unchanged"
            )
        return cls(definition)

    @cached_property
    def vocabulary(self) -> Ragged:
        """The bytes of each token, indexed by token id."""
        vocab = json.loads(self._definition)["model"]["vocab"]
        tokens = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, token_id in vocab.items()
        }
        tokens.update(
            {token_id: token for token, token_id in self._added_tokens.items()}
        )
        ordered = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        return Ragged.from_binary(pa.array(ordered, pa.large_binary()))

    def pre_token_starts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of pre-token starts, with one entry per byte plus one for the batch end."""
        data, raw = texts.values, texts.values.tobytes()
        added_spans = self._added_token_spans(raw, texts.bounds)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.bounds] = True
        is_hard_boundary[[offset for span in added_spans for offset in span]] = True

        char_classes = self._kinds.of_bytes(data)
        is_class_change = char_classes[1:] != char_classes[:-1]
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= is_class_change

        # Split off the last character of a whitespace run. If it is a space, it prefixes the next word.
        last_whitespace = np.flatnonzero(
            is_class_change & (char_classes[:-1] == _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := ~is_character_start(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True

        contraction_spans = [match.span() for match in _CONTRACTION.finditer(raw)]
        begin, end = np.array(contraction_spans, np.int64).reshape(-1, 2).T
        is_contraction = (
            is_start[begin] & ~is_hard_boundary[begin + 1] & ~is_hard_boundary[end - 1]
        )
        is_start[begin[is_contraction] + 1] = False
        is_start[end[is_contraction]] = True

        for begin, end in added_spans:
            is_start[begin + 1 : end] = False
        return is_start

    def pre_tokens(self, texts: Ragged) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return all pre-tokens in the batch and each text's offsets into them."""
        boundaries = np.flatnonzero(self.pre_token_starts(texts))
        return Ragged(texts.values, boundaries).to_binary(), np.searchsorted(
            boundaries, texts.bounds
        )

    def merge(self, pre_tokens: pa.Array) -> Ragged:
        """Return the token ids of each pre-token, applying BPE merges once per distinct value."""
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            map(self._known.get, distinct), pa.large_binary(), size=len(distinct)
        )
        is_cache_miss = ids.is_null()
        ids = pc.replace_with_mask(
            ids,
            is_cache_miss,
            self._merge_new(dict_encoded.dictionary.filter(is_cache_miss)),
        )
        return Ragged.from_binary(ids.take(dict_encoded.indices), np.int32)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text to token ids."""
        pre_tokens, text_bounds = self.pre_tokens(texts)
        ids = self.merge(pre_tokens)
        return Ragged(ids.values, ids.bounds[text_bounds])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to bytes, skipping out-of-vocabulary ids."""
        in_vocab = (ids.values >= 0) & (ids.values < self.vocabulary.size)
        tokens = self.vocabulary.take(ids.values[in_vocab])
        valid_ids = Ragged.from_lengths(
            ids.values[in_vocab], Ragged(in_vocab, ids.bounds).sums()
        )
        return Ragged(tokens.values, tokens.bounds[valid_ids.bounds])

    def _merge_new(self, pre_tokens: pa.Array) -> pa.LargeBinaryArray:
        """Encode uncached pre-tokens to packed ids and cache the results, up to the cache limits."""
        pre_token_bytes = Ragged.from_binary(pre_tokens)
        tokenize = self._model.tokenize
        mapped_text = (
            _CODEPOINT_TABLE[pre_token_bytes.values].tobytes().decode("utf-16-le")
        )
        ids, bounds = [], [0]
        for start, end in pairwise(pre_token_bytes.bounds.tolist()):
            ids += map(_TOKEN_ID, tokenize(mapped_text[start:end]))
            bounds.append(len(ids))
        packed = Ragged(np.array(ids, np.int32), np.array(bounds)).to_binary()

        to_cache = np.flatnonzero(pre_token_bytes.lengths <= _CACHE_MAX_KEY_BYTES)[
            : _CACHE_MAX_ENTRIES - len(self._known)
        ]
        keys, values = (
            array.take(to_cache).to_numpy(zero_copy_only=False)
            for array in (pre_tokens, packed)
        )
        self._known.update(zip(keys, values))
        return packed

    def _added_token_spans(
        self, raw: bytes, bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        present_tokens = sorted(
            (token for token in self._added_tokens if token in raw), key=len
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, reversed(present_tokens))))
        text_spans = pairwise(bounds.tolist())
        return [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(raw, start, end)
        ]

    @cached_property
    def _known(self) -> dict[bytes, bytes]:
        return {
            token: np.int32(token_id).tobytes()
            for token, token_id in self._added_tokens.items()
        }

    @cached_property
    def _model(self) -> BPE:
        model = json.loads(self._definition)["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        ignore_merges = model.get("ignore_merges", False)
        return BPE(
            model["vocab"], merges, cache_capacity=0, ignore_merges=ignore_merges
        )

    @cached_property
    def _added_tokens(self) -> dict[bytes, int]:
        added_tokens = json.loads(self._definition)["added_tokens"]
        return {token["content"].encode(): token["id"] for token in added_tokens}

    @cached_property
    def _kinds(self) -> CharacterClassifier:
        pre_tokenizer = ByteLevel(add_prefix_space=False)

        def classify_character(character: str) -> int:
            for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SYMBOL, "!")):
                if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
                    return char_class
            return _SPACE

        return CharacterClassifier(classify_character)


def ids_type(packed: bool) -> str:
    """Return the Spark SQL type of the output of ``ids_array``."""
    return "binary" if packed else "array<int>"


def ids_array(ids: Ragged, packed: bool) -> pa.Array:
    """Convert token ids to Arrow lists, or to little-endian int32 binary values if ``packed``."""
    if not packed:
        return ids.to_lists()
    return (
        Ragged(ids.values.astype("<i4", copy=False), ids.bounds)
        .to_binary()
        .cast(pa.binary())
    )


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name]
            for token in definition["added_tokens"]
            for name in token_options
        )
        and all(chr(codepoint) in model["vocab"] for codepoint in _CODEPOINT_TABLE)
    )
