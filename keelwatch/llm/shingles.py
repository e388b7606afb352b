"""Convert texts to sets of word n-grams, sorted rarest first.

Each n-gram is encoded as a 64-bit key. The low 52 bits are a hash of its words. The high bits encode
the frequency of its rarest word, then the combined frequency of all its words. An n-gram cannot be
more frequent than its rarest word, so sorting the keys puts n-grams with low document frequency
first, without the corpus-wide shuffle needed to count the n-grams themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import Ragged, prepare_workers, expand_ranges, valid_text
from keelwatch.llm.words import ascii_lower, find_words

_WORD_BUCKETS = 1 << 19
_HASH_BITS = 52
_SUM_BITS = 7
_MAX_LEVEL = 31
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingler:
    """Builds sets of ``length``-word n-grams. ``levels`` holds each word bucket's log frequency."""

    length: int
    levels: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, length: int) -> "Shingler":
        """Estimate corpus word frequencies using a fixed number of hash buckets."""
        prepare_workers(docs.sparkSession)
        partial_counts = docs.select(valid_text()).mapInArrow(
            _count_words, "bucket int, n bigint"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = totals["n"].to_numpy()
        levels = np.zeros(_WORD_BUCKETS, np.uint8)
        if len(counts):
            log_frequencies = 2 * np.log2(counts / counts.min())
            levels[totals["bucket"].to_numpy()] = np.minimum(
                log_frequencies, _MAX_LEVEL
            )
        return cls(length, levels)

    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's sorted distinct keys. A text with too few words forms one n-gram."""
        words = _hash_words(texts)
        # Padding after each text stops n-grams from crossing text boundaries and fills short texts.
        padding = self.length - 1
        text_starts = words.bounds[:-1] + padding * np.arange(texts.size)
        positions = expand_ranges(text_starts, words.lengths)
        hashes = np.zeros(len(positions) + padding * (texts.size + 1), np.uint64)
        levels = np.full(len(hashes), _MAX_LEVEL, np.uint16)
        hashes[positions], levels[positions] = (
            words.values,
            self.levels[_buckets(words.values)],
        )

        count = len(hashes) - padding
        keys = np.zeros(count, np.uint64)
        min_level = levels[:count]
        level_sum = 0
        for offset in range(self.length):
            keys = (
                keys ^ keys >> 29 ^ hashes[offset : offset + count]
            ) * _HASH_MULTIPLIER
            min_level = np.minimum(min_level, levels[offset : offset + count])
            level_sum = level_sum + levels[offset : offset + count]
        frequency_bits = min_level << _SUM_BITS | level_sum * 4 // self.length
        keys = frequency_bits.astype(np.uint64) << _HASH_BITS | keys >> (
            64 - _HASH_BITS
        )

        sizes = np.maximum(words.lengths - padding, words.lengths > 0)
        return _sorted_distinct(
            Ragged.from_lengths(keys[expand_ranges(text_starts, sizes)], sizes)
        )


def _hash_words(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    lowered = ascii_lower(texts)
    data = lowered.values
    words = find_words(
        lowered, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    encoded = words.strings.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return Ragged(hashes[encoded.indices.to_numpy()], words.text_bounds)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WORD_BUCKETS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_WORD_BUCKETS, np.int64)
    for batch in batches:
        hashes = _hash_words(Ragged.from_binary(batch.column(0))).values
        counts += np.bincount(_buckets(hashes), minlength=_WORD_BUCKETS)
    used_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": used_buckets.astype(np.int32), "n": counts[used_buckets]}
    )


def _sorted_distinct(keys: Ragged) -> Ragged:
    for i in range(keys.size):
        keys.at(i).sort()
    is_first = np.ones(len(keys.values) + 1, bool)
    is_first[1:-1] = keys.values[1:] != keys.values[:-1]
    is_first[keys.bounds] = True
    return Ragged.from_lengths(
        keys.values[is_first[:-1]], Ragged(is_first[:-1], keys.bounds).sums()
    )
