"""BPE-encode and decode documents, reusing the token ids of chunks shared between documents.

Texts are split by content-defined chunking with a rolling hash, so a passage is split the same way
wherever it appears. Chunks shared by several documents are encoded once per corpus. A chunk
boundary can fall inside a word, so the tokens around it are re-encoded, out to the nearest
pre-token boundaries on which the chunk and the full text agree. BPE merges never cross a pre-token
boundary, so the result is identical to encoding the full text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import (
    Ragged,
    prepare_workers,
    expand_ranges,
    valid_text,
    with_text_results,
)
from keelwatch.llm.byte_bpe import ByteBpe, ids_array, ids_type
from keelwatch.llm.words import is_character_start, group_matches_by_text
from keelwatch.session import materialize

DICTIONARY_BYTES = 32 * 1024 * 1024

# Gear hash over a 16-byte window. About 1 offset in 256 is a boundary, subject to a minimum spacing.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_HASH_WINDOW = 16
_BOUNDARY_THRESHOLD = 1 << 8
_MIN_CHUNK_BYTES = 32

# Bucket equally frequent chunks by hash so that a subset can fill the remaining dictionary space.
_HASH_BUCKETS = 64
_ENTRY_BYTES = 24


class ChunkDictionary(NamedTuple):
    """Shared chunks and their token ids, sorted by chunk hash."""

    hashes: np.ndarray
    chunks: Ragged
    ids: Ragged

    def find(self, chunks: Ragged) -> np.ndarray:
        """Return each chunk's entry index, or -1. Compares bytes to rule out hash collisions."""
        entry_indices = _find_sorted_indices(self.hashes, _hash_chunks(chunks))
        hits = np.flatnonzero(entry_indices >= 0)
        stored_chunks = (
            self.chunks.to_binary()
            .take(entry_indices[hits])
            .to_numpy(zero_copy_only=False)
        )
        query_chunks = chunks.to_binary().take(hits).to_numpy(zero_copy_only=False)
        entry_indices[hits[stored_chunks != query_chunks]] = -1
        return entry_indices


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    dictionary: ChunkDictionary | None = None,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``reused_bytes`` (bytes found in the dictionary).

    The ids match those of the ``tokenizers`` library without BOS or EOS tokens. They do not depend
    on ``dictionary``, which defaults to ``build_chunk_dictionary`` over the same documents. They
    are returned as a list, or as little-endian int32 binary if ``packed``. ``decode_again`` also
    adds the round-tripped text as ``decoded``, without a second Python UDF call.

    Null and empty texts produce no ids, and long texts are never truncated. Duplicate rows are
    preserved, empty input gives empty output, and existing columns of the same names are replaced.
    """
    if dictionary is None:
        dictionary = build_chunk_dictionary(docs, tokenizer)
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, dictionary))

    def encode_batch(texts: Ragged) -> tuple:
        worker_tokenizer, worker_dictionary = broadcast_state.value
        ids, reused_bytes = _encode(texts, worker_tokenizer, worker_dictionary)
        columns = [ids_array(ids, packed), reused_bytes]
        if decode_again:
            columns.append(worker_tokenizer.decode(ids).to_binary().cast(pa.string()))
        return tuple(columns)

    schema = f"token_ids {ids_type(packed)}, reused_bytes bigint"
    return with_text_results(
        docs, f"{schema}, decoded string" if decode_again else schema, encode_batch
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add or replace ``text`` by decoding the ``token_ids`` list, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    broadcast_tokenizer = encoded_docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        sequences = Ragged.from_lengths(ids.flatten().fill_null(-1).to_numpy(), lengths)
        return broadcast_tokenizer.value.decode(sequences).to_binary().cast(pa.binary())

    prepare_workers(encoded_docs.sparkSession)
    return encoded_docs.withColumn(
        "text", F.make_valid_utf8(decode_batch("token_ids").cast("string"))
    )


def build_chunk_dictionary(
    docs: DataFrame, tokenizer: ByteBpe, max_bytes: int = DICTIONARY_BYTES
) -> ChunkDictionary:
    """Build a dictionary of chunks that occur in two or more documents, encoding each once.

    All chunks are counted, but only their hashes are shuffled. The most frequent are kept, up to
    ``max_bytes`` of text. With at most one id per byte, the dictionary never exceeds five times
    that size. Other chunks are encoded where they occur, which is cheaper than shuffling them.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_hashes = sc.broadcast(_select_top_chunk_hashes(docs, max_bytes))
    broadcast_tokenizer = sc.broadcast(tokenizer)

    def emit_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(broadcast_hashes.value) + 1, bool)
        seen[-1] = True
        for batch in batches:
            chunks, _ = split_into_chunks(Ragged.from_binary(batch.column(0)))
            hashes = _hash_chunks(chunks)
            entry_indices, first_indices = np.unique(
                _find_sorted_indices(broadcast_hashes.value, hashes), return_index=True
            )
            new_indices = first_indices[~seen[entry_indices]]
            seen[entry_indices] = True
            texts = chunks.to_binary().take(new_indices).cast(pa.string())
            yield pa.record_batch({"hash": hashes[new_indices], "text": texts})

    chunk_texts = docs.select(valid_text()).mapInArrow(
        emit_first_occurrences, "hash bigint, text string"
    )
    encoded_chunks = with_text_results(
        chunk_texts.distinct(),
        "token_ids array<int>",
        lambda texts: (broadcast_tokenizer.value.encode(texts).to_lists(),),
    )
    table = encoded_chunks.toArrow().sort_by("hash")
    ids, bounds = Ragged.from_lists(table["token_ids"])
    return ChunkDictionary(
        table["hash"].to_numpy(),
        Ragged.from_binary(table["text"].combine_chunks()),
        Ragged(ids.astype(np.min_scalar_type(tokenizer.vocabulary.size)), bounds),
    )


def split_into_chunks(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return all chunks in the batch and each text's offsets into them. Never splits a character."""
    rolling_hash = _GEAR_TABLE[texts.values]
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash < _BOUNDARY_THRESHOLD)
    candidates = candidates[is_character_start(texts.values[candidates])]
    text_start = texts.bounds[np.searchsorted(texts.bounds, candidates, "right") - 1]
    has_full_window = candidates - text_start >= _HASH_WINDOW
    candidates = candidates[has_full_window]
    text_start = text_start[has_full_window]
    gaps = np.minimum(np.diff(candidates, prepend=0), candidates - text_start)
    boundaries = np.union1d(candidates[gaps >= _MIN_CHUNK_BYTES], texts.bounds)
    return Ragged(texts.values, boundaries), np.searchsorted(boundaries, texts.bounds)


def _select_top_chunk_hashes(docs: DataFrame, max_bytes: int) -> np.ndarray:
    """Return the sorted hashes of the most frequent shared chunks that fit in ``max_bytes``."""
    doc_chunks = with_text_results(
        docs.select("text"),
        "chunks array<struct<hash bigint, bytes int>>",
        _distinct_chunks,
    )
    chunk_counts = (
        doc_chunks.select(F.inline_outer("chunks")).groupBy("hash", "bytes").count()
    )
    priority = F.col("count") * _HASH_BUCKETS + F.pmod("hash", F.lit(_HASH_BUCKETS))
    shared_chunks = chunk_counts.filter(F.col("count") > 1).select(
        "hash", "bytes", priority.alias("level")
    )
    shared_chunks = materialize(shared_chunks).dropna()

    bucket_sizes = (
        shared_chunks.groupBy("level")
        .agg(F.sum(F.col("bytes") + _ENTRY_BYTES))
        .collect()
    )
    remaining_bytes, cutoff = max_bytes, 0
    for priority, size in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) < 0:
            cutoff = priority
            break
    selected = shared_chunks.filter(F.col("level") > cutoff).select("hash").toArrow()
    return np.unique(selected["hash"].to_numpy())


def _distinct_chunks(texts: Ragged) -> tuple[pa.ListArray]:
    chunks, text_bounds = split_into_chunks(texts)
    hashes = _hash_chunks(chunks)
    text_indices = Ragged(hashes, text_bounds).owners
    _, first_indices = np.unique(
        np.column_stack([text_indices, hashes]), axis=0, return_index=True
    )
    sizes = chunks.lengths[first_indices].astype(np.int32)
    return (
        group_matches_by_text(
            texts, text_indices[first_indices], hash=hashes[first_indices], bytes=sizes
        ),
    )


def _encode(texts: Ragged, tokenizer: ByteBpe, dictionary: ChunkDictionary) -> tuple:
    """Scatter each chunk's token ids to their byte offsets, then re-encode at chunk boundaries."""
    chunks, text_bounds = split_into_chunks(texts)
    entry_indices = dictionary.find(chunks)
    hits = np.flatnonzero(entry_indices >= 0)
    misses = np.flatnonzero(entry_indices < 0)
    id_by_offset = np.full(len(texts.values), -1, np.int32)
    _scatter_ids(
        id_by_offset,
        dictionary.ids.take(entry_indices[hits]),
        chunks.bounds[hits],
        tokenizer,
    )
    _scatter_ids(
        id_by_offset,
        tokenizer.encode(chunks.take(misses)),
        chunks.bounds[misses],
        tokenizer,
    )
    _repair_chunk_boundaries(id_by_offset, texts, chunks, tokenizer)

    token_starts = np.flatnonzero(id_by_offset >= 0)
    ids = Ragged(
        id_by_offset[token_starts], np.searchsorted(token_starts, texts.bounds)
    )
    return ids, Ragged(chunks.lengths * (entry_indices >= 0), text_bounds).sums()


def _repair_chunk_boundaries(
    id_by_offset: np.ndarray, texts: Ragged, chunks: Ragged, tokenizer: ByteBpe
) -> None:
    """Re-encode pre-tokens whose boundaries differ between the full texts and their chunks."""
    is_start_in_text = tokenizer.pre_token_starts(texts)
    is_start_in_chunk = tokenizer.pre_token_starts(chunks)
    pre_tokens = Ragged(texts.values, np.flatnonzero(is_start_in_text))
    mismatches = np.flatnonzero(is_start_in_text != is_start_in_chunk)
    adjacent_offsets = np.concatenate([mismatches - 1, mismatches])
    affected_indices = np.unique(
        np.searchsorted(pre_tokens.bounds, adjacent_offsets, "right") - 1
    )
    starts = pre_tokens.bounds[affected_indices]
    ends = pre_tokens.bounds[affected_indices + 1]
    id_by_offset[expand_ranges(starts, ends - starts)] = -1
    _scatter_ids(
        id_by_offset,
        tokenizer.merge(pre_tokens.to_binary().take(affected_indices)),
        starts,
        tokenizer,
    )


def _scatter_ids(
    id_by_offset: np.ndarray, ids: Ragged, starts: np.ndarray, tokenizer: ByteBpe
) -> None:
    """Write token ids into ``id_by_offset``, given each sequence's byte offset in ``starts``."""
    token_offsets = np.concatenate(
        [[0], np.cumsum(tokenizer.vocabulary.lengths[ids.values])]
    )
    shifts = starts - token_offsets[ids.bounds[:-1]]
    id_by_offset[token_offsets[:-1] + np.repeat(shifts, ids.lengths)] = ids.values


def _hash_chunks(chunks: Ragged) -> np.ndarray:
    values = chunks.to_binary().to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64).view(np.int64)


def _find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    indices = np.searchsorted(sorted_values, values)
    return np.where(
        np.searchsorted(sorted_values, values, "right") > indices, indices, -1
    )
