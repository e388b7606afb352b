"""Token counting, encoding and decoding match the ``tokenizers`` reference implementation."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from keelwatch.llm.byte_bpe import ByteBpe
from keelwatch.llm.chunk_encoding import (
    split_into_chunks,
    decode_documents,
    encode_documents,
    build_chunk_dictionary,
)
from keelwatch.llm.token_counts import count_tokens, find_whole_tokens
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, batch, documents, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t  \x1c'stdé1²!",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
).map("".join)


def get_reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def make_edge_case_text(seed, num_fragments):
    return "".join(
        np.random.default_rng(seed).choice(EDGE_CASE_FRAGMENTS, num_fragments)
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=12), max_size=6))
def test_batch_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    encoded = tokenizer.encode(batch(texts))
    assert encoded.to_lists().to_pylist() == [
        get_reference_token_ids(library, text) for text in texts
    ]
    assert tokenizer.decode(encoded).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


def test_token_counts_match_reference(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "The cat sat on the mat",
        prose(0, 20_000),
        "x" * 50_000,
    ]
    counts = sorted(
        count_tokens(documents(spark, texts, "n_tokens"), tokenizer).collect()
    )
    assert [row.n_tokens for row in counts] == [
        len(get_reference_token_ids(library, text)) for text in texts
    ]
    assert counts[12].n_whole == 6


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(spark, tmp_path):
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    small_tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocab)}, merges)
    )
    small_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    small_tokenizer.save(str(tmp_path / "small.json"))
    tokenizer = ByteBpe.load(tmp_path / "small.json")
    assert {b"ab", b"bc", b"abc"} - set(find_whole_tokens(tokenizer).to_pylist()) == {
        b"abc"
    }
    counts = count_tokens(documents(spark, ["abc", "ab"]), tokenizer)
    assert_same_rows(counts.select("text", "n_tokens"), [("abc", 2), ("ab", 1)])


def test_rejects_tokenizer_with_normalizer(library, tmp_path):
    config = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        ByteBpe.load(tmp_path / "lower.json")


@pytest.mark.parametrize("dictionary_bytes", [0, 3000, 1 << 20])
def test_chunk_reuse_matches_full_text_encoding(
    spark, tokenizer, library, dictionary_bytes
):
    passages = [prose("shared", 600), make_edge_case_text(0, 20_000)]
    texts = [
        f"{prose(n, 7 * n)}{passages[n % 2]}{make_edge_case_text(n, 50)}"
        for n in range(8)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        prose(1, 900).replace(" ", ""),
    ]
    docs = documents(spark, texts, "token_ids")
    dictionary = build_chunk_dictionary(docs, tokenizer, dictionary_bytes)
    assert len(dictionary.chunks.values) <= dictionary_bytes

    encoded = encode_documents(docs, tokenizer, dictionary)
    rows = decode_documents(encoded, tokenizer).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        get_reference_token_ids(library, text) for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]
    reused_bytes = sum(row.reused_bytes for row in rows)
    assert reused_bytes >= min(dictionary_bytes, 3 * len("".join(passages)))


def test_chunk_boundaries_are_stable_when_text_is_shifted():
    passage = prose("shared", 2000)
    chunks, bounds = split_into_chunks(batch([passage, f"A new opening. {passage}"]))
    original, shifted = np.split(
        chunks.to_binary().to_numpy(zero_copy_only=False), bounds[1:-1]
    )
    assert len(original) > 20 and len(set(original) - set(shifted)) <= 2


def test_decoding_edge_case_ids_matches_reference(spark, tokenizer, library):
    truncated_char_ids = get_reference_token_ids(library, "a🙂")[:-1]
    id_lists = [truncated_char_ids, [50256, 999_999, 64], [64, None], [], None]
    encoded = create_df(spark, "n int, token_ids array<int>", list(enumerate(id_lists)))
    non_null_ids = [[n for n in ids or [] if n is not None] for ids in id_lists]
    expected = enumerate(
        library.decode(ids, skip_special_tokens=False) for ids in non_null_ids
    )
    assert_same_rows(decode_documents(encoded, tokenizer).select("n", "text"), expected)
