"""Count tokens exactly, skipping BPE merges for pre-tokens known to encode to a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keelwatch.llm.batches import Ragged, with_text_results
from keelwatch.llm.byte_bpe import ByteBpe


def find_whole_tokens(tokenizer: ByteBpe) -> pa.LargeBinaryArray:
    """Return the vocabulary entries that encode to a single token on their own.

    Vocabulary membership is not enough: a higher-priority merge can prevent a string from merging
    into its own token. Every entry is therefore checked once, before any text is read.
    """
    entries = tokenizer.vocabulary.to_binary()
    return entries.filter(tokenizer.merge(entries).lengths == 1)


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``n_tokens`` for each ``text``, and ``n_whole``, the number that needed no merging.

    Counts match the ``tokenizers`` library without added BOS or EOS tokens. A special token inside
    a text counts as one token. No shuffle is required.

    Null and empty texts have 0 tokens, and long texts are not truncated. Duplicate rows are kept,
    empty input produces empty output, and existing columns with the same names are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, find_whole_tokens(tokenizer))
    )
    return with_text_results(
        docs,
        "n_tokens bigint, n_whole bigint",
        lambda texts: _count(texts, *broadcast.value),
    )


def _count(
    texts: Ragged, tokenizer: ByteBpe, whole_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    pre_tokens, text_bounds = tokenizer.pre_tokens(texts)
    is_whole = pc.is_in(pre_tokens, whole_tokens).to_numpy(zero_copy_only=False)
    counts = np.ones(len(pre_tokens), np.int64)
    counts[~is_whole] = tokenizer.merge(pre_tokens.filter(~is_whole)).lengths
    return Ragged(counts, text_bounds).sums(), Ragged(is_whole, text_bounds).sums()
