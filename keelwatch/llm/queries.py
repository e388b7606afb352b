"""Predefined queries over the corpus tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.byte_bpe import ByteBpe
from keelwatch.llm.chunk_encoding import encode_documents
from keelwatch.llm.decontamination import find_contamination
from keelwatch.llm.embedding_dedup import find_near_duplicate_vectors
from keelwatch.llm.jaccard import find_similarity_groups
from keelwatch.llm.line_templates import drop_template_lines
from keelwatch.llm.quotations import format_chats, link_quotations
from keelwatch.llm.sharding import shard_for_key, write_shards
from keelwatch.llm.tables import read_corpus
from keelwatch.llm.token_counts import count_tokens
from keelwatch.llm.token_files import read_token_files, write_token_files
from keelwatch.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from keelwatch.session import new_scratch_dir

SHARDS = 16
CONTEXT_TOKENS = 1024
END_ID = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matched items."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quoted text removed."""
    return format_chats(link_quotations(read_corpus(spark, data_dir, "conversations")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards, and return their assignments for both 16 and 17 shards."""
    docs = read_corpus(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(docs, new_scratch_dir(spark), [1] * SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group, linking same-label vectors at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and group, linking at word-trigram Jaccard similarity >= 0.9."""
    return find_similarity_groups(
        _texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context window."""
    return count_tokens(_texts(spark, data_dir), ByteBpe.load()).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    return score_toxicity(
        _texts(spark, data_dir), fit_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template appears in ten or more distinct texts from each document."""
    return drop_template_lines(_texts(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = _texts(spark, data_dir)
    return encode_documents(
        docs, ByteBpe.load(), packed=True, decode_again=True
    ).select(
        "doc_id",
        _n_packed_tokens(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def stored_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back and summarise each document."""
    output_dir = new_scratch_dir(spark)
    write_token_files(_texts(spark, data_dir), output_dir, ByteBpe.load(), END_ID)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", _n_packed_tokens(), F.crc32("token_ids").alias("ids_crc32")
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for evaluation."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(_texts(spark, data_dir), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _n_packed_tokens() -> Column:
    return (F.length("token_ids") / 4).cast("bigint").alias("n_tokens")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
