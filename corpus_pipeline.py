"""Prepare a training corpus by filtering, deduplicating and tokenizing documents.

Run it with ``python corpus_pipeline.py DATA_DIR DESTINATION``, where ``DATA_DIR`` contains the
tables ``documents``, ``labels`` and ``benchmark``. Every stage takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is that directory. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.llm.batches import restore_columns, stash_columns
from keelwatch.llm.byte_bpe import ByteBpe
from keelwatch.llm.chunk_encoding import encode_documents
from keelwatch.llm.decontamination import drop_contaminated
from keelwatch.llm.jaccard import drop_near_duplicates
from keelwatch.llm.line_templates import TemplateRules, drop_template_lines
from keelwatch.llm.queries import fit_toxicity_model
from keelwatch.llm.tables import read_corpus
from keelwatch.llm.toxicity import drop_toxic
from keelwatch.session import build_session, new_scratch_dir
from keelwatch.sources.files import exists


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents scoring 0.7 or higher.

    Null and empty texts score 0 and are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template appears in ten or more distinct texts, and update ``n_chars``.

    Near-duplicates that the next stage merges count as one text, so it can keep one intact copy.
    Documents containing only boilerplate are dropped. Texts that were already null or blank are
    kept, as are duplicate rows, which count as one text.
    """
    rules = TemplateRules(spare_copies_from=0.8)
    cleaned = drop_template_lines(
        stash_columns(docs, "doc_id", "text", "n_chars"), rules
    )
    is_unchanged = F.col("n_dropped_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return restore_columns(filtered, docs, text=F.col("text"), n_chars=n_chars)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are reduced to one. Rows with no id or no words never match and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one.

    Null and empty texts never match and are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``n_tokens`` and ``token_ids``.

    Null and empty texts produce no tokens.
    """
    encoded = encode_documents(docs.select("doc_id", "text"), ByteBpe.load())
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", reject_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes Parquet under ``destination`` (by default a new shared scratch directory),
    which the next stage reads. A rerun with the same destination skips completed stages.
    """
    destination = destination or new_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{destination}/{name}"
        if not exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("destination", help="folder for the result of every stage")
    args = parser.parse_args()
    encoded = run(build_session("keelwatch-corpus"), args.data_dir, args.destination)
    encoded.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
