"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It has at least the columns listed in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))
