"""Schemas and a reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tightknit.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic bigint",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Narrower numeric types are widened, and extra columns are dropped."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
