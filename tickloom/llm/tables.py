"""Schemas and reader for the corpus Parquet tables, stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema: the columns in `SCHEMAS` plus any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
