"""Five-stage pipeline from raw documents to packed training sequences, materializing each stage's output.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory with the `labels` and `benchmark`
tables. All stages except the last preserve the columns of `docs`, regardless of their names. Empty input produces
empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.packing import pack_pieces
from tickloom.llm.personal_data import fit_corpus_tagger, redact
from tickloom.llm.quality_rules import drop_low_quality, fit_ngram_model
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.tokenizing import tokenize_documents
from tickloom.sources.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or classified as low quality."""
    return drop_low_quality(
        docs, fit_ngram_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest ID in each cluster.

    Rows with no words or a null ID are retained.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words covered by benchmark 13-grams. Rows with no words are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity-type placeholders and recompute `n_chars`. No rows are dropped; null text stays null."""
    return redact(docs, fit_corpus_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into chunks of token `ids` and pack them into 1,024-token sequences.

    Null or empty text produces only the EOS token.
    """
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` in order on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
