"""Built-in corpus jobs. Each takes a SparkSession and a corpus directory, and reports on every row of its table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.chat import format_conversations, extract_loss_texts, parse_turns
from tickloom.llm.decontamination import with_contamination
from tickloom.llm.licences import with_licences
from tickloom.llm.main_text import fit_main_text_model, with_main_text
from tickloom.llm.near_duplicates import near_duplicate_groups
from tickloom.llm.packing import pack_pieces
from tickloom.llm.personal_data import (
    PATTERN_KINDS,
    fit_corpus_tagger,
    with_personal_data,
)
from tickloom.llm.quality_classifier import (
    fit_quality_classifier,
    with_quality_scores,
    with_statistics,
)
from tickloom.llm.quality_rules import fit_ngram_model, with_quality_verdict
from tickloom.llm.reply_trees import chain_turns
from tickloom.llm.sharding import assign_shards, shard_for_key, write_shards
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.tokenizing import tokenize_documents
from tickloom.sources.storage import materialize, new_run_dir

SEQUENCE_TOKENS = 1024
SHARDS = 16


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    features = materialize(with_statistics(docs).select("doc_id", "statistics"))
    scored = with_quality_scores(
        features, fit_quality_classifier(features, labels.filter(~is_held_out))
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 1,024-token training sequence."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards and read them back, adding the shard each would have with 17 shards."""
    assigned = assign_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(assigned, new_run_dir(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity of five-word shingles, and flag the one to keep per group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), percent=85
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the rule and n-gram filters."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality_verdict(
        docs.select("doc_id", "text"), fit_ngram_model(docs, labels)
    ).drop("text")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and compute its loss mask."""
    return format_conversations(
        chain_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted `conversations` and return sizes and SHA-256 digests of their turns and loss text, for audits."""
    turns = parse_turns("formatted")
    loss_text = F.array_join(extract_loss_texts("formatted", "loss_spans"), "")
    parsed = conversations.select(
        "conv_id", "formatted", turns.alias("turns"), loss_text.alias("loss")
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    return with_personal_data(docs, fit_corpus_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document names or quotes, the positions of base phrases, and the best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter("licences", lambda match: match.is_base)
    return with_licences(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in benchmark 13-grams, and summarise the matched benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_main_text_model(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


JOBS = {
    job.__name__: job
    for job in (
        html_extraction,
        quality_rules,
        quality_classifier,
        near_dedup,
        benchmark_decontamination,
        personal_data_scan,
        licence_scan,
        chat_formatting,
        sequence_packing,
        jump_sharding,
    )
}
