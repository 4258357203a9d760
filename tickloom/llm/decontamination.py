"""Benchmark decontamination with a positional inverted index, using only built-in DataFrame functions.

The index has one posting per word in the corpus. Candidate starts for a phrase are found by intersecting the postings
of its rarest terms, each shifted back by its offset in the phrase. Only those positions are verified in the documents.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.storage import materialize, scratch_tables

# Tables with one short row per phrase or phrase term are broadcast up to this row count; larger ones are shuffled.
BROADCAST_ROWS = 2_000_000
_NUM_PROBE_TERMS = 2
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_TEXT_KEY = ["doc_key", "text_hash"]


def words(text: Column) -> Column:
    """Tokenize into runs of digits, lowercased ASCII letters and non-ASCII characters. Null gives an empty array."""
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(F.translate(F.coalesce(text, F.lit("")), from_chars, to_chars), " "), ""
    )


def postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index: `term` (word hash), `doc_id` and `position` per word. Persist it for repeated searches."""
    tokens = docs.select(
        "doc_id", F.posexplode(words(F.col("text"))).alias("position", "word")
    )
    return tokens.select(F.hash("word").alias("term"), "doc_id", "position")


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 13) -> DataFrame:
    """Return `item_id` and `phrase` for each distinct word n-gram. A shorter, non-empty item yields one phrase."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    phrases = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def find_phrases(
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    index: DataFrame | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Find every in-order occurrence of each `phrase`, allowing at most `slop` intervening words in total.

    Returns `doc_id`, `text_hash` (distinguishes texts that share an ID), the document's `n_words`, `phrase`,
    and the word positions `start` and `end` (exclusive). `index` is the persisted `postings` of `docs`; if omitted,
    a temporary index is built for this search.
    """
    with scratch_tables(docs.sparkSession) as store:
        index = store(postings(docs)) if index is None else index
        phrases = phrases.select("phrase").filter(F.size("phrase") > 0).distinct()
        phrases = store(
            phrases.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        n_terms, max_phrase_length = phrases.agg(
            F.sum(F.size("phrase")), F.max(F.size("phrase"))
        ).first()
        maybe_broadcast = (
            F.broadcast if (n_terms or 0) <= broadcast_rows else lambda df: df
        )

        terms = phrases.select(
            "phrase_id", F.posexplode("phrase").alias("offset", "word")
        )
        terms = terms.select("phrase_id", "offset", F.hash("word").alias("term"))
        frequencies = (
            index.join(maybe_broadcast(terms.select("term").distinct()), "term", "semi")
            .groupBy("term")
            .count()
        )
        probes = store(_select_rarest_terms(terms, maybe_broadcast(frequencies)))
        probes_by_rank = [
            maybe_broadcast(probes.filter(F.col("rank") == rank))
            for rank in range(_NUM_PROBE_TERMS)
        ]
        starts_by_rank = [
            _find_candidate_starts(index, rank_probes, slop)
            for rank_probes in probes_by_rank
        ]
        common_starts = reduce(
            lambda left, right: left.join(right, left.columns, "semi"), starts_by_rank
        )
        candidates = store(common_starts.distinct())

        passages = _extract_passages(docs, candidates, (max_phrase_length or 0) + slop)
        joined = candidates.join(passages, ["doc_key", "start"]).join(
            phrases, "phrase_id"
        )
        end = F.col("start") + _matched_length(F.col("phrase"), F.col("passage"), slop)
        matches = joined.select(
            "doc_id", "text_hash", "n_words", "phrase", "start", end.alias("end")
        )
        return materialize(matches.filter(F.col("end").isNotNull()).distinct())


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Annotate each document (`doc_id`, `text`) with its n-gram overlap with `benchmark` (`item_id`, `text`).

    Adds `n_words`, `n_hit` (words covered by a benchmark n-gram match), `item_ids` (matched items as sorted strings)
    and `contaminated` (true if `n_hit` is positive and at least `hit_percent` percent of `n_words`).

    Null and empty texts have no words, and long texts are not truncated. Each row is evaluated on its own text, even
    if its ID is null or duplicated. Duplicate items count once; items with a null ID count toward `n_hit` but are not
    listed. An empty benchmark matches nothing. Existing columns are kept unless they share one of the four new names.
    """
    ngrams = benchmark_ngrams(benchmark, ngram_size)
    matches = find_phrases(docs, ngrams, slop)
    matched_items = (
        matches.select(_doc_key(), "text_hash", "phrase")
        .distinct()
        .join(ngrams, "phrase")
    )
    matched_items = matched_items.groupBy(_TEXT_KEY).agg(
        F.collect_set(F.col("item_id").cast("string")).alias("item_ids")
    )
    hits = _count_matched_words(matches).join(matched_items, _TEXT_KEY)

    docs_with_counts = docs.drop("n_hit", "item_ids").withColumn(
        "n_words", F.size(words(F.col("text"))).cast("long")
    )
    return (
        _join_on_text_key(docs_with_counts, hits.drop("n_words"), "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
        .withColumn("item_ids", F.array_sort(F.coalesce("item_ids", F.array())))
        .withColumn("contaminated", _is_contaminated(hit_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows of `docs` that `with_contamination` would flag, leaving the rest unchanged."""
    hits = _count_matched_words(
        find_phrases(docs, benchmark_ngrams(benchmark, ngram_size), slop)
    )
    return _join_on_text_key(
        docs,
        materialize(hits.filter(_is_contaminated(hit_percent)).select(_TEXT_KEY)),
        "anti",
    )


def _select_rarest_terms(terms: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each phrase's `_NUM_PROBE_TERMS` rarest terms (`rank`, `term`, `offset`). Shorter phrases repeat terms."""
    by_phrase = terms.join(frequencies, "term", "left").groupBy("phrase_id")
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "term", "offset")))
    rarest = F.slice(
        F.flatten(F.array_repeat(by_frequency, _NUM_PROBE_TERMS)), 1, _NUM_PROBE_TERMS
    )
    ranked = by_phrase.agg(rarest.alias("rarest")).select(
        "phrase_id", F.posexplode("rarest").alias("rank", "probe")
    )
    return ranked.select("phrase_id", "rank", "probe.term", "probe.offset")


def _find_candidate_starts(index: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """Shift each probe term's postings back to the positions where its phrase could start."""
    max_start = F.col("position") - F.col("offset")
    starts = F.explode(F.sequence(max_start - slop, max_start)) if slop else max_start
    return (
        index.join(probes, "term")
        .select(_doc_key(), "phrase_id", starts.alias("start"))
        .filter(F.col("start") >= 0)
    )


def _extract_passages(docs: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Extract `length` words at each candidate start. Each document is tokenized once, with at most one start per word."""
    starts_by_doc = candidates.groupBy("doc_key").agg(
        F.collect_set("start").alias("starts")
    )
    texts = docs.select(_doc_key(), "doc_id", "text").join(
        starts_by_doc.hint("shuffle_hash"), "doc_key"
    )
    tokenized = texts.select(
        "doc_id",
        "starts",
        F.xxhash64("text").alias("text_hash"),
        words(F.col("text")).alias("words"),
    )
    passages = F.transform("starts", lambda start: F.slice("words", start + 1, length))
    zipped = F.arrays_zip(F.col("starts").alias("start"), passages.alias("passage"))
    tokenized = tokenized.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        zipped.alias("cut"),
    )
    return tokenized.select(
        _doc_key(), "doc_id", "text_hash", "n_words", F.inline_outer("cut")
    )


def _matched_length(phrase: Column, passage: Column, slop: int) -> Column:
    """Return the length of the shortest match of `phrase` within `slop`, anchored at the start of `passage`, or null."""
    size = F.size(phrase)
    if not slop:
        return F.when(F.slice(passage, 1, size) == phrase, size)

    def make_state(n_matched: Column, n_consumed: Column) -> Column:
        return F.struct(n_matched.alias("found"), n_consumed.alias("used"))

    def merge(acc: Column, word: Column) -> Column:
        n_matched = acc.found + (word == F.get(phrase, acc.found)).cast("int")
        return F.when(acc.found < size, make_state(n_matched, acc.used + 1)).otherwise(
            acc
        )

    def finish(acc: Column) -> Column:
        return F.when(
            (acc.found == size) & (F.get(passage, 0) == F.get(phrase, 0)), acc.used
        )

    return F.aggregate(
        F.slice(passage, 1, size + slop), make_state(F.lit(0), F.lit(0)), merge, finish
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Compute `n_hit`, the number of words in the union of the match spans, for each text with matches."""
    spans = matches.groupBy(_doc_key(), "text_hash", "n_words", "start").agg(
        F.max("end").alias("end")
    )
    preceding_window = (
        Window.partitionBy(_TEXT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    return (
        spans.withColumn("fresh", n_new_words)
        .groupBy(*_TEXT_KEY, "n_words")
        .agg(F.sum("fresh").alias("n_hit"))
    )


def _is_contaminated(hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= hit_percent * F.col("n_words")
    )


def _join_on_text_key(docs: DataFrame, hits: DataFrame, how: str) -> DataFrame:
    """Join on `_TEXT_KEY` via a uniquely named temporary column. The text is shuffled only if the result needs it."""
    join_key = "_" * max(map(len, docs.columns)) + "key"
    keyed_docs = docs.withColumn(
        join_key, F.struct(_doc_key(), F.xxhash64("text").alias("text_hash"))
    )
    return keyed_docs.join(
        hits.withColumn(join_key, F.struct(_TEXT_KEY)).drop(*_TEXT_KEY), join_key, how
    ).drop(join_key)


def _doc_key() -> Column:
    """Hash `doc_id` into a non-null join key. Collisions only add candidates that fail verification."""
    return F.xxhash64("doc_id").alias("doc_key")
