"""Test the positional index against a brute-force scan."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import (
    read_documents,
    split_normalized_words,
    generate_text,
    read_rows,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
)
from tests.support import assert_same_rows
from tickloom.llm import jobs
from tickloom.llm.decontamination import (
    BROADCAST_ROWS,
    drop_contaminated,
    find_phrases,
    postings,
    with_contamination,
)
from tickloom.sources.storage import materialize


def brute_force_contamination(docs, benchmark_items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_normalized_words(text or "")
        for pos in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[pos : pos + 13])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tuple(split_normalized_words(text))
        hits = set()
        matched_ids = set()
        for size in ngram_sizes:
            for pos in range(len(words) - size + 1):
                if words[pos : pos + size] in item_ids_by_ngram:
                    hits.update(range(pos, pos + size))
                    matched_ids |= item_ids_by_ngram[words[pos : pos + size]] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        yield doc_id, len(words), len(hits), len(matched_ids), digest, bool(
            hits
        ) and 20 * len(hits) >= len(words)


def test_decontamination_job_matches_brute_force(spark, corpus):
    expected = brute_force_contamination(
        read_documents(corpus), read_rows(corpus, "benchmark", "item_id", "text")
    )
    assert_same_rows(jobs.benchmark_decontamination(spark, corpus), expected)


def brute_force_proximity_matches(docs, phrases, slop):
    for doc_id, text in docs:
        words = text.split()
        for phrase in phrases:
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                candidate_positions = iter(
                    range(start, min(start + len(phrase) + slop, len(words)))
                )
                positions = [
                    next(
                        (pos for pos in candidate_positions if words[pos] == word), None
                    )
                    for word in phrase
                ]
                if None not in positions:
                    yield doc_id, list(phrase), start, positions[-1] + 1


@pytest.mark.parametrize(("slop", "broadcast_rows"), [(0, 0), (2, BROADCAST_ROWS)])
def test_finds_phrase_and_proximity_matches_in_materialized_index(
    spark, slop, broadcast_rows
):
    rng = Random(4)
    rows = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randrange(40)))) for n in range(30)
    ]
    phrases = {tuple(rng.choices("abcdez", k=rng.randint(1, 5))) for _ in range(40)}
    docs = table(spark, "documents", rows)
    phrases_df = spark.createDataFrame([(list(p),) for p in phrases], ["phrase"])
    matches_df = find_phrases(
        docs, phrases_df, slop, materialize(postings(docs)), broadcast_rows
    )
    assert_same_rows(
        matches_df.select("doc_id", "phrase", "start", "end"),
        brute_force_proximity_matches(rows, phrases, slop),
    )


def test_applies_five_percent_threshold_and_preserves_columns_without_python_udfs(
    spark, capsys
):
    item_text = generate_text("item", 13)
    rows = [
        (1, f"{item_text.replace('k', 'K')} {generate_text(1, 247)}"),
        (2, f"{generate_text(1, 248)} {item_text}"),
    ]
    rows += [(1, item_text.replace("é", "É"))]
    docs = with_passthrough_columns(
        table(spark, "documents", rows),
        "n_hit",
        "n_words",
        "doc_key",
        "text_hash",
        "phrase",
    )
    benchmark_df = with_passthrough_columns(
        table(spark, "benchmark", [(7, item_text)]), "words", "phrase"
    )
    flagged_df = with_contamination(docs, benchmark_df)
    flagged_df.explain()
    assert not re.search(
        "Python|Pandas|ArrowEval", capsys.readouterr().out
    ) and passthrough_columns_preserved(flagged_df)
    expected = [(260, 13, ["7"], True), (261, 13, ["7"], False), (13, 0, [], False)]
    assert_same_rows(
        flagged_df.select("n_words", "n_hit", "item_ids", "contaminated"), expected
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df), docs.where(docs.text != rows[0][1])
    )
