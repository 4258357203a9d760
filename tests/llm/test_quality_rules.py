"""Tests for the quality rules: counts against a Python reference, and the n-gram model against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    read_documents,
    generate_text,
    split_on_whitespace,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, data_dir, collect_rows
from tickloom.llm import jobs
from tickloom.llm.batches import TokenizedTexts
from tickloom.llm.quality_rules import (
    NgramModel,
    drop_low_quality,
    fit_ngram_model,
    with_quality_verdict,
)
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.text_statistics import text_counts


def expected_text_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("aé#  \n\t\u00a0", max_size=40), min_size=1, max_size=5))
def test_text_counts_match_python_reference(texts):
    batch = pa.array(["skipped", *texts])[1:]
    assert list(zip(*text_counts(batch, TokenizedTexts(batch)).values())) == [
        expected_text_counts(text) for text in texts
    ]


def test_job_computes_full_text_counts_for_every_document(spark, corpus):
    actual = collect_rows(jobs.quality_rules(spark, corpus))
    expected = []
    for doc_id, text in read_documents(corpus):
        n_words, *_, n_repeat_words = counts = expected_text_counts(text)
        expected.append(
            (doc_id, *counts, n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        )
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        kept == (not base_failed and probability >= 0.5)
        for *_, base_failed, kept, probability in actual
    )


def test_model_classifies_held_out_documents_by_quality(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_ngram_model(docs, labels.filter("doc_id % 2 = 0"), rows_per_label=150)
    held_out_df = with_quality_verdict(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    y_true, kept, probability = np.transpose(
        collect_rows(held_out_df.select("quality", "kept", "probability"))
    )
    assert kept[y_true == 1].mean() > 0.99 and kept[y_true == 0].mean() < 0.03
    assert np.mean((probability - y_true) ** 2) < 0.01


def test_probability_is_independent_of_batching():
    model = NgramModel(
        np.random.default_rng(0).normal(size=2**18).astype(np.float32), 0.1
    )
    texts = [generate_text(1, 9), "", "é", generate_text(2, 5)]
    unbatched = [
        model.probability(TokenizedTexts(pa.array([text])))[0] for text in texts
    ]
    assert model.probability(TokenizedTexts(pa.array(texts))) == pytest.approx(
        unbatched
    )


def test_empty_labels_fall_back_to_base_rules_and_preserve_passthrough_columns(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 49)),
        (3, generate_text(1, 50) + " x" * 50),
        (4, generate_text(1, 50) + " x" * 51),
    ]
    docs = with_passthrough_columns(
        table(spark, "documents", rows), "kept", "n_words", "quality"
    )
    model = fit_ngram_model(docs, table(spark, "labels", []))
    assert passthrough_columns_preserved(with_quality_verdict(docs, model))
    assert_same_rows(drop_low_quality(docs, model), docs.filter("doc_id IN (1, 3)"))
