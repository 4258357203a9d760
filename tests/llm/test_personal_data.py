"""Test PII patterns against reference regexes, and the skip-chain CRF against exact inference and held-out texts.

All names, addresses, card numbers and secrets are synthetic.
"""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    read_documents,
    generate_text,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import jobs
from tickloom.llm.entity_examples import generate_synthetic_examples
from tickloom.llm.entity_tagger import fit_entity_tagger
from tickloom.llm.personal_data import (
    PATTERN_KINDS,
    find_spans,
    redact,
    with_personal_data,
)
from tickloom.llm.skip_chain import SkipChainField, TokenGraph

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_regex_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            (digit * (1 + pos % 2) - 1) % 9 + 1
            for pos, digit in enumerate(digits[::-1])
            if digit
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *m.span())
        for kind, regex in PII_PATTERNS.items()
        for m in re.finditer(regex, text)
        if is_valid(kind, m[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return fit_entity_tagger(
        generate_synthetic_examples([generate_text(n, 80) for n in range(50)], 600)
    )


def find_entities(text, tagger):
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(pa.array([text]), tagger)[0]
    ]


def test_pii_scan_reports_only_regex_spans_secrets_and_adjacent_card_numbers(
    spark, corpus
):
    expected = []
    for doc_id, text in read_documents(corpus):
        spans = find_regex_spans(text)
        extra_spans = [
            ("account", *match.span())
            for match in re.finditer("[0-9]{16}( [0-9]{16})+", text)
        ]
        extra_spans += [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "([0-9a-f]+)', text)
        ]
        base_csv, full_csv = (
            ",".join("{}:{}:{}".format(*span) for span in span_list)
            for span_list in (spans, spans + extra_spans)
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(base_csv.encode()).hexdigest(), full_csv)
        )
    assert_same_rows(jobs.personal_data_scan(spark, corpus), expected)


def test_patterns_match_reference_regexes_on_random_text(tagger):
    rng = Random(6)
    fragments = [
        *"@@..+- (_é٣",
        "a",
        "b.c",
        "1",
        "25",
        "0256",
        "1.2.3",
        "4111 1111",
        "11111111",
        "+44",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    actual = [
        [span for span in spans if span[0] in PATTERN_KINDS]
        for spans in find_spans(pa.array(texts), tagger)
    ]
    assert actual == [find_regex_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_long_non_matching_runs_avoid_catastrophic_backtracking(tagger):
    assert find_entities(f"{'a' * 10**6} @ {'1' * 10**6}.2.3.4 x@y.z", tagger) == [
        ("email", "x@y.z")
    ]


def test_crf_marginals_and_gradients_are_close_to_exact_on_loopy_graph():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 2, 1])
    graph = TokenGraph(
        np.array([[0, 1, 2, 3]]),
        [np.array([[0, 2], [1, 3]]), np.array([[0, 1], [2, 3]])],
    )
    crf = SkipChainField(rng.normal(size=(3, 4)), 0.4 * rng.normal(size=(2, 3, 3)))
    exact = np.zeros((3, 4))
    for state in map(np.array, product(range(3), repeat=4)):
        pairwise_score = sum(
            scores[tuple(state[edges])].sum()
            for scores, edges in zip(crf.pairwise, graph.edges)
        )
        exact[state, range(4)] += np.exp(
            crf.unary[state, range(4)].sum() + pairwise_score
        )
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=0.005)

    loss, *gradients = crf.loss(graph, labels)
    deltas = [1e-6 * rng.normal(size=gradient.shape) for gradient in gradients]
    perturbed_loss = SkipChainField(
        crf.unary + deltas[0], crf.pairwise + deltas[1]
    ).loss(graph, labels)[0]
    assert perturbed_loss - loss == pytest.approx(
        sum((g * d).sum() for g, d in zip(gradients, deltas)), rel=0.01
    )


def test_tagger_precision_and_recall_on_held_out_mentions(tagger):
    texts, gold_spans = zip(
        *generate_synthetic_examples(
            [generate_text(n, 80) for n in range(50, 99)], 300, seed=1
        )
    )
    predicted, expected = (
        {
            (row_index, kind, end)
            for row_index, spans in enumerate(spans_per_text)
            for kind, _, end in spans
        }
        for spans_per_text in (tagger.spans(pa.array(texts)), gold_spans)
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_skip_edges_propagate_labels_to_distant_mentions_only_within_document(tagger):
    suffix = "On Monday, Quévedo flew to Berlin with QUÉVEDO on the ticket."
    text = f"Dr. Ilse Quévedo runs the lab. {generate_text(1, 5_000)} {suffix}"
    assert find_entities(text, tagger) == [
        ("person", "Ilse Quévedo"),
        ("person", "Quévedo"),
        ("person", "QUÉVEDO"),
    ]
    assert find_spans(pa.array([text, suffix]), tagger)[1] == []
    linear_chain_crf = replace(
        tagger.field,
        pairwise=tagger.field.pairwise * np.array([1, 1, 0, 0])[:, None, None],
    )
    assert ("person", "Quévedo") not in find_entities(
        text, replace(tagger, field=linear_chain_crf)
    )


def test_detects_access_keys_without_context_and_ignores_non_pii_numbers(tagger):
    access_key = "AKIA" + "MADEUP0123456789"
    text = f"Smith (2019) ran 3 + 4 tests on 2024-03-15 with {access_key} and commit {'1f' * 20}, see pages 12-140."
    assert find_entities(text, tagger) == [("secret", access_key)]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, tagger):
    rows = [
        (1, "é a@10.0.0.1 or 4111-1111-1111-1111. Ask Mrs. Ada Vint."),
        (2, None),
        (None, ""),
        (3, "Plain Words"),
    ]
    docs = with_passthrough_columns(table(spark, "documents", rows), "personal_data")
    assert passthrough_columns_preserved(
        redact(docs, tagger)
    ) and passthrough_columns_preserved(with_personal_data(docs, tagger))
    redacted = collect_rows(redact(docs, tagger).select("doc_id", "text"))
    assert redacted == [(1, "é [EMAIL] or [CARD]. Ask Mrs. [PERSON]."), *rows[1:]]
