"""Test the rare-term index against a brute-force scan for exact licence names, and on reworded notices."""

import math
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    read_documents,
    split_normalized_words,
    generate_text,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import jobs
from tickloom.llm.licence_templates import TEMPLATES, Template
from tickloom.llm.licences import inverse_document_frequencies, with_licences

LICENCE_NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def assert_matches_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in read_documents(corpus_dir):
        words, matches = split_normalized_words(text), []
        for label, name in LICENCE_NAMES.items():
            name = name.split()
            matches += [
                (pos, label)
                for pos in range(len(words))
                if words[pos : pos + len(name)] == name
            ]
        bounds = [
            agg_fn((pos for pos, _ in matches), default=None) for agg_fn in (min, max)
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted({label for _, label in matches})),
            )
        )
    actual = collect_rows(jobs.licence_scan(spark, corpus_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            0 < score <= 1 if labels else score == 0
        )


def test_licence_scan_finds_all_exact_names(spark, corpus):
    assert_matches_brute_force(spark, corpus)


def test_exact_names_match_in_random_text_but_not_across_documents(spark, tmp_path):
    rng = Random(8)
    fragments = [
        "GNU general",
        "public",
        "License",
        "license,",
        "MIT",
        "cc",
        "-BY",
        "apache",
        "é",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    assert_matches_brute_force(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )


def test_each_template_matches_at_expected_offset(spark):
    docs = table(
        spark,
        "documents",
        [
            (n, f"{generate_text(n, n)} {t.text}. {generate_text(0, 9)}")
            for n, t in enumerate(TEMPLATES)
        ],
    )
    for row in with_licences(docs).collect():
        assert (TEMPLATES[row.doc_id].label, row.doc_id, 1.0) in [
            (m.label, m.start, m.score) for m in row.licences
        ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_word_order(spark):
    notice = next(template.text for template in TEMPLATES if template.label == "bsd")
    reworded = notice.replace(
        "with or without", "whether with or else without"
    ).replace("following", "above")
    reordered = "source and binary forms are permitted " + " ".join(
        reversed(notice.split())
    )
    rows = enumerate(
        [reworded, notice.replace("are permitted", "are not permitted"), reordered]
    )
    result_df = with_licences(
        with_passthrough_columns(
            table(spark, "documents", rows), "licences", "n_words", "term"
        )
    )
    (match,), *others = [row.licences for row in result_df.collect()]
    assert (
        match.label == "bsd"
        and 0.85 < match.score < 1
        and others == [[], []]
        and passthrough_columns_preserved(result_df)
    )


def test_custom_templates_allow_single_word_and_reject_missing_key_phrase(spark):
    docs = table(spark, "documents", [(1, "a Copyleft b copyleft")])
    assert [
        match.start
        for match in with_licences(docs, [Template("own", "copyleft")]).first().licences
    ] == [1, 3]
    with pytest.raises(ValueError, match="own"):
        with_licences(docs, [Template("own", "some words", ("other words",))])


def test_idf_counts_documents_not_occurrences(spark):
    docs = table(spark, "documents", enumerate(["a a b", "A", None]))
    expected = [1 + math.log(4 / n) for n in (3, 2, 1)]
    assert inverse_document_frequencies(
        docs, pa.array(["a", "b", "c"])
    ) == pytest.approx(expected)
