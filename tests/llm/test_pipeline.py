"""Test the pipeline end to end on inputs with known outcomes. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    passthrough_columns_preserved,
    with_passthrough_columns,
    write_corpus,
)
from tests.llm.test_packing import encode_texts
from tests.support import assert_same_rows, collect_rows
from tickloom.llm.tables import read_corpus_table
from tickloom.sources.storage import materialize


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = {n: generate_text(n, 120) for n in range(20)}
    low_quality = {
        n: generate_text(n, 120).replace(" ", "$$$ ") for n in range(20, 30)
    } | {30: "too short", 31: None}
    duplicates = {40: clean[0], 41: f"{clean[1]} and more"}
    contaminated = {50: f"{generate_text(50, 100)} {generate_text('item', 20)}"}
    pii = {60: f"{generate_text(60, 99)} ann@mail.example.org"}
    input_texts = clean | low_quality | duplicates | contaminated | pii
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "xx", "web", text and len(text))
            for n, text in input_texts.items()
        ],
        labels=[(n, int(n < 20)) for n in range(8, 28)],
        benchmark=[(1, generate_text("item", 20))],
    )
    redacted = {60: f"{generate_text(60, 99)} [EMAIL]"}
    expected = [
        clean | duplicates | contaminated | pii,
        clean | contaminated | pii,
        clean | pii,
        clean | redacted,
    ]

    docs = input_df = with_passthrough_columns(
        read_corpus_table(spark, corpus_dir, "documents"), "kept", "length", "ids"
    )
    for (_, stage), texts in zip(corpus_pipeline.STAGES[:-1], expected, strict=True):
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes and passthrough_columns_preserved(docs)
        assert_same_rows(
            docs.select("doc_id", "text", "n_chars"),
            [(n, text, len(text)) for n, text in texts.items()],
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert_same_rows(
        packed_df.select("doc_id", "ids"),
        zip(expected[-1], encode_texts(list(expected[-1].values()))),
    )


@pytest.mark.parametrize(
    ("corpus", "kept"), [("odd", {6, 20}), ("empty", set())], indirect=["corpus"]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, corpus, kept):
    assert {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, corpus).select("doc_id")
        )
    } == kept
