"""Tests for the kernel ridge classifier: components against exact results, and scores against held-out labels."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    read_documents,
    generate_text,
    read_rows,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir, collect_rows
from tickloom.llm import jobs
from tickloom.llm.batches import list_array
from tickloom.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_classifier,
    isotonic_curve,
    with_quality_scores,
    with_statistics,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, 2.0)(
        list_array(points)
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=-1) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_curve_pools_adjacent_violators_by_weight():
    knots, probabilities = isotonic_curve(
        [(0.0, 0, 2), (0.3, 1, 1), (1.5, 0, 3), (0.9, 1, 1)]
    )
    assert knots == pytest.approx([0, 0.45, 0.9]) and probabilities == pytest.approx(
        [0, 0.25, 1]
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    corpus_dir = data_dir("sf0.01")
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "quality"))
    scored = collect_rows(jobs.quality_classifier(spark, corpus_dir))
    assert [row[:2] for row in sorted(scored)] == [
        (i, is_held_out(i)) for i, _ in sorted(read_documents(corpus_dir))
    ]
    y_true, scores = np.transpose(
        [
            (labels[i], score)
            for i, held_out, score, _ in scored
            if held_out and i in labels
        ]
    )
    assert (
        np.mean((scores >= 0.5) == y_true) > 0.97
        and np.mean((scores - y_true) ** 2) < 0.02
    )

    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels.items()
    ]
    rescored_df = jobs.quality_classifier(
        spark,
        write_corpus(
            tmp_path, documents=read_documents(corpus_dir), labels=flipped_labels
        ),
    )
    assert_same_rows(rescored_df, scored, tolerance=1e-5)


@pytest.mark.parametrize("corpus", ["odd", "empty"], indirect=True)
def test_every_row_gets_a_probability(spark, corpus):
    scored = collect_rows(jobs.quality_classifier(spark, corpus))
    assert_same_rows(
        [row[:1] for row in scored], [row[:1] for row in read_documents(corpus)]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    assert len({score for doc_id, _, score, _ in scored if doc_id in (0, 1)}) <= 1


def test_empty_labels_score_one_half_and_preserve_passthrough_columns(spark):
    stats_df = with_statistics(
        with_passthrough_columns(
            table(spark, "documents", [(1, generate_text(1, 9))]), "score", "statistics"
        )
    )
    scored_df = with_quality_scores(
        stats_df, fit_quality_classifier(stats_df, table(spark, "labels", []))
    )
    assert collect_rows(scored_df.select("score", "predicted")) == [
        (0.5, 1)
    ] and passthrough_columns_preserved(scored_df)
