"""Quality rules: fixed length and repetition thresholds, then a calibrated logistic regression on hashed n-grams.

Features are the relative frequencies of word unigrams, word bigrams and character n-grams, hashed into a fixed
number of buckets. The logit therefore reduces to averaging weights, which takes one pass for a text of any length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    UTF8_START_BYTE,
    TokenizedTexts,
    iter_chunks,
    struct_array,
    make_text_udf,
    with_struct_fields,
)
from tickloom.llm.fitting import minimize, sigmoid
from tickloom.llm.sampling import bounded_sample
from tickloom.llm.text_statistics import COUNTS_TYPE, text_counts
from tickloom.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_BUCKET_BITS = 18
_MAX_CHAR_NGRAM = 3
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_L2_PENALTY = 2e-5
_FOLDS = 2
_STEPS = 40

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """One weight per hash bucket and an intercept, with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def probability(self, words: TokenizedTexts) -> np.ndarray:
        logits = np.full(len(words.counts), self.intercept)
        for buckets, offsets in _ngram_buckets(words):
            sizes = np.diff(offsets)
            sums = np.add.reduceat(
                self.weights.take(buckets), offsets[:-1][sizes > 0], dtype=np.float64
            )
            logits[sizes > 0] += sums / sizes[sizes > 0]
        return sigmoid(logits)


def with_quality_verdict(
    docs: DataFrame, model: NgramModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add the `text_counts` columns for the full `text`, plus `base_failed`, `probability` and `kept`.

    A text fails the base rules with fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them in repeats,
    so null and empty texts fail. Other texts are kept if their probability of being good is at least `min_probability`.
    Results depend only on `text`, so duplicates get the same result and ids may be null.
    Empty input gives empty output. Existing columns are preserved unless an output column replaces them.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        counts = text_counts(texts, words)
        probability = model.probability(words)
        base_failed = _fails_base_rules(counts)
        keep_mask = ~base_failed & (probability >= min_probability)
        return struct_array(
            **counts, base_failed=base_failed, kept=keep_mask, probability=probability
        )

    quality_udf = make_text_udf(
        evaluate_batch,
        f"{COUNTS_TYPE}, base_failed boolean, kept boolean, probability double",
    )
    return with_struct_fields(docs, quality_udf("text"))


def drop_low_quality(
    docs: DataFrame, model: NgramModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Filter `docs` to the rows that `with_quality_verdict` marks as `kept`, leaving their columns unchanged."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return (
        with_quality_verdict(rows, model, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 800,
    max_bytes: int = 20_000,
) -> NgramModel:
    """Fit on a sample of the `docs` labelled 1 (good) or 0 in `labels` (`doc_id`, `quality`); others are ignored.

    The sample has at most `rows_per_label` documents per label, of up to `max_bytes` each.
    Training uses only documents that pass the base rules, since the rest are rejected regardless of the model.
    Logits are calibrated on out-of-fold predictions (Platt, 1999), weighted to match the overall label distribution.
    If either label has fewer than two usable examples, the model returns a probability of 0.5 for every text.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    label_counts = dict(valid_labels.groupBy("quality").count().collect())
    negatives, positives = (
        bounded_sample(valid_labels.filter(F.col("quality") == label), rows_per_label)
        for label in (0, 1)
    )
    short_docs = docs.select("doc_id", "text").filter(
        F.octet_length("text") <= max_bytes
    )
    sample = short_docs.join(F.broadcast(negatives.union(positives)), "doc_id").groupBy(
        "doc_id", "quality"
    )
    sample = sample.agg(F.make_valid_utf8(F.min("text")).alias("text"))
    sample = sample.toArrow().sort_by([("quality", "ascending"), ("text", "ascending")])

    targets = sample["quality"].to_numpy()
    texts = sample["text"].combine_chunks()
    rows = [
        row
        for (chunk,) in iter_chunks(texts)
        if len(chunk)
        for row in _extract_sparse_features(chunk)
    ]
    is_usable = np.array([row is not None for row in rows], bool)
    if np.bincount(targets[is_usable], minlength=2).min() < _FOLDS:
        return NgramModel(np.zeros(2**_BUCKET_BITS, np.float32), 0.0)
    class_weights = np.array([label_counts[0], label_counts[1]]) / np.bincount(targets)
    return _fit_calibrated_model(
        [row for row in rows if row is not None],
        targets[is_usable],
        class_weights[targets[is_usable]],
    )


def _fails_base_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _ngram_buckets(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the bucket of the n-gram ending at each word or character, and the text offsets."""
    shift = np.uint32(32 - _BUCKET_BITS)
    word_hashes = words.hashes().astype(np.uint32)
    yield word_hashes >> shift, words.bounds
    yield (
        words.ahead(word_hashes, -1) * _GOLDEN_RATIO + word_hashes
    ) * _GOLDEN_RATIO >> shift, words.bounds

    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = np.concatenate([[0], np.cumsum(words.count_bytes(UTF8_START_BYTE) + 1)])
    ngram_hashes = np.zeros_like(code_points)
    for length in range(_MAX_CHAR_NGRAM):
        ngram_hashes = np.roll(ngram_hashes, 1)
        ngram_hashes[offsets[:-1]] = 0
        ngram_hashes = (
            ngram_hashes + code_points + np.uint32(length << 24)
        ) * _GOLDEN_RATIO
        yield ngram_hashes >> shift, offsets


def _extract_sparse_features(texts: pa.Array) -> Iterator[SparseRow | None]:
    """Yield each text's hash buckets and their relative frequencies, or None if it fails the base rules."""
    words = TokenizedTexts(texts)
    buckets_by_type = [
        [buckets[start:end] for start, end in pairwise(offsets)]
        for buckets, offsets in _ngram_buckets(words)
    ]
    for base_failed, *text_buckets in zip(
        _fails_base_rules(text_counts(texts, words)), *buckets_by_type
    ):
        buckets, counts = zip(
            *(np.unique(bucket_ids, return_counts=True) for bucket_ids in text_buckets)
        )
        freqs = np.concatenate([count / count.sum() for count in counts])
        yield (
            None if base_failed else (np.concatenate(buckets), freqs.astype(np.float32))
        )


def _fit_calibrated_model(
    rows: list[SparseRow], labels: np.ndarray, sample_weights: np.ndarray
) -> NgramModel:
    """Fit one model per held-out fold, average them, and apply Platt scaling fitted on the out-of-fold logits."""
    folds = np.arange(len(rows)) % _FOLDS
    balanced_weights = 1 / np.bincount(labels)[labels]
    models = [
        _fit_logistic_regression(
            list(compress(rows, is_train)),
            2**_BUCKET_BITS,
            labels[is_train],
            balanced_weights[is_train],
            _L2_PENALTY,
        )
        for is_train in (folds != fold for fold in range(_FOLDS))
    ]
    held_out_logits = [
        models[fold][buckets] @ freqs + models[fold][-1]
        for fold, (buckets, freqs) in zip(folds, rows)
    ]

    n_negative, n_positive = np.bincount(labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = _fit_logistic_regression(
        [([0], [logit]) for logit in held_out_logits], 1, targets, sample_weights, 0.0
    )
    params = slope * np.mean(models, axis=0)
    return NgramModel(params[:-1].astype(np.float32), float(params[-1] + intercept))


def _fit_logistic_regression(
    rows: list[SparseRow],
    n_features: int,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a weighted logistic regression with an L2 penalty; return `n_features` weights followed by the intercept."""
    columns, values = (np.concatenate(part) for part in zip(*rows))
    columns, sizes = columns.astype(np.intp), np.array([len(row[0]) for row in rows])
    sample_weights = sample_weights / sample_weights.sum()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = (
            np.add.reduceat(
                weights.astype(values.dtype)[columns] * values, np.cumsum(sizes) - sizes
            )
            + params[-1]
        )
        loss = sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalty / 2 * (weights @ weights)
        errors = sample_weights * (sigmoid(logits) - targets)
        gradient = (
            np.bincount(columns, np.repeat(errors, sizes) * values, n_features)
            + penalty * weights
        )
        return loss, np.append(gradient, errors.sum())

    return minimize(objective, np.zeros(n_features + 1), _STEPS)
