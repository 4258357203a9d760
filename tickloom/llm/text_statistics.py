"""Document-level counts and ratios used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickloom.llm.batches import (
    NOT_SPACE,
    UTF8_START_BYTE,
    TokenizedTexts,
    byte_class,
    dense_ids,
    list_array,
    make_text_udf,
)

COUNTS_TYPE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = "#*$%&|<>"
N_STATISTICS = 16
_REPEAT_WIDTH = 3


def text_counts(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the `COUNTS_TYPE` fields for each text.

    `word_chars` counts code points in words, and `n_symbols` counts characters in `SYMBOLS`. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by a trigram that
    occurs more than once in the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(NOT_SPACE & UTF8_START_BYTE),
        "n_symbols": words.count_bytes(byte_class(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def compute_document_statistics(text: Column | str) -> Column:
    """Return an array of `N_STATISTICS` language-agnostic size and ratio features, all zero for null or empty text."""
    return make_text_udf(
        lambda texts: list_array(_compute_statistics(texts)), "array<float>"
    )(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts)
    counts = text_counts(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = words.count_bytes(byte_class("\n")) + 1
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    unigram_ids = words.window_ids(1, words.text)
    term_frequencies = np.bincount(unigram_ids)[unigram_ids]

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return words.count_words(mask) / n_words

    def char_ratio(characters: str) -> np.ndarray:
        return words.count_bytes(byte_class(characters)) / n_chars

    sizes = [
        words.counts,
        np.minimum(words.counts, 100),
        counts["word_chars"] / n_words,
        words.counts / n_lines,
    ]
    ratios = [
        counts["n_symbols"] / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        char_ratio(string.ascii_uppercase),
        char_ratio(string.digits),
        char_ratio(string.punctuation),
        char_ratio(".,;:"),
        char_ratio("!?"),
        word_ratio(word_lengths <= 3),
        word_ratio(term_frequencies == 1),
        word_ratio(words.ids + 1 == words.ahead(words.ids + 1, -1)),
        np.bincount(words.text, term_frequencies - 1, len(texts)) / n_words**2,
    ]
    return np.stack([*np.log1p(sizes), *ratios], axis=1).astype(np.float32)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices = lines_per_text.value_parent_indices().to_numpy()
    should_count = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    _, first_occurrences = np.unique(
        text_indices * len(lines) + dense_ids(lines), return_index=True
    )
    should_count[first_occurrences] = False
    return np.bincount(text_indices[should_count], minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Truncated n-grams at the end of a text are unique within it, so they never count as repeats.
    ngram_ids = words.window_ids(_REPEAT_WIDTH, words.text)
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    return words.count_words(
        np.any([words.ahead(is_repeated, -lag) for lag in range(_REPEAT_WIDTH)], axis=0)
    )
