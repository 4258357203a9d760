"""MinHash sketches and exact Jaccard similarity over the word shingles of whole texts.

A text's shingle set holds its distinct `width`-word n-grams after ASCII lowercasing. A shorter text is one shingle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tickloom.llm.batches import (
    TokenizedTexts,
    list_array,
    mix_hashes,
    struct_array,
    make_text_udf,
)

# An LSH tree label is a root (a hash of several MinHash values) followed by a path of one byte per remaining value.
ROOT_VALUES = 4
PATH_DIGITS = 7


def sketch(text: Column | str, width: int, num_trees: int) -> Column:
    """Return a struct of the set's size `n_shingles`, its 128-bit `digest`, and tree labels in `roots` and `paths`."""
    rng = np.random.default_rng(0)
    multipliers, addends = rng.integers(
        2**32, size=(2, num_trees * (ROOT_VALUES + PATH_DIGITS)), dtype=np.uint32
    )

    def kernel(texts: pa.Array) -> pa.Array:
        sets = hash_shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets).astype(np.uint32)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        minhashes = np.zeros((len(multipliers), len(sets)), np.uint64)
        for row, multiplier, addend in zip(minhashes, multipliers | 1, addends):
            row[sizes > 0] = np.minimum.reduceat(hashes * multiplier + addend, offsets)

        levels = minhashes.reshape(-1, num_trees, len(sets))
        roots = np.arange(num_trees, dtype=np.uint64)[:, None] << np.uint64(32)
        for level in levels[:ROOT_VALUES]:
            roots = mix_hashes(roots + level)
        paths = np.zeros_like(roots)
        for level in levels[ROOT_VALUES:]:
            paths = paths << np.uint64(8) | mix_hashes(level) >> np.uint64(56)
        return struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            roots=list_array(roots.T.astype(np.int64)),
            paths=list_array(paths.T.astype(np.int64)),
        )

    return make_text_udf(
        kernel, "n_shingles long, digest binary, roots array<long>, paths array<long>"
    )(text)


def is_similar(
    text: Column | str, other: Column | str, width: int, threshold_pct: int
) -> Column:
    """Check whether the exact Jaccard similarity is at least `threshold_pct` percent. Compares words, not hashes."""

    def kernel(texts: pa.Array, others: pa.Array) -> pa.Array:
        n_pairs = len(texts)
        words = TokenizedTexts(pc.ascii_lower(pa.concat_arrays([texts, others])))
        is_start = _is_shingle_start(words, width)
        shingles = words.window_ids(width, words.text % n_pairs)[is_start]
        side, pair = np.divmod(words.text[is_start], n_pairs)
        in_set = np.zeros((2, len(words)), bool)
        pair_ids = np.zeros(len(words), np.int64)
        in_set[side, shingles], pair_ids[shingles] = True, pair
        overlap, union = (
            np.bincount(pair_ids[mask], minlength=n_pairs)
            for mask in (in_set.all(0), in_set.any(0))
        )
        return pa.array((union > 0) & (100 * overlap >= threshold_pct * union))

    return make_text_udf(kernel, "boolean")(text, other)


def find_similar_rows(
    texts: pa.Array, others: pa.Array, width: int, threshold_pct: int
) -> Iterator[np.ndarray]:
    """For each text, yield the indices of the `others` that satisfy `is_similar`."""
    if not len(texts) or not len(others):
        return
    words = TokenizedTexts(pc.ascii_lower(pa.concat_arrays([texts, others])))
    sets = _distinct_per_text(
        words, words.window_ids(width, np.zeros(len(words), np.int64)), width
    )
    other_shingles = np.concatenate(sets[len(texts) :])
    sizes = np.array([len(ids) for ids in sets[len(texts) :]])
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    overlap = np.zeros_like(sizes)
    for shingles in sets[: len(texts)]:
        in_set = np.zeros(len(words), bool)
        in_set[shingles] = True
        overlap[sizes > 0] = np.add.reduceat(
            in_set[other_shingles], offsets, dtype=np.int64
        )
        yield np.flatnonzero(
            (overlap > 0)
            & (100 * overlap >= threshold_pct * (len(shingles) + sizes - overlap))
        )


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    hashes = np.zeros(len(words), np.uint64)
    for offset in range(width):
        hashes = mix_hashes(hashes + words.ahead(word_hashes, offset))
    return _distinct_per_text(words, hashes, width)


def _is_shingle_start(words: TokenizedTexts, width: int) -> np.ndarray:
    return words.remaining() >= np.minimum(width, words.counts)[words.text]


def _distinct_per_text(
    words: TokenizedTexts, windows: np.ndarray, width: int
) -> list[np.ndarray]:
    is_start = _is_shingle_start(words, width)
    sets = []
    for shingles in np.split(
        windows[is_start], np.cumsum(words.count_words(is_start))[:-1]
    ):
        shingles.sort()
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets
