"""Arrow batch utilities for running NumPy kernels on Spark text columns and tokenizing texts."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
_WHITESPACE = " \t\n\v\f\r"


def byte_class(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a boolean byte lookup table for the ASCII `characters`. Non-ASCII bytes map to `beyond_ascii`."""
    return np.array(
        [chr(byte) in characters if byte < 128 else beyond_ascii for byte in range(256)]
    )


NOT_SPACE = ~byte_class(_WHITESPACE)
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)
UTF8_START_BYTE = np.arange(256) & 0xC0 != 0x80


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `kernel` in an Arrow UDF that processes one or more text columns in chunks.

    Nulls are replaced with empty strings and invalid UTF-8 bytes with U+FFFD before the kernel runs.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(*chunk) for chunk in iter_chunks(*columns)])

    def text_udf(*texts: Column | str) -> Column:
        return F.arrow_udf(apply_kernel, return_type)(
            *[F.coalesce(F.make_valid_utf8(text), F.lit("")) for text in texts]
        )

    return text_udf


def iter_chunks(
    *columns: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield chunks of whole rows, about `size` bytes each, so kernel memory scales only with the longest text."""
    row_bytes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_bytes) // size)) + 1
    for start, end in pairwise([0, *boundaries, len(row_bytes)]):
        yield [column[start:end] for column in columns]


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.withColumns({name: struct_col[name] for name in field_names})


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def dense_ids(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode `keys` as consecutive integer IDs starting at 0."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


class TokenizedTexts:
    """A chunk of texts tokenized into flat arrays. A word is a maximal run of the bytes in `word_bytes`.

    `data` concatenates the newline-terminated texts, and `offsets` marks where each begins. Per word, `starts` and
    `ends` are byte offsets into `data`, `text` is the index of its text, and `ids` is its index in `vocabulary`.
    Text `i` has `counts[i]` words, starting at word index `bounds[i]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(terminated).to_numpy())]
        )
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])
        in_word = self.look_up(word_bytes)
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

        word_offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        words = pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(word_offsets), pa.py_buffer(self.data[in_word])
        )
        encoded = words.dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.starts)

    def look_up(self, table: np.ndarray) -> np.ndarray:
        """Map each byte of `data` through a lookup table of 256 single-byte values."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes matching `byte_mask` in each text, excluding the appended newline."""
        counts = np.add.reduceat(
            self.look_up(byte_mask), self.offsets[:-1], dtype=np.int32
        )
        return counts.astype(np.int64) - int(byte_mask[ord("\n")])

    def count_words(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or an array of word indices."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike word IDs, hashes are stable across chunks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Lead per-word `values` by `offset` words (lag if negative) within each text, padding with zeros."""
        shifted = np.roll(values, -offset)
        for step in range(abs(offset)):
            pad_indices = (
                self.bounds[1:] - 1 - step if offset > 0 else self.bounds[:-1] + step
            )
            shifted[pad_indices[self.counts > step]] = 0
        return shifted

    def window_ids(self, width: int, scope: np.ndarray) -> np.ndarray:
        """Return a dense ID per word for its (`scope`, n-gram) pair. The n-gram spans up to `width` words from it."""
        keys, base = scope, len(self.vocabulary) + 1
        for step in range(width):
            if int(keys.max(initial=0)) >= 2**62 // base:
                keys = dense_ids(keys)
            keys = keys * base + self.ahead(self.ids + 1, step)
        return dense_ids(keys)
