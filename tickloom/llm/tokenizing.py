"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import iter_chunks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 24
# Larger than other chunk sizes because each distinct word is looked up once per chunk.
_CHUNK_BYTES = 2**21
_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids array<int>"

# The byte-level pre-tokenizer never splits Latin letters with an optional leading space, so they only need BPE merges.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]{1,64}")
# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at U+0100.
_CODEPOINT_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()),
        256,
    )
)


def tokenize_documents(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document's `text`, append `eos_id`, and return one row per piece of at most `capacity` tokens.

    Only documents longer than `capacity` are split. The first piece may be shorter; the rest are full length.
    The output columns are `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, `ids_crc32`
    (checksum of the ids as little-endian 32-bit integers) and `ids`.

    `tokenizer_file` is read on the driver and broadcast to the executors. It defaults to `DEFAULT_TOKENIZER` in
    the TOKENIZER_DIR directory. Special token strings are encoded as ordinary text.
    Null or empty text yields only `eos_id`. Rows with a null or duplicate `doc_id` are processed normally, extra
    columns are ignored, and empty input yields empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    # Each worker deserializes a broadcast once, so an encoder stored in it, and its word cache, is reused across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _Encoder(
                    broadcast_state.value["definition"]
                )
            encode = broadcast_state.value["encoder"]
            offset = 0
            for (texts,) in iter_chunks(batch["text"], size=_CHUNK_BYTES):
                yield _pieces(
                    batch["doc_id"][offset : offset + len(texts)],
                    *encode(texts),
                    capacity,
                    eos_id,
                )
                offset += len(texts)

    texts = docs.select(
        "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
    )


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    capacity: int,
    eos_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<i4", copy=False)
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    piece_offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids_crc32": pa.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(piece_offsets)], pa.int64()
            ),
            "ids": pa.ListArray.from_arrays(piece_offsets, ids),
        }
    )


class _Encoder:
    """Encode texts as token ids. If tokens cannot span words (byte-level BPE), each distinct word is encoded once."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._known = {}
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = _build_bpe_merger(json.loads(self._tokenizer.to_str()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        segments, text_offsets = (
            _pretokenize(texts) if self._merge else (texts, np.arange(len(texts) + 1))
        )
        segments = segments.dictionary_encode()
        packed = pa.array(
            self._packed_ids(segments.dictionary), pa.large_binary()
        ).take(segments.indices)
        token_offsets = (
            np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1) // 4
        )
        return (
            np.frombuffer(packed.buffers()[2], np.int32, token_offsets[-1]),
            token_offsets[text_offsets],
        )

    def _packed_ids(self, distinct_segments: pa.Array) -> list[bytes]:
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        return [
            cached or self._encode(segment)
            for segment, cached in zip(segments, map(self._known.get, segments))
        ]

    def _encode(self, segment: str) -> bytes:
        if self._merge and _SINGLE_PRETOKEN_PATTERN.fullmatch(segment):
            ids = self._merge(segment)
        else:
            ids = self._tokenizer.encode_batch_fast(
                [segment], add_special_tokens=False
            )[0].ids
        packed = array("i", ids).tobytes()
        if (
            len(self._known) < _WORD_CACHE_SIZE
            and len(segment) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[segment] = packed
        return packed


def _build_bpe_merger(config: dict) -> Callable[[str], list[int]] | None:
    """Build a fast single-word encoder for plain byte-level BPE with ids in merge order; otherwise return None."""
    model = config["model"]
    pretok = config["pre_tokenizer"] or {}
    is_byte_level = (
        pretok.get("type") == "ByteLevel"
        and pretok["use_regex"]
        and not pretok["add_prefix_space"]
    )
    unsupported_options = [
        config["normalizer"],
        *(not token["special"] for token in config["added_tokens"]),
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if not all(
        vocab[earlier] < vocab[later] for earlier, later in pairwise(merged_tokens)
    ):
        return None
    tokens = [*(token for token in vocab if len(token) == 1), *merged_tokens]
    ranks = {
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): vocab[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "words", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word and punctuation segments, and return them with the offsets that delimit each text.

    Splits only where the byte-level pre-tokenizer always does, and where doing so cannot change how either side is
    pre-tokenized: before a space adjacent to a known non-whitespace character, around a line feed between two such
    characters, and between an ASCII letter and a following visible ASCII non-letter.
    """
    # Copy the array so that its buffers start at the first text.
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    visible = (data > 0x20) & (data < 0x7F)
    letter = (data | 0x20) - ord("a") < 26
    current = data[1:-1]
    # No character from U+00C0 to U+0FFF is whitespace.
    prev_non_ws = visible[:-2]
    next_non_ws = visible[2:] | (data[2:] >= 0xC3) & (data[2:] <= 0xE0)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (current == ord(" ")) & (prev_non_ws | next_non_ws) | letter[
        :-2
    ] & visible[1:-1] & ~letter[1:-1]
    line_feeds = np.flatnonzero((current == ord("\n")) & prev_non_ws & next_non_ws) + 1
    is_split[line_feeds] = is_split[line_feeds + 1] = is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    segments = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), texts.buffers()[2]
    )
    return segments, np.searchsorted(split_offsets, offsets)
