"""Test token chunks against the reference tokenizer, and check packing bounds and lossless round trips."""

import math
import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    read_documents,
    generate_text,
    passthrough_columns_preserved,
    table,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import jobs
from tickloom.llm.packing import assemble_sequences, pack_pieces, plan_layouts
from tickloom.llm.tokenizing import DEFAULT_TOKENIZER, tokenize_documents


def tokenizer_path(filename=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def encode_texts(texts, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def test_packing_job_packs_all_chunks_contiguously(spark, corpus):
    docs, expected = read_documents(corpus), []
    for (doc_id, _), token_ids in zip(docs, encode_texts([text for _, text in docs])):
        for index, end in enumerate(range(len(token_ids), 0, -1024)[::-1]):
            chunk = token_ids[max(end - 1024, 0) : end]
            expected.append(
                (
                    doc_id,
                    index,
                    end - len(chunk),
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    packed_rows = collect_rows(jobs.sequence_packing(spark, corpus))
    sequence_lengths = Counter()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    for *_, length, _, sequence_id, offset in sorted(
        packed_rows, key=lambda row: row[5:]
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 1024
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 1024)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding_for_any_whitespace(spark, name):
    rng = Random(2)
    fragments = [*"  \n\t\u00a0\u2003\x85\x1c", *"aZéíàŝ×7.,'語", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    chunks_df = tokenize_documents(
        table(spark, "documents", enumerate(texts)).coalesce(1),
        tokenizer_file=tokenizer_path(name),
    )
    assert_same_rows(
        chunks_df.select("doc_id", "ids"), enumerate(encode_texts(texts, name))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    counts=st.dictionaries(
        st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)
    )
)
def test_plan_assigns_each_chunk_exactly_once(counts):
    assigned_counts = Counter()
    for layout, n_sequences in plan_layouts(counts, 40):
        assert sum(layout) <= 40 and n_sequences > 0
        assigned_counts.update(
            {length: layout.count(length) * n_sequences for length in layout}
        )
    assert assigned_counts == counts


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    # Best-fit packing would pair the length-4 chunks and need five sequences.
    assert plan_layouts({4: 4, 3: 8}, 10) == [((4, 3, 3), 4)]


def test_fills_gaps_with_up_to_three_chunks_then_falls_back_to_best_fit():
    plan = plan_layouts({90: 2, 10: 1, 70: 1, 15: 2, 61: 1, 13: 3, 7: 1}, 100)
    assert sorted(plan) == [
        ((61, 13, 13, 13), 1),
        ((70, 15, 15), 1),
        ((90, 7), 1),
        ((90, 10), 1),
    ]


def test_packing_round_trips_documents_and_preserves_passthrough_columns(spark):
    texts = [generate_text(n, n % 17) for n in range(60)]
    chunks_df = tokenize_documents(
        with_passthrough_columns(
            table(spark, "documents", enumerate(texts)), "piece"
        ).coalesce(1),
        capacity=16,
    )
    packed_df = pack_pieces(
        with_passthrough_columns(
            chunks_df.drop("start"), "offset", "sequence_id", "number"
        ),
        capacity=16,
    )
    assert passthrough_columns_preserved(packed_df)
    sequences = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert (
        reconstructed == dict(enumerate(encode_texts(texts)))
        and max(map(len, sequences.values())) == 16
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 17), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            16,
        )
