"""Test LSH forest deduplication against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

from tests.llm.corpus import (
    read_documents,
    ascii_lower,
    generate_text,
    split_on_whitespace,
    table,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import crowds, jobs, near_duplicates
from tickloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(docs, threshold_pct):
    shingle_sets = []
    for doc_id, text in docs:
        words = split_on_whitespace(ascii_lower(text))
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[pos : pos + 5])
                    for pos in range(max(len(words) - 4, bool(words)))
                },
            )
        )
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if groups[id_a] is not groups[id_b] and 100 * (
            overlap := len(a & b)
        ) >= threshold_pct * (len(a) + len(b) - overlap):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}"
    return " ".join(words)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_near_dedup_job_matches_brute_force(spark, corpus):
    assert_same_rows(
        jobs.near_dedup(spark, corpus), brute_force_groups(read_documents(corpus), 85)
    )


def test_handles_transitive_matches_threshold_boundary_case_folding_and_duplicate_ids(
    spark,
):
    chained_texts = [numbered_words("c", 6 * n, 6 * n + 100) for n in range(40)]
    boundary_texts = [
        numbered_words(prefix, 0, end)
        for prefix, end in (("a", 104), ("a", 89), ("b", 104), ("b", 88))
    ]
    short_texts = [
        "Two  words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
        "x x x x x",
        "x x x x x x x",
    ]
    docs = list(
        zip(
            Random(0).sample(range(100), 100),
            [*chained_texts, *boundary_texts, *short_texts],
        )
    )
    docs += [
        (100, generate_text(1, 30)),
        (101, generate_text(2, 30)),
        (102, generate_text(1, 30)),
        (102, generate_text(2, 30)),
    ]
    docs += [
        (103, generate_text(3, 30)),
        (104, generate_text(3, 30)),
        (104, generate_text(4, 200)),
        (105, apply_random_edits(generate_text(4, 200), 1, 0)),
    ]
    expected = brute_force_groups(docs, 85)
    assert sum(is_canonical for *_, is_canonical in expected) == 1 + 3 + 5 + 2
    assert_same_rows(
        near_duplicate_groups(table(spark, "documents", docs), 85), expected
    )


def test_groups_skewed_buckets_exactly_without_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text("base", 300)
    shared_prefix = generate_text("passage", 100)
    pair_counts = []
    texts = [base_text] * 200 + [
        apply_random_edits(base_text, 1 + n % 9, n) for n in range(900)
    ]
    texts += [f"{shared_prefix} {generate_text(n // 2, 40)} end{n}" for n in range(400)]
    docs = list(enumerate(Random(1).sample(texts, len(texts))))
    original_filter = near_duplicates._plausible

    def spy_candidate_filter(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_filter(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_plausible", spy_candidate_filter)
    assert_same_rows(
        near_duplicate_groups(table(spark, "documents", docs)),
        brute_force_groups(docs, 80),
    )
    assert pair_counts[0] < 120 * len(docs)


def test_blockwise_fallback_finds_edges_missed_by_earlier_passes(spark, monkeypatch):
    rng = Random(3)
    words = generate_text("base", 120).split()
    edge_counts = []
    trimmed_texts = (
        " ".join(words[rng.randrange(12) : 120 - rng.randrange(12)]) for _ in range(400)
    )
    docs = [
        (n, apply_random_edits(text, n % 4, n)) for n, text in enumerate(trimmed_texts)
    ]

    def spy_remaining_links(*args):
        edges_df = crowds.remaining_links(*args)
        edge_counts.append(edges_df.filter("label <> other").count())
        return edges_df

    monkeypatch.setattr(near_duplicates, "remaining_links", spy_remaining_links)
    monkeypatch.setattr(crowds, "BLOCK_SHINGLES", 3_000)
    groups_df = near_duplicate_groups(
        table(spark, "documents", docs), 85, region_size=2
    )
    assert_same_rows(groups_df, brute_force_groups(docs, 85))
    assert edge_counts[0] > 0


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (1, apply_random_edits(text, 3, 0)),
        (3, "x"),
        (3, "x"),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs = with_passthrough_columns(
        table(spark, "documents", rows), "kept", "nth", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        [row for index, row in enumerate(collect_rows(docs)) if index not in (0, 2)],
    )
