"""Exact final pass for oversized LSH forest buckets, where a node was compared with only some nodes sharing its root.

Most nodes can be pruned. Nodes in a bucket's largest cluster need no edges between them. Any other node can overlap
another cluster only in shingles that occur outside its own, and counting those rules out a match for nearly all of
them. The remaining nodes are compared with every possible match, using pairs of bounded-size blocks. Only edges
between clusters are emitted, never individual node pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import iter_chunks
from tickloom.llm.shingles import hash_shingle_sets, find_similar_rows

BLOCK_SHINGLES = 500_000
Store = Callable[[DataFrame], DataFrame]


def remaining_links(
    nodes: DataFrame, texts: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Return edges (`label`, `other`) between all clusters connected by two similar nodes with a common root.

    `nodes` has `root`, `node`, `label` (the node's cluster) and `n_shingles`; `texts` has `node` and `text`.
    """
    if nodes.isEmpty():
        return nodes.select("label", F.col("label").alias("other"))
    texts = texts.select("node", F.make_valid_utf8("text").alias("text")).dropna()
    largest_cluster = F.max(F.struct("count", "label"))["label"].alias("crowd")
    buckets = store(
        nodes.groupBy("root", "label").count().groupBy("root").agg(largest_cluster)
    )
    overlap_bounds = store(
        _shared_shingle_bounds(
            nodes.select("node", "label").distinct().join(texts, "node"), width
        )
    )

    # `reach` is the size of the largest shingle set that a node could still match.
    size = F.col("n_shingles")
    overlap = F.least("n_shingles", "outward")
    members = (
        nodes.join(buckets, "root")
        .drop("root")
        .distinct()
        .join(overlap_bounds, "label")
    )
    max_match_size = (
        F.call_function("div", overlap * (100 + percent), F.lit(percent)) - size
    )
    members = store(
        members.filter(100 * overlap >= percent * size).withColumn(
            "reach", max_match_size
        )
    )
    query_size_bound = F.when(F.col("label") != F.col("crowd"), F.col("reach"))
    limits = members.groupBy("crowd").agg(
        F.min(size).alias("smallest"), F.max(query_size_bound).alias("widest")
    )
    roles = {
        "asks": query_size_bound >= F.col("smallest"),
        "answers": size <= F.col("widest"),
    }
    members = members.join(
        store(limits.filter(F.col("smallest") <= F.col("widest"))), "crowd"
    ).withColumns(roles)

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        queries, candidates = (
            block_pair.filter(block_pair["is_asking"].to_numpy() == side)
            for side in (True, False)
        )
        query_labels = queries["label"].to_pylist()
        candidate_labels = candidates["label"].to_numpy()
        matches = find_similar_rows(
            queries["text"].combine_chunks(),
            candidates["text"].combine_chunks(),
            width,
            percent,
        )
        edges = [
            (label, other)
            for label, rows in zip(query_labels, matches)
            for other in set(candidate_labels[rows].tolist())
        ]
        edge_type = pa.struct(
            dict.fromkeys(["label", "other"], block_pair["label"].type)
        )
        return pa.Table.from_struct_array(pa.array(edges, edge_type))

    block_pairs = _build_block_pairs(members, store).join(texts, "node")
    schema = nodes.select("label", F.col("label").alias("other")).schema.toNullable()
    return block_pairs.groupBy("crowd", "asking_block", "answering_block").applyInArrow(
        compare_blocks, schema
    )


def _shared_shingle_bounds(texts: DataFrame, width: int) -> DataFrame:
    """Return an upper bound on the shingles each `label` shares with others: its total minus its exclusive shingles.

    Each chunk emits one row per shingle with its min and max label, plus a distinct shingle count per label.
    Sorting keeps a small cluster within one chunk. A large cluster spans several, so it may be overcounted.
    """

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for (chunk,) in iter_chunks(batch["text"]):
                shingle_sets = hash_shingle_sets(chunk, width)
                labels = batch["label"].take(
                    offset
                    + np.repeat(
                        np.arange(len(shingle_sets)), list(map(len, shingle_sets))
                    )
                )
                shingles = pa.table(
                    {
                        "shingle": np.concatenate(shingle_sets).view(np.int64),
                        "label": labels,
                    }
                )
                label_ranges = shingles.group_by(
                    "shingle", use_threads=False
                ).aggregate([("label", "min"), ("label", "max")])
                counts = shingles.group_by("label", use_threads=False).aggregate(
                    [("shingle", "count_distinct")]
                )
                yield from pa.concat_tables(
                    [label_ranges, counts], promote_options="default"
                ).to_batches()
                offset += len(shingle_sets)

    label_type = texts.schema["label"].dataType.simpleString()
    schema = f"shingle long, label_min {label_type}, label_max {label_type}, label {label_type}, shingle_count_distinct long"
    partials = (
        texts.repartitionByRange("label", "node")
        .sortWithinPartitions("label")
        .mapInArrow(aggregate_chunks, schema)
    )
    merged = partials.groupBy("shingle", "label").agg(
        F.when(F.min("label_min") == F.max("label_max"), F.min("label_min")).alias(
            "sole_owner"
        ),
        F.coalesce(F.sum("shingle_count_distinct"), F.lit(-1)).alias("change"),
    )
    deltas = merged.select(
        F.coalesce("label", "sole_owner").alias("label"), "change"
    ).dropna()
    return deltas.groupBy("label").agg(F.sum("change").alias("outward"))


def _build_block_pairs(members: DataFrame, store: Store) -> DataFrame:
    """Hash-partition query and candidate nodes into blocks, replicating each node for every block on the other side."""

    def count_blocks(role: str) -> Column:
        return F.ceil(
            F.sum(F.when(F.col(role), F.col("n_shingles"))) / BLOCK_SHINGLES
        ).alias(f"{role}_blocks")

    def assign_block(role: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(f"{role}_blocks"))

    def explode_blocks(role: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{role}_blocks") - 1))

    with_counts = members.join(
        store(
            members.groupBy("crowd").agg(count_blocks("asks"), count_blocks("answers"))
        ),
        "crowd",
    )
    queries = with_counts.filter("asks").select(
        "crowd",
        "node",
        "label",
        F.lit(True),
        assign_block("asks"),
        explode_blocks("answers"),
    )
    candidates = with_counts.filter("answers").select(
        "crowd",
        "node",
        "label",
        F.lit(False),
        explode_blocks("asks"),
        assign_block("answers"),
    )
    return queries.union(candidates).toDF(
        "crowd", "node", "label", "is_asking", "asking_block", "answering_block"
    )
