"""Tests for sharding: jump hash against the published algorithm, and shard contents against the input."""

import re
import zlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import (
    read_documents,
    passthrough_columns_preserved,
    with_passthrough_columns,
)
from tests.support import assert_same_rows, collect_rows
from tickloom.llm import jobs
from tickloom.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tickloom.session import scoped_conf


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = Random(0)
    shard_counts = [1, 2, 16, 17, 1_000, 2**20]
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    hashed_df = keys_df.select(
        "key", *(jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts)
    )
    assert_same_rows(
        hashed_df,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    transitions_df = (
        spark.range(34_000)
        .groupBy(
            shard_for_key("id", 16).alias("old"), shard_for_key("id", 17).alias("new")
        )
        .count()
    )
    rows = collect_rows(transitions_df)
    assert all(new in (old, 16) for old, new, _ in rows)
    assert all(
        1_800 < sum(n for _, new, n in rows if new == shard) < 2_200
        for shard in range(17)
    )


def test_job_assigns_unique_contiguous_slots_per_shard(spark, corpus):
    assignments = collect_rows(jobs.jump_sharding(spark, corpus))
    slots_by_shard = defaultdict(list)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in read_documents(corpus)
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    for *_, shard, slot, grown_shard in assignments:
        assert 0 <= shard < 16 and grown_shard in (shard, 16)
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[0], row[4]) for row in assignments}) == len(
        {row[0] for row in assignments}
    )


def test_hot_key_is_split_across_tasks_and_written_in_slot_order(spark, tmp_path):
    docs = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.lit("hot").alias("source")
    )
    with scoped_conf(spark, {"spark.sql.adaptive.enabled": False}):
        stored_df = write_shards(
            assign_shards(docs, 4, key="source"), str(tmp_path / "shards")
        )
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in sorted(tmp_path.glob("shards/*/*.parquet"))
    ]
    assert max(map(len, slots_per_file)) < 1_500 and [
        slot for slots in slots_per_file for slot in slots
    ] == list(range(6_000))
    reassigned_df = assign_shards(docs.repartition(3), 4, key="source")
    assert_same_rows(stored_df.select(reassigned_df.columns), reassigned_df)


def test_assign_shards_preserves_passthrough_columns_and_avoids_python_udfs(
    spark, capsys
):
    docs = with_passthrough_columns(
        spark.range(5).toDF("doc_id"), "shard", "slot", "stripe", "identity"
    )
    assigned_df = assign_shards(docs, 1)
    assigned_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert passthrough_columns_preserved(assigned_df)
    assert sorted(collect_rows(assigned_df.select("shard", "slot"))) == [
        (0, n) for n in range(5)
    ]
