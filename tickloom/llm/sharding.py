"""Sharding with jump consistent hashing (Lamping and Veach, 2014), using only built-in DataFrame functions."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.numbering import with_row_numbers

MAX_SHARDS = 2**20
# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. Exceeding this limit raises an error (probability below 1e-50 per key).
_MAX_JUMPS = 128


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a shard in [0, `num_shards`). Uses decimals to emulate unsigned arithmetic."""
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")

    def to_uint64(value: Column) -> Column:
        return F.pmod(value, F.lit(Decimal(2**64))).cast("decimal(20,0)")

    def make_state(random: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            random.alias("random"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        random = to_uint64(acc.random * F.lit(Decimal(_MULTIPLIER)) + 1)
        high_bits = F.call_function("div", random, F.lit(2**33))
        target = F.floor((acc.target + 1) * (F.lit(float(2**31)) / (high_bits + 1)))
        return F.when(
            acc.target < num_shards, make_state(random, acc.target, target)
        ).otherwise(acc)

    def finalize(acc: Column) -> Column:
        return F.when(acc.target >= num_shards, acc.shard.cast("int")).otherwise(
            F.raise_error("too many jumps")
        )

    initial_state = make_state(
        to_uint64(seed.cast("decimal(20,0)")), F.lit(-1), F.lit(0)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards, _MAX_JUMPS)),
        initial_state,
        jump,
        finalize,
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key. Keys are hashed as strings, so 7 and '7' share a shard. Null is a valid key.

    Adding a shard moves about 1 / (`num_shards` + 1) of the keys to the new shard and leaves the rest in place.
    """
    return jump_hash(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string")),
        num_shards,
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `shard`, which depends only on `key` and `num_shards`, and `slot`, a contiguous 0-based index within it.

    Slots are ordered by a hash of `id_cols`, which randomizes row order and keeps numbering parallel even if one
    skewed key fills a shard. Rows with null, empty or long values are kept, duplicates get adjacent slots, and empty
    input yields empty output. Existing `shard` and `slot` columns are overwritten; all others are preserved.
    """
    return with_row_numbers(
        docs.withColumn("shard", shard_for_key(key, num_shards)),
        "shard",
        id_cols,
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to the new directory `path` and read it back.

    Each `shard=N` partition holds Parquet files of consecutive slots, ordered by file name.
    """
    sharded_df.write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
