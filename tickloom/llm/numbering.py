"""Consecutive row numbers within a few large groups, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_STRIPES = 2**18
_MIN_STRIPE_ROWS = 100


def with_row_numbers(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a zero-based row number within `group_col`, which must be non-null and of bounded cardinality.

    Each group is hash-partitioned on `id_cols` into a number of stripes proportional to its size. Each stripe is
    numbered independently and offset by the row count of the preceding stripes, so the order is pseudo-random but
    deterministic. The two broadcast tables have one row per group, plus at most `MAX_STRIPES` rows.

    `df` is scanned several times, so it should be materialized. The result is sorted by group and row number.
    """
    rows_per_stripe = max(_MIN_STRIPE_ROWS, df.count() // MAX_STRIPES + 1)
    keyed = df.select(
        F.struct("*").alias("row"),
        F.col(group_col).alias("group"),
        F.struct(*id_cols).alias("identity"),
    )
    stripe_counts = keyed.groupBy("group").agg(
        F.ceil(F.count("*") / rows_per_stripe).alias("stripes")
    )
    striped = keyed.join(F.broadcast(stripe_counts), "group").withColumn(
        "stripe", F.pmod(F.hash("identity"), "stripes")
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("group").orderBy("stripe")
    ) - F.col("count")
    offsets = (
        striped.groupBy("group", "stripe")
        .count()
        .select("group", "stripe", preceding_count.alias("start"))
    )
    index_in_stripe = (
        F.row_number().over(Window.partitionBy("group", "stripe").orderBy("identity"))
        - 1
    )
    return (
        striped.repartitionByRange("group", "stripe")
        .withColumn("in_stripe", index_in_stripe)
        .join(F.broadcast(offsets), ["group", "stripe"])
        .select(
            F.col("row")
            .withField(output_col, F.col("start") + F.col("in_stripe"))
            .alias("row")
        )
        .select("row.*")
    )
