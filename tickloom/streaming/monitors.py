"""Feed monitors that keep their state in fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between, utc_date
from tickloom.operators.codec import decode_record_key
from tickloom.operators.sketches import quantiles
from tickloom.streaming.arrival_clock import with_arrival_watermark

# Capacity of the frequent-items sketch, which bounds the count error to 0.1% of all records.
_TRACKED_KEYS = 3_000


def delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute arrival delay quantiles per exchange and arrival minute. Intended for append mode."""
    delay = micros_between("trade_time", "received_at")
    minute_stats = (
        with_arrival_watermark(
            ticks, "received_at", keep=F.col("trade_time").isNotNull()
        )
        .groupBy("exchange_code", F.window("received_at", "1 minute"))
        .agg(
            F.count("*").alias("n_ticks"),
            F.max(delay).alias("max_us"),
            *quantiles(delay, [50, 95, 99], "us"),
        )
    )
    return minute_stats.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "minute_start"
    )


def find_frequent_keys(records: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return each day's `day_records` count and the `hot` keys with at least `min_share` of it. Use in update mode."""
    top_keys = F.call_function(
        "approx_top_k",
        F.hex("record_key"),
        F.lit(int(2 / min_share)),
        F.lit(_TRACKED_KEYS),
    )
    return (
        records.filter(F.col("record_key").isNotNull())
        .groupBy(utc_date("appended_at").alias("append_date"))
        .agg(F.count("*").alias("day_records"), top_keys.alias("hot"))
        .withColumn(
            "hot",
            F.filter(
                "hot", lambda entry: entry["count"] >= min_share * F.col("day_records")
            ),
        )
    )


def explode_hot_keys(daily_hot_keys: DataFrame) -> DataFrame:
    """Explode the output of `find_frequent_keys` into one row per day and hot key."""
    return (
        daily_hot_keys.select("*", F.inline("hot"))
        .withColumn("record_key", F.unhex("item"))
        .select(
            "append_date",
            decode_record_key(),
            F.col("count").alias("est_records"),
            "day_records",
        )
    )
