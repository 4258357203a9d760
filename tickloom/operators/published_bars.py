"""Operators for the bar topic, where one second may span several partial bars, which may be replayed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    SECOND,
    floor_time,
    micros_between,
    utc_date,
)
from tickloom.functions.trades import arrival_order, with_sort_key, trade_value
from tickloom.operators.bars import (
    Part,
    bar_start,
    finalize_bars,
    merge_partial_aggregates,
)
from tickloom.operators.codec import BAR, DocumentFormat, Field, decode_record_key
from tickloom.operators.ordered import ALL_ROWS

# Documents that differ only in `published_at` are duplicates of the same partial bar.
PARTIAL_BAR = BAR.only(*[column for column in BAR.columns if column != "published_at"])

# A partial bar whose sizes sum to zero has no VWAP to derive its traded value from,
# so the value is published explicitly in that case only.
PUBLISHED_BAR = DocumentFormat(
    [*BAR.fields, Field("unmatched_value", "number", "unmatched_value")]
)


def bar_records(partial_bars: DataFrame, position: Column) -> DataFrame:
    """Encode the output of `build_partial_bars` as bar topic records, with the current time as `published_at`."""
    unmatched_value = F.when(
        (F.col("size_per_sec") == 0) & (F.col("traded_value") != 0),
        F.col("traded_value"),
    )
    timestamped = partial_bars.withColumns(
        {"published_at": F.current_timestamp(), "unmatched_value": unmatched_value}
    )
    return PUBLISHED_BAR.encode(timestamped, position)


def read_bars(records: DataFrame) -> DataFrame:
    """Decode bar topic documents into typed rows with their record key and position, without merging them."""
    decoded = PUBLISHED_BAR.decode(records).filter("is_document")
    return decoded.withColumn("record_key", decode_record_key()).drop(
        "record_value", "is_document"
    )


def merge_partial_bars(partial_bars: DataFrame, sort_key: Column) -> DataFrame:
    """Merge partial bars from `read_bars` into complete bars.

    Assumes each partial bar was published exactly once, in `sort_key` order. Partial bars cannot
    distinguish a zero traded value from a missing one, so both produce a null VWAP.
    """
    partial_aggregate = _partial_bar_to_aggregate(
        F.coalesce(_partial_bar_value(), "unmatched_value"), sort_key
    )
    merged = merge_partial_aggregates(
        partial_bars, "bar_start", "symbol", "bar_end", part=partial_aggregate
    )
    bar_seconds = F.unix_seconds("bar_end") - F.unix_seconds("bar_start")
    return finalize_bars(
        merged.withColumn("traded_value", F.nullifzero("traded_value")), bar_seconds
    )


def decode_partial_bars(records: DataFrame) -> DataFrame:
    """Decode the bar documents with a non-null `bar_start` and add their `arrival` order."""
    partial_bars = PARTIAL_BAR.decode(records).filter(F.col("bar_start").isNotNull())
    return partial_bars.select(*PARTIAL_BAR.columns, arrival_order().alias("arrival"))


def deduplicate_partial_bars(
    partial_bars: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Deduplicate partial bars, keeping the earliest `arrival` and computing any `extra_aggregates`."""
    other_columns = [column for column in PARTIAL_BAR.columns if column != "bar_start"]
    return partial_bars.groupBy("bar_start", *other_columns).agg(
        F.min("arrival").alias("arrival"), *extra_aggregates
    )


def build_complete_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge deduplicated partial bars into one bar per symbol and start time.

    Closing values come from the partial bar with the latest tick.
    """
    part = _partial_bar_to_aggregate(
        _partial_bar_value(), F.struct("last_data_time", "arrival")
    )
    return finalize_bars(
        merge_partial_aggregates(partial_bars, "bar_start", "symbol", part=part),
        keep=["n_parts"],
    ).select(
        "symbol",
        "bar_start",
        F.col("n_parts").alias("n_pieces"),
        "size_per_sec",
        "vwap_price_per_sec",
        "last_data_time",
        "volume_till_now",
        "is_continuous",
    )


def compute_published_prices(records: DataFrame) -> DataFrame:
    """Compute `price` per symbol and traded second (`bar_start`) as the size-weighted mean of partial bar VWAPs."""
    return (
        decode_partial_bars(records)
        .filter(
            F.col("symbol").isNotNull()
            & F.col("vwap_price_per_sec").isNotNull()
            & (F.col("size_per_sec") > 0)
        )
        .select(PARTIAL_BAR.columns)
        .distinct()
        .groupBy(floor_time("bar_start", SECOND).alias("bar_start"), "symbol")
        .agg(_merged_price().alias("price"))
    )


def compute_last_partial_bar_errors(records: DataFrame) -> DataFrame:
    """Measure, per symbol and day, the error from charting only the last partial bar of each second."""
    priced_bars = decode_partial_bars(records).filter(
        F.col("symbol").isNotNull()
        & (F.col("vwap_price_per_sec") > 0)
        & (F.col("size_per_sec") > 0)
    )
    per_second = (
        deduplicate_partial_bars(priced_bars, F.count("*").alias("n_copies"))
        .groupBy("bar_start", "symbol")
        .agg(
            (F.count("*") > 1).alias("is_split"),
            F.sum(F.col("n_copies") - 1).alias("n_replays"),
            F.sum("size_per_sec").alias("size"),
            _merged_price().alias("price"),
            F.max_by(F.struct("vwap_price_per_sec", "size_per_sec"), "arrival").alias(
                "shown"
            ),
        )
    )
    prices = ("shown.vwap_price_per_sec", "price")
    return per_second.groupBy("symbol", utc_date("bar_start").alias("trade_date")).agg(
        F.count("*").alias("n_seconds"),
        F.count_if("is_split").alias("n_split"),
        F.sum("n_replays").alias("n_replays"),
        F.sum(F.col("size") - F.col("shown.size_per_sec")).alias("hidden_size"),
        F.max(
            F.when(F.col("is_split"), F.greatest(*prices) / F.least(*prices)).otherwise(
                1.0
            )
        ).alias("worst_ratio"),
    )


def compute_publish_latency(
    records: DataFrame, freshness_seconds: int = SECOND
) -> DataFrame:
    """Compute per-minute latency from bar end to first publication, with exact percentiles.

    Bars are counted per distinct latency first, so the percentiles sort a histogram instead of every bar.
    """
    histogram = (
        BAR.only("symbol", "bar_start", "bar_end", "published_at")
        .decode(records)
        .withColumn("delay", micros_between("bar_end", "published_at"))
        .filter(F.col("bar_start").isNotNull() & F.col("delay").isNotNull())
        .groupBy("bar_start", "symbol")
        .agg(F.min("delay").alias("first_delay"), F.max("delay").alias("worst"))
        .groupBy(floor_time("bar_start", MINUTE).alias("minute_start"), "first_delay")
        .agg(F.count("*").alias("n"), F.max("worst").alias("worst"))
    )
    delay_window = Window.partitionBy("minute_start").orderBy("first_delay")
    cumulative_histogram = histogram.withColumns(
        {
            "n_so_far": F.sum("n").over(delay_window),
            "n_all": F.sum("n").over(delay_window.rowsBetween(*ALL_ROWS)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("n_so_far") * 100 >= F.col("n_all") * percent,
                F.col("first_delay"),
            )
        )

    return cumulative_histogram.groupBy("minute_start").agg(
        F.sum("n").alias("n_bars"),
        F.sum(
            F.when(
                F.col("first_delay") <= freshness_seconds * MICROS_PER_SECOND,
                F.col("n"),
            ).otherwise(0)
        ).alias("n_fresh"),
        percentile(50).alias("median_us"),
        percentile(99).alias("p99_us"),
        F.max("worst").alias("worst_us"),
    )


def reconcile(
    records: DataFrame, ticks: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compare deduplicated partial bars with archived `ticks` per symbol and second, reporting the first mismatch.

    Both sides are unioned and aggregated together, which avoids a join and lets null symbols match.
    """
    partial_bars = decode_partial_bars(records).select(PARTIAL_BAR.columns).distinct()
    live_columns = [
        "size_per_sec",
        _partial_bar_value(),
        "volume_till_now",
        F.lit("live"),
    ]
    archive_columns = ["trade_size", trade_value(), "volume", F.lit("archive")]
    combined = (
        partial_bars.select("symbol", floor_time("bar_start", SECOND), *live_columns)
        .union(
            ticks.filter(F.col("trade_time").isNotNull()).select(
                "symbol", bar_start(), *archive_columns
            )
        )
        .toDF("symbol", "bar_start", "size", "value", "volume", "side")
    )

    def side_column(side: str, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name))

    def differs(name: str) -> Column:
        return ~F.col(f"live_{name}").eqNullSafe(F.col(f"archive_{name}"))

    sides = ("live", "archive")
    per_second = combined.groupBy("symbol", "bar_start").agg(
        F.count(side_column("live", "side")).alias("n_pieces"),
        F.count(side_column("archive", "side")).alias("n_ticks"),
        *[F.sum(side_column(side, "size")).alias(f"{side}_size") for side in sides],
        *[
            F.try_divide(
                F.sum(side_column(side, "value")), F.sum(side_column(side, "size"))
            ).alias(f"{side}_vwap")
            for side in sides
        ],
        *[F.max(side_column(side, "volume")).alias(f"{side}_volume") for side in sides],
    )
    max_diff = tolerance * F.greatest(F.abs("live_vwap"), F.abs("archive_vwap"))
    status = (
        F.when(F.col("n_pieces") == 0, "archive_only")
        .when(F.col("n_ticks") == 0, "live_only")
        .when(differs("size"), "size_differs")
        .when(
            F.coalesce(
                F.abs(F.col("live_vwap") - F.col("archive_vwap")) > max_diff,
                differs("vwap"),
            ),
            "price_differs",
        )
        .when(differs("volume"), "volume_differs")
        .otherwise("match")
    )
    return per_second.select(
        "symbol", "bar_start", status.alias("status"), *per_second.columns[2:]
    )


def _partial_bar_value() -> Column:
    return F.col("vwap_price_per_sec") * F.col("size_per_sec")


def _merged_price() -> Column:
    return F.sum(_partial_bar_value()) / F.sum("size_per_sec")


def _partial_bar_to_aggregate(traded_value: Column, sort_key: Column) -> Part:
    last_values = [
        with_sort_key(name, sort_key)
        for name in ("last_data_time", "volume_till_now", "is_continuous")
    ]
    return Part(F.lit(1), traded_value, "size_per_sec", *last_values)
