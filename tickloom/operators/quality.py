"""Data quality checks and cleanup for the tick archive: duplicates, invalid values, bad prints, gaps and late data."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, add_seconds, utc_date
from tickloom.functions.numbers import exceeds_tolerance
from tickloom.functions.trades import event_order, is_trade, serial_number
from tickloom.operators.ordered import OrderedGroups, max_before, previous
from tickloom.operators.series import SYMBOL_DAY, order_trades
from tickloom.sources.storage import materialize
from tickloom.sources.stored import VersionedTable


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Keep each trade's latest delivery, adding `n_deliveries` and a `conflicting` flag for price or size mismatches.

    The deduplication key is symbol, day and serial. Ticks missing any of these are never treated as duplicates.
    """
    has_key = (
        F.col("symbol").isNotNull()
        & F.col("trade_time").isNotNull()
        & F.col("serial").isNotNull()
    )
    has_conflict = (F.min("price") != F.max("price")) | (
        F.min("trade_size") != F.max("trade_size")
    )
    return (
        ticks.groupBy(
            "symbol",
            "serial",
            utc_date("trade_time"),
            F.when(~has_key, F.col("tick_id")),
        )
        .agg(
            *[
                F.max_by(name, "tick_id").alias(name)
                for name in ticks.drop("symbol", "serial").columns
            ],
            F.count("*").alias("n_deliveries"),
            F.coalesce(has_conflict, F.lit(False)).alias("conflicting"),
        )
        .select(*ticks.columns, "n_deliveries", "conflicting")
    )


def settled_trades(ticks: DataFrame) -> DataFrame:
    """Return the corrected trades: the latest delivery of each, excluding bad prints."""
    latest_trades = materialize(
        deduplicate_trades(ticks).filter(is_trade()).select(ticks.columns)
    )
    return latest_trades.join(detect_bad_prints(latest_trades), "tick_id", "left_anti")


def validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a tick violates it."""
    trade_time = F.col("trade_time")
    received_at = F.col("received_at")
    return {
        "bad_symbol": F.col("symbol").isNull()
        | ~F.col("symbol").rlike(r"\A[0-9A-Z]+\z"),
        "no_time": trade_time.isNull(),
        "future_time": trade_time > received_at,
        "stale_time": trade_time < add_seconds(received_at, -DAY),
        "bad_price": F.col("price").isNull() | (F.col("price") <= 0),
        "bad_size": F.col("trade_size").isNull() | (F.col("trade_size") <= 0),
        "crossed_quote": F.col("bid") > F.col("ask"),
        "volume_below_size": F.col("volume") < F.col("trade_size"),
    }


def split_valid(ticks: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid ticks to the clean table and quarantine the rest with their `broken_rules`.

    Both tables are partitioned by arrival date. Every date in the input is overwritten in both tables,
    even if that leaves a partition empty. Returns the contents of the quarantine table.
    """
    rules = validation_rules()
    violations = [F.when(is_violated, name) for name, is_violated in rules.items()]
    is_valid = F.coalesce(*violations).isNull()
    ticks = ticks.withColumn("received_date", utc_date("received_at"))
    quarantined = ticks.filter(~is_valid).withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    )
    clean_table = VersionedTable(clean_path, ticks.schema.toDDL(), ["received_date"])
    quarantine_table = VersionedTable(
        quarantine_path, quarantined.schema.toDDL(), ["received_date"]
    )
    input_partitions = clean_table.partitions_of(ticks)
    clean_table.replace(ticks.filter(is_valid), also=input_partitions)
    quarantine_table.replace(quarantined, also=input_partitions)
    return quarantine_table.read(ticks.sparkSession)


def detect_bad_prints(
    ticks: DataFrame, half_window: int = 5, tolerance: float = 0.02, min_trades: int = 5
) -> DataFrame:
    """Find trades priced more than `tolerance` from the rolling median over `half_window` trades on either side."""
    price = F.col("price")
    sorted_prices = F.col("ranked")
    count = F.size(sorted_prices)
    median = (
        F.get(sorted_prices, F.shiftright(count - 1, 1))
        + F.get(sorted_prices, F.shiftright(count, 1))
    ) / 2
    # The median lies between the window's min and max, so this prefilter rules out nearly all trades without a sort.
    is_candidate = (price > F.array_min("around") * (1 + tolerance)) | (
        price < F.array_max("around") * (1 - tolerance)
    )
    return (
        order_trades(ticks)
        .with_neighbours("around", "price", half_window)
        .rows.filter(is_candidate)
        .withColumn("ranked", F.sort_array(F.array_compact("around")))
        .filter(count >= min_trades)
        .select(
            "tick_id", "symbol", "trade_time", "price", median.alias("median_price")
        )
        .withColumn("price_ratio", price / F.col("median_price"))
        .filter(exceeds_tolerance(F.col("price_ratio"), tolerance))
    )


def detect_volume_gaps(ticks: DataFrame) -> DataFrame:
    """Find ticks where the change in cumulative volume differs from the trade size."""
    required_columns = ["symbol", "trade_time", "trade_size", "volume"]
    complete_ticks = ticks.dropna(subset=required_columns).withColumn(
        "trade_date", utc_date("trade_time")
    )
    deduped = complete_ticks.groupBy(*required_columns, "serial", "trade_date").agg(
        F.min("tick_id").alias("tick_id")
    )
    ordered = OrderedGroups.of(
        deduped, SYMBOL_DAY, event_order(), source=complete_ticks
    )
    missing_size = F.col("volume") - F.col("prev_volume") - F.col("trade_size")
    return (
        ordered.with_columns(prev_volume=previous(F.col("volume")))
        .rows.select(
            "tick_id",
            "symbol",
            "trade_time",
            "volume",
            "prev_volume",
            missing_size.alias("missing_size"),
        )
        .filter(F.col("missing_size") != 0)
    )


def find_missing_serials(ticks: DataFrame, reports: DataFrame) -> DataFrame:
    """Find ranges of missing serials, with the times of the preceding and following trades where known.

    Each symbol and day is expected to run from serial 1 to the highest one delivered or listed in the exchange
    `reports`. A tick whose trade time is null, or more than a week from its arrival time, still counts as
    delivered and is assigned to its arrival date.
    """
    has_valid_time = (
        F.abs(F.unix_seconds("received_at") - F.unix_seconds("trade_time")) <= 7 * DAY
    )
    valid_time = F.when(has_valid_time, F.col("trade_time"))
    trade_date = utc_date(F.coalesce(valid_time, "received_at")).alias("trade_date")
    delivered = (
        ticks.groupBy("symbol", trade_date, serial_number().alias("number"))
        .agg(
            F.min(valid_time).alias("first_time"), F.max(valid_time).alias("last_time")
        )
        .filter(F.col("number") >= 1)
        .withColumn("due_before", F.col("number") - 1)
    )
    # Add the exchange's count as a sentinel row that sorts after all serials of its day.
    reported = reports.groupBy("symbol", utc_date("counted_at").alias("trade_date"))
    serials = delivered.unionByName(
        reported.agg(F.max("latest_serial").alias("due_before")),
        allowMissingColumns=True,
    )
    sort_key = F.struct(F.col("number").isNull().alias("is_count"), "number")

    previous_serial = F.zeroifnull("before.number")
    return (
        OrderedGroups.of(
            materialize(serials.dropna(subset=SYMBOL_DAY)), SYMBOL_DAY, sort_key
        )
        .with_columns(before=previous(F.struct("number", "last_time")))
        .rows.filter(F.col("due_before") > previous_serial)
        .select(
            *SYMBOL_DAY,
            (previous_serial + 1).alias("first_serial"),
            F.col("due_before").alias("last_serial"),
            (F.col("due_before") - previous_serial).alias("n_missing"),
            F.col("before.last_time").alias("after_time"),
            F.col("first_time").alias("before_time"),
        )
    )


def compute_watermark_drops(
    ticks: DataFrame, watermark_delays: Sequence[int] = (0, 1, 5, 30, 60, 300)
) -> DataFrame:
    """Measure the data that a `trade_time` watermark would have dropped for each delay threshold, in seconds."""
    lateness = F.col("overdue")
    # Ticks that are never dropped need no per-bar grouping, so they collapse into one row before the shuffle.
    bars = (
        _with_lateness(ticks)
        .groupBy(
            F.when(lateness >= min(watermark_delays), F.struct("symbol", "second"))
        )
        .agg(
            F.count("*").alias("n_ticks"),
            *[
                F.count_if(lateness >= delay).alias(f"n_{delay}")
                for delay in watermark_delays
            ],
            *[
                F.sum(F.when(lateness >= delay, F.col("trade_size"))).alias(
                    f"size_{delay}"
                )
                for delay in watermark_delays
            ],
        )
    )
    drop_metrics = [
        F.struct(
            F.lit(delay).alias("allowance_seconds"),
            F.zeroifnull(F.sum("n_ticks")).alias("n_ticks"),
            F.zeroifnull(F.sum(f"n_{delay}")).alias("n_lost"),
            F.zeroifnull(F.sum(f"size_{delay}")).alias("lost_size"),
            F.count_if(F.col(f"n_{delay}") > 0).alias("n_bars_hit"),
        )
        for delay in watermark_delays
    ]
    return bars.agg(F.array(*drop_metrics).alias("losses")).select(F.inline("losses"))


def _with_lateness(ticks: DataFrame) -> DataFrame:
    """Add `overdue`: whole seconds from the end of a tick's `second` to the maximum event time seen before it."""
    event_second = F.unix_seconds("trade_time").alias("second")
    received_date = utc_date("received_at").alias("received_date")
    timed_ticks = ticks.filter(F.col("trade_time").isNotNull())
    timed_ticks = timed_ticks.select(
        "tick_id", "symbol", "trade_size", "received_at", event_second, received_date
    )
    # Carry the maximum event time across day boundaries using a lookup table with one row per day.
    daily_max = (
        timed_ticks.groupBy("received_date")
        .agg(F.max("second").alias("front"))
        .toArrow()
        .sort_by("received_date")
    )
    prior_max = daily_max.select(["received_date"])[1:].append_column(
        "overnight", pc.cumulative_max(daily_max["front"])[:-1]
    )
    return (
        OrderedGroups.of(
            timed_ticks, ["received_date"], F.struct("received_at", "tick_id")
        )
        .with_columns(today=max_before(F.col("second")))
        .rows.join(
            F.broadcast(ticks.sparkSession.createDataFrame(prior_max)),
            "received_date",
            "left",
        )
        .withColumn("overdue", F.greatest("today", "overnight") - F.col("second") - 1)
    )
