"""As-of lookups at fixed time offsets before or after each trade.

Trades are aggregated into instants, one row per symbol and timestamp. Each instant adds one lookup row per offset to
its symbol's timeline, and a running aggregate resolves all lookups in one pass. The timeline is partitioned into blocks
a few times as long as the largest offset, with instants near a boundary replicated to the adjacent block. Oversized
blocks are sliced like any other ordered group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_time, add_seconds
from tickloom.operators.ordered import OrderedGroups, TwoLevelAggregate
from tickloom.sources.storage import materialize

_LOOKUP_SPANS_PER_BLOCK = 4

# Must not exceed 64, because the salts in use are stored as a bitmask in a long.
_SALT_BUCKETS = 64


def value_as_of(name: str, seconds: int) -> Column:
    """Return the running aggregate `name` as of `seconds` after a trade, for use in `with_asof_lookups` columns."""
    return F.col(_lookup_column_name(name, seconds))


def with_asof_lookups(
    trades: DataFrame,
    instant_aggs: Mapping[str, Column],
    running_agg: Callable[[Column], TwoLevelAggregate],
    offsets: Sequence[int],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Add `columns`, which use `value_as_of` to read `running_agg` over `instant_aggs` at the given `offsets`.

    A running value covers at least the instants starting at the earliest offset or the trade, whichever is earlier.
    """
    offsets, instant_keys = sorted(set(offsets)), ["trade_time", "symbol"]
    # Salt the join back to the trades. Each instant records its trades' salts and emits results only for those.
    salted = trades.withColumn("_salt", F.pmod(F.hash("tick_id"), F.lit(_SALT_BUCKETS)))
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_salt"))
    ).alias("_salts_used")
    aggregates = [aggregate.alias(name) for name, aggregate in instant_aggs.items()]
    timeline = _build_timeline(
        materialize(salted.groupBy(instant_keys).agg(*aggregates, salt_mask)),
        list(instant_aggs),
        offsets,
    )

    running_values = timeline.with_columns(
        **{f"_so_far_{name}": running_agg(F.col(name)) for name in instant_aggs}
    ).rows
    pivot_columns = [
        F.max(F.when(F.col("_offset") == seconds, F.col(f"_so_far_{name}"))).alias(
            _lookup_column_name(name, seconds)
        )
        for name in instant_aggs
        for seconds in offsets
    ]
    lookup_results = (
        running_values.filter(F.col("_offset").isNotNull())
        .groupBy(*instant_keys, "_salts_used")
        .agg(*pivot_columns)
        .withColumns(columns)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))))
        .filter(F.getbit("_salts_used", F.col("_salt")) == 1)
    )
    return salted.join(
        lookup_results.select(*instant_keys, "_salt", *columns),
        [*instant_keys, "_salt"],
    ).drop("_salt")


def _build_timeline(
    instants: DataFrame, value_columns: Sequence[str], offsets: Sequence[int]
) -> OrderedGroups:
    """Union value rows and lookup rows per symbol and block. Lookup rows have an `_offset` and sort last on ties."""
    lookback = -min(0, *offsets)
    lookahead = max(0, *offsets)
    block_seconds = _LOOKUP_SPANS_PER_BLOCK * max(lookback, lookahead, 1)
    target_blocks = F.array_distinct(
        F.array(
            *[
                floor_time(add_seconds("trade_time", shift), block_seconds)
                for shift in (-lookahead, lookback)
            ]
        )
    )
    value_rows = instants.select(
        "symbol", "trade_time", F.explode(target_blocks).alias("_block"), *value_columns
    )
    lookup_columns = floor_time("trade_time", block_seconds).alias("_block"), F.explode(
        F.lit(list(offsets))
    ).alias("_offset")
    rows = value_rows.unionByName(
        instants.select("symbol", "trade_time", "_salts_used", *lookup_columns),
        allowMissingColumns=True,
    )
    sort_key = F.struct(
        add_seconds("trade_time", F.zeroifnull("_offset")).alias("time"), "_offset"
    )
    return OrderedGroups.of(rows, ["_block", "symbol"], sort_key)


def _lookup_column_name(name: str, seconds: int) -> str:
    return f"_{name}_{'back' if seconds < 0 else 'ahead'}_{abs(seconds)}"
