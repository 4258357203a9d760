"""Find symbols with correlated minute returns.

For return series normalized to unit length, correlation is the dot product. Symbols are hashed into blocks,
and each task multiplies a pair of blocks (a *tile*) one day at a time. Symbol pairs are never materialized
as rows: a tile emits only its top peers, or one edge per symbol spanning its connected components.

When finding edges, symbols are blocked by the day with their largest return norm, and a tile is pruned
if norm bounds show that none of its pairs can reach the threshold. This avoids multiplying symbols that
trade in different periods, such as warrants and expiring contracts.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, second_of_day
from tickloom.operators.components import merge_labels
from tickloom.operators.market import top_n_per_group
from tickloom.operators.series import SYMBOL_DAY, compute_minute_returns
from tickloom.sources.storage import materialize

MIN_RETURNS = 10

# Per-task memory budget for one tile, and the approximate memory used by each symbol pair.
TILE_BYTES_SETTING = "spark.tickloom.tileBytes"
_DEFAULT_TILE_BYTES = 256 * 2**20
_BYTES_PER_PAIR = 48

# Round correlations to this many decimals before comparing, so results do not depend on summation order.
_DECIMALS = 6

_TileReport = Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def compute_normalized_returns(
    ticks: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return one row per symbol and day, with `minutes` and `returns` arrays and the symbol's `n_returns`.

    Each symbol's returns are L2-normalized across all days. Symbols with fewer than `min_returns`
    returns, or only zero returns, are excluded.
    """
    daily_returns = F.collect_list(
        F.struct(
            (second_of_day("minute_start") / MINUTE).cast("int").alias("minute"),
            "log_return",
        )
    )
    symbol_window = Window.partitionBy("symbol")
    return (
        compute_minute_returns(ticks)
        .groupBy(*SYMBOL_DAY)
        .agg(
            daily_returns.alias("day"),
            F.sum(F.col("log_return") * F.col("log_return")).alias("squares"),
        )
        .withColumn("n_returns", F.sum(F.size("day")).over(symbol_window))
        .withColumn("length", F.sqrt(F.sum("squares").over(symbol_window)))
        .where((F.col("n_returns") >= min_returns) & (F.col("length") > 0))
        .select(
            *SYMBOL_DAY,
            "n_returns",
            F.col("day.minute").alias("minutes"),
            F.transform("day.log_return", lambda value: value / F.col("length")).alias(
                "returns"
            ),
        )
    )


def find_most_correlated_peers(
    ticks: DataFrame,
    watchlist: DataFrame,
    top_n: int = 5,
    block_symbols: int | None = None,
) -> DataFrame:
    """Return the `top_n` most positively correlated peers for each `symbol` in `watchlist`."""
    market = materialize(compute_normalized_returns(ticks))
    watched = market.join(watchlist, "symbol", "left_semi")
    n_watched_blocks = _count_blocks(watched, block_symbols)
    n_market_blocks = _count_blocks(market, block_symbols)
    left = _assign_tiles(
        watched,
        _block(n_watched_blocks),
        _explode_block_range(0, n_market_blocks - 1),
        is_left=True,
    )
    right = _assign_tiles(
        market,
        _explode_block_range(0, n_watched_blocks - 1),
        _block(n_market_blocks),
        is_left=False,
    )

    def select_top_peers(
        symbols: np.ndarray, peers: np.ndarray, correlations: np.ndarray
    ) -> pd.DataFrame:
        strength = np.where(symbols[:, None] == peers, 0, correlations.round(_DECIMALS))
        name_order = np.argsort(peers)
        top_indexes = name_order[
            np.argsort(-strength[:, name_order], axis=1, kind="stable")[:, :top_n]
        ]
        row = np.repeat(np.arange(len(symbols)), top_indexes.shape[1])
        column = top_indexes.ravel()
        scores = {
            "correlation": correlations[row, column],
            "strength": strength[row, column],
        }
        return pd.DataFrame({"symbol": symbols[row], "peer": peers[column], **scores})

    candidates = _map_tiles(
        left,
        right,
        select_top_peers,
        "symbol string, peer string, correlation double, strength double",
    )
    ranked = top_n_per_group(
        candidates.where(F.col("strength") > 0),
        ["symbol"],
        [F.desc("strength"), "peer"],
        top_n,
    )
    return ranked.select("symbol", "place", "peer", "correlation")


def find_correlated_groups(
    ticks: DataFrame, threshold: float = 0.4, block_symbols: int | None = None
) -> DataFrame:
    """Group symbols into connected components, where an edge is a correlation of at least `threshold`."""
    series = materialize(compute_normalized_returns(ticks))
    series = materialize(
        with_period_blocks(series, block_symbols or _max_block_size(series))
    )
    tiles = materialize(find_candidate_tiles(series, threshold))

    def build_tile_side(block_column: str) -> DataFrame:
        joined = series.withColumnRenamed("block", block_column).join(
            tiles, [block_column, "trade_date"]
        )
        return _assign_tiles(
            joined,
            F.col("left_block"),
            F.col("right_block"),
            is_left=block_column == "left_block",
        )

    left = build_tile_side("left_block")
    right = build_tile_side("right_block")

    def find_tile_components(
        symbols: np.ndarray, peers: np.ndarray, correlations: np.ndarray
    ) -> pd.DataFrame:
        names, index = np.unique(np.concatenate([symbols, peers]), return_inverse=True)
        adjacency = np.zeros((len(names), len(names)), dtype=bool)
        adjacency[np.ix_(index[: len(symbols)], index[len(symbols) :])] = (
            correlations.round(_DECIMALS) >= threshold
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        return pd.DataFrame(
            {
                "symbol": names,
                "n_links": adjacency.sum(axis=1),
                "anchor": names[_label_connected_components(adjacency)],
            }
        )

    tile_components = materialize(
        _map_tiles(
            left,
            right,
            find_tile_components,
            "symbol string, n_links bigint, anchor string",
        )
    )
    members = tile_components.groupBy("symbol").agg(
        F.sum("n_links").alias("n_links"), F.min("anchor").alias("label")
    )
    label_edges = members.join(tile_components, "symbol").select(
        "label", F.col("anchor").alias("other")
    )
    members = merge_labels(members, label_edges)
    groups = members.groupBy("label").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return members.join(groups, "label").select(
        "symbol", "group_symbol", "group_size", "n_links"
    )


def with_period_blocks(series: DataFrame, block_symbols: int) -> DataFrame:
    """Add a `block` column to the output of `compute_normalized_returns`.

    Symbols are ordered by the day with their largest L2 norm, then split into blocks of about `block_symbols`.
    """
    peaks = series.groupBy("symbol").agg(
        F.max(F.struct(_norm(2), "trade_date"))["trade_date"].alias("peak")
    )
    peak_counts = peaks.groupBy("peak").count().toArrow().sort_by("peak")
    peak_counts = series.sparkSession.createDataFrame(
        peak_counts.append_column("through", pc.cumulative_sum(peak_counts["count"]))
    )
    position = F.col("through") - 1 - F.pmod(F.xxhash64("symbol"), "count")
    blocks = peaks.join(F.broadcast(peak_counts), "peak").select(
        "symbol", F.floor(position / block_symbols).alias("block")
    )
    return series.join(blocks, "symbol")


def find_candidate_tiles(series: DataFrame, threshold: float) -> DataFrame:
    """Return `left_block`, `right_block` and each shared `trade_date` for tiles that could reach `threshold`.

    By Hölder's inequality, a day's contribution to a correlation is at most the product of its returns' dual norms.
    """
    norms = {
        "sum": _norm(1),
        "length": _norm(2),
        "peak": F.array_max(F.transform("returns", lambda r: F.abs(r))),
    }
    max_norms = series.groupBy("block", "trade_date").agg(
        F.struct(*[F.max(v).alias(k) for k, v in norms.items()])
    )
    left = max_norms.toDF("left_block", "trade_date", "a")
    right = max_norms.toDF("right_block", "trade_date", "b")
    a, b = F.col("a"), F.col("b")
    upper_bound = F.least(
        a["length"] * b["length"], a["sum"] * b["peak"], a["peak"] * b["sum"]
    )
    return (
        left.join(right, "trade_date")
        .where(F.col("left_block") <= F.col("right_block"))
        .withColumn(
            "bound",
            F.sum(upper_bound).over(Window.partitionBy("left_block", "right_block")),
        )
        .where(F.col("bound") >= min(threshold, 1) - 10**-_DECIMALS)
        .select("left_block", "right_block", "trade_date")
    )


def _norm(power: int) -> Column:
    total = F.aggregate(
        "returns", F.lit(0.0), lambda acc, value: acc + F.abs(value) ** power
    )
    return (total ** (1 / power)).alias("norm")


def _max_block_size(series: DataFrame) -> int:
    tile_bytes = int(
        series.sparkSession.conf.get(TILE_BYTES_SETTING, str(_DEFAULT_TILE_BYTES))
    )
    return math.isqrt(tile_bytes // _BYTES_PER_PAIR)


def _count_blocks(series: DataFrame, block_symbols: int | None) -> int:
    n_symbols = series.agg(F.approx_count_distinct("symbol")).first()[0]
    return max(1, math.ceil(n_symbols / (block_symbols or _max_block_size(series))))


def _block(n_blocks: int) -> Column:
    return F.pmod(F.hash("symbol"), F.lit(n_blocks))


def _explode_block_range(first: int | Column, last: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _assign_tiles(
    series: DataFrame, left_block: Column, right_block: Column, is_left: bool
) -> DataFrame:
    tile_columns = [
        left_block.alias("left_block"),
        right_block.alias("right_block"),
        F.lit(is_left).alias("is_left"),
    ]
    return series.select(*tile_columns, *SYMBOL_DAY, "minutes", "returns")


def _map_tiles(
    left: DataFrame, right: DataFrame, tile_fn: _TileReport, schema: str
) -> DataFrame:
    """Apply `tile_fn` to each tile's left symbols, right symbols and correlation matrix."""

    def multiply_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for _, tile in groupby(rows, attrgetter("left_block", "right_block")):
            left_index = {}
            right_index = {}
            products = np.zeros((0, 0))
            for _, group in groupby(tile, attrgetter("trade_date")):
                day_rows = list(group)
                minutes = np.unique(np.concatenate([row.minutes for row in day_rows]))
                a = _to_dense_matrix(
                    [row for row in day_rows if row.is_left], left_index, minutes
                )
                b = _to_dense_matrix(
                    [row for row in day_rows if not row.is_left], right_index, minutes
                )
                padded = np.pad(
                    products,
                    [(0, len(a) - products.shape[0]), (0, len(b) - products.shape[1])],
                )
                products = padded + a @ b.T
            if products.size:
                yield tile_fn(
                    np.array(list(left_index), dtype=object),
                    np.array(list(right_index), dtype=object),
                    products,
                )

    tiles = left.unionByName(right).repartition("left_block", "right_block")
    return tiles.sortWithinPartitions(
        "left_block", "right_block", "trade_date"
    ).mapInPandas(multiply_blocks, schema)


def _to_dense_matrix(
    rows: list, symbol_index: dict[str, int], minutes: np.ndarray
) -> np.ndarray:
    """Build a symbol-by-minute matrix of one day's returns, adding new symbols to `symbol_index` in place."""
    indexes = [symbol_index.setdefault(row.symbol, len(symbol_index)) for row in rows]
    matrix = np.zeros((len(symbol_index), len(minutes)))
    for index, row in zip(indexes, rows):
        matrix[index, np.searchsorted(minutes, row.minutes)] = row.returns
    return matrix


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
