"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import math
import statistics
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from tests.support import collect_rows, run_sql
from tickloom.plans import sql

Trade = namedtuple("Trade", "symbol day time price size tick_id")


def trades(folder: str) -> list[Trade]:
    """Read the trades from `folder` in event order."""
    columns = "symbol, trade_date, trade_time, price, trade_size, tick_id"
    sorted_trades = run_sql(
        f"WITH {sql.TICKS} SELECT {columns} FROM trades ORDER BY seq", folder
    )
    return [Trade(*row) for row in collect_rows(sorted_trades)]


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_by_window(
    rows: Iterable[Trade], window_seconds: int
) -> dict[tuple[str, int], list[Trade]]:
    return group_by(
        rows, lambda t: (t.symbol, t.time - t.time % (window_seconds * 1_000_000))
    )


def vwap(rows: list[Trade]) -> float:
    return math.fsum(t.price * t.size for t in rows) / sum(t.size for t in rows)


def ema_price_lines(rows: list[Trade]) -> Iterator[tuple]:
    emas = {}
    for (symbol, start), bar in group_by_window(rows, 1).items():
        price = vwap(bar)
        fast, slow = emas.get(symbol, (price, price))
        emas[symbol] = fast + (price - fast) * 2 / 6, slow + (price - slow) * 2 / 61
        yield symbol, start, price, *emas[symbol]


def price_swings(rows: list[Trade]) -> Iterator[tuple]:
    for (symbol, day), day_trades in group_by(
        rows, lambda t: (t.symbol, t.day)
    ).items():
        kind = "peak"
        extreme = day_trades[0]
        swing_number = 1
        for trade in day_trades:
            ratio = round(trade.price / extreme.price, 9)
            if ratio <= 0.995 if kind == "peak" else ratio >= 1.005:
                yield symbol, day, swing_number, kind, extreme.tick_id, extreme.time, extreme.price, trade.time
                kind = "trough" if kind == "peak" else "peak"
                extreme = trade
                swing_number = swing_number + 1
            elif (
                trade.price > extreme.price
                if kind == "peak"
                else trade.price < extreme.price
            ):
                extreme = trade


def chart_downsample(rows: list[Trade]) -> Iterator[tuple]:
    for (symbol, day), day_trades in group_by(
        rows, lambda t: (t.symbol, t.day)
    ).items():
        points = [
            (start // 10**6 % 86_400, vwap(bar), start)
            for (_, start), bar in group_by_window(day_trades, 1).items()
        ]
        n, sampled = len(points), points
        if n > 50:
            buckets = [
                points[b * (n - 2) // 48 + 1 : (b + 1) * (n - 2) // 48 + 1]
                for b in range(48)
            ]
            sampled = points[:1]
            for bucket, next_bucket in zip(buckets, [*buckets[1:], points[-1:]]):
                a, c = sampled[-1], np.mean(next_bucket, axis=0)
                areas = [
                    abs(
                        a[0] * (b[1] - c[1])
                        + b[0] * (c[1] - a[1])
                        + c[0] * (a[1] - b[1])
                    )
                    / 2
                    for b in bucket
                ]
                sampled.append(
                    next(
                        b
                        for b, area in zip(bucket, areas)
                        if max(areas) - area <= 0.000001
                    )
                )
            sampled.append(points[-1])
        yield from (
            (symbol, day, position, start, price)
            for position, (_, price, start) in enumerate(sampled, 1)
        )


def clipped_vwap(rows: list[Trade]) -> Iterator[tuple]:
    for (symbol, start), window in group_by_window(rows, 300).items():
        remaining, n_passes = window, 0
        while True:
            prices = [t.price for t in remaining]
            mean, stddev = statistics.fmean(prices), statistics.pstdev(prices)
            inliers = [
                t
                for t in remaining
                if abs(t.price - mean) <= 3 * stddev + mean / 1_000_000
            ]
            if len(inliers) == len(remaining):
                break
            remaining, n_passes = inliers, n_passes + 1
        yield symbol, start, len(window), len(window) - len(remaining), n_passes, vwap(
            remaining
        )


def compute_correlations(rows: list[Trade]) -> tuple[list[str], list[int], np.ndarray]:
    """Return the sorted eligible symbols, the number of returns per symbol, and the correlation matrix."""
    returns, closes = defaultdict(dict), {}
    for (symbol, start), minute_trades in group_by_window(rows, 60).items():
        last_trade = minute_trades[-1]
        if (symbol, last_trade.day) in closes:
            returns[symbol][start] = math.log(
                last_trade.price / closes[symbol, last_trade.day]
            )
        closes[symbol, last_trade.day] = last_trade.price
    symbols = sorted(
        symbol
        for symbol, series in returns.items()
        if len(series) >= 10 and any(series.values())
    )
    minutes = {start for symbol in symbols for start in returns[symbol]}
    matrix = np.array(
        [[returns[symbol].get(start, 0.0) for start in minutes] for symbol in symbols]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return symbols, [len(returns[symbol]) for symbol in symbols], matrix @ matrix.T


def comovement_groups(rows: list[Trade], threshold: float = 0.4) -> Iterator[tuple]:
    symbols, _, correlations = compute_correlations(rows)
    adjacency = correlations.round(6) >= threshold
    reachable = np.linalg.matrix_power(adjacency, len(symbols))
    for index, symbol in enumerate(symbols):
        yield symbol, symbols[reachable[index].argmax()], int(
            reachable[index].sum()
        ), int(adjacency[index].sum()) - 1
