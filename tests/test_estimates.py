"""Verify that the sketch-based jobs stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests import brute_force
from tests.made_up import land_file, record, table, make_tick
from tests.support import JOBS, assert_same_rows, data_dir, collect_rows, run_sql
from tickloom.operators.sketches import (
    estimate_distinct_counts,
    estimate_size_quantiles,
    store_daily_sketches,
)
from tickloom.plans import sql
from tickloom.sources.stored import BatchDirectorySink
from tickloom.sources.tables import RECORD_SCHEMA, stream_parquet
from tickloom.streaming.monitors import find_frequent_keys, explode_hot_keys
from tickloom.streaming.runtime import process_available_input, start_stream


@pytest.fixture(params=["market", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.1") if request.param == "market" else awkward_dir


def check_quantiles(result_df, values_by_group, probabilities):
    rows = collect_rows(result_df)
    assert Counter(row[:2] for row in rows) == Counter(values_by_group.keys())
    for *key, n, max_value, low, middle, high in rows:
        values = sorted(values_by_group[tuple(key)])
        assert (n, max_value) == (len(values), values[-1]) and low <= middle <= high
        for q, estimate in zip(probabilities, (low, middle, high)):
            min_rank = bisect_left(values, estimate)
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank < max_rank
                and min_rank <= (q + 0.005) * n + 1
                and max_rank >= (q - 0.005) * n - 1
            )


def test_trade_size_quantiles(spark, folder):
    sizes_by_group = {}
    for trade in brute_force.trades(folder):
        for day in (trade.day, None):
            sizes_by_group.setdefault((trade.symbol, day), []).append(trade.size)
    check_quantiles(
        JOBS["approx_trade_size_quantiles"](spark, folder),
        sizes_by_group,
        (0.5, 0.9, 0.99),
    )


def test_quantiles_preserve_64_bit_precision(spark):
    size = 2**53 + 3
    result_df = estimate_size_quantiles(
        table(spark, "ticks", [make_tick(0, size=size)])
    )
    assert_same_rows(
        result_df.select("p50_size", "p99_size", "max_size"), [(size, size, size)] * 2
    )


def test_feed_delay_quantiles(spark, folder):
    delays_sql = """SELECT exchange_code, time_bucket(INTERVAL 1 MINUTE, received_at),
        list(epoch_us(received_at) - epoch_us(trade_time)) FROM ticks WHERE trade_time IS NOT NULL GROUP BY ALL"""
    delays_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(delays_sql, folder))
    }
    check_quantiles(
        JOBS["approx_feed_delay_quantiles"](spark, folder),
        delays_by_group,
        (0.5, 0.95, 0.99),
    )


def test_distinct_trades(spark, folder):
    counts_sql = f"""WITH {sql.TICKS} SELECT trade_date, count(*), count(DISTINCT (symbol, trade_date, serial)),
        count(DISTINCT symbol) FROM timed WHERE symbol IS NOT NULL AND serial IS NOT NULL
        GROUP BY ROLLUP (trade_date)"""
    exact = {day: counts for day, *counts in collect_rows(run_sql(counts_sql, folder))}
    estimated = {
        day: counts
        for day, *counts in collect_rows(JOBS["approx_distinct_trades"](spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for day, (n_ticks, *distinct_counts) in exact.items():
        assert estimated[day][0] == n_ticks
        assert estimated[day][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_merges_stored_sketches_across_runs(spark, tmp_path):
    monday = [
        make_tick(1, symbol="1", serial="23"),
        make_tick(2, symbol="12", serial="3"),
        make_tick(3, symbol="12", serial="3"),
    ]
    tuesday = [
        make_tick(86_400, symbol="1", serial="23"),
        make_tick(86_401, symbol="", serial=""),
    ]
    for rows in (monday, tuesday, tuesday):
        sketches = store_daily_sketches(
            table(spark, "ticks", rows), str(tmp_path / "sketches")
        )
    assert_same_rows(
        estimate_distinct_counts(sketches),
        [(19_723, 3, 2, 2), (19_724, 2, 2, 2), (None, 5, 4, 3)],
    )


def check_hot_keys(result_df, counts):
    daily_totals = Counter()
    for (day, _), n in counts.items():
        daily_totals[day] += n
    hot_keys = {
        (day, key): (estimate, total)
        for day, key, estimate, total in collect_rows(result_df)
    }
    assert hot_keys and hot_keys.keys() >= {
        pair for pair, n in counts.items() if n >= 0.02 * daily_totals[pair[0]]
    }
    for (day, key), (estimate, total) in hot_keys.items():
        assert total == daily_totals[day] and counts[day, key] >= 0.01 * total
        assert abs(estimate - counts[day, key]) <= 0.005 * total


def test_hot_keys(spark, folder):
    keys_sql = f"SELECT {sql.day_of('appended_at')}, record_key FROM raw_records WHERE record_key IS NOT NULL"
    counts = Counter(
        (day, key.decode(errors="replace"))
        for day, key in collect_rows(run_sql(keys_sql, folder))
    )
    check_hot_keys(JOBS["approx_hot_keys"](spark, folder), counts)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rng = random.Random(1)
    counts = Counter()
    sink = BatchDirectorySink(str(tmp_path / "updates"))
    for hot_keys in (["early", "steady"], ["steady"], ["", "steady"]):
        keys = hot_keys * 900 + [str(rng.random()) for _ in range(12_000)]
        counts.update((19_723, key) for key in keys)
        input_dir = land_file(
            tmp_path / "inbox",
            "raw_records",
            [record(None, record_key=key) for key in keys],
        )
        daily_keys = find_frequent_keys(stream_parquet(spark, input_dir, RECORD_SCHEMA))
        process_available_input(
            spark,
            lambda trigger: start_stream(
                daily_keys, sink.write, str(tmp_path / "state"), trigger, "update"
            ),
        )
    check_hot_keys(
        explode_hot_keys(sink.latest(spark, daily_keys.schema, ["append_date"])), counts
    )
