"""Verify that models beat baselines on held-out data, detect injected patterns and have no look-ahead bias."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.made_up import micros_at, table, make_tick
from tests.support import JOBS, assert_same_rows, data_dir, collect_rows, run_sql
from tickloom.models import liquidity
from tickloom.models.direction import predict_direction
from tickloom.models.liquidity import cluster_by_liquidity
from tickloom.models.regimes import label_regimes
from tickloom.models.surveillance import score_minutes
from tickloom.models.volume import forecast_volume
from tickloom.plans import sql
from tickloom.sources.tables import read_table


def direction_examples(folder):
    """Return training and test lists of (symbol, bar_start, went_up), holding out the last day."""
    trades = brute_force.trades(folder)
    training, test = [], []
    for symbol_trades in brute_force.group_by(trades, lambda t: t.symbol).values():
        for ((symbol, start), bar), ((_, next_start), next_bar) in pairwise(
            brute_force.group_by_window(symbol_trades, 1).items()
        ):
            if next_start - start <= 5_000_000:
                went_up = (
                    brute_force.vwap(next_bar) / brute_force.vwap(bar) > 1.000000001
                )
                (test if bar[0].day == trades[-1].day else training).append(
                    (symbol, start, went_up)
                )
    return training, test


def volume_examples(folder):
    """Return (symbol, minute_start, next_size, current size) tuples for the last day."""
    trades = brute_force.trades(folder)
    trades_by_minute = brute_force.group_by_window(
        [t for t in trades if t.day == trades[-1].day], 60
    )
    sizes = {key: sum(t.size for t in group) for key, group in trades_by_minute.items()}
    return [
        (symbol, start, sizes.get((symbol, start + 60_000_000), 0), size)
        for (symbol, start), size in sizes.items()
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_direction_model_beats_the_base_rate(spark, scale):
    training, test = direction_examples(data_dir(scale))
    rows = collect_rows(JOBS["next_bar_direction_model"](spark, data_dir(scale)))
    assert_same_rows([row[:3] for row in rows], test)
    base_rate = np.mean([went_up for *_, went_up in training])
    log_loss = np.mean(
        [-math.log(p_up if went_up else 1 - p_up) for *_, went_up, p_up in rows]
    )
    baseline_log_loss = np.mean(
        [-math.log(base_rate if went_up else 1 - base_rate) for *_, went_up in test]
    )
    assert log_loss < 0.98 * baseline_log_loss


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_volume_forecast_beats_constant_and_persistence_baselines(spark, scale):
    test = volume_examples(data_dir(scale))
    rows = collect_rows(JOBS["next_minute_volume_forecast"](spark, data_dir(scale)))
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in test])

    def mean_squared_log_error(examples):
        return np.mean(
            [
                (math.log1p(actual) - math.log1p(predicted)) ** 2
                for *_, actual, predicted in examples
            ]
        )

    assert mean_squared_log_error(rows) < 0.9 * min(
        mean_squared_log_error(test), np.var([math.log1p(row[2]) for row in test])
    )


def test_predictions_are_valid_on_edge_cases(strained, awkward_dir):
    directions = collect_rows(JOBS["next_bar_direction_model"](strained, awkward_dir))
    assert_same_rows(
        [row[:3] for row in directions], direction_examples(awkward_dir)[1]
    )
    assert all(0 < p_up < 1 for *_, p_up in directions)
    volumes = collect_rows(JOBS["next_minute_volume_forecast"](strained, awkward_dir))
    assert_same_rows(
        [row[:3] for row in volumes], [row[:3] for row in volume_examples(awkward_dir)]
    )
    assert all(0 <= forecast < math.inf for *_, forecast in volumes)


@pytest.mark.parametrize("model", [predict_direction, forecast_volume])
def test_predictions_have_no_lookahead_bias(spark, model):
    ticks = read_table(spark, data_dir("sf0.01"), "ticks")
    full_predictions = {row[:2]: row[3] for row in collect_rows(model(ticks))}
    cutoff = (
        int(np.median([start for _, start in full_predictions]))
        // 60_000_000
        * 60_000_000
    )
    prefix_predictions = {
        row[:2]: row[3]
        for row in collect_rows(
            model(ticks.filter(F.unix_micros("trade_time") < cutoff))
        )
    }
    assert len(prefix_predictions) > 100
    assert prefix_predictions == pytest.approx(
        {key: full_predictions[key] for key in prefix_predictions}, rel=1e-6
    )


def test_predictions_without_training_examples_are_neutral(spark):
    ticks = table(
        spark, "ticks", [make_tick(1, 10.0), make_tick(2, 11.0), make_tick(61, 11.0, 7)]
    )
    assert_same_rows(predict_direction(ticks), [("A", micros_at(1), True, 0.5)])
    assert_same_rows(
        forecast_volume(ticks),
        [("A", micros_at(0), 7, 0.0), ("A", micros_at(60), 0, 0.0)],
    )


def test_predictions_stay_in_range_with_constant_training_labels(spark):
    ticks = table(
        spark,
        "ticks",
        [
            make_tick(day * 86_400 + second, 10.0 + second)
            for day in (0, 1)
            for second in (1, 2)
        ],
    )
    assert 0.5 < predict_direction(ticks).first().p_up < 1
    assert forecast_volume(ticks).first().forecast_size == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_liquidity_clustering_converges(spark, scale):
    rows = collect_rows(JOBS["symbol_liquidity_clusters"](spark, data_dir(scale)))
    features_sql = f"""WITH {sql.TICKS} SELECT symbol, ln(count(*)), avg(ln(trade_size)), avg(ln((ask - bid) / ask))
        FROM trades WHERE bid > 0 AND ask > bid GROUP BY symbol HAVING count(*) >= 20"""
    assert_same_rows([row[:4] for row in rows], run_sql(features_sql, data_dir(scale)))

    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == c].mean(axis=0), axis=1)
            for c in range(4)
        ]
    ).T
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.7 * (points**2).sum()


@pytest.mark.parametrize(
    "sizes", [[3], [3, 3, 3], [1, 1, 5, 5, 5, 9], [1, 2, 3, 4], [1] * 30 + [2, 3, 4, 5]]
)
def test_distinct_profiles_get_separate_clusters_up_to_cluster_limit(spark, sizes):
    rows = [
        make_tick(0, 10.0, size, symbol=f"S{n}", bid=9.9, ask=10.0)
        for n, size in enumerate(sizes)
        for _ in range(20)
    ]
    assignments = {
        (row.log_size, row.cluster_id)
        for row in cluster_by_liquidity(table(spark, "ticks", rows)).collect()
    }
    assert {cluster for _, cluster in assignments} == set(
        range(min(4, len(set(sizes))))
    )
    assert len({(round(size, 9), cluster) for size, cluster in assignments}) == len(
        set(sizes)
    )


def test_recovers_simulated_regimes_despite_price_outliers(spark):
    rng, rows, true_regimes = random.Random(3), [], {}
    for symbol_index in range(12):
        price = 100.0
        is_turbulent = False
        calm_volatility = 0.0002 * (1 + symbol_index)
        for minute in range(200 + 20 * symbol_index):
            is_turbulent ^= rng.random() < (0.05 if is_turbulent else 0.02)
            price *= math.exp(
                rng.gauss(0, calm_volatility * (5 if is_turbulent else 1))
            )
            rows.append(
                make_tick(
                    60 * minute,
                    price * (10 if rng.random() < 0.002 else 1),
                    symbol=f"S{symbol_index}",
                )
            )
            true_regimes[f"S{symbol_index}", micros_at(60 * minute)] = (
                "turbulent" if is_turbulent else "calm"
            )
    predictions = collect_rows(label_regimes(table(spark, "ticks", rows)))
    assert len(predictions) == len(rows) - 12
    assert (
        np.mean(
            [
                regime == true_regimes[symbol, start]
                for symbol, start, *_, regime in predictions
            ]
        )
        > 0.93
    )


def test_market_data_regimes_differ_in_volatility_and_are_persistent(spark):
    rows = sorted(collect_rows(JOBS["volatility_regimes"](spark, data_dir("sf0.1"))))
    median_abs_returns = {
        regime: np.median([abs(r[2]) for r in rows if r[4] == regime])
        for regime in ("calm", "turbulent")
    }
    assert median_abs_returns["turbulent"] > 2 * median_abs_returns["calm"]
    assert np.mean([a[4] == b[4] for a, b in pairwise(rows)]) > 0.8
    assert all(0 <= row[3] <= 1 for row in rows)


def test_flags_minutes_with_injected_anomalies(spark):
    rng, rows = random.Random(5), []
    for symbol, scale in (("SMALL", 1), ("LARGE", 1_000)):
        for minute in range(200):
            n_trades = 150 if minute == 50 else rng.randint(4, 8)
            size_multiplier = scale * (300 if minute == 60 else 1)
            spread = 3.0 if minute == 70 else rng.uniform(0.09, 0.11)
            price_move = 9.0 if minute == 80 else rng.uniform(0.1, 0.2)
            quotes = {} if minute == 90 else {"bid": 100.0, "ask": 100 + spread}
            for step in range(n_trades):
                trade_size = size_multiplier * rng.randint(150, 300) // n_trades
                rows.append(
                    make_tick(
                        60 * minute + step / 10,
                        100 + price_move * (step % 2),
                        trade_size,
                        symbol=symbol,
                        **quotes,
                    )
                )
    scores = score_minutes(table(spark, "ticks", [*rows, make_tick(0, symbol="NEW")]))
    anomalies = {50: "pace", 60: "size", 70: "spread", 80: "move"}
    assert_same_rows(
        scores.filter("is_unusual").select("symbol", "minute_start", "main_feature"),
        [
            (symbol, micros_at(60 * minute), feature)
            for symbol in ("SMALL", "LARGE")
            for minute, feature in anomalies.items()
        ],
    )
    assert [row.symbol for row in scores.filter(F.col("score").isNull()).collect()] == [
        "NEW"
    ]


def test_every_minute_of_edge_case_data_is_scored_and_labelled(strained, awkward_dir):
    trades_by_minute = brute_force.group_by_window(brute_force.trades(awkward_dir), 60)
    scores = collect_rows(
        JOBS["unusual_trading_scores"](strained, awkward_dir).select(
            "symbol", "minute_start", "score"
        )
    )
    assert_same_rows([row[:2] for row in scores], list(trades_by_minute))
    n_minutes = Counter(symbol for symbol, _ in trades_by_minute)
    assert all(
        score is None if n_minutes[symbol] < 10 else 0 <= score < math.inf
        for symbol, _, score in scores
    )
    regimes = collect_rows(JOBS["volatility_regimes"](strained, awkward_dir))
    assert len(regimes) == len(trades_by_minute) - len(
        {(group[0].symbol, group[0].day) for group in trades_by_minute.values()}
    )
    assert all(0 <= row[3] <= 1 for row in regimes)


def test_regime_model_raises_when_not_converged(spark):
    ticks = table(
        spark,
        "ticks",
        [make_tick(60 * minute, 10.0 + minute**2 % 7) for minute in range(30)],
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        label_regimes(ticks, max_passes=1)


def test_liquidity_clustering_raises_on_low_explained_variance(spark, monkeypatch):
    monkeypatch.setattr(liquidity, "_MAX_UNEXPLAINED", 0.0)
    monkeypatch.setattr(liquidity, "_MAX_STARTS", 1)
    with pytest.raises(ArithmeticError, match="variance"):
        JOBS["symbol_liquidity_clusters"](spark, data_dir("sf0.01"))
