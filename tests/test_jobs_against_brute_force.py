"""Compare sequential and iterative jobs with their pure Python reference implementations."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.made_up import make_tick, write_tables
from tests.support import (
    JOBS,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_rows,
)
from tickloom.operators.components import merge_labels
from tickloom.operators.correlation import (
    find_most_correlated_peers,
    find_correlated_groups,
    find_candidate_tiles,
    compute_normalized_returns,
    with_period_blocks,
)
from tickloom.operators.ordered import SLICE_ROWS_SETTING
from tickloom.session import scoped_conf
from tickloom.sources.tables import read_table

EXACT_JOBS = [
    "ema_price_lines",
    "price_swings",
    "chart_downsample",
    "clipped_vwap",
    "comovement_groups",
]


def check_job(spark, name, folder):
    expected = list(getattr(brute_force, name)(brute_force.trades(folder)))
    assert expected
    assert_same_rows(JOBS[name](spark, folder), expected)
    return expected


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_market_data(spark, name):
    check_job(spark, name, data_dir("sf0.1"))


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_edge_cases_with_split_groups(strained, awkward_dir, name):
    check_job(strained, name, awkward_dir)


@pytest.mark.parametrize("rows_per_slice", [1, 4, 25])
def test_swings_at_threshold_boundaries_are_independent_of_slice_size(
    spark, tmp_path, rows_per_slice
):
    # A move from 200 to 201 confirms a trough, but 201 to 200 does not confirm a peak,
    # so scans that start from different states can take many rows to converge.
    rng = random.Random(rows_per_slice)
    levels = {
        "narrow": [200, 200.002, 200.5, 201, 201.003, 201.006],
        "wide": [199, 200, 200.5, 201, 202],
    }
    levels["flat"] = [200.5] * 60 + [199, 200, 201, 202]
    rows = [
        make_tick(step, rng.choice(prices), symbol=symbol)
        for symbol, prices in levels.items()
        for step in range(600)
    ]
    with scoped_conf(spark, {SLICE_ROWS_SETTING: rows_per_slice}):
        check_job(spark, "price_swings", write_tables(tmp_path, ticks=rows))


@pytest.mark.parametrize("rows_per_slice", [10, 10_000])
def test_clipping_iterates_until_no_outliers_remain(spark, tmp_path, rows_per_slice):
    rows = [make_tick(1, 100 + step % 3 / 100) for step in range(60)] + [
        make_tick(2, 100 + 6.0**power) for power in range(7)
    ]
    with scoped_conf(spark, {SLICE_ROWS_SETTING: rows_per_slice}):
        ((*_, n_removed, n_passes, _),) = check_job(
            spark, "clipped_vwap", write_tables(tmp_path, ticks=rows)
        )
    assert (n_removed, n_passes) == (7, 7)


@pytest.mark.parametrize("threshold", [0.2, 0.4])
def test_correlated_groups_are_merged_across_tiles(spark, threshold):
    folder = data_dir("sf0.01")
    groups = find_correlated_groups(
        read_table(spark, folder, "ticks"), threshold, block_symbols=6
    )
    assert_same_rows(
        groups, brute_force.comovement_groups(brute_force.trades(folder), threshold)
    )


def test_pruning_tiles_with_disjoint_periods_preserves_all_edges(spark, tmp_path):
    rng, rows = random.Random(3), []
    market_factor = {
        (day, minute): rng.gauss(0, 1) for day in range(9) for minute in range(12)
    }
    for symbol_index, (day, minute) in product(range(32), market_factor):
        if day - symbol_index // 4 in (0, 1):
            price = 100 + market_factor[day, minute] + rng.gauss(0, 0.7)
            rows.append(
                make_tick(86_400 * day + 60 * minute, price, symbol=f"W{symbol_index}")
            )
    folder = write_tables(tmp_path, ticks=rows)
    ticks = read_table(spark, folder, "ticks")
    tiles = (
        find_candidate_tiles(
            with_period_blocks(compute_normalized_returns(ticks), 4), 0.4
        )
        .drop("trade_date")
        .distinct()
    )
    assert tiles.count() <= 22 < 8 * 9 / 2
    assert_same_rows(
        find_correlated_groups(ticks, block_symbols=4),
        brute_force.comovement_groups(brute_force.trades(folder)),
    )


def test_peers_are_ranked_across_tiles(spark):
    folder = data_dir("sf0.01")
    watchlist = read_table(spark, folder, "subscriptions").filter(
        F.col("channel") == "trades"
    )
    peers = find_most_correlated_peers(
        read_table(spark, folder, "ticks"), watchlist, block_symbols=4
    )
    assert_matches_sql(peers, SQL_STATEMENTS["watchlist_correlated_peers"], folder)


def test_peer_ranking_breaks_ties_by_symbol(spark, tmp_path):
    rows = [
        make_tick(60 * minute, 10.0 + minute % 3, symbol=symbol)
        for symbol in "HGFEDCBA"
        for minute in range(12)
    ]
    folder = write_tables(
        tmp_path, ticks=rows, subscriptions=[{"symbol": "C", "channel": "trades"}]
    )
    peers = JOBS["watchlist_correlated_peers"](spark, folder)
    assert_same_rows(
        peers, [("C", rank, peer, 1.0) for rank, peer in enumerate("ABDEF", 1)]
    )


def test_each_long_chain_forms_one_connected_component(spark):
    vertices = spark.range(600).withColumn("label", F.col("id"))
    edges = vertices.filter(F.col("id") != 399).select(
        "label", (F.col("id") + 1).alias("other")
    )
    components = (
        merge_labels(vertices, edges)
        .groupBy("label")
        .agg(F.min("id"), F.max("id"), F.count("*"))
    )
    assert_same_rows(components.drop("label"), [(0, 399, 400), (400, 599, 200)])


def check_factor(spark, folder):
    symbols, n_returns, matrix = brute_force.compute_correlations(
        brute_force.trades(folder)
    )
    actual = sorted(collect_rows(JOBS["market_factor_loadings"](spark, folder)))
    actual_symbols, actual_n_returns, explained_variance_ratios, loadings = zip(*actual)
    eigenvalue = np.linalg.eigvalsh(matrix)[-1]
    vector = np.array(loadings)
    assert (list(actual_symbols), list(actual_n_returns)) == (symbols, n_returns)
    assert np.allclose(
        explained_variance_ratios, eigenvalue / len(symbols), rtol=1e-6, atol=0
    )
    assert abs(np.linalg.norm(vector) - 1) < 1e-6 and vector.sum() >= -1e-12
    assert np.linalg.norm(matrix @ vector - eigenvalue * vector) <= 0.001 * eigenvalue


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_market_factor_is_the_leading_eigenvector(spark, scale):
    check_factor(spark, data_dir(scale))


def test_market_factor_of_uncorrelated_symbols(strained, awkward_dir):
    check_factor(strained, awkward_dir)


@pytest.mark.parametrize(
    "powers", [{"A": 1}, {"A": 1, "B": -1}, {"A": 1, "B": 2, "C": 3}]
)
def test_market_factor_of_single_anticorrelated_and_perfectly_correlated_symbols(
    spark, tmp_path, powers
):
    rows = [
        make_tick(60 * m, (2.0 + m % 3) ** power, symbol=symbol)
        for symbol, power in powers.items()
        for m in range(12)
    ]
    check_factor(spark, write_tables(tmp_path, ticks=rows))
