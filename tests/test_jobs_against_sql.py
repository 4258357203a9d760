"""Verify that every job with a reference SQL statement returns the same result as that statement."""

import pytest

from tests.support import JOBS, SQL_STATEMENTS, assert_matches_sql, data_dir
from tickloom.session import scoped_conf
from tickloom.sources import tables
from tickloom.sources.storage import STORE_SETTING

BACKLOG_JOBS = [
    "bar_table_upsert",
    "bar_topic_read_back",
    "feed_to_raw_topic",
    "stream_latest_price_board",
    "tick_archive_load",
    "watchlist_replay_to_raw_topic",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_market_data(spark, name):
    folder = data_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, folder), SQL_STATEMENTS[name], folder)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_split_groups(strained, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](strained, awkward_dir), SQL_STATEMENTS[name], awkward_dir
    )


@pytest.mark.parametrize("name", BACKLOG_JOBS)
def test_matches_sql_on_out_of_order_backlog_batches(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_TASK", 1)
    with scoped_conf(spark, {STORE_SETTING: str(tmp_path)}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), SQL_STATEMENTS[name], awkward_dir
        )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]"))) == 3


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in SQL_STATEMENTS:
        assert_matches_sql(
            result_df, SQL_STATEMENTS[name], empty_dir, may_be_empty=True
        )
    else:
        assert result_df.collect() == []
