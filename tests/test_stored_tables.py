"""Tests for keyed table merges and ledger posting upserts."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from afterdeal.plans import postings
from afterdeal.plans.ledger import build_practice_blocks, explode_practice_blocks
from afterdeal.sources.keyed_table import KeyedTable
from afterdeal.sources.portfolio import Portfolio
from tests.portfolios import write_portfolio
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    largest_task_share,
    to_pandas,
    collect_sorted_rows,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], "key % 2", compact_every=3
    )


def merge(table, rows, version=None):
    table.merge(
        table.spark.createDataFrame(rows, SCHEMA), version, deleted=F.isnull("value")
    )


def test_inserts_updates_and_deletes_across_compactions(table, tmp_path):
    assert collect_sorted_rows(table.read()) == []
    batches = [
        {1: "a", 2: "b"},
        {1: None, 9: None},
        {2: "c", 3: "d"},
        {1: "e"},
        {},
        {3: None},
        {2: "f"},
    ]
    expected = {}
    for changes in batches:
        merge(table, list(changes.items()))
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(
            item for item in expected.items() if item[1]
        )
    compacted = sorted(tmp_path.glob("table/*.compacted/part=*"))
    assert [path.name for path in compacted] == ["part=1", "part=0"]

    table.replace(table.spark.createDataFrame([(7, "g")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(7, "g")]


def test_uncommitted_write_is_ignored_and_retry_is_idempotent(table, tmp_path):
    merge(table, [(1, "a")], version=0)
    uncommitted_dir = tmp_path / "table" / "0000000001.changes" / "part=1"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("half written")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    for _ in range(2):
        merge(table, [(2, "b")], version=1)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_emptied_partition_stays_empty_and_other_partitions_are_pruned(table):
    for changes in ([(1, "a"), (2, "b")], [(1, "c")], [(1, None)]):
        merge(table, changes)
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    pruned_df = table.read(near=table.spark.createDataFrame([(1, None)], SCHEMA))
    assert [path.split("/")[-3:-1] for path in pruned_df.inputFiles()] == [
        ["0000000002.compacted", "part=1"]
    ]


def test_read_of_overwritten_skewed_key_is_distributed_across_tasks(
    scattered, tmp_path
):
    table = KeyedTable(scattered, str(tmp_path), "key int, value bigint", ["key"])
    for start in (0, 1000):
        table.merge(
            scattered.range(start, start + 1000).selectExpr("7 AS key", "id AS value")
        )
    assert collect_sorted_rows(table.read()) == [
        (7, value) for value in range(1000, 2000)
    ]
    assert largest_task_share(table.read()) < 0.4


def test_posting_upsert_reads_only_matching_measure_and_year_partition(spark, tmp_path):
    ledger = postings.ledger_table(spark, str(tmp_path))
    ledger_rows = [("Elm", "ebitda", date(year, 1, 1), 1.0) for year in (2018, 2019)]
    postings.initialize_ledger(
        ledger, spark.createDataFrame(ledger_rows, [*postings.LEDGER_KEY, "amount"])
    )
    # Corrupt the other year's partition so that any attempt to read it fails.
    for path in tmp_path.glob("ledger/*/part=ebitda-2018/*.parquet"):
        path.write_text("not Parquet")
    feed = [(1, datetime(2020, 1, 1), "Elm", date(2019, 1, 9), "ebitda", 5.0)]
    data_dir = write_portfolio(tmp_path / "data", ledger_feed=feed)
    postings.apply_postings(ledger, Portfolio.read(spark, data_dir).ledger_feed)
    assert collect_sorted_rows(ledger.changes(1).select("amount", "origin")) == [
        (5.0, "updated")
    ]


def test_apply_postings_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    portfolio = Portfolio.read(spark, awkward_dir)
    ledger = postings.ledger_table(spark, str(tmp_path))
    feed = portfolio.ledger_feed
    postings.initialize_ledger(
        ledger, explode_practice_blocks(build_practice_blocks(portfolio))
    )
    for predicate in ("amount IS NULL", "amount = 120", "amount <> 120", "true"):
        postings.apply_postings(ledger, feed.where(predicate))
    assert_same_rows(
        postings.read_current_ledger(ledger),
        run_reference_sql("ledger_upsert", awkward_dir),
    )


def test_upsert_quarantines_invalid_postings_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ledger = postings.ledger_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_rows(ledger, run_reference_sql("ledger_upsert", awkward_dir))
    routed = run_reference_sql("stream_feed_intake", awkward_dir).to_pandas()
    invalid = routed.loc[
        ~routed.status.isin(["figure", "withdrawal"]), ["posting_id", "status"]
    ]
    rejected = spark.read.parquet(str(tmp_path / "rejected_postings.parquet"))
    assert_same_rows(
        rejected.select("posting_id", F.col("fault").alias("status")), invalid
    )


def test_incremental_refresh_matches_full_recomputation(spark, awkward_dir, tmp_path):
    ledger_rows, deal_practices = (
        run_reference_sql(name, awkward_dir).to_pandas(date_as_object=False)
        for name in ("ledger_upsert", "deal_practices")
    )
    rows = ledger_rows.merge(deal_practices)
    month_start = rows.month_start.dt
    deal_date = rows.deal_date.dt
    rows["rel_year"] = (
        month_start.year - deal_date.year - (month_start.month < deal_date.month)
    )
    expected = rows.groupby(postings.TOTAL_KEY, as_index=False).amount.sum()

    changes = postings.incremental_annual_refresh(spark, awkward_dir, str(tmp_path))
    totals = postings.annual_totals_table(spark, str(tmp_path))
    assert_same_rows(to_pandas(totals.read()), expected)
    postings.apply_changes(totals, changes)
    assert_same_rows(totals.read(), expected)
