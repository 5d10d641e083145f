"""Tests for shuffle volume and task size in ledger jobs as the ledger grows."""

import re
import tracemalloc
from collections import Counter
from datetime import date, datetime
from posixpath import dirname

import numpy as np
import pyarrow as pa
import pytest

from afterdeal.operators import fixed_effects, hot_keys
from afterdeal.operators.split_window import SplitWindow
from afterdeal.plans import ledger, ledger_quality, postings
from afterdeal.sources.keyed_table import KeyedTable
from afterdeal.sources.portfolio import Portfolio
from tests.portfolios import make_deal, make_ledger_line, write_portfolio
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_final_plan,
    largest_task_share,
    collect_sorted_rows,
)


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that accumulates each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def max_shuffle_rows(df, capsys) -> float:
    """Execute ``df`` and return the row count of its largest shuffle stage."""
    df.collect()
    df.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return max(map(float, row_counts))


def test_upsert_shuffles_yearly_rather_than_monthly_rows(
    scattered, tmp_path, monkeypatch, capsys
):
    lines = [
        make_ledger_line(f"Practice {i}", date(2018, 1, 1), [1.0] * 12)
        for i in range(50)
    ]
    feed = [(1, datetime(2020, 1, 1), "Practice 7", date(2018, 3, 9), "revenue", 5.0)]
    data_dir = write_portfolio(tmp_path / "data", revenue_wide=lines, ledger_feed=feed)
    merge_calls = record_calls(monkeypatch, KeyedTable, "merge")
    result = postings.ledger_upsert(scattered, data_dir, str(tmp_path))
    assert collect_sorted_rows(result.groupBy("origin").sum("amount")) == [
        ("kept", 599.0),
        ("updated", 5.0),
    ]
    [(_, merge_source)] = merge_calls
    assert max_shuffle_rows(merge_source, capsys) <= len(lines) + len(feed)
    assert max_shuffle_rows(result, capsys) <= len(lines) + len(feed)


def test_compaction_preserves_posting_origin(spark, tmp_path):
    table = postings.ledger_table(spark, str(tmp_path))
    table = KeyedTable(**vars(table) | {"compact_every": 2})
    initial_rows = [
        ("Elm", "ebitda", date(2019, month, 1), 1.0) for month in (1, 2, 3, 12)
    ]
    postings.initialize_ledger(
        table, spark.createDataFrame(initial_rows, [*ledger.LEDGER_KEY, "amount"])
    )
    amounts = [(1, None), (4, 2.0), (2, None), (5, None), (1, 3.0), (4, 4.0), (12, 5.0)]
    feed_rows = [
        (i, datetime(2020, 1, 1), "Elm", date(2019, month, 9), "ebitda", amount)
        for i, (month, amount) in enumerate(amounts)
    ]
    feed = Portfolio.read(
        spark, write_portfolio(tmp_path / "data", ledger_feed=feed_rows)
    ).ledger_feed
    for end_id in (2, 4, 7):
        postings.apply_postings(table, feed.where(f"posting_id < {end_id}"))
    current = postings.read_current_ledger(table).selectExpr(
        "month(month_start)", "amount", "origin"
    )
    assert collect_sorted_rows(current) == [
        (1, 3.0, "updated"),
        (3, 1.0, "kept"),
        (4, 4.0, "inserted"),
        (12, 5.0, "updated"),
    ]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 20, raising=False)
    return spark


@pytest.mark.parametrize("n_hot", [0, 200])
def test_aggregation_parallelism_scales_with_row_count(small_tasks, n_hot):
    for n_keys in (100, 400):
        df = small_tasks.range(-n_hot, n_keys).selectExpr("greatest(id, 0) AS key")
        skewed_keys = hot_keys.HotKeys.find("key", df)
        counts = skewed_keys.reduce(df, lambda subset: subset.groupBy("key").count())
        assert collect_sorted_rows(counts) == [
            (0, n_hot + 1),
            *((key, 1) for key in range(1, n_keys)),
        ]
        assert largest_task_share(counts) * n_keys < 40


def test_gap_filling_has_bounded_task_size(small_tasks, awkward_dir, tmp_path):
    filled = ledger_quality.fill_ledger_gaps(small_tasks, awkward_dir, str(tmp_path))
    assert_same_rows(filled, run_reference_sql("fill_ledger_gaps", awkward_dir))
    assert len(filled.inputFiles()) > 8


def test_gap_detection_has_bounded_task_size(small_tasks, awkward_dir):
    gaps = ledger_quality.ledger_gaps(small_tasks, awkward_dir)
    assert_same_rows(gaps, run_reference_sql("ledger_gaps", awkward_dir))
    assert largest_task_share(gaps) < 0.25


def test_outlier_detection_has_bounded_task_size(small_tasks, awkward_dir):
    outliers = ledger_quality.ledger_outliers(small_tasks, awkward_dir)
    assert_same_rows(outliers, run_reference_sql("ledger_outliers", awkward_dir))
    assert largest_task_share(outliers) < 0.25


def test_refresh_blocks_have_bounded_task_size(small_tasks, awkward_dir, monkeypatch):
    changed_totals_calls = record_calls(monkeypatch, postings, "changed_totals")
    changes = postings.incremental_annual_refresh(small_tasks, awkward_dir)
    assert_same_rows(
        changes, run_reference_sql("incremental_annual_refresh", awkward_dir)
    )
    [(_, blocks, _, _)] = changed_totals_calls
    assert largest_task_share(blocks) < 0.25


def test_refresh_shuffles_only_ledger_lines_and_blocks_near_postings(
    scattered, tmp_path, monkeypatch, capsys
):
    practices = [f"Practice {i}" for i in range(20)]
    months = [date(year, month, 9) for year in (2015, 2016) for month in range(1, 13)]
    data_dir = write_portfolio(
        tmp_path / "data",
        deals=[make_deal(i + 1, date(2013, 7, 1)) for i in range(len(practices))],
        name_map=[(name, i + 1) for i, name in enumerate(practices)],
        revenue_wide=[
            make_ledger_line(name, date(2013, 1, 1), [1.0] * 96) for name in practices
        ],
        ledger_feed=[
            (i, datetime(2020, 1, 1), practices[7], month, "revenue", 2.0)
            for i, month in enumerate(months)
        ],
    )
    materialize_calls = record_calls(monkeypatch, postings, "materialize")
    changed_totals_calls = record_calls(monkeypatch, postings, "changed_totals")
    changes = postings.incremental_annual_refresh(scattered, data_dir)
    assert [row[2:5] for row in collect_sorted_rows(changes)] == [
        (1, 12, 18),
        (2, 12, 24),
        (3, 12, 18),
    ]
    [(_, blocks, _, _)] = changed_totals_calls
    assert collect_sorted_rows(blocks.select("practice", "year")) == [
        (practices[7], y) for y in range(2014, 2018)
    ]
    assert max(
        max_shuffle_rows(df.select("*"), capsys) for (df,) in materialize_calls
    ) <= len(practices)


def test_refresh_counts_unchanged_and_shared_practices_once(scattered, tmp_path):
    booked_at = datetime(2020, 1, 1)
    restatement = (1, booked_at, "Elm", date(2019, 1, 9), "revenue", 5.0)
    data_dir = write_portfolio(
        tmp_path / "data",
        deals=[
            make_deal(i, date(2018, month, 1)) for i, month in ((1, 7), (2, 1), (3, 12))
        ],
        name_map=[
            ("Elm", 1),
            ("Elm", 1),
            ("Elm", 2),
            ("Elm", 3),
            ("Ash", 1),
            (None, 1),
        ],
        revenue_wide=[
            make_ledger_line(name, date(2018, 1, 1), [1.0] * 24)
            for name in ("Elm", "Ash", None)
        ],
        ledger_feed=[
            restatement,
            restatement,
            (2, booked_at, "Elm", date(2019, 2, 9), "revenue", None),
            (3, booked_at, "Elm", date(2019, 3, 9), "ebitda", 7.0),
            (4, booked_at, None, date(2019, 3, 9), "revenue", 9.0),
            (5, booked_at, "Ash", None, "revenue", 9.0),
        ],
    )
    assert collect_sorted_rows(
        postings.incremental_annual_refresh(scattered, data_dir)
    ) == [
        (1, "ebitda", 0, None, 7.0, "insert"),
        (1, "revenue", 0, 24.0, 27.0, "update"),
        (2, "ebitda", 1, None, 7.0, "insert"),
        (2, "revenue", 1, 12.0, 15.0, "update"),
        (3, "ebitda", 0, None, 7.0, "insert"),
        (3, "revenue", 0, 12.0, 15.0, "update"),
    ]


def make_revenue_posting(posting_id, practice, amount):
    return (
        posting_id,
        datetime(2020, 1, 1),
        practice,
        date(2019, 3, 9),
        "revenue",
        amount,
    )


def test_history_without_hot_keys_uses_one_shuffle(spark, tmp_path, monkeypatch):
    feed = [make_revenue_posting(i, f"Practice {i % 9}", float(i)) for i in range(90)]
    data_dir = write_portfolio(tmp_path / "data", ledger_feed=feed)
    cut_calls = record_calls(monkeypatch, SplitWindow, "cut")
    write_calls = record_calls(monkeypatch, postings, "write_table")
    history = postings.restatement_history(spark, data_dir)
    assert_same_rows(history, run_reference_sql("restatement_history", data_dir))
    assert sum(df.count() for _, df in cut_calls) == 0
    [(written_df, _, _)] = write_calls
    assert get_final_plan(written_df).count("Exchange hashpartitioning(practice") == 1


def test_hot_key_history_is_distributed_across_tasks(scattered, tmp_path):
    feed = [make_revenue_posting(i, "Hub", float(i // 2)) for i in range(800)]
    feed += [feed[0]] * 800 + [make_revenue_posting(800, "Elm", 1.0)]
    data_dir = write_portfolio(tmp_path / "data", ledger_feed=feed)
    history = postings.restatement_history(scattered, data_dir)
    assert_same_rows(history, run_reference_sql("restatement_history", data_dir))
    rows_per_file = [
        scattered.read.parquet(path).count() for path in history.inputFiles()
    ]
    assert max(rows_per_file) < 0.4 * sum(rows_per_file)


@pytest.mark.parametrize("hot_from_rows", [1, 1000])
def test_duplicate_noop_and_invalid_postings_create_no_extra_versions(
    spark, tmp_path, monkeypatch, hot_from_rows
):
    monkeypatch.setattr(hot_keys, "HOT_FROM_ROWS", hot_from_rows)
    amounts = [(1, None), (2, None), (3, -0.0), (4, 0.0), (5, 7.0), (5, 8.0), (6, None)]
    feed = [make_revenue_posting(i, "", amount) for i, amount in amounts] * 2
    feed += [
        make_revenue_posting(7, None, 1.0),
        (8, datetime(2020, 1, 1), "", None, "revenue", 1.0),
    ]
    history = postings.restatement_history(
        spark, write_portfolio(tmp_path, ledger_feed=feed)
    )
    assert [(row[3], row[4], repr(row[5])) for row in collect_sorted_rows(history)] == [
        (1, 1, "None"),
        (2, 3, "0.0"),
        (3, 5, "7.0"),
        (4, 5, "8.0"),
        (5, 6, "None"),
    ]


def test_large_measure_year_partition_is_written_by_multiple_tasks(
    small_tasks, awkward_dir, tmp_path
):
    written_df = ledger.monthly_ledger(small_tasks, awkward_dir, str(tmp_path))
    assert_same_rows(written_df, run_reference_sql("monthly_ledger", awkward_dir))
    assert max(Counter(map(dirname, written_df.inputFiles())).values()) == 2


def test_period_effects_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(n_entities: int) -> int:
        values = pa.array(list(np.random.default_rng(0).random((n_entities, 100))))
        batch = pa.record_batch(
            {"first_period": np.zeros(n_entities, int), "values": values}
        )
        tracemalloc.start()
        try:
            terms = fixed_effects._equation_terms(iter([batch, batch[:0]]))
            assert (
                sum(part["n_entities"].to_numpy().sum() for part in terms)
                == 100 * n_entities
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(20_000) < 1.5 * measure_peak_bytes(4_000)
