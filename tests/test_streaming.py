import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from afterdeal.streaming import feed, runtime, totals, workbooks
from tests.deliveries import PlainDelivery, build_xlsx
from tests.portfolios import (
    make_deal,
    make_workbook_tables,
    write_portfolio,
    write_rows,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    settings,
    collect_sorted_rows,
)


def run_until_injected_failure(monkeypatch, module, job, *job_args):
    """Run ``job``, injecting a failure between writing and committing its second micro-batch."""

    def run_failing_stream(updates, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        runtime.run_stream(updates, write_then_fail, *args)

    with monkeypatch.context() as patch:
        patch.setattr(module, "run_stream", run_failing_stream)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(*job_args)


@pytest.mark.parametrize(
    "module, name",
    [
        (feed, "stream_feed_intake"),
        (feed, "stream_month_close"),
        (feed, "stream_posting_delays"),
        (totals, "stream_annual_rollup"),
        (totals, "stream_shortfall_alerts"),
    ],
)
def test_failed_stream_resumes_with_new_data_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, module, name
):
    job = getattr(module, name)
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "data"))
    postings = pq.read_table(f"{data_dir}/ledger_feed.parquet")
    pq.write_table(postings[:500], f"{data_dir}/ledger_feed.parquet")
    run_until_injected_failure(monkeypatch, module, job, spark, data_dir, str(tmp_path))
    pq.write_table(postings, f"{data_dir}/ledger_feed.parquet")
    monkeypatch.setattr(runtime, "REPLAY_BATCHES", 1)
    assert_same_rows(
        job(spark, data_dir, str(tmp_path)), run_reference_sql(name, awkward_dir)
    )
    assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]*"))) >= 3


def test_stream_session_does_not_modify_caller_config(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.sql.ansi.enabled": "false"}
    ):
        stream_session = runtime.get_stream_session(spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    parallelism = spark.sparkContext.defaultParallelism
    assert stream_session.conf.get("spark.sql.shuffle.partitions") == str(parallelism)
    assert stream_session.conf.get("spark.sql.ansi.enabled") == "false"


class LiveFeed:
    """Test harness with a postings landing folder and one two-practice deal (planned EBITDA 300)."""

    def __init__(self, spark, tmp_path, job):
        self.spark = spark
        self.job = job
        self.folder = tmp_path
        self.n_files = 0
        self.data_dir = write_portfolio(
            tmp_path / "data",
            deals=[make_deal(1, date(2018, 7, 31))],
            name_map=[("Elm", 1), ("Elm", 1), ("Ash", 1)],
            sheet_map=[("book", "Sheet", 1)],
            **make_workbook_tables("book", {"Sheet": [(0.0, 0.0, 300.0)]}),
        )

    def post(self, postings) -> list[tuple]:
        """Write postings to the landing folder, run the job, and return its sorted output rows."""
        self.n_files += 1
        landing_dir = self.folder / "landing"
        out_dir = self.folder / "out"
        write_rows(landing_dir / f"{self.n_files}.parquet", "ledger_feed", postings)
        return collect_sorted_rows(
            self.job(self.spark, self.data_dir, str(out_dir), str(landing_dir))
        )


def make_posting(posting_id, practice, month, amount, booked_in=2020):
    """Build an EBITDA posting for a month in the deal's first year."""
    period = date(2018 if month >= 7 else 2019, month, 15)
    return posting_id, datetime(booked_in, 1, 1), practice, period, "ebitda", amount


def test_alerts_are_raised_and_retracted(spark, tmp_path):
    live_feed = LiveFeed(spark, tmp_path, totals.stream_shortfall_alerts)
    assert (
        live_feed.post(
            [make_posting(month, "Elm", month, 10.0) for month in range(1, 13)]
        )
        == []
    )
    alerts = live_feed.post(
        [make_posting(20 + month, "Ash", month, 10.0) for month in range(1, 13)]
    )
    assert alerts == [(1, 1, 240.0, 300.0, 60.0, 0.2)]
    assert live_feed.post([make_posting(40, "Elm", 6, 70.0)]) == []
    assert live_feed.post([make_posting(41, "Elm", 6, 40.0)]) == [
        (1, 1, 270.0, 300.0, 30.0, 0.1)
    ]
    assert live_feed.post([make_posting(42, "Ash", 7, None)]) == []


def test_withdrawal_deletes_total_and_stale_posting_does_not_restore_it(
    spark, tmp_path
):
    live_feed = LiveFeed(spark, tmp_path, totals.stream_annual_rollup)
    assert live_feed.post([make_posting(1, "Elm", 6, 10.0)]) == [
        ("Elm", 1, "ebitda", 0, 10.0, 1)
    ]
    assert live_feed.post([make_posting(2, "Elm", 6, None)]) == []
    assert live_feed.post([make_posting(3, "Elm", 6, 99.0, booked_in=2019)]) == []


def test_intake_routes_postings_and_drops_late_duplicates(spark, tmp_path):
    live_feed = LiveFeed(spark, tmp_path, feed.stream_feed_intake)
    initial_postings = [
        make_posting(1, "Elm", 6, 10.0, booked_in=2019),
        make_posting(2, None, 6, 10.0, booked_in=2019),
    ]
    live_feed.post([*initial_postings, make_posting(3, "Elm", 6, None, booked_in=2030)])
    live_feed.post([*initial_postings, make_posting(4, "Elm", 6, 5.0, booked_in=2001)])

    def read_statuses(table_name):
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / table_name)).select(
                "posting_id", "status"
            )
        )

    assert read_statuses("accepted_postings") == [
        (1, "figure"),
        (3, "withdrawal"),
        (4, "figure"),
    ]
    assert read_statuses("quarantined_postings") == [(2, "no_practice")]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    table = feed.month_close_table(spark, out_dir)
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            feed.stream_month_close, spark, "", out_dir, str(landing_dir), "1 second"
        )
        try:
            for month in (1, 2):
                write_rows(
                    tmp_path / "upload",
                    "ledger_feed",
                    [make_posting(month, "Elm", month, 1.0)],
                )
                (tmp_path / "upload").rename(landing_dir / f"{month}.parquet")
                while table.read().count() < month:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_workbooks_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing 100%"
    out_dir = tmp_path / "out"

    def write_and_ingest(path, content):
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
        job = workbooks.stream_workbook_series
        return collect_sorted_rows(
            job(spark, "", str(out_dir), str(landing_dir), staging_folder="uploads")
        )

    sheets = {f"Overview {i}": {(8, 2): 9} for i in range(13)}
    sheets["Elm"] = {(8, 2): 1, (8, 3): "2", (8, 4): date(2020, 1, 1), (12, 4): 0}
    xlsx_bytes = build_xlsx(sheets, states={"Overview 2": "hidden"})
    years = [
        (0, 1.0, None, None),
        *((year, None, None, None) for year in (1, 2, 3)),
        (4, None, None, 0.0),
    ]
    first_rows, second_rows = (
        [(f"{f}/summaries.xlsx", "Elm", *year) for year in years]
        for f in ("a +%20", "c/_d/.e")
    )

    (landing_dir / "uploads").mkdir(parents=True)
    (landing_dir / "uploads" / "summaries.xlsx").write_bytes(xlsx_bytes)
    assert write_and_ingest("a +%20/summaries.xlsx", xlsx_bytes) == first_rows
    assert write_and_ingest("b/summaries.xlsx", xlsx_bytes[:100]) == first_rows
    assert (
        write_and_ingest("c/_d/.e/summaries.xlsx", xlsx_bytes)
        == first_rows + second_rows
    )
    rejected = spark.read.parquet(str(out_dir / "rejected_workbooks"))
    assert collect_sorted_rows(rejected.select("file_path")) == [("b/summaries.xlsx",)]


def test_replay_includes_workbooks_with_paths_spark_treats_as_hidden(spark, tmp_path):
    xlsx_bytes = build_xlsx({f"Sheet {i}": {} for i in range(13)})
    paths = [f"{folder}summaries.xlsx" for folder in (".a/_b/", "c:+%41 [*]/", "")]
    files = [(path, xlsx_bytes) for path in paths] + [("empty/summaries.xlsx", b"")]
    data_dir = write_portfolio(tmp_path / "data", source_files=files)
    series = workbooks.stream_workbook_series(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(series.select("workbook").distinct()) == [
        (path,) for path in paths
    ]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_workbooks"))
    assert collect_sorted_rows(rejected.select("file_path")) == [
        ("empty/summaries.xlsx",)
    ]


def test_workbook_replay_resumes_after_failure(
    spark, sample_dir, tmp_path, monkeypatch
):
    delivery = PlainDelivery.of(sample_dir)
    out_dir = str(tmp_path / "out")
    sheets = [
        sheet for sheet in delivery.sheets if sheet[0].endswith("/summaries.xlsx")
    ]
    reference_dir = write_portfolio(
        tmp_path / "plain", sheets=sheets, cells=delivery.cells()
    )
    run_until_injected_failure(
        monkeypatch,
        workbooks,
        workbooks.stream_workbook_series,
        spark,
        sample_dir,
        out_dir,
    )
    series = workbooks.stream_workbook_series(spark, sample_dir, out_dir)
    assert_same_rows(series, run_reference_sql("extract_sheet_series", reference_dir))
