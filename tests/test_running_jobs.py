"""Tests for the CLI, job options, and output and checkpoint locations."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from afterdeal import cli
from afterdeal.jobs import JOBS
from afterdeal.plans import ledger, sheet_quality, sheets
from afterdeal.workspace import materialize, resolve_output_folder, get_shared_folder
from tests.portfolios import (
    make_deal,
    make_ledger_line,
    make_workbook_tables,
    write_portfolio,
)
from tests.support import get_final_plan, collect_sorted_rows


def test_every_job_has_cli_command_and_documentation():
    help_text = cli.build_parser().format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in job_docs
    ] == []


def test_cli_passes_options_and_saves_result(spark, tmp_path):
    data_dir = write_portfolio(
        tmp_path / "data",
        deals=[make_deal(1, date(2018, 1, 1)), make_deal(2, date(2019, 1, 1))],
        name_map=[("Elm", 1), ("Elm", 2)],
        revenue_wide=[("Elm", "book")],
    )
    save_path = str(tmp_path / "cohort")
    cli.main(
        [
            "mature_cohort",
            data_dir,
            "--cohort-before",
            "2018-06-30",
            "--save",
            save_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(save_path)) == [(1,)]


def test_cli_parses_list_and_layout_options(tmp_path):
    (tmp_path / "layout.json").write_text('{"overviews": 3}')
    options = [
        "--year-pair",
        "2",
        "4",
        "--targets",
        "sites",
        "--layout",
        f"{tmp_path}/layout.json",
    ]
    parsed = cli.build_parser().parse_args(["driver_importance", ".", *options])
    assert (parsed.year_pair, parsed.targets, parsed.layout.overviews) == (
        [2, 4],
        ["sites"],
        3,
    )


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_dir = get_shared_folder(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert resolve_output_folder(spark).startswith(
        shared_dir
    ) and resolve_output_folder(spark) != resolve_output_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_ledger_is_partitioned_and_overwritten_on_rerun(spark, tmp_path):
    out_dir = tmp_path / "out"
    for year in (2015, 2018):
        lines = [make_ledger_line("Elm", date(year, 12, 1), [1.0, 2.0])]
        ledger.monthly_ledger(
            spark,
            write_portfolio(tmp_path / str(year), ebitda_wide=lines),
            str(out_dir),
        )
    partitions = sorted(
        path.parts[-2:] for path in out_dir.glob("monthly_ledger.parquet/*/*")
    )
    assert partitions == [
        ("measure=ebitda", "year=2018"),
        ("measure=ebitda", "year=2019"),
    ]


def test_strict_casting_raises_after_quarantining_invalid_cell(spark, tmp_path):
    tables = make_workbook_tables("book", {"Elm": []})
    tables["cells"] = [
        ("book", "Elm", 8, 2, None, "1,234"),
        ("book", "Elm", 8, 3, None, "12"),
    ]
    data_dir = write_portfolio(tmp_path / "data", **tables)
    out_dir = tmp_path / "out"
    with pytest.raises(ValueError, match="1,234"):
        sheet_quality.cast_numeric_cells(spark, data_dir, str(out_dir), strict=True)
    rejected = spark.read.parquet(str(out_dir / "rejected_cells.parquet"))
    assert collect_sorted_rows(rejected) == [("book", "Elm", 8, 2, "1,234")]


def test_repeated_crosswalk_refresh_adds_no_rows(spark, tmp_path):
    tables = make_workbook_tables("book", {"Ash": [], "Elm": []})
    entries = [("book", "Elm", 1)]
    for run, status in enumerate(["new", "unassigned"]):
        data_dir = write_portfolio(tmp_path / str(run), sheet_map=entries, **tables)
        entries = collect_sorted_rows(
            sheet_quality.refresh_crosswalk(spark, data_dir, str(tmp_path / "out"))
        )
        assert entries == [("book", "Ash", None, status), ("book", "Elm", 1, "kept")]


def test_scans_custom_cell_range(spark, tmp_path):
    data_dir = write_portfolio(
        tmp_path, **make_workbook_tables("book", {"Elm": [(1.0, 2.0), (3.0, 4.0)]})
    )
    scanned = sheets.scan_cell_range(spark, data_dir, "D9:E10").select(
        "header", "num_value"
    )
    assert collect_sorted_rows(scanned) == [("Unnamed: 3", 4.0), ("Unnamed: 4", None)]


def test_sheet_metrics_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, capsys
):
    sheets.sheet_metrics(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(row_idx,8)" in plan and "text_value" not in plan
    assert "Python" not in get_final_plan(sheets.sheet_metrics(spark, awkward_dir))
