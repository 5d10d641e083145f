"""End-to-end pipeline that builds the nine standard CSV reports from tables or raw files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, SHOCK_START
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.operators.tallies import expand
from afterdeal.plans.deals import audited_dates, cohort_deals, practice_links
from afterdeal.plans.growth import (
    entries_with_figures,
    extract_report,
    growth_report,
    to_drivers,
    to_standardized_matrix,
)
from afterdeal.plans.intake import open_delivery, store_portfolio
from afterdeal.plans.regression import fit_growth_model, build_importance_exports
from afterdeal.plans.scenarios import SENSITIVITY_SCENARIOS, Scenario
from afterdeal.plans.sheets import map_sheets_to_deals, build_measure_exports
from afterdeal.plans.variance import build_variance_report
from afterdeal.sources.layout import STANDARD_LAYOUT, Layout
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_exports
from afterdeal.workspace import (
    run_concurrently,
    materialize,
    materialize_all,
    resolve_output_folder,
    write_file,
)


@dataclass(frozen=True)
class Reports:
    """Exports read back from their files, keyed by name, and the fit used for two of them."""

    exports: dict[str, DataFrame]
    fit: DataFrame


def write_reports(
    portfolio: Portfolio, output_dir: str, scenario: Scenario = Scenario()
) -> Reports:
    """Write the standard reports, scanning the cells table (the largest input) only once."""
    spark = portfolio.deals.sparkSession
    mapped_sheets, links, cohort = materialize_all(
        map_sheets_to_deals(portfolio),
        practice_links(portfolio),
        cohort_deals(portfolio, scenario.cohort_before),
    )

    def write_tables() -> dict[str, DataFrame]:
        reports = {
            "acquisition_dates": expand(audited_dates(portfolio)),
            **build_measure_exports(mapped_sheets),
            "growth_metrics": growth_report(
                portfolio, cohort, mapped_sheets, scenario.year_pair
            ),
        }
        return write_exports(reports, output_dir)

    def write_variance() -> dict[str, DataFrame]:
        report = build_variance_report(
            portfolio, links, mapped_sheets, scenario.years_before, scenario.year_range
        )
        return write_exports({"ebitda_variance": report}, output_dir)

    def write_models() -> Reports:
        entries = entries_with_figures(portfolio, cohort, mapped_sheets)
        drivers = materialize(to_drivers(entries, scenario.year_pair))
        fit = fit_growth_model(
            to_standardized_matrix(drivers),
            RegressionSpec(scenario.features, scenario.targets),
        )
        reports = {"correlation_extract": extract_report(drivers)}
        reports |= build_importance_exports(fit, scenario.targets)
        return Reports(write_exports(reports, output_dir), fit)

    tables, variance, models = run_concurrently(
        spark, [write_tables, write_variance, write_models]
    )
    return Reports(tables | variance | models.exports, models.fit)


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort_before: date = COHORT_BEFORE,
    years_before: date = SHOCK_START,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write the nine standard reports from stored tables and return their row and deal counts."""
    portfolio = Portfolio.read(spark, data_dir, layout)
    folder = resolve_output_folder(spark, output_dir)
    scenario = Scenario(cohort_before=cohort_before, years_before=years_before)
    exports = write_reports(portfolio, folder, scenario).exports

    def summarize_export(name: str, df: DataFrame) -> DataFrame:
        deal_count = (
            F.count_distinct("deal_id") if "deal_id" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("export_name"),
            F.count("*").alias("row_count"),
            deal_count.cast("bigint").alias("deal_count"),
        )

    return reduce(
        DataFrame.union, (summarize_export(name, df) for name, df in exports.items())
    )


def analysis_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    cohort_before: date = COHORT_BEFORE,
    years_before: date = SHOCK_START,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Run the full analysis on raw files and return the two growth regressions.

    Files are read from ``input_dir`` if given, otherwise from ``source_files``. Parsed inputs and
    the validation report are written to ``<output_dir>/tables``, which other jobs can use as their
    ``data_dir``. The nine exports are written to ``<output_dir>/reports``. Every output is fully
    overwritten, so an interrupted job is safe to rerun.
    """
    files = open_delivery(spark, data_dir, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    portfolio = store_portfolio(files, f"{folder}/tables", layout)
    scenario = Scenario(cohort_before=cohort_before, years_before=years_before)
    return write_reports(portfolio, f"{folder}/reports", scenario).fit


def analysis_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_dir: str | None = None,
    scenarios: Sequence[Scenario] = SENSITIVITY_SCENARIOS,
) -> DataFrame:
    """Run the full analysis for each scenario to test the sensitivity of the results.

    Each scenario's settings and exports overwrite those in ``<output_dir>/scenarios/<name>``.
    Files are parsed once per distinct parsing layout into ``<output_dir>/tables/<name>``, named
    after the first scenario with that layout. Rejected files are also listed there.
    """
    if not scenarios or len({scenario.name for scenario in scenarios}) < len(scenarios):
        raise ValueError("Give one scenario or more, each with a name of its own.")
    files = open_delivery(spark, data_dir, input_dir)
    folder = resolve_output_folder(spark, output_dir)

    def get_parsing_layout(scenario: Scenario) -> Layout:
        """Return the scenario's layout, resetting the settings that only apply after parsing."""
        return replace(
            scenario.layout, overviews=0, year_figures=STANDARD_LAYOUT.year_figures
        )

    dirs_by_layout = {
        get_parsing_layout(s): f"{folder}/tables/{s.name}" for s in reversed(scenarios)
    }
    for layout, tables_dir in dirs_by_layout.items():
        store_portfolio(files, tables_dir, layout)

    def run_scenario(scenario: Scenario) -> DataFrame:
        scenario_dir = f"{folder}/scenarios/{scenario.name}"
        write_file(spark, f"{scenario_dir}/settings.json", scenario.to_json().encode())
        portfolio = Portfolio.read(
            spark, dirs_by_layout[get_parsing_layout(scenario)], scenario.layout
        )
        reports = write_reports(portfolio, scenario_dir, scenario)
        n_rows = F.lit(reports.exports["ebitda_variance"].count()).cast("bigint")
        scenario_name = F.lit(scenario.name).alias("scenario")
        return reports.fit.select(scenario_name, "*", n_rows.alias("n_variance_rows"))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(run_scenario, s) for s in scenarios)),
    )
