"""Streaming jobs that incrementally update annual totals and shortfall alerts from postings.

Deals, names and plans are read at job startup. If they change, replay the feed into a new
``output_dir`` to restate existing rows. Large tables are hash-partitioned into ``buckets`` by
practice or deal, and a batch reads only the affected buckets. A folder's bucket count is fixed
on the first run.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.functions.arrays import array_count, array_sum
from afterdeal.functions.finance import plan_variance
from afterdeal.operators.skew import is_broadcastable, skew_join
from afterdeal.plans.deals import owned_practices
from afterdeal.plans.postings import BLOCK_KEY, latest_by_month, filter_valid_postings
from afterdeal.plans.sheets import explode_figures_by_year, map_sheets_to_deals
from afterdeal.sources.keyed_table import BUCKETS, KeyedTable, hash_bucket_expr
from afterdeal.sources.portfolio import Portfolio
from afterdeal.streaming.runtime import read_feed_stream, run_stream
from afterdeal.workspace import (
    glob_paths,
    materialize,
    resolve_output_folder,
    write_file,
)

_DEAL_YEAR_KEY = ["deal_id", "rel_year"]

# Takes a batch and returns the rows of a static table that it could join to.
_LookupFn = Callable[[DataFrame], DataFrame]


def practice_totals_table(
    spark: SparkSession,
    output_dir: str,
    name: str = "practice_annual_totals",
    buckets: int = BUCKETS,
) -> KeyedTable:
    """Return the output table of ``stream_annual_rollup``."""
    schema = "practice string, deal_id bigint, measure string, rel_year int, amount double, n_months int"
    keys = ["practice", "deal_id", "measure", "rel_year"]
    return KeyedTable(
        spark,
        f"{output_dir}/{name}",
        schema,
        keys,
        hash_bucket_expr("deal_id", buckets),
    )


def alerts_table(
    spark: SparkSession, output_dir: str, buckets: int = BUCKETS
) -> KeyedTable:
    """Return the table of open alerts maintained by ``stream_shortfall_alerts``."""
    schema = (
        "deal_id bigint, year_no int, ebitda double, expected_ebitda double, delta double, "
        "delta_pct double"
    )
    path = f"{output_dir}/shortfall_alerts"
    keys = ["deal_id", "year_no"]
    return KeyedTable(spark, path, schema, keys, hash_bucket_expr("deal_id", buckets))


def _get_or_init_bucket_count(spark: SparkSession, folder: str, buckets: int) -> int:
    """Return the bucket count recorded for ``folder``, initializing it to ``buckets`` if unset."""
    if markers := glob_paths(spark, folder, "_buckets=*"):
        return int(markers[0].rpartition("=")[2])
    write_file(spark, f"{folder}/_buckets={buckets}", b"")
    return buckets


def _build_static_lookup(rows: DataFrame, key: str, buckets: int) -> _LookupFn:
    """Snapshot ``rows`` as a lookup for this run: broadcast if small, otherwise bucketed."""
    spark, rows = rows.sparkSession, materialize(rows)
    if is_broadcastable(rows):
        return lambda _: F.broadcast(rows)
    schema = rows.schema.toNullable().toDDL()
    table = KeyedTable(
        spark,
        resolve_output_folder(spark),
        schema,
        [key],
        hash_bucket_expr(key, buckets),
    )
    table.replace(rows)
    return table.read


def _build_two_year_spans(postings_df: DataFrame) -> DataFrame:
    """Collect the latest ``amounts`` for each ``year`` and the next, per practice and measure.

    Regardless of the closing date, each deal year falls within one such span. An updated span
    therefore has all the data needed to recompute a total, without looking up stored figures.
    """
    reporting_year = F.year("month_start")
    latest_postings = F.concat(latest_by_month("year"), latest_by_month("year + 1"))
    return (
        postings_df.withColumn(
            "year", F.explode(F.array(reporting_year - 1, reporting_year))
        )
        .groupBy(BLOCK_KEY)
        .agg(latest_postings["amount"].alias("amounts"))
    )


def _merge_totals(
    table: KeyedTable, owners: _LookupFn, spans: DataFrame, batch_id: int
) -> None:
    monthly_amounts = F.slice("amounts", F.month("deal_date"), 12)
    total_exprs = {
        "rel_year": F.col("year") - F.year("deal_date"),
        "amount": array_sum(monthly_amounts),
        "n_months": array_count(monthly_amounts),
    }
    # Streaming state is committed only if the batch is evaluated, which a join may skip.
    spans = materialize(spans)
    totals_df = skew_join(owners(spans), spans, ["practice"]).withColumns(total_exprs)
    table.merge(totals_df, batch_id, deleted=F.col("n_months") == 0)


def stream_annual_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert each practice's totals by year since acquisition as postings arrive.

    Each month uses its latest posting. A total is deleted once all its figures are withdrawn.
    """
    folder = resolve_output_folder(spark, output_dir)
    buckets = _get_or_init_bucket_count(spark, folder, buckets)
    table = practice_totals_table(spark, folder, buckets=buckets)
    owners = _build_static_lookup(
        owned_practices(Portfolio.read(spark, data_dir)), "practice", buckets
    )
    spans = _build_two_year_spans(
        filter_valid_postings(read_feed_stream(spark, data_dir, folder, landing_dir))
    )
    run_stream(
        spans, partial(_merge_totals, table, owners), folder, "annual_rollup", interval
    )
    return table.read()


def stream_shortfall_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Raise an alert as soon as a deal's fully posted year falls short of expected EBITDA.

    A year is fully posted once every practice of the deal has all twelve months. An alert
    is retracted if a restatement eliminates the shortfall or a withdrawal reopens the year.
    """
    portfolio = Portfolio.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    buckets = _get_or_init_bucket_count(spark, folder, buckets)
    totals = practice_totals_table(spark, folder, "ebitda_totals", buckets)
    alerts = alerts_table(spark, folder, buckets)
    practices_df = owned_practices(portfolio)
    owners = _build_static_lookup(practices_df, "practice", buckets)
    expected_df = (
        explode_figures_by_year(map_sheets_to_deals(portfolio))
        .groupBy(_DEAL_YEAR_KEY)
        .agg(F.sum("expected_ebitda").alias("expected_ebitda"))
        .where(F.col("expected_ebitda") > 0)
        .join(
            practices_df.groupBy("deal_id").agg(F.count("*").alias("n_practices")),
            "deal_id",
        )
    )
    lookup_plans = _build_static_lookup(expected_df, "deal_id", buckets)

    def update_alerts(spans: DataFrame, batch_id: int) -> None:
        _merge_totals(totals, owners, spans, batch_id)
        changed_keys_df = totals.changes(batch_id).select(_DEAL_YEAR_KEY).distinct()
        actuals_df = (
            totals.read(near=changed_keys_df)
            .where(F.col("n_months") == 12)
            .join(changed_keys_df, _DEAL_YEAR_KEY, "left_semi")
            .groupBy(_DEAL_YEAR_KEY)
            .agg(F.sum("amount").alias("ebitda"), F.count("*").alias("n_complete"))
        )
        variance_df = (
            changed_keys_df.join(lookup_plans(changed_keys_df), _DEAL_YEAR_KEY)
            .join(actuals_df, _DEAL_YEAR_KEY, "left")
            .withColumns(
                {"year_no": F.col("rel_year") + 1, **plan_variance(to_cents=True)}
            )
        )
        has_shortfall = F.col("n_complete").eqNullSafe(F.col("n_practices")) & (
            F.col("delta") > 0
        )
        alerts.merge(variance_df, batch_id, deleted=~has_shortfall)

    postings_df = filter_valid_postings(
        read_feed_stream(spark, data_dir, folder, landing_dir)
    )
    spans = _build_two_year_spans(postings_df.where(F.col("measure") == "ebitda"))
    run_stream(spans, update_alerts, folder, "shortfall_alerts", interval)
    return alerts.read()
