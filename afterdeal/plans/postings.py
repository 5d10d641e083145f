"""Batch upserts from the postings feed into stored tables.

A posting holds a practice's full amount, not a delta, for one measure and month. It supersedes
earlier postings, and a null amount deletes the figure. Postings are ordered by ``posted_at``,
then ``posting_id``, regardless of arrival order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import MEASURES
from afterdeal.functions.arrays import array_sum
from afterdeal.functions.dates import calendar_months_between, relative_year
from afterdeal.functions.finance import round_to_cents
from afterdeal.operators.hot_keys import HotKeys
from afterdeal.operators.skew import skew_join, disable_broadcast
from afterdeal.operators.split_window import (
    SplitWindow,
    lead_value,
    lag_value,
    sum_before,
)
from afterdeal.operators.year_blocks import aggregate_by_month, split_at_anniversary
from afterdeal.plans.deals import owned_practices
from afterdeal.plans.ledger import (
    LEDGER_KEY,
    prepare_months_for_write,
    build_practice_blocks,
    explode_practice_blocks,
)
from afterdeal.sources.keyed_table import KeyedTable
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_table
from afterdeal.workspace import materialize, materialize_all, resolve_output_folder

BLOCK_KEY = ["practice", "measure", "year"]
TOTAL_KEY = ["deal_id", "measure", "rel_year"]
POSTING_ORDER = ["posted_at", "posting_id"]


def posting_rejection_reason() -> Column:
    """Return the reason a feed row fails validation, or null if it is valid."""
    return (
        F.when(F.col("practice").isNull(), "no_practice")
        .when(F.col("period_date").isNull(), "no_period")
        .when(
            F.col("measure").isNull() | ~F.col("measure").isin(*MEASURES), "bad_measure"
        )
    )


def filter_valid_postings(feed: DataFrame) -> DataFrame:
    """Return the valid postings, with the reporting period truncated to ``month_start``."""
    month = F.trunc("period_date", "month").alias("month_start")
    valid_postings = feed.where(posting_rejection_reason().isNull())
    return valid_postings.select("practice", "measure", month, *POSTING_ORDER, "amount")


def latest_by_month(year: str = "year") -> Column:
    """Aggregate postings into an array holding the latest posting for each month of ``year``."""
    return aggregate_by_month(
        "max(struct(posted_at, posting_id, amount))"
        f" FILTER (WHERE month(month_start) = {{month}} + 1 AND year(month_start) = {year})"
    )


def ledger_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ledger table, which stores deleted figures as tombstones with a null amount.

    Tombstones prevent late-arriving older postings from restoring a deleted figure.
    """
    schema = (
        "practice string, measure string, month_start date, amount double, "
        "posting_id bigint, origin string, posted_at timestamp_ntz"
    )
    partition_expr = "concat(measure, '-', year(month_start))"
    return KeyedTable(spark, f"{output_dir}/ledger", schema, LEDGER_KEY, partition_expr)


def initialize_ledger(
    ledger: KeyedTable, figures: DataFrame, arranged: bool = False
) -> None:
    """Overwrite the ledger with initial ``figures``, one per key, with no posting metadata.

    Set ``arranged`` to skip the shuffle if they are already partitioned by measure and year.
    """
    ledger.replace(_with_null_posting_columns(figures), arranged)


def apply_postings(ledger: KeyedTable, feed: DataFrame) -> None:
    """Upsert any subset of the feed into the ledger. Idempotent and order-independent.

    Only the affected measure-year partitions are read. Initial figures with no postings are
    reduced to a bitmask of months before the shuffle.
    """
    posting_order = F.struct(*POSTING_ORDER)
    latest = F.max(F.struct(*POSTING_ORDER, "amount")).alias("latest")
    updates = (
        filter_valid_postings(feed)
        .groupBy(LEDGER_KEY)
        .agg(latest)
        .select(*LEDGER_KEY, "latest.*")
    )
    updates = materialize(updates)
    initial, posted = _read_initial_and_posted(ledger, near=updates)
    existing_postings = posted.select(
        *LEDGER_KEY, posting_order.alias("held"), "origin"
    )
    initial_masks = (
        _with_block_columns(initial)
        .groupBy(BLOCK_KEY)
        .agg(F.bit_or("month_bit").alias("months"))
    )
    had_initial_figure = (F.col("origin") == "updated") | (
        F.getbit("months", "month") == 1
    )
    ledger.merge(
        updates.join(existing_postings, LEDGER_KEY, "left")
        .where(F.col("held.posting_id").isNull() | (posting_order > F.col("held")))
        .transform(_with_block_columns)
        .join(disable_broadcast(initial_masks), BLOCK_KEY, "left")
        .withColumn(
            "origin", F.when(had_initial_figure, "updated").otherwise("inserted")
        )
    )


def read_current_ledger(ledger: KeyedTable) -> DataFrame:
    """Read the current ledger, excluding deleted figures.

    Initial figures are merged with superseding postings per year block rather than per month.
    """
    initial, posted = _read_initial_and_posted(ledger)
    replaced_bit = F.when(F.col("origin") == "kept", 0).otherwise(F.col("month_bit"))
    unchanged_amounts = aggregate_by_month(
        "if(getbit(bit_or(replaced), {month}) = 0, max(if(month = {month}, amount, NULL)), NULL)"
    )
    combined = _with_block_columns(initial.unionByName(posted)).withColumn(
        "replaced", replaced_bit
    )
    unchanged = _with_null_posting_columns(
        explode_practice_blocks(
            combined.groupBy(BLOCK_KEY).agg(unchanged_amounts.alias("amounts"))
        )
    )
    return (
        posted.where(F.col("amount").isNotNull())
        .unionByName(unchanged)
        .drop("posted_at")
    )


def _read_initial_and_posted(
    ledger: KeyedTable, near: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the initial figures still stored and the current postings, which take precedence."""
    base_rows, current_rows = ledger.settled_and_current(near)
    is_initial = F.col("origin") == "kept"
    return base_rows.where(is_initial), current_rows.where(~is_initial)


def _with_null_posting_columns(figures: DataFrame) -> DataFrame:
    return figures.withColumns(
        {
            "posting_id": F.lit(None).cast("bigint"),
            "posted_at": F.lit(None).cast("timestamp_ntz"),
            "origin": F.lit("kept"),
        }
    )


def _with_block_columns(figures: DataFrame) -> DataFrame:
    """Add ``year``, the zero-based ``month`` index and its bitmask ``month_bit``."""
    date_parts = {"year": F.year("month_start"), "month": F.month("month_start") - 1}
    return figures.withColumns(date_parts).withColumn(
        "month_bit", F.expr("shiftleft(1, month)")
    )


def annual_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of totals keyed by deal, measure and year since acquisition."""
    schema = "deal_id bigint, measure string, rel_year int, amount double"
    return KeyedTable(spark, f"{output_dir}/deal_annual_totals", schema, TOTAL_KEY)


def changed_totals(
    totals: DataFrame, blocks: DataFrame, owners: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compute the change log for ``totals`` from applying ``feed`` to the ledger ``blocks``.

    Only deal-years affected by a posting are recomputed, so blocks for other deal-years may be
    omitted. Blocks are deduplicated by key.
    """
    postings = filter_valid_postings(feed).withColumn("year", F.year("month_start"))
    rel_year = relative_year(calendar_months_between("deal_date", "month_start")).alias(
        "rel_year"
    )
    # A calendar year overlaps at most two deal-years: those of its first and last posted month.
    month_ranges = postings.groupBy(BLOCK_KEY).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
    )
    affected_keys = (
        month_ranges.join(owners, "practice")
        .withColumn("month_start", F.explode(F.array("first_month", "last_month")))
        .select("deal_id", "measure", rel_year)
    )
    affected_keys = materialize(affected_keys.distinct())

    first_year = F.year("deal_date") + F.col("rel_year")
    required_block_keys = (
        affected_keys.join(owners, "deal_id")
        .withColumn("year", F.explode(F.array(first_year, first_year + 1)))
        .select(*BLOCK_KEY, "deal_id", "deal_date")
        .distinct()
    )
    latest_postings = postings.groupBy(BLOCK_KEY).agg(latest_by_month().alias("posted"))
    merged_amounts = aggregate_by_month(
        "nvl2(posted[{month}], posted[{month}].amount, amounts[{month}])"
    )
    blocks = blocks.select(*BLOCK_KEY, "amounts").dropDuplicates(BLOCK_KEY)
    stored_blocks = required_block_keys.join(
        disable_broadcast(blocks), BLOCK_KEY, "left"
    )
    joined_blocks = stored_blocks.join(
        disable_broadcast(latest_postings), BLOCK_KEY, "left"
    )
    recomputed = _aggregate_annual_totals(
        joined_blocks.withColumn("amounts", merged_amounts)
    )

    old = F.col("old_amount")
    new = F.col("new_amount")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        affected_keys.join(
            totals.withColumnRenamed("amount", "old_amount"), TOTAL_KEY, "left"
        )
        .join(recomputed.withColumnRenamed("amount", "new_amount"), TOTAL_KEY, "left")
        .where(~old.eqNullSafe(new))
        .withColumn("change_type", change_type)
    )


def apply_changes(totals: KeyedTable, changes: DataFrame) -> None:
    """Merge a ``changed_totals`` log. Idempotent, since it holds full amounts, not deltas."""
    updates = changes.withColumnRenamed("new_amount", "amount")
    totals.merge(updates, deleted=F.col("change_type") == "delete")


def _aggregate_annual_totals(owned_blocks: DataFrame) -> DataFrame:
    split_blocks = split_at_anniversary(owned_blocks, ["amounts"])
    totals = split_blocks.groupBy(TOTAL_KEY).agg(
        round_to_cents(F.sum(array_sum("amounts"))).alias("amount")
    )
    return totals.where(F.col("amount").isNotNull())


def _get_posted_year_range(feed: DataFrame) -> DataFrame:
    """Return the first and last calendar year covered by each practice's postings."""
    year = F.year("month_start")
    by_practice = filter_valid_postings(feed).groupBy("practice")
    return by_practice.agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year")
    )


def _with_affected_years(owners: DataFrame, posted_years: DataFrame) -> DataFrame:
    """Add the calendar year range, ``open_from`` to ``open_to``, of potentially affected totals.

    The range is computed per deal, and is null if none of its practices has a posting. It is
    padded by one year on each side because a deal-year can span two calendar years.
    """
    by_deal = skew_join(owners, posted_years, ["practice"]).groupBy("deal_id")
    affected_years = by_deal.agg(
        (F.min("first_year") - 1).alias("open_from"),
        (F.max("last_year") + 1).alias("open_to"),
    )
    return skew_join(owners, affected_years, ["deal_id"], "left")


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly ledger and merge the feed's inserts, updates and deletes into it.

    ``origin`` records whether a figure was ``kept``, ``updated`` or ``inserted``. Invalid
    postings are written to the ``rejected_postings`` table.
    """
    portfolio = Portfolio.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    ledger = ledger_table(spark, folder)
    initialize_ledger(ledger, prepare_months_for_write(portfolio), arranged=True)
    flagged_feed = portfolio.ledger_feed.withColumn("fault", posting_rejection_reason())
    write_table(
        flagged_feed.where(F.col("fault").isNotNull()).distinct(),
        folder,
        "rejected_postings",
    )
    apply_postings(ledger, portfolio.ledger_feed)
    return read_current_ledger(ledger)


def incremental_annual_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each deal's annual totals, refresh them incrementally and return the change log.

    A posting that matches the existing amount is a no-op.
    """
    portfolio = Portfolio.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    feed = portfolio.ledger_feed
    owners, posted_years = materialize_all(
        owned_practices(portfolio), _get_posted_year_range(feed)
    )
    owners = owners.drop("total_consideration")
    # Join blocks to deals before materializing, to reuse their partitioning and avoid a shuffle.
    blocks = build_practice_blocks(portfolio, task_factor=2)
    hot_keys = HotKeys.find("practice", owners)
    owned_blocks = materialize(
        hot_keys.join_in_place(_with_affected_years(owners, posted_years), blocks)
    )
    totals = annual_totals_table(spark, folder)
    totals.replace(_aggregate_annual_totals(owned_blocks))
    affected_blocks = owned_blocks.where(
        F.col("year").between(F.col("open_from"), F.col("open_to"))
    )
    changes = changed_totals(totals.read(), affected_blocks, owners, feed)
    changes = write_table(changes, folder, "deal_annual_changes")
    apply_changes(totals, changes)
    return changes


def restatement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each posted figure with its validity period (SCD Type 2).

    A posting creates a version unless it repeats the previous amount. ``valid_to`` is
    exclusive, and null for the current version.
    """
    postings = filter_valid_postings(Portfolio.read(spark, data_dir).ledger_feed)
    # Adding 0.0 normalizes -0.0 to 0.0.
    postings = postings.withColumn("amount", F.col("amount") + 0.0)
    regular_postings, hot_postings = HotKeys.find("practice", postings).split(postings)
    window = SplitWindow(LEDGER_KEY, [*POSTING_ORDER, "amount"])
    # A duplicate posting sorts next to its original, so it creates no version. Hot keys are
    # deduplicated first, since any number of duplicates would land in the same window slice.
    changes = _filter_changed_postings(regular_postings, window.apply_uncut)
    hot_changes = materialize(
        _filter_changed_postings(window.cut(hot_postings.distinct()), window.apply)
    )
    history = _build_version_history(changes, window.apply_uncut).union(
        _build_version_history(hot_changes, window.apply)
    )
    return write_table(history, output_dir, "restatement_history")


def _filter_changed_postings(
    postings: DataFrame, apply_window: Callable[..., DataFrame]
) -> DataFrame:
    # Wrap the amount in a struct to distinguish a delete (null amount) from no previous row.
    amount_struct = F.struct("amount")
    with_previous = apply_window(postings, before=lag_value(amount_struct))
    return with_previous.where(~F.col("before").eqNullSafe(amount_struct)).drop(
        "before"
    )


def _build_version_history(
    changes: DataFrame, apply_window: Callable[..., DataFrame]
) -> DataFrame:
    versions = apply_window(
        changes, n_earlier=sum_before(F.lit(1)), valid_to=lead_value(F.col("posted_at"))
    )
    return versions.select(
        *LEDGER_KEY,
        (F.col("n_earlier") + 1).cast("int").alias("version_no"),
        "posting_id",
        "amount",
        F.col("posted_at").alias("valid_from"),
        "valid_to",
    )
