"""Streaming jobs for the ledger feed: ingestion, month close and posting delays.

Late-arriving postings always count, so these jobs use no watermark. This requires one state
entry per posting ID, or per practice and month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import MEASURES
from afterdeal.functions.dates import calendar_months_between
from afterdeal.plans.postings import (
    POSTING_ORDER,
    posting_rejection_reason,
    filter_valid_postings,
)
from afterdeal.sources.keyed_table import KeyedTable
from afterdeal.sources.portfolio import SCHEMAS
from afterdeal.streaming.runtime import (
    append_batch,
    read_feed_stream,
    deduplicate_stream,
    read_appended,
    run_stream,
)
from afterdeal.workspace import materialize, resolve_output_folder

INTAKE_SCHEMA = f"{SCHEMAS['ledger_feed']}, month_start date, status string"

# A posting delayed by at least this many months reopens a period that should have been closed.
REOPENING_DELAY = 2


def month_close_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``stream_month_close``."""
    schema = (
        "practice string, month_start date, revenue double, gross_profit double, ebitda double, "
        "closed_at timestamp_ntz, days_to_close int"
    )
    return KeyedTable(
        spark, f"{output_dir}/month_close", schema, ["practice", "month_start"]
    )


def posting_delays_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of ``stream_posting_delays``."""
    schema = (
        "week_start date, measure string, n_postings bigint, n_practices bigint, "
        "n_reopened bigint, max_delay int"
    )
    return KeyedTable(
        spark, f"{output_dir}/posting_delays", schema, ["week_start", "measure"]
    )


def stream_feed_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate postings and append each to ``accepted_postings`` or ``quarantined_postings``.

    ``status`` is ``figure`` or ``withdrawal`` for accepted postings, and the rejection reason
    for quarantined ones. Return the union of both tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    accepted_dir = f"{folder}/accepted_postings"
    quarantine_dir = f"{folder}/quarantined_postings"
    posting_type = F.when(F.col("amount").isNull(), "withdrawal").otherwise("figure")
    postings_df = read_feed_stream(spark, data_dir, folder, landing_dir).select(
        "*",
        F.trunc("period_date", "month").alias("month_start"),
        F.coalesce(posting_rejection_reason(), posting_type).alias("status"),
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("status").isin("figure", "withdrawal")
        batch_df = materialize(batch_df)
        append_batch(batch_df.where(is_accepted), accepted_dir, batch_id)
        append_batch(batch_df.where(~is_accepted), quarantine_dir, batch_id)

    run_stream(
        deduplicate_stream(postings_df, ["posting_id"]),
        route_batch,
        folder,
        "feed_intake",
        interval,
    )
    accepted_df = read_appended(spark, accepted_dir, INTAKE_SCHEMA)
    routed_df = accepted_df.union(read_appended(spark, quarantine_dir, INTAKE_SCHEMA))
    return routed_df.select(
        "posting_id", "practice", "measure", "month_start", "amount", "status"
    )


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Pivot each practice-month's first reported measures and record when all had been posted.

    Restatements and withdrawals are ignored. ``closed_at`` is null while a month is open.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = month_close_table(spark, folder)
    postings_df = filter_valid_postings(
        read_feed_stream(spark, data_dir, folder, landing_dir)
    )

    def first_posting_expr(measure: str) -> Column:
        posting = F.when(
            F.col("measure") == measure, F.struct(*POSTING_ORDER, "amount")
        )
        return F.min(posting).alias(measure)

    posted_times = F.array_compact(
        F.array(*(f"{measure}.posted_at" for measure in MEASURES))
    )
    month_close_df = (
        postings_df.where(F.col("amount").isNotNull())
        .groupBy(*table.keys)
        .agg(*map(first_posting_expr, MEASURES))
        .withColumn(
            "closed_at",
            F.when(F.size(posted_times) == len(MEASURES), F.array_max(posted_times)),
        )
        .withColumn("days_to_close", F.datediff("closed_at", F.last_day("month_start")))
        .withColumns({measure: F.col(f"{measure}.amount") for measure in MEASURES})
    )
    run_stream(month_close_df, table.merge, folder, "month_close", interval)
    return table.read()


def stream_posting_delays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count all postings and those that reopen old months, by posting week and measure.

    A posting's delay is the number of calendar months from its reporting month to its posting date.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = posting_delays_table(spark, folder)
    postings_df = filter_valid_postings(
        read_feed_stream(spark, data_dir, folder, landing_dir)
    )

    # Streaming aggregations do not support distinct counts. Explode each posting into two
    # events, one for its ID and one for its practice, and deduplicate them before counting.
    posted_date = F.col("posted_at").cast("date")
    is_posting = F.col("is_posting")
    events_df = postings_df.withColumn(
        "is_posting", F.explode(F.lit([True, False]))
    ).select(
        F.trunc(posted_date, "week").alias("week_start"),
        "measure",
        F.when(is_posting, F.col("posting_id")).alias("posting_id"),
        F.when(is_posting, calendar_months_between("month_start", posted_date)).alias(
            "delay"
        ),
        F.when(~is_posting, F.col("practice")).alias("practice"),
    )
    weekly_stats_df = (
        deduplicate_stream(events_df, [*table.keys, "posting_id", "practice"])
        .groupBy(*table.keys)
        .agg(
            F.count("posting_id").alias("n_postings"),
            F.count("practice").alias("n_practices"),
            F.count_if(F.col("delay") >= REOPENING_DELAY).alias("n_reopened"),
            F.max("delay").alias("max_delay"),
        )
    )
    run_stream(weekly_stats_df, table.merge, folder, "posting_delays", interval)
    return table.read()
