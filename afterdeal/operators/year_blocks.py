"""Monthly time series stored as one row per calendar year.

A *block* is a row with a ``year`` and one or more arrays of twelve monthly amounts, with nulls
for unreported months. Blocks shuffle a twelfth of the rows and keys of a long-format table and,
unlike a column per month, stay narrow enough for whole-stage code generation. Series are
therefore joined and summed as blocks, and exploded into months only after the last shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONTH_COLUMN_PATTERN = re.compile(r"m_(\d{4})_(0[1-9]|1[0-2])")


def pack_month_columns(columns: Sequence[str]) -> Column:
    """Pack the ``m_YYYY_MM`` columns into an array of ``(year, amounts)`` structs."""

    def build_block_sql(year: str) -> str:
        month_cols = (f"m_{year}_{month:02d}" for month in range(1, 13))
        amounts_sql = ", ".join(
            name if name in columns else "NULL" for name in month_cols
        )
        return f"named_struct('year', {int(year)}, 'amounts', array({amounts_sql}))"

    years = sorted(
        {match[1] for match in map(_MONTH_COLUMN_PATTERN.fullmatch, columns) if match}
    )
    packed = F.expr(f"array({', '.join(map(build_block_sql, years))})")
    return packed.cast("array<struct<year: int, amounts: array<double>>>")


def to_blocks(df: DataFrame) -> DataFrame:
    """Explode the packed ``years`` column into one row per year, dropping all-null years."""
    blocks_df = df.select("*", F.inline("years")).drop("years")
    return blocks_df.where(F.array_max("amounts").isNotNull())


def aggregate_by_month(sql_template: str) -> Column:
    """Build an array of twelve SQL aggregates, substituting 0 to 11 for ``{month}``."""
    return F.expr(
        f"array({', '.join(sql_template.format(month=month) for month in range(12))})"
    )


def sum_blocks(
    blocks_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum the monthly arrays element-wise, grouped by ``keys`` and year."""
    sum_exprs = (
        aggregate_by_month(f"sum({name}[{{month}}])").alias(name) for name in columns
    )
    return blocks_df.groupBy(*keys, "year").agg(*sum_exprs)


def reported_months(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``months`` bitmask of non-null months per key and year, with January as bit 0."""
    bitmask_sql = " + ".join(
        f"nvl2(amounts[{month}], {1 << month}, 0)" for month in range(12)
    )
    return blocks_df.groupBy(*keys, "year").agg(
        F.bit_or(F.expr(bitmask_sql)).alias("months")
    )


def to_months(blocks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the monthly arrays into one row per ``month_start``, dropping all-null months."""
    months_df = blocks_df.withColumn(
        "_month", F.explode(F.sequence(F.lit(0), F.lit(11)))
    )
    month_index = F.col("_month")
    return (
        months_df.withColumns({name: F.col(name)[month_index] for name in columns})
        .where(F.coalesce(*columns).isNotNull())
        .withColumn("month_start", F.make_date("year", month_index + 1, F.lit(1)))
        .drop("_month", "year")
    )


def split_at_anniversary(blocks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each block at the month of its ``deal_date`` into two rows, one per ``rel_year``."""
    deal_month = F.month("deal_date")
    rel_year = F.col("year") - F.year("deal_date")
    before = F.struct(
        (rel_year - 1).alias("rel_year"),
        *(F.slice(name, 1, deal_month - 1).alias(name) for name in columns),
    )
    after = F.struct(
        rel_year.alias("rel_year"),
        *(F.slice(name, deal_month, 12).alias(name) for name in columns),
    )
    passthrough_cols = [
        name for name in blocks_df.columns if name not in (*columns, "year")
    ]
    return blocks_df.select(*passthrough_cols, F.inline(F.array(before, after)))


def to_series(blocks_df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Collect blocks into one ``series`` array of consecutive months per key, with nulls for gaps.

    ``first_month`` is the month number of the first element. Blocks must be unique per
    key and year, so that the date range bounds the length of the array.
    """
    grouped_df = blocks_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("year", column))).alias("_blocks"),
        F.min("year").alias("_first"),
        F.max("year").alias("_last"),
    )
    null_block = F.array_repeat(F.lit(None).cast("double"), 12)
    yearly_arrays = F.transform(
        F.sequence("_first", "_last"),
        lambda year: F.coalesce(F.try_element_at("_blocks", year), null_block),
    )
    first_month = (F.col("_first") * 12).alias("first_month")
    return grouped_df.select(
        *keys, first_month, F.flatten(yearly_arrays).alias("series")
    )


def amount_in(month: Column) -> Column:
    """Return the amount for a month number in a ``to_series`` row, or null if out of range."""
    return F.get("series", month - F.col("first_month"))


def amounts_from(month: Column, length: int) -> Column:
    """Return an array of the amounts for ``length`` consecutive months starting at ``month``."""
    return F.transform(F.sequence(month, month + length - 1), amount_in)
