"""Find the most frequent values in a corpus without a single-task sort."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each log-scale bucket spans about 4%, so 64-bit counts need only about a thousand buckets.
_LEVELS_PER_DOUBLING = 16


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Return up to ``limit`` rows with the highest positive ``count_col``. Scans the input twice.

    Sorting would send ``limit`` rows from every partition to a single task, so the cutoff comes
    from a histogram of the counts instead. Each bucket is included or excluded as a whole.
    """
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2(count_col))
    predicate, remaining = F.lit(False), limit
    for min_bucket, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if n_rows > remaining:
            break
        predicate = bucket >= min_bucket
        remaining = remaining - n_rows
    return counts.where(predicate).toArrow()
