"""Label near-duplicate groups and select the row to retain from each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.frames import ROW_KEY
from afterdeal.operators.skew import with_group_aggregates


def label_groups(df: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` to rows with ``id``, ``ROW_KEY`` and a group's ``root``.

    ``component_id`` is the group's smallest non-null id, or null if all its ids are null. Exactly
    one row with that id is marked ``kept``.
    """
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", ROW_KEY)
    labelled = with_group_aggregates(df, ["root"], [ROW_KEY], first=F.min(sort_key))
    return labelled.withColumns(
        {
            "component_id": F.col("first.id"),
            "kept": F.col("first")[ROW_KEY] == F.col(ROW_KEY),
        }
    ).drop("first", "root")
