import pytest

from afterdeal.llm.frequent import most_frequent
from tests.llm.corpora import create_partitioned_df

COUNTS_SCHEMA = "word string, uses bigint"


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (5, "abcd"), (9, "abcdef")],
)
def test_selects_highest_counts_without_splitting_ties(spark, limit, expected):
    counts_df = create_partitioned_df(
        spark, zip("abcdef", [2**62, 70, 70, 2, 1, 1]), COUNTS_SCHEMA
    )
    assert sorted(most_frequent(counts_df, "uses", limit)["word"].to_pylist()) == list(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        most_frequent(create_partitioned_df(spark, [], COUNTS_SCHEMA), "uses", 5)[
            "word"
        ].to_pylist()
        == []
    )
