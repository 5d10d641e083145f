import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from afterdeal.llm import count_transducer
from afterdeal.llm.count_transducer import CountTransducer
from afterdeal.llm.ragged import Ragged
from afterdeal.llm.reports import BYTE_TOKENIZER, WORD_TOKENIZER
from afterdeal.llm.token_counts import count_batch, count_tokens
from afterdeal.llm.vocabulary import tokenizer_path
from tests.llm.corpora import (
    create_partitioned_df,
    edge_case_texts,
    edge_case_documents,
    to_string_array,
)
from tests.support import collect_sorted_rows

TOKENIZER_PATH = tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


@pytest.fixture(scope="module")
def transducer():
    return CountTransducer(TOKENIZER_PATH)


def reference_token_count(text: str) -> int:
    return len(REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids)


def assert_matches_reference(transducer, texts: list[str], chunk_bytes: int) -> None:
    counts = count_batch(
        transducer, Ragged.of_binary(to_string_array(texts)), chunk_bytes
    )
    assert counts.tolist() == [reference_token_count(text) for text in texts]


@settings(deadline=None)
@given(edge_case_texts, st.sampled_from([1, 3, 7, 64]))
def test_counts_match_reference_regardless_of_chunk_size(
    transducer, texts, chunk_bytes
):
    assert_matches_reference(transducer, texts, chunk_bytes)


def test_counts_match_reference_for_non_synchronizing_runs(transducer):
    assert_matches_reference(
        transducer, [pattern * 1001 for pattern in ("a", "-", "0", "ab", "\n", "中")], 5
    )


def test_counts_match_reference_for_concatenated_random_tokens(transducer):
    rng = random.Random(0)
    texts = [
        REFERENCE_TOKENIZER.decode(rng.sample(range(50_000), 6)).replace(" ", "")
        for _ in range(1000)
    ]
    assert_matches_reference(transducer, texts, 64)


def test_state_table_is_rebuilt_when_full(transducer, monkeypatch):
    monkeypatch.setattr(count_transducer, "MAX_STATES", 5)
    for text in ("One text fills the table.", "The next one starts afresh."):
        assert_matches_reference(transducer, [text], 8)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountTransducer(tokenizer_path(WORD_TOKENIZER))


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    docs_df = create_partitioned_df(spark, edge_case_documents()).withColumn(
        "n_bytes", F.lit("old")
    )
    expected = Counter(
        (
            doc_id,
            text,
            len((text or "").encode()),
            n_tokens := reference_token_count(text or ""),
            n_tokens > 5,
        )
        for doc_id, text in edge_case_documents()
    )
    assert (
        Counter(collect_sorted_rows(count_tokens(docs_df, TOKENIZER_PATH, limit=5)))
        == expected
    )
    assert (
        collect_sorted_rows(
            count_tokens(create_partitioned_df(spark, []), TOKENIZER_PATH)
        )
        == []
    )
