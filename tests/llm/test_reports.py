"""Tests for the LLM reports on the sample tables."""

import html
import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from afterdeal.llm import definitions, reports
from afterdeal.llm.vocabulary import tokenizer_path
from tests.support import assert_same_rows, to_pandas


def table(sample_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/{name}.parquet")


def encode(
    docs: pd.DataFrame, tokenizer_name: str
) -> tuple[Tokenizer, list[list[int]]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return tokenizer, [
        e.ids for e in tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    ]


@pytest.mark.parametrize(
    "report, sql",
    [
        (reports.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (reports.similar_documents, definitions.SIMILAR_DOCUMENTS_SQL),
        (reports.embedding_duplicates, definitions.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["exact", "similar", "embedding"],
)
def test_duplicate_reports_match_reference_sql(spark, sample_dir, report, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).df()
    assert_same_rows(report(spark, sample_dir), expected)


def test_round_trip_digests(spark, sample_dir):
    docs = table(sample_dir, "documents")
    tokenizer, encoded = encode(docs, reports.WORD_TOKENIZER)
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    expected = docs[["doc_id"]].assign(
        n_tokens=[len(ids) for ids in encoded],
        ids_sha256=[sha256(np.array(ids, "<u4")).hexdigest() for ids in encoded],
        decoded_sha256=[sha256(text.encode()).hexdigest() for text in decoded],
    )
    assert_same_rows(reports.bpe_round_trip(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir):
    docs = table(sample_dir, "documents")
    token_counts = np.array(
        [len(ids) for ids in encode(docs, reports.BYTE_TOKENIZER)[1]]
    )
    byte_counts = docs.text.str.encode("utf-8").str.len()
    expected = docs[["doc_id"]].assign(
        n_bytes=byte_counts, n_tokens=token_counts, over_limit=token_counts > 512
    )
    assert_same_rows(reports.token_counts(spark, sample_dir), expected)


def test_page_texts_extracts_article_text(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = table(sample_dir, "pages")
    texts = pages.pop("html").map(extract_article_text)
    expected = pages.assign(text=texts, n_chars=texts.str.len())
    assert_same_rows(reports.page_texts(spark, sample_dir), expected)


def test_piece_checksums(spark, sample_dir):
    docs = table(sample_dir, "documents")
    token_ids_by_doc = dict(zip(docs.doc_id, encode(docs, reports.WORD_TOKENIZER)[1]))
    pieces = to_pandas(reports.packed_pieces(spark, sample_dir))
    for piece in pieces.itertuples():
        ids = np.array([*token_ids_by_doc[piece.doc_id], 1], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    assert pieces.length.sum() == sum(len(ids) + 1 for ids in token_ids_by_doc.values())
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    docs = table(sample_dir, "documents")
    predictions = to_pandas(reports.document_languages(spark, sample_dir)).merge(docs)
    assert list(predictions.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    # The default sample holds out only six toxic documents, too few to measure precision.
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions = to_pandas(reports.toxicity_scores(spark, larger_sample_dir)).merge(
        table(larger_sample_dir, "labels")
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.toxic.sum()
        and true_positives >= 0.95 * held_out.predicted.sum()
    )
