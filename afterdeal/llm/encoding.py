"""BPE encoding and decoding of a corpus.

Spark computes word frequencies, and the most frequent words are compiled with their token ids
into a transducer that every executor memory-maps. Encoding looks words up in this lexicon and
falls back to BPE merging on a miss. The lexicon is only a cache and never affects the token ids.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.frames import (
    WorkerCachedValue,
    with_computed_columns,
    map_slices,
    sanitize_text,
)
from afterdeal.llm.frequent import most_frequent
from afterdeal.llm.lexicon import MAX_WORD_BYTES, Lexicon
from afterdeal.llm.ragged import Ragged
from afterdeal.llm.vocabulary import ID_FORMAT
from afterdeal.llm.word_bpe import WordBpe
from afterdeal.workspace import (
    materialize,
    resolve_output_folder,
    qualify_path,
    write_file,
)


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec that packs token ids into binary values as little-endian unsigned 32-bit integers.

    Each input row produces one output row, regardless of its other columns. Null text is treated
    as empty and encodes to no ids, and null ids decode to an empty string. Texts are never
    truncated. Output columns overwrite existing columns of the same name.
    """

    tokenizer: WorkerCachedValue[WordBpe]
    lexicon_name: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_file: str,
        text_col: str = "text",
        lexicon_words: int = 100_000,
    ) -> "BpeCodec":
        """Build a codec caching up to ``lexicon_words`` of the most repeated words in ``docs``."""
        spark = docs.sparkSession
        bpe = WordBpe(tokenizer_file)
        tokenizer = WorkerCachedValue(spark, bpe)
        word_counts = _word_counts(
            docs.select(sanitize_text(text_col).alias("text")), tokenizer
        )
        short_words = word_counts.where(F.octet_length("word") <= MAX_WORD_BYTES)
        repeated_words = materialize(short_words.where("uses > 1"))
        words = most_frequent(repeated_words, "uses", lexicon_words)[
            "word"
        ].combine_chunks()
        ids = bpe.merge(words).to_lists().to_pylist()
        entries = zip(words.cast(pa.binary()).to_pylist(), map(tuple, ids), strict=True)

        filename = f"lexicon-{uuid.uuid4().hex}.arrow"
        path = qualify_path(spark, f"{resolve_output_folder(spark)}/{filename}")
        write_file(spark, path, Lexicon.compile(dict(entries)).to_bytes())
        spark.sparkContext.addFile(path)
        return cls(tokenizer, filename)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Tokenize ``text_col``, adding ``ids`` and ``n_tokens`` columns."""

        def compute(texts: pa.Array) -> tuple:
            ids = self._ids(texts)
            return ids.to_binary(ID_FORMAT), ids.sizes

        return with_computed_columns(
            docs, sanitize_text(text_col), compute, "ids binary, n_tokens bigint"
        )

    def decode(self, encoded: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode ``ids_col`` into a ``decoded`` text column, preserving special tokens."""

        def compute(ids: pa.Array) -> tuple:
            return (self.tokenizer.get().decode(Ragged.of_binary(ids, ID_FORMAT)),)

        return with_computed_columns(
            encoded, F.coalesce(ids_col, F.lit(b"")), compute, "decoded string"
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in one pass to show each text as a model would receive it."""

        def compute(texts: pa.Array) -> tuple:
            ids = self._ids(texts)
            return ids.to_binary(ID_FORMAT), ids.sizes, self.tokenizer.get().decode(ids)

        schema = "ids binary, n_tokens bigint, decoded string"
        return with_computed_columns(docs, sanitize_text(text_col), compute, schema)

    def _ids(self, texts: pa.Array) -> Ragged:
        bpe = self.tokenizer.get()
        words = bpe.words(texts)
        is_hit, cached_ids = Lexicon.open(SparkFiles.get(self.lexicon_name)).look_up(
            words.distinct
        )
        ids = cached_ids.append(bpe.merge(words.distinct.filter(~is_hit)))
        row_indices = np.arange(len(is_hit))
        row_indices[~is_hit] = np.arange(len(is_hit), len(ids))
        return words.codes.expand(ids.take(row_indices))


def _word_counts(texts: DataFrame, tokenizer: WorkerCachedValue[WordBpe]) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> tuple:
        words = tokenizer.get().words(batch["text"])
        return words.distinct, np.bincount(
            words.codes.values, minlength=len(words.distinct)
        )

    partial_counts = map_slices(texts, count_words, "word string, uses bigint")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
