"""Reports that run each operator on a full table in ``data_dir``, checksumming large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.llm.embedding_dedup import find_near_duplicates
from afterdeal.llm.encoding import BpeCodec
from afterdeal.llm.exact_dedup import DedupStream
from afterdeal.llm.jaccard_join import SimilarTexts
from afterdeal.llm.language import LanguageModel
from afterdeal.llm.main_text import extract_main_text
from afterdeal.llm.packing import pack_sequences
from afterdeal.llm.token_counts import count_tokens
from afterdeal.llm.toxicity import ToxicityModel
from afterdeal.llm.vocabulary import tokenizer_path
from afterdeal.operators.skew import repartition_across_cores
from afterdeal.sources.portfolio import read_table, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _load_repartitioned(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return codec.round_trip(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = _load_repartitioned(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(_load_repartitioned(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9 and its duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "embeddings")).rows


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The largest id in each group is retained."""
    stream = DedupStream.of_files(spark, table_path(data_dir, "documents"))
    return stream.catch_up().decisions().withColumnRenamed("digest", "text_sha256")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at five-word shingle Jaccard index >= 0.75."""
    return SimilarTexts.find(
        _load_repartitioned(spark, data_dir, "documents")
    ).components()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = language_model(spark, data_dir).identify(
        _load_repartitioned(spark, data_dir, "documents")
    )
    return docs.select(
        "doc_id", _language_test_fold().alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed 2048-token sequences."""
    docs = _load_repartitioned(spark, data_dir, "documents")
    return pack_with_checksums(docs, tokenizer_dir).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = toxicity_model(spark, data_dir).score(
        _load_repartitioned(spark, data_dir, "documents")
    )
    return docs.select(
        "doc_id", _toxicity_test_fold().alias("held_out"), "score", "predicted"
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on 75% of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return LanguageModel.train(docs.where(~_language_test_fold()))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 80% of ``labels``."""
    labels = read_table(spark, data_dir, "labels").where(~_toxicity_test_fold())
    return ToxicityModel.train(read_table(spark, data_dir, "documents"), labels)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each segment with its ``ids`` and their CRC-32."""
    segments = pack_sequences(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, repartitioning it if it has too few partitions to use every core."""
    df = read_table(spark, data_dir, table_name)
    needs_repartition = (
        df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df) if needs_repartition else df


def _language_test_fold() -> Column:
    return _in_fold(2, n_folds=4)


def _toxicity_test_fold() -> Column:
    return _in_fold(0, n_folds=5)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
